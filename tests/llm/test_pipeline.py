"""The stages from raw documents to packed sequences, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from motorlens.llm import packing, queries, secrets

WORDS = ["".join(random.Random(k).choices("bcdfghklmnprstvw", k=5)) for k in range(600)]
SCHEMA = "doc_id long, text string, value string, n int"
KEY = hashlib.sha256(b"invented for this test").hexdigest()[:40]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ITEM = prose(40, 1)
SECRET = f'{prose(50, 2)} token = "{KEY}" {prose(50, 3)}'
# Invented: insults, a leaked benchmark item, a key, copies, and rows without a text or an id.
ROWS = [
    (1, prose(200, 4)), (2, prose(200, 4)), (3, f"{prose(80, 5)} {ITEM} {prose(80, 6)}"), (4, SECRET), (None, SECRET + " end"),
    (None, prose(90, 7)), (5, None), (6, ""), (7, prose(3000, 8)), (8, prose(60, 9)), (8, prose(60, 9)),
    *((k, f"{prose(30, k)} you stupid idiot, you pathetic moron {prose(5, k)}") for k in range(100, 120)),
    *((k, prose(60, k)) for k in range(200, 320)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "x", None) for i, t in ROWS], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(100 <= i < 120)) for i, _ in ROWS if i is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_does_its_work_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "value", "n"]
        kept[name] = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    rest = [row for row in ROWS if row[0] is None or not 100 <= row[0] < 120]
    assert kept["toxicity"] == sorted(rest, key=str)
    rest = [row for row in rest if row[0] not in (2, 6)]  # 2 repeats 1, 6 is as empty as 5
    assert kept["near duplicates"] == sorted(rest, key=str)
    rest = [row for row in rest if row[0] != 3]
    assert kept["benchmark decontamination"] == sorted(rest, key=str)
    assert kept["secret scan"] == sorted(((i, t and t.replace(KEY, secrets.MASK)) for i, t in rest), key=str)


def test_the_whole_run_packs_every_token_of_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).toPandas()
    encoding = packing.load_encoding(queries.vocabulary())
    assert {int(i) for i in pieces.doc_id.dropna()} == {1, 4, 5, 7, 8, *range(200, 320)}
    own = pieces[pieces.doc_id == 7].sort_values("start")
    assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == encoding.encode_ordinary(prose(3000, 8)) + [packing.END]


def test_stages_on_an_empty_table(spark, tables, tmp_path):
    for name in ("labels", "benchmark"):
        os.symlink(f"{tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
