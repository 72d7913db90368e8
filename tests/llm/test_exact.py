"""Exact duplicates against grouping by text, on made-up texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm import exact
from motorlens.llm.fuse import FuseFilter

SCHEMA = "doc_id long, text string, digest string, size int, keep_id int"
STORED = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, "only here"), (6, "x" * 100_000), (7, "A"), (8, "c\x00d"), *((i, "copy") for i in range(100, 160))]
DELIVERED = [(11, "b"), (12, "new"), (13, "new"), (14, ""), (15, "a "), (16, "x" * 100_000), (17, "copy"), (18, "é"), (19, "é"),
             (20, "new"), (20, "new"), (None, "b"), (None, "nobody's")]


def first_byte(text):
    """A digest so short that different texts have the same."""
    return F.substring(exact.sha256(text), 1, 1).cast("binary")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3)


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t in rows), key=str)


@pytest.mark.parametrize("digest", [exact.sha256, first_byte])
@pytest.mark.parametrize("before, now", [(STORED, DELIVERED), ([], DELIVERED), (STORED, []), ([], [])])
@pytest.mark.parametrize("held", [exact.HELD_DIGESTS, 0])
def test_duplicates_equal_those_found_by_text(spark, monkeypatch, held, digest, before, now):
    monkeypatch.setattr(exact, "HELD_DIGESTS", held)
    found = exact.exact_duplicates(frame(spark, now), exact.take_snapshot(frame(spark, before), digest=digest), digest=digest)
    rows = found.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str) == plain(before + now)
    if digest is exact.sha256:
        texts = {i: hashlib.sha256((t or "").encode()).digest() for i, t in before + now}
        assert all(r.digest == texts[r.doc_id] for r in rows if r.doc_id is not None)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 20_000])
def test_filters_know_their_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
    made = FuseFilter.of(np.append(keys, keys))
    assert made.may_hold(keys).all()
    assert made.may_hold(np.random.default_rng(n + 1).integers(0, 2**63, 50_000).astype(np.uint64)).mean() < 0.01
    assert n < 20_000 or len(made.slots) < 1.3 * n


def test_only_digests_of_the_snapshot_pass_the_screen(spark):
    snapshot = exact.take_snapshot(spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    asked = spark.range(1000, 5000).select(exact.sha256(F.col("id").cast("string")).alias("digest"))
    passed = {bytes(r.digest) for r in exact.screen(asked, snapshot).collect()}
    assert {hashlib.sha256(str(i).encode()).digest() for i in range(1000, 2000)} <= passed and len(passed) < 1100
