"""Hard negatives against a comparison with every vector, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, part int, score int"


def plain_negatives(rows, k=5):
    rows = sorted({(i, lab, tuple(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int))) for i, v, lab in rows})
    vectors, out = np.array([v for _, _, v in rows]), []
    for i, label, own in rows:
        if i % 10:
            continue
        scores = (vectors @ np.array(own)).tolist()
        order = sorted((-s, j, lab) for s, (j, lab, _) in zip(scores, rows) if j != i)
        for s, p, _ in [x for x in order if x[2] == label][:k]:
            fits = [(j, -t) for t, j, lab in order if lab != label and -80 * s <= -100 * t <= -100 * s][:k]
            out += [(i, p, n, j, -s, t) for n, (j, t) in enumerate(fits, 1)]
    return sorted(out)


def clustered(n, seed):
    """Vectors around a few centres, some of them equal, so that there are ties and whole leaves to leave out."""
    rng = np.random.default_rng(seed)
    centres = 3 * rng.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(size=5) * 0.2).round(3).tolist(), int(rng.integers(0, 3))) for i in range(n)]
    return rows + [(n + i, [0.5] * 5, i % 2) for i in range(n // 3)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, lab, "x", 1, 2) for i, v, lab in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("leaf, part, asks", [(1024, 4096, 20000), (16, 7, 3)])
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, leaf, part, asks):
    monkeypatch.setattr(negatives, "LEAF", leaf)
    monkeypatch.setattr(negatives, "PART", part)
    monkeypatch.setattr(negatives, "ASKS", asks)
    rows = clustered(300, 2)
    odd = [(1000, None, 1), (1010, [1.0, None, 1.0, 1.0, 1.0], 1), (1020, [float("nan")] * 5, 1), (1030, [float("inf")] * 5, 1),
           (1040, [1.0] * 5, None), (None, [1.0] * 5, 1), (1050, [1.0], 1), (1060, [], 1), rows[0], rows[7]]
    found = negatives.hard_negatives(frame(spark, rows + odd), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_far_leaves_are_not_visited():
    rows = np.array([[round(256 * x) for x in v] for _, v, _ in clustered(3000, 4)])
    tree = negatives.Tree(rows, 60)
    tree.file(rows, found := [])
    tree.learn(found)
    scores = rows[:50] @ rows.T
    low, high = np.sort(scores, 1)[:, -20].astype(float), scores.max(1).astype(float)
    ask, leaf = tree.reached(rows[:50], low, high)
    own = tree.file(rows)
    needed = {(a, int(own[b])) for a, b in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])))}
    assert needed <= set(zip(ask.tolist(), leaf.tolist())) and len(ask) < 50 * tree.leaves / 2


def test_without_vectors_or_partners(spark):
    assert negatives.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert negatives.hard_negatives(frame(spark, [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)]), F.lit(True)).count() == 0


def test_large_products_stay_exact():
    a = np.array([[2**27 + 1, 3]])
    assert negatives._products(a, a).tolist() == [[(2**27 + 1) ** 2 + 9]]
