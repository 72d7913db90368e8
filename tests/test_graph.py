"""Connected components against a plain search, on chains, hubs and random graphs."""

from __future__ import annotations

import random

import pytest

from motorlens.operators.dealers import dealer_network_components
from motorlens.operators.graph import connected_components


def plain_components(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def random_links(seed):
    rng = random.Random(seed)
    return [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]


@pytest.mark.parametrize("links", [
    [(1, 120), *((k + 1, k) for k in range(2, 120))],  # one end smallest, the other ids falling along the chain
    [(0, k) for k in range(1, 200)],
    [(5, 5), (None, 3), (7, 8), (7, 8), (8, 7)],
    random_links(1),
    [],
], ids=["chain", "hub", "odd rows", "random", "empty"])
def test_components_match_a_plain_search(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(frame).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == plain_components(links)


def test_dealer_chain_longer_than_any_round_count(spark):
    order = ["a000", *(f"d{k:03d}" for k in range(200, 0, -1))]
    rows = [(f"v{k}", dealer) for k, pair in enumerate(zip(order, order[1:])) for dealer in pair] + [("solo", "z")]
    found = dealer_network_components(spark.createDataFrame(rows, "vin string, dealer_id string")).collect()
    assert {(r.component, r["size"]) for r in found} == {("a000", 201), ("z", 1)}
