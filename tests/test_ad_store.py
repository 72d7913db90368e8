"""Merging deliveries into the stored table of ads, on made-up listings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from motorlens.operators.dedup import distinct_ads
from motorlens.schemas import CLEAN_LISTING_SCHEMA
from motorlens.sources.ad_store import AdStore


def _row(rng):
    day = lambda: rng.choice([None, *(dt.date(2019 + k % 2, 1 + k % 12, 3) for k in range(24))])
    return (rng.choice([None, "a", "b", "c", "d"]), day(), day(), rng.choice([None, 1.0, 2.0]), rng.choice([3.0, 4.0]), None, True,
            rng.choice(["x", "y"]), "m", 2018, None, str(rng.randint(1, 5)))


@pytest.fixture
def deliveries(spark):
    rng = random.Random(4)
    return [spark.createDataFrame([_row(rng) for _ in range(150)], CLEAN_LISTING_SCHEMA) for _ in range(3)]


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def _all(deliveries):
    return _rows(distinct_ads(deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2])))


def test_the_order_of_deliveries_and_repeats_do_not_matter(spark, deliveries, tmp_path):
    for name, order in {"one": [0, 1, 2], "two": [2, 0, 1, 0, 2]}.items():
        store = AdStore(spark, str(tmp_path / name))
        assert store.read().count() == 0
        for k in order:
            store.merge(deliveries[k])
        assert _rows(store.read()) == _all(deliveries)


def test_a_broken_merge_leaves_the_last_version_and_can_be_repeated(spark, deliveries, tmp_path, monkeypatch):
    store = AdStore(spark, str(tmp_path))
    store.merge(deliveries[0])
    before = _rows(store.read())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(AdStore, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge(deliveries[1])
    assert _rows(store.read()) == before
    for delivery in deliveries[1:]:
        store.merge(delivery)
    assert _rows(store.read()) == _all(deliveries)


def test_a_table_being_read_stays_as_it_was(spark, deliveries, tmp_path):
    store = AdStore(spark, str(tmp_path))
    store.merge(deliveries[0])
    reading, before = store.read(), _rows(store.read())
    store.merge(deliveries[1])
    assert _rows(reading) == before


def test_only_touched_months_are_written(spark, tmp_path):
    listing = lambda vin, day: (vin, day, None, *[None] * 9)
    store = AdStore(spark, str(tmp_path))
    store.merge(spark.createDataFrame([listing("a", dt.date(2020, 1, 5)), listing("b", dt.date(2020, 2, 5))], CLEAN_LISTING_SCHEMA))
    first = store._last()[1]
    store.merge(spark.createDataFrame([listing("c", dt.date(2020, 2, 9))], CLEAN_LISTING_SCHEMA))
    second = store._last()[1]
    assert first["2020-01"] == second["2020-01"] and first["2020-02"] != second["2020-02"]
    assert {r.vin for r in store.read().collect()} == {"a", "b", "c"}
