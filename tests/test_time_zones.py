"""Answers do not depend on the session time zone."""

from __future__ import annotations

import json
import os

import pytest

from motorlens.functions.messages import encode_json
from motorlens.operators import live
from motorlens.plans import queries
from tests.compare import normalise

NAMES = ["days_on_market", "monthly_ad_volume", "state_window_counts", "busiest_state_windows", "decode_us_ads",
         "price_curve", "seats_vs_births"]


@pytest.fixture
def folder(tables_root):
    return os.path.join(tables_root, "odd")


@pytest.mark.parametrize("name", NAMES)
def test_same_answer_in_another_zone(spark, folder, name):
    utc = normalise([tuple(r) for r in getattr(queries, name)(spark, folder).collect()])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = normalise([tuple(r) for r in getattr(queries, name)(spark, folder).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_messages_carry_utc(spark, folder):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        values = [json.loads(r.value) for r in encode_json(live.busiest_state_windows(queries.us_ads(spark, folder))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert values and all(v["window"]["start"].endswith("Z") for v in values)
