"""Feed statistics on six hand-made messages, and JSON encoding round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from motorlens.functions.messages import encode_json
from motorlens.operators import feeds, live

START = dt.datetime(2024, 1, 1)
# Made-up ad messages: seconds after 2024-01-01 00:00 UTC and the payload. One lacks a year,
# one is not JSON, blanks stand for missing values.
MESSAGES = [
    (0, '{"state":"ca","year":"2015","odometer":"100000","manufacturer":"ford","condition":"excellent"}'),
    (29, '{"state":"ca","year":"2015","odometer":"50001","manufacturer":"ford","condition":"Excellent"}'),
    (30, '{"state":"ny","year":"","odometer":"20000","manufacturer":"","condition":"excellent"}'),
    (59, '{"state":"ca","year":"2018","odometer":"","manufacturer":"toyota","condition":"excellent"}'),
    (60, '{"state":"ny","odometer":"10","manufacturer":"ford","condition":"excellent"}'),
    (61, "not json"),
]


@pytest.fixture(scope="module")
def ads(spark):
    rows = [(str(i).encode(), v.encode(), "usa_cars", 0, i, START + dt.timedelta(seconds=s))
            for i, (s, v) in enumerate(MESSAGES)]
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    return feeds.decode_us_ads(messages)


def test_every_message_decodes_and_no_vin_is_valid(ads):
    assert ads.count() == 6
    assert feeds.validate_vins(ads).filter("is_vin_valid").count() == 0
    broken = ads.filter(F.col("state").isNull()).collect()
    assert len(broken) == 1 and broken[0].timestamp is not None


def test_running_mileage(ads):
    got = {r.year: r.avg_mileage for r in live.running_mileage_by_year(ads).collect()}
    assert got == {"2018": None, "2015": 75001.0, "": 20000.0}


def test_condition_leaderboard(ads):
    got = {r.manufacturer: r.cars for r in live.condition_leaderboard(ads).collect()}
    assert got == {"ford": 2, "": 1, "toyota": 1}


def test_state_windows(ads):
    got = {((r.window_start - START).total_seconds(), r.state): r.ads for r in live.state_window_counts(ads).collect()}
    assert got == {
        (-30, "ca"): 2, (0, "ca"): 3, (0, "ny"): 1, (30, "ca"): 1, (30, "ny"): 2, (30, None): 1,
        (60, "ny"): 1, (60, None): 1,
    }
    top = live.busiest_state_windows(ads, k=3).collect()
    assert [((r.window_start - START).total_seconds(), r.state, r.ads) for r in top] == [
        (-30, "ca", 2), (0, "ca", 3), (30, "ny", 2),
    ]


def test_encode_then_decode_round_trips(ads):
    result = live.busiest_state_windows(ads)
    encoded = encode_json(result)
    values = [json.loads(r.value) for r in encoded.collect()]
    # A NULL state is left out of the message; windows nest start and end in UTC.
    assert all(set(v) <= {"window", "state", "ads"} for v in values)
    assert any("state" not in v for v in values)
    assert all(v["window"]["start"].endswith("Z") for v in values)
    back = encoded.select(F.from_json("value", "window struct<start: timestamp, end: timestamp>, state string, ads long")
                          .alias("m")).select("m.window.start", "m.window.end", "m.state", "m.ads")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, result.collect()), key=str)


def test_blank_as_null(spark, ads):
    rows = [(b"k", b'{"state":"","year":" ","VIN":""}', "usa_cars", 0, 0, START)]
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    row = feeds.decode_us_ads(messages, blank_as_null=True).collect()[0]
    assert row.state is None and row.vin is None and row.year == " "


def test_eu_decode_and_merge(spark, ads):
    rows = [(b"m", b'{"maker":"m","mileage":"151000.0","manufacture_year":"2015"}', "eu_cars", 0, 0, START),
            (b"m", b'{"maker":"m","mileage":"","manufacture_year":"None"}', "eu_cars", 0, 1, START),
            (b"", b'{"maker":"m","mileage":"1', "eu_cars", 0, 2, START)]
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    eu = feeds.decode_eu_ads(messages)
    assert [(r.mileage, r.odometer, r.year) for r in eu.collect()] == [
        ("151000.0", 151000, 2015), ("", None, None), (None, None, None)]
    merged = feeds.merge_feeds(ads, eu, eu_odometer_factor=1.609)
    assert merged.count() == 9
    assert merged.filter("market = 'eu' and year = 2015").first().odometer == pytest.approx(151000 * 1.609)
    got = {r.year: r.avg_mileage for r in live.combined_mileage_by_year(merged).collect()}
    assert got[2015] == round((100000 + 50001 + 151000 * 1.609) / 3)


# Made-up payloads, each with whether it is one valid JSON object.
PAYLOADS = [
    (b'{"id":"1"}', True),
    (b' {"id":"1","description":"a \\"quoted\\" [word], {x}"} \n', True),
    (b"{}", True),
    (b'{"odd":[1,{"_end":"1"}],"id":null}', True),
    (b"{'id':'1'}", False),
    (b'{"id":NaN}', False),
    (b'{"id":"1"} trailing', False),
    (b'{"id":"1"}{"id":"2"}', False),
    (b'{"id":"1"},{"id":"2"}', False),
    (b'{"id":"1"}]', False),
    (b'[{"id":"1"}]', False),
    (b'{"id":"1","description":"a "b" c"}', False),
    (b'{"id":"1","description":"cut', False),
    (b'{"id":"1","description":"\xff"}', False),
    (b'"text"', False),
    (b"1", False),
    (b"null", False),
    (b" ", False),
    (b"", False),
    (None, False),
]


def test_only_one_valid_json_object_is_decoded(spark):
    rows = [(b"k", v, "usa_cars", 0, i, START) for i, (v, _) in enumerate(PAYLOADS)]
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    want = [i for i, (_, good) in enumerate(PAYLOADS) if not good]
    assert sorted(r.offset for r in feeds.quarantine_bad_messages(messages).collect()) == want
    judged = feeds.judge_messages(messages)
    assert sorted(r.offset for r in judged.filter("bad").collect()) == want
    assert judged.filter("bad and (id is not null or url is not null)").count() == 0
    assert {r.offset for r in judged.filter("id = 1").collect()} == {0, 1}


def test_only_named_fields_are_parsed(ads, spark):
    rows = [(b"k", b'{"year":"2015","odometer":"5","url":"u"}', "usa_cars", 0, 0, START)]
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    narrow = feeds.decode_us_ads(messages, columns=["year", "odometer"])
    assert [tuple(r) for r in narrow.collect()] == [("2015", 5.0)]
    plan = narrow._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(year," in plan and "StructField(url," not in plan


def test_vins_by_state_and_repeats(spark):
    # Made-up ads: a valid VIN in two ads (one of them sent twice), another in one ad, and a wrong one.
    ads = spark.createDataFrame(
        [(1, "1M8GDM9AXKP042788", "ca"), (2, "1M8GDM9AXKP042788", "ny"), (2, "1M8GDM9AXKP042788", "ny"),
         (3, "11111111111111111", "ca"), (4, "11111111111111112", "ca"), (5, None, "ca")],
        "id long, vin string, state string")
    assert [tuple(r) for r in live.repeated_vins_in_feed(ads).collect()] == [("1M8GDM9AXKP042788", 2, 2)]
    assert sorted(map(tuple, live.vin_validity_by_state(ads).collect())) == [("ca", 4, 2, 0.5), ("ny", 2, 2, 1.0)]


def test_mileage_by_year_and_market(spark):
    # Made-up merged feed rows.
    merged = spark.createDataFrame(
        [("us", 2015, 10.0), ("us", 2015, 15.0), ("eu", 2015, None), ("eu", 2016, 7.0), ("us", None, 9.0)],
        "market string, year int, odometer double")
    assert [tuple(r) for r in live.mileage_by_year_and_market(merged).collect()] == [
        ("eu", 2016, 1, 7.0), ("eu", 2015, 1, None), ("us", 2015, 2, 13.0)]


def test_no_payload_passes_for_an_object_by_ending_itself(spark):
    """Made-up payloads that close the array and add an end mark of their own."""
    rows = [(None, v.encode(), "usa_cars", 0, k, START) for k, v in enumerate(
        ['{"VIN":"x"},{"_end":"1"}] junk', '{"VIN":"x"},{"_end":"1"}', '{"VIN":"x"}'])]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: (r.vin, r.bad) for r in feeds.decode_us_ads(messages, columns=["vin"], keep=("offset",), bad_as="bad").collect()}
    assert got == {0: (None, True), 1: (None, True), 2: ("x", False)}
