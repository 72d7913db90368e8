"""Vehicle counts from stored summaries, and volume forecasts, on made-up listings."""

from __future__ import annotations

import datetime as dt
import random

from motorlens.operators.forecasts import brand_volume_forecast
from motorlens.sources.day_summaries import DaySummaries

JULY = dt.date(2020, 7, 1)


def test_vehicles_of_any_period(spark, tmp_path):
    rng = random.Random(5)
    days = [dt.date(2019, 1, 5) + dt.timedelta(11 * k) for k in range(40) if k not in (8, 9, 10)]
    rows = [(rng.choice([None, "", "placeholder", *(f"car{rng.randint(1, 3000)}" for _ in range(40))]), rng.choice([None, *days]))
            for _ in range(6000)]
    table = lambda part: spark.createDataFrame(part, "vin string, first_seen date")
    store = DaySummaries(spark, str(tmp_path / "days"))
    for part in (rows[:4000], rows[4000:], rows[:500]):  # the last one is an addition that is repeated
        store.add(table(part))

    def close(got, first, last):
        exact = len({v for v, d in rows if v is not None and d and first <= d <= last})
        return abs(got - exact) <= max(2, 0.05 * exact)

    got = store.vehicles_by_months().collect()
    months = sorted({d.replace(day=1) for d in days})
    assert sorted((r[0], r[1]) for r in got) == [(a, b) for a in months for b in months if a <= b]
    assert all(close(r[2], r[0], (r[1] + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)) for r in got)
    assert close(store.vehicles_between(days[3], days[9]), days[3], days[9])
    assert store.vehicles_between(dt.date(2000, 1, 1), dt.date(2000, 2, 1)) == 0


def test_unknown_vins_alone_count_as_no_vehicle(spark, tmp_path):
    store = DaySummaries(spark, str(tmp_path / "days"))
    store.add(spark.createDataFrame([(None, JULY)], "vin string, first_seen date"))
    assert [tuple(r) for r in store.vehicles_by_months().collect()] == [(JULY, JULY, 0)]


def _month(k):
    return dt.date(2020 + (6 + k) // 12, (6 + k) % 12 + 1, 1)


def test_forecast_follows_a_steady_trend(spark):
    rng, rows = random.Random(6), []
    for brand, size in (("a", 300), ("b", 60), (None, 20), ("c", 5)):
        for k in range(-30, 12):
            rows += [(brand, _month(k))] * round(rng.gauss(size * (1 + k / 60), size ** 0.5))
    rows += [("new", _month(3)), ("gone", _month(-20)), ("late", _month(-1)), ("a", None)]
    table = spark.createDataFrame(rows, "brand string, first_seen date")
    got = {(r.brand, r.month): (r.ads, r.predicted_ads) for r in brand_volume_forecast(table).collect()}
    assert set(got) == {(b, _month(k)) for b in ("a", "b", None, "c", "late") for k in range(12)}
    assert all(ads == rows.count(key) and 0 <= guess < 1e6 for key, (ads, guess) in got.items())
    year_before = lambda month: month.replace(year=month.year - 1)
    repeated = sum(abs(rows.count((b, year_before(m))) - ads) for (b, m), (ads, _) in got.items())
    assert sum(abs(guess - ads) for ads, guess in got.values()) <= 0.85 * repeated
    # What came after the cutoff doesn't matter to the forecast.
    past = brand_volume_forecast(table.filter("first_seen < '2020-07-01'")).collect()
    assert all(abs(r.predicted_ads - got[r.brand, r.month][1]) < 1e-9 and r.ads == 0 for r in past)


def test_forecast_without_history(spark):
    empty = spark.createDataFrame([], "brand string, first_seen date")
    assert brand_volume_forecast(empty).count() == 0
    one = brand_volume_forecast(spark.createDataFrame([("a", _month(-2))] * 24, "brand string, first_seen date")).collect()
    assert len(one) == 12 and abs(sum(r.predicted_ads for r in one) - 24) < 1e-9
