"""Raw CSV export to messages, staging and CSV round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from motorlens.operators import cleaning, feeds
from motorlens.schemas import RAW_LISTING_COLUMNS
from motorlens.sources import files

WS = " \t\r\n\f\v"


def _fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line, newline="")))


def _expected(rows):
    rows = sorted(rows)
    header = [h.strip(WS) for h in _fields(rows[0][1])]
    out = {}
    for line_no, line in rows[1:]:
        f = _fields(line) if line else [""]
        if len(f) == len(header):
            out[line_no] = (f[0], {h: v.strip(WS) for h, v in zip(header, f)})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_a_plain_csv_reader(spark, tables_root, folder):
    path = os.path.join(tables_root, folder, "us_ad_csv.parquet")
    rows = [(r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    want = _expected(rows)
    accepted, rejected = feeds.replay_us_ads(spark.read.parquet(path))
    got = {r.line_no: (r.key, json.loads(r.value)) for r in accepted.collect()}
    assert got == want
    assert accepted.count() + rejected.count() == len(rows) - 1


def test_replay_edge_records(spark):
    # Made-up export lines: a quoted comma, a doubled quote, a quoted line break, a blank field,
    # outer spaces, one short record and one long record.
    lines = [
        (0, "id,name,note"),
        (1, '1,"a, b","say ""hi"""'),
        (2, '2,"line\r\nbreak",'),
        (3, ' 3 ,  padded  ,x'),
        (5, "4,short"),
        (9, "5,a,b,c"),
        (12, '"6",quoted key,"é ✓"'),
    ]
    accepted, rejected = feeds.replay_us_ads(spark.createDataFrame(lines, "line_no long, line string"))
    got = {r.line_no: (r.key, json.loads(r.value)) for r in accepted.collect()}
    assert got == {
        1: ("1", {"id": "1", "name": "a, b", "note": 'say "hi"'}),
        2: ("2", {"id": "2", "name": "line\r\nbreak", "note": ""}),
        3: (" 3 ", {"id": "3", "name": "padded", "note": "x"}),
        12: ("6", {"id": "6", "name": "quoted key", "note": "é ✓"}),
    }
    assert sorted(r.line_no for r in rejected.collect()) == [5, 9]


def test_stage_skips_complete_and_redoes_partial(spark, tables_root, tmp_path):
    raw = os.path.join(tables_root, "odd", "dealer_listings.parquet")
    staged = str(tmp_path / "staged")
    first = files.stage_listings(spark, raw, staged, raw_format="parquet")
    n = first.count()
    assert n == pq.read_metadata(raw).num_rows
    marker = os.path.join(staged, "_SUCCESS")
    stamp = os.path.getmtime(marker)
    files.stage_listings(spark, raw, staged, raw_format="parquet").count()
    assert os.path.getmtime(marker) == stamp  # skipped
    os.remove(marker)  # an interrupted write leaves no marker
    again = files.stage_listings(spark, raw, staged, raw_format="parquet")
    assert again.count() == n and os.path.exists(marker)


def test_stage_from_headed_csv(spark, tables_root, tmp_path):
    raw = os.path.join(tables_root, "odd", "dealer_listings.parquet")
    csv_dir = str(tmp_path / "raw_csv")
    files.write_table(spark.read.parquet(raw), csv_dir, "csv")
    staged = files.stage_listings(spark, csv_dir, str(tmp_path / "staged"))
    want = cleaning.clean_listings(spark.read.parquet(raw))
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up listing rows whose text holds commas, quotes, line breaks, outer spaces and non-ASCII.
    rows = [
        ("v1", "2020-01-02", None, 1.5, 2.25e7, None, True, ' Ford , "the" ', "Mod\nel", 2019, None, "d,1"),
        ("v2", None, "2021-07-31", None, 0.1, 3.0, None, "Škoda ", "", None, 5, None),
    ]
    df = spark.createDataFrame(rows, "vin string, a string, b string, msrp double, ask_price double, mileage double, "
                                     "is_new boolean, brand string, model string, model_year int, seats int, dealer_id string")
    df = df.select("vin", F.col("a").cast("date").alias("first_seen"), F.col("b").cast("date").alias("last_seen"),
                   *df.columns[3:])
    folder = str(tmp_path / "rt")
    files.csv_round_trip(spark, df, folder)
    back = files.csv_round_trip(spark, df, folder)  # a second write replaces the first
    got = sorted(map(tuple, back.collect()))
    want = sorted(map(tuple, df.collect()))
    # An empty text value may come back as NULL; nothing else may change.
    want = [tuple(None if v == "" else v for v in r) for r in want]
    got = [tuple(None if v == "" else v for v in r) for r in got]
    assert got == want


def test_csv_file_to_messages(spark, tmp_path):
    # A made-up CRLF export: a quoted comma, a doubled quote, a quoted line break, a blank field,
    # outer spaces and one short record.
    text = ('id,name,note\r\n'
            '1,"a, b","say ""hi"""\r\n'
            '2,"line\r\nbreak",\r\n'
            ' 3 ,  padded  ,x\r\n'
            '4,short\r\n'
            '5,é ✓,z\r\n')
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode("utf-8"))
    accepted, rejected = files.csv_to_messages(spark, str(path))
    got = sorted((r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in accepted.collect())
    want = sorted((k, json.dumps(v, sort_keys=True)) for k, v in [
        ("1", {"id": "1", "name": "a, b", "note": 'say "hi"'}),
        # Spark's CSV reader turns a quoted CR LF into LF; the line-table replay keeps it.
        ("2", {"id": "2", "name": "line\nbreak", "note": ""}),
        (" 3 ", {"id": "3", "name": "padded", "note": "x"}),
        ("5", {"id": "5", "name": "é ✓", "note": "z"}),
    ])
    assert got == want
    assert [r.record.strip() for r in rejected.collect()] == ["4,short"]


def test_staging_with_quarantine_equals_separate_steps(spark, tables_root, tmp_path):
    raw_path = os.path.join(tables_root, "odd", "dealer_listings.parquet")
    raw = spark.read.parquet(raw_path)
    staged_path, held_path = str(tmp_path / "staged"), str(tmp_path / "quarantine")

    def stage():
        return files.stage_listings(spark, raw_path, staged_path, raw_format="parquet", quarantine=held_path)

    stage()
    written = spark.read.parquet(staged_path)
    want = cleaning.clean_listings(raw)
    assert written.columns == want.columns
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    want = cleaning.quarantine_bad_listings(raw)
    os.remove(os.path.join(held_path, "_SUCCESS"))  # an interrupted quarantine write leaves no marker
    stamp = os.path.getmtime(os.path.join(staged_path, "_SUCCESS"))
    stage()
    assert os.path.getmtime(os.path.join(staged_path, "_SUCCESS")) == stamp
    held = spark.read.parquet(held_path)
    assert os.path.exists(os.path.join(held_path, "_SUCCESS")) and held.columns == want.columns
    assert sorted(map(tuple, held.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_staging_keeps_rows_with_quoted_line_breaks(spark, tmp_path):
    # Made-up export of two listings, the first with a line break in its colour.
    header = ",".join(RAW_LISTING_COLUMNS)
    rows = ['v1,s,2020-01-01,2020-01-09,100,90,5,false,"red\nblue",Ford,Focus,d1,2015,5,a,b,4',
            "v2,s,2020-01-02,2020-01-03,100,80,5,false,red,Ford,Focus,d1,2016,5,a,b,4"]
    path = tmp_path / "raw.csv"
    path.write_text("\n".join([header, *rows]) + "\n")
    staged = files.stage_listings(spark, str(path), str(tmp_path / "staged"), multi_line=True)
    assert sorted((r.vin, r.model_year, r.seats) for r in staged.collect()) == [("v1", 2015, 5), ("v2", 2016, 5)]


def test_inferred_types_of_a_staged_csv(spark, tmp_path):
    # Made-up staged rows: every column holds text that names its type.
    path = tmp_path / "staged.csv"
    path.write_text("vin,first_seen,ask_price,is_new,model_year\nv1,2020-01-02,99.5,true,2019\nv2,,1.0,false,\n")
    got = files.read_csv_inferred(spark, str(path))
    assert [t for _, t in got.dtypes] == ["string", "date", "double", "boolean", "int"]
    assert sorted(map(tuple, got.collect())) == [("v1", dt.date(2020, 1, 2), 99.5, True, 2019), ("v2", None, 1.0, False, None)]
