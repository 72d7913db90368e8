"""Classified-ad message feeds: decoding, validation, merging, quarantine,
re-send removal, and turning a raw CSV export into keyed JSON messages.

Every function accepts a static or a streaming DataFrame with the message
envelope columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``) unless it says otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.functions.messages import bytes_as_text
from motorlens.functions.parsing import blank_to_null, to_date_prefix, to_double, to_int, to_long_strict
from motorlens.functions.vin import VIN_LETTER_VALUES, VIN_LETTERS, VIN_SHAPE, VIN_WEIGHTS, vin_is_valid
from motorlens.operators.cleaning import sql_double, sql_int
from motorlens.schemas import text_struct

US_AD_COLUMNS = [
    "id", "url", "price", "year", "manufacturer", "model", "condition", "fuel", "odometer", "title_status",
    "transmission", "vin", "drive", "size", "type", "state", "posting_date", "timestamp",
]
# The ad columns that ``merge_feeds`` reads.
MERGED_US_COLUMNS = ["timestamp", "year", "odometer", "vin", "state", "manufacturer"]

_US_AD_READERS = {"id": to_long_strict, "price": to_double, "odometer": to_double, "posting_date": to_date_prefix}


# Closes the array that a payload is read in (see ``_parsed``).
_END = "_end"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(text: Column, fields, mark: str) -> Column:
    """The payload as the first of two array elements, the second holding an end mark.

    The JSON reader stops after the first complete value, so text behind an
    object would go unnoticed. Read as an array that ends with a mark of our
    own, one valid object gives exactly two elements and anything else does
    not. Fields that are not named are skipped, not built. The mark is made
    anew for each query, so no payload can contain it.
    """
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"{mark}"}}]'))
    return F.from_json(closed, T.ArrayType(text_struct([*fields, _END])), _STRICT_JSON)


def _parse_once(messages: DataFrame, fields, keep: tuple[str, ...]) -> DataFrame:
    """``p`` (the parsed payload), ``good``, ``timestamp`` and ``keep`` columns.

    ``good`` is true for valid UTF-8 that is one JSON object, else false.
    The parse sits inside a generator, which filters cannot be pushed
    through. Without it Catalyst would substitute the parse into every
    reference of a filter on a decoded field (a VIN check has dozens), and
    each message would be parsed that many times.
    """
    text = F.col("value").cast("string")
    others = [c for c in keep if c != "timestamp"]
    mark = uuid.uuid4().hex
    row = F.struct(_parsed(text, fields, mark).alias("_items"), F.is_valid_utf8(text).alias("_utf8"), "timestamp", *others)
    first, last = F.get("_items", F.lit(0)), F.get("_items", F.lit(1))
    good = F.col("_utf8") & (F.size("_items") == 2) & first.isNotNull() & (last[_END] == mark)
    return messages.select(F.inline(F.array(row))).select(
        first.alias("p"), F.coalesce(good, F.lit(False)).alias("good"), "timestamp", *others)


def decode_us_ads(messages: DataFrame, blank_as_null: bool = False, keep: tuple[str, ...] = (),
                  columns: Sequence[str] = US_AD_COLUMNS, bad_as: str | None = None) -> DataFrame:
    """Typed US ad rows with record time; unparseable payloads give empty rows.

    Field names match case-sensitively (the wire name ``VIN`` becomes
    ``vin``). ``year`` stays text. With ``blank_as_null`` empty text fields
    become NULL. Envelope columns named in ``keep`` are carried along.

    Only the fields behind ``columns`` are parsed, so name the ones an
    analysis needs. ``bad_as`` adds a column of that name, true for payloads
    that are not one valid JSON object.
    """
    wire = {"vin": "VIN"}
    p = _parse_once(messages, [wire.get(c, c) for c in columns if c != "timestamp"], keep)

    def typed(name: str) -> Column:
        if name == "timestamp":
            return F.col(name)
        field = F.when(F.col("good"), F.col("p")[wire.get(name, name)])
        if name in _US_AD_READERS:
            return _US_AD_READERS[name](field).alias(name)
        return (blank_to_null(field) if blank_as_null else field).alias(name)

    verdict = [(~F.col("good")).alias(bad_as)] if bad_as else []
    return p.select(*[typed(c) for c in columns], *keep, *verdict)


def decode_eu_ads(messages: DataFrame) -> DataFrame:
    """European ads: mileage and year text, plus integer copies as ``odometer`` and ``year``."""
    p = _parse_once(messages, ["mileage", "manufacture_year"], ())
    mileage = F.when(F.col("good"), F.col("p.mileage"))
    year = F.when(F.col("good"), F.col("p.manufacture_year"))
    return p.select(
        mileage.alias("mileage"),
        year.alias("manufacture_year"),
        F.col("timestamp"),
        to_int(mileage).alias("odometer"),
        to_int(year).alias("year"),
    )


def validate_vins(ads: DataFrame) -> DataFrame:
    """The decoded VIN and its check-digit verdict, one row per ad."""
    return ads.select("vin", vin_is_valid("vin").alias("is_vin_valid"))


def merge_feeds(us_ads: DataFrame, eu_ads: DataFrame, eu_odometer_factor: float = 1.0) -> DataFrame:
    """US and European ads in one feed with a market label.

    ``year`` is an integer on both sides; the EU odometer is scaled by
    ``eu_odometer_factor``. Works on streams, where it is a union.
    """
    us = us_ads.select(
        F.lit("us").alias("market"),
        "timestamp",
        to_int(F.col("year")).alias("year"),
        F.col("odometer").cast("double").alias("odometer"),
        "vin",
        "state",
        "manufacturer",
    )
    eu = eu_ads.select(
        F.lit("eu").alias("market"),
        "timestamp",
        F.col("year").cast("int").alias("year"),
        (F.col("odometer").cast("double") * F.lit(float(eu_odometer_factor))).alias("odometer"),
        F.lit(None).cast("string").alias("vin"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("manufacturer"),
    )
    return us.unionByName(eu)


def judge_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded as a US ad from one parse, with the envelope and
    ``bad``. ``key`` and ``value`` are kept only for bad messages."""
    judged = decode_us_ads(messages, keep=("key", "value", "topic", "partition", "offset"), bad_as="bad")
    return judged.withColumns({c: F.when(F.col("bad"), F.col(c)) for c in ("key", "value")})


def bad_messages(judged: DataFrame) -> DataFrame:
    """The bad ones among ``judge_messages`` rows: where they came from, key and payload text."""
    return judged.filter("bad").select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        bytes_as_text("key").alias("key_text"),
        bytes_as_text("value").alias("value_text"),
    )


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be parsed, with where they came from."""
    return bad_messages(decode_us_ads(messages, columns=["timestamp"], bad_as="bad",
                                      keep=("key", "value", "topic", "partition", "offset")))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One message per set of byte-identical (key, value) copies.

    The kept copy has the earliest timestamp, then the smallest partition
    and offset. This is an aggregation whose per-key state is the minimum so
    far, so the answer is exact however late a copy arrives; copies are
    combined map-side before the shuffle.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (
        messages.groupBy("key", "value").agg(first)
        .select("key", "value", "first.timestamp", "first.partition", "first.offset")
    )


def dedupe_ad_stream(messages: DataFrame) -> DataFrame:
    """Decoded US ads with producer re-sends removed, plus partition and offset."""
    return decode_us_ads(dedupe_messages(messages), keep=("partition", "offset"))


# One CSV field behind its comma (the line gets one in front, so that an empty
# first field counts): a double-quoted field (quotes doubled inside, optional outer
# white space) that ends at a comma or the end, or else any run of non-commas.
# The quoted body is written as an unrolled loop so that long texts do not
# make the regex engine recurse once per character.
_CSV_FIELD = r',(\s*"[^"]*+(?:""[^"]*+)*+"\s*(?=,|\z)|[^,]*+)'
_QUOTED = r'(?s)^\s*"(.*)"\s*$'


def split_csv_record(line) -> Column:
    """The fields of one CSV record as an array of strings, quotes undone."""
    col = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.rlike(_QUOTED), F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def csv_lines_to_messages(lines: DataFrame, header: list[str]) -> tuple[DataFrame, DataFrame]:
    """Turn raw CSV records into keyed JSON messages.

    ``lines`` has ``line_no`` and ``line`` (one record each, without the
    header). Returns ``(accepted, rejected)``: accepted records have exactly
    as many fields as ``header`` and become ``line_no, key, value``, with the
    key the first field and the value a JSON object of the header names
    mapped to outer-white-space-trimmed field text. Rejected records keep
    ``line_no``, ``line`` and their field count.
    """
    fields = lines.select("line_no", "line", split_csv_record("line").alias("fields"))
    fits = F.size("fields") == len(header)
    payload = F.to_json(F.struct(*[
        F.coalesce(_strip_ws(F.col("fields")[i]), F.lit("")).alias(name) for i, name in enumerate(header)
    ]))
    accepted = fields.filter(fits).select("line_no", F.col("fields")[0].alias("key"), payload.alias("value"))
    rejected = fields.filter(~fits).select("line_no", "line", F.size("fields").alias("fields_found"))
    return accepted, rejected


def with_line_header(accepted: DataFrame) -> DataFrame:
    """Replayed records as topic messages: ``key``, ``value`` and a ``line_no`` header."""
    header = F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value"))
    return accepted.select("key", "value", F.array(header).alias("headers"))


def read_line_header(messages: DataFrame) -> DataFrame:
    """``line_no``, ``key`` and ``value`` of messages sent by ``with_line_header``."""
    sent = F.filter("headers", lambda h: h["key"] == "line_no")[0]["value"]
    return messages.select(sent.cast("string").cast("long").alias("line_no"),
                           F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def replay_us_ads(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed JSON messages from a raw US ad export of ``line_no, line`` rows.

    The line with the smallest ``line_no`` is the header; only that one row
    is brought to the driver, to name the JSON members.
    """
    head = export.orderBy("line_no").select("line_no", "line").first()
    if head is None:
        empty = export.limit(0)
        return empty.select("line_no", F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")), empty
    header_row = export.sparkSession.createDataFrame([(head["line"],)], "line string")
    header = [r[0] for r in header_row.select(F.explode(split_csv_record("line"))).collect()]
    header = [h.strip() for h in header]
    body = export.filter(F.col("line_no") != F.lit(head["line_no"]))
    return csv_lines_to_messages(body, header)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the feed rules over the raw message tables, used by the tests.

def _sql_text(table: str) -> str:
    """Messages with ``j``, the payload text when it is one valid JSON object, else NULL."""
    return (
        f"(SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j "
        f"FROM (SELECT *, try(decode(value)) AS t FROM {table}))"
    )


def _sql_field(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


def _sql_decoded_us(source: str, blank_as_null: bool = False, keep: tuple[str, ...] = ()) -> str:
    def text(name: str, wire: str | None = None) -> str:
        f = _sql_field(wire or name)
        return f"NULLIF({f}, '')" if blank_as_null else f

    id_text = _sql_field("id")
    cols = {
        "id": f"CASE WHEN regexp_full_match({id_text}, '[+-]?[0-9]+') THEN try_cast({id_text} AS BIGINT) END",
        "price": sql_double(_sql_field("price")),
        "odometer": sql_double(_sql_field("odometer")),
        "posting_date": (f"CASE WHEN regexp_matches({_sql_field('posting_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                         f"THEN CAST(try_strptime(substr({_sql_field('posting_date')}, 1, 10), '%Y-%m-%d') AS DATE) END"),
        "timestamp": "timestamp",
        "vin": text("vin", "VIN"),
    }
    select = ", ".join(f"{cols.get(c, text(c))} AS \"{c}\"" for c in US_AD_COLUMNS)
    extra = "".join(f", \"{c}\"" for c in keep)
    return f"SELECT {select}{extra} FROM {_sql_text(source)}"


DECODE_US_ADS_SQL = _sql_decoded_us("us_ad_feed")
#: With the message's place in the topic.
DECODE_US_ADS_FROM_MESSAGES_SQL = _sql_decoded_us("us_ad_feed", keep=("partition", "offset"))
DECODE_US_ADS_WITH_BAD_SQL = _sql_decoded_us("us_ad_feed").replace(" FROM (SELECT *, CASE", ", j IS NULL AS bad FROM (SELECT *, CASE", 1)
DECODE_US_ADS_BLANK_AS_NULL_SQL = _sql_decoded_us("us_ad_feed", blank_as_null=True)


def _sql_decoded_eu(source: str) -> str:
    return (
        f"SELECT {_sql_field('mileage')} AS mileage, {_sql_field('manufacture_year')} AS manufacture_year, "
        f"timestamp, {sql_int(_sql_field('mileage'))} AS odometer, {sql_int(_sql_field('manufacture_year'))} AS year "
        f"FROM {_sql_text(source)}"
    )


DECODE_EU_ADS_SQL = _sql_decoded_eu("eu_ad_feed")


def sql_vin_is_valid(vin: str) -> str:
    """DuckDB statement of the VIN check-digit rule."""
    digits = f"translate(upper({vin}), '{VIN_LETTERS}', '{VIN_LETTER_VALUES}')"
    total = " + ".join(f"(ascii(substr({digits}, {i + 1}, 1)) - 48) * {w}" for i, w in enumerate(VIN_WEIGHTS) if w)
    rem = f"(({total}) % 11)"
    return (f"coalesce(CASE WHEN regexp_matches({vin}, '{VIN_SHAPE}') THEN (CASE WHEN {rem} = 10 THEN 'X' "
            f"ELSE CAST({rem} AS VARCHAR) END) = substr({vin}, 9, 1) END, false)")


VALIDATE_VINS_SQL = f"SELECT vin, {sql_vin_is_valid('vin')} AS is_vin_valid FROM ({DECODE_US_ADS_SQL})"

MERGE_FEEDS_SQL = (
    f"SELECT 'us' AS market, timestamp, {{year}} AS year, odometer, vin, state, manufacturer FROM ({DECODE_US_ADS_SQL}) "
    f"UNION ALL SELECT 'eu' AS market, timestamp, year, CAST(odometer AS DOUBLE) AS odometer, NULL AS vin, "
    f"NULL AS state, NULL AS manufacturer FROM ({DECODE_EU_ADS_SQL})"
)


def _fill_merge() -> str:
    return MERGE_FEEDS_SQL.replace("{year}", sql_int("year"))


MERGE_FEEDS_SQL = _fill_merge()

QUARANTINE_BAD_MESSAGES_SQL = (
    "SELECT topic, \"partition\", \"offset\", timestamp, try(decode(key)) AS key_text, t AS value_text "
    f"FROM {_sql_text('us_ad_feed')} WHERE j IS NULL"
)

DEDUPE_AD_STREAM_SQL = _sql_decoded_us(
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY timestamp, \"partition\", "
    "\"offset\") AS _first FROM us_ad_feed) WHERE _first = 1)",
    keep=("partition", "offset"),
)
