"""Typing of raw listing and births rows, and data-quality views of the raw text.

Cleaning is one narrow projection: no row is dropped and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.parsing import DECIMAL_LITERAL, is_blank, read_as, to_double, to_int
from motorlens.schemas import LISTING_FIELD_KINDS, LISTING_FIELDS, RAW_LISTING_COLUMNS


def clean_listings(raw: DataFrame) -> DataFrame:
    """Twelve typed listing columns from raw all-text rows, selected by name.

    Unreadable values become NULL; text columns are copied unchanged.
    """
    return raw.select(*[
        read_as(LISTING_FIELD_KINDS.get(src, "text"), F.col(src)).alias(dst)
        for src, dst in LISTING_FIELDS
    ])


def clean_births(raw: DataFrame) -> DataFrame:
    """Integer ``year`` and double ``births`` per raw births row; repeats kept."""
    return raw.select(
        to_int(F.col("Year")).alias("year"),
        to_double(F.col("NumOfChildren")).alias("births"),
    )


def _bad_field(name: str):
    """Present (not NULL, not blank) yet unreadable by the cleaning rules.

    The reader comes first, so that it is always evaluated and Spark can
    share it with the clean column computed in the same projection.
    """
    raw = F.col(name)
    return read_as(LISTING_FIELD_KINDS[name], raw).isNull() & ~is_blank(raw)


def _names_where(tests):
    """The names whose test holds, in order; one-element arrays are concatenated, which stays in
    generated code (a lambda filter would not)."""
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(test, F.array(F.lit(name))).otherwise(none) for name, test in tests])


def bad_columns():
    """The raw names of a row's present but unreadable typed fields, in table column order."""
    typed = [c for c in RAW_LISTING_COLUMNS if c in LISTING_FIELD_KINDS]
    return _names_where([(c, _bad_field(c)) for c in typed])


def quarantine_bad_listings(raw: DataFrame) -> DataFrame:
    """Raw rows holding at least one present but unreadable typed field.

    All raw columns are kept, plus ``bad_columns``: the raw names of the bad
    fields in table column order. Rows that only miss values are not bad.
    """
    return (
        raw.select(*RAW_LISTING_COLUMNS, bad_columns().alias("bad_columns"))
        .filter(F.size("bad_columns") > 0)
    )


def listing_field_quality(raw: DataFrame) -> DataFrame:
    """Per typed raw field: all rows, missing values and unreadable values.

    One scan and one global aggregation; the eight result rows are produced by
    unpivoting the single aggregated row.
    """
    typed = [c for c in RAW_LISTING_COLUMNS if c in LISTING_FIELD_KINDS]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in typed:
        aggs.append(F.count_if(is_blank(F.col(c))).alias(f"missing__{c}"))
        aggs.append(F.count_if(_bad_field(c)).alias(f"unreadable__{c}"))
    totals = raw.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"missing__{c}").alias("missing"),
            F.col(f"unreadable__{c}").alias("unreadable"),
        )
        for c in typed
    ])
    return (
        totals.select("rows", F.inline(entries))
        .select("column_name", "rows", "missing", "unreadable")
    )


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the same rules, used by the tests to check the Spark
# plans. They run over the raw tables registered as views under their names.

def sql_decimal(x: str) -> str:
    """DuckDB: raw double of a decimal literal, outer spaces ignored."""
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{DECIMAL_LITERAL}') "
            f"THEN try_cast(trim({x}, ' ') AS DOUBLE) END)")


def sql_double(x: str) -> str:
    d = sql_decimal(x)
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def sql_int(x: str) -> str:
    d = sql_decimal(x)
    return f"(CASE WHEN {d} > -2147483649.0 AND {d} < 2147483648.0 THEN CAST(trunc({d}) AS INTEGER) END)"


def sql_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def sql_bool(x: str) -> str:
    return f"(CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def sql_read_as(kind: str, x: str) -> str:
    return {"date": sql_date, "double": sql_double, "int": sql_int, "boolean": sql_bool}.get(kind, lambda v: v)(x)


def sql_blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


CLEAN_LISTINGS_SQL = "SELECT " + ", ".join(
    f"{sql_read_as(LISTING_FIELD_KINDS.get(src, 'text'), chr(34) + src + chr(34))} AS {dst}"
    for src, dst in LISTING_FIELDS
) + " FROM dealer_listings"

CLEAN_BIRTHS_SQL = (
    f"SELECT {sql_int('\"Year\"')} AS year, {sql_double('\"NumOfChildren\"')} AS births FROM birth_counts"
)


def _sql_bad(name: str) -> str:
    q = f'"{name}"'
    return f"(NOT {sql_blank(q)} AND {sql_read_as(LISTING_FIELD_KINDS[name], q)} IS NULL)"


_TYPED_RAW = [c for c in RAW_LISTING_COLUMNS if c in LISTING_FIELD_KINDS]

QUARANTINE_BAD_LISTINGS_SQL = (
    "SELECT * FROM (SELECT " + ", ".join(f'"{c}"' for c in RAW_LISTING_COLUMNS) + ", list_filter(["
    + ", ".join(f"CASE WHEN {_sql_bad(c)} THEN '{c}' END" for c in _TYPED_RAW)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM dealer_listings) WHERE len(bad_columns) > 0"
)

LISTING_FIELD_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {sql_blank(chr(34) + c + chr(34))}) AS missing, "
    f"count(*) FILTER (WHERE {_sql_bad(c)}) AS unreadable FROM dealer_listings"
    for c in _TYPED_RAW
)
