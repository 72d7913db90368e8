"""File sources and sinks: raw and staged listings, CSV, Parquet, quarantine.

Paths are whatever Hadoop understands (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.operators.cleaning import clean_listings, quarantine_bad_listings
from motorlens.schemas import CLEAN_LISTING_SCHEMA

# Text written and read back unchanged: keep outer spaces, quote with doubled quotes,
# and allow quoted line breaks.
_CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
_CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """A headed CSV with every column as text, columns named by the header.

    ``multi_line`` allows quoted line breaks, but then each file is read
    whole by one task; leave it off for large exports without them, and
    stage them to Parquet once (see ``stage_listings``).
    """
    return spark.read.options(**{**_CSV_READ, "sep": sep, "multiLine": str(multi_line).lower()}).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A headed CSV with column types inferred by the reader (an extra pass over the data)."""
    return spark.read.options(**{**_CSV_READ, "sep": sep, "inferSchema": "true"}).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the folder at ``path`` with ``df`` as Parquet or headed CSV.

    Spark writes a ``_SUCCESS`` marker only after every task has committed.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**_CSV_WRITE).csv(path)
    else:
        writer.format(fmt).save(path)


def read_typed_csv(spark: SparkSession, path: str, schema=CLEAN_LISTING_SCHEMA) -> DataFrame:
    """A headed CSV read as text, matched to ``schema`` by header name, then cast.

    Reading as text first binds columns by name rather than by position.
    Dates and doubles written by Spark cast back exactly.
    """
    text = read_csv(spark, path, multi_line=True)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, wherever Hadoop finds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which may be a pattern, leads to any folder, wherever Hadoop finds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(found.isDirectory() for found in fs.globStatus(hadoop_path) or [])


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_raw_listings(spark: SparkSession, raw: str, raw_format: str = "csv", multi_line: bool = False) -> DataFrame:
    """Raw dealer listings with every column as text, named by the header."""
    if raw_format == "csv":
        return read_csv(spark, raw, multi_line=multi_line)
    df = spark.read.format(raw_format).load(raw)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def stage_listings(
    spark: SparkSession,
    raw: str,
    staged: str,
    refresh: bool = False,
    raw_format: str = "csv",
    staged_format: str = "parquet",
    quarantine: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Clean raw listings once into the staged zone and return the staged table.

    When ``staged`` already holds a complete write and ``refresh`` is off,
    nothing is recomputed. A partial write (no ``_SUCCESS`` marker) is
    redone, replacing whatever is there. With ``quarantine``, raw rows
    holding unreadable values are also written there, under the same rule
    and on their own: a run that finds only one of the two folders complete
    writes the other. The staged table keeps every row.

    ``multi_line`` allows line breaks inside quoted fields of a raw CSV.
    """
    raw_rows = read_raw_listings(spark, raw, raw_format, multi_line)
    if refresh or not is_complete(spark, staged):
        # Sorting each file by first-seen date (no shuffle) keeps row-group date ranges narrow,
        # so date filters skip row groups when the staged table is read.
        write_table(clean_listings(raw_rows).sortWithinPartitions("first_seen"), staged, staged_format)
    if quarantine and (refresh or not is_complete(spark, quarantine)):
        write_table(quarantine_bad_listings(raw_rows), quarantine)
    return read_staged(spark, staged, staged_format)


def read_staged(spark: SparkSession, staged: str, staged_format: str = "parquet") -> DataFrame:
    """The staged clean listings, typed."""
    if staged_format == "csv":
        return read_typed_csv(spark, staged)
    return spark.read.schema(CLEAN_LISTING_SCHEMA).format(staged_format).load(staged)


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as headed CSV to ``folder`` (replacing it) and read it back typed by name."""
    write_table(df, folder, "csv")
    return read_typed_csv(spark, folder, df.schema)


def csv_to_messages(spark: SparkSession, path: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Keyed JSON messages from a raw headed CSV export file.

    Returns ``(accepted, rejected)``. Each record with exactly as many fields
    as the header becomes ``key`` (its first field) and ``value``, a JSON
    object of the header names mapped to the field texts with outer white
    space removed (empty fields as empty strings). Records with another field
    count are rejected with their first field and raw text. Quoted fields may hold commas,
    doubled quotes and line breaks (the reader turns a quoted CR LF into
    LF), so each file is read by one task; for large exports keep one record
    per row and use ``feeds.replay_us_ads``, which keeps every byte.
    """
    header = read_csv(spark, path, sep).columns
    schema = ", ".join(f"`{h}` string" for h in header) + ", _corrupt_record string"
    records = (
        spark.read.options(**{**_CSV_READ, "sep": sep, "mode": "PERMISSIVE",
                              "columnNameOfCorruptRecord": "_corrupt_record"})
        .schema(schema).csv(path)
    )
    good = records.filter(F.col("_corrupt_record").isNull())
    payload = F.to_json(F.struct(*[
        F.coalesce(F.regexp_replace(F.col(f"`{h}`"), r"^\s+|\s+$", ""), F.lit("")).alias(h.strip()) for h in header
    ]))
    accepted = good.select(F.coalesce(F.col(f"`{header[0]}`"), F.lit("")).alias("key"), payload.alias("value"))
    rejected = records.filter(F.col("_corrupt_record").isNotNull()).select(
        F.col(f"`{header[0]}`").alias("key"), F.col("_corrupt_record").alias("record"))
    return accepted, rejected
