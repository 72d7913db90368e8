"""Exact duplicates between a delivery of documents and what is stored already.

What is stored is an immutable snapshot: the digest of every document, and a
static filter for each bucket of digests. The digests of a new delivery are
grouped among themselves and screened by the filters; only those that pass are
joined with the snapshot's digests. Texts of equal digest are then compared
byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.fuse import FuseFilter
from motorlens.llm.texts import id_and_text, stored
from motorlens.operators.graph import join_hot

#: A snapshot has this many buckets at least, and so many digests in one on average at most.
BUCKETS = 256
BUCKET_DIGESTS = 1 << 19
#: Up to so many digests, texts are looked for by a filter that every task holds (about 60 MB); beyond, by a join.
HELD_DIGESTS = 50_000_000


def sha256(text: Column) -> Column:
    """The digest by which texts meet."""
    return F.unhex(F.sha2(text, 256))


class Snapshot(NamedTuple):
    """Documents that no longer change, with their digests and filters."""

    texts: DataFrame
    digests: DataFrame
    filters: DataFrame
    buckets: int


def _digests(texts: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    return stored(texts.select("doc_id", digest(F.col("text")).alias("digest")), "digests")


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.count(F.lit(1)).alias("size"))


def _place(digest: str, buckets: int) -> tuple[Column, Column]:
    """A digest's bucket and its 64-bit key there."""
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int").alias("bucket"), F.xxhash64(F.lit(1), digest).alias("key")


def _keyed(digests: DataFrame, buckets: int) -> DataFrame:
    return digests.select("digest", *_place("digest", buckets))


def _keys(rows: pa.Table) -> np.ndarray:
    return rows["key"].to_numpy().view(np.uint64)


def _built(rows: pa.Table) -> pa.Table:
    made = FuseFilter.of(_keys(rows))
    return pa.table({"bucket": rows["bucket"][:1], **{k: pa.array([v], t) for (k, v), t in zip(
        made._asdict().items(), (pa.int32(), pa.int32(), pa.binary()))}})


def _filters(digests: DataFrame, buckets: int) -> DataFrame:
    return _keyed(digests, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(
        _built, "bucket int, seed int, segment int, slots binary")


def take_snapshot(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  digest: Callable[[Column], Column] = sha256) -> Snapshot:
    """Digest all documents and build the filters, each from one bucket of digests."""
    texts = id_and_text(docs, id_col, text_col)
    digests = _digests(texts, digest)
    buckets = max(BUCKETS, digests.count() // BUCKET_DIGESTS)
    return Snapshot(texts, digests, stored(_filters(digests.select("digest").distinct(), buckets), "filters"), buckets)


def _screened(rows: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows:
        return rows.select(["digest"]).slice(0, 0)
    held = FuseFilter(*(filters[k][0].as_py() for k in FuseFilter._fields))
    return rows.select(["digest"]).filter(pa.array(held.may_hold(_keys(rows))))


def screen(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The different digests that may be in the snapshot: all that are, and about one in 256 others.

    A delivery much larger than the snapshot has its buckets dealt over
    several tasks, each with a copy of the filter.
    """
    parts = 1 + digests.count() // (snapshot.buckets * BUCKET_DIGESTS)
    dealt = _keyed(digests, snapshot.buckets).withColumn("part", F.pmod("key", F.lit(parts)).cast("int"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(
        _screened, f"digest {digests.schema['digest'].dataType.simpleString()}")


def _with_digest_among(texts: DataFrame, digests: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The texts that have one of these digests, and perhaps a few others."""
    marked, n = texts.withColumn("digest", digest(F.col("text"))), digests.count()
    if n > HELD_DIGESTS:
        return join_hot(marked, digests, "digest", "doc_id")
    buckets = 1 + n // BUCKET_DIGESTS
    rows = _filters(digests, buckets).collect()
    held = texts.sparkSession.sparkContext.broadcast({r["bucket"]: FuseFilter(*(r[k] for k in FuseFilter._fields)) for r in rows})

    @F.pandas_udf("boolean")
    def among(bucket: pd.Series, key: pd.Series) -> pd.Series:
        found, keys = np.zeros(len(key), bool), key.to_numpy().view(np.uint64)
        for k in bucket.unique():
            if k in held.value:
                here = (bucket == k).to_numpy()
                found[here] = held.value[k].may_hold(keys[here])
        return pd.Series(found)

    return marked.filter(among(*_place("digest", buckets)))


def _equal_texts(texts: DataFrame, digests: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The texts of these digests, one row for each that differs in a byte. Copies are put together before they move on."""
    return _with_digest_among(texts, digests, digest).groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def exact_duplicates(delivery: DataFrame, snapshot: Snapshot, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document of the delivery and of the snapshot, which copies of each other they are.

    Returns ``doc_id``, ``keep_id`` (the largest id with the same text),
    ``group_size`` (rows with that text), ``kept`` (whether it is the one that
    stays) and ``digest``. Texts are equal when every byte is; a NULL text
    equals an empty one. Rows that repeat both id and text are one document
    and stay or go together. Rows without an id count in ``group_size``; they
    stay only if no row of their text has an id. Either table may be empty.
    """
    texts = id_and_text(delivery, id_col, text_col)
    digests = _digests(texts, digest)
    new = stored(_groups(digests), "delivered-digests")
    old = _groups(snapshot.digests)
    known = screen(new.select("digest"), snapshot).join(old, "digest").select("digest")
    several = new.filter("size > 1").select("digest").unionByName(old.filter("size > 1").select("digest"))
    suspects = stored(several.unionByName(known).distinct(), "suspects")

    both, marks = texts.unionByName(snapshot.texts), digests.unionByName(snapshot.digests)
    groups = stored(_equal_texts(both, suspects, digest).drop("text"), "equal-texts")
    mixed = stored(groups.groupBy("digest").count().filter("count > 1").select("digest"), "mixed-digests")
    if not mixed.isEmpty():  # different texts with one digest: their documents are told apart by the text
        apart = _with_digest_among(both, mixed, digest).join(mixed, "digest", "left_semi").join(_equal_texts(both, mixed, digest), ["digest", "text"]).drop("text")
        marks, groups = (t.join(mixed, "digest", "left_anti") for t in (marks, groups))
    found = marks.join(groups, "digest", "left").select(
        "digest", "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
    found = found if mixed.isEmpty() else found.unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
