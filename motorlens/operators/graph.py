"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.session import ensure_checkpoint_dir

#: Rows of one node are dealt over this many join keys, so that a hub's links spread over several tasks.
SPREAD = 8


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node``, ``component``.

    Alternates two steps until the links stop changing: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Every
    step keeps the components and shortens paths, so long chains need a
    number of rounds that grows with the logarithm of their length, and the
    links end as one star per component. There is no limit on the rounds.
    Links with a NULL end and links of a node to itself are ignored; repeated
    links count once. An isolated node is not in the result. Every round is
    checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest(a, b), F.least(a, b)
    edges = _distinct(links.filter(F.col(a) != F.col(b)), high, low).checkpoint()
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _distinct(frame: DataFrame, high: Column, low: Column) -> DataFrame:
    return frame.select(high.alias("high"), low.alias("low")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """The number of links and a sum of their hashes; equal tables have equal ones."""
    mix = F.xxhash64("high", "low").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mix)).first())


def join_hot(rows: DataFrame, lookup: DataFrame, key: str, deal_by: str, how: str = "inner") -> DataFrame:
    """Join with a table of one row per key when a few keys may hold most rows.

    The rows of a key are dealt over ``SPREAD`` join keys by the column
    ``deal_by``, and the lookup row goes to each of them.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(deal_by), F.lit(SPREAD)).cast("int"))
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    pairs = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = pairs.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    larger = join_hot(pairs.filter(F.col("other") > F.col("node")), least, "node", "other")
    return larger.select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    pairs = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    moved = join_hot(pairs, least, "node", "other").filter(F.col("other") != F.col("least"))
    return moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
        least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    ).distinct()
