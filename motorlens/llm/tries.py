"""The trie of conversation openings: which turns do several conversations begin with, and what does sharing them save?

Conversations are sorted by their turns and dealt over shards. Each shard keeps
its part of the trie as balanced parentheses and reads every node's figures
from running totals between the node's two parentheses. Only the first and the
last conversation of a shard can have nodes in common with another one; these
nodes are put together afterwards.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.parentheses import Parentheses, range_least, range_sums
from motorlens.llm.texts import stored

#: Different conversations in a shard, at most about so many.
SHARD = 100_000
#: Ids are written out in blocks of this width before they are hashed.
ID_BLOCK = 4096
_PATH = "array<struct<a: bigint, b: bigint, words: bigint>>"
_NODE = ("a bigint, b bigint, parent_a bigint, parent_b bigint, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, shared boolean, parent_shared boolean")
_NO_ID = np.iinfo(np.int64).max


class Trie(NamedTuple):
    """``nodes`` of the trie, and ``endings``: ``conv_id`` and the node (``a``, ``b``) where the conversation ends."""

    nodes: DataFrame
    endings: DataFrame


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _lists(column: pa.ChunkedArray | pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The fields of all list entries in one array each, and every list's start and size."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten()
    fields = {f.name: entries.field(f.name).to_numpy(zero_copy_only=False) for f in entries.type}
    return fields, np.cumsum(sizes) - sizes, sizes


def _prefix_codes(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray, factor: int) -> np.ndarray:
    """For each turn a hash of the conversation up to it."""
    codes = turns.view(np.uint64).copy()
    order = np.argsort(-sizes, kind="stable")
    sizes, at, before = sizes[order], starts[order], np.uint64(factor)
    for depth in range(int(sizes.max(initial=0))):
        at = at[: np.searchsorted(-sizes, -depth, "left")] + (depth > 0)
        before = before if depth == 0 else codes[at - 1]
        mixed = (codes[at] ^ (before >> np.uint64(31)) ^ before) * np.uint64(factor)
        codes[at] = mixed ^ (mixed >> np.uint64(29))
    return codes.view(np.int64)


def _paths(batches):
    for rows in batches:
        fields, starts, sizes = _lists(rows.column("turns"))
        a, b = (_prefix_codes(fields[k], starts, sizes, f) for k, f in (("a", 0x9E3779B97F4A7C15), ("b", 0xD6E8FEB86659FD93)))
        entries = pa.StructArray.from_arrays([pa.array(a), pa.array(b), pa.array(fields["words"])], ["a", "b", "words"])
        path = pa.ListArray.from_arrays(pa.array(np.append(starts, len(a)).astype(np.int32)), entries)
        yield pa.RecordBatch.from_arrays([rows.column("conv_id"), path], ["conv_id", "path"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per ``conv_id`` its ``path``: for each turn a 128-bit hash of the conversation up to it, and the turn's words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("bigint")
    rows = turns.select("conv_id", F.struct(
        "turn", *(F.xxhash64(F.lit(k), role, text).alias(name) for k, name in enumerate("ab")), words.alias("words")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    lists = rows.filter("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list("at")).alias("turns"))
    return stored(lists.mapInArrow(_paths, f"conv_id bigint, path {_PATH}"), "conversation-paths")


def _common(one: Column, other: Column) -> Column:
    """How many turns two different paths have in common; -1 if one is missing."""
    return F.coalesce(F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), False) - 1, F.lit(-1)).cast("bigint")


def _part_of_trie(rows: pa.Table) -> pa.Table:
    """The nodes of one shard. What other shards count is left out, so that sums over shards are right."""
    rows = rows.sort_by("place")
    before, after = (int(rows[k][0].as_py()) for k in ("before", "after"))
    fields, starts, sizes = _lists(rows["path"])
    # Turns in common with the conversation above.
    both = np.minimum(sizes[1:], sizes[:-1])
    same = fields["a"][_ranges(starts[1:], both)] == fields["a"][_ranges(starts[:-1], both)]
    same &= fields["b"][_ranges(starts[1:], both)] == fields["b"][_ranges(starts[:-1], both)]
    differ = np.append(np.flatnonzero(~same), len(same))
    first = np.cumsum(both) - both
    common = np.append(0, np.minimum(differ[np.searchsorted(differ, first)] - first, both))

    opened = sizes - common
    new = _ranges(starts + common, opened)
    opened[0] += 1  # the root
    runs = np.stack([np.append(0, sizes[:-1] - common[1:]), opened], 1).ravel()
    tree = Parentheses(np.repeat(np.arange(len(runs) + 1) % 2 == 1, np.append(runs, sizes[-1] + 1)))
    n, last = len(new) + 1, np.cumsum(opened) - 1
    ends, depth, parents = tree.ends(), tree.excess[tree.places] - 1, tree.parents()
    at = {k: np.append(0, v[new]) for k, v in fields.items()}

    number = np.arange(n)
    owned = number > before  # the first path opens first, so its nodes are numbered by depth
    shared = ~owned | ((ends == n) & (depth <= after))
    ending, least, leaves = np.zeros(n, np.int64), np.full(n, _NO_ID), tree.leaves()
    ending[last], least[last] = rows["n"].to_numpy(), rows["least"].to_numpy()
    leaves[-1] &= after < sizes[-1]
    n_convs, least = range_sums(ending, ends), range_least(least, ends)
    has_parent = parents >= 0
    return pa.table({
        "a": at["a"], "b": at["b"], **{f"parent_{k}": np.where(has_parent, at[k][parents], 0) for k in "ab"}, "conv_id": least,
        "parent_conv_id": pa.array(least[parents], mask=~has_parent), "depth": depth, "n_convs": n_convs,
        "n_children": np.bincount(parents[has_parent & owned], minlength=n), "n_leaves": range_sums(leaves.astype(np.int64), ends),
        "saved_tokens": range_sums((n_convs - owned) * at["words"], ends), "shared": shared, "parent_shared": has_parent & shared[parents]})


def _sharded(paths: DataFrame) -> DataFrame:
    """Different paths in order, each with its shard and what the shard's ends have in common with their neighbours."""
    spark = paths.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), paths.count() // SHARD)
    once = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    dealt = stored(once.repartitionByRange(shards, "path").sortWithinPartitions("path").select(
        "path", "n", "least", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("place")), "shards")
    # One row per shard.
    ends = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = ends.selectExpr("shard", "first", "last", "lag(last) over (order by shard) as earlier", "lead(first) over (order by shard) as later")
    return dealt.join(edges.select("shard", _common(F.col("earlier"), F.col("first")).alias("before"), _common(F.col("last"), F.col("later")).alias("after")), "shard")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """All openings of conversations: every different sequence of first turns is a node, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; a
    turn without a number comes first, and turns of equal number are put in an
    order that depends on their role and text alone. NULL roles and texts are
    empty. ``conversations`` names further conversations that may have no turn.
    Rows without a ``conv_id`` take no part; without any conversation there is
    no node.

    Per node: ``a`` and ``b`` (a hash of the turns), ``depth`` (their number),
    ``conv_id`` (the smallest conversation that begins so), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes below without a child, or
    the node itself) and ``saved_tokens``: words that need not be read again
    if every turn at or below the node is read once for all its conversations.
    A conversation's hashes are held in one row, 24 bytes a turn.
    """
    paths = conversation_paths(turns, conversations)
    parts = stored(_sharded(paths).groupBy("shard").applyInArrow(_part_of_trie, _NODE), "trie-parts")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(parts.filter("shared").groupBy("a", "b", "parent_a", "parent_b", "depth", "parent_shared").agg(
        F.min("conv_id").alias("conv_id"), *sums), "trie-spines")
    columns = ["a", "b", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    above = merged.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
                          F.col("conv_id").alias("parent_conv_id"))
    waiting = parts.filter("not shared and parent_shared").drop("parent_conv_id", "shared").unionByName(merged.filter("parent_shared"))
    root = merged.filter("not parent_shared").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    nodes = parts.filter("not shared and not parent_shared").select(columns).unionByName(root.select(columns)).unionByName(
        waiting.join(above, ["parent_a", "parent_b", "depth"]).select(columns))
    end = F.try_element_at("path", F.lit(-1))
    return Trie(nodes, paths.select("conv_id", *(F.coalesce(end[k], F.lit(0)).alias(k) for k in "ab")))


def _id_digests(batches):
    """Feed the blocks of each node, which come in order, to one hash."""
    node, digest = None, None
    for rows in batches:
        done = {"a": [], "b": [], "ends_sha256": []}
        for a, b, ids in zip(*(rows.column(k).to_pylist() for k in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                for k, v in zip(done, (*node, digest.hexdigest())):
                    done[k].append(v)
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict(done, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
    if node:
        yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})


def with_ending_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: a hash of the ids, ascending and joined by commas, of the conversations that end there."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_set("conv_id")), lambda i: i.cast("string")), ",")
    blocks = trie.endings.groupBy("a", "b", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))
    digests = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(
        _id_digests, "a bigint, b bigint, ends_sha256 string")
    return trie.nodes.join(digests, ["a", "b"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())))
