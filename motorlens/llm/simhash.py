"""Near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints within a few bits agree in whole blocks of bits, which brings
candidates together; a table of distances to fixed reference fingerprints
discards most of them, since two distances to one reference never differ by
more than the distance between the fingerprints; the rest is compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.texts import id_and_text, map_texts, stored
from motorlens.operators.graph import connected_components, join_hot

SEED = 42
BLOCKS = 6
PIVOTS = 24
#: Fingerprints with one key that are compared in one piece; larger groups are dealt over pairs of pieces.
GROUP = 2048

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_REFERENCES = np.random.default_rng(7).integers(0, 2**64, PIVOTS, np.uint64)


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included: a bit is 1 if more than half of them set it."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [words[k:] for k in range(shingle)] if len(words) >= shingle else [[b"\x20".join(words)]]
    grams = map(b"\x20".join, zip(*parts)) if len(words) >= shingle else parts[0]
    codes = np.array([xxhash.xxh64_intdigest(gram, SEED) for gram in grams], ">u8")
    octets = codes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * set_bits > len(codes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` as a signed long.

    ASCII capitals are read as small letters and words are what stands
    between ASCII white space. A text of fewer words than a shingle is one
    shingle; one without words (or NULL) has fingerprint zero.
    """
    def rows_of(part):
        marks = np.array([fingerprint(t, shingle) for t in part["text"]], np.uint64).view(np.int64)
        yield {"doc_id": part["doc_id"], "fingerprint": marks}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(id_and_text(docs, id_col, text_col), rows_of, f"doc_id {kind}, fingerprint bigint")


def _keys(mark, max_bits: int):
    """For each choice of blocks that a close pair may agree in, the bits of those blocks and the choice."""
    cuts = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in [(cuts[k], cuts[k + 1]) for k in chosen])
             for chosen in combinations(range(BLOCKS), BLOCKS - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(k), mark.bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))


def _links_within(keys: np.ndarray, marks: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that tie together all close fingerprints of equal key; the rows are sorted by key."""
    table = np.bitwise_count(marks[:, None] ^ _REFERENCES[None, :]).astype(np.int8)
    root, found, first = np.arange(len(keys)), [], np.arange(len(keys))
    for step in range(1, len(keys)):
        first = first[first + step < len(keys)]
        first = first[keys[first] == keys[first + step]]
        if not len(first):
            break
        left = first[root[first] != root[first + step]]
        left = left[np.abs(table[left] - table[left + step]).max(1, initial=0) <= max_bits]
        left = left[np.bitwise_count(marks[left] ^ marks[left + step]) <= max_bits]
        for a, b in zip(left, left + step):
            low, high = sorted((_top(root, a), _top(root, b)))
            if low != high:
                root[high] = low
                found.append((a, b))
        if len(left):
            while not np.array_equal(root, flat := root[root]):
                root = flat
    return np.array(found, np.int64).reshape(-1, 2)


def _top(root: np.ndarray, node: int) -> int:
    while root[node] != node:
        node = root[node]
    return node


def _link_batches(max_bits: int):
    """Read rows sorted by key and hold only the groups at hand."""
    def links(rows):
        keys, marks = (rows.column(k).to_numpy(zero_copy_only=False) for k in ("key", "fingerprint"))
        marks = marks.view(np.uint64)
        pairs = _links_within(keys, marks, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(marks[pairs[:, k]].view(np.int64)) for k in (0, 1)], ["a", "b"])

    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()
            if not rows:
                continue
            keys = rows[0].column("key").to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield links(rows[0].slice(0, cut))
            held = rows[0].slice(cut)
        if held is not None:
            yield links(held)

    return run


def close_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those at ``max_bits`` or fewer bits.

    Not every close pair is listed, but any two that are close are connected.
    A key that many fingerprints share is dealt over pairs of pieces of about
    ``GROUP`` each, so no task holds an unbounded group.
    """
    if not 0 < max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 1 to {BLOCKS - 1}")
    keyed = marks.select("fingerprint", F.explode(_keys(F.col("fingerprint"), max_bits)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    pieces = F.ceil(F.col("n") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("pieces")).cast("int")
    dealt = (
        keyed.join(shared, "key")
        .withColumn("pieces", pieces)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("fingerprint", F.when(F.col("pieces") == 1, F.col("key")).otherwise(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"))
    )
    sorted_rows = dealt.repartition("key").sortWithinPartitions("key")
    return sorted_rows.mapInArrow(_link_batches(max_bits), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row its ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are
    linked, directly or through others; the component is named by its smallest
    id. Equal fingerprints are linked once through their smallest id, so
    thousands of copies cost no more than one. An empty table gives an empty
    result.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = connected_components(close_links(groups, max_bits))
    named = groups.join(linked, groups["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = join_hot(named, smallest, "component", "fingerprint").select("fingerprint", "component_id")
    return join_hot(marked, ids, "fingerprint", "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
