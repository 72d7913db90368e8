"""Passages that occur more than once in a corpus, found with suffix trees over groups of suffixes.

A suffix starts at each word. Suffixes are divided by a prefix of words, and
each group is small enough for one task, which builds its tree in memory: the
nodes at least one window deep with two leaves or more are the repeats.

Two things keep the groups few. A window is filed under the run of ``GRAM``
words in it whose hash is smallest, so equal windows meet and neighbouring
windows travel as one segment; and only runs that occur again somewhere are
followed up. Where a run occurs very often, its windows are filed under their
whole length instead, the longest prefix that matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.texts import hashes, id_and_text, map_texts, rolling, words
from motorlens.operators.graph import join_hot

WINDOW = 35
#: Words of the shorter prefix.
GRAM = 10
#: Occurrences of a run of words from which its windows get the longer prefix.
OFTEN = 5_000
#: Words that a task sorts at a time.
TREE_WORDS = 200_000
#: Segments a task remembers, to send further copies as one.
REMEMBERED = 300_000


def anchors(codes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, where in it the run with the smallest hash starts."""
    grams, span = rolling(codes, GRAM), window - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    # The position in the lower half makes the first of equal hashes the least.
    least, depth = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
    while depth < span:
        step = min(depth, span - depth)
        least, depth = np.minimum(least[:-step], least[step:]), depth + step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _anchor_rows(texts: DataFrame, kind: str, window: int) -> DataFrame:
    """One row per filed run of words: its hash, document and position."""
    def rows_of(part):
        marks, ids, places = [], [], []
        for doc_id, text in zip(part["doc_id"], part["text"]):
            codes = hashes(words(text))
            at = np.unique(anchors(codes, window))
            if len(at):
                marks.append(rolling(codes, GRAM)[at].view(np.int64))
                places.append(at)
                ids.extend([doc_id] * len(at))
        if ids:
            yield {"run": np.concatenate(marks), "doc_id": ids, "at": np.concatenate(places).astype(np.int32)}

    return map_texts(texts, rows_of, f"run bigint, doc_id {kind}, at int")


def _packed(texts: DataFrame, kind: str) -> DataFrame:
    """The words of each document, compressed for the way through a shuffle."""
    def rows_of(part):
        squeeze = zstandard.ZstdCompressor(3).compress
        yield {"doc_id": part["doc_id"], "packed": [squeeze(b"\x20".join(words(text))) for text in part["text"]]}

    return map_texts(texts, rows_of, f"doc_id {kind}, packed binary")


def _unpacked(packed: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(packed).split(b"\x20") if packed else []


def _segments(codes: np.ndarray, live: list[dict], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows to compare, from the positions that occur again: file key, first window, windows."""
    filed = anchors(codes, window)
    grams = rolling(codes, GRAM).view(np.int64)
    whole = None
    for place in live:
        at = place["at"]
        a, b = np.searchsorted(filed, (at, at + 1)).tolist()
        if not place["often"]:
            yield int(grams[at]), a, b - a
            continue
        whole = rolling(codes, window).view(np.int64) if whole is None else whole
        yield from ((int(whole[k]), k, 1) for k in range(a, b))


def _send_segments(window: int, names: list[str]):
    """Cut the segments out of the documents; of copies within one task, only the first two travel with their words."""
    def run(batches):
        seen: dict[bytes, bool] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, packed, live = (batch.column(k)[row].as_py() for k in range(3))
                own, out = _unpacked(packed), []
                for key, first, n in _segments(hashes(own), sorted(live, key=lambda x: x["at"]), window):
                    segment = b"\x20".join(own[first : first + n + window - 1])
                    mark = xxhash.xxh3_128_digest(segment)
                    if mark not in seen:
                        out.append((key, doc_id, first, n, segment))
                        seen[mark] = False
                        continue
                    if not seen[mark]:
                        out.append((key, None, 0, n, segment))  # tells the first copy that there are more
                        seen[mark] = True
                    out.append((hash((first, n, len(out))), doc_id, first, n, None))
                if len(seen) > REMEMBERED:
                    seen.clear()
                if out:
                    types = [pa.int64(), batch.schema.field(0).type, pa.int32(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return run


def deep_windows(segments: list[bytes], window: int) -> list[np.ndarray]:
    """For each segment, which of its windows are nodes of the suffix tree with two leaves or more.

    Suffixes are numbered by their first 1, 3, 9, ... words until the numbers
    stand for whole windows; equal numbers are one node.
    """
    numbers: dict[bytes, int] = {}
    parts = [s.split(b"\x20") for s in segments]
    sizes = np.array([len(p) for p in parts])
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for p in parts for w in p), np.int64, sizes.sum())
    depth = 1
    while depth < window:
        base, steps = int(codes.max()) + 1, [min(depth, window - depth)]
        if base < 1 << 21 and window > 2 * depth:
            steps.append(min(2 * depth, window - depth))
        joined = codes[: len(codes) - steps[-1]]
        for step in steps:
            joined = joined * base + codes[step : step + len(joined)]
        codes = np.unique(joined, return_inverse=True)[1]
        depth += steps[-1]
    starts = np.cumsum(sizes) - sizes
    places = [np.arange(s, s + n - window + 1) for s, n in zip(starts, sizes)]
    nodes = codes[np.concatenate(places)]
    return np.split(np.bincount(nodes)[nodes] > 1, np.cumsum([len(p) for p in places])[:-1])


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    yield from zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist())


def _build_trees(window: int, names: list[str]):
    """Read segments ordered by key; put whole groups together until they fill a tree."""
    def repeats(rows, kind):
        out = [(d, f, n) for _, d, f, n, s in rows if s is None]
        told = [(d, f, s) for _, d, f, _, s in rows if s is not None]
        if told:
            for (doc_id, first, _), flags in zip(told, deep_windows([s for *_, s in told], window)):
                if doc_id is not None:
                    out.extend((doc_id, first + a, n) for a, n in _runs(flags))
        columns = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int32(), pa.int32()))], names)

    def run(batches):
        held, size, kind, key = [], 0, None, None
        for batch in batches:
            kind = batch.schema.field(1).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > TREE_WORDS and row[0] != key:
                    yield repeats(held, kind)
                    held, size = [], 0
                key = row[0]
                held.append(row)
                size += row[3] + window
        if held:
            yield repeats(held, kind)

    return run


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows whose words occur again: ``doc_id``, ``first`` word, number of windows ``n``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = _anchor_rows(docs, kind, window)
    again = found.groupBy("run").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("run", (F.col("n") > OFTEN).alias("often"))
    live = join_hot(found, again, "run", "doc_id").groupBy("doc_id").agg(F.collect_list(F.struct("at", "often")).alias("live"))
    joined = _packed(docs, kind).join(live, "doc_id").select("doc_id", "packed", "live")
    sent = joined.mapInArrow(_send_segments(window, ["key", "doc_id", "first", "n", "segment"]),
                             f"key bigint, doc_id {kind}, first int, n int, segment binary")
    grouped = sent.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(_build_trees(window, ["doc_id", "first", "n"]), f"doc_id {kind}, first int, n int")


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``n_words``, the words removed, and the ``kept_text``, joined by one space.

    Every word that lies in a window of ``window`` words whose sequence also
    starts anywhere else, in the same document or another, is removed, all
    copies included. Windows are judged on the input. Words are what stands
    between ASCII white space. Texts shorter than a window and NULL texts stay
    as they are. ``doc_id`` names a document: rows that repeat one are copies
    of each other; a row without an id stays whole.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = id_and_text(docs, id_col, text_col)
    spans = repeated_windows(texts, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("spans"))

    def rows_of(part):
        counts, gone, kept = [], [], []
        for packed, found in zip(part["packed"], part["spans"]):
            own = _unpacked(packed)
            own = own if own != [b""] else []
            stay = np.ones(len(own), bool)
            for span in found or ():
                stay[span["first"] : span["first"] + span["n"] + window - 1] = False
            counts.append(len(own))
            gone.append(int(len(own) - stay.sum()))
            kept.append(b"\x20".join([w for w, s in zip(own, stay) if s] if gone[-1] else own).decode("utf-8", "replace"))
        yield {"doc_id": part["doc_id"], "n_words": counts, "n_removed": gone, "kept_text": kept}

    return map_texts(_packed(texts, kind).join(spans, "doc_id", "left"), rows_of,
                     f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string")
