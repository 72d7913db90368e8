"""Documents that contain passages of a benchmark, found even if words in them were exchanged.

Seeds are spaced: a mask takes every (k + 1)-th token and ignores those between.
When at most k words of a passage were exchanged, one of the k + 1 places where
the mask can start meets none of them. The seeds' hashes are looked up in the
documents, and around every hit the two texts are compared token by token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.texts import hashes, id_and_text, map_texts, rolling

#: Share of equal tokens that makes an overlap.
SIMILARITY = 0.8
#: Items of fewer tokens, such as "Yes", are found only where they are a whole line.
SHORT = 3
#: Tokens of a long item that suffice as an overlap.
PASSAGE = 25
#: Benchmark tokens that a task holds at a time; a larger benchmark is searched in several blocks.
BLOCK_TOKENS = 2_000_000
#: Hits or tokens that are compared at a time.
COMPARED = 1_000_000

_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_FILTER_BITS = 22


def tokens(text: str) -> np.ndarray:
    """Hashes of a text's words, without case and ASCII punctuation."""
    return hashes(text.lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split())


def seed_places(size: int) -> tuple[int, int, np.ndarray]:
    """An item's mask (tokens it takes, and how far they are apart) and where to lay it, so that every overlap keeps a seed.

    A longer item than ``PASSAGE`` tokens also overlaps by any ``PASSAGE`` of
    them, so its seeds start at every token.
    """
    part = min(size, PASSAGE)
    stride = part - math.ceil(SIMILARITY * part - 1e-9) + 1
    taken = part // stride
    return taken, stride, np.arange(size - (taken - 1) * stride if size > PASSAGE else stride)


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive entries whose sizes sum to ``COMPARED`` at most, or single ones."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + COMPARED, "right")))
        yield slice(start, stop)
        start = stop


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class Block:
    """Part of a benchmark: its tokens in one array and a sorted table of seeds."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [i for i, _ in items]
        self.sizes = np.array([len(t) for _, t in items], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.codes = np.concatenate([t for _, t in items])
        self.lines: dict[bytes, list[int]] = {}
        places: dict[tuple[int, int], list[np.ndarray]] = {}
        for k, (size, start) in enumerate(zip(self.sizes.tolist(), self.starts)):
            if size < SHORT:
                self.lines.setdefault(items[k][1].tobytes(), []).append(k)
                continue
            *mask, at = seed_places(size)
            places.setdefault(tuple(mask), []).append(at + start)
        self.seeds = []
        for mask, found in places.items():
            at = np.concatenate(found)
            marks = rolling(self.codes, *mask)[at]
            order = np.argsort(marks, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[marks >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((mask, marks[order], at[order], seen))

    def overlaps(self, text: str) -> Iterator[tuple[int, int, int, float]]:
        """Items found in a text: item, first token in the text, tokens compared, share of equal ones."""
        codes = tokens(text)
        best: dict[int, tuple[int, int, float]] = {}
        for k, offset in self._alike(codes, *self._hits(codes)):
            found = self._compare(codes, offset, k)
            if found and (k not in best or found[2] > best[k][2]):
                best[k] = found
        for k, found in best.items():
            yield self.ids[k], *found
        yield from self._whole_lines(text) if self.lines else ()

    def _whole_lines(self, text: str) -> Iterator[tuple[int, int, int, float]]:
        """Short items that are a line of the text, at the first such line."""
        at, found = 0, set()
        for line in map(tokens, text.split("\n")):
            for k in self.lines.get(line.tobytes(), ()) if len(line) < SHORT else ():
                if k not in found:
                    found.add(k)
                    yield self.ids[k], at, len(line), 1.0
            at += len(line)

    def _hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that share a seed with the text, and how far the text's tokens are from theirs, in order."""
        places = [np.zeros(0, np.int64)]
        for mask, marks, at, seen in self.seeds:
            own = rolling(codes, *mask)
            here = np.flatnonzero(seen[own >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(marks, own[here], side) for side in ("left", "right"))
            here, low, sizes = (x[high > low] for x in (here, low, high - low))
            for part in _chunks(sizes):
                seeds = at[_ranges(low[part], sizes[part])]
                offsets = np.repeat(here[part], sizes[part]) - seeds
                places.append(np.unique((np.searchsorted(self.ends, seeds, "right") << 40) + offsets + (1 << 39)))
        found = np.unique(np.concatenate(places))
        return found >> 40, (found & ((1 << 40) - 1)) - (1 << 39)

    def _alike(self, codes: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """The hits around which enough tokens are equal, over the whole item or a passage of it."""
        for part in _chunks(self.sizes[items]):
            k, sizes = items[part], self.sizes[items[part]]
            at = _ranges(self.starts[k], sizes)
            own = at + np.repeat(offsets[part], sizes)
            inside = (own >= 0) & (own < len(codes))
            equal = np.zeros(len(at) + 1, np.int64)
            np.cumsum(inside & (self.codes[at] == codes[np.where(inside, own, 0)]), out=equal[1:])
            ends = np.cumsum(sizes)
            good = (equal[ends] - equal[ends - sizes]) / sizes >= SIMILARITY
            for n in np.flatnonzero(~good & (sizes > PASSAGE)):
                run = equal[ends[n] - sizes[n] : ends[n] + 1]
                good[n] = run[-1] - run[0] >= SIMILARITY * PASSAGE and (run[PASSAGE:] - run[:-PASSAGE]).max() / PASSAGE >= SIMILARITY
            yield from zip(k[good].tolist(), offsets[part][good].tolist())

    def _compare(self, codes: np.ndarray, offset: int, k: int) -> tuple[int, int, float] | None:
        start, end = int(self.starts[k]), int(self.ends[k])
        a, b = max(start, -offset), min(end, len(codes) - offset)
        equal = np.zeros(end - start, bool)
        equal[a - start : b - start] = self.codes[a:b] == codes[a + offset : b + offset]
        if equal.mean() >= SIMILARITY:
            return a + offset, b - a, float(equal.mean())
        if len(equal) > PASSAGE:
            sums = np.cumsum(np.concatenate([[0], equal]))
            share = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
            if share.max() >= SIMILARITY:
                return start + offset + int(share.argmax()), PASSAGE, float(share.max())
        return None


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Block]:
    """The benchmark in blocks of bounded size; only one is on the driver at a time."""
    items, size = [], 0
    for row in id_and_text(benchmark, id_col, text_col).toLocalIterator():
        found = tokens(row["text"])
        if len(found) and row["doc_id"] is not None:
            items.append((row["doc_id"], found))
            size += len(found)
        if size >= BLOCK_TOKENS:
            yield Block(items)
            items, size = [], 0
    if items:
        yield Block(items)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Overlaps of documents with benchmark items: one row per document and item.

    ``start_word`` and ``n_words`` tell where the best alignment lies and
    ``similarity`` the share of equal words, 0.8 or more over the whole item
    or over ``PASSAGE`` words of a longer one. An item of fewer than ``SHORT``
    words must be a whole line. Words are compared without case and punctuation. The benchmark is a query set searched in blocks of
    bounded size; every document is searched whole. Items or documents without
    a word match nothing.
    """
    spark = docs.sparkSession
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start_word bigint, n_words bigint, similarity double"
    texts = id_and_text(docs, id_col, text_col)
    found = None
    for block in _blocks(benchmark, item_col, item_text_col):
        held = spark.sparkContext.broadcast(block)

        def rows_of(part, held=held):
            rows = [(i, *hit) for i, text in zip(part["doc_id"], part["text"]) for hit in held.value.overlaps(text)]
            yield dict(zip(("doc_id", "item_id", "start_word", "n_words", "similarity"), map(list, zip(*rows)))) if rows else {
                "doc_id": [], "item_id": [], "start_word": [], "n_words": [], "similarity": []}

        part = map_texts(texts, rows_of, schema)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def _leaks(held: Broadcast, text: Column) -> Column:
    """Whether a text overlaps with an item of the block."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: next(held.value.overlaps(text), None) is not None).astype(bool)

    return found(F.coalesce(text, F.lit("")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, all columns kept and no row moved."""
    for block in _blocks(benchmark, "item_id", "text"):
        docs = docs.filter(~_leaks(docs.sparkSession.sparkContext.broadcast(block), F.col("text")))
    return docs
