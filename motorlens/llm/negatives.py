"""Hard negatives: vectors of another label that are nearly as close to an anchor as those of its own label.

Vectors lie in the leaves of a multiway tree. Every inner node has several
split points, and each vector belongs to the nearest. For each child the node
knows how near and how far its vectors are from all split points. A query for
scores within a window asks for distances within a ring around the anchor; a
child whose distances to any split point cannot meet the ring is left out.
What remains is compared exactly, leaf by leaf.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.texts import stored

#: Vectors that the tree's split points are chosen from, about; all vectors are filed and searched.
SAMPLE = 20_000
SPLITS = 8
#: Leaves have about so many vectors, but there are no more than MOST_LEAVES; larger ones are searched in several parts.
LEAF = 1024
MOST_LEAVES = 4096
PART = 4096
#: Anchors that one task compares with a part of a leaf.
ASKS = 20_000
_COMPARED = 256
_LOW, _HIGH = -(1 << 62), 1 << 62
_ASK = "anchor_id bigint, label bigint, vector array<bigint>, lows array<bigint>, highs array<bigint>"


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact: as doubles while they fit, else as integers."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _norms(a: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a.astype(float), a.astype(float))


class Tree:
    """Split points and, once ``learn`` has been given them, the distances to them below every node."""

    def __init__(self, sample: np.ndarray, leaves: int):
        rng, self.points, self.children, self.leaves = np.random.default_rng(3), [], [], 0
        size = max(len(sample) / leaves, 1)
        self.root, work = 0, [(np.arange(len(sample)), None, 0)]
        while work:
            rows, parent, place = work.pop()
            points = self._split_points(sample[rng.permutation(rows)[: 3 * SPLITS]]) if len(rows) > size else sample[:0]
            if len(points) < 2:
                code, self.leaves = ~self.leaves, self.leaves + 1
            else:
                code = len(self.points)
                self.points.append(points)
                self.children.append([0] * len(points))
                nearest = self._distances(sample[rows], points).argmin(1)
                work += [(rows[nearest == k], code, k) for k in range(len(points))]
            if parent is None:
                self.root = code
            else:
                self.children[parent][place] = code

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(_norms(a)[:, None] + _norms(b) - 2.0 * (a.astype(float) @ b.astype(float).T), 0))

    @classmethod
    def _split_points(cls, candidates: np.ndarray) -> np.ndarray:
        """Up to ``SPLITS`` different ones that lie far apart, each the farthest from those before it."""
        chosen, apart = [0], np.inf
        while len(chosen) < min(SPLITS, len(candidates)):
            apart = np.minimum(apart, cls._distances(candidates, candidates[chosen[-1:]])[:, 0])
            if apart.max() < 0.5:
                break
            chosen.append(int(apart.argmax()))
        return candidates[chosen]

    def file(self, vectors: np.ndarray, ranges: list | None = None) -> np.ndarray:
        """Each vector's leaf. ``ranges`` gets, per node, child and split point, the least and largest distance and norm."""
        found, work = np.zeros(len(vectors), np.int64), [(self.root, np.arange(len(vectors)))]
        while work:
            code, rows = work.pop()
            if code < 0 or not len(rows):
                found[rows] = ~code
                continue
            away = self._distances(vectors[rows], self.points[code])
            nearest = away.argmin(1)
            for k, child in enumerate(self.children[code]):
                mine = nearest == k
                work.append((child, rows[mine]))
                if ranges is not None and mine.any():
                    norms = _norms(vectors[rows[mine]])
                    ranges += [(code, k, p, float(d.min()), float(d.max()), float(norms.min()), float(norms.max()))
                               for p, d in enumerate(away[mine].T)]
        return found

    def learn(self, ranges: list[tuple]) -> None:
        """Take in the ranges of all vectors; a child without any is never visited."""
        self.near, self.far, self.norms = [], [], []
        for points in self.points:
            n = len(points)
            self.near.append(np.full((n, n), np.inf))
            self.far.append(np.full((n, n), -np.inf))
            self.norms.append(np.zeros((n, 2)))
        for node, child, point, near, far, small, large in ranges:
            self.near[node][child, point], self.far[node][child, point], self.norms[node][child] = near, far, (small, large)

    def reached(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector and a leaf that may hold inner products from ``low`` to ``high`` with it."""
        found, work = [(np.zeros(0, np.int64),) * 2], [(self.root, np.arange(len(vectors)))]
        while work:
            code, asks = work.pop()
            if code < 0:
                found.append((asks, np.full(len(asks), ~code)))
                continue
            own, away = _norms(vectors[asks]), self._distances(vectors[asks], self.points[code])
            for k, child in enumerate(self.children[code]):
                small, large = self.norms[code][k]
                # |a - x|^2 = |a|^2 + |x|^2 - 2 ax bounds the ring; a little is added for rounding.
                inner = np.sqrt(np.maximum(own + small - 2.0 * high[asks], 0)) - 1e-3
                outer = np.sqrt(np.maximum(own + large - 2.0 * low[asks], -1e-9) + 1e-9) + 1e-3
                near, far = self.near[code][k], self.far[code][k]
                meets = ((away + far >= inner[:, None]) & (away - far <= outer[:, None]) & (near - away <= outer[:, None])).all(1)
                if meets.any():
                    work.append((child, asks[meets]))
        return tuple(np.concatenate(part) for part in zip(*found))


def _best(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k largest fitting scores in each row, of equal ones those further left."""
    masked = np.where(fits, scores, _LOW)
    if masked.shape[1] > k:
        fits &= masked >= np.partition(masked, -k, 1)[:, -k, None]
    row, column = np.nonzero(fits)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _compare(k: int, same_label: bool):
    """For the anchors that ask a part of a leaf, the best k vectors there within each of their windows."""
    def run(rows: pa.Table, asks: pa.Table) -> pa.Table:
        out = {name: [np.zeros(0, np.int64)] for name in ("anchor_id", "slot", "vec_id", "score")}
        if rows.num_rows and asks.num_rows:
            # Equal rows have one part, so repeated ones are found here.
            ids, first = np.unique(np.column_stack([rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])]),
                                   axis=0, return_index=True)
            vectors, labels, ids = _matrix(rows["vector"])[first], ids[:, 1], ids[:, 0]
            for start in range(0, asks.num_rows, _COMPARED):
                part = asks.slice(start, _COMPARED)
                anchors, slots = part["anchor_id"].to_numpy(), part["lows"].combine_chunks().value_lengths().to_numpy()
                scores = _products(_matrix(part["vector"]), vectors)
                fits = (part["label"].to_numpy()[:, None] == labels) == same_label
                fits &= anchors[:, None] != ids
                lows, highs = (part[name].to_pylist() for name in ("lows", "highs"))
                for slot in range(int(slots.max(initial=0))):
                    low, high = (np.array([x[slot] if slot < len(x) else other for x in side])[:, None]
                                 for side, other in ((lows, _HIGH), (highs, _LOW)))
                    row, column = _best(scores, fits & (scores >= low) & (scores <= high), k)
                    for name, values in zip(out, (anchors[row], np.full(len(row), slot), ids[column], scores[row, column])):
                        out[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in out.items()})

    return run


class Leaves:
    """All vectors filed in the leaves of a tree, and the search in them."""

    def __init__(self, vectors: DataFrame):
        """``vectors`` has ``vec_id``, ``label`` and ``vector``, whole numbers of one length."""
        spark, total = vectors.sparkSession, vectors.count()
        chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(min(1.0, SAMPLE / max(total, 1)) * (1 << 20)) + 1
        sample = _matrix(vectors.filter(chosen).select("vector").toArrow()["vector"]) if total else np.zeros((0, 1), np.int64)
        tree = Tree(sample, min(MOST_LEAVES, 1 + total // LEAF))

        def filed(batches):
            for rows in batches:
                if rows.num_rows:
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(tree.file(_matrix(rows.column("vector"))))], [*rows.schema.names, "leaf"])

        def measured(batches):
            for rows in batches:
                if rows.num_rows:
                    tree.file(_matrix(rows.column("vector")), found := [])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)] if found else [pa.array([], t) for t in kinds], names)

        names, kinds = ("node", "child", "point", "near", "far", "small", "large"), (*(pa.int64(),) * 3, *(pa.float64(),) * 4)
        rows = stored(vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "vector").mapInArrow(
            filed, "vec_id bigint, label bigint, vector array<bigint>, leaf bigint"), "leaves")
        ranges = rows.select("vector").mapInArrow(measured, "node bigint, child bigint, point bigint, near double, far double, small double, large double")
        # The tree bounds both tables.
        tree.learn([tuple(r) for r in ranges.groupBy("node", "child", "point").agg(F.min("near"), F.max("far"), F.min("small"), F.max("large")).collect()])
        sizes = np.zeros(tree.leaves, np.int64)
        for leaf, n in rows.groupBy("leaf").count().collect():
            sizes[leaf] = n
        self.parts = 1 + sizes // PART
        self.first = np.cumsum(self.parts) - self.parts
        places = spark.createDataFrame([(k, *map(int, p)) for k, p in enumerate(zip(self.first, self.parts))], "leaf bigint, first int, parts int")
        self.tree = tree
        self.rows = rows.join(places, "leaf").select(
            "vec_id", "label", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("part"))

    def _sent(self, asks: DataFrame, home: bool) -> DataFrame:
        """The asks with each part they go to: those of their own leaf, or all others that may have an answer."""
        tree, first, parts = self.tree, self.first, self.parts

        def run(batches):
            for rows in batches:
                if not rows.num_rows:
                    continue
                vectors = _matrix(rows.column("vector"))
                ask, leaf = np.arange(len(vectors)), tree.file(vectors)
                if not home:
                    low, high = (np.array([f(x, default=g) for x in rows.column(side).to_pylist()], float)
                                 for side, f, g in (("lows", min, _HIGH), ("highs", max, _LOW)))
                    own, (ask, leaf) = leaf, tree.reached(vectors, low, high)
                    ask, leaf = ask[leaf != own[ask]], leaf[leaf != own[ask]]
                for start in range(0, len(ask), _COMPARED):
                    a, n = ask[start : start + _COMPARED], parts[leaf[start : start + _COMPARED]]
                    part = np.repeat(first[leaf[start : start + _COMPARED]] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
                    sent = rows.take(pa.array(np.repeat(a, n)))
                    yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(part.astype(np.int32))], [*rows.schema.names, "part"])

        return asks.mapInArrow(run, f"{_ASK}, part int")

    def _answers(self, asks: DataFrame, k: int, same_label: bool, home: bool) -> DataFrame:
        sent = stored(self._sent(asks, home), "asks")
        most = sent.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        pieces = 1 + most // ASKS
        rows = self.rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
        sent = sent.withColumn("piece", F.pmod(F.xxhash64("anchor_id"), F.lit(pieces)).cast("int"))
        return rows.groupBy("part", "piece").cogroup(sent.groupBy("part", "piece")).applyInArrow(
            _compare(k, same_label), "anchor_id bigint, slot bigint, vec_id bigint, score bigint")

    def search(self, asks: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best vectors in each window of each anchor: ``anchor_id``, ``slot`` (the window), ``rank``, ``vec_id``, ``score``.

        The anchor's own leaf is searched first; what is found there narrows the windows for the rest.
        """
        near = stored(_ranked(self._answers(asks, k, same_label, True), k), "near")
        full = near.filter(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("least"))
        narrowed = asks.join(full, "anchor_id", "left").withColumn("lows", F.transform("lows", lambda low, slot: F.greatest(
            low, F.try_element_at("least", slot.cast("bigint"))))).drop("least")
        far = self._answers(narrowed, k, same_label, False)
        return stored(_ranked(near.drop("rank").unionByName(far), k), "found")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("bigint")


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its ``k`` closest vectors of the same label, the ``k`` closest of another label.

    Closeness is the inner product of the components times ``scale``, rounded
    down; of equal ones the smaller id comes first. A negative's score lies
    within ``window``, in per cent of the positive's score. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. The search is exact.

    Rows without an id, a label or a vector, with a component that is NULL or
    not finite, or with another length than the longest vector take no part.
    Rows that are equal in id, label and vector count once. An anchor without
    a positive or a negative is not in the result; an empty table gives none.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & sound)
    rows = stored(rows.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("bigint").alias("label"),
                              whole_numbers(F.col(vector_col), scale).alias("vector"), is_anchor.alias("is_anchor")), "vectors")
    rows = rows.filter(F.size("vector") == (rows.agg(F.max(F.size("vector"))).first()[0] or 0))
    leaves = Leaves(rows.drop("is_anchor"))
    everything = [F.array(F.lit(end).cast("bigint")).alias(side) for side, end in (("lows", _LOW), ("highs", _HIGH))]
    anchors = rows.filter("is_anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = stored(anchors.select("anchor_id", "own.*", *everything), "anchors")
    positives = leaves.search(anchors, k, same_label=True)

    windows = positives.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("scores"))
    # Rounded up at the lower end, down at the upper.
    low = F.transform("scores", lambda score: -_hundredth(-score * window[0]))
    high = F.transform("scores", lambda score: _hundredth(score * window[1]))
    asks = stored(anchors.drop("lows", "highs").join(windows, "anchor_id").select(
        "anchor_id", "label", "vector", low.alias("lows"), high.alias("highs")), "windows")
    negatives = leaves.search(asks, k, same_label=False)
    return negatives.select("anchor_id", (F.col("slot") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        positives.select("anchor_id", F.col("rank").cast("bigint").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "nth"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
