"""Hard negatives: rows of another label that score high with an anchor, but clearly under its positives.

Rows lie in the leaves of a tree of hyperplanes. Each node has a few split points, and a row belongs to the nearest one.
For each pair of a split point and a sibling's subtree, the tree knows the range of their distances, so a search leaves out
the subtrees whose range its own window of distances cannot meet. The leaves left are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import per_group, written
from .top_vectors import usual_length

#: The tree's split points are chosen from about so many rows; all rows are placed in it.
SAMPLE_ROWS = 4096
#: Split points of a node, and rows of the sample that are not split further.
WAYS, LEAF_SAMPLE = 8, 48
#: Most rows and most anchors that meet in one task, and anchors scored at a time.
BLOCK_ROWS, BLOCK_ANCHORS, AT_ONCE = 8192, 2048, 128


@dataclass
class Node:
    points: np.ndarray
    children: list[Node | int]  # a number is a leaf
    near: np.ndarray = field(default=None)
    far: np.ndarray = field(default=None)


class HyperplaneTree:
    """Places vectors in leaves and finds the leaves that can hold scores of a window.

    A score is an inner product. Rows get one more part that makes them all equally long, and anchors get a zero there, so
    that a row's score says its distance from the anchor and a window of scores is a ring of distances.
    """

    def __init__(self, sample: np.ndarray, square: float):
        self.square = square
        self.slack = 1e-6 * (1 + square ** 0.5)
        self.leaves, self.nodes = 0, []
        self.root = self._grown(self.lifted(sample.astype(np.float64)), np.random.default_rng(7))

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(self.square - (rows * rows).sum(axis=1), 0))])

    @staticmethod
    def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        squares = (rows * rows).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * rows @ points.T
        return np.sqrt(np.maximum(squares, 0))

    def _grown(self, rows: np.ndarray, draw: np.random.Generator) -> Node | int:
        points = [rows[draw.integers(len(rows))]] if len(rows) > LEAF_SAMPLE else []
        while 0 < len(points) < WAYS:  # each further point lies far from those before
            gap = self.distances(rows, np.array(points)).min(axis=1)
            if gap.max() <= self.slack:
                break
            points.append(rows[int(np.argmax(gap * (draw.random(len(rows)) < 0.2) + gap * 1e-9))])
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(np.array(points), [], np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf))
        self.nodes.append(node)
        nearest = self.distances(rows, node.points).argmin(axis=1)
        node.children = [self._grown(rows[nearest == i], draw) for i in range(len(points))]
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row; the nodes on the way widen their ranges."""
        leaf = np.zeros(len(rows), dtype=np.int32)

        def down(node: Node | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                leaf[at] = node
                return
            gaps = self.distances(lifted[at], node.points)
            nearest = gaps.argmin(axis=1)
            for j, child in enumerate(node.children):
                if len(inside := np.flatnonzero(nearest == j)):
                    node.near[:, j] = np.minimum(node.near[:, j], gaps[inside].min(axis=0))
                    node.far[:, j] = np.maximum(node.far[:, j], gaps[inside].max(axis=0))
                    down(child, at[inside])

        lifted = self.lifted(rows)
        down(self.root, np.arange(len(rows)))
        return leaf

    def possible(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[int]:
        """The leaves that can hold a row whose score with the anchor lies in one of the windows from low to high."""
        reach = float(anchor @ anchor) + self.square
        inner = np.sqrt(np.maximum(reach - 2 * high.astype(np.float64), 0)) - self.slack
        outer = np.sqrt(np.maximum(reach - 2 * low.astype(np.float64), 0)) + self.slack
        found, waiting, lifted = [], [self.root], np.append(anchor, 0.0)[None, :]
        while waiting:
            node = waiting.pop()
            if isinstance(node, int):
                found.append(node)
                continue
            gap = self.distances(lifted, node.points)[0][:, None]
            alive = np.zeros(len(node.children), dtype=bool)
            for a, b in zip(inner, outer):
                alive |= ((np.maximum(a - gap, gap - b) <= node.far) & (gap + b >= node.near)).all(axis=0)
            waiting += [child for child, lives in zip(node.children, alive) if lives]
        return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _planted(rows: DataFrame) -> tuple[DataFrame, HyperplaneTree] | None:
    """The rows with their leaves, written to the shared folder, and the tree with its ranges over all rows."""
    count, square = rows.agg(F.count(F.lit(1)), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).first()
    if not count:
        return None
    sample = rows.select("vector").sample(min(1.0, SAMPLE_ROWS / count), seed=7).limit(2 * SAMPLE_ROWS).toArrow()["vector"]
    if not len(sample):
        sample = rows.select("vector").limit(1).toArrow()["vector"]
    tree = HyperplaneTree(_matrix(sample), square)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.place(_matrix(batch["vector"]))))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tree.place(_matrix(batch["vector"]))
        for i, node in enumerate(tree.nodes):
            size = node.near.size
            yield pa.record_batch([pa.array(np.full(size, i)), pa.array(np.arange(size)), pa.array(node.near.ravel()),
                                   pa.array(node.far.ravel())], names=["node", "pair", "near", "far"])

    leaves = written(rows.mapInArrow(placed, "id long, label long, vector array<long>, leaf int"), "tree-leaves")
    ranges = leaves.select("vector").mapInArrow(measured, "node long, pair long, near double, far double")
    for node, pair, near, far in ranges.groupBy("node", "pair").agg(F.min("near"), F.max("far")).collect():
        tree.nodes[node].near.flat[pair], tree.nodes[node].far.flat[pair] = near, far
    return leaves, tree


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the k highest allowed scores of each line; ties go to the earlier column."""
    line, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[first], column[first]


def _searched(k: int, same_label: bool):
    def work(table: pa.Table, a: int, b: int) -> pa.RecordBatch | None:
        part = table.slice(a, b - a).combine_chunks()
        asks = part["low"].is_valid().to_numpy()
        ids, labels, vectors = part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"])
        rows, anchors, found = np.flatnonzero(~asks), np.flatnonzero(asks), []
        if not len(rows) or not len(anchors):
            return None
        rows = rows[np.argsort(ids[rows], kind="stable")]
        low, high = part["low"].to_pylist(), part["high"].to_pylist()
        exact = np.abs(vectors).max(initial=0) ** 2 * vectors.shape[1] < 2 ** 53  # then floats hold every sum exactly
        values = vectors.astype(np.float64) if exact else vectors
        for at in range(0, len(anchors), AT_ONCE):
            some = anchors[at:at + AT_ONCE]
            scores = (values[some] @ values[rows].T).astype(np.int64)
            others = ((labels[rows] == labels[some, None]) == same_label) & (ids[rows] != ids[some, None])
            for window in range(max(len(low[q]) for q in some)):
                has = np.array([i for i, q in enumerate(some) if len(low[q]) > window])
                least, most = (np.array([x[q][window] for q in some[has]])[:, None] for x in (low, high))
                inside = scores[has]
                line, column = _best(inside, others[has] & (inside >= least) & (inside <= most), k)
                found.append((ids[some[has[line]]], np.full(len(line), window), ids[rows[column]], inside[line, column]))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)],
                               names=["anchor_id", "window", "id", "score"])
    return work


def _search(leaves: DataFrame, tree: HyperplaneTree, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows of each window of each anchor: anchor_id, window, id, score.

    Each anchor first asks the one leaf that it would lie in. The k-th score found there raises the window's lower end; then
    it asks every leaf that the window can meet. A task gets a bounded part of a leaf and a bounded block of anchors.
    """
    sizes = dict(leaves.groupBy("leaf").agg(F.count(F.lit(1))).collect())
    parts = F.create_map(*[F.lit(x) for leaf, n in sizes.items() for x in (leaf, -(-n // BLOCK_ROWS))])
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1

    def asked(everywhere: bool, anchors: DataFrame) -> DataFrame:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = _matrix(batch["vector"]).astype(np.float64)
                if everywhere:
                    to = [tree.possible(*x) for x in zip(vectors, map(np.array, batch["low"].to_pylist()),
                                                         map(np.array, batch["high"].to_pylist()))]
                else:
                    to = [[leaf] for leaf in tree.place(vectors).tolist()]
                yield batch.append_column("leaves", pa.array(to, pa.list_(pa.int32())))

        row = "id long, label long, vector array<long>, low array<long>, high array<long>"
        sent = anchors.select("id", "label", "vector", "low", "high").mapInArrow(each, f"{row}, leaves array<int>")
        sent = sent.withColumn("leaf", F.explode("leaves")).where(parts[F.col("leaf")].isNotNull()).withColumn(
            "part", F.explode(F.sequence(F.lit(0), parts[F.col("leaf")] - 1))).withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        none = F.lit(None).cast("array<long>")
        rows = leaves.select("id", "label", "vector", none.alias("low"), none.alias("high"), "leaf",
                             F.pmod(F.xxhash64("id"), parts[F.col("leaf")]).cast("int").alias("part"),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        cells = rows.unionByName(sent.drop("leaves")).withColumn("cell", F.xxhash64("leaf", "part", "block"))
        found = per_group(cells.drop("leaf", "part", "block"), "cell", _searched(k, same_label),
                          "anchor_id long, window long, id long, score long")
        best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id")))
        return found.groupBy("anchor_id", "window").agg(F.slice(best, 1, k).alias("best"))

    first = asked(False, anchors).where(F.size("best") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(
        F.struct("window", (-F.element_at("best", -1)["less"]).alias("least")))).alias("least"))
    narrowed = anchors.join(first, anchors["id"] == first["anchor_id"], "left").withColumn("low", F.transform(
        "low", lambda x, i: F.greatest(x, F.coalesce(F.col("least")[i.cast("long")], x))))
    return asked(True, written(narrowed.drop("anchor_id", "least"), "tree-anchors")).select(
        "anchor_id", "window", F.posexplode("best").alias("place", "x")).select(
        "anchor_id", "window", (F.col("place") + 1).alias("rank"), "x.id", (-F.col("x.less")).alias("score"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 3, least_percent: int = 50,
                   most_percent: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the k hardest negatives: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    Both inputs have columns id, label and vector (arrays of integers). An anchor's positives are the rows of its label that
    have the highest inner products with it; its negatives are those of other labels whose product lies between two
    percentages of the positive's. Ties go to the smaller id, rows with the anchor's id never count, and with fewer rows
    all are returned. Rows with a null id, label or vector, an empty vector or one of another length than most take no part. Rows that
    share an id are candidates of their own; of anchors that share one, the smallest row asks.
    """
    columns = [F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
               F.col("vector").cast("array<long>").alias("vector")]
    vectors, anchors = (x.select(*columns).where("id is not null and label is not null and size(vector) > 0 and "
                                                 "not exists(vector, x -> x is null)") for x in (vectors, anchors))
    length = usual_length(vectors)
    vectors, anchors = (x.where(F.size("vector") == length) for x in (vectors, anchors))
    planted = _planted(vectors)
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if planted is None:
        return vectors.sparkSession.createDataFrame([], names)
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x"))
    anchors = written(anchors.select("id", "x.*"), "tree-anchors")
    bound = F.lit(2 ** 62)
    first = anchors.withColumn("low", F.array(-bound)).withColumn("high", F.array(bound))
    best = _search(*planted, first, positives, True).where("score >= 0")
    found = written(best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                (F.col("rank") - 1).cast("long").alias("window")), "tree-positives")
    windows = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("x"))

    def whole_percent(x: Column) -> Column:
        return F.call_function("div", x, F.lit(100))

    asking = anchors.join(windows, anchors["id"] == windows["anchor_id"]).select(
        "id", "label", "vector",
        F.transform("x", lambda x: whole_percent(x["positive_score"] * least_percent + 99)).alias("low"),
        F.transform("x", lambda x: whole_percent(x["positive_score"] * most_percent)).alias("high"))
    negatives = _search(*planted, asking, k, False)
    return negatives.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
