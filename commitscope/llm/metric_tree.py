"""Exact top-k search by inner product with M-trees.

Inner products become distances by one more coordinate: with R the largest
length, (v, sqrt(R^2 - |v|^2)) lies on a sphere, and its squared distance to
(q, 0) is |q|^2 + R^2 - 2 q.v.  The vectors are dealt into trees of bounded
size.  A tree's nodes are pages: a routing vector, the covering radius of
what lies below, and the distances of the entries to the routing vector.  A
block of queries walks a tree together, the most promising page first.  The
triangle inequality with the stored radii and distances rules out pages and
single vectors without computing their distances; an opened page is scored in
exact integers for all queries that cannot rule it out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 64
# Vectors in one tree and queries searched together; both bound a task's memory.
TREE_SIZE = 20_000
QUERY_BLOCK = 2_000
# Share of the largest lengths by which computed distances may be off.
SLACK = 1e-6
NO_SCORE = -(1 << 62)
FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: str | Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null where a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


class Nearest:
    """The `k` best candidates so far for each query of a block; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NO_SCORE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, asked: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take candidates `ids` with a row of `scores` for each query number in `asked`."""
        better = scores.max(axis=1) >= self.scores[asked, -1]
        asked, scores = asked[better], scores[better]
        scores = np.hstack([self.scores[asked], scores])
        ids = np.hstack([self.ids[asked], np.broadcast_to(ids, (len(asked), len(ids)))])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[asked] = np.take_along_axis(scores, best, axis=1)
        self.ids[asked] = np.take_along_axis(ids, best, axis=1)


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(axis=1))


class MTree:
    """Pages over integer `vectors` with their `ids`; a page is halved between two far apart vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = PAGE):
        self.ids, self.vectors = ids, vectors
        self.points = on_sphere(vectors)
        self.length = float(np.sqrt((self.points[0] ** 2).sum()))
        self.root = self._build(np.arange(len(ids)), page)

    def _build(self, rows: np.ndarray, page: int) -> dict:
        center = self.points[rows].mean(axis=0)
        far = _distances(self.points[rows], center)
        node = {"center": center, "radius": float(far.max())}
        if len(rows) <= page or far.max() == 0:
            return node | {"rows": rows, "to_center": far}
        one = self.points[rows[far.argmax()]]
        from_one = _distances(self.points[rows], one)
        from_two = _distances(self.points[rows], self.points[rows[from_one.argmax()]])
        # equal halves keep the tree shallow whatever the data
        halves = np.argsort(from_one - from_two, kind="stable")
        cut = len(rows) // 2
        node["children"] = [self._build(rows[part], page) for part in (halves[:cut], halves[cut:])]
        for child in node["children"]:
            child["to_parent"] = float(np.sqrt(((child["center"] - center) ** 2).sum()))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Nearest:
        """The `k` vectors with the largest inner product for each query, the one with its own id left out."""
        found = Nearest(len(queries), k)
        points = np.column_stack([queries, np.zeros(len(queries))]).astype(float)
        lengths = np.sqrt((points ** 2).sum(axis=1))
        reach = np.full(len(queries), np.inf)  # distance of each query's k-th best so far
        # products of this size are exact as doubles, which multiply much faster
        exact = float(lengths.max(initial=0)) * self.length < 2 ** 52
        vectors, asking = (m.astype(float) if exact else m for m in (self.vectors, queries))

        everyone = np.arange(len(queries))
        at_root = _distances(points, self.root["center"])
        queue = [(0.0, 0, self.root, everyone, at_root)]
        pushed = 0
        while queue:
            _, _, node, asked, distance = heapq.heappop(queue)
            open_to = distance - node["radius"] <= reach[asked]
            asked, distance = asked[open_to], distance[open_to]
            if not len(asked):
                continue
            if "rows" in node:
                near = (np.abs(distance[:, None] - node["to_center"]) <= reach[asked][:, None]).any(axis=0)
                rows = node["rows"][near]
                if len(rows):
                    scores = (asking[asked] @ vectors[rows].T).astype(np.int64)
                    scores[query_ids[asked][:, None] == self.ids[rows]] = NO_SCORE
                    found.offer(asked, scores, self.ids[rows])
                    reach[asked] = self._reach(lengths[asked], found.scores[asked, -1])
                continue
            for child in node["children"]:
                # the stored distance to the parent may settle it without a new one
                near = np.abs(distance - child["to_parent"]) - child["radius"] <= reach[asked]
                if near.any():
                    below = _distances(points[asked[near]], child["center"])
                    pushed += 1
                    heapq.heappush(queue, (float(below.mean()) - child["radius"], pushed, child, asked[near], below))
        return found

    def _reach(self, lengths: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distances at which vectors have `scores`, rounded up; infinite without a score."""
        squares = lengths ** 2 + self.length ** 2 - 2.0 * scores
        distances = np.sqrt(np.maximum(squares, 0)) + SLACK * (lengths + self.length + 1)
        return np.where(scores == NO_SCORE, np.inf, distances)


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """`vectors` with the coordinate that gives all of them the length of the longest."""
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0.0) - squares)])


def _read(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of `rows`."""
    values = rows.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return rows.column("id").to_numpy(), values.reshape(rows.num_rows, len(values) // max(rows.num_rows, 1))


def top_k(rows: DataFrame, key: str, vector: str, is_query: Column, k: int = 5,
          tree_size: int = TREE_SIZE, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The `k` rows with the largest inner product for each query row, itself left out.

    `vector` holds arrays of bigint of one length; rows where key or vector
    is null take no part.  Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller key.  Fewer candidates than `k` give fewer rows.
    Keys must be unique.  Each vector goes to one tree, which is built once;
    the queries then stream past it in blocks, so a task holds one tree and
    one block however many there are.  A tree sends on at most `k` rows per
    query.
    """
    usable = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v"),
                         F.coalesce(is_query, F.lit(False)).alias("asked")) \
        .where(F.col("id").isNotNull() & F.col("v").isNotNull())
    trees = -(-usable.count() // tree_size) or 1
    members = usable.select(F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("tree"), F.lit(False).alias("asked"), "id", "v")
    queries = usable.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "asked", "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tree = [], None
        for batch in batches:
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(asked)) + 1).tolist(), batch.num_rows]):
                piece = batch.slice(start, stop - start)
                if start == stop or not asked[start]:
                    parts.append(_read(piece))
                    continue
                if tree is None and parts:
                    tree, parts = MTree(*(np.concatenate(p) for p in zip(*parts))), []
                for at in range(0, piece.num_rows if tree else 0, query_block):
                    ids, vectors = _read(piece.slice(at, query_block))
                    best = tree.search(ids, vectors, k)
                    real = best.scores > NO_SCORE
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, real.sum(axis=1))), pa.array(best.ids[real]), pa.array(best.scores[real])],
                        names=["query_id", "vec_id", "score"])

    # one tree per partition, its vectors before the queries
    nearest = members.unionByName(queries).repartitionById(trees, "tree").sortWithinPartitions("asked") \
        .select("asked", "id", "v").mapInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
