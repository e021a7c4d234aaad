"""Exact search for the highest inner products with one cover tree over queries and data.

A cover tree fitted on a bounded sample cuts the space into nested balls.
Queries and data are both placed in it, and the search descends both sides at
once: two balls bound every score between them, so a pair of balls that cannot
beat the worst k-th score of its queries is skipped with all the balls inside.
The tree only decides what is skipped, so results are exact.

Data never move: each task searches its own rows for a bounded block of
queries and returns the ``k`` best per query.  More queries take more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.plans.scratch import stored

SAMPLE_ROWS = 4_096
LEAF_SAMPLES = 8
SHRINK = 0.8
QUERY_ENTRIES = 2**22  # numbers in one block of queries
DATA_ENTRIES = 2**21  # numbers in the rows that a task searches at a time
SCORES_AT_ONCE = 2**20
FEW_SCORES = 2**14  # cheaper to compute than to descend further
NOTHING = np.iinfo(np.int64).min


class Tree(NamedTuple):
    """Nested balls; each node is followed by those inside it, node 0 is the root."""

    centers: np.ndarray
    ends: np.ndarray  # the first node after those inside each one
    children: list[list[int]]


class Balls(NamedTuple):
    """Vectors ordered by leaf, and for each node of the tree its range of them and their radius."""

    ids: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray


def cover_tree(points: np.ndarray) -> Tree:
    """The cover tree of at least one point.

    The children of a node cover its points with balls of ``SHRINK`` times its
    radius, and their centers lie further apart than that.  A node stays a
    leaf where this would take more than one ball for ``LEAF_SAMPLES`` points:
    there, nothing is clustered.
    """
    centers, ends, children = [], [], []

    def build(own: np.ndarray, center: int) -> int:
        at = len(centers)
        centers.append(points[center])
        ends.append(at + 1)
        children.append([])
        nearest = np.linalg.norm(points[own] - points[center], axis=1)
        radius = nearest.max() * SHRINK
        net, owner = [center], np.zeros(len(own), dtype=int)
        while nearest.max() > radius and len(net) <= len(own) // LEAF_SAMPLES:
            net.append(own[nearest.argmax()])
            distance = np.linalg.norm(points[own] - points[net[-1]], axis=1)
            owner[distance < nearest] = len(net) - 1
            nearest = np.minimum(nearest, distance)
        if len(net) > 1 and nearest.max() <= radius:
            children[at] = [build(own[owner == k], c) for k, c in enumerate(net)]
            ends[at] = len(centers)
        return at

    build(np.arange(len(points)), int(np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()))
    return Tree(np.stack(centers), np.array(ends), children)


def place(tree: Tree, ids: np.ndarray, vectors: np.ndarray) -> Balls:
    """Every vector in the leaf that it reaches by always taking the nearest child."""
    leaf = np.zeros(len(vectors), dtype=np.int64)
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        at, own = waiting.pop()
        leaf[own] = at
        if tree.children[at] and len(own):
            centers = tree.centers[tree.children[at]]
            # nearest by |c|^2 - 2 c.x, as |x|^2 is the same for all children
            nearest = ((centers**2).sum(axis=1) - 2 * vectors[own] @ centers.T).argmin(axis=1)
            waiting += [(c, own[nearest == k]) for k, c in enumerate(tree.children[at])]
    order = np.argsort(leaf, kind="stable")
    ids, vectors, leaf = ids[order], vectors[order], leaf[order]
    first, last = np.searchsorted(leaf, np.arange(len(tree.ends))), np.searchsorted(leaf, tree.ends)
    radius = [
        np.linalg.norm(vectors[a:b] - center, axis=1).max(initial=0.0)
        for a, b, center in zip(first, last, tree.centers, strict=True)
    ]
    return Balls(ids, vectors, first, last, np.array(radius))


def _score_bounds(tree: Tree, queries: Balls, data: Balls) -> np.ndarray:
    """No query of a ball (row) has a higher score with a vector of another (column)."""
    size = np.linalg.norm(tree.centers, axis=1)
    a, b = queries.radius[:, None], data.radius
    rounding = 1 + 1e-9 * (size[:, None] + a) * (size + b)
    return tree.centers @ tree.centers.T + a * size + b * size[:, None] + a * b + rounding


class BestMatches:
    """The ``k`` best matches so far of each query; ``floor`` is a score that the k-th best reaches."""

    def __init__(self, tree: Tree, queries: Balls, floor: np.ndarray, k: int):
        self.tree, self.queries, self.k = tree, queries, k
        self.floor, self.worst = floor, floor.copy()
        self.ids = np.zeros((len(floor), k), dtype=np.int64)
        self.scores = np.full((len(floor), k), NOTHING)

    def search(self, data: Balls) -> int:
        """Descend both trees from their roots; returns how many scores were computed."""
        bounds, computed = _score_bounds(self.tree, self.queries, data), 0
        children, queries = self.tree.children, self.queries
        waiting = [(0, 0)]
        while waiting:
            q, x = waiting.pop()
            own, other = slice(queries.first[q], queries.last[q]), slice(data.first[x], data.last[x])
            size = (own.stop - own.start) * (other.stop - other.start)
            if not size or bounds[q, x] < self.worst[own].min():
                continue
            if size <= FEW_SCORES or not (children[q] or children[x]):
                self._compare(own, data.ids[other], data.vectors[other])
                computed += size
                continue
            if children[q] and (not children[x] or queries.radius[q] >= data.radius[x]):
                pairs = [(c, x) for c in children[q]]
            else:
                pairs = [(q, c) for c in children[x]]
            waiting += sorted(pairs, key=lambda pair: bounds[pair])  # the most promising pair is next
        return computed

    def _compare(self, own: slice, ids: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, SCORES_AT_ONCE // min(len(ids), 4_096))
        for start in range(own.start, own.stop, step):
            part = slice(start, min(start + step, own.stop))
            for at in range(0, len(ids), 4_096):
                near = ids[at : at + 4_096]
                scores = self.queries.vectors[part] @ vectors[at : at + 4_096].T
                row, column = np.nonzero(scores >= self.worst[part, None])
                other = self.queries.ids[part][row] != near[column]
                row, column = row[other], column[other]
                if len(row):
                    self._keep(part.start + row, near[column], scores[row, column].astype(np.int64))

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        held, place = np.nonzero(self.scores[changed] > NOTHING)
        held = changed[held]
        query = np.concatenate([query, held])
        ids = np.concatenate([ids, self.ids[held, place]])
        scores = np.concatenate([scores, self.scores[held, place]])
        order = np.lexsort((-scores, ids, query))
        query, ids, scores = query[order], ids[order], scores[order]
        new = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])]  # an id counts once
        query, ids, scores = query[new], ids[new], scores[new]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < self.k
        self.ids[query[top], rank[top]] = ids[top]
        self.scores[query[top], rank[top]] = scores[top]
        self.worst[changed] = np.maximum(self.floor[changed], self.scores[changed, -1])

    def found(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores > NOTHING)
        columns = [self.queries.ids[query], self.ids[query, place], self.scores[query, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def quantized(embedding: Column, factor: float = 256.0) -> Column:
    """floor(factor * x) of every component; null where any is missing or not finite."""
    good = embedding.isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.when(good, F.transform(embedding, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """Lists of integers as rows; missing trailing components are 0."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=kind)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _sample(rows: DataFrame, n: int) -> pa.Table:
    """About ``SAMPLE_ROWS`` different rows, chosen by a hash in every task."""
    share = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(2**40)) < int(2**40 * min(1.0, SAMPLE_ROWS / n))
    chosen = rows.select("vec_id", "vector").where(share).distinct().limit(2 * SAMPLE_ROWS).toArrow()
    return chosen if chosen.num_rows else rows.select("vec_id", "vector").limit(1).toArrow()


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of each query row.

    ``vectors`` has vec_id and vector (array of long; missing trailing
    components count as 0); rows with a null in either take no part.  Equal
    scores are ranked by the smaller vec_id.  A repeated vec_id never matches
    itself and counts once, with the best score of its vectors.  Scores must
    fit a long.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long"), "vector", is_query.alias("is_query")
    )
    peak = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), F.max(peak).alias("peak")).first()
    schema = "query_id long, vec_id long, score long"
    if not size.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, size.width)
    # floating point is faster, and exact below 2**53
    kind = np.float64 if (size.peak or 0) ** 2 * width < 2**53 else np.int64
    sample = _sample(rows, size.n)
    sample_ids, first = np.unique(sample["vec_id"].to_numpy(), return_index=True)
    points = _matrix(sample["vector"].combine_chunks(), width, kind)[first]
    shared = spark.sparkContext.broadcast((cover_tree(points.astype(float)), sample_ids, points))

    def add_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best score of each query within the sample; the final one is no lower."""
        _, ids, points = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = (_matrix(part.column("vector"), width, kind) @ points.T).astype(np.int64)
                scores[part.column("vec_id").to_numpy()[:, None] == ids] = NOTHING
                floor = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(scores), NOTHING)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(floor)], names=["vec_id", "vector", "floor"])

    queries = stored(
        rows.where("is_query")
        .select("vec_id", "vector")
        .distinct()
        .mapInArrow(add_floor, "vec_id long, vector array<long>, floor long"),
        "queries",
    )
    passes = max(1, -(-queries.count() * width // QUERY_ENTRIES))

    def search(number: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(passes)) == number
        block = spark.sparkContext.broadcast(queries.where(own).toArrow())  # about QUERY_ENTRIES numbers

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, asked = shared.value[0], block.value
            balls = place(tree, np.arange(asked.num_rows), _matrix(asked["vector"].combine_chunks(), width, kind))
            order = balls.ids
            balls = balls._replace(ids=asked["vec_id"].to_numpy()[order])
            best = BestMatches(tree, balls, asked["floor"].to_numpy()[order], k)
            waiting: list[pa.RecordBatch] = []

            def search_waiting() -> None:
                table = pa.Table.from_batches(waiting)
                near = _matrix(table["vector"].combine_chunks(), width, kind)
                best.search(place(tree, table["vec_id"].to_numpy(), near))
                waiting.clear()

            for batch in batches:
                waiting.append(batch)
                if sum(b.num_rows for b in waiting) * width >= DATA_ENTRIES:
                    search_waiting()
            if waiting:
                search_waiting()
            yield best.found()

        found = stored(rows.select("vec_id", "vector").mapInArrow(compare, schema), "matches")
        block.destroy()
        return found

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionByName, map(search, range(passes)))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
