"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Trees are fitted on a bounded sample of vectors, and every vector is filed under one leaf of each
tree. A query goes down all trees at once by one priority queue, always at the place whose splits it
is least far beyond, until the leaves it has reached hold enough vectors. These are ranked by their
inner product, leaf by leaf, as matrix products.

How many trees there are and how far a query searches follow from the sample: for a few of its vectors
the true neighbours are known, and the cheapest forest that finds nearly all of them is taken. Vectors
without any structure end in one tree of which nearly all leaves are searched, so that no vector is
compared more than once. Each query starts with its nearest vectors of the sample, and leaves return only
what is as near as these.

Equal vectors are handled once, with the few of their ids that can be among the nearest, so a vector
that fills a third of the table is neither compared nor returned in all its copies.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe.operators.common import materialize

#: Vectors on which the trees are fitted, on the driver.
SAMPLE = 32_768
TREES = 8
LEAF = 16_384
#: Share of the sample's true neighbours that a search must find, and vectors it is measured with.
RECALL, ASKED = 0.97, 256
#: Least number of vectors that the leaves of a query hold over all trees.
SEARCH_LEAST = 20_000
#: Queries that are compared with a leaf by one task.
QUERIES = 65_536


@dataclass
class Forest:
    """Splits of all trees: node i of a tree has the children 2i+1 and 2i+2, leaves come last."""

    directions: np.ndarray  # tree, node, dimension
    offsets: np.ndarray  # tree, node
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, trees: int = TREES, seed: int = 11) -> Forest:
        """Each split halves the sample between two of its vectors. The number of leaves follows
        `rows`, as far as the sample can tell them apart."""
        depth = max(0, math.ceil(math.log2(max(1, min(rows / LEAF, len(sample) / 4)))))
        random = np.random.default_rng(seed)
        nodes = (1 << depth) - 1
        forest = cls(np.zeros((trees, nodes, sample.shape[1]), np.float32), np.zeros((trees, nodes), np.float32), depth)
        for tree in range(trees):
            own = [np.arange(len(sample))]
            for node in range(nodes):
                rows_here = own[node]
                if len(rows_here) > 1:
                    a, b = random.choice(rows_here, 2, replace=False)
                    direction = sample[a] - sample[b]
                    direction /= max(np.linalg.norm(direction), 1e-12)
                else:
                    direction = random.normal(size=sample.shape[1]) / math.sqrt(sample.shape[1])
                side = sample[rows_here] @ direction
                offset = np.median(side) if len(side) else 0.0
                forest.directions[tree, node], forest.offsets[tree, node] = direction, offset
                own += [rows_here[side <= offset], rows_here[side > offset]]
        return forest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree (vector, tree)."""
        at = np.zeros((len(vectors), len(self.offsets)), np.int64)
        for tree in range(len(self.offsets)):
            for _ in range(self.depth):
                node = at[:, tree]
                side = np.einsum("ij,ij->i", vectors, self.directions[tree, node]) > self.offsets[tree, node]
                at[:, tree] = 2 * node + 1 + side
        return at - ((1 << self.depth) - 1)

    def reach(self, query: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
        """(tree, leaf) in the order of the shared queue, until they hold `wanted` vectors."""
        first_leaf, found, held = (1 << self.depth) - 1, [], 0
        margins = self.directions @ query - self.offsets
        queue = [(0.0, tree, 0) for tree in range(len(self.offsets))]
        while queue and held < wanted:
            beyond, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(margins[tree, node])
                near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(beyond, abs(margin)), tree, far))
                node = near
            found.append((tree, node - first_leaf))
            held += int(sizes[tree, node - first_leaf])
        return found

    def cheapest(self, sample: np.ndarray, k: int) -> tuple[Forest, float]:
        """The first trees that find the `k` nearest of the sample's vectors at least cost, and that
        cost: the vectors in the leaves to search, as a share of all. It is 1 at most."""
        asked, leaves = sample[:ASKED], self.leaves(sample)
        product = asked @ sample.T
        product[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        near = np.argsort(-product, axis=1)[:, :max(1, min(k, len(sample) - 1))]
        best, trees = self, 1
        least = math.inf
        while trees <= len(self.offsets):
            forest = Forest(self.directions[:trees], self.offsets[:trees], self.depth)
            sizes = np.stack([np.bincount(leaves[:, t], minlength=1 << self.depth) for t in range(trees)])
            cost = np.empty(near.shape)
            for row, query in enumerate(asked):
                held, at = 0, np.full(sizes.shape, np.inf)
                for tree, leaf in forest.reach(query, sizes, sizes.sum()):
                    held += sizes[tree, leaf]
                    at[tree, leaf] = held / len(sample)
                cost[row] = at[np.arange(trees), leaves[near[row], :trees]].min(axis=1)
            share = float(np.quantile(cost, RECALL, method="higher"))
            if share < least:
                best, least = forest, share
            trees *= 2
        return best, least


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that take part: no null, zero or non-finite vectors, and those
    of the most frequent length only."""
    v = F.col("embedding").cast("array<float>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("vector")).where(
        "vec_id is not null and vector is not null").where(finite & F.exists(v, lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def _exact(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, share: float | None = None) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` vectors with the largest inner product.

    `vectors` has vec_id and embedding; `is_query` chooses the queries by vec_id. The score is the
    inner product in double precision, ties go to the smaller vec_id, and a query is never its own
    neighbour. Rows left out by `usable` take no part. `share` of all vectors are searched for a query,
    or as many as `Forest.cheapest` finds necessary. With at most a few thousand different vectors the
    search is exhaustive.
    """
    spark, rows = vectors.sparkSession, usable(vectors)
    own = Window.partitionBy("vector").orderBy("vec_id")
    distinct = materialize(rows.withColumn("_n", F.row_number().over(own)).where(F.col("_n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("class", F.col("ids")[0]))
    queries = materialize(rows.where(is_query).join(distinct.select("vector", "class"), "vector").select("vec_id", "class"))
    square = _exact("vector", "vector")
    count, largest = distinct.agg(F.count("*"), F.max(square)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)

    def longer(own: np.ndarray) -> np.ndarray:
        """One more dimension makes all vectors equally long, so the nearest have the largest product."""
        rest = np.sqrt(np.maximum(largest - np.einsum("ij,ij->i", own.astype(np.float64), own), 0))
        return np.column_stack([own, rest]).astype(np.float32)

    drawn = distinct.select("class", "vector").orderBy(F.xxhash64("class")).limit(SAMPLE).toArrow()
    sample = _matrix(drawn.column("vector"))
    forest, enough = Forest.fit(longer(sample), count).cheapest(longer(sample), k)
    shared = spark.sparkContext.broadcast((forest, sample, drawn.column("class").to_numpy()))
    parts = math.ceil(max(1, queries.select("class").distinct().count()) / QUERIES)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value[0].leaves(longer(_matrix(batch.column(1))))
            for tree in range(leaves.shape[1]):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaves), tree, np.int32)), pa.array(leaves[:, tree].astype(np.int32)),
                                                  batch.column(0), batch.column(1)], ["tree", "leaf", "class", "vector"])

    members = materialize(distinct.select("class", "vector").mapInArrow(file, "tree int, leaf int, class long, vector array<float>"))
    sizes = np.zeros((len(forest.offsets), 1 << forest.depth), np.int64)
    for r in members.groupBy("tree", "leaf").count().collect():
        sizes[r.tree, r.leaf] = r["count"]
    wanted = max((share or enough) * count, SEARCH_LEAST)
    # More than single precision can be wrong by in a product.
    slack = 1e-5 * largest

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest vectors of the sample, and the product that they reach."""
        _, sample, ids = shared.value
        n = min(k + 1, len(sample))
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                own = _matrix(batch.column(1))
                near = np.argpartition(own @ sample.T, len(sample) - n, axis=1)[:, len(sample) - n:]
                score = np.einsum("ij,ikj->ik", own.astype(np.float64), sample[near])
                least = score.min(axis=1) - slack if n > k else np.full(len(own), -np.inf)
                ends = pa.array(np.arange(0, near.size + 1, n, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(least), pa.ListArray.from_arrays(ends, pa.array(ids[near].ravel())),
                     pa.ListArray.from_arrays(ends, pa.array(score.round(9).ravel()))], ["class", "vector", "least", "near", "score"])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch, at = whole.slice(first, 256), []
                for row, vector in enumerate(_matrix(batch.column(1))):
                    query = np.append(vector, np.float32(0)) * np.float32(math.sqrt(largest) / np.linalg.norm(vector.astype(np.float64)))
                    at += [(row, tree, leaf) for tree, leaf in shared.value[0].reach(query, sizes, wanted)]
                row, tree, leaf = np.array(at, np.int32).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(leaf), *[c.take(pa.array(row)) for c in batch.columns]],
                                                 ["tree", "leaf", "class", "vector", "least"])

    started = materialize(distinct.join(queries.select("class").distinct(), "class", "left_semi").select("class", "vector").mapInArrow(
        start, "class long, vector array<float>, least double, near array<long>, score array<double>"))
    part = F.pmod(F.xxhash64("class"), F.lit(parts)).cast("int")
    visits = started.select("class", "vector", "least").mapInArrow(
        reach, "tree int, leaf int, class long, vector array<float>, least double").withColumn("part", part)

    def rank(here: pa.Table, asked: pa.Table) -> pa.Table:
        """The best of one leaf for every query that reached it."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if here.num_rows and asked.num_rows:
            members, ids = _matrix(here.column("vector")), here.column("class").to_numpy()
            wanted, query, least = _matrix(asked.column("vector")), asked.column("class").to_numpy(), asked.column("least").to_numpy()
            for first in range(0, len(wanted), 256):
                own = wanted[first:first + 256]
                row, near = np.nonzero(own @ members.T >= least[first:first + 256, None].astype(np.float32))
                score = np.concatenate([np.einsum("ij,ij->i", own[row[i:i + 65536]].astype(np.float64), members[near[i:i + 65536]])
                                        for i in range(0, len(row), 65536)] or [np.empty(0)]).round(9)
                # Of equal products the smallest ids win.
                order = np.lexsort((ids[near], -score, row))
                row, near, score = row[order], near[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) <= k
                found.append((query[first + row[best]], ids[near[best]], score[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["class", "near", "score"])

    dealt = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = dealt.groupBy("tree", "leaf", "part").cogroup(visits.groupBy("tree", "leaf", "part")).applyInArrow(
        rank, "class long, near long, score double")
    seen = started.select("class", F.inline(F.arrays_zip("near", "score")))
    found = found.union(seen).groupBy("class", "near").agg(F.max("score").alias("score"))
    best = Window.partitionBy("class").orderBy(F.desc("score"), "near")
    pairs = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).select("class", "near")
    scored = (pairs.join(distinct.select("class", F.col("vector").alias("_q")), "class")
              .join(distinct.select(F.col("class").alias("near"), "ids", F.col("vector").alias("_v")), "near")
              .select("class", "ids", _exact("_q", "_v").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.select(F.col("vec_id").alias("query_id"), "class").distinct().join(scored, "class")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
