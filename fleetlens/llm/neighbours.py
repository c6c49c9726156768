"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a sample of at most about ``SAMPLE`` vectors; every vector is
then filed under a leaf.  A query opens the nearest bin first: a priority
queue holds the branches seen so far by distance to their centre, so it leaves
a branch as soon as another one looks nearer.  How many leaves a query visits is
calibrated: for ``TRIALS`` queries the true neighbours are found by a full
search, and visits are widened until the wanted share of them is reached.

Nearness is the cosine in double precision; ties go to the smaller id.  Queries go to
the tasks in passes of bounded size, and each row is compared only with the
queries that visit its leaf, in whatever task reads it, so a crowded leaf is
shared by many tasks.  Rows with a null id or with a null, empty, zero or not finite
vector take no part; vectors are compared with those of the same length only.
Repeated rows are separate candidates, but a query never finds its own id.  An
empty table gives no rows.
"""

from __future__ import annotations

import functools
import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.components import stored
from fleetlens.llm.vectors import by_length, finite, k_best, passes

SAMPLE, TRIALS = 20_000, 400
BRANCHES, LEAF_SIZE = 8, 64
RECALL = 0.96
#: Scores of a matrix product may be off by this much; the final ones are computed apart.
SLACK = 1e-12


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaling by powers of two first keeps squares in range without rounding."""
    _, power = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -power)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``left`` and the same row of ``right``, always summed in the same order."""
    left, right = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1]) for x in (left, right))
    return (left * right).sum(axis=1) / np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))


def k_means(points: np.ndarray, k: int, random: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Centres of at most k clusters; clusters that lose all points are given up."""
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(steps):
        home = (points @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)
        count = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres = sums[count > 0] / count[count > 0, None]
    return centres


class Tree:
    """Centres of all nodes; ``children`` holds a node's first and last child, or nothing for a leaf."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_size: int = LEAF_SIZE):
        random = np.random.default_rng(0)
        centres, self.children, waiting = [sample.mean(axis=0)], [(0, 0)], [(0, sample)]
        while waiting:
            node, points = waiting.pop()
            if len(points) <= leaf_size:
                continue
            found = k_means(points, branches, random)
            home = (points @ found.T - (found * found).sum(axis=1) / 2).argmax(axis=1)
            parts = [points[home == i] for i in range(len(found))]
            if max(map(len, parts)) == len(points):
                continue  # nothing but copies
            self.children[node] = (len(centres), len(centres) + len(found))
            for centre, part in zip(found, parts):
                waiting.append((len(centres), part))
                centres.append(centre)
                self.children.append((0, 0))
        self.centres = np.array(centres)
        self.half = (self.centres * self.centres).sum(axis=1) / 2
        self.leaves = sum(last == 0 for _, last in self.children)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: always the nearest child."""
        node = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            at, rows = waiting.pop()
            first, last = self.children[at]
            if not last:
                node[rows] = at
                continue
            nearest = (points[rows] @ self.centres[first:last].T - self.half[first:last]).argmax(axis=1)
            waiting.extend((first + i, rows[nearest == i]) for i in np.unique(nearest).tolist())
        return node

    def visits(self, points: np.ndarray, most: int) -> np.ndarray:
        """For each point the first ``most`` leaves in best-bin-first order."""
        most = min(most, self.leaves)
        found = np.empty((len(points), most), np.int64)
        for row, point in enumerate(points):
            far = (self.half - self.centres @ point).tolist()
            queue, count = [(0.0, 0)], 0
            while count < most:
                _, node = heapq.heappop(queue)
                first, last = self.children[node]
                if last:
                    for child in range(first, last):
                        heapq.heappush(queue, (far[child], child))
                else:
                    found[row, count] = node
                    count += 1
        return found


def leaf_of(vector: str, tree: Tree) -> Column:
    """The leaf under which each vector is filed."""
    @F.arrow_udf(T.LongType())
    def file(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaf(units(next(by_length(column))[1])) if len(column) else [], pa.int64())

    return file(vector)


def search(index: DataFrame, queries: pa.Table, visits: np.ndarray, k: int) -> DataFrame:
    """(query, rank, id, score, leaf): the k nearest rows of ``index`` in the leaves that each query visits."""
    ids = queries["id"].to_numpy()
    _, vectors = next(by_length(queries["vector"]))
    asked = units(vectors)
    order = np.argsort(visits, axis=None, kind="stable")
    visited, bounds = np.unique(visits.ravel()[order], return_index=True)
    visitors = dict(zip(visited.tolist(), np.split(order // max(1, visits.shape[1]), bounds[1:])))

    def find(batches):
        best = tuple(np.empty(0, t) for t in (np.int64, float, np.int64, np.int64))
        least = np.full(len(ids), -np.inf)
        for batch in batches:
            leaves, keys, found = batch["leaf"].to_numpy(), batch["id"].to_numpy(), [best]
            for places, matrix in by_length(batch["vector"]):
                if matrix.shape[1] != asked.shape[1]:
                    continue
                near = units(matrix)
                at = leaves[places]
                for leaf in np.unique(at).tolist():
                    asking, rows = visitors.get(leaf), np.flatnonzero(at == leaf)
                    if asking is None:
                        continue
                    for start in range(0, len(asking), 1024):
                        some = asking[start:start + 1024]
                        scores = asked[some] @ near[rows].T
                        scores[ids[some, None] == keys[places[rows]]] = -np.inf
                        limit = least[some]
                        if len(rows) > k:
                            limit = np.maximum(limit, np.partition(scores, -k, axis=1)[:, -k])
                        query, column = np.nonzero((scores >= limit[:, None] - SLACK) & (scores > -np.inf))
                        row = rows[column]
                        exact = cosines(vectors[some[query]], matrix[row])
                        kept = k_best(query, exact, keys[places[row]], k)
                        found.append((some[query[kept]], exact[kept], keys[places[row[kept]]], at[row[kept]]))
            joined = [np.concatenate(x) for x in zip(*found)]
            kept = k_best(*joined[:3], k)
            best = tuple(x[kept] for x in joined)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
            worst = np.full(len(ids), np.inf)
            np.minimum.at(worst, best[0], best[1])
            least[full] = worst[full]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "score", "id", "leaf"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    hits = index.mapInArrow(find, "query long, score double, id long, leaf long")
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def calibrated(index: DataFrame, trials: pa.Table, tree: Tree, k: int, recall: float) -> int:
    """Leaves that queries must visit so that ``recall`` of the trials' true neighbours are found."""
    order = tree.visits(units(next(by_length(trials["vector"]))[1]), tree.leaves)
    true = search(index, trials, order, k).select("query", "leaf").toArrow()
    # The visit at which each true neighbour's leaf is opened.
    reached = np.sort((order[true["query"].to_numpy()] == true["leaf"].to_numpy()[:, None]).argmax(axis=1)) if len(true) else [0]
    return int(reached[math.ceil(recall * len(reached)) - 1]) + 1


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", recall: float = RECALL, sample: int = SAMPLE,
) -> DataFrame:
    """The k nearest rows of ``df`` for every row of ``queries``: query_id, rank, id and score.

    ``sample`` bounds the vectors that the tree is fitted on; all others are filed
    and searched.  ``recall`` is the share of true neighbours to be reached.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
            F.col("id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0))

    def some(rows: DataFrame, count: int, most: int) -> pa.Table:
        """About ``most`` rows, chosen by a hash, so that no task gathers more than its share of them."""
        if count > most:
            rows = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 40)) < int((1 << 40) * most / count))
        return rows.toArrow()

    rows, wanted, found = stored(usable(df), "vectors"), usable(queries), []
    counts = {r.length: r["count"] for r in rows.groupBy(F.size("vector").alias("length")).count().collect()}
    indexes: dict[int, tuple[DataFrame, Tree, int]] = {}
    for group in passes(wanted, "vector"):
        asked = group.toArrow()
        length = len(asked["vector"][0]) if len(asked) else 0
        if length not in counts:
            continue
        if length not in indexes:
            own = rows.where(F.size("vector") == length)
            tree = Tree(units(next(by_length(some(own, counts[length], sample)["vector"]))[1]))
            index = stored(own.withColumn("leaf", leaf_of("vector", tree)), "filed-vectors")
            asking = wanted.where(F.size("vector") == length)
            trials = some(asking, asking.count(), TRIALS)
            indexes[length] = index, tree, calibrated(index, trials, tree, k, recall) if len(trials) else tree.leaves
        index, tree, most = indexes[length]
        visits = tree.visits(units(next(by_length(asked["vector"]))[1]), most)
        named = df.sparkSession.createDataFrame(pa.table({"query": np.arange(len(asked)), "query_id": asked["id"]}))
        found.append(search(index, asked, visits, k).join(F.broadcast(named), "query").select("query_id", "rank", "id", "score"))
    if not found:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    return functools.reduce(DataFrame.union, found)


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
