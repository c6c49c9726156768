"""Hard negatives by Kronecker-packed inner products.

Components are scaled to integers.  Several candidates' components are biased to be
non-negative and put into separate fields of one wide integer; multiplying it
once per anchor component and adding up gives all their scores side by side.
Fields are wide enough for any sum, so scores are exact.  A wide integer is a
double, which holds 53 bits exactly, and so the products run as a matrix product;
components too large for that go into Python's unbounded integers.

An anchor's positives are its best other rows of the same label.  A positive's
hard negatives are the best rows of other labels whose score lies between a share
of the positive's score and the whole of it.  Ties go to the smaller id.

Anchors go to the tasks in passes of bounded size, every row is compared with all
anchors of a pass in the task that reads it, and only the best of each task are
shuffled.  Rows with a null id, a null label, or a null, empty or not finite vector take no part.
Vectors are compared with those of the same length only.  Repeated rows are
separate candidates, but no row is its own anchor's partner under the same id.
An empty table, or one without anchors, gives no rows.  Scores beyond 64 bits are returned as the outermost ones.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import stored
from fleetlens.llm.vectors import by_length, finite, k_best, passes

#: A double holds integers of so many bits exactly.
DOUBLE_BITS = 53
#: Candidates in one unbounded integer.
WIDE_FIELDS = 64
SCALE = 256
#: Anchors whose scores are held at once.
ROWS = 256


def integers(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) of each component."""
    return np.floor(SCALE * vectors)


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows: one row per anchor, one column per candidate."""
    count, length = candidates.shape
    bias = int(np.abs(candidates).max(initial=0))
    # No field's sum is larger than this in size, whatever the signs.
    most = length * int(np.abs(anchors).max(initial=0)) * 2 * bias
    width = (2 * most + 1).bit_length()
    if width < DOUBLE_BITS:
        kind, fields = float, (DOUBLE_BITS - 1) // width
    else:
        kind, fields = object, WIDE_FIELDS
        anchors, candidates = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (anchors, candidates))
    padded = np.zeros((-count % fields, length), candidates.dtype)
    biased = np.concatenate([candidates + bias, padded]).astype(kind).reshape(-1, fields, length)
    places = np.array([1 << width * i for i in range(fields)], object).astype(kind)
    packed = (biased * places[:, None]).sum(axis=1)
    # Lifting every field by ``most`` keeps a negative sum from borrowing from its neighbour.
    sums = anchors.astype(kind) @ packed.T + sum(most << width * i for i in range(fields))
    sums = sums.astype(np.int64 if kind is float else object)
    shifts = np.array([width * i for i in range(fields)], sums.dtype)
    unpacked = (sums[:, :, None] >> shifts & (1 << width) - 1).reshape(len(anchors), -1)[:, :count] - most
    # Take out what the bias added: bias times the sum of the anchor's components.
    return unpacked - bias * anchors.sum(axis=1).astype(unpacked.dtype)[:, None]


def largest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every allowed score that may be among its row's k highest."""
    if scores.shape[1] > k:
        lowest = scores.min(initial=0) - 1
        ranked = np.where(allowed, scores, lowest)
        allowed = allowed & (ranked >= np.partition(ranked, -k, axis=1)[:, -k:].min(axis=1, keepdims=True))
    return np.nonzero(allowed)


def nearest(rows: DataFrame, anchors: pa.Table, k: int, low: int = 0, high: int | None = None) -> DataFrame:
    """(query, rank, id, score): the k best partners of each row of ``anchors``, by its row number.

    Without ``high`` partners have the anchor's label; else another one, and a
    score from ``low`` to ``high`` percent of the anchor's ``bound``.
    """
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    # Queries of one anchor lie side by side and share its products.
    owner = np.cumsum(np.r_[False, ids[1:] != ids[:-1]]) if high is not None else np.arange(len(ids))
    _, vectors = next(by_length(anchors["vector"]))
    wanted = integers(vectors[np.unique(owner, return_index=True)[1]])
    bounds = anchors["bound"].to_numpy() if high is not None else None

    def find(batches):
        best = (np.empty(0, np.int64),) * 3
        for batch in batches:
            for places, matrix in by_length(batch["vector"]):
                if matrix.shape[1] != wanted.shape[1]:
                    continue
                keys, kinds, found = batch["id"].to_numpy()[places], batch["label"].to_numpy()[places], [best]
                candidates = integers(matrix)
                for start in range(0, len(ids), ROWS):
                    some = slice(start, start + ROWS)
                    asking, place = np.unique(owner[some], return_inverse=True)
                    scores = products(wanted[asking], candidates)[place]
                    same = labels[some, None] == kinds
                    if bounds is None:
                        allowed = same & (ids[some, None] != keys)
                    else:
                        bound = bounds[some, None].astype(scores.dtype)
                        allowed = ~same & (low * bound <= 100 * scores) & (100 * scores <= high * bound)
                    query, column = largest(scores, allowed, k)
                    values = np.clip(scores[query, column], 1 - 2**63, 2**63 - 1).astype(np.int64)
                    found.append((start + query, values, keys[column]))
                joined = [np.concatenate(x) for x in zip(*found)]
                kept = k_best(*joined, k)
                best = tuple(x[kept] for x in joined)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "score", "id"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    hits = rows.mapInArrow(find, "query long, score long, id long")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
) -> DataFrame:
    """For every anchor row and each of its positives, the hardest negatives in ``df``.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")).where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector"))

    rows, found = stored(usable(df), "labelled-vectors"), []
    for group in passes(usable(anchors), "vector"):
        asked = group.toArrow()
        if not asked.num_rows:
            continue
        near = nearest(rows, asked, positives).select("query", "score", "id").toArrow().sort_by("query")
        if not near.num_rows:
            continue
        pairs = asked.take(near["query"]).append_column("positive", near["id"]).append_column("bound", near["score"])
        named = df.sparkSession.createDataFrame(
            pa.table({"query": np.arange(len(pairs)), "anchor_id": pairs["id"], "positive_id": pairs["positive"], "positive_score": pairs["bound"]}))
        found.append(nearest(rows, pairs, negatives, low, high).join(F.broadcast(named), "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    if not found:
        return df.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return functools.reduce(DataFrame.union, found)


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh one's label is first moved to the next class."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings.select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))
