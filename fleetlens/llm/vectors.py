"""Shared helpers of the vector operators: usable rows, matrices and the k best of each query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components of the queries that are sent to the tasks in one pass (8 bytes each).
PASS_COMPONENTS = 1 << 20


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    x = F.col(vector)
    return F.coalesce((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(lengths) and lengths.min() == lengths.max():
        yield np.arange(len(lengths)), values.reshape(len(lengths), -1)
        return
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows, None] + np.arange(length)]


def k_best(query: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties by smaller key; best first."""
    order = np.lexsort((key, -score, query))
    first = np.r_[True, query[order][1:] != query[order][:-1]][:len(order)]
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[rank < k]


def passes(queries: DataFrame, vector: str) -> Iterator[DataFrame]:
    """The queries in groups of at most about ``PASS_COMPONENTS`` components, vectors of one length each."""
    sizes = queries.groupBy(F.size(vector).alias("length")).count().orderBy("length").collect()
    for length, count in sizes:
        groups = -(-length * count // PASS_COMPONENTS)
        rows = queries.where(F.size(vector) == length)
        for group in range(groups):
            yield rows.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)) == group)
