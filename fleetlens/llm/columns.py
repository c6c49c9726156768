"""Shared helpers of the corpus operators: bounded memos and list-valued Arrow results."""

from __future__ import annotations

import ctypes
import functools
import gc
import sys

import numpy as np
import pyarrow as pa


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when ``limit`` keys are held."""

    def __init__(self, function, limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


_held: dict = {}


def release_memory() -> None:
    """Give memory that Python, Arrow and native libraries no longer use back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def resident(build):
    """Keep the last result of ``build`` in a Python worker until another such function is called there.

    Workers live on from stage to stage, so what each operator remembers would add up.
    So would freed memory that stays with its allocator.
    """
    @functools.wraps(build)
    def get(*arguments):
        key = build.__qualname__, arguments
        if _held.get("key") != key:
            _held.clear()
            release_memory()
            _held.update(key=key, value=build(*arguments))
        return _held["value"]

    return get


def texts(column: pa.Array):
    """The column's strings one by one; a null counts as an empty text."""
    for value in column:
        yield value.as_py() or ""


def int_lists(packed: list[bytes]) -> pa.Array:
    """An array<int> column from one buffer of native 32-bit integers per row."""
    offsets = np.zeros(len(packed) + 1, np.int64)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    values = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def list_rows(column: pa.Array):
    """The rows of an integer list column as NumPy slices; a null row counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield values[offsets[i]:offsets[i + 1]] if valid[i] else values[:0]
