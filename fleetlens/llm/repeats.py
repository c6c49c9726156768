"""Remove passages that occur more than once anywhere in the corpus, byte by byte.

A window is a run of ``WIDTH`` bytes.  Each byte inside a window that also starts
anywhere else is removed.  Sorting all suffixes of a large corpus would take many
times its size on disk, so the search works upwards from a sparse sample instead:

1. Every window has an anchor, a short grain inside it that depends only on the
   window's bytes.  Neighbouring windows share it; together they form a stretch.
2. Stretches whose anchor occurs once hold no repeated window.  Those that are
   equal as a whole hold only repeated ones.
3. What remains is compared window by window, among stretches with one anchor.

A null text counts as empty.  Texts shorter than a window stay whole.  Copies of a
text repeat each other, so all of them are emptied.  Matches never cross texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.components import stored
from fleetlens.llm.near_duplicates import text_key
from fleetlens.llm.windows import anchors, window_hashes

WIDTH = 400
GRAIN = 48
#: Different stretches with one anchor that are compared in one task; larger groups are compared by shuffling.
GROUP = 5_000

STRETCHES = T.ArrayType(T.StructType([
    T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()),
    T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]))
RANGES = "array<struct<first:int,last:int>>"


def as_bytes(value: pa.Scalar) -> bytes:
    return (value.as_py() or "").encode()


def stretches(width: int, grain: int):
    """Column function: the stretches of a text, with hashes of anchor and content."""
    @F.arrow_udf(STRETCHES)
    def find(column: pa.Array) -> pa.Array:
        parts, offsets = [], [0]
        for value in column:
            data = as_bytes(value)
            _, grains, first, last = anchors(np.frombuffer(data, np.uint8), width, grain)
            content = [xxhash.xxh64_intdigest(data[i:j + width]) for i, j in zip(first.tolist(), last.tolist())]
            parts.append((grains.astype(np.int64), np.array(content, np.uint64).astype(np.int64), first, last))
            offsets.append(offsets[-1] + len(first))
        columns = [np.concatenate([p[i] for p in parts] or [[]]) for i in range(4)]
        rows = pa.StructArray.from_arrays(
            [pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.int32, np.int32))],
            ["anchor", "content", "first", "last"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return find


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def compared(unlike: DataFrame, width: int) -> DataFrame:
    """(anchor, content, ranges): which windows of each stretch occur more than once.

    ``unlike`` has one row per different stretch: anchor, content, data, copies
    and the number of different stretches with that anchor.
    """
    schema = f"anchor long, content long, ranges {RANGES}"
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def compare(table: pa.Table) -> pa.Table:
        hashes = [window_hashes(np.frombuffer(d.as_py(), np.uint8), width) for d in table["data"]]
        sizes = [len(h) for h in hashes]
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        copies = np.repeat(table["copies"].to_numpy(), sizes)
        repeated = np.bincount(which, copies)[which] > 1
        found = [[{"first": i, "last": j} for i, j in runs(part)] for part in np.split(repeated, np.cumsum(sizes)[:-1])]
        return pa.table({"anchor": table["anchor"], "content": table["content"], "ranges": pa.array(found, kind)})

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def windows(column: pa.Array) -> pa.Array:
        return pa.array([window_hashes(np.frombuffer(d.as_py(), np.uint8), width).astype(np.int64) for d in column], pa.list_(pa.int64()))

    small = unlike.where(F.col("unlike") <= GROUP).select("anchor", "content", "data", "copies").groupBy("anchor").applyInArrow(compare, schema)
    rows = unlike.where(F.col("unlike") > GROUP).select("anchor", "content", "copies", F.posexplode(windows("data")).alias("place", "window"))
    repeated = rows.groupBy("window").agg(F.sum("copies").alias("copies")).where("copies > 1").select("window")
    place = F.struct(F.col("place").alias("first"), F.col("place").alias("last"))
    large = rows.join(repeated, "window").groupBy("anchor", "content").agg(F.collect_list(place).cast(RANGES).alias("ranges"))
    return small.union(large)


def repeated_ranges(keyed: DataFrame, width: int = WIDTH, grain: int = GRAIN) -> DataFrame:
    """(key, ranges): starts of repeated windows in each different text that has any.

    ``keyed`` has text and its key; it may hold copies.
    """
    found = stored(keyed.select("key", F.explode(stretches(width, grain)("text")).alias("s")).select("key", "s.*").groupBy(
        "key", "anchor", "content", "first", "last").agg(F.count("*").alias("copies")), "stretches")
    contents = found.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "first", "last")).alias("example"))
    groups = contents.groupBy("anchor").agg(F.count("*").alias("unlike"), F.sum("copies").alias("total")).where("total > 1")
    repeated = stored(contents.join(groups.drop("total"), "anchor"), "repeated-anchors")

    mixed = repeated.where("unlike > 1").select("example.*", "anchor", "content", "copies", "unlike")
    wanted = mixed.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor", "content", "copies", "unlike")).alias("wanted"))
    text = keyed.join(wanted.select("key"), "key", "left_semi").groupBy("key").agg(F.min("text").alias("text"))
    cut = text.join(wanted, "key").select(F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
    unlike = cut.select("w.anchor", "w.content", "w.copies", "w.unlike", F.substring(
        "text", F.col("w.first") + 1, F.col("w.last") - F.col("w.first") + width).alias("data"))
    whole = repeated.where("unlike = 1").select("anchor", "content", F.lit(None).cast(RANGES).alias("ranges"))
    verdicts = compared(unlike, width).where(F.size("ranges") > 0).union(whole)

    placed = found.join(verdicts, ["anchor", "content"]).select("key", F.when(
        F.col("ranges").isNull(), F.array(F.struct("first", "last"))).otherwise(F.transform(
            "ranges", lambda r: F.struct((F.col("first") + r["first"]).alias("first"), (F.col("first") + r["last"]).alias("last")))).alias("ranges"))
    return placed.groupBy("key").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def remover(width: int):
    """Column function: the bytes of a text outside its repeated windows, and the removed spans."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(
        T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])

    @F.arrow_udf(kind)
    def remove(text: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, removed = [], []
        for value, marks in zip(text, ranges):
            data, parts, spans, done = as_bytes(value), [], [], 0
            for first, last in sorted((r["first"], r["last"] + width) for r in marks.as_py() or ()):
                if spans and first <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], last)
                else:
                    spans.append({"start": first, "end": last})
            for s in spans:
                parts.append(data[done:s["start"]])
                done = s["end"]
            kept.append(b"".join([*parts, data[done:]]))
            removed.append(spans)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))], ["kept", "removed"])

    return remove


def remove_repeats(df: DataFrame, text: str = "text", width: int = WIDTH, grain: int = GRAIN) -> DataFrame:
    """Add ``kept`` (the remaining bytes) and ``removed`` (byte spans) to every row of ``df``."""
    keyed = df.select(F.col(text).alias("text"), text_key(text).alias("key"))
    ranges = repeated_ranges(keyed, width, grain)
    rows = df.select(F.struct(*map(F.col, df.columns)).alias("row"), text_key(text).alias("key"))
    cleaned = rows.join(ranges, "key", "left").select("row", remover(width)(F.col("row").getField(text), F.col("ranges")).alias("cleaned"))
    others = [F.col("row").getField(c).alias(c) for c in df.columns if c not in ("kept", "removed")]
    return cleaned.select(*others, "cleaned.kept", "cleaned.removed")


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per document: size in bytes, bytes and spans removed, and a digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents.select("doc_id", "text")).select(
        "doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
