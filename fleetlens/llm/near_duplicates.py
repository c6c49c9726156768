"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Every shingle of five words starts a Poisson process whose rate is its weight;
each arrival falls on one register of the signature, and a register keeps the
shingle that reached it first.  A shingle is dropped as soon as its next arrival
would come after the latest register was reached.  The share of equal registers
of two texts estimates their probability Jaccard similarity.

Texts that agree in a whole band of registers are candidates.  Each bucket of
candidates is first compared with its hub, the text that shares most buckets
with others; only what the hubs leave unconnected is compared further, inside
tasks and in blocks of bounded size.  A link counts if the exact Jaccard
similarity of the two shingle sets reaches the threshold.

Equal texts are one text throughout, so copies cost nothing.  A null text
counts as empty; empty texts are copies of one another.  A text of fewer than
five words is one shingle.  Repeated rows and repeated ids stay separate rows.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.columns import Memo, resident, texts
from fleetlens.llm.components import components, stored

SHINGLE = 5
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
THRESHOLD = 0.8
#: Pairs whose registers agree less than this are not verified: about four standard errors below the threshold.
LEAST_AGREEMENT = 0.64
#: Texts compared with each other in one task.
BLOCK = 2000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@resident
def word_hashes() -> Memo:
    return Memo(lambda word: xxhash.xxh64_intdigest(word), 200_000)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """A 64-bit hash per run of five words, repeats included."""
    words = text.split()
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = mixed(total + GOLDEN) + hashes[i:i + count]
    return mixed(total)


def signatures(batch: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` 16-bit labels per text; repeated shingles weigh 1 + log2(count)."""
    text = np.repeat(np.arange(len(batch)), [len(b) for b in batch])
    shingle = np.concatenate([*batch, np.empty(0, np.uint64)])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])][:len(text)])
    weight = 1 + np.log2(np.diff(np.r_[first, len(text)]))
    text, shingle = text[first], shingle[first]
    reached = np.full(len(batch) * REGISTERS, np.inf)
    label = np.zeros(len(batch) * REGISTERS, np.uint16)
    now, step = np.zeros(len(text)), 0
    while len(text):
        ahead = max(1, 4096 // len(text))  # arrivals drawn at once
        draw = mixed(shingle[:, None] + np.arange(step, step + ahead, dtype=np.uint64) * GOLDEN)
        gaps = -np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / weight[:, None]
        times = now[:, None] + np.cumsum(gaps, axis=1)
        register = text[:, None] * REGISTERS + (mixed(draw + GOLDEN) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(reached, register.ravel(), times.ravel())
        row, column = np.nonzero(times == reached[register])
        label[register[row, column]] = (shingle[row] >> np.uint64(48)).astype(np.uint16)
        now, step = times[:, -1], step + ahead
        alive = now < reached.reshape(-1, REGISTERS).max(axis=1)[text]
        text, shingle, weight, now = text[alive], shingle[alive], weight[alive], now[alive]
    return label.reshape(-1, REGISTERS)


@F.arrow_udf(T.BinaryType())
def signature(column: pa.Array) -> pa.Array:
    """The signature of each text as bytes; null for a text without words."""
    found: list[bytes | None] = []
    batch: list[np.ndarray] = []

    def flush() -> None:
        found.extend(row.tobytes() if len(b) else None for b, row in zip(batch, signatures(batch)))
        batch.clear()

    for text in texts(column):
        batch.append(shingles(text))
        if len(batch) == 64:
            flush()
    flush()
    return pa.array(found, pa.binary())


@F.arrow_udf(T.DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of the shingle sets of two texts."""
    @functools.lru_cache(maxsize=4)
    def known(text: str) -> np.ndarray:
        return np.unique(shingles(text))

    found = []
    for a, b in zip(texts(left), texts(right)):
        a, b = known(a), np.unique(shingles(b))
        common = len(np.intersect1d(a, b, assume_unique=True))
        found.append(common / max(1, len(a) + len(b) - common))
    return pa.array(found, pa.float64())


def text_key(text: str = "text") -> Column:
    """Sixteen bytes that stand for a whole text."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def verified(pairs: DataFrame, text: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough."""
    sides = pairs.join(text.select(F.col("key").alias("b"), F.col("text").alias("right")), "b")
    both = sides.join(text.select(F.col("key").alias("a"), F.col("text").alias("left")), "a")
    return both.select("a", "b", similarity("left", "right").alias("similarity")).where(F.col("similarity") >= threshold)


def bucket_members(signed: DataFrame) -> DataFrame:
    """(bucket, band, key, size) of every bucket with at least two texts."""
    bands = F.posexplode(F.array(*(
        F.xxhash64(F.lit(i), F.substring("signature", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(BANDS))))
    rows = signed.where("signature is not null").select("key", bands.alias("band", "bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "bucket")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Every text with the hub of each of its buckets."""
    support = members.groupBy("key").agg(F.sum("size").alias("support"))
    hubs = members.join(support, "key").groupBy("bucket").agg(F.max(F.struct("support", "key")).alias("hub"))
    return members.join(hubs, "bucket").select(F.col("hub.key").alias("a"), F.col("key").alias("b")).where("a <> b").distinct()


@F.arrow_udf(T.BinaryType())
def shingle_set(column: pa.Array) -> pa.Array:
    """The different shingles of each text as sorted 32-bit hashes."""
    return pa.array([np.unique((shingles(t) >> np.uint64(32)).astype(np.uint32)).tobytes() for t in texts(column)], pa.binary())


def open_links(members: DataFrame, classes: DataFrame, signed: DataFrame, text: DataFrame, threshold: float) -> DataFrame:
    """Further links (a, b) between similar texts in a common bucket that the hubs left unconnected.

    A bucket is dealt into blocks and each pair of blocks is compared in one
    task: by signature, then exactly.  A pair is compared in the first bucket
    it shares, and only if it would connect something new.
    """
    marked = members.join(classes, F.col("key") == F.col("node"), "left").select(
        "bucket", "band", "key", F.coalesce("component", "key").alias("component"))
    mixed = marked.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    unsettled = stored(marked.join(mixed.select("bucket", "size"), "bucket"), "open-buckets")
    wanted = unsettled.select("key").distinct()
    sets = text.join(wanted, "key", "left_semi").select("key", shingle_set("text").alias("set"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    dealt = unsettled.join(signed.join(sets, "key"), "key").select(
        "bucket", "band", "key", "component", "signature", "set", own.alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        labels = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        keys, own, band = table["key"].to_pylist(), table["own"].to_numpy(), table["band"][0].as_py()
        sets = [np.frombuffer(x, np.uint32) for x in table["set"].to_pylist()]
        group = table["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        crossing = own.min() != own.max()
        links = []
        for i in range(len(keys) - 1):
            rest = slice(i + 1, None)
            near = group[rest] != group[i]
            if crossing:
                near &= own[rest] != own[i]
            others = i + 1 + np.flatnonzero(near)
            equal = labels[others] == labels[i]
            first = equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
            for j in others[first & (equal.mean(axis=1) >= LEAST_AGREEMENT)].tolist():
                if group[i] != group[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if common >= threshold * (len(sets[i]) + len(sets[j]) - common):
                        group[group == group[j]] = group[i]
                        links.append((keys[i], keys[j]))
        return pa.table({"a": pa.array([x[0] for x in links], pa.binary()), "b": pa.array([x[1] for x in links], pa.binary())})

    return dealt.groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).applyInArrow(
        compare, "a binary, b binary")


def duplicate_classes(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``df``: ``key``, text_key, class_key, class_id and class_size.

    ``class_id`` is the smallest id in the class; it is null only if no row of
    the class has an id.  ``class_size`` counts rows.
    """
    keyed = df.select(F.col(key).alias("id"), F.col(text).alias("text"), text_key(text).alias("key"))
    signed = stored(keyed.select("key", signature("text").alias("signature")).groupBy("key").agg(
        F.min("signature").alias("signature")), "signatures")
    members = stored(bucket_members(signed), "buckets")
    # Whole texts are shuffled once, after copies are merged; both comparisons read them from here.
    # The optimizer would move a semi join below the grouping, and shuffle every copy.
    candidates = stored(keyed.groupBy("key").agg(F.min("text").alias("text")).join(
        members.select("key").distinct(), "key"), "candidate-texts")
    links = stored(verified(hub_pairs(members), candidates, threshold), "verified-links")
    further = open_links(members, components(links), signed, candidates, threshold)
    classes = components(links.select("a", "b").union(further))
    rows = keyed.select("id", "key")
    named = rows.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("rows")).join(
        classes, F.col("key") == F.col("node"), "left").select(
        "key", "id", "rows", F.coalesce("component", "key").alias("class_key"))
    summed = named.groupBy("class_key").agg(F.min("id").alias("class_id"), F.sum("rows").alias("class_size"))
    return rows.join(named.select("key", "class_key").join(summed, "class_key"), "key").select(
        F.col("id").alias(key), F.col("key").alias("text_key"), "class_key", "class_id", "class_size")


def keep_one(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each class, one row with the smallest id stays."""
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("id"), F.col("text_key").alias("key"))
    first = duplicate_classes(df, key, text, threshold).groupBy("class_key").agg(F.min(order).alias("first")).select("first.*")
    rows = df.select(F.col(key).alias("id"), text_key(text).alias("key"), F.struct(*map(F.col, df.columns)).alias("row"))
    kept = rows.alias("r").join(first.alias("f"), (F.col("r.key") == F.col("f.key")) & F.col("r.id").eqNullSafe(F.col("f.id")), "left_semi")
    return kept.dropDuplicates(["key", "id"]).select("row.*")


def class_report(documents: DataFrame) -> DataFrame:
    """Per document: its class's smallest id and number of documents."""
    return duplicate_classes(documents).select("doc_id", "class_id", "class_size")
