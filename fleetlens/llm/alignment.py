"""Alignment of two tokenizers' tokens over the same text.

Both encode a text with a space before it.  Byte offsets at which tokens of
both end are shared cuts; between two neighbouring cuts lies a group, in which
overlapping tokens are linked.  ``shared_cuts`` divides and conquers: it looks for a
common end near the middle of an interval by bisection, and goes on in both
halves; an interval without one is a group.  All open intervals of many texts are
halved at once.

No token of either vocabulary reaches from a visible character over the space
behind it, so each task encodes a word between such spaces once and remembers its ids.

A null or empty text has no tokens, nor does one whose tokens do not spell it (a
vocabulary may rewrite rare characters).  Repeated rows are aligned alike and each
counts as a document.  An empty table gives no rows.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.columns import int_lists, list_rows, resident, texts
from fleetlens.llm.components import stored

#: Words remembered by a task, and the longest of them in characters.
KNOWN, LONGEST = 400_000, 100
#: Characters aligned at once.
TOGETHER = 500_000
#: Linked pairs whose counts are sent to the tasks in one pass (8 bytes each).
PASS_PAIRS = 4_000_000
#: Where a text is cut, and what shows that this is not at every space.
BORDER = re.compile(r"(?<=\S)(?= )")
BESIDE_SPACE = re.compile(r"^ |\s | $")
#: Bits of the second vocabulary's ids in a link; the first may have twice as many ids.
SHIFT = 15
PIECE_SPACE = "▁"


def shared_cuts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens end at shared cuts, from the byte offsets at which tokens end.

    ``last_a`` and ``last_b`` are the last tokens of each text, which end alike.
    """
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    cut_a[last_a], cut_b[last_b] = True, True
    # Open intervals: first and last token on both sides, and how many places near the middle were tried.
    low_a, low_b = np.r_[0, last_a[:-1] + 1], np.r_[0, last_b[:-1] + 1]
    intervals = np.stack([low_a, last_a, low_b, last_b, np.zeros_like(low_a)])
    while intervals.size:
        # The last token's end is the interval's own, so one place fewer than tokens can be tried.
        intervals = intervals[:, (intervals[1] - intervals[0] > intervals[4]) & (intervals[3] > intervals[2])]
        low_a, high_a, low_b, high_b, tried = intervals
        # From the middle outwards, first to the right.
        at = (low_a + high_a - 1) // 2 + np.where(tried % 2, (tried + 1) // 2, -(tried // 2))
        place = np.searchsorted(b, a[at])
        common = b[place] == a[at]
        cut_a[at[common]], cut_b[place[common]] = True, True
        left = np.stack([low_a, at, low_b, place, np.zeros_like(at)])[:, common]
        right = np.stack([at + 1, high_a, place + 1, high_b, np.zeros_like(at)])[:, common]
        rest = intervals[:, ~common]
        rest[4] += 1
        intervals = np.concatenate([left, right, rest], axis=1)
    return cut_a, cut_b


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """A byte-level vocabulary (a) and a piece vocabulary (b), with the words aligned so far."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        value = byte_values()
        tokens = {i: token for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = [bytes(map(value.__getitem__, tokens.get(i, ""))) for i in range(max(tokens) + 1)]
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id(PIECE_SPACE)
        tokens = self.a_bytes, self.b_bytes
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in tokens]
        self.begins = [np.array([t[:1] == b" " for t in side]) for side in tokens]
        # A token's number and the sign behind it: a comma, or what ends its side of a group.
        self.numbers = [f"{i}{sign}" for side, last in zip(tokens, "|;") for i in range(len(side)) for sign in (",", last)]
        self.first_b = 2 * len(self.a_bytes)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(PIECE_SPACE, " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both vocabularies' ids of a text that begins with a space; None if the tokens do not spell it."""
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:]) if len(text) > 1 else [self.space]
        whole = text.encode()
        if b"".join([self.b_bytes[i] for i in b]) != whole or b"".join([self.a_bytes[i] for i in a]) != whole:
            return None
        return np.array(a, np.int32), np.array(b, np.int32)

    def learn(self, chunks: set[str]) -> None:
        """Encode new chunks of text, each with a space before it.

        Those without a space are encoded as one text, which is faster, and cut at its spaces.
        """
        plain = [c for c in chunks if c and " " not in c and PIECE_SPACE not in c and not c[-1].isspace()]
        coded = self.encode(" " + " ".join(plain)) if plain else None
        if coded:
            parts = []
            for ids, begins in zip(coded, self.begins):
                places, data = (4 * np.flatnonzero(begins[ids])).tolist(), ids.tobytes()
                parts.append([data[i:j] for i, j in zip(places, [*places[1:], len(data)])])
            self.known.update(zip(plain, zip(*parts)))
        for chunk in chunks.difference(self.known):
            coded = self.encode(" " + chunk)
            self.known[chunk] = coded and tuple(ids.tobytes() for ids in coded)

    def ids(self, batch: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both vocabularies' ids of each text; none if its tokens do not spell it."""
        chunks = [[c[1:] for c in BORDER.split(" " + t)] if BESIDE_SPACE.search(t) else t.split(" ") for t in batch]
        new = set().union(*chunks).difference(self.known)
        if len(self.known) > KNOWN:
            self.known.clear()
            new = set().union(*chunks)
        self.learn(new)
        found = []
        for text, parts in zip(batch, chunks):
            coded = list(map(self.known.__getitem__, parts)) if text else [None]
            a, b = ((), ()) if None in coded else zip(*coded)
            found.append((np.frombuffer(b"".join(a), np.int32), np.frombuffer(b"".join(b), np.int32)))
        for chunk in new:
            if len(chunk) > LONGEST:
                del self.known[chunk]
        return found

    def align(self, pairs: list[tuple[np.ndarray, np.ndarray]]):
        """For each pair of id lists over one text: counts, groups as text, different links and how often each occurs."""
        full = [i for i, (a, _) in enumerate(pairs) if len(a)]
        found = [((0, 0, 0, 0), "", b"", b"")] * len(pairs)
        if not full:
            return found
        a, b = (np.concatenate([pairs[i][side] for i in full]) for side in (0, 1))
        until_a, until_b = (np.cumsum([len(pairs[i][side]) for i in full]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cut_a, cut_b = shared_cuts(ends_a, ends_b, until_a - 1, until_b - 1)
        # Each end closes one overlap of two tokens; a shared one would count twice.
        over_a = a << SHIFT | b[np.searchsorted(ends_b, ends_a)]
        over_b = (a[np.searchsorted(ends_a, ends_b)] << SHIFT | b)[~cut_b]
        # Where each token's number stands when every group's a tokens are followed by its b tokens.
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.r_[0, np.flatnonzero(cut_b) + 1][group_a]] = 2 * a + cut_a
        written[np.arange(len(b)) + (np.flatnonzero(cut_a) + 1)[group_b]] = self.first_b + 2 * b + cut_b
        groups, single_b = np.r_[0, np.cumsum(cut_a)][until_a], np.r_[0, np.cumsum(~cut_b)][until_b]
        start_a = start_b = start_group = start_single = 0
        for i, end_a, end_b, group, single in zip(full, until_a.tolist(), until_b.tolist(), groups.tolist(), single_b.tolist()):
            links, often = np.unique(np.concatenate([over_a[start_a:end_a], over_b[start_single:single]]), return_counts=True)
            text = "".join(map(self.numbers.__getitem__, written[start_a + start_b:end_a + end_b].tolist()))[:-1]
            counts = end_a - start_a, end_b - start_b, group - start_group, end_a - start_a + single - start_single
            found[i] = counts, text, links.tobytes(), often.astype(np.int32).tobytes()
            start_a, start_b, start_group, start_single = end_a, end_b, group, single
        return found


@resident
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner, built once per Python worker."""
    return Aligner(byte_level, pieces)


FIELDS = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "n_links": T.LongType(), "groups": T.StringType(),
          "links": T.ArrayType(T.IntegerType()), "times": T.ArrayType(T.IntegerType())}


def alignment(text: Column, byte_level: str, pieces: bytes) -> Column:
    """Struct of ``FIELDS``: counts, groups as text, and the different links with how often each occurs.

    A link is the first vocabulary's id, shifted by ``SHIFT`` bits, plus the second's id.
    """
    @F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind in FIELDS.items()]))
    def align(column: pa.Array) -> pa.Array:
        known, found, waiting, size = aligner(byte_level, pieces), [], [], 0
        for text in texts(column):
            waiting.append(text)
            size += len(text)
            if size > TOGETHER:
                found += known.align(known.ids(waiting))
                waiting, size = [], 0
        found += known.align(known.ids(waiting))
        counts, written, links, times = zip(*found) if found else ((),) * 4
        numbers = np.array(counts, np.int64).reshape(-1, 4)
        return pa.StructArray.from_arrays(
            [*(pa.array(numbers[:, i]) for i in range(4)), pa.array(written, pa.string()), int_lists(links), int_lists(times)], list(FIELDS))

    return align(text)


def aligned(df: DataFrame, text: str = "text", byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Add ``alignment`` for every whole text; the vocabularies are files, by default those in TOKENIZER_DIR."""
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        first = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    return df.withColumn("alignment", alignment(F.col(text), first, second))


def link_counts(rows: DataFrame, links: str = "links") -> DataFrame:
    """(link, documents, best): rows that hold each link, and whether no link of the same first id is in more."""
    def count(batches):
        for batch in batches:
            link, n = np.unique(batch[links].flatten().to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link, pa.int32()), pa.array(n)], ["link", "documents"])

    counted = rows.select(links).mapInArrow(count, "link int, documents long").groupBy("link").agg(F.sum("documents").alias("documents"))
    # A window holds at most as many rows as the second vocabulary has ids.
    same = Window.partitionBy(F.shiftright("link", SHIFT))
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(same))


def weighed(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` over the links of each row.

    Both are sums over links, so the counts go to the tasks in passes of bounded size.
    """
    passes = -(-counts.count() // PASS_PAIRS)
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(passes):
        table = counts.where(F.pmod(F.xxhash64("link"), F.lit(passes)) == i).toArrow().sort_by("link")
        link, documents, best = (table[c].to_numpy() for c in ("link", "documents", "best"))
        rows = rows.withColumn("sums", link_sums(link, documents.astype(np.int64), best)("links", "times")).withColumns(
            {c: F.col(c) + F.col(f"sums.{c}") for c in ("n_best", "count_sum")}).drop("sums")
        if i < passes - 1:
            rows = stored(rows, "weighed-links")
    return rows


def link_sums(link: np.ndarray, documents: np.ndarray, best: np.ndarray):
    """A function of two columns, links and times, that sums up what is known about the given links."""
    @F.arrow_udf(T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]))
    def sums(links: pa.Array, times: pa.Array) -> pa.Array:
        found = np.zeros((len(links), 2), np.int64)
        for row, (held, often) in enumerate(zip(list_rows(links), list_rows(times))):
            if len(link):
                place = np.minimum(np.searchsorted(link, held), len(link) - 1)
                often = np.where(link[place] == held, often, 0).astype(np.int64)
                found[row] = often @ best[place], often @ documents[place]
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["n_best", "count_sum"])

    return sums


def alignment_report(documents: DataFrame) -> DataFrame:
    """Per document: token, group and link counts, how common its links are, and a digest of its groups."""
    rows = aligned(documents.select("doc_id", "text")).select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(rows.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    with_counts = weighed(rows, stored(link_counts(rows), "link-counts"))
    return with_counts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
