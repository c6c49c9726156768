"""Pack tokenised documents into fixed-length training sequences.

First-fit decreasing with a tournament tree over bin capacities.  Documents are
cut into pieces of at most one sequence, pieces are dealt at random to tasks,
and each task packs groups of ``GROUP`` pieces on its own, so memory is bounded
whatever the corpus size or the length of a document.

A null or empty text is one piece that holds only the end token.  Repeated rows
are packed once each.  A row is lost or doubled never: each id lies in exactly
one piece.
"""

from __future__ import annotations

import itertools
import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.columns import Memo, release_memory, resident, texts

CAPACITY = 4096
END_TOKEN = 2
#: Pieces packed together; at 4,096 ids a piece, at most 64 MB.
GROUP = 4096
#: Control characters that Python's ``str.split`` takes for white space and the tokenizer does not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


#: Letters up to here are looked up one by one when words are encoded.
LATIN = 0x250


def default_tokenizer() -> str:
    """The tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """A tokenizer that drops white space, with the ids of known words remembered."""

    def __init__(self, definition: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        forms = self.letter_forms()
        self.latin, self.forms = frozenset(forms), str.maketrans(forms)
        self.apart = Memo(lambda c: self.parts(c + ".") == [*self.parts(c), "."])
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def parts(self, text: str) -> list[str]:
        """The normalised pieces that the model reads one by one."""
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def letter_forms(self) -> dict[str, str]:
        """What the model reads in place of each Latin letter; empty if that depends on the letters around it."""
        found = {c: self.parts(c) for c in map(chr, range(LATIN)) if c.isalpha()}
        forms = {c: parts[0] for c, parts in found.items() if len(parts) == 1}
        return forms if self.parts("".join(forms)) == ["".join(forms.values())] else {}

    def learn(self, words: set[str]) -> None:
        """Encode new words; punctuation behind a letter or digit makes tokens of its own."""
        bare = {}
        for word in words:
            if not word.isalpha():
                front = word.rstrip(string.punctuation)
                if front and front != word and self.apart[front[-1]]:
                    bare[word] = len(front)
        new = {x for word, i in bare.items() for x in (word[:i], word[i:])}.union(words.difference(bare)).difference(self.known)
        latin, tokenize = set(filter(self.latin.issuperset, new)), self.tokenizer.model.tokenize
        for word in latin:
            self.known[word] = array("I", [token.id for token in tokenize(word.translate(self.forms))]).tobytes()
        self.learn_letters([w for w in new - latin if w.isalpha()])
        rest = list(new.difference(self.known))
        for word, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, "<u4").tobytes()
        for word, i in bare.items():
            self.known[word] = self.known[word[:i]] + self.known[word[i:]]

    def learn_letters(self, words: list[str]) -> None:
        """Encode words of letters as one text, which is faster, and cut it at the tokens that end a word.

        Every word has at least one such token.  If there are more, normalising
        has put a mark into some word, and nothing is learned.
        """
        coded = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(coded.ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(ends) == len(words):
            data = ids.tobytes()
            self.known.update((w, data[i:j]) for w, i, j in zip(words, [0, *ends], ends))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(c in text for c in NOT_SPACE):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > self.limit:
                self.known.clear()
                new = set(words)
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))


@resident
def tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer, built once per Python worker."""
    return WordTokenizer(definition)


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item, largest first into the first bin that has room.

    ``room`` is a tournament tree: a node holds the largest free capacity below
    it, so the first bin with room is found on one path from the root.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed[item] = (node - leaves, capacity - room[node])
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def tokenized_pieces(df: DataFrame, definition: str, key: str, text: str, capacity: int, end_token: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: key, start, doc_tokens and the ids as bytes."""
    @F.arrow_udf("array<binary>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end, width = tokenizer(definition), np.array([end_token], "<u4").tobytes(), 4 * capacity
        for column in columns:
            rows = (encoder.encode(t) + end for t in texts(column))
            yield pa.array([[row[i:i + width] for i in range(0, len(row), width)] for row in rows], pa.list_(pa.binary()))
        # An idle worker would keep the words while other work needs the memory.
        encoder.known.clear()
        release_memory()

    cuts = df.select(F.col(key).alias("key"), cut(F.col(text)).alias("pieces"))
    sized = cuts.select(
        "key", "pieces",
        ((F.size("pieces") - 1) * capacity + (F.octet_length(F.element_at("pieces", -1)) / 4)).cast("long").alias("doc_tokens"),
    )
    # The outer form adds no filter on "pieces", which would run the tokenizer twice.
    return sized.select("key", "doc_tokens", F.posexplode_outer("pieces").alias("position", "ids")).select(
        "key", (F.col("position").cast("long") * capacity).alias("start"), "doc_tokens", "ids")


def pack(
    df: DataFrame,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_token: int = END_TOKEN,
    group: int = GROUP,
) -> DataFrame:
    """Sequences of at most ``capacity`` ids as rows of their pieces.

    Returns ``key``, start, length, doc_tokens, ids (little-endian unsigned
    32-bit integers), sequence_id and offset; other columns are left out.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    pieces = tokenized_pieces(df, definition, key, text, capacity, end_token)
    # Round-robin dealing spreads long documents, copies and hot keys evenly.
    dealt = pieces.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def groups(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                free = group - sum(b.num_rows for b in held)
                held.append(batch.slice(0, free))
                batch = batch.slice(free)
                if sum(b.num_rows for b in held) == group:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held = []
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def packed(batches):
        sequences = itertools.count(TaskContext.get().partitionId() << 40)
        for table in groups(batches):
            length = [len(x.as_py()) // 4 for x in table["ids"]]
            placed = first_fit_decreasing(length, capacity)
            number = {b: next(sequences) for b in sorted({b for b, _ in placed})}
            table = table.append_column("length", pa.array(length, pa.int64()))
            table = table.append_column("sequence_id", pa.array([number[b] for b, _ in placed], pa.int64()))
            table = table.append_column("offset", pa.array([o for _, o in placed], pa.int64()))
            yield from table.to_batches(max_chunksize=1024)

    schema = T.StructType([*dealt.schema.fields, *(T.StructField(n, T.LongType()) for n in ("length", "sequence_id", "offset"))])
    return dealt.mapInArrow(packed, schema).select(
        F.col("key").alias(key), "start", "length", "doc_tokens", "ids", "sequence_id", "offset")


def packed_digests(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The packing with a checksum in place of each piece's ids."""
    return pack(documents, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
