"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can be the last token of
that prefix's encoding.  Storing this token per prefix gives the encoding of
the whole piece by walking back from its end, makes an append exact without
touching what is already encoded, and lets an edit be re-encoded locally.

A null or empty text has no tokens and decodes to no bytes.  Repeated rows are
encoded alike.  An existing column with the name of a result column is replaced.
"""

from __future__ import annotations

import array
import base64
import os

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.columns import Memo, int_lists, list_rows, resident, texts

# White space as the split pattern means it (the Unicode White_Space property).
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
STARTS_WITH_SPACE = regex.compile(rf"[{SPACE}]")


def default_ranks() -> str:
    """The rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Vocabulary:
    """Token ranks, and the encoder over them."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.window = max(map(len, self.ranks))
        self.never = max(self.tokens) + 1
        # Finds all tokens that end at a byte, longest first; it takes bytes as Latin-1 text.
        self.endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.edges = Memo(self._edges, len(self.ranks))
        self.separate = Memo(self._separate, 400_000)
        self.pieces = Memo(self._piece_ids, 250_000)
        self.words = Memo(self._word_ids, 250_000)

    def merge(self, data: bytes, keep: int) -> list[bytes]:
        """Lowest-rank-first merging of a token's bytes until ``keep`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > keep:
            joined = [self.ranks.get(a + b, self.never) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """What stands at the token's left and at its right edge while it is merged, smallest first."""
        data = self.tokens[token]
        if len(data) == 1:
            return [data], [data]
        left, right = self.merge(data, 2)
        return [*self.edges[self.ranks[left]][0], data], [*self.edges[self.ranks[right]][1], data]

    def _separate(self, pair: int) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together.

        Replays the merges on both sides of the border in rank order and looks
        for one across it that would come first; of equal ranks the left one does.
        """
        lefts, rights = self.edges[pair >> 32][1], self.edges[pair & 0xFFFFFFFF][0]
        i = j = 0
        while True:
            across = self.ranks.get(lefts[i] + rights[j], self.never)
            next_left = self.ranks[lefts[i + 1]] if i + 1 < len(lefts) else self.never
            next_right = self.ranks[rights[j + 1]] if j + 1 < len(rights) else self.never
            if across < next_left and across <= next_right and across < self.never:
                return False
            if next_left == next_right == self.never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int], upto: int | None = None) -> None:
        """Add the last token of each further prefix of ``data`` to ``last``."""
        separate, done = self.separate, len(last)
        begin = max(0, done - 1 - self.window)
        for end, (token, size) in self.endings.iter(data[begin:upto].decode("latin-1")):
            end += begin + 1
            if end == done:
                start = end - size
                if start == 0 or separate[last[start] << 32 | token]:
                    last.append(token)
                    done += 1

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        last = [-1]
        self.extend(data, last)
        return self.walk_back(last)

    def walk_back(self, last: list[int]) -> list[int]:
        """The tokens of a piece, from its prefixes' last tokens."""
        found, end, tokens = [], len(last) - 1, self.tokens
        while end:
            token = last[end]
            found.append(token)
            end -= len(tokens[token])
        found.reverse()
        return found

    def _piece_ids(self, piece: str) -> bytes:
        return array.array("i", self.encode_piece(piece.encode())).tobytes()

    def _word_ids(self, word: str) -> bytes | None:
        """Ids of a space and ``word``; None where the space belongs to other white space."""
        if not word or STARTS_WITH_SPACE.match(word):
            return None
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(" " + word)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as native 32-bit integers.

        A space before a visible character always starts a new piece, so such
        chunks are encoded apart and remembered.
        """
        first, *rest = text.split(" ")
        found = list(map(self.words.__getitem__, rest))
        if None in found:
            return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))
        return b"".join([*map(self.pieces.__getitem__, SPLIT.findall(first)), *found])

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class PrefixTable:
    """One piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; only the new prefixes are computed."""
        self.data += data
        self.vocabulary.extend(self.data, self.last)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of ``[start, end)``; returns how many prefixes were computed.

        An entry depends only on as many entries before it as the longest token
        has bytes, so behind the edit the old entries hold again once that many
        in a row came out the same.
        """
        old, window = self.last[end + 1:], self.vocabulary.window
        self.data = self.data[:start] + data + self.data[end:]
        del self.last[start + 1:]
        edited = start + len(data)
        while len(self.last) <= len(self.data):
            reached = len(self.last) - 1
            self.vocabulary.extend(self.data, self.last, max(reached, edited) + window)
            computed = len(self.last) - 1
            if computed - edited >= window and self.last[-window:] == old[computed - edited - window:computed - edited]:
                self.last += old[computed - edited:]
                return computed - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        """The encoding of the piece."""
        return self.vocabulary.walk_back(self.last)


@resident
def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary, built once per Python worker."""
    return Vocabulary(rank_file)


def token_ids(text: Column, rank_file: bytes) -> Column:
    """array<int> of token ids of a text column."""
    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        encoder = vocabulary(rank_file)
        return int_lists([encoder.encode(t) for t in texts(column)])

    return encode(text)


def token_bytes(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        decoder = vocabulary(rank_file)
        return pa.array([decoder.decode(row) for row in list_rows(column)], pa.binary())

    return decode(ids)


def read_ranks(path: str | None = None) -> bytes:
    with open(path or default_ranks(), "rb") as file:
        return file.read()


def encode(df: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text."""
    return df.withColumn(ids, token_ids(F.col(text), read_ranks(ranks)))


def decode(df: DataFrame, ranks: str | None = None, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes of every row of token ids; null ids stand for no bytes."""
    # Coalescing also keeps Spark from encoding again inside the decoder's call.
    known = F.coalesce(F.col(ids), F.array().cast("array<int>"))
    return df.withColumn(decoded, token_bytes(known, read_ranks(ranks)))


def round_trip_digests(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document: token count, digest of the ids and digest of the bytes they decode to."""
    coded = decode(encode(documents.select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
