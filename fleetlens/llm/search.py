"""Exact BM25 top-k search with block-max pruning.

Document frequencies, the number of documents and their mean length come from
the whole corpus, so scores of different shards can be compared and merged
exactly.  Each task indexes its documents shard by shard, in blocks of documents, each
with its largest weight per frequent word.  As in WAND, the largest weights of a query's
words bound what any document of a block can score; blocks that cannot reach the query's
k-th best score so far are never opened.  In the others, frequent words of many queries are
weighed at once by a matrix product in single precision, which only chooses the documents
that may be among the best; their scores are then summed in double precision.

Queries are sent to the tasks in groups of bounded size, one pass for each group.
A query weighs each of its different words once, and queries with the same words are
searched once.  Ties go to the smaller id.  A
null or empty text matches nothing.  Repeated rows are separate results.
"""

from __future__ import annotations

import functools
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.columns import list_rows, texts
from fleetlens.llm.components import stored
from fleetlens.llm.near_duplicates import word_hashes

K1, B = 1.2, 0.75
#: Documents per shard and per block, and distinct query words per pass.
SHARD, BLOCK = 8192, 64
#: Words of a shard whose weights form a matrix, at most, and queries multiplied with it at once.
FREQUENT, TOGETHER = 512, 128
#: Documents whose words are looked up at once, which bounds memory.
PART = 512
GROUP_WORDS = 6_000_000
WORD = re.compile(r"\w+")


def word_ids(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    words = WORD.findall(text.lower())
    return np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words)).astype(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def distinct_words(column: pa.Array) -> pa.Array:
    return pa.array([np.unique(word_ids(t)) for t in texts(column)], pa.list_(pa.int64()))


def corpus_statistics(df: DataFrame, text: str) -> DataFrame:
    """(word, documents, length): documents per word; the row without a word has their number and total length."""
    def count(batches):
        for batch in batches:
            length, ids = 0, [np.empty(0, np.int64)]
            for t in texts(batch[text]):
                found = word_ids(t)
                length += len(found)
                ids.append(np.unique(found))
            word, documents = np.unique(np.concatenate(ids), return_counts=True)
            first = np.arange(len(word) + 1) == 0
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(np.r_[0, word], pa.int64(), mask=first),
                "documents": pa.array(np.r_[len(ids) - 1, documents], pa.int64()),
                "length": pa.array(first * length, pa.int64())})

    counted = df.select(text).mapInArrow(count, "word long, documents long, length long")
    return counted.groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length"))


class Shard:
    """An index over some documents, restricted to the words that are asked for.

    Postings lie document by document, those of rare words also word by word.  The weights of
    frequent words, which most queries share, are a matrix of words by documents.
    """

    def __init__(self, documents: list[np.ndarray], vocabulary: np.ndarray, idf: np.ndarray, mean_length: float):
        lengths, self.size = np.array([len(d) for d in documents]), len(documents)
        parts = []
        for first in range(0, self.size, PART):
            word = np.concatenate(documents[first:first + PART])
            place = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
            asked = vocabulary[place] == word
            document = np.repeat(np.arange(first, min(first + PART, self.size)), lengths[first:first + PART])
            posting, count = np.unique((document * len(vocabulary) + place)[asked], return_counts=True)
            parts.append([x.astype(np.int32) for x in (*np.divmod(posting, len(vocabulary)), count)])
        document, self.term, count = map(np.concatenate, zip(*parts))
        norm = K1 * (1 - B + B * lengths / mean_length)
        self.weight = idf[self.term] * count * (K1 + 1) / (count + norm[document])
        self.start = np.searchsorted(document, np.arange(self.size + 1))
        self.asked = np.zeros(len(vocabulary), bool)

        found = np.bincount(self.term, minlength=len(vocabulary))
        frequent = np.argsort(-found, kind="stable")[:FREQUENT]
        frequent = frequent[found[frequent] * BLOCK > self.size]
        self.column = np.full(len(vocabulary), -1)
        self.column[frequent] = np.arange(len(frequent))
        common = self.column[self.term] >= 0
        blocks = -(-self.size // BLOCK)
        self.matrix = np.zeros((len(frequent), blocks * BLOCK), np.float32)
        self.matrix[self.column[self.term[common]], document[common]] = self.weight[common]
        self.most = self.matrix.reshape(len(frequent), blocks, BLOCK).max(axis=2)
        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(self.term[rare], kind="stable")]
        self.rare_document, self.rare_weight = document[rare], self.weight[rare]
        self.rare_start = np.searchsorted(self.term[rare], np.arange(len(vocabulary) + 1))
        #: Bounds the relative error of sums of single-precision weights.
        self.slack = (len(frequent) + 4) * 2.0**-23

    def search(self, queries: list[np.ndarray], k: int, least: np.ndarray):
        """For each query, documents and scores of those that may be among the k best and score at least its ``least``."""
        width = self.matrix.shape[1]
        wanted, about = np.zeros((len(queries), len(self.matrix)), np.float32), np.empty((len(queries), width), np.float32)
        for q, terms in enumerate(queries):
            column = self.column[terms]
            wanted[q, column[column >= 0]] = 1
            terms = terms[column < 0]
            postings = spread(self.rare_start[terms], self.rare_start[terms + 1])
            about[q] = np.bincount(self.rare_document[postings], self.rare_weight[postings], width)
        bound = wanted @ self.most + about.reshape(len(queries), -1, BLOCK).max(axis=2)
        open_blocks = bound >= (least * (1 - self.slack))[:, None]
        if open_blocks.all():
            about += wanted @ self.matrix
        else:
            for block in np.flatnonzero(open_blocks.any(axis=0)).tolist():
                some, part = np.flatnonzero(open_blocks[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                about[some, part] += wanted[some] @ self.matrix[:, part]
        for q, terms in enumerate(queries):
            score = about[q, :self.size]
            edge = max(least[q], np.partition(score, -k)[-k] if self.size > k else 0)
            found = np.flatnonzero((score > 0) & (score >= edge * (1 - 2 * self.slack)))
            score = self.scores(found, terms)
            kept = score >= least[q]
            if kept.sum() > k:
                kept &= score >= np.partition(score, -k)[-k]
            yield found[kept], score[kept]

    def scores(self, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        start, end = self.start[documents], self.start[documents + 1]
        postings, of = spread(start, end), np.repeat(np.arange(len(documents)), end - start)
        self.asked[terms] = True
        hit = self.asked[self.term[postings]]
        self.asked[terms] = False
        return np.bincount(of[hit], self.weight[postings[hit]], len(documents))


def spread(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, end), one range after another."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def search_group(df: DataFrame, key: str, text: str, names: list, words: list[np.ndarray], frequency: dict[int, int], total, k: int) -> DataFrame:
    """The k best documents of every shard for each query of one group."""
    vocabulary = np.unique(np.concatenate(words))
    n = np.array([frequency.get(w, 0) for w in vocabulary.tolist()], float)
    idf = np.log1p((total.documents - n + 0.5) / (n + 0.5))
    asked, mean = [np.searchsorted(vocabulary, w).astype(np.int32) for w in words], max(1e-9, total.length / total.documents)

    def find(batches):
        least = np.zeros(len(asked))
        best = [np.empty(0)] * len(asked)

        def searched(ids, documents):
            shard = Shard(documents, vocabulary, idf, mean)
            found = []
            for first in range(0, len(asked), TOGETHER):
                some = slice(first, first + TOGETHER)
                for q, (document, score) in enumerate(shard.search(asked[some], k, least[some].copy()), first):
                    best[q] = np.sort(np.r_[best[q], score])[-k:]
                    least[q] = best[q][0] if len(best[q]) == k else 0.0
                    found += [(q, ids[d], s) for d, s in zip(document.tolist(), score.tolist())]
            return pa.RecordBatch.from_pydict({
                "query": pa.array([f[0] for f in found], pa.int32()), "id": pa.array([f[1] for f in found], id_type),
                "score": pa.array([f[2] for f in found], pa.float64())})

        ids, documents, id_type = [], [], None
        for batch in batches:
            id_type = batch["id"].type
            for i, t in zip(batch["id"].to_pylist(), texts(batch["text"])):
                ids.append(i)
                documents.append(word_ids(t))
                if len(ids) == SHARD:
                    yield searched(ids, documents)
                    ids, documents = [], []
        if ids:
            yield searched(ids, documents)

    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("id", df.schema[key].dataType), T.StructField("score", T.DoubleType())])
    hits = df.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(find, schema)
    named = df.sparkSession.createDataFrame(list(enumerate(names)), "query int, name long")
    return hits.join(F.broadcast(named), "query").select("name", "id", F.round("score", 9).alias("score"))


def top_k(df: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The k best rows of ``df`` for every row of ``queries``: query_id, rank, id and score."""
    statistics = stored(corpus_statistics(df, text), "word-statistics")
    total = statistics.where("word is null").first()
    every = stored(queries.select(F.col(key).alias("query_id"), distinct_words(text).alias("words")).where(F.size("words") > 0).withColumn(
        "name", F.xxhash64("words")), "queries")
    asked = stored(every.groupBy("name").agg(F.min("words").alias("words")), "word-sets")
    size = asked.agg(F.sum(F.size("words"))).first()[0] or 0
    groups = math.ceil(size / GROUP_WORDS)
    found = []
    for group in range(groups):
        # By hash of the words, so that each group has about its share.
        members = asked.where(F.pmod("name", F.lit(groups)) == group)
        table = members.toArrow()
        words = list(list_rows(table["words"]))
        if not words:
            continue
        wanted = members.select(F.explode("words").alias("word")).distinct()
        frequency = {r.word: r.documents for r in statistics.join(wanted, "word").select("word", "documents").toLocalIterator()}
        found.append(search_group(df, key, text, table["name"].to_pylist(), words, frequency, total, k))
    if not found:
        kind = df.schema[key].dataType.simpleString()
        return df.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id {kind}, score double")
    order = Window.partitionBy("name").orderBy(F.desc("score"), "id")
    best = functools.reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return every.select("query_id", "name").join(best, "name").select("query_id", "rank", "id", "score")


def similar_documents(documents: DataFrame) -> DataFrame:
    """The ten best matches in the corpus for each document whose id is a multiple of 100."""
    rows = documents.select("doc_id", "text")
    return top_k(rows, rows.where("doc_id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("doc_id"), "score")
