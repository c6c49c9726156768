"""Toxicity scores from a weighted finite-state grammar over clauses.

Two transducers are composed.  The first turns words into symbols: insult,
threat, target, negation, reported speech or other.  The second reads a clause's
symbols and weighs its insults and threats by the state it ends in, so a target, a
negation or a report counts on either side of them: aimed at somebody they
count more, negated or merely reported they count less.  A logistic
curve turns the weights of a document's clauses into a score.

Insults and their weights are learned from labelled documents; the other word
classes are closed and listed here.  Labels, ids, languages and sources are never
inputs of a score.  A null or empty text has no clauses and gets the score of
harmless text.  Repeated rows get the same score.  Existing columns with the names
of result columns are replaced.
"""

from __future__ import annotations

import dataclasses
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.columns import Memo, resident, texts

#: Closed word classes in English, German, French and Spanish.
THREATS = "kill hurt destroy murder beat shoot stab töten umbringen erschießen tuer frapper matar golpear"
TARGETS = "you your he she they him her them du dich ihr euch sie tu toi vous ils elles tú usted ustedes ellos ellas"
NEGATIONS = "not never no nicht nie kein keine pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote writes claimed quoted sagte sagt schrieb dit écrit dijo dice escribió"
THREAT_WEIGHT = 2.0
WORD = re.compile(r"[^\W\d_]+|[.!?;\n]")
STEM = 5

#: The clause transducer: (state, symbol) -> next state; what is not listed keeps the state.
MOVES = {
    ("plain", "target"): "aimed",
    ("plain", "negation"): "negated",
    ("plain", "report"): "reported",
    ("aimed", "negation"): "negated",
    ("aimed", "report"): "reported",
    ("negated", "report"): "reported",
}
#: Output weight of a clause's insults and threats by the state it ends in.
FACTORS = {"plain": 1.0, "aimed": 1.5, "negated": 0.5, "reported": 0.5}


@dataclasses.dataclass(frozen=True)
class Grammar:
    """Learned insults (words, and stems of ``STEM`` letters) with weights, and the curve's coefficients."""

    words: tuple[tuple[str, float], ...]
    stems: tuple[tuple[str, float], ...]
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)


class Transducers:
    """The composed grammar, with the symbols of known words remembered."""

    def __init__(self, grammar: Grammar):
        self.words, self.stems = dict(grammar.words), dict(grammar.stems)
        self.closed = {w: s for s, ws in (
            ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in ws.split()}
        self.closed |= dict.fromkeys(THREATS.split(), THREAT_WEIGHT) | dict.fromkeys(".!?;\n", "end")
        self.symbols = Memo(self.symbol, 250_000)

    def symbol(self, word: str) -> str | float | None:
        """A class name, the weight of an insult or threat, or None."""
        if word in self.closed:
            return self.closed[word]
        return self.words.get(word) or (self.stems.get(word[:STEM]) if len(word) > STEM else None)

    def clauses(self, text: str) -> tuple[float, int]:
        """Summed weight of the matched clauses, and their number."""
        symbols = [s for s in map(self.symbols.__getitem__, WORD.findall(text.lower())) if s]
        total, matched, state, clause = 0.0, 0, "plain", 0.0
        for symbol in [*symbols, "end"]:
            if symbol == "end":
                total, matched, state, clause = total + clause * FACTORS[state], matched + (clause > 0), "plain", 0.0
            elif isinstance(symbol, float):
                clause += symbol
            else:
                state = MOVES.get((state, symbol), state)
        return total, matched


@resident
def transducers(grammar: Grammar) -> Transducers:
    return Transducers(grammar)


def match(df: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """Add ``clause_weight`` and ``clauses``, the grammar's matches in each whole text."""
    kind = T.StructType([T.StructField("weight", T.DoubleType()), T.StructField("clauses", T.IntegerType())])

    @F.arrow_udf(kind)
    def matches(column: pa.Array) -> pa.Array:
        machine = transducers(grammar)
        rows = [machine.clauses(t) for t in texts(column)]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.int32())], ["weight", "clauses"])

    found = df.withColumn("clause_weight", matches(F.col(text)))
    return found.withColumn("clauses", F.col("clause_weight.clauses")).withColumn("clause_weight", F.col("clause_weight.weight"))


def learn_insults(labelled: DataFrame, evidence: float = 30.0) -> Grammar:
    """Words and stems that mark toxic documents.

    ``labelled`` has text and toxic (0 or 1).  A word counts once a document.
    ``evidence`` is the least log-likelihood ratio; at 30, chance alone passes a
    word in about ten million.  All that pass are kept; the number of labelled
    documents bounds them, as each needs several toxic ones.
    """
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    long = F.length("word") > STEM
    features = words.where("word <> ''").select("toxic", "word", F.explode(
        F.when(long, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("stem"))
    counted = features.groupBy("stem", F.when(F.col("stem"), F.substring("word", 1, STEM)).otherwise(F.col("word")).alias("feature")).agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    size = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    if not size.bad or size.bad == size.n:
        return Grammar((), ())
    share = size.bad / size.n
    bad, good = F.col("bad"), F.col("all") - F.col("bad")
    ratio = 2 * (bad * F.log(bad / (F.col("all") * share)) + F.when(good > 0, good * F.log(good / (F.col("all") * (1 - share)))).otherwise(0))
    weight = F.log((bad + 0.5) / (good + 0.5) * ((1 - share) / share))
    strong = counted.where(bad > 0).select("stem", "feature", ratio.alias("ratio"), weight.alias("weight")).where(
        (F.col("ratio") >= evidence) & (F.col("weight") >= math.log(20)))
    kept = sorted(strong.select("stem", "feature", "weight").collect())
    return Grammar(*(tuple((r.feature, float(r.weight)) for r in kept if r.stem == stem) for stem in (False, True)))


def fit_curve(rows: list[tuple[float, int, int]]) -> tuple[float, float, float]:
    """Logistic regression of the label on log weight and log number of clauses."""
    data = np.array(rows, float).reshape(-1, 3)
    x = np.column_stack([np.ones(len(data)), np.log1p(data[:, 0]), np.log1p(data[:, 1])])
    y, beta = data[:, 2], np.array([-2.0, 0.0, 0.0])
    if not 0 < y.sum() < len(y):
        return Grammar((), ()).curve
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        # The ridge keeps the curve finite when the classes are fully apart.
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(3), x.T @ (y - p) - beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, beta))


def fold(key: str = "doc_id"):
    """crc32 of the id as text, modulo 5: fold 0 is held out from learning."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5


def learn(documents: DataFrame, labels: DataFrame, sample: int = 40_000) -> Grammar:
    """Learn the grammar from labelled documents outside the held-out fold.

    About ``sample`` labelled ids are used at most, chosen by hash.  An id with
    several labels counts as toxic if one of them says so; null labels are left out.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold() != 0))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < int(2**40 * min(1.0, sample / max(1, known.count())))
    chosen = known.where(drawn).groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    # Bounded by ``sample`` rows of two numbers.
    labelled = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    grammar = learn_insults(labelled)
    by_match = match(labelled, grammar).groupBy(
        F.round("clause_weight", 1).alias("weight"), "clauses", "toxic").count()
    examples = by_match.orderBy(F.desc("count"), "weight", "clauses", "toxic").limit(sample).collect()
    rows = [(r.weight, r.clauses, r.toxic) for r in examples for _ in range(r["count"])]
    return dataclasses.replace(grammar, curve=fit_curve(rows))


def score(df: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """Add ``score``, between 0 and 1; higher means more likely toxic."""
    a, b, c = grammar.curve
    z = F.lit(a) + b * F.log1p("clause_weight") + c * F.log1p(F.col("clauses"))
    return match(df, grammar, text).withColumn("score", 1 / (1 + F.exp(-z))).drop("clause_weight", "clauses")


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its fold, score and predicted label."""
    scored = score(documents.select("doc_id", "text"), learn(documents, labels))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_harmless(df: DataFrame, grammar: Grammar, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose score stays below ``least``, with all their columns."""
    rows = df.select(F.struct(*map(F.col, df.columns)).alias("row"), F.col(text).alias("text"))
    return score(rows, grammar).where(F.col("score") < least).select("row.*")
