"""Quality rules as a ledger: measure once, store failure bits, decide by policy.

``measure`` reads a text once.  ``ledger`` turns the measurements into one bit
per failed rule.  A policy is a named, versioned set of rules; applying one, or
asking what each of its rules costs, needs only the stored bits, not the texts.

Words are maximal runs of characters other than ASCII white space.  A null or
empty text has no words and fails the length rule.  Repeated rows are judged
alike.  Existing columns with the names of result columns are replaced.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.columns import texts

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_letters")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)
    # Pair numbers are below the text's length, so the product stays exact.
    windows = pairs[:-1] * len(known) + ids[2:]
    _, inverse, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(count[inverse] > 1)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[repeated + shift] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


@functools.lru_cache(maxsize=1)
def letter_kinds() -> np.ndarray:
    """For each code point: 2 for an upper-case letter, 1 for any other letter of any script, else 0."""
    characters = map(chr, range(0x110000))
    return np.fromiter((c.isalpha() + c.isupper() * c.isalpha() for c in characters), np.uint8, 0x110000)


def measured(text: str) -> tuple[int, ...]:
    words = text.encode().split()  # bytes are split at ASCII white space only
    _, letters, upper = np.bincount(letter_kinds()[np.frombuffer(text.encode("utf-32-le"), np.uint32)], minlength=3).tolist()
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
        text.count("\n") + 1 if words else 0,
        upper,
        sum(map(text.count, "0123456789")),
        letters + upper,
    )


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measure(column: pa.Array) -> pa.Array:
    """Every measurement the rules need, in one pass over the text."""
    found = np.array([measured(t) for t in texts(column)], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(MEASURES))], list(MEASURES))


def rules(m: Column) -> dict[str, Column]:
    """Name of each rule and when a text fails it.  New rules go at the end: the order gives the bit."""
    return {
        "too_short": m.n_words < 50,
        "repeated_phrases": 100 * m.n_repeat_words > 50 * m.n_words,
        "symbols": 100 * m.n_symbols > 10 * m.word_chars,
        "list_marks": 3 * m.n_symbols > m.n_words,
        "shouting": 100 * m.n_upper > 30 * m.n_letters,
        "repeated_lines": 100 * m.n_dup_lines > 60 * m.n_lines,
        "digits": 100 * m.n_digits > 30 * m.word_chars,
        "long_words": m.word_chars > 40 * m.n_words,
    }


BITS = {name: 1 << i for i, name in enumerate((
    "too_short", "repeated_phrases", "symbols", "list_marks", "shouting", "repeated_lines", "digits", "long_words"))}
#: Versioned policies: a text is kept if it fails none of the listed rules.
POLICIES = {
    "base-1": ("too_short", "repeated_phrases"),
    "web-1": tuple(BITS),
}


def mask(policy: str) -> int:
    return sum(BITS[rule] for rule in POLICIES[policy])


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures`` and ``failures``, the bits of the failed rules."""
    measures = df.withColumn("measures", measure(F.col(text)))
    failed = rules(F.col("measures"))
    bits = sum((F.when(failed[name], bit).otherwise(0) for name, bit in BITS.items()), F.lit(0))
    return measures.withColumn("failures", bits.cast("int"))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col(failures).bitwiseAND(mask(policy)) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many texts fail it, and how many fail nothing else.

    The texts are not read again; rows are first counted by their bits.
    """
    counted = ledger_rows.groupBy(F.col("failures").bitwiseAND(mask(policy)).alias("bits")).count()
    named = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).alias("bit")) for r in POLICIES[policy])))
    return counted.select("bits", "count", named.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_only_this"),
    )


def quality_report(documents: DataFrame, policy: str = "web-1") -> DataFrame:
    """Per document: the base measurements, the base verdict, the policy's verdict and the ledger bits."""
    base = F.col("failures").bitwiseAND(mask("base-1")) != 0
    return ledger(documents.select("doc_id", "text")).select(
        "doc_id", *(F.col(f"measures.{m}") for m in MEASURES[:5]),
        base.alias("base_failed"), (~base & passes(policy)).alias("kept"), "failures")
