"""Ready-to-run corpus jobs: each reads tables under ``root`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import (
    alignment,
    bpe,
    lines,
    near_duplicates,
    negatives,
    neighbours,
    packing,
    personal_data,
    quality,
    repeats,
    search,
    secrets,
    toxicity,
)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text by byte-level BPE, decode it again, and digest both."""
    return bpe.round_trip_digests(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.packed_digests(documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text, plain and disguised."""
    return personal_data.span_digests(documents(spark, root))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failed rules and verdicts of every document."""
    return quality.quality_report(documents(spark, root))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that occur again, exactly or with a few edits, anywhere in the corpus."""
    return lines.line_report(documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 matches for every hundredth document."""
    return search.similar_documents(documents(spark, root))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.class_report(documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_report(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeats.repeat_digests(documents(spark, root))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text: known shapes and random-looking strings."""
    return secrets.secret_digests(documents(spark, root))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every text, and how common these overlaps are."""
    return alignment.alignment_report(documents(spark, root))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding."""
    return negatives.mined_negatives(spark.read.parquet(f"{root}/embeddings.parquet"))
