"""The pipeline's stages with fixed places in one store, so that each finds the last one's output.

The store holds ``raw`` (accepted lines by batch), ``work`` (rejected lines and file
summaries by batch), ``processed`` (typed records by batch), ``warehouse`` (the table
``diagnostics``) and ``stream``.  Running a stage again replaces its batch only.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.plans import backfill as B
from fleetlens.plans import pipeline as P
from fleetlens.plans import quarantine
from fleetlens.sources.files import file_lines
from fleetlens.streaming import alerts as AL
from fleetlens.streaming import landing_stream as LS

TABLE = "diagnostics"


def landed(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows from the ``.jsonl`` files under ``root``."""
    return file_lines(spark, root, keep_blank=True)


def warehouse(spark: SparkSession, store: str) -> str:
    """The warehouse table's name; the table is created or found again in the store."""
    P.create_warehouse_table(spark, TABLE, f"{store}/warehouse")
    return TABLE


def recover(spark: SparkSession) -> None:
    """Tell this session's catalog of the batches that earlier sessions stored."""
    spark.sql(f"ALTER TABLE {TABLE} RECOVER PARTITIONS")


def ingest(spark: SparkSession, root: str, store: str, batch: str) -> DataFrame:
    """Validate the landing files and store the accepted lines; returns the summary by file."""
    return P.ingest_batch(landed(spark, root), f"{store}/raw", batch, f"{store}/work").summary


def etl(spark: SparkSession, root: str | None, store: str, batch: str) -> DataFrame:
    """Turn a batch's stored lines into typed records; returns them."""
    return P.etl_raw_batch(spark, f"{store}/raw", batch, f"{store}/processed/batch_id={batch}")


def load(spark: SparkSession, root: str | None, store: str, batch: str) -> DataFrame:
    """Put a batch's records into the warehouse table; returns its rows and column types."""
    table = warehouse(spark, store)
    P.replace_batch(spark.read.parquet(f"{store}/processed/batch_id={batch}"), table, batch)
    recover(spark)
    rows = spark.table(table).filter(F.col("batch_id") == batch).count()
    types = [(f.name, f.dataType.simpleString(), rows) for f in spark.table(table).schema.fields]
    return spark.createDataFrame(types, "column string, type string, rows_loaded bigint")


def daily(spark: SparkSession, root: str, store: str, batch: str) -> DataFrame:
    """Ingest, ETL and load in one run; returns a count for each stage."""
    counts = P.daily_run(landed(spark, root), warehouse(spark, store), f"{store}/raw", f"{store}/processed", f"{store}/work", batch)
    recover(spark)
    return counts


def stream(spark: SparkSession, root: str, store: str, batch: str | None = None) -> DataFrame:
    """Take every landing file that no earlier run has taken; returns all records so far."""
    LS.ingest_stream(LS.jsonl_stream(spark, root), f"{store}/stream/out", f"{store}/stream/checkpoint")
    return LS.ingested_records(spark, f"{store}/stream/out")


def alerts(spark: SparkSession, root: str, store: str, batch: str | None = None) -> DataFrame:
    """Take new landing files and tell which machines went into error or came out of it; returns all alerts."""
    AL.alert_stream(LS.jsonl_stream(spark, root), f"{store}/alerts", f"{store}/alerts/checkpoint")
    return AL.alerts(spark, f"{store}/alerts")


def replay(spark: SparkSession, rules: str, store: str, batch: str) -> DataFrame:
    """Judge a batch's rejected lines by the changed rules in a JSON file; returns a verdict for each."""
    with open(rules) as file:
        changed = S.Rules(**json.load(file))
    lines = spark.read.parquet(f"{store}/work/lines/batch_id={batch}")
    return quarantine.replay(lines.filter(F.col("verdict").isin(S.INVALID_JSON, S.VALIDATION_ERROR)), changed)


def backfill(spark: SparkSession, root: str, store: str, batch: str | None = None) -> DataFrame:
    """Load all landing files, a batch per landing day; returns the rows of each batch."""
    table = warehouse(spark, store)
    # Makes the folder of a new table, which holds no batch to recover yet.
    spark.createDataFrame([], S.DIAGNOSTICS_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(f"{store}/warehouse")
    recover(spark)
    return B.backfill(landed(spark, root), table, f"{store}/backfill").rows.groupBy("batch_id").count()


STAGES = {"ingest": ingest, "etl": etl, "load": load, "daily": daily, "stream": stream, "alerts": alerts, "replay": replay, "backfill": backfill}
#: Stages over everything that has landed, which need no batch id.
WITHOUT_BATCH = ("stream", "alerts", "backfill")
