"""Build the warehouse table from a whole landing zone, one daily batch per landing day.

Days run in order, up to a month of them in one Spark job per stage, so a long
history does not mean thousands of small jobs.  In every store each day is
a partition of its own.  Each stage reads what the stage before it stored, and an
error in one stops the run; days loaded before it stay loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.functions.text import is_jsonl
from fleetlens.operators import validation as V
from fleetlens.plans import pipeline as P
from fleetlens.plans.quarantine import reasons
from fleetlens.sources.tables import stored_at

DAYS_AT_ONCE = 31


def landing_days(landing: DataFrame) -> list[str]:
    """The days on which ``.jsonl`` files landed, in order."""
    days = landing.filter(is_jsonl(F.col("source_file"))).select(F.to_date("landed_at").cast("string").alias("day")).distinct()
    return sorted(row.day for row in days.collect())


def ingest_days(landing: DataFrame, days: list[str], store: str) -> None:
    """Judge the lines that landed on ``days``; store accepted and rejected ones apart, and a summary by file."""
    landed = landing.filter(F.to_date("landed_at").isin(*(F.lit(d).cast("date") for d in days)))
    batch = F.concat(F.date_format("landed_at", "yyyyMMdd"), F.lit("_020000")).alias("batch_id")
    judged = V.line_verdicts(landed).select("source_file", "line_no", "line", reasons().alias("reasons"), "verdict", batch)
    lines = stored_at(judged, f"{store}/lines", "verdict", "batch_id")
    counts = lines.groupBy("batch_id", "source_file").agg(
        F.count_if(F.col("verdict") == S.VALID).alias("valid_count"),
        F.count_if(F.col("verdict").isin(S.INVALID_JSON, S.VALIDATION_ERROR)).alias("invalid_count"),
        F.count_if(F.col("verdict") == S.BLANK).alias("blank_count"))
    stored_at(counts.withColumn("accepted", F.col("valid_count") > 0), f"{store}/summary", "batch_id")


def convert_days(spark: SparkSession, store: str) -> None:
    """Turn the stored accepted lines into typed records."""
    schema = "source_file string, line_no int, line string, reasons array<string>, verdict string, batch_id string"
    accepted = spark.read.schema(schema).parquet(f"{store}/lines").filter(F.col("verdict") == S.VALID)
    stored_at(V.stored_records(accepted.select("line", "batch_id")), f"{store}/records", "batch_id")


def load_days(spark: SparkSession, table: str, days: list[str], store: str) -> None:
    """Replace the table's partitions of ``days`` by the stored records; other batches stay as they are."""
    # A session of its own, so that nobody else's writes turn into partition-wise ones.
    own = spark.newSession()
    own.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    records = own.read.schema(S.DIAGNOSTICS_SCHEMA).parquet(f"{store}/records")
    P.conform_by_name(records, own.table(table).schema).write.mode("overwrite").insertInto(table)
    spark.catalog.refreshTable(table)
    # A day that had records in an earlier run and has none now.
    filled = {row.batch_id for row in records.select("batch_id").distinct().collect()}
    known = {row.partition.removeprefix("batch_id=") for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for batch in sorted(known & set(map(P.batch_id_for_day, days)) - filled):
        P.replace_batch(spark.createDataFrame([], S.RECORD_SCHEMA), table, batch)


def backfill(landing: DataFrame, table: str, store: str, days: list[str] | None = None, at_once: int = DAYS_AT_ONCE) -> P.LoadReport:
    """Run ingest, ETL and load for ``days`` (default: all landing days) into an existing warehouse table.

    ``store`` keeps each run of days in a folder named after it, with ``lines`` (by
    verdict and batch), ``summary`` and ``records``.  Running a day again, or everything,
    gives the same table.
    """
    spark = landing.sparkSession
    days = landing_days(landing) if days is None else sorted(days)
    for i in range(0, len(days), at_once):
        run = days[i:i + at_once]
        folder = f"{store.rstrip('/')}/{run[0]}_{run[-1]}"
        ingest_days(landing, run, folder)
        convert_days(spark, folder)
        load_days(spark, table, run, folder)
    return P.load_report(spark.table(table))
