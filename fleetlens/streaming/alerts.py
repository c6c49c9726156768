"""Failure alerts from the landing stream: raised when a machine goes into error, cleared when it runs again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import analytics as A
from fleetlens.operators import validation as V
from fleetlens.streaming.landing_stream import run_available

ALERT_SCHEMA = "equipment_id string, source_file string, landed_at timestamp_ntz, kind string, last_seen timestamp_ntz, error_code string"
STATE_SCHEMA = "equipment_id string, timestamp timestamp_ntz, status string, error_code string, location string, maintenance_due boolean"
_STATE = ("state.status", "state.error_code", "state.location", "state.maintenance_due")


def states_by_file(landing: DataFrame) -> DataFrame:
    """The latest state that each landed file reports of each machine in it."""
    records = V.judged_lines(landing).filter((F.col("verdict") == S.VALID) & F.col("timestamp").isNotNull())
    latest = records.groupBy("equipment_id", "source_file").agg(F.min("landed_at").alias("landed_at"), A.latest_state().alias("state"))
    return latest.select("equipment_id", "source_file", "landed_at", F.col("state.last_seen").alias("timestamp"), *_STATE)


def status_changes(known: DataFrame, files: DataFrame) -> DataFrame:
    """Alerts from ``files`` (see :func:`states_by_file`), taken in landing order, given the states ``known`` before.

    A machine has one row per file here, not one per record, so one that reports a
    large share of all records is no burden.
    """
    # The state known before has no file and sorts first.
    in_order = Window.partitionBy("equipment_id").orderBy(F.asc_nulls_first("landed_at"), F.asc_nulls_first("source_file"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = known.unionByName(files, allowMissingColumns=True).select(
        "equipment_id", "source_file", "landed_at", A.latest_state().over(so_far).alias("state"))
    before = F.lag("state.status").over(in_order)
    failed = F.col("state.status") == "error"
    kind = F.when(failed & ~before.eqNullSafe("error"), "raised").when(~failed & (before == "error"), "cleared")
    changes = after.withColumn("kind", kind).filter(F.col("source_file").isNotNull() & F.col("kind").isNotNull())
    return changes.select("equipment_id", "source_file", "landed_at", "kind", "state.last_seen", "state.error_code")


def alert_stream(landing: DataFrame, out: str, checkpoint: str) -> None:
    """Append an alert to ``out/alerts`` for every landed file that changes a machine's status.

    The machines' states are kept in ``out/state``, in two places by turns: a micro-batch
    reads what the one before it left and writes the other, so one that is run again after a
    failure starts from the same states and replaces its own alerts.  Files must reach the
    stream in landing order, each within one micro-batch; how many come together does not matter.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        last, current = (f"{out}/state/{(epoch + i) % 2}" for i in (1, 0))
        known = spark.read.schema(STATE_SCHEMA).parquet(last) if epoch else spark.createDataFrame([], STATE_SCHEMA)
        files = states_by_file(batch).persist()
        try:
            status_changes(known, files).write.mode("overwrite").parquet(f"{out}/alerts/epoch={epoch}")
            latest = known.unionByName(files.select(known.columns)).groupBy("equipment_id").agg(A.latest_state().alias("state"))
            latest.select("equipment_id", F.col("state.last_seen").alias("timestamp"), *_STATE).write.mode("overwrite").parquet(current)
        finally:
            files.unpersist()

    run_available(landing.writeStream.foreachBatch(write), checkpoint)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").drop("epoch")
