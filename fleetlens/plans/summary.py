"""A stored daily summary per machine that follows the warehouse table batch by batch.

Two tables lie in the summary's folder.  ``shares`` holds what each batch adds to each
machine's day, in a partition per batch; ``days`` holds the finished summary, in a
partition per day.  A refresh reads the rows of its own batches only, replaces their
shares, and then rewrites the days that they touch, now or before, from the shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schema as S

_SUMS = ", ".join(f"{r}_sum double, {r}_count bigint" for r in S.READINGS)
SHARES_SCHEMA = f"equipment_id string, day date, total_readings bigint, errors bigint, {_SUMS}, max_temperature double, batch_id string"
DAYS_SCHEMA = (
    "equipment_id string, total_readings bigint, errors bigint, avg_temperature double, avg_vibration double, "
    "avg_power_consumption double, max_temperature double, last_batch string, change string, refresh bigint, day date"
)

DAILY_SUMMARY_SQL = """
SELECT equipment_id, timestamp::DATE AS day, count(*) AS total_readings,
       count(*) FILTER (WHERE status = 'error') AS errors,
       avg(sensor_readings.temperature) AS avg_temperature,
       avg(sensor_readings.vibration) AS avg_vibration,
       avg(sensor_readings.power_consumption) AS avg_power_consumption,
       max(sensor_readings.temperature) AS max_temperature,
       max(batch_id) AS last_batch,
       CASE WHEN max(batch_id) < '20240501_000000' THEN 'kept'
            WHEN min(batch_id) >= '20240501_000000' THEN 'added' ELSE 'updated' END AS change
FROM diagnostics WHERE timestamp IS NOT NULL GROUP BY equipment_id, timestamp::DATE
"""


def _replace(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for."""
    gathered = df.hint("rebalance", F.col(partition))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def _table(spark: SparkSession, path: str, schema: str, partition: str) -> DataFrame:
    """The table at ``path``, made empty if it is missing."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(path)
    return spark.read.schema(schema).parquet(path)


def batch_shares(rows: DataFrame) -> DataFrame:
    """What each batch adds to each machine's day; rows without a time count for none."""
    readings = F.col("sensor_readings")
    sums = [f for r in S.READINGS for f in (F.sum(readings[r]).alias(f"{r}_sum"), F.count(readings[r]).alias(f"{r}_count"))]
    return rows.filter(F.col("timestamp").isNotNull()).groupBy("equipment_id", F.to_date("timestamp").alias("day"), "batch_id").agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(F.col("status") == "error").alias("errors"),
        *sums,
        F.max(readings["temperature"]).alias("max_temperature"),
    )


def _summed(shares: DataFrame, refreshed: Column) -> DataFrame:
    filled = F.col("total_readings") > 0
    return shares.groupBy("equipment_id", "day").agg(
        F.sum("total_readings").alias("total_readings"),
        F.sum("errors").alias("errors"),
        *[F.try_divide(F.sum(f"{r}_sum"), F.sum(f"{r}_count")).alias(f"avg_{r}") for r in S.READINGS],
        F.max("max_temperature").alias("max_temperature"),
        F.max(F.when(filled, F.col("batch_id"))).alias("last_batch"),
        F.when(~F.bool_or(filled & refreshed), "kept").when(~F.bool_or(filled & ~refreshed), "added").otherwise("updated").alias("change"),
    )


def refresh(rows: DataFrame, store: str, batches: list[str] | None = None) -> DataFrame:
    """Bring the summary in ``store`` up to date with ``rows``, all rows of the given batches; returns it whole.

    ``batches`` names the batches loaded (default: those in ``rows``); name them to
    refresh one that has become empty.  A batch that was summarised before is replaced,
    so repeating a refresh, after a failure too, counts nothing twice.
    """
    spark = rows.sparkSession
    if batches is None:
        batches = sorted(r.batch_id for r in rows.select("batch_id").distinct().collect())
    shares = _table(spark, f"{store}/shares", SHARES_SCHEMA, "batch_id")
    days = _table(spark, f"{store}/days", DAYS_SCHEMA, "day")
    refreshed = F.col("batch_id").isin(*batches)

    # Days that a batch no longer reaches stay in its share with no readings, so that they are summed anew.
    emptied = shares.filter(refreshed).select("equipment_id", "day", "batch_id")
    _replace(
        batch_shares(rows.filter(refreshed)).join(emptied, ["equipment_id", "day", "batch_id"], "full").fillna(
            0, ["total_readings", "errors", *(f"{r}_count" for r in S.READINGS)]),
        f"{store}/shares", "batch_id")

    shares = _table(spark, f"{store}/shares", SHARES_SCHEMA, "batch_id")
    touched = [r.day for r in shares.filter(refreshed).select("day").distinct().collect()]
    number = (days.agg(F.max("refresh")).first()[0] or 0) + 1
    summed = _summed(shares.filter(F.col("day").isin(*touched)), refreshed)
    _replace(summed.withColumn("refresh", F.lit(number).cast("bigint")), f"{store}/days", "day")
    return daily_summary(spark, store)


def daily_summary(spark: SparkSession, store: str) -> DataFrame:
    """The stored summary: one row per machine and day, and how the last refresh changed it."""
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{store}/days")
    last = days.agg(F.max("refresh")).first()[0]
    change = F.when(F.col("refresh") == last, F.col("change")).otherwise("kept")
    return days.filter(F.col("total_readings") > 0).select(
        "equipment_id", "day", "total_readings", "errors", *[f"avg_{r}" for r in S.READINGS], "max_temperature", "last_batch",
        change.alias("change"))
