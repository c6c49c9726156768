"""Writing and exposing telemetry: Parquet datasets, catalog tables, views and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schema as S
from fleetlens.operators import analytics as A
from fleetlens.operators import quality as Q


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet with save ``mode`` and return the location's content."""
    if mode not in ("overwrite", "append", "error", "errorifexists", "ignore"):
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset by directory (or glob); with ``schema``, types are enforced."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_deduplicated(diag: DataFrame, path: str) -> DataFrame:
    """Store the table without exact duplicate rows and return the stored rows."""
    return write_parquet(Q.dedupe(diag), path, "overwrite")


def snapshot_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create or replace catalog table ``name`` with ``df``'s rows, and cache it.

    The table's files live at ``location``; an earlier copy is replaced.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        spark.catalog.uncacheTable(name)
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    spark.catalog.cacheTable(name)
    return spark.table(name)


def dashboard_top_failures(diag: DataFrame, name: str, location: str, k: int = 5) -> DataFrame:
    """Refresh the dashboard snapshot and return its ``k`` most frequent failure codes."""
    snap = snapshot_table(diag, name, location)
    return A.top_failure_types(snap, k)


STATUS_QUERY = "SELECT status, COUNT(*) AS count FROM {view} GROUP BY status"


def register_views(df: DataFrame, names: tuple[str, ...] = ("diagnostics", "telemetry")) -> None:
    """Expose ``df`` to ad hoc SQL under each of ``names``."""
    for n in names:
        df.createOrReplaceTempView(n)


def status_via_sql(df: DataFrame, view: str = "diagnostics") -> DataFrame:
    """Register the views and answer the documented status query with Spark SQL."""
    register_views(df)
    return df.sparkSession.sql(STATUS_QUERY.format(view=view))


DAY_EXPORT_SCHEMA = T.StructType(S.DIAGNOSTICS_SCHEMA.fields + [T.StructField("day", T.DateType(), True)])


def export_by_day(diag: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned by record day and factory; return it read back.

    Dynamic partition overwrite: a rewrite replaces only the (day, factory)
    partitions present in its input.  Rows are gathered by partition, so the
    number of files does not grow with the number of tasks; a factory-day that
    holds a large share of the data is split over several tasks.
    """
    with_day = diag.withColumn("day", F.to_date("timestamp")).hint("rebalance", F.col("day"), F.col("location"))
    (
        with_day.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "location")
        .parquet(path)
    )
    back = diag.sparkSession.read.schema(DAY_EXPORT_SCHEMA).parquet(path)
    return back.select(*[f.name for f in DAY_EXPORT_SCHEMA.fields])
