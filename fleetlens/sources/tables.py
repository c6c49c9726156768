"""Reading the Parquet tables the jobs start from.

Tables live as ``<root>/<name>.parquet``.  Reads are lazy; Catalyst prunes
columns (struct fields included) and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table of loaded telemetry records."""
    return read_table(spark, root, "diagnostics")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landing table: one row per physical line of a dropped JSON Lines file."""
    return read_table(spark, root, "log_lines")


def etl_output(spark: SparkSession, root: str) -> DataFrame:
    """The legacy processed zone: schema inferred, readings as a map, time as text."""
    return read_table(spark, root, "etl_output")


def stored_at(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet, in place of what was there, and read back.

    Each partition's rows are gathered, so it gets few files; a large one is shared by several tasks.
    """
    gathered = df.hint("rebalance", *map(F.col, partitions)) if partitions else df
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
