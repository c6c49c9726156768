"""Joins whose small side is stored first, so that Spark knows its size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.session import fresh_path, work_root

def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor re-reads the files instead of
    recomputing the plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``small`` to ``big`` after storing it in the shared work folder.

    Spark then broadcasts it only if its files stay under
    ``spark.sql.autoBroadcastJoinThreshold``; else both sides are shuffled and
    adaptive execution handles skew.
    """
    path = fresh_path(small.sparkSession, "join-side")
    small.write.parquet(path)
    return big.join(small.sparkSession.read.schema(small.schema).parquet(path), on, how)
