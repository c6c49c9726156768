"""Connected components of an undirected graph that only Spark tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The table survives lost executors and is computed once.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``larger`` only larger neighbours are linked, else only smaller ones;
    taking both in turn leaves stars, each around its component's smallest node.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    if larger:
        around = edges.select("a", "b").union(edges.select("b", "a"))
    else:
        around = edges.select(high.alias("a"), low.alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = around.where("b > a") if larger else around
    moved = linked.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); a component is named by its smallest node.

    Loops and repeated edges do no harm; no edges give no rows.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        edges = stored(star(star(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
