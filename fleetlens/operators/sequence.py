"""Ordered per-machine operations that stay balanced when one machine is huge.

A window partitioned by machine alone sends every row of a machine to one
task; with one machine holding a third of the rows that task would sort a
third of the table.  Here the order is cut into time buckets: windows run
per (machine, bucket), and what crosses a bucket edge (the previous or next
row, a running value) comes from a per-bucket summary that is tiny (one row
per machine and bucket) and is joined back on (machine, bucket).

``bucket_seconds`` sets the bucket width.  Wider buckets mean fewer
summary rows; narrower ones bound the rows of a hot machine that one task
sorts.  An hour keeps a machine reporting every second under 4,000 rows per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.jsonvalue import epoch_ntz

HOUR_SECONDS = 3600


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_neighbours(
    df: DataFrame,
    key: str,
    order: str,
    cols: list[str],
    bucket_seconds: int = HOUR_SECONDS,
    previous: bool = True,
    following: bool = False,
) -> DataFrame:
    """Add ``prev`` and/or ``next``: structs of (order, *cols) of the adjacent row.

    Rows must be unique per (key, order).  The first row of a key has a NULL
    ``prev`` and the last a NULL ``next``.
    """
    payload = F.struct(F.col(order).alias(order), *[F.col(c) for c in cols])
    b = df.withColumn("_bucket", time_bucket(F.col(order), bucket_seconds)).withColumn("_row", payload)
    w_in = Window.partitionBy(key, "_bucket").orderBy(order)
    if previous:
        b = b.withColumn("_prev_in", F.lag("_row").over(w_in))
    if following:
        b = b.withColumn("_next_in", F.lead("_row").over(w_in))

    edges = b.groupBy(key, "_bucket").agg(
        F.max_by("_row", F.col(order)).alias("_last"), F.min_by("_row", F.col(order)).alias("_first")
    )
    w_b = Window.partitionBy(key).orderBy("_bucket")
    carried = [key, "_bucket"]
    if previous:
        edges = edges.withColumn("_prev_edge", F.lag("_last").over(w_b))
        carried.append("_prev_edge")
    if following:
        edges = edges.withColumn("_next_edge", F.lead("_first").over(w_b))
        carried.append("_next_edge")

    out = b.join(edges.select(*carried), [key, "_bucket"], "left")
    if previous:
        out = out.withColumn("prev", F.coalesce("_prev_in", "_prev_edge"))
    if following:
        out = out.withColumn("next", F.coalesce("_next_in", "_next_edge"))
    drop = [c for c in ("_bucket", "_row", "_prev_in", "_next_in", "_prev_edge", "_next_edge") if c in out.columns]
    return out.drop(*drop)


def trailing_window_sums(
    df: DataFrame,
    key: str,
    order: str,
    sums: list[str],
    window_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """For each row, sums of ``sums`` over the key's rows in (order - window, order].

    Rows are bucketed by the window length; each row is also copied into the
    next bucket, so every trailing window lies inside one (key, bucket)
    partition.  Data is doubled, but no machine is ever processed whole.
    """
    us = window_seconds * 1_000_000
    b = df.withColumn("_us", epoch_micros(F.col(order))).withColumn(
        "_home", F.floor(F.col("_us") / F.lit(us)).cast("long")
    )
    copies = b.withColumn("_bucket", F.explode(F.array(F.col("_home"), F.col("_home") + 1)))
    w = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(-(us - 1), 0)
    summed = copies.select(
        "*", *[F.sum(c).over(w).alias(f"win_{c}") for c in sums]
    ).filter(F.col("_bucket") == F.col("_home"))
    return summed.drop("_us", "_home", "_bucket")


def label_runs(
    df: DataFrame,
    key: str,
    order: str,
    flag: str,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Label maximal runs of consecutive rows where ``flag`` is true, in one ordered pass.

    Adds ``run_start`` (the ``order`` value of the run's first row; NULL on
    rows where ``flag`` is false), ``is_start`` and ``next_order`` (the
    ``order`` value of the key's next row, NULL on its last row).  Rows must
    be unique per (key, order).

    One window per (key, bucket) finds starts inside a bucket; a per-bucket
    summary (first row, last row, last start) decides whether a bucket's first
    row starts a run and carries the open run into later buckets.  The rows
    are shuffled once; only the summary crosses bucket edges.
    """
    b = df.withColumn("_bucket", time_bucket(F.col(order), bucket_seconds))
    w = Window.partitionBy(key, "_bucket").orderBy(order)
    on = F.col(flag)
    prev_flag = F.lag(on).over(w)
    b = (
        b.withColumn("_first_in", F.row_number().over(w) == 1)
        .withColumn("_start_in", on & prev_flag.isNotNull() & ~prev_flag)
        .withColumn("_next_in", F.lead(order).over(w))
    )
    run_in = F.last(F.when(F.col("_start_in"), F.col(order)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    b = b.withColumn("_run_in", run_in)

    edges = b.groupBy(key, "_bucket").agg(
        F.min_by(F.struct(F.col(order).alias("o"), on.alias("f")), F.col(order)).alias("_first"),
        F.max_by(F.struct(F.col(order).alias("o"), on.alias("f")), F.col(order)).alias("_last"),
        F.max(F.when(F.col("_start_in"), F.col(order))).alias("_last_start_in"),
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(wb)
    edges = (
        edges.withColumn("_prev_last_f", prev_last["f"])
        .withColumn("_first_starts", F.col("_first.f") & F.coalesce(~F.col("_prev_last_f"), F.lit(True)))
        .withColumn(
            "_bucket_last_start",
            F.coalesce("_last_start_in", F.when(F.col("_first_starts"), F.col("_first.o"))),
        )
        .withColumn(
            "_carried",
            F.last("_bucket_last_start", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("_next_first", F.lead("_first").over(wb)["o"])
        .select(key, "_bucket", "_first_starts", F.col("_first.o").alias("_first_o"), "_carried", "_next_first")
    )
    out = b.join(edges, [key, "_bucket"], "left")
    is_start = F.when(F.col("_first_in"), F.col("_first_starts")).otherwise(F.col("_start_in"))
    run_start = F.coalesce(
        "_run_in", F.when(F.col("_first_starts"), F.col("_first_o")), "_carried"
    )
    return out.select(
        *df.columns,
        is_start.alias("is_start"),
        F.when(on, run_start).alias("run_start"),
        F.coalesce("_next_in", "_next_first").alias("next_order"),
    )


def adjacent_pairs(
    df: DataFrame,
    key: str,
    order: str,
    cols: list[str],
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Every pair of consecutive rows of a key: columns ``key``, ``prev`` and ``cur``.

    ``prev`` and ``cur`` are structs of (order, *cols).  Pairs inside a
    (key, bucket) come from a window; pairs that cross a bucket edge come from
    the per-bucket summary alone (last row of one bucket, first of the next),
    so the rows are never joined back.  Rows must be unique per (key, order).
    """
    payload = F.struct(F.col(order).alias(order), *[F.col(c) for c in cols])
    b = df.select(key, time_bucket(F.col(order), bucket_seconds).alias("_bucket"), payload.alias("cur"))
    w = Window.partitionBy(key, "_bucket").orderBy(F.col("cur")[order])
    inside = b.withColumn("prev", F.lag("cur").over(w)).filter(F.col("prev").isNotNull())
    edges = b.groupBy(key, "_bucket").agg(
        F.min_by("cur", F.col("cur")[order]).alias("_first"), F.max_by("cur", F.col("cur")[order]).alias("_last")
    )
    across = edges.select(
        key, F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("prev"), F.col("_first").alias("cur")
    ).filter(F.col("prev").isNotNull())
    return inside.select(key, "prev", "cur").unionByName(across)


def next_marked(
    df: DataFrame,
    key: str,
    order: str,
    mark: Column,
    name: str,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Add ``name``: the ``order`` value of the key's nearest later row where ``mark`` is true, else NULL.

    Later rows of the same (key, bucket) come from a window, later buckets
    from a summary with the first marked row of each.  Rows must be unique per
    (key, order).
    """
    b = df.withColumn("_bucket", time_bucket(F.col(order), bucket_seconds)).withColumn("_marked", F.when(mark, F.col(order)))
    later = Window.partitionBy(key, "_bucket").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    edges = b.groupBy(key, "_bucket").agg(F.min("_marked").alias("_first"))
    beyond = Window.partitionBy(key).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(key, "_bucket", F.last("_first", ignorenulls=True).over(beyond).alias("_beyond"))
    out = b.withColumn("_within", F.last("_marked", ignorenulls=True).over(later)).join(edges, [key, "_bucket"], "left")
    return out.select(*df.columns, F.coalesce("_within", "_beyond").alias(name))
