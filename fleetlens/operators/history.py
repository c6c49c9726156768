"""What a machine did before each record, and how its readings moved before failures.

A record's history depends only on its machine and time, and only on earlier
records.  As in :mod:`fleetlens.operators.sequence`, work is dealt by (machine,
time bucket): each task sees one bucket, and what lies in earlier buckets comes
from a summary with one row per machine and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators.episodes import HOUR_US, INSTANTS_SQL, status_instants
from fleetlens.operators.sequence import epoch_micros, label_runs, next_marked

DAY_HOURS = 24
#: Averages of differences smaller than this are rounding noise.
NOISE = 1e-9


def family(equipment_id: Column) -> Column:
    """The machine family: the id up to its first '-'."""
    return F.substring_index(equipment_id, "-", 1)


DIAGNOSTICS_ENRICHMENT_SQL = """
WITH per AS (
  SELECT equipment_id, epoch_us(timestamp) AS us,
         CASE WHEN bool_or(status = 'error') THEN 'error' WHEN bool_or(status = 'operational') THEN 'operational'
              ELSE min(status) END AS status,
         sum(sensor_readings.temperature) AS total, count(sensor_readings.temperature) AS n
  FROM diagnostics WHERE timestamp IS NOT NULL GROUP BY equipment_id, us),
history AS (
  SELECT equipment_id, us,
         last_value(status IGNORE NULLS) OVER earlier AS previous_status,
         (us - max(CASE WHEN status = 'error' THEN us END) OVER earlier) / 3600000000.0 AS hours_since_error,
         coalesce(count(CASE WHEN status = 'error' THEN 1 END) OVER day, 0) AS errors_24h,
         sum(total) OVER day / nullif(sum(n) OVER day, 0) AS avg_temperature_24h
  FROM per
  WINDOW earlier AS (PARTITION BY equipment_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         day AS (PARTITION BY equipment_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING))
SELECT d.*, split_part(d.equipment_id, '-', 1) AS family, h.previous_status, h.hours_since_error, h.errors_24h,
       h.avg_temperature_24h
FROM diagnostics d LEFT JOIN history h ON d.equipment_id = h.equipment_id AND epoch_us(d.timestamp) = h.us
"""


def diagnostics_enrichment(diag: DataFrame, hours: int = DAY_HOURS) -> DataFrame:
    """Every warehouse row with its machine's family and recent history.

    Adds ``family``, ``previous_status``, ``hours_since_error`` and, over the
    ``hours`` before the row's time, ``errors_24h`` and ``avg_temperature_24h``.
    Nothing at or after a row's own time counts.  Rows without a time keep
    NULL history.

    The rows are shuffled once, by machine and hour.  A trailing sum is what
    came before in the row's own hour, whole hours from the summary, and what has
    not yet left the window of the hour that it began in: that hour's instants are
    put forward by the window's length, into the row's hour.  No sum is
    ever subtracted, so no rounding error builds up.
    """
    columns = diag.columns
    hour = int(HOUR_US)
    temperature = F.col("sensor_readings.temperature")
    timed = diag.filter(F.col("timestamp").isNotNull())
    # Rows without a status are no instants, but their temperatures count.
    per = timed.groupBy("equipment_id", epoch_micros(F.col("timestamp")).alias("us")).agg(
        F.bool_or(F.col("status") == "error").alias("e"),
        F.bool_or(F.col("status") == "operational").alias("o"),
        F.min("status").alias("m"),
        F.sum(temperature).alias("total"),
        F.count(temperature).alias("n"),
    ).select(
        "equipment_id", "us", F.when(F.col("e"), "error").when(F.col("o"), "operational").otherwise(F.col("m")).alias("status"),
        F.when(F.col("e"), 1).cast("long").alias("errors"), "total", "n",
    )
    bucket = F.floor(F.col("us") / hour).cast("long")
    sums = ("errors", "total", "n")

    gone = Window.partitionBy("equipment_id").orderBy("bucket")
    before, whole = gone.rangeBetween(Window.unboundedPreceding, -1), gone.rangeBetween(1 - hours, -1)
    carried = per.groupBy("equipment_id", bucket.alias("bucket")).agg(
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("us"))).alias("status"),
        F.max(F.when(F.col("errors") == 1, F.col("us"))).alias("error"),
        *(F.sum(c).alias(c) for c in sums),
    ).select(
        "equipment_id", "bucket",
        F.last("status", ignorenulls=True).over(before).alias("status_before"),
        F.max("error").over(before).alias("error_before"),
        *(F.sum(c).over(whole).alias(f"{c}_whole") for c in sums),
    )

    arriving = per.withColumns({"leaving": F.lit(False), "row": F.lit(None).cast(timed.select(F.struct(*columns)).schema[0].dataType)})
    leaving = arriving.withColumns({"us": F.col("us") + hours * hour, "leaving": F.lit(True), "status": F.lit(None).cast("string")})
    rows = timed.select("equipment_id", epoch_micros(F.col("timestamp")).alias("us"), F.lit(False).alias("leaving"), F.struct(*columns).alias("row"))
    timeline = arriving.unionByName(leaving).unionByName(rows, allowMissingColumns=True).withColumn("bucket", bucket)
    dealt = Window.partitionBy("equipment_id", "bucket")
    earlier = dealt.orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    # Read backwards: what leaves the window at the row's time or later is still inside it.
    staying = dealt.orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, 0)
    arrived = ~F.col("leaving")
    placed = timeline.select(
        "equipment_id", "bucket", "us", "row",
        F.last("status", ignorenulls=True).over(earlier).alias("status_in"),
        F.max(F.when(arrived & (F.col("errors") == 1), F.col("us"))).over(earlier).alias("error_in"),
        *(F.sum(F.when(arrived, F.col(c))).over(earlier).alias(f"{c}_in") for c in sums),
        *(F.sum(F.when(F.col("leaving"), F.col(c))).over(staying).alias(f"{c}_staying") for c in sums),
    ).filter(F.col("row").isNotNull()).join(carried, ["equipment_id", "bucket"], "left")

    def trailing(c: str) -> Column:
        return sum((F.coalesce(F.col(f"{c}_{part}"), F.lit(0)) for part in ("whole", "in")), F.coalesce(F.col(f"{c}_staying"), F.lit(0)))

    history = placed.select(
        "row.*",
        family(F.col("row.equipment_id")).alias("family"),
        F.coalesce("status_in", "status_before").alias("previous_status"),
        ((F.col("us") - F.coalesce("error_in", "error_before")) / HOUR_US).alias("hours_since_error"),
        trailing("errors").cast("long").alias("errors_24h"),
        F.when(trailing("n") > 0, trailing("total") / trailing("n")).alias("avg_temperature_24h"),
    )
    return history.unionByName(
        diag.filter(F.col("timestamp").isNull()).withColumn("family", family(F.col("equipment_id"))), allowMissingColumns=True)


FAILURE_PRECURSORS_SQL = "WITH" + INSTANTS_SQL + """,
starts AS (SELECT equipment_id, timestamp AS start_ts FROM marked WHERE is_start),
led AS (
  SELECT d.equipment_id, d.sensor_readings AS r,
         CASE WHEN epoch_us(s.start_ts) - epoch_us(d.timestamp) <= 86400000000
              THEN ceil((epoch_us(s.start_ts) - epoch_us(d.timestamp)) / 3600000000.0)::INT END AS hours_before
  FROM (SELECT * FROM diagnostics WHERE status = 'operational' AND timestamp IS NOT NULL) d
  ASOF LEFT JOIN starts s ON d.equipment_id = s.equipment_id AND d.timestamp < s.start_ts),
normal AS (
  SELECT equipment_id, avg(r.temperature) AS t, avg(r.vibration) AS v, avg(r.power_consumption) AS p
  FROM led WHERE hours_before IS NULL GROUP BY equipment_id),
excess AS (
  SELECT hours_before, count(*) AS total_readings, count(DISTINCT l.equipment_id) AS machines,
         avg(r.temperature - t) AS t, avg(r.vibration - v) AS v, avg(r.power_consumption - p) AS p
  FROM led l LEFT JOIN normal n ON l.equipment_id = n.equipment_id
  WHERE hours_before IS NOT NULL GROUP BY hours_before)
SELECT hours_before, total_readings, machines,
       CASE WHEN abs(t) < 1e-9 THEN 0 ELSE t END AS temperature_excess,
       CASE WHEN abs(v) < 1e-9 THEN 0 ELSE v END AS vibration_excess,
       CASE WHEN abs(p) < 1e-9 THEN 0 ELSE p END AS power_consumption_excess
FROM excess
"""


def without_noise(x: Column) -> Column:
    """``x``, or 0 where only rounding keeps it from being 0."""
    return F.when(F.abs(x) < NOISE, F.lit(0.0)).otherwise(x)


def failure_precursors(diag: DataFrame, hours: int = DAY_HOURS) -> DataFrame:
    """How far readings lie from a machine's normal level, by hours left until its next failure.

    Rows are summed per instant before the ordered pass and per (machine, hours
    left) after it, so only sums are compared with the normal level.
    """
    running = F.col("status") == "operational"
    sums = [F.count_if(running).alias("rows")]
    for r in S.READINGS:
        value = F.when(running, F.col(f"sensor_readings.{r}"))
        sums += [F.sum(value).alias(f"sum_{r}"), F.count(value).alias(f"n_{r}")]
    instants = status_instants(diag, *sums).withColumn("down", F.col("status") == "error")
    marked = label_runs(instants, "equipment_id", "timestamp", "down").drop("run_start", "next_order")
    led = next_marked(marked, "equipment_id", "timestamp", F.col("is_start"), "failure").filter("rows > 0")
    lead = epoch_micros(F.col("failure")) - epoch_micros(F.col("timestamp"))
    left = F.when(lead <= hours * int(HOUR_US), F.ceil(lead / HOUR_US).cast("int"))
    names = [f"{kind}_{r}" for r in S.READINGS for kind in ("sum", "n")]
    by_lead = led.groupBy("equipment_id", left.alias("hours_before")).agg(F.sum("rows").alias("rows"), *(F.sum(c).alias(c) for c in names))
    machine = Window.partitionBy("equipment_id")  # at most one row for each hour before a failure, and one for the rest

    def normal(r: str) -> Column:
        return F.max(F.when(F.col("hours_before").isNull() & (F.col(f"n_{r}") > 0), F.col(f"sum_{r}") / F.col(f"n_{r}"))).over(machine)

    compared = by_lead.withColumns({f"normal_{r}": normal(r) for r in S.READINGS}).filter(F.col("hours_before").isNotNull())

    def excess(r: str) -> Column:
        n = F.when(F.col(f"normal_{r}").isNotNull() & (F.col(f"n_{r}") > 0), F.col(f"n_{r}"))
        return without_noise(F.try_divide(F.sum(F.col(f"sum_{r}") - n * F.col(f"normal_{r}")), F.sum(n))).alias(f"{r}_excess")

    return compared.groupBy("hours_before").agg(
        F.sum("rows").alias("total_readings"), F.count("*").alias("machines"), *(excess(r) for r in S.READINGS))


WEEKLY_SENSOR_DRIFT_SQL = """
WITH weekly AS (
  SELECT equipment_id, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS total_readings,
         avg(sensor_readings.temperature) AS t, avg(sensor_readings.vibration) AS v,
         avg(sensor_readings.power_consumption) AS p
  FROM diagnostics WHERE timestamp IS NOT NULL GROUP BY equipment_id, week_start)
SELECT w.equipment_id, w.week_start, w.total_readings, w.t AS avg_temperature, w.v AS avg_vibration,
       w.p AS avg_power_consumption,
       CASE WHEN abs(w.t - l.t) < 1e-9 THEN 0 ELSE w.t - l.t END AS temperature_change,
       CASE WHEN abs(w.v - l.v) < 1e-9 THEN 0 ELSE w.v - l.v END AS vibration_change,
       CASE WHEN abs(w.p - l.p) < 1e-9 THEN 0 ELSE w.p - l.p END AS power_consumption_change
FROM weekly w LEFT JOIN weekly l ON w.equipment_id = l.equipment_id AND l.week_start = w.week_start - 7
"""


def weekly_sensor_drift(diag: DataFrame) -> DataFrame:
    """Per machine and ISO week: average readings, and their change against the calendar week before.

    A change is NULL after a week without reports.
    """
    weekly = diag.filter(F.col("timestamp").isNotNull()).groupBy(
        "equipment_id", F.date_trunc("week", "timestamp").cast("date").alias("week_start")
    ).agg(F.count("*").alias("total_readings"), *(F.avg(f"sensor_readings.{r}").alias(f"avg_{r}") for r in S.READINGS))
    weeks = Window.partitionBy("equipment_id").orderBy("week_start")
    follows = F.date_diff("week_start", F.lag("week_start").over(weeks)) == 7
    return weekly.select(
        "*", *(F.when(follows, without_noise(F.col(f"avg_{r}") - F.lag(f"avg_{r}").over(weeks))).alias(f"{r}_change") for r in S.READINGS))
