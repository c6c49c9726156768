"""Machine histories: status episodes, transitions, gaps, flags and rolling averages.

Each machine's rows are read in time order through the bucketed helpers
of :mod:`fleetlens.operators.sequence`, so no task ever holds a whole
machine.  Results that only need "first", "last" or "count" per machine
are plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import analytics as A
from fleetlens.operators.joins import join_small
from fleetlens.operators.sequence import (
    HOUR_SECONDS,
    adjacent_pairs,
    epoch_micros,
    label_runs,
    trailing_window_sums,
)
from fleetlens.operators.stats import SENSOR_ZSCORE_ANOMALIES_SQL, sensor_zscore_anomalies

HOUR_US = 3_600_000_000.0


def hours_between(start, end):
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(HOUR_US)


def status_instants(diag: DataFrame, *extra: Column) -> DataFrame:
    """One row per (machine, timestamp): 'error' if any row there is, else
    'operational' if any is, else the smallest status.  Rows without time or
    status are dropped.  ``extra`` are further aggregates of an instant's rows."""
    return (
        diag.filter(F.col("timestamp").isNotNull() & F.col("status").isNotNull())
        .groupBy("equipment_id", "timestamp")
        .agg(
            F.bool_or(F.col("status") == "error").alias("_e"),
            F.bool_or(F.col("status") == "operational").alias("_o"),
            F.min("status").alias("_m"),
            *extra,
        )
        .withColumn("status", F.when(F.col("_e"), "error").when(F.col("_o"), "operational").otherwise(F.col("_m")))
        .drop("_e", "_o", "_m")
    )


INSTANTS_SQL = """
instants AS (
  SELECT equipment_id, timestamp,
         CASE WHEN bool_or(status = 'error') THEN 'error'
              WHEN bool_or(status = 'operational') THEN 'operational'
              ELSE min(status) END AS status
  FROM diagnostics WHERE timestamp IS NOT NULL AND status IS NOT NULL
  GROUP BY equipment_id, timestamp),
seq AS (
  SELECT *, lag(status) OVER w AS prev_status, lead(status) OVER w AS next_status,
         lead(timestamp) OVER w AS next_ts
  FROM instants WINDOW w AS (PARTITION BY equipment_id ORDER BY timestamp)),
marked AS (
  SELECT *, status = 'error' AND coalesce(prev_status, '') <> 'error' AS is_start
  FROM seq)
"""


ERROR_EPISODES_SQL = "WITH" + INSTANTS_SQL + """,
labelled AS (
  SELECT *, max(CASE WHEN is_start THEN timestamp END)
            OVER (PARTITION BY equipment_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked)
SELECT equipment_id, episode AS start_ts, max(timestamp) AS end_ts, count(*) AS instants,
       arg_max_null(next_ts, timestamp) AS recovered_at
FROM labelled WHERE status = 'error' GROUP BY equipment_id, episode
"""


def error_episodes(diag: DataFrame, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Maximal runs of consecutive error instants per machine.

    One ordered pass labels each error instant with the start of its run;
    runs are then plain aggregations, and ``recovered_at`` is the instant
    after the run's last one.
    """
    inst = status_instants(diag).withColumn("_err", F.col("status") == "error")
    runs = label_runs(inst, "equipment_id", "timestamp", "_err", bucket_seconds)
    return (
        runs.filter(F.col("_err"))
        .groupBy("equipment_id", F.col("run_start").alias("start_ts"))
        .agg(
            F.max("timestamp").alias("end_ts"),
            F.count(F.lit(1)).alias("instants"),
            F.max_by("next_order", "timestamp").alias("recovered_at"),
        )
    )


MEAN_TIME_BETWEEN_FAILURES_SQL = "WITH" + INSTANTS_SQL + """
SELECT equipment_id, count(*) FILTER (WHERE is_start) AS episodes,
       min(timestamp) FILTER (WHERE is_start) AS first_failure,
       CASE WHEN count(*) FILTER (WHERE is_start) >= 2 THEN
         (epoch_us(max(timestamp) FILTER (WHERE is_start)) - epoch_us(min(timestamp) FILTER (WHERE is_start)))
         / 3600000000.0 / (count(*) FILTER (WHERE is_start) - 1) END AS mtbf_hours
FROM marked GROUP BY equipment_id
"""


def mean_time_between_failures(diag: DataFrame, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per machine: failure episodes, the first one, and the mean gap between starts.

    The mean of consecutive gaps is (last start - first start) / (episodes - 1),
    so one aggregation over the marked instants suffices.
    """
    inst = status_instants(diag).withColumn("_err", F.col("status") == "error")
    marked = label_runs(inst, "equipment_id", "timestamp", "_err", bucket_seconds)
    start = F.when(F.col("is_start"), F.col("timestamp"))
    agg = marked.groupBy("equipment_id").agg(
        F.count_if("is_start").alias("episodes"),
        F.min(start).alias("first_failure"),
        F.max(start).alias("_last"),
    )
    mtbf = F.when(
        F.col("episodes") >= 2,
        hours_between(F.col("first_failure"), F.col("_last")) / (F.col("episodes") - 1),
    )
    return agg.select("equipment_id", "episodes", "first_failure", mtbf.alias("mtbf_hours"))


STATUS_TRANSITIONS_SQL = "WITH" + INSTANTS_SQL + """
SELECT prev_status AS from_status, status AS to_status, count(*) AS n
FROM marked WHERE prev_status IS NOT NULL GROUP BY from_status, to_status
"""


def status_transitions(diag: DataFrame, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Counts of (status, next status) over consecutive instants of each machine."""
    pairs = adjacent_pairs(status_instants(diag), "equipment_id", "timestamp", ["status"], bucket_seconds)
    return pairs.groupBy(
        F.col("prev.status").alias("from_status"), F.col("cur.status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("n"))


MAINTENANCE_FLAG_CHANGES_SQL = """
WITH flags AS (
  SELECT equipment_id, timestamp, bool_or(maintenance_due) AS flag
  FROM diagnostics WHERE timestamp IS NOT NULL AND maintenance_due IS NOT NULL
  GROUP BY equipment_id, timestamp),
seq AS (
  SELECT *, lag(flag) OVER w AS prev_flag, lag(timestamp) OVER w AS prev_ts
  FROM flags WINDOW w AS (PARTITION BY equipment_id ORDER BY timestamp))
SELECT equipment_id, timestamp AS flagged_at, prev_ts AS previous_ts
FROM seq WHERE flag AND prev_flag = false
"""


def maintenance_flag_changes(diag: DataFrame, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Instants where a machine's maintenance flag went from not due to due."""
    flags = (
        diag.filter(F.col("timestamp").isNotNull() & F.col("maintenance_due").isNotNull())
        .groupBy("equipment_id", "timestamp")
        .agg(F.bool_or("maintenance_due").alias("flag"))
    )
    pairs = adjacent_pairs(flags, "equipment_id", "timestamp", ["flag"], bucket_seconds)
    return pairs.filter(F.col("cur.flag") & ~F.col("prev.flag")).select(
        "equipment_id", F.col("cur.timestamp").alias("flagged_at"), F.col("prev.timestamp").alias("previous_ts")
    )


MACHINE_REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT equipment_id, timestamp FROM diagnostics WHERE timestamp IS NOT NULL),
seq AS (SELECT *, lag(timestamp) OVER (PARTITION BY equipment_id ORDER BY timestamp) AS prev FROM t)
SELECT equipment_id, prev AS gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(prev)) / 3600000000.0 AS gap_hours
FROM seq WHERE prev IS NOT NULL AND timestamp - prev > INTERVAL 6 HOUR
"""


def machine_reporting_gaps(
    diag: DataFrame, gap_hours: float = 6.0, bucket_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Silent periods: consecutive distinct report times of a machine more than ``gap_hours`` apart."""
    times = (
        diag.filter(F.col("timestamp").isNotNull())
        .groupBy("equipment_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("_n"))
        .drop("_n")
    )
    pairs = adjacent_pairs(times, "equipment_id", "timestamp", [], bucket_seconds)
    hours = hours_between(F.col("prev.timestamp"), F.col("cur.timestamp"))
    return pairs.filter(hours > gap_hours).select(
        "equipment_id",
        F.col("prev.timestamp").alias("gap_start"),
        F.col("cur.timestamp").alias("gap_end"),
        hours.alias("gap_hours"),
    )


ROLLING_TEMPERATURE_AVERAGE_SQL = """
WITH per AS (
  SELECT equipment_id, timestamp, count(*) AS n,
         sum(sensor_readings.temperature) AS s, count(sensor_readings.temperature) AS c
  FROM diagnostics WHERE timestamp IS NOT NULL GROUP BY equipment_id, timestamp)
SELECT equipment_id, timestamp, sum(n) OVER w AS n_window,
       CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w END AS avg_temperature
FROM per
WINDOW w AS (PARTITION BY equipment_id ORDER BY epoch_us(timestamp)
             RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
"""


def rolling_temperature_average(diag: DataFrame, window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """At each reporting instant, the machine's average temperature over the trailing hour.

    Rows are first summed per (machine, instant), then windowed; repeats count.
    """
    temp = F.col("sensor_readings.temperature")
    per = (
        diag.filter(F.col("timestamp").isNotNull())
        .groupBy("equipment_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(temp).alias("s"), F.count(temp).alias("c"))
    )
    summed = trailing_window_sums(per, "equipment_id", "timestamp", ["n", "s", "c"], window_seconds)
    return summed.select(
        "equipment_id",
        "timestamp",
        F.col("win_n").alias("n_window"),
        F.when(F.col("win_c") > 0, F.col("win_s") / F.col("win_c")).alias("avg_temperature"),
    )


MAINTENANCE_BACKLOG_SQL = """
WITH latest AS (""" + A.CURRENT_STATUS_PER_MACHINE_SQL + """),
per AS (
  SELECT d.equipment_id, max(d.timestamp) FILTER (WHERE d.maintenance_due = false) AS last_false
  FROM diagnostics d WHERE d.timestamp IS NOT NULL GROUP BY d.equipment_id),
since AS (
  SELECT d.equipment_id, min(d.timestamp) AS flagged_since
  FROM diagnostics d JOIN per p ON d.equipment_id = p.equipment_id
  WHERE d.timestamp IS NOT NULL AND (p.last_false IS NULL OR d.timestamp > p.last_false)
  GROUP BY d.equipment_id)
SELECT l.equipment_id, l.location, l.last_seen,
       coalesce(s.flagged_since, l.last_seen) AS flagged_since,
       (epoch_us(l.last_seen) - epoch_us(coalesce(s.flagged_since, l.last_seen))) / 3600000000.0 AS hours_flagged
FROM latest l LEFT JOIN since s ON l.equipment_id = s.equipment_id
WHERE l.maintenance_due
"""


def maintenance_backlog(diag: DataFrame) -> DataFrame:
    """Machines whose latest state is due for maintenance, and since when.

    ``flagged_since`` is the first report after the last report that said
    "not due" (or the first report if none did).  Both steps are
    aggregations; the per-machine cut-off is joined back with a
    size-checked broadcast.
    """
    timed = diag.filter(F.col("timestamp").isNotNull())
    latest = A.current_status_per_machine(diag).filter(F.col("maintenance_due"))
    cut = timed.groupBy("equipment_id").agg(
        F.max(F.when(F.col("maintenance_due") == F.lit(False), F.col("timestamp"))).alias("_last_false")
    )
    after = join_small(timed.select("equipment_id", "timestamp"), cut, "equipment_id")
    since = (
        after.filter(F.col("_last_false").isNull() | (F.col("timestamp") > F.col("_last_false")))
        .groupBy("equipment_id")
        .agg(F.min("timestamp").alias("_since"))
    )
    out = latest.join(since, "equipment_id", "left").withColumn(
        "flagged_since", F.coalesce("_since", "last_seen")
    )
    return out.select(
        "equipment_id",
        "location",
        "last_seen",
        "flagged_since",
        hours_between(F.col("flagged_since"), F.col("last_seen")).alias("hours_flagged"),
    )


MACHINE_HEALTH_SCORECARD_SQL = """
WITH base AS (
  SELECT equipment_id, count(*) AS rows,
         count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate
  FROM diagnostics GROUP BY equipment_id),
mtbf AS (""" + MEAN_TIME_BETWEEN_FAILURES_SQL + """),
latest AS (""" + A.CURRENT_STATUS_PER_MACHINE_SQL + """),
backlog AS (""" + MAINTENANCE_BACKLOG_SQL + """),
anomalies AS (
  SELECT equipment_id, count(*) AS n FROM (""" + SENSOR_ZSCORE_ANOMALIES_SQL + """) GROUP BY equipment_id)
SELECT b.equipment_id, b.rows, b.error_rate, coalesce(m.episodes, 0) AS episodes, m.mtbf_hours,
       l.last_seen, l.status AS latest_status, l.maintenance_due,
       coalesce(k.hours_flagged, 0.0) AS hours_flagged, coalesce(a.n, 0) AS temperature_anomalies
FROM base b
LEFT JOIN mtbf m ON b.equipment_id = m.equipment_id
LEFT JOIN latest l ON b.equipment_id = l.equipment_id
LEFT JOIN backlog k ON b.equipment_id = k.equipment_id
LEFT JOIN anomalies a ON b.equipment_id = a.equipment_id
"""


def machine_health_scorecard(diag: DataFrame) -> DataFrame:
    """One row per machine: load, error rate, failure episodes, MTBF, latest state,
    hours flagged for maintenance and temperature anomalies.

    Each part is a per-machine aggregate (one row per machine), so the joins
    are between small tables keyed by machine.
    """
    base = diag.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("status") == "error") / F.count(F.lit(1))).alias("error_rate"),
    )
    mtbf = mean_time_between_failures(diag).select("equipment_id", "episodes", "mtbf_hours")
    latest = A.current_status_per_machine(diag).select(
        "equipment_id", "last_seen", F.col("status").alias("latest_status"), "maintenance_due"
    )
    backlog = maintenance_backlog(diag).select("equipment_id", "hours_flagged")
    anomalies = (
        sensor_zscore_anomalies(diag).groupBy("equipment_id").agg(F.count(F.lit(1)).alias("temperature_anomalies"))
    )
    out = (
        base.join(mtbf, "equipment_id", "left")
        .join(latest, "equipment_id", "left")
        .join(backlog, "equipment_id", "left")
        .join(anomalies, "equipment_id", "left")
    )
    return out.select(
        "equipment_id",
        "rows",
        "error_rate",
        F.coalesce("episodes", F.lit(0)).alias("episodes"),
        "mtbf_hours",
        "last_seen",
        "latest_status",
        "maintenance_due",
        F.coalesce("hours_flagged", F.lit(0.0)).alias("hours_flagged"),
        F.coalesce("temperature_anomalies", F.lit(0)).cast("long").alias("temperature_anomalies"),
    )
