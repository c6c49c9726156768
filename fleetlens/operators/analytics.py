"""Fleet analytics over the warehouse table of telemetry records.

Every function takes the ``diagnostics`` DataFrame (or any DataFrame with
its columns) and returns a lazy DataFrame.  The table is a bag: repeated
rows count every time.  All aggregations are hash aggregations with a
map-side partial step, so a machine holding a large share of the rows only
costs its partial aggregate per task, never a single oversized group.

Beside each function sits the SQL that states the same result over a
table named ``diagnostics``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.functions.text import machine_family


def _reading(r: str) -> Column:
    return F.col("sensor_readings")[r]


def _avgs(prefix: str = "avg_") -> list[Column]:
    return [F.avg(_reading(r)).alias(f"{prefix}{r}") for r in S.READINGS]


def _has_code() -> Column:
    return F.col("error_code").isNotNull() & (F.col("error_code") != "")


PROJECT_SENSOR_READINGS_SQL = """
SELECT timestamp, equipment_id,
       sensor_readings.temperature AS temperature,
       sensor_readings.vibration AS vibration,
       sensor_readings.power_consumption AS power_consumption
FROM diagnostics
"""


def project_sensor_readings(diag: DataFrame) -> DataFrame:
    """Time, machine and the three readings as flat columns; only those leaves are read."""
    return diag.select(
        "timestamp", "equipment_id", *[_reading(r).alias(r) for r in S.READINGS]
    )


FILTER_STATUS_SQL = "SELECT * FROM diagnostics WHERE status = 'operational'"


def filter_status(diag: DataFrame, status: str = "operational") -> DataFrame:
    """Rows whose status equals ``status`` exactly; pushed into the scan."""
    return diag.filter(F.col("status") == status)


FILTER_FAILURES_SQL = (
    "SELECT * FROM diagnostics WHERE error_code IS NOT NULL AND error_code <> ''"
)


def filter_failures(diag: DataFrame) -> DataFrame:
    """Rows that carry a failure code, whatever their status."""
    return diag.filter(_has_code())


RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM diagnostics"


def record_count(diag: DataFrame) -> DataFrame:
    return diag.agg(F.count(F.lit(1)).alias("record_count"))


STATUS_DISTRIBUTION_SQL = """
SELECT status, count(*) AS count FROM diagnostics
GROUP BY status ORDER BY count DESC, status ASC NULLS FIRST
"""


def status_distribution(diag: DataFrame) -> DataFrame:
    """Rows per status (NULL is a group), largest first, ties by status."""
    return (
        diag.groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("status"))
    )


ERROR_CODE_DISTRIBUTION_SQL = """
SELECT error_code, count(*) AS count FROM diagnostics
GROUP BY error_code ORDER BY count DESC, error_code ASC NULLS FIRST
"""


def error_code_distribution(diag: DataFrame) -> DataFrame:
    """Rows per error code, the NULL group included, largest first."""
    return (
        diag.groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("error_code"))
    )


SENSOR_STATS_SQL = """
SELECT avg(sensor_readings.temperature) AS avg_temperature,
       min(sensor_readings.temperature) AS min_temperature,
       max(sensor_readings.temperature) AS max_temperature,
       avg(sensor_readings.vibration) AS avg_vibration,
       min(sensor_readings.vibration) AS min_vibration,
       max(sensor_readings.vibration) AS max_vibration,
       avg(sensor_readings.power_consumption) AS avg_power_consumption,
       min(sensor_readings.power_consumption) AS min_power_consumption,
       max(sensor_readings.power_consumption) AS max_power_consumption
FROM diagnostics
"""


def _stats(r: str) -> list[Column]:
    x = _reading(r)
    return [F.avg(x).alias(f"avg_{r}"), F.min(x).alias(f"min_{r}"), F.max(x).alias(f"max_{r}")]


def sensor_stats(diag: DataFrame) -> DataFrame:
    """One row: average, minimum and maximum of each reading; NULL on no input."""
    return diag.agg(*[c for r in S.READINGS for c in _stats(r)])


EQUIPMENT_PERFORMANCE_SQL = """
SELECT equipment_id,
       avg(sensor_readings.temperature) AS avg_temperature,
       avg(sensor_readings.vibration) AS avg_vibration,
       avg(sensor_readings.power_consumption) AS avg_power_consumption,
       count(*) AS total_readings
FROM diagnostics GROUP BY equipment_id ORDER BY equipment_id
"""


def equipment_performance(diag: DataFrame) -> DataFrame:
    """Per machine: the three reading averages and its row count, over every status."""
    return (
        diag.groupBy("equipment_id")
        .agg(*_avgs(), F.count(F.lit(1)).alias("total_readings"))
        .orderBy("equipment_id")
    )


OPERATIONAL_AVG_TEMPERATURE_SQL = """
SELECT equipment_id, avg(sensor_readings.temperature) AS avg_temperature
FROM diagnostics WHERE status = 'operational' GROUP BY equipment_id
"""


def operational_avg_temperature(diag: DataFrame) -> DataFrame:
    """Per machine, the average temperature of its operational rows."""
    return (
        filter_status(diag, "operational")
        .groupBy("equipment_id")
        .agg(F.avg(_reading("temperature")).alias("avg_temperature"))
    )


TOP_FAILURE_TYPES_SQL = """
SELECT error_code, count(*) AS count FROM diagnostics
WHERE error_code IS NOT NULL AND error_code <> ''
GROUP BY error_code ORDER BY count DESC, error_code ASC LIMIT 5
"""


def top_failure_types(diag: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent failure codes; ties go to the smaller code.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    task keeps only k rows.
    """
    return (
        filter_failures(diag)
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("error_code"))
        .limit(k)
    )


PREVIEW_ROWS_SQL = """
SELECT * FROM diagnostics
ORDER BY timestamp ASC NULLS LAST, equipment_id ASC NULLS LAST, status ASC NULLS LAST,
         error_code ASC NULLS LAST, location ASC NULLS LAST, batch_id ASC NULLS LAST,
         sensor_readings.temperature ASC NULLS LAST, sensor_readings.vibration ASC NULLS LAST,
         sensor_readings.power_consumption ASC NULLS LAST, maintenance_due ASC NULLS LAST
LIMIT 5
"""


def preview_rows(diag: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by time, then machine, status, code, factory and batch.

    Remaining columns break any further tie so the preview is stable.
    """
    keys = ["timestamp", "equipment_id", "status", "error_code", "location", "batch_id"]
    order = [F.asc_nulls_last(k) for k in keys]
    order += [F.asc_nulls_last(_reading(r)) for r in S.READINGS]
    order.append(F.asc_nulls_last("maintenance_due"))
    return diag.orderBy(*order).limit(n)


STATUS_SHARE_SQL = """
SELECT status, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM diagnostics GROUP BY status
"""


def status_share(diag: DataFrame) -> DataFrame:
    """Rows per status and their share of all rows.

    The total is a window over the aggregated table, which holds one row
    per status, so the single-partition window is tiny.
    """
    counts = diag.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy())
    )


def _latest_state_key() -> Column:
    """Ordering (smallest wins) for a machine's latest state.

    Latest time first; at equal times 'error' first, then the smallest code
    (nulls last), the smallest factory (nulls last), then maintenance due
    true before false before null.
    """
    ts_us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("timestamp"))
    md_rank = F.when(F.col("maintenance_due"), 0).when(~F.col("maintenance_due"), 1).otherwise(2)
    return F.struct(
        (-ts_us).alias("neg_ts"),
        F.when(F.col("status") == "error", 0).otherwise(1).alias("status_rank"),
        F.col("error_code").isNull().alias("code_null"),
        F.col("error_code").alias("code_key"),
        F.col("location").isNull().alias("loc_null"),
        F.col("location").alias("loc_key"),
        md_rank.alias("md_rank"),
        # Only rows equal in all of the above but their status remain; any
        # fixed order keeps the answer deterministic.
        F.col("status").isNull().alias("status_null"),
        F.col("status").alias("status_key"),
    )


CURRENT_STATUS_PER_MACHINE_SQL = """
SELECT equipment_id, timestamp AS last_seen, status, error_code, location, maintenance_due
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY equipment_id
    ORDER BY timestamp DESC, CASE WHEN status = 'error' THEN 0 ELSE 1 END,
             error_code NULLS LAST, location NULLS LAST,
             CASE WHEN maintenance_due THEN 0 WHEN NOT maintenance_due THEN 1 ELSE 2 END,
             status NULLS LAST) AS rn
  FROM diagnostics WHERE timestamp IS NOT NULL)
WHERE rn = 1
"""


def latest_state() -> Column:
    """Aggregate over records: the state reported by the latest of them, as a struct."""
    state = F.struct(
        F.col("timestamp").alias("last_seen"), "status", "error_code", "location", "maintenance_due"
    )
    return F.min_by(state, _latest_state_key())


def current_status_per_machine(diag: DataFrame) -> DataFrame:
    """The latest known state of every machine.

    One ``min`` over an ordering struct per machine: a partial aggregation,
    so a machine with a third of all rows never lands whole in one task.
    """
    return (
        diag.filter(F.col("timestamp").isNotNull())
        .groupBy("equipment_id")
        .agg(latest_state().alias("s"))
        .select("equipment_id", "s.last_seen", "s.status", "s.error_code", "s.location", "s.maintenance_due")
    )


MAINTENANCE_SENSOR_PROFILE_SQL = """
SELECT maintenance_due, count(*) AS n,
       avg(sensor_readings.temperature) AS avg_temperature,
       min(sensor_readings.temperature) AS min_temperature,
       max(sensor_readings.temperature) AS max_temperature,
       avg(sensor_readings.vibration) AS avg_vibration,
       min(sensor_readings.vibration) AS min_vibration,
       max(sensor_readings.vibration) AS max_vibration,
       avg(sensor_readings.power_consumption) AS avg_power_consumption,
       min(sensor_readings.power_consumption) AS min_power_consumption,
       max(sensor_readings.power_consumption) AS max_power_consumption
FROM diagnostics GROUP BY maintenance_due
"""


def maintenance_sensor_profile(diag: DataFrame) -> DataFrame:
    """Reading statistics split by the maintenance flag (NULL its own group)."""
    return diag.groupBy("maintenance_due").agg(
        F.count(F.lit(1)).alias("n"), *[c for r in S.READINGS for c in _stats(r)]
    )


FACTORY_PERFORMANCE_SQL = """
SELECT location,
       avg(sensor_readings.temperature) AS avg_temperature,
       avg(sensor_readings.vibration) AS avg_vibration,
       avg(sensor_readings.power_consumption) AS avg_power_consumption,
       count(*) AS total_readings, count(DISTINCT equipment_id) AS machines
FROM diagnostics GROUP BY location
"""


def factory_performance(diag: DataFrame) -> DataFrame:
    """Per factory: reading averages, row count and distinct machines."""
    return diag.groupBy("location").agg(
        *_avgs(),
        F.count(F.lit(1)).alias("total_readings"),
        F.countDistinct("equipment_id").alias("machines"),
    )


FAILURE_PATTERNS_SQL = """
SELECT error_code, location, split_part(equipment_id, '-', 1) AS family,
       count(*) AS count, count(DISTINCT equipment_id) AS machines
FROM diagnostics WHERE error_code IS NOT NULL AND error_code <> ''
GROUP BY error_code, location, family
"""


def failure_patterns(diag: DataFrame) -> DataFrame:
    """Failure counts by code, factory and machine family (id prefix before '-')."""
    return (
        filter_failures(diag)
        .withColumn("family", machine_family(F.col("equipment_id")))
        .groupBy("error_code", "location", "family")
        .agg(F.count(F.lit(1)).alias("count"), F.countDistinct("equipment_id").alias("machines"))
    )


HOURLY_SENSOR_TRENDS_SQL = """
SELECT equipment_id, date_trunc('hour', timestamp) AS window_start, count(*) AS n,
       avg(sensor_readings.temperature) AS avg_temperature,
       max(sensor_readings.temperature) AS max_temperature,
       avg(sensor_readings.vibration) AS avg_vibration,
       avg(sensor_readings.power_consumption) AS avg_power_consumption,
       count(*) FILTER (WHERE status = 'error') AS errors
FROM diagnostics WHERE timestamp IS NOT NULL GROUP BY equipment_id, window_start
"""


def hourly_sensor_trends(diag: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per machine and tumbling clock-hour window: counts and reading summaries."""
    return (
        diag.filter(F.col("timestamp").isNotNull())
        .groupBy("equipment_id", F.window("timestamp", width).start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(_reading("temperature")).alias("avg_temperature"),
            F.max(_reading("temperature")).alias("max_temperature"),
            F.avg(_reading("vibration")).alias("avg_vibration"),
            F.avg(_reading("power_consumption")).alias("avg_power_consumption"),
            F.count_if(F.col("status") == "error").alias("errors"),
        )
    )


DAILY_STATUS_BY_LOCATION_SQL = """
SELECT CAST(timestamp AS DATE) AS day, location, status, count(*) AS count
FROM diagnostics WHERE timestamp IS NOT NULL GROUP BY day, location, status
"""


def daily_status_by_location(diag: DataFrame) -> DataFrame:
    return (
        diag.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"), "location", "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


SENSOR_STATS_ROLLUP_SQL = """
SELECT CAST(2 - grouping(location) - grouping(family) AS INTEGER) AS level,
       location, family, count(*) AS n,
       avg(sensor_readings.temperature) AS avg_temperature,
       avg(sensor_readings.vibration) AS avg_vibration,
       avg(sensor_readings.power_consumption) AS avg_power_consumption
FROM (SELECT *, split_part(equipment_id, '-', 1) AS family FROM diagnostics)
GROUP BY ROLLUP (location, family)
"""


def sensor_stats_rollup(diag: DataFrame) -> DataFrame:
    """Reading averages per (factory, family), per factory, and overall.

    ``rollup`` expands each row three ways before the partial aggregate;
    ``grouping`` tells a real NULL factory from a subtotal's NULL.
    """
    return (
        diag.withColumn("family", machine_family(F.col("equipment_id")))
        .rollup("location", "family")
        .agg(
            (F.lit(2) - F.grouping("location") - F.grouping("family")).cast("int").alias("level"),
            F.count(F.lit(1)).alias("n"),
            *_avgs(),
        )
        .select("level", "location", "family", "n", *[f"avg_{r}" for r in S.READINGS])
    )


TOP_MACHINES_BY_ERROR_RATE_SQL = """
SELECT equipment_id, count(*) AS n, count(*) FILTER (WHERE status = 'error') AS errors,
       (count(*) FILTER (WHERE status = 'error')) / count(*) AS error_rate
FROM diagnostics GROUP BY equipment_id HAVING count(*) >= 100
ORDER BY error_rate DESC, equipment_id ASC LIMIT 10
"""


def top_machines_by_error_rate(diag: DataFrame, min_rows: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` machines with the highest error share among those with ``min_rows`` rows."""
    return (
        diag.groupBy("equipment_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "error").alias("errors"))
        .filter(F.col("n") >= min_rows)
        .withColumn("error_rate", F.col("errors") / F.col("n"))
        .orderBy(F.desc("error_rate"), F.asc("equipment_id"))
        .limit(k)
    )


MACHINE_FIRST_LAST_SEEN_SQL = """
SELECT equipment_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) AS n, count(DISTINCT location) AS locations
FROM diagnostics GROUP BY equipment_id
"""


def machine_first_last_seen(diag: DataFrame) -> DataFrame:
    return diag.groupBy("equipment_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("location").alias("locations"),
    )


ERROR_CODE_PIVOT_SQL = """
SELECT error_code,
       count(*) FILTER (WHERE location = 'Factory-A') AS factory_a,
       count(*) FILTER (WHERE location = 'Factory-B') AS factory_b,
       count(*) FILTER (WHERE location = 'Factory-C') AS factory_c,
       count(*) AS total
FROM diagnostics WHERE error_code IS NOT NULL AND error_code <> '' GROUP BY error_code
"""


def error_code_pivot(diag: DataFrame, factories: tuple[str, ...] = S.LOCATIONS) -> DataFrame:
    """Failure counts per code with one column per factory and a total.

    The factories are fixed, so the pivot is conditional counts in one pass
    rather than ``pivot()``, which would first scan for distinct values.
    """
    cols = [
        F.count_if(F.col("location") == f).alias(f.lower().replace("-", "_")) for f in factories
    ]
    return filter_failures(diag).groupBy("error_code").agg(*cols, F.count(F.lit(1)).alias("total"))


TELEMETRY_REPORT_SQL = """
WITH s AS (
  SELECT avg(sensor_readings.temperature) AS avg_temperature,
         min(sensor_readings.temperature) AS min_temperature,
         max(sensor_readings.temperature) AS max_temperature,
         avg(sensor_readings.vibration) AS avg_vibration,
         min(sensor_readings.vibration) AS min_vibration,
         max(sensor_readings.vibration) AS max_vibration,
         avg(sensor_readings.power_consumption) AS avg_power_consumption,
         min(sensor_readings.power_consumption) AS min_power_consumption,
         max(sensor_readings.power_consumption) AS max_power_consumption
  FROM diagnostics),
e AS (
  SELECT equipment_id,
         avg(sensor_readings.temperature) AS avg_temperature,
         avg(sensor_readings.vibration) AS avg_vibration,
         avg(sensor_readings.power_consumption) AS avg_power_consumption,
         CAST(count(*) AS DOUBLE) AS total_readings
  FROM diagnostics GROUP BY equipment_id)
SELECT 'status' AS section, status AS group_key, 'count' AS metric, CAST(count(*) AS DOUBLE) AS value
FROM diagnostics GROUP BY status
UNION ALL
SELECT 'error_code', error_code, 'count', CAST(count(*) AS DOUBLE) FROM diagnostics GROUP BY error_code
UNION ALL
SELECT 'sensor', NULL,
       unnest(['avg_temperature', 'min_temperature', 'max_temperature',
               'avg_vibration', 'min_vibration', 'max_vibration',
               'avg_power_consumption', 'min_power_consumption', 'max_power_consumption']),
       unnest([avg_temperature, min_temperature, max_temperature,
               avg_vibration, min_vibration, max_vibration,
               avg_power_consumption, min_power_consumption, max_power_consumption])
FROM s
UNION ALL
SELECT 'equipment', equipment_id,
       unnest(['avg_temperature', 'avg_vibration', 'avg_power_consumption', 'total_readings']),
       unnest([avg_temperature, avg_vibration, avg_power_consumption, total_readings])
FROM e
"""


def _long(df: DataFrame, section: str, key: Column | None, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` into (section, group_key, metric, value) rows."""
    stacked = F.inline(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    )
    group_key = key.cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(F.lit(section).alias("section"), group_key.alias("group_key"), stacked)


def telemetry_report(diag: DataFrame) -> DataFrame:
    """The fleet report as one long table of (section, group_key, metric, value).

    The four sections are separate aggregations of the same scan; their
    outputs are small (statuses, codes, machines), so the union is cheap.
    """
    status = _long(status_distribution(diag), "status", F.col("status"), ["count"])
    codes = _long(error_code_distribution(diag), "error_code", F.col("error_code"), ["count"])
    sensor_cols = [f"{s}_{r}" for r in S.READINGS for s in ("avg", "min", "max")]
    sensor = _long(sensor_stats(diag), "sensor", None, sensor_cols)
    equipment = _long(
        equipment_performance(diag),
        "equipment",
        F.col("equipment_id"),
        [f"avg_{r}" for r in S.READINGS] + ["total_readings"],
    )
    return status.unionByName(codes).unionByName(sensor).unionByName(equipment)


MACHINE_LOCATION_CONFLICTS_SQL = """
SELECT equipment_id, location, n, n / sum(n) OVER (PARTITION BY equipment_id) AS share
FROM (
  SELECT equipment_id, location, count(*) AS n,
         count(*) OVER (PARTITION BY equipment_id) AS k
  FROM diagnostics WHERE location IS NOT NULL GROUP BY equipment_id, location)
WHERE k >= 2
"""


def machine_location_conflicts(diag: DataFrame) -> DataFrame:
    """Machines seen in two or more factories, with rows and share per factory.

    The window runs over the aggregated (machine, factory) table, a handful
    of rows per machine, so a busy machine adds no skew.
    """
    per = (
        diag.filter(F.col("location").isNotNull())
        .groupBy("equipment_id", "location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("equipment_id")
    return (
        per.withColumn("_k", F.count(F.lit(1)).over(w))
        .withColumn("share", F.col("n") / F.sum("n").over(w))
        .filter(F.col("_k") >= 2)
        .drop("_k")
    )


TEMPERATURE_HISTOGRAM_SQL = """
SELECT location,
       CAST(CASE WHEN t = 100 THEN 90 ELSE 10 * floor(t / 10) END AS INTEGER) AS bucket_low,
       count(*) AS n
FROM (SELECT location, sensor_readings.temperature AS t FROM diagnostics)
WHERE t BETWEEN 0 AND 100 GROUP BY location, bucket_low
"""


def temperature_histogram(diag: DataFrame) -> DataFrame:
    """Counts of temperatures in ten-degree buckets per factory; 100 joins bucket 90."""
    t = _reading("temperature")
    bucket = F.when(t == 100, 90).otherwise(F.floor(t / 10) * 10).cast("int")
    return (
        diag.filter(t.between(0, 100))
        .groupBy("location", bucket.alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


READING_CORRELATIONS_SQL = """
SELECT equipment_id,
       count(*) FILTER (WHERE t IS NOT NULL AND v IS NOT NULL) AS n_tv,
       corr(t, v) AS corr_temp_vibration,
       count(*) FILTER (WHERE t IS NOT NULL AND p IS NOT NULL) AS n_tp,
       corr(t, p) AS corr_temp_power
FROM (SELECT equipment_id, sensor_readings.temperature AS t, sensor_readings.vibration AS v,
             sensor_readings.power_consumption AS p FROM diagnostics)
GROUP BY equipment_id
"""


def _pearson(x: Column, y: Column, prefix: str) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    return [
        F.count_if(both).alias(f"_{prefix}_n"),
        F.covar_pop(xb, yb).alias(f"_{prefix}_c"),
        F.var_pop(xb).alias(f"_{prefix}_vx"),
        F.var_pop(yb).alias(f"_{prefix}_vy"),
    ]


def reading_correlations(diag: DataFrame) -> DataFrame:
    """Per machine, Pearson correlation of temperature with vibration and with power.

    NULL with fewer than two pairs or a constant side.  Built from the
    population co-moments so a zero variance gives NULL instead of an error.
    """
    t, v, p = (_reading(r) for r in S.READINGS)
    agg = diag.groupBy("equipment_id").agg(*_pearson(t, v, "tv"), *_pearson(t, p, "tp"))

    def coef(prefix: str) -> Column:
        vx, vy = F.col(f"_{prefix}_vx"), F.col(f"_{prefix}_vy")
        ok = (F.col(f"_{prefix}_n") >= 2) & (vx > 0) & (vy > 0)
        return F.when(ok, F.col(f"_{prefix}_c") / F.sqrt(vx * vy))

    return agg.select(
        "equipment_id",
        F.col("_tv_n").alias("n_tv"),
        coef("tv").alias("corr_temp_vibration"),
        F.col("_tp_n").alias("n_tp"),
        coef("tp").alias("corr_temp_power"),
    )


DAILY_ERROR_RATE_TREND_SQL = """
SELECT location, day, rows, errors, errors / rows AS error_rate,
       sum(errors) OVER w / sum(rows) OVER w AS rate_7d
FROM (
  SELECT location, CAST(timestamp AS DATE) AS day, count(*) AS rows,
         count(*) FILTER (WHERE status = 'error') AS errors
  FROM diagnostics WHERE timestamp IS NOT NULL AND location IS NOT NULL
  GROUP BY location, day)
WINDOW w AS (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def daily_error_rate_trend(diag: DataFrame, days: int = 7) -> DataFrame:
    """Daily error rate per factory and its trailing ``days``-day rate.

    The window runs over the daily aggregate (factories x days rows).
    """
    daily = (
        diag.filter(F.col("timestamp").isNotNull() & F.col("location").isNotNull())
        .groupBy("location", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "error").alias("errors"))
    )
    w = Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "location",
        "day",
        "rows",
        "errors",
        (F.col("errors") / F.col("rows")).alias("error_rate"),
        (F.sum("errors").over(w) / F.sum("rows").over(w)).alias("rate_7d"),
    )
