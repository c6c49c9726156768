"""Distribution statistics over the warehouse table: exact and approximate.

Exact percentiles count each distinct reading value per machine, so the
per-machine ordering only ever sorts distinct values, not rows.  The
approximate forms use mergeable sketches (Greenwald-Khanna quantiles, HLL
distinct counts, frequent items) whose partial results are
combined after the shuffle, so a dominant machine or code costs one bounded
sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators.joins import join_small


def _reading(r: str) -> Column:
    return F.col("sensor_readings")[r]


SENSOR_ZSCORE_ANOMALIES_SQL = """
WITH s AS (
  SELECT equipment_id, avg(sensor_readings.temperature) AS m,
         stddev_pop(sensor_readings.temperature) AS sd
  FROM diagnostics GROUP BY equipment_id)
SELECT d.equipment_id, d.timestamp, d.sensor_readings.temperature AS temperature,
       s.m AS mean_temperature, s.sd AS sd_temperature,
       (d.sensor_readings.temperature - s.m) / s.sd AS z
FROM diagnostics d JOIN s ON d.equipment_id = s.equipment_id
WHERE d.sensor_readings.temperature IS NOT NULL AND s.sd > 0
  AND abs(d.sensor_readings.temperature - s.m) > 3 * s.sd
"""


def sensor_zscore_anomalies(diag: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose temperature lies more than ``threshold`` population deviations from its machine's mean.

    Per-machine moments are one aggregation; the table of moments (one row
    per machine) is joined back by a size-checked broadcast, so the rows
    never shuffle.
    """
    temp = _reading("temperature")
    moments = diag.groupBy("equipment_id").agg(
        F.avg(temp).alias("mean_temperature"), F.stddev_pop(temp).alias("sd_temperature")
    )
    rows = diag.select("equipment_id", "timestamp", temp.alias("temperature"))
    joined = join_small(rows, moments, "equipment_id")
    dev = F.col("temperature") - F.col("mean_temperature")
    return joined.filter(
        F.col("temperature").isNotNull()
        & (F.col("sd_temperature") > 0)
        & (F.abs(dev) > threshold * F.col("sd_temperature"))
    ).select(
        "equipment_id",
        "timestamp",
        "temperature",
        "mean_temperature",
        "sd_temperature",
        (dev / F.col("sd_temperature")).alias("z"),
    )


def _long_readings(diag: DataFrame) -> DataFrame:
    """(equipment_id, reading, value) for every non-null reading."""
    pairs = F.array(*[F.struct(F.lit(r).alias("reading"), _reading(r).alias("value")) for r in S.READINGS])
    return (
        diag.select("equipment_id", F.inline(pairs))
        .filter(F.col("value").isNotNull())
    )


EXACT_SENSOR_PERCENTILES_SQL = """
WITH v AS (
  SELECT equipment_id, 'temperature' AS r, sensor_readings.temperature AS x FROM diagnostics
  UNION ALL SELECT equipment_id, 'vibration', sensor_readings.vibration FROM diagnostics
  UNION ALL SELECT equipment_id, 'power_consumption', sensor_readings.power_consumption FROM diagnostics),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id, r ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY equipment_id, r) AS n
  FROM v WHERE x IS NOT NULL),
m AS (SELECT DISTINCT equipment_id FROM diagnostics)
SELECT m.equipment_id,
  max(x) FILTER (WHERE r = 'temperature' AND rn = (50 * n + 99) // 100) AS p50_temperature,
  max(x) FILTER (WHERE r = 'temperature' AND rn = (95 * n + 99) // 100) AS p95_temperature,
  max(x) FILTER (WHERE r = 'vibration' AND rn = (50 * n + 99) // 100) AS p50_vibration,
  max(x) FILTER (WHERE r = 'vibration' AND rn = (95 * n + 99) // 100) AS p95_vibration,
  max(x) FILTER (WHERE r = 'power_consumption' AND rn = (50 * n + 99) // 100) AS p50_power_consumption,
  max(x) FILTER (WHERE r = 'power_consumption' AND rn = (95 * n + 99) // 100) AS p95_power_consumption
FROM m LEFT JOIN ranked ON m.equipment_id = ranked.equipment_id
GROUP BY m.equipment_id
"""


def exact_sensor_percentiles(
    diag: DataFrame, percents: tuple[int, ...] = (50, 95), accuracy: int = 10_000
) -> DataFrame:
    """Nearest-rank percentiles (value at position ceil(p*n)) of each reading per machine.

    Exact, in two passes whose per-task memory stays bounded however many
    rows one machine has:

    1. a Greenwald-Khanna sketch per (machine, reading) gives values ``lo``
       and ``hi`` at ranks p -/+ 3/``accuracy`` of n, so the exact answer lies
       in [lo, hi];
    2. every value is then counted once per percentile as "below lo" or as
       itself when inside [lo, hi]; walking those counts in value order finds
       the first value whose running count reaches ceil(p*n).  Only the band,
       about 6n/``accuracy`` values, is ever sorted.
    """
    eps = 1.0 / accuracy
    long = _long_readings(diag)
    qs = [q for p in percents for q in (max(0.0, p / 100 - 3 * eps), min(1.0, p / 100 + 3 * eps))]
    sketch = long.groupBy("equipment_id", "reading").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", qs, accuracy).alias("_q")
    )
    bounds = sketch.select(
        "equipment_id",
        "reading",
        "n",
        *[F.col("_q")[2 * i].alias(f"lo{p}") for i, p in enumerate(percents)],
        *[F.col("_q")[2 * i + 1].alias(f"hi{p}") for i, p in enumerate(percents)],
    )
    banded = join_small(long, bounds, ["equipment_id", "reading"])
    # One row per (value, percentile) that matters: NULL stands for "below the band".
    pieces = F.array(*[
        F.when(
            F.col("value") <= F.col(f"hi{p}"),
            F.struct(F.lit(p).alias("p"), F.when(F.col("value") >= F.col(f"lo{p}"), F.col("value")).alias("v")),
        )
        for p in percents
    ])
    counted = (
        banded.select("equipment_id", "reading", "n", F.inline(F.array_compact(pieces)))
        .groupBy("equipment_id", "reading", "n", "p", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("equipment_id", "reading", "p").orderBy(F.asc_nulls_first("v"))
    rank = F.floor((F.col("n") * F.col("p") + 99) / 100)
    hits = (
        counted.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("equipment_id", "reading", "p")
        .agg(F.min(F.when(F.col("cum") >= rank, F.struct("v")))["v"].alias("value"))
        # No value here means that the wanted rank lies below or above the band.
        .withColumn("value", F.coalesce("value", F.raise_error(F.lit("percentile outside the sketch's band")).cast("double")))
    )
    wide = hits.groupBy("equipment_id").agg(
        *[
            F.max(F.when((F.col("reading") == r) & (F.col("p") == p), F.col("value"))).alias(f"p{p}_{r}")
            for r in S.READINGS
            for p in percents
        ]
    )
    machines = diag.select("equipment_id").distinct()
    return machines.join(wide, "equipment_id", "left")


# Nudged below p so ceil(p * n) in the sketch cannot round up a whole rank.
_RANK_NUDGE = 1e-9


def approx_sensor_percentiles(diag: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile temperature per machine.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per machine and
    task and merges them after the shuffle; the rank error is at most
    n / ``accuracy`` and every answer is one of the machine's values.
    """
    temp = _reading("temperature")
    q = F.percentile_approx(temp, [0.5 - _RANK_NUDGE, 0.95 - _RANK_NUDGE], accuracy)
    return (
        diag.groupBy("equipment_id")
        .agg(F.count(temp).alias("n"), q.alias("_q"))
        .select(
            "equipment_id",
            "n",
            F.when(F.col("n") > 0, F.col("_q")[0]).alias("p50_temperature"),
            F.when(F.col("n") > 0, F.col("_q")[1]).alias("p95_temperature"),
        )
    )


def approx_distinct_machines(diag: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct machines per factory and day, from HLL sketches.

    Small counts are kept as exact coupon lists inside the sketch, so they
    come back exact; sketches of days or factories can be merged later.
    """
    return (
        diag.filter(F.col("timestamp").isNotNull())
        .groupBy("location", F.to_date("timestamp").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("equipment_id", lg_k)).alias("machines_approx"))
    )


def approx_top_error_codes(diag: DataFrame, k: int = 5, counters: int = 10_000) -> DataFrame:
    """The ``k`` most frequent failure codes by Spark's frequent-items sketch.

    Counts are never too low, and too high by at most 3.5 N / ``counters``.
    """
    codes = diag.filter(F.col("error_code").isNotNull() & (F.col("error_code") != ""))
    top = codes.agg(F.expr(f"approx_top_k(error_code, {int(k)}, {int(counters)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("error_code"), F.col("count").alias("count_approx"))
