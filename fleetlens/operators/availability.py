"""How long machines ran or were down, from the instants they reported.

An instant's state holds until the machine's next instant, but for a limited
time; beyond that the state is unknown.  Periods are cut at day or hour borders,
so every later step works on one day or hour at a time.  Repeated rows fall on the
same instant and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.jsonvalue import epoch_ntz
from fleetlens.operators.episodes import HOUR_US, INSTANTS_SQL, status_instants
from fleetlens.operators.history import family
from fleetlens.operators.sequence import HOUR_SECONDS, epoch_micros, label_runs, next_marked

HOLD_HOURS = 6
DAY_SECONDS = 86_400


def held_periods(instants: DataFrame, hold_hours: int = HOLD_HOURS, cut_seconds: int = DAY_SECONDS) -> DataFrame:
    """The instants with the period in which each holds, cut at every multiple of ``cut_seconds``.

    Adds ``day`` and, in microseconds since 1970, ``start_us`` and ``end_us`` (excluded).
    """
    cut = cut_seconds * 1_000_000
    followed = next_marked(instants, "equipment_id", "timestamp", F.lit(True), "_next")
    start = epoch_micros(F.col("timestamp"))
    end = F.least(epoch_micros(F.col("_next")), start + hold_hours * int(HOUR_US))
    pieces = followed.withColumns({"_start": start, "_end": end}).withColumn(
        "_piece", F.explode(F.sequence(F.floor(F.col("_start") / cut), F.floor((F.col("_end") - 1) / cut))))
    return pieces.select(
        *instants.columns,
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("_piece") * cut_seconds / DAY_SECONDS).cast("int")).alias("day"),
        F.greatest("_start", F.col("_piece") * cut).alias("start_us"),
        F.least("_end", (F.col("_piece") + 1) * cut).alias("end_us"),
    )


_HELD_SQL = "WITH" + INSTANTS_SQL + """,
held AS (
  SELECT m.*, epoch_us(timestamp) AS start_all,
         least(coalesce(epoch_us(next_ts), epoch_us(timestamp) + 21600000000), epoch_us(timestamp) + 21600000000) AS end_all
  FROM marked m),
cut AS (SELECT *, unnest(range(start_all // 86400000000, (end_all - 1) // 86400000000 + 1)) AS d FROM held),
pieces AS (
  SELECT *, DATE '1970-01-01' + d::INT AS day, greatest(start_all, d * 86400000000) AS start_us,
         least(end_all, (d + 1) * 86400000000) AS end_us FROM cut)
"""

MACHINE_DAILY_AVAILABILITY_SQL = _HELD_SQL + """
SELECT equipment_id, day, sum(end_us - start_us) / 3600000000.0 AS known_hours,
       coalesce(sum(end_us - start_us) FILTER (WHERE status = 'error'), 0) / 3600000000.0 AS error_hours,
       coalesce(sum(end_us - start_us) FILTER (WHERE status = 'operational'), 0) / sum(end_us - start_us) AS availability
FROM pieces GROUP BY equipment_id, day
"""


def machine_daily_availability(diag: DataFrame, hold_hours: int = HOLD_HOURS) -> DataFrame:
    """Per machine and day: hours with a known state, hours in error, and the running share of known time."""
    length = F.col("end_us") - F.col("start_us")

    def hours(status: str):
        return F.sum(F.when(F.col("status") == status, length).otherwise(0))

    return held_periods(status_instants(diag), hold_hours).groupBy("equipment_id", "day").agg(
        (F.sum(length) / HOUR_US).alias("known_hours"),
        (hours("error") / HOUR_US).alias("error_hours"),
        (hours("operational") / F.sum(length)).alias("availability"),
    )


_PLACES_SQL = """,
places AS (
  SELECT equipment_id, timestamp, min(location) AS location,
         max(CASE WHEN isfinite(sensor_readings.power_consumption) THEN sensor_readings.power_consumption END) AS power
  FROM diagnostics WHERE timestamp IS NOT NULL AND status IS NOT NULL GROUP BY equipment_id, timestamp),
placed AS (SELECT p.*, location, power FROM pieces p JOIN places USING (equipment_id, timestamp))
"""

CONCURRENT_FAILURES_SQL = _HELD_SQL + _PLACES_SQL + """,
moments AS (SELECT DISTINCT location, day, start_us AS moment FROM placed WHERE status = 'error'),
counted AS (
  SELECT m.location, m.day, m.moment, count(*) FILTER (WHERE status = 'error') AS down, count(*) AS known
  FROM moments m JOIN placed p ON p.location = m.location AND p.day = m.day AND p.start_us <= m.moment AND m.moment < p.end_us
  GROUP BY m.location, m.day, m.moment),
peaks AS (SELECT *, row_number() OVER (PARTITION BY location, day ORDER BY down DESC, moment) AS rank FROM counted),
downs AS (SELECT location, day, count(DISTINCT equipment_id) AS n FROM placed WHERE status = 'error' GROUP BY location, day)
SELECT location, day, n AS down_machines, down AS peak_machines, make_timestamp(moment) AS peak_at, known AS known_machines
FROM peaks JOIN downs USING (location, day) WHERE rank = 1
"""


def concurrent_failures(diag: DataFrame, hold_hours: int = HOLD_HOURS) -> DataFrame:
    """Per factory and day: machines down, the most down at one moment, when, and machines known then.

    Periods are cut at every hour, so each (factory, hour) is counted on its own:
    starts and ends are netted per moment, and a running sum gives the machines at
    each moment.  The day's peak is the largest of its hours' peaks.
    """
    instants = status_instants(diag, F.min("location").alias("location"))
    held = held_periods(instants, hold_hours, HOUR_SECONDS)
    down = F.when(F.col("status") == "error", 1).otherwise(0)
    hour = F.floor(F.col("start_us") / HOUR_US)
    # A period's end at the hour's border changes nothing within its hour.
    steps = held.select("location", "day", hour.alias("hour"), down.alias("down"), F.inline(F.array(
        F.struct(F.col("start_us").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end_us").alias("at"), F.lit(-1).alias("step")))))
    net = steps.groupBy("location", "day", "hour", "at").agg(F.sum(F.col("down") * F.col("step")).alias("down"), F.sum("step").alias("known"))
    so_far = Window.partitionBy("location", "day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = net.select("location", "day", "at", F.sum("down").over(so_far).alias("down"), F.sum("known").over(so_far).alias("known"))
    peaks = running.groupBy("location", "day").agg(F.max(F.struct("down", (-F.col("at")).alias("before"), "known")).alias("peak"))
    machines = held.filter(F.col("status") == "error").groupBy("location", "day", "equipment_id").agg(F.count("*").alias("n"))
    return machines.groupBy("location", "day").agg(F.count("*").alias("down_machines")).join(peaks, ["location", "day"]).select(
        "location", "day", "down_machines", F.col("peak.down").alias("peak_machines"),
        F.timestamp_add("MICROSECOND", -F.col("peak.before"), epoch_ntz()).alias("peak_at"), F.col("peak.known").alias("known_machines"))


FACTORY_ENERGY_USE_SQL = _HELD_SQL + _PLACES_SQL + """
SELECT location, day, sum(end_us - start_us) / 3600000000.0 AS metered_hours,
       sum(power * ((end_us - start_us) / 3600000000.0)) AS energy_kwh,
       coalesce(sum(power * ((end_us - start_us) / 3600000000.0)) FILTER (WHERE status = 'error'), 0) AS error_energy_kwh
FROM placed WHERE power IS NOT NULL GROUP BY location, day
"""


def factory_energy_use(diag: DataFrame, hold_hours: int = HOLD_HOURS) -> DataFrame:
    """Per factory and day: metered hours, energy used, and the part of it used in error."""
    power = F.col("sensor_readings.power_consumption")
    finite = F.when(~F.isnan(power) & (F.abs(power) < float("inf")), power)
    instants = status_instants(diag, F.min("location").alias("location"), F.max(finite).alias("power"))
    hours = (F.col("end_us") - F.col("start_us")) / HOUR_US
    energy = F.col("power") * hours
    # Unmetered instants end the period of the one before, so they are dropped only afterwards.
    return held_periods(instants, hold_hours).filter(F.col("power").isNotNull()).groupBy("location", "day").agg(
        F.sum(hours).alias("metered_hours"), F.sum(energy).alias("energy_kwh"),
        F.sum(F.when(F.col("status") == "error", energy).otherwise(0.0)).alias("error_energy_kwh"))


FAILURE_SURVIVAL_SQL = "WITH" + INSTANTS_SQL + """,
last AS (SELECT equipment_id, max(timestamp) AS last_ts FROM instants GROUP BY equipment_id),
starts AS (SELECT equipment_id, timestamp AS start_ts FROM marked WHERE is_start),
recovered AS (SELECT equipment_id, next_ts AS began FROM marked WHERE status = 'error' AND next_status <> 'error'),
runs AS (
  SELECT split_part(r.equipment_id, '-', 1) AS family, s.start_ts IS NOT NULL AS failed,
         ceil((epoch_us(coalesce(s.start_ts, l.last_ts)) - epoch_us(began)) / 3600000000.0)::INT AS hours
  FROM recovered r JOIN last l USING (equipment_id)
  ASOF LEFT JOIN starts s ON r.equipment_id = s.equipment_id AND r.began < s.start_ts),
by_hours AS (SELECT family, hours, count(*) AS n, count(*) FILTER (WHERE failed) AS failures FROM runs GROUP BY family, hours),
risk AS (SELECT *, sum(n) OVER (PARTITION BY family ORDER BY hours DESC) AS at_risk FROM by_hours)
SELECT family, hours, at_risk::BIGINT AS at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY family ORDER BY hours) AS survival
FROM risk WHERE failures > 0
"""


def failure_survival(diag: DataFrame) -> DataFrame:
    """Per machine family: the chance that a recovered machine still runs after so many hours.

    The product-limit estimate.  A run without failure lasts from the instant after an
    episode to the next episode, or to the machine's last instant, which only
    counts as "at risk until then".
    """
    instants = status_instants(diag).withColumn("up", F.col("status") != "error")
    labelled = label_runs(instants, "equipment_id", "timestamp", "up").filter("up")
    first = diag.filter(F.col("timestamp").isNotNull() & F.col("status").isNotNull()).groupBy("equipment_id").agg(F.min("timestamp").alias("first"))
    # A run that begins with the machine's first instant follows no episode.
    runs = labelled.groupBy("equipment_id", "run_start").agg(
        F.max("timestamp").alias("last"), F.max_by("next_order", "timestamp").alias("failure")).join(first, "equipment_id").filter("run_start > first")
    hours = F.ceil((epoch_micros(F.coalesce("failure", "last")) - epoch_micros(F.col("run_start"))) / HOUR_US).cast("int")
    by_hours = runs.groupBy(family(F.col("equipment_id")).alias("family"), hours.alias("hours")).agg(
        F.count("*").alias("runs"), F.count("failure").alias("failures"))
    # One row per family and hour of length: small however many runs there are.
    longer, shorter = Window.partitionBy("family").orderBy(F.desc("hours")), Window.partitionBy("family").orderBy("hours")
    return by_hours.withColumn("at_risk", F.sum("runs").over(longer)).filter("failures > 0").select(
        "family", "hours", "at_risk", "failures", F.product(1 - F.col("failures") / F.col("at_risk")).over(shorter).alias("survival"))
