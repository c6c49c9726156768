"""Data-quality checks on the warehouse table: duplicates, rule conformance, lost values.

Duplicates are found by grouping on every column (nested readings
included), which Spark hashes field by field; a row repeated a million
times is still one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schema as S


def dedupe(diag: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULLs equal to NULLs)."""
    return diag.dropDuplicates()


DEDUPE_DIAGNOSTICS_SQL = "SELECT DISTINCT * FROM diagnostics"

DUPLICATE_BATCH_AUDIT_SQL = """
WITH g AS (
  SELECT batch_id, count(*) AS c FROM diagnostics
  GROUP BY timestamp, equipment_id, status, error_code, sensor_readings, location, maintenance_due, batch_id)
SELECT batch_id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(c) - count(*))::BIGINT AS repeated, max(c) AS max_copies
FROM g GROUP BY batch_id
"""


def duplicate_batch_audit(diag: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, repeats and the most copies of one row."""
    copies = diag.groupBy(*diag.columns).agg(F.count(F.lit(1)).alias("c"))
    return copies.groupBy("batch_id").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("c") - F.count(F.lit(1))).alias("repeated"),
        F.max("c").alias("max_copies"),
    )


def _fail(cond: Column, field: str, rule: str) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def broken_rules() -> Column:
    """The record rules that a warehouse row breaks, as an array of (field, rule).

    The warehouse cannot tell an absent error code from a null one, so only
    'operational' with a code is a cross-field break.
    """
    sr = F.col("sensor_readings")
    fails = [
        _fail(F.col(f).isNull(), f, "required")
        for f in ("timestamp", "equipment_id", "status", "sensor_readings", "location", "maintenance_due")
    ]
    for r in S.READINGS:
        x = sr[r]
        fails.append(_fail(sr.isNotNull() & x.isNull(), f"sensor_readings.{r}", "required"))
        lo, hi = S.READING_BOUNDS[r]
        inside = _finite(x) & (x >= lo)
        if hi is not None:
            inside = inside & (x <= hi)
        fails.append(_fail(x.isNotNull() & ~inside, f"sensor_readings.{r}", "range"))
    fails += [
        _fail(~F.col("equipment_id").rlike(S.EQUIPMENT_ID_PATTERN), "equipment_id", "pattern"),
        _fail(~F.col("status").isin(*S.STATUSES), "status", "pattern"),
        _fail(~F.col("error_code").rlike(S.ERROR_CODE_PATTERN), "error_code", "pattern"),
        _fail(~F.col("location").isin(*S.LOCATIONS), "location", "pattern"),
        _fail((F.col("status") == "operational") & F.col("error_code").isNotNull(), "error_code", "cross_field"),
    ]
    return F.array_compact(F.array(*fails))


def conformance_failures(diag: DataFrame) -> DataFrame:
    """One row per (warehouse row, broken rule): field, rule."""
    return diag.select(F.explode(broken_rules()).alias("f")).select("f.field", "f.rule")


def _sql_fail(cond: str, field: str, rule: str) -> str:
    return f"SELECT '{field}' AS field, '{rule}' AS rule, count(*) AS n FROM diagnostics WHERE {cond}"


def _conformance_sql() -> str:
    parts = [
        _sql_fail(f"{f} IS NULL", f, "required")
        for f in ("timestamp", "equipment_id", "status", "sensor_readings", "location", "maintenance_due")
    ]
    for r in S.READINGS:
        x = f"sensor_readings.{r}"
        lo, hi = S.READING_BOUNDS[r]
        out = f"{x} < {lo} OR isnan({x}) OR isinf({x})" + (f" OR {x} > {hi}" if hi is not None else "")
        parts.append(_sql_fail(f"sensor_readings IS NOT NULL AND {x} IS NULL", x, "required"))
        parts.append(_sql_fail(f"{x} IS NOT NULL AND ({out})", x, "range"))
    parts += [
        _sql_fail("NOT regexp_full_match(equipment_id, '(CNC|ROBOT)-[0-9]{3}')", "equipment_id", "pattern"),
        _sql_fail("status NOT IN ('operational', 'error')", "status", "pattern"),
        _sql_fail("NOT regexp_full_match(error_code, 'E[0-9]{3}')", "error_code", "pattern"),
        _sql_fail("location NOT IN ('Factory-A', 'Factory-B', 'Factory-C')", "location", "pattern"),
        _sql_fail("status = 'operational' AND error_code IS NOT NULL", "error_code", "cross_field"),
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n > 0"


WAREHOUSE_CONFORMANCE_AUDIT_SQL = _conformance_sql()


def warehouse_conformance_audit(diag: DataFrame) -> DataFrame:
    """Rows breaking each (field, rule) of the record rules."""
    return conformance_failures(diag).groupBy("field", "rule").agg(F.count(F.lit(1)).alias("n"))


NULL_READING_AUDIT_SQL = """
SELECT batch_id, count(*) AS rows,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
  count(*) FILTER (WHERE sensor_readings IS NULL) AS null_readings,
  count(*) FILTER (WHERE sensor_readings IS NOT NULL AND sensor_readings.temperature IS NULL) AS null_temperature,
  count(*) FILTER (WHERE sensor_readings IS NOT NULL AND sensor_readings.vibration IS NULL) AS null_vibration,
  count(*) FILTER (WHERE sensor_readings IS NOT NULL AND sensor_readings.power_consumption IS NULL)
    AS null_power_consumption,
  count(*) FILTER (WHERE maintenance_due IS NULL) AS null_maintenance_due,
  count(*) FILTER (WHERE status = 'error' AND error_code IS NULL) AS null_error_code_on_error
FROM diagnostics GROUP BY batch_id
"""


def null_reading_audit(diag: DataFrame) -> DataFrame:
    """Per batch, rows with missing values: a load that lost coerced values stands out."""
    sr = F.col("sensor_readings")
    return diag.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(sr.isNull()).alias("null_readings"),
        *[F.count_if(sr.isNotNull() & sr[r].isNull()).alias(f"null_{r}") for r in S.READINGS],
        F.count_if(F.col("maintenance_due").isNull()).alias("null_maintenance_due"),
        F.count_if((F.col("status") == "error") & F.col("error_code").isNull()).alias("null_error_code_on_error"),
    )
