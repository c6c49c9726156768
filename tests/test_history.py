"""Record history, failure precursors and availability against reference SQL, and made-up cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import availability as AV
from fleetlens.operators import history as H
from fleetlens.sources import tables

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (H.diagnostics_enrichment, H.DIAGNOSTICS_ENRICHMENT_SQL),
    (H.failure_precursors, H.FAILURE_PRECURSORS_SQL),
    (H.weekly_sensor_drift, H.WEEKLY_SENSOR_DRIFT_SQL),
    (AV.machine_daily_availability, AV.MACHINE_DAILY_AVAILABILITY_SQL),
    (AV.concurrent_failures, AV.CONCURRENT_FAILURES_SQL),
    (AV.factory_energy_use, AV.FACTORY_ENERGY_USE_SQL),
    (AV.failure_survival, AV.FAILURE_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, op, sql):
    root = os.path.join(data_dir, folder)
    got = op(tables.diagnostics(spark, root))
    con = duck(root)
    assert got.columns == [c[0] for c in con.execute(sql).description]
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, sql))


def rows(spark, items):
    """Made-up records: (machine, hours after midnight of 1 March, status, temperature)."""
    t0 = dt.datetime(2024, 3, 1)
    made = [
        (None if h is None else t0 + dt.timedelta(hours=h), m, s, None, (t, 0.5, 2.0), "Factory-A", False, "b")
        for m, h, s, t in items
    ]
    return spark.createDataFrame(made, S.DIAGNOSTICS_SCHEMA)


def test_history_counts_only_earlier_records(spark):
    got = H.diagnostics_enrichment(rows(spark, [
        ("CNC-001", 0, "error", 10.0), ("CNC-001", 24, "operational", 20.0), ("CNC-001", 24, "operational", 40.0),
        ("CNC-001", 24.5, "operational", 60.0), ("CNC-001", 100, "operational", None), ("ROBOT", None, "error", 1.0)]))
    found = sorted((r.timestamp is None, r.timestamp, r.previous_status, r.hours_since_error, r.errors_24h, r.avg_temperature_24h, r.family)
                   for r in got.collect())
    day = dt.datetime(2024, 3, 2)
    assert found == [
        (False, dt.datetime(2024, 3, 1), None, None, 0, None, "CNC"),
        (False, day, "error", 24.0, 1, 10.0, "CNC"), (False, day, "error", 24.0, 1, 10.0, "CNC"),
        (False, day + dt.timedelta(hours=0.5), "operational", 24.5, 0, 30.0, "CNC"),
        (False, dt.datetime(2024, 3, 5, 4), "operational", 100.0, 0, None, "CNC"),
        (True, None, None, None, None, None, "ROBOT")]


def test_history_window_length_is_free(spark, sf001):
    diag = tables.diagnostics(spark, sf001)
    one = H.diagnostics_enrichment(diag, hours=2).agg(F.sum("errors_24h")).first()[0]
    sql = H.DIAGNOSTICS_ENRICHMENT_SQL.replace("86400000000", "7200000000")
    assert one == duck(sf001).execute(f"SELECT sum(errors_24h) FROM ({sql})").fetchone()[0]


def test_known_time_is_capped_and_split_at_midnight(spark):
    got = {(r.equipment_id, str(r.day)): (r.known_hours, r.error_hours, r.availability) for r in AV.machine_daily_availability(rows(
        spark, [("CNC-001", 10, "operational", 1.0), ("CNC-001", 20, "error", 1.0), ("CNC-001", 22, "operational", 1.0),
                ("ROBOT-001", 18, "error", 1.0)])).collect()}
    assert got == {("CNC-001", "2024-03-01"): (10.0, 2.0, 0.8), ("CNC-001", "2024-03-02"): (4.0, 0.0, 1.0),
                   ("ROBOT-001", "2024-03-01"): (6.0, 6.0, 0.0)}


@pytest.mark.parametrize("op", [AV.machine_daily_availability, AV.concurrent_failures, AV.factory_energy_use, AV.failure_survival])
def test_repeated_rows_change_nothing(spark, sf001, op):
    diag = tables.diagnostics(spark, sf001)
    assert_same_rows(rows_of_spark(op(diag)), rows_of_spark(op(diag.union(diag))))
    assert op(diag.limit(0)).count() == 0


def test_known_hours_never_exceed_a_day(spark, sf01):
    out = AV.machine_daily_availability(tables.diagnostics(spark, sf01))
    assert out.filter("known_hours > 24 or error_hours > known_hours").count() == 0
    peaks = AV.concurrent_failures(tables.diagnostics(spark, sf01))
    assert peaks.filter("peak_machines > down_machines or peak_machines > known_machines").count() == 0


def test_no_task_holds_a_whole_machine(spark, sf001):
    """Rows are only windowed by (machine, hour); windows by machine alone see the hourly summary."""
    plan = H.diagnostics_enrichment(tables.diagnostics(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    payload = [line for line in plan.splitlines() if "Exchange hashpartitioning(equipment_id" in line and "row#" in line]
    assert all("bucket" in line for line in payload)
