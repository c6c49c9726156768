"""Warehouse analytics against their reference SQL run in DuckDB."""

import os

import pytest

from fleetlens.operators import analytics as A
from fleetlens.sources import tables

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (A.project_sensor_readings, A.PROJECT_SENSOR_READINGS_SQL),
    (A.filter_status, A.FILTER_STATUS_SQL),
    (A.filter_failures, A.FILTER_FAILURES_SQL),
    (A.record_count, A.RECORD_COUNT_SQL),
    (A.status_distribution, A.STATUS_DISTRIBUTION_SQL),
    (A.error_code_distribution, A.ERROR_CODE_DISTRIBUTION_SQL),
    (A.sensor_stats, A.SENSOR_STATS_SQL),
    (A.equipment_performance, A.EQUIPMENT_PERFORMANCE_SQL),
    (A.operational_avg_temperature, A.OPERATIONAL_AVG_TEMPERATURE_SQL),
    (A.top_failure_types, A.TOP_FAILURE_TYPES_SQL),
    (A.preview_rows, A.PREVIEW_ROWS_SQL),
    (A.status_share, A.STATUS_SHARE_SQL),
    (A.current_status_per_machine, A.CURRENT_STATUS_PER_MACHINE_SQL),
    (A.maintenance_sensor_profile, A.MAINTENANCE_SENSOR_PROFILE_SQL),
    (A.factory_performance, A.FACTORY_PERFORMANCE_SQL),
    (A.failure_patterns, A.FAILURE_PATTERNS_SQL),
    (A.hourly_sensor_trends, A.HOURLY_SENSOR_TRENDS_SQL),
    (A.daily_status_by_location, A.DAILY_STATUS_BY_LOCATION_SQL),
    (A.sensor_stats_rollup, A.SENSOR_STATS_ROLLUP_SQL),
    (A.top_machines_by_error_rate, A.TOP_MACHINES_BY_ERROR_RATE_SQL),
    (A.machine_first_last_seen, A.MACHINE_FIRST_LAST_SEEN_SQL),
    (A.error_code_pivot, A.ERROR_CODE_PIVOT_SQL),
    (A.telemetry_report, A.TELEMETRY_REPORT_SQL),
    (A.machine_location_conflicts, A.MACHINE_LOCATION_CONFLICTS_SQL),
    (A.temperature_histogram, A.TEMPERATURE_HISTOGRAM_SQL),
    (A.reading_correlations, A.READING_CORRELATIONS_SQL),
    (A.daily_error_rate_trend, A.DAILY_ERROR_RATE_TREND_SQL),
]

ORDERED = {A.status_distribution, A.error_code_distribution, A.equipment_performance,
           A.top_failure_types, A.preview_rows, A.top_machines_by_error_rate}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, op, sql):
    got = rows_of_spark(op(tables.diagnostics(spark, root)))
    want = rows_of_duck(duck(root), sql)
    assert_same_rows(got, want, ordered=op in ORDERED)


def test_empty_table_gives_null_stats_and_zero_count(spark, sf001):
    empty = tables.diagnostics(spark, sf001).limit(0)
    assert A.record_count(empty).collect()[0]["record_count"] == 0
    row = A.sensor_stats(empty).collect()
    assert len(row) == 1 and all(v is None for v in row[0])
    assert A.top_failure_types(empty).count() == 0


def test_top_k_tie_keeps_smaller_code(spark):
    # Made-up rows: E2 and E3 tie at rank two; the empty code never counts.
    rows = [("E1",)] * 3 + [("E3",)] * 2 + [("E2",)] * 2 + [("",)] * 9 + [(None,)] * 9
    df = spark.createDataFrame(rows, "error_code string")
    got = [tuple(r) for r in A.top_failure_types(df, 2).collect()]
    assert got == [("E1", 3), ("E2", 2)]


def test_latest_state_tie_rule(spark):
    import datetime as dt

    from fleetlens import schema as S

    t = dt.datetime(2024, 3, 1, 12)
    # Made-up rows all at the same instant: 'error' wins, then the smaller code,
    # the smaller factory, then a due flag.
    rows = [
        (t, "CNC-001", "operational", "E001", None, "Factory-A", True, "b"),
        (t, "CNC-001", "error", "E200", None, "Factory-B", False, "b"),
        (t, "CNC-001", "error", "E100", None, "Factory-C", None, "b"),
        (t, "CNC-001", "error", "E100", None, "Factory-B", None, "b"),
        (t, "CNC-001", "error", "E100", None, "Factory-B", True, "b"),
        (t - dt.timedelta(hours=1), "CNC-001", "error", "E000", None, "Factory-A", True, "b"),
        (t, "ROBOT-001", "idle", "E002", None, "Factory-A", None, "b"),
        (t, "ROBOT-001", "operational", "E001", None, "Factory-A", None, "b"),
    ]
    df = spark.createDataFrame(rows, S.DIAGNOSTICS_SCHEMA)
    got = {r["equipment_id"]: tuple(r)[1:] for r in A.current_status_per_machine(df).collect()}
    assert got["CNC-001"] == (t, "error", "E100", "Factory-B", True)
    assert got["ROBOT-001"] == (t, "operational", "E001", "Factory-A", None)
