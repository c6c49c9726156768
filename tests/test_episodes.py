"""Machine histories against their reference SQL run in DuckDB, and small made-up cases."""

import datetime as dt
import os

import pytest

from fleetlens import schema as S
from fleetlens.operators import episodes as E
from fleetlens.operators import sequence as Q
from fleetlens.sources import tables

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (E.error_episodes, E.ERROR_EPISODES_SQL),
    (E.mean_time_between_failures, E.MEAN_TIME_BETWEEN_FAILURES_SQL),
    (E.status_transitions, E.STATUS_TRANSITIONS_SQL),
    (E.maintenance_flag_changes, E.MAINTENANCE_FLAG_CHANGES_SQL),
    (E.machine_reporting_gaps, E.MACHINE_REPORTING_GAPS_SQL),
    (E.rolling_temperature_average, E.ROLLING_TEMPERATURE_AVERAGE_SQL),
    (E.maintenance_backlog, E.MAINTENANCE_BACKLOG_SQL),
    (E.machine_health_scorecard, E.MACHINE_HEALTH_SCORECARD_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, op, sql):
    got = rows_of_spark(op(tables.diagnostics(spark, root)))
    want = rows_of_duck(duck(root), sql)
    assert_same_rows(got, want)


def test_bucket_width_does_not_change_results(spark, data_dir):
    diag = tables.diagnostics(spark, os.path.join(data_dir, "sf0.001"))
    a = rows_of_spark(E.error_episodes(diag, bucket_seconds=60))
    b = rows_of_spark(E.error_episodes(diag, bucket_seconds=30 * 86400))
    assert_same_rows(a, b)
    a = rows_of_spark(E.status_transitions(diag, bucket_seconds=60))
    b = rows_of_spark(E.status_transitions(diag, bucket_seconds=30 * 86400))
    assert_same_rows(a, b)


def _rows(spark, items):
    t0 = dt.datetime(2024, 3, 1)
    rows = [
        (t0 + dt.timedelta(hours=h), m, s, "E101" if s == "error" else None, (50.0, 0.5, 1.0), "Factory-A", False, "b")
        for m, h, s in items
    ]
    return spark.createDataFrame(rows, S.DIAGNOSTICS_SCHEMA)


def test_episode_spanning_buckets_and_recovery(spark):
    # Made-up history: errors at hours 1-3 (crossing hour buckets), recovery at 4,
    # a second run at 6 that never recovers.
    df = _rows(spark, [("CNC-001", 0, "operational"), ("CNC-001", 1, "error"), ("CNC-001", 2, "error"),
                       ("CNC-001", 3, "error"), ("CNC-001", 3, "operational"), ("CNC-001", 4, "operational"),
                       ("CNC-001", 6, "error")])
    got = sorted((r["start_ts"].hour, r["end_ts"].hour, r["instants"], r["recovered_at"] and r["recovered_at"].hour)
                 for r in E.error_episodes(df).collect())
    assert got == [(1, 3, 3, 4), (6, 6, 1, None)]
    m = E.mean_time_between_failures(df).collect()[0]
    assert (m["episodes"], m["mtbf_hours"]) == (2, 5.0)


def test_neighbours_cross_empty_buckets(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, h)) for h in (0, 5, 6)], "k string, ts timestamp_ntz")
    got = sorted((r["ts"].hour, r["prev"] and r["prev"]["ts"].hour, r["next"] and r["next"]["ts"].hour)
                 for r in Q.with_neighbours(df, "k", "ts", [], following=True).collect())
    assert got == [(0, None, 5), (5, 0, 6), (6, 5, None)]


def test_scorecard_agrees_with_its_parts(spark, data_dir):
    from fleetlens.operators import analytics as A
    from fleetlens.operators import stats as ST

    diag = tables.diagnostics(spark, os.path.join(data_dir, "sf0.01"))
    card = {r["equipment_id"]: r for r in E.machine_health_scorecard(diag).collect()}
    perf = {r["equipment_id"]: r["total_readings"] for r in A.equipment_performance(diag).collect()}
    assert {k: v["rows"] for k, v in card.items()} == perf
    mtbf = {r["equipment_id"]: r["episodes"] for r in E.mean_time_between_failures(diag).collect()}
    assert all(card[k]["episodes"] == mtbf.get(k, 0) for k in card)
    anomalies = {}
    for r in ST.sensor_zscore_anomalies(diag).collect():
        anomalies[r["equipment_id"]] = anomalies.get(r["equipment_id"], 0) + 1
    assert all(card[k]["temperature_anomalies"] == anomalies.get(k, 0) for k in card)
