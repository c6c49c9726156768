"""Physical plans: pushdown, pruning, partial aggregation, no Python in the hot path, no per-machine windows."""

import re

import pytest

from fleetlens.operators import analytics as A
from fleetlens.operators import episodes as E
from fleetlens.operators import validation as V
from fleetlens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def diag(spark, sf001):
    return tables.diagnostics(spark, sf001)


@pytest.fixture(scope="module")
def landing(spark, sf001):
    return tables.log_lines(spark, sf001)


def test_filters_reach_the_scan(diag, landing):
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,operational)]" in _plan(A.filter_status(diag))
    assert "StringEndsWith(source_file,.jsonl)" in _plan(V.classify(landing))


def test_nested_readings_are_pruned(diag):
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", _plan(A.project_sensor_readings(diag))).group(1)
    assert "batch_id" not in cols and "location" not in cols and "status" not in cols
    plan = _plan(A.operational_avg_temperature(diag))
    assert "ReadSchema: struct<equipment_id:string,status:string,sensor_readings:struct<temperature:double>>" in plan


def test_aggregations_are_partial_then_final(diag):
    plan = _plan(A.equipment_performance(diag))
    assert plan.count("HashAggregate") >= 2 and "partial_avg" in plan


def test_machine_windows_are_bucketed(diag):
    for df in (E.error_episodes(diag), E.status_transitions(diag), E.rolling_temperature_average(diag),
               E.machine_reporting_gaps(diag)):
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", _plan(df))
        assert specs
        for spec in specs:
            keys = spec.split(",")
            if keys[0].startswith("equipment_id"):
                # Row windows are per (machine, bucket); summary windows order buckets.
                assert "_bucket" in keys[1], spec


def test_top_k_does_not_sort_everything(diag):
    assert "TakeOrderedAndProject" in _plan(A.top_failure_types(diag))
