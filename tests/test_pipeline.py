"""Pipeline stages and sinks: round trips, reruns, empty inputs and column matching."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fleetlens.plans import sinks as K
from fleetlens.session import fresh_path
from fleetlens.sources import tables

import line_rules


@pytest.fixture(scope="module")
def landing(spark, sf001):
    return tables.log_lines(spark, sf001)


@pytest.fixture(scope="module")
def diag(spark, sf001):
    return tables.diagnostics(spark, sf001)


def _plain_accepted(landing):
    out = []
    for r in landing.collect():
        if not r["source_file"].endswith(".jsonl"):
            continue
        text = line_rules.strip(r["line"])
        if text and line_rules.judge(text)[0] == "valid":
            out.append((r["source_file"], r["line_no"], text))
    return out


def test_parquet_sink_modes(spark, diag):
    path = fresh_path(spark, "t-sink")
    K.write_parquet(diag, path, "overwrite")
    assert K.write_parquet(diag, path, "append").count() == 2 * diag.count()
    back = K.write_parquet(diag, path, "overwrite")
    assert back.schema == diag.schema
    assert back.exceptAll(diag).count() == 0 and diag.exceptAll(back).count() == 0


def test_snapshot_replaces_and_caches(spark, diag):
    location = fresh_path(spark, "t-snap")
    name = "t_snap_" + location.rsplit("-", 1)[-1]
    K.snapshot_table(diag.limit(10), name, location)
    snap = K.snapshot_table(diag, name, location)
    assert snap.count() == diag.count() and spark.catalog.isCached(name)


def test_day_export_rewrites_only_touched_partitions(spark, diag):
    path = fresh_path(spark, "t-days")
    full = K.export_by_day(diag, path)
    folders = {f.rsplit("/", 1)[0] for f in full.inputFiles()}
    assert len(full.inputFiles()) <= len(folders) + 8
    assert full.count() == diag.count()
    one_day = diag.filter(F.to_date("timestamp") == F.lit("2024-04-15").cast("date")).limit(3)
    after = K.export_by_day(one_day, path)
    untouched = F.to_date("timestamp").isNull() | (F.to_date("timestamp") != F.lit("2024-04-15").cast("date"))
    assert after.filter(untouched).count() == diag.filter(untouched).count()


def test_views_answer_status_query(spark, diag):
    got = dict(K.status_via_sql(diag).collect())
    want = dict(diag.groupBy("status").count().collect())
    assert got == want
    assert spark.sql("SELECT count(*) FROM telemetry").collect()[0][0] == diag.count()
