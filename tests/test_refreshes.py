"""Legacy migration, the daily summary and failure alerts against plain-Python versions, and their reruns."""

import datetime as dt
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens import __main__ as cli
from fleetlens import schema as S
from fleetlens.plans import migration, summary
from fleetlens.session import fresh_path
from fleetlens.sources import tables
from fleetlens.streaming import alerts
from fleetlens.streaming import landing_stream as LS

import line_rules
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def reasons_against(record):
    """The record rules that one converted record breaks."""
    timestamp, machine, status, code, readings, location, due = record
    named = {"timestamp": timestamp, "equipment_id": machine, "status": status, "sensor_readings": readings,
             "location": location, "maintenance_due": due}
    found = {f"{name}:required" for name, value in named.items() if value is None}
    for name, value, top in zip(("temperature", "vibration", "power_consumption"), readings or (), (100, 1, math.inf)):
        if value is None:
            found.add(f"sensor_readings.{name}:required")
        elif not (0 <= value <= top and math.isfinite(value)):
            found.add(f"sensor_readings.{name}:range")
    for name, value, pattern in (("equipment_id", machine, "(CNC|ROBOT)-[0-9]{3}"), ("status", status, "operational|error"),
                                 ("error_code", code, "E[0-9]{3}"), ("location", location, "Factory-[ABC]")):
        if value is not None and not re.fullmatch(pattern, value):
            found.add(f"{name}:pattern")
    if status == "operational" and code is not None:
        found.add("error_code:cross_field")
    return tuple(sorted(found))


def test_one_instant_written_in_two_ways_is_one_record(spark):
    # Made-up legacy rows; the last breaks two rules.
    readings = {"temperature": 1.0, "vibration": 0.5, "power_consumption": 2.0}
    rows = [("2024-03-14T08:00:00Z", "CNC-001", "error", None, readings, "Factory-A", True),
            ("2024-03-14T10:00:00+02:00", "CNC-001", "error", None, readings | {"humidity": 3.0}, "Factory-A", True),
            ("soon", "CNC-001", "operational", "E001", readings, "Factory-A", True)]
    schema = ("timestamp string, equipment_id string, status string, error_code string, "
              "sensor_readings map<string,double>, location string, maintenance_due boolean")
    got = migration.distinct_records(spark.createDataFrame(rows, schema)).select("copies", "reasons")
    assert sorted(rows_of_spark(got)) == [(1, ("error_code:cross_field", "timestamp:required")), (2, ())]


def test_refreshed_summary_equals_one_built_at_once(spark, root):
    diag = tables.diagnostics(spark, root)
    want = rows_of_duck(duck(root), summary.DAILY_SUMMARY_SQL)
    store = fresh_path(spark, "t-summary")
    early = F.col("batch_id") < "20240501_000000"
    summary.refresh(diag.filter(early), store)
    for _ in range(2):
        assert_same_rows(rows_of_spark(summary.refresh(diag.filter(~early), store)), want)
    at_once = summary.refresh(diag, fresh_path(spark, "t-summary"))
    assert_same_rows(rows_of_spark(at_once.drop("change")), [r[:-1] for r in want])


def test_a_batch_loaded_again_replaces_its_own_share(spark):
    def rows(*records):
        made = [(dt.datetime(2024, 3, day, 12), "CNC-001", "error", "E001", (t, 0.5, 2.0), "Factory-A", True, batch) for day, t, batch in records]
        return spark.createDataFrame(made, S.DIAGNOSTICS_SCHEMA)

    def short(df):
        return sorted((r.day.day, r.total_readings, r.avg_temperature, r.last_batch, r.change) for r in df.collect())

    store = fresh_path(spark, "t-summary")
    assert short(summary.refresh(rows((1, 10.0, "a"), (2, 20.0, "a"), (2, 40.0, "b"), (3, 50.0, "b")), store)) == [
        (1, 1, 10.0, "a", "added"), (2, 2, 30.0, "b", "added"), (3, 1, 50.0, "b", "added")]
    # The batch has left day 3 and reached day 1.
    assert short(summary.refresh(rows((1, 30.0, "b"), (2, 60.0, "b")), store)) == [
        (1, 2, 20.0, "b", "updated"), (2, 2, 40.0, "b", "updated")]
    assert short(summary.refresh(rows(), store, ["b"])) == [(1, 1, 10.0, "a", "kept"), (2, 1, 20.0, "a", "kept")]
    assert short(summary.daily_summary(spark, store)) == [(1, 1, 10.0, "a", "kept"), (2, 1, 20.0, "a", "kept")]


def expected_alerts(landing):
    """Alerts by going through the files one at a time."""
    files = {}
    for r in landing.collect():
        files.setdefault((r.landed_at, r.source_file), []).append(r.line)
    states, out = {}, []
    for (landed, name), lines in sorted(files.items()):
        if not name.endswith(".jsonl"):
            continue
        before = dict(states)
        for text in filter(None, map(line_rules.strip, lines)):
            verdict, _, record = line_rules.judge(text)
            if verdict != "valid" or record["timestamp"] is None:
                continue
            code, due = record["error_code"], record["maintenance_due"]
            # Latest first; then errors, the smallest code, the smallest factory, and maintenance due.
            key = (-(record["timestamp"] - dt.datetime(1970, 1, 1)).total_seconds(), record["status"] != "error", code is None, code or "",
                   record["location"], (True, False, None).index(due))
            machine, state = record["equipment_id"], (key, record["timestamp"], record["status"], code)
            if machine not in states or key < states[machine][0]:
                states[machine] = state
        for machine, (_, seen, status, code) in states.items():
            was = before[machine][2] if machine in before else None
            if status != was and (status == "error" or was == "error"):
                out.append((machine, name, landed, "raised" if status == "error" else "cleared", seen, code))
    return out


@pytest.mark.parametrize("runs", [1, 3])
def test_alerts_follow_the_files_in_landing_order(spark, root, runs):
    landing = tables.log_lines(spark, root)
    times = sorted(r.landed_at for r in landing.select("landed_at").distinct().collect())
    out, drops = fresh_path(spark, "t-alerts"), fresh_path(spark, "t-drops")
    cuts = [times[len(times) * i // runs] for i in range(runs)] + [dt.datetime(2100, 1, 1)]
    for start, end in zip(cuts, cuts[1:]):
        part = landing.filter((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end)))
        part.select(*S.LANDING_SCHEMA.names).write.mode("append").parquet(drops)
        alerts.alert_stream(LS.drops_stream(spark, drops, 1000), out, f"{out}/checkpoint")
    got = rows_of_spark(alerts.alerts(spark, out))
    assert got
    assert_same_rows(got, expected_alerts(landing))


def test_alerts_from_the_command_line(spark, tmp_path):
    # Made-up lines: a machine fails, then runs again.
    line = ('{"timestamp": "2024-03-01T1%d:00:00Z", "equipment_id": "CNC-001", "status": "%s", "error_code": %s, "sensor_readings": '
            '{"temperature": 50.0, "vibration": 0.5, "power_consumption": 2.0}, "location": "Factory-A", "maintenance_due": false}\n')
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for name, text in (("a.jsonl", line % (0, "error", '"E001"')), ("b.jsonl", line % (1, "operational", "null"))):
        (landing / name).write_text(text)
        assert cli.main(["alerts", str(landing), "--store", str(tmp_path / "store"), "--out", out]) == 0
    found = spark.read.parquet(out).orderBy("source_file").select("source_file", "kind", "error_code")
    assert rows_of_spark(found) == [("a.jsonl", "raised", "E001"), ("b.jsonl", "cleared", None)]
