"""Backfills and quarantine replays against the plain-Python rules, and their reruns."""

import datetime as dt
import json
import os

import pytest

from fleetlens import __main__ as cli
from fleetlens import schema as S
from fleetlens.plans import quarantine
from fleetlens.session import fresh_path
from fleetlens.sources import tables

import line_rules
from helpers import assert_same_rows, rows_of_spark


@pytest.fixture(params=["sf0.001", "odd"])
def landing(request, spark, data_dir):
    return tables.log_lines(spark, os.path.join(data_dir, request.param))


def judged(landing):
    """(row, stripped text, verdict, failures, record) of every candidate line, by the plain rules."""
    for r in landing.collect():
        text = line_rules.strip(r.line)
        if r.source_file.endswith(".jsonl") and text:
            yield r, text, *line_rules.judge(text)


def test_replay_changes_only_what_the_changed_rule_decides(spark, landing):
    stored = quarantine.store_rejected(landing, fresh_path(spark, "t-quarantine"))
    want = []
    for r, text, verdict, failures, _ in judged(landing):
        left = {f"{field}:{rule}" for field, rule in failures}
        if verdict == "valid":
            continue
        if "error_code:cross_field" in left and json.loads(text)["status"] == "error":
            left.remove("error_code:cross_field")
        want.append((r.source_file, r.line_no, text, not left, tuple(sorted(left))))
    got = quarantine.replay(stored, S.Rules(error_needs_code=False))
    assert_same_rows(rows_of_spark(got), want)
    assert quarantine.replay(stored, S.Rules()).filter("accepted").count() == 0


def line(**changes):
    """A made-up good line with some fields changed."""
    record = {"timestamp": "2024-03-01T10:00:00Z", "equipment_id": "CNC-001", "status": "operational", "error_code": None,
              "sensor_readings": {"temperature": 50.0, "vibration": 0.5, "power_consumption": 2.0}, "location": "Factory-A",
              "maintenance_due": False}
    return json.dumps(record | changes)


def test_every_rule_can_be_changed(spark):
    lines = [line(location="Factory-D"), line(equipment_id="PRESS-3"), line(status="idle"), line(error_code="E1234", status="error"),
             line(sensor_readings={"temperature": 120, "vibration": 0.5, "power_consumption": 2})]
    landing = spark.createDataFrame([("a.jsonl", i, x, dt.datetime(2024, 3, 1)) for i, x in enumerate(lines)], S.LANDING_SCHEMA)
    stored = quarantine.store_rejected(landing, fresh_path(spark, "t-quarantine"))
    assert stored.count() == 5
    wider = S.Rules(statuses=("operational", "error", "idle"), locations=(*S.LOCATIONS, "Factory-D"), equipment_id_pattern="^[A-Z]+-[0-9]+$",
                    error_code_pattern="^E[0-9]+$", reading_bounds=dict(S.READING_BOUNDS, temperature=(0, 150)))
    assert quarantine.replay(stored, wider).filter("accepted").count() == 5


def test_backfill_and_replay_from_the_command_line(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, day in (("a.jsonl", 1), ("b.jsonl", 2)):
        (landing / name).write_text(line() + "\n" + line(location="Factory-D") + "\n")
        landed = dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc).timestamp()
        os.utime(landing / name, (landed, landed))
    (tmp_path / "rules.json").write_text('{"locations": ["Factory-D"]}')
    store = ["--store", str(tmp_path / "store")]
    try:
        assert cli.main(["backfill", str(landing), *store]) == 0
        assert [r.batch_id for r in spark.table("diagnostics").orderBy("batch_id").collect()] == ["20240301_020000", "20240302_020000"]
        assert cli.main(["ingest", str(landing), *store, "--batch", "20240303_020000"]) == 0
        assert cli.main(["replay", str(tmp_path / "rules.json"), *store, "--batch", "20240303_020000", "--out", str(tmp_path / "out")]) == 0
        assert spark.read.parquet(str(tmp_path / "out")).filter("accepted").count() == 2
    finally:
        spark.sql("DROP TABLE IF EXISTS diagnostics")
