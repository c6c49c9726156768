"""Line validation against a plain-Python statement of the rules, and edge cases."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import validation as V
from fleetlens.sources import tables

import line_rules


def _expected(landing_rows):
    out = {}
    for r in landing_rows:
        if not r["source_file"].endswith(".jsonl"):
            continue
        text = line_rules.strip(r["line"])
        if text == "":
            continue
        out[(r["source_file"], r["line_no"])] = line_rules.judge(text)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, spark, data_dir):
    return tables.log_lines(spark, os.path.join(data_dir, request.param))


def test_verdicts_and_failures_match_plain_rules(landing):
    want = _expected(landing.collect())
    got = {
        (r["source_file"], r["line_no"]): r
        for r in V.judged_lines(landing).collect()
    }
    assert set(got) == set(want)
    for key, (verdict, fails, record) in want.items():
        row = got[key]
        assert row["verdict"] == verdict, (key, row["line"])
        assert {(f["field"], f["rule"]) for f in row["failures"]} == fails, (key, row["line"])
        if verdict == "valid":
            assert row["timestamp"] == record["timestamp"], (key, row["line"])
            assert tuple(row["sensor_readings"]) == record["sensor_readings"], key
            assert row["maintenance_due"] == record["maintenance_due"], key
            for f in ("equipment_id", "status", "error_code", "location"):
                assert row[f] == record[f], (key, f)


def test_counts_add_up_per_file(landing):
    summary = V.file_summary(landing)
    lines = landing.filter(F.col("source_file").endswith(".jsonl")).groupBy("source_file").count()
    joined = summary.join(lines, "source_file")
    assert joined.count() == lines.count()
    bad = joined.filter(F.col("valid_count") + F.col("invalid_count") + F.col("blank_count") != F.col("count"))
    assert bad.count() == 0


def test_reject_report_covers_exactly_the_rejected_lines(landing):
    rejected = V.classify(landing).filter(F.col("verdict") != "valid").select("source_file", "line_no")
    reported = V.failures(landing).select("source_file", "line_no").distinct()
    assert rejected.exceptAll(reported).count() == 0
    assert reported.exceptAll(rejected).count() == 0


def test_first_reject_is_the_smallest_rejected_line(landing):
    got = {r["source_file"]: (r["line_no"], r["verdict"]) for r in V.first_rejects(landing).collect()}
    want = {}
    for (f, n), (verdict, _, _) in sorted(_expected(landing.collect()).items()):
        if verdict != "valid" and f not in want:
            want[f] = (n, verdict)
    assert got == want


def _lines(spark, texts):
    rows = [("t.jsonl", i + 1, t, dt.datetime(2024, 3, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, S.LANDING_SCHEMA)


GOOD = ('{"timestamp":"2024-03-01T10:00:00Z","equipment_id":"CNC-001","status":"operational",'
        '"error_code":null,"sensor_readings":{"temperature":50.0,"vibration":0.5,'
        '"power_consumption":2.0},"location":"Factory-A","maintenance_due":false}')


def _with(**changes):
    import json
    rec = json.loads(GOOD)
    for k, v in changes.items():
        if k.startswith("sr_"):
            rec["sensor_readings"][k[3:]] = v
        elif v is _DROP:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


_DROP = object()

# Made-up lines, each with one planted defect or coercible form.
EDGE_CASES = [
    GOOD,
    GOOD + " x",
    GOOD + GOOD,
    GOOD + ", {}",
    GOOD.replace('"', "'"),
    "null",
    "7",
    '{"a":1,"a":2}',
    GOOD.replace("50.0", "NaN"),
    _with(status="error", error_code=None),
    _with(status="error", error_code=_DROP),
    _with(error_code="E100"),
    _with(error_code=""),
    _with(equipment_id="cnc-001"),
    _with(equipment_id="CNC-0001"),
    _with(equipment_id="CNC-٠٠١"),
    _with(equipment_id="CNC-001\n"),
    _with(equipment_id=7),
    _with(sensor_readings=5),
    _with(sr_temperature="55.5"),
    _with(sr_temperature="1.5d"),
    _with(sr_temperature=".5"),
    _with(sr_temperature="5."),
    _with(sr_temperature="+5.e1"),
    _with(sr_temperature="."),
    _with(sr_temperature="-.e1"),
    _with(sr_temperature="500."),
    _with(sr_temperature="1.5.2"),
    _with(sr_temperature=100),
    _with(sr_temperature=100.0001),
    _with(sr_vibration=0),
    _with(sr_vibration=1),
    _with(sr_vibration=True),
    _with(sr_power_consumption=-0.0001),
    _with(maintenance_due="on"),
    _with(maintenance_due="maybe"),
    _with(maintenance_due=2),
    _with(maintenance_due=1),
    _with(timestamp="2024-03-01T10:00:00+02:00"),
    _with(timestamp="2024-03-01"),
    _with(timestamp="2024-03-01 10:00"),
    _with(timestamp="10:00:00"),
    _with(timestamp="2024-02-30T00:00:00"),
    _with(timestamp=1704067200),
    _with(timestamp=1704067200000),
    _with(timestamp="1704067200"),
    _with(timestamp="1704067200."),
    _with(timestamp=".5"),
    _with(timestamp="."),
    _with(timestamp=""),
    _with(timestamp=True),
    _with(Location="Factory-A", location=_DROP),
    _with(firmware="1.2", operator_note="x" * 5000),
]


def test_edge_cases_match_plain_rules(spark):
    got = {r["line_no"]: r for r in V.judged_lines(_lines(spark, EDGE_CASES)).collect()}
    for i, text in enumerate(EDGE_CASES):
        verdict, fails, record = line_rules.judge(text)
        row = got[i + 1]
        assert row["verdict"] == verdict, text
        assert {(f["field"], f["rule"]) for f in row["failures"]} == fails, text
        if record is not None and record["has_timestamp"]:
            assert row["timestamp"] == record["timestamp"], text


def test_known_verdicts(spark):
    got = {r["line_no"]: r["verdict"] for r in V.classify(_lines(spark, EDGE_CASES)).collect()}
    assert got[1] == "valid"
    assert got[2] == got[3] == got[4] == got[5] == got[8] == got[9] == "invalid_json"
    assert got[6] == got[7] == "validation_error"
    assert got[10] == "validation_error" and got[11] == "valid"


def test_blank_and_padded_lines(spark):
    df = _lines(spark, ["   ", "\t" + GOOD + "\r", "", GOOD + " \t"])
    got = sorted((r["line_no"], r["verdict"]) for r in V.classify(df).collect())
    assert got == [(2, "valid"), (4, "valid")]
    s = V.file_summary(df).collect()[0]
    assert (s["valid_count"], s["invalid_count"], s["blank_count"], s["accepted"]) == (2, 0, 2, True)


def test_non_jsonl_files_are_ignored(spark):
    rows = [("a.json", 1, GOOD, dt.datetime(2024, 3, 1)), ("a.jsonl.part", 1, GOOD, dt.datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, S.LANDING_SCHEMA)
    assert V.classify(df).count() == 0
    assert V.file_summary(df).count() == 0


def test_strict_check_fails_on_a_bad_line(spark):
    with pytest.raises(V.RejectedLinesError):
        V.fail_fast(_lines(spark, [GOOD, "{"]))
    assert V.fail_fast(_lines(spark, [GOOD])).count() == 0


def test_parse_happens_once_per_line(landing):
    plan = V.classify(landing).filter(F.col("verdict") == "valid")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_generated_methods_are_small_enough_to_be_compiled(spark, sf001, capsys):
    # The JVM interprets methods of over 8,000 bytes, which takes several times as long.
    landing = tables.log_lines(spark, sf001)
    for judged in (V.line_verdicts(landing), V.stored_records(V.candidate_lines(landing).select("line"))):
        judged.explain("codegen")
        sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000


def test_stored_records_are_those_of_accepted_lines(spark, sf001):
    judged = V.judged_lines(tables.log_lines(spark, sf001)).filter(F.col("verdict") == S.VALID)
    again = V.stored_records(judged.select("source_file", "line"))
    expected = judged.select("source_file", *S.RECORD_COLUMNS)
    assert again.columns == expected.columns
    assert again.count() > 0 and again.exceptAll(expected).isEmpty() and expected.exceptAll(again).isEmpty()
