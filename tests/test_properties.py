"""Property tests: generated landing lines, judged by Spark and by the plain-Python rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import validation as V

import line_rules

_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
_scalar = st.one_of(
    st.none(), st.booleans(), st.integers(-10**15, 10**15),
    st.floats(allow_nan=False, allow_infinity=False, width=32), _text,
)
_any = st.recursive(_scalar, lambda c: st.one_of(st.lists(c, max_size=3),
                                                 st.dictionaries(_text, c, max_size=3)), max_leaves=6)

_timestamps = st.one_of(
    st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2030, 1, 1)).map(lambda d: d.isoformat()),
    st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2030, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d %H:%M")),
    st.sampled_from(["2024-02-30T00:00:00", "10:00:00", "", "2024-03-01T10:00:00+02:00", "2024-03-01Z",
                     "1704067200", "2024-03-01T10:00:00.123456789Z"]),
    st.integers(0, 2 * 10**12), _any,
)
_readings = st.fixed_dictionaries({}, optional={
    "temperature": st.one_of(st.floats(-10, 110), st.sampled_from(["55.5", "hot", "1e2", True]), _any),
    "vibration": st.one_of(st.floats(-0.5, 1.5), st.sampled_from([0, 1, "0.5", False])),
    "power_consumption": st.one_of(st.floats(-1, 10), st.sampled_from(["-0", "7", None])),
})
_record = st.fixed_dictionaries({}, optional={
    "timestamp": _timestamps,
    "equipment_id": st.one_of(st.sampled_from(["CNC-001", "ROBOT-999", "cnc-001", "CNC-0001", "PRESS-1",
                                               "CNC-٠٠١", "CNC-001\n"]), _any),
    "status": st.one_of(st.sampled_from(["operational", "error", "idle", "Error"]), _any),
    "error_code": st.one_of(st.sampled_from(["E101", "E9999", "", "x"]), st.none(), _any),
    "sensor_readings": st.one_of(_readings, _any),
    "location": st.one_of(st.sampled_from(["Factory-A", "Factory-C", "Factory-D"]), _any),
    "maintenance_due": st.one_of(st.booleans(), st.sampled_from(["on", "NO", "maybe", 0, 1, 2]), _any),
    "firmware": _any,
})


def _mutate(line: str, how: int) -> str:
    return [line, line, line, "\t" + line + " \r", line + " x", line + line, line[:-1], "   ",
            line.replace('"', "'"), "[" + line + "]"][how]


_lines = st.lists(st.tuples(_record, st.integers(0, 9)).map(lambda p: _mutate(json.dumps(p[0]), p[1])),
                  min_size=1, max_size=120)


def _frame(spark, lines):
    rows = [("p.jsonl", i + 1, t, dt.datetime(2024, 3, 1)) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, S.LANDING_SCHEMA)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(_lines)
def test_generated_lines_match_plain_rules(spark, lines):
    got = {r["line_no"]: r for r in V.judged_lines(_frame(spark, lines)).collect()}
    for i, text in enumerate(lines):
        stripped = line_rules.strip(text)
        if stripped == "":
            assert i + 1 not in got
            continue
        verdict, fails, record = line_rules.judge(stripped)
        row = got[i + 1]
        assert row["verdict"] == verdict, stripped
        assert {(f["field"], f["rule"]) for f in row["failures"]} == fails, stripped


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(_lines)
def test_verdicts_do_not_depend_on_partitioning(spark, lines):
    df = _frame(spark, lines)
    one = sorted(tuple(r) for r in V.classify(df.repartition(1)).collect())
    many = sorted(tuple(r) for r in V.classify(df.repartition(7)).collect())
    assert one == many
    s = V.file_summary(df).collect()
    assert sum(r["valid_count"] + r["invalid_count"] + r["blank_count"] for r in s) == len(lines)
    assert V.classify(df).filter(F.col("verdict").isin("valid", "invalid_json", "validation_error")).count() == \
        sum(r["valid_count"] + r["invalid_count"] for r in s)
