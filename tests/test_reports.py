"""Statistics, data-quality and landing reports against reference SQL or plain-Python versions."""

import collections
import datetime as dt
import os

import pytest
from fleetlens.operators import quality as Q
from fleetlens.operators import stats as ST
from fleetlens.sources import tables

import line_rules
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

DIAG_CASES = [
    (ST.sensor_zscore_anomalies, ST.SENSOR_ZSCORE_ANOMALIES_SQL),
    (ST.exact_sensor_percentiles, ST.EXACT_SENSOR_PERCENTILES_SQL),
    (Q.dedupe, Q.DEDUPE_DIAGNOSTICS_SQL),
    (Q.duplicate_batch_audit, Q.DUPLICATE_BATCH_AUDIT_SQL),
    (Q.warehouse_conformance_audit, Q.WAREHOUSE_CONFORMANCE_AUDIT_SQL),
    (Q.null_reading_audit, Q.NULL_READING_AUDIT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("op,sql", DIAG_CASES, ids=[c[0].__name__ for c in DIAG_CASES])
def test_diagnostics_reports_match_sql(spark, root, op, sql):
    got = rows_of_spark(op(tables.diagnostics(spark, root)))
    assert_same_rows(got, rows_of_duck(duck(root), sql))


def test_approximate_answers_stay_within_bounds(spark, root):
    diag = tables.diagnostics(spark, root)
    con = duck(root)
    temps = collections.defaultdict(list)
    for eq, t in con.execute(
        "SELECT equipment_id, sensor_readings.temperature FROM diagnostics").fetchall():
        if t is not None:
            temps[eq].append(t)
    for r in ST.approx_sensor_percentiles(diag).collect():
        vals = sorted(temps.get(r["equipment_id"], []))
        n = len(vals)
        assert r["n"] == n
        if n == 0:
            assert r["p50_temperature"] is None
            continue
        for p, got in ((0.5, r["p50_temperature"]), (0.95, r["p95_temperature"])):
            exact = (int(p * 100) * n + 99) // 100
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(0.01 * n, 0), (r, exact)

    exact = {(l, d): c for l, d, c in con.execute(
        "SELECT location, CAST(timestamp AS DATE), count(DISTINCT equipment_id) FROM diagnostics "
        "WHERE timestamp IS NOT NULL GROUP BY ALL").fetchall()}
    got = {(r["location"], r["day"]): r["machines_approx"] for r in ST.approx_distinct_machines(diag).collect()}
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert (got[k] == c) if c < 10 else abs(got[k] - c) <= 0.1 * c

    counts = dict(con.execute("SELECT error_code, count(*) FROM diagnostics "
                              "WHERE error_code IS NOT NULL AND error_code <> '' GROUP BY 1").fetchall())
    n = sum(counts.values())
    top = ST.approx_top_error_codes(diag, 5).collect()
    fifth = sorted(counts.values(), reverse=True)[:5][-1]
    for r in top:
        assert counts[r["error_code"]] <= r["count_approx"] <= counts[r["error_code"]] + 0.001 * n
        assert counts[r["error_code"]] >= fifth - 0.001 * n
    listed_min = min(counts[r["error_code"]] for r in top)
    for code, c in counts.items():
        if c > listed_min + 0.001 * n:
            assert code in {r["error_code"] for r in top}


def test_frequent_codes_with_few_counters_keep_their_bounds(spark, sf01):
    diag = tables.diagnostics(spark, sf01).repartition(5)
    counts = collections.Counter(r[0] for r in diag.select("error_code").collect() if r[0])
    n = sum(counts.values())
    for r in ST.approx_top_error_codes(diag, 5, counters=16).collect():
        assert counts[r["error_code"]] <= r["count_approx"] <= counts[r["error_code"]] + n / 4


def _judged_landing(rows):
    out = []
    for r in rows:
        if not r["source_file"].endswith(".jsonl"):
            continue
        text = line_rules.strip(r["line"])
        verdict, fails, rec = ("blank", set(), None) if text == "" else line_rules.judge(text)
        out.append((r, text, verdict, fails, rec))
    return out


@pytest.fixture(scope="module")
def judged(spark, root):
    landing = tables.log_lines(spark, root)
    return landing, _judged_landing(landing.collect())


def _jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def test_exact_percentiles_hold_with_a_coarse_sketch(spark):
    import random

    rng = random.Random(5)
    # Made-up readings: one machine with many continuous values, others small.
    rows = [("HOT", (rng.random() * 100, rng.random(), rng.random() * 9)) for _ in range(3000)]
    rows += [(f"M{i}", (float(i), None, 1.0)) for i in range(5) for _ in range(i + 1)]
    df = spark.createDataFrame(rows, "equipment_id string, sensor_readings struct<temperature:double,vibration:double,power_consumption:double>")
    got = {r["equipment_id"]: r for r in ST.exact_sensor_percentiles(df, accuracy=40).collect()}
    for eq in {e for e, _ in rows}:
        for j, name in enumerate(("temperature", "vibration", "power_consumption")):
            vals = sorted(v[j] for e, v in rows if e == eq and v[j] is not None)
            for p in (50, 95):
                want = vals[(p * len(vals) + 99) // 100 - 1] if vals else None
                assert got[eq][f"p{p}_{name}"] == want, (eq, name, p)
