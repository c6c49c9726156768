"""File readers and streaming jobs over small landing folders written by the test."""

import datetime as dt
import os
import tempfile

from fleetlens import schema as S
from fleetlens.session import fresh_path
from fleetlens.streaming import landing_stream as LS

GOOD = ('{"timestamp":"2024-03-01T10:00:00Z","equipment_id":"CNC-001","status":"operational",'
        '"error_code":null,"sensor_readings":{"temperature":50.0,"vibration":0.5,'
        '"power_consumption":2.0},"location":"Factory-A","maintenance_due":false}')
ERROR = GOOD.replace('"operational","error_code":null', '"error","error_code":"E101"')


def _write(root, name, body: bytes):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(body)


def _landing_folder():
    # Made-up landing files: CRLF endings, tab padding, blank lines, no final
    # newline, a truncated line, and neighbours that are not .jsonl files.
    root = tempfile.mkdtemp(prefix="fleetlens-landing-")
    _write(root, "factory-a/gw-01/a.jsonl", (GOOD + "\r\n" + "\r\n" + "\t" + ERROR + " \r\n").encode())
    _write(root, "factory-a/gw-01/b.jsonl", ("\n" + GOOD + "\n" + '{"timestamp":' + "\n" + GOOD).encode())
    _write(root, "factory-b/gw-02/c.json", (GOOD + "\n").encode())
    _write(root, "factory-b/gw-02/d.jsonl.part", (GOOD + "\n").encode())
    _write(root, "factory-b/gw-02/e.jsonl", (GOOD + "\rX\n").encode())
    return root


def test_stream_takes_each_file_once_across_restarts(spark):
    landing = tempfile.mkdtemp(prefix="fleetlens-stream-")
    out, ckpt = fresh_path(spark, "t-stream"), fresh_path(spark, "t-stream-ckpt")
    _write(landing, "gw/a.jsonl", (GOOD + "\n" + ERROR + "\n{\n").encode())
    LS.ingest_stream(LS.jsonl_stream(spark, landing), out, ckpt)
    assert LS.ingested_records(spark, out).count() == 2
    LS.ingest_stream(LS.jsonl_stream(spark, landing), out, ckpt)
    assert LS.ingested_records(spark, out).count() == 2
    _write(landing, "gw/b.jsonl", (GOOD + "\n").encode())
    LS.ingest_stream(LS.jsonl_stream(spark, landing), out, ckpt)
    got = sorted((r["source_file"], r["line_no"]) for r in LS.ingested_records(spark, out).collect())
    assert got == [("gw/a.jsonl", 1), ("gw/a.jsonl", 2), ("gw/b.jsonl", 1)]
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["line_no"], r["verdict"], r["reasons"]) for r in quarantine] == [(3, "invalid_json", ["$:invalid_json"])]


def test_stream_state_keeps_latest_by_record_time(spark):
    drops = tempfile.mkdtemp(prefix="fleetlens-drops-")
    out, ckpt = fresh_path(spark, "t-current"), fresh_path(spark, "t-current-ckpt")
    newer = GOOD.replace("10:00:00Z", "12:00:00Z")
    t0 = dt.datetime(2024, 3, 1, 13)
    first = [("gw/a.jsonl", 1, newer, t0)]
    late = [("gw/b.jsonl", 1, ERROR, t0 + dt.timedelta(days=2))]
    spark.createDataFrame(first, S.LANDING_SCHEMA).write.mode("append").parquet(drops)
    LS.current_status_stream(LS.drops_stream(spark, drops), out, ckpt)
    spark.createDataFrame(late, S.LANDING_SCHEMA).write.mode("append").parquet(drops)
    LS.current_status_stream(LS.drops_stream(spark, drops), out, ckpt)
    row = spark.read.parquet(out).collect()
    assert len(row) == 1 and row[0]["status"] == "operational"
    assert row[0]["last_seen"] == dt.datetime(2024, 3, 1, 12)


def test_windowed_averages_close_windows_behind_the_watermark(spark):
    drops = tempfile.mkdtemp(prefix="fleetlens-window-")
    out, ckpt = fresh_path(spark, "t-window"), fresh_path(spark, "t-window-ckpt")
    t0 = dt.datetime(2024, 3, 1, 13)
    early = [("gw/a.jsonl", i + 1, GOOD.replace("10:00:00Z", f"10:0{i}:00Z"), t0) for i in range(3)]
    later = [("gw/b.jsonl", 1, GOOD.replace("10:00:00Z", "13:00:00Z"), t0),
             ("gw/b.jsonl", 2, GOOD.replace("10:00:00Z", "08:00:00Z"), t0)]
    spark.createDataFrame(early, S.LANDING_SCHEMA).write.mode("append").parquet(drops)
    LS.windowed_average_stream(LS.drops_stream(spark, drops), out, ckpt)
    spark.createDataFrame(later, S.LANDING_SCHEMA).write.mode("append").parquet(drops)
    LS.windowed_average_stream(LS.drops_stream(spark, drops), out, ckpt)
    rows = spark.read.parquet(out).collect()
    # The 10:00 window closes once 13:00 is seen; the 08:00 record's window closed
    # before it arrived (watermark 09:02 after the first run), so it is dropped.
    assert [(r["window_start"], r["n"]) for r in rows] == [(dt.datetime(2024, 3, 1, 10), 3)]
