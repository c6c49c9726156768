"""The command-line runner lists every job and runs one."""

from fleetlens import __main__ as cli


def test_lists_jobs_with_descriptions(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "equipment_performance" in out and "validate_classify" in out
    assert all(len(line.split(None, 1)) == 2 for line in out.strip().splitlines())


def test_runs_one_job(spark, sf001, capsys):
    assert cli.main(["status_distribution", sf001, "--show", "5"]) == 0
    assert "operational" in capsys.readouterr().out


def test_three_commands_find_each_others_output(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up landing lines: two good ones and a truncated one.
    good = ('{"timestamp":"2024-03-01T10:00:00Z","equipment_id":"CNC-001","status":"operational","error_code":null,'
            '"sensor_readings":{"temperature":50.0,"vibration":0.5,"power_consumption":2.0},"location":"Factory-A","maintenance_due":false}')
    (landing / "a.jsonl").write_text(f"{good}\n{good}\n{{\n")
    store = ["--store", str(tmp_path / "store"), "--batch"]
    try:
        for batch in ("20240101_020000", "20240102_020000"):
            assert cli.main(["ingest", str(landing), *store, batch]) == 0
            assert cli.main(["etl", *store, batch]) == 0
            assert cli.main(["load", *store, batch]) == 0
        assert spark.table("diagnostics").count() == 4
        rejected = spark.read.parquet(str(tmp_path / "store/work/lines")).where("verdict <> 'valid'")
        assert {r.line for r in rejected.collect()} == {"{"} and rejected.count() == 2
        assert spark.read.parquet(str(tmp_path / "store/work/summary")).count() == 2
    finally:
        spark.sql("DROP TABLE IF EXISTS diagnostics")


def test_strict_check_fails_on_rejected_lines(spark, sf001):
    assert cli.main(["validate_fail_fast", sf001]) == 1
