"""Run one fleetlens job from the command line.

    python -m fleetlens equipment_performance /data/telemetry --show 20
    python -m fleetlens validate_classify /data/telemetry --out /data/reports/verdicts
    python -m fleetlens --list

or the pipeline, stage by stage or as one daily run; each stage finds the last one's
output in the store:

    python -m fleetlens ingest /data/landing --store /data/store --batch 20240602_020000
    python -m fleetlens etl --store /data/store --batch 20240602_020000
    python -m fleetlens load --store /data/store --batch 20240602_020000
    python -m fleetlens daily /data/landing --store /data/store --batch 20240602_020000
    python -m fleetlens stream /data/landing --store /data/store
    python -m fleetlens alerts /data/landing --store /data/store
    python -m fleetlens backfill /data/landing --store /data/store
    python -m fleetlens replay changed-rules.json --store /data/store --batch 20240602_020000

The job reads ``<root>/diagnostics.parquet``, ``<root>/log_lines.parquet``
and ``<root>/etl_output.parquet`` as it needs them.  ``--out`` writes the
result as Parquet (overwriting that folder); otherwise rows are shown.  The
strict check ``validate_fail_fast`` shows its report and exits with 1 if any line
was rejected.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetlens.plans import jobs, stages


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--store", help="folder that holds the pipeline's zones and tables")
    parser.add_argument("--batch", help="batch id of a pipeline stage, as in 20240602_020000")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available()
    if args.list:
        for name, fn in [*stages.STAGES.items(), *sorted(found.items())]:
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    stage = stages.STAGES.get(args.job)
    if stage and (not args.store or args.job not in stages.WITHOUT_BATCH and not args.batch or args.job not in ("etl", "load") and not args.root):
        parser.error("a pipeline stage needs --store and --batch, and its landing folder or rules file")
    if not stage and (args.job not in found or not args.root):
        parser.error("give a job from --list and the input folder")
    spark = SparkSession.builder.appName(f"fleetlens {args.job}").getOrCreate()
    result = stage(spark, args.root, args.store, args.batch) if stage else found[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job == "validate_fail_fast" and not result.isEmpty():
        print("rejected lines found", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
