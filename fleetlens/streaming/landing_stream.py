"""Structured Streaming over the landing zone: each landed file is taken exactly once.

Two landing layouts are supported as stream sources:

* landing drops: the collectors' landing rows (source_file, line_no, line,
  landed_at) dropped as Parquet files; line numbers and landing times are
  exact;
* raw JSON Lines files, read whole and split into numbered lines, with the
  file's modification time as its landing time.

Jobs run with ``trigger(availableNow=True)`` and a checkpoint folder: a run
processes every file not yet taken, in batches, then stops; the next run
resumes from the checkpoint.  Outputs are written per micro-batch under the
batch id with overwrite (or through the file sink's commit log), so a
replayed batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import analytics as A
from fleetlens.functions.jsonvalue import epoch_ntz
from fleetlens.operators import validation as V
from fleetlens.operators.sequence import epoch_micros
from fleetlens.sources.files import lines_of_files, relative_path


def drops_stream(spark: SparkSession, drops: str, files_per_batch: int = 200) -> DataFrame:
    """Landing rows from Parquet drops, oldest files first."""
    return (
        spark.readStream.schema(S.LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(drops)
    )


def jsonl_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 200) -> DataFrame:
    """Landing rows from raw ``.jsonl`` files under ``landing_dir`` (any depth)."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.jsonl")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select(
            relative_path(F.col("_metadata.file_path"), landing_dir).alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            "value",
        )
    )
    return lines_of_files(files, keep_blank=True)


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over every file not yet taken, then stop; an error in it is raised here."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def reasons(failures) -> F.Column:
    """Sorted, distinct 'field:rule' strings of a line's failures."""
    return F.array_sort(
        F.array_distinct(F.transform(failures, lambda f: F.concat(f["field"], F.lit(":"), f["rule"])))
    )


def ingest_stream(landing: DataFrame, out: str, checkpoint: str) -> None:
    """Validate each newly landed file once; append typed records and quarantine rejects.

    Records go to ``out/records`` and rejected lines to ``out/quarantine``,
    each micro-batch under its own ``epoch=<id>`` folder written with
    overwrite, so a replayed batch cannot duplicate rows.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        # Each micro-batch is a static frame, so validation can use every core.
        judged = V.judged_lines(batch).persist()
        try:
            (
                judged.filter(F.col("verdict") == S.VALID)
                .select("source_file", "line_no", *S.RECORD_COLUMNS)
                .write.mode("overwrite")
                .parquet(f"{out}/records/epoch={epoch}")
            )
            (
                judged.filter(F.col("verdict") != S.VALID)
                .select("source_file", "line_no", "landed_at", "line", "verdict", reasons(F.col("failures")).alias("reasons"))
                .write.mode("overwrite")
                .parquet(f"{out}/quarantine/epoch={epoch}")
            )
        finally:
            judged.unpersist()

    run_available(landing.writeStream.foreachBatch(write), checkpoint)


def ingested_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").drop("epoch")


def quarantine_stream(landing: DataFrame, out: str, checkpoint: str) -> None:
    """Continuously divert rejected lines, with sorted reasons, to a Parquet quarantine.

    The file sink's commit log makes each file's rows appear exactly once.
    """
    rejected = (
        V.judged_lines(landing)
        .filter(F.col("verdict") != S.VALID)
        .select("source_file", "line_no", "landed_at", "line", "verdict", reasons(F.col("failures")).alias("reasons"))
    )
    run_available(rejected.writeStream.format("parquet").option("path", out), checkpoint)


def status_count_stream(landing: DataFrame, out: str, checkpoint: str) -> None:
    """Running count of accepted records per status, kept in the stream's state store.

    Each micro-batch rewrites the small complete result at ``out``.
    """
    counts = (
        V.judged_lines(landing)
        .filter(F.col("verdict") == S.VALID)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def current_status_stream(landing: DataFrame, out: str, checkpoint: str) -> None:
    """Each machine's latest state by record time, kept in the state store across restarts.

    The state is one ordering struct per machine, so a late file with older
    records cannot replace a newer state.
    """
    records = V.judged_lines(landing).filter(
        (F.col("verdict") == S.VALID) & F.col("timestamp").isNotNull()
    )
    latest = A.current_status_per_machine(records.select(*S.RECORD_COLUMNS))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(latest.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def windowed_average_stream(
    landing: DataFrame,
    out: str,
    checkpoint: str,
    window: str = "10 minutes",
    watermark: str = "1 hour",
) -> None:
    """Event-time sensor averages per factory in tumbling windows.

    Records later than ``watermark`` behind the newest record time seen are
    dropped; a window is written once the watermark passes its end.
    """
    # Watermarks need an instant (TIMESTAMP); record times are UTC wall times,
    # so they are moved through epoch microseconds, whatever the session zone.
    records = (
        V.judged_lines(landing)
        .filter((F.col("verdict") == S.VALID))
        .select(F.timestamp_micros(epoch_micros(F.col("timestamp"))).alias("event_time"), "location", "sensor_readings")
        .withWatermark("event_time", watermark)
    )
    agg = records.groupBy(F.window("event_time", window).alias("w"), "location").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("sensor_readings")[r]).alias(f"avg_{r}") for r in S.READINGS],
    )
    flat = agg.select(
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), epoch_ntz()).alias("window_start"),
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.end")), epoch_ntz()).alias("window_end"),
        "location",
        "n",
        *[f"avg_{r}" for r in S.READINGS],
    )
    run_available(flat.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
