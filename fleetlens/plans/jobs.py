"""Ready-to-run jobs: each reads the tables under a root folder and returns its result.

Every job has the signature ``job(spark, root) -> DataFrame`` where
``root`` holds ``diagnostics.parquet``, ``log_lines.parquet`` and
``etl_output.parquet``.  Jobs that write data put it under the session's
shared work folder (see :mod:`fleetlens.session`) and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import analytics as A
from fleetlens.operators import availability as AV
from fleetlens.operators import episodes as E
from fleetlens.operators import history as H
from fleetlens.operators import landing as L
from fleetlens.operators import ml as M
from fleetlens.operators import quality as Q
from fleetlens.operators import stats as ST
from fleetlens.operators import validation as V
from fleetlens.plans import backfill as B
from fleetlens.plans import migration as MG
from fleetlens.plans import pipeline as P
from fleetlens.plans import quarantine as QR
from fleetlens.plans import sinks as K
from fleetlens.plans import summary as SM
from fleetlens.session import fresh_path
from fleetlens.sources import tables

# The batch id under which the ingest and load jobs store their run.
INGEST_BATCH_ID = "20240602_020000"
# Batches before this one build the daily summary; the others refresh it.
SUMMARY_BUILT_BEFORE = "20240501_000000"


def _diag(spark: SparkSession, root: str) -> DataFrame:
    return tables.diagnostics(spark, root)


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return tables.log_lines(spark, root)


# ---- analytics over the warehouse table -------------------------------------

def project_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Time, machine and the three readings as flat columns."""
    return A.project_sensor_readings(_diag(spark, root))


def filter_status(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows whose status is exactly 'operational'."""
    return A.filter_status(_diag(spark, root), "operational")


def filter_failures(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows that carry a failure code, whatever their status."""
    return A.filter_failures(_diag(spark, root))


def record_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of warehouse rows, repeats included."""
    return A.record_count(_diag(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per status, largest first."""
    return A.status_distribution(_diag(spark, root))


def error_code_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per error code (the no-code group included), largest first."""
    return A.error_code_distribution(_diag(spark, root))


def sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average, minimum and maximum of each reading."""
    return A.sensor_stats(_diag(spark, root))


def equipment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: reading averages and row count, ordered by machine."""
    return A.equipment_performance(_diag(spark, root))


def operational_avg_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: average temperature while operational."""
    return A.operational_avg_temperature(_diag(spark, root))


def top_failure_types(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent failure codes."""
    return A.top_failure_types(_diag(spark, root), 5)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows by time, machine, status, code, factory and batch."""
    return A.preview_rows(_diag(spark, root), 5)


def status_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows per status and their share of all rows."""
    return A.status_share(_diag(spark, root))


def current_status_per_machine(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's latest state."""
    return A.current_status_per_machine(_diag(spark, root))


def maintenance_sensor_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reading statistics split by the maintenance flag."""
    return A.maintenance_sensor_profile(_diag(spark, root))


def factory_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per factory: reading averages, rows and distinct machines."""
    return A.factory_performance(_diag(spark, root))


def failure_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts by code, factory and machine family."""
    return A.failure_patterns(_diag(spark, root))


def hourly_sensor_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and clock hour: counts, reading averages and errors."""
    return A.hourly_sensor_trends(_diag(spark, root))


def daily_status_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Rows per record day, factory and status."""
    return A.daily_status_by_location(_diag(spark, root))


def sensor_stats_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Reading averages per factory and family, per factory, and overall."""
    return A.sensor_stats_rollup(_diag(spark, root))


def top_machines_by_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """The ten machines with the highest error share among those with 100 rows."""
    return A.top_machines_by_error_rate(_diag(spark, root), 100, 10)


def machine_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: first and last report, rows and factories."""
    return A.machine_first_last_seen(_diag(spark, root))


def error_code_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts per code with one column per factory."""
    return A.error_code_pivot(_diag(spark, root))


def telemetry_report(spark: SparkSession, root: str) -> DataFrame:
    """The fleet report as one long table of section, key, metric and value."""
    return A.telemetry_report(_diag(spark, root))


def machine_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Machines seen in several factories, with rows and share per factory."""
    return A.machine_location_conflicts(_diag(spark, root))


def temperature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures in ten-degree buckets per factory."""
    return A.temperature_histogram(_diag(spark, root))


def reading_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: correlation of temperature with vibration and with power."""
    return A.reading_correlations(_diag(spark, root))


def daily_error_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily error rate per factory with its trailing seven-day rate."""
    return A.daily_error_rate_trend(_diag(spark, root))


# ---- validation of landing lines ---------------------------------------------

def validate_classify(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per landing line: valid, invalid_json or validation_error."""
    return V.classify(_landing(spark, root))


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    """Required fields absent or null in landing objects."""
    return V.rule_failures(_landing(spark, root), "required")


def validate_types(spark: SparkSession, root: str) -> DataFrame:
    """Present values whose JSON type cannot be read as the field's type."""
    return V.rule_failures(_landing(spark, root), "type")


def validate_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Whether each present timestamp is a date-time, and its UTC value."""
    return V.timestamp_report(_landing(spark, root))


def validate_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside their inclusive ranges."""
    return V.rule_failures(_landing(spark, root), "range")


def validate_patterns(spark: SparkSession, root: str) -> DataFrame:
    """String fields that break their whole-string patterns."""
    return V.rule_failures(_landing(spark, root), "pattern")


def validate_cross_field(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose error code contradicts their status."""
    return V.rule_failures(_landing(spark, root), "cross_field")


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected landing line with each failing field and rule."""
    return V.failures(_landing(spark, root))


def ingest_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: valid, rejected and blank lines, and whether it is stored."""
    return V.file_summary(_landing(spark, root))


def validate_fail_fast(spark: SparkSession, root: str) -> DataFrame:
    """The strict check's report: each file's first rejected line.

    :func:`fleetlens.operators.validation.fail_fast` is the form that fails
    the job when the report is not empty.
    """
    return V.first_rejects(_landing(spark, root))


# ---- machine histories -------------------------------------------------------

def error_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: maximal runs of consecutive error instants."""
    return E.error_episodes(_diag(spark, root))


def mean_time_between_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: failure episodes and the mean time between their starts."""
    return E.mean_time_between_failures(_diag(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status changes between consecutive instants."""
    return E.status_transitions(_diag(spark, root))


def maintenance_flag_changes(spark: SparkSession, root: str) -> DataFrame:
    """Instants when a machine's maintenance flag turned on."""
    return E.maintenance_flag_changes(_diag(spark, root))


def machine_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences of more than six hours between a machine's reports."""
    return E.machine_reporting_gaps(_diag(spark, root), 6.0)


def rolling_temperature_average(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and instant: trailing one-hour average temperature."""
    return E.rolling_temperature_average(_diag(spark, root))


def maintenance_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Machines due for maintenance now, and since when."""
    return E.maintenance_backlog(_diag(spark, root))


# ---- distributions and sketches ------------------------------------------------

def sensor_zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rows more than three deviations from their machine's mean temperature."""
    return ST.sensor_zscore_anomalies(_diag(spark, root), 3.0)


def exact_sensor_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: exact median and 95th percentile of each reading."""
    return ST.exact_sensor_percentiles(_diag(spark, root))


def approx_sensor_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: sketched median and 95th percentile temperature."""
    return ST.approx_sensor_percentiles(_diag(spark, root))


def approx_distinct_machines(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct machines per factory and day."""
    return ST.approx_distinct_machines(_diag(spark, root))


def approx_top_error_codes(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent failure codes from a bounded-memory sketch."""
    return ST.approx_top_error_codes(_diag(spark, root), 5)


# ---- warehouse data quality ----------------------------------------------------

def duplicate_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch: rows, distinct rows, repeats and most copies."""
    return Q.duplicate_batch_audit(_diag(spark, root))


def warehouse_conformance_audit(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows breaking each field rule."""
    return Q.warehouse_conformance_audit(_diag(spark, root))


def null_reading_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch: rows with missing values."""
    return Q.null_reading_audit(_diag(spark, root))


# ---- landing-zone reports --------------------------------------------------------

def gateway_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway: files, lines, rejected and blank lines, reject share."""
    return L.gateway_quality(_landing(spark, root))


def retransmit_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines without their immediate exact repeats."""
    return L.retransmit_collapse(_landing(spark, root))


def data_quality_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landing lines and files per field and rule."""
    return L.data_quality_rule_counts(_landing(spark, root))


def ingestion_metrics_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: files and lines landed, accepted, rejected, blank; failed files."""
    return L.ingestion_metrics_per_batch(_landing(spark, root))


def duplicate_file_detection(spark: SparkSession, root: str) -> DataFrame:
    """Landing files whose whole content repeats another file's."""
    return L.duplicate_file_detection(_landing(spark, root))


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records that landed more than a day after their time."""
    return L.late_record_report(_landing(spark, root), 24.0)


def file_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: record-time span and delay to landing."""
    return L.file_landing_lag(_landing(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Every key and JSON type seen in landing objects."""
    return L.schema_drift_report(_landing(spark, root))


def raw_vs_warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per record day: accepted landing records against warehouse rows."""
    return L.raw_vs_warehouse_reconciliation(_landing(spark, root), _diag(spark, root))


def processed_zone_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per machine performance from the legacy processed zone."""
    return L.processed_zone_performance(tables.etl_output(spark, root))


# ---- jobs that write: pipeline stages, sinks and tables -------------------------

def split_valid(spark: SparkSession, root: str) -> DataFrame:
    """Stores accepted and rejected landing lines apart and returns both."""
    return P.split_and_store(_landing(spark, root), fresh_path(spark, "split"))


def ingest_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """One ingest run: raw zone, quarantine and file summary; returns the stored lines."""
    work = fresh_path(spark, "ingest")
    result = P.ingest_batch(_landing(spark, root), f"{work}/raw", INGEST_BATCH_ID, f"{work}/work")
    return result.stored


def sink_raw_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Writes a batch's accepted lines as raw text and reads it back."""
    raw = f"{fresh_path(spark, 'raw-zone')}/raw"
    accepted = V.judged_lines(_landing(spark, root)).filter(F.col("verdict") == "valid")
    P.write_raw_zone(accepted, raw, INGEST_BATCH_ID)
    return P.read_raw_zone(spark, raw, INGEST_BATCH_ID)


def etl_raw_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Accepted landing lines as typed Parquet records."""
    return P.etl_landing_to_parquet(_landing(spark, root), fresh_path(spark, "processed"))


def load_diagnostics_table(spark: SparkSession, root: str) -> DataFrame:
    """Loads the legacy processed zone into a new warehouse table by column name."""
    location = fresh_path(spark, "warehouse")
    table = "diagnostics_" + location.rsplit("-", 1)[-1]
    report = P.load_legacy(tables.etl_output(spark, root), table, location, INGEST_BATCH_ID)
    print(report.text())
    return report.rows


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Stores the rejected landing lines and judges them anew, error lines no longer needing a code."""
    stored = QR.store_rejected(_landing(spark, root), fresh_path(spark, "quarantine"))
    return QR.replay(stored, S.Rules(error_needs_code=False))


def warehouse_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Builds a new warehouse table from the whole landing zone, a batch per landing day."""
    location = fresh_path(spark, "backfill")
    table = "backfilled_" + location.rsplit("-", 1)[-1]
    P.create_warehouse_table(spark, table, f"{location}/warehouse")
    report = B.backfill(_landing(spark, root), table, f"{location}/store")
    print(report.text())
    return report.rows


def legacy_zone_migration(spark: SparkSession, root: str) -> DataFrame:
    """Moves the legacy processed zone into a new warehouse table, without reruns' copies and bad records."""
    location = fresh_path(spark, "migration")
    table = "migrated_" + location.rsplit("-", 1)[-1]
    P.create_warehouse_table(spark, table, f"{location}/warehouse")
    records, report = MG.migrate(tables.etl_output(spark, root), table, f"{location}/records", INGEST_BATCH_ID)
    print(report.text())
    return records


def daily_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Builds the daily summary per machine from the earlier batches and refreshes it with the later ones."""
    store = fresh_path(spark, "daily-summary")
    early = F.col("batch_id") < SUMMARY_BUILT_BEFORE
    SM.refresh(_diag(spark, root).filter(early), store)
    return SM.refresh(_diag(spark, root).filter(~early), store)


def sink_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Writes the warehouse table as Parquet and reads it back."""
    return K.write_parquet(_diag(spark, root), fresh_path(spark, "sink"), "overwrite")


def table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Replaces and caches a catalog snapshot of the warehouse table."""
    return K.snapshot_table(_diag(spark, root), "telemetry_snapshot", fresh_path(spark, "snapshot"))


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes the dashboard snapshot and returns its top five failure codes."""
    return K.dashboard_top_failures(_diag(spark, root), "dashboard_snapshot", fresh_path(spark, "dashboard"), 5)


def sql_view(spark: SparkSession, root: str) -> DataFrame:
    """Registers the warehouse views and runs the status query in SQL."""
    return K.status_via_sql(_diag(spark, root))


def partitioned_day_export(spark: SparkSession, root: str) -> DataFrame:
    """Exports the warehouse table by record day and factory and reads it back."""
    return K.export_by_day(_diag(spark, root), fresh_path(spark, "by-day"))


def dedupe_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Stores the warehouse table without exact duplicate rows."""
    return K.write_deduplicated(_diag(spark, root), fresh_path(spark, "deduplicated"))


# ---- learning ------------------------------------------------------------------

def maintenance_due_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Trains the maintenance-flag classifier and reports held-out AUC and accuracy."""
    ev = M.train_maintenance_classifier(_diag(spark, root), fresh_path(spark, "maintenance-model"))
    return M.evaluation_report(ev)


def failure_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for each machine whether it will be in error at its next report."""
    diag = _diag(spark, root)
    return M.forecast_failures(diag, M.train_failure_forecast(diag, fresh_path(spark, "failure-model")).model)


def machine_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters machines by standardised average readings."""
    return M.machine_profile_clusters(_diag(spark, root))


# ---- further fleet reports -----------------------------------------------------------

def machine_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: load, errors, episodes, MTBF, latest state, maintenance and anomalies."""
    return E.machine_health_scorecard(_diag(spark, root))


def gateway_lag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and landing day: files and landing delays."""
    return L.gateway_lag_trend(_landing(spark, root))


# ---- machine history and availability ----------------------------------------------------

def diagnostics_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Stores every warehouse row with its machine's recent history and returns the stored rows."""
    return K.write_parquet(H.diagnostics_enrichment(_diag(spark, root)), fresh_path(spark, "enriched"))


def failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Per hour left until a failure: how far readings lie from the machines' normal level."""
    return H.failure_precursors(_diag(spark, root))


def weekly_sensor_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and ISO week: average readings and their change since the week before."""
    return H.weekly_sensor_drift(_diag(spark, root))


def machine_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and day: known hours, hours in error and availability."""
    return AV.machine_daily_availability(_diag(spark, root))


def concurrent_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per factory and day: the most machines in error at one moment, and when."""
    return AV.concurrent_failures(_diag(spark, root))


def factory_energy_use(spark: SparkSession, root: str) -> DataFrame:
    """Per factory and day: energy used, and the part of it used in error."""
    return AV.factory_energy_use(_diag(spark, root))


def failure_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per machine family: how likely a recovered machine is to run a given time."""
    return AV.failure_survival(_diag(spark, root))
