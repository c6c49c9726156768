"""Move the legacy processed zone into the warehouse table, cleaned of reruns and of bad records.

The legacy ETL appended its output again on every rerun and stored whatever it had
coerced.  Here equal records become one, with the number of copies it stands for, and
records that break a record rule are set aside instead of loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import quality as Q
from fleetlens.plans import pipeline as P
from fleetlens.plans.quarantine import reasons
from fleetlens.sources.tables import stored_at


def distinct_records(etl: DataFrame) -> DataFrame:
    """One row per different record of the legacy zone, with its ``copies`` and the ``reasons`` against it.

    Rows are compared after conversion, so an instant written in two ways does not
    separate them.  Copies are counted before the shuffle, however many there are.
    """
    records = P.conform_legacy(etl, "").groupBy(*S.RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return records.withColumn("reasons", reasons(Q.broken_rules()))


def migrate(etl: DataFrame, table: str, store: str, batch_id: str) -> tuple[DataFrame, P.LoadReport]:
    """Load the records without fault into ``table`` as batch ``batch_id``; keep all, judged, in ``store``.

    ``store`` holds the migrated records under ``quarantined=false`` and the others,
    with their reasons, under ``quarantined=true``.  Running it again replaces both the
    stored records and the batch.  Returns the judged records and the report of the load.
    """
    judged = distinct_records(etl).withColumn("quarantined", F.size("reasons") > 0)
    stored = stored_at(judged, store, "quarantined")
    P.replace_batch(stored.filter(~F.col("quarantined")), table, batch_id)
    loaded = etl.sparkSession.table(table).filter(F.col("batch_id") == batch_id)
    return stored.drop("quarantined"), P.load_report(loaded)
