"""Current respondent tables fed by a stream of submissions, surviving stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.operators.dedup import SUBMITTED, UUID
from fieldtab.plans.intake import upsert
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.sinks import BucketedTable
from fieldtab.streaming.sources import batch_key, export_glob, read_export_stream

CURRENT_COLUMNS = [UUID, SUBMITTED, "zone", "eaid"]


def start_current_table(spark: SparkSession, source: str, spec: SurveySpec, table_root: str,
                        checkpoint: str, files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start a stream keeping one row per respondent: its latest submission.

    Each micro-batch is merged into the stored table under its batch id,
    so a batch replayed after a restart finds its commit and changes
    nothing. Repeated submission uuids are dropped inside the merge: a uuid
    seen before only repeats a row already competing for its key, so the
    stream keeps no deduplication state that would grow with every
    submission. Late submissions still replace older ones because the merge
    compares (submitted_at, uuid).
    """
    table = BucketedTable(spark, table_root, spec.key)
    columns = [spec.key, *CURRENT_COLUMNS]
    stream = read_export_stream(spark, source, spec.table, files_per_trigger).select(*columns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch, batch_key(spark, checkpoint, batch_id))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, table_root: str, spec: SurveySpec) -> DataFrame:
    """A current respondent table as of its last merge."""
    current = BucketedTable(spark, table_root, spec.key).current()
    if current is None:
        return spark.createDataFrame([], f"{spec.key} bigint, submission_uuid string, "
                                         "submitted_at timestamp_ntz, zone string, eaid string")
    return current.select(spec.key, *CURRENT_COLUMNS)


def _stream_ingest(spark: SparkSession, data_dir: str, spec: SurveySpec) -> DataFrame:
    root = run_path(spark, f"{spec.table}_stream")
    query = start_current_table(spark, export_glob(data_dir, spec.table), spec,
                                f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return current_table(spark, f"{root}/table", spec)


def household_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream household submissions into the current household table."""
    return _stream_ingest(spark, data_dir, HOUSEHOLD)


def enterprise_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream enterprise submissions into the current enterprise table."""
    return _stream_ingest(spark, data_dir, ENTERPRISE)


def keep_current_rows(rows: DataFrame, households: DataFrame) -> DataFrame:
    """Roster rows whose parent is the current submission of its household."""
    parents = households.select(F.col(UUID).alias("parent_uuid"), F.col("hhid").alias("_hhid"))
    return rows.join(parents, "parent_uuid", "inner").drop("hhid").withColumnRenamed("_hhid", "hhid")
