"""Fieldwork monitoring from the submission streams: daily progress and enumerator sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.operators.dedup import SUBMITTED, UUID
from fieldtab.operators.joins import join_on_keys
from fieldtab.operators.sequences import gap_sessions
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.session import run_path
from fieldtab.sources.sinks import BucketedTable, VersionedTable
from fieldtab.streaming.sources import batch_key, export_glob, read_export_stream

LATE_AFTER_SECONDS = 14 * 86_400
SESSION_GAP = "INTERVAL 2 HOURS"
DAY_KEYS = ["survey", "zone", "interview_date"]


def submissions_stream(spark: SparkSession, sources: dict[str, str],
                       files_per_trigger: int | None = None) -> DataFrame:
    """Both surveys' submission streams in one shape: survey, id, uuid, zone, times, enumerator."""
    parts = []
    for spec in (HOUSEHOLD, ENTERPRISE):
        s = read_export_stream(spark, sources[spec.table], spec.table, files_per_trigger)
        parts.append(s.select(F.lit(spec.title).alias("survey"),
                              F.col(spec.key).alias("respondent_id"), UUID, "zone", "enumerator",
                              "interview_start", "interview_end", SUBMITTED))
    return parts[0].unionByName(parts[1])


def _publish_complete(table: VersionedTable, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_key(table.spark, checkpoint, batch_id))
    return write


def start_progress(spark: SparkSession, sources: dict[str, str], root: str,
                   files_per_trigger: int | None = None) -> list:
    """Start the two counting streams of the daily progress table.

    Submissions and late uploads are counted after deduplicating uuids;
    respondents after deduplicating (survey, zone, day, respondent). Both
    aggregates are small (survey x zone x day), so each trigger publishes
    the complete table. Deduplication keeps no watermark: a late row is
    always counted, never dropped.
    """
    subs = submissions_stream(spark, sources, files_per_trigger).withColumn(
        "interview_date", F.to_date("interview_start"))
    late = (F.timestamp_diff("MICROSECOND", F.col("interview_end"), F.col(SUBMITTED))
            > LATE_AFTER_SECONDS * 1_000_000).cast("long")
    counts = (subs.dropDuplicates(["survey", UUID]).groupBy(*DAY_KEYS)
              .agg(F.count(F.lit(1)).alias("submissions"), F.sum(late).alias("late")))
    people = (subs.dropDuplicates([*DAY_KEYS, "respondent_id"]).groupBy(*DAY_KEYS)
              .agg(F.count(F.lit(1)).alias("respondents")))
    queries = []
    for name, agg in (("submissions", counts), ("respondents", people)):
        table = VersionedTable(spark, f"{root}/{name}")
        queries.append(agg.writeStream.outputMode("complete")
                       .foreachBatch(_publish_complete(table, f"{root}/checkpoint_{name}"))
                       .option("checkpointLocation", f"{root}/checkpoint_{name}")
                       .trigger(availableNow=True).start())
    return queries


def progress_table(spark: SparkSession, root: str) -> DataFrame:
    """The running counts per survey, zone and interview day, from the published tables."""
    counts = VersionedTable(spark, f"{root}/submissions").current()
    people = VersionedTable(spark, f"{root}/respondents").current()
    out = join_on_keys(counts, people, DAY_KEYS, "full")
    return out.select(*DAY_KEYS, "submissions", "respondents", "late")


def fieldwork_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions, respondents and late uploads per survey, zone and interview day, streamed."""
    root = run_path(spark, "fieldwork_progress")
    sources = {name: export_glob(data_dir, name) for name in ("households", "enterprises")}
    for q in start_progress(spark, sources, root):
        q.awaitTermination()
    return progress_table(spark, root)


def start_interview_log(spark: SparkSession, sources: dict[str, str], table_root: str,
                        checkpoint: str, files_per_trigger: int | None = None):
    """Stream distinct interviews of both surveys into a stored interview table.

    Repeats are dropped when a micro-batch is merged with the stored
    interviews, so the stream itself keeps no growing deduplication state.
    """
    table = BucketedTable(spark, table_root, UUID)
    stream = (submissions_stream(spark, sources, files_per_trigger)
              .select("survey", UUID, "enumerator", "interview_start", "interview_end"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, lambda stored, rows: (rows if stored is None else stored.unionByName(rows)).dropDuplicates(["survey", UUID]),
                    batch_key(spark, checkpoint, batch_id))

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def sessions_table(interviews: DataFrame, partitions: int | None = None) -> DataFrame:
    """Work sessions per enumerator from interview times.

    In start order (ties by uuid), an interview opens a new session when it
    starts more than two hours after the latest end seen so far; since
    earlier sessions ended before the current one began, the running
    maximum over all earlier interviews equals the current session's. The
    sessions come from ``gap_sessions``, so an enumerator with a large share
    of all interviews is spread over several tasks.
    """
    sessions = gap_sessions(
        interviews, "enumerator", "interview_start", "interview_end", SESSION_GAP, UUID,
        sums={"households": (F.col("survey") == HOUSEHOLD.title).cast("long"),
              "enterprises": (F.col("survey") == ENTERPRISE.title).cast("long")},
        partitions=partitions)
    return sessions.select("enumerator", "session_start", "session_end",
                           F.col("events").alias("interviews"), "households", "enterprises")


def enumerator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enumerator's work sessions, built from the streamed interviews of both surveys."""
    root = run_path(spark, "enumerator_sessions")
    sources = {name: export_glob(data_dir, name) for name in ("households", "enterprises")}
    start_interview_log(spark, sources, f"{root}/interviews", f"{root}/checkpoint").awaitTermination()
    return sessions_table(BucketedTable(spark, f"{root}/interviews", UUID).current())
