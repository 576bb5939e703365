"""Intake of raw exports: kept and superseded submissions, repeats, rosters and merges.

Rows equal in ``submission_uuid`` are byte-for-byte copies (a double export),
so a submission is identified by its uuid and its copies are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.operators.dedup import SUBMITTED, UUID, latest_per_key
from fieldtab.operators.joins import join_on_keys
from fieldtab.operators.sequences import versions_in_order
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import BucketedTable, write_table

# Columns that differ between any two submissions and are not answers.
SUBMISSION_COLUMNS = [UUID, SUBMITTED, "interview_start", "interview_end"]


def kept_uuid(subs: DataFrame, key: str) -> DataFrame:
    """Per key, the uuid of its kept submission: greatest (submitted_at, uuid).

    A max aggregate combines map-side, so even a key that many submissions
    share (a default id typed by hand) is reduced before the shuffle.
    """
    return subs.groupBy(key).agg(F.max(F.struct(SUBMITTED, UUID))[UUID].alias("_kept_uuid"))


def submission_status(raw: DataFrame, key: str) -> DataFrame:
    """One row per submission with ``copies``, ``is_kept`` and ``status``.

    Copies are merged by a partial aggregate on the uuid; the kept uuid of
    each respondent is another partial aggregate, joined back by key (a
    one-row-per-key side, so a hot key is split by the adaptive skew join
    rather than windowed in one task).
    """
    subs = raw.groupBy(UUID).agg(*[F.first(c).alias(c) for c in raw.columns if c != UUID],
                                 F.count(F.lit(1)).alias("copies"))
    out = join_on_keys(subs, kept_uuid(subs, key), [key], "left")
    return (out.withColumn("is_kept", F.col(UUID) == F.col("_kept_uuid")).drop("_kept_uuid")
            .withColumn("status", F.when(F.col("is_kept"), "kept").otherwise("superseded")))


def flag_known_ea(df: DataFrame, frame: DataFrame) -> DataFrame:
    """Add ``ea_known``: the eaid equals a sampling-frame eaid exactly."""
    known = frame.select("eaid").distinct().withColumn("ea_known", F.lit(True))
    return join_on_keys(df, known, ["eaid"], "left").fillna({"ea_known": False})


def _intake(spark: SparkSession, data_dir: str, spec: SurveySpec) -> DataFrame:
    raw = read_export(spark, data_dir, spec.table)
    status = flag_known_ea(submission_status(raw, spec.key),
                           read_export(spark, data_dir, "enum_areas"))
    root = run_path(spark, f"{spec.table}_intake")
    status = write_table(status, f"{root}/submissions")
    kept = status.where(F.col("is_kept")).drop("is_kept", "status", "copies")
    write_table(kept.drop("ea_known"), f"{root}/clean")
    write_table(kept.where(~F.col("ea_known")), f"{root}/quarantine")
    return status.select(UUID, spec.key, SUBMITTED, "status", "ea_known",
                         F.col("copies").cast("long"))


def household_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark household submissions kept or superseded, check EAs, write clean and quarantine tables."""
    return _intake(spark, data_dir, HOUSEHOLD)


def enterprise_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark enterprise submissions kept or superseded, check EAs, write clean and quarantine tables."""
    return _intake(spark, data_dir, ENTERPRISE)


def parent_status(households: DataFrame) -> DataFrame:
    """One row per household submission uuid with whether it is its household's kept one."""
    subs = households.select("hhid", UUID, SUBMITTED).dropDuplicates([UUID])
    out = join_on_keys(subs, kept_uuid(subs, "hhid"), ["hhid"], "left")
    return out.select(F.col(UUID).alias("parent_uuid"),
                      (F.col(UUID) == F.col("_kept_uuid")).alias("_parent_kept"))


def roster_status(roster: DataFrame, households: DataFrame) -> DataFrame:
    """Roster rows once per (parent_uuid, row_index) with copies and kept/superseded/orphan status.

    The rows are hash-partitioned by parent_uuid once; that partitioning
    serves both the count of copies and the join with the parents' status.
    """
    counted = roster.repartition("parent_uuid").groupBy("parent_uuid", "row_index").agg(
        *[F.first(c).alias(c) for c in roster.columns if c not in ("parent_uuid", "row_index")],
        F.count(F.lit(1)).alias("copies"))
    joined = join_on_keys(counted, parent_status(households), ["parent_uuid"], "left")
    status = (F.when(F.col("_parent_kept"), "kept")
              .when(F.col("_parent_kept").isNotNull(), "superseded").otherwise("orphan"))
    return joined.withColumn("status", status).drop("_parent_kept")


def _roster_intake(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    status = roster_status(read_export(spark, data_dir, name),
                           read_export(spark, data_dir, "households"))
    root = run_path(spark, f"{name}_intake")
    status = write_table(status, f"{root}/rows")
    write_table(status.where(F.col("status") == "kept").drop("status", "copies"), f"{root}/clean")
    write_table(status.where(F.col("status") == "orphan"), f"{root}/quarantine")
    return status.select("parent_uuid", "row_index", "hhid", "status", "copies")


def stove_roster_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stove roster rows attached to their parent submission: kept, superseded or orphan."""
    return _roster_intake(spark, data_dir, "hh_stoves")


def appliance_roster_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appliance roster rows attached to their parent submission: kept, superseded or orphan."""
    return _roster_intake(spark, data_dir, "hh_appliances")


def merge_latest(stored: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows merged with a batch by key, the greatest (submitted_at, uuid) winning.

    Repeats in the batch count once, and merging a batch again gives the
    same rows, since the winner of a key depends only on the set of rows.
    Copies of a submission share its key, so picking one row per key also
    settles them, without a shuffle by uuid before.
    """
    rows = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
    return latest_per_key(rows, key)


def upsert(table: BucketedTable, batch: DataFrame, batch_id: str | None = None) -> None:
    """Merge a batch into a stored table by its key, rewriting only the buckets that the batch touches."""
    table.merge(batch, lambda stored, rows: merge_latest(stored, rows, table.key), batch_id)


def merge_history(history: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Submission history per key with versions and validity intervals, after a new batch.

    The history keeps every submission; versions are renumbered for keys
    touched by the batch, so any split of the input into batches gives the
    same final rows and a batch loaded twice changes nothing.
    """
    subs = batch.select(key, UUID, F.col(SUBMITTED).alias("valid_from")).dropDuplicates([UUID])
    if history is not None:
        subs = history.select(key, UUID, "valid_from").unionByName(subs).dropDuplicates([UUID])
    numbered = versions_in_order(subs, key, "valid_from", UUID)
    return numbered.select(key, UUID, "version", "valid_from",
                           F.col("next_value").alias("valid_to"),
                           F.col("next_value").isNull().alias("current"))


def on_time(spark: SparkSession, data_dir: str) -> F.Column:
    """Whether a submission had arrived by the end of the last interview of either survey."""
    ends = [read_export(spark, data_dir, spec.table).agg(F.max("interview_end")).first()[0] for spec in (HOUSEHOLD, ENTERPRISE)]
    return F.coalesce(F.col(SUBMITTED) <= F.lit(max((str(e) for e in ends if e), default=None)).cast("timestamp_ntz"), F.lit(True))


def household_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every household's submissions with validity intervals: those of the fieldwork, then the late ones merged in."""
    table = BucketedTable(spark, run_path(spark, "household_history"), "hhid")
    submissions, early = read_export(spark, data_dir, "households"), on_time(spark, data_dir)
    for batch in (submissions.where(early), submissions.where(~early)):
        table.merge(batch, lambda stored, rows: merge_history(stored, rows, "hhid"))
    return table.current()


def changed_answers(raw: DataFrame, key: str) -> DataFrame:
    """Per respondent with two or more submissions: count, first and kept uuid, changed columns.

    First and kept rows come from ``min_by`` / ``max_by`` aggregates, which
    combine map-side; the changed columns are listed in name order, a
    missing value differing from any value.
    """
    answers = sorted(c for c in raw.columns if c not in (*SUBMISSION_COLUMNS, key))
    order = F.struct(F.col(SUBMITTED), F.col(UUID))
    row = F.struct(F.col(UUID), *[F.col(c) for c in answers])
    subs = raw.dropDuplicates([UUID])
    per_key = subs.groupBy(key).agg(F.count(F.lit(1)).alias("submissions"),
                                    F.min_by(row, order).alias("_first"),
                                    F.max_by(row, order).alias("_kept"))
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_kept.{c}")), F.lit(c)) for c in answers]))
    return (per_key.where(F.col("submissions") >= 2)
            .select(key, "submissions", F.col(f"_first.{UUID}").alias("first_uuid"),
                    F.col(f"_kept.{UUID}").alias("kept_uuid"), diffs.alias("changed")))



def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For households submitted more than once, which answers changed in the latest submission."""
    return changed_answers(read_export(spark, data_dir, "households"), "hhid")
