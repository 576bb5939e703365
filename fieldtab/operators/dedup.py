"""Keeping the current submission of each respondent.

A respondent may be submitted several times (a double export repeats a row
byte for byte; a resubmission has a new uuid, a later ``submitted_at`` and
changed answers). The kept row of a key is the one with the latest
``submitted_at``, ties broken by the greatest ``submission_uuid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBMITTED = "submitted_at"
UUID = "submission_uuid"


def submission_order(key: str, latest_first: bool = True):
    """Window over one key's submissions, newest first (or oldest first)."""
    if latest_first:
        order = [F.col(SUBMITTED).desc(), F.col(UUID).desc()]
    else:
        order = [F.col(SUBMITTED).asc(), F.col(UUID).asc()]
    return Window.partitionBy(key).orderBy(*order)


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: its latest submission.

    ``row_number() == 1`` is planned as a partial top-1 before the shuffle
    and a final top-1 after it, so repeats are dropped map-side and only
    the needed columns are moved.
    """
    return (df.withColumn("_pick", F.row_number().over(submission_order(key)))
            .where(F.col("_pick") == 1).drop("_pick"))


def mark_kept(df: DataFrame, key: str) -> DataFrame:
    """Add ``is_kept``: true for the latest submission of each key, on one row per uuid."""
    return df.withColumn("is_kept", F.row_number().over(submission_order(key)) == 1)


def submission_copies(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``submission_uuid`` with ``copies``: how many identical rows it had.

    Rows equal in ``submission_uuid`` are copies, so any one of them stands
    for the submission. The count is a partial aggregate, so repeats are
    merged before the shuffle.
    """
    others = [c for c in columns if c != UUID]
    return df.groupBy(UUID).agg(*[F.first(c).alias(c) for c in others],
                                F.count(F.lit(1)).alias("copies"))


def distinct_children(rows: DataFrame, parent_key: str, child_keys: list[str]) -> DataFrame:
    """Child rows (a roster) once per (parent key, child keys), hash-partitioned by the parent.

    Rows equal in these keys are copies. Partitioning on the parent key
    alone serves both the deduplication and a following join or grouping
    on the parent key, so the rows are shuffled once instead of twice.
    """
    return rows.repartition(parent_key).dropDuplicates([parent_key, *child_keys])
