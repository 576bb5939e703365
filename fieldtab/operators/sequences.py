"""Ordered sequences per key without putting one key's rows in one task.

A plain window per key holds all rows of a key in one task, and one key may
hold a large share of all rows (an enumerator at a hot EA, an id typed as a
default). Here rows are range-partitioned on (key, order), so a large key
spans several consecutive ranges. What a range needs from the key's earlier
ranges (a row count, the latest end, the first value of the next range) comes
from a small table with one row per key and range; windows then run only
inside one range or over that small table.

- ``versions_in_order``: the position of each row in its key's order and the
  next row's value (version numbers and validity intervals).
- ``gap_sessions``: in start order, an event opens a new session when it
  starts more than ``gap`` after the latest end seen so far. Each range
  numbers its own sessions and emits one fragment per local session;
  fragments are renumbered with per-range offsets and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtab.operators.joins import join_on_keys


def _ranged(df: DataFrame, key: str, order: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on (key, *order) with their range number ``_part``, checkpointed.

    The ranges come from a sample, so two evaluations could cut differently;
    the eager checkpoint to the session's checkpoint folder fixes each row's
    range for every later use and recomputation.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(parts, key, *order)
            .withColumn("_part", F.spark_partition_id()).checkpoint())


def versions_in_order(df: DataFrame, key: str, value: str, tiebreak: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``version`` (1, 2, ... in (value, tiebreak) order per key) and ``next_value``.

    ``next_value`` is the next row's ``value`` in the key's order, missing on
    the key's last row.
    """
    ranged = _ranged(df, key, [value, tiebreak], partitions)
    earlier = Window.partitionBy(key).orderBy("_part")
    per_part = ranged.groupBy(key, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(value, tiebreak))[value].alias("_first"))
    offsets = per_part.select(
        key, "_part",
        F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead("_first").over(earlier).alias("_next_first"))
    order = Window.partitionBy(key, "_part").orderBy(value, tiebreak)
    local = (ranged.withColumn("_rn", F.row_number().over(order))
             .withColumn("_next", F.lead(value).over(order))
             .withColumn("_last", F.lead(F.lit(1)).over(order).isNull()))
    out = join_on_keys(local, offsets, [key, "_part"], "inner")
    following = F.when(F.col("_last"), F.col("_next_first")).otherwise(F.col("_next"))
    return out.select(*df.columns, (F.col("_offset") + F.col("_rn")).cast("int").alias("version"),
                      following.alias("next_value"))


def gap_sessions(df: DataFrame, key: str, start: str, end: str, gap: str, tiebreak: str,
                 sums: dict[str, Column] | None = None, partitions: int | None = None
                 ) -> DataFrame:
    """Sessions per ``key``: ``session`` (from 1), first start, greatest end, events, sums.

    ``gap`` is a SQL interval (``"INTERVAL 2 HOURS"``); ``tiebreak`` orders
    events with equal starts; ``sums`` are per-event measures added up per
    session. Returns ``(key, session, session_start, session_end, events,
    *sums)``. Runs one eager job that checkpoints the range-partitioned events.
    """
    sums = sums or {}
    rows = df.select(key, start, end, tiebreak, *[c.alias(n) for n, c in sums.items()])
    ranged = _ranged(rows, key, [start, tiebreak], partitions)

    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(key, "_part").agg(F.max(end).alias("_part_end"))
    carry = ends.select(key, "_part", F.max("_part_end").over(earlier).alias("_carry"))

    order = Window.partitionBy(key, "_part").orderBy(start, tiebreak)
    seen = F.greatest(F.col("_carry"),
                      F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = (seen.isNull() | (F.col(start) > seen + F.expr(gap))).cast("int")
    local = (join_on_keys(ranged, carry, [key, "_part"], "inner")
             .withColumn("_opens", opens)
             .withColumn("_local", F.sum("_opens").over(
                 order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    fragments = local.groupBy(key, "_part", "_local").agg(
        F.min(start).alias("_start"), F.max(end).alias("_end"),
        F.count(F.lit(1)).alias("_events"), *[F.sum(n).alias(n) for n in sums])

    opened = fragments.groupBy(key, "_part").agg(F.max("_local").alias("_opened"))
    offsets = opened.select(key, "_part",
                            F.coalesce(F.sum("_opened").over(earlier), F.lit(0)).alias("_offset"))
    numbered = join_on_keys(fragments, offsets, [key, "_part"], "inner").withColumn(
        "session", (F.col("_offset") + F.col("_local")).cast("long"))
    return numbered.groupBy(key, "session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"), *[F.sum(n).alias(n) for n in sums])
