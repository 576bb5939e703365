"""Cooking stoves: usage shares, the top two stoves of each household, and the stove report.

Every window here is partitioned by household, so groups are a handful of
roster rows however the households are spread over EAs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtab.functions.numeric import format_percent
from fieldtab.functions.text import contains_pattern, replace_first
from fieldtab.operators.categories import relabel_levels, report_sections
from fieldtab.operators.dedup import distinct_children
from fieldtab.operators.joins import attach_parent
from fieldtab.operators.reshape import pivot
from fieldtab.operators.stats import count_share, group_count, label_group_max, measure_share, top_k_per_group
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import HOUSEHOLD, STOVE_DISPLAY
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_report_table


def stove_name(raw) -> F.Column:
    """Any kerosene stove ('Kero' in the name, case-sensitive) becomes 'Kerosene'."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.when(contains_pattern(col, "Kero"), F.lit("Kerosene")).otherwise(col)


def used_stoves(roster: DataFrame, hh: DataFrame) -> DataFrame:
    """Owned stove rows of kept submissions with the household's zone and usage share.

    ``prop`` is the row's minutes over the household's total of known
    minutes; missing when the minutes are missing or the total is 0.
    """
    rows = distinct_children(roster, "parent_uuid", ["row_index"]).where(F.col("q502_1") > 0)
    rows = attach_parent(rows.drop("hhid"), hh, "parent_uuid", "submission_uuid", ["hhid", "zone"])
    return measure_share(rows, ["hhid"], "q502_2").select(
        "hhid", "row_index", "zone", stove_name("q502").alias("stove"), "prop")


def top_two(stoves: DataFrame) -> DataFrame:
    """Each household's two stoves of highest share (missing last, ties by row), typed Pri/Sec.

    A row is ``Pri`` when its share equals the kept rows' maximum; the
    maximum is missing when any kept share is, and then both rows are ``Sec``.
    """
    top = top_k_per_group(stoves, ["hhid"],
                          [F.col("prop").desc_nulls_last(), F.col("row_index").asc()], 2)
    return label_group_max(top, ["hhid"], "prop", "type", "Pri", "Sec")


def rank_counts(typed: DataFrame) -> DataFrame:
    """Rows per zone, type and stove, with a 'None' row (no zone) for each missing type.

    Whether a household has a Pri or a Sec row is a window over its own rows
    (the partitioning ``top_two`` already made), so the padding rows come
    from the same pass instead of a second read of the roster.
    """
    per_hh = Window.partitionBy("hhid")
    first = F.row_number().over(per_hh.orderBy("row_index")) == 1
    has_pri = F.max((F.col("type") == "Pri").cast("int")).over(per_hh) == 1
    has_sec = F.max((F.col("type") == "Sec").cast("int")).over(per_hh) == 1
    pad = lambda t: F.struct(F.lit(None).cast("string").alias("zone"), F.lit(t).alias("type"),
                             F.lit("None").alias("stove"))
    flags = typed.select("zone", "type", "stove", first.alias("_first"),
                         has_pri.alias("_has_pri"), has_sec.alias("_has_sec"))
    rows = F.array(F.struct("zone", "type", "stove"),
                   F.when(F.col("_first") & ~F.col("_has_pri"), pad("Pri")),
                   F.when(F.col("_first") & ~F.col("_has_sec"), pad("Sec")))
    padded = (flags.select(F.explode(rows).alias("_r")).where(F.col("_r").isNotNull())
              .select("_r.*"))
    return group_count(padded, ["zone", "type", "stove"])


def stove_report(counts: DataFrame) -> DataFrame:
    """Per zone and shown stove: shares of primary and secondary stoves, one decimal."""
    shares = count_share(counts, ["zone", "type"]).withColumn("share", format_percent("prop", 1))
    cleaned = replace_first("stove", " stove", "")
    display, rank = relabel_levels(cleaned, STOVE_DISPLAY)
    shown = (shares.withColumn("_display", display).withColumn("_rank", rank)
             .where(F.col("_display").isNotNull()))
    wide = pivot(shown, ["zone", "stove", "_display", "_rank"], "type", "share", ["Pri", "Sec"])
    ordered = report_sections(wide, "zone", [F.col("zone").asc_nulls_last(), F.col("_rank"), F.col("stove")])
    return ordered.select("zone", F.col("_display").alias("stove"), F.col("Pri").alias("pri"), F.col("Sec").alias("sec"), "row_order")


def _stoves(spark, data_dir):
    hh = kept(spark, data_dir, HOUSEHOLD).select("submission_uuid", "hhid", "zone")
    return used_stoves(read_export(spark, data_dir, "hh_stoves"), hh)


def stove_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each used stove's share of its household's cooking minutes, with the zone."""
    return _stoves(spark, data_dir)


def top_two_stoves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's two most used stoves, labelled primary or secondary."""
    return top_two(_stoves(spark, data_dir)).select("hhid", "row_index", "stove", "prop", "type")


def stove_rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and secondary stove counts per zone and type, padded for missing types."""
    return rank_counts(top_two(_stoves(spark, data_dir)))


def stove_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stove report: per zone, shares of primary and secondary stoves of each type."""
    table = stove_report(rank_counts(top_two(_stoves(spark, data_dir))))
    written = write_report_table(table, run_path(spark, "stove_ranks"))
    return written.select("zone", "stove", "pri", "sec")


def stove_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stove labels mapped to report categories and their display order."""
    raw = read_export(spark, data_dir, "hh_stoves").select("q502").distinct()
    cleaned = F.when(contains_pattern("q502", "Kero"), F.lit("Kerosene")).otherwise(
        replace_first("q502", " stove", ""))
    out = raw.withColumn("cleaned", cleaned)
    display, rank = relabel_levels("cleaned", STOVE_DISPLAY)
    return out.select("q502", "cleaned", display.alias("display"), rank.alias("display_rank"))


def primary_stove_per_submission(roster: DataFrame) -> DataFrame:
    """Per parent submission: the owned stove with the most known minutes (ties: lowest row).

    One ``max`` over a (minutes, -row_index, stove) struct per uuid: a
    partial aggregate, with no window over roster rows. The stove is shown
    as in the report (kerosene stoves merged, ' stove' dropped).
    """
    rows = (distinct_children(roster, "parent_uuid", ["row_index"])
            .where((F.col("q502_1") > 0) & F.col("q502_2").isNotNull()))
    shown = replace_first(stove_name("q502"), " stove", "")
    best = F.max(F.struct(F.col("q502_2"), (-F.col("row_index")).alias("_row"), shown.alias("stove")))
    return rows.groupBy("parent_uuid").agg(best["stove"].alias("stove"))


def transitions_table(households: DataFrame, roster: DataFrame) -> DataFrame:
    """Per zone: households by primary stove in their first and their kept submission.

    Only households with two or more submissions and a primary stove in
    both count. ``share`` is over those households of the zone (the zone of
    the kept submission).
    """
    subs = households.select("hhid", "submission_uuid", "submitted_at", "zone").dropDuplicates(
        ["submission_uuid"])
    order = F.struct("submitted_at", "submission_uuid")
    per_hh = (subs.groupBy("hhid")
              .agg(F.count(F.lit(1)).alias("_subs"),
                   F.min(order)["submission_uuid"].alias("_first"),
                   F.max(F.struct("submitted_at", "submission_uuid", "zone")).alias("_kept"))
              .where(F.col("_subs") >= 2)
              .select("hhid", "_first", F.col("_kept.submission_uuid").alias("_last"),
                      F.col("_kept.zone").alias("zone")))
    primary = primary_stove_per_submission(roster)
    before = primary.select(F.col("parent_uuid").alias("_first"), F.col("stove").alias("from_stove"))
    after = primary.select(F.col("parent_uuid").alias("_last"), F.col("stove").alias("to_stove"))
    pairs = per_hh.join(before, "_first").join(after, "_last")
    counts = pairs.groupBy("zone", "from_stove", "to_stove").agg(
        F.count(F.lit(1)).alias("households"))
    # One row per zone and stove pair: a small table.
    share = F.col("households") / F.sum("households").over(Window.partitionBy("zone"))
    return counts.select("zone", "from_stove", "to_stove", "households", share.alias("share"))


def stove_fuel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary stove in the first and the kept submission of resubmitted households, per zone."""
    return transitions_table(read_export(spark, data_dir, "households"),
                             read_export(spark, data_dir, "hh_stoves"))
