"""Likert statements: agreement shares, full answer distributions and per-respondent answers.

Respondent rows are unpivoted to (zone, item, code) with a narrow expand
and reduced to counts per code; labels are attached to that small table,
so decoding never touches respondent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.functions.choice import membership
from fieldtab.functions.text import code_text
from fieldtab.operators.joins import decode_labels
from fieldtab.operators.reshape import unpivot
from fieldtab.plans.respondents import kept, with_strata
from fieldtab.plans.specs import AGREE_LABELS, ENTERPRISE, HOUSEHOLD, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_chart_data


def _items_long(resp: DataFrame, ids: list[str], spec: SurveySpec) -> DataFrame:
    renamed = resp.select(*ids, *[F.col(c).alias(item) for c, item in spec.likert_items])
    return unpivot(renamed, ids, [item for _, item in spec.likert_items], "item", "code")


def code_counts(resp: DataFrame, choices: DataFrame, spec: SurveySpec,
                by: list[str]) -> DataFrame:
    """Counts per group, item and answer code, with the code's label and agreement flag."""
    counts = (_items_long(resp, by, spec).groupBy(*by, "item", "code")
              .agg(F.count(F.lit(1)).alias("n")))
    labelled = decode_labels(counts, code_text("code"), choices, spec.likert_survey,
                             "likerttrustlist", "label")
    return labelled.withColumn("agree", membership("label", AGREE_LABELS))


def agreement_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per zone and item with any agreement: the zone's respondents and the share agreeing.

    Unanswered and unknown codes count as not agreeing.
    """
    counts = code_counts(resp, choices, spec, ["zone"])
    out = counts.groupBy("zone", "item").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("agree"), F.col("n")).otherwise(0)).alias("agree"))
    return (out.where(F.col("agree") > 0)
            .select("zone", "item", "n", (F.col("agree") / F.col("n")).alias("prop")))


def household_likert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households per zone agreeing at least somewhat with each energy service statement."""
    table = agreement_table(kept(spark, data_dir, HOUSEHOLD),
                            read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)
    return write_chart_data(table, run_path(spark, "household_likert"), "item")


def enterprise_likert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enterprises per zone agreeing at least somewhat with each supply statement."""
    table = agreement_table(kept(spark, data_dir, ENTERPRISE),
                            read_export(spark, data_dir, "choice_lists"), ENTERPRISE)
    return write_chart_data(table, run_path(spark, "enterprise_likert"), "item")


def distribution_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per zone, item and answer label (missing included): count and share of the zone."""
    counts = code_counts(resp, choices, spec, ["zone"])
    per_label = counts.groupBy("zone", "item", "label").agg(F.sum("n").alias("n"))
    zones = resp.groupBy("zone").agg(F.count(F.lit(1)).alias("_zone_n"))
    out = per_label.join(zones.withColumnRenamed("zone", "_z"),
                         per_label["zone"] == F.col("_z"), "inner")
    return out.select("zone", "item", "label", "n", (F.col("n") / F.col("_zone_n")).alias("prop"))


def likert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full distribution of answers to each household statement per zone."""
    return distribution_table(kept(spark, data_dir, HOUSEHOLD),
                              read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)


def answers_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per respondent and item: code, label and agreement (never missing)."""
    long = _items_long(resp, [spec.key, "zone"], spec)
    labelled = decode_labels(long, code_text("code"), choices, spec.likert_survey,
                             "likerttrustlist", "label")
    return labelled.select(spec.key, "zone", "item", F.col("code").cast("int"), "label",
                           membership("label", AGREE_LABELS).alias("agree"))


def household_likert_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household statements reshaped to one decoded row per household and item."""
    return answers_table(kept(spark, data_dir, HOUSEHOLD),
                         read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)


def enterprise_likert_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enterprise statements reshaped to one decoded row per enterprise and item."""
    return answers_table(kept(spark, data_dir, ENTERPRISE),
                         read_export(spark, data_dir, "choice_lists"), ENTERPRISE)


def grid_split_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Agreement per zone, own grid connection (0/1) and item; unknown grid status left out."""
    with_grid = (resp.where(F.col("q301__1").isNotNull())
                 .withColumn("hh_grid", (F.col("q301__1") == 1).cast("int")))
    counts = code_counts(with_grid, choices, spec, ["zone", "hh_grid"])
    out = counts.groupBy("zone", "hh_grid", "item").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("agree"), F.col("n")).otherwise(0)).alias("agree"))
    return out.select("zone", "hh_grid", "item", "n", "agree",
                      (F.col("agree") / F.col("n")).alias("prop"))


def likert_by_grid_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household agreement with each statement, split by own grid connection."""
    return grid_split_table(kept(spark, data_dir, HOUSEHOLD),
                            read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)


def likert_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household agreement with each statement per zone and sampling stratum, with the households behind each share.

    Households outside the four known strata form a group with a missing stratum.
    """
    households = with_strata(kept(spark, data_dir, HOUSEHOLD), read_export(spark, data_dir, "enum_areas"), keep_urca=False)
    counts = code_counts(households, read_export(spark, data_dir, "choice_lists"), HOUSEHOLD, ["zone", "strata"])
    out = counts.groupBy("zone", "strata", "item").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("agree"), F.col("n")).otherwise(0)).alias("agree"))
    return out.select("zone", "strata", "item", "n", "agree", (F.col("agree") / F.col("n")).alias("prop"))
