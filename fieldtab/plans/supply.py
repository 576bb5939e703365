"""Electricity supply: decoded sources and primary / secondary / tertiary shares per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtab.functions.choice import case_recode, residual_choice
from fieldtab.functions.numeric import format_percent
from fieldtab.functions.text import code_text, sort_codes
from fieldtab.operators.joins import choice_list, decode_int_codes, decode_labels
from fieldtab.operators.reshape import pivot_fill, unpivot
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_report_table

RANKS = ["pri", "sec", "ter"]


def source_labels(df: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Decode primary (q302) and secondary (q303) sources with the survey's eleclist."""
    return decode_int_codes(df, {"q302": "pri_label", "q303": "sec_label"}, choices, spec.survey,
                            "eleclist")


def tertiary_codes(df: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Add ``ter_code`` (smallest lighting code that is neither source) and its lightlist label."""
    df = df.withColumn("ter_code", residual_choice("q301", "q302", "q303"))
    return decode_labels(df, code_text("ter_code"), choices, spec.survey, "lightlist", "ter_label")


def supply_rank_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per zone and source: share of respondents naming it primary, secondary and tertiary.

    Respondent rows are reduced to counts per (zone, rank, source) with a
    partial aggregate; every later step works on that small table.
    """
    decoded = tertiary_codes(source_labels(resp, choices, spec), choices, spec)
    ranked = decoded.select(
        "zone",
        *[case_recode(F.coalesce(F.col(f"{r}_label"), F.lit("None")), spec.supply_keep)
          .alias(r) for r in RANKS])
    long = unpivot(ranked, ["zone"], RANKS, "rank", "source")
    counts = long.groupBy("zone", "rank", "source").agg(F.count(F.lit(1)).alias("n"))
    zone_total = Window.partitionBy("zone", "rank")
    shares = counts.withColumn(
        "share", format_percent(F.col("n") / F.sum("n").over(zone_total), 1))
    wide = pivot_fill(shares, ["zone", "source"], "rank", "share", RANKS, "0%")
    order = F.broadcast(choice_list(choices, spec.survey, "eleclist")
                        .select(F.col("label").alias("_label"), "position")
                        .groupBy("_label").agg(F.min("position").alias("position")))
    listed = (wide.where(F.col("source") != "None")
              .join(order, wide["source"] == order["_label"], "inner").drop("_label"))
    return listed.select(
        "zone", "source", *RANKS,
        F.row_number().over(Window.orderBy("zone", "position")).cast("int").alias("row_order"))


def _supply_ranks(spark: SparkSession, data_dir: str, spec: SurveySpec, name: str) -> DataFrame:
    resp = kept(spark, data_dir, spec).select("zone", "q301", "q302", "q303")
    table = supply_rank_table(resp, read_export(spark, data_dir, "choice_lists"), spec)
    return write_report_table(table, run_path(spark, name))


def household_supply_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households per zone using each electricity source as primary, secondary, tertiary."""
    return _supply_ranks(spark, data_dir, HOUSEHOLD, "household_supply_ranks")


def enterprise_supply_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the household table for enterprises, with Don't know merged into Other."""
    return _supply_ranks(spark, data_dir, ENTERPRISE, "enterprise_supply_ranks")


def _source_labels(spark, data_dir, spec):
    resp = kept(spark, data_dir, spec).select(spec.key, "q302", "q303")
    out = source_labels(resp, read_export(spark, data_dir, "choice_lists"), spec)
    return out.select(spec.key, "q302", "pri_label", "q303", "sec_label")


def electricity_source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept household's primary and secondary source codes with their labels."""
    return _source_labels(spark, data_dir, HOUSEHOLD)


def enterprise_electricity_source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept enterprise's primary and secondary source codes with their labels."""
    return _source_labels(spark, data_dir, ENTERPRISE)


def _tertiary(spark, data_dir, spec):
    resp = kept(spark, data_dir, spec).select(spec.key, "q301", "q302", "q303")
    out = tertiary_codes(resp, read_export(spark, data_dir, "choice_lists"), spec)
    return out.select(spec.key, "ter_code", "ter_label")


def tertiary_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept household's tertiary source code and label."""
    return _tertiary(spark, data_dir, HOUSEHOLD)


def enterprise_tertiary_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept enterprise's tertiary source code and label."""
    return _tertiary(spark, data_dir, ENTERPRISE)


def sorted_source_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept household's lighting answer as a sorted list of integer codes."""
    resp = kept(spark, data_dir, HOUSEHOLD)
    return resp.select("hhid", sort_codes("q301").alias("codes"))
