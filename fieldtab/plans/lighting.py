"""Lighting sources: the packed multi-select answer, its mentions, shares and the access table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtab.functions.numeric import format_percent
from fieldtab.operators.domains import domain_values
from fieldtab.operators.categories import first_n_choices, levels_from_table, lump_levels
from fieldtab.operators.joins import complete_with_domain, decode_labels, join_on_keys
from fieldtab.operators.reshape import explode_multiselect
from fieldtab.operators.stats import materialize, sum_columns
from fieldtab.plans.respondents import grid_condition, kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_report_table

LUMP_AFTER = 7  # lighting sources shown by name in the access table, in sheet order


def mentions(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per respondent and token of ``q301`` with the token's lightlist label."""
    tokens = explode_multiselect(resp.select(spec.key, "zone", "q301"), "q301", "token",
                                 index="token_index")
    return decode_labels(tokens, "token", choices, spec.survey, "lightlist", "label")


def ea_label_stats(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per zone, EA and lighting label: mentions, selectors, respondents and grid flag.

    Two chained aggregates over the exploded tokens (per respondent, then
    per EA and label) leave a table bounded by EAs times labels; it is
    checkpointed once and every share below is derived from it, so the
    respondents are read once. ``firsts`` counts respondents (each has
    exactly one first token) and ``flagged`` marks EAs where a respondent
    reports grid.
    """
    tokens = explode_multiselect(
        resp.select(spec.key, "zone", "eaid", "q301", grid_condition().alias("_grid")),
        "q301", "token", index="token_index")
    tokens = decode_labels(tokens, "token", choices, spec.survey, "lightlist", "label")
    per_resp = tokens.groupBy("zone", "eaid", "label", spec.key).agg(
        F.count(F.lit(1)).alias("m"), F.max((F.col("token_index") == 1).cast("int")).alias("first"),
        F.max(F.col("_grid").cast("int")).alias("grid"))
    return materialize(per_resp.groupBy("zone", "eaid", "label").agg(
        F.sum("m").alias("mentions"), F.count(F.lit(1)).alias("selectors"),
        F.sum("first").alias("firsts"), F.max("grid").alias("flagged")))


def shares_from_stats(stats: DataFrame) -> DataFrame:
    """Per zone and label seen anywhere: mentions m, selectors s, respondents h, m / (h - s + m).

    The zone x label grid is spread from the labels seen, a set no larger
    than the choice list plus the missing label.
    """
    per_label = sum_columns(stats, ["zone", "label"], ["mentions", "selectors"])
    complete = complete_with_domain(per_label, ["zone"], "label", domain_values(stats, "label"), {"mentions": 0, "selectors": 0})
    zones = stats.groupBy("zone").agg(F.sum("firsts").alias("respondents"))
    out = join_on_keys(complete, zones, ["zone"])
    share = F.col("mentions") / (F.col("respondents") - F.col("selectors") + F.col("mentions"))
    return out.select("zone", "label", "mentions", "selectors", "respondents",
                      share.alias("share"))


def label_shares(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per zone and label seen anywhere: mentions, selectors, respondents and share."""
    return shares_from_stats(ea_label_stats(resp, choices, spec))


def lighting_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept household's lighting answer exploded to one labelled row per token."""
    resp = kept(spark, data_dir, HOUSEHOLD)
    out = mentions(resp, read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)
    return out.select("hhid", F.col("token_index").cast("int"), "token", "label")


def lighting_source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households per zone using each lighting source label, without lumping."""
    out = label_shares(kept(spark, data_dir, HOUSEHOLD),
                       read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)
    return out.withColumnRenamed("respondents", "households")


def enterprise_lighting_source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enterprises per zone using each lighting source label, without lumping."""
    return label_shares(kept(spark, data_dir, ENTERPRISE),
                        read_export(spark, data_dir, "choice_lists"), ENTERPRISE)


def access_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Community grid share, then lighting source shares with sources after the seventh lumped.

    The community share counts households living in an EA where any
    household reports grid, over all households of the zone. Both parts
    come from one checkpointed table of per-EA label counts. Lumped shares
    are added, so ``Other`` counts a household once per lumped label.
    """
    stats = ea_label_stats(resp, choices, spec)
    per_ea = stats.groupBy("zone", "eaid").agg(F.sum("firsts").alias("_n"),
                                                F.max("flagged").alias("_flag"))
    community = (per_ea.groupBy("zone")
                 .agg((F.sum(F.col("_n") * F.col("_flag")) / F.sum("_n")).alias("share"))
                 .select(F.lit("Community-level").alias("section"),
                         F.lit("National grid connection").alias("access"), "zone", "share",
                         F.lit(0).alias("_pos")))
    shares = shares_from_stats(stats)
    shown = first_n_choices(choices, spec.survey, "lightlist", LUMP_AFTER)
    lumped = lump_levels(shares, "label", shown.select("label"))
    ordered = levels_from_table(lumped, "label", choices, spec.survey, "lightlist", "_pos")
    household = (ordered.groupBy("zone", F.col("label").alias("access"))
                 .agg(F.sum("share").alias("share"),
                      F.coalesce(F.min("_pos"), F.lit(LUMP_AFTER + 1)).alias("_pos"))
                 .select(F.lit("Household-level").alias("section"), "access", "zone", "share",
                         F.when(F.col("access") == "Other", F.lit(LUMP_AFTER + 1))
                         .otherwise(F.col("_pos")).alias("_pos")))
    rows = community.unionByName(household)
    order = F.dense_rank().over(Window.orderBy("_pos")).cast("int")
    return rows.select("section", "access", "zone", format_percent("share", 0).alias("share"),
                       order.alias("row_order"))


def access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access table: community grid share and household lighting shares per zone."""
    table = access_table(kept(spark, data_dir, HOUSEHOLD),
                         read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)
    return write_report_table(table, run_path(spark, "access_summary"),
                              order_by=["row_order", "zone"])
