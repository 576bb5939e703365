"""The whole analysis as one batch: prepared tables, six report tables and the figure data.

Kept respondents are written once and every report reads the written
tables, so the exports are scanned and deduplicated once per run instead of
once per report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from fieldtab.functions.numeric import finite
from fieldtab.operators.dedup import latest_per_key
from fieldtab.operators.reshape import stack_surveys
from fieldtab.operators.stats import ecdf, histogram
from fieldtab.plans import appliances, hours, lighting, likert, profiles, stoves, supply
from fieldtab.plans.intake import on_time
from fieldtab.plans.respondents import (head_age, kept, prepare_enterprise_table,
                                        prepare_household_table)
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.session import published_path, run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import Releases, write_chart_data, write_report_table, write_table


def _kept_tables(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    kh = write_table(kept(spark, data_dir, HOUSEHOLD), f"{root}/kept_households")
    ke = write_table(kept(spark, data_dir, ENTERPRISE), f"{root}/kept_enterprises")
    return kh, ke


def report_tables(kh: DataFrame, ke: DataFrame, choices: DataFrame,
                  roster: DataFrame) -> dict[str, DataFrame]:
    """The six report tables, each with ``row_order``."""
    stove_rows = stoves.used_stoves(roster, kh.select("submission_uuid", "hhid", "zone"))
    return {
        "household_profile": profiles.profile_table(kh.withColumn("agehead", head_age()), HOUSEHOLD),
        "enterprise_profile": profiles.profile_table(ke, ENTERPRISE),
        "access_summary": lighting.access_table(kh, choices, HOUSEHOLD),
        "household_supply_ranks": supply.supply_rank_table(kh, choices, HOUSEHOLD),
        "enterprise_supply_ranks": supply.supply_rank_table(ke, choices, ENTERPRISE),
        "stove_ranks": stoves.stove_report(stoves.rank_counts(stoves.top_two(stove_rows))),
    }


def chart_tables(kh: DataFrame, ke: DataFrame, choices: DataFrame) -> dict[str, DataFrame]:
    """The numbers behind the supply-hours, appliance and Likert figures."""
    stacked = stack_surveys({
        HOUSEHOLD.title: kh.select("zone", F.col("q307_3").alias("hours")),
        ENTERPRISE.title: ke.select("zone", F.col("q307_3").alias("hours"))}).where(finite("hours"))
    owned = appliances.ownership_table(kh, choices, HOUSEHOLD).unionByName(
        appliances.ownership_table(ke, choices, ENTERPRISE))
    return {
        "supply_hours_histogram": histogram(stacked, ["zone", "survey"], "hours",
                                            hours.BIN_WIDTH).select("zone", "survey", "bin_center", "prop"),
        "supply_hours_ecdf": ecdf(stacked, ["zone", "survey"], "hours"),
        "appliance_ownership": appliances.rank_appliances(owned),
        "household_likert": likert.agreement_table(kh, choices, HOUSEHOLD),
        "enterprise_likert": likert.agreement_table(ke, choices, ENTERPRISE),
    }


def _order_rows(name: str, table: DataFrame) -> DataFrame:
    if "row_order" in table.columns:
        return table
    # The stove report is shown by zone, then display order.
    return table.withColumn("row_order", F.row_number().over(
        Window.orderBy(F.col("zone").asc_nulls_last(), "stove")).cast("int"))


# What tells the rows of each output apart.
OUTPUT_KEYS = {
    "household_profile": ["zone", "variable"], "enterprise_profile": ["zone", "variable"],
    "access_summary": ["section", "access", "zone"],
    "household_supply_ranks": ["zone", "source"], "enterprise_supply_ranks": ["zone", "source"],
    "stove_ranks": ["zone", "stove"],
    "supply_hours_histogram": ["zone", "survey", "bin_center"], "supply_hours_ecdf": ["zone", "survey", "hours"],
    "appliance_ownership": ["zone", "survey", "appliance"],
    "household_likert": ["zone", "item"], "enterprise_likert": ["zone", "item"],
}
SAME_WITHIN = 1e-9


def write_reports(kh: DataFrame, ke: DataFrame, choices: DataFrame, roster: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each report table with its row order under ``folder``; the written tables by name."""
    return {name: write_report_table(_order_rows(name, table), f"{folder}/{name}", order_by=["row_order"])
            for name, table in report_tables(kh, ke, choices, roster).items()}


def write_charts(kh: DataFrame, ke: DataFrame, choices: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each figure's data partitioned by zone under ``folder``; the written tables by name."""
    return {name: write_chart_data(table, f"{folder}/{name}", "zone") for name, table in chart_tables(kh, ke, choices).items()}


def _report_sizes(reports: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows", F.lit(len(table.columns)).alias("columns"))
        for name, table in reports.items()))


def _chart_sizes(charts: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (
        table.groupBy("zone").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("figure"), "zone", "rows")
        for name, table in charts.items()))


def report_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six finished report tables with their row order, replacing the last release; one row per report."""
    releases = Releases(spark, published_path(spark, "report_tables"))
    kh, ke = _kept_tables(spark, data_dir, run_path(spark, "report_tables"))
    folder = releases.start()
    reports = write_reports(kh, ke, read_export(spark, data_dir, "choice_lists"), read_export(spark, data_dir, "hh_stoves"), folder)
    releases.publish(folder, reports)
    return _report_sizes(reports)


def chart_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the figure data split by zone, replacing the last release; rows per figure and zone."""
    releases = Releases(spark, published_path(spark, "chart_data"))
    kh, ke = _kept_tables(spark, data_dir, run_path(spark, "chart_data"))
    folder = releases.start()
    charts = write_charts(kh, ke, read_export(spark, data_dir, "choice_lists"), folder)
    releases.publish(folder, charts)
    return _chart_sizes(charts)


def survey_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis: prepared tables, six reports and the figure data, published as one release.

    Returns one row per written output: its kind, name, zone (figures only)
    and number of rows.
    """
    releases = Releases(spark, published_path(spark, "survey_report"))
    kh, ke = _kept_tables(spark, data_dir, run_path(spark, "survey_report"))
    frame, choices = read_export(spark, data_dir, "enum_areas"), read_export(spark, data_dir, "choice_lists")
    folder = releases.start()
    prepared = {
        "prepared_households": write_table(prepare_household_table(kh, frame), f"{folder}/prepared_households"),
        "prepared_enterprises": write_table(prepare_enterprise_table(ke, kh, frame), f"{folder}/prepared_enterprises"),
    }
    reports = write_reports(kh, ke, choices, read_export(spark, data_dir, "hh_stoves"), folder)
    charts = write_charts(kh, ke, choices, folder)
    releases.publish(folder, [*prepared, *reports, *charts])
    no_zone = F.lit(None).cast("string").alias("zone")
    return reduce(DataFrame.unionByName, [
        *(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("prepared").alias("kind"), F.lit(name).alias("name"), no_zone, "rows")
          for name, df in prepared.items()),
        _report_sizes(reports).select(F.lit("report").alias("kind"), F.col("report").alias("name"), no_zone, "rows"),
        _chart_sizes(charts).select(F.lit("figure").alias("kind"), F.col("figure").alias("name"), "zone", "rows")])


def revision_counts(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``provisional`` and ``final`` rows, and how many keys were ``added``, ``removed`` and ``changed``.

    Numbers count as equal within a relative difference of ``SAME_WITHIN``; the row order does not count.
    """
    values = [f for f in after.schema if f.name not in (*keys, "row_order")]
    side = lambda df, name: df.select(*(F.col(k).alias(f"{name}_{k}") for k in keys), F.struct(*(f.name for f in values)).alias(name))
    old, new = side(before, "old"), side(after, "new")
    same_key = reduce(lambda a, b: a & b, (F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys))

    def differs(f: StructField) -> F.Column:
        a, b = F.col(f"old.{f.name}"), F.col(f"new.{f.name}")
        apart = F.abs(a - b) > SAME_WITHIN * F.greatest(F.abs(a), F.abs(b)) if isinstance(f.dataType, NumericType) else a != b
        return F.coalesce(apart, a.isNull() != b.isNull())

    was, is_ = F.col("old").isNotNull(), F.col("new").isNotNull()
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    return old.join(new, same_key, "full").agg(
        count(was, "provisional"), count(is_, "final"), count(is_ & ~was, "added"), count(was & ~is_, "removed"),
        count(was & is_ & reduce(lambda a, b: a | b, map(differs, values)), "changed"))


def report_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports and figure data at the end of fieldwork, replace them once late submissions are in, compare both.

    The provisional release uses what had arrived by the end of the last interview. Both go to the same
    place, each as a whole. Returns one row per output with what the revision changed.
    """
    releases = Releases(spark, published_path(spark, "fieldwork_reports"))
    choices, stove_roster = read_export(spark, data_dir, "choice_lists"), read_export(spark, data_dir, "hh_stoves")
    published = []
    for arrived in (on_time(spark, data_dir), F.lit(True)):
        root = run_path(spark, "fieldwork_reports")
        kh, ke = (write_table(latest_per_key(read_export(spark, data_dir, spec.table).where(arrived), spec.key), f"{root}/{spec.table}")
                  for spec in (HOUSEHOLD, ENTERPRISE))
        folder = releases.start()
        tables = write_reports(kh, ke, choices, stove_roster, folder) | write_charts(kh, ke, choices, folder)
        releases.publish(folder, tables)
        published.append(tables)
    provisional, final = published
    return reduce(DataFrame.unionByName, (
        revision_counts(provisional[name], final[name], keys).select(F.lit(name).alias("report"), "*")
        for name, keys in OUTPUT_KEYS.items()))
