"""Daily hours of grid supply: the stacked respondent table and its distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.functions.numeric import finite
from fieldtab.functions.text import code_text
from fieldtab.operators.joins import attach_dimension, decode_labels, join_on_keys
from fieldtab.operators.reshape import stack_surveys
from fieldtab.operators.stats import ecdf, exact_median, histogram
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_chart_data

BIN_WIDTH = 0.5          # hours per histogram bin
DONT_KNOW_HOURS = 99.0   # sentinel for "don't know" in q307_3
PERCENTILE_ACCURACY = 10000


def stacked_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept households and enterprises in one table: survey, id, zone, eaid, hours."""
    frames = {spec.title: kept(spark, data_dir, spec).select(
        F.col(spec.key).alias("respondent_id"), "zone", "eaid", F.col("q307_3").alias("hours"))
        for spec in (HOUSEHOLD, ENTERPRISE)}
    return stack_surveys(frames).select("survey", "respondent_id", "zone", "eaid", "hours")


def stacked_supply_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both surveys stacked with survey origin, the EA's stratum label and daily grid hours."""
    stacked = stacked_respondents(spark, data_dir)
    out = attach_dimension(stacked, read_export(spark, data_dir, "enum_areas"), "eaid",
                           ["urca_cat"], rename={"urca_cat": "strata"})
    return out.select("survey", "respondent_id", "zone", "eaid", "strata", "hours")


def supply_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of respondents per half-hour bin of grid supply, per zone and survey."""
    values = stacked_respondents(spark, data_dir).where(finite("hours"))
    table = histogram(values, ["zone", "survey"], "hours", BIN_WIDTH).select(
        "zone", "survey", "bin_center", "prop")
    return write_chart_data(table, run_path(spark, "supply_hours_histogram"), "zone")


def supply_hours_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of respondents by daily grid hours, per zone and survey."""
    values = stacked_respondents(spark, data_dir).where(finite("hours"))
    table = ecdf(values, ["zone", "survey"], "hours")
    return write_chart_data(table, run_path(spark, "supply_hours_ecdf"), "zone")


def distribution_layers(values: DataFrame) -> DataFrame:
    """Histogram and ECDF of ``hours`` per zone and survey as one long chart table.

    ``layer`` is ``histogram`` (x is the bin centre, prop the bin's share) or
    ``ecdf`` (x is a distinct value, prop the share at or below it). Both
    layers come from counts per distinct value, so the rows are reduced
    before anything is ordered.
    """
    hist = histogram(values, ["zone", "survey"], "hours", BIN_WIDTH).select(
        "zone", "survey", F.lit("histogram").alias("layer"), F.col("bin_center").alias("x"), "prop")
    cum = ecdf(values, ["zone", "survey"], "hours").select(
        "zone", "survey", F.lit("ecdf").alias("layer"), F.col("hours").alias("x"), "prop")
    return hist.unionByName(cum)


def supply_hours_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and ECDF of daily grid hours per zone and survey, in one chart table."""
    values = stacked_respondents(spark, data_dir).where(finite("hours"))
    return write_chart_data(distribution_layers(values),
                            run_path(spark, "supply_hours_distribution"), "zone")


def percentiles_table(values: DataFrame, by: list[str], value: str, probs: list[float],
                      name: str = "p", accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles per group from a mergeable sketch (one row per group and p).

    With ``accuracy`` a, each answer is a value of the group whose rank is
    within n / a of the exact rank; the sketch is built map-side and merged,
    so a hot group costs no more than any other.
    """
    sketch = values.groupBy(*by).agg(
        F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"))
    return sketch.select(*by, F.posexplode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias(name), F.col("_q").alias(value)))) \
        .select(*by, F.col("col")[name].alias(name), F.col("col")[value].alias(value))


def supply_hours_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 1..99 of daily grid hours per zone and survey."""
    values = stacked_respondents(spark, data_dir).where(finite("hours"))
    probs = [round(i / 100, 2) for i in range(1, 100)]
    return percentiles_table(values, ["zone", "survey"], "hours", probs)


def hours_by_strata_table(stacked: DataFrame) -> DataFrame:
    """Per survey, zone and stratum: respondents, answers, mean and exact median hours."""
    counted = F.col("hours").isNotNull() & (F.col("hours") != DONT_KNOW_HOURS)
    keys = ["survey", "zone", "strata"]
    summary = stacked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("respondents"), F.count(F.when(counted, 1)).alias("answered"),
        F.avg(F.when(counted, F.col("hours"))).alias("mean"))
    medians = exact_median(stacked.where(counted), keys, "hours")
    out = join_on_keys(summary, medians, keys, "left")
    return out.select(*keys, "respondents", "answered", "mean", "median")


def supply_hours_by_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid supply hours per survey, zone and stratum, the don't-know sentinel left out."""
    return hours_by_strata_table(stacked_supply_hours(spark, data_dir))


def spending_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of weekly non-energy spending per zone and stratum."""
    hh = kept(spark, data_dir, HOUSEHOLD).select("zone", "eaid", "q218")
    hh = attach_dimension(hh, read_export(spark, data_dir, "enum_areas"), "eaid", ["urca_cat"],
                          rename={"urca_cat": "strata"})
    values = hh.where(F.col("q218").isNotNull() & (F.col("q218") != -99))
    counts = values.groupBy("zone", "strata").agg(F.count(F.lit(1)).alias("n"))
    deciles = percentiles_table(values, ["zone", "strata"], "q218",
                                [d / 10 for d in range(1, 10)], name="p")
    deciles = deciles.select("zone", "strata", F.rint(F.col("p") * 10).cast("int").alias("decile"),
                             F.col("q218").alias("value"))
    out = join_on_keys(deciles, counts, ["zone", "strata"], "inner")
    return out.select("zone", "strata", "decile", "value", "n")


def supply_hours_by_primary_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily grid hours per zone by the household's primary electricity source, the don't-know sentinel left out.

    Shows whether households that rank the grid first also get more of it. An unknown source is a group of its own.
    """
    households = kept(spark, data_dir, HOUSEHOLD).select("zone", "q302", F.col("q307_3").alias("hours"))
    sourced = decode_labels(households, code_text("q302"), read_export(spark, data_dir, "choice_lists"), "household", "eleclist", "source")
    counted = finite("hours") & (F.col("hours") != DONT_KNOW_HOURS)
    keys = ["zone", "source"]
    summary = sourced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("households"), F.count(F.when(counted, 1)).alias("answered"),
        F.avg(F.when(counted, F.col("hours"))).alias("mean"))
    medians = exact_median(sourced.where(counted), keys, "hours")
    return join_on_keys(summary, medians, keys, "left").select(*keys, "households", "answered", "mean", "median")
