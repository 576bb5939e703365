"""Group profiles: means of respondent characteristics per zone and per business type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.functions.numeric import round_half_even
from fieldtab.operators.reshape import unpivot
from fieldtab.plans.respondents import head_age, kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_report_table


def profile_table(resp: DataFrame, spec: SurveySpec) -> DataFrame:
    """Mean of each profile variable per zone (missing values skipped), to 2 decimals.

    All variables are averaged in one aggregate pass, then the one-row-per-zone
    result is unpivoted.
    """
    names = [var for var, _, _ in spec.profile]
    means = resp.groupBy("zone").agg(*[F.avg(src).cast("double").alias(var)
                                       for var, src, _ in spec.profile])
    long = unpivot(means, ["zone"], names, "variable", "mean")
    labels = F.create_map(*[F.lit(v) for var, _, label in spec.profile for v in (var, label)])
    order = F.create_map(*[x for i, var in enumerate(names, 1) for x in (F.lit(var), F.lit(i))])
    return long.select("zone", "variable", labels[F.col("variable")].alias("label"),
                       order[F.col("variable")].cast("int").alias("row_order"),
                       round_half_even("mean", 2).alias("mean"))


def household_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of eight household characteristics per zone, as the household summary table."""
    resp = kept(spark, data_dir, HOUSEHOLD).withColumn("agehead", head_age())
    return write_report_table(profile_table(resp, HOUSEHOLD), run_path(spark, "household_profile"),
                              order_by=["zone", "row_order"])


def enterprise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of ten enterprise characteristics per zone, as the enterprise summary table."""
    resp = kept(spark, data_dir, ENTERPRISE)
    return write_report_table(profile_table(resp, ENTERPRISE),
                              run_path(spark, "enterprise_profile"), order_by=["zone", "row_order"])


def business_profile_table(ent: DataFrame) -> DataFrame:
    """Per zone and business type: count, female ownership, employees, own grid connection."""
    grid = F.when(F.col("q301__1").isNotNull(), (F.col("q301__1") == 1).cast("int"))
    return ent.groupBy("zone", "business_type").agg(
        F.count(F.lit(1)).alias("enterprises"),
        F.avg("q213_1").alias("female_share"),
        F.avg("q211").alias("employees_mean"),
        F.avg(grid).alias("grid_share"))


def enterprise_business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of kept enterprises per zone and business type."""
    return business_profile_table(kept(spark, data_dir, ENTERPRISE))
