"""Kept respondents and their preparation (stratum, aliases, grid flags)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.functions.choice import any_true, if_else
from fieldtab.operators.categories import fixed_levels
from fieldtab.operators.dedup import latest_per_key
from fieldtab.operators.joins import attach_dimension, join_frequent_keys, transfer_attribute
from fieldtab.operators.stats import group_any_flag
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, STRATA, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_table


def kept(spark: SparkSession, data_dir: str, spec: SurveySpec) -> DataFrame:
    """The latest submission of every respondent of one survey."""
    return latest_per_key(read_export(spark, data_dir, spec.table), spec.key)


def head_age() -> F.Column:
    """Respondent's age when the respondent is the head, else the head's age; missing if unknown."""
    return if_else(F.col("q104") == 1, F.col("q106"), F.col("q109"))


def grid_condition() -> F.Column:
    """Own grid dummy set, or grid named as primary or secondary electricity source."""
    return any_true(F.col("q301__1") == 1, F.col("q302") == 1, F.col("q303") == 1)


def with_strata(df: DataFrame, frame: DataFrame, keep_urca: bool = True) -> DataFrame:
    """Attach the EA stratum by exact eaid; strata outside the four known ones become missing."""
    cols = ["urca_cat", "urca"] if keep_urca else ["urca_cat"]
    out = attach_dimension(df, frame, "eaid", cols)
    value, _ = fixed_levels("urca_cat", STRATA)
    return out.withColumn("strata", value).drop("urca_cat")


def prepare_household_table(hh: DataFrame, frame: DataFrame) -> DataFrame:
    """Kept households with stratum, head's age, aliases, own and community grid flags."""
    flagged = group_any_flag(hh, ["zone", "eaid"], grid_condition(), "com_grid")
    out = with_strata(flagged, frame)
    return out.select(
        "hhid", "zone", "eaid", "strata", "urca", head_age().cast("int").alias("agehead"),
        F.col("q201").alias("adults"), F.col("q207_1").alias("bicycle"),
        F.col("q207_2").alias("motorbike"), F.col("q207_3").alias("car"),
        F.col("q212").alias("bankcc"), F.col("q215").alias("mobmoney"),
        F.col("q218").alias("exp"),
        F.when(F.col("q301__1") == 1, 1).when(F.col("q301__1").isNotNull(), 0)
        .cast("int").alias("hh_grid"),
        F.col("com_grid").cast("int"))


def prepare_enterprise_table(ent: DataFrame, hh: DataFrame, frame: DataFrame) -> DataFrame:
    """Kept enterprises with stratum and the EA weight of the household survey."""
    out = join_frequent_keys(ent.select("entid", "zone", "eaid"), frame.select("eaid", "urca_cat", "urca"), "eaid", "entid")
    out = out.withColumn("strata", fixed_levels("urca_cat", STRATA)[0])
    out = transfer_attribute(out, hh.select("eaid", "natweight"), "eaid", "natweight", "entid")
    return out.select("entid", "zone", "eaid", "strata", "urca", "natweight")


def prepare_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the kept households and write the prepared household table."""
    table = prepare_household_table(kept(spark, data_dir, HOUSEHOLD),
                                    read_export(spark, data_dir, "enum_areas"))
    return write_table(table, run_path(spark, "prepared_households"))


def prepare_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the kept enterprises and write the prepared enterprise table.

    Fails when the kept households of one EA carry two different weights.
    """
    table = prepare_enterprise_table(kept(spark, data_dir, ENTERPRISE),
                                     kept(spark, data_dir, HOUSEHOLD),
                                     read_export(spark, data_dir, "enum_areas"))
    return write_table(table, run_path(spark, "prepared_enterprises"))
