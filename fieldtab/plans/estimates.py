"""Survey estimates that respect how the sample was drawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.operators.sampling import weighted_means
from fieldtab.plans.respondents import head_age, kept
from fieldtab.plans.specs import HOUSEHOLD
from fieldtab.sources.readers import read_export


def characteristics() -> dict[str, F.Column]:
    """Household characteristics by their short names, as in the prepared household table."""
    return {
        "agehead": head_age(), "adults": F.col("q201"), "bicycle": F.col("q207_1"), "motorbike": F.col("q207_2"),
        "car": F.col("q207_3"), "bankcc": F.col("q212"), "mobmoney": F.col("q215"), "exp": F.col("q218"),
        "hh_grid": (F.col("q301__1") == 1).cast("int"),
    }


def survey_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted means of household characteristics per zone of the sampling frame, with standard errors.

    Households whose EA is not in the frame, or that have no weight, do not count.
    """
    frame = read_export(spark, data_dir, "enum_areas").select("eaid", "zone", "urca_cat")
    sampled = kept(spark, data_dir, HOUSEHOLD).drop("zone").join(frame, "eaid")
    means = weighted_means(sampled, "zone", "urca_cat", "eaid", "natweight", characteristics())
    return means.withColumnRenamed("clusters", "eas")
