"""Household wealth from owned assets, and spending filled in from households that own as much."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.operators.joins import attach_dimension, join_on_keys
from fieldtab.operators.running import with_running
from fieldtab.operators.stats import cumulative_counts
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import HOUSEHOLD
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_table

ASSETS = ["q207_1", "q207_2", "q207_3", "q212", "q215", *(f"q402__{k}" for k in range(1, 13)), *(f"q404__{k}" for k in range(1, 5))]
REFUSED = -99


def first_component(df: DataFrame, columns: list[str]) -> F.Column:
    """The score of each row on the first principal component of its standardised ``columns``.

    Missing values count as the mean, and columns without spread do not count. The component's sign is such
    that its weights add up to more than 0. Rows with equal values have equal scores. Reads ``df`` twice; only one
    number per pair of columns reaches the driver.
    """
    moments = df.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop))).first()
    spread = [c for c in columns if moments[f"stddev_pop_{c}"]]
    if not spread:
        return F.lit(0.0)
    standard = {c: F.coalesce((F.col(c) - moments[f"avg_{c}"]) / moments[f"stddev_pop_{c}"], F.lit(0.0)) for c in spread}
    vectors = VectorAssembler(inputCols=spread, outputCol="assets").transform(df.select(*(z.alias(c) for c, z in standard.items())))
    weights = PCA(k=1, inputCol="assets", outputCol="score").fit(vectors).pc.toArray()[:, 0]
    weights = weights * (np.sign(weights.sum()) or 1.0)
    return sum((F.lit(float(w)) * standard[c] for w, c in zip(weights, spread)), F.lit(0.0))


def household_wealth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wealth score and quintile (5 is the wealthiest) of every household, from the assets it owns."""
    owned = write_table(kept(spark, data_dir, HOUSEHOLD).select("hhid", "zone", *ASSETS), run_path(spark, "assets"))
    scored = owned.select("hhid", "zone", first_component(owned, ASSETS).alias("score"))
    ranks = cumulative_counts(scored, [], "score").select(
        F.col("score").alias("value"), (1 + F.expr("5 * (cum - n) div total")).cast("int").alias("quintile"))
    return scored.join(ranks, F.col("score") == F.col("value")).select("hhid", "zone", "score", "quintile")


def with_donors(df: DataFrame, key: str, group: list[str], value: str, likeness: str) -> DataFrame:
    """Fill a missing ``value`` from a donor of the same ``group`` that is alike.

    Donors and receivers of a group are each sorted by ``likeness`` and then by ``key``, and receivers take
    the donor at the same part of the way. So r receivers use each of d donors at most ceil(r / d) times, and the order
    of the rows makes no difference. Adds ``imputed`` and ``donor`` (the donor's key); without any donor in
    its group a row stays as it is. Missing group values form a group.
    """
    given = F.col(value).isNotNull()
    counted = with_running(
        df.withColumn("_group", F.struct(*group)), "_group", [likeness, key],
        {"_donors": ("sum", given.cast("long")), "_receivers": ("sum", (~given).cast("long"))})
    receives = ~given & (F.col("_donors_whole") > 0)
    donors = counted.where(given).select("_group", (F.col("_donors") - 1).alias("_place"),
                                         F.col(key).alias("donor"), F.col(value).alias("_value"))
    receivers = counted.where(receives).withColumn("_place", F.expr("(_receivers - 1) * _donors_whole div _receivers_whole"))
    filled = join_on_keys(receivers, donors, ["_group", "_place"]).select(
        *(F.col("_value").alias(c) if c == value else c for c in df.columns), F.lit(True).alias("imputed"), "donor")
    return filled.unionByName(counted.where(~receives).select(
        *df.columns, F.lit(False).alias("imputed"), F.lit(None).cast(df.schema[key].dataType).alias("donor")))


def spending_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spending of every household; where it is missing, that of one that owns as many kinds of assets.

    Refused answers count as missing. Donors are of the same zone and stratum.
    """
    households = attach_dimension(kept(spark, data_dir, HOUSEHOLD), read_export(spark, data_dir, "enum_areas"), "eaid", ["urca_cat"])
    owns = sum((F.coalesce((F.col(c) > 0).cast("int"), F.lit(0)) for c in ASSETS), F.lit(0))
    spending = F.when((F.col("q218") != REFUSED) & ~F.isnan("q218") & (F.abs("q218") != float("inf")), F.col("q218"))
    asked = households.select("hhid", "zone", F.col("urca_cat").alias("strata"), spending.alias("spending"), owns.alias("owned"))
    return with_donors(asked, "hhid", ["zone", "strata"], "spending", "owned").select(
        "hhid", "zone", "strata", "spending", "imputed", F.col("donor").alias("donor_hhid"))
