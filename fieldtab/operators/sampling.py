"""Estimates from samples drawn in strata and clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_means(df: DataFrame, by: str, stratum: str, cluster: str, weight: str, values: dict[str, Column]) -> DataFrame:
    """Weighted mean per ``by`` and variable, with the standard error of a stratified sample of clusters.

    ``values`` maps a variable's name to its column. A row counts for a variable if its weight is finite and above 0
    and its value is finite. The error comes from how the clusters of a stratum differ in their weighted sum
    of deviations from the mean (linearised, drawn with replacement). A stratum with a single cluster adds
    nothing; where all have one, the error is missing. Returns ``by``, ``variable``, ``n`` rows, ``clusters``,
    ``mean`` and ``std_error``.

    Rows are reduced to three sums per cluster and variable, map-side first. Both the mean and the deviations follow
    from these sums, so the rows are read once and no cluster is gathered.
    """
    w = F.col(weight)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    answers = F.array(*(F.struct(F.lit(name).alias("variable"), column.cast("double").alias("y")) for name, column in values.items()))
    counted = (df.where(finite(w) & (w > 0)).select(by, stratum, cluster, w.alias("w"), F.inline(answers)).where(finite(F.col("y"))))
    sums = counted.groupBy(by, "variable", stratum, cluster).agg(
        F.count("*").alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"))
    means = sums.groupBy(by, "variable").agg(
        F.sum("n").alias("n"), F.count("*").alias("clusters"), F.sum("w").alias("total"), (F.sum("wy") / F.sum("w")).alias("mean"))
    keys = means.select(F.col(by).alias("_by"), F.col("variable").alias("_variable"), "mean")
    deviation = F.col("wy") - F.col("mean") * F.col("w")
    strata = (sums.join(keys, sums[by].eqNullSafe(keys["_by"]) & (sums["variable"] == keys["_variable"]))
              .groupBy(by, "variable", stratum).agg(F.count("*").alias("k"), F.var_samp(deviation).alias("spread")))
    # k / (k - 1) times the sum of squares is k times the sample variance.
    errors = strata.groupBy(F.col(by).alias("_by"), F.col("variable").alias("_variable")).agg(
        F.sum(F.when(F.col("k") > 1, F.col("k") * F.col("spread"))).alias("variance"))
    return means.join(errors, means[by].eqNullSafe(errors["_by"]) & (means["variable"] == errors["_variable"])).select(
        by, "variable", "n", "clusters", "mean", (F.sqrt("variance") / F.col("total")).alias("std_error"))
