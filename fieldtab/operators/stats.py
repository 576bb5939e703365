"""Aggregations and window statistics.

Group statistics over respondent rows are hash aggregates with a partial
(map-side) step, so a hot group — one EA can hold a large share of all
households — is merged before the shuffle. Windows run only over small,
already aggregated tables or over per-household partitions; the cumulative
and order statistics use a range-partitioned prefix sum so that no group
is ever moved to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtab.functions.numeric import safe_ratio
from fieldtab.operators.joins import join_on_keys


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small aggregated table that later steps read several times.

    The table is computed once and written to the session's checkpoint
    folder, so each later use reads it instead of re-running the scan,
    deduplication and aggregation behind it.
    """
    return df.checkpoint(eager=True)


def mean_skip_missing(x) -> Column:
    """Mean of the non-missing values; missing when all are missing."""
    return F.avg(_col(x))


def mean_strict(x) -> Column:
    """Mean that is missing as soon as one input is missing."""
    c = _col(x)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def indicator_share(flag) -> Column:
    """Share of rows with a 0/1 flag set, over all rows."""
    return safe_ratio(F.sum(_col(flag)), F.count(F.lit(1)))


def group_count(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per observed key tuple; a missing value is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_columns(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Sum each of several columns per group."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def group_any_flag(df: DataFrame, keys: list[str], condition: Column, name: str) -> DataFrame:
    """Flag (0/1, never missing) every row whose group has a row meeting ``condition``.

    Computed as a per-group aggregate joined back, not as a window, so a hot
    group is reduced map-side instead of landing whole on one task.
    """
    flags = (df.groupBy(*keys)
             .agg(F.max(F.coalesce(condition, F.lit(False)).cast("int")).alias(name)))
    return join_on_keys(df, flags, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def count_share(df: DataFrame, by: list[str], count_col: str = "n", name: str = "prop") -> DataFrame:
    """Each aggregated row's count over its group's total (run on aggregated rows)."""
    w = Window.partitionBy(*by)
    return df.withColumn(name, safe_ratio(count_col, F.sum(count_col).over(w)))


def measure_share(df: DataFrame, by: list[str], measure: str, name: str = "prop") -> DataFrame:
    """Each row's part of its group's total of non-missing values (small groups only)."""
    w = Window.partitionBy(*by)
    return df.withColumn(name, safe_ratio(measure, F.sum(measure).over(w)))


def strict_max_over(x, w) -> Column:
    """Window maximum that is missing when any value in the window is missing."""
    c = _col(x)
    return F.when(F.count(c).over(w) == F.count(F.lit(1)).over(w), F.max(c).over(w))


def label_group_max(df: DataFrame, by: list[str], x: str, name: str, top: str,
                    other: str) -> DataFrame:
    """Label rows equal to the group's strict maximum ``top``, the others ``other``."""
    w = Window.partitionBy(*by)
    peak = strict_max_over(x, w)
    return df.withColumn(name, F.when(F.col(x) == peak, F.lit(top)).otherwise(F.lit(other)))


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """At most ``k`` rows per group in ``order`` (which must break ties)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def cumulative_counts(df: DataFrame, by: list[str], value: str,
                      partitions: int | None = None) -> DataFrame:
    """For each group and distinct value: ``n`` rows at it, ``cum`` rows at or below, ``total``.

    Missing values are left out. Counts per distinct value are reduced
    map-side, range-partitioned on (group, value), summed per partition,
    and each partition's offset inside its group comes from a window over
    the small table of partition sums. No task ever holds more than one
    range of one group, however large the group. Runs one eager job that
    checkpoints the (small) table of distinct-value counts to the session's
    checkpoint folder.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, value)
              .agg(F.count(F.lit(1)).alias("n")))
    # The range bounds come from a sample, so two evaluations of the same
    # exchange may cut differently; a reliable checkpoint fixes each row's
    # range once, for both uses below and for any recomputation.
    ranged = (counts.repartitionByRange(parts, *by, value)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    sums = ranged.groupBy(*by, "_part").agg(F.sum("n").alias("_part_n"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "_part",
                          F.coalesce(F.sum("_part_n").over(before), F.lit(0)).alias("_offset"),
                          F.sum("_part_n").over(Window.partitionBy(*by)).alias("total"))
    upto = (Window.partitionBy(*by, "_part").orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum("n").over(upto))
    joined = join_on_keys(local, offsets, [*by, "_part"], "inner")
    return joined.select(*by, value, "n", (F.col("_offset") + F.col("_local")).alias("cum"),
                         "total")


def ecdf(df: DataFrame, by: list[str], value: str, name: str = "prop") -> DataFrame:
    """Share of each group at or below each of its distinct values (no padding points)."""
    cc = cumulative_counts(df, by, value)
    return cc.select(*by, value, (F.col("cum") / F.col("total")).alias(name))


def exact_median(df: DataFrame, by: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Built on ``cumulative_counts``: the value at rank k is the one whose
    cumulative range ``(cum - n, cum]`` holds k.
    """
    cc = cumulative_counts(df, by, value)
    lo_rank = F.floor((F.col("total") + 1) / 2)
    hi_rank = F.floor(F.col("total") / 2) + 1
    hit_lo = (F.col("cum") - F.col("n") < lo_rank) & (lo_rank <= F.col("cum"))
    hit_hi = (F.col("cum") - F.col("n") < hi_rank) & (hi_rank <= F.col("cum"))
    picked = cc.where(hit_lo | hit_hi)
    return picked.groupBy(*by).agg(
        ((F.sum(F.when(hit_lo, F.col(value))) + F.sum(F.when(hit_hi, F.col(value)))) / 2)
        .alias(name))


def histogram(df: DataFrame, by: list[str], value: str, width: float) -> DataFrame:
    """Share of each group's values per fixed-width bin, empty bins included.

    Bins are centred on multiples of ``width``, closed on the right (the
    first on both sides), and span the range of all groups together:
    ``origin = width/2 + floor((min - width/2)/width)*width`` and a value
    falls in bin ``max(ceil((x - origin)/width), 1)``. Returns
    ``(*by, bin, bin_center, n, prop)``. Rows are first reduced to counts
    per distinct value (checkpointed once); the range and the bins come
    from that small table.
    """
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*by, value)
                         .agg(F.count(F.lit(1)).alias("n")))
    rng = counts.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    origin = F.lit(width / 2) + F.floor((lo - F.lit(width / 2)) / F.lit(width)) * F.lit(width)
    binned = counts.withColumn("bin", F.greatest(F.ceil((F.col(value) - origin) / F.lit(width)),
                                                 F.lit(1)))
    per_bin = binned.groupBy(*by, "bin").agg(F.sum("n").alias("n"))
    last_bin = F.greatest(F.ceil((hi - origin) / F.lit(width)), F.lit(1))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
    grid = totals.select(*by, "total", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                          last_bin.cast("bigint"))).alias("bin"))
    out = join_on_keys(grid, per_bin, [*by, "bin"], "left").fillna({"n": 0})
    return out.select(*by, "bin",
                      (origin + (F.col("bin") - F.lit(0.5)) * F.lit(width)).alias("bin_center"),
                      "n", (F.col("n") / F.col("total")).alias("prop"))
