"""Categorical operators: closed ordered domains, relabelling, lumping and report sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtab.operators.joins import choice_list, join_on_keys


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_levels(x, levels: list[str]) -> tuple[Column, Column]:
    """Impose a closed, ordered domain: (value or missing, rank from 1 or missing)."""
    arr = F.array(*[F.lit(v) for v in levels])
    value = F.when(_col(x).isin(levels), _col(x))
    rank = F.nullif(F.array_position(arr, _col(x)), F.lit(0)).cast("int")
    return value, rank


def relabel_levels(x, mapping: list[tuple[str, str]]) -> tuple[Column, Column]:
    """As ``fixed_levels`` with display labels: [(level, label), ...] in display order."""
    levels = [lv for lv, _ in mapping]
    m = F.create_map(*[F.lit(v) for pair in mapping for v in pair])
    value = F.try_element_at(m, _col(x))
    _, rank = fixed_levels(x, levels)
    return value, rank


def levels_from_table(df: DataFrame, label: str, choices: DataFrame, survey: str,
                      list_name: str, rank_as: str = "level_rank") -> DataFrame:
    """Order a label column by its choice list's sheet order (broadcast lookup of position)."""
    side = F.broadcast(choice_list(choices, survey, list_name)
                       .select(F.col("label").alias("_lvl"), F.col("position").cast("int").alias(rank_as))
                       .dropDuplicates(["_lvl"]))
    return df.join(side, df[label] == side["_lvl"], "left").drop("_lvl")


def first_n_choices(choices: DataFrame, survey: str, list_name: str, n: int) -> DataFrame:
    """The first ``n`` entries of a list in sheet order: ``(name, label, position)``."""
    return choice_list(choices, survey, list_name).where(F.col("position") <= n)


def lump_levels(df: DataFrame, label: str, keep: DataFrame, other: str = "Other") -> DataFrame:
    """Replace labels missing from ``keep`` (a small table with column ``label``) by ``other``.

    A missing label also becomes ``other``.
    """
    side = F.broadcast(keep.select(F.col("label").alias("_kept")).distinct())
    joined = df.join(side, df[label] == side["_kept"], "left")
    return joined.withColumn(label, F.coalesce(F.col("_kept"), F.lit(other))).drop("_kept")


def reorder_levels(df: DataFrame, category: str, measure: str, rank_as: str,
                   descending: bool = True) -> DataFrame:
    """Rank categories by the median of a measure (missing medians last, then by name).

    ``df`` is a small aggregated table; the median is missing when any of a
    category's values is missing.
    """
    med = (df.groupBy(category)
           .agg(F.when(F.count(measure) == F.count(F.lit(1)), F.median(measure)).alias("_med")))
    order = F.col("_med").desc_nulls_last() if descending else F.col("_med").asc_nulls_last()
    ranked = med.select(category, F.row_number().over(
        Window.orderBy(order, F.col(category).asc_nulls_last())).alias(rank_as))
    return join_on_keys(df, ranked, [category], "left")


def report_sections(df: DataFrame, section_from: str, order: list[Column],
                    name: str = "section", order_as: str = "row_order") -> DataFrame:
    """Name each row's section after a data column and number rows 1..n in ``order``.

    Used on finished report tables, which are small, so a global window is fine.
    """
    return (df.withColumn(name, F.col(section_from))
            .withColumn(order_as, F.row_number().over(Window.orderBy(*order)).cast("int")))


def sort_by_level(df: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """Sort by grouping keys, then by category rank with missing ranks last."""
    return df.orderBy(*keys, F.col(rank).asc_nulls_last())
