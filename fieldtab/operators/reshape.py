"""Reshaping: wide to long, long to wide, multi-select explosion, column families, stacking."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtab.functions.text import split_tokens


def select_by_pattern(df: DataFrame, pattern: str, flags=re.IGNORECASE) -> list[str]:
    """Names of the columns matching a regex (unanchored, case-insensitive by default)."""
    rx = re.compile(pattern, flags)
    return [c for c in df.columns if rx.search(c)]


def unpivot(df: DataFrame, ids: list[str], columns: list[str], name: str = "name",
            value: str = "value") -> DataFrame:
    """Wide to long, keeping missing values (one row per id tuple and column).

    Planned as a narrow ``Expand``: no shuffle.
    """
    if not columns:
        raise ValueError("unpivot needs at least one column")
    return df.unpivot(ids, columns, name, value)


def pivot(df: DataFrame, ids: list[str], names_from: str, values_from: str,
          values: list) -> DataFrame:
    """Long to wide without aggregating (one row per cell expected); absent cells are missing.

    The output columns are given up front, which fixes the schema and saves
    the job Spark would otherwise run to find them.
    """
    return df.groupBy(*ids).pivot(names_from, values).agg(F.first(values_from))


def pivot_fill(df: DataFrame, ids: list[str], names_from: str, values_from: str,
               values: list, fill) -> DataFrame:
    """As ``pivot``, with a constant in absent cells."""
    wide = pivot(df, ids, names_from, values_from, values)
    return wide.fillna({str(v): fill for v in values})


def explode_multiselect(df: DataFrame, column: str, token: str = "token",
                        index: str | None = None, sep: str = " ") -> DataFrame:
    """One row per token of a packed answer; a missing answer keeps one row with a missing token.

    Splitting is on each single separator, so a doubled separator yields an
    empty token. ``index`` numbers tokens from 1 (1 for a missing answer).
    """
    if index is None:
        return df.withColumn(token, F.explode_outer(split_tokens(column, sep)))
    out = df.select("*", F.posexplode_outer(split_tokens(column, sep)).alias("_pos", token))
    return out.withColumn(index, F.coalesce(F.col("_pos") + 1, F.lit(1))).drop("_pos")


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append rows matching columns by name; duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stack_surveys(frames: dict[str, DataFrame], column: str = "survey") -> DataFrame:
    """Append tables with a column naming each row's origin."""
    return union_by_name(*[f.withColumn(column, F.lit(name)) for name, f in frames.items()])


def dummy_suffix(column: str) -> str:
    """The code of a dummy column: the whole text after the double underscore."""
    return column.split("__", 1)[1]
