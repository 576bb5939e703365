"""Joins: dimensions, choice-list decoding, attribute transfer and completion grids.

Choice lists have a fixed size, so they are broadcast explicitly. Tables that
grow with the survey (the EA frame, household tables) are joined without a
hint: Catalyst broadcasts them only when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks the
real size after each shuffle, and larger sides fall back to a sort-merge
join whose skewed partitions are split by the skew-join rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtab.functions.text import code_text
from fieldtab.operators.domains import spread_domain


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on same-named keys where missing keys match each other.

    The right side's keys are renamed first, so a table can be joined to
    an aggregate of itself without ambiguous columns; the result keeps the
    left side's keys and the right side's other columns.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    on = reduce(lambda a, b: a & b,
                [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)])
    return left.join(renamed, on, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def attach_dimension(df: DataFrame, dim: DataFrame, on: str, columns: list[str],
                     rename: dict[str, str] | None = None) -> DataFrame:
    """Left-join dimension attributes by exact key equality (case and spaces matter)."""
    rename = rename or {}
    side = dim.select(F.col(on).alias("_dim_key"),
                      *[F.col(c).alias(rename.get(c, c)) for c in columns])
    out = df.join(side, df[on] == side["_dim_key"], "left").drop("_dim_key")
    return out


def choice_list(choices: DataFrame, survey: str, list_name: str) -> DataFrame:
    """One survey's list as ``(name, label, position)``.

    Codes are unique within a list: loading the lists (``choice_list_load``)
    fails on a repeated code, so decoding needs no deduplication shuffle.
    """
    return (choices.where((F.col("survey") == survey) & (F.col("list_name") == list_name))
            .select("name", "label", "position"))


def decode_labels(df: DataFrame, code: Column | str, choices: DataFrame, survey: str,
                  list_name: str, label_as: str, position_as: str | None = None) -> DataFrame:
    """Add the label (and optionally the position) of a text code from one choice list.

    The code matches ``name`` exactly; a missing or unlisted code gets a
    missing label.
    """
    code_col = F.col(code) if isinstance(code, str) else code
    listed = choice_list(choices, survey, list_name)
    cols = [F.col("name").alias("_code"), F.col("label").alias(label_as)]
    if position_as:
        cols.append(F.col("position").alias(position_as))
    side = F.broadcast(listed.select(*cols))
    keyed = df.withColumn("_key", code_col)
    return keyed.join(side, keyed["_key"] == side["_code"], "left").drop("_key", "_code")


def decode_int_codes(df: DataFrame, columns: dict[str, str], choices: DataFrame,
                     survey: str, list_name: str) -> DataFrame:
    """Decode integer code columns, each to its own label column, via their decimal text."""
    for code_col, label_col in columns.items():
        df = decode_labels(df, code_text(code_col), choices, survey, list_name, label_col)
    return df


def join_frequent_keys(df: DataFrame, side: DataFrame, key: str, row_id: str, copies: int = 16) -> DataFrame:
    """Left-join a table with one row per ``key`` when a few keys hold a large share of ``df``.

    Rows of a key are dealt over ``copies`` tasks by a hash of ``row_id``, and each task gets the key's row of the
    small side. If Spark finds that side small enough to broadcast, nothing is shuffled at all.
    """
    copied = side.select(F.col(key).alias("_side_key"), *[c for c in side.columns if c != key],
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"))
    own = F.pmod(F.xxhash64(df[row_id]), F.lit(copies))
    return df.join(copied, (df[key] == copied["_side_key"]) & (own == copied["_copy"]), "left").drop("_side_key", "_copy")


def transfer_attribute(target: DataFrame, source: DataFrame, key: str, attr: str, row_id: str) -> DataFrame:
    """Copy a per-key attribute from another table; fails when a key carries two values.

    The source is reduced to one row per key first, so the join never
    repeats or drops target rows. ``row_id`` tells the target's rows apart.
    """
    values = (source.where(F.col(attr).isNotNull()).groupBy(key)
              .agg(F.min(attr).alias("_lo"), F.max(attr).alias("_hi")))
    checked = values.select(
        key,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.raise_error(F.concat(F.lit(f"conflicting {attr} for {key} "),
                                          F.col(key).cast("string"))))
        .cast("double").alias(attr))
    return join_frequent_keys(target, checked, key, row_id)


def attach_parent(roster: DataFrame, parent: DataFrame, roster_key: str, parent_key: str,
                  columns: list[str]) -> DataFrame:
    """Inner-join roster rows to their parent row's attributes."""
    side = parent.select(F.col(parent_key).alias("_parent_key"), *columns)
    return roster.join(side, roster[roster_key] == side["_parent_key"], "inner").drop("_parent_key")


def join_blocks(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Join two one-row-per-id blocks of questions on their ids (missing ids match)."""
    return join_on_keys(a, b, keys, "left").select(
        *keys, *[c for c in a.columns if c not in keys], *[c for c in b.columns if c not in keys])


def complete_with_domain(df: DataFrame, keys: list[str], category: str, domain: list,
                         fill: dict) -> DataFrame:
    """Give every observed key tuple one row per value of ``domain``, then fill.

    The domain is a short literal list (category levels), exploded onto the
    distinct key tuples, so no join against a second table is needed.
    """
    grid = spread_domain(df.select(*keys).distinct(), category, domain)
    return join_on_keys(grid, df, [*keys, category], "left").fillna(fill)
