"""Small category domains taken from the data, for completing grids without joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def domain_values(df: DataFrame, column: str) -> list:
    """Distinct values of a coded column (missing included), fetched to the Spark driver.

    Only for columns whose values come from a fixed-size choice list (plus
    missing), so the result is bounded by the list, never by the data.
    """
    rows = df.select(column).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda v: (v is None, v))


def literal_array(values: list, type_name: str = "string") -> Column:
    """A literal array of the given values (missing values allowed)."""
    return F.array(*[F.lit(v).cast(type_name) for v in values]).cast(f"array<{type_name}>")


def spread_domain(df: DataFrame, column: str, values: list, type_name: str = "string") -> DataFrame:
    """Give every row of a small table one copy per domain value (a generator, not a join)."""
    return df.withColumn(column, F.explode(literal_array(values, type_name)))
