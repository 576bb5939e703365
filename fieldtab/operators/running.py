"""Running totals inside groups of any size.

One group, such as a common language, may hold a third of all rows. Rows are therefore dealt out by ranges
of their sorted order, and each range needs only the totals of the ranges before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtab.operators.joins import join_on_keys
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

# How the totals of two sets of rows are merged, by the name of the total.
MERGE = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def with_running(rows: DataFrame, group: str, order: list[str], measures: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add a running and a whole total per measure, over the rows of the same ``group`` in ``order``.

    ``measures`` maps a name to ``("sum" or "bit_xor", long column without nulls)``. The running total
    is named so and includes the row itself; the total of the whole group is ``<name>_whole``. Null is
    a group of its own, and nulls come first in the order. Rows that tie take their turns in some fixed order.
    """
    measured = rows.select("*", *(column.alias(f"_{name}") for name, (_, column) in measures.items()))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are cut by a sample, and ties have no order of their own: the written table fixes both.
    ranged = write_table(
        measured.repartitionByRange(parts, group, *order)
        .withColumns({"_part": F.spark_partition_id(), "_tie": F.monotonically_increasing_id()}),
        run_path(rows.sparkSession, "ranges"))
    total = lambda name, column: getattr(F, measures[name][0])(column)
    merged = lambda name, columns: reduce(MERGE[measures[name][0]], columns)

    parts_of_group = Window.partitionBy(group)
    earlier = parts_of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(group, "_part").agg(*(total(name, f"_{name}").alias(f"_{name}") for name in measures))
    before = sums.select(group, "_part", *(
        column for name in measures for column in (
            F.coalesce(total(name, f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}_before"),
            total(name, f"_{name}").over(parts_of_group).alias(f"{name}_whole"))))
    upto = Window.partitionBy(group, "_part").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *(total(name, f"_{name}").over(upto).alias(f"_{name}_local") for name in measures))
    return join_on_keys(local, before, [group, "_part"]).select(
        *rows.columns,
        *(merged(name, [F.col(f"_{name}_before"), F.col(f"_{name}_local")]).alias(name) for name in measures),
        *(f"{name}_whole" for name in measures))
