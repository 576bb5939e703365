"""How much rows of the same group have in common, for groups of any size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one comparison holds on each side; larger groups are compared block by block on many tasks.
BLOCK_ROWS = 1024
#: Stands for NaN, which would otherwise read as a missing answer in an array of doubles.
NOT_A_NUMBER = -1.7976931348623157e308


def shares_in_common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of rows: columns with equal values over columns in which either has one (NaN: none)."""
    if len(left) * len(right) <= 4096:
        equal = (left[:, None, :] == right[None, :, :]).sum(axis=2)
    else:
        equal = np.zeros((len(left), len(right)), np.int32)
        for a, b in zip(left.T, right.T):
            equal += a[:, None] == b[None, :]
    either = left.shape[1] - np.isnan(left).astype(np.float32) @ np.isnan(right).astype(np.float32).T
    return np.divide(equal, either, out=np.zeros(equal.shape), where=either > 0)


def best_shares(values: np.ndarray, left: np.ndarray, same_block: bool) -> np.ndarray:
    """The best share of each row with a row of the other block, or with another row if there is only one block."""
    if same_block:
        shares = shares_in_common(values, values)
        np.fill_diagonal(shares, -1.0)
        return shares.max(axis=1)
    best = np.full(len(values), -1.0)
    if left.any() and not left.all():
        shares = shares_in_common(values[left], values[~left])
        best[left], best[~left] = shares.max(axis=1), shares.max(axis=0)
    return best


def best_matches(df: DataFrame, key: str, group: list[str], columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per row that shares its ``group`` with others: ``others``, their number, and ``match``, the best share in common.

    The share is the number of numeric ``columns`` with equal values, over those in which at least one of
    the two rows has a value; 0 if there is none. ``key`` is unique. Rows with a missing group column
    belong to no group. All pairs are compared: a group of more than ``block_rows`` rows is dealt into blocks,
    and every two blocks meet in a task of their own.
    """
    sizes = df.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    answers = [F.nanvl(F.col(c).cast("double"), F.lit(NOT_A_NUMBER)).alias(f"_answer{i}") for i, c in enumerate(columns)]
    names = [f"_answer{i}" for i in range(len(columns))]
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    dealt = (df.select(key, *group, *answers).join(sizes, group)
             .withColumn("own", F.pmod(F.xxhash64(key), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}))

    meeting = [*group, "first", "second"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chain(batches, [None]):
            rows = pd.concat([part for part in (rest, batch) if part is not None], ignore_index=True)
            if not len(rows):
                continue
            new = np.append(True, np.logical_or.reduce([rows[c].to_numpy()[1:] != rows[c].to_numpy()[:-1] for c in meeting]))
            starts = np.append(np.flatnonzero(new), len(rows))
            if batch is not None:  # the last meeting may go on in the next batch
                starts = starts[:-1]
            rest, rows = rows.iloc[starts[-1]:], rows.iloc[:starts[-1]]
            values, left = rows[names].to_numpy(np.float64), (rows["own"] == rows["first"]).to_numpy()
            same = (rows["first"] == rows["second"]).to_numpy()
            best = [best_shares(values[a:b], left[a:b], same[a]) for a, b in zip(starts[:-1], starts[1:])]
            yield rows[[key, *group]].assign(others=rows["size"] - 1, match=np.concatenate([*best, np.zeros(0)]))

    kinds = {field.name: field.dataType.simpleString() for field in df.schema}
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in [key, *group]), "others long", "match double"])
    return (dealt.repartition(*meeting).sortWithinPartitions(*meeting).mapInPandas(compare, schema)
            .groupBy(key, *group, "others").agg(F.max("match").alias("match")))
