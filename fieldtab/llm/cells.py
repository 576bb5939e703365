"""Comparing the members of many small groups inside Arrow batches.

A near-duplicate search first deals its rows into cells whose members may be close. The cells
arrive sorted, so that their pairs can be compared with array operations over a whole batch.
Only the links that connect a cell are returned, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

#: Members of a cell that one comparison block may hold; fuller cells are compared block by block.
BLOCK = 2048
#: One row in so many is counted to find full cells. It only decides how work is dealt out.
COUNTED = 16


def deal_cells(rows: DataFrame, cell: str, member: str) -> DataFrame:
    """Partition rows by cell for comparison, full cells split into pairs of blocks.

    A cell of more than ``BLOCK`` members gets as many blocks as needed, and every pair of its
    blocks becomes a group of its own (``cell``, ``part``), so that no task meets a whole hot
    cell and every two members still meet.

    Full cells are few. They are written first, so that Spark knows their size and joins them to the
    rows without shuffling the rows once more.
    """
    full = (rows.where(F.pmod(F.xxhash64(member), F.lit(COUNTED)) == 0).groupBy(cell).count()
            .where(F.col("count") * COUNTED > BLOCK)
            .select(cell, F.ceil(F.col("count") * COUNTED / BLOCK).cast("int").alias("blocks")))
    full = write_table(full, run_path(rows.sparkSession, "full_cells"))
    own = F.pmod(F.hash(member, F.lit("block")), "blocks")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (
        F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    parts: Column = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(meets)
    return (rows.join(full, cell, "left").withColumn("part", F.explode(parts)).drop("blocks")
            .repartition(cell, "part").sortWithinPartitions(cell, "part"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The same rows, with no group cut between two batches."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        last = np.logical_and.reduce([batch[k].to_numpy() == batch[k].iloc[-1] for k in keys])
        start = int(np.argmax(last))
        rest = batch.iloc[start:]
        if start:
            yield batch.iloc[:start]
    if rest is not None:
        yield rest


def pairs_within(starts: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays of all pairs inside consecutive groups that begin at ``starts``."""
    ends = np.append(starts[1:], n)
    left = np.repeat(ends, ends - starts) - np.arange(n) - 1  # partners that still follow
    index = np.flatnonzero(left > 0)
    step = 1
    while len(index):
        yield index, index + step
        step += 1
        index = index[left[index] >= step]


def spanning_links(batch: pd.DataFrame, keys: list[str],
                   close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row positions of links that connect each group's close members as all close pairs would."""
    n = len(batch)
    values = [batch[k].to_numpy() for k in keys]
    new = np.ones(n, bool)
    new[1:] = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, n))
    root = np.arange(n)
    small = sizes <= 64
    in_small = np.repeat(small, sizes)
    chosen = np.flatnonzero(in_small)
    if len(chosen):
        sizes_small = sizes[small]
        begins = np.cumsum(sizes_small) - sizes_small
        found = [(chosen[a[hit]], chosen[b[hit]]) for a, b in pairs_within(begins, len(chosen))
                 if (hit := close(chosen[a], chosen[b])).any()]
        if found:
            join_roots(root, *map(np.concatenate, zip(*found)))
    for start, size in zip(starts[~small], sizes[~small]):
        own = np.arange(size)
        for k in range(size - 1):
            hit = np.flatnonzero(close(np.full(size - k - 1, start + k), np.arange(start + k + 1, start + size)))
            if len(hit):
                near = hit + k + 1
                roots = np.unique(np.append(own[near], own[k]))
                if len(roots) > 1:
                    own[np.isin(own, roots)] = roots[0]
        root[start:start + size] = own + start
    moved = np.flatnonzero(root != np.arange(n))
    return moved, root[moved]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Point every node of ``root`` at the smallest node that the links ``a``-``b`` reach."""
    while len(a):
        ends = root[a], root[b]
        low, high = np.minimum(*ends), np.maximum(*ends)
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root != (further := root[root])).any():
            root[:] = further
