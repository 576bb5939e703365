"""The nearest of many places on a sphere, for many places at once.

Places and targets are cut into blocks of about equal size along a curve that keeps neighbours together. Each
place first looks in its own block. What it finds there bounds the distance, and only the places that may have a
closer target in another block visit that block too. Distances are straight lines through the globe, so neither
the poles nor the 180th meridian need special care.

Inside a block, groups of places are paired with groups of targets. A pair is opened, down to single places,
only if it may hold the nearest target: one no farther away at best than another one is at worst.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

#: Places and targets in a block, about.
BLOCK = 200_000
AXES = ("x", "y", "z")
CURVE_BITS = 21  # per axis; places that share all of them are at most 11 metres apart on the Earth
#: Pairs of groups that are compared at once, about.
PAIRS = 1 << 20
#: Relative and absolute room for rounding when groups are left out by their distances.
SLACK = 1e-9, 1e-14


def _position(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Where a place (degrees) lies on the unit sphere."""
    a, b = F.radians(lat), F.radians(lon)
    return F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)


def _curve(lat: Column, lon: Column) -> Column:
    """Place on a curve through the globe: the bits of the three axes in turn."""
    digits = [F.lpad(F.bin(F.least(F.floor((at + 1) * 2.0 ** (CURVE_BITS - 1)), F.lit(2 ** CURVE_BITS - 1))), CURVE_BITS, "0")
              for at in _position(lat, lon)]
    turns = F.array_join(F.zip_with(F.split(digits[0], ""), F.arrays_zip(*(F.split(d, "").alias(a) for d, a in zip(digits[1:], "yz"))),
                                    lambda x, yz: F.concat(x, yz["y"], yz["z"])), "")
    return F.conv(turns, 2, 10).cast("long")


def _boxes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest position in each group of ``size`` consecutive places."""
    starts = np.arange(0, len(at), size)
    return np.minimum.reduceat(at, starts), np.maximum.reduceat(at, starts)


def nearest_squares(places: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared half chord from each place to its nearest target; rows are ``lat``, ``lon`` in curve order."""
    def position(degrees: np.ndarray) -> np.ndarray:
        a, b = np.radians(degrees).T
        return np.c_[np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)]

    near, far = position(places), position(targets)
    ahead = round(np.log2(len(places) / len(targets)) / 2)  # so that groups of both sides are about equally wide
    top = int(np.ceil(np.log2(max(len(places) / 4.0 ** ahead, len(targets))) / 2)) + 1
    sizes = [(4 ** max(k + ahead, 0), 4 ** max(k, 0)) for k in range(top, min(0, -ahead) - 1, -1)]
    far_boxes = {size: _boxes(far, size) for _, size in sizes}
    near_boxes = {size: _boxes(near, size) for size, _ in sizes}
    out = np.full(len(places), np.inf)
    open_ = [(0, np.zeros(1, int), np.zeros(1, int))]
    while open_:
        level, a, b = open_.pop()
        if len(a) > PAIRS // 16 and (middle := (a.min() + a.max() + 1) // 2) > a.min():  # a group's pairs stay together
            low = a < middle
            open_ += [(level, a[low], b[low]), (level, a[~low], b[~low])]
            continue
        if level + 1 == len(sizes):
            (lat1, lon1), (lat2, lon2) = np.radians(places[a]).T, np.radians(targets[b]).T
            square = np.sin((lat1 - lat2) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
            np.minimum.at(out, a, square)
            continue
        (size_a, size_b), (next_a, next_b) = sizes[level], sizes[level + 1]
        parts_a, parts_b = np.arange(size_a // next_a), np.arange(size_b // next_b)
        a, b = np.broadcast_arrays((a[:, None] * len(parts_a) + parts_a)[:, :, None], (b[:, None] * len(parts_b) + parts_b)[:, None])
        (low_a, high_a), (low_b, high_b) = near_boxes[next_a], far_boxes[next_b]
        a, b = a.ravel(), b.ravel()
        there = (a < len(low_a)) & (b < len(low_b))
        a, b = a[there], b[there]
        least = (np.maximum(np.maximum(low_b[b] - high_a[a], low_a[a] - high_b[b]), 0) ** 2).sum(axis=1)
        greatest = (np.maximum(high_b[b] - low_a[a], high_a[a] - low_b[b]) ** 2).sum(axis=1)
        first = a.min()
        enough = np.full(a.max() - first + 1, np.inf)
        np.minimum.at(enough, a - first, greatest)
        kept = least <= enough[a - first] * (1 + SLACK[0]) + SLACK[1]
        open_.append((level + 1, a[kept], b[kept]))
    return out


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of one block in curve order, with ``square`` for its places if the block has targets."""
    rows = rows.sort_values("curve", ignore_index=True)
    target, at = rows["target"].to_numpy(bool), rows[["lat", "lon"]].to_numpy()
    square = np.full(len(rows), np.inf)
    if target.any() and not target.all():
        square[~target] = nearest_squares(at[~target], at[target])
    return rows.assign(square=square)


def _search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = list(batches)
    if rows:
        yield _search(pd.concat(rows))


def _box_distances() -> tuple[Column, Column]:
    """Squares of the least and the greatest distance that two places in two boxes can have."""
    least = greatest = F.lit(0.0)
    for axis in AXES:
        ahead = F.col(f"to_low_{axis}") - F.col(f"from_high_{axis}")
        behind = F.col(f"from_low_{axis}") - F.col(f"to_high_{axis}")
        farthest = F.greatest(F.col(f"to_high_{axis}") - F.col(f"from_low_{axis}"), F.col(f"from_high_{axis}") - F.col(f"to_low_{axis}"))
        least, greatest = least + F.greatest(ahead, behind, F.lit(0.0)) ** 2, greatest + farthest ** 2
    return least, greatest


def _visits(searched: DataFrame) -> DataFrame:
    """Places with each other block (``to``) that may hold a closer target than their own."""
    located = searched.select("*", *(at.alias(axis) for axis, at in zip(AXES, _position(F.col("lat"), F.col("lon")))))
    box = lambda side: [bound(axis).alias(f"{side}_{name}_{axis}") for axis in AXES for name, bound in (("low", F.min), ("high", F.max))]
    # One row per block. Pairs of blocks are few next to the places.
    own = located.where("NOT target").groupBy("block").agg(*box("from"), F.max("square").alias("farthest"))
    other = located.where("target").groupBy(F.col("block").alias("to")).agg(*box("to"))
    least, greatest = _box_distances()
    pairs = write_table(own.crossJoin(other).withColumns({"least": least, "greatest": greatest}), run_path(searched.sparkSession, "blocks"))
    within = lambda distance, bound: distance <= bound * (1 + SLACK[0]) + SLACK[1]
    enough = pairs.groupBy("block").agg(F.min("greatest").alias("enough"))
    pairs = (pairs.join(enough, "block").where(F.col("to") != F.col("block"))
             .where(within(F.col("least"), F.least("enough", F.col("farthest") * 4)))
             .select("block", "to", "enough", *(f"to_{name}_{axis}" for name in ("low", "high") for axis in AXES)))
    points = located.where("NOT target").select("block", "lat", "lon", "curve", "square", *(
        F.col(axis).alias(f"from_{name}_{axis}") for name in ("low", "high") for axis in AXES))
    return (points.join(F.broadcast(pairs), "block").where(within(_box_distances()[0], F.least("enough", F.col("square") * 4)))
            .select("to", "lat", "lon", "curve"))


def nearest_distances(places: DataFrame, targets: DataFrame, lat: str, lon: str, radius: float, block: int = BLOCK) -> DataFrame:
    """Every distinct place with its ``distance`` to the nearest target, as ``lat``, ``lon``, ``distance``.

    Positions are finite degrees in columns ``lat`` and ``lon`` of both tables, and ``distance`` is
    in the unit of ``radius``. Equal positions are 0 apart. Without any target the result is empty.
    ``block`` places and targets are compared by one task, about.
    """
    spark = places.sparkSession
    side = lambda rows, target: rows.select(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"), F.lit(target).alias("target"))
    points = write_table(side(places, False).unionByName(side(targets, True)).distinct()
                         .withColumn("curve", _curve(F.col("lat"), F.col("lon"))), run_path(spark, "nearest"))
    fields = "lat double, lon double, target boolean, curve long, block int, square double"
    searched = write_table(points.repartitionByRange(points.count() // block + 1, "curve").withColumn("block", F.spark_partition_id())
                           .mapInPandas(_search_partition, fields), run_path(spark, "nearest"))
    visits = write_table(_visits(searched), run_path(spark, "nearest"))
    # A block with very many visitors is searched by several tasks.
    parts = visits.groupBy("to").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    visitors = visits.join(F.broadcast(parts), "to").select(
        "to", F.pmod(F.xxhash64("lat", "lon"), "parts").cast("int").alias("part"), "lat", "lon", "curve", F.lit(False).alias("target"))
    visited = searched.where("target").join(F.broadcast(parts), F.col("block") == F.col("to")).select(
        "to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "lat", "lon", "curve", "target")
    elsewhere = visitors.unionByName(visited).groupBy("to", "part").applyInPandas(
        lambda rows: _search(rows).query("not target")[["lat", "lon", "square"]], "lat double, lon double, square double")
    return (searched.where("NOT target").select("lat", "lon", "square").unionByName(elsewhere)
            .groupBy("lat", "lon").agg(F.min("square").alias("square")).where(F.col("square") < float("inf"))
            .select("lat", "lon", (F.asin(F.sqrt(F.least("square", F.lit(1.0)))) * (2 * radius)).alias("distance")))
