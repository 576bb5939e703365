"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: columns ``node``, ``component``.

    Rounds of two steps turn the links into stars around each component's smallest node:
    first every node hands its larger neighbours to its smallest one, then its smaller ones.
    The minimum per node is combined before the shuffle and joined back, so a node with very
    many links is spread over tasks. Each round is written to the shared work folder; a lost
    executor costs at most one round. Links with a null end are ignored, and nodes without
    links do not appear.
    """
    save = lambda df: write_table(df, run_path(df.sparkSession, "components"))
    stars = save(links.where(F.col(left) != F.col(right))
                 .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    before = None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = state
        stars = save(_smaller_to_smallest(_larger_to_smallest(stars)))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("e")).select("e.*")
    smallest = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("first"))
    return (ends.join(smallest, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("first").alias("low")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("first"))
    return (links.join(smallest, "high")
            .select(F.explode(F.array(F.struct("high", F.col("first").alias("low")),
                                      F.struct(F.col("low").alias("high"), F.col("first").alias("low"))))
                    .alias("e")).select("e.*").where(F.col("high") != F.col("low")).distinct())
