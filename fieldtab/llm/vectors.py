"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms, three times) and hashed to
the largest coordinate and its sign: the nearest corner of a cross-polytope. Several rotations give
one key. Each vector is stored under its own key and also under its next best keys, so near pairs
that fall on two sides of a border still meet. Vectors that share a key are compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm.cells import deal_cells, pairs_within, whole_groups
from fieldtab.llm.components import connected_components
from fieldtab.llm.tables import table
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

LEAST_COSINE = 0.93
#: Hash tables, rotations per key, and keys that each vector probes in a table.
TABLES, ROTATIONS, PROBES = 8, 2, 3
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows; their length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """For unit vectors: (vectors, TABLES * PROBES) keys, the likeliest buckets of every table."""
    n, width = len(vectors), 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((n, width))
    padded[:, :vectors.shape[1]] = vectors
    rng, keys = np.random.default_rng(SEED), []
    for t in range(TABLES):
        corners, losses = [], []
        for _ in range(ROTATIONS):
            x = padded
            for _ in range(3):
                x = hadamard(x * rng.choice([-1.0, 1.0], width))
            best = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
            top = np.take_along_axis(x, best, axis=1)
            corners.append(2 * best + (top < 0))
            losses.append(np.abs(top[:, 0]) - np.abs(top[:, 1]))
        # The best corner everywhere, then the second best in the one rotation where it costs least, and so on.
        own = sum(c[:, 0] * (2 * width) ** k for k, c in enumerate(corners))
        probes = [own]
        swaps = np.argsort(np.stack(losses, axis=1), axis=1, kind="stable")
        moves = np.stack([(c[:, 1] - c[:, 0]) * (2 * width) ** k for k, c in enumerate(corners)], axis=1)
        probes += [own + np.take_along_axis(moves, swaps[:, k:k + 1], axis=1)[:, 0] for k in range(PROBES - 1)]
        keys += [t * (2 * width) ** ROTATIONS + p for p in probes]
    return np.stack(keys, axis=1).astype(np.int64)


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_pairs(distinct: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Pairs (``a``, ``b``, a < b) of ids with the same label and a cosine of ``least_cosine`` or more.

    ``distinct`` holds ``id``, ``label`` and ``vector``, of one length and without zeros or gaps.
    """
    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(bucket_keys(unit(vectors))) if len(vectors) else [], dtype=object)

    hashed = distinct.withColumn("cell", F.explode(F.array_distinct(keys("vector"))))
    cells = deal_cells(hashed.withColumn("cell", F.xxhash64("label", "cell")), "cell", "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["cell", "part"]):
            x, ids, labels = unit(batch["vector"]), batch["id"].to_numpy(), batch["label"].to_numpy()
            new = (np.diff(batch["cell"].to_numpy(), prepend=0) != 0) | (np.diff(batch["part"].to_numpy(), prepend=-1) != 0)
            new[0] = True
            for left, right in pairs_within(np.flatnonzero(new), len(batch)):
                for k in range(0, len(left), 1 << 15):
                    a, b = left[k:k + (1 << 15)], right[k:k + (1 << 15)]
                    near = (np.einsum("nd,nd->n", x[a], x[b]) >= least_cosine) & (labels[a] == labels[b])
                    if near.any():
                        ends = np.sort(np.stack([ids[a[near]], ids[b[near]]]), axis=0)
                        yield pd.DataFrame({"a": ends[0], "b": ends[1]})

    return cells.mapInPandas(compare, "a long, b long").where("a < b").distinct()


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; only equal labels are compared. Equal
    vectors are searched once and counted with the number of their rows. Vectors that are null,
    zero or not finite in every component, and rows with a null label, link with nothing.
    """
    value = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(
        F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
        & F.exists(value, lambda v: v != 0), F.lit(False)))
    rows = write_table(vectors.select("vec_id", "label", value.alias("vector"), usable.alias("usable")),
                       run_path(vectors.sparkSession, "vectors"))
    good = rows.where("usable").withColumn("same", F.xxhash64("label", F.transform("vector", lambda v: v + 0.0)))
    # Equal vectors are told apart by value, the hash only keeps the grouping key short.
    distinct = good.groupBy("same", "label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = write_table(distinct, run_path(vectors.sparkSession, "distinct-vectors"))
    pairs = write_table(near_pairs(distinct.select("id", "label", "vector"), least_cosine),
                        run_path(vectors.sparkSession, "near-vectors"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("e")).select("e.*")
    linked = (both.join(distinct.select(F.col("id").alias("other"), "copies"), "other")
              .groupBy("id").agg(F.sum("copies").alias("others")))
    components = connected_components(pairs, "a", "b").withColumnRenamed("node", "id")
    named = (distinct.join(linked, "id", "left").join(components, "id", "left").select(
        "same", "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    found = good.join(named, ["same", "label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate component of every vector."""
    return link_vectors(table(spark, sf_dir, "embeddings"))
