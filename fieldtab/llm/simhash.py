"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is 1 if it is set in more than half of the hashes of a text's word shingles,
so similar texts differ in few bits. Two fingerprints are linked if they differ in at most
``distance`` bits, and every document gets the smallest id it can reach over links.

To find the links, a fingerprint is mapped to the number of ones in each of its two-bit segments.
The Manhattan distance of two such count vectors is never more than the number of differing bits.
The vectors are dealt into grid cells: segments are gathered in groups, and a cell is the counts
of a few groups. Two vectors at distance d differ in at most d groups, so with d + 3 groups and
a cell for every three of them, each near pair shares a cell. Cell members are compared by
Manhattan distance first and by their bits then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldtab.llm.cells import deal_cells, spanning_links, whole_groups
from fieldtab.llm.components import connected_components
from fieldtab.llm.tables import table
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
SHARED_GROUPS = 3
EVERY_OTHER_BIT = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text; 0 without words, and for a null text."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of column ``text`` as a long holding the same 64 bits."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return fingerprints(docs[text])


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Ones per two-bit segment, written in unary: 00, 01 or 11.

    The Manhattan distance of two count vectors is then the number of differing bits.
    """
    every = np.uint64(EVERY_OTHER_BIT)
    shifted = bits >> np.uint64(1)
    return ((bits | shifted) & every) | ((bits & shifted & every) << np.uint64(1))


def grid_cells(bits: Column, distance: int) -> Column:
    """The cells of a fingerprint: its counts on every three of ``distance + 3`` segment groups."""
    every, low = F.lit(EVERY_OTHER_BIT), F.shiftrightunsigned(bits, 1)
    counts = (bits.bitwiseOR(low).bitwiseAND(every)).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(low).bitwiseAND(every), 1))
    groups = distance + SHARED_GROUPS
    edges = [round(32 * g / groups) * 2 for g in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    as_long = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*(F.xxhash64(F.lit(k), counts.bitwiseAND(as_long(sum(chosen))))
                     for k, chosen in enumerate(combinations(masks, SHARED_GROUPS))))


def near_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) between the ids of fingerprints at most ``distance`` bits apart.

    ``distinct`` has one row per fingerprint: ``bits`` and an ``id``. The links connect the same
    fingerprints as all near pairs would, but are far fewer in a dense group.
    """
    cells = deal_cells(distinct.select("id", "bits", F.explode(grid_cells(F.col("bits"), distance)).alias("cell")),
                       "cell", "bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["cell", "part"]):
            bits = batch["bits"].to_numpy().view(np.uint64)
            counts, ids = segment_counts(bits), batch["id"].to_numpy()

            def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                near = np.bitwise_count(counts[a] ^ counts[b]) <= distance
                near[near] = np.bitwise_count(bits[a[near]] ^ bits[b[near]]) <= distance
                return near

            a, b = spanning_links(batch, ["cell", "part"], close)
            yield pd.DataFrame({"a": ids[a], "b": ids[b]}).drop_duplicates()

    return cells.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Null and empty texts have fingerprint 0 and link like any other. Repeated rows keep a row
    each. A null id joins a component but never names one. Other columns are ignored.
    """
    prints = write_table(docs.select(F.col(doc_id).alias("doc_id"),
                                     with_fingerprints(docs, text, shingle_words).alias("bits")),
                         run_path(docs.sparkSession, "fingerprints"))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    components = connected_components(near_fingerprints(distinct.where("id IS NOT NULL"), distance), "a", "b")
    named = (distinct.join(components, F.col("id") == F.col("node"), "left")
             .select("bits", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group.

    If several rows have that id, one of them stays. Rows without an id cannot be told apart and stay.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, distance=distance)
    chosen = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("_rows"))
    kept = docs.join(chosen, "doc_id").select(*docs.columns, "_rows")
    single, repeated = kept.where("_rows = 1"), kept.where("_rows > 1")
    return (single.unionByName(repeated.dropDuplicates(["doc_id"])).select(*docs.columns)
            .unionByName(docs.where("doc_id IS NULL")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"))
