"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves.

A node stands for a distinct sequence of first turns; its members are the conversations that begin with it. Texts
that many members share need to be encoded or cached only once.

Conversations are cut into blocks of ``BLOCK_TURNS`` turns and grouped by the digests of one block after the other.
Most blocks follow their predecessor alone, so every turn in them has the block's members. Only where
sibling blocks follow the same predecessor are the turns inside them grouped, to find where they part.

Sums over a subtree need no walk through it. Every node is owned by its smallest member, and the owners of a
node's descendants are members of that node. So a subtree's sum is what its members own in total, less what the
node's own owner owns above the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtab.operators.running import with_running
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "key1", "key2"]


def turn_digests(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``turn``, ``digest`` of role and text, and ``words`` of the text, for every turn.

    A null role or text counts as empty. Rows without a conversation id are left out.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block, with the keys of the prefixes before and after the block.

    A prefix's key is the exclusive or of its turns' hashes, which depend on the turn's place.
    """
    placed = with_running(turns, "conv_id", ["turn", "digest"], {"depth": ("sum", F.lit(1).cast("long"))})
    blocks = placed.select(
        "conv_id", F.col("depth_whole").alias("length"), F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block"),
        F.struct("depth", *(F.xxhash64(F.lit(k), "depth", "digest").alias(f"key{k}") for k in (1, 2)), "words").alias("turn")
    ).groupBy("conv_id", "length", "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), *(F.bit_xor(f"turn.key{k}").alias(f"own{k}") for k in (1, 2)))
    chained = with_running(blocks, "conv_id", ["block"], {f"after{k}": ("bit_xor", F.col(f"own{k}")) for k in (1, 2)})
    return write_table(chained.select("conv_id", "length", "block", "turns", "after1", "after2",
                                      *(F.col(f"after{k}").bitwiseXOR(F.col(f"own{k}")).alias(f"before{k}") for k in (1, 2))),
                       run_path(turns.sparkSession, "prefixes"))


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """The node at each turn of each block, with its parent's key; other columns are repeated."""
    def key(k: int, upto: Column) -> Column:
        return F.aggregate(F.slice("turns", F.lit(1), upto), F.col(f"before{k}"), lambda x, turn: x.bitwiseXOR(turn[f"key{k}"]))

    others = [c for c in blocks.columns if c not in ("turns", "block", "before1", "before2", "after1", "after2")]
    nodes = F.transform("turns", lambda turn, i: F.struct(
        turn["depth"].alias("depth"), key(1, i + 1).alias("key1"), key(2, i + 1).alias("key2"),
        key(1, i).alias("parent1"), key(2, i).alias("parent2"), turn["words"].alias("words")))
    return blocks.select(*others, F.explode(nodes).alias("node")).select("node.*", *others)


def _member_totals(blocks: DataFrame, measures: list[str]) -> DataFrame:
    """Every node below the root with its smallest member and the sums of its members' ``measures``."""
    totals = [F.min("conv_id").alias("conv_id"), *(F.sum(m).alias(m) for m in measures)]
    same = ["turns", "before1", "before2"]
    distinct = write_table(blocks.groupBy("block", "after1", "after2").agg(*totals, *(F.first(c).alias(c) for c in same)),
                           run_path(blocks.sparkSession, "prefixes"))
    only = (distinct.groupBy("block", "before1", "before2").agg(F.count("*").alias("siblings"), F.first(F.struct("*")).alias("only"))
            .where("siblings = 1").select("only.*"))
    parting = distinct.join(only, ["block", "after1", "after2"], "left_anti")
    refined = _turn_nodes(parting).groupBy(*NODE).agg(*totals, *(F.first(c).alias(c) for c in ("parent1", "parent2", "words")))
    return _turn_nodes(only).unionByName(refined)


def _joined_ids(ends: DataFrame) -> DataFrame:
    """Per node in ``ends``, the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    A digest is made from front to back, so one task reads all of a node's ids, but as a stream of
    ready-made pieces, which many tasks have sorted and joined.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = batch.groupby(NODE, sort=False)["conv_id"]
            yield runs.agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c] for c in NODE), batch["ids"]):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    key = "depth long, key1 long, key2 long"
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ids = ends.select(*NODE, "conv_id").repartitionByRange(parts, *NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    return (sorted_ids.mapInPandas(pieces, f"{key}, first long, ids string")
            .repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(digests, f"{key}, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (the order, nulls first), ``digest`` and ``words``, as ``turn_digests`` gives
    them. Turns with the same number follow in the order of their digests; repeated rows are turns of their own.
    A row with a null digest is no turn, but makes its conversation count even if it has none. An empty table has no
    nodes. Returned per node:

    - ``conv_id``, its smallest member, ``depth``, and ``parent_conv_id``, the parent's ``conv_id``
    - ``n_convs`` members, ``n_children``, and ``n_leaves``, the childless nodes of its subtree
    - ``saved_tokens``: words that need no second encoding if the subtree's texts are shared
    - ``ends_sha256``: digest of the ids of the members that have no further turn
    """
    spark = turns.sparkSession
    blocks = _blocks(turns.where("digest IS NOT NULL").select("conv_id", "turn", "digest", "words"))
    nodes = _member_totals(blocks.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"])
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2")
                             ).agg(F.count("*").alias("n_children"))
    nodes = write_table(nodes.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
        "saved": (F.col("n_convs") - 1) * F.col("words"),
        "leaf": F.col("n_children").isNull().cast("long")}), run_path(spark, "prefixes"))

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    below = _member_totals(blocks.join(owned, "conv_id"), ["saved", "leaf"]).select(
        *NODE, F.col("saved").alias("saved_by_members"), F.col("leaf").alias("leaves_of_members"))
    upto = with_running(nodes, "conv_id", ["depth"], {"saved_upto": ("sum", F.col("saved")), "leaves_upto": ("sum", F.col("leaf"))})
    summed = upto.join(below, NODE).select(
        *NODE, "parent1", "parent2", "conv_id", "n_convs", "n_children",
        (F.col("leaves_of_members") - F.col("leaves_upto") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_by_members") - F.col("saved_upto") + F.col("saved")).alias("saved_tokens"))

    everyone = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.count("digest").alias("turns"))
    zero = F.lit(0).cast("long")
    facts = [everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
             nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))]
    root = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).agg(
        *(F.max(c).alias(c) for fact in facts for c in fact.columns)).where("n_convs > 0").select(
        *(zero.alias(c) for c in NODE), F.lit(None).cast("long").alias("parent1"), F.lit(None).cast("long").alias("parent2"),
        "conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        F.coalesce("saved_tokens", zero).alias("saved_tokens"))
    ends = blocks.where(f"block = (length - 1) div {BLOCK_TURNS}").select(
        F.col("length").alias("depth"), F.col("after1").alias("key1"), F.col("after2").alias("key2"), "conv_id").unionByName(
        everyone.where("turns = 0").select(*(zero.alias(c) for c in NODE), "conv_id"))

    trie = write_table(summed.unionByName(root), run_path(spark, "prefixes"))
    parents = trie.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"),
                          F.col("conv_id").alias("parent_conv_id"))
    return (trie.join(parents, ["depth", "parent1", "parent2"], "left").join(_joined_ids(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
