"""A hash tree over a dataset, with proofs that a row belongs to it.

Every row is a leaf. The leaves of a group (such as a language) are sorted, and every ``FANOUT`` consecutive
nodes get a parent until one node, the group's root, remains. The group roots get parents likewise, up to the
root of the dataset. A change of any value, row or order changes that root.

Each level is one aggregation: conditional aggregates put the digests of a parent's children into one column
per slot. All slot columns concatenated give the parent's digest, and all but a child's own are its siblings,
which is what a proof consists of. Nothing but the number of levels reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtab.operators.running import with_running
from fieldtab.operators.joins import join_on_keys
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

FANOUT = 8


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)))


@dataclass
class Tree:
    """The levels of one tree per group, lowest first, and each group's top node.

    A level has a row per parent: ``group``, ``place`` (0, 1, ... in the group), ``slots`` (its children's
    digests in order) and ``digest``. A group that has a single node left is handed up unchanged,
    with ``hashed`` false. ``tops`` has ``group`` and ``digest``.
    """
    levels: list[DataFrame]
    tops: DataFrame


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    slots = [f"slot{k}" for k in range(fanout)]
    children = nodes.groupBy("group", F.expr(f"place div {fanout}").alias("place"), "size").agg(
        *(F.max(F.when(F.col("place") % fanout == k, F.col("digest"))).alias(name) for k, name in enumerate(slots)))
    hashed = F.col("size") > 1
    return children.select(
        "group", "place", F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"), hashed.alias("hashed"),
        F.array(*slots).alias("slots"),
        F.when(hashed, digest(F.concat_ws("", *slots))).otherwise(F.col("slot0")).alias("digest"))


def grow(nodes: DataFrame, fanout: int = FANOUT) -> Tree:
    """The trees over ``nodes``: ``group``, ``place``, ``size`` (nodes of the group) and ``digest``."""
    largest, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    nodes = nodes.select("group", "place", "size", "digest")
    while largest > 1:
        nodes = write_table(_parents(nodes, fanout), run_path(nodes.sparkSession, "manifest"))
        levels.append(nodes)
        largest = -(-largest // fanout)
    return Tree(levels, nodes.select("group", "digest"))


def _with_steps(nodes: DataFrame, tree: Tree, above: DataFrame, fanout: int) -> DataFrame:
    """Add the ``steps`` from each node to the root of the dataset, and what else ``above`` tells of its group.

    ``above`` has a row per group with the ``steps`` from the group's top node. They are handed down from parents
    to children, level by level, so each join finds at most ``fanout`` children of a parent.
    """
    if not tree.levels:
        return join_on_keys(nodes, above, ["group"])
    told = [c for c in above.columns if c not in ("group", "steps")]
    parents = join_on_keys(tree.levels[-1], above, ["group"])
    for children in [*reversed(tree.levels[:-1]), nodes]:
        handed = parents.select("group", F.col("place").alias("parent"), F.col("hashed").alias("has_siblings"),
                                F.col("slots").alias("siblings"), F.col("steps").alias("further"), *told)
        slot = (F.col("place") % fanout).cast("int")
        step = F.struct(F.array_join(F.slice("siblings", F.lit(1), slot), "").alias("before"),
                        F.array_join(F.slice("siblings", slot + 2, F.lit(fanout)), "").alias("after"))
        parents = join_on_keys(children.withColumn("parent", F.expr(f"place div {fanout}")), handed, ["group", "parent"]
                               ).select(*children.columns, *told, F.when(F.col("has_siblings"), F.concat(F.array(step), "further"))
                                        .otherwise(F.col("further")).alias("steps"))
    return parents


def inclusion_proofs(rows: DataFrame, group: str, order: str, leaf: str, keep: list[str], fanout: int = FANOUT) -> DataFrame:
    """Columns ``keep`` of every row with its ``leaf``, ``subroot``, ``root`` and ``steps``.

    Rows are leaves with the digest in column ``leaf``, sorted by ``order`` in each ``group``, nulls first. Rows
    equal in ``order`` are sorted by their digests, so repeated rows are leaves of their own with a proof each.
    Groups are sorted by their UTF-8 bytes; null is a group and the first. ``steps`` lists, from the leaf to the root, the
    digests ``before`` and ``after`` the own node, concatenated. A group of one row has its leaf as ``subroot``.
    An empty table gives an empty result. Other columns are ignored.
    """
    one = {"n": ("sum", F.lit(1).cast("long"))}
    placed = lambda nodes, by: with_running(nodes, "group", by, one).withColumns(
        {"place": F.col("n") - 1, "size": F.col("n_whole")}).drop("n", "n_whole")
    leaves = write_table(placed(rows.select(F.col(group).alias("group"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                                            F.struct(*keep).alias("row")), ["key", "digest"]),
                         run_path(rows.sparkSession, "manifest"))
    groups = grow(leaves, fanout)
    subroots = placed(groups.tops.select(F.lit(0).alias("group"), F.col("group").alias("name"), "digest"), ["name"])
    dataset = grow(subroots, fanout)
    root = dataset.tops.select("group", F.col("digest").alias("root"), F.expr("cast(array() AS array<struct<before string, after string>>)").alias("steps"))
    above = _with_steps(subroots, dataset, root, fanout).select(
        F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", "steps")
    return _with_steps(leaves, groups, above, fanout).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it equals the root if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def siblings(steps: Column) -> Column:
    """All digests of a proof, concatenated from the leaf to the root, left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
