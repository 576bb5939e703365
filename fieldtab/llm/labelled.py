"""Bounded samples of labelled documents for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int) -> list[tuple[str, int]]:
    """Whole texts with their labels, at most ``per_class`` of each label.

    Rows are drawn by a hash of their id, so the same tables give the same sample. Ids are drawn
    before the texts are read. Null labels, ids and texts are left out; an id labelled twice with
    different values counts for neither.
    """
    known = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").select("doc_id", "label"))
    order = F.xxhash64("doc_id")
    drawn = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "text", "label").collect())
    one_each = {r.doc_id: (r.text, r.label) for r in sorted(rows)}
    return list(one_each.values())
