"""Preparing a document corpus for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept. Toxic documents go first, then all but one
of each group of near-duplicates, then documents with benchmark passages. Personal data is redacted
in the rest, and the last stage encodes them as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm import bpe, decontamination, personal_data, simhash, toxicity
from fieldtab.llm.tables import table
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold by a network fitted on the labelled documents."""
    model = toxicity.fit_on_tables(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model, score="_toxicity").where(
        F.col("_toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    return decontamination.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    redacted = personal_data.redact(docs, personal_data.fit_judge(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids and token ids of all documents."""
    return bpe.encode_texts(docs).select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_path(spark, "corpus", name))
    return docs
