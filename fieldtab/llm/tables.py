"""Reading the text, page and vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtab.sources.readers import table_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of a data folder, such as ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(sf_dir, name))
