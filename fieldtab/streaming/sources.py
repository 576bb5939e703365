"""Streaming reads of the exports."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from fieldtab.sources.schemas import SCHEMAS


def export_glob(data_dir: str, name: str) -> str:
    """A one-name glob for ``<data_dir>/<name>.parquet``.

    A file stream source needs a folder or a pattern; the pattern also
    accepts the export as a single file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parq[u]et"


def read_export_stream(spark: SparkSession, path: str, name: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one export (a folder or a pattern) with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Commit key of a micro-batch: the stream's identity and the batch number.

    Spark gives each checkpoint an identity and counts its batches from zero. A table that is
    continued with a new checkpoint therefore sees new keys, and takes every batch.
    """
    stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])
    return f"{stream['id']}-{batch_id}"
