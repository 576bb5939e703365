"""Readers for the exports: Parquet or CSV, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtab.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where an export lives inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Timestamps in CSV exports: ISO 8601, microseconds, no zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a CSV export with a header, ``NA`` as the missing marker and quoted fields.

    Only a whole field ``NA`` is missing; ids such as ``NA_177`` stay text.
    Leading and trailing spaces are kept (typed ids may carry them). With no
    schema the types are inferred, which costs a pass over the file, so
    production jobs pass one of ``fieldtab.sources.schemas``. ``multiline``
    allows quoted fields with line breaks, at the cost of splitting files.
    """
    reader = (spark.read.option("header", True).option("nullValue", "NA").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).option("multiLine", multiline))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def metadata_scan(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a metadata table (``choice_lists`` or ``codebooks``) from Parquet or CSV."""
    schema = SCHEMAS[kind]
    if path.endswith(".csv"):
        return csv_scan(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class SurveyExports:
    """The exports of one survey round in one folder, read on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_export(self.spark, self.data_dir, name)
        raise AttributeError(name)
