"""Writers for finished tables, chart data, and tables that are replaced or merged.

Every write goes to a new folder, so nothing written earlier is ever removed, and an interrupted run leaves no
half-written table behind. What readers see is decided by a record that is written last: ``VersionedTable``
replaces one table, ``Releases`` several tables at once, and ``BucketedTable`` the parts of a table that a batch
changes.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldtab.session import new_run_id


def write_report_table(df: DataFrame, path: str, order_by="row_order") -> DataFrame:
    """Persist a finished report table, rows sorted by ``order_by``, and read it back.

    Report tables are small (a few rows per zone), so one sorted file is written.
    """
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    df.coalesce(1).sortWithinPartitions(*cols).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_chart_data(df: DataFrame, path: str, facet: str) -> DataFrame:
    """Persist the numbers behind a figure, one folder per facet value, and read them back.

    Rows are clustered by the facet before the write, so each task writes to few facet folders. A facet value with
    more rows than suit one task is written by several.
    """
    (df.hint("rebalance", F.col(facet)).write.mode("errorifexists")
     .partitionBy(facet).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Persist any table and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A Parquet table kept as immutable versions, each recorded once it is complete.

    Data of a version goes to ``<root>/data/<version>``; only after that
    write succeeds is a one-line record written to ``<root>/commits/<version>``.
    Readers take the newest recorded version, so a failed merge leaves the
    table as it was and nobody reads partial data. Versions are never
    rewritten or removed. A retried commit of the same key (say, a replayed
    micro-batch) finds its record and writes nothing. Versions are numbered
    in commit order, whatever their keys and the writers' clocks say.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.option("recursiveFileLookup", True).text(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def newest(self) -> str | None:
        """Name of the newest version; only this one name is fetched, however many there are."""
        records = self._records()
        return records and records.agg(F.max("value")).first()[0]

    def committed(self, key: str) -> str | None:
        """Name of the version committed under ``key``."""
        records = self._records()
        return records and records.where(F.split("value", "[.]")[1] == key).agg(F.max("value")).first()[0]

    def _read(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/data/{version}")

    def current(self) -> DataFrame | None:
        found = self.newest()
        return self._read(found) if found else None

    def commit(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Write ``df`` as the newest version under ``key``, once."""
        key = key or new_run_id()
        done = self.committed(key)
        if done is None:
            newest = self.newest()
            number = int(newest.split(".")[0]) + 1 if newest else 0
            done = f"{number:012d}.{key}.{uuid.uuid4().hex[:8]}"
            df.write.mode("errorifexists").parquet(f"{self.root}/data/{done}")
            (self.spark.createDataFrame([(done,)], "value string").coalesce(1)
             .write.mode("errorifexists").text(f"{self.root}/commits/{done}"))
        return self._read(done)


class Releases:
    """Tables published together at a fixed place, where readers find one complete release.

    A release's tables are written under a new folder (``start``). ``publish`` then makes it the current one
    by a single record, so readers see either all of the old tables or all of the new ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.record = VersionedTable(spark, f"{self.root}/releases")

    def start(self) -> str:
        """The folder for the tables of a new release."""
        return f"{self.root}/tables/{new_run_id()}"

    def publish(self, folder: str, names: Iterable[str]) -> None:
        """Make the written tables ``<folder>/<name>`` the current release."""
        rows = [(folder.rsplit("/", 1)[1], name, f"{folder}/{name}") for name in names]
        self.record.commit(self.record.spark.createDataFrame(rows, "release string, name string, path string").coalesce(1))

    def tables(self) -> dict[str, str]:
        """Where each table of the current release lies; empty before the first release."""
        current = self.record.current()
        return {row["name"]: row["path"] for row in current.collect()} if current else {}

    def read(self, name: str) -> DataFrame:
        return self.record.spark.read.parquet(self.tables()[name])


class BucketedTable:
    """A table that grows by merging batches, of which a merge rewrites only what the batch touches.

    Rows are dealt into buckets by a hash of ``key``. A merge reads and rewrites the buckets in which the batch has
    keys, then records where every bucket's rows lie. The record is a ``VersionedTable``, so a failed merge
    changes nothing and a merge repeated under the same commit key is skipped. A table keeps the number of
    buckets of its first merge; choose it so that one bucket fits a task.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.record = VersionedTable(spark, f"{self.root}/buckets")

    def paths(self) -> dict[int, str]:
        """Where the rows of each bucket lie."""
        current = self.record.current()
        rows = current.collect() if current else []  # one row per bucket
        if rows:
            self.buckets = rows[0]["buckets"]
        return {row["bucket"]: row["path"] for row in rows if row["path"]}

    def committed(self, commit_key: str) -> bool:
        return self.record.committed(commit_key) is not None

    def _read(self, paths: Iterable[str]) -> DataFrame | None:
        paths = list(paths)
        return self.spark.read.parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        return self._read(self.paths().values())

    def merge(self, batch: DataFrame, rule: Callable[[DataFrame | None, DataFrame], DataFrame],
              commit_key: str | None = None) -> None:
        """Replace the touched buckets' rows by ``rule(stored rows of these buckets or None, batch)``.

        The rule must treat rows of different keys apart and lose no key.
        """
        if commit_key and self.committed(commit_key):
            return
        paths = self.paths()
        bucket: Column = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [row[0] for row in batch.select(bucket).distinct().collect()]
        if touched:
            folder = f"{self.root}/rows/{new_run_id()}"
            merged = rule(self._read(paths[b] for b in touched if b in paths), batch)
            (merged.withColumn("_bucket", bucket).repartition(len(touched), "_bucket")
             .write.mode("errorifexists").partitionBy("_bucket").parquet(folder))
            paths |= {b: f"{folder}/_bucket={b}" for b in touched}
        rows = [(b, self.buckets, paths.get(b)) for b in range(self.buckets)]
        self.record.commit(self.spark.createDataFrame(rows, "bucket int, buckets int, path string").coalesce(1), commit_key)
