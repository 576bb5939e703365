"""Roster rows streamed into tables that hold only rows of each household's current submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.plans.specs import HOUSEHOLD
from fieldtab.session import run_path
from fieldtab.sources.sinks import BucketedTable, write_table
from fieldtab.streaming.ingest import current_table, keep_current_rows, start_current_table
from fieldtab.streaming.sources import batch_key, export_glob, read_export_stream

ROSTERS = {"stoves": "hh_stoves", "appliances": "hh_appliances"}


def start_roster_log(spark: SparkSession, source: str, name: str, table_root: str,
                     checkpoint: str, files_per_trigger: int | None = None):
    """Stream roster rows, once per (parent_uuid, row_index), into a stored table.

    Rows may arrive before their parent submission; they are kept here and
    filtered against the current households when the roster tables are built.
    Repeated rows are dropped when a micro-batch is merged with the stored
    rows, so the stream keeps no growing deduplication state.
    """
    table = BucketedTable(spark, table_root, "parent_uuid")
    keys = ["parent_uuid", "row_index"]
    stream = read_export_stream(spark, source, name, files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, lambda stored, rows: (rows if stored is None else stored.unionByName(rows)).dropDuplicates(keys),
                    batch_key(spark, checkpoint, batch_id))

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_rosters(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Roster rows of current submissions only, per roster."""
    households = current_table(spark, f"{root}/households", HOUSEHOLD)
    out = {}
    for roster in ROSTERS:
        rows = BucketedTable(spark, f"{root}/{roster}_rows", "parent_uuid").current()
        if rows is not None:
            out[roster] = keep_current_rows(rows, households)
    return out


def roster_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream households and both rosters; write current roster tables; count rows per household."""
    root = run_path(spark, "roster_stream")
    queries = [start_current_table(spark, export_glob(data_dir, "households"), HOUSEHOLD,
                                   f"{root}/households", f"{root}/checkpoint_households")]
    for roster, name in ROSTERS.items():
        queries.append(start_roster_log(spark, export_glob(data_dir, name), name,
                                        f"{root}/{roster}_rows", f"{root}/checkpoint_{roster}"))
    for q in queries:
        q.awaitTermination()
    counts = []
    for roster, rows in current_rosters(spark, root).items():
        written = write_table(rows, f"{root}/current_{roster}")
        counts.append(written.groupBy("hhid", "parent_uuid").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(roster).alias("roster"), "hhid", "parent_uuid", "rows"))
    return counts[0].unionByName(counts[1])
