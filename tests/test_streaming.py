"""Streaming jobs survive stops and restarts without losing or repeating submissions."""

import tempfile

from pyspark.sql import functions as F

from fieldtab.plans.specs import HOUSEHOLD
from fieldtab.sources.readers import read_export
from fieldtab.streaming.ingest import current_table, start_current_table
from tests.compare import duck


def test_current_table_after_restart_with_late_files(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_export(spark, odd, "households")
    # Early files first; later files (and a file repeating early rows) arrive after a stop.
    early = raw.where(F.col("submitted_at") < F.lit("2026-04-01").cast("timestamp_ntz"))
    late = raw.where(F.col("submitted_at") >= F.lit("2026-04-01").cast("timestamp_ntz"))
    early.repartition(3).write.parquet(f"{work}/src/part=1")
    table, ckpt = f"{work}/table", f"{work}/checkpoint"
    source = f"{work}/src/*"
    start_current_table(spark, source, HOUSEHOLD, table, ckpt, files_per_trigger=1).awaitTermination()
    late.repartition(3).write.parquet(f"{work}/src/part=2")
    early.limit(50).write.parquet(f"{work}/src/part=3")
    start_current_table(spark, source, HOUSEHOLD, table, ckpt, files_per_trigger=1).awaitTermination()
    start_current_table(spark, source, HOUSEHOLD, table, ckpt, files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in current_table(spark, table, HOUSEHOLD).collect())
    _, expected = duck(odd, """
        SELECT hhid, submission_uuid, submitted_at, zone, eaid FROM households
        QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1""")
    assert got == sorted(expected)


def test_current_table_continued_with_a_new_checkpoint_keeps_every_household(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_export(spark, odd, "households")
    for part, rows in enumerate(raw.randomSplit([0.5, 0.5], seed=1)):
        rows.repartition(1).write.parquet(f"{work}/{part}")
        start_current_table(spark, f"{work}/{part}", HOUSEHOLD, f"{work}/table", f"{work}/checkpoint{part}").awaitTermination()
    found = current_table(spark, f"{work}/table", HOUSEHOLD)
    assert found.select("hhid").distinct().count() == raw.select("hhid").distinct().count()
