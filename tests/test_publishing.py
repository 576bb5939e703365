"""What readers find after tables are published again or merged."""

import tempfile

import pytest
from pyspark.sql import functions as F

from fieldtab.plans import batch
from fieldtab.plans.intake import merge_latest, upsert
from fieldtab.session import published_path
from fieldtab.sources.sinks import BucketedTable, Releases, VersionedTable


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_two_runs_leave_one_current_copy_of_every_report(spark, odd):
    sizes = [{r.report: r.rows for r in batch.report_tables_export(spark, odd).collect()} for _ in range(2)]
    published = Releases(spark, published_path(spark, "report_tables"))
    assert sizes[0] == sizes[1] == {name: published.read(name).count() for name in published.tables()}
    assert len({path.rsplit("/", 2)[1] for path in published.tables().values()}) == 1


def test_readers_see_the_old_release_until_the_new_one_is_published(spark, folder):
    releases = Releases(spark, folder)
    assert releases.tables() == {}
    for n in (1, 2):
        new = releases.start()
        for name in ("a", "b"):
            spark.range(n).write.parquet(f"{new}/{name}")
            assert n == 1 or releases.read(name).count() == 1
        releases.publish(new, ["a", "b"])
        assert releases.read("a").count() == releases.read("b").count() == n


def newest(stored, rows):
    return (rows if stored is None else stored.unionByName(rows)).groupBy("id").agg(F.max("value").alias("value"))


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, folder):
    table = BucketedTable(spark, folder, "id", buckets=8)
    assert table.current() is None
    table.merge(spark.range(100).withColumn("value", F.lit(1)), newest, "first")
    before = table.paths()
    table.merge(spark.createDataFrame([(7, 5), (7, 4)], "id long, value int"), newest, "second")
    after = table.paths()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    expected = [(k, 5 if k == 7 else 1) for k in range(100)]
    assert sorted(map(tuple, table.current().collect())) == expected
    table.merge(spark.range(5).withColumn("value", F.lit(9)), newest, "second")  # a replayed batch
    table.merge(spark.range(0).withColumn("value", F.lit(9)), newest)  # an empty one
    assert table.paths() == after
    assert sorted(map(tuple, BucketedTable(spark, folder, "id", buckets=3).current().collect())) == expected


def test_a_merge_picks_the_latest_row_of_every_key_in_one_shuffle(spark, folder):
    rows = lambda *some: spark.createDataFrame(some, "hhid long, submission_uuid string, submitted_at int, answer string")
    first = rows((1, "a", 5, "x"), (1, "a", 5, "x"), (2, "b", 5, "x"), (2, "c", 5, "y"), (None, "d", 1, "x"), (None, "e", 2, "y"), (3, "f", None, "x"))
    later = rows((1, "g", 4, "z"), (2, "h", 6, "z"), (2, "h", 6, "z"), (3, "i", 1, "z"), (4, "j", None, "z"), (None, "k", 1, "z"))
    table = BucketedTable(spark, folder, "hhid", buckets=4)
    for some in (first, later, later, later.limit(0)):
        upsert(table, some)
    assert {r.hhid: r.submission_uuid for r in table.current().collect()} == {1: "a", 2: "h", None: "e", 3: "i", 4: "j"}
    assert table.current().count() == 5
    for stored in (None, first):
        assert merge_latest(stored, later, "hhid")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_the_newest_version_is_current_whatever_the_keys(spark, folder):
    table = VersionedTable(spark, folder)
    for n, key in enumerate(["z", "a", "m"]):
        table.commit(spark.range(n), key)
    assert table.current().count() == 2 and table.commit(spark.range(9), "a").count() == 1


def test_revision_counts_tell_added_removed_and_changed_rows(spark):
    schema = "zone string, item string, prop double, label string, row_order int"
    before = spark.createDataFrame([("a", "x", 0.5, "l", 1), ("a", "y", None, "l", 2), (None, "x", 1.0, "l", 3), ("b", "x", 1.0, "l", 4)], schema)
    after = spark.createDataFrame([("a", "x", 0.5 + 1e-12, "l", 9), ("a", "y", 0.0, "l", 2), (None, "x", 1.0, "m", 3), ("c", "x", 1.0, "l", 4)], schema)
    assert tuple(batch.revision_counts(before, after, ["zone", "item"]).first()) == (4, 4, 1, 1, 2)
