"""Each operator on a few rows with a result worked out by hand."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldtab.functions.choice import if_else
from fieldtab.functions.numeric import safe_ratio
from fieldtab.functions.text import lenient_cast
from fieldtab.operators import categories, joins, stats
from fieldtab.sources.sinks import write_chart_data


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def counts(spark):
    return spark.createDataFrame([("a", "x", 1, 1), ("a", "y", 3, 0), ("a", "y", None, 1), (None, "x", 0, 1)],
                                 "zone string, item string, n int, flag int")


def test_if_else_keeps_a_missing_test_missing(spark):
    tests = spark.createDataFrame([(True,), (False,), (None,)], "t boolean")
    assert [r[0] for r in tests.select(if_else(F.col("t"), "yes", "no")).collect()] == ["yes", "no", None]


def test_casts_and_ratios_never_fail(spark):
    texts = spark.createDataFrame([("12",), ("x",), ("",), (None,)], "s string")
    assert [r[0] for r in texts.select(lenient_cast("s", "int")).collect()] == [12, None, None, None]
    numbers = spark.createDataFrame([(1, 4), (1, 0), (None, 2)], "a int, b int")
    assert [r[0] for r in numbers.select(safe_ratio("a", "b")).collect()] == [0.25, None, None]


def test_counts_sums_and_shares_per_group(counts):
    assert rows(stats.group_count(counts, ["zone"])) == [("a", 3), (None, 1)]
    assert rows(stats.sum_columns(counts, ["zone"], ["n", "flag"])) == [("a", 4, 2), (None, 0, 1)]
    assert rows(counts.groupBy("item").agg(stats.indicator_share("flag"))) == [("x", 1.0), ("y", 0.5)]
    assert rows(stats.count_share(counts, ["zone"]).select("zone", "n", "prop")) == [
        ("a", 1, 0.25), ("a", 3, 0.75), ("a", None, None), (None, 0, None)]
    assert rows(stats.measure_share(counts, ["item"], "n").select("item", "n", "prop")) == [
        ("x", 0, 0.0), ("x", 1, 1.0), ("y", 3, 1.0), ("y", None, None)]


def test_the_greatest_row_of_a_group_is_labelled_unless_a_value_is_missing(counts):
    labelled = stats.label_group_max(counts, ["item"], "n", "type", "Pri", "Sec")
    assert rows(labelled.select("item", "n", "type")) == [("x", 0, "Sec"), ("x", 1, "Pri"), ("y", 3, "Sec"), ("y", None, "Sec")]


def test_completing_gives_each_key_every_category(counts):
    given = counts.where("n > 0").select("zone", "item", "n")
    assert rows(joins.complete_with_domain(given, ["zone"], "item", ["x", "z", None], {"n": 0})) == [
        ("a", "x", 1), ("a", "z", 0), ("a", None, 0)]


def test_categories_are_ranked_sorted_and_put_in_sections(spark):
    shares = spark.createDataFrame([("b", 0.5), ("b", 0.7), ("a", 0.1), ("c", 0.9), ("c", None)], "item string, prop double")
    ranked = categories.reorder_levels(shares, "item", "prop", "rank")
    assert {(r["item"], r["rank"]) for r in ranked.collect()} == {("b", 1), ("a", 2), ("c", 3)}
    some = ranked.select("item", F.when(F.col("item") != "a", F.col("rank")).alias("rank")).distinct()
    assert [r["item"] for r in categories.sort_by_level(some, [], "rank").collect()] == ["b", "c", "a"]
    report = categories.report_sections(some, "item", [F.col("rank").asc_nulls_last()])
    assert rows(report.select("section", "row_order")) == [("a", 3), ("b", 1), ("c", 2)]


def test_an_attribute_reaches_all_rows_of_a_frequent_key(spark):
    target = spark.range(200).withColumn("ea", F.when(F.col("id") < 190, "hot").when(F.col("id") < 195, "cold"))
    source = spark.createDataFrame([("hot", 2.0), ("hot", 2.0), ("hot", None), ("cold", None)], "ea string, weight double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = joins.transfer_attribute(target, source, "ea", "weight", "id")
        assert found.groupBy("ea", "weight").count().collect().__len__() == 3 and found.count() == 200
        assert found.where("weight = 2").count() == 190
        assert "_copy" in found._jdf.queryExecution().toString()  # the frequent key is dealt over tasks
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_key_with_two_weights_fails(spark):
    target = spark.createDataFrame([(1, "a")], "id long, ea string")
    source = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "ea string, weight double")
    with pytest.raises(Exception, match="conflicting weight for ea a"):
        joins.transfer_attribute(target, source, "ea", "weight", "id").collect()


def test_a_large_zone_is_written_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/chart"
    chart = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 100 > 0, "hot").otherwise("cold").alias("zone"), F.rand(1).alias("prop"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        assert write_chart_data(chart, path, "zone").count() == 200_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(f"{path}/zone=hot/*.parquet")) > 1 == len(glob.glob(f"{path}/zone=cold/*.parquet"))
