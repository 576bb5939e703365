"""Comparisons between households against plain versions, on rows made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldtab.operators.dedup import UUID
from fieldtab.operators.matching import best_matches, shares_in_common
from fieldtab.operators.nearest import nearest_distances
from fieldtab.operators.running import with_running
from fieldtab.plans import wealth
from fieldtab.plans.release import IDENTIFYING, anonymised, anonymised_release
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.session import published_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import Releases

RNG = np.random.default_rng(3)
ANYWHERE = np.c_[np.degrees(np.arcsin(RNG.uniform(-1, 1, 400))), RNG.uniform(-180, 180, 400)]
EDGES = np.array([[90, 5], [-90, 0], [0, 180], [0, -180], [12, -179.999], [12, 179.999], [0, 0]], float)
TOWN = RNG.normal([6, 3], 0.002, (3000, 2))


@pytest.mark.parametrize("places, targets", [(ANYWHERE, ANYWHERE[:50] + 0.5), (EDGES, ANYWHERE), (EDGES, np.array([[90, 0], [1, 179.9]])),
                                             (TOWN, TOWN[::7]), (ANYWHERE[:100], TOWN), (np.repeat(EDGES, 3, axis=0), EDGES[:1])])
def test_nearest_distances_equal_brute_force(spark, places, targets):
    table = lambda rows: spark.createDataFrame(pd.DataFrame(rows, columns=["lat", "lon"]))
    found = nearest_distances(table(places), table(targets), "lat", "lon", 6371.0).toPandas()
    a, b = np.radians(found[["lat", "lon"]].to_numpy())[:, None], np.radians(targets)[None]
    square = np.sin((a - b)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((a - b)[..., 1] / 2) ** 2
    np.testing.assert_allclose(found["distance"], (2 * 6371 * np.arcsin(np.sqrt(np.minimum(square, 1)))).min(axis=1), rtol=1e-9, atol=1e-7)
    assert len(found) == len(np.unique(places, axis=0))
    assert nearest_distances(table(places), table(targets).limit(0), "lat", "lon", 1.0).isEmpty()


@pytest.mark.parametrize("places, targets", [(ANYWHERE, ANYWHERE[::3] + 0.5), (np.r_[TOWN, EDGES], ANYWHERE[:9])])
def test_nearest_target_may_lie_in_another_block(spark, places, targets):
    table = lambda rows: spark.createDataFrame(pd.DataFrame(rows, columns=["lat", "lon"]))
    found = nearest_distances(table(places), table(targets), "lat", "lon", 1.0, block=len(places) // 12).toPandas()
    a, b = np.radians(found[["lat", "lon"]].to_numpy())[:, None], np.radians(targets)[None]
    square = np.sin((a - b)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((a - b)[..., 1] / 2) ** 2
    np.testing.assert_allclose(found["distance"], 2 * np.arcsin(np.sqrt(np.minimum(square, 1))).min(axis=1), rtol=1e-9, atol=1e-12)
    assert len(found) == len(np.unique(places, axis=0))


@pytest.mark.parametrize("block_rows", [16, 1000])
def test_best_matches_equal_brute_force_however_a_group_is_split(spark, block_rows):
    rng = random.Random(2)
    rows = [(k, rng.choice(["hot", "hot", "hot", "small", None]) if k else "alone", *(rng.choice([None, 1, 2]) for _ in range(4)), float("nan"))
            for k in range(300)]
    table = spark.createDataFrame(rows, "id long, place string, a int, b int, c int, d int, e double")
    expected = {}
    for row in rows:
        others = [r for r in rows if r[1] == row[1] and r[0] != row[0]] if row[1] else []
        shares = [(1 + sum(x is not None and x == y for x, y in zip(row[2:6], r[2:6]))) / (
            1 + sum(x is not None or y is not None for x, y in zip(row[2:6], r[2:6]))) for r in others]
        if others:
            expected[row[0]] = (row[1], len(others), max(shares))
    found = best_matches(table, "id", ["place"], ["a", "b", "c", "d", "e"], block_rows).collect()
    assert {r.id: (r.place, r.others, r.match) for r in found} == expected and len(found) == len(expected)


def test_rows_without_any_answer_have_nothing_in_common():
    assert (shares_in_common(np.full((2, 3), np.nan), np.full((2, 3), np.nan)) == 0).all()


def test_running_totals_follow_the_order_in_groups_of_any_size(spark):
    rows = [(None if k % 5 == 0 else "hot", k * 7 % 50, k) for k in range(500)]
    found = with_running(spark.createDataFrame(rows, "place string, at long, amount long"), "place", ["at", "amount"],
                         {"total": ("sum", F.col("amount")), "mixed": ("bit_xor", F.col("amount"))}).collect()
    for place in (None, "hot"):
        total = mixed = 0
        for r in sorted((r for r in found if r.place == place), key=lambda r: (r.at, r.amount)):
            total, mixed = total + r.amount, mixed ^ r.amount
            assert (r.total, r.mixed) == (total, mixed)
        assert {(r.total_whole, r.mixed_whole) for r in found if r.place == place} == {(total, mixed)}


def test_donors_are_used_evenly_and_do_not_depend_on_the_row_order(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "a", None]), None if rng.random() < 0.7 else float(k), rng.randint(0, 3)) for k in range(400)]
    rows += [(500, "no donor", None, 1), (501, "no receiver", 2.0, 1)]
    filled = lambda order: {r.id: tuple(r) for r in wealth.with_donors(
        spark.createDataFrame(order, "id long, place string, spent double, owned int"), "id", ["place"], "spent", "owned").collect()}
    found = filled(rows)
    assert found == filled(rng.sample(rows, len(rows))) and len(found) == len(rows)
    own = {r[0]: r for r in rows}
    uses = pd.Series([r[5] for r in found.values() if r[4]]).value_counts()
    for place in ("a", None):
        donors = [r[0] for r in rows if r[1] == place and r[2] is not None]
        receivers = sum(r[1] == place and r[2] is None for r in rows)
        assert uses.reindex(donors).max() <= -(-receivers // len(donors))
    for id_, place, spent, _, imputed, donor in found.values():
        assert (own[id_][2] == spent and donor is None) if not imputed else (own[donor][1:3] == (place, spent) and own[id_][2] is None)
    assert found[500][2:] == (None, 1, False, None)


def test_wealth_index_is_the_first_principal_component(spark, odd):
    found = wealth.household_wealth_index(spark, odd).toPandas().set_index("hhid").sort_index()
    owned = kept(spark, odd, HOUSEHOLD).select("hhid", *wealth.ASSETS).toPandas().set_index("hhid").sort_index().astype(float)
    spread = owned.std(ddof=0)
    standard = ((owned - owned.mean()) / spread).loc[:, spread > 0].fillna(0).to_numpy()
    weights = np.linalg.eigh(standard.T @ standard)[1][:, -1]
    np.testing.assert_allclose(found["score"], standard @ (weights * np.sign(weights.sum())), atol=1e-8)
    below = np.searchsorted(np.sort(found["score"]), found["score"])
    assert (found["quintile"] == 1 + 5 * below // len(found)).all()
    alike = spark.createDataFrame([(1.0, None), (1.0, None)], "a double, b double")
    assert alike.select(wealth.first_component(alike, ["a", "b"]).alias("s")).distinct().collect() == [(0.0,)]


def test_released_tables_fit_together_and_hold_no_old_id(spark, odd):
    anonymised_release(spark, odd).collect()
    released = Releases(spark, published_path(spark, "anonymised"))
    tables = {name: released.read(name) for name in ("households", "enterprises", "stoves", "appliances")}
    households = kept(spark, odd, HOUSEHOLD)
    old = {str(v) for row in households.select("hhid", UUID).collect() for v in row}
    for name, table in tables.items():
        assert not set(table.columns) & set(IDENTIFYING)
        texts = [c for c, kind in table.dtypes if kind == "string"]
        assert not old & {row[0] for c in texts for row in table.select(c).distinct().collect()}
        ids = [r[0] for r in table.select("respondent_id").distinct().collect()]
        assert name == "enterprises" or not set(ids) - {r[0] for r in tables["households"].select("respondent_id").collect()}
    stoves = read_export(spark, odd, "hh_stoves").select("parent_uuid", "row_index", "q502").dropDuplicates(["parent_uuid", "row_index"])
    expected = households.join(stoves, households[UUID] == stoves["parent_uuid"]).groupBy("natweight", "q106", "q502").count()
    found = tables["households"].join(tables["stoves"], "respondent_id").groupBy("natweight", "q106", "q502").count()
    assert sorted(map(tuple, expected.collect()), key=repr) == sorted(map(tuple, found.collect()), key=repr)


def test_each_release_draws_new_ids(spark, odd):
    households, enterprises = kept(spark, odd, HOUSEHOLD).limit(5), kept(spark, odd, ENTERPRISE).limit(5)
    ids = [{r[0] for r in anonymised(households, enterprises, {})["households"].select("respondent_id").collect()} for _ in range(2)]
    assert len(ids[0] | ids[1]) == 10


def made_up_release(spark):
    """Households, one without an id and one without a submission uuid, and a roster with copies and strangers."""
    households = spark.createDataFrame([(k or None, f"u{k}" if k != 1 else None, "a", k) for k in range(40)],
                                       f"hhid long, {UUID} string, zone string, q106 int")
    roster = spark.createDataFrame([(f"u{k}" if k != 1 else None, 7, n, k) for k in range(50) for n in (1, 2, 2)],
                                   "parent_uuid string, hhid long, row_index int, q502 int")
    return anonymised(households, households.withColumnRenamed("hhid", "entid"), {"stoves": roster})


def test_roster_rows_follow_their_submission_and_are_shuffled_once(spark):
    tables = made_up_release(spark)
    found = tables["households"].join(tables["stoves"], "respondent_id").select("q106", "q502", "row_index").collect()
    assert sorted(map(tuple, found)) == [(k, k, n) for k in range(40) if k != 1 for n in (1, 2)]
    assert tables["stoves"].count() == len(found) and tables["households"].count() == tables["enterprises"].count() == 40
    assert {len(r[0]) for r in tables["stoves"].select("respondent_id").collect()} == {32}
    for table in tables.values():
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "rangepartitioning" not in plan and plan.count("REPARTITION_BY") == 1


def test_places_of_released_rows_do_not_follow_the_old_ids(spark):
    one, other = made_up_release(spark), made_up_release(spark)
    for name, answer in (("households", "q106"), ("enterprises", "q106"), ("stoves", "q502")):
        places = [table[name].select(F.spark_partition_id(), answer).collect() for table in (one, other)]
        assert places[0] != places[1] and [r[1] for r in places[0]] != sorted(r[1] for r in places[0])
