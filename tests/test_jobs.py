"""Whole jobs on the copy of the exports with nulls, repeated rows and repeated keys."""

import glob

import pytest

from fieldtab.operators.joins import join_blocks
from fieldtab.plans import batch, fieldwork, supply
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import HOUSEHOLD
from fieldtab.session import published_path, work_root
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import Releases


def _latest_run(spark, *parts):
    runs = sorted(glob.glob("/".join([work_root(spark), "fieldtab", *parts, "*"])))
    return runs[-1]


def test_batch_writes_the_same_reports_as_the_single_jobs(spark, odd):
    summary = {(r["kind"], r["name"], r["zone"]): r["rows"]
               for r in batch.survey_report_batch(spark, odd).collect()}
    written = Releases(spark, published_path(spark, "survey_report")).read("household_supply_ranks")
    single = supply.household_supply_ranks(spark, odd)
    assert sorted(map(tuple, written.select(*single.columns).collect())) == \
        sorted(map(tuple, single.collect()))
    assert summary[("report", "household_supply_ranks", None)] == single.count()
    assert summary[("prepared", "prepared_households", None)] == kept(spark, odd, HOUSEHOLD).count()
    figures = {name for kind, name, _ in summary if kind == "figure"}
    assert figures == {"supply_hours_histogram", "supply_hours_ecdf", "appliance_ownership",
                       "household_likert", "enterprise_likert"}


def test_raking_fails_when_a_stratum_was_not_visited(spark, sf001, monkeypatch):
    def without_towns(session, data_dir, spec):
        towns = read_export(session, data_dir, "enum_areas").where("urca_cat = 'Town'").select("eaid")
        return kept(session, data_dir, spec).join(towns, "eaid", "left_anti")

    monkeypatch.setattr(fieldwork, "kept", without_towns)
    with pytest.raises(Exception, match="cannot meet the target"):
        fieldwork.household_weight_raking(spark, sf001).collect()


def test_two_blocks_of_one_table_join(spark):
    table = spark.createDataFrame([(1, 2, 3), (None, 5, 6)], "id long, a long, b long")
    assert sorted(map(tuple, join_blocks(table.select("id", "a"), table.select("id", "b"), ["id"]).collect()),
                  key=str) == [(1, 2, 3), (None, 5, 6)]
