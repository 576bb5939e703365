"""Physical plan checks: JVM-only expressions, pruned scans, partial dedup, broadcast decoding."""

import re

import pytest

from fieldtab.plans import appliances, likert, profiles, respondents, stoves, supply
from fieldtab.plans.respondents import head_age
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.sources.readers import read_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _tables(spark, data_dir):
    kh = respondents.kept(spark, data_dir, HOUSEHOLD)
    ke = respondents.kept(spark, data_dir, ENTERPRISE)
    choices = read_export(spark, data_dir, "choice_lists")
    frame = read_export(spark, data_dir, "enum_areas")
    roster = read_export(spark, data_dir, "hh_stoves")
    return kh, ke, choices, frame, roster


def _analyses(spark, data_dir):
    kh, ke, choices, frame, roster = _tables(spark, data_dir)
    return {
        "prepare_households": respondents.prepare_household_table(kh, frame),
        "prepare_enterprises": respondents.prepare_enterprise_table(ke, kh, frame),
        "household_profile": profiles.profile_table(kh.withColumn("agehead", head_age()), HOUSEHOLD),
        "household_supply_ranks": supply.supply_rank_table(kh, choices, HOUSEHOLD),
        "household_likert": likert.agreement_table(kh, choices, HOUSEHOLD),
        "appliance_ownership_households": appliances.ownership_table(kh, choices, HOUSEHOLD),
        "top_two_stoves": stoves.top_two(stoves.used_stoves(
            roster, kh.select("submission_uuid", "hhid", "zone"))),
    }


@pytest.mark.parametrize("name", ["prepare_households", "prepare_enterprises", "household_profile",
                                  "household_supply_ranks", "household_likert",
                                  "appliance_ownership_households", "top_two_stoves"])
def test_core_plans_stay_in_the_jvm(spark, sf001, capsys, name):
    plan = plan_of(_analyses(spark, sf001)[name], capsys)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_supply_ranks_prune_columns_and_broadcast_lists(spark, sf001, capsys):
    plan = plan_of(_analyses(spark, sf001)["household_supply_ranks"], capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>\n]*)", plan)
    household_scan = [s for s in schemas if "hhid" in s]
    assert household_scan and all(s.count(":") <= 8 for s in household_scan), household_scan
    assert "q402__1" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_kept_rows_limit_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(respondents.kept(spark, sf001, HOUSEHOLD).select("hhid", "zone"), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_kept_status_aggregates_before_the_shuffle(spark, sf001, capsys):
    from fieldtab.plans.intake import submission_status
    plan = plan_of(submission_status(read_export(spark, sf001, "households"), "hhid"), capsys)
    assert "partial_max" in plan and "Window" not in plan, plan


def test_roster_rows_shuffle_once_before_the_parent_join(spark, sf001, capsys):
    kh, _, _, _, roster = _tables(spark, sf001)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = stoves.used_stoves(roster, kh.select("submission_uuid", "hhid", "zone"))
        plan = plan_of(rows, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    roster_exchanges = re.findall(r"Exchange hashpartitioning\(parent_uuid#\d+", plan)
    assert len(roster_exchanges) == 1, plan
    assert "SortMergeJoin" in plan
