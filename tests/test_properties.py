"""Properties of analyses whose result is approximate or has no plain SQL statement."""

import math
import os
import unicodedata

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from fieldtab.plans import fieldwork, hours, intake
from fieldtab.sources.readers import read_export
from tests.compare import duck


def _kept_sql(table, key):
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY submitted_at DESC, submission_uuid DESC) = 1")


def test_spending_deciles_are_near_their_ranks(spark, sf001):
    got = hours.spending_quantiles_approx(spark, sf001).collect()
    _, vals = duck(sf001, f"""
        SELECT k.zone, f.urca_cat, k.q218 FROM ({_kept_sql('households', 'hhid')}) k
        LEFT JOIN enum_areas f ON f.eaid = k.eaid WHERE k.q218 IS NOT NULL AND k.q218 <> -99""")
    groups = {}
    for z, s, v in vals:
        groups.setdefault((z, s), []).append(v)
    assert {(r.zone, r.strata) for r in got} == set(groups)
    for r in got:
        xs = sorted(groups[(r.zone, r.strata)])
        n = len(xs)
        assert r.n == n
        target = math.ceil(r.decile / 10 * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_hour_percentiles_meet_rank_bounds(spark, sf001):
    got = hours.supply_hours_quantiles_approx(spark, sf001).collect()
    _, vals = duck(sf001, f"""
        SELECT zone, 'Household', q307_3 FROM ({_kept_sql('households', 'hhid')}) WHERE isfinite(q307_3)
        UNION ALL
        SELECT zone, 'Enterprise', q307_3 FROM ({_kept_sql('enterprises', 'entid')}) WHERE isfinite(q307_3)""")
    groups = {}
    for z, s, v in vals:
        groups.setdefault((z, s), []).append(v)
    assert len(got) == 99 * len(groups)
    last = {}
    for r in sorted(got, key=lambda r: (r.zone, r.survey, r.p)):
        xs = groups[(r.zone, r.survey)]
        n = len(xs)
        below = sum(1 for x in xs if x < r.hours)
        at_or_below = sum(1 for x in xs if x <= r.hours)
        assert below <= (r.p + 0.01) * n + 1e-9 and at_or_below >= (r.p - 0.01) * n - 1e-9
        assert r.hours >= last.get((r.zone, r.survey), -math.inf)
        last[(r.zone, r.survey)] = r.hours


def test_distinct_devices_close_to_exact(spark, sf001):
    got = {(r.zone, r.week): r for r in fieldwork.device_distinct_approx(spark, sf001).collect()}
    _, exact = duck(sf001, """
        WITH a AS (SELECT zone, interview_start, deviceid, enumerator FROM households
                   UNION ALL SELECT zone, interview_start, deviceid, enumerator FROM enterprises)
        SELECT zone, date_trunc('week', interview_start) AS week,
               count(DISTINCT deviceid), count(DISTINCT enumerator) FROM a GROUP BY ALL""")
    assert len(got) == len(exact)
    close = 0
    for zone, week, d, e in exact:
        r = got[(zone, week)]
        for est, true in ((r.devices, d), (r.enumerators, e)):
            if true < 100:
                assert est == true
        close += abs(r.devices - d) <= 0.05 * d and abs(r.enumerators - e) <= 0.05 * e
    assert close >= 0.95 * len(exact)


def test_resubmission_changes_match_row_by_row_comparison(spark, odd):
    got = {r.hhid: r for r in intake.resubmission_changes(spark, odd).collect()}
    pdf = duckdb.sql(f"SELECT DISTINCT * FROM '{odd}/households.parquet'").df()
    skip = {"submission_uuid", "submitted_at", "interview_start", "interview_end", "hhid"}
    expected = {}
    for hhid, g in pdf.groupby("hhid"):
        if g["submission_uuid"].nunique() < 2:
            continue
        g = g.sort_values(["submitted_at", "submission_uuid"])
        first, last = g.iloc[0], g.iloc[-1]
        changed = []
        for c in sorted(c for c in pdf.columns if c not in skip):
            a, b = first[c], last[c]
            a_missing, b_missing = bool(pd.isna(a)), bool(pd.isna(b))
            if a_missing != b_missing or (not a_missing and bool(a != b)):
                changed.append(c)
        expected[hhid] = (len(g), first["submission_uuid"], last["submission_uuid"], changed)
    assert set(got) == set(expected)
    for hhid, (n, f, k, changed) in expected.items():
        r = got[hhid]
        assert (r.submissions, r.first_uuid, r.kept_uuid, list(r.changed)) == (n, f, k, changed)


def test_other_text_normalisation_matches_python(spark, odd):
    got = {r.answer: (r.households, r.enterprises) for r in fieldwork.lighting_other_text(spark, odd).collect()}
    expected = {}
    for table, key, slot in (("households", "hhid", 0), ("enterprises", "entid", 1)):
        _, rows = duck(odd, f"SELECT q301_other FROM ({_kept_sql(table, key)}) WHERE q301_other IS NOT NULL")
        for (text,) in rows:
            norm = " ".join(unicodedata.normalize("NFKC", text).casefold().split())
            if norm:
                counts = expected.setdefault(norm, [0, 0])
                counts[slot] += 1
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_raked_weights_hit_both_margins(spark, sf001):
    weights = fieldwork.household_weight_raking(spark, sf001)
    frame = read_export(spark, sf001, "enum_areas")
    for col, key in (("zone", "zone"), ("strata", "urca_cat")):
        got = {r[0]: r[1] for r in weights.groupBy(col).agg(F.sum("weight")).collect()}
        target = {r[0]: r[1] for r in frame.groupBy(key).agg(F.sum("hhs")).collect()}
        for k, v in got.items():
            assert abs(v / target[k] - 1) < 1e-6


def test_history_is_the_same_for_any_split_into_batches(spark, sf001):
    raw = read_export(spark, sf001, "households")
    whole = intake.merge_history(None, raw, "hhid")
    history = None
    for month in (2, 3, 4, 5, 6, 7, 8, 9):
        part = raw.where(F.month("submitted_at") == month)
        history = intake.merge_history(history, part, "hhid")
        history = spark.createDataFrame(history.collect(), history.schema)
    again = intake.merge_history(history, raw.where(F.month("submitted_at") == 3), "hhid")
    key = lambda r: r.submission_uuid
    assert sorted(whole.collect(), key=key) == sorted(history.collect(), key=key)
    assert sorted(again.collect(), key=key) == sorted(history.collect(), key=key)
