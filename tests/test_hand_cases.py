"""Hand-computed cases on small rows built here (made up for the tests, not survey data)."""

import pytest
from pyspark.sql import functions as F

from fieldtab.functions.choice import residual_choice
from fieldtab.functions.numeric import format_percent
from fieldtab.operators.stats import (ecdf, exact_median, group_any_flag, histogram,
                                      mean_skip_missing, mean_strict)
from fieldtab.plans import lighting, likert, stoves, supply
from fieldtab.plans.respondents import grid_condition, head_age
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD

# Made-up choice lists with invented codes, the same for both surveys.
LISTS = {
    "lightlist": [("1", "National grid connection"), ("2", "Mini-grid"), ("3", "Electric generator"),
                  ("4", "Solar home system"), ("5", "Solar lantern"), ("6", "Rechargeable battery"),
                  ("7", "Dry cell battery / torch"), ("8", "Kerosene lamp"), ("11", "Candle"),
                  ("12", "Other")],
    "eleclist": [("1", "National grid connection"), ("2", "Mini-grid"), ("3", "Electric generator"),
                 ("4", "Solar home system"), ("5", "Solar lantern"), ("6", "Rechargeable battery"),
                 ("7", "Dry cell battery / torch"), ("12", "Other"), ("98", "Don't know"),
                 ("0", "None")],
    "likerttrustlist": [("1", "Not at all"), ("2", "Not very much"), ("3", "Somewhat"),
                        ("4", "A great deal")],
}


@pytest.fixture(scope="module")
def choices(spark):
    rows = [(survey, name, code, label, pos)
            for survey in ("household", "enterprise")
            for name, entries in LISTS.items()
            for pos, (code, label) in enumerate(entries, 1)]
    return spark.createDataFrame(rows, "survey string, list_name string, name string, label string, position int")


def test_head_age(spark):
    df = spark.createDataFrame([(1, 1, 40, 70), (2, 2, 20, 55), (3, None, 30, 60)],
                               "id int, q104 int, q106 int, q109 int")
    got = dict(df.select("id", head_age().alias("a")).collect())
    assert got == {1: 40, 2: 55, 3: None}


def test_community_flag_counts_households_in_connected_eas(spark):
    df = spark.createDataFrame(
        [("z", "a", 0, 3, 1), ("z", "a", 0, 3, None), ("z", "a", None, None, None), ("z", "b", None, None, None)],
        "zone string, eaid string, q301__1 int, q302 int, q303 int")
    flagged = group_any_flag(df, ["zone", "eaid"], grid_condition(), "com_grid")
    assert sorted(r.com_grid for r in flagged.collect()) == [0, 1, 1, 1]
    share = flagged.agg(format_percent(F.avg("com_grid"), 0)).first()[0]
    assert share == "75%"


def test_two_means(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x int")
    row = df.agg(mean_skip_missing("x").alias("a"), mean_strict("x").alias("b")).first()
    assert (row.a, row.b) == (0.5, None)


def test_tertiary_code(spark):
    df = spark.createDataFrame([(1, "1 11 3 10", 1, None), (2, "1 11", 1, 3), (3, "1 3", 1, 3), (4, None, 1, 3)],
                               "id int, q301 string, q302 int, q303 int")
    got = dict(df.select("id", residual_choice("q301", "q302", "q303")).collect())
    assert got == {1: 3, 2: 11, 3: None, 4: None}


def test_lumped_share_can_pass_one_hundred_percent(spark, choices):
    hh = spark.createDataFrame([(1, "1 8 11"), (2, "8"), (3, None)], "hhid bigint, q301 string") \
        .select("hhid", F.lit("z").alias("zone"), F.lit("a").alias("eaid"), "q301",
                F.lit(None).cast("int").alias("q301__1"), F.lit(None).cast("int").alias("q302"),
                F.lit(None).cast("int").alias("q303"))
    got = {(r.section, r.access): r.share for r in lighting.access_table(hh, choices, HOUSEHOLD).collect()}
    assert got[("Household-level", "National grid connection")] == "33%"
    assert got[("Household-level", "Other")] == "133%"


@pytest.mark.parametrize("spec,label", [(HOUSEHOLD, "Don't know"), (ENTERPRISE, "Other")])
def test_hidden_none(spark, choices, spec, label):
    resp = spark.createDataFrame([("z", "1", 1), ("z", "1", 1), ("z", "3", 98), ("z", None, None)],
                                 "zone string, q301 string, q302 int") \
        .withColumn("q303", F.lit(None).cast("int"))
    got = {r.source: r.pri for r in supply.supply_rank_table(resp, choices, spec).collect()}
    assert got["National grid connection"] == "50.0%"
    assert got[label] == "25.0%"
    assert "None" not in got


def test_stove_ranks(spark):
    rows = [("h1", 1, "LPG stove", 60.0), ("h1", 2, "Kerosene wick stove", 30.0), ("h1", 3, "Solid-fuel stove", 10.0),
            ("h2", 1, "LPG stove", 30.0), ("h2", 2, "Solid-fuel stove", 30.0), ("h2", 3, "Biogas stove", 30.0),
            ("h3", 1, "Solid-fuel stove", 90.0),
            ("h4", 1, "LPG stove", 20.0), ("h4", 2, "Kerosene wick stove", None),
            ("h5", 1, "Biogas stove", 0.0)]
    roster = spark.createDataFrame(
        [(i, p, r, s, 1, m) for i, (p, r, s, m) in enumerate(rows)],
        "hhid bigint, parent_uuid string, row_index int, q502 string, q502_1 int, q502_2 double")
    hh = spark.createDataFrame([(f"h{i}", i, "z") for i in range(1, 6)],
                               "submission_uuid string, hhid bigint, zone string")
    table = stoves.stove_report(stoves.rank_counts(stoves.top_two(stoves.used_stoves(roster, hh))))
    got = {r.stove: (r.pri, r.sec) for r in table.where(F.col("zone") == "z").collect()}
    assert got == {"LPG": ("50.0%", "25.0%"), "Biomass": ("50.0%", None),
                   "Biogas": (None, "25.0%"), "Kerosene": (None, "50.0%")}


def test_histogram_and_ecdf(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.25, 0.5, 0.5, 1.5, None)], "x double") \
        .withColumn("g", F.lit("z"))
    hist = {r.bin_center: r.prop for r in histogram(df, ["g"], "x", 0.5).collect()}
    assert hist == pytest.approx({0.0: 0.4, 0.5: 0.4, 1.0: 0.0, 1.5: 0.2})
    cdf = {r.x: r.prop for r in ecdf(df, ["g"], "x").collect()}
    assert cdf == pytest.approx({0.0: 0.2, 0.25: 0.4, 0.5: 0.8, 1.5: 1.0})


def test_likert_agreement(spark, choices):
    resp = spark.createDataFrame([("z", 4, 1), ("z", 3, 2), ("z", 1, 1), ("z", None, None)],
                                 "zone string, q604_1 int, q604_2 int")
    for i in range(3, 7):
        resp = resp.withColumn(f"q604_{i}", F.lit(None).cast("int"))
    got = {r.item: (r.n, r.prop) for r in likert.agreement_table(resp, choices, HOUSEHOLD).collect()}
    assert got == {"clean_air": (4, 0.5)}


def test_whole_percent(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (None,)], "x double")
    assert [r[0] for r in df.select(format_percent("x", 0)).collect()] == ["12%", "38%", None]


def test_exact_median_on_a_hot_group(spark):
    # One group holds most rows, many of them repeated values, plus a few tiny groups.
    rows = [("hot", float(i % 997) / 7) for i in range(20000)] + [("a", 1.0), ("a", 2.0), ("b", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    mine = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    ref = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert mine == pytest.approx(ref)


def test_string_helpers(spark):
    from fieldtab.functions.text import (extract_pattern, join_strings, remove_tokens,
                                         replace_first, sort_codes)
    df = spark.createDataFrame([("1 11 3 10", "q402__12", "LPG stove stove"), (None, "q404__0", None)],
                               "s string, c string, st string")
    rows = df.select(
        remove_tokens("s", r"\b1\b").alias("removed"),
        join_strings(["s", "c"], "|").alias("joined"),
        extract_pattern("c", "[0-9]+$").alias("code"),
        replace_first("st", " stove", "").alias("first"),
        sort_codes("s").alias("codes")).collect()
    assert tuple(rows[0]) == (" 11 3 10", "1 11 3 10|q402__12", "12", "LPG stove", [1, 3, 10, 11])
    assert tuple(rows[1]) == (None, "NA|q404__0", "0", None, [])


def test_kept_submission_on_a_hot_key(spark):
    import datetime as dt

    from fieldtab.plans.intake import roster_status, submission_status
    t0 = dt.datetime(2026, 3, 1, 8, 0)
    # Made-up submissions: id 0 is a default typed for 300 submissions, two of them
    # sharing the latest time; id 7 has a byte-for-byte copy.
    rows = [(0, f"u{i:03d}", t0 + dt.timedelta(minutes=i % 150)) for i in range(300)]
    rows += [(7, "x1", t0), (7, "x1", t0), (7, "x2", t0 - dt.timedelta(days=1))]
    raw = spark.createDataFrame(rows, "hhid bigint, submission_uuid string, submitted_at timestamp_ntz")
    got = {r["submission_uuid"]: r for r in submission_status(raw.repartition(5), "hhid").collect()}
    assert len(got) == 302
    assert sorted(u for u, r in got.items() if r["is_kept"]) == ["u299", "x1"]
    assert got["x1"]["copies"] == 2 and got["x2"]["status"] == "superseded"
    roster = spark.createDataFrame([("u299", 1), ("u000", 1), ("nobody", 1), ("x1", 1), ("x1", 1)],
                                   "parent_uuid string, row_index int")
    status = {r["parent_uuid"]: (r["status"], r["copies"])
              for r in roster_status(roster, raw).collect()}
    assert status == {"u299": ("kept", 1), "u000": ("superseded", 1), "nobody": ("orphan", 1),
                      "x1": ("kept", 2)}


def _sessions_by_brute_force(rows, gap):
    out = {}
    by_key = {}
    for key, start, end, uuid, survey in rows:
        by_key.setdefault(key, []).append((start, uuid, end, survey))
    for key, events in by_key.items():
        latest = None
        for start, uuid, end, survey in sorted(events):
            if latest is None or start > latest + gap:
                current = [start, end, 0, 0]
                out.setdefault(key, []).append(current)
                latest = end
            current[1] = max(current[1], end)
            current[2] += 1
            current[3] += survey == "Household"
            latest = max(latest, end)
    return {(k, s[0]): (s[1], s[2], s[3]) for k, ss in out.items() for s in ss}


def test_sessions_of_a_hot_enumerator_span_many_ranges(spark):
    import datetime as dt
    import random

    from fieldtab.streaming.monitoring import sessions_table
    rng = random.Random(5)
    t0 = dt.datetime(2026, 2, 2, 7, 0)
    rows, uuid = [], 0
    # Made-up interviews: "hot" does 70% of them; gaps near the two-hour limit are common.
    for key, n in (("hot", 700), ("b", 150), ("c ", 150)):
        t = t0
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([0, 30, 45, 100, 120, 121, 200, 600]))
            length = dt.timedelta(minutes=rng.choice([-5, 20, 40, 90, 400]))
            uuid += 1
            rows.append((key, t, t + length, f"u{uuid:05d}", rng.choice(["Household", "Enterprise"])))
    # The next start lands exactly two hours after the latest end: same session.
    rows += [("edge", t0, t0 + dt.timedelta(hours=1), "e1", "Household"),
             ("edge", t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=4), "e2", "Household")]
    df = spark.createDataFrame(rows, "enumerator string, interview_start timestamp_ntz, "
                                     "interview_end timestamp_ntz, submission_uuid string, survey string")
    got = {(r["enumerator"], r["session_start"]): (r["session_end"], r["interviews"], r["households"])
           for r in sessions_table(df, partitions=16).collect()}
    expected = _sessions_by_brute_force(rows, dt.timedelta(hours=2))
    assert got == expected
    assert got[("edge", t0)][1] == 2
    assert len({k for k in expected if k[0] == "hot"}) > 16


def test_versions_of_a_hot_id_span_many_ranges(spark):
    import datetime as dt
    import random

    from fieldtab.operators.sequences import versions_in_order
    rng = random.Random(11)
    t0 = dt.datetime(2026, 2, 2, 7, 0)
    # Made-up submissions: id 0 holds 600 of them, with repeated times; others hold one to three.
    rows = [(0, f"h{i:04d}", t0 + dt.timedelta(hours=rng.randrange(200))) for i in range(600)]
    rows += [(k, f"o{k}-{j}", t0 + dt.timedelta(days=j)) for k in range(1, 80) for j in range(k % 3 + 1)]
    df = spark.createDataFrame(rows, "hhid bigint, submission_uuid string, valid_from timestamp_ntz")
    got = {r["submission_uuid"]: (r["version"], r["next_value"])
           for r in versions_in_order(df, "hhid", "valid_from", "submission_uuid",
                                      partitions=12).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r[2], r[1]) for r in rows if r[0] == key)
        for i, (when, uuid) in enumerate(ordered):
            expected[uuid] = (i + 1, ordered[i + 1][0] if i + 1 < len(ordered) else None)
    assert got == expected
