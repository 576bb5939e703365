"""Appliance ownership from the per-code dummy columns, and the appliance energy roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.functions.numeric import finite
from fieldtab.functions.text import extract_pattern
from fieldtab.operators.categories import reorder_levels
from fieldtab.operators.dedup import distinct_children
from fieldtab.operators.joins import choice_list, join_on_keys
from fieldtab.operators.reshape import dummy_suffix, select_by_pattern, unpivot
from fieldtab.operators.stats import count_share, materialize, mean_strict
from fieldtab.plans.hours import DONT_KNOW_HOURS
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import APPLIANCE_SHORT_NAMES, ENTERPRISE, HOUSEHOLD, SurveySpec
from fieldtab.session import run_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import write_chart_data


# The code in a dummy column's name: all text after the double underscore.
DUMMY_CODE = r"(?<=__).+$"


def dummy_columns(df: DataFrame, spec: SurveySpec) -> list[tuple[str, str, str, str]]:
    """(column, block, list name, code) of every appliance dummy, found by name pattern."""
    found = []
    for prefix, list_name, block, _ in spec.appliance_blocks:
        for c in select_by_pattern(df, rf"^{prefix}__"):
            found.append((c, block, list_name, dummy_suffix(c)))
    return found


def block_labels(choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """``(block, code, appliance)`` for the survey's appliance lists (fixed size, broadcast)."""
    parts = [choice_list(choices, spec.survey, list_name)
             .select(F.lit(block).alias("block"), F.col("name").alias("code"),
                     F.col("label").alias("appliance"))
             for _, list_name, block, _ in spec.appliance_blocks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return F.broadcast(out)


def block_of(cols) -> F.Column:
    """Map from a dummy column's name to its block."""
    return F.create_map(*[F.lit(x) for c, b, _, _ in cols for x in (c, b)])


def answers_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per respondent and dummy column: block, code, label and the cell."""
    cols = dummy_columns(resp, spec)
    long = unpivot(resp.select(spec.key, "zone", *[c for c, *_ in cols]), [spec.key, "zone"],
                   [c for c, *_ in cols], "_column", "value")
    long = long.select(spec.key, "zone", block_of(cols)[F.col("_column")].alias("block"),
                       extract_pattern("_column", DUMMY_CODE).alias("code"),
                       F.col("value").cast("int"))
    out = join_on_keys(long, block_labels(choices, spec), ["block", "code"], "left")
    return out.select(spec.key, "zone", "block", "code", "appliance", "value")


def household_appliance_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household appliance dummies reshaped to one decoded row per household and code."""
    return answers_table(kept(spark, data_dir, HOUSEHOLD),
                         read_export(spark, data_dir, "choice_lists"), HOUSEHOLD)


def enterprise_appliance_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enterprise appliance dummies reshaped to one decoded row per enterprise and code."""
    return answers_table(kept(spark, data_dir, ENTERPRISE),
                         read_export(spark, data_dir, "choice_lists"), ENTERPRISE)


def ownership_table(resp: DataFrame, choices: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per zone and appliance: mean of the 0/1 dummy, missing if any answer is missing.

    All dummies are averaged in one aggregate pass; the one-row-per-zone
    result is then unpivoted and decoded.
    """
    excluded = {block: set(skip) for _, _, block, skip in spec.appliance_blocks}
    cols = [c for c in dummy_columns(resp, spec) if c[3] not in excluded[c[1]]]
    means = resp.groupBy("zone").agg(*[mean_strict(c).alias(c) for c, *_ in cols])
    long = unpivot(means, ["zone"], [c for c, *_ in cols], "_column", "prop")
    long = long.select("zone", block_of(cols)[F.col("_column")].alias("block"),
                       extract_pattern("_column", DUMMY_CODE).alias("code"), "prop")
    out = join_on_keys(long, block_labels(choices, spec), ["block", "code"], "left")
    short = F.create_map(*[F.lit(x) for pair in APPLIANCE_SHORT_NAMES.items() for x in pair])
    name = F.coalesce(F.try_element_at(short, F.col("appliance")), F.col("appliance"))
    return out.select("zone", F.lit(spec.title).alias("survey"), name.alias("appliance"), "prop")


def rank_appliances(props: DataFrame) -> DataFrame:
    """Add ``appliance_rank``: by median prop over surveys in the first zone, descending.

    Medians are missing when any prop is missing or the appliance has no
    row in that zone; they sort last, then ties go by appliance name.
    """
    props = materialize(props)
    first_zone = props.select(F.min("zone")).scalar()
    shown_first = props.where(F.col("zone") == first_zone).select("appliance", "prop")
    every = join_on_keys(props.select("appliance").distinct(), shown_first, ["appliance"], "left")
    ranked = reorder_levels(every, "appliance", "prop", "appliance_rank").select("appliance", "appliance_rank").distinct()
    return join_on_keys(props, ranked, ["appliance"], "left")


def appliance_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households and enterprises owning each appliance per zone, commonly ranked."""
    choices = read_export(spark, data_dir, "choice_lists")
    stacked = ownership_table(kept(spark, data_dir, HOUSEHOLD), choices, HOUSEHOLD).unionByName(
        ownership_table(kept(spark, data_dir, ENTERPRISE), choices, ENTERPRISE))
    table = rank_appliances(stacked)
    return write_chart_data(table, run_path(spark, "appliance_ownership"), "zone")


def rollup_table(resp: DataFrame, choices: DataFrame) -> DataFrame:
    """Ownership of each general appliance at state, zone and whole-sample level.

    One rollup over (zone, state) computes all three levels in a single
    aggregate pass; the per-code counts are then spread to rows.
    """
    cols = [(c, dummy_suffix(c)) for c in select_by_pattern(resp, r"^q402__")]
    agg = resp.rollup("zone", "state").agg(
        F.grouping_id().alias("_gid"),
        *[F.count(c).alias(f"_r{i}") for i, (c, _) in enumerate(cols)],
        *[F.count(F.when(F.col(c) == 1, 1)).alias(f"_o{i}") for i, (c, _) in enumerate(cols)])
    cells = F.explode(F.array(*[F.struct(F.lit(code).alias("code"),
                                         F.col(f"_r{i}").alias("respondents"),
                                         F.col(f"_o{i}").alias("owners"))
                                for i, (_, code) in enumerate(cols)]))
    long = agg.select("zone", "state", "_gid", cells.alias("_cell")).select(
        F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "zone")
        .otherwise("all").alias("level"), "zone", "state", "_cell.*")
    labels = F.broadcast(choice_list(choices, "household", "genapplist")
                         .select(F.col("name").alias("code"), F.col("label").alias("appliance")))
    out = join_on_keys(long, labels, ["code"], "left")
    return out.select("level", "zone", "state", "appliance", "respondents", "owners",
                      F.try_divide(F.col("owners").cast("double"),
                                   F.col("respondents").cast("double")).alias("share"))


def household_appliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household appliance ownership at state, zone and whole-sample level in one table."""
    return rollup_table(kept(spark, data_dir, HOUSEHOLD),
                        read_export(spark, data_dir, "choice_lists"))


def daily_energy_table(hh: DataFrame, roster: DataFrame) -> DataFrame:
    """Per zone: households, those with roster rows, mean and max of summed daily kWh.

    The roster is summed per submission first (on the partitioning made for
    dropping repeated rows), then joined to the kept submissions by uuid.
    """
    rows = distinct_children(roster, "parent_uuid", ["row_index"])
    energy = (F.col("q405_1") * F.col("q405_2") * F.col("q405_3")) / 1000
    per_submission = rows.groupBy(F.col("parent_uuid").alias("submission_uuid")).agg(
        F.sum(energy).alias("kwh"), F.lit(1).alias("_has"))
    joined = hh.select("submission_uuid", "zone").join(per_submission, "submission_uuid", "left")
    return joined.groupBy("zone").agg(
        F.count(F.lit(1)).alias("households"), F.count("_has").alias("with_roster"),
        F.avg("kwh").alias("kwh_mean"), F.max("kwh").alias("kwh_max"))


def appliance_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily appliance electricity use per household from the roster, summarised per zone."""
    return daily_energy_table(kept(spark, data_dir, HOUSEHOLD),
                              read_export(spark, data_dir, "hh_appliances"))


def energy_by_type_table(hh: DataFrame, roster: DataFrame, choices: DataFrame) -> DataFrame:
    """Per zone and appliance code: owning households, units, total and mean daily kWh.

    Roster rows of kept submissions count once per (parent_uuid, row_index);
    a row with 0 units is listed but not owned. A row's energy is units x
    hours x watts / 1000, missing when any factor is. Rows are summed per
    submission and code first and then joined to the kept submissions by
    uuid (one kept submission per household), so ``kwh_mean`` is the mean
    over owning households with known energy; labels are attached to the
    small per-zone result.
    """
    rows = distinct_children(roster, "parent_uuid", ["row_index"])
    rows = rows.where(F.coalesce(F.col("q405_1") != 0, F.lit(True)))
    kwh = F.col("q405_1") * F.col("q405_2") * F.col("q405_3") / 1000
    per_submission = rows.groupBy(F.col("parent_uuid").alias("submission_uuid"),
                                  F.col("q405").cast("string").alias("code")).agg(
        F.sum("q405_1").alias("_units"), F.sum(kwh).alias("_kwh"))
    per_hh = per_submission.join(hh.select("submission_uuid", "zone"), "submission_uuid")
    per_type = per_hh.groupBy("zone", "code").agg(
        F.count(F.lit(1)).alias("households"), F.sum("_units").cast("long").alias("units"),
        F.sum("_kwh").alias("kwh_total"), F.avg("_kwh").alias("kwh_mean"))
    labels = F.broadcast(choice_list(choices, "household", "genapplist")
                         .select(F.col("name").alias("code"), F.col("label").alias("appliance")))
    out = join_on_keys(per_type, labels, ["code"], "left")
    return out.select("zone", "code", "appliance", "households", "units", "kwh_total", "kwh_mean")


def appliance_energy_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily appliance electricity use per appliance type and zone, from the roster."""
    return energy_by_type_table(kept(spark, data_dir, HOUSEHOLD),
                                read_export(spark, data_dir, "hh_appliances"),
                                read_export(spark, data_dir, "choice_lists"))


# Least daily hours of supply and watt-hours of use of the tiers of electricity access, from tier 1 up.
ACCESS_TIERS = [(4, 12), (4, 200), (8, 1000), (16, 3400), (23, 8200)]
WATT_HOUR_SLACK = 1e-6


def grid_supply_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-connected households per zone and tier of electricity access, by hours of supply and appliance use.

    A household is in the highest tier whose two limits it reaches, or in none (0). The tier is missing if its
    hours or its use are unknown.
    """
    rows = distinct_children(read_export(spark, data_dir, "hh_appliances"), "parent_uuid", ["row_index"])
    used = F.col("q405_1") * F.col("q405_2") * F.col("q405_3")
    per_submission = rows.withColumn("used", used).where(finite("used")).groupBy(
        F.col("parent_uuid").alias("submission_uuid")).agg(F.sum("used").alias("watt_hours"))
    connected = (kept(spark, data_dir, HOUSEHOLD).where("q301__1 = 1").select("submission_uuid", "zone", F.col("q307_3").alias("hours"))
                 .join(per_submission, "submission_uuid", "left"))
    tier = F.lit(0)
    for number, (hours, watt_hours) in enumerate(ACCESS_TIERS, 1):
        tier = F.when((F.col("hours") >= hours) & (F.col("watt_hours") > watt_hours - WATT_HOUR_SLACK), number).otherwise(tier)
    known = finite("hours") & (F.col("hours") != DONT_KNOW_HOURS) & F.col("watt_hours").isNotNull()
    counts = connected.groupBy("zone", F.when(known, tier).alias("tier")).agg(F.count(F.lit(1)).alias("households"))
    return count_share(counts, ["zone"], "households", "share")
