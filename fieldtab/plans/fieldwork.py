"""Fieldwork quality and sampling: lateness, durations, GPS, EA coverage, composition, weights."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from fieldtab.operators.dedup import SUBMITTED, UUID
from fieldtab.operators.joins import attach_dimension, join_frequent_keys, join_on_keys
from fieldtab.operators.matching import best_matches
from fieldtab.operators.stats import exact_median
from fieldtab.plans.respondents import grid_condition, kept, with_strata
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD, STRATA
from fieldtab.sources.readers import read_export

DAY_SECONDS = 86_400
LATE_AFTER_DAYS = 14
EARTH_RADIUS_KM = 6371.0
GPS_OUTLIER_KM = 10.0
DURATION_FACTOR = 3.0


def seconds_between(start, end) -> F.Column:
    """Exact seconds from ``start`` to ``end`` (microsecond precision), as a double."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / 1e6


def _submissions(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct submissions of both surveys with ``survey`` and ``respondent_id``."""
    parts = []
    for spec in (HOUSEHOLD, ENTERPRISE):
        raw = read_export(spark, data_dir, spec.table).dropDuplicates([UUID])
        parts.append(raw.select(F.lit(spec.title).alias("survey"),
                                F.col(spec.key).alias("respondent_id"), *columns))
    return parts[0].unionByName(parts[1])


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions uploaded more than fourteen days after their interview ended."""
    subs = _submissions(spark, data_dir, [UUID, "zone", "eaid", "enumerator", "interview_end",
                                          SUBMITTED])
    lag = seconds_between("interview_end", SUBMITTED) / DAY_SECONDS
    return (subs.withColumn("lag_days", lag).where(F.col("lag_days") > LATE_AFTER_DAYS)
            .select("survey", UUID, F.col("respondent_id").alias("id"), "zone", "eaid",
                    "enumerator", "lag_days"))


def interview_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interviews far from their enumerator's median duration (over 3x or under a third)."""
    subs = _submissions(spark, data_dir, [UUID, "enumerator", "interview_start", "interview_end"])
    subs = subs.withColumn("survey", F.lower("survey")).withColumn(
        "minutes", seconds_between("interview_start", "interview_end") / 60)
    medians = exact_median(subs, ["enumerator", "survey"], "minutes")
    out = join_on_keys(subs, medians, ["enumerator", "survey"], "inner")
    far = ((F.col("minutes") < F.col("median") / DURATION_FACTOR)
           | (F.col("minutes") > F.col("median") * DURATION_FACTOR) | (F.col("minutes") <= 0))
    return out.where(far).select(UUID, "survey", "respondent_id", "enumerator", "minutes", "median")


def great_circle_km(lat1, lon1, lat2, lon2) -> F.Column:
    """Haversine distance on a sphere of the Earth's mean radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def gps_outliers_table(hh: DataFrame) -> DataFrame:
    """Households more than 10 km from their EA's median position (EAs with 3+ fixes).

    Medians are exact and distributed, so the largest EA is never gathered
    on one task.
    """
    located = hh.where(F.col("gps_latitude").isNotNull() & F.col("gps_longitude").isNotNull())
    lat = exact_median(located, ["eaid"], "gps_latitude", "center_latitude")
    lon = exact_median(located, ["eaid"], "gps_longitude", "center_longitude")
    sizes = located.groupBy("eaid").agg(F.count(F.lit(1)).alias("_n"))
    centres = join_on_keys(join_on_keys(sizes.where(F.col("_n") >= 3), lat, ["eaid"]), lon, ["eaid"])
    out = join_frequent_keys(located.select("hhid", "eaid", "gps_latitude", "gps_longitude"), centres, "eaid", "hhid")
    out = out.where(F.col("center_latitude").isNotNull())
    dist = great_circle_km(F.col("gps_latitude"), F.col("gps_longitude"),
                           F.col("center_latitude"), F.col("center_longitude"))
    return (out.withColumn("distance_km", dist).where(F.col("distance_km") > GPS_OUTLIER_KM)
            .select("hhid", "eaid", "gps_latitude", "gps_longitude", "center_latitude",
                    "center_longitude", "distance_km"))


def gps_ea_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept households whose GPS fix lies far from the other households of their EA."""
    return gps_outliers_table(kept(spark, data_dir, HOUSEHOLD))


def ea_interview_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interviewed households and enterprises per frame EA against the frame's household count."""
    frame = read_export(spark, data_dir, "enum_areas").select("eaid", "zone", "state", "hhs")
    hh = kept(spark, data_dir, HOUSEHOLD).groupBy("eaid").agg(F.count(F.lit(1)).alias("interviewed"))
    ent = kept(spark, data_dir, ENTERPRISE).groupBy("eaid").agg(
        F.count(F.lit(1)).alias("enterprises"))
    out = frame.join(hh, "eaid", "left").join(ent, "eaid", "left").fillna(
        {"interviewed": 0, "enterprises": 0})
    return out.select("eaid", "zone", "state", "hhs", "interviewed", "enterprises",
                      F.try_divide(F.col("interviewed").cast("double"),
                                   F.col("hhs").cast("double")).alias("coverage"))


def ea_grid_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (zone, eaid) of kept households: households, those on the grid, community flag."""
    hh = kept(spark, data_dir, HOUSEHOLD)
    return hh.groupBy("zone", "eaid").agg(
        F.count(F.lit(1)).alias("households"),
        F.count(F.when(F.col("q301__1") == 1, 1)).alias("grid_households"),
        F.max(grid_condition().cast("int")).alias("com_grid"))


def ea_grid_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own grid connection of households and enterprises per frame EA, with the frame's flag."""
    def grid_by_ea(df, prefix):
        return df.groupBy("eaid").agg(
            F.count(F.lit(1)).alias(f"_{prefix}_all"),
            F.count(F.col("q301__1")).alias(f"{prefix}_n"),
            F.avg(F.when(F.col("q301__1").isNotNull(), (F.col("q301__1") == 1).cast("double")))
            .alias(f"{prefix}_grid"))
    hh = grid_by_ea(kept(spark, data_dir, HOUSEHOLD), "hh")
    ent = grid_by_ea(kept(spark, data_dir, ENTERPRISE), "ent")
    frame = read_export(spark, data_dir, "enum_areas").select("eaid", "zone", "elec2019")
    out = frame.join(hh, "eaid", "left").join(ent, "eaid", "left")
    out = out.where(F.col("_hh_all").isNotNull() | F.col("_ent_all").isNotNull())
    return out.select("eaid", "zone", "elec2019",
                      F.coalesce("hh_n", F.lit(0)).alias("hh_n"),
                      F.coalesce("ent_n", F.lit(0)).alias("ent_n"), "hh_grid", "ent_grid",
                      (F.col("ent_grid") - F.col("hh_grid")).alias("gap"))


def sample_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept households and enterprises per zone and stratum (unknown strata as missing)."""
    frame = read_export(spark, data_dir, "enum_areas")
    parts = []
    for spec, h, e in ((HOUSEHOLD, 1, 0), (ENTERPRISE, 0, 1)):
        resp = with_strata(kept(spark, data_dir, spec).select("zone", "eaid"), frame,
                           keep_urca=False)
        parts.append(resp.select("zone", "strata", F.lit(h).alias("h"), F.lit(e).alias("e")))
    both = parts[0].unionByName(parts[1])
    rank = F.nullif(F.array_position(F.array(*[F.lit(s) for s in STRATA]), F.col("strata")),
                    F.lit(0)).cast("int")
    return both.groupBy("zone", "strata").agg(
        F.sum("h").cast("long").alias("households"), F.sum("e").cast("long").alias("enterprises")
    ).select("zone", "strata", rank.alias("strata_rank"), "households", "enterprises")


def weighted_grid_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted share of households with their own grid connection per zone and stratum."""
    hh = kept(spark, data_dir, HOUSEHOLD).where(
        F.col("natweight").isNotNull() & F.col("q301__1").isNotNull())
    hh = attach_dimension(hh, read_export(spark, data_dir, "enum_areas"), "eaid", ["urca_cat"],
                          rename={"urca_cat": "strata"})
    flag = (F.col("q301__1") == 1).cast("double")
    return hh.groupBy("zone", "strata").agg(
        F.count(F.lit(1)).alias("n"), F.sum("natweight").alias("weight_sum"),
        (F.sum(F.col("natweight") * flag) / F.sum("natweight")).alias("share"),
        F.avg(flag).alias("share_unweighted"))


RAKING_TOLERANCE = 1e-9
RAKING_MAX_ITERATIONS = 1000


def household_weight_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household weights calibrated to the frame's households per zone and per stratum.

    Respondent rows are reduced to a zone x stratum table of summed weights
    (its size is bounded by zones times strata, not by households); the
    iterative proportional fitting runs on that table in one pandas task,
    and the resulting factor per cell is joined back to every household.
    The job fails, naming the zone or stratum, if the weights cannot meet both margins.
    """
    tolerance, max_iterations = RAKING_TOLERANCE, RAKING_MAX_ITERATIONS

    def rake(cells: pd.DataFrame) -> pd.DataFrame:
        # Defined inside the job so it is shipped to the workers by value.
        w = cells["w"].to_numpy(dtype=float)
        factor = np.ones_like(w)
        zone_target = cells.groupby("zone")["zone_target"].first()
        strata_target = cells.groupby("strata")["strata_target"].first()
        for _ in range(max_iterations):
            cur = pd.Series(w * factor)
            factor *= (cells["zone"].map(zone_target)
                       / cur.groupby(cells["zone"]).transform("sum")).to_numpy()
            cur = pd.Series(w * factor)
            factor *= (cells["strata"].map(strata_target)
                       / cur.groupby(cells["strata"]).transform("sum")).to_numpy()
            cur = pd.Series(w * factor)
            if (cur.groupby(cells["zone"]).sum() / zone_target - 1).abs().max() < tolerance:
                break
        cells = cells.assign(weighted=w * factor)
        for margin in ("zone", "strata"):
            reached = cells.groupby(margin)["weighted"].sum() / cells.groupby(margin)[f"{margin}_target"].first()
            missed = reached.index[~((reached - 1).abs() < 1e-6)]
            if len(missed):
                raise ValueError(f"weights cannot meet the target of {margin} {', '.join(map(str, missed))}; "
                                 "does every zone and stratum of the frame have households?")
        return pd.DataFrame({"zone": cells["zone"], "strata": cells["strata"], "factor": factor})

    frame = read_export(spark, data_dir, "enum_areas")
    hh = kept(spark, data_dir, HOUSEHOLD).where(F.col("natweight").isNotNull())
    hh = hh.join(frame.select("eaid", F.col("zone").alias("_fz"), F.col("urca_cat").alias("strata")),
                 "eaid", "inner").select("hhid", F.col("_fz").alias("zone"), "strata", "natweight")
    zone_t = frame.groupBy("zone").agg(F.sum("hhs").cast("double").alias("zone_target"))
    strata_t = frame.groupBy(F.col("urca_cat").alias("strata")).agg(
        F.sum("hhs").cast("double").alias("strata_target"))
    cells = hh.groupBy("zone", "strata").agg(F.sum("natweight").alias("w"))
    cells = cells.join(zone_t, "zone", "left").join(strata_t, "strata", "left")
    factors = (cells.withColumn("_all", F.lit(0)).groupBy("_all")
               .applyInPandas(rake,
                              "zone string, strata string, factor double"))
    out = join_on_keys(hh, factors, ["zone", "strata"], "inner")
    return out.select("hhid", "zone", "strata", (F.col("natweight") * F.col("factor")).alias("weight"))


def device_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices and enumerators per zone and interview week, both surveys.

    HyperLogLog sketches are built map-side and merged, so memory per group
    is fixed whatever the number of rows; small counts are exact.
    """
    rows = []
    for spec in (HOUSEHOLD, ENTERPRISE):
        rows.append(read_export(spark, data_dir, spec.table)
                    .select("zone", "interview_start", "deviceid", "enumerator"))
    both = rows[0].unionByName(rows[1])
    day = F.to_date("interview_start")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7).cast("timestamp_ntz")
    return both.groupBy("zone", week.alias("week")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("deviceid", 14)).alias("devices"),
        F.hll_sketch_estimate(F.hll_sketch_agg("enumerator", 14)).alias("enumerators"))


@F.pandas_udf(StringType())
def normalise_text(s: pd.Series) -> pd.Series:
    """Unicode NFKC, full case folding, trimmed, inner white space runs made one space."""
    folded = s.str.normalize("NFKC").str.casefold()
    return folded.str.strip().str.replace(r"\s+", " ", regex=True)


def lighting_other_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised free-text 'Other' lighting answers with respondents per survey."""
    parts = []
    for spec, h, e in ((HOUSEHOLD, 1, 0), (ENTERPRISE, 0, 1)):
        resp = kept(spark, data_dir, spec).where(F.col("q301_other").isNotNull())
        parts.append(resp.select(normalise_text("q301_other").alias("answer"), "interview_start",
                                 F.lit(h).alias("h"), F.lit(e).alias("e")))
    both = parts[0].unionByName(parts[1]).where(F.col("answer").isNotNull() & (F.col("answer") != ""))
    return both.groupBy("answer").agg(F.sum("h").cast("long").alias("households"),
                                      F.sum("e").cast("long").alias("enterprises"),
                                      F.min("interview_start").alias("first_seen"))



def interview_max_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household, the highest share of answers in common with another of the same enumerator in the same EA.

    A share near 1 hints at a copied interview. All numeric answers are compared.
    """
    households = kept(spark, data_dir, HOUSEHOLD)
    answers = [f.name for f in households.schema if f.name.startswith("q") and isinstance(f.dataType, NumericType)]
    return best_matches(households, "hhid", ["enumerator", "eaid"], answers)
