"""Where respondents live relative to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.operators.nearest import nearest_distances
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

EARTH_RADIUS_KM = 6371.0


def nearest_grid_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres from each household without a grid connection to the nearest connected respondent.

    Households and enterprises count as connected neighbours, at any distance. Only respondents with a valid
    position take part; the distance is missing if none of them is connected.
    """
    located = [kept(spark, data_dir, spec).where(F.col("gps_latitude").between(-90, 90) & F.col("gps_longitude").between(-180, 180))
               .select(F.lit(spec.key).alias("key"), F.col(spec.key).alias("id"), "zone", "gps_latitude", "gps_longitude",
                       (F.col("q301__1") == 1).alias("connected")) for spec in (HOUSEHOLD, ENTERPRISE)]
    respondents = write_table(located[0].unionByName(located[1]).where("connected IS NOT NULL"), run_path(spark, "located"))
    without = respondents.where((F.col("key") == HOUSEHOLD.key) & ~F.col("connected"))
    near = nearest_distances(without, respondents.where("connected"), "gps_latitude", "gps_longitude", EARTH_RADIUS_KM)
    here = (F.col("gps_latitude") == F.col("lat")) & (F.col("gps_longitude") == F.col("lon"))
    return without.join(near, here, "left").select(F.col("id").alias("hhid"), "zone", F.col("distance").alias("distance_km"))
