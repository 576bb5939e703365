"""Releasing the surveys without personal identifiers."""

from __future__ import annotations

import hmac
import secrets
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.operators.dedup import UUID, distinct_children
from fieldtab.plans.respondents import kept
from fieldtab.plans.specs import ENTERPRISE, HOUSEHOLD
from fieldtab.session import published_path
from fieldtab.sources.readers import read_export
from fieldtab.sources.sinks import Releases

# Columns that name a person, a device, a submission or a place of residence, or may quote what a person said.
IDENTIFYING = ["hhid", "entid", "submission_uuid", "parent_uuid", "enumerator", "deviceid", "interview_start", "interview_end",
               "submitted_at", "gps_latitude", "gps_longitude", "gps_altitude", "gps_accuracy", "q301_other"]
ROSTERS = {"stoves": "hh_stoves", "appliances": "hh_appliances"}


def new_ids(secret: bytes):
    """A function of (kind of id, old id) that gives the new id, 16 bytes.

    Ids are keyed hashes. The key is drawn for one release and lives only in the memory of its run, so nobody can
    go from a new id to the old one, or link two releases. All tables get the same new id without a
    table that lists old and new ones, also when a task is repeated.
    """
    @F.pandas_udf("binary")
    def new_id(kinds: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([hmac.digest(secret, f"{kind}:{old}".encode(), "sha256")[:16] for kind, old in zip(kinds, ids.astype(str))], dtype=object)
    return new_id


def anonymised(households: DataFrame, enterprises: DataFrame, rosters: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables to release: respondents with a random ``respondent_id``, and the roster rows of these households.

    ``households`` and ``enterprises`` hold one submission per respondent. Identifying columns are left out. Keyed
    hashes alone decide which file a row goes to and where it stands there, so that tells nothing about the old ids
    either. For rosters this is the hash of the parent submission, by which they are joined: they are shuffled once.
    """
    new_id = new_ids(secrets.token_bytes(32))

    def keyed(kind: str, column: str | None = None) -> F.Column:
        # Never null, so that a join on it needs no filter, for which the hashes would be computed once more.
        return F.coalesce(new_id(F.lit(kind), F.col(column or kind).cast("string")), F.lit(b""))

    def release(df: DataFrame) -> DataFrame:
        return df.select(F.lower(F.hex("respondent_id")).alias("respondent_id"),
                         *(c for c in df.columns if c not in ["respondent_id", *IDENTIFYING]))

    def respondents(df: DataFrame, key: str) -> DataFrame:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return release(df.withColumn("respondent_id", keyed(key)).repartition(parts, "respondent_id")
                       .sortWithinPartitions("respondent_id"))

    parents = (households.where(F.col(UUID).isNotNull())
               .select(keyed(UUID).alias("parent_uuid"), keyed("hhid").alias("respondent_id")))

    def roster_rows(roster: DataFrame) -> DataFrame:
        rows = (roster.drop("hhid").where(F.col("parent_uuid").isNotNull())
                .withColumn("parent_uuid", keyed(UUID, "parent_uuid")))
        return release(distinct_children(rows, "parent_uuid", ["row_index"]).join(parents, "parent_uuid")
                       .sortWithinPartitions("parent_uuid"))

    return {"households": respondents(households, "hhid"), "enterprises": respondents(enterprises, "entid"),
            **{name: roster_rows(roster) for name, roster in rosters.items()}}


def anonymised_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both surveys and the household rosters without identifiers; rows released per zone."""
    tables = anonymised(kept(spark, data_dir, HOUSEHOLD), kept(spark, data_dir, ENTERPRISE),
                        {name: read_export(spark, data_dir, export) for name, export in ROSTERS.items()})
    releases = Releases(spark, published_path(spark, "anonymised"))
    folder = releases.start()
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
    releases.publish(folder, tables)
    # Ids are joined as bytes, half as long as their text.
    released = {name: spark.read.parquet(f"{folder}/{name}").withColumn("respondent_id", F.unhex("respondent_id")) for name in tables}
    zones = released["households"].select("respondent_id", "zone")
    per_zone = [(released[name] if "zone" in released[name].columns else
                 released[name].groupBy("respondent_id").count().join(zones, "respondent_id")
                 .select("zone", "count")).groupBy("zone").agg(
                     (F.sum("count") if name in ROSTERS else F.count("*")).alias(name)) for name in tables]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), per_zone)
    return stacked.groupBy("zone").agg(*(F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in tables))
