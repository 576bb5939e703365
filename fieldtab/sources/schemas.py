"""Declared schemas of the survey exports, rosters, sampling frame and metadata.

Reading with a declared schema skips inference (no extra pass over the data)
and fixes every column's type, so a file where a column happens to hold only
digits cannot turn a text answer into a number.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_TYPES = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
          "double": DoubleType(), "timestamp_ntz": TimestampNTZType()}


def _schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

_META = ("submission_uuid string, enumerator string, interview_start timestamp_ntz, "
         "interview_end timestamp_ntz, submitted_at timestamp_ntz, zone string, state string, "
         "eaid string")
_GPS = "deviceid string, gps_latitude double, gps_longitude double, gps_altitude double, gps_accuracy double"


def _dummies(prefix: str, codes) -> str:
    return ", ".join(f"{prefix}__{c} int" for c in codes)


# Lighting dummies follow the lightlist codes 1..10 and 96 (Other).
_LIGHT = ("q301 string, " + _dummies("q301", [*range(1, 11), 96])
          + ", q301_other string, q302 int, q303 int, q307_3 double")

HOUSEHOLDS = _schema(
    f"hhid bigint, {_META}, natweight double, q104 int, q106 int, q109 int, q201 int, "
    "q207_1 int, q207_2 int, q207_3 int, q212 int, q215 int, "
    f"{_GPS}, q218 double, {_LIGHT}, "
    + _dummies("q402", range(1, 13)) + ", " + _dummies("q404", range(0, 5)) + ", "
    + ", ".join(f"q604_{i} int" for i in range(1, 7)))

ENTERPRISES = _schema(
    f"entid bigint, {_META}, business_type string, q213_1 int, q213_2 int, "
    "q209_1 int, q209_2 int, q209_3 int, q214 int, q217 int, q210 double, q211 double, "
    f"q212 double, {_GPS}, {_LIGHT}, "
    + _dummies("q401", range(1, 15)) + ", " + _dummies("q403", range(0, 5)) + ", "
    + ", ".join(f"q604_{i} int" for i in range(1, 5)))

HH_STOVES = _schema(
    "hhid bigint, parent_uuid string, row_index int, q502 string, q502_1 int, q502_2 double")

HH_APPLIANCES = _schema(
    "hhid bigint, parent_uuid string, row_index int, q405 int, q405_1 int, "
    "q405_2 double, q405_3 double")

ENUM_AREAS = _schema(
    "eaid string, zone string, state string, wpop int, hhsize double, hhs int, "
    "urca_cat string, urca int, asset_cat string, asset int, elec2013 int, elec2016 int, "
    "elec2019 int")

CHOICE_LISTS = _schema(
    "survey string, list_name string, name string, label string, position int")

CODEBOOKS = _schema(
    "survey string, name string, qtype string, list_name string, label string")

SCHEMAS: dict[str, StructType] = {
    "households": HOUSEHOLDS,
    "enterprises": ENTERPRISES,
    "hh_stoves": HH_STOVES,
    "hh_appliances": HH_APPLIANCES,
    "enum_areas": ENUM_AREAS,
    "choice_lists": CHOICE_LISTS,
    "codebooks": CODEBOOKS,
}
