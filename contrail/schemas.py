"""Declared schemas of the four raw inputs.

Reading with a declared schema means no inference job, no surprise types when a
file is missing a column, and a scan that Catalyst can prune to the columns a
job actually uses.  Column names are upper case as in the source extracts; the
zone table's are lower case.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType()}


def _fields(spec: str) -> T.StructType:
    """A nullable struct from ``"NAME type, NAME type, ..."`` over the flat types above."""
    return T.StructType([T.StructField(name, _TYPES[kind], True)
                         for name, kind in (f.split() for f in spec.split(","))])


FLIGHTS = _fields(
    "FLIGHT_ID bigint, YEAR int, QUARTER int, MONTH int, DAY_OF_MONTH int, DAY_OF_WEEK int, "
    "FL_DATE string, OP_UNIQUE_CARRIER string, OP_CARRIER string, TAIL_NUM string, "
    "OP_CARRIER_FL_NUM int, ORIGIN_AIRPORT_ID int, ORIGIN string, ORIGIN_CITY_NAME string, "
    "ORIGIN_STATE_ABR string, DEST_AIRPORT_ID int, DEST string, DEST_CITY_NAME string, "
    "DEST_STATE_ABR string, CRS_DEP_TIME int, DEP_TIME int, DEP_DELAY_NEW double, "
    "DEP_DEL15 double, DEP_TIME_BLK string, CRS_ARR_TIME int, ARR_DELAY_NEW double, "
    "ARR_DEL15 double, ARR_TIME_BLK string, CANCELLED double, CANCELLATION_CODE string, "
    "DIVERTED double, CRS_ELAPSED_TIME double, DISTANCE double, DISTANCE_GROUP int, "
    "CARRIER_DELAY double, WEATHER_DELAY double, NAS_DELAY double, SECURITY_DELAY double, "
    "LATE_AIRCRAFT_DELAY double"
)

WEATHER = _fields(
    "OBS_ID bigint, STATION string, DATE timestamp_ntz, SOURCE string, LATITUDE double, "
    "LONGITUDE double, ELEVATION double, NAME string, REPORT_TYPE string, CALL_SIGN string, "
    "QUALITY_CONTROL string, WND string, CIG string, VIS string, TMP string, DEW string, "
    "SLP string, AA1 string, AJ1 string, AT1 string, GA1 string, IA1 string, MA1 string, "
    "REM string"
)

AIRPORTS = _fields(
    "AIRPORT_SEQ_ID bigint, AIRPORT_ID int, AIRPORT string, DISPLAY_AIRPORT_NAME string, "
    "DISPLAY_AIRPORT_CITY_NAME_FULL string, AIRPORT_STATE_CODE string, "
    "AIRPORT_COUNTRY_CODE_ISO string, LATITUDE double, LONGITUDE double, AIRPORT_IS_LATEST int"
)

TIME_ZONES = T.StructType([
    T.StructField("zone_id", T.StringType(), True),
    T.StructField("ring", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("lat", T.DoubleType(), True)]), True), True),
])

RAW = {"flights": FLIGHTS, "weather": WEATHER, "airports": AIRPORTS, "time_zones": TIME_ZONES}
