"""Table locations and the record layouts the jobs bind to.

A dataset folder holds one Parquet file or folder per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside dataset folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of a dataset folder; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


# The 28 columns of a fire-department call record, in source order, with their declared types.
FIRE_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("CallNumber", T.IntegerType(), True),
        T.StructField("UnitID", T.StringType(), True),
        T.StructField("IncidentNumber", T.IntegerType(), True),
        T.StructField("CallType", T.StringType(), True),
        T.StructField("CallDate", T.StringType(), True),
        T.StructField("WatchDate", T.StringType(), True),
        T.StructField("CallFinalDisposition", T.StringType(), True),
        T.StructField("AvailableDtTm", T.StringType(), True),
        T.StructField("Address", T.StringType(), True),
        T.StructField("City", T.StringType(), True),
        T.StructField("Zipcode", T.IntegerType(), True),
        T.StructField("Battalion", T.StringType(), True),
        T.StructField("StationArea", T.StringType(), True),
        T.StructField("Box", T.StringType(), True),
        T.StructField("OriginalPriority", T.StringType(), True),
        T.StructField("Priority", T.StringType(), True),
        T.StructField("FinalPriority", T.IntegerType(), True),
        T.StructField("ALSUnit", T.BooleanType(), True),
        T.StructField("CallTypeGroup", T.StringType(), True),
        T.StructField("NumAlarms", T.IntegerType(), True),
        T.StructField("UnitType", T.StringType(), True),
        T.StructField("UnitSequenceInCallDispatch", T.IntegerType(), True),
        T.StructField("FirePreventionDistrict", T.StringType(), True),
        T.StructField("SupervisorDistrict", T.StringType(), True),
        T.StructField("Neighborhood", T.StringType(), True),
        T.StructField("Location", T.StringType(), True),
        T.StructField("RowID", T.StringType(), True),
        T.StructField("Delay", T.FloatType(), True),
    ]
)

# The 15-field sensor reading record; the CO2 field is spelt with a zero.
DEVICE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("battery_level", T.LongType(), True),
        T.StructField("c02_level", T.LongType(), True),
        T.StructField("cca2", T.StringType(), True),
        T.StructField("cca3", T.StringType(), True),
        T.StructField("cn", T.StringType(), True),
        T.StructField("device_id", T.LongType(), True),
        T.StructField("device_name", T.StringType(), True),
        T.StructField("humidity", T.LongType(), True),
        T.StructField("ip", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("lcd", T.StringType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("scale", T.StringType(), True),
        T.StructField("temp", T.LongType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

# Blog author records, including the array of campaign tags.
BLOG_POSTS_DDL = (
    "Id BIGINT, First STRING, Last STRING, Url STRING, Published STRING, Hits INT, "
    "Campaigns ARRAY<STRING>"
)

# One scheduled departure; the date is packed MMddHHmm text without a year.
DEPARTURES_DDL = "date STRING, delay INT, distance INT, origin STRING, destination STRING"
DEPARTURES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType(), True),
        T.StructField("delay", T.IntegerType(), True),
        T.StructField("distance", T.IntegerType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
    ]
)

# One yearly country-pair passenger-flight count, as delivered in the yearly summary files.
FLIGHT_SUMMARY_DDL = "DEST_COUNTRY_NAME STRING, ORIGIN_COUNTRY_NAME STRING, count INT"
