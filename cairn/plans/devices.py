"""Sensor-reading jobs over ``device_readings``.

One row is one delivered message of the 15-field device record. Messages can be delivered
twice (identical rows, equal in ``device_id`` and ``timestamp``) and can arrive late;
``timestamp`` is the event time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.aggregates import approx_distinct_by, groups_above_global_mean, latest_per_key
from cairn.operators.relational import conform_to_record
from cairn.sources.files import read_json_lines
from cairn.tables import DEVICE_RECORD_SCHEMA, read_table

TABLE = "device_readings"


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines readings bound by name (ignoring case) to the 15-field device record; fails
    when a record field is absent from the input.

    The input tells which fields it has and how they are spelt; types are those of the record,
    so a field that is null on every line stays null.
    """
    record = {field.name.lower(): field.dataType for field in DEVICE_RECORD_SCHEMA.fields}
    names = [name for name in read_json_lines(spark, path).columns if name.lower() in record]
    schema = T.StructType([T.StructField(name, record[name.lower()]) for name in names])
    return conform_to_record(read_json_lines(spark, path, schema=schema), DEVICE_RECORD_SCHEMA)


READINGS_SQL = """
SELECT battery_level, c02_level, cca2, cca3, cn, device_id, device_name, humidity, ip, latitude, lcd,
       longitude, scale, temp, timestamp
FROM device_readings
"""


def hot_humid_of(df: DataFrame, min_temp: int = 30, min_humidity: int = 70) -> DataFrame:
    """Readings strictly hotter than ``min_temp`` and strictly more humid than ``min_humidity``."""
    return df.where((F.col("temp") > min_temp) & (F.col("humidity") > min_humidity))


def hot_humid(spark: SparkSession, root: str) -> DataFrame:
    return hot_humid_of(readings(spark, root))


HOT_HUMID_SQL = """
SELECT * FROM device_readings WHERE temp > 30 AND humidity > 70
"""


def warm_by_country_of(df: DataFrame, min_temp: int = 25) -> DataFrame:
    """Readings warmer than ``min_temp``, narrowed to temperature, device and country code."""
    return df.where(F.col("temp") > min_temp).select("temp", "device_name", "device_id", "cca3")


def warm_by_country(spark: SparkSession, root: str) -> DataFrame:
    return warm_by_country_of(readings(spark, root))


WARM_BY_COUNTRY_SQL = """
SELECT temp, device_name, device_id, cca3 FROM device_readings WHERE temp > 25
"""


def failing_batteries_of(df: DataFrame, max_level: int = 20) -> DataFrame:
    """Device name of every reading whose battery level is below ``max_level``."""
    return df.where(F.col("battery_level") < max_level).select(F.col("device_name").alias("failing_devices"))


def failing_batteries(spark: SparkSession, root: str) -> DataFrame:
    return failing_batteries_of(readings(spark, root))


FAILING_BATTERIES_SQL = """
SELECT device_name AS failing_devices FROM device_readings WHERE battery_level < 20
"""


def high_co2_countries_of(df: DataFrame) -> DataFrame:
    """Countries (``cn``, NULL its own group) whose mean CO2 level is above the mean over all
    readings, highest first."""
    return groups_above_global_mean(df, "cn", "c02_level", key_out="Country", mean_out="avgc02")


def high_co2_countries(spark: SparkSession, root: str) -> DataFrame:
    return high_co2_countries_of(readings(spark, root))


HIGH_CO2_COUNTRIES_SQL = """
WITH g AS (SELECT cn AS Country, avg(c02_level) AS avgc02 FROM device_readings GROUP BY cn)
SELECT Country, avgc02 FROM g WHERE avgc02 > (SELECT avg(c02_level) FROM device_readings)
"""


def avg_temp_by_name_of(df: DataFrame) -> DataFrame:
    """Mean temperature per device name, every reading counting."""
    return df.groupBy("device_name").agg(F.avg("temp").alias("avg_temp"))


def avg_temp_by_name(spark: SparkSession, root: str) -> DataFrame:
    return avg_temp_by_name_of(readings(spark, root))


AVG_TEMP_BY_NAME_SQL = """
SELECT device_name, avg(temp) AS avg_temp FROM device_readings GROUP BY device_name
"""


def latest_state_of(df: DataFrame) -> DataFrame:
    """The reading with the greatest event time of every device, whatever the arrival order."""
    return latest_per_key(df, "device_id", "timestamp")


def latest_state(spark: SparkSession, root: str) -> DataFrame:
    return latest_state_of(readings(spark, root))


LATEST_STATE_SQL = """
SELECT * FROM device_readings
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC) = 1
"""


def devices_per_country_approx_of(df: DataFrame) -> DataFrame:
    """Per country (``cn``, NULL its own group), an estimate of its distinct devices;
    relative standard error about 1%."""
    return approx_distinct_by(df, "cn", "device_id", "devices", rsd=0.01)


def devices_per_country_approx(spark: SparkSession, root: str) -> DataFrame:
    return devices_per_country_approx_of(readings(spark, root))


# Exact distinct devices per country, the quantity the estimate approximates.
DEVICES_PER_COUNTRY_EXACT_SQL = """
SELECT cn, CAST(count(DISTINCT device_id) AS DOUBLE) AS devices FROM device_readings GROUP BY cn
"""


def reporting_gaps_of(df: DataFrame, hours: int = 24) -> DataFrame:
    """Stretches of more than ``hours`` without a reading: ``(device_id, silent_from, silent_until)``.

    A device that is still silent at the newest time of the whole table has a NULL
    ``silent_until``. No gap fits between two readings of the same ``hours``-long slot of time,
    so only the first and last reading of each slot are compared, however many there are.
    """
    limit = hours * 3_600_000
    slots = df.groupBy("device_id", F.floor(F.col("timestamp") / limit).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from")
    )
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("slot"))
    ends = slots.select("device_id", "silent_from", following.alias("silent_until"))
    newest = df.agg(F.max("timestamp")).scalar()
    return ends.where(F.coalesce("silent_until", newest) - F.col("silent_from") > limit)


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reporting_gaps_of(readings(spark, root))


REPORTING_GAPS_SQL = """
WITH steps AS (
  SELECT device_id, timestamp AS silent_from,
         lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS silent_until
  FROM (SELECT DISTINCT device_id, timestamp FROM device_readings)
)
SELECT * FROM steps
WHERE coalesce(silent_until, (SELECT max(timestamp) FROM device_readings)) - silent_from > 86400000
"""


def battery_forecast_of(df: DataFrame, level: int = 20) -> DataFrame:
    """When each device's battery reaches ``level``, by the least-squares line through its readings:
    ``(device_id, readings, slope_per_day, level_at)``.

    Redelivered readings count once and those without a battery level not at all; devices with one
    reading have no line. ``slope_per_day`` is the change in 24 hours, 0 within a millionth.
    ``level_at`` is in milliseconds since 1970 and may lie in the past; it is NULL unless the line
    falls. Times are measured from each device's first reading, which keeps the sums exact enough.
    """
    once = df.where("battery_level IS NOT NULL").groupBy("device_id", "timestamp").agg(F.max("battery_level").alias("battery"))
    first = once.groupBy("device_id").agg(F.min("timestamp").alias("first"))
    timed = once.join(first, "device_id").withColumn("days", (F.col("timestamp") - F.col("first")) / 86_400_000)
    lines = timed.groupBy("device_id", "first").agg(
        F.count("*").alias("readings"), F.regr_slope("battery", "days").alias("slope"), F.regr_intercept("battery", "days").alias("start")
    )
    slope = F.when(F.abs("slope") <= 1e-6, 0.0).otherwise(F.col("slope"))
    lines = lines.where("readings > 1").withColumn("slope_per_day", slope)
    reached = F.col("first") + (level - F.col("start")) / F.when(F.col("slope_per_day") < 0, F.col("slope_per_day")) * 86_400_000
    return lines.select("device_id", "readings", "slope_per_day", reached.alias("level_at"))


def battery_forecast(spark: SparkSession, root: str) -> DataFrame:
    return battery_forecast_of(readings(spark, root))


BATTERY_FORECAST_SQL = """
WITH once AS (SELECT DISTINCT device_id, timestamp, battery_level FROM device_readings WHERE battery_level IS NOT NULL),
timed AS (SELECT *, min(timestamp) OVER (PARTITION BY device_id) AS first FROM once),
lines AS (
  SELECT device_id, first, count(*) AS readings,
         regr_slope(battery_level, (timestamp - first) / 86400000) AS slope,
         regr_intercept(battery_level, (timestamp - first) / 86400000) AS start
  FROM timed GROUP BY device_id, first HAVING count(*) > 1
)
SELECT device_id, readings, CASE WHEN abs(slope) <= 1e-6 THEN 0 ELSE slope END AS slope_per_day,
       CASE WHEN slope < -1e-6 THEN first + (20 - start) / slope * 86400000 END AS level_at
FROM lines
"""


_DAY = 86_400_000


def _merged_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods of the same ``lcd`` that follow one another under ``keys``, as one."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    begins = F.coalesce(F.lag("lcd").over(order) != F.col("lcd"), F.lit(True))
    runs = periods.withColumn("_begins", begins.cast("long")).withColumn("_run", F.sum("_begins").over(order))
    return runs.groupBy(*keys, "_run").agg(
        F.min("lcd").alias("lcd"), F.min("valid_from").alias("valid_from"), F.sum("readings").alias("readings")
    ).drop("_run")


def status_history_of(df: DataFrame) -> DataFrame:
    """Periods in which a device's display status stayed the same:
    ``(device_id, lcd, valid_from, valid_until, readings)``.

    A period lasts until the next one begins; a device's last has a NULL ``valid_until``. Redelivered
    readings count once, those without a status not at all. Periods are found per device and day
    first, then joined over days, so that no task needs to order all readings of a busy device.
    """
    known = df.where("lcd IS NOT NULL").select("device_id", F.floor(F.col("timestamp") / _DAY).alias("day"), "timestamp", "lcd")
    once = known.repartition("device_id", "day").groupBy("device_id", "day", F.col("timestamp").alias("valid_from"))
    once = once.agg(F.min("lcd").alias("lcd"), F.lit(1).cast("long").alias("readings"))
    periods = _merged_periods(_merged_periods(once, ["device_id", "day"]), ["device_id"])
    until = F.lead("valid_from").over(Window.partitionBy("device_id").orderBy("valid_from"))
    return periods.select("device_id", "lcd", "valid_from", until.alias("valid_until"), "readings")


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return status_history_of(readings(spark, root))


STATUS_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT device_id, timestamp, lcd FROM device_readings WHERE lcd IS NOT NULL),
marked AS (
  SELECT *, lag(lcd) OVER (PARTITION BY device_id ORDER BY timestamp) IS DISTINCT FROM lcd AS begins FROM once
),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY device_id ORDER BY timestamp) AS run FROM marked),
periods AS (SELECT device_id, lcd, min(timestamp) AS valid_from, count(*) AS readings FROM runs GROUP BY device_id, lcd, run)
SELECT device_id, lcd, valid_from, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_until, readings
FROM periods
"""
