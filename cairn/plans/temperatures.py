"""Per-device temperature arrays and higher-order array functions.

A device's Celsius array holds its non-NULL ``temp`` readings in event-time order, each
reading once (redeliveries, equal in ``device_id`` and ``timestamp``, count once). Jobs that
only need distinct values or totals never build the whole array: they reduce per
(device, value) or per device with combinable aggregates first.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.numbers import celsius_to_whole_fahrenheit, int_div
from cairn.operators.arrays import (
    any_element,
    first_seen_distinct,
    keep_elements,
    map_by_unnesting,
    map_elements,
    ordered_array,
    sorted_intersection,
    sorted_union,
)
from cairn.operators.udfs import array_function
from cairn.tables import read_table

TABLE = "device_readings"


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def _once_each(df: DataFrame) -> DataFrame:
    """Readings with a temperature, each (device, event time) once."""
    known = df.where(F.col("temp").isNotNull()).select("device_id", "timestamp", "temp")
    return known.dropDuplicates(["device_id", "timestamp"])


def celsius_arrays_of(df: DataFrame) -> DataFrame:
    """``(device_id, celsius)`` for every device with a temperature reading.

    Redeliveries are identical rows, so they are dropped as repeated (event time, value)
    pairs while the arrays are aggregated: one shuffle, combined inside each task first.
    """
    known = df.where(F.col("temp").isNotNull())
    return ordered_array(known, "device_id", "timestamp", "temp", "celsius", once_per_order=True)


_CELSIUS_SQL = """
WITH r AS (SELECT DISTINCT device_id, timestamp, temp FROM device_readings WHERE temp IS NOT NULL),
a AS (SELECT device_id, list(temp ORDER BY timestamp) AS celsius FROM r GROUP BY device_id)
"""


def fahrenheit_arrays_of(df: DataFrame) -> DataFrame:
    """Each device's Celsius array and, element by element, whole Fahrenheit degrees
    ``(t * 9) div 5 + 32``."""
    arrays = celsius_arrays_of(df)
    return arrays.select("device_id", "celsius", map_elements("celsius", celsius_to_whole_fahrenheit).alias("fahrenheit"))


def fahrenheit_arrays(spark: SparkSession, root: str) -> DataFrame:
    return fahrenheit_arrays_of(_readings(spark, root))


FAHRENHEIT_ARRAYS_SQL = _CELSIUS_SQL + """
SELECT device_id, celsius, list_transform(celsius, lambda t: (t * 9) // 5 + 32) AS fahrenheit FROM a
"""


def fahrenheit_by_unnesting_of(df: DataFrame) -> DataFrame:
    """:func:`fahrenheit_arrays_of` computed by unnesting each array into rows, converting
    every reading and nesting the results again in their original positions."""
    arrays = celsius_arrays_of(df)
    return map_by_unnesting(arrays, "device_id", "celsius", celsius_to_whole_fahrenheit, "fahrenheit", keep_input=True)


def fahrenheit_by_unnesting(spark: SparkSession, root: str) -> DataFrame:
    return fahrenheit_by_unnesting_of(_readings(spark, root))


def whole_fahrenheit(celsius: pa.Array) -> pa.Array:
    """The conversion as a user function of many readings: ``(t * 9) div 5 + 32``. Arrow, too, cuts
    off what remains of a division of whole numbers."""
    return pc.add(pc.divide(pc.multiply(celsius.cast(pa.int64()), 9), 5), 32)


def fahrenheit_by_user_function_of(df: DataFrame) -> DataFrame:
    """:func:`fahrenheit_arrays_of` computed by a user function over the elements of many arrays at once."""
    to_fahrenheit = array_function(whole_fahrenheit, T.LongType())
    arrays = celsius_arrays_of(df)
    return arrays.select("device_id", "celsius", to_fahrenheit("celsius").alias("fahrenheit"))


def fahrenheit_by_user_function(spark: SparkSession, root: str) -> DataFrame:
    return fahrenheit_by_user_function_of(_readings(spark, root))


def high_readings_of(df: DataFrame, threshold: int = 38) -> DataFrame:
    """Each device's Celsius array and its elements strictly above ``threshold``, in order."""
    arrays = celsius_arrays_of(df)
    return arrays.select("device_id", "celsius", keep_elements("celsius", lambda t: t > threshold).alias("high"))


def high_readings(spark: SparkSession, root: str) -> DataFrame:
    return high_readings_of(_readings(spark, root))


HIGH_READINGS_SQL = _CELSIUS_SQL + """
SELECT device_id, celsius, list_filter(celsius, lambda t: t > 38) AS high FROM a
"""


def has_threshold_of(df: DataFrame, value: int = 38) -> DataFrame:
    """Each device's Celsius array and whether it contains ``value``."""
    arrays = celsius_arrays_of(df)
    return arrays.select("device_id", "celsius", any_element("celsius", lambda t: t == value).alias("threshold"))


def has_threshold(spark: SparkSession, root: str) -> DataFrame:
    return has_threshold_of(_readings(spark, root))


HAS_THRESHOLD_SQL = _CELSIUS_SQL + """
SELECT device_id, celsius, len(list_filter(celsius, lambda t: t = 38)) > 0 AS threshold FROM a
"""


def truncated_mean_fahrenheit(total: Column, n: Column) -> Column:
    """``((total div n) * 9) div 5 + 32``: both divisions truncate toward zero."""
    return celsius_to_whole_fahrenheit(int_div(total, n))


def mean_fahrenheit_of(df: DataFrame) -> DataFrame:
    """Per device: the number of readings in its Celsius array and their mean in whole
    Fahrenheit degrees with both divisions truncated, so [35, 36, 32, 30, 40, 42, 38] gives 96.

    Equal to folding each array (sum, then finish), but computed from per-device sums and
    counts that combine inside each task, so no array is built.
    """
    sums = _once_each(df).groupBy("device_id").agg(F.sum("temp").alias("_s"), F.count("temp").alias("_n"))
    return sums.select(
        "device_id",
        F.col("_n").cast("int").alias("readings"),
        truncated_mean_fahrenheit(F.col("_s"), F.col("_n")).alias("mean_f"),
    )


def mean_fahrenheit(spark: SparkSession, root: str) -> DataFrame:
    return mean_fahrenheit_of(_readings(spark, root))


MEAN_FAHRENHEIT_SQL = _CELSIUS_SQL + """
SELECT device_id, CAST(len(celsius) AS INTEGER) AS readings,
       CAST(((CAST(list_sum(celsius) AS BIGINT) // len(celsius)) * 9) // 5 + 32 AS BIGINT) AS mean_f
FROM a
"""


def distinct_values_of(df: DataFrame) -> DataFrame:
    """Each device's Celsius values once each, in order of first occurrence."""
    known = df.where(F.col("temp").isNotNull())
    return first_seen_distinct(known, "device_id", "timestamp", "temp", "distinct_celsius")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return distinct_values_of(_readings(spark, root))


DISTINCT_VALUES_SQL = """
WITH f AS (SELECT device_id, temp, min(timestamp) AS first_ts FROM device_readings
           WHERE temp IS NOT NULL GROUP BY device_id, temp)
SELECT device_id, list(temp ORDER BY first_ts) AS distinct_celsius FROM f GROUP BY device_id
"""


def lcd_set_ops_of(df: DataFrame) -> DataFrame:
    """Per device with a temperature: values seen under both green and red displays
    (``common``) and under either (``either``), distinct and ascending."""
    temp, lcd = F.col("temp"), F.col("lcd")
    sets = df.groupBy("device_id").agg(
        F.collect_set(F.when(lcd == "green", temp)).alias("_green"),
        F.collect_set(F.when(lcd == "red", temp)).alias("_red"),
        F.count(temp).alias("_n"),
    )
    return sets.where(F.col("_n") > 0).select(
        "device_id",
        sorted_intersection("_green", "_red").alias("common"),
        sorted_union("_green", "_red").alias("either"),
    )


def lcd_set_ops(spark: SparkSession, root: str) -> DataFrame:
    return lcd_set_ops_of(_readings(spark, root))


LCD_SET_OPS_SQL = """
WITH s AS (
  SELECT device_id,
         coalesce(list(DISTINCT temp) FILTER (WHERE lcd = 'green' AND temp IS NOT NULL), []) AS green,
         coalesce(list(DISTINCT temp) FILTER (WHERE lcd = 'red' AND temp IS NOT NULL), []) AS red
  FROM device_readings GROUP BY device_id HAVING count(temp) > 0
)
SELECT device_id, list_sort(list_intersect(green, red)) AS common,
       list_sort(list_distinct(list_concat(green, red))) AS either
FROM s
"""
