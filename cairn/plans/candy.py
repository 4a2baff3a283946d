"""Candy-count reports over ``candy_counts``: one row per counted bag with ``State``,
``Color`` and ``Count``. Text compares exactly, so ``'red'`` and ``'Red'`` differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.aggregates import count_values_by, mean_from_partials
from cairn.sources.files import DISTINCT_EMPTY_STRINGS, read_delimited
from cairn.tables import read_table

TABLE = "candy_counts"


def candy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def counts_by_state_color_of(df: DataFrame) -> DataFrame:
    """Per (State, Color): the number of recorded non-NULL counts (not their sum), largest first."""
    return count_values_by(df.select("State", "Color", "Count"), ["State", "Color"], "Count", "Total")


def counts_by_state_color_from_text(spark: SparkSession, path: str) -> DataFrame:
    """:func:`counts_by_state_color_of` over delimited text with a header and inferred types."""
    return counts_by_state_color_of(read_delimited(spark, path, infer_types=True, null_value=DISTINCT_EMPTY_STRINGS))


COUNTS_BY_STATE_COLOR_SQL = """
SELECT State, Color, count(Count) AS Total FROM candy_counts GROUP BY State, Color
"""


def counts_in_state_of(df: DataFrame, state: str = "CA") -> DataFrame:
    """:func:`counts_by_state_color_of` within one state."""
    return counts_by_state_color_of(df.where(F.col("State") == state))


def counts_in_state(spark: SparkSession, root: str) -> DataFrame:
    return counts_in_state_of(candy(spark, root))


COUNTS_IN_STATE_SQL = """
SELECT State, Color, count(Count) AS Total FROM candy_counts WHERE State = 'CA' GROUP BY State, Color
"""


def group_total_of(df: DataFrame) -> DataFrame:
    """Number of distinct (State, Color) groups, including groups whose counts are all NULL."""
    return df.select("State", "Color").distinct().agg(F.count(F.lit(1)).alias("groups"))


def group_total(spark: SparkSession, root: str) -> DataFrame:
    return group_total_of(candy(spark, root))


GROUP_TOTAL_SQL = """
SELECT count(*) AS groups FROM (SELECT DISTINCT State, Color FROM candy_counts)
"""


def mean_count_by_color_of(df: DataFrame) -> DataFrame:
    """Mean count per colour from merged per-task sums and counts; NULL when a colour has
    no count."""
    return mean_from_partials(df, ["Color"], "Count", "mean_count")


def mean_count_by_color(spark: SparkSession, root: str) -> DataFrame:
    return mean_count_by_color_of(candy(spark, root))


MEAN_COUNT_BY_COLOR_SQL = """
SELECT Color, CAST(sum(Count) AS DOUBLE) / count(Count) AS mean_count FROM candy_counts GROUP BY Color
"""


def totals_report_of(df: DataFrame) -> DataFrame:
    """Bags and candies per state and colour, with subtotals of each and a grand total; NULL in
    ``State`` or ``Color`` stands for all of them."""
    return df.cube("State", "Color").agg(F.count("*").alias("bags"), F.sum("Count").cast("long").alias("candies"))


def totals_report(spark: SparkSession, root: str) -> DataFrame:
    return totals_report_of(candy(spark, root))


TOTALS_REPORT_SQL = """
SELECT State, Color, count(*) AS bags, CAST(sum(Count) AS BIGINT) AS candies
FROM candy_counts GROUP BY CUBE (State, Color)
"""
