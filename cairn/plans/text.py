"""Plain-text jobs over note lines (``text_lines``: file name, line number, line text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.aggregates import count_rows, token_counts
from cairn.sources.files import read_text_lines
from cairn.tables import read_table

TABLE = "text_lines"


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder of text files as one row per line (column ``value``), nested folders included."""
    return read_text_lines(spark, path).select("value")


LINES_SQL = """
SELECT value FROM text_lines
"""


def lines_containing_of(df: DataFrame, needle: str = "Python") -> DataFrame:
    """Number of lines containing ``needle`` (literal, case-sensitive substring)."""
    return count_rows(df.where(F.col("value").contains(needle)), "lines")


def lines_containing(spark: SparkSession, root: str) -> DataFrame:
    return lines_containing_of(lines(spark, root))


LINES_CONTAINING_SQL = """
SELECT count(*) AS lines FROM text_lines WHERE contains(value, 'Python')
"""


def word_count_of(df: DataFrame) -> DataFrame:
    """Occurrences of each token when lines are split at every single space."""
    return token_counts(df, "value", sep=" ", out_token="word", out_count="count")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count_of(lines(spark, root))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word
"""
