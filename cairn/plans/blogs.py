"""Blog-author jobs over ``blog_posts``: id, names, url, unpadded ``M/d/yyyy`` publication
date text, hit count and an array of campaign tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import LOOSE_US_DATE, DateSpec, with_parsed_dates
from cairn.sources.files import read_json_lines
from cairn.tables import BLOG_POSTS_DDL, read_table

TABLE = "blog_posts"


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def load_posts(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines blog records under the declared schema, fields bound by name; a field
    that cannot be read as its type is NULL."""
    return read_json_lines(spark, path, schema=BLOG_POSTS_DDL)


POSTS_SQL = """
SELECT Id, First, Last, Url, Published, Hits, Campaigns FROM blog_posts
"""


def big_hitters_of(df: DataFrame, hits: int = 10000) -> DataFrame:
    """Every record with ``newCol``: whether it has strictly more than ``hits`` hits."""
    return df.withColumn("newCol", F.col("Hits") > hits)


def big_hitters(spark: SparkSession, root: str) -> DataFrame:
    return big_hitters_of(posts(spark, root))


BIG_HITTERS_SQL = """
SELECT *, Hits > 10000 AS newCol FROM blog_posts
"""


def author_tags_of(df: DataFrame) -> DataFrame:
    """``First_Last_Id`` per record; NULL when any part is NULL."""
    tag = F.concat(F.col("First"), F.lit("_"), F.col("Last"), F.lit("_"), F.col("Id").cast("string"))
    return df.select(tag.alias("combinedCol"))


def author_tags(spark: SparkSession, root: str) -> DataFrame:
    return author_tags_of(posts(spark, root))


AUTHOR_TAGS_SQL = """
SELECT First || '_' || Last || '_' || CAST(Id AS VARCHAR) AS combinedCol FROM blog_posts
"""


def author_names_of(df: DataFrame) -> DataFrame:
    """Id and display name: first and last name joined by a space, skipping a missing part
    (NULL only when both are missing)."""
    name = F.concat_ws(" ", F.col("First"), F.col("Last"))
    return df.select("Id", F.when(F.col("First").isNotNull() | F.col("Last").isNotNull(), name).alias("author"))


def author_names(spark: SparkSession, root: str) -> DataFrame:
    return author_names_of(posts(spark, root))


AUTHOR_NAMES_SQL = """
SELECT Id, CASE WHEN First IS NOT NULL OR Last IS NOT NULL THEN concat_ws(' ', First, Last) END AS author
FROM blog_posts
"""


def hits_doubled_of(df: DataFrame) -> DataFrame:
    """Twice each record's hits (NULL for NULL, and for a product beyond the ``int`` range)."""
    return df.select(F.try_multiply(F.col("Hits"), F.lit(2)).alias("hits_doubled"))


def hits_doubled(spark: SparkSession, root: str) -> DataFrame:
    return hits_doubled_of(posts(spark, root))


HITS_DOUBLED_SQL = """
SELECT Hits * 2 AS hits_doubled FROM blog_posts
"""


def sorted_by_id_of(df: DataFrame) -> DataFrame:
    """All records, highest id first (a range-partitioned global sort)."""
    return df.orderBy(F.col("Id").desc())


def sorted_by_id(spark: SparkSession, root: str) -> DataFrame:
    return sorted_by_id_of(posts(spark, root))


def published_dates_of(df: DataFrame) -> DataFrame:
    """Id, publication text and its date read as ``M/d/yyyy``; NULL for any other text."""
    return with_parsed_dates(df.select("Id", "Published"), [DateSpec("Published", LOOSE_US_DATE, "published_date")])


def published_dates(spark: SparkSession, root: str) -> DataFrame:
    return published_dates_of(posts(spark, root))


PUBLISHED_DATES_SQL = """
SELECT Id, Published,
       CASE WHEN regexp_full_match(Published, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(Published, '%m/%d/%Y') AS DATE) END AS published_date
FROM blog_posts
"""
