"""Publishing DataFrames as catalog tables and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Backquote each part of a possibly database-qualified name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` unless it exists. A new database gets ``location`` when given.

    The session's current database is left unchanged; callers use qualified names.
    """
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{clause}")


def publish_managed_table(df: DataFrame, name: str, *, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Publish ``df`` as a catalog-owned table ``name`` (files under the database location).

    ``mode='overwrite'`` replaces an earlier table of that name.
    """
    df.write.mode(mode).format(fmt).saveAsTable(name)
    return name


def publish_external_table(
    df: DataFrame, name: str, path: str, *, fmt: str = "parquet", mode: str = "overwrite", split_by: Sequence[str] = ()
) -> str:
    """Publish ``df`` as table ``name`` whose files live at ``path``; dropping the table
    keeps the files.

    With ``split_by``, the files are split by the values of these columns. Rows of one value are
    gathered first, so that a value has few files, in as many tasks as its size calls for.
    """
    if split_by:
        df = df.hint("rebalance", *(F.col(c) for c in split_by))
    writer = df.write.mode(mode).format(fmt).option("path", path)
    (writer.partitionBy(*split_by) if split_by else writer).saveAsTable(name)
    return name


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table; the files of an external table stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
