"""Reading catalog tables and views, and naming DataFrames for SQL."""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

GLOBAL_VIEW_DATABASE = "global_temp"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A published table (or view) by its possibly database-qualified name."""
    return spark.table(name)


@contextmanager
def session_view(df: DataFrame, name: str) -> Iterator[str]:
    """Name ``df`` as session view ``name`` for SQL text run inside the block.

    Fails if the session has a view of that name, so no view of the caller's is lost. SQL run inside the block is analysed
    there, so its DataFrames stay valid after the block drops the view again.
    """
    df.createTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)


def publish_global_view(df: DataFrame, name: str) -> str:
    """Share ``df`` with every session of the application as ``global_temp.<name>``,
    replacing a view of that name."""
    df.createOrReplaceGlobalTempView(name)
    return f"{GLOBAL_VIEW_DATABASE}.{name}"


def read_global_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a global view from ``spark``, which may be another session than the publisher."""
    return spark.table(f"{GLOBAL_VIEW_DATABASE}.{name}")
