"""Reading relational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    user: str,
    password: str,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """A database table as a DataFrame.

    Without a partition column the table is read by one task. For large tables give a
    numeric ``partition_column`` with bounds and ``num_partitions``: each task then reads one
    range of it over its own connection. Filters on the result are pushed into the query.
    """
    options = {"url": url, "dbtable": table, "user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        options["driver"] = driver
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return spark.read.format("jdbc").options(**options).load()
