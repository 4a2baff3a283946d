"""Appending DataFrames to relational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    *,
    user: str,
    password: str,
    driver: str | None = None,
    batch_size: int = 10000,
    max_connections: int | None = None,
) -> None:
    """Append the rows of ``df`` to database table ``table``; the table is created if absent.

    Each partition inserts its rows in batches over its own connection and commits them as
    one transaction, so ``max_connections`` (when given) caps the number of partitions
    writing at once, and a task that fails part-way leaves nothing behind. Appends are not
    idempotent: running the job twice adds the rows twice, and a finished task that is run
    again after its executor is lost adds its partition twice. Where that matters, append to
    a staging table and move it into place in one statement, or append into a table with a
    unique key.
    """
    out = df if max_connections is None else df.coalesce(max_connections)
    options = {"url": url, "dbtable": table, "user": user, "password": password, "batchsize": str(batch_size)}
    if driver:
        options["driver"] = driver
    out.write.format("jdbc").options(**options).mode("append").save()
