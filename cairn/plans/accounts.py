"""Account-usage jobs: generated accounts, usage filters, tiered costs and cube functions.

``account_usage`` has one row per account: ``uid``, ``uname`` and ``usage`` (0 to 999).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.numbers import tiered_cost
from cairn.operators.relational import top_k
from cairn.operators.udfs import filter_records, map_records, register_cubed
from cairn.sources.catalog import session_view
from cairn.sources.generated import integer_range, seeded_accounts
from cairn.tables import read_table

TABLE = "account_usage"

# Cost rule: above this usage the whole amount is charged at the high rate.
COST_THRESHOLD, HIGH_RATE, LOW_RATE = 750, 0.15, 0.50


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def seeded_records_like(spark: SparkSession, df: DataFrame, seed: int = 42) -> DataFrame:
    """As many reproducible generated accounts as ``df`` has rows (see
    :func:`cairn.sources.generated.seeded_accounts`)."""
    return seeded_accounts(spark, df.count(), seed)


def seeded_records(spark: SparkSession, root: str) -> DataFrame:
    return seeded_records_like(spark, accounts(spark, root))


def heavy_users_of(df: DataFrame, min_usage: int = 900, k: int = 5) -> DataFrame:
    """The ``k`` accounts with the highest usage above ``min_usage``, highest first."""
    heavy = df.where(F.col("usage") > min_usage).select("uid", "uname", "usage")
    return top_k(heavy, [F.col("usage").desc(), F.col("uid")], k)


def heavy_users(spark: SparkSession, root: str) -> DataFrame:
    return heavy_users_of(accounts(spark, root))


HEAVY_USAGES_SQL = """
SELECT usage FROM account_usage WHERE usage > 900 ORDER BY usage DESC LIMIT 5
"""

# The report itself: equal usages are ordered by uid.
HEAVY_USERS_SQL = """
SELECT uid, uname, usage FROM account_usage WHERE usage > 900 ORDER BY usage DESC, uid LIMIT 5
"""


def usage_above(limit: int) -> Callable[[pd.DataFrame], pd.Series]:
    """A record predicate: usage strictly above ``limit``."""

    def predicate(records: pd.DataFrame) -> pd.Series:
        return records["usage"] > limit

    return predicate


def filtered_by_function_of(
    df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series] = usage_above(900)
) -> DataFrame:
    """Accounts for which the caller's whole-record ``predicate`` holds, by usage ascending."""
    kept = filter_records(df.select("uid", "uname", "usage"), predicate)
    return kept.orderBy("usage", "uid")


def filtered_by_function(spark: SparkSession, root: str) -> DataFrame:
    return filtered_by_function_of(accounts(spark, root))


FILTERED_BY_FUNCTION_SQL = """
SELECT uid, uname, usage FROM account_usage WHERE usage > 900
"""


def cost_of_records(records: pd.DataFrame) -> pd.DataFrame:
    """Record mapping: ``(uid, usage)`` to ``(uid, cost)`` under the tiered cost rule."""
    usage = records["usage"].astype("float64")
    cost = np.where(usage > COST_THRESHOLD, usage * HIGH_RATE, usage * LOW_RATE)
    return pd.DataFrame({"uid": records["uid"], "cost": pd.Series(cost, index=records.index).where(usage.notna())})


def tiered_costs_of(
    df: DataFrame, mapping: Callable[[pd.DataFrame], pd.DataFrame] = cost_of_records
) -> DataFrame:
    """Each account's cost, computed by the caller's record ``mapping`` (by default the
    tiered rule: usage * 0.15 above 750, else usage * 0.50, on the whole amount)."""
    return map_records(df.select("uid", "usage"), mapping, "uid bigint, cost double")


def tiered_costs_builtin_of(df: DataFrame) -> DataFrame:
    """The tiered rule as a built-in expression; equal to :func:`tiered_costs_of`."""
    return df.select("uid", tiered_cost("usage", COST_THRESHOLD, HIGH_RATE, LOW_RATE).alias("cost"))


def tiered_costs(spark: SparkSession, root: str) -> DataFrame:
    return tiered_costs_of(accounts(spark, root))


TIERED_COSTS_SQL = """
SELECT uid, CASE WHEN usage > 750 THEN usage * 0.15::DOUBLE ELSE usage * 0.50::DOUBLE END AS cost
FROM account_usage
"""


def cubed_usage_of(df: DataFrame, *, vectorised: bool = True, name: str = "cubed") -> DataFrame:
    """Each account's usage cubed by the SQL function ``name``, called from SQL text."""
    spark = df.sparkSession
    fn = register_cubed(spark, name, vectorised=vectorised)
    with session_view(df.select("uid", "usage"), "usage_accounts") as view:
        return spark.sql(f"SELECT uid, usage, {fn}(CAST(usage AS BIGINT)) AS usage_cubed FROM {view}")


def cubed_usage(spark: SparkSession, root: str) -> DataFrame:
    return cubed_usage_of(accounts(spark, root))


def cubed_usage_rowwise(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cubed_usage` with the row-at-a-time form of the function, registered as
    ``cubed_rows``; kept to compare the two forms on the same data."""
    return cubed_usage_of(accounts(spark, root), vectorised=False, name="cubed_rows")


CUBED_USAGE_SQL = """
SELECT uid, usage, CAST(usage AS BIGINT) * usage * usage AS usage_cubed FROM account_usage
"""


def range_cubes_for(spark: SparkSession, start: int, end: int, *, vectorised: bool = True) -> DataFrame:
    """Integers ``start`` to ``end - 1`` and their cubes, through the SQL function ``cubed``
    over session view ``udf_tests``; cubes beyond the 64-bit range are NULL."""
    fn = register_cubed(spark, "cubed", vectorised=vectorised)
    with session_view(integer_range(spark, start, end), "udf_tests") as view:
        return spark.sql(f"SELECT id, {fn}(id) AS id_cubed FROM {view}")


def range_cubes(spark: SparkSession, root: str) -> DataFrame:
    """Cubes of 1 to r, where r is the number of rows of the ``part`` table."""
    r = read_table(spark, root, "part").count()
    return range_cubes_for(spark, 1, r + 1)


RANGE_CUBES_SQL = """
SELECT CAST(id AS BIGINT) AS id,
       CASE WHEN id <= 2097151 THEN CAST(id AS BIGINT) * id * id END AS id_cubed
FROM range(1, (SELECT count(*) FROM part) + 1) AS t(id)
"""
