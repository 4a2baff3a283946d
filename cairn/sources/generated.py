"""Generated tables: integer ranges and reproducible pseudo-random account records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of a random account name: upper-case letters, lower-case letters, digits.
NAME_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def _draw(seed: int, uid: Column, stream: int, modulus: int) -> Column:
    """A value in ``[0, modulus)`` that depends only on seed, uid and the draw number."""
    return F.pmod(F.xxhash64(F.lit(seed), uid, F.lit(stream)), F.lit(modulus))


def seeded_accounts(spark: SparkSession, n: int, seed: int, *, name_length: int = 5) -> DataFrame:
    """``n`` accounts ``(uid, uname, usage)``: uid 0..n-1, ``uname`` ``'user-'`` plus
    ``name_length`` characters of :data:`NAME_ALPHABET`, ``usage`` in 0..999.

    Every value is a hash of (seed, uid, draw number), so the rows do not depend on the
    number of partitions, the cluster or the order of evaluation.
    """
    uid = F.col("id")
    letters = [
        F.substring(F.lit(NAME_ALPHABET), (_draw(seed, uid, i, len(NAME_ALPHABET)) + 1).cast("int"), 1)
        for i in range(name_length)
    ]
    return spark.range(n).select(
        uid.cast("int").alias("uid"),
        F.concat(F.lit("user-"), *letters).alias("uname"),
        _draw(seed, uid, name_length, 1000).cast("int").alias("usage"),
    )


def integer_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Column ``id`` from ``start`` to ``end - 1``, generated in parallel by the executors."""
    return spark.range(start, end)
