"""Per-key arrays and higher-order array functions.

Arrays are built with aggregates that combine inside each task before the shuffle. Where
only distinct values matter, the values are made distinct first, so the array a task holds
is bounded by the number of distinct values rather than by the group size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_array(
    df: DataFrame, key: str, order_col: str, value_col: str, out: str, *, once_per_order: bool = False
) -> DataFrame:
    """Per ``key``, the non-NULL values of ``value_col`` ordered by ``order_col`` ascending.

    With ``once_per_order``, rows repeating the same (order, value) pair -- redeliveries of
    one event -- contribute one element; they are dropped inside the aggregation buffers, so
    no separate de-duplication shuffle is needed.
    """
    pair = F.when(F.col(value_col).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))
    pairs = F.collect_set(pair) if once_per_order else F.collect_list(pair)
    grouped = df.groupBy(key).agg(F.array_sort(pairs).alias("_pairs"))
    return grouped.select(key, F.transform("_pairs", lambda p: p["v"]).alias(out))


def first_seen_distinct(df: DataFrame, key: str, order_col: str, value_col: str, out: str) -> DataFrame:
    """Per ``key``, each non-NULL value of ``value_col`` once, in order of first occurrence by
    ``order_col``. Equal to ``array_distinct`` of :func:`ordered_array`, but first reduces
    every (key, value) to its earliest occurrence, so no whole group is ever collected."""
    firsts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.min(order_col).alias("_first"))
    )
    pairs = F.array_sort(F.collect_list(F.struct(F.col("_first").alias("o"), F.col(value_col).alias("v"))))
    return firsts.groupBy(key).agg(pairs.alias("_pairs")).select(key, F.transform("_pairs", lambda p: p["v"]).alias(out))


def map_elements(arr: Column | str, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to every element, keeping order and length."""
    return F.transform(arr, fn)


def keep_elements(arr: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """The elements for which ``predicate`` holds, in order, repeats kept; empty if none."""
    return F.filter(arr, predicate)


def any_element(arr: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Whether some element satisfies ``predicate``."""
    return F.exists(arr, predicate)


def fold_elements(
    arr: Column | str,
    zero: Column,
    merge: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Fold the elements from ``zero`` with ``merge``, then apply ``finish`` to the result."""
    if finish is None:
        return F.aggregate(arr, zero, merge)
    return F.aggregate(arr, zero, merge, finish)


def sorted_intersection(a: Column | str, b: Column | str) -> Column:
    """Distinct values present in both arrays, ascending."""
    return F.array_sort(F.array_intersect(a, b))


def sorted_union(a: Column | str, b: Column | str) -> Column:
    """Distinct values present in either array, ascending."""
    return F.array_sort(F.array_union(a, b))


def map_by_unnesting(
    df: DataFrame, key: str, arr: str, fn: Callable[[Column], Column], out: str, *, keep_input: bool = False
) -> DataFrame:
    """Apply ``fn`` to every element by unnesting the array into rows and nesting it again.

    The row-level equivalent of :func:`map_elements`: positions are carried through the
    shuffle, so order and repeats are kept; an empty array gives an empty array. Keys must be
    unique in ``df``. With ``keep_input`` the input array is rebuilt alongside the result.
    """
    exploded = df.select(key, F.posexplode_outer(arr).alias("_pos", "_val"))
    triple = F.struct(F.col("_pos").alias("p"), F.col("_val").alias("x"), fn(F.col("_val")).alias("v"))
    mapped = exploded.select(key, F.when(F.col("_pos").isNotNull(), triple).alias("_pv"))
    regrouped = mapped.groupBy(key).agg(F.array_sort(F.collect_list("_pv")).alias("_pairs"))
    rebuilt = [F.transform("_pairs", lambda p: p["x"]).alias(arr)] if keep_input else []
    return regrouped.select(key, *rebuilt, F.transform("_pairs", lambda p: p["v"]).alias(out))
