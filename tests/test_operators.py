"""Operators on small hand-made rows with NULLs, repeats and ties, plus plan checks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators import arrays, features, relational, udfs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# -- relational ----------------------------------------------------------------------------


def test_conform_to_record_binds_by_name_ignoring_case_and_widens(spark):
    record = T.StructType([T.StructField("id", T.LongType()), T.StructField("score", T.DoubleType())])
    df = spark.createDataFrame([(3, 7, "x")], "SCORE bigint, Id bigint, extra string")
    out = relational.conform_to_record(df, record)
    assert out.columns == ["id", "score"]
    assert out.collect()[0] == (7, 3.0)


def test_conform_to_record_fails_on_missing_field(spark):
    record = T.StructType([T.StructField("id", T.LongType()), T.StructField("score", T.DoubleType())])
    with pytest.raises(ValueError, match="score"):
        relational.conform_to_record(spark.createDataFrame([(1,)], "id bigint"), record)


def test_label_from_lookup_repeats_rows_for_repeated_keys_and_drops_misses(spark):
    df = spark.createDataFrame([("r1", 2), ("r2", 3), ("r3", None), ("r4", 9), ("r1", 2)], "RowID string, p int")
    out = relational.label_from_lookup(spark, df, "p", [(2, "two"), (3, "three"), (3, "tres")], "p int, name string")
    assert sorted(tuple(r) for r in out.select("RowID", "name").collect()) == [
        ("r1", "two"),
        ("r1", "two"),
        ("r2", "three"),
        ("r2", "tres"),
    ]


def test_union_by_position_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2)], "b string, a int").select("a", "b")
    assert relational.union_by_position(a, b).count() == 3


def test_top_k_is_planned_without_full_sort(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 17)
    out = relational.top_k(df, [F.col("v").desc(), F.col("id")], 3)
    assert [r["id"] for r in out.collect()] == [16, 33, 50]
    assert "TakeOrderedAndProject" in _plan(out)


# -- aggregates ----------------------------------------------------------------------------


# -- arrays ----------------------------------------------------------------------------------


def _readings(spark):
    rows = [
        (1, t, c)
        for t, c in enumerate([35, 36, 32, 30, 40, 42, 38])
    ] + [(2, t, c) for t, c in enumerate([12, 44, -3])] + [(3, 0, None), (2, 9, None), (4, 0, -3)]
    return spark.createDataFrame(rows, "device_id long, ts long, temp long")


def test_ordered_array_and_higher_order_functions(spark):
    arr = arrays.ordered_array(_readings(spark).where("temp is not null"), "device_id", "ts", "temp", "celsius")
    from cairn.functions.numbers import celsius_to_whole_fahrenheit

    out = arr.select(
        "device_id",
        "celsius",
        arrays.map_elements("celsius", celsius_to_whole_fahrenheit).alias("f"),
        arrays.keep_elements("celsius", lambda t: t > 38).alias("high"),
        arrays.any_element("celsius", lambda t: t == 38).alias("has38"),
        arrays.fold_elements(
            "celsius",
            F.lit(0).cast("bigint"),
            lambda acc, t: acc + t,
            lambda s: ((s / F.size("celsius")).cast("bigint") * 9 / 5).cast("bigint") + 32,
        ).alias("mean_f"),
    )
    got = {r["device_id"]: r for r in out.collect()}
    assert got[1]["f"] == [95, 96, 89, 86, 104, 107, 100]
    assert got[2]["f"] == [53, 111, 27]
    assert got[1]["high"] == [40, 42] and got[2]["high"] == [44]
    assert got[1]["has38"] is True and got[2]["has38"] is False
    assert got[1]["mean_f"] == 96 and got[2]["mean_f"] == 62
    assert got[4]["f"] == [27] and got[4]["high"] == []
    assert 3 not in got


def test_first_seen_distinct_equals_array_distinct(spark):
    rows = [(1, 0, 5), (1, 1, 3), (1, 2, 5), (1, 3, 1), (1, 4, 3), (2, 0, 7)]
    df = spark.createDataFrame(rows, "k long, ts long, v long")
    got = {r[0]: r[1] for r in arrays.first_seen_distinct(df, "k", "ts", "v", "d").collect()}
    full = arrays.ordered_array(df, "k", "ts", "v", "a").select("k", F.array_distinct("a"))
    assert got == {r[0]: r[1] for r in full.collect()} == {1: [5, 3, 1], 2: [7]}


def test_sorted_set_operations(spark):
    df = spark.createDataFrame([([3, 1, 2, 2], [2, 3, 4]), ([1], [])], "a array<long>, b array<long>")
    out = df.select(arrays.sorted_intersection("a", "b"), arrays.sorted_union("a", "b")).collect()
    assert [tuple(r) for r in out] == [([2, 3], [1, 2, 3, 4]), ([], [1])]


def test_unnesting_and_udf_forms_equal_transform(spark):
    df = spark.createDataFrame([(1, [35, 36, -3, 35]), (2, []), (3, [40])], "id long, c array<long>")
    from cairn.functions.numbers import celsius_to_whole_fahrenheit
    from cairn.plans.temperatures import whole_fahrenheit

    direct = {r[0]: r[1] for r in df.select("id", arrays.map_elements("c", celsius_to_whole_fahrenheit)).collect()}
    unnested = {r[0]: r[1] for r in arrays.map_by_unnesting(df, "id", "c", celsius_to_whole_fahrenheit, "f").collect()}
    to_f = udfs.array_function(whole_fahrenheit, T.LongType())
    via_udf = {r[0]: list(r[1]) for r in df.select("id", to_f("c")).collect()}
    assert direct == unnested == via_udf == {1: [95, 96, 27, 95], 2: [], 3: [104]}


def test_array_function_runs_once_for_many_arrays(spark):
    def places(values):
        return pa.array(range(len(values)), pa.int64())

    df = spark.createDataFrame([(1, [7, None]), (2, None), (3, []), (4, [8])], "id long, c array<long>").coalesce(1)
    out = df.select("id", udfs.array_function(places, T.LongType())("c").alias("at")).collect()
    assert {r["id"]: r["at"] for r in out} == {1: [0, 1], 2: None, 3: [], 4: [2]}


# -- user functions --------------------------------------------------------------------------


def test_cube_row_and_vectorised_agree_and_null_on_overflow(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,), (-4,), (2097151,), (2097152,), (-2097152,)], "x bigint")
    row_udf = F.udf(udfs.cube_row, T.LongType())
    got = df.select(row_udf("x").alias("r"), udfs.cube_vectorised("x").alias("v")).collect()
    assert [r["r"] for r in got] == [r["v"] for r in got]
    assert [r["v"] for r in got] == [1, 8, 27, None, -64, 2097151**3, None, -(2**63)]


def test_registered_cube_from_sql(spark):
    for vectorised in (True, False):
        name = udfs.register_cubed(spark, "cubed_check", vectorised=vectorised)
        got = [r[0] for r in spark.sql(f"SELECT {name}(id) FROM range(1, 9)").collect()]
        assert got == [1, 8, 27, 64, 125, 216, 343, 512]


def test_filter_records_and_map_records(spark):
    df = spark.createDataFrame([(1, "a", 950), (2, "b", 900), (3, "c", None), (4, "d", 901)], "uid long, uname string, usage int")
    kept = udfs.filter_records(df, lambda pdf: pdf["usage"] > 900)
    assert sorted(r["uid"] for r in kept.collect()) == [1, 4]
    assert kept.schema == df.schema

    def double(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"uid": pdf["uid"], "twice": pdf["usage"] * 2})

    mapped = udfs.map_records(df, double, "uid long, twice double")
    assert {r[0]: r[1] for r in mapped.collect()} == {1: 1900.0, 2: 1800.0, 3: None, 4: 1802.0}


# -- features --------------------------------------------------------------------------------


def test_category_ranks_of_a_long_tail_are_sorted_by_many_tasks(spark):
    df = spark.range(3000).selectExpr("concat('label', id) AS n", "id % 7 AS z").unionByName(spark.sql("SELECT 'often' AS n, 1L AS z FROM range(2)"))
    # Otherwise so few labels would be gathered in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(r["feature"], r["label"]): r["idx"] for r in features.category_ranks(df, ["n", "z"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {("n", x): float(i) for i, x in enumerate(["often", *sorted(f"label{i}" for i in range(3000))])}
    assert found == expected | {("z", x): float(i) for i, x in enumerate("1023456")}


def test_category_ranks_by_frequency_then_text(spark):
    rows = [("b", 10), ("a", 10), ("a", 9), ("c", None), ("b", 9), ("a", 11), ("d", 12)]
    df = spark.createDataFrame(rows, "n string, z int")
    found = {(r["feature"], r["label"]): r["idx"] for r in features.category_ranks(df, ["n", "z"]).collect()}
    # '10' sorts before '9' as text; NULL has no rank
    names = {("n", label): float(i) for i, label in enumerate("abcd")}
    assert found == names | {("z", label): float(i) for i, label in enumerate(["10", "9", "11", "12"])}
    assert features.category_ranks(df.limit(0), ["n", "z"]).count() == 0


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)]])
def test_correlation_of_less_than_two_rows_is_undefined(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double")
    found = {(r[0], r[1]): r[2] for r in features.correlation_matrix(df, ["x", "y"]).collect()}
    assert len(found) == 4 and found["x", "x"] == found["y", "y"] == 1.0
    assert math.isnan(found["x", "y"]) and math.isnan(found["y", "x"])


def test_correlation_matrix_matches_numpy_and_flags_constant_columns(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    rows = [(float(a), float(b), 1.0) for a, b in zip(x, y)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    got = {(r[0], r[1]): r[2] for r in features.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert math.isclose(got[("x", "y")], float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9)
    assert got[("x", "x")] == 1.0 and got[("y", "x")] == got[("x", "y")]
    assert math.isnan(got[("x", "c")])


def test_filter_records_keeps_large_integers_beside_nulls(spark):
    df = spark.createDataFrame([(9007199254740993, 1), (None, 2), (5, 3)], "big long, k int")
    kept = udfs.filter_records(df, lambda rows: rows["k"] < 3).collect()
    assert sorted(r["k"] for r in kept) == [1, 2] and {r["big"] for r in kept} == {9007199254740993, None}
