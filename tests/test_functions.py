"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from cairn.functions.numbers import celsius_to_whole_fahrenheit, int_div, strict_int, tiered_cost


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_strict_int(spark):
    texts = ["01011245", "-7", "+5", " 12", "12 ", "1.5", "1e3", "", "N/A", "2147483647", "2147483648", None]
    got = _values(spark, [(t,) for t in texts], "s string", strict_int("s"))
    assert got == [1011245, -7, 5, None, None, None, None, None, None, 2147483647, None, None]


def test_int_div_truncates_toward_zero(spark):
    got = _values(spark, [(-27,), (27,), (-3,), (None,)], "t bigint", int_div(F.col("t"), 5))
    assert got == [-5, 5, 0, None]
    got = _values(spark, [(-3,), (35,), (None,)], "t bigint", celsius_to_whole_fahrenheit(F.col("t")))
    assert got == [27, 95, None]


def test_tiered_cost_applies_rate_to_whole_amount(spark):
    got = _values(spark, [(750,), (751,), (0,), (999,), (None,)], "u int", tiered_cost("u", 750, 0.15, 0.50))
    assert got[0] == 375.0
    assert abs(got[1] - 112.65) < 1e-9
    assert got[2:4] == [0.0, 999 * 0.15]
    assert got[4] is None
