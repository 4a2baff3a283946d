"""Number expressions: strict text-to-integer conversion, integer division, tiered rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else (no blanks, no exponent, no point).
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_int(col: Column | str) -> Column:
    """Integer value of a text of optional sign and decimal digits within ``int`` range, else NULL.

    Spark's own cast trims blanks and accepts a fractional part; this does neither, and
    never raises: out-of-range values become NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def int_div(a: Column, b: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``): ``-27 div 5`` is ``-5``."""
    rhs = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", a, rhs)


def celsius_to_whole_fahrenheit(t: Column) -> Column:
    """``(t * 9) div 5 + 32``: Fahrenheit degrees, truncated toward zero before the offset."""
    return int_div(t * 9, 5) + 32


def tiered_cost(usage: Column | str, threshold: float, high_rate: float, low_rate: float) -> Column:
    """``usage * high_rate`` when usage exceeds ``threshold``, else ``usage * low_rate``.

    The rate applies to the whole amount, not only to the part above the threshold.
    NULL usage gives NULL.
    """
    u = F.col(usage) if isinstance(usage, str) else usage
    return F.when(u > threshold, u * F.lit(high_rate)).when(u.isNotNull(), u * F.lit(low_rate))
