"""Where and when fire calls are to be expected: hotspots on a grid, and calls per day ahead.

As in :mod:`cairn.plans.fire`, rows of one call number are units sent to one call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.fire import CALL_DATE, DATED_SQL, calls, with_call_date

# '(latitude, longitude)' in decimal degrees.
LOCATION = r"^\((-?[0-9]+(?:\.[0-9]+)?), (-?[0-9]+(?:\.[0-9]+)?)\)$"
CELLS_PER_DEGREE = 200


def call_hotspots_of(df: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """``(lat_cell, lon_cell, calls, z)`` for each grid cell with a call: how far the calls of the
    cell and its eight neighbours lie above what a random spread would give them (Getis-Ord Gi*).

    ``z`` is in standard deviations, 0 within a millionth, and NULL where calls don't differ
    between cells or a cell's surroundings are the whole grid. Rows without a location of the
    usual form are left out. Degrees are taken as decimals, so a border belongs to one cell.
    """

    def cell(part: int) -> Column:
        degrees = F.regexp_extract("Location", LOCATION, part).try_cast("decimal(30, 20)")
        return F.floor(degrees * F.lit(cells_per_degree).cast("decimal(5, 0)")).cast("long")

    placed = df.where(F.col("Location").rlike(LOCATION)).select(cell(1).alias("lat_cell"), cell(2).alias("lon_cell"), "CallNumber")
    placed = placed.where("lat_cell IS NOT NULL AND lon_cell IS NOT NULL")
    cells = placed.groupBy("lat_cell", "lon_cell").agg(F.count_distinct("CallNumber").alias("calls"))
    steps = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    near = cells.withColumn("to", F.explode(steps)).groupBy(
        (F.col("lat_cell") + F.col("to.lat")).alias("lat_cell"), (F.col("lon_cell") + F.col("to.lon")).alias("lon_cell")
    ).agg(F.count("*").alias("k"), F.sum("calls").alias("t"))
    grid = cells.agg(F.struct(F.count("*").alias("n"), F.avg("calls").alias("m"), F.stddev_pop("calls").alias("s"))).scalar()
    scored = cells.join(near, ["lat_cell", "lon_cell"]).withColumn("grid", grid)
    n, m, s, k = F.col("grid.n"), F.col("grid.m"), F.col("grid.s"), F.col("k")
    z = (F.col("t") - k * m) / (s * F.sqrt((n * k - k * k) / F.nullif(n - 1, F.lit(0))))
    z = F.when((s > 0) & (k < n), F.when(F.abs(z) <= 1e-6, 0.0).otherwise(z))
    return scored.select("lat_cell", "lon_cell", "calls", z.alias("z"))


def call_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return call_hotspots_of(calls(spark, root))


CALL_HOTSPOTS_SQL = r"""
WITH placed AS (
  SELECT CallNumber, regexp_extract(Location, '^\((-?[0-9]+(\.[0-9]+)?), (-?[0-9]+(\.[0-9]+)?)\)$', 1) AS lat,
         regexp_extract(Location, '^\((-?[0-9]+(\.[0-9]+)?), (-?[0-9]+(\.[0-9]+)?)\)$', 3) AS lon
  FROM fire_calls
),
cells AS (
  SELECT CAST(floor(CAST(lat AS DECIMAL(30, 20)) * 200) AS BIGINT) AS lat_cell,
         CAST(floor(CAST(lon AS DECIMAL(30, 20)) * 200) AS BIGINT) AS lon_cell, count(DISTINCT CallNumber) AS calls
  FROM placed WHERE lat <> '' GROUP BY ALL
),
grid AS (SELECT count(*) AS n, avg(calls) AS m, stddev_pop(calls) AS s FROM cells),
near AS (
  SELECT a.lat_cell, a.lon_cell, a.calls, count(*) AS k, sum(b.calls) AS t
  FROM cells a JOIN cells b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1
  GROUP BY ALL
),
scored AS (
  SELECT lat_cell, lon_cell, calls,
         CASE WHEN s > 0 AND k < n THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z
  FROM near, grid
)
SELECT lat_cell, lon_cell, calls, CASE WHEN abs(z) <= 1e-6 THEN 0 ELSE z END AS z FROM scored
"""


FIRST_DAY = dt.date(2019, 12, 4)
DAYS_AHEAD = 28
WEEKS_BEHIND = 52


def call_forecast_of(df: DataFrame, first_day: dt.date = FIRST_DAY, days: int = DAYS_AHEAD, weeks: int = WEEKS_BEHIND) -> DataFrame:
    """Expected calls per battalion and day: ``(Battalion, forecast_date, expected_calls)``.

    Learns from the ``weeks`` before ``first_day``, days without calls included. A weekday's mean is
    drawn towards the battalion's mean over all days, the more so the less the weekdays differ
    beyond what chance gives: where they don't, noise in their means would only harm. Battalions
    with older calls alone are expected to have none; undated rows are left out.
    """
    start = first_day - dt.timedelta(weeks=weeks)
    dated = with_call_date(df.select("CallDate", "Battalion", "CallNumber").where("Battalion IS NOT NULL"))
    dated = dated.select("Battalion", "CallNumber", F.col(CALL_DATE).cast("date").alias("day")).where(F.col("day") < F.lit(first_day))
    daily = dated.groupBy("Battalion", "day").agg(F.count_distinct("CallNumber").alias("n"))
    n = F.when(F.col("day") >= F.lit(start), F.col("n")).otherwise(0)
    by_weekday = [F.sum(F.when(F.weekday("day") == d, n).otherwise(0)) / weeks for d in range(7)]
    known = daily.groupBy("Battalion").agg(F.array(*by_weekday).alias("means"), F.sum(n * n).alias("squares"))
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    known = known.withColumn("mean", total(F.col("means")) / 7)
    # What chance alone makes of the variance between weekday means, and the variance they have.
    noise = (F.col("squares") - weeks * total(F.transform("means", lambda x: x * x))) / (7 * (weeks - 1)) / weeks
    spread = total(F.transform("means", lambda x: (x - F.col("mean")) * (x - F.col("mean")))) / 6
    trust = F.when(spread > noise, 1 - noise / spread).otherwise(0.0)
    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1))))
    known = known.withColumn("trust", trust).withColumn("forecast_date", ahead)
    of_day = F.get("means", F.weekday("forecast_date"))
    return known.select("Battalion", "forecast_date", (F.col("mean") + F.col("trust") * (of_day - F.col("mean"))).alias("expected_calls"))


def call_forecast(spark: SparkSession, root: str) -> DataFrame:
    return call_forecast_of(calls(spark, root))


# Distinct calls per battalion and day, to compare forecasts with.
DAILY_CALLS_SQL = f"""
SELECT Battalion, CAST({DATED_SQL} AS DATE) AS day, count(DISTINCT CallNumber) AS n
FROM fire_calls WHERE Battalion IS NOT NULL AND {DATED_SQL} IS NOT NULL GROUP BY ALL
"""
