"""Jobs that learn from the data or iterate over it, against plain solutions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.plans import devices, fire, lateness, network
from cairn.tables import DEPARTURES_SCHEMA, DEVICE_RECORD_SCHEMA, FIRE_CALLS_SCHEMA
from rowcheck import assert_same_bag, sql_rows


def _exact_ranks(routes, damping=0.85):
    names = sorted({x for a, b, _ in routes for x in (a, b)})
    at = {x: i for i, x in enumerate(names)}
    flights = np.zeros((len(names), len(names)))
    for a, b, n in routes:
        flights[at[b], at[a]] += n
    out = flights.sum(axis=0)
    shares = np.where(out > 0, flights / np.maximum(out, 1), 1 / len(names))
    ranks = np.linalg.solve(np.eye(len(names)) - damping * shares, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, ranks))


def _assert_ranks(found, routes):
    exact = _exact_ranks(routes)
    assert found.keys() == exact.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[x] == pytest.approx(exact[x], rel=1e-3) for x in exact)


def test_airport_ranks_solve_their_equations(spark, sf001):
    routes = sql_rows(sf001, "SELECT origin, destination, count(*) FROM departure_delays GROUP BY ALL")
    _assert_ranks(dict(map(tuple, network.airport_rank(spark, sf001).collect())), routes)


def test_airport_ranks_of_slow_networks(spark):
    # Made-up routes: a circle of three, a pair apart from it, an airport that is never an origin,
    # one that is never a destination, and one that only serves itself.
    routes = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("a", "X ", 1), ("X ", "a", 4), ("C", "end", 1), ("new", "A", 1), ("own", "own", 2)]
    rows = [(None, None, None, a, b) for a, b, n in routes for _ in range(n)]
    ranks = network.airport_rank_of(spark.createDataFrame(rows + [(None, None, None, None, "A")], DEPARTURES_SCHEMA))
    _assert_ranks(dict(map(tuple, ranks.collect())), routes)


def test_no_departures_have_no_ranks(spark):
    assert network.airport_rank_of(spark.createDataFrame([], DEPARTURES_SCHEMA)).count() == 0


def _plain_connections(legs):
    """Shortest chains by trying every airport as a stop; a leg adds a little to prefer fewer."""
    names = sorted({x for a, b, _ in legs for x in (a, b)})
    at = {x: i for i, x in enumerate(names)}
    length = np.full((len(names), len(names)), np.inf)
    for a, b, distance in legs:
        length[at[a], at[b]] = min(length[at[a], at[b]], distance * 1000 + 1)
    np.fill_diagonal(length, 0)
    for k in range(len(names)):
        length = np.minimum(length, length[:, k : k + 1] + length[k])
    pairs = np.argwhere(np.isfinite(length) & ~np.eye(len(names), dtype=bool))
    return {(names[a], names[b], *map(int, divmod(length[a, b], 1000))) for a, b in pairs}


def test_connections_equal_a_plain_search(spark, sf001):
    legs = sql_rows(sf001, "SELECT origin, destination, min(distance) FROM departure_delays WHERE distance >= 0 GROUP BY ALL")
    found = network.shortest_connections(spark, sf001).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _plain_connections(legs)


def test_connections_of_odd_networks(spark):
    # Made-up legs: a long chain beside a longer direct flight, legs of length 0, two chains of one
    # length, a flight to where it started, and distances that are missing or negative.
    legs = [*((f"c{i}", f"c{i + 1}", 1) for i in range(9)), ("c0", "c9", 10), ("c0", "c2", 2), ("z", "Z", 0), ("Z", "z", 0), ("Z", "c0", 0), ("c1", "c1", 0)]
    rows = [(None, None, n, a, b) for a, b, n in [*legs, ("c0", "c9", 50), ("c5", "c0", None), ("c5", "c1", -1)]]
    found = network.shortest_connections_of(spark.createDataFrame(rows, DEPARTURES_SCHEMA)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _plain_connections(legs)
    assert ("c0", "c9", 9, 8) in found
    assert network.shortest_connections_of(spark.createDataFrame([], DEPARTURES_SCHEMA)).count() == 0


def test_late_probabilities_beat_the_limits(spark, sf001, scratch):
    lateness.late_probabilities(spark, sf001).write.parquet(f"{scratch}/scored")
    scored = spark.read.parquet(f"{scratch}/scored")
    known = "delay IS NOT NULL"
    assert scored.drop("late_probability").exceptAll(fire.read_table(spark, sf001, "departure_delays").where(known)).count() == 0
    late = (F.col("delay") > 0).cast("double")
    n, given, share, error = scored.agg(
        F.count("*"), F.count_if(F.col("late_probability").between(0, 1)), F.avg(late), F.avg((F.col("late_probability") - late) ** 2)
    ).first()
    assert n == given == sql_rows(sf001, f"SELECT count(*) FROM departure_delays WHERE {known}")[0][0]
    assert error <= share * (1 - share) + 0.01
    for airport in ("origin", "destination"):
        means = scored.groupBy(airport).agg(F.count("*").alias("n"), F.abs(F.avg("late_probability") - F.avg(late)).alias("gap"))
        assert means.where("n >= 1000").agg(F.max("gap")).first()[0] <= 0.05


def test_predictions_know_the_airport_but_not_the_row(spark):
    # Made-up departures: those from LATE are late, those from TIME are not. One route has a single
    # late departure from TIME with many copies, which must not teach the model its own answer.
    rows = [(f"0101{i % 24:02d}{i % 60:02d}", 30 if origin == "LATE" else -3, 100 + i, origin, "END") for i in range(600) for origin in ("LATE", "TIME")]
    rows += [("01010101", 99, 5000, "TIME", "FAR")] * 400 + [(None, None, 1, "TIME", "END"), ("N/A", 4, None, "LATE", "?")]
    found = lateness.late_probabilities_of(spark.createDataFrame(rows, DEPARTURES_SCHEMA).repartition(3))
    mean = {r[0]: r[1] for r in found.where("destination = 'END'").groupBy("origin").agg(F.avg("late_probability")).collect()}
    assert found.count() == len(rows) - 1 and mean["LATE"] > 0.8
    assert found.where("destination = 'FAR'").agg(F.max("late_probability")).first()[0] < 0.5
    assert found.where("destination = '?'").first()["late_probability"] > 0.5


def test_predictions_where_all_departures_are_late(spark):
    rows = [("01010101", 5, i, "A", "B") for i in range(9)]
    found = lateness.late_probabilities_of(spark.createDataFrame(rows, DEPARTURES_SCHEMA))
    assert {r["late_probability"] for r in found.collect()} <= {0.0, 1.0}
    assert lateness.late_probabilities_of(spark.createDataFrame([], DEPARTURES_SCHEMA)).count() == 0


def _reading(device, ts, battery):
    return (battery, 1, "RV", "ROV", "Rovania", device, "d", 1, "10.0.0.1", 1.0, "green", 2.0, "Celsius", 20, ts)


def test_battery_forecast_equals_a_plain_fit(spark):
    draw = np.random.default_rng(2)
    start, day = 1_709_251_200_000, 86_400_000
    # Made-up devices: falling, rising, flat, with one reading, and with redelivered and missing levels.
    lines = {d: [(start + int(t), int(90 + slope * t / day + draw.integers(0, 3))) for t in np.sort(draw.integers(0, 7 * day, 40))] for d, slope in ((1, -9), (2, 4), (3, -0.5))}
    lines |= {4: [(start, 50), (start + day, 50), (start + 2 * day, 50)], 5: [(start, 50)], 6: [(start, 15), (start + 10, 14)]}
    rows = [_reading(d, t, b) for d, points in lines.items() for t, b in points]
    rows += rows[:50] + [_reading(1, start + 8 * day, None), _reading(5, start + day, None)]
    found = {r["device_id"]: r for r in devices.battery_forecast_of(spark.createDataFrame(rows, DEVICE_RECORD_SCHEMA)).collect()}
    assert found.keys() == {1, 2, 3, 4, 6}
    assert tuple(found[4]) == (4, 3, 0.0, None)
    for device in (1, 2, 3, 6):
        points = dict(lines[device])
        days = (np.array([*points], dtype=float) - start) / day
        slope, level = np.polyfit(days, [*points.values()], 1)
        row = found[device]
        assert row["readings"] == len(points) and row["slope_per_day"] == pytest.approx(slope)
        assert row["level_at"] == (pytest.approx(start + (20 - level) / slope * day, abs=60_000) if slope < 0 else None)


def test_battery_forecast_equals_sql(spark, sf001):
    assert_same_bag(devices.battery_forecast(spark, sf001), sf001, devices.BATTERY_FORECAST_SQL)


def test_curated_calls_stay_the_same_when_run_again(spark, sf001):
    for _ in range(2):
        assert_same_bag(fire.curate_calls(spark, sf001), sf001, fire.CURATED_CALLS_SQL)
        assert_same_bag(spark.table("fire_calls_undated"), sf001, fire.UNDATED_CALLS_SQL)
    years = spark.sql("SHOW PARTITIONS fire_calls_curated").collect()
    assert {r[0] for r in years} == {f"IncidentYear={y}" for y in range(2016, 2020)}


def test_a_record_is_dated_if_any_copy_is(spark):
    # Made-up copies that differ in their date.
    rows = [{"RowID": "1", "CallDate": "01/02/2018"}, {"RowID": "1", "CallDate": ""}, {"RowID": "2", "CallDate": "1/2/2018"}, {"RowID": "2", "CallDate": "1/2/2018"}]
    df = spark.createDataFrame([tuple(r.get(c) for c in FIRE_CALLS_SCHEMA.names) for r in rows], FIRE_CALLS_SCHEMA)
    assert [r["RowID"] for r in fire.curate_calls_of(df, "some_dated", "some_undated").collect()] == ["1"]
    undated = spark.table("some_undated")
    assert undated.columns == df.columns and [r["RowID"] for r in undated.collect()] == ["2"]
