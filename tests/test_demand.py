"""Hotspots, forecasts, status periods and column profiles, against SQL and plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from cairn.plans import demand, devices, fire
from cairn.tables import FIRE_CALLS_SCHEMA
from rowcheck import assert_same_bag, bag, sql_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (demand.call_hotspots, demand.CALL_HOTSPOTS_SQL),
        (devices.status_history, devices.STATUS_HISTORY_SQL),
        (fire.calls_column_profile, fire.CALLS_COLUMN_PROFILE_SQL),
    ],
)
def test_jobs_equal_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sf001, sql)


def _calls(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FIRE_CALLS_SCHEMA.names) for r in rows], FIRE_CALLS_SCHEMA)


def test_hotspots_of_few_cells(spark):
    # Made-up places: on a border, just below 0, of another form, and one call of two units.
    places = ["(0.005, -0.005)", "(0.0049999, -0.0000001)", "(1,2)", None, "(5.0, 5.0)", "(5.0, 5.0)", "(5.0, 5.0)"]
    rows = [{"CallNumber": n, "Location": x} for n, x in zip((1, 2, 3, 4, 5, 6, 6), places)]
    found = {tuple(r)[:3]: r["z"] for r in demand.call_hotspots_of(_calls(spark, rows)).collect()}
    assert found.keys() == {(1, -1, 1), (0, -1, 1), (1000, 1000, 2)}
    # Three cells with 1, 1 and 2 calls: the last stands alone.
    assert found[1000, 1000, 2] == pytest.approx((2 - 4 / 3) / (np.std([1, 1, 2]) * np.sqrt((3 - 1) / 2)))
    assert [r["z"] for r in demand.call_hotspots_of(_calls(spark, rows[:1])).collect()] == [None]
    assert demand.call_hotspots_of(_calls(spark, [])).count() == 0


def _errors(spark, root, found):
    """Squared errors of the forecast, of each battalion's mean and of its weekday means."""
    actual, past = defaultdict(int), defaultdict(lambda: np.zeros(364))
    first = demand.FIRST_DAY
    for battalion, day, n in sql_rows(root, demand.DAILY_CALLS_SQL):
        actual[battalion, day] = n
        if 0 < (first - day).days <= 364:
            past[battalion][364 - (first - day).days] = n
    out = np.zeros(3)
    for battalion, day, expected in found:
        days = past[battalion]
        guesses = expected, days.mean(), days[(day - first).days % 7 :: 7].mean()
        out += [(x - actual[battalion, day]) ** 2 for x in guesses]
    return out


def test_forecast_is_as_good_as_the_better_mean(spark, sf001, data_root):
    for root in (sf001, str(data_root / "sf0.1")):
        found = [tuple(r) for r in demand.call_forecast(spark, root).collect()]
        assert len(found) == 28 * len({r[0] for r in found}) and min(r[2] for r in found) >= 0
        error, *means = _errors(spark, root, found)
        assert error <= 1.1 * min(means)


def test_forecast_follows_weekdays_but_not_the_future(spark):
    first = demand.FIRST_DAY
    # Made-up calls: WEEK has five on each Wednesday and none on other days, OLD only an old one.
    days = [first - dt.timedelta(days=7 * w) for w in range(1, 53)]
    rows = [{"CallNumber": 10 * i + n, "Battalion": "WEEK", "CallDate": d.strftime("%m/%d/%Y")} for i, d in enumerate(days) for n in range(5)]
    rows += rows[:9] + [{"CallNumber": 1, "Battalion": "OLD", "CallDate": "01/02/2015"}, {"CallNumber": 2, "Battalion": "OLD"}]
    later = [{"CallNumber": 9000 + i, "Battalion": b, "CallDate": first.strftime("%m/%d/%Y")} for i in range(50) for b in ("WEEK", "NEW", None)]
    found = {(r[0], (r[1] - first).days): r[2] for r in demand.call_forecast_of(_calls(spark, rows + later)).collect()}
    assert len(found) == 56 and {x for (b, _), x in found.items() if b == "OLD"} == {0}
    assert all(found["WEEK", d] == pytest.approx(0 if d % 7 else 5) for d in range(28))


def test_status_periods_join_over_days_and_return(spark):
    day = 86_400_000
    # Made-up readings, redelivered and out of order; the reading without a status ends no period.
    rows = [(1, day + 5, "green"), (1, 3, "green"), (1, day - 1, None), (1, day + 5, "green"), (1, 3 * day, "red"), (1, 3 * day + 1, "green"), (2, 7, None), (3, 1, "Red"), (3, 2, "red")]
    found = devices.status_history_of(spark.createDataFrame(rows, "device_id long, timestamp long, lcd string"))
    assert bag(found.collect()) == bag([
        (1, "green", 3, 3 * day, 2), (1, "red", 3 * day, 3 * day + 1, 1), (1, "green", 3 * day + 1, None, 1),
        (3, "Red", 1, 2, 1), (3, "red", 2, None, 1),
    ])
