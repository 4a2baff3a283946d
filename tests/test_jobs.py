"""Jobs over the sf0.01 tables compared with SQL, and on small hand-made rows."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.plans import accounts, blogs, candy, devices, fire, flights, temperatures, text
from rowcheck import assert_same_bag, bag, sql_rows

EXACT = [
    (fire.with_timestamps, fire.TIMESTAMPS_SQL),
    (fire.non_medical_calls, fire.NON_MEDICAL_CALLS_SQL),
    (fire.delayed_responses, fire.DELAYED_RESPONSES_SQL),
    (fire.priority_labels, fire.PRIORITY_LABELS_SQL),
    (fire.distinct_call_type_count, fire.DISTINCT_CALL_TYPE_COUNT_SQL),
    (fire.distinct_call_types, fire.DISTINCT_CALL_TYPES_SQL),
    (fire.years_covered, fire.YEARS_COVERED_SQL),
    (fire.call_types_in_year, fire.CALL_TYPES_IN_YEAR_SQL),
    (fire.busiest_months, fire.BUSIEST_MONTHS_SQL),
    (fire.worst_neighborhoods_in_year, fire.WORST_NEIGHBORHOODS_IN_YEAR_SQL),
    (fire.neighborhood_zip_counts, fire.NEIGHBORHOOD_ZIP_COUNTS_SQL),
    (fire.category_indexes, fire.CATEGORY_INDEXES_SQL),
    (fire.neighborhood_zip_correlation, fire.NEIGHBORHOOD_ZIP_CORRELATION_SQL),
    (fire.publish_calls_table, "SELECT * FROM fire_calls"),
    (flights.enriched_slice, flights.ENRICHED_SLICE_SQL),
    (flights.with_slice_union, flights.WITH_SLICE_UNION_SQL),
    (flights.decode_dates, flights.DATE_DECODE_SQL),
    (flights.origin_delay_stats, flights.ORIGIN_DELAY_STATS_SQL),
    (flights.format_roundtrip, flights.FORMAT_ROUNDTRIP_SQL),
    (flights.origin_global_view, flights.ORIGIN_GLOBAL_VIEW_SQL),
    (flights.external_table_roundtrip, flights.DEPARTURES_SQL),
    (devices.hot_humid, devices.HOT_HUMID_SQL),
    (devices.warm_by_country, devices.WARM_BY_COUNTRY_SQL),
    (devices.failing_batteries, devices.FAILING_BATTERIES_SQL),
    (devices.high_co2_countries, devices.HIGH_CO2_COUNTRIES_SQL),
    (devices.avg_temp_by_name, devices.AVG_TEMP_BY_NAME_SQL),
    (devices.latest_state, devices.LATEST_STATE_SQL),
    (temperatures.fahrenheit_arrays, temperatures.FAHRENHEIT_ARRAYS_SQL),
    (temperatures.fahrenheit_by_unnesting, temperatures.FAHRENHEIT_ARRAYS_SQL),
    (temperatures.fahrenheit_by_user_function, temperatures.FAHRENHEIT_ARRAYS_SQL),
    (temperatures.high_readings, temperatures.HIGH_READINGS_SQL),
    (temperatures.has_threshold, temperatures.HAS_THRESHOLD_SQL),
    (temperatures.mean_fahrenheit, temperatures.MEAN_FAHRENHEIT_SQL),
    (temperatures.distinct_values, temperatures.DISTINCT_VALUES_SQL),
    (temperatures.lcd_set_ops, temperatures.LCD_SET_OPS_SQL),
    (accounts.filtered_by_function, accounts.FILTERED_BY_FUNCTION_SQL),
    (accounts.tiered_costs, accounts.TIERED_COSTS_SQL),
    (accounts.cubed_usage, accounts.CUBED_USAGE_SQL),
    (accounts.cubed_usage_rowwise, accounts.CUBED_USAGE_SQL),
    (accounts.range_cubes, accounts.RANGE_CUBES_SQL),
    (candy.counts_in_state, candy.COUNTS_IN_STATE_SQL),
    (candy.group_total, candy.GROUP_TOTAL_SQL),
    (candy.mean_count_by_color, candy.MEAN_COUNT_BY_COLOR_SQL),
    (blogs.big_hitters, blogs.BIG_HITTERS_SQL),
    (blogs.author_tags, blogs.AUTHOR_TAGS_SQL),
    (blogs.author_names, blogs.AUTHOR_NAMES_SQL),
    (blogs.hits_doubled, blogs.HITS_DOUBLED_SQL),
    (blogs.sorted_by_id, blogs.POSTS_SQL),
    (blogs.published_dates, blogs.PUBLISHED_DATES_SQL),
    (text.lines_containing, text.LINES_CONTAINING_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (fire.top_call_types, fire.TOP_CALL_TYPES_SQL),
    (fire.worst_delays, fire.WORST_DELAYS_SQL),
    (flights.long_haul_top, flights.LONG_HAUL_TOP_SQL),
    (flights.route_delays_top, flights.ROUTE_DELAYS_TOP_SQL),
    (flights.summary_top_routes, flights.SUMMARY_TOP_ROUTES_SQL),
    (accounts.heavy_users, accounts.HEAVY_USERS_SQL),
    (candy.totals_report, candy.TOTALS_REPORT_SQL),
    (devices.reporting_gaps, devices.REPORTING_GAPS_SQL),
    (fire.neighborhood_zip_typed_correlation, fire.NEIGHBORHOOD_ZIP_TYPED_CORRELATION_SQL),
    (fire.response_compliance, fire.RESPONSE_COMPLIANCE_SQL),
    (flights.airport_code_audit, flights.AIRPORT_CODE_AUDIT_SQL),
    (flights.daily_delay_trend, flights.DAILY_DELAY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in EXACT])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", EXACT, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in EXACT])
def test_job_matches_sql_on_tables_with_nulls_and_repeats(spark, data_root, job, sql):
    odd = str(data_root / "odd")
    assert_same_bag(job(spark, odd), odd, sql)


TOP_K = [
    (fire.top_call_types, "count", fire.TOP_CALL_TYPE_COUNTS_SQL, "SELECT CallType, count(*) FROM fire_calls GROUP BY 1"),
    (fire.worst_delays, "Delay", fire.WORST_DELAY_VALUES_SQL, "SELECT Neighborhood, Delay FROM fire_calls"),
    (flights.long_haul_top, "distance", flights.LONG_HAUL_DISTANCES_SQL, "SELECT distance, origin, destination FROM departure_delays"),
    (flights.route_delays_top, "delay", flights.ROUTE_DELAY_VALUES_SQL, "SELECT date, delay, origin, destination FROM departure_delays"),
    (accounts.heavy_users, "usage", accounts.HEAVY_USAGES_SQL, "SELECT uid, uname, usage FROM account_usage"),
    (flights.summary_top_routes, "total", flights.SUMMARY_TOP_TOTALS_SQL, None),
]


@pytest.mark.parametrize("job,measure,values_sql,rows_sql", TOP_K, ids=[j.__name__ for j, *_ in TOP_K])
def test_top_k_returns_the_k_largest_measures_from_input_rows(spark, sf001, job, measure, values_sql, rows_sql):
    out = job(spark, sf001)
    rows = out.collect()
    assert bag([(r[measure],) for r in rows]) == bag(sql_rows(sf001, values_sql))
    measures = [r[measure] for r in rows]
    assert measures == sorted(measures, key=lambda v: (v is not None, v), reverse=True)
    if rows_sql:
        available = bag(sql_rows(sf001, rows_sql))
        assert not bag(rows) - available


def test_summary_top_routes_counts_years(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in flights.summary_top_routes(spark, sf001).collect()}
    sql = """SELECT ORIGIN_COUNTRY_NAME, DEST_COUNTRY_NAME, CAST(sum(count) AS BIGINT), count(DISTINCT source_file)
             FROM flight_summaries GROUP BY 1, 2"""
    exact = {(r[0], r[1]): (r[2], r[3]) for r in sql_rows(sf001, sql)}
    assert all(exact[k] == v for k, v in got.items())


def test_any_rows_are_input_rows(spark, sf001):
    rows = fire.any_rows(spark, sf001).collect()
    assert len(rows) == 5
    assert not bag(rows) - bag(sql_rows(sf001, "SELECT * FROM fire_calls"))


@pytest.mark.parametrize(
    "job,key,exact_sql",
    [
        (fire.calls_per_neighborhood_approx, "Neighborhood", fire.CALLS_PER_NEIGHBORHOOD_EXACT_SQL),
        (devices.devices_per_country_approx, "cn", devices.DEVICES_PER_COUNTRY_EXACT_SQL),
    ],
)
def test_approximate_distinct_counts_within_five_percent(spark, sf001, job, key, exact_sql):
    got = {r[0]: r[1] for r in job(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in sql_rows(sf001, exact_sql)}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n and float(got[k]).is_integer(), (k, got[k], n)


def _assert_quantiles_within_rank_error(got: dict, values_by_group: dict) -> None:
    assert got.keys() == values_by_group.keys()
    for group, values in values_by_group.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[group]):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and any((q - 0.01) * n <= p <= (q + 0.01) * n + 1 for p in positions), (group, q, v)


def test_approximate_quantiles_within_rank_error(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in flights.delay_approx_quantiles(spark, sf001).collect()}
    delays = collections.defaultdict(list)
    for origin, delay in sql_rows(sf001, "SELECT origin, delay FROM departure_delays WHERE delay IS NOT NULL"):
        delays[origin].append(delay)
    _assert_quantiles_within_rank_error(got, delays)


def test_response_delay_percentiles_within_rank_error(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in fire.response_delay_percentiles(spark, sf001).collect()}
    delays = collections.defaultdict(list)
    for battalion, year, delay in sql_rows(sf001, fire.RESPONSE_DELAYS_BY_BATTALION_YEAR_SQL):
        delays[(battalion, year)].append(float(f"{delay:.6g}"))
    got = {k: tuple(float(f"{v:.6g}") for v in vs) for k, vs in got.items()}
    _assert_quantiles_within_rank_error(got, delays)


def test_seeded_records_follow_table_size(spark, sf001):
    out = accounts.seeded_records(spark, sf001)
    n = sql_rows(sf001, "SELECT count(*) FROM account_usage")[0][0]
    assert out.count() == n and out.dtypes == [("uid", "int"), ("uname", "string"), ("usage", "int")]
    assert bag(out.collect()) == bag(accounts.seeded_records(spark, sf001).collect())


def test_sorted_by_id_is_ordered(spark, sf001):
    ids = [r["Id"] for r in blogs.sorted_by_id(spark, sf001).collect()]
    assert ids == sorted(ids, reverse=True)


def test_years_and_months_are_ordered(spark, sf001):
    years = [r[0] for r in fire.years_covered(spark, sf001).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])
    totals = [r[1] for r in fire.busiest_months(spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True)


# -- small hand-made inputs --------------------------------------------------------------------


def test_temperature_fixture(spark):
    rows = [(1, t, c, "green") for t, c in enumerate([35, 36, 32, 30, 40, 42, 38])]
    rows += [(2, t, c, "red") for t, c in enumerate([12, 44, -3])]
    rows += [(1, 3, 30, "green"), (3, 0, None, "red")]  # a redelivery and a device without temperature
    df = spark.createDataFrame(rows, "device_id long, timestamp long, temp long, lcd string")
    f = {r[0]: (r[1], r[2]) for r in temperatures.fahrenheit_arrays_of(df).collect()}
    assert f == {1: ([35, 36, 32, 30, 40, 42, 38], [95, 96, 89, 86, 104, 107, 100]), 2: ([12, 44, -3], [53, 111, 27])}
    means = {r[0]: (r[1], r[2]) for r in temperatures.mean_fahrenheit_of(df).collect()}
    assert means == {1: (7, 96), 2: (3, 62)}
    assert {r[0]: r[2] for r in temperatures.has_threshold_of(df).collect()} == {1: True, 2: False}
    assert {r[0]: r[2] for r in temperatures.high_readings_of(df).collect()} == {1: [40, 42], 2: [44]}
    sets = {r[0]: (r[1], r[2]) for r in temperatures.lcd_set_ops_of(df).collect()}
    assert sets[1] == ([], [30, 32, 35, 36, 38, 40, 42]) and 3 not in sets


def test_negative_temperatures_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1, 0, -3, "red"), (1, 1, -4, "green")], "device_id long, timestamp long, temp long, lcd string")
    assert temperatures.fahrenheit_arrays_of(df).collect()[0][2] == [27, 25]
    # sum -7, 2 readings: -7 div 2 = -3, (-3 * 9) div 5 = -5, + 32 = 27
    assert temperatures.mean_fahrenheit_of(df).collect()[0][2] == 27


def test_fire_fixture_dates_and_counts(spark):
    rows = [
        ("Medical Incident", "01/05/2018", "01/05/2018 12:10:00 AM", "Mission", 94103, 3.5),
        ("MEDICAL INCIDENT", "02/30/2018", "bad", "Mission", 94103, 5.0),
        ("Alarms", "12/31/2017", "12/31/2017 12:00:00 PM", None, None, None),
        (None, "03/01/2018", "03/01/2018 01:00:00 PM", "Bayview", 94124, 9.25),
        ("Alarms", "03/01/2018", "03/01/2018 01:00:00 PM", "Bayview", 94124, 9.25),
    ]
    df = spark.createDataFrame(rows, "CallType string, CallDate string, AvailableDtTm string, Neighborhood string, Zipcode int, Delay float")
    df = df.withColumn("WatchDate", F.col("CallDate")).withColumn("IncidentNumber", F.lit(1))
    assert [r[0] for r in fire.years_covered_of(df).collect()] == [None, 2017, 2018]
    assert {r[0]: r[1] for r in fire.busiest_months_of(df).collect()} == {1: 1, 3: 2}
    assert {r[0] for r in fire.call_types_in_year_of(df).collect()} == {"Medical Incident", None, "Alarms"}
    assert [r[0] for r in fire.delayed_responses_of(df).collect()] == [9.25, 9.25]
    assert sorted(r[2] for r in fire.non_medical_calls_of(df).collect()) == ["Alarms", "Alarms", "MEDICAL INCIDENT"]
    worst = [tuple(r) for r in fire.worst_neighborhoods_in_year_of(df).collect()]
    assert worst == [("Bayview", 9.25), ("Mission", 3.5)]
    stamps = fire.with_timestamps_of(df).select("IncidentDate", "AvailableDtTs").collect()
    assert stamps[0] == (dt.datetime(2018, 1, 5), dt.datetime(2018, 1, 5, 0, 10))
    assert stamps[1] == (None, None) and stamps[2][1] == dt.datetime(2017, 12, 31, 12, 0)


def test_usage_fixture(spark):
    rows = [(0, "user-aaaaa", 750), (1, "user-bbbbb", 751), (2, "user-ccccc", 950), (3, "user-ddddd", 901), (4, "user-eeeee", 900)]
    df = spark.createDataFrame(rows, "uid long, uname string, usage int")
    costs = {r[0]: r[1] for r in accounts.tiered_costs_of(df).collect()}
    assert costs == {r[0]: r[1] for r in accounts.tiered_costs_builtin_of(df).collect()}
    assert costs[0] == 375.0 and abs(costs[1] - 112.65) < 1e-9
    assert [r["uid"] for r in accounts.filtered_by_function_of(df).collect()] == [3, 2]
    assert [r["usage"] for r in accounts.heavy_users_of(df).collect()] == [950, 901]
    cubes = {r[0]: r[2] for r in accounts.cubed_usage_of(df).collect()}
    assert cubes[0] == 750**3
    assert [tuple(r) for r in accounts.range_cubes_for(spark, 1, 9).collect()] == [(i, i**3) for i in range(1, 9)]
    edge = accounts.range_cubes_for(spark, 2097150, 2097154).collect()
    assert [r[1] for r in edge] == [2097150**3, 2097151**3, None, None]


def test_candy_fixture(spark):
    rows = [("CA", "Red", 5), ("CA", "Red", None), ("CA", "red", 2), ("TX", "Red", 4), ("TX", "Blue", None)]
    df = spark.createDataFrame(rows, "State string, Color string, Count int")
    assert [tuple(r) for r in candy.counts_in_state_of(df).collect()][0] == ("CA", "Red", 1)
    assert candy.group_total_of(df).collect()[0][0] == 4
    means = {r[0]: r[1] for r in candy.mean_count_by_color_of(df).collect()}
    assert means == {"Red": 4.5, "red": 2.0, "Blue": None}


def test_blog_fixture(spark):
    rows = [(12, "Ife", "Sol", None), (7, "Tam", "Oke", 10001), (9, None, "Reed", 10000), (2, "Quill", "", -3)]
    df = spark.createDataFrame(rows, "Id long, First string, Last string, Hits int")
    assert [r["newCol"] for r in blogs.big_hitters_of(df).collect()] == [None, True, False, False]
    assert [r[0] for r in blogs.author_tags_of(df).collect()] == ["Ife_Sol_12", "Tam_Oke_7", None, "Quill__2"]
    assert [r[0] for r in blogs.hits_doubled_of(df).collect()] == [None, 20002, 20000, -6]


def test_flight_fixture(spark):
    rows = [
        ("10101245", 5, 1200, "SEA", "SFO"),
        ("10101245", 5, 1200, "SEA", "SFO"),
        ("1010", 0, 1200, "SEA", "SFO"),
        ("10111245", 9, 1200, "SEA", "SFO"),
        ("10101245", 9, 1200, "SEA", "SFO "),
        ("10101245", None, 1200, "SEA", "SFO"),
    ]
    delays = spark.createDataFrame(rows, "date string, delay int, distance int, origin string, destination string")
    airports = spark.createDataFrame([("Seattle", "WA", "USA", "SEA"), ("Tacoma", "WA", "USA", "SEA"), ("Bigtown", None, "USA", "BIG")], "City string, State string, Country string, IATA string")
    enriched = flights.enriched_slice_of(delays, airports).collect()
    assert sorted(r["City"] for r in enriched) == ["Seattle", "Seattle", "Tacoma", "Tacoma"]
    assert flights.with_slice_union_of(delays).count() == 8
    stats = flights.origin_delay_stats_of(delays).collect()[0]
    assert (stats["flights"], stats["delayed"], stats["max_delay"]) == (6, 4, 9)


def test_publishing_calls_twice_leaves_one_copy_under_the_given_name(spark, sf001):
    fire.publish_calls_table(spark, sf001)
    fire.publish_calls_table(spark, sf001)
    assert spark.table("fireTable").count() == fire.calls(spark, sf001).count()


def test_reporting_gaps_of_exactly_the_limit_are_none(spark):
    day = 86_400_000
    times = [(1, 5), (1, 5 + day), (1, 6 + 2 * day), (2, 5), (3, 6 + 2 * day), (3, 6 + 2 * day)]
    found = devices.reporting_gaps_of(spark.createDataFrame(times, "device_id long, timestamp long")).collect()
    assert {tuple(r) for r in found} == {(1, 5 + day, 6 + 2 * day), (2, 5, None)}


def test_headerless_load_keeps_the_first_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('01010005,-8,602,ABE,"ATL "\n01010005,x,602,"",ATL\n')
    found = flights.load_headerless_delays(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("01010005", -8, 602, "ABE", "ATL "), ("01010005", None, 602, "", "ATL")]


def test_summaries_with_a_malformed_row_fail_also_when_only_counted(spark, tmp_path):
    (tmp_path / "2015-summary.csv").write_text("DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count\nPeru,Chile,3\nPeru,Chile,three\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        flights.load_summaries(spark, f"{tmp_path}/*-summary.csv").count()
