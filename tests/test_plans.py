"""Physical-plan checks: pushed filters, pruned reads, top-k without a full sort, partial
aggregation, no cross joins, and Python evaluation only where a user function is the point."""

from __future__ import annotations

import re

import pytest

from cairn.plans import accounts, blogs, candy, devices, fire, flights, temperatures, text

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")

BUILT_IN_ONLY = [
    fire.with_timestamps,
    fire.non_medical_calls,
    fire.delayed_responses,
    fire.priority_labels,
    fire.distinct_call_type_count,
    fire.years_covered,
    fire.top_call_types,
    fire.busiest_months,
    fire.worst_delays,
    fire.worst_neighborhoods_in_year,
    fire.neighborhood_zip_counts,
    fire.calls_per_neighborhood_approx,
    flights.enriched_slice,
    flights.with_slice_union,
    flights.decode_dates,
    flights.origin_delay_stats,
    flights.delay_approx_quantiles,
    flights.summary_top_routes,
    flights.long_haul_top,
    flights.route_delays_top,
    devices.hot_humid,
    devices.high_co2_countries,
    devices.latest_state,
    devices.devices_per_country_approx,
    temperatures.fahrenheit_arrays,
    temperatures.fahrenheit_by_unnesting,
    temperatures.mean_fahrenheit,
    temperatures.distinct_values,
    temperatures.lcd_set_ops,
    accounts.heavy_users,
    accounts.tiered_costs_builtin_of,
    candy.counts_in_state,
    candy.mean_count_by_color,
    blogs.published_dates,
    text.word_count,
]


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Show whole filter and schema lists in plan text instead of cutting them at 100 characters."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan_of(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def _run(job, spark, root):
    if job is accounts.tiered_costs_builtin_of:
        return job(accounts.accounts(spark, root))
    return job(spark, root)


@pytest.mark.parametrize("job", BUILT_IN_ONLY, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in BUILT_IN_ONLY])
def test_built_in_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(_run(job, spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [accounts.filtered_by_function, accounts.tiered_costs, accounts.cubed_usage, temperatures.fahrenheit_by_user_function],
)
def test_user_function_jobs_run_python_vectorised(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert any(node in plan for node in ("MapInPandas", "MapInArrow", "ArrowEvalPython"))
    assert "BatchEvalPython" not in plan


def test_route_slice_filters_reach_the_scan(spark, sf001):
    plan = plan_of(flights.enriched_slice(spark, sf001))
    assert "StringStartsWith(date,1010)" in plan
    assert "EqualTo(origin,SEA)" in plan and "EqualTo(destination,SFO)" in plan and "GreaterThan(delay,0)" in plan
    assert "BroadcastHashJoin" in plan


def test_the_lookup_is_what_is_broadcast(spark, sf001):
    plan = plan_of(fire.priority_labels(spark, sf001))
    sent = plan[plan.index("BroadcastExchange") :]
    assert "BuildRight" in plan and "LocalTableScan" in sent and "FileScan" not in sent


@pytest.mark.parametrize("job", [fire.busiest_months, fire.call_types_in_year, fire.worst_neighborhoods_in_year])
def test_year_reports_push_a_text_prefilter(spark, sf001, job):
    assert "StringEndsWith(CallDate,/2018)" in plan_of(job(spark, sf001))


def test_reads_are_pruned_to_needed_columns(spark, sf001):
    plan = plan_of(fire.worst_neighborhoods_in_year(spark, sf001))
    assert "ReadSchema: struct<CallDate:string,Neighborhood:string,Delay:float>" in plan
    plan = plan_of(devices.high_co2_countries(spark, sf001))
    assert re.search(r"ReadSchema: struct<c02_level:bigint,cn:string>", plan)
    plan = plan_of(text.word_count(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize(
    "job", [fire.top_call_types, fire.worst_delays, flights.long_haul_top, flights.route_delays_top, accounts.heavy_users, flights.summary_top_routes]
)
def test_top_k_reports_avoid_a_full_sort(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        fire.top_call_types,
        fire.neighborhood_zip_counts,
        flights.origin_delay_stats,
        devices.latest_state,
        devices.avg_temp_by_name,
        temperatures.mean_fahrenheit,
        temperatures.fahrenheit_arrays,
        text.word_count,
        candy.mean_count_by_color,
    ],
)
def test_grouped_work_is_combined_before_the_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "partial_" in plan


def test_global_mean_reuses_the_grouped_shuffle_at_run_time(spark, sf001):
    df = devices.high_co2_countries(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "ReusedExchange" in final
