"""Physical plans have the shape the scale argument relies on: predicates and
column pruning reach the Parquet scan, the slot join is broadcast so the fact
table is never shuffled for it, the pair reports never join trips to
readings row by row, and no Python runs per row."""

from __future__ import annotations

import re

from tripcast.plans import trip_jobs, weather_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_filters_reach_the_scan_and_columns_are_pruned(spark, data_dir):
    plan = _plan(trip_jobs.trips_by_hour(spark, str(data_dir / "sf0.01")))
    assert "GreaterThan(fare_amount,0.0)" in plan and "GreaterThan(trip_distance,0.0)" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") <= 4 for s in schemas), schemas


def test_slot_join_is_broadcast(spark, data_dir):
    plan = _plan(weather_jobs.trip_summary_per_hour(spark, str(data_dir / "sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_pair_reports_join_aggregates_not_rows(spark, data_dir):
    root = str(data_dir / "sf0.01")
    for job in (weather_jobs.peak_hours_temperature, weather_jobs.weather_impact):
        plan = _plan(job(spark, root))
        join = plan[plan.index("Join") :]
        # Both join inputs are already aggregated per slot.
        assert join.count("HashAggregate") >= 2 or join.count("ObjectHashAggregate") >= 2, plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_in_report_plans(spark, data_dir):
    root = str(data_dir / "sf0.01")
    jobs = [
        trip_jobs.clean_trips,
        trip_jobs.trip_period_quality,
        weather_jobs.normalize_weather,
        weather_jobs.trip_enriched,
        weather_jobs.weather_payload_landing,
        weather_jobs.high_value_zones_by_hour,
    ]
    for job in jobs:
        plan = _plan(job(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), (job.__name__, plan)


def _nodes(df) -> list[str]:
    """Names of the physical plan's operators from the result down."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"^[\s:+-]*(?:\*\(\d+\) )?(\w+ ?\w*)", text, re.M)


def test_reports_are_sorted_after_a_parallel_aggregate(spark, data_dir):
    root = str(data_dir / "sf0.01")
    jobs = [
        trip_jobs.tips_by_distance,
        trip_jobs.trips_by_hour,
        weather_jobs.high_value_customers,
        weather_jobs.trip_summary_per_hour,
        weather_jobs.tips_by_weather,
    ]
    for job in jobs:
        nodes = _nodes(job(spark, root))
        sort, aggregate = (next(i for i, n in enumerate(nodes) if n.startswith(kind)) for kind in ("Sort", "HashAggregate"))
        assert any(n.startswith("Exchange") for n in nodes[sort:aggregate]), (job.__name__, nodes)


def test_histogram_reads_each_trip_table_once(spark, data_dir):
    nodes = _nodes(trip_jobs.duration_histogram(spark, str(data_dir / "sf0.01")))
    assert sum(n.startswith("FileScan") for n in nodes) == 2, nodes


def test_trips_in_high_value_zones_are_never_shuffled(spark, data_dir):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        nodes = _nodes(weather_jobs.high_value_zone_trips(spark, str(data_dir / "sf0.01")))
    finally:
        spark.conf.set(setting, before)
    assert any(n.startswith("BroadcastHashJoin") for n in nodes)
    assert not any(n.startswith("Exchange") for n in nodes), nodes


def test_zone_join_is_broadcast_once_the_zone_mart_is_measured(spark, data_dir):
    df = weather_jobs.high_value_zone_trips(spark, str(data_dir / "sf0.01"))
    assert df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final
