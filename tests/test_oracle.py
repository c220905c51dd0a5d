"""Every deterministic job gives exactly the rows of its DuckDB SQL, on the
sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from tripcast.plans import load_jobs, planning_jobs, trip_jobs, upkeep_jobs, weather_jobs

CASES = {
    "tips_by_distance": (trip_jobs.tips_by_distance, trip_jobs.TIPS_BY_DISTANCE_SQL),
    "trips_by_hour": (trip_jobs.trips_by_hour, trip_jobs.TRIPS_BY_HOUR_SQL),
    "peak_hour": (trip_jobs.peak_hour, trip_jobs.PEAK_HOUR_SQL),
    "trips_by_slot": (trip_jobs.trips_by_slot, trip_jobs.TRIPS_BY_SLOT_SQL),
    "trips_by_period": (trip_jobs.trips_by_period, trip_jobs.TRIPS_BY_PERIOD_SQL),
    "payment_mix_by_period": (trip_jobs.payment_mix_by_period, trip_jobs.PAYMENT_MIX_BY_PERIOD_SQL),
    "zone_hour_demand": (trip_jobs.zone_hour_demand, trip_jobs.ZONE_HOUR_DEMAND_SQL),
    "high_value_zones_by_period": (trip_jobs.high_value_zones_by_period, trip_jobs.HIGH_VALUE_ZONES_BY_PERIOD_SQL),
    "duration_histogram": (trip_jobs.duration_histogram, trip_jobs.DURATION_HISTOGRAM_SQL),
    "duration_describe": (trip_jobs.duration_describe, trip_jobs.DURATION_DESCRIBE_SQL),
    "distance_tip_correlation": (trip_jobs.distance_tip_correlation, trip_jobs.DISTANCE_TIP_CORRELATION_SQL),
    "distance_tip_hexbin": (trip_jobs.distance_tip_hexbin, trip_jobs.DISTANCE_TIP_HEXBIN_SQL),
    "trip_rejects": (trip_jobs.trip_rejects, trip_jobs.TRIP_REJECTS_SQL),
    "trip_period_quality": (trip_jobs.trip_period_quality, trip_jobs.TRIP_PERIOD_QUALITY_SQL),
    "normalize_weather": (weather_jobs.normalize_weather, weather_jobs.NORMALIZE_WEATHER_SQL),
    "weather_slots": (weather_jobs.weather_slots, weather_jobs.WEATHER_SLOTS_SQL),
    "weather_slots_local_time": (weather_jobs.weather_slots_local_time, weather_jobs.WEATHER_SLOTS_LOCAL_TIME_SQL),
    "fill_weather_slots": (weather_jobs.fill_weather_slots, weather_jobs.FILL_WEATHER_SLOTS_SQL),
    "weather_daily_summary": (weather_jobs.weather_daily_summary, weather_jobs.WEATHER_DAILY_SUMMARY_SQL),
    "weather_gap_hours": (weather_jobs.weather_gap_hours, weather_jobs.WEATHER_GAP_HOURS_SQL),
    "late_weather_readings": (weather_jobs.late_weather_readings, weather_jobs.LATE_WEATHER_READINGS_SQL),
    "weather_snapshot_quality": (weather_jobs.weather_snapshot_quality, weather_jobs.WEATHER_SNAPSHOT_QUALITY_SQL),
    "weather_payload_rejects": (weather_jobs.weather_payload_rejects, weather_jobs.WEATHER_PAYLOAD_REJECTS_SQL),
    "trip_enriched": (weather_jobs.trip_enriched, weather_jobs.TRIP_ENRICHED_SQL),
    "trip_enriched_aligned": (weather_jobs.trip_enriched_aligned, weather_jobs.TRIP_ENRICHED_ALIGNED_SQL),
    "trip_enriched_local_time": (weather_jobs.trip_enriched_local_time, weather_jobs.TRIP_ENRICHED_LOCAL_TIME_SQL),
    "trip_summary_per_hour": (weather_jobs.trip_summary_per_hour, weather_jobs.TRIP_SUMMARY_PER_HOUR_SQL),
    "high_value_customers": (weather_jobs.high_value_customers, weather_jobs.HIGH_VALUE_CUSTOMERS_SQL),
    "high_value_zone_trips": (weather_jobs.high_value_zone_trips, weather_jobs.HIGH_VALUE_ZONE_TRIPS_SQL),
    "high_value_zones_by_hour": (weather_jobs.high_value_zones_by_hour, weather_jobs.HIGH_VALUE_ZONES_BY_HOUR_SQL),
    "trip_reading_pairs_by_slot": (weather_jobs.trip_reading_pairs_by_slot, weather_jobs.TRIP_READING_PAIRS_BY_SLOT_SQL),
    "weather_slot_coverage": (weather_jobs.weather_slot_coverage, weather_jobs.WEATHER_SLOT_COVERAGE_SQL),
    "peak_hours_temperature": (weather_jobs.peak_hours_temperature, weather_jobs.PEAK_HOURS_TEMPERATURE_SQL),
    "weather_impact": (weather_jobs.weather_impact, weather_jobs.WEATHER_IMPACT_SQL),
    "weather_impact_per_trip": (weather_jobs.weather_impact_per_trip, weather_jobs.WEATHER_IMPACT_PER_TRIP_SQL),
    "behaviour_by_weather": (weather_jobs.behaviour_by_weather, weather_jobs.BEHAVIOUR_BY_WEATHER_SQL),
    "behaviour_by_weather_weighted": (
        weather_jobs.behaviour_by_weather_weighted,
        weather_jobs.BEHAVIOUR_BY_WEATHER_WEIGHTED_SQL,
    ),
    "tips_by_weather": (weather_jobs.tips_by_weather, weather_jobs.TIPS_BY_WEATHER_SQL),
    "zone_weather_sensitivity": (weather_jobs.zone_weather_sensitivity, weather_jobs.ZONE_WEATHER_SENSITIVITY_SQL),
    "conform_weather_rows": (weather_jobs.conform_weather_rows, weather_jobs.CONFORM_WEATHER_ROWS_SQL),
    "trip_weather_at_pickup": (weather_jobs.trip_weather_at_pickup, weather_jobs.TRIP_WEATHER_AT_PICKUP_SQL),
    "weather_demand_lift": (weather_jobs.weather_demand_lift, weather_jobs.WEATHER_DEMAND_LIFT_SQL),
    "trip_speed_outliers": (trip_jobs.trip_speed_outliers, trip_jobs.TRIP_SPEED_OUTLIERS_SQL),
    "zone_profile": (trip_jobs.zone_profile, trip_jobs.ZONE_PROFILE_SQL),
    "zone_flow_balance": (trip_jobs.zone_flow_balance, trip_jobs.ZONE_FLOW_BALANCE_SQL),
    "trips_in_progress": (trip_jobs.trips_in_progress, trip_jobs.TRIPS_IN_PROGRESS_SQL),
    "incremental_mart_refresh": (upkeep_jobs.incremental_mart_refresh, upkeep_jobs.INCREMENTAL_MART_REFRESH_SQL),
    "weather_as_known_at": (upkeep_jobs.weather_as_known_at, upkeep_jobs.WEATHER_AS_KNOWN_AT_SQL),
    "expected_journey_times": (planning_jobs.expected_journey_times, planning_jobs.EXPECTED_JOURNEY_TIMES_SQL),
    "revenue_after_refunds": (planning_jobs.revenue_after_refunds, planning_jobs.REVENUE_AFTER_REFUNDS_SQL),
    "pending_months": (load_jobs.pending_months, load_jobs.PENDING_MONTHS_SQL),
    "heavy_hitter_zones_approx": (trip_jobs.heavy_hitter_zones_approx, trip_jobs.HEAVY_HITTER_ZONES_APPROX_SQL),
    "trip_file_ingest": (load_jobs.trip_file_ingest, load_jobs.TRIP_FILE_INGEST_SQL),
    "warehouse_refresh": (load_jobs.warehouse_refresh, load_jobs.WAREHOUSE_REFRESH_SQL),
    "period_reload_audit": (load_jobs.period_reload_audit, load_jobs.PERIOD_RELOAD_AUDIT_SQL),
    "mart_build": (load_jobs.mart_build, load_jobs.MART_BUILD_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    root = data_dir / scale
    df = job(spark, str(root))
    sql_cols, sql_rows = duckdb_rows(root, sql)
    assert_same_rows(df.columns, df.collect(), sql_cols, sql_rows, name)
