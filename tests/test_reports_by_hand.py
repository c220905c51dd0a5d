"""Reports over a few made-up trips and readings, with results worked out by
hand: NULL values and the exact limits of every range are among the rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import rows
from tests.test_loads import _tables
from tripcast.operators import enrich, marts, reports, slots, stats, zones
from tripcast.operators.trips import clean_trips
from tripcast.plans import load_jobs

WED = rows.BASE_PICKUP  # a Wednesday at 10:00
SUN = dt.datetime(2025, 1, 19, 23, 55)


def _at(pickup: dt.datetime, minutes: int = 10, **fields) -> dict:
    return rows.trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(minutes=minutes), **fields)


def _fact(spark, *trips):
    return clean_trips(rows.trips(spark, list(trips)))


def _set(df) -> set:
    return {tuple(r) for r in df.collect()}


def _slots(spark, *made: tuple):
    """Slot weather from (hour, weekday, category, wind speed)."""
    return slots.weather_slots(rows.reading(spark, [dict(zip(("pickup_hour", "day_of_week", "weather_category", "wind_speed"), m)) for m in made]))


def test_trips_by_slot(spark):
    fact = _fact(spark, _at(WED), _at(WED, 20, tip_amount=None, total_amount=None), _at(SUN, total_amount=None))
    assert _set(slots.trips_by_slot(fact)) == {(10, 4, 2, 30.0, 20.0, 1, 16.0), (23, 1, 1, 10.0, 20.0, 1, None)}


def test_tips_by_distance_takes_0_to_100_percent(spark):
    tips = [0.0, 10.0, 10.01, -0.01, None]
    fact = _fact(spark, *[rows.trip(trip_distance=2.0, tip_amount=t) for t in tips], rows.trip(trip_distance=5.01, tip_amount=1.0))
    assert _set(reports.tips_by_distance(fact)) == {("0-2km", 50.0, 5.0, 2), (">5km", 10.0, 1.0, 1)}


def test_trips_by_period_is_the_month_of_the_file(spark):
    fact = _fact(spark, _at(WED), _at(WED, 20, tip_amount=None, total_amount=None), _at(WED, source_period="2025-02", total_amount=None))
    assert _set(reports.trips_by_period(fact)) == {("2025-01", 2, 16.0, 15.0, 20.0), ("2025-02", 1, None, 10.0, 20.0)}


def test_zone_hour_demand_keeps_trips_without_a_zone(spark):
    fact = _fact(spark, _at(WED), _at(WED, tip_amount=None, total_amount=4.0), _at(SUN), _at(WED, PULocationID=None))
    assert _set(reports.zone_hour_demand(fact)) == {(100, 10, 2, 20.0, 20.0), (100, 23, 1, 16.0, 20.0), (None, 10, 1, 16.0, 20.0)}


def test_high_value_zones_are_judged_by_period(spark):
    enough = [rows.trip(total_amount=30.0)] * 11
    ten = [rows.trip(total_amount=300.0, source_period="2025-02")] * 10
    exactly_300 = [rows.trip(PULocationID=5, total_amount=25.0)] * 12
    tip_of_15 = [rows.trip(PULocationID=6, total_amount=30.0, tip_amount=1.5)] * 11
    found = marts.high_value_zones(_fact(spark, *enough, *ten, *exactly_300, *tip_of_15), by=("source_period",))
    assert _set(found) == {("2025-01", 100, 11, 330.0, 20.0, 3.0, 30.0)}


def test_local_time_enrichment(spark):
    # 03:30 UTC on Thursday is 22:30 on Wednesday, five hours west.
    snaps = rows.snapshots(spark, [rows.snapshot(_ingested_at="2025-01-16T03:30:00Z", timezone=-18000), rows.snapshot(timezone=None)])
    fact = _fact(spark, _at(WED.replace(hour=22)), _at(WED.replace(hour=3)))
    got = enrich.trip_enriched_local_time(fact, slots.weather_slots_local_time(snaps)).collect()
    assert {(r.pickup_hour, r.temperature) for r in got} == {(22, 10.0), (3, None)}


def test_slot_coverage_has_all_slots(spark):
    at = dt.datetime(2025, 1, 15, 10, 59, 59, tzinfo=dt.timezone.utc)
    readings = rows.reading(spark, [{"recorded_at": at, "temperature": 1.0}, {"recorded_at": at}, {"temperature": 1.0}])
    got = slots.weather_slot_coverage(_fact(spark, _at(WED), _at(SUN)), readings).collect()
    assert len(got) == 168 and {(r.pickup_hour, r.weekday) for r in got} == {(h, d) for h in range(24) for d in range(1, 8)}
    assert {tuple(r) for r in got if r.readings or r.trips} == {(10, 4, 2, 1, 1), (23, 1, 0, 0, 1)}


def test_weather_impact_counts_each_trip_once(spark):
    weather = _slots(spark, (10, 4, "Clear", 1.0), (10, 4, "Rainy", 2.0), (11, 4, "Rainy", None), (5, 5, "Clear", 9.0))
    fact = _fact(spark, _at(WED), _at(WED, 20, tip_amount=None), _at(WED.replace(hour=11), 60), _at(SUN))
    assert _set(reports.weather_impact_per_trip(fact, weather)) == {("Rainy", 3, 1.5, 30.0, 20.0)}


def test_tips_by_known_weather(spark):
    weather = _slots(spark, (10, 4, "Clear", 1.0), (11, 4, None, 1.0))
    fact = _fact(spark, *[_at(WED, tip_amount=t) for t in (0.0, 10.0, 10.01, None)], _at(WED.replace(hour=11)), _at(SUN))
    assert _set(reports.tips_by_weather(enrich.trip_enriched(fact, weather))) == {("Clear", 50.0, 5.0, 16.0, 2)}


def test_zone_weather_sensitivity(spark):
    # Readings count weekdays from 0, so that Wednesday is 3.
    weather = _slots(spark, (10, 3, "Clear", 1.0), (11, 3, "Rainy", 1.0), (12, 3, "Stormy", 1.0), (13, 3, "Other", 1.0))
    trips = [_at(WED.replace(hour=h), tip_amount=t) for h, t in ((10, 1.0), (11, 2.0), (12, 3.0), (13, 9.0))]
    fact = _fact(spark, *trips, _at(WED, PULocationID=7), _at(WED, PULocationID=None))
    got = reports.zone_weather_sensitivity(enrich.trip_enriched_aligned(fact, weather))
    assert _set(got) == {(100, 1, 2, 10.0, 25.0, 15.0), (7, 1, 0, 20.0, None, None)}


def test_total_amount_quantiles_leave_out_missing_totals(spark):
    totals = [*map(float, range(1, 11)), None]
    fact = _fact(spark, *[rows.trip(total_amount=t) for t in totals], rows.trip(trip_distance=1.0, total_amount=None))
    assert _set(stats.total_amount_quantiles_by_bucket_approx(fact)) == {("2-5km", 10, 5.0, 9.0)}


def test_flow_balance_counts_each_end_in_its_own_hour(spark):
    fact = _fact(spark, _at(WED), _at(WED, DOLocationID=100), _at(SUN), _at(WED, PULocationID=None, DOLocationID=None))
    assert _set(zones.zone_flow_balance(fact)) == {(100, 10, 1, 2, -1), (200, 10, 1, 0, 1), (100, 23, 0, 1, -1), (200, 0, 1, 0, 1)}


def test_file_ingest_job_reports_every_month(spark):
    listing = spark.createDataFrame([("yellow_taxi/2025/02/yellow_tripdata_2025-02.parquet", 1, WED, "x")], "object_key string, size_bytes bigint, last_modified timestamp, etag string")
    root = _tables(spark, [rows.trip(source_period=p) for p in ("2025-01", "2025-02", "2025-03", "2025-03")], [rows.trip(source_period="2025-01")], landed_objects=listing)
    got = {r.source_period: (r.status, r.rows_landed) for r in load_jobs.trip_file_ingest(spark, root).collect()}
    assert got == {"2025-01": ("success", 2), "2025-02": ("skipped", 0), "2025-03": ("success", 2)}
    with pytest.raises(load_jobs.facts.LoadError):
        load_jobs.trip_file_ingest(spark, root, end="2025-04")
