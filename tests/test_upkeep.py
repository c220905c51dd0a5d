"""Stored summaries and histories: one period renewed at a time, against
everything computed afresh, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests import rows
from tripcast.operators import history
from tripcast.operators.durations import duration_quantiles
from tripcast.operators.enrich import trip_enriched
from tripcast.operators.marts import high_value_customers, high_value_zone_trips, trip_summary_per_hour
from tripcast.operators.progress import trips_in_progress
from tripcast.operators.slots import weather_slots
from tripcast.operators.trips import clean_trips
from tripcast.operators.weather import normalize_weather
from tripcast.plans.marts import HIGH_VALUE, SUMMARY, mart_table, refresh_period, store_trip_totals
from tripcast.plans.upkeep_jobs import refresh_duration_summaries

BASE = rows.BASE_PICKUP


def _made_trips(seed: int, period: str, count: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    made = []
    for _ in range(count):
        start = BASE + dt.timedelta(minutes=int(rng.integers(0, 60 * 24 * 7)))
        made.append(
            rows.trip(
                tpep_pickup_datetime=start,
                tpep_dropoff_datetime=start + dt.timedelta(seconds=int(rng.integers(60, 4000))),
                PULocationID=[None, 7, 8, 9][int(rng.integers(0, 4))],
                tip_amount=[None, 1.0, 3.0][int(rng.integers(0, 3))],
                total_amount=float(rng.integers(10, 60)),
                source_period=period,
            )
        )
    return made


def _rounded(df) -> list:
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)


def test_marts_after_one_period_equal_a_full_rebuild(spark, tmp_path):
    readings = [rows.snapshot(dt=int(BASE.timestamp()) + 3600 * n, _ingested_at=None, main={**rows.snapshot()["main"], "temp": [None, 3.0, 8.0][n % 3]}) for n in range(0, 160, 3)]
    slots = weather_slots(normalize_weather(rows.snapshots(spark, readings)))
    first, second, reloaded = _made_trips(1, "2025-01", 90), _made_trips(2, "2025-02", 60), _made_trips(3, "2025-02", 25)
    totals = str(tmp_path / "totals")
    store_trip_totals([rows.trips(spark, first)], totals)
    # The third load leaves no valid trip in its period.
    emptied = [{**trip, "fare_amount": 0.0} for trip in reloaded]
    for turn, present in enumerate((second, reloaded, reloaded, emptied)):
        raw = [rows.trips(spark, first + present)]
        got = refresh_period(raw, "2025-02", slots, totals, str(tmp_path / "mart"), "upkeep_test")
        enriched = trip_enriched(clean_trips(*raw), slots)
        for name, mart in ((SUMMARY, trip_summary_per_hour(enriched)), (HIGH_VALUE, high_value_customers(enriched))):
            stored = spark.table(mart_table(name, "upkeep_test"))
            assert stored.columns == mart.columns and _rounded(stored) == _rounded(mart), (turn, name)
            assert got.where(got["mart"] == name).count() == mart.count()


def test_only_the_given_period_is_read(spark, tmp_path):
    slots = weather_slots(normalize_weather(rows.snapshots(spark, [rows.snapshot()])))
    totals = str(tmp_path / "totals")
    store_trip_totals([rows.trips(spark, _made_trips(1, "2025-01", 30))], totals)
    # The other period's trips are gone from the raw table, and still count.
    got = refresh_period([rows.trips(spark, _made_trips(2, "2025-02", 20))], "2025-02", slots, totals, str(tmp_path / "mart"), "upkeep_test")
    assert sum(r.total_trips for r in got.where("mart = 'trip_summary_per_hour'").collect()) == 50


def test_zone_trips_by_shuffle_are_the_same(spark):
    slots = weather_slots(normalize_weather(rows.snapshots(spark, [rows.snapshot()])))
    enriched = trip_enriched(clean_trips(rows.trips(spark, _made_trips(1, "2025-01", 200))), slots)
    zones = high_value_customers(enriched, min_trips=3, min_spent=50, min_tip_percentage=1)
    sent, shuffled = (_rounded(high_value_zone_trips(enriched, zones, limit)) for limit in (100_000, 1))
    assert sent == shuffled and len({row[0] for row in sent}) > 1


def test_quantiles_of_any_range_come_from_summaries(spark, tmp_path):
    made = {period: _made_trips(n, period, 700) for n, period in enumerate(("2024-12", "2025-01", "2025-02"))}
    store = str(tmp_path / "durations")
    refresh_duration_summaries([rows.trips(spark, sum(made.values(), []))], store)
    made["2025-01"] = _made_trips(9, "2025-01", 300)
    refresh_duration_summaries([rows.trips(spark, made["2025-01"])], store, "2025-01")
    for first, last in (("2024-12", "2025-02"), ("2025-01", "2025-01"), ("2024-12", "2025-01")):
        durations: dict = {}
        for period, trips in made.items():
            for trip in trips if first <= period <= last else []:
                minutes = (trip["tpep_dropoff_datetime"] - trip["tpep_pickup_datetime"]).total_seconds() / 60
                durations.setdefault(trip["PULocationID"], []).append(minutes)
        got = duration_quantiles(spark.read.parquet(store), first, last).collect()
        assert len(got) == 3 * len(durations)
        for row in got:
            values = np.sort(durations[row.pu_location_id])
            low, high = np.searchsorted(values, row.minutes, "left") + 1, np.searchsorted(values, row.minutes, "right")
            off = max(low - row.q * len(values), row.q * len(values) - high, 0)
            assert row.trips == len(values) and high >= low and off <= max(1, 0.01 * len(values))


def test_weather_states_can_be_read_back(spark, tmp_path):
    hour = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)

    def made(file: str, minute: int, known: int, temp: float | None):
        """Observed at the ``minute`` of the hour and known ``known`` minutes after it began."""
        return rows.snapshot(
            source_file=file, dt=int(hour.timestamp()) + 60 * minute, _ingested_at=(hour + dt.timedelta(minutes=known)).isoformat(), main={**rows.snapshot()["main"], "temp": temp}
        )

    # Known in this order: a, then b and the older c at once, then the older d, then e.
    first = [made("a", 5, 10, 1.0), made("c", 20, 70, 3.0), made("b", 30, 70, None)]
    later = [made("d", 25, 200, 4.0), made("e", 30, 300, 5.0), {**made("x", 1, 1, 9.0), "dt": None}, first[0], first[2]]
    path = str(tmp_path / "history")
    history.keep_readings(rows.snapshots(spark, first), path)
    states = history.weather_states(history.keep_readings(rows.snapshots(spark, later), path))
    got = [(r.source_file, r.known_from, r.known_until, r.temperature) for r in states.orderBy("known_from").collect()]
    clock = [(hour + dt.timedelta(minutes=m)).replace(tzinfo=None) for m in (10, 70, 300)]
    assert got == [("a", clock[0], clock[1], 1.0), ("b", clock[1], clock[2], None), ("e", clock[2], None, 5.0)]
    for minute, want in ((9, []), (10, ["a"]), (69, ["a"]), (70, ["b"]), (299, ["b"]), (9999, ["e"])):
        assert [r.source_file for r in history.known_at(states, hour + dt.timedelta(minutes=minute)).collect()] == want


def test_trips_in_progress_by_hand(spark):
    day = dt.datetime(2025, 3, 1)

    def made(begin: float, end: float):
        return rows.trip(tpep_pickup_datetime=day + dt.timedelta(minutes=begin), tpep_dropoff_datetime=day + dt.timedelta(minutes=end))

    # One trip ends as an hour begins, one lasts over three hours, two are equal.
    fact = clean_trips(rows.trips(spark, [made(10, 60), made(30, 45), made(30, 45), made(50, 200), made(600, 601)]))
    got = [tuple(r) for r in trips_in_progress(fact).orderBy("hour_start").collect()]
    at = [day + dt.timedelta(minutes=m) for m in (0, 30, 60, 120, 180, 600)]
    assert got == [
        (at[0], 4, 3, at[1], pytest.approx((50 + 15 + 15 + 10) / 60)),
        (at[2], 0, 1, at[2], 1.0),
        (at[3], 0, 1, at[3], 1.0),
        (at[4], 0, 1, at[4], pytest.approx(20 / 60)),
        (at[5], 1, 1, at[5], pytest.approx(1 / 60)),
    ]
    assert trips_in_progress(fact.limit(0)).count() == 0
