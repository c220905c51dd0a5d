"""Weather by calendar time on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests import rows
from tripcast.operators import observed
from tripcast.operators.trips import clean_trips, speed_outlier_counts, trip_speed_outliers
from tripcast.operators.zones import zone_profile


def _snapshot(at: dt.datetime, main: str = "Rain", temp=5.0, offset: int = -18000, file: str = "nyc/a"):
    """Observed at the wall-clock time ``at``."""
    epoch = int((at - dt.datetime(1970, 1, 1)).total_seconds()) - offset
    return rows.snapshot(dt=epoch, timezone=offset, source_file=file, weather=[{"id": 1, "main": main, "description": "", "icon": ""}],
                         main={**rows.snapshot()["main"], "temp": temp})


def _trips(spark, *pickups, **fields):
    made = [rows.trip(tpep_pickup_datetime=p, tpep_dropoff_datetime=p + dt.timedelta(minutes=9), **fields) for p in pickups]
    return clean_trips(rows.trips(spark, made))


def test_latest_observation_before_pickup(spark):
    base = dt.datetime(2025, 3, 1, 10)
    snaps = [_snapshot(base, "Clear"), _snapshot(base, "Snow", file="nyc/b"), _snapshot(base + dt.timedelta(minutes=30), temp=None, offset=0),
             _snapshot(base + dt.timedelta(hours=5)), {**_snapshot(base), "dt": None}, {**_snapshot(base), "timezone": None}]
    minutes = [-1, 0, 29.5, 30.01, 200, 300, 99999]
    trips = _trips(spark, *[base + dt.timedelta(minutes=m) for m in minutes])
    got = observed.trip_weather_at_pickup(trips, rows.snapshots(spark, snaps + snaps)).orderBy("tpep_pickup_datetime").collect()
    assert [r.weather_category for r in got] == [None, "Stormy", "Stormy", "Rainy", "Rainy", "Rainy", "Rainy"]
    assert [r.temperature for r in got] == [None, 5.0, 5.0, None, None, 5.0, 5.0]
    assert [r.weather_age_minutes for r in got] == [None, *map(pytest.approx, (0, 29.5, 0.01, 170, 0, 99699))]
    nothing = observed.trip_weather_at_pickup(trips, rows.snapshots(spark, [])).collect()
    assert len(nothing) == len(minutes) and all(r.observed_at_local is None for r in nothing)


def test_demand_lift_against_usual_hours(spark):
    base = dt.datetime(2025, 3, 1, 10)
    week = dt.timedelta(days=7)
    snaps = rows.snapshots(spark, [_snapshot(base, "Clear"), _snapshot(base + week), _snapshot(base + dt.timedelta(hours=1))])
    trips = _trips(spark, base, base, base, base + week, base + dt.timedelta(hours=2))
    got = {r.weather_category: tuple(r)[1:] for r in observed.weather_demand_lift(trips, snaps).collect()}
    assert got == {"Clear": (1, 3, 3.0, 2.0, 1.5), "Rainy": (2, 1, 0.5, 1.0, 0.5)}


def test_tip_regression_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2025, 3, 1)
    made, terms, tips = [], [], []
    for n in range(300):
        at = base + dt.timedelta(hours=n)
        distance, minutes, tip = round(rng.uniform(1, 20), 2), int(rng.integers(5, 60)), round(rng.uniform(0, 5), 2)
        made.append(rows.trip(tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=minutes), trip_distance=distance, tip_amount=tip))
        terms.append([1, distance, minutes, n % 17, n % 3 == 0, at.weekday() >= 5, at.hour >= 20 or at.hour < 6])
        tips.append(float(np.float32(tip / 10 * 100)))
    snaps = rows.snapshots(spark, [_snapshot(base + dt.timedelta(hours=n), "Rain" if n % 3 == 0 else "Clear", float(n % 17)) for n in range(300)])
    x, y = np.array(terms, float), np.array(tips)
    want, residual = np.linalg.lstsq(x, y, rcond=None)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual / (300 - 7))
    got = observed.tip_drivers(clean_trips(rows.trips(spark, made)), snaps).collect()
    assert [r.term for r in got] == observed.TIP_TERMS and {r.trips for r in got} == {300}
    np.testing.assert_allclose([r.coefficient for r in got], want, rtol=1e-8)
    np.testing.assert_allclose([r.std_error for r in got], errors, rtol=1e-8)
    few = observed.tip_drivers(clean_trips(rows.trips(spark, made[:7])), snaps).collect()
    assert len(few) == 7 and all(r.coefficient is None and r.trips == 7 for r in few)


def test_speed_limit_itself_is_no_outlier(spark):
    trips = clean_trips(rows.trips(spark, [rows.trip(trip_distance=d) for d in (10.0, 100 / 6, 17.0, 17.0)]))
    counts = speed_outlier_counts(trips, 100)
    got = trip_speed_outliers(trips, counts, 100).collect()
    assert [(r.trip_distance, r.period_trips, r.period_outliers) for r in got] == [(17.0, 4, 2)] * 2


def test_zone_profile_ties_and_unknown_zones(spark):
    pairs = [(1, 3), (1, 2), (1, None), (2, 2), (None, 9)]
    trips = clean_trips(rows.trips(spark, [rows.trip(PULocationID=a, DOLocationID=b, total_amount=None if a == 2 else 4.0) for a, b in pairs]))
    lookup = spark.createDataFrame([(1, "B", "one"), (2, "B", "two"), (7, None, None)], "location_id long, borough string, zone_name string")
    got = {r.location_id: tuple(r)[2:] for r in zone_profile(trips, lookup).collect()}
    assert got == {1: ("one", 3, 0, 12.0, 2, "two"), 2: ("two", 1, 2, 0.0, 2, "two"), 3: (None, 0, 1, 0.0, None, None),
                   7: (None, 0, 0, 0.0, None, None), 9: (None, 0, 1, 0.0, None, None)}
