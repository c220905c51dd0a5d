"""Two streams, in any order and with stops, end with the rows of one batch."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import rows
from tripcast import schemas
from tripcast.operators.observed import local_observations, trip_weather_at_pickup, with_last_observation
from tripcast.operators.trips import clean_trips
from tripcast.streaming import trip_weather
from tripcast.streaming.streams import run_until_idle, trip_file_stream

DAY = dt.datetime(2025, 3, 1)


def _snapshot(hours: float, file: str, temp: float | None) -> dict:
    """Made up for the test, observed so many hours after the first day began."""
    made = rows.snapshot(dt=int((DAY - dt.datetime(1970, 1, 1)).total_seconds() + 3600 * hours), timezone=0, source_file=file)
    return {**made, "main": {**made["main"], "temp": temp}}


def _trip(hours: float, **fields) -> dict:
    start = DAY + dt.timedelta(hours=hours)
    return rows.trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9), **fields)


TRIPS = [
    [_trip(h) for h in (-30, 1, 1, 2.5, 26, 27, 60)] + [_trip(3, fare_amount=0.0)],
    [_trip(h, PULocationID=5) for h in (2, 26, 100)],
    [_trip(h, PULocationID=6) for h in (0.5, 59)],
]
WEATHER = [
    [_snapshot(1, "f1", 1.0), _snapshot(26.5, "f2", 2.0)],
    [_snapshot(2, "f3", 3.0), _snapshot(1, "f0", 9.0), _snapshot(1, "f1", 1.0)],
    [_snapshot(1, "f9", None), _snapshot(-40, "f4", 4.0), _snapshot(58, "f5", 5.0)],
]


def _sorted(df) -> list:
    return sorted((tuple(row) for row in df.collect()), key=str)


# What arrives before each stop: numbers of trip files and of snapshot files.
@pytest.mark.parametrize("order", [[((0,), (0,)), ((1,), (1,)), ((2,), (2,))], [((0, 1), ()), ((), (2, 1)), ((), ()), ((2,), (0,))], [((), (0, 1, 2)), ((0, 1, 2), ())]])
def test_late_snapshots_correct_written_trips(spark, tmp_path, order):
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for folder in ("trips", "weather"):
        (tmp_path / folder).mkdir()
    landed_trips, landed_weather = [], []
    for new_trips, new_weather in order:
        for n in new_trips:
            rows.trips(spark, TRIPS[n]).write.parquet(str(tmp_path / "trips" / str(n)))
            landed_trips += TRIPS[n]
        for n in new_weather:
            rows.snapshots(spark, WEATHER[n]).write.parquet(str(tmp_path / "weather" / str(n)))
            landed_weather += WEATHER[n]
        snapshots = spark.readStream.schema(schemas.WEATHER_SNAPSHOT_TABLE).parquet(str(tmp_path / "weather/*"))
        run_until_idle(trip_weather.start_trip_weather(trip_file_stream(spark, str(tmp_path / "trips/*")), snapshots, root, checkpoint))
        want = trip_weather_at_pickup(clean_trips(rows.trips(spark, landed_trips)), rows.snapshots(spark, landed_weather))
        got = trip_weather.read_trip_weather(spark, root)
        assert got.columns == want.columns and _sorted(got) == _sorted(want)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    for n in (0, 1, 1, 2, 2):
        trip_weather._handle(rows.trips(spark, TRIPS[n]), rows.snapshots(spark, WEATHER[n]), root, n)
    want = trip_weather_at_pickup(clean_trips(rows.trips(spark, sum(TRIPS, []))), rows.snapshots(spark, sum(WEATHER, [])))
    assert _sorted(trip_weather.read_trip_weather(spark, root)) == _sorted(want)


def test_weather_by_shuffle_gives_the_same_rows(spark):
    fact, observations = clean_trips(rows.trips(spark, sum(TRIPS, []))), local_observations(rows.snapshots(spark, sum(WEATHER, [])))
    assert _sorted(with_last_observation(fact, observations, broadcast_limit=1)) == _sorted(with_last_observation(fact, observations))
