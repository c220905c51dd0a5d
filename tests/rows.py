"""Builders of small raw tables for tests: every field defaults to an
ordinary value and a test overrides only what it is about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripcast import schemas

BASE_PICKUP = dt.datetime(2025, 1, 15, 10, 0, 0)


def trip(**overrides) -> dict:
    """One raw trip in the current layout: a 10-minute, 3-mile card trip,
    made up for the test."""
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": BASE_PICKUP,
        "tpep_dropoff_datetime": BASE_PICKUP + dt.timedelta(minutes=10),
        "passenger_count": 1,
        "trip_distance": 3.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 100,
        "DOLocationID": 200,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.0,
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
        "cbd_congestion_fee": 0.75,
        "source_period": "2025-01",
    }
    row.update(overrides)
    return row


def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = schemas.RAW_TRIPS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.RAW_TRIPS)


def legacy_trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = schemas.RAW_TRIPS_LEGACY.fieldNames()
    converted = []
    for r in rows:
        r = dict(r)
        r["airport_fee"] = r.pop("Airport_fee", None)
        for name in ("passenger_count", "RatecodeID"):
            if r.get(name) is not None:
                r[name] = float(r[name])
        converted.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(converted, schemas.RAW_TRIPS_LEGACY)


def snapshot(**overrides) -> dict:
    """One landed weather snapshot of an invented town; every value is made up for the test."""
    row = {
        "source_file": "nyc/2025/11/01/weather_20251101_170500.json",
        "coord": {"lon": 10.0, "lat": 50.0},
        "weather": [{"id": 1, "main": "Clouds", "description": "a few clouds", "icon": "x1"}],
        "base": "test",
        "main": {
            "temp": 10.0,
            "feels_like": 9.0,
            "temp_min": 8.0,
            "temp_max": 12.0,
            "pressure": 1000.0,
            "humidity": 50.5,
            "sea_level": 1000.0,
            "grnd_level": 990.0,
        },
        "visibility": 5000,
        "wind": {"speed": 2.3, "deg": 90.5},
        "clouds": {"all": 40},
        "dt": int(dt.datetime(2025, 11, 1, 17, 0, tzinfo=dt.timezone.utc).timestamp()),
        "sys": {"type": 1, "id": 7, "country": "XX", "sunrise": 1762149600, "sunset": 1762185600},
        "timezone": 3600,
        "id": 42,
        "name": "Riverton",
        "cod": 200,
        "_ingested_at": "2025-11-01T17:05:00.250000+00:00",
        "ingested_at": None,
        "_city": "riverton",
    }
    row.update(overrides)
    return row


def snapshots(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = schemas.WEATHER_SNAPSHOT_TABLE.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.WEATHER_SNAPSHOT_TABLE)


def reading(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Readings in the dimension's columns; unspecified fields are NULL."""
    names = schemas.WEATHER_READING.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.WEATHER_READING)
