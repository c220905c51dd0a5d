"""Both weather transforms, the slot summaries and the weather reports on
hand-written snapshots."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests import rows
from tripcast.operators import slots as slot_ops
from tripcast.operators import weather as ops

UTC = dt.timezone.utc


def _one(df):
    (row,) = df.collect()
    return row


def test_sample_snapshot_both_variants(spark):
    snaps = rows.snapshots(spark, [rows.snapshot()])
    a = _one(ops.normalize_weather(snaps))
    assert (a.pickup_hour, a.day_of_week, a.weather_main, a.weather_category) == (17, 6, "Clouds", "Other")
    assert (a.humidity, a.wind_deg) == (50, 90)
    b = _one(ops.normalize_weather_strict(snaps))
    assert (b.pickup_hour, b.day_of_week, b.weather_category) == (17, 7, "Clear")
    assert b.temperature == float(np.float32(a.temperature))
    assert b.wind_speed == float(np.float32(a.wind_speed)) != a.wind_speed


@pytest.mark.parametrize("stamp", [None, "not-a-time", "2025-13-41T25:61:00+00:00", "", "2025-11-01"])
def test_event_time_falls_back_to_observation(spark, stamp):
    snaps = rows.snapshots(spark, [rows.snapshot(_ingested_at=stamp)])
    a = _one(ops.normalize_weather(snaps).selectExpr("unix_seconds(recorded_at) AS s", "pickup_hour"))
    assert a.s == int(dt.datetime(2025, 11, 1, 17, 0, tzinfo=UTC).timestamp())
    b = _one(ops.normalize_weather_strict(snaps))
    assert (b.recorded_at, b.pickup_hour, b.day_of_week) == (None, None, None)


def test_older_collector_stamp_is_second_choice(spark):
    snaps = rows.snapshots(spark, [rows.snapshot(_ingested_at=None, ingested_at="2025-11-01 18:00:05")])
    a = _one(ops.normalize_weather(snaps).selectExpr("unix_seconds(recorded_at) AS s", "pickup_hour"))
    assert a.s == int(dt.datetime(2025, 11, 1, 18, 0, 5, tzinfo=UTC).timestamp())
    assert a.pickup_hour == 18


@pytest.mark.parametrize(
    "stamp,hour,weekday",
    [
        ("2025-11-01T23:30:00-05:00", 4, 0),
        ("2025-11-01T23:30:00Z", 23, 6),
        ("2025-11-01T23:30:00.5+00:00", 23, 6),
    ],
)
def test_offsets_are_honoured(spark, stamp, hour, weekday):
    a = _one(ops.normalize_weather(rows.snapshots(spark, [rows.snapshot(_ingested_at=stamp)])))
    assert (a.pickup_hour, a.day_of_week) == (hour, weekday)


@pytest.mark.parametrize(
    "condition,lenient,strict",
    [
        ("rain", "Rainy", "Clear"),
        ("Rain", "Rainy", "Rainy"),
        ("Drizzle", "Rainy", "Rainy"),
        ("Snow", "Stormy", "Stormy"),
        ("thunderstorm", "Stormy", "Clear"),
        ("Clear", "Clear", "Clear"),
        ("Clear ", "Other", "Clear"),
        ("Mist", "Other", "Clear"),
    ],
)
def test_categories(spark, condition, lenient, strict):
    weather = [{"id": 1, "main": condition, "description": "x", "icon": "01d"}]
    snaps = rows.snapshots(spark, [rows.snapshot(weather=weather)])
    assert _one(ops.normalize_weather(snaps)).weather_category == lenient
    assert _one(ops.normalize_weather_strict(snaps)).weather_category == strict


@pytest.mark.parametrize("weather", [[], None])
def test_missing_conditions(spark, weather):
    snaps = rows.snapshots(spark, [rows.snapshot(weather=weather)])
    a = _one(ops.normalize_weather(snaps))
    assert (a.weather_main, a.weather_description, a.weather_category) == (None, None, "Other")
    assert _one(ops.normalize_weather_strict(snaps)).weather_category == "Clear"


def test_first_condition_wins(spark):
    weather = [
        {"id": 1, "main": "Clear", "description": "clear sky", "icon": "01d"},
        {"id": 2, "main": "Snow", "description": "snow", "icon": "13d"},
    ]
    a = _one(ops.normalize_weather(rows.snapshots(spark, [rows.snapshot(weather=weather)])))
    assert (a.weather_main, a.weather_category) == ("Clear", "Clear")


def test_missing_temperature_kept_by_one_variant_only(spark):
    main = dict(rows.snapshot()["main"], temp=None)
    snaps = rows.snapshots(spark, [rows.snapshot(main=main), rows.snapshot(main=None)])
    assert ops.normalize_weather(snaps).count() == 2
    assert ops.normalize_weather_strict(snaps).count() == 0


def test_slot_labels_are_independent_maxima(spark):
    snaps = rows.snapshots(
        spark,
        [
            rows.snapshot(weather=[{"id": 1, "main": "Clear", "description": "clear sky", "icon": ""}]),
            rows.snapshot(weather=[{"id": 2, "main": "Snow", "description": "blowing snow", "icon": ""}]),
        ],
    )
    s = _one(slot_ops.weather_slots(ops.normalize_weather(snaps)))
    assert (s.weather_main, s.weather_description, s.weather_category) == ("Snow", "clear sky", "Stormy")


def test_slot_means_skip_nulls_and_null_slot_is_kept(spark):
    main = rows.snapshot()["main"]
    snaps = rows.snapshots(
        spark,
        [
            rows.snapshot(main=dict(main, temp=10.0)),
            rows.snapshot(main=dict(main, temp=None)),
            rows.snapshot(main=dict(main, temp=20.0)),
            rows.snapshot(_ingested_at=None, dt=None),
        ],
    )
    got = {(r.pickup_hour, r.day_of_week): r.temperature for r in slot_ops.weather_slots(ops.normalize_weather(snaps)).collect()}
    assert got[(17, 6)] == pytest.approx(15.0)
    assert (None, None) in got


def test_local_time_slots_use_each_offset(spark):
    snaps = rows.snapshots(spark, [rows.snapshot(timezone=-14400), rows.snapshot(timezone=3600, _ingested_at="2025-11-01T23:30:00Z")])
    got = {(r.local_hour, r.local_weekday) for r in slot_ops.weather_slots_local_time(snaps).collect()}
    assert got == {(13, 7), (0, 1)}


def test_fill_weather_slots(spark):
    readings = rows.reading(
        spark,
        [
            {"pickup_hour": 5, "day_of_week": 2, "temperature": 3.0, "weather_category": "Clear"},
            {"pickup_hour": 6, "day_of_week": 2, "temperature": None, "weather_category": "Rainy"},
            {"pickup_hour": None, "day_of_week": None, "temperature": 1.0},
        ],
    )
    profile = spark.createDataFrame([(h, float(h)) for h in range(24) if h != 7], "hour_of_day int, temperature double")
    got = {(r.pickup_hour, r.day_of_week): r for r in slot_ops.fill_weather_slots(slot_ops.weather_slots(readings), profile).collect()}
    assert len(got) == 168
    assert (got[(5, 2)].temperature, got[(5, 2)].filled) == (3.0, False)
    assert (got[(6, 2)].temperature, got[(6, 2)].filled, got[(6, 2)].weather_category) == (6.0, True, "Rainy")
    assert (got[(7, 0)].temperature, got[(7, 0)].filled) == (None, False)
    assert (got[(8, 3)].temperature, got[(8, 3)].filled, got[(8, 3)].humidity) == (8.0, True, None)


def test_gap_hours(spark):
    base = dt.datetime(2026, 1, 1, 10, 15, tzinfo=UTC)
    readings = rows.reading(
        spark, [{"recorded_at": base + dt.timedelta(hours=h)} for h in (0, 1, 4)] + [{"recorded_at": None}]
    )
    got = sorted(r.hour_start for r in ops.weather_gap_hours(readings).selectExpr("unix_seconds(hour_start) AS hour_start").collect())
    start = int(dt.datetime(2026, 1, 1, 10, tzinfo=UTC).timestamp())
    assert got == [start + 7200, start + 10800]


def test_late_readings(spark):
    snaps = rows.snapshots(
        spark,
        [
            rows.snapshot(source_file="a", _ingested_at="2025-11-01T18:00:01Z"),
            rows.snapshot(source_file="b", _ingested_at="2025-11-01T18:00:00Z"),
            rows.snapshot(source_file="c", _ingested_at=None, ingested_at="2025-11-02 17:00:00"),
            rows.snapshot(source_file="d", _ingested_at=None),
        ],
    )
    got = {r.source_file: r.delay_minutes for r in ops.late_weather_readings(snaps).collect()}
    assert got == {"a": pytest.approx(60 + 1 / 60), "c": pytest.approx(1440.0)}


def test_snapshot_quality(spark):
    long_text = "x" * 101
    snaps = rows.snapshots(
        spark,
        [
            rows.snapshot(),
            rows.snapshot(),
            rows.snapshot(source_file="nyc/2025/11/01/weather_20251101_181001.json", main=None, _ingested_at="bad"),
            rows.snapshot(
                source_file="nyc/2025/11/01/weather_20251101_191001.json",
                weather=[{"id": 1, "main": "Clear", "description": long_text, "icon": ""}],
                _ingested_at=None,
            ),
            rows.snapshot(source_file="nyc/2025/11/02/weather_20251102_001001.json", weather=[]),
        ],
    )
    got = {r.landing_day: r for r in ops.weather_snapshot_quality(snaps).collect()}
    day = got[dt.date(2025, 11, 1)]
    assert (day.files, day.distinct_files, day.missing_temp, day.no_time, day.bad_time, day.no_condition, day.long_text) == (
        4,
        3,
        1,
        1,
        1,
        0,
        1,
    )
    assert got[dt.date(2025, 11, 2)].no_condition == 1


def test_local_time_slots_in_a_named_zone(spark):
    # 23:30 UTC is 19:30 in New York in May (UTC-4) and 18:30 in January (UTC-5).
    snaps = rows.snapshots(
        spark,
        [rows.snapshot(_ingested_at="2025-11-01T23:30:00Z"), rows.snapshot(_ingested_at="2026-01-10T23:30:00Z")],
    )
    got = {(r.local_hour, r.local_weekday) for r in slot_ops.weather_slots_local_time(snaps, zone="America/New_York").collect()}
    assert got == {(19, 7), (18, 7)}
