"""The trip fact build on hand-written rows, including both sides of every
validity bound."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import rows
from tripcast import schemas
from tripcast.operators import trips as ops

P = rows.BASE_PICKUP


def _fact(spark, raw_rows, legacy_rows=()):
    frames = [rows.trips(spark, raw_rows)]
    if legacy_rows:
        frames.append(rows.legacy_trips(spark, list(legacy_rows)))
    return ops.clean_trips(*frames)


def test_fact_schema_and_order(spark):
    fact = _fact(spark, [rows.trip()])
    assert fact.schema.fieldNames() == schemas.FACT_COLUMNS
    assert [f.dataType for f in fact.schema.fields] == [f.dataType for f in schemas.FACT_TRIPS.fields]


@pytest.mark.parametrize(
    "override",
    [
        {"tpep_pickup_datetime": None},
        {"tpep_dropoff_datetime": None},
        {"fare_amount": 0.0},
        {"fare_amount": -5.0},
        {"fare_amount": None},
        {"trip_distance": 0.0},
        {"trip_distance": -1.0},
        {"trip_distance": None},
    ],
)
def test_invalid_trips_are_dropped(spark, override):
    assert _fact(spark, [rows.trip(**override)]).count() == 0


def test_duration_bounds_are_strict(spark):
    seconds = [-60, 0, 1, 17_999, 18_000]
    raw = [rows.trip(tpep_dropoff_datetime=P + dt.timedelta(seconds=s), PULocationID=s) for s in seconds]
    kept = sorted(r.pu_location_id for r in _fact(spark, raw).collect())
    assert kept == [1, 17_999]


def test_duration_truncates_each_end_to_whole_seconds(spark):
    pickup = dt.datetime(2025, 1, 15, 0, 0, 0, 900_000)
    dropoff = dt.datetime(2025, 1, 15, 0, 0, 1, 100_000)
    (row,) = _fact(spark, [rows.trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff)]).collect()
    assert row.trip_duration_minutes == pytest.approx(1 / 60)


def test_distance_buckets(spark):
    raw = [rows.trip(trip_distance=d) for d in (2.0, 2.01, 5.0, 5.01)]
    got = {r.trip_distance: r.distance_bucket for r in _fact(spark, raw).collect()}
    assert got == {2.0: "0-2km", 2.01: "2-5km", 5.0: "2-5km", 5.01: ">5km"}


def test_payment_labels(spark):
    raw = [rows.trip(payment_type=p, PULocationID=i) for i, p in enumerate([0, 5, 7, None, 1, 6])]
    got = {r.pu_location_id: r.payment_label for r in _fact(spark, raw).collect()}
    assert got == {0: None, 1: "Unknown", 2: None, 3: None, 4: "Credit card", 5: "Voided trip"}


def test_tip_percentage_passes_through_float32(spark):
    raw = [rows.trip(tip_amount=1.0, fare_amount=3.0, PULocationID=1), rows.trip(tip_amount=None, PULocationID=2)]
    got = {r.pu_location_id: r.tip_percentage for r in _fact(spark, raw).collect()}
    assert got[1] == 33.33333206176758
    assert got[2] is None


def test_missing_fee_column_is_zero_but_null_fee_stays_null(spark):
    fact = _fact(spark, [rows.trip(cbd_congestion_fee=None, PULocationID=1)], [rows.trip(PULocationID=2)])
    got = {r.pu_location_id: r.cbd_congestion_fee for r in fact.collect()}
    assert got == {1: None, 2: 0.0}


def test_pickup_slot_counts_sunday_as_one(spark):
    sunday = dt.datetime(2025, 1, 12, 23, 30)
    saturday = dt.datetime(2025, 1, 18, 0, 5)
    raw = [
        rows.trip(tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=5), PULocationID=i)
        for i, t in enumerate([sunday, saturday])
    ]
    got = {r.pu_location_id: (r.pickup_hour, r.pickup_day_of_week) for r in _fact(spark, raw).collect()}
    assert got == {0: (23, 1), 1: (0, 7)}


def test_repeated_rows_are_kept(spark):
    assert _fact(spark, [rows.trip(), rows.trip(), rows.trip()]).count() == 3


def test_rejects_take_the_first_broken_rule(spark):
    raw = [
        rows.trip(tpep_pickup_datetime=None, fare_amount=-1.0, PULocationID=1),
        rows.trip(tpep_dropoff_datetime=None, PULocationID=2),
        rows.trip(fare_amount=None, trip_distance=0.0, PULocationID=3),
        rows.trip(trip_distance=None, PULocationID=4),
        rows.trip(tpep_dropoff_datetime=P, PULocationID=5),
        rows.trip(PULocationID=6),
    ]
    got = {r.PULocationID: (r.reason, r.duration_minutes) for r in ops.trip_rejects(rows.trips(spark, raw)).collect()}
    assert got == {
        1: ("missing_pickup", None),
        2: ("missing_dropoff", None),
        3: ("bad_fare", 10.0),
        4: ("bad_distance", 10.0),
        5: ("bad_duration", 0.0),
    }


def test_quality_counts_add_up(spark):
    raw = [
        rows.trip(),
        rows.trip(),
        rows.trip(fare_amount=0.0),
        rows.trip(tpep_pickup_datetime=None),
        rows.trip(tpep_pickup_datetime=dt.datetime(2024, 12, 31, 23, 0), tpep_dropoff_datetime=dt.datetime(2024, 12, 31, 23, 9)),
    ]
    (q,) = ops.trip_period_quality(rows.trips(spark, raw)).collect()
    assert q.source_period == "2025-01"
    assert (q.rows_read, q.rows_kept, q.duplicate_rows, q.outside_month) == (5, 3, 1, 1)
    assert (q.missing_time, q.bad_fare, q.bad_distance, q.bad_duration) == (1, 1, 0, 0)
    assert q.rows_kept + q.missing_time + q.bad_fare + q.bad_distance + q.bad_duration == q.rows_read


def test_rejects_and_fact_partition_the_raw_rows(spark, data_dir):
    from tripcast.sources.tables import read_trip_sources

    frames = read_trip_sources(spark, str(data_dir / "odd"))
    raw = sum(df.count() for df in frames)
    assert ops.clean_trips(*frames).count() + ops.trip_rejects(*frames).count() == raw


def test_quality_counts_exact_duplicates(spark):
    raw = rows.trips(
        spark,
        [rows.trip()] * 3
        + [rows.trip(tip_amount=None)] * 2
        + [rows.trip(PULocationID=i) for i in range(20)]
        + [rows.trip(source_period="2025-02")] * 2,
    )
    got = {r.source_period: (r.rows_read, r.duplicate_rows) for r in ops.trip_period_quality(raw).collect()}
    assert got == {"2025-01": (25, 2 + 1), "2025-02": (2, 1)}
