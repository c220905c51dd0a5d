"""Streams over small landed files: a restart from the checkpoint neither
loses nor repeats rows, late files are kept, and the final result equals
the batch job over the same files."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests import rows
from tripcast import schemas
from tripcast.operators.reports import trips_by_hour
from tripcast.operators.slots import weather_slots
from tripcast.operators.trips import clean_trips
from tripcast.operators.weather import normalize_weather
from tripcast.streaming import streams


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _snapshot_drops(spark):
    main = rows.snapshot()["main"]
    early = [rows.snapshot(_ingested_at=f"2025-11-01T{h:02d}:10:00Z", main=dict(main, temp=float(h))) for h in range(6)]
    # A file observed days earlier that lands last, and one without a time.
    late = [
        rows.snapshot(_ingested_at=None, dt=1778000000, main=dict(main, temp=-3.0)),
        rows.snapshot(_ingested_at="2025-11-01T02:55:00Z", weather=[]),
    ]
    return rows.snapshots(spark, early).drop("source_file"), rows.snapshots(spark, late).drop("source_file")


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_weather_stream_restarts_without_loss_or_repeats(spark):
    run = _tmp()
    early, late = _snapshot_drops(spark)
    early.write.json(f"{run}/landing/a")
    sink, checkpoint = f"{run}/readings", f"{run}/checkpoint"

    def start():
        return streams.start_weather_load(streams.snapshot_stream(spark, f"{run}/landing/*", max_files=1), sink, checkpoint)

    streams.run_until_idle(start())
    streams.run_until_idle(start())
    assert spark.read.parquet(sink).count() == 6
    late.write.json(f"{run}/landing/b")
    streams.run_until_idle(start())
    batch = normalize_weather(spark.read.schema(schemas.WEATHER_SNAPSHOT).json(f"{run}/landing/*"))
    streamed = spark.read.schema(schemas.WEATHER_READING).parquet(sink)
    assert _sorted(streamed) == _sorted(batch)


def test_running_weather_slots_equal_the_batch_summary(spark):
    run = _tmp()
    early, late = _snapshot_drops(spark)
    early.write.json(f"{run}/landing/a")

    def start():
        return streams.start_weather_slots(streams.snapshot_stream(spark, f"{run}/landing/*"), "slots_now", run, f"{run}/checkpoint")

    streams.run_until_idle(start())
    first = spark.table("slots_now")
    late.write.json(f"{run}/landing/b")
    streams.run_until_idle(start())
    batch = weather_slots(normalize_weather(spark.read.schema(schemas.WEATHER_SNAPSHOT).json(f"{run}/landing/*")))
    assert _sorted(spark.table("slots_now")) == _sorted(batch)
    # Who reads the earlier result while the next is written still gets all of it.
    assert first.count() == 6


def test_trip_streams(spark):
    run = _tmp()
    base = rows.BASE_PICKUP
    first = [rows.trip(tpep_pickup_datetime=base.replace(hour=h), tpep_dropoff_datetime=base.replace(hour=h, minute=20)) for h in (1, 2, 2)]
    second = [rows.trip(source_period="2025-02"), rows.trip(fare_amount=0.0), rows.trip()]
    rows.trips(spark, first).write.parquet(f"{run}/landing/a")
    fact_sink = f"{run}/fact"

    def start_all():
        source = f"{run}/landing/*"
        streams.run_until_idle(streams.start_trip_load(streams.trip_file_stream(spark, source), fact_sink, f"{run}/ck1"))
        streams.run_until_idle(streams.start_trips_by_hour(streams.trip_file_stream(spark, source), "trips_now", run, f"{run}/ck2"))

    start_all()
    rows.trips(spark, second).write.parquet(f"{run}/landing/b")
    start_all()
    start_all()
    raw = spark.read.schema(schemas.RAW_TRIPS).parquet(f"{run}/landing/*")
    batch = clean_trips(raw)
    streamed = spark.read.schema(schemas.FACT_TRIPS).parquet(fact_sink)
    assert _sorted(streamed.drop("ingested_at")) == _sorted(batch.drop("ingested_at"))
    assert _sorted(spark.table("trips_now")) == _sorted(trips_by_hour(batch))
    assert {r.source_period for r in streamed.select("source_period").distinct().collect()} == {"2025-01", "2025-02"}


def test_stream_enrichment_uses_a_fixed_slot_table(spark):
    run = _tmp()
    rows.trips(spark, [rows.trip(), rows.trip(tpep_pickup_datetime=rows.BASE_PICKUP.replace(hour=3), tpep_dropoff_datetime=rows.BASE_PICKUP.replace(hour=3, minute=5))]).write.parquet(f"{run}/landing/a")
    slots = rows.reading(spark, [{"pickup_hour": 10, "day_of_week": 4, "weather_category": "Rainy"}])
    slot_table = weather_slots(slots)
    sink = f"{run}/enriched"
    query = streams.start_trip_enrichment(streams.trip_file_stream(spark, f"{run}/landing/*"), slot_table, sink, f"{run}/ck")
    streams.run_until_idle(query)
    got = sorted((r.pickup_hour, r.weather_category) for r in spark.read.parquet(sink).collect())
    assert got == [(3, None), (10, "Rainy")]


def test_payload_stream_lands_each_fetch_once(spark):
    run = _tmp()
    at = dt.datetime(2026, 2, 28, 12, 10, 0, tzinfo=dt.timezone.utc)
    # Provider responses made up for the test.
    schema = "fetch_id bigint, requested_at timestamp, city string, units string, status_code int, body string"
    spark.createDataFrame([(1, at, "nyc", "metric", 200, '{"a": 1}'), (2, at, "nyc", "metric", 500, "{}")], schema).write.parquet(
        f"{run}/responses/a"
    )

    def start():
        return streams.start_payload_landing(
            streams.response_stream(spark, f"{run}/responses/*"),
            f"{run}/objects",
            f"{run}/landed",
            f"{run}/quarantine",
            f"{run}/ck",
        )

    streams.run_until_idle(start())
    spark.createDataFrame([(3, at + dt.timedelta(seconds=5), "nyc", "metric", 200, '{"b": 2}')], schema).write.parquet(f"{run}/responses/b")
    streams.run_until_idle(start())
    streams.run_until_idle(start())
    landed = spark.read.parquet(f"{run}/landed")
    assert sorted(r.fetch_id for r in landed.collect()) == [1, 3]
    assert [r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["http_error"]
    objects = spark.read.text(f"{run}/objects/nyc/2026/02/28/*.json")
    assert objects.count() == 2
    assert objects.where(F.col("value").contains('"b":2')).count() == 1


def test_trip_load_keeps_months_open_side_by_side(spark, tmp_path):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    rows.trips(spark, [rows.trip(source_period=m) for m in ("2025-02", "2025-01", "2025-02")]).write.parquet(f"{tmp_path}/landing/drop")
    source = streams.trip_file_stream(spark, f"{tmp_path}/landing/*")
    streams.run_until_idle(streams.start_trip_load(source, f"{tmp_path}/fact", f"{tmp_path}/checkpoint"))
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert spark.read.parquet(f"{tmp_path}/fact").count() == 3
