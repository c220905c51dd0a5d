"""Keys, landing, provider responses, conformance checks and the loads that
write the fact table, the weather dimension and the marts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest

from tests import rows
from tripcast import schemas
from tripcast.operators.conform import conform_fact_trips, conform_weather_rows, overlong_weather_rows
from tripcast.operators.trips import clean_trips
from tripcast.plans import facts, load_jobs
from tripcast.plans.marts import build_marts
from tripcast.sources import  sinks
from tripcast.sources.landing import month_manifest, pending_months

UTC = dt.timezone.utc


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_month_manifest_and_pending_months(spark):
    manifest = month_manifest(spark, "2025-11", "2026-02")
    got = [r.source_period for r in manifest.orderBy("source_period").collect()]
    assert got == ["2025-11", "2025-12", "2026-01", "2026-02"]
    first = manifest.orderBy("source_period").first()
    assert first.object_path == "yellow_taxi/2025/11/yellow_tripdata_2025-11.parquet"
    assert first.source_uri.endswith("/yellow_tripdata_2025-11.parquet")
    assert month_manifest(spark, "2026-02", "2025-11").count() == 0
    landed = spark.createDataFrame(
        [
            ("yellow_taxi/2025/12/yellow_tripdata_2025-12.parquet",),
            ("yellow_taxi/2026/01/YELLOW_TRIPDATA_2026-01.PARQUET",),
            ("yellow_taxi/2026/02/yellow_tripdata_2026-02.parquet ",),
        ],
        "object_key string",
    )
    pending = sorted(r.source_period for r in pending_months(manifest, landed).collect())
    assert pending == ["2025-11", "2026-01", "2026-02"]
    assert pending_months(manifest, landed, force=True).count() == 4


def test_ingest_counts_success_skipped_failed(spark):
    raw = [rows.trips(spark, [rows.trip(source_period="2025-01"), rows.trip(source_period="2025-01")])]
    landed = spark.createDataFrame([("yellow_taxi/2025/02/yellow_tripdata_2025-02.parquet",)], "object_key string")
    root = _tmp()
    with pytest.raises(facts.LoadError):
        facts.ingest_trip_files(spark, raw, landed, "2025-01", "2025-03", root)
    # The failed run landed January all the same; a fresh folder shows a first run's counts.
    again = facts.ingest_trip_files(spark, raw, landed, "2025-01", "2025-01", root)
    assert [r.status for r in again.status.collect()] == ["skipped"]
    root = _tmp()
    result = facts.ingest_trip_files(spark, raw, landed, "2025-01", "2025-03", root, fail_on_error=False)
    got = {r.source_period: (r.status, r.rows_landed) for r in result.status.collect()}
    assert got == {"2025-01": ("success", 2), "2025-02": ("skipped", 0), "2025-03": ("failed", 0)}
    assert spark.read.parquet(f"{root}/yellow_taxi/2025/01/yellow_tripdata_2025-01.parquet").count() == 2


def test_ingest_goes_on_after_a_failed_write(spark):
    raw = [rows.trips(spark, [rows.trip(source_period=p) for p in ("2025-01", "2025-02")])]
    none = spark.createDataFrame([], "object_key string")
    root = Path(_tmp())
    # A plain file stands where January's folder has to be.
    (root / "yellow_taxi/2025").mkdir(parents=True)
    (root / "yellow_taxi/2025/01").write_text("in the way")
    result = facts.ingest_trip_files(spark, raw, none, "2025-01", "2025-02", str(root), fail_on_error=False)
    assert {r.source_period: r.status for r in result.status.collect()} == {"2025-01": "failed", "2025-02": "success"}


def test_backfill_empties_a_period_without_valid_trips(spark):
    path = _tmp() + "/fact"
    periods = ("2025-01", "2025-02")
    facts.backfill_trips([rows.trips(spark, [rows.trip(source_period=p) for p in periods])], path)
    second = [rows.trip(source_period="2025-01"), rows.trip(source_period="2025-02", fare_amount=-1.0)]
    left = facts.backfill_trips([rows.trips(spark, second)], path)
    assert [r.source_period for r in left.collect()] == ["2025-01"]


def test_conform_fails_on_long_text_and_writes_nothing(spark):
    fact = clean_trips(rows.trips(spark, [rows.trip(store_and_fwd_flag="YES")]))
    target = _tmp() + "/fact"
    with pytest.raises(Exception, match="store_and_fwd_flag longer than 1"):
        conform_fact_trips(fact).write.parquet(target)
    from pyspark.sql.utils import AnalysisException

    with pytest.raises(AnalysisException):
        spark.read.parquet(target).count()
    readings = rows.reading(spark, [{"weather_description": "é" * 100, "ingested_at": None}])
    (ok,) = conform_weather_rows(readings).collect()
    assert ok.ingested_at is not None


def test_overlong_readings_are_set_aside(spark):
    texts = [("x" * 50, "é" * 100), ("x" * 51, "é" * 101), (None, " " * 101)]
    readings = rows.reading(spark, [{"weather_main": m, "weather_description": d} for m, d in texts])
    assert [r.weather_main for r in conform_weather_rows(readings).collect()] == ["x" * 50]
    aside = {r.weather_main: (r.weather_description, r.breached) for r in overlong_weather_rows(readings).collect()}
    assert aside == {"x" * 51: ("é" * 101, ["weather_main", "weather_description"]), None: (" " * 101, ["weather_description"])}


def test_period_load_replaces_only_its_period(spark):
    fact_path = _tmp() + "/fact"
    raw = [
        rows.trips(spark, [rows.trip(source_period="2025-01"), rows.trip(source_period="2025-02", PULocationID=7)]),
        rows.legacy_trips(spark, [rows.trip(source_period="2024-12")]),
    ]
    facts.backfill_trips(raw, fact_path)
    first = facts.load_trip_period(raw, "2025-02", fact_path).count()
    again = facts.load_trip_period(raw, "2025-02", fact_path)
    assert first == again.count() == 1
    assert facts.read_fact(spark, fact_path).groupBy("source_period").count().count() == 3
    assert facts.read_fact(spark, fact_path).count() == 3
    with pytest.raises(facts.LoadError):
        facts.load_trip_period(raw, "2030-01", fact_path)


def test_mart_build_counts_and_rerun(spark, data_dir):
    from tripcast.plans import inputs

    root = str(data_dir / "odd")
    fact, readings = inputs.fact(spark, root), inputs.readings(spark, root)
    mart_root = _tmp()
    first = {r.mart: r.row_count for r in build_marts(spark, fact, readings, mart_root).collect()}
    second = {r.mart: r.row_count for r in build_marts(spark, fact, readings, mart_root).collect()}
    assert first == second
    assert first["trip_enriched"] == fact.count()


def test_hourly_refresh_lands_and_loads_the_day(spark):
    at = dt.datetime(2025, 11, 1, 18, 10, 2, 500000, tzinfo=UTC)
    # Provider responses made up for the test: one landable, one rejected.
    body = json.dumps({"main": {"temp": 21.0, "humidity": 50}, "wind": {"speed": 2.0}, "dt": 1778349000,
                       "weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}]})
    responses = spark.createDataFrame(
        [(1, at, "nyc", "metric", 200, body), (2, at, "nyc", "metric", 429, "{}"),
         (3, at + dt.timedelta(hours=2), "nyc", "metric", 200, body)],
        "fetch_id bigint, requested_at timestamp, city string, units string, status_code int, body string",
    )
    snaps = rows.snapshots(spark, [rows.snapshot(), rows.snapshot(source_file="nyc/2025/10/31/weather_20251031_101001.json")])
    run = _tmp()

    def refresh():
        return load_jobs.refresh_weather_hour(
            spark, responses, snaps, "2025-11-01", 18, f"{run}/landing", f"{run}/quarantine", f"{run}/dim"
        ).collect()

    first = refresh()
    assert sorted(r.weather_category for r in first) == ["Other", "Rainy"]
    rainy = [r for r in first if r.weather_category == "Rainy"][0]
    assert (rainy.pickup_hour, rainy.temperature) == (18, 21.0)
    again = refresh()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    assert [r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["http_error"]


def test_landed_file_readers(spark):
    import os

    from tripcast.sources.tables import read_trip_month, read_weather_day, read_weather_hour

    root = _tmp()
    folder = f"{root}/nyc/2025/11/01"
    os.makedirs(folder)
    sample = {k: v for k, v in rows.snapshot().items() if k != "source_file"}
    for name, stamp in [("weather_20251101_171001.json", "2025-11-01T17:10:01Z"), ("weather_20251101_181002.json", "2025-11-01T18:10:02Z")]:
        with open(f"{folder}/{name}", "w") as out:
            json.dump(dict(sample, _ingested_at=stamp), out, indent=2)
    day = read_weather_day(spark, root, "2025-11-01", 18)
    assert sorted(r.source_file for r in day.collect()) == [
        "nyc/2025/11/01/weather_20251101_171001.json",
        "nyc/2025/11/01/weather_20251101_181002.json",
    ]
    hour = read_weather_hour(spark, root, "2025-11-01", 18).collect()
    assert [r._ingested_at for r in hour] == ["2025-11-01T18:10:02Z"]
    assert hour[0].main.temp == 10.0
    with pytest.raises(ValueError):
        read_weather_day(spark, root, "2025-11-01", 24)
    with pytest.raises(FileNotFoundError):
        read_weather_day(spark, root, "2025-11-02", 1)
    assert read_weather_day(spark, root, "2025-11-02", 1, missing_ok=True).count() == 0
    rows.trips(spark, [rows.trip(), rows.trip()]).write.parquet(f"{root}/yellow_taxi/2025/01/yellow_tripdata_2025-01.parquet")
    assert read_trip_month(spark, root, "2025-01").count() == 2


def test_monthly_refresh_lands_then_loads_and_stops_on_a_missing_month(spark):
    raw = [rows.trips(spark, [rows.trip(source_period="2025-03"), rows.trip(source_period="2025-03", PULocationID=9)])]
    listing = spark.createDataFrame([("yellow_taxi/2025/01/yellow_tripdata_2025-01.parquet",)], "object_key string")
    run = _tmp()
    first = facts.refresh_trip_month(spark, raw, listing, "2025-03", f"{run}/landing", f"{run}/fact").collect()
    assert len(first) == 2
    assert spark.read.parquet(f"{run}/landing/yellow_taxi/2025/03/yellow_tripdata_2025-03.parquet").count() == 2
    again = facts.refresh_trip_month(spark, raw, listing, "2025-03", f"{run}/landing", f"{run}/fact").collect()
    assert sorted(r.pu_location_id for r in again) == sorted(r.pu_location_id for r in first)
    with pytest.raises(facts.LoadError):
        facts.refresh_trip_month(spark, raw, listing, "2025-04", f"{run}/landing", f"{run}/fact")
    assert facts.read_fact(spark, f"{run}/fact").count() == 2


def test_period_reload_with_no_valid_trips_empties_the_period(spark):
    fact_path = _tmp() + "/fact"
    good = [rows.trips(spark, [rows.trip(source_period="2025-01"), rows.trip(source_period="2025-02")])]
    facts.backfill_trips(good, fact_path)
    # The January file is replaced by one whose only trip has no fare.
    bad = [rows.trips(spark, [rows.trip(source_period="2025-01", fare_amount=0.0), rows.trip(source_period="2025-02")])]
    assert facts.load_trip_period(bad, "2025-01", fact_path).count() == 0
    assert [r.source_period for r in facts.read_fact(spark, fact_path).collect()] == ["2025-02"]


def _tables(spark, trips=(), legacy=(), snapshots=(), **others) -> str:
    """A folder with the raw tables of a small made-up case."""
    root = _tmp()
    frames = {
        "trip_records": rows.trips(spark, list(trips)),
        "trip_records_legacy": rows.legacy_trips(spark, list(legacy)),
        "weather_snapshots": rows.snapshots(spark, list(snapshots)),
        **others,
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{root}/{name}.parquet")
    return root


def test_warehouse_grows_by_range_and_reruns_change_nothing(spark):
    trips = [rows.trip(source_period=p) for p in ("2025-01", "2025-02", "2025-02", "2025-03")]
    root, target = _tables(spark, trips, [rows.trip(source_period="2024-12")], [rows.snapshot()]), _tmp()

    def counts(**options):
        return {r.table_name: r.row_count for r in load_jobs.warehouse_refresh(spark, root, target=target, **options).collect()}

    first = counts(start="2025-01", end="2025-02")
    assert (first["fact_taxi_trips"], first["dim_weather"], first["trip_enriched"]) == (3, 1, 3)
    assert counts(start="2025-03", end="2025-03")["fact_taxi_trips"] == 4
    whole = counts()
    assert whole["fact_taxi_trips"] == whole["trip_enriched"] == 5
    assert counts() == whole == counts(force=True)
    # A month whose trips have become invalid is emptied only when forced.
    changed = _tables(spark, [rows.trip(source_period="2025-02", fare_amount=0.0)], snapshots=[rows.snapshot()])
    assert load_jobs.warehouse_refresh(spark, changed, target=target).first().row_count == 5
    assert load_jobs.warehouse_refresh(spark, changed, target=target, force=True).first().row_count == 3


def test_audit_counts_changed_copies(spark):
    old = [rows.trip(total_amount=t) for t in (1.0, 1.0, 1.0, 2.0, None)]
    new = [rows.trip(total_amount=t) for t in (1.0, 1.0, 3.0, None)]
    fact_path = _tmp() + "/fact"
    empty = rows.legacy_trips(spark, [])
    facts.backfill_trips([rows.trips(spark, old), empty], fact_path)
    root = _tables(spark, [*new, rows.trip(source_period="2025-02", fare_amount=0.0)])
    got = load_jobs.period_reload_audit(spark, root, fact_path).collect()
    assert sorted(map(tuple, got)) == [("2025-01", 5, 4, 2, 1), ("2025-02", 0, 0, 0, 0)]


def test_catch_up_lands_missed_hours_and_reloads_their_days(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2025, 11, day, hour, minute, tzinfo=UTC)

    runs = [("hourly_weather_refresh", at(1, 22), "success"), ("hourly_weather_refresh", at(1, 23), "failed"),
            ("hourly_weather_refresh", at(3, 1), "running"), ("mart_build", at(4, 5), "success")]
    runs = spark.createDataFrame([(n, j, t, t, None, s) for n, (j, t, s) in enumerate(runs)], schemas.REFRESH_RUN)
    # Provider responses made up for the test.
    body = json.dumps({"main": {"temp": 21.0}, "dt": 1762000000, "weather": [{"main": "Rain"}]})
    asked = [(at(1, 22, 59), 200), (at(1, 23, 1), 200), (at(1, 23, 1), 200), (at(3, 1, 59), 200), (at(3, 1, 5), 500), (at(3, 2), 200)]
    responses = spark.createDataFrame([(n, t, "x", "metric", s, body) for n, (t, s) in enumerate(asked)], schemas.WEATHER_PAYLOAD)
    files = [rows.snapshot(source_file=f"nyc/2025/11/{d:02d}/weather_202511{d:02d}_100000.json") for d in (1, 1, 3, 4)]
    root, target = _tables(spark, snapshots=files, refresh_runs=runs, weather_payloads=responses), _tmp()
    for _ in range(2):
        got = load_jobs.weather_refresh_catch_up(spark, root, target=target)
        days = {str(r.load_date): r["count"] for r in got.groupBy("load_date").count().collect()}
        assert days == {"2025-11-01": 4, "2025-11-03": 2}
    assert got.where("weather_category = 'Rainy'").count() == 3
    assert [r.reason for r in spark.read.parquet(f"{target}/payload_quarantine").collect()] == ["http_error"]
    early = load_jobs.weather_refresh_catch_up(spark, root, until=dt.datetime(2025, 11, 1, 22))
    assert early.count() == 0 and early.columns == got.columns


def test_partitioned_write_does_not_sort_the_rows(spark):
    path = _tmp()
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    sinks.replace_partitions(spark.range(60).selectExpr("id", "cast(id % 3 AS string) AS source_period"), path, "source_period")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0
    assert {(r.source_period, r["count"]) for r in spark.read.parquet(path).groupBy("source_period").count().collect()} == {(0, 20), (1, 20), (2, 20)}


def test_audit_moves_only_rows_of_changed_parts(spark):
    # The second row differs from its earlier self only in where the null stands.
    old = [(n, None, "2025-01") for n in range(500)]
    new = [*old[:7], (None, 7, "2025-01"), *old[8:], old[3]]
    before, after = (spark.createDataFrame(t, "a int, b int, source_period string") for t in (old, new))
    changes = facts._changed_rows(before, after, before.columns)
    assert {tuple(r) for r in changes.collect()} == {(7, None, "2025-01", 1, 0), (None, 7, "2025-01", 0, 1), (3, None, "2025-01", 1, 2)}
    assert facts._changed_rows(before, before.repartition(3), before.columns).count() == 0


@pytest.mark.parametrize("load", [load_jobs.trip_history_backfill, load_jobs.warehouse_refresh])
def test_loading_many_months_does_not_sort_the_trips(spark, load):
    months = [f"2025-{month:02d}" for month in range(1, 7)]
    root, target = _tables(spark, [rows.trip(source_period=p) for p in months * 3], snapshots=[rows.snapshot()]), _tmp()
    spark.conf.unset(sinks.OPEN_FILES_CONF)
    load(spark, root, target=target)
    assert int(spark.conf.get(sinks.OPEN_FILES_CONF)) >= len(months)
    held = facts.read_fact(spark, f"{target}/{load_jobs.FACT_TABLE}").groupBy("source_period").count()
    assert sorted(map(tuple, held.collect())) == [(p, 3) for p in months]
