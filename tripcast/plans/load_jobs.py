"""Scheduled loads and entry points, run against a table root.

A scheduler names the period, day or hour to load and a lasting ``target``
folder, where a later run meets what earlier ones stored. Without them a load
takes the latest period, day or hour that the tables hold, and a fresh folder
under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.plans import dimension, facts, inputs
from tripcast.plans.inputs import FACT_TRIPS_SQL, TRIP_ENRICHED_SQL, with_inputs
from tripcast.plans.marts import build_marts
from tripcast.plans.weather_jobs import HIGH_VALUE_CUSTOMERS_SQL, TRIP_SUMMARY_PER_HOUR_SQL
from tripcast.session import work_dir
from tripcast.sources import payloads
from tripcast.sources.landing import month_manifest
from tripcast.sources.landing import pending_months as pending
from tripcast.sources.tables import LANDED_OBJECTS, REFRESH_RUNS, WEATHER_PAYLOADS, read_table, read_trip_sources

DIMENSION_TABLE = "dim_weather"
FACT_TABLE = "fact_taxi_trips"

# The months that a scheduled ingest looks for unless told otherwise.
FIRST_MONTH = "2025-01"
LAST_MONTH = "2026-02"


def _period_range(spark: SparkSession, root: str) -> tuple[str, str]:
    frames = [df.select("source_period") for df in read_trip_sources(spark, root)]
    both = frames[0].unionByName(frames[1])
    row = both.agg(F.min("source_period"), F.max("source_period")).first()
    return row[0], row[1]


SNAPSHOT_NAME = r"/weather_(\d{8})_(\d{2})\d{4}\.json$"


def _latest_snapshot_hour(spark: SparkSession, root: str) -> tuple[str, int]:
    """Day and hour of the most recently named snapshot file (names that do
    not follow the landing pattern are ignored)."""
    stamp = F.regexp_extract("source_file", SNAPSHOT_NAME, 1)
    hour = F.regexp_extract("source_file", SNAPSHOT_NAME, 2)
    latest = (
        inputs.snapshots(spark, root)
        .where(stamp != "")
        .agg(F.max(F.concat(stamp, hour)))
        .first()[0]
    )
    if latest is None:
        raise dimension.LoadError("no snapshot file follows the landing pattern")
    return f"{latest[0:4]}-{latest[4:6]}-{latest[6:8]}", int(latest[8:10])


def pending_months(
    spark: SparkSession, root: str, start: str = FIRST_MONTH, end: str = LAST_MONTH, force: bool = False
) -> DataFrame:
    """Months from ``start`` to ``end`` whose file is not yet in the bucket; all of them with ``force``."""
    return pending(month_manifest(spark, start, end), read_table(spark, root, LANDED_OBJECTS), force)


def trip_file_ingest(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str | None = None,
    force: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Land the pending monthly files from ``start`` to ``end`` (the trips' own range if
    not given) and report each month's status."""
    if not (start and end):
        first, last = _period_range(spark, root)
        start, end = start or first, end or last
    landing = f"{target or work_dir(spark, 'trip-file-ingest')}/landing"
    listing = read_table(spark, root, LANDED_OBJECTS)
    return facts.ingest_trip_files(spark, read_trip_sources(spark, root), listing, start, end, landing, force).status


def monthly_trip_load(spark: SparkSession, root: str, period: str | None = None, target: str | None = None) -> DataFrame:
    """Load one source period into the fact table and return its rows."""
    period = period or _period_range(spark, root)[1]
    target = target or work_dir(spark, "monthly-trip-load")
    return facts.load_trip_period(read_trip_sources(spark, root), period, f"{target}/fact_taxi_trips")


def trip_history_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every period of both raw layouts into the fact table and return it."""
    target = target or work_dir(spark, "trip-history-backfill")
    return facts.backfill_trips(read_trip_sources(spark, root), f"{target}/fact_taxi_trips")


def monthly_trip_refresh(spark: SparkSession, root: str, period: str | None = None, target: str | None = None) -> DataFrame:
    """Land the file of one month if it is missing and load the month. Without a ``period``
    it is the latest month missing from the bucket, or the latest month when none is missing."""
    if not period:
        first, last = _period_range(spark, root)
        period = pending_months(spark, root, first, last).agg(F.max("source_period")).first()[0] or last
    target = target or work_dir(spark, "monthly-trip-refresh")
    return facts.refresh_trip_month(
        spark,
        read_trip_sources(spark, root),
        read_table(spark, root, LANDED_OBJECTS),
        period,
        f"{target}/landing",
        f"{target}/fact_taxi_trips",
    )


def _snapshot_hour(spark: SparkSession, root: str, day: str | None, hour: int | None) -> tuple[str, int]:
    if day is None or hour is None:
        latest_day, latest_hour = _latest_snapshot_hour(spark, root)
        return day or latest_day, latest_hour if hour is None else hour
    return day, hour


def weather_day_load(
    spark: SparkSession, root: str, day: str | None = None, hour: int | None = None, target: str | None = None
) -> DataFrame:
    """Load one collection day's snapshots into the dimension and return that day's rows."""
    day, hour = _snapshot_hour(spark, root, day, hour)
    target = target or work_dir(spark, "weather-day-load")
    return dimension.load_weather_day(inputs.snapshots(spark, root), day, hour, f"{target}/dim_weather")


def weather_hour_load(
    spark: SparkSession, root: str, day: str | None = None, hour: int | None = None, target: str | None = None
) -> DataFrame:
    """Append one collection hour's strict readings to the dimension and return them."""
    day, hour = _snapshot_hour(spark, root, day, hour)
    target = target or work_dir(spark, "weather-hour-load")
    return dimension.load_weather_hour(inputs.snapshots(spark, root), day, hour, f"{target}/dim_weather")


def weather_dimension_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace the weather dimension with readings of every snapshot, published atomically."""
    run = work_dir(spark, "weather-dimension")
    return dimension.replace_weather_dimension(spark, inputs.snapshots(spark, root), DIMENSION_TABLE, run)


def latest_weather(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently keyed readings of a freshly replaced dimension."""
    return dimension.latest_weather(weather_dimension_replace(spark, root))


def refresh_weather_hour(
    spark: SparkSession,
    responses: DataFrame,
    snapshots: DataFrame,
    day: str,
    hour: int,
    landing_root: str,
    quarantine_path: str,
    dimension_path: str,
) -> DataFrame:
    """Hourly entry point: land the responses requested in ``hour`` of
    ``day`` (UTC) as snapshot files, quarantine the rest, then reload that
    day's snapshots, already landed and new, into the dimension."""
    dimension.check_hour(hour)
    hour_start = F.to_timestamp(F.lit(f"{day}T{hour:02d}:00:00Z"))
    in_hour = responses.where(
        (F.col("requested_at") >= hour_start) & (F.col("requested_at") < hour_start + F.expr("interval 1 hour"))
    )
    landed = _land(in_hour, landing_root, quarantine_path)
    day_snapshots = dimension.snapshots_of_day(snapshots.select(*landed.columns).unionByName(landed), day)
    loaded = dimension.load_weather_day(day_snapshots, day, hour, dimension_path)
    return loaded.select(*schemas.READING_COLUMNS)


def _land(responses: DataFrame, landing_root: str, quarantine_path: str) -> DataFrame:
    """Land or quarantine the responses not handled before, and return all
    that were ever landed there as snapshots, from the log of landed responses."""
    log = payloads.land_responses(responses, landing_root, f"{landing_root.rstrip('/')}-log", quarantine_path)
    parsed = log.select(F.col("object_path").alias("source_file"), F.from_json("payload", schemas.WEATHER_SNAPSHOT).alias("s"))
    return parsed.select("source_file", "s.*")


def hourly_weather_refresh(
    spark: SparkSession, root: str, day: str | None = None, hour: int | None = None, target: str | None = None
) -> DataFrame:
    """Refresh one hour, that of the latest landable provider response if none is named."""
    responses = read_table(spark, root, WEATHER_PAYLOADS)
    if day is None or hour is None:
        landable = payloads.classify_payloads(responses).where(F.col("reason").isNull())
        latest = landable.agg(F.max("requested_at").alias("t")).select(payloads.object_path(F.col("t"))).first()[0]
        if latest is None:
            raise dimension.LoadError("no landable weather responses")
        name = latest.rsplit("weather_", 1)[1]
        day = day or f"{name[0:4]}-{name[4:6]}-{name[6:8]}"
        hour = int(name[9:11]) if hour is None else hour
    target = target or work_dir(spark, "hourly-weather-refresh")
    return refresh_weather_hour(
        spark,
        responses,
        inputs.snapshots(spark, root),
        day,
        hour,
        f"{target}/landing",
        f"{target}/payload_quarantine",
        f"{target}/dim_weather",
    )


REFRESH_JOB = "hourly_weather_refresh"


def _missed_hours(runs: DataFrame, until: dt.datetime | None) -> tuple[int, int] | None:
    """First and last hour (since 1970, UTC) without a successful refresh
    since the latest successful one, or None if none was missed."""
    hour = F.floor(F.unix_seconds("scheduled_for") / 3600)
    own = runs.where(F.col("job") == REFRESH_JOB)
    first, last, done = own.agg(F.min(hour), F.max(hour), F.max(F.when(F.col("status") == "success", hour))).first()
    if until is not None:
        last = int((until if until.tzinfo else until.replace(tzinfo=dt.timezone.utc)).timestamp() // 3600)
    begin = first if done is None else done + 1
    return None if begin is None or begin > last else (begin, last)


def weather_refresh_catch_up(
    spark: SparkSession, root: str, until: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """Make up all hourly refreshes missed up to ``until`` (UTC), the latest
    scheduled one if not given: land the hours' responses and load each day
    concerned whole. Returns the days' readings.

    Missed hours follow one another, so all are landed in one pass and all
    days loaded in one write, however long the outage was.
    """
    target = target or work_dir(spark, "weather-refresh-catch-up")
    missed = _missed_hours(read_table(spark, root, REFRESH_RUNS), until)
    columns = [F.to_date(dimension.PARTITION).alias("load_date"), *schemas.READING_COLUMNS]
    if missed is None:
        return spark.createDataFrame([], dimension.DIMENSION_SCHEMA).select(*columns)
    requested = F.floor(F.unix_seconds("requested_at") / 3600)
    responses = read_table(spark, root, WEATHER_PAYLOADS).where(requested.between(*missed))
    landed = _land(responses, f"{target}/landing", f"{target}/payload_quarantine")
    snapshots = inputs.snapshots(spark, root).select(*landed.columns).unionByName(landed)
    days = [dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc).date().isoformat() for hour in missed]
    return dimension.load_weather_days(snapshots, *days, f"{target}/dim_weather").select(*columns)


def period_reload_audit(spark: SparkSession, root: str, fact_path: str | None = None) -> DataFrame:
    """Load every period again and count the rows that changed; without a
    ``fact_path`` the fact table is loaded first."""
    run = work_dir(spark, "period-reload-audit")
    raw = read_trip_sources(spark, root)
    if fact_path is None:
        fact_path = f"{run}/fact_taxi_trips"
        facts.backfill_trips(raw, fact_path)
    return facts.audit_reload(raw, fact_path, f"{run}/audit")


def warehouse_refresh(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str | None = None,
    force: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Bring a whole warehouse up to date and return the row count of every table.

    Loads the months from ``start`` to ``end`` that the ``target`` folder does
    not hold yet (all of them with ``force``), replaces the weather dimension
    and rebuilds the marts from all months held.
    """
    target = target or work_dir(spark, "warehouse")
    first, last = (start, end) if start and end else _period_range(spark, root)
    fact = facts.load_missing_periods(
        read_trip_sources(spark, root), start or first, end or last, f"{target}/{FACT_TABLE}", force
    )
    weather = dimension.replace_weather_dimension(spark, inputs.snapshots(spark, root), DIMENSION_TABLE, target)
    own = spark.createDataFrame([(FACT_TABLE, fact.count()), (DIMENSION_TABLE, weather.count())], "table_name string, row_count bigint")
    return own.union(build_marts(spark, fact, weather, f"{target}/mart"))


def mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three marts from the trip fact and the readings; return their row counts."""
    run = work_dir(spark, "mart-build")
    return build_marts(spark, inputs.fact(spark, root), inputs.readings(spark, root), f"{run}/mart")


# DuckDB SQL over the raw tables stating what the jobs above return.

def _manifest_sql(first: str, last: str) -> str:
    """The monthly files between two months given as SQL text expressions."""
    return f"""
WITH months AS (
  SELECT unnest(generate_series(CAST({first} || '-01' AS DATE), CAST({last} || '-01' AS DATE), INTERVAL 1 MONTH)) AS month
)
SELECT strftime(month, '%Y-%m') AS source_period,
       'yellow_tripdata_' || strftime(month, '%Y-%m') || '.parquet' AS file_name,
       'https://d37ci6vzurychx.cloudfront.net/trip-data/yellow_tripdata_' || strftime(month, '%Y-%m') || '.parquet'
         AS source_uri,
       'yellow_taxi/' || strftime(month, '%Y/%m') || '/yellow_tripdata_' || strftime(month, '%Y-%m') || '.parquet'
         AS object_path
FROM months
"""


PERIODS_SQL = "(SELECT source_period FROM trip_records UNION ALL SELECT source_period FROM trip_records_legacy)"

PENDING_MONTHS_SQL = with_inputs(
    "SELECT * FROM manifest WHERE object_path NOT IN (SELECT object_key FROM landed_objects)",
    manifest=_manifest_sql(f"'{FIRST_MONTH}'", f"'{LAST_MONTH}'"),
)

TRIP_FILE_INGEST_SQL = with_inputs(
    """
SELECT m.source_period, m.object_path,
       CASE WHEN m.object_path IN (SELECT object_key FROM landed_objects) THEN 'skipped'
            WHEN coalesce(a.n, 0) > 0 THEN 'success' ELSE 'failed' END AS status,
       CAST(CASE WHEN m.object_path IN (SELECT object_key FROM landed_objects) THEN 0
                 ELSE coalesce(a.n, 0) END AS BIGINT) AS rows_landed
FROM manifest m LEFT JOIN available a ON m.source_period = a.source_period
""",
    manifest=_manifest_sql(f"(SELECT min(source_period) FROM {PERIODS_SQL})", f"(SELECT max(source_period) FROM {PERIODS_SQL})"),
    available="""SELECT source_period, count(*) AS n FROM (
                   SELECT source_period FROM trip_records UNION ALL SELECT source_period FROM trip_records_legacy)
                 GROUP BY source_period""",
)

MART_BUILD_SQL = with_inputs(
    """
SELECT 'trip_enriched' AS mart, count(*) AS row_count FROM enriched
UNION ALL SELECT 'trip_summary_per_hour', count(*) FROM summary
UNION ALL SELECT 'high_value_customers', count(*) FROM zones
""",
    enriched=TRIP_ENRICHED_SQL,
    summary=TRIP_SUMMARY_PER_HOUR_SQL,
    zones=HIGH_VALUE_CUSTOMERS_SQL,
)

WAREHOUSE_REFRESH_SQL = with_inputs(
    """
SELECT 'fact_taxi_trips' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_weather', count(*) FROM weather_snapshots
UNION ALL SELECT * FROM marts
""",
    fact=FACT_TRIPS_SQL,
    marts=MART_BUILD_SQL,
)

PERIOD_RELOAD_AUDIT_SQL = with_inputs(
    """
SELECT p.source_period, count(f.source_period) AS rows_before, count(f.source_period) AS rows_after,
       CAST(0 AS BIGINT) AS rows_removed, CAST(0 AS BIGINT) AS rows_added
FROM (SELECT DISTINCT source_period FROM raw) p LEFT JOIN fact f ON f.source_period = p.source_period GROUP BY 1
""",
    raw=PERIODS_SQL[1:-1],
    fact=FACT_TRIPS_SQL,
)
