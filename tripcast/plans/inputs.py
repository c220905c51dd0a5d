"""The derived inputs most jobs start from, built lazily from a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.enrich import trip_enriched
from tripcast.operators.marts import high_value_customers
from tripcast.operators.slots import weather_slots
from tripcast.operators.trips import clean_trips
from tripcast.operators.weather import normalize_weather
from tripcast.sources.tables import WEATHER_SNAPSHOTS, read_table, read_trip_sources


def fact(spark: SparkSession, root: str) -> DataFrame:
    """Trip fact rows of both raw formats."""
    return clean_trips(*read_trip_sources(spark, root))


def period_range(raw: list[DataFrame]) -> tuple[str, str]:
    """The earliest and the latest source period of both raw formats."""
    period = "source_period"
    return raw[0].select(period).union(raw[1].select(period)).agg(F.min(period), F.max(period)).first()


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEATHER_SNAPSHOTS)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Weather readings of every snapshot (the scheduled transform)."""
    return normalize_weather(snapshots(spark, root))


def slots(spark: SparkSession, root: str) -> DataFrame:
    return weather_slots(readings(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return trip_enriched(fact(spark, root), slots(spark, root))


def high_value(spark: SparkSession, root: str) -> DataFrame:
    return high_value_customers(enriched(spark, root))


# DuckDB SQL over the raw tables (registered as views under their names)
# stating what the inputs above hold; the job modules compose their own SQL
# from these.

CURRENT_RAW_TRIPS_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       TRY_CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, cbd_congestion_fee,
       source_period
FROM trip_records
"""

LEGACY_RAW_TRIPS_SQL = """
SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
       PULocationID, DOLocationID, TRY_CAST(payment_type AS INTEGER), fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       CAST(0.0 AS DOUBLE), source_period
FROM trip_records_legacy
"""

RAW_TRIPS_SQL = CURRENT_RAW_TRIPS_SQL + "UNION ALL" + LEGACY_RAW_TRIPS_SQL

TRIP_DURATION_SQL = (
    "((epoch_us(tpep_dropoff_datetime) // 1000000) - (epoch_us(tpep_pickup_datetime) // 1000000)) / 60"
)

def fact_trips_sql(raw_sql: str = RAW_TRIPS_SQL) -> str:
    """Fact rows (without the load time) over the raw rows of ``raw_sql``."""
    return f"""
WITH raw AS ({raw_sql}),
timed AS (
  SELECT *, {TRIP_DURATION_SQL} AS trip_duration_minutes FROM raw
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND fare_amount > 0 AND trip_distance > 0
)
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, cbd_congestion_fee, trip_duration_minutes,
       CASE WHEN trip_distance <= 2 THEN '0-2km' WHEN trip_distance <= 5 THEN '2-5km' ELSE '>5km' END
         AS distance_bucket,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_label,
       CAST(CAST(tip_amount / fare_amount * 100 AS FLOAT) AS DOUBLE) AS tip_percentage,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       source_period
FROM timed
WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 300
"""


FACT_TRIPS_SQL = fact_trips_sql()

ISO_DATETIME_SQL_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?"


def iso_instant_sql(col: str) -> str:
    """DuckDB expression parsing ISO-8601 text as an instant (see
    ``tripcast.functions.time.parse_iso_instant``)."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{ISO_DATETIME_SQL_PATTERN}') THEN TRY_CAST("
        f"CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN {t} ELSE {t} || 'Z' END"
        " AS TIMESTAMPTZ) END"
    )


def utc_text_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN TRY_CAST({t} || 'Z' AS TIMESTAMPTZ) END"
    )


SNAPSHOT_TIMES_SQL = f"""
SELECT *, {iso_instant_sql('_ingested_at')} AS c1, {utc_text_sql('ingested_at')} AS c2
FROM weather_snapshots
"""

def readings_sql(carry: str = "") -> str:
    """Readings of every snapshot; ``carry`` lists extra snapshot columns
    (with a leading comma) to keep."""
    return f"""
WITH stamped AS ({SNAPSHOT_TIMES_SQL}),
timed AS (SELECT *, coalesce(c1, c2, to_timestamp(dt)) AS rec FROM stamped)
SELECT rec AS recorded_at,
       struct_extract("main", 'temp') AS temperature,
       struct_extract("main", 'feels_like') AS feels_like,
       TRY_CAST(trunc(struct_extract("main", 'humidity')) AS INTEGER) AS humidity,
       struct_extract(wind, 'speed') AS wind_speed,
       TRY_CAST(trunc(struct_extract(wind, 'deg')) AS INTEGER) AS wind_deg,
       struct_extract(weather[1], 'main') AS weather_main,
       struct_extract(weather[1], 'description') AS weather_description,
       CASE lower(struct_extract(weather[1], 'main'))
         WHEN 'clear' THEN 'Clear' WHEN 'rain' THEN 'Rainy' WHEN 'drizzle' THEN 'Rainy'
         WHEN 'thunderstorm' THEN 'Stormy' WHEN 'snow' THEN 'Stormy' ELSE 'Other' END AS weather_category,
       CAST(hour(timezone('UTC', rec)) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(timezone('UTC', rec)) AS INTEGER) AS day_of_week,
       coalesce(c1, c2, rec) AS ingested_at {carry}
FROM timed
"""


READINGS_SQL = readings_sql()

SLOT_AGGREGATES_SQL = """
avg(temperature) AS temperature, avg(feels_like) AS feels_like,
avg(CAST(humidity AS DOUBLE)) AS humidity, avg(wind_speed) AS wind_speed,
max(weather_main) AS weather_main, max(weather_description) AS weather_description,
max(weather_category) AS weather_category
"""

WEATHER_SLOTS_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT pickup_hour, day_of_week, {SLOT_AGGREGATES_SQL}
FROM readings GROUP BY pickup_hour, day_of_week
"""

ENRICHED_TRIP_COLUMNS_SQL = """
f.tpep_pickup_datetime, f.tpep_dropoff_datetime, f.passenger_count, f.trip_distance,
f.distance_bucket, f.trip_duration_minutes, f.pickup_hour, f.pickup_day_of_week, f.pu_location_id,
f.do_location_id, f.fare_amount, f.tip_amount, f.tip_percentage, f.total_amount, f.payment_label,
s.temperature, s.feels_like, s.humidity, s.wind_speed, s.weather_main, s.weather_description,
s.weather_category
"""


def enriched_sql(weekday_shift: int = 0, fact_sql: str = FACT_TRIPS_SQL) -> str:
    """Enriched trips joined to slots whose weekday is shifted by ``weekday_shift``."""
    return f"""
WITH fact AS ({fact_sql}), slots AS ({WEATHER_SLOTS_SQL})
SELECT {ENRICHED_TRIP_COLUMNS_SQL}
FROM fact f LEFT JOIN slots s
  ON f.pickup_hour = s.pickup_hour AND f.pickup_day_of_week = s.day_of_week + {weekday_shift}
"""


TRIP_ENRICHED_SQL = enriched_sql(0)


def with_inputs(body: str, **ctes: str) -> str:
    """``WITH name AS (sql), ... body``."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def round_sql(expr: str, digits: int) -> str:
    """DuckDB rounding half away from zero after fixing 10 decimals."""
    return f"CAST(round(TRY_CAST({expr} AS DECIMAL(38, 10)), {digits}) AS DOUBLE)"
