"""Declared schemas of the raw inputs and of the stored tables.

Declaring the raw schemas saves a footer or inference pass per read, is
required for streaming reads, and turns an absent JSON field into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]


def _raw_trip_schema(count_type: T.DataType, airport_fee: str, with_cbd: bool) -> T.StructType:
    fields = [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", count_type),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", count_type),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
    ]
    fields += [T.StructField(name, T.DoubleType()) for name in _MONEY_COLUMNS]
    fields.append(T.StructField(airport_fee, T.DoubleType()))
    if with_cbd:
        fields.append(T.StructField("cbd_congestion_fee", T.DoubleType()))
    fields.append(T.StructField("source_period", T.StringType()))
    return T.StructType(fields)


# Monthly trip files in the current layout.
RAW_TRIPS = _raw_trip_schema(T.LongType(), "Airport_fee", with_cbd=True)
# Older monthly files: counts as doubles, lower-case airport fee, no CBD fee.
RAW_TRIPS_LEGACY = _raw_trip_schema(T.DoubleType(), "airport_fee", with_cbd=False)

FACT_TRIPS = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in _MONEY_COLUMNS]
    + [
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("distance_bucket", T.StringType()),
        T.StructField("payment_label", T.StringType()),
        T.StructField("tip_percentage", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day_of_week", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_period", T.StringType()),
    ]
)

# Longest text, in characters, each fact and dimension column may hold.
FACT_TEXT_LIMITS = {"store_and_fwd_flag": 1, "distance_bucket": 10, "payment_label": 50}
WEATHER_TEXT_LIMITS = {"weather_main": 50, "weather_description": 100, "weather_category": 20}

WEATHER_CONDITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

# One landed weather file: the provider's response plus the collector's stamps.
WEATHER_SNAPSHOT = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField("weather", T.ArrayType(WEATHER_CONDITION)),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField(name, T.DoubleType())
                    for name in ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "sea_level", "grnd_level"]
                ]
            ),
        ),
        T.StructField("visibility", T.LongType()),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.DoubleType())])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("type", T.LongType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.LongType()),
        T.StructField("_ingested_at", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("_city", T.StringType()),
    ]
)

# The snapshot table: one row per landed file, named by its object path.
WEATHER_SNAPSHOT_TABLE = T.StructType(
    [T.StructField("source_file", T.StringType())] + list(WEATHER_SNAPSHOT.fields)
)

WEATHER_READING = T.StructType(
    [
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_deg", T.IntegerType()),
        T.StructField("weather_main", T.StringType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("weather_category", T.StringType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

WEATHER_PAYLOAD = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LANDED_OBJECT = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
    ]
)

TEMPERATURE_PROFILE = T.StructType(
    [T.StructField("hour_of_day", T.IntegerType()), T.StructField("temperature", T.DoubleType())]
)

ZONE = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
    ]
)

REFRESH_RUN = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("scheduled_for", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_TRIPS.fields]
READING_COLUMNS = [f.name for f in WEATHER_READING.fields]
