"""Hour-and-weekday slots: the grain at which trips meet weather.

A slot is (hour of day, weekday); there are 24 x 7 = 168. Anything grouped
by slot has at most 169 rows (one more for a NULL slot), whatever the size of
the input, which is what makes broadcasting slot tables safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import time as tt
from tripcast.operators.weather import normalize_weather

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

SLOT_MEASURES = ["temperature", "feels_like", "humidity", "wind_speed"]
SLOT_LABELS = ["weather_main", "weather_description", "weather_category"]


def _slot_aggregates():
    """Means of non-NULL measures, and each label's greatest value in code
    point order, chosen independently (so 'Stormy' > 'Rainy' > 'Other' >
    'Clear', and the three labels may come from different readings)."""
    return [F.avg(F.col(c).cast("double")).alias(c) for c in SLOT_MEASURES] + [
        F.max(c).alias(c) for c in SLOT_LABELS
    ]


def weather_slots(readings: DataFrame) -> DataFrame:
    """One row per (pickup_hour, day_of_week) of the readings, NULL slot
    included; weekdays keep the readings' numbering."""
    return readings.groupBy("pickup_hour", "day_of_week").agg(*_slot_aggregates())


def weather_slots_local_time(snapshots: DataFrame, zone: str | None = None) -> DataFrame:
    """Slots of local wall-clock hour and weekday (1 = Sunday), to match
    zone-less trip times. Local time uses each snapshot's own UTC offset, or
    the named ``zone`` (e.g. 'America/New_York', daylight saving included)
    when one is given."""
    readings = normalize_weather(snapshots, carry=("timezone",))
    if zone is None:
        local = tt.wall_clock(F.col("recorded_at"), F.col("timezone"))
    else:
        local = F.convert_timezone(F.lit("UTC"), F.lit(zone), tt.wall_clock(F.col("recorded_at")))
    return (
        readings.withColumn("local_time", local)
        .groupBy(F.hour("local_time").alias("local_hour"), F.dayofweek("local_time").alias("local_weekday"))
        .agg(*_slot_aggregates())
    )


def slot_grid(spark, first_weekday: int, weekday_name: str) -> DataFrame:
    """All 168 (pickup_hour, weekday) pairs, weekdays numbered from ``first_weekday``."""
    return spark.range(HOURS_PER_DAY * DAYS_PER_WEEK).select(
        (F.col("id") / DAYS_PER_WEEK).cast("int").alias("pickup_hour"),
        ((F.col("id") % DAYS_PER_WEEK) + first_weekday).cast("int").alias(weekday_name),
    )


def fill_weather_slots(slots: DataFrame, profile: DataFrame) -> DataFrame:
    """Every slot (weekday 0 = Sunday) with weather: the slot's readings where
    present, and the hourly profile's temperature where the slot has none.

    ``filled`` marks the slots whose temperature came from the profile.
    Both joins are against tables of at most 169 and 24 rows.
    """
    spark = slots.sparkSession
    grid = slot_grid(spark, 0, "day_of_week")
    known = slots.where(F.col("pickup_hour").isNotNull() & F.col("day_of_week").isNotNull())
    prof = profile.select(
        F.col("hour_of_day").alias("pickup_hour"), F.col("temperature").alias("profile_temperature")
    )
    joined = grid.join(F.broadcast(known), ["pickup_hour", "day_of_week"], "left").join(
        F.broadcast(prof), "pickup_hour", "left"
    )
    filled = F.col("temperature").isNull() & F.col("profile_temperature").isNotNull()
    return joined.select(
        "pickup_hour",
        "day_of_week",
        F.coalesce("temperature", "profile_temperature").alias("temperature"),
        "feels_like",
        "humidity",
        "wind_speed",
        *SLOT_LABELS,
        filled.alias("filled"),
    )


def trips_by_slot(fact: DataFrame) -> DataFrame:
    """Counts and sums of trips per (pickup_hour, pickup_day_of_week).

    This is the small side of every trip-weather join: reducing trips to at
    most 169 rows before joining keeps the many-to-many join from growing
    with the fact table (eager aggregation).
    """
    return fact.groupBy("pickup_hour", "pickup_day_of_week").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_duration_minutes").alias("duration_sum"),
        F.sum("tip_percentage").alias("tip_percentage_sum"),
        F.count("tip_percentage").alias("tip_percentage_count"),
        F.sum("total_amount").alias("total_amount_sum"),
    )


def trip_reading_pairs_by_slot(fact: DataFrame, readings: DataFrame) -> DataFrame:
    """Size of the many-to-many trip x reading join per slot, computed from
    per-slot counts instead of by joining (weekday numbers compared as they are)."""
    trips = fact.groupBy(
        F.col("pickup_hour"), F.col("pickup_day_of_week").alias("day_of_week")
    ).agg(F.count(F.lit(1)).alias("trips"))
    reads = readings.groupBy("pickup_hour", "day_of_week").agg(F.count(F.lit(1)).alias("readings"))
    return trips.join(reads, ["pickup_hour", "day_of_week"]).select(
        "pickup_hour",
        "day_of_week",
        "trips",
        "readings",
        (F.col("trips") * F.col("readings")).alias("pairs"),
    )


def weather_slot_coverage(fact: DataFrame, readings: DataFrame) -> DataFrame:
    """For all 168 slots (weekday 1 = Sunday): readings falling in the slot by
    their UTC time, those with a temperature, and trips."""
    spark = fact.sparkSession
    grid = slot_grid(spark, 1, "weekday")
    reads = (
        readings.where(F.col("recorded_at").isNotNull())
        .groupBy(
            tt.utc_hour(F.col("recorded_at")).alias("pickup_hour"),
            tt.utc_weekday(F.col("recorded_at"), sunday=1).alias("weekday"),
        )
        .agg(F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("readings_with_temp"))
    )
    trips = fact.groupBy(
        F.col("pickup_hour"), F.col("pickup_day_of_week").alias("weekday")
    ).agg(F.count(F.lit(1)).alias("trips"))
    keys = ["pickup_hour", "weekday"]
    return (
        grid.join(reads, keys, "left")
        .join(trips, keys, "left")
        .select(
            *keys,
            F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
            F.coalesce("readings_with_temp", F.lit(0)).cast("bigint").alias("readings_with_temp"),
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        )
    )
