"""Enriched trips: every fact row with the weather of its pickup slot.

The weather side is a slot table (at most 169 rows by construction), so it
is broadcast and the fact table is never shuffled for the join; one output
row per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators.slots import SLOT_LABELS, SLOT_MEASURES

TRIP_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "distance_bucket",
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
    "tip_amount",
    "tip_percentage",
    "total_amount",
    "payment_label",
]
WEATHER_COLUMNS = SLOT_MEASURES + SLOT_LABELS
ENRICHED_COLUMNS = TRIP_COLUMNS + WEATHER_COLUMNS


def enrich_trips(
    fact: DataFrame,
    slots: DataFrame,
    hour_col: str = "pickup_hour",
    weekday_col: str = "day_of_week",
    weekday_shift: int = 0,
) -> DataFrame:
    """Left-join each trip to the slot row with the same hour and weekday.

    Weekday numbers are compared as they are after adding ``weekday_shift`` to
    the slot side: trips count Sunday as 1, so readings numbered from 0 need a
    shift of 1 to meet their own weekday. With no shift a trip meets the next
    weekday's weather and Saturday trips meet none, as the mart always has.
    The calendar date plays no part, and a NULL slot never matches.
    """
    side = slots.select(
        F.col(hour_col).alias("_slot_hour"),
        (F.col(weekday_col) + F.lit(weekday_shift)).alias("_slot_weekday"),
        *WEATHER_COLUMNS,
    )
    cond = (F.col("pickup_hour") == F.col("_slot_hour")) & (
        F.col("pickup_day_of_week") == F.col("_slot_weekday")
    )
    return fact.join(F.broadcast(side), cond, "left").select(*ENRICHED_COLUMNS)


def trip_enriched(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """The mart as it has always been built (slot weekdays 0 = Sunday)."""
    return enrich_trips(fact, slots)


def trip_enriched_aligned(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """Trips meet the weather of their own weekday (both sides 1 = Sunday)."""
    return enrich_trips(fact, slots, weekday_shift=1)


def trip_enriched_local_time(fact: DataFrame, local_slots: DataFrame) -> DataFrame:
    """Trips meet weather summarised by local wall-clock hour and weekday."""
    return enrich_trips(fact, local_slots, hour_col="local_hour", weekday_col="local_weekday")
