"""Taxi zones by name: where trips start, end and mostly go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_profile(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row for each zone of the ``lookup`` or of a trip, NULL being none.

    Trips are first reduced to one row for each pair of zones. Each pair then
    counts for both its ends, and the commonest destination is the greatest of
    a zone's pairs, the lowest id among equals.
    """
    start, end = F.col("pu_location_id").cast("bigint"), F.col("do_location_id").cast("bigint")
    routes = fact.groupBy(start.alias("start"), end.alias("end")).agg(F.count("*").alias("n"), F.sum("total_amount").alias("spent"))
    none = F.lit(0).cast("bigint")
    ends = F.array(
        F.struct(F.col("start").alias("location_id"), F.col("n").alias("pickups"), none.alias("dropoffs"), F.col("spent"), F.col("end").alias("to")),
        F.struct(F.col("end").alias("location_id"), none.alias("pickups"), F.col("n").alias("dropoffs"), F.lit(None).cast("double").alias("spent"), F.lit(None).cast("bigint").alias("to")),
    )
    rank = F.when(F.col("to").isNotNull(), F.struct("pickups", -F.col("to")))
    zones = routes.select(F.inline(ends)).where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.sum("pickups").alias("pickups"),
        F.sum("dropoffs").alias("dropoffs"),
        F.sum("spent").alias("revenue"),
        F.max_by("to", rank).alias("top_destination_id"),
    )
    names = lookup.select(F.col("location_id").alias("top_destination_id"), F.col("zone_name").alias("top_destination_name"))
    return lookup.join(zones, "location_id", "full").join(names, "top_destination_id", "left").select(
        "location_id",
        "borough",
        "zone_name",
        *[F.coalesce(c, none).alias(c) for c in ("pickups", "dropoffs")],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "top_destination_id",
        "top_destination_name",
    )


def zone_flow_balance(fact: DataFrame) -> DataFrame:
    """Per zone and hour of day: trips that end there, trips that start there,
    and how many more end than start. Where many more end, empty cars gather.

    Each trip counts for both its ends, each in its own hour; an end without a
    zone is left out. Both ends are summed within a task before any shuffle.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    ends = F.array(
        F.struct(F.col("do_location_id").alias("location_id"), F.hour("tpep_dropoff_datetime").alias("hour_of_day"), one.alias("ended"), none.alias("started")),
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_hour").alias("hour_of_day"), none.alias("ended"), one.alias("started")),
    )
    return fact.select(F.inline(ends)).where(F.col("location_id").isNotNull()).groupBy("location_id", "hour_of_day").agg(
        F.sum("ended").alias("arrivals"),
        F.sum("started").alias("departures"),
        F.sum(F.col("ended") - F.col("started")).alias("balance"),
    )
