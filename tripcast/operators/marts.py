"""The two aggregate marts built on enriched trips.

Both group by low-cardinality keys (hour x category, pickup zone), so the
map-side partial aggregate shrinks each task's output to a few hundred rows
before the shuffle; a hot pickup zone costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.session import work_dir

# High-value zone thresholds; each test is strict.
MIN_TRIPS = 10
MIN_SPENT = 300
MIN_TIP_PERCENTAGE = 15

SUMMARY_MEASURES = [
    ("avg_trip_distance", "trip_distance"),
    ("avg_trip_duration_minutes", "trip_duration_minutes"),
    ("avg_fare_amount", "fare_amount"),
    ("avg_tip_amount", "tip_amount"),
    ("avg_tip_percentage", "tip_percentage"),
    ("avg_total_amount", "total_amount"),
    ("avg_temperature", "temperature"),
    ("avg_humidity", "humidity"),
    ("avg_wind_speed", "wind_speed"),
]


def trip_summary_per_hour(enriched: DataFrame) -> DataFrame:
    """Trips and mean trip, money and weather measures per pickup hour and
    weather category (a NULL category is its own group). No outlier cut."""
    return enriched.groupBy("pickup_hour", "weather_category").agg(
        F.count(F.lit(1)).alias("total_trips"),
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in SUMMARY_MEASURES],
    )


def high_value_zones(
    trips: DataFrame,
    by: tuple[str, ...] = (),
    min_trips: int = MIN_TRIPS,
    min_spent: float = MIN_SPENT,
    min_tip_percentage: float = MIN_TIP_PERCENTAGE,
) -> DataFrame:
    """Pickup zones with more than ``min_trips`` trips, more than ``min_spent``
    spent and a mean tip percentage above ``min_tip_percentage``.

    ``by`` adds leading group columns, e.g. ``("source_period",)`` to follow
    zones month by month. A NULL zone is its own group.
    """
    keys = [*by, "pu_location_id"]
    zones = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_spent"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_ticket"),
    )
    return _of_high_value(zones, min_trips, min_spent, min_tip_percentage)


def _of_high_value(zones: DataFrame, min_trips: int, min_spent: float, min_tip_percentage: float) -> DataFrame:
    return zones.where(
        (F.col("total_trips") > min_trips)
        & (F.col("total_spent") > min_spent)
        & (F.col("avg_tip_percentage") > min_tip_percentage)
    )


def high_value_customers(enriched: DataFrame, **thresholds) -> DataFrame:
    """The high-value pickup zone mart (there are no customers in trip data;
    the mart's name is historical)."""
    return high_value_zones(enriched, **thresholds)


# Most zones whose measures are sent to every executor (a few numbers a row).
BROADCAST_ZONES = 100_000


def high_value_zone_trips(enriched: DataFrame, zones: DataFrame, broadcast_zones: int = BROADCAST_ZONES) -> DataFrame:
    """Enriched trips picked up in high-value zones, with their zone's measures.

    The zone table is computed and counted first. Up to ``broadcast_zones``
    rows it is broadcast, so no trip moves; beyond that Spark joins by a
    shuffle.
    """
    side = zones.select(
        "pu_location_id",
        F.col("total_trips").alias("zone_total_trips"),
        F.col("total_spent").alias("zone_total_spent"),
        F.col("avg_tip_percentage").alias("zone_avg_tip_percentage"),
    )
    spark = zones.sparkSession
    path = work_dir(spark, "high-value-zones")
    side.write.parquet(path)
    side = spark.read.schema(side.schema).parquet(path)
    if side.count() <= broadcast_zones:
        side = F.broadcast(side)
    return enriched.join(side, "pu_location_id").select(
        "pu_location_id",
        "pickup_hour",
        "tpep_pickup_datetime",
        "total_amount",
        "tip_percentage",
        "zone_total_trips",
        "zone_total_spent",
        "zone_avg_tip_percentage",
    )


# Trip measures whose sums and counts are kept, so that their means can be merged.
TOTALLED_MEASURES = ["trip_distance", "trip_duration_minutes", "fare_amount", "tip_amount", "tip_percentage", "total_amount"]


def trip_totals(fact: DataFrame) -> DataFrame:
    """Sums from which both marts can be put together again: trips, and sum and
    count of each measure, per source period, pickup hour, weekday and zone.

    A period has at most 168 slots for each zone, however many trips it holds.
    Weather plays no part, since trips of one slot all meet the same."""
    sums = [f(F.col(m)).alias(f"{name}_{m}") for m in TOTALLED_MEASURES for name, f in (("sum", F.sum), ("count", F.count))]
    return fact.groupBy("source_period", "pickup_hour", "pickup_day_of_week", "pu_location_id").agg(F.count("*").alias("trips"), *sums)


def _mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}"))


def summary_from_totals(totals: DataFrame, slots: DataFrame) -> DataFrame:
    """``trip_summary_per_hour`` of the trips behind ``totals``, with the weather of ``slots``."""
    slot_totals = totals.withColumn("weight", F.col("trips").cast("double"))
    weather = slots.select(F.col("pickup_hour").alias("_hour"), F.col("day_of_week").alias("_weekday"), "temperature", "humidity", "wind_speed", "weather_category")
    met = slot_totals.join(F.broadcast(weather), (F.col("pickup_hour") == F.col("_hour")) & (F.col("pickup_day_of_week") == F.col("_weekday")), "left")

    def mean(measure: str) -> Column:
        if measure in TOTALLED_MEASURES:
            return _mean(measure)
        return F.try_divide(F.sum(F.col("weight") * F.col(measure)), F.sum(F.when(F.col(measure).isNotNull(), F.col("weight"))))

    return met.groupBy("pickup_hour", "weather_category").agg(F.sum("trips").alias("total_trips"), *[mean(source).alias(name) for name, source in SUMMARY_MEASURES])


def high_value_zones_from_totals(
    totals: DataFrame, min_trips: int = MIN_TRIPS, min_spent: float = MIN_SPENT, min_tip_percentage: float = MIN_TIP_PERCENTAGE
) -> DataFrame:
    """``high_value_customers`` of the trips behind ``totals``."""
    zones = totals.groupBy("pu_location_id").agg(
        F.sum("trips").alias("total_trips"),
        F.sum("sum_total_amount").alias("total_spent"),
        _mean("tip_percentage").alias("avg_tip_percentage"),
        _mean("trip_distance").alias("avg_trip_distance"),
        _mean("total_amount").alias("avg_ticket"),
    )
    return _of_high_value(zones, min_trips, min_spent, min_tip_percentage)
