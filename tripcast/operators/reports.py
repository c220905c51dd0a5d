"""The analytical reports over trips, readings and marts.

Reports that count trips against raw readings (peak hours, weather impact)
describe a many-to-many join: every trip meets every reading of its slot.
They are computed by eager aggregation: trips are first reduced to per-slot
counts and sums, readings to per-slot (and category) counts and sums, the two
small tables are joined, and weighted sums give exactly the means the pair
join would. The pair join itself would grow as trips x readings per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.numbers import round_half_away
from tripcast.operators import marts

TIP_PCT_RANGE = (0, 100)


def order_report(df: DataFrame, *keys: Column) -> DataFrame:
    """Sort a report for display. Ascending keys put NULL last and
    descending keys put it first, as the reports have always been read.

    Only for reports whose size is bounded by their keys' domain (hours,
    categories, buckets, zones): the finished rows are gathered into one
    partition and sorted there, which avoids the sampling job of a global sort.
    The exchange keeps the aggregates below it parallel.
    """
    return df.repartition(1).sortWithinPartitions(*keys)


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_first()


def _weighted_mean(weight: Column, total: Column, count: Column) -> Column:
    """sum(weight * total) / sum(weight * count): the mean of the values
    behind per-group ``total``/``count`` when each group is repeated
    ``weight`` times."""
    return F.try_divide(F.sum(weight * total), F.sum(weight * count))


def tips_by_distance(fact: DataFrame) -> DataFrame:
    """Mean tip percentage and amount per distance bucket, over trips with a
    tip percentage between 0 and 100."""
    lo, hi = TIP_PCT_RANGE
    return (
        fact.where(F.col("tip_percentage").between(lo, hi))
        .groupBy("distance_bucket")
        .agg(
            round_half_away(F.avg("tip_percentage"), 2).alias("avg_tip_pct"),
            round_half_away(F.avg("tip_amount"), 2).alias("avg_tip_amount"),
            F.count(F.lit(1)).alias("nb_trips"),
        )
    )


def trips_by_hour(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("nb_trips"))


def peak_hour(by_hour: DataFrame) -> DataFrame:
    """The busiest hour; the earlier hour wins a tie."""
    return by_hour.orderBy(F.col("nb_trips").desc(), F.col("pickup_hour").asc()).limit(1)


def _trip_slot_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.col("pickup_hour").alias("slot_hour"), F.col("pickup_day_of_week").alias("slot_weekday")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_duration_minutes").alias("duration_sum"),
        F.count("trip_duration_minutes").alias("duration_count"),
        F.sum("tip_percentage").alias("tip_sum"),
        F.count("tip_percentage").alias("tip_count"),
    )


def _reading_slot_sums(readings: DataFrame, *extra_keys: str) -> DataFrame:
    return readings.groupBy(
        F.col("pickup_hour").alias("slot_hour"), F.col("day_of_week").alias("slot_weekday"), *extra_keys
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temperature").alias("temp_sum"),
        F.count("temperature").alias("temp_count"),
        F.sum("wind_speed").alias("wind_sum"),
        F.count("wind_speed").alias("wind_count"),
    )


def _slot_pairs(fact: DataFrame, readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Per slot (and extra reading keys): trip sums beside reading sums.
    Weekday numbers are compared as they are."""
    return _trip_slot_sums(fact).join(
        _reading_slot_sums(readings, *extra_keys), ["slot_hour", "slot_weekday"]
    )


def peak_hours_temperature(fact: DataFrame, readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hours with the most trip x reading pairs and their mean
    reading temperature over those pairs (1 decimal); ties go to the earlier
    hour."""
    per_hour = (
        _slot_pairs(fact, readings)
        .groupBy(F.col("slot_hour").alias("pickup_hour"))
        .agg(
            F.sum(F.col("trips") * F.col("readings")).alias("nb_trips"),
            _weighted_mean(F.col("trips"), F.col("temp_sum"), F.col("temp_count")).alias("avg_temp"),
        )
    )
    return (
        per_hour.orderBy(F.col("nb_trips").desc(), F.col("pickup_hour").asc())
        .limit(top)
        .select("pickup_hour", "nb_trips", round_half_away(F.col("avg_temp"), 1).alias("avg_temp_c"))
    )


def weather_impact(fact: DataFrame, readings: DataFrame) -> DataFrame:
    """Per reading category, over trip x reading pairs: pairs, and mean wind
    speed, trip duration and tip percentage (2 decimals, no range cut)."""
    pairs = _slot_pairs(fact, readings, "weather_category")
    trips, reads = F.col("trips"), F.col("readings")
    return pairs.groupBy("weather_category").agg(
        F.sum(trips * reads).alias("nb_trips"),
        round_half_away(_weighted_mean(trips, F.col("wind_sum"), F.col("wind_count")), 2).alias("avg_wind_speed"),
        round_half_away(_weighted_mean(reads, F.col("duration_sum"), F.col("duration_count")), 2).alias("avg_duration"),
        round_half_away(_weighted_mean(reads, F.col("tip_sum"), F.col("tip_count")), 2).alias("avg_tip_pct"),
    )


def weather_impact_per_trip(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """Weather impact counted once per trip: each trip meets its slot's
    summarised weather (one row per slot); trips without a slot are left out."""
    side = slots.select(
        F.col("pickup_hour").alias("slot_hour"),
        F.col("day_of_week").alias("slot_weekday"),
        "weather_category",
        "wind_speed",
    )
    joined = _trip_slot_sums(fact).join(F.broadcast(side), ["slot_hour", "slot_weekday"])
    trips = F.col("trips")
    wind = F.col("wind_speed")
    return joined.groupBy("weather_category").agg(
        F.sum(trips).alias("nb_trips"),
        round_half_away(
            F.try_divide(F.sum(trips * wind), F.sum(F.when(wind.isNotNull(), trips))), 2
        ).alias("avg_wind_speed"),
        round_half_away(F.try_divide(F.sum("duration_sum"), F.sum("duration_count")), 2).alias("avg_duration"),
        round_half_away(F.try_divide(F.sum("tip_sum"), F.sum("tip_count")), 2).alias("avg_tip_pct"),
    )


def behaviour_by_weather(summary: DataFrame) -> DataFrame:
    """Per known category of the hourly summary mart: trips, and plain means
    of the hourly means (each hour weighs the same). ``avg_fare`` is the mean
    total amount, as the report has always shown it."""
    return (
        summary.where(F.col("weather_category").isNotNull())
        .groupBy("weather_category")
        .agg(
            F.sum("total_trips").cast("bigint").alias("total_trips"),
            round_half_away(F.avg("avg_trip_duration_minutes"), 2).alias("avg_duration"),
            round_half_away(F.avg("avg_tip_percentage"), 2).alias("avg_tip_pct"),
            round_half_away(F.avg("avg_total_amount"), 2).alias("avg_fare"),
        )
    )


def behaviour_by_weather_weighted(enriched: DataFrame) -> DataFrame:
    """As ``behaviour_by_weather`` but every trip weighs the same."""
    return (
        enriched.where(F.col("weather_category").isNotNull())
        .groupBy("weather_category")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            round_half_away(F.avg("trip_duration_minutes"), 2).alias("avg_duration"),
            round_half_away(F.avg("tip_percentage"), 2).alias("avg_tip_pct"),
            round_half_away(F.avg("total_amount"), 2).alias("avg_fare"),
        )
    )


def high_value_zones_by_hour(enriched: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Per pickup hour: high-value zones with trips, and their mean tip
    percentage weighted by those trips.

    Trips are first reduced to (zone, hour) counts and sums. Without a
    ``zones`` table, each zone's mart measures are window totals over its
    (at most 24) rows of that aggregate, so the trips are scanned once and
    nothing is joined; with one, the aggregate is joined to it. Either way
    the distinct zone count becomes a plain count. Trips without a zone
    never match a zone.
    """
    zone_hours = enriched.where(F.col("pu_location_id").isNotNull()).groupBy("pu_location_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("spent"),
        F.sum("tip_percentage").alias("tip_sum"),
        F.count("tip_percentage").alias("tip_count"),
    )
    if zones is None:
        zone = Window.partitionBy("pu_location_id")
        joined = zone_hours.select(
            "pickup_hour",
            "trips",
            F.try_divide(F.sum("tip_sum").over(zone), F.sum("tip_count").over(zone)).alias("zone_tip"),
            F.sum("trips").over(zone).alias("total_trips"),
            F.sum("spent").over(zone).alias("total_spent"),
        ).where(
            (F.col("total_trips") > marts.MIN_TRIPS)
            & (F.col("total_spent") > marts.MIN_SPENT)
            & (F.col("zone_tip") > marts.MIN_TIP_PERCENTAGE)
        )
    else:
        side = zones.select("pu_location_id", F.col("avg_tip_percentage").alias("zone_tip"))
        joined = zone_hours.join(side, "pu_location_id")
    trips, tip = F.col("trips"), F.col("zone_tip")
    return joined.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("nb_zones_hv"),
        round_half_away(
            F.try_divide(F.sum(trips * tip), F.sum(F.when(tip.isNotNull(), trips))), 2
        ).alias("avg_tip_pct"),
    )


def tips_by_weather(enriched: DataFrame) -> DataFrame:
    """Per known weather category, over trips with a tip percentage between 0
    and 100: mean tip percentage, tip and total (2 decimals), and trips."""
    lo, hi = TIP_PCT_RANGE
    return (
        enriched.where(F.col("weather_category").isNotNull() & F.col("tip_percentage").between(lo, hi))
        .groupBy("weather_category")
        .agg(
            round_half_away(F.avg("tip_percentage"), 2).alias("avg_tip_pct"),
            round_half_away(F.avg("tip_amount"), 2).alias("avg_tip_amount"),
            round_half_away(F.avg("total_amount"), 2).alias("avg_total"),
            F.count(F.lit(1)).alias("nb_trips"),
        )
    )


def payment_mix_by_period(fact: DataFrame) -> DataFrame:
    """Per source period and payment label: trips, share of the period's
    trips, and revenue. The share window runs over the aggregate (periods x
    labels rows), not over trips."""
    per_label = fact.groupBy("source_period", "payment_label").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    period_total = F.sum("trips").over(Window.partitionBy("source_period"))
    return per_label.select(
        "source_period",
        "payment_label",
        "trips",
        (F.col("trips") / period_total).alias("share"),
        "revenue",
    )


def trips_by_period(fact: DataFrame) -> DataFrame:
    """Per source period (the file's month, not the pickup date): trips,
    revenue, mean duration and mean tip percentage."""
    return fact.groupBy("source_period").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.avg("tip_percentage").alias("avg_tip_pct"),
    )


def zone_hour_demand(fact: DataFrame) -> DataFrame:
    """Trips, spend and mean tip percentage per pickup zone and hour.

    One zone holds about a tenth of all trips; the partial aggregate folds
    its rows inside each task, so the shuffle carries at most one row per
    (zone, hour) per task and the hot zone never lands whole on one reducer.
    """
    return fact.groupBy("pu_location_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_spent"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


WET_CATEGORIES = ("Rainy", "Stormy")
DRY_CATEGORY = "Clear"


def zone_weather_sensitivity(enriched: DataFrame) -> DataFrame:
    """Per pickup zone: trips in clear and in wet (rainy or stormy) weather,
    the mean tip percentage of each, and the wet-minus-clear gap.

    Meant for trips enriched with the weather of their own hour and weekday.
    One aggregate by zone; the hot zone is folded map-side like any other.
    """
    cat = F.col("weather_category")
    wet, dry = cat.isin(*WET_CATEGORIES), cat == DRY_CATEGORY
    tip = F.col("tip_percentage")
    tip_dry = F.avg(F.when(dry, tip))
    tip_wet = F.avg(F.when(wet, tip))
    return (
        enriched.where(F.col("pu_location_id").isNotNull() & (wet | dry))
        .groupBy("pu_location_id")
        .agg(
            F.count(F.when(dry, 1)).alias("trips_clear"),
            F.count(F.when(wet, 1)).alias("trips_wet"),
            round_half_away(tip_dry, 2).alias("avg_tip_pct_clear"),
            round_half_away(tip_wet, 2).alias("avg_tip_pct_wet"),
            round_half_away(tip_wet - tip_dry, 2).alias("tip_pct_gap"),
        )
    )
