"""Weather by calendar time: what was last observed before a trip began.

Trips carry wall-clock times, so a snapshot's observation time is moved by its
own UTC offset first. Observations meet trips through one row for each calendar
hour. It holds the hour's own observations and the last one before, so a trip
finds its weather in the row of its hour. There are at most 8,784 such rows a
year, and an hour has no more than 3,600 different observation seconds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import time as tt
from tripcast.operators.weather import normalize_weather
from tripcast.session import work_dir

MEASURES = ["temperature", "humidity", "wind_speed", "weather_category"]
TRIP_COLUMNS = [
    "source_period",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "trip_duration_minutes",
    "tip_percentage",
    "total_amount",
]
# Most observations that are sent to every executor: over a century of hourly ones.
BROADCAST_OBSERVATIONS = 1_000_000


def _hour(wall_clock: Column) -> Column:
    """Whole hours since 1970 of a wall-clock time."""
    return F.floor(F.unix_timestamp(wall_clock) / 3600)


def timed_readings(snapshots: DataFrame) -> DataFrame:
    """``observed_at_local``, ``source_file`` and the measures of every snapshot
    that has an observation time and a UTC offset."""
    timed = snapshots.where(F.col("dt").isNotNull() & F.col("timezone").isNotNull())
    readings = normalize_weather(timed, carry=("source_file", "dt", "timezone"))
    local = tt.wall_clock(F.timestamp_seconds("dt"), F.col("timezone"))
    return readings.select(local.alias("observed_at_local"), "source_file", *MEASURES)


def one_per_time(readings: DataFrame) -> DataFrame:
    """One reading for each local observation time: of several snapshots the
    one with the greatest ``source_file`` counts."""
    last = F.max_by(F.struct(*MEASURES), "source_file").alias("reading")
    return readings.groupBy("observed_at_local").agg(last).select("observed_at_local", "reading.*")


def local_observations(snapshots: DataFrame) -> DataFrame:
    """The reading of each local observation time."""
    return one_per_time(timed_readings(snapshots))


def _hourly(observations: DataFrame) -> DataFrame:
    """``hour`` and ``seen`` for each calendar hour from the first observation
    to the last: the last observation before the hour and all within it, latest
    first. The window runs over one row for each hour with an observation."""
    one = F.struct("observed_at_local", *MEASURES)
    own = observations.groupBy(_hour(F.col("observed_at_local")).alias("hour")).agg(
        F.sort_array(F.collect_list(one), asc=False).alias("own")
    )
    order = Window.orderBy("hour")
    latest = F.array(F.col("own")[0])
    carried = own.select(
        "hour",
        F.concat("own", F.coalesce(F.lag(latest).over(order), F.slice("own", 1, 0))).alias("seen"),
        latest.alias("latest"),
        F.coalesce(F.lead("hour").over(order), F.col("hour") + 1).alias("next_hour"),
    )
    every = carried.select("seen", "latest", F.posexplode(F.sequence("hour", F.col("next_hour") - 1)).alias("gap", "hour"))
    return every.select("hour", F.when(F.col("gap") == 0, F.col("seen")).otherwise(F.col("latest")).alias("seen"))


def trip_weather_at_pickup(fact: DataFrame, snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every trip with the weather last observed before its pickup, however
    old, and its age in minutes. Trips before the first observation have no
    weather. ``carry`` names further trip columns to keep."""
    return with_last_observation(fact, local_observations(snapshots), carry)


def with_last_observation(
    fact: DataFrame, observations: DataFrame, carry: tuple[str, ...] = (), broadcast_limit: int = BROADCAST_OBSERVATIONS
) -> DataFrame:
    """``trip_weather_at_pickup`` for ``observations`` with one row a time.

    The hour table is stored first. While it holds at most ``broadcast_limit``
    observations it is broadcast and no trip moves; beyond that trips and hours
    meet by a shuffle.
    """
    spark = fact.sparkSession
    path = work_dir(spark, "hourly-observations")
    _hourly(observations).write.parquet(path)
    hours = spark.read.parquet(path)
    count, last_hour = hours.agg(F.coalesce(F.sum(F.size("seen")), F.lit(0)), F.max("hour")).first()
    if count <= broadcast_limit:
        hours = F.broadcast(hours)
    pickup = F.col("tpep_pickup_datetime")
    # Trips after the last observation look into its hour.
    keyed = fact.withColumn("hour", F.least(_hour(pickup), F.lit(last_hour).cast("bigint")))
    before = F.filter("seen", lambda o: o["observed_at_local"] <= F.col("tpep_pickup_datetime"))
    joined = keyed.join(hours, "hour", "left").withColumn("observed", F.get(before, 0))
    seconds = F.unix_timestamp(pickup) - F.unix_timestamp("observed.observed_at_local")
    fraction = F.date_part(F.lit("SECOND"), pickup).cast("double") % 1
    return joined.select(
        *TRIP_COLUMNS,
        "observed.observed_at_local",
        ((seconds + fraction) / 60).alias("weather_age_minutes"),
        *[f"observed.{name}" for name in MEASURES],
        *carry,
    )


def weather_demand_lift(fact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Trips an hour in each kind of weather, and how they compare with the
    mean of the same weekday and hour of day.

    Only calendar hours with an observation count, each with the weather of
    its latest one. Trips are counted per hour before they meet the weather.
    """
    at = F.col("observed_at_local")
    hours = local_observations(snapshots).groupBy(_hour(at).alias("hour")).agg(
        F.max_by("weather_category", at).alias("weather_category"),
        F.dayofweek(F.max(at)).alias("weekday"),
        F.hour(F.max(at)).alias("hour_of_day"),
    )
    trips = fact.groupBy(_hour(F.col("tpep_pickup_datetime")).alias("hour")).agg(F.count("*").alias("trips"))
    counted = hours.join(trips, "hour", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    usual = F.avg("trips").over(Window.partitionBy("weekday", "hour_of_day"))
    per_hour, usual_per_hour = F.sum("trips") / F.count("*"), F.avg("usual")
    return counted.withColumn("usual", usual).groupBy("weather_category").agg(
        F.count("*").alias("hours"),
        F.sum("trips").alias("trips"),
        per_hour.alias("trips_per_hour"),
        usual_per_hour.alias("usual_per_hour"),
        F.try_divide(per_hour, usual_per_hour).alias("lift"),
    )


TIP_TERMS = ["intercept", "trip_distance", "trip_duration_minutes", "temperature", "wet", "weekend", "night"]


def tip_drivers(fact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Least-squares effect of distance, duration, temperature, wet weather,
    weekend and night on the tip percentage of card trips.

    One pass over the trips gives the means and covariances of all terms; the
    equations of seven unknowns are solved from these. Without a single
    solution, or with fewer than eight trips, coefficients are NULL.
    """
    card = fact.where(
        (F.col("payment_label") == "Credit card")
        & F.col("tip_percentage").between(0, 100)
        & F.col("trip_distance").between(0.5, 25)
    )
    trips = trip_weather_at_pickup(card, snapshots).where(F.col("temperature").isNotNull())
    pickup_hour = F.hour("tpep_pickup_datetime")
    values = trips.select(
        "trip_distance",
        "trip_duration_minutes",
        "temperature",
        F.col("weather_category").isin("Rainy", "Stormy").cast("double").alias("wet"),
        F.dayofweek("tpep_pickup_datetime").isin(1, 7).cast("double").alias("weekend"),
        ((pickup_hour >= 20) | (pickup_hour < 6)).cast("double").alias("night"),
        "tip_percentage",
    )
    names = values.columns
    pairs = [(a, b) for n, a in enumerate(names) for b in names[n:]]
    row = values.agg(F.count("*"), *[F.avg(c) for c in names], *[F.covar_pop(a, b) for a, b in pairs]).first()
    count, size = row[0], len(names)
    coefficients = errors = [None] * size
    if count > size:
        means = np.array(row[1 : size + 1])
        spread = np.zeros((size, size))
        for (a, b), value in zip(pairs, row[size + 1 :], strict=True):
            spread[names.index(a), names.index(b)] = spread[names.index(b), names.index(a)] = value
        solved = _least_squares(count, means, spread)
        if solved is not None:
            coefficients, errors = solved
    rows = [(term, c, e, count) for term, c, e in zip(TIP_TERMS, coefficients, errors, strict=True)]
    return fact.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, trips bigint")


def _least_squares(count: int, means: np.ndarray, spread: np.ndarray) -> tuple[list[float], list[float]] | None:
    """Coefficients and standard errors, intercept first, from the means and
    covariances of the terms and, last, the value that they explain."""
    terms, scale = spread[:-1, :-1], np.sqrt(np.diag(spread)[:-1])
    if not scale.all() or np.linalg.eigvalsh(terms / np.outer(scale, scale))[0] < 1e-10:
        return None
    inverse = np.linalg.inv(terms / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ spread[:-1, -1]
    residual = max(0.0, count * (spread[-1, -1] - slopes @ spread[:-1, -1])) / (count - len(means))
    center = means[:-1]
    variances = [(1 + center @ inverse @ center) / count, *(np.diag(inverse) / count)]
    return [float(means[-1] - slopes @ center), *map(float, slopes)], [float(np.sqrt(residual * v)) for v in variances]
