"""Trips under way at once, by a sweep over pickups and dropoffs.

A pickup adds one trip and a dropoff takes one away. Events of one moment are
added up first. What is under way as an hour begins comes from one row for each
hour; with it every hour can be swept by itself, so tasks share the hours and no
trip is repeated for each hour or minute that it lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.session import work_dir

HOUR_MICROS = 3_600_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(wall_clock: str) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(wall_clock))


def _wall_clock(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def trips_in_progress(fact: DataFrame) -> DataFrame:
    """One row for each calendar hour in which a trip is under way: trips
    started, most trips at one moment and the first such moment, and the mean.

    A trip lasts from its pickup, included, to its dropoff, excluded. Moments
    are stored once, at most two for each trip.
    """
    spark = fact.sparkSession
    events = F.array(
        F.struct(_micros("tpep_pickup_datetime").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(_micros("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    moments = fact.select(F.inline(events)).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    path = work_dir(spark, "trip-moments")
    moments.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS)).write.parquet(path)
    moments = spark.read.parquet(path)

    # These windows run over one row for each hour with an event.
    by_hour = Window.orderBy("hour")
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", "change", F.sum("change").over(by_hour).alias("left"), F.lead("hour").over(by_hour).alias("next"))
    # Trips that are still under way also fill the hours until the next event.
    until = F.when(F.col("left") > 0, F.col("next") - 1).otherwise(F.col("hour"))
    spine = hours.select(F.posexplode(F.sequence("hour", until)).alias("gap", "hour"), F.when(F.col("gap") > 0, F.col("left")).otherwise(F.col("left") - F.col("change")).alias("carried"))
    opening = spine.select((F.col("hour") * HOUR_MICROS).alias("at"), F.col("carried").alias("change"), F.lit(0).cast("long").alias("started"), "hour")

    within = Window.partitionBy("hour").orderBy("at")
    ends = F.coalesce(F.lead("at").over(within), (F.col("hour") + 1) * HOUR_MICROS)
    # Rows of one moment share its total, since the sum runs to the last of them.
    swept = opening.unionByName(moments).select("hour", "at", "started", F.sum("change").over(within).alias("trips"), (ends - F.col("at")).alias("lasts"))
    peak = F.max(F.struct("trips", (-F.col("at")).alias("before"))).alias("peak")
    report = swept.groupBy("hour").agg(F.sum("started").alias("trips_started"), peak, (F.sum(F.col("trips") * F.col("lasts")) / HOUR_MICROS).alias("mean_trips"))
    return report.where("peak.trips > 0").select(
        _wall_clock(F.col("hour") * HOUR_MICROS).alias("hour_start"),
        "trips_started",
        F.col("peak.trips").alias("peak_trips"),
        _wall_clock(-F.col("peak.before")).alias("peak_at"),
        "mean_trips",
    )
