"""The weather of every hour as it was known at any moment.

Readings of an hour keep arriving after it: later observations, and files that
were collected late. All are kept in a lasting table. An hour's weather is its
latest observation known so far, so each reading that was the latest when it
became known makes a state, which lasts until the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions import time as tt
from tripcast.operators.weather import normalize_weather
from tripcast.sources import sinks

MEASURES = ["temperature", "humidity", "wind_speed", "weather_category"]
KEPT_READING = T.StructType(
    [
        T.StructField("observed_hour", T.TimestampType()),
        T.StructField("known_from", T.TimestampType()),
        T.StructField("dt", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("weather_category", T.StringType()),
    ]
)


def keep_readings(snapshots: DataFrame, path: str) -> DataFrame:
    """Add the readings of ``snapshots`` to the table at ``path`` and return the
    whole table. Files that it holds already, and snapshots without an
    observation time, add nothing."""
    spark = snapshots.sparkSession
    readings = normalize_weather(snapshots.where("dt is not null"), carry=("source_file", "dt")).select(
        tt.utc_hour_start(F.timestamp_seconds("dt")).alias("observed_hour"), F.col("ingested_at").alias("known_from"), "dt", "source_file", *MEASURES
    )
    held = sinks.read_or_empty(spark, path, KEPT_READING).select("source_file")
    sinks.append(readings.dropDuplicates(["source_file"]).join(held, "source_file", "left_anti").select(*KEPT_READING.names), path)
    return spark.read.schema(KEPT_READING).parquet(path)


def weather_states(readings: DataFrame) -> DataFrame:
    """Every state of every hour, from ``known_from`` until ``known_until``,
    which is NULL for the present one."""
    known = Window.partitionBy("observed_hour").orderBy("known_from")
    own = F.struct("dt", "source_file")
    # Readings that became known at one moment are weighed against each other too.
    states = readings.withColumn("latest", F.max(own).over(known)).where(own == F.col("latest"))
    return states.select("observed_hour", "known_from", F.lead("known_from").over(known).alias("known_until"), "source_file", *MEASURES)


def known_at(states: DataFrame, moment: dt.datetime) -> DataFrame:
    """The weather of each hour as it was known at ``moment``, an instant."""
    at = F.lit(moment)
    return states.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))
