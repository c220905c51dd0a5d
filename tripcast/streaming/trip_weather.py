"""Trips with the weather at their pickup, while trips and weather keep arriving.

One stream reads trip files and weather snapshots; either may run ahead of the
other. Trips are written at once with the last observation known so far. A
snapshot that arrives late changes the weather from its observation time to the
next one, so only days in that span are looked at again.

Nothing written is ever overwritten. The trips of one pickup day that arrived in
one batch are a part, and a batch writes new versions of the parts that it
changes into a folder of its own. An index names the newest version of each part;
a batch adds its entries last. Until then readers see the state before it, and a
batch that is repeated after a failure only replaces what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripcast import schemas
from tripcast.operators.observed import MEASURES, TRIP_COLUMNS, one_per_time, timed_readings, with_last_observation
from tripcast.operators.trips import clean_trips
from tripcast.sources import sinks

_FACT = {f.name: f for f in schemas.FACT_TRIPS.fields}
_READING = {f.name: f for f in schemas.WEATHER_READING.fields}
_PART = [T.StructField("arrival", T.LongType()), T.StructField("pickup_day", T.DateType()), T.StructField("version", T.LongType())]

READINGS = T.StructType(
    [T.StructField("observed_at_local", T.TimestampNTZType()), T.StructField("source_file", T.StringType()), *[_READING[m] for m in MEASURES], T.StructField("arrival", T.LongType())]
)
TRIP_WEATHER = T.StructType(
    [
        *[_FACT[c] for c in TRIP_COLUMNS],
        T.StructField("observed_at_local", T.TimestampNTZType()),
        T.StructField("weather_age_minutes", T.DoubleType()),
        *[_READING[m] for m in MEASURES],
    ]
)


def start_trip_weather(
    raw_trips: DataFrame, snapshots: DataFrame, root: str, checkpoint: str, available_now: bool = True, interval: str = "1 hour"
) -> StreamingQuery:
    """Keep the trips under ``root`` with their weather as both streams grow.

    ``snapshots`` has the column ``source_file``, which settles ties. Every
    file of both streams is handled once, also after a stop."""
    trips = raw_trips.select(F.struct("*").alias("trip"))
    both = trips.unionByName(snapshots.select(F.struct("*").alias("snapshot")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _handle(batch.where("trip is not null").select("trip.*"), batch.where("snapshot is not null").select("snapshot.*"), root, batch_id)

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _handle(raw_trips: DataFrame, snapshots: DataFrame, root: str, batch_id: int) -> None:
    spark = raw_trips.sparkSession
    sinks.overwrite(timed_readings(snapshots), f"{root}/readings/arrival={batch_id}")
    readings = spark.read.schema(READINGS).parquet(f"{root}/readings").where(F.col("arrival") <= batch_id)

    new = clean_trips(raw_trips).select(*TRIP_COLUMNS, F.lit(batch_id).cast("long").alias("arrival"), F.to_date("tpep_pickup_datetime").alias("pickup_day"))
    earlier = _current_parts(spark, root, batch_id)
    stale = earlier.join(_changed_days(readings, batch_id, earlier), "pickup_day", "left_semi")
    again = _versions(spark, root).join(stale, ["arrival", "pickup_day", "version"]).select(new.columns)
    written = with_last_observation(new.unionByName(again), one_per_time(readings), carry=("arrival", "pickup_day"))

    version = f"{root}/trips/version={batch_id}"
    # Few files for each day, and several tasks for a large one.
    written.hint("rebalance", "pickup_day").write.mode("overwrite").partitionBy("pickup_day").parquet(version)
    parts = spark.read.schema(T.StructType([*TRIP_WEATHER.fields, *_PART[:2]])).parquet(version).select("arrival", "pickup_day").distinct()
    sinks.overwrite(parts, f"{root}/index/version={batch_id}")


def _changed_days(readings: DataFrame, batch_id: int, parts: DataFrame) -> DataFrame:
    """Days on which a reading of this batch may be the last before a pickup.
    The window runs over one row for each observation time."""
    last_day = parts.agg(F.max("pickup_day")).scalar()
    times = readings.groupBy("observed_at_local").agg(F.max("arrival").alias("arrival"))
    spans = times.withColumn("until", F.coalesce(F.to_date(F.lead("observed_at_local").over(Window.orderBy("observed_at_local"))), last_day))
    begin = F.to_date("observed_at_local")
    changed = spans.where((F.col("arrival") == batch_id) & (begin <= F.least("until", last_day)))
    return changed.select(F.explode(F.sequence(begin, F.least("until", last_day))).alias("pickup_day")).distinct()


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_or_empty(spark, f"{root}/trips", T.StructType([*TRIP_WEATHER.fields, *_PART]))


def _current_parts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest ``version`` of every part, of the batches ``before`` one if given."""
    index = sinks.read_or_empty(spark, f"{root}/index", T.StructType(_PART))
    if before is not None:
        index = index.where(F.col("version") < before)
    return index.groupBy("arrival", "pickup_day").agg(F.max("version").alias("version"))


def read_trip_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every trip written so far, once, with the weather as last corrected."""
    return _versions(spark, root).join(_current_parts(spark, root), ["arrival", "pickup_day", "version"]).select(*TRIP_WEATHER.names)
