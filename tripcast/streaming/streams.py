"""Structured Streaming jobs: keep the dimension, the fact table and running
summaries current as files land.

Every stream reads files with a declared schema (no inference, and a new
file with an odd field cannot change the schema mid-stream), records its
progress in a checkpoint folder, and so handles each file exactly once across
stops and restarts. No watermark is used: late files are ordinary files and
their rows are kept.

Append outputs use the Parquet file sink, which commits each micro-batch
exactly once through its own log. Running aggregates keep per-key state in
the checkpoint and publish the complete result of each micro-batch as a new
version of a catalog table; a replayed batch publishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripcast import schemas
from tripcast.operators.enrich import trip_enriched
from tripcast.operators.reports import trips_by_hour
from tripcast.operators.slots import weather_slots
from tripcast.operators.trips import clean_trips
from tripcast.operators.weather import normalize_weather
from tripcast.sources import objects, payloads, sinks


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def snapshot_stream(spark: SparkSession, source: str, multiline: bool = False, max_files: int | None = None) -> DataFrame:
    """Landed weather snapshot files (JSON) as a stream; ``source`` may be a
    folder or a glob. ``multiline`` reads one indented object per file."""
    reader = spark.readStream.schema(schemas.WEATHER_SNAPSHOT).option("multiLine", multiline)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(source)


def trip_file_stream(spark: SparkSession, source: str, schema=schemas.RAW_TRIPS, max_files: int | None = None) -> DataFrame:
    """Landed raw trip files (Parquet) as a stream; ``source`` may be a glob."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def response_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Provider responses (Parquet rows of the collector's log) as a stream."""
    reader = spark.readStream.schema(schemas.WEATHER_PAYLOAD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def start_weather_load(
    snapshots: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "1 hour"
) -> StreamingQuery:
    """Normalize snapshots as they land and append the readings to ``sink``."""
    writer = normalize_weather(snapshots).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).outputMode("append").start(sink)


def start_trip_load(
    raw_trips: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "1 hour"
) -> StreamingQuery:
    """Clean raw trip files as they land and append them to the fact table,
    partitioned by source period."""
    sinks.write_unsorted(raw_trips.sparkSession)
    writer = (
        clean_trips(raw_trips)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("source_period")
    )
    return _trigger(writer, available_now, interval).outputMode("append").start(sink)


def start_trip_enrichment(
    raw_trips: DataFrame,
    slots: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 hour",
) -> StreamingQuery:
    """Enrich trips as they land against a weather slot table read once
    before the stream starts (a broadcast of at most 169 rows), appending to
    the enriched table."""
    writer = (
        trip_enriched(clean_trips(raw_trips), slots)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).outputMode("append").start(sink)


def start_running_aggregate(
    aggregate: DataFrame, table: str, root: str, checkpoint: str, available_now: bool = True, interval: str = "1 hour"
) -> StreamingQuery:
    """Keep a streaming aggregate's state in ``checkpoint`` and publish its
    complete result as the catalog table ``table``, stored under ``root``,
    after every micro-batch. Readers see one whole result or the next."""
    spark = aggregate.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.publish_table(spark, table, batch, root)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def start_trips_by_hour(raw_trips: DataFrame, table: str, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running count of cleaned trips per pickup hour."""
    return start_running_aggregate(trips_by_hour(clean_trips(raw_trips)), table, root, checkpoint, **trigger)


def start_weather_slots(snapshots: DataFrame, table: str, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running hour-and-weekday weather summary (means and greatest labels
    are all mergeable, so the state is one row per slot)."""
    return start_running_aggregate(weather_slots(normalize_weather(snapshots)), table, root, checkpoint, **trigger)


def start_payload_landing(
    responses: DataFrame,
    landing_root: str,
    landed_log: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 minutes",
) -> StreamingQuery:
    """Land provider responses as they arrive: accepted ones as snapshot
    files under ``landing_root`` plus a row in ``landed_log``, rejected ones
    in ``quarantine`` with their reason.

    Both tables are partitioned by micro-batch id and each batch replaces its
    own partition, so a batch replayed after a failure lands nothing twice.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted = payloads.weather_payload_landing(batch)
            objects.write_objects(accepted, landing_root)
            sinks.replace_partitions(accepted.withColumn("batch_id", F.lit(batch_id)), landed_log, "batch_id")
            rejected = payloads.weather_payload_rejects(batch).withColumn("batch_id", F.lit(batch_id))
            sinks.replace_partitions(rejected, quarantine, "batch_id")
        finally:
            batch.unpersist()

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return _trigger(writer, available_now, interval).start()


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish (or a running one to
    process what has landed), then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
