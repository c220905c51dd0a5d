"""Rebuilding the marts from the trip fact and the weather dimension.

The enriched table is built first and both aggregate marts are computed
from the stored enriched rows, so the trip-weather join runs once per build.
Each mart is replaced in full by publishing a new version and pointing its
catalog table at it: readers see the old mart or the new one, never a mix,
and nothing is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.enrich import trip_enriched
from tripcast.operators.marts import (
    high_value_customers,
    high_value_zones_from_totals,
    summary_from_totals,
    trip_summary_per_hour,
    trip_totals,
)
from tripcast.operators.slots import weather_slots
from tripcast.operators.trips import clean_trips
from tripcast.sources import sinks

ENRICHED = "trip_enriched"
SUMMARY = "trip_summary_per_hour"
HIGH_VALUE = "high_value_customers"
MART_DATABASE = "mart"


def mart_table(name: str, database: str = MART_DATABASE) -> str:
    return f"{database}.{name}"


def build_marts(
    spark: SparkSession, fact: DataFrame, readings: DataFrame, mart_root: str, database: str = MART_DATABASE
) -> DataFrame:
    """Publish the three marts as catalog tables ``database.<mart>`` with
    versions stored under ``mart_root``; return (mart, row_count)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    enriched = trip_enriched(fact, weather_slots(readings))
    sinks.publish_table(spark, mart_table(ENRICHED, database), enriched, mart_root)
    stored = spark.table(mart_table(ENRICHED, database))
    sinks.publish_table(spark, mart_table(SUMMARY, database), trip_summary_per_hour(stored), mart_root)
    sinks.publish_table(spark, mart_table(HIGH_VALUE, database), high_value_customers(stored), mart_root)
    # Row counts of the published versions (Parquet footers, no data pass).
    counts = [(name, spark.table(mart_table(name, database)).count()) for name in (ENRICHED, SUMMARY, HIGH_VALUE)]
    return spark.createDataFrame(counts, "mart string, row_count bigint")


PERIOD = "source_period"


def store_trip_totals(raw_frames: list[DataFrame], totals_path: str) -> None:
    """Keep the sums of every period of ``raw_frames``, in place of earlier ones."""
    sinks.replace_partitions(trip_totals(clean_trips(*raw_frames)), totals_path, PERIOD)


def refresh_period(
    raw_frames: list[DataFrame], period: str, slots: DataFrame, totals_path: str, mart_root: str, database: str = MART_DATABASE
) -> DataFrame:
    """Bring the hourly summary and the high-value zones up to date after
    ``period`` was loaded or loaded again, and return the rows of both.

    Only the period's trips are read. Their sums replace the period's earlier
    ones under ``totals_path``, also when no valid trip is left, and both marts
    are put together from the sums of all periods. A second run gives the same rows.
    """
    spark = slots.sparkSession
    totals = trip_totals(clean_trips(*[df.where(F.col(PERIOD) == period) for df in raw_frames]))
    sinks.replace_partition(totals, totals_path, totals.schema, PERIOD, period)
    held = spark.read.schema(totals.schema).parquet(totals_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    summary, zones = mart_table(SUMMARY, database), mart_table(HIGH_VALUE, database)
    sinks.publish_table(spark, summary, summary_from_totals(held, slots), mart_root)
    sinks.publish_table(spark, zones, high_value_zones_from_totals(held), mart_root)
    common = ["total_trips", "avg_trip_distance", "avg_tip_percentage"]
    return reduce(
        DataFrame.union,
        [
            spark.table(summary).select(F.lit(SUMMARY).alias("mart"), "pickup_hour", "weather_category", F.lit(None).cast("int").alias("pu_location_id"), *common, "avg_total_amount"),
            spark.table(zones).select(F.lit(HIGH_VALUE), F.lit(None).cast("int"), F.lit(None).cast("string"), "pu_location_id", *common, "avg_ticket"),
        ],
    )
