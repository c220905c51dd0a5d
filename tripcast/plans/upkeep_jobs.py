"""Jobs that keep summaries and histories, and answer from them.

Each takes a session and a table root, and a lasting ``store`` folder where a
later run meets what earlier ones kept. Without a store a run makes a fresh one
and first fills it with everything but the period that it is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.durations import duration_quantiles, duration_sketches
from tripcast.operators.history import keep_readings, weather_states
from tripcast.operators.trips import clean_trips
from tripcast.plans import inputs
from tripcast.plans.inputs import readings_sql, with_inputs
from tripcast.plans.marts import PERIOD, refresh_period, store_trip_totals
from tripcast.plans.weather_jobs import HIGH_VALUE_CUSTOMERS_SQL, TRIP_SUMMARY_PER_HOUR_SQL
from tripcast.session import work_dir
from tripcast.sources import sinks
from tripcast.sources.tables import read_trip_sources


def incremental_mart_refresh(spark: SparkSession, root: str, period: str | None = None, store: str | None = None) -> DataFrame:
    """Take ``period``, the latest if not given, into the hourly summary and the
    high-value zones without reading other periods' trips, and return both marts."""
    raw = read_trip_sources(spark, root)
    period = period or inputs.period_range(raw)[1]
    if store is None:
        store = work_dir(spark, "mart-upkeep")
        store_trip_totals([df.where(F.col(PERIOD) != period) for df in raw], f"{store}/trip_totals")
    return refresh_period(raw, period, inputs.slots(spark, root), f"{store}/trip_totals", f"{store}/mart")


def duration_quantiles_any_range(
    spark: SparkSession, root: str, first: str | None = None, last: str | None = None, store: str | None = None
) -> DataFrame:
    """Usual and long trip durations per pickup zone from period ``first`` to
    ``last``, by default all, from the summaries under ``store``."""
    raw = read_trip_sources(spark, root)
    earliest, latest = inputs.period_range(raw)
    if store is None:
        store = work_dir(spark, "duration-summaries")
        refresh_duration_summaries(raw, store)
    held = spark.read.schema(duration_sketches(clean_trips(*raw)).schema).parquet(store)
    return duration_quantiles(held, first or earliest, last or latest)


def refresh_duration_summaries(raw: list[DataFrame], store: str, period: str | None = None) -> None:
    """Renew the stored summaries of ``period``, or of every period of ``raw``."""
    if period is None:
        sinks.replace_partitions(duration_sketches(clean_trips(*raw)), store, PERIOD)
        return
    summaries = duration_sketches(clean_trips(*[df.where(F.col(PERIOD) == period) for df in raw]))
    sinks.replace_partition(summaries, store, summaries.schema, PERIOD, period)


def weather_as_known_at(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every past and present state of the hourly weather, after the snapshots
    have been added to the readings kept under ``store``. ``history.known_at``
    gives the states of one moment."""
    store = store or work_dir(spark, "weather-history")
    return weather_states(keep_readings(inputs.snapshots(spark, root), store))


# DuckDB SQL over the raw tables stating what the jobs above return.

INCREMENTAL_MART_REFRESH_SQL = with_inputs(
    """
SELECT 'trip_summary_per_hour' AS mart, pickup_hour, weather_category, CAST(NULL AS INTEGER) AS pu_location_id, total_trips,
       avg_trip_distance, avg_tip_percentage, avg_total_amount
FROM summary
UNION ALL
SELECT 'high_value_customers', NULL, NULL, pu_location_id, total_trips, avg_trip_distance, avg_tip_percentage, avg_ticket FROM zones
""",
    summary=TRIP_SUMMARY_PER_HOUR_SQL,
    zones=HIGH_VALUE_CUSTOMERS_SQL,
)

# A reading is a state if no better one of its hour was known by then.
WEATHER_AS_KNOWN_AT_SQL = with_inputs(
    """
SELECT a.observed_hour, a.known_from, min(b.known_from) AS known_until, a.source_file, a.temperature, a.humidity, a.wind_speed, a.weather_category
FROM states a LEFT JOIN states b ON a.observed_hour = b.observed_hour AND b.known_from > a.known_from
GROUP BY ALL
""",
    known=f"""SELECT DISTINCT to_timestamp(dt // 3600 * 3600) AS observed_hour, ingested_at AS known_from, dt, source_file,
                     temperature, humidity, wind_speed, weather_category
              FROM ({readings_sql(", dt, source_file")}) WHERE dt IS NOT NULL""",
    states="""SELECT * FROM known k WHERE NOT EXISTS (
                SELECT 1 FROM known o WHERE o.observed_hour = k.observed_hour AND o.known_from <= k.known_from
                  AND (o.dt > k.dt OR o.dt = k.dt AND o.source_file > k.source_file))""",
)
