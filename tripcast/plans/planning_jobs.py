"""Jobs that help to plan the service: what to expect, what has shifted, and
what is left after refunds. Each takes a session and a table root."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import demand, gaps, journeys, refunds
from tripcast.operators.reports import asc
from tripcast.operators.reports import order_report as order
from tripcast.plans import inputs
from tripcast.plans.inputs import FACT_TRIPS_SQL, RAW_TRIPS_SQL, with_inputs
from tripcast.session import work_dir
from tripcast.sources.tables import read_trip_sources


def _days_covered(spark: SparkSession, root: str) -> tuple[dt.date, dt.date]:
    """First day of the earliest source period's month, last day of the latest's."""
    earliest, latest = (tuple(map(int, period.split("-"))) for period in inputs.period_range(read_trip_sources(spark, root)))
    return dt.date(*earliest, 1), dt.date(*latest, calendar.monthrange(*latest)[1])


def expected_journey_times(spark: SparkSession, root: str, min_trips: int = 5) -> DataFrame:
    """Usual minutes from zone to zone; pairs with fewer than ``min_trips`` trips get the quickest way through others."""
    return order(journeys.expected_journey_times(inputs.fact(spark, root), min_trips), asc("from_location_id"), asc("to_location_id"))


def demand_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a pickup zone's demand shifted lastingly, with the level before and after."""
    runs = demand.demand_change_points(inputs.fact(spark, root), *_days_covered(spark, root))
    return order(runs, asc("pu_location_id"), asc("from_date"))


def zone_demand_forecast(spark: SparkSession, root: str, start: dt.date | None = None) -> DataFrame:
    """Expected and actual pickups per zone and hour of the week from ``start``, by default the last week of the data."""
    start = start or _days_covered(spark, root)[1] - dt.timedelta(days=6)
    return order(demand.zone_demand_forecast(inputs.fact(spark, root), start), asc("pu_location_id"), asc("hour_start"))


def revenue_after_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per source period without refunded trips; refunds that match no trip go to a table for review."""
    raw, run = read_trip_sources(spark, root), work_dir(spark, "refunds")
    refunds.matched_refunds(*raw).write.parquet(f"{run}/matched")
    matched = spark.read.parquet(f"{run}/matched")
    matched.where("refunds > cancelling").write.parquet(f"{run}/unmatched_refunds")
    return order(refunds.revenue_after_refunds(matched, *raw), asc("source_period"))


def weather_gap_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated temperature of every hour that the weather collector missed, with a range."""
    return order(gaps.weather_gap_estimates(inputs.snapshots(spark, root)), asc("hour_start"))


# DuckDB SQL over the raw tables stating what the jobs above return.

# A chain is lengthened only while that shortens the way between its ends.
EXPECTED_JOURNEY_TIMES_SQL = f"""
WITH RECURSIVE fact AS ({FACT_TRIPS_SQL}),
pairs AS (
  SELECT pu_location_id AS start, do_location_id AS finish, count(*) AS trips, quantile_cont(trip_duration_minutes, 0.5) AS minutes
  FROM fact WHERE pu_location_id <> do_location_id AND pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
  GROUP BY ALL
),
direct AS MATERIALIZED (SELECT start, finish, minutes FROM pairs WHERE trips >= 5),
chains(start, finish, minutes) USING KEY (start, finish) AS (
  SELECT start, finish, minutes FROM direct
  UNION
  SELECT c.start, d.finish, min(c.minutes + d.minutes)
  FROM chains c JOIN direct d ON c.finish = d.start
  LEFT JOIN recurring.chains r ON r.start = c.start AND r.finish = d.finish
  WHERE c.start <> d.finish AND (r.minutes IS NULL OR c.minutes + d.minutes < r.minutes - 1e-9)
  GROUP BY ALL
)
SELECT c.start AS from_location_id, c.finish AS to_location_id, coalesce(d.minutes, c.minutes) AS minutes,
       d.minutes IS NOT NULL AS direct, coalesce(p.trips, 0) AS trips
FROM chains c LEFT JOIN direct d USING (start, finish) LEFT JOIN pairs p USING (start, finish)
"""

REVENUE_AFTER_REFUNDS_SQL = with_inputs(
    """
SELECT source_period, coalesce(any_value(f.trips), 0) AS trips, coalesce(any_value(f.revenue), 0.0) AS revenue,
       coalesce(any_value(c.trips), 0) AS refunded_trips, coalesce(any_value(c.amount), 0.0) AS refunded_amount,
       coalesce(any_value(f.revenue), 0.0) - coalesce(any_value(c.amount), 0.0) AS net_revenue,
       coalesce(any_value(u.refunds), 0) AS unmatched_refunds
FROM (SELECT DISTINCT source_period FROM raw_trips)
LEFT JOIN (SELECT source_period, count(*) AS trips, sum(total_amount) AS revenue FROM fact GROUP BY ALL) f USING (source_period)
LEFT JOIN (SELECT trip_period AS source_period, count(*) AS trips, sum(amount) AS amount FROM pairs GROUP BY ALL) c USING (source_period)
LEFT JOIN (SELECT r.source_period, count(*) AS refunds FROM refunds r ANTI JOIN pairs p ON r.id = p.refund GROUP BY ALL) u USING (source_period)
GROUP BY source_period
""",
    raw_trips=RAW_TRIPS_SQL,
    fact=FACT_TRIPS_SQL,
    refunds="""SELECT *, row_number() OVER () AS id,
                      row_number() OVER (PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id,
                                         do_location_id, round(-total_amount * 100) ORDER BY source_period) AS turn
               FROM raw_trips WHERE total_amount < 0""",
    charged="""SELECT *, row_number() OVER (PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id,
                                            do_location_id, round(total_amount * 100) ORDER BY source_period) AS turn
               FROM fact WHERE total_amount > 0""",
    pairs="""SELECT r.id AS refund, t.source_period AS trip_period, t.total_amount AS amount
             FROM refunds r JOIN charged t USING (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, turn)
             WHERE round(-r.total_amount * 100) = round(t.total_amount * 100)""",
)
