"""Jobs over the trip fact alone. Each takes a session and a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import marts, reports, stats, zones
from tripcast.operators import trips as trip_ops
from tripcast.operators.conform import conform_fact_trips as conform_fact
from tripcast.operators.progress import trips_in_progress as in_progress
from tripcast.operators.slots import trips_by_slot as slot_sums
from tripcast.operators.reports import asc
from tripcast.operators.reports import order_report as order
from tripcast.plans import inputs
from tripcast.plans.inputs import FACT_TRIPS_SQL, RAW_TRIPS_SQL, TRIP_DURATION_SQL, round_sql, with_inputs
from tripcast.session import work_dir
from tripcast.sources import sinks
from tripcast.sources.tables import ZONE_LOOKUP, read_table, read_trip_sources


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip fact rows of both raw layouts: valid trips with duration, bucket,
    payment label, 32-bit tip percentage and pickup slot."""
    return inputs.fact(spark, root)


def trip_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips the fact build drops, each with the first validity rule it
    breaks, written to a quarantine table partitioned by source period and
    read back."""
    run = work_dir(spark, "trip-rejects")
    rejects = trip_ops.trip_rejects(*read_trip_sources(spark, root))
    sinks.replace_partitions(rejects, f"{run}/trip_rejects", "source_period")
    return spark.read.schema(rejects.schema).parquet(f"{run}/trip_rejects").select(*rejects.columns)


def trip_period_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per source period: rows read and kept, exact copies, pickups outside the file's month, rejects by rule."""
    return trip_ops.trip_period_quality(*read_trip_sources(spark, root))


def conform_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows cast to the warehouse types and written to a fresh fact
    table, read back; text longer than a column allows fails the write job
    before anything is committed."""
    run = work_dir(spark, "conform-fact-trips")
    rows = conform_fact(inputs.fact(spark, root))
    sinks.replace_partitions(rows, f"{run}/fact_taxi_trips", "source_period")
    return spark.read.schema(rows.schema).parquet(f"{run}/fact_taxi_trips").select(*rows.columns)


def trips_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts and sums per pickup hour and weekday: the small side of every weather join."""
    return slot_sums(inputs.fact(spark, root))


def tips_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip percentage and amount per distance bucket, over tips of 0 to 100 %."""
    return order(reports.tips_by_distance(inputs.fact(spark, root)), asc("distance_bucket"))


def trips_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup hour of day."""
    return order(reports.trips_by_hour(inputs.fact(spark, root)), asc("pickup_hour"))


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """The busiest pickup hour; the earlier hour wins a tie."""
    return reports.peak_hour(reports.trips_by_hour(inputs.fact(spark, root)))


def trips_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue, mean duration and mean tip percentage per source period."""
    return reports.trips_by_period(inputs.fact(spark, root))


def payment_mix_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Trips, share and revenue per payment label within each source period."""
    return reports.payment_mix_by_period(inputs.fact(spark, root))


def zone_hour_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trips, spend and mean tip percentage per pickup zone and hour."""
    return reports.zone_hour_demand(inputs.fact(spark, root))


def high_value_zones_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The high-value zone mart computed per source period."""
    return marts.high_value_zones(inputs.fact(spark, root), by=("source_period",))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Durations of 1 to 60 minutes in 60 equal bins over the observed range."""
    return stats.duration_histogram(inputs.fact(spark, root))


def duration_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of durations of 1 to 60 minutes."""
    return stats.duration_describe(inputs.fact(spark, root))


def distance_tip_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of distance and tip percentage over every ordinary trip."""
    return stats.distance_tip_correlation(inputs.fact(spark, root))


def distance_tip_correlation_sampled(spark: SparkSession, root: str) -> DataFrame:
    """The same correlation over a random sample of at most 50,000 ordinary trips."""
    return stats.distance_tip_correlation_sampled(inputs.fact(spark, root))


def distance_tip_hexbin(spark: SparkSession, root: str) -> DataFrame:
    """Trips per cell of a hexagonal grid over distance and tip percentage."""
    return stats.distance_tip_hexbin(inputs.fact(spark, root))


def duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles within a rank error of 1/10,000."""
    return stats.duration_quantiles_approx(inputs.fact(spark, root))


def total_amount_quantiles_by_bucket_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the trip total per distance bucket."""
    return stats.total_amount_quantiles_by_bucket_approx(inputs.fact(spark, root))


def heavy_hitter_zones_approx(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones holding at least 1 % of all trips, with their counts."""
    return stats.heavy_hitter_zones_approx(inputs.fact(spark, root))


def distinct_routes_by_period_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per source period."""
    return stats.distinct_routes_by_period_approx(inputs.fact(spark, root))


def fare_per_distance_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per source period and distance bucket: trips and the approximate median
    and 90th percentile of fare per unit of distance."""
    return stats.fare_per_distance_by_period(inputs.fact(spark, root))


def trip_speed_outliers(spark: SparkSession, root: str, max_speed: float = trip_ops.MAX_SPEED_MPH) -> DataFrame:
    """Trips faster than ``max_speed`` miles an hour. The trips and outliers of
    every source period are written to a table, which the rows' counts come from."""
    run = work_dir(spark, "trip-speed-outliers")
    fact = inputs.fact(spark, root)
    counts = trip_ops.speed_outlier_counts(fact, max_speed)
    counts.write.parquet(f"{run}/period_counts")
    return trip_ops.trip_speed_outliers(fact, spark.read.schema(counts.schema).parquet(f"{run}/period_counts"), max_speed)


def trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """Trips under way at once: for every calendar hour its peak, when it came, and the mean."""
    return order(in_progress(inputs.fact(spark, root)), asc("hour_start"))


def zone_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every zone by name with its pickups, dropoffs, revenue and commonest destination."""
    return zones.zone_profile(inputs.fact(spark, root), read_table(spark, root, ZONE_LOOKUP))


def zone_flow_balance(spark: SparkSession, root: str) -> DataFrame:
    """Taxis that arrive against taxis that leave, per zone and hour of day."""
    return zones.zone_flow_balance(inputs.fact(spark, root))


# DuckDB SQL over the raw tables stating what each job above returns.

TIPS_BY_DISTANCE_SQL = with_inputs(
    f"""
SELECT distance_bucket, {round_sql('avg(tip_percentage)', 2)} AS avg_tip_pct,
       {round_sql('avg(tip_amount)', 2)} AS avg_tip_amount, count(*) AS nb_trips
FROM fact WHERE tip_percentage BETWEEN 0 AND 100 GROUP BY distance_bucket
""",
    fact=FACT_TRIPS_SQL,
)

TRIPS_BY_HOUR_SQL = with_inputs(
    "SELECT pickup_hour, count(*) AS nb_trips FROM fact GROUP BY pickup_hour", fact=FACT_TRIPS_SQL
)

PEAK_HOUR_SQL = with_inputs(
    """
SELECT pickup_hour, count(*) AS nb_trips FROM fact GROUP BY pickup_hour
ORDER BY nb_trips DESC, pickup_hour LIMIT 1
""",
    fact=FACT_TRIPS_SQL,
)

TRIPS_BY_SLOT_SQL = with_inputs(
    """
SELECT pickup_hour, pickup_day_of_week, count(*) AS trips, sum(trip_duration_minutes) AS duration_sum,
       sum(tip_percentage) AS tip_percentage_sum, count(tip_percentage) AS tip_percentage_count,
       sum(total_amount) AS total_amount_sum
FROM fact GROUP BY pickup_hour, pickup_day_of_week
""",
    fact=FACT_TRIPS_SQL,
)

TRIPS_BY_PERIOD_SQL = with_inputs(
    """
SELECT source_period, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_duration_minutes) AS avg_duration, avg(tip_percentage) AS avg_tip_pct
FROM fact GROUP BY source_period
""",
    fact=FACT_TRIPS_SQL,
)

PAYMENT_MIX_BY_PERIOD_SQL = with_inputs(
    """
SELECT source_period, payment_label, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY source_period) AS share,
       sum(total_amount) AS revenue
FROM fact GROUP BY source_period, payment_label
""",
    fact=FACT_TRIPS_SQL,
)

ZONE_HOUR_DEMAND_SQL = with_inputs(
    """
SELECT pu_location_id, pickup_hour, count(*) AS trips, sum(total_amount) AS total_spent,
       avg(tip_percentage) AS avg_tip_percentage
FROM fact GROUP BY pu_location_id, pickup_hour
""",
    fact=FACT_TRIPS_SQL,
)

HIGH_VALUE_ZONES_BY_PERIOD_SQL = with_inputs(
    """
SELECT source_period, pu_location_id, count(*) AS total_trips, sum(total_amount) AS total_spent,
       avg(tip_percentage) AS avg_tip_percentage, avg(trip_distance) AS avg_trip_distance,
       avg(total_amount) AS avg_ticket
FROM fact GROUP BY source_period, pu_location_id
HAVING count(*) > 10 AND sum(total_amount) > 300 AND avg(tip_percentage) > 15
""",
    fact=FACT_TRIPS_SQL,
)

DURATION_HISTOGRAM_SQL = with_inputs(
    """
SELECT bins.bin, g.lo + (bins.bin - 1) * g.width AS bin_low, g.lo + bins.bin * g.width AS bin_high,
       coalesce(c.trips, 0) AS trips
FROM bins CROSS JOIN g LEFT JOIN c ON bins.bin = c.bin
""",
    fact=FACT_TRIPS_SQL,
    d="SELECT trip_duration_minutes AS d FROM fact WHERE trip_duration_minutes BETWEEN 1 AND 60",
    b="SELECT min(d) AS lo0, max(d) AS hi0 FROM d",
    w="""SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b WHERE lo0 IS NOT NULL""",
    g="SELECT lo, (hi - lo) / 60 AS width FROM w",
    c="""SELECT CAST(least(floor((d - lo) / width) + 1, 60) AS INTEGER) AS bin, count(*) AS trips
         FROM d CROSS JOIN g GROUP BY 1""",
    bins="SELECT CAST(range AS INTEGER) AS bin FROM range(1, 61)",
)

DURATION_DESCRIBE_SQL = with_inputs(
    f"""
SELECT count(*) AS trips, {round_sql('avg(d)', 2)} AS mean, {round_sql('stddev_samp(d)', 2)} AS std,
       {round_sql('min(d)', 2)} AS min_minutes, {round_sql('quantile_cont(d, 0.25)', 2)} AS q25,
       {round_sql('quantile_cont(d, 0.5)', 2)} AS q50, {round_sql('quantile_cont(d, 0.75)', 2)} AS q75,
       {round_sql('max(d)', 2)} AS max_minutes
FROM d
""",
    fact=FACT_TRIPS_SQL,
    d="SELECT trip_duration_minutes AS d FROM fact WHERE trip_duration_minutes BETWEEN 1 AND 60",
)

ORDINARY_TRIPS_SQL = """
SELECT trip_distance AS x, tip_percentage AS y FROM fact
WHERE trip_distance BETWEEN 0.5 AND 25 AND tip_percentage BETWEEN 0 AND 100
"""

DISTANCE_TIP_CORRELATION_SQL = with_inputs(
    f"""
SELECT {round_sql('CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL '
                  'ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END', 4)} AS r,
       count(*) AS n_rows
FROM pts
""",
    fact=FACT_TRIPS_SQL,
    pts=ORDINARY_TRIPS_SQL,
)

DISTANCE_TIP_HEXBIN_SQL = with_inputs(
    """
SELECT x0 + cu * sx AS cx, y0 + cv * sy AS cy, count(*) AS trips
FROM (
  SELECT CASE WHEN d_off <= d_int THEN ou ELSE iu END AS cu,
         CASE WHEN d_off <= d_int THEN ov ELSE iv END AS cv, x0, y0, sx, sy
  FROM (
    SELECT *, (u - iu) * (u - iu) + 3 * (v - iv) * (v - iv) AS d_int,
              (u - ou) * (u - ou) + 3 * (v - ov) * (v - ov) AS d_off
    FROM (
      SELECT *, floor(u + 0.5) AS iu, floor(v + 0.5) AS iv, floor(u) + 0.5 AS ou, floor(v) + 0.5 AS ov
      FROM (SELECT pts.*, g.*, (x - x0) / sx AS u, (y - y0) / sy AS v FROM pts CROSS JOIN g)
    )
  )
)
GROUP BY cu, cv, x0, y0, sx, sy
""",
    fact=FACT_TRIPS_SQL,
    pts=ORDINARY_TRIPS_SQL,
    e="SELECT min(x) AS a, max(x) AS b, min(y) AS c, max(y) AS d FROM pts",
    w="""SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS x0, CASE WHEN a = b THEN b + 0.5 ELSE b END AS x1,
                CASE WHEN c = d THEN c - 0.5 ELSE c END AS y0, CASE WHEN c = d THEN d + 0.5 ELSE d END AS y1
         FROM e WHERE a IS NOT NULL""",
    g="SELECT x0, y0, (x1 - x0) / 40 AS sx, (y1 - y0) / 23 AS sy FROM w",
)

REJECT_REASON_SQL = f"""
CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
     WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
     WHEN NOT coalesce(fare_amount > 0, false) THEN 'bad_fare'
     WHEN NOT coalesce(trip_distance > 0, false) THEN 'bad_distance'
     WHEN {TRIP_DURATION_SQL} <= 0 OR {TRIP_DURATION_SQL} >= 300 THEN 'bad_duration' END
"""

TRIP_REJECTS_SQL = with_inputs(
    f"""
SELECT source_period, reason, tpep_pickup_datetime, tpep_dropoff_datetime,
       {TRIP_DURATION_SQL} AS duration_minutes, trip_distance, fare_amount,
       pu_location_id AS PULocationID, total_amount
FROM judged WHERE reason IS NOT NULL
""",
    raw=RAW_TRIPS_SQL,
    judged=f"SELECT *, {REJECT_REASON_SQL} AS reason FROM raw",
)

TRIP_PERIOD_QUALITY_SQL = with_inputs(
    """
SELECT c.source_period, c.rows_read, c.rows_kept, CAST(coalesce(d.duplicate_rows, 0) AS BIGINT) AS duplicate_rows,
       c.outside_month, c.missing_time, c.bad_fare, c.bad_distance, c.bad_duration
FROM c LEFT JOIN d ON c.source_period = d.source_period
""",
    raw=RAW_TRIPS_SQL,
    judged=f"SELECT *, {REJECT_REASON_SQL} AS reason FROM raw",
    c="""SELECT source_period, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_kept,
                count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                                 AND strftime(tpep_pickup_datetime, '%Y-%m') <> source_period) AS outside_month,
                count(*) FILTER (WHERE reason IN ('missing_pickup', 'missing_dropoff')) AS missing_time,
                count(*) FILTER (WHERE reason = 'bad_fare') AS bad_fare,
                count(*) FILTER (WHERE reason = 'bad_distance') AS bad_distance,
                count(*) FILTER (WHERE reason = 'bad_duration') AS bad_duration
         FROM judged GROUP BY source_period""",
    d="""SELECT source_period, sum(n) AS duplicate_rows FROM (
           SELECT source_period, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records) x
                                             WHERE x.source_period = t.source_period) AS n
           FROM trip_records t GROUP BY source_period
           UNION ALL
           SELECT source_period, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records_legacy) x
                                             WHERE x.source_period = t.source_period) AS n
           FROM trip_records_legacy t GROUP BY source_period)
         GROUP BY source_period""",
)

HEAVY_HITTER_ZONES_APPROX_SQL = with_inputs(
    """
SELECT z.pu_location_id, z.est_trips FROM z CROSS JOIN t
WHERE z.pu_location_id IS NOT NULL AND z.est_trips >= 0.01 * t.total
""",
    fact=FACT_TRIPS_SQL,
    z="SELECT pu_location_id, count(*) AS est_trips FROM fact GROUP BY pu_location_id",
    t="SELECT sum(est_trips) AS total FROM z",
)

TRIP_SPEED_OUTLIERS_SQL = with_inputs(
    """
SELECT source_period, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       trip_duration_minutes, speed_mph, period_trips,
       count(*) OVER (PARTITION BY source_period) AS period_outliers
FROM (SELECT *, trip_distance / trip_duration_minutes * 60 AS speed_mph,
             count(*) OVER (PARTITION BY source_period) AS period_trips FROM fact)
WHERE speed_mph > 100
""",
    fact=FACT_TRIPS_SQL,
)

ZONE_PROFILE_SQL = with_inputs(
    """
SELECT i.id AS location_id, z.borough, z.zone_name, coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs,
       coalesce(p.revenue, 0) AS revenue, t.do_location_id AS top_destination_id, tz.zone_name AS top_destination_name
FROM ids i
LEFT JOIN zone_lookup z ON z.location_id = i.id
LEFT JOIN (SELECT pu_location_id, count(*) AS n, sum(total_amount) AS revenue FROM fact GROUP BY 1) p ON p.pu_location_id = i.id
LEFT JOIN (SELECT do_location_id, count(*) AS n FROM fact GROUP BY 1) d ON d.do_location_id = i.id
LEFT JOIN top t ON t.pu_location_id = i.id
LEFT JOIN zone_lookup tz ON tz.location_id = t.do_location_id
""",
    fact=FACT_TRIPS_SQL,
    ids="""SELECT location_id AS id FROM zone_lookup UNION SELECT pu_location_id FROM fact WHERE pu_location_id IS NOT NULL
           UNION SELECT do_location_id FROM fact WHERE do_location_id IS NOT NULL""",
    top="""SELECT pu_location_id, CAST(do_location_id AS BIGINT) AS do_location_id FROM fact WHERE do_location_id IS NOT NULL
           GROUP BY pu_location_id, do_location_id QUALIFY row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id) = 1""",
)

ZONE_FLOW_BALANCE_SQL = with_inputs(
    """
SELECT location_id, hour_of_day, count(*) FILTER (WHERE step = 1) AS arrivals, count(*) FILTER (WHERE step = -1) AS departures,
       CAST(sum(step) AS BIGINT) AS balance
FROM (SELECT do_location_id AS location_id, hour(tpep_dropoff_datetime) AS hour_of_day, 1 AS step FROM fact
      UNION ALL SELECT pu_location_id, hour(tpep_pickup_datetime), -1 FROM fact)
WHERE location_id IS NOT NULL GROUP BY 1, 2
""",
    fact=FACT_TRIPS_SQL,
)

# Each trip is cut at whole hours, and the pieces of an hour are counted by themselves.
TRIPS_IN_PROGRESS_SQL = with_inputs(
    """
SELECT p.hour_start, coalesce(s.n, 0) AS trips_started, p.peak_trips, p.peak_at, m.mean_trips
FROM (SELECT h AS hour_start, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM running GROUP BY h) p
JOIN (SELECT h, CAST(sum(epoch_us(e) - epoch_us(s)) AS DOUBLE) / 3600000000 AS mean_trips FROM pieces GROUP BY h) m ON m.h = p.hour_start
LEFT JOIN (SELECT date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM fact GROUP BY 1) s ON s.h = p.hour_start
""",
    fact=FACT_TRIPS_SQL,
    hours="""SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b,
                    unnest(generate_series(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
             FROM fact""",
    pieces="SELECT h, greatest(a, h) AS s, least(b, h + INTERVAL 1 HOUR) AS e FROM hours",
    running="""SELECT h, moment, CAST(sum(step) OVER (PARTITION BY h ORDER BY moment) AS BIGINT) AS n
               FROM (SELECT h, s AS moment, 1 AS step FROM pieces UNION ALL SELECT h, e, -1 FROM pieces)""",
)
