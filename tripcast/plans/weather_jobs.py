"""Jobs over weather, alone or joined with trips. Each takes a session and a
table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import enrich, marts, observed, reports, slots
from tripcast.operators import weather as weather_ops
from tripcast.operators.conform import conform_weather_rows as conform_readings
from tripcast.operators.conform import overlong_weather_rows
from tripcast.plans import inputs
from tripcast.operators.reports import asc, desc
from tripcast.operators.reports import order_report as order
from tripcast.plans.dimension import with_weather_ids
from tripcast.plans.inputs import ENRICHED_TRIP_COLUMNS_SQL, FACT_TRIPS_SQL, READINGS_SQL, SLOT_AGGREGATES_SQL
from tripcast.plans.inputs import SNAPSHOT_TIMES_SQL, enriched_sql, iso_instant_sql, readings_sql, round_sql, with_inputs
from tripcast.plans.inputs import TRIP_ENRICHED_SQL as ENRICHED_SQL
from tripcast.plans.inputs import WEATHER_SLOTS_SQL as SLOTS_SQL
from tripcast.session import work_dir
from tripcast.sources import payloads
from tripcast.sources.tables import TEMPERATURE_PROFILE, WEATHER_PAYLOADS, read_table


def normalize_weather(spark: SparkSession, root: str) -> DataFrame:
    """Readings of every landed snapshot, by the scheduled transform's rules."""
    return inputs.readings(spark, root)


def normalize_weather_strict(spark: SparkSession, root: str) -> DataFrame:
    """Readings by the one-hour transform's rules (drops missing temperatures)."""
    return weather_ops.normalize_weather_strict(inputs.snapshots(spark, root))


def conform_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings cast to the dimension's types and written to a fresh table,
    read back; those with text longer than a column allows go to a quarantine
    table with the names of the columns."""
    run = work_dir(spark, "conform-weather-rows")
    readings = inputs.readings(spark, root)
    overlong_weather_rows(readings).write.parquet(f"{run}/quarantine")
    rows = conform_readings(readings)
    rows.write.parquet(f"{run}/readings")
    return spark.read.schema(rows.schema).parquet(f"{run}/readings")


def assign_weather_id(spark: SparkSession, root: str) -> DataFrame:
    """Readings with dense ids 1..n in event-time order."""
    return with_weather_ids(inputs.readings(spark, root), 0)


def weather_slots(spark: SparkSession, root: str) -> DataFrame:
    """Weather summarised per hour and weekday slot, as the enriched mart joins it."""
    return inputs.slots(spark, root)


def weather_slots_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Weather summarised per local wall-clock hour and weekday."""
    return slots.weather_slots_local_time(inputs.snapshots(spark, root))


def fill_weather_slots(spark: SparkSession, root: str) -> DataFrame:
    """All 168 slots, with profile temperatures where a slot has none."""
    return slots.fill_weather_slots(inputs.slots(spark, root), read_table(spark, root, TEMPERATURE_PROFILE))


def weather_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings, temperature range and mean, wind, rainy and stormy counts per UTC day."""
    return weather_ops.weather_daily_summary(inputs.readings(spark, root))


def weather_gap_hours(spark: SparkSession, root: str) -> DataFrame:
    """UTC hours without any reading between the first and last reading."""
    return weather_ops.weather_gap_hours(inputs.readings(spark, root))


def late_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots collected more than an hour after observation."""
    return weather_ops.late_weather_readings(inputs.snapshots(spark, root))


def weather_snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: files, copies, missing temperatures, bad times, missing conditions, long text."""
    return weather_ops.weather_snapshot_quality(inputs.snapshots(spark, root))


def weather_payload_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every landable provider response as a snapshot file, quarantine
    the rest, and return the landed rows (read back from the landing log)."""
    run = work_dir(spark, "weather-payload-landing")
    responses = read_table(spark, root, WEATHER_PAYLOADS)
    return payloads.land_responses(responses, f"{run}/landing", f"{run}/landed", f"{run}/quarantine")


def weather_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Provider responses that cannot be landed, with the reason."""
    return payloads.weather_payload_rejects(read_table(spark, root, WEATHER_PAYLOADS))


def trip_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with its slot's weather, weekdays compared as the mart always has."""
    return inputs.enriched(spark, root)


def trip_enriched_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with the weather of its own hour and weekday."""
    return enrich.trip_enriched_aligned(inputs.fact(spark, root), inputs.slots(spark, root))


def trip_enriched_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with weather summarised by local wall-clock slot."""
    local = slots.weather_slots_local_time(inputs.snapshots(spark, root))
    return enrich.trip_enriched_local_time(inputs.fact(spark, root), local)


def trip_summary_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hourly summary mart: trips and mean measures per hour and weather category."""
    summary = marts.trip_summary_per_hour(inputs.enriched(spark, root))
    return order(summary, asc("pickup_hour"), asc("weather_category"))


def high_value_customers(spark: SparkSession, root: str) -> DataFrame:
    """The high-value pickup zone mart, largest spend first."""
    return order(inputs.high_value(spark, root), desc("total_spent"))


def high_value_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Enriched trips in high-value zones with their zone's measures."""
    enriched = inputs.enriched(spark, root)
    return marts.high_value_zone_trips(enriched, marts.high_value_customers(enriched))


def high_value_zones_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: high-value zones with trips and their trip-weighted mean tip percentage."""
    return order(reports.high_value_zones_by_hour(inputs.enriched(spark, root)), asc("pickup_hour"))


def trip_reading_pairs_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Trips, readings and trip x reading pairs per slot."""
    return slots.trip_reading_pairs_by_slot(inputs.fact(spark, root), inputs.readings(spark, root))


def weather_slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Readings and trips in each of the 168 slots."""
    return slots.weather_slot_coverage(inputs.fact(spark, root), inputs.readings(spark, root))


def peak_hours_temperature(spark: SparkSession, root: str) -> DataFrame:
    """The ten hours with most trip x reading pairs and their mean temperature."""
    return reports.peak_hours_temperature(inputs.fact(spark, root), inputs.readings(spark, root))


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    """Pairs, wind, duration and tipping per reading category."""
    return order(reports.weather_impact(inputs.fact(spark, root), inputs.readings(spark, root)), desc("nb_trips"))


def weather_impact_per_trip(spark: SparkSession, root: str) -> DataFrame:
    """Wind, duration and tipping per slot category, each trip counted once."""
    return reports.weather_impact_per_trip(inputs.fact(spark, root), inputs.slots(spark, root))


def behaviour_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per category: trips and unweighted means of the hourly summary's means."""
    by_weather = reports.behaviour_by_weather(marts.trip_summary_per_hour(inputs.enriched(spark, root)))
    return order(by_weather, desc("total_trips"))


def behaviour_by_weather_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Per category: trips and means with every trip weighing the same."""
    return reports.behaviour_by_weather_weighted(inputs.enriched(spark, root))


def tips_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip percentage, tip and total per known weather category."""
    return order(reports.tips_by_weather(inputs.enriched(spark, root)), desc("avg_tip_pct"))


def zone_weather_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone: trips and tips in clear against wet weather of the trip's own slot."""
    aligned = enrich.trip_enriched_aligned(inputs.fact(spark, root), inputs.slots(spark, root))
    return reports.zone_weather_sensitivity(aligned)


def trip_weather_at_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with the weather last observed before its pickup."""
    return observed.trip_weather_at_pickup(inputs.fact(spark, root), inputs.snapshots(spark, root))


def weather_demand_lift(spark: SparkSession, root: str) -> DataFrame:
    """Trips an hour in each kind of weather against the usual number."""
    return observed.weather_demand_lift(inputs.fact(spark, root), inputs.snapshots(spark, root))


def tip_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What moves the tip percentage of card trips, by linear regression."""
    return observed.tip_drivers(inputs.fact(spark, root), inputs.snapshots(spark, root))


# DuckDB SQL over the raw tables stating what each job above returns.

NORMALIZE_WEATHER_SQL = READINGS_SQL

WEATHER_SLOTS_SQL = SLOTS_SQL

LOCAL_SLOTS_SQL = with_inputs(
    f"""
SELECT CAST(hour(lt) AS INTEGER) AS local_hour, CAST(dayofweek(lt) + 1 AS INTEGER) AS local_weekday,
       {SLOT_AGGREGATES_SQL}
FROM (SELECT *, timezone('UTC', recorded_at) + to_seconds(timezone) AS lt FROM readings)
GROUP BY 1, 2
""",
    readings=readings_sql(", timezone"),
)

WEATHER_SLOTS_LOCAL_TIME_SQL = LOCAL_SLOTS_SQL

FILL_WEATHER_SLOTS_SQL = with_inputs(
    """
SELECT g.pickup_hour, g.day_of_week, coalesce(s.temperature, p.temperature) AS temperature,
       s.feels_like, s.humidity, s.wind_speed, s.weather_main, s.weather_description, s.weather_category,
       (s.temperature IS NULL AND p.temperature IS NOT NULL) AS filled
FROM grid g
LEFT JOIN slots s ON g.pickup_hour = s.pickup_hour AND g.day_of_week = s.day_of_week
LEFT JOIN temperature_profile p ON p.hour_of_day = g.pickup_hour
""",
    slots=SLOTS_SQL,
    grid="""SELECT CAST(h.range AS INTEGER) AS pickup_hour, CAST(d.range AS INTEGER) AS day_of_week
            FROM range(24) h CROSS JOIN range(7) d""",
)

WEATHER_DAILY_SUMMARY_SQL = with_inputs(
    """
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS reading_date, count(*) AS readings,
       min(temperature) AS temp_min, max(temperature) AS temp_max, avg(temperature) AS temp_mean,
       avg(wind_speed) AS mean_wind_speed,
       count(*) FILTER (WHERE weather_category = 'Rainy') AS rainy_readings,
       count(*) FILTER (WHERE weather_category = 'Stormy') AS stormy_readings
FROM readings WHERE recorded_at IS NOT NULL GROUP BY 1
""",
    readings=READINGS_SQL,
)

WEATHER_GAP_HOURS_SQL = with_inputs(
    """
SELECT timezone('UTC', hr) AS hour_start FROM grid WHERE hr NOT IN (SELECT hr FROM hours)
""",
    readings=READINGS_SQL,
    hours="""SELECT DISTINCT date_trunc('hour', timezone('UTC', recorded_at)) AS hr
             FROM readings WHERE recorded_at IS NOT NULL""",
    grid="""SELECT unnest(generate_series(min(hr), max(hr), INTERVAL 1 HOUR)) AS hr
            FROM hours HAVING min(hr) IS NOT NULL""",
)

LATE_WEATHER_READINGS_SQL = with_inputs(
    """
SELECT source_file, observed_at, collected_at,
       (epoch_us(collected_at) - epoch_us(observed_at)) / 60000000 AS delay_minutes
FROM times
WHERE collected_at IS NOT NULL AND (epoch_us(collected_at) - epoch_us(observed_at)) / 60000000 > 60
""",
    stamped=SNAPSHOT_TIMES_SQL,
    times="SELECT source_file, to_timestamp(dt) AS observed_at, coalesce(c1, c2) AS collected_at FROM stamped",
)

WEATHER_SNAPSHOT_QUALITY_SQL = f"""
SELECT CAST(try_strptime(regexp_extract(source_file, '^[^/]+/(\\d{{4}}/\\d{{2}}/\\d{{2}})/', 1), '%Y/%m/%d') AS DATE)
         AS landing_day,
       count(*) AS files, count(DISTINCT source_file) AS distinct_files,
       count(*) FILTER (WHERE "main" IS NULL OR struct_extract("main", 'temp') IS NULL) AS missing_temp,
       count(*) FILTER (WHERE _ingested_at IS NULL) AS no_time,
       count(*) FILTER (WHERE _ingested_at IS NOT NULL AND ({iso_instant_sql('_ingested_at')}) IS NULL) AS bad_time,
       count(*) FILTER (WHERE weather IS NULL OR len(weather) = 0) AS no_condition,
       count(*) FILTER (WHERE length(struct_extract(weather[1], 'description')) > 100) AS long_text
FROM weather_snapshots GROUP BY 1
"""

WEATHER_PAYLOAD_REJECTS_SQL = """
SELECT fetch_id, requested_at, status_code, reason FROM (
  SELECT *, CASE
    WHEN status_code IS NULL OR status_code NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty_body'
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM weather_payloads)
WHERE reason IS NOT NULL
"""

TRIP_ENRICHED_SQL = ENRICHED_SQL

TRIP_ENRICHED_ALIGNED_SQL = enriched_sql(1)

TRIP_ENRICHED_LOCAL_TIME_SQL = with_inputs(
    f"""
SELECT {ENRICHED_TRIP_COLUMNS_SQL}
FROM fact f LEFT JOIN slots s ON f.pickup_hour = s.local_hour AND f.pickup_day_of_week = s.local_weekday
""",
    fact=FACT_TRIPS_SQL,
    slots=LOCAL_SLOTS_SQL,
)

TRIP_SUMMARY_PER_HOUR_SQL = with_inputs(
    """
SELECT pickup_hour, weather_category, count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance, avg(trip_duration_minutes) AS avg_trip_duration_minutes,
       avg(fare_amount) AS avg_fare_amount, avg(tip_amount) AS avg_tip_amount,
       avg(tip_percentage) AS avg_tip_percentage, avg(total_amount) AS avg_total_amount,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
FROM enriched GROUP BY pickup_hour, weather_category
""",
    enriched=ENRICHED_SQL,
)

HIGH_VALUE_ZONES_SQL = """
SELECT pu_location_id, count(*) AS total_trips, sum(total_amount) AS total_spent,
       avg(tip_percentage) AS avg_tip_percentage, avg(trip_distance) AS avg_trip_distance,
       avg(total_amount) AS avg_ticket
FROM enriched GROUP BY pu_location_id
HAVING count(*) > 10 AND sum(total_amount) > 300 AND avg(tip_percentage) > 15
"""

HIGH_VALUE_CUSTOMERS_SQL = with_inputs(HIGH_VALUE_ZONES_SQL, enriched=ENRICHED_SQL)

HIGH_VALUE_ZONE_TRIPS_SQL = with_inputs(
    """
SELECT e.pu_location_id, e.pickup_hour, e.tpep_pickup_datetime, e.total_amount, e.tip_percentage,
       z.total_trips AS zone_total_trips, z.total_spent AS zone_total_spent,
       z.avg_tip_percentage AS zone_avg_tip_percentage
FROM enriched e JOIN zones z ON e.pu_location_id = z.pu_location_id
""",
    enriched=ENRICHED_SQL,
    zones=HIGH_VALUE_ZONES_SQL,
)

HIGH_VALUE_ZONES_BY_HOUR_SQL = with_inputs(
    f"""
SELECT e.pickup_hour, count(DISTINCT e.pu_location_id) AS nb_zones_hv,
       {round_sql('avg(z.avg_tip_percentage)', 2)} AS avg_tip_pct
FROM enriched e JOIN zones z ON e.pu_location_id = z.pu_location_id
GROUP BY e.pickup_hour
""",
    enriched=ENRICHED_SQL,
    zones=HIGH_VALUE_ZONES_SQL,
)

TRIP_READING_PAIRS_BY_SLOT_SQL = with_inputs(
    """
SELECT t.pickup_hour, t.day_of_week, t.trips, r.readings, t.trips * r.readings AS pairs
FROM (SELECT pickup_hour, pickup_day_of_week AS day_of_week, count(*) AS trips FROM fact GROUP BY 1, 2) t
JOIN (SELECT pickup_hour, day_of_week, count(*) AS readings FROM readings GROUP BY 1, 2) r
  ON t.pickup_hour = r.pickup_hour AND t.day_of_week = r.day_of_week
""",
    fact=FACT_TRIPS_SQL,
    readings=READINGS_SQL,
)

WEATHER_SLOT_COVERAGE_SQL = with_inputs(
    """
SELECT g.pickup_hour, g.weekday, coalesce(r.readings, 0) AS readings,
       coalesce(r.readings_with_temp, 0) AS readings_with_temp, coalesce(t.trips, 0) AS trips
FROM grid g
LEFT JOIN (SELECT CAST(hour(timezone('UTC', recorded_at)) AS INTEGER) AS pickup_hour,
                  CAST(dayofweek(timezone('UTC', recorded_at)) + 1 AS INTEGER) AS weekday,
                  count(*) AS readings, count(temperature) AS readings_with_temp
           FROM readings WHERE recorded_at IS NOT NULL GROUP BY 1, 2) r
  ON g.pickup_hour = r.pickup_hour AND g.weekday = r.weekday
LEFT JOIN (SELECT pickup_hour, pickup_day_of_week AS weekday, count(*) AS trips FROM fact GROUP BY 1, 2) t
  ON g.pickup_hour = t.pickup_hour AND g.weekday = t.weekday
""",
    fact=FACT_TRIPS_SQL,
    readings=READINGS_SQL,
    grid="""SELECT CAST(h.range AS INTEGER) AS pickup_hour, CAST(d.range + 1 AS INTEGER) AS weekday
            FROM range(24) h CROSS JOIN range(7) d""",
)

# The reports over trip x reading pairs, written as the plain pair join.
PAIRS_SQL = """
SELECT f.*, r.temperature AS r_temperature, r.wind_speed AS r_wind_speed, r.weather_category AS r_category
FROM fact f JOIN readings r ON f.pickup_hour = r.pickup_hour AND f.pickup_day_of_week = r.day_of_week
"""

PEAK_HOURS_TEMPERATURE_SQL = with_inputs(
    f"""
SELECT pickup_hour, count(*) AS nb_trips, {round_sql('avg(r_temperature)', 1)} AS avg_temp_c
FROM pairs GROUP BY pickup_hour ORDER BY nb_trips DESC, pickup_hour LIMIT 10
""",
    fact=FACT_TRIPS_SQL,
    readings=READINGS_SQL,
    pairs=PAIRS_SQL,
)

WEATHER_IMPACT_SQL = with_inputs(
    f"""
SELECT r_category AS weather_category, count(*) AS nb_trips,
       {round_sql('avg(r_wind_speed)', 2)} AS avg_wind_speed,
       {round_sql('avg(trip_duration_minutes)', 2)} AS avg_duration,
       {round_sql('avg(tip_percentage)', 2)} AS avg_tip_pct
FROM pairs GROUP BY r_category
""",
    fact=FACT_TRIPS_SQL,
    readings=READINGS_SQL,
    pairs=PAIRS_SQL,
)

WEATHER_IMPACT_PER_TRIP_SQL = with_inputs(
    f"""
SELECT s.weather_category, count(*) AS nb_trips, {round_sql('avg(s.wind_speed)', 2)} AS avg_wind_speed,
       {round_sql('avg(f.trip_duration_minutes)', 2)} AS avg_duration,
       {round_sql('avg(f.tip_percentage)', 2)} AS avg_tip_pct
FROM fact f JOIN slots s ON f.pickup_hour = s.pickup_hour AND f.pickup_day_of_week = s.day_of_week
GROUP BY s.weather_category
""",
    fact=FACT_TRIPS_SQL,
    slots=SLOTS_SQL,
)

BEHAVIOUR_BY_WEATHER_SQL = with_inputs(
    f"""
SELECT weather_category, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       {round_sql('avg(avg_trip_duration_minutes)', 2)} AS avg_duration,
       {round_sql('avg(avg_tip_percentage)', 2)} AS avg_tip_pct,
       {round_sql('avg(avg_total_amount)', 2)} AS avg_fare
FROM summary WHERE weather_category IS NOT NULL GROUP BY weather_category
""",
    summary=TRIP_SUMMARY_PER_HOUR_SQL,
)

BEHAVIOUR_BY_WEATHER_WEIGHTED_SQL = with_inputs(
    f"""
SELECT weather_category, count(*) AS total_trips,
       {round_sql('avg(trip_duration_minutes)', 2)} AS avg_duration,
       {round_sql('avg(tip_percentage)', 2)} AS avg_tip_pct,
       {round_sql('avg(total_amount)', 2)} AS avg_fare
FROM enriched WHERE weather_category IS NOT NULL GROUP BY weather_category
""",
    enriched=ENRICHED_SQL,
)

TIPS_BY_WEATHER_SQL = with_inputs(
    f"""
SELECT weather_category, {round_sql('avg(tip_percentage)', 2)} AS avg_tip_pct,
       {round_sql('avg(tip_amount)', 2)} AS avg_tip_amount, {round_sql('avg(total_amount)', 2)} AS avg_total,
       count(*) AS nb_trips
FROM enriched WHERE weather_category IS NOT NULL AND tip_percentage BETWEEN 0 AND 100
GROUP BY weather_category
""",
    enriched=ENRICHED_SQL,
)

ZONE_WEATHER_SENSITIVITY_SQL = with_inputs(
    f"""
SELECT pu_location_id,
       count(*) FILTER (WHERE weather_category = 'Clear') AS trips_clear,
       count(*) FILTER (WHERE weather_category IN ('Rainy', 'Stormy')) AS trips_wet,
       {round_sql("avg(tip_percentage) FILTER (WHERE weather_category = 'Clear')", 2)} AS avg_tip_pct_clear,
       {round_sql("avg(tip_percentage) FILTER (WHERE weather_category IN ('Rainy', 'Stormy'))", 2)} AS avg_tip_pct_wet,
       {round_sql("avg(tip_percentage) FILTER (WHERE weather_category IN ('Rainy', 'Stormy'))"
                  " - avg(tip_percentage) FILTER (WHERE weather_category = 'Clear')", 2)} AS tip_pct_gap
FROM enriched
WHERE pu_location_id IS NOT NULL AND weather_category IN ('Clear', 'Rainy', 'Stormy')
GROUP BY pu_location_id
""",
    enriched=enriched_sql(1),
)

CONFORM_WEATHER_ROWS_SQL = with_inputs(
    """
SELECT * FROM readings
WHERE coalesce(length(weather_main), 0) <= 50 AND coalesce(length(weather_description), 0) <= 100
""",
    readings=READINGS_SQL,
)

# One reading for each local observation time, as (observed_at_local, ...).
OBSERVATIONS_SQL = f"""
SELECT timezone('UTC', to_timestamp(dt)) + to_seconds(timezone) AS observed_at_local,
       arg_max({{'t': temperature, 'h': humidity, 'w': wind_speed, 'c': weather_category}}, source_file) AS m
FROM ({readings_sql(", source_file, dt, timezone")}) WHERE dt IS NOT NULL AND timezone IS NOT NULL GROUP BY 1
"""

TRIP_WEATHER_AT_PICKUP_SQL = with_inputs(
    """
SELECT source_period, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       trip_duration_minutes, tip_percentage, total_amount, observed_at_local,
       (epoch_us(tpep_pickup_datetime) - epoch_us(observed_at_local)) / 60000000 AS weather_age_minutes,
       m.t AS temperature, m.h AS humidity, m.w AS wind_speed, m.c AS weather_category
FROM fact ASOF LEFT JOIN observations ON tpep_pickup_datetime >= observed_at_local
""",
    fact=FACT_TRIPS_SQL,
    observations=OBSERVATIONS_SQL,
)

WEATHER_DEMAND_LIFT_SQL = with_inputs(
    """
SELECT weather_category, count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips, sum(trips) / count(*) AS trips_per_hour,
       avg(usual) AS usual_per_hour, sum(trips) / count(*) / nullif(avg(usual), 0) AS lift
FROM (SELECT *, avg(trips) OVER (PARTITION BY dayofweek(hr), hour(hr)) AS usual FROM counted)
GROUP BY weather_category
""",
    fact=FACT_TRIPS_SQL,
    hours=f"""SELECT date_trunc('hour', observed_at_local) AS hr, arg_max(m.c, observed_at_local) AS weather_category
              FROM ({OBSERVATIONS_SQL}) GROUP BY 1""",
    counted="""SELECT hr, weather_category, count(tpep_pickup_datetime) AS trips
               FROM hours LEFT JOIN fact ON date_trunc('hour', tpep_pickup_datetime) = hr GROUP BY ALL""",
)
