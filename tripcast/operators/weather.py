"""Weather snapshots → readings of the weather dimension.

Two transforms exist and are kept apart on purpose:

* ``normalize_weather`` — the scheduled day load: keeps readings without a
  temperature, falls back from collection time to observation time,
  matches conditions in any case with ``Other`` as default, and numbers
  weekdays 0 = Sunday.
* ``normalize_weather_strict`` — the one-hour variant: drops readings
  without a temperature, trusts collection time only, matches exact
  spellings with ``Clear`` as default, numbers weekdays 1 = Sunday and
  narrows measures to 32-bit floats.

Both are single projections over the snapshot rows: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions import time as tt
from tripcast.functions import weather as wf


def _stamp_columns(snapshots: DataFrame) -> dict[str, Column]:
    """The collector stamps; a snapshot source lacking one reads it as NULL."""
    names = {"_ingested_at": "string", "ingested_at": "string", "dt": "bigint"}
    return {
        name: F.col(name) if name in snapshots.columns else F.lit(None).cast(kind)
        for name, kind in names.items()
    }


def normalize_weather(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One reading per snapshot row, repeats and missing temperatures kept.

    ``carry`` names snapshot columns to keep after the reading's columns.
    """
    stamps = _stamp_columns(snapshots)
    recorded_at = wf.event_time(stamps)
    return snapshots.select(
        recorded_at.alias("recorded_at"),
        F.col("main.temp").cast("double").alias("temperature"),
        F.col("main.feels_like").cast("double").alias("feels_like"),
        wf.truncate_to_int(F.col("main.humidity")).alias("humidity"),
        F.col("wind.speed").cast("double").alias("wind_speed"),
        wf.truncate_to_int(F.col("wind.deg")).alias("wind_deg"),
        wf.primary_condition(F.col("weather"), "main").alias("weather_main"),
        wf.primary_condition(F.col("weather"), "description").alias("weather_description"),
        wf.weather_category(wf.primary_condition(F.col("weather"), "main")).alias("weather_category"),
        tt.utc_hour(recorded_at).alias("pickup_hour"),
        tt.utc_weekday(recorded_at, sunday=0).alias("day_of_week"),
        F.coalesce(wf.collection_time(stamps), recorded_at).alias("ingested_at"),
        *carry,
    )


def normalize_weather_strict(snapshots: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The one-hour variant; ``ingested_at`` defaults to the load time."""
    stamps = _stamp_columns(snapshots)
    recorded_at = tt.parse_iso_instant(stamps["_ingested_at"])
    main = wf.primary_condition(F.col("weather"), "main")
    return snapshots.where(F.col("main.temp").isNotNull()).select(
        recorded_at.alias("recorded_at"),
        wf.as_float32(F.col("main.temp")).alias("temperature"),
        wf.as_float32(F.col("main.feels_like")).alias("feels_like"),
        wf.truncate_to_int(F.col("main.humidity")).alias("humidity"),
        wf.as_float32(F.col("wind.speed")).alias("wind_speed"),
        wf.truncate_to_int(F.col("wind.deg")).alias("wind_deg"),
        main.alias("weather_main"),
        wf.primary_condition(F.col("weather"), "description").alias("weather_description"),
        wf.weather_category_strict(main).alias("weather_category"),
        tt.utc_hour(recorded_at).alias("pickup_hour"),
        tt.utc_weekday(recorded_at, sunday=1).alias("day_of_week"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def weather_daily_summary(readings: DataFrame) -> DataFrame:
    """Per UTC date: readings, temperature range and mean, mean wind, and how
    many readings were rainy or stormy."""
    return (
        readings.where(F.col("recorded_at").isNotNull())
        .groupBy(tt.utc_date(F.col("recorded_at")).alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("temp_min"),
            F.max("temperature").alias("temp_max"),
            F.avg("temperature").alias("temp_mean"),
            F.avg("wind_speed").alias("mean_wind_speed"),
            F.count(F.when(F.col("weather_category") == "Rainy", 1)).alias("rainy_readings"),
            F.count(F.when(F.col("weather_category") == "Stormy", 1)).alias("stormy_readings"),
        )
    )


def weather_gap_hours(readings: DataFrame) -> DataFrame:
    """Whole UTC hours between the first and last reading in which no reading
    falls (collection outages).

    The hour grid is generated by ``spark.range`` across executors rather than
    as one array, then anti-joined with the distinct reading hours.
    """
    spark = readings.sparkSession
    hours = (
        readings.where(F.col("recorded_at").isNotNull())
        .select(F.floor(F.unix_micros("recorded_at") / F.lit(3_600_000_000)).alias("hour_index"))
        .distinct()
    )
    bounds = hours.agg(F.min("hour_index").alias("a"), F.max("hour_index").alias("b")).first()
    if bounds is None or bounds["a"] is None:
        return spark.createDataFrame([], "hour_start timestamp")
    grid = spark.range(bounds["a"], bounds["b"] + 1).withColumnRenamed("id", "hour_index")
    return grid.join(hours, "hour_index", "left_anti").select(
        F.timestamp_seconds(F.col("hour_index") * F.lit(3600)).alias("hour_start")
    )


def late_weather_readings(snapshots: DataFrame, threshold_minutes: float = 60) -> DataFrame:
    """Snapshots collected more than ``threshold_minutes`` after observation."""
    stamps = _stamp_columns(snapshots)
    collected = wf.collection_time(stamps)
    observed = F.timestamp_seconds(stamps["dt"])
    delay = (F.unix_micros(collected) - F.unix_micros(observed)) / F.lit(60_000_000)
    return (
        snapshots.select(
            "source_file",
            observed.alias("observed_at"),
            collected.alias("collected_at"),
            delay.alias("delay_minutes"),
        )
        .where(F.col("collected_at").isNotNull() & (F.col("delay_minutes") > threshold_minutes))
    )


def weather_snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Per landing day: files, distinct files, missing temperature, missing or
    unreadable collection time, missing condition, over-long description."""
    raw_time = F.col("_ingested_at")
    description = wf.primary_condition(F.col("weather"), "description")

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return (
        snapshots.withColumn("landing_day", landing_day(F.col("source_file")))
        .groupBy("landing_day")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct("source_file").alias("distinct_files"),
            count_if(F.col("main").isNull() | F.col("main.temp").isNull()).alias("missing_temp"),
            count_if(raw_time.isNull()).alias("no_time"),
            count_if(raw_time.isNotNull() & tt.parse_iso_instant(raw_time).isNull()).alias("bad_time"),
            count_if(F.coalesce(F.size("weather") <= 0, F.lit(True))).alias("no_condition"),
            count_if(F.char_length(description) > 100).alias("long_text"),
        )
    )


def landing_day(source_file: Column) -> Column:
    """The collection day named by a snapshot's 'nyc/YYYY/MM/DD/' folder."""
    parts = F.regexp_extract(source_file, r"^[^/]+/(\d{4}/\d{2}/\d{2})/", 1)
    return F.when(parts != "", F.try_to_date(parts, "yyyy/MM/dd"))


def day_folder_prefix(day: str, area: str = "nyc") -> str:
    """'nyc/YYYY/MM/DD/' for a 'YYYY-MM-DD' date."""
    year, month, dom = day.split("-")
    return f"{area}/{year}/{month}/{dom}/"


def hour_file_prefix(day: str, hour: int, area: str = "nyc") -> str:
    """'nyc/YYYY/MM/DD/weather_YYYYMMDD_HH' for files collected in one hour."""
    year, month, dom = day.split("-")
    return f"{area}/{year}/{month}/{dom}/weather_{year}{month}{dom}_{hour:02d}"
