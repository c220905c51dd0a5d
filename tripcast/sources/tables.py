"""Readers for the raw tables, each with its declared schema.

A *root* is any Hadoop-compatible directory URI holding one Parquet dataset
per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas

TRIP_RECORDS = "trip_records"
TRIP_RECORDS_LEGACY = "trip_records_legacy"
WEATHER_SNAPSHOTS = "weather_snapshots"
WEATHER_PAYLOADS = "weather_payloads"
LANDED_OBJECTS = "landed_objects"
TEMPERATURE_PROFILE = "temperature_profile"
ZONE_LOOKUP = "zone_lookup"
REFRESH_RUNS = "refresh_runs"

_SCHEMAS = {
    TRIP_RECORDS: schemas.RAW_TRIPS,
    TRIP_RECORDS_LEGACY: schemas.RAW_TRIPS_LEGACY,
    WEATHER_SNAPSHOTS: schemas.WEATHER_SNAPSHOT_TABLE,
    WEATHER_PAYLOADS: schemas.WEATHER_PAYLOAD,
    LANDED_OBJECTS: schemas.LANDED_OBJECT,
    TEMPERATURE_PROFILE: schemas.TEMPERATURE_PROFILE,
    ZONE_LOOKUP: schemas.ZONE,
    REFRESH_RUNS: schemas.REFRESH_RUN,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def read_trip_sources(spark: SparkSession, root: str, period: str | None = None) -> list[DataFrame]:
    """Both raw trip formats, current first; optionally one source period only
    (the predicate reaches the Parquet scan, so other periods' row groups are
    skipped)."""
    frames = [read_table(spark, root, TRIP_RECORDS), read_table(spark, root, TRIP_RECORDS_LEGACY)]
    if period is not None:
        frames = [df.where(F.col("source_period") == period) for df in frames]
    return frames


def read_trip_month(spark: SparkSession, landing_root: str, period: str, legacy: bool = False) -> DataFrame:
    """One month's landed trip files under 'yellow_taxi/YYYY/MM/', read with
    the declared schema of the current (or ``legacy``) layout. Rows are not
    checked against the month: a file holds late rows of earlier months.
    The month folder may hold the published file itself or a folder of part
    files landed by Spark; both are read."""
    from tripcast.sources.landing import TRIP_FILE_FOLDER

    year, month = period.split("-")
    schema = schemas.RAW_TRIPS_LEGACY if legacy else schemas.RAW_TRIPS
    folder = f"{landing_root.rstrip('/')}/{TRIP_FILE_FOLDER}/{year}/{month}/"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def read_weather_day(
    spark: SparkSession, landing_root: str, day: str, hour: int, multiline: bool = True, missing_ok: bool = False
) -> DataFrame:
    """Every snapshot file landed for the UTC ``day`` ('YYYY-MM-DD'). The
    run's ``hour`` is checked (0-23) but the whole day is read. A day without
    files raises unless ``missing_ok``. ``multiline`` reads one indented
    object per file, as the collector writes them."""
    from tripcast.operators.weather import day_folder_prefix
    from tripcast.sources.objects import read_snapshot_files

    if not 0 <= hour <= 23:
        raise ValueError(f"hour must be between 0 and 23, got {hour}")
    return _read_snapshots(spark, landing_root, f"{day_folder_prefix(day)}*.json", multiline, missing_ok, read_snapshot_files)


def read_weather_hour(
    spark: SparkSession, landing_root: str, day: str, hour: int, multiline: bool = True, missing_ok: bool = False
) -> DataFrame:
    """The snapshot files named by a collection time in ``hour`` of ``day``."""
    from tripcast.operators.weather import hour_file_prefix
    from tripcast.sources.objects import read_snapshot_files

    return _read_snapshots(spark, landing_root, f"{hour_file_prefix(day, hour)}*.json", multiline, missing_ok, read_snapshot_files)


def _read_snapshots(spark, landing_root, pattern, multiline, missing_ok, reader) -> DataFrame:
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{landing_root.rstrip('/')}/{pattern}")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.globStatus(glob):
        if missing_ok:
            return spark.createDataFrame([], schemas.WEATHER_SNAPSHOT_TABLE)
        raise FileNotFoundError(f"no weather snapshot files match {pattern}")
    return reader(spark, landing_root, pattern, multiline)
