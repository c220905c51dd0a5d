"""The landing bucket for monthly trip files: which months exist, which are
still missing, and landing the missing ones.

The month list is generated by Spark (``sequence`` over months) and compared
with the bucket listing by an anti join, so a long backfill range or a large
listing is handled like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where the trip files are published, and where they land in the bucket.
TRIP_FILE_BASE_URI = "https://d37ci6vzurychx.cloudfront.net/trip-data"
TRIP_FILE_FOLDER = "yellow_taxi"
TRIP_FILE_PREFIX = "yellow_tripdata_"


def month_manifest(
    spark: SparkSession,
    start: str,
    end: str,
    base_uri: str = TRIP_FILE_BASE_URI,
) -> DataFrame:
    """One row per month from ``start`` to ``end`` ('YYYY-MM', inclusive):
    source_period, file_name, source_uri and object_path. A reversed range
    gives no rows."""
    first = F.to_date(F.lit(f"{start}-01"))
    last = F.to_date(F.lit(f"{end}-01"))
    months = spark.range(1).select(
        F.explode(
            F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("month")
    )
    year, month = F.year("month"), F.month("month")
    period = F.format_string("%04d-%02d", year, month)
    file_name = F.concat(F.lit(TRIP_FILE_PREFIX), period, F.lit(".parquet"))
    folder = F.format_string(f"{TRIP_FILE_FOLDER}/%04d/%02d/", year, month)
    return months.select(
        period.alias("source_period"),
        file_name.alias("file_name"),
        F.concat(F.lit(base_uri.rstrip("/") + "/"), file_name).alias("source_uri"),
        F.concat(folder, file_name).alias("object_path"),
    )


def pending_months(manifest: DataFrame, landed: DataFrame, force: bool = False) -> DataFrame:
    """Manifest months whose object path is not exactly (case and spaces
    count) an existing object key; every month when ``force``. An empty
    object counts as landed, as an existence check would."""
    if force:
        return manifest
    keys = landed.select(F.col("object_key").alias("object_path")).distinct()
    return manifest.join(keys, "object_path", "left_anti").select(*manifest.columns)
