"""The trip fact build: conform raw monthly files, drop invalid trips, derive
duration, bucket, payment label, tip percentage and pickup slot.

Everything here is a narrow transformation (no shuffle) except the quality
report, which aggregates per period and must compare whole raw rows to
count exact copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import trips as tf

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Reject reasons, in the order the rules are checked.
MISSING_PICKUP = "missing_pickup"
MISSING_DROPOFF = "missing_dropoff"
BAD_FARE = "bad_fare"
BAD_DISTANCE = "bad_distance"
BAD_DURATION = "bad_duration"

DURATION_SQL = tf.trip_duration_minutes_sql()

VALID_TRIP_SQL = (
    "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    "AND fare_amount > 0 AND trip_distance > 0 "
    f"AND {DURATION_SQL} > {tf.MIN_DURATION_MINUTES} AND {DURATION_SQL} < {tf.MAX_DURATION_MINUTES}"
)

REJECT_REASON_SQL = (
    f"CASE WHEN tpep_pickup_datetime IS NULL THEN '{MISSING_PICKUP}' "
    f"WHEN tpep_dropoff_datetime IS NULL THEN '{MISSING_DROPOFF}' "
    f"WHEN NOT coalesce(fare_amount > 0, false) THEN '{BAD_FARE}' "
    f"WHEN NOT coalesce(trip_distance > 0, false) THEN '{BAD_DISTANCE}' "
    f"WHEN {DURATION_SQL} <= {tf.MIN_DURATION_MINUTES} OR {DURATION_SQL} >= {tf.MAX_DURATION_MINUTES} "
    f"THEN '{BAD_DURATION}' END"
)


OUTSIDE_MONTH_SQL = (
    "tpep_pickup_datetime IS NOT NULL AND "
    "format_string('%04d-%02d', year(tpep_pickup_datetime), month(tpep_pickup_datetime)) <> source_period"
)


def conformed_columns_sql(raw_columns: list[str]) -> list[str]:
    """Expressions renaming one raw file layout's columns to the fact's names
    and types.

    A layout without ``cbd_congestion_fee`` gets 0.0 for every row; a layout
    that has the column keeps its NULLs. The airport fee is not part of the
    fact and is dropped.
    """
    cbd = "CAST(cbd_congestion_fee AS DOUBLE)" if "cbd_congestion_fee" in raw_columns else "0.0D"
    return [
        "CAST(VendorID AS INT) AS vendor_id",
        "CAST(tpep_pickup_datetime AS TIMESTAMP_NTZ) AS tpep_pickup_datetime",
        "CAST(tpep_dropoff_datetime AS TIMESTAMP_NTZ) AS tpep_dropoff_datetime",
        "CAST(passenger_count AS DOUBLE) AS passenger_count",
        "CAST(trip_distance AS DOUBLE) AS trip_distance",
        "CAST(RatecodeID AS DOUBLE) AS rate_code_id",
        "CAST(store_and_fwd_flag AS STRING) AS store_and_fwd_flag",
        "CAST(PULocationID AS INT) AS pu_location_id",
        "CAST(DOLocationID AS INT) AS do_location_id",
        "TRY_CAST(payment_type AS INT) AS payment_type",
        *[f"CAST({c} AS DOUBLE) AS {c}" for c in MONEY_COLUMNS],
        f"{cbd} AS cbd_congestion_fee",
        "CAST(source_period AS STRING) AS source_period",
    ]


def conform_raw_trips(raw: DataFrame) -> DataFrame:
    """One raw file layout renamed and cast to the fact's columns. This must
    run per layout, before any union, or an absent fee column would turn
    into NULL instead of 0.0."""
    return raw.selectExpr(*conformed_columns_sql(raw.columns))


def union_conformed(*raw_frames: DataFrame) -> DataFrame:
    """Conform each raw layout, then stack them (a union is free: no shuffle)."""
    return reduce(DataFrame.unionByName, [conform_raw_trips(df) for df in raw_frames])


def reject_reason() -> Column:
    """The first validity rule a conformed trip breaks, or NULL if it is valid."""
    return F.expr(REJECT_REASON_SQL)


def fact_columns_sql(ingested_at_sql: str = "current_timestamp()") -> list[str]:
    """The fact's columns, in order, over a conformed valid trip."""
    derived = {
        "trip_duration_minutes": DURATION_SQL,
        "distance_bucket": tf.distance_bucket_sql(),
        "payment_label": tf.payment_label_sql(),
        "tip_percentage": tf.tip_percentage_sql(),
        "pickup_hour": tf.pickup_hour_sql(),
        "pickup_day_of_week": tf.pickup_weekday_sql(),
        "ingested_at": ingested_at_sql,
    }
    return [
        f"CAST({derived[f.name]} AS {f.dataType.simpleString()}) AS {f.name}" if f.name in derived else f.name
        for f in schemas.FACT_TRIPS.fields
    ]


def clean_conformed(conformed: DataFrame, ingested_at_sql: str = "current_timestamp()") -> DataFrame:
    """Keep valid trips and derive the fact's measures, in fact column order.

    The four plain predicates reach the Parquet scan as pushed filters; the
    duration test is computed. ``ingested_at_sql`` (SQL text) defaults to the
    load time.
    """
    return conformed.where(VALID_TRIP_SQL).selectExpr(*fact_columns_sql(ingested_at_sql))


def clean_trips(*raw_frames: DataFrame, ingested_at_sql: str = "current_timestamp()") -> DataFrame:
    """The trip fact rows of one or more raw trip frames of either layout.

    Repeated raw rows stay repeated: trips carry no key, so identical rows
    cannot be told apart from two real trips.
    """
    return clean_conformed(union_conformed(*raw_frames), ingested_at_sql)


def trip_rejects(*raw_frames: DataFrame) -> DataFrame:
    """The raw rows the fact build drops, each with the first rule it breaks."""
    return (
        union_conformed(*raw_frames)
        .selectExpr(
            "source_period",
            f"{REJECT_REASON_SQL} AS reason",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            f"{DURATION_SQL} AS duration_minutes",
            "trip_distance",
            "fare_amount",
            "pu_location_id AS PULocationID",
            "total_amount",
        )
        .where("reason IS NOT NULL")
    )


QUALITY_COLUMNS = [
    "rows_read",
    "rows_kept",
    "duplicate_rows",
    "outside_month",
    "missing_time",
    "bad_fare",
    "bad_distance",
    "bad_duration",
]


def _weighted_period_counts(raw: DataFrame) -> DataFrame:
    """All quality counts of one raw layout from a single grouping of
    its rows by every column: each distinct row is judged once and weighted
    by its copies ``_n``."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    judged = distinct_rows.selectExpr(*conformed_columns_sql(raw.columns), "_n").selectExpr(
        "*", f"{REJECT_REASON_SQL} AS reason"
    )
    return judged.groupBy("source_period").agg(
        F.expr("sum(_n)").alias("rows_read"),
        F.expr("sum(_n) FILTER (WHERE reason IS NULL)").alias("rows_kept"),
        F.expr("sum(_n - 1)").alias("duplicate_rows"),
        F.expr(f"sum(_n) FILTER (WHERE {OUTSIDE_MONTH_SQL})").alias("outside_month"),
        F.expr(f"sum(_n) FILTER (WHERE reason IN ('{MISSING_PICKUP}', '{MISSING_DROPOFF}'))").alias("missing_time"),
        F.expr(f"sum(_n) FILTER (WHERE reason = '{BAD_FARE}')").alias("bad_fare"),
        F.expr(f"sum(_n) FILTER (WHERE reason = '{BAD_DISTANCE}')").alias("bad_distance"),
        F.expr(f"sum(_n) FILTER (WHERE reason = '{BAD_DURATION}')").alias("bad_duration"),
    )


def trip_period_quality(*raw_frames: DataFrame) -> DataFrame:
    """Per source period: rows read and kept, exact duplicates, pickups outside
    the file's month, and rejects by first failing rule.

    Duplicates are counted within each raw layout (rows of different layouts
    never compare equal). Each layout is read once and grouped by all its
    columns, and every count is taken from that grouping.
    """
    per_layout = reduce(DataFrame.unionByName, [_weighted_period_counts(df) for df in raw_frames])
    return per_layout.groupBy("source_period").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COLUMNS]
    )


# Faster trips than this, in miles an hour, cannot be real.
MAX_SPEED_MPH = 100.0


def _speed_mph() -> Column:
    """Trip distances are miles, whatever the bucket labels say."""
    return F.col("trip_distance") / F.col("trip_duration_minutes") * 60


def speed_outlier_counts(fact: DataFrame, max_speed: float = MAX_SPEED_MPH) -> DataFrame:
    """Per source period: its trips and how many are faster than ``max_speed``."""
    return fact.groupBy("source_period").agg(
        F.count("*").alias("period_trips"), F.count_if(_speed_mph() > max_speed).alias("period_outliers")
    )


def trip_speed_outliers(fact: DataFrame, counts: DataFrame, max_speed: float = MAX_SPEED_MPH) -> DataFrame:
    """The trips faster than ``max_speed`` with the ``counts`` of their
    period: one row a month, so small that trips stay where they are."""
    fast = fact.withColumn("speed_mph", _speed_mph()).where(F.col("speed_mph") > max_speed)
    return fast.join(F.broadcast(counts), "source_period").select(
        "source_period",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "trip_duration_minutes",
        "speed_mph",
        "period_trips",
        "period_outliers",
    )
