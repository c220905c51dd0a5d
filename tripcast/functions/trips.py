"""Column expressions that derive the trip fact's measures.

Each expression is written once as Spark SQL text over column names and
turned into a Column with ``F.expr``: building the fact projection then costs
one call into the JVM per column instead of one per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the trip files and their labels; other codes have none.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Distance bucket labels and their inclusive upper bounds (the unit is the
# meter's, whatever the label says).
SHORT_BUCKET, SHORT_LIMIT = "0-2km", 2
MEDIUM_BUCKET, MEDIUM_LIMIT = "2-5km", 5
LONG_BUCKET = ">5km"

# Zone ids that stand for unknown places.
UNKNOWN_ZONES = (264, 265)

# Trips must last strictly between these bounds, in minutes.
MIN_DURATION_MINUTES = 0
MAX_DURATION_MINUTES = 300


def trip_duration_minutes_sql(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> str:
    """Minutes between pickup and dropoff, each truncated to whole epoch
    seconds first, so 00:00:00.9 to 00:00:01.1 is 1/60 minute."""
    return f"((unix_timestamp({dropoff}) - unix_timestamp({pickup})) / 60)"


def distance_bucket_sql(distance: str = "trip_distance") -> str:
    return (
        f"CASE WHEN {distance} <= {SHORT_LIMIT} THEN '{SHORT_BUCKET}' "
        f"WHEN {distance} <= {MEDIUM_LIMIT} THEN '{MEDIUM_BUCKET}' ELSE '{LONG_BUCKET}' END"
    )


def payment_label_sql(payment_type: str = "payment_type") -> str:
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items())
    return f"CASE {payment_type} {cases} END"


def tip_percentage_sql(tip: str = "tip_amount", fare: str = "fare_amount") -> str:
    """Tip as a percentage of the fare, narrowed to a 32-bit float and widened
    again, as the fact table has always stored it; NULL tip gives NULL."""
    return f"CASE WHEN {fare} > 0 THEN CAST(CAST({tip} / {fare} * 100 AS FLOAT) AS DOUBLE) ELSE 0.0D END"


def pickup_hour_sql(pickup: str = "tpep_pickup_datetime") -> str:
    return f"hour({pickup})"


def pickup_weekday_sql(pickup: str = "tpep_pickup_datetime") -> str:
    """1 = Sunday to 7 = Saturday, of the wall-clock pickup time."""
    return f"dayofweek({pickup})"


def trip_duration_minutes(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    return F.expr(trip_duration_minutes_sql(pickup, dropoff))


def distance_bucket(distance: str = "trip_distance") -> Column:
    return F.expr(distance_bucket_sql(distance))


def payment_label(payment_type: str = "payment_type") -> Column:
    return F.expr(payment_label_sql(payment_type))


def tip_percentage(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    return F.expr(tip_percentage_sql(tip, fare))
