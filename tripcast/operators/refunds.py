"""Refunds and the trips that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators.trips import VALID_TRIP_SQL, union_conformed

SAME_TRIP = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id", "cents"]


def matched_refunds(*raw_frames: DataFrame) -> DataFrame:
    """Refunds and the trips they may cancel, one row for each set of equal ones
    in a period, with how many of each there are and how many cancel.

    A refund has a negative total. It cancels a valid trip with the same vendor,
    times and zones and the opposite total in whole cents. Earlier periods go
    first on both sides. Trips without such a refund are left out.
    """
    rows = union_conformed(*raw_frames).withColumn("cents", F.round(F.abs("total_amount") * 100).cast("bigint"))
    refunds = rows.where("total_amount < 0").groupBy("source_period", *SAME_TRIP).agg(F.count("*").alias("refunds"))
    # Few trips are refunded; a semi join lets Spark drop the others before they move.
    trips = (
        rows.where(VALID_TRIP_SQL)
        .where("total_amount > 0")
        .join(refunds.select(*SAME_TRIP), SAME_TRIP, "left_semi")
        .groupBy("source_period", *SAME_TRIP)
        .agg(F.count("*").alias("trips"), F.avg("total_amount").alias("amount"))
    )
    sides = refunds.unionByName(trips, allowMissingColumns=True).groupBy("source_period", *SAME_TRIP).agg(
        F.coalesce(F.sum("refunds"), F.lit(0)).alias("refunds"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.max("amount").alias("amount"),
    )
    everywhere = Window.partitionBy(*SAME_TRIP)
    so_far = everywhere.orderBy("source_period").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def cancelling(side: str, other: str):
        earlier = F.sum(side).over(so_far) - F.col(side)
        return F.greatest(F.lit(0), F.least(F.col(side), F.sum(other).over(everywhere) - earlier))

    # A refund that lacks a time, zone or vendor has met no trip above.
    return sides.withColumns({"refunded": cancelling("trips", "refunds"), "cancelling": cancelling("refunds", "trips")})


def revenue_after_refunds(matched: DataFrame, *raw_frames: DataFrame) -> DataFrame:
    """Per source period: trips and revenue, what of it was refunded, what is
    left, and refunds that cancel no trip. ``matched`` is from ``matched_refunds``."""
    valid = F.expr(VALID_TRIP_SQL)
    totals = union_conformed(*raw_frames).groupBy("source_period").agg(
        F.count_if(valid).alias("trips"), F.coalesce(F.sum(F.when(valid, F.col("total_amount"))), F.lit(0.0)).alias("revenue")
    )
    refunds = matched.groupBy(F.col("source_period").alias("period")).agg(
        F.sum("refunded").alias("refunded_trips"),
        F.sum(F.col("refunded") * F.col("amount")).alias("refunded_amount"),
        F.sum(F.col("refunds") - F.col("cancelling")).alias("unmatched_refunds"),
    )
    none = F.lit(0).cast("bigint")
    amount = F.coalesce("refunded_amount", F.lit(0.0))
    return totals.join(refunds, F.col("source_period").eqNullSafe(F.col("period")), "left").select(
        "source_period",
        "trips",
        "revenue",
        F.coalesce("refunded_trips", none).alias("refunded_trips"),
        amount.alias("refunded_amount"),
        (F.col("revenue") - amount).alias("net_revenue"),
        F.coalesce("unmatched_refunds", none).alias("unmatched_refunds"),
    )
