"""Expected travel times between zones, also where hardly anyone went directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trips import UNKNOWN_ZONES
from tripcast.session import work_dir

# Durations are whole seconds, so a median is a whole number of half seconds
# and sums of medians stay exact.
HALF_SECONDS = 120


def zone_pair_times(fact: DataFrame) -> DataFrame:
    """Per ordered pair of different known zones: ``trips`` and their median
    duration in half seconds. Equal durations are counted before the median."""
    known = [F.col(c).isNotNull() & ~F.col(c).isin(*UNKNOWN_ZONES) for c in ("pu_location_id", "do_location_id")]
    trips = fact.where(known[0] & known[1] & (F.col("pu_location_id") != F.col("do_location_id"))).select(
        F.col("pu_location_id").alias("start"),
        F.col("do_location_id").alias("end"),
        F.round(F.col("trip_duration_minutes") * HALF_SECONDS).cast("bigint").alias("lasts"),
    )
    return trips.groupBy("start", "end", "lasts").agg(F.count("*").alias("n")).groupBy("start", "end").agg(
        F.sum("n").alias("trips"), F.percentile("lasts", F.lit(0.5), F.col("n")).cast("bigint").alias("lasts")
    )


def shortest_times(direct: DataFrame) -> DataFrame:
    """The least sum of ``direct`` times (start, end, lasts) over all chains, for
    every pair of different zones that a chain links.

    Each turn lengthens by one direct time only those chains that the turn
    before found or shortened, and is written before the next begins. It ends
    when nothing gets shorter.
    """
    spark = direct.sparkSession
    folder = work_dir(spark, "journey-times")
    known, turn = direct.withColumn("shorter", F.lit(True)), 0
    hop = direct.select(F.col("start").alias("end"), F.col("end").alias("next"), F.col("lasts").alias("more"))
    while True:
        longer = (
            known.where("shorter")
            .join(hop, "end")
            .where(F.col("start") != F.col("next"))
            .groupBy("start", F.col("next").alias("end"))
            .agg(F.min(F.col("lasts") + F.col("more")).alias("lasts"))
        )
        both = known.select("start", "end", "lasts", F.col("lasts").alias("before")).unionByName(longer, allowMissingColumns=True)
        best = both.groupBy("start", "end").agg(F.min("lasts").alias("lasts"), F.min("before").alias("before"))
        shorter = F.col("before").isNull() | (F.col("lasts") < F.col("before"))
        best.select("start", "end", "lasts", shorter.alias("shorter")).write.parquet(f"{folder}/{turn}")
        known = spark.read.parquet(f"{folder}/{turn}")
        if known.where("shorter").isEmpty():
            return known.drop("shorter")
        turn += 1


def expected_journey_times(fact: DataFrame, min_trips: int = 5) -> DataFrame:
    """One row per ordered pair of zones that direct times link.

    A pair with ``min_trips`` trips or more has a direct time, their median, and
    keeps it even where a detour is shorter. Others get the quickest chain.
    """
    path = work_dir(fact.sparkSession, "zone-pair-times")
    zone_pair_times(fact).write.parquet(path)
    pairs = fact.sparkSession.read.parquet(path)
    is_direct = F.coalesce(F.col("trips") >= min_trips, F.lit(False))
    chains = shortest_times(pairs.where(is_direct).select("start", "end", "lasts")).withColumnRenamed("lasts", "chain")
    return chains.join(pairs, ["start", "end"], "left").select(
        F.col("start").alias("from_location_id"),
        F.col("end").alias("to_location_id"),
        (F.when(is_direct, F.col("lasts")).otherwise(F.col("chain")) / HALF_SECONDS).alias("minutes"),
        is_direct.alias("direct"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )
