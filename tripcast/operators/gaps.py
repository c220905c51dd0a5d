"""Temperatures of hours that the collector missed, with a range.

Every hour is estimated from the readings before and after it, which count less
the further away they are, by a level and a daily cycle fitted to them. How fast
they lose weight is chosen by how well hours that do have a reading are
estimated without it, and the same errors give the range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.session import work_dir

# Hours after which a reading counts for 1/e as much.
MEMORIES = (2.0, 8.0, 36.0, 120.0, 360.0)
BLOCK_HOURS = 720
REACH_BLOCKS = 2
# Weight of the assumption that an hour is like the mean of all, in readings;
# it matters only far from any reading.
PRIOR = np.diag([0.02, 1.0, 1.0])


def hourly_temperatures(snapshots: DataFrame) -> DataFrame:
    """Mean temperature per UTC hour (``hour``, in hours since 1970), each file once."""
    read = snapshots.select("source_file", "dt", F.col("main.temp").alias("temp")).where("dt IS NOT NULL AND temp IS NOT NULL")
    hour = F.floor(F.col("dt") / 3600)
    return read.dropDuplicates(["source_file"]).groupBy(hour.alias("hour")).agg(F.round(F.avg("temp"), 9).alias("temperature"))


def _estimate(block: int, hours: np.ndarray, temperatures: np.ndarray, first: int, last: int) -> pd.DataFrame:
    """Every hour of the ``block`` from ``first`` to ``last``, estimated without its own reading."""
    wanted = np.arange(max(block * BLOCK_HOURS, first), min((block + 1) * BLOCK_HOURS, last + 1))

    def cycle(at: np.ndarray) -> np.ndarray:
        angle = at % 24 * (np.pi / 12)
        return np.column_stack([np.ones(len(at)), np.cos(angle), np.sin(angle)])

    near, x = cycle(hours), cycle(wanted)
    squares = (near[:, :, None] * near[:, None, :]).reshape(len(hours), 9)
    apart = np.abs(wanted[:, None] - hours[None, :])
    found = []
    for memory in MEMORIES:
        weights = np.where(apart == 0, 0.0, np.exp(-apart / memory))
        inverse = np.linalg.inv((weights @ squares).reshape(-1, 3, 3) + PRIOR)
        fitted = np.einsum("ij,ijk,ik->i", x, inverse, weights @ (near * temperatures[:, None]))
        doubt = np.sqrt(1 + np.einsum("ij,ijk,ik->i", x, inverse, x))
        found.append(pd.DataFrame({"hour": wanted, "memory": memory, "fitted": fitted, "doubt": doubt}))
    result = pd.concat(found)
    result["temperature"] = result["hour"].map(pd.Series(temperatures, index=hours))
    return result


def weather_gap_estimates(snapshots: DataFrame, share: float = 0.9) -> DataFrame:
    """One row per UTC hour without a temperature between the first and the last
    with one: the estimate, and a range that holds the true value in ``share`` of cases.

    Months are estimated apart from each other; each gets the readings of the
    two months on either side. Far from any reading the estimate nears the mean
    of all hours and the range widens.
    """
    spark = snapshots.sparkSession
    folder = work_dir(spark, "weather-gaps")
    hourly_temperatures(snapshots).write.parquet(f"{folder}/hours")
    hours = spark.read.parquet(f"{folder}/hours")
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.avg("temperature").alias("usual")).first()
    first, last, usual = span["first"] or 0, span["last"] or -1, span["usual"] or 0.0

    own = F.floor(F.col("hour") / BLOCK_HOURS)
    served = hours.select("hour", "temperature", F.explode(F.sequence(own - REACH_BLOCKS, own + REACH_BLOCKS)).alias("block"))
    # A month without any reading near it is estimated all the same.
    blocks = spark.range(first // BLOCK_HOURS, last // BLOCK_HOURS + 1).select(F.col("id").alias("block"))

    def estimate(block: pd.DataFrame) -> pd.DataFrame:
        known = block.dropna(subset="hour").sort_values("hour")
        result = _estimate(int(block["block"].iloc[0]), known["hour"].to_numpy(np.int64), known["temperature"].to_numpy(float) - usual, first, last)
        return result.assign(fitted=result["fitted"] + usual, temperature=result["temperature"] + usual)

    blocks.join(served, "block", "left").groupBy("block").applyInPandas(
        estimate, "hour bigint, memory double, fitted double, doubt double, temperature double"
    ).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates")

    error = F.abs(F.col("fitted") - F.col("temperature"))
    tried = estimates.where("temperature IS NOT NULL AND NOT isnan(temperature)").groupBy("memory").agg(
        F.round(F.avg(error), 9).alias("error"), F.percentile(error / F.col("doubt"), F.lit(share)).alias("spread")
    )
    best = tried.orderBy("error", "memory").limit(1).select("memory", "spread")
    missing = estimates.where("temperature IS NULL OR isnan(temperature)").join(F.broadcast(best), "memory")
    reach = F.col("spread") * F.col("doubt")
    return missing.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        F.round("fitted", 2).alias("temperature"),
        F.round(F.col("fitted") - reach, 2).alias("low"),
        F.round(F.col("fitted") + reach, 2).alias("high"),
    )
