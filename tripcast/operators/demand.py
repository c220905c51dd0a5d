"""Demand per zone over time: lasting shifts, and the week to come."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.session import work_dir

MIN_RUN_DAYS = 28
WEEK_HOURS = 168
LEARNED_WEEKS = 8


def best_runs(x: np.ndarray, min_days: int = MIN_RUN_DAYS) -> list[int]:
    """First days of the runs that cut the daily counts ``x`` at the least cost.

    A run costs the squared deviations from its mean, plus three times the
    series' own noise times ln(days). The noise is half the mean squared
    difference between days a week apart, so weekly habits are no shift. Of
    equal costs the fewest runs win, then the earliest cuts.
    """
    days = len(x)
    noise = float(np.mean((x[7:] - x[:-7]) ** 2)) / 2 if days > 7 else 0.0
    penalty = 3 * noise * np.log(days)
    sums = np.concatenate(([0.0], np.cumsum(x, dtype=float)))
    squares = np.concatenate(([0.0], np.cumsum(np.square(x, dtype=float))))
    # Costs that differ by less than rounding can make them are equal.
    same = 1e-12 * (squares[-1] + penalty + 1)
    cost, runs, end = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    cost[days] = 0
    for first in range(days - min_days, -1, -1):
        ends = np.arange(first + min_days, days + 1)
        spread = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        if np.isinf(total.min()):
            continue
        equal = ends[total <= total.min() + same]
        end[first] = equal[np.argmin(runs[equal])]
        cost[first], runs[first] = total.min(), runs[end[first]] + 1
    cuts = [0]
    while end[cuts[-1]] < days:
        cuts.append(int(end[cuts[-1]]))
    return cuts


def demand_change_points(fact: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The runs of days, from ``first_day`` to ``last_day``, over which a pickup
    zone's demand kept its level, and how the level changed between them.

    Trips become one count for each zone and day before any zone is looked at,
    so a zone's task holds its days, however many trips they have.
    """
    days = (last_day - first_day).days + 1
    day = F.date_diff(F.to_date("tpep_pickup_datetime"), F.lit(first_day))
    counts = (
        fact.select("pu_location_id", day.alias("day"))
        .where(F.col("pu_location_id").isNotNull() & F.col("day").between(0, days - 1))
        .groupBy("pu_location_id", "day")
        .agg(F.count("*").alias("trips"))
    )

    def zone_runs(zone: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(days)
        x[zone["day"]] = zone["trips"]
        cuts = best_runs(x)
        ends = [*cuts[1:], days]
        means = [x[a:b].mean() for a, b in zip(cuts, ends)]
        return pd.DataFrame(
            {
                "pu_location_id": zone["pu_location_id"].iloc[0],
                "from_date": [first_day + dt.timedelta(a) for a in cuts],
                "to_date": [first_day + dt.timedelta(b - 1) for b in ends],
                "trips_per_day": means,
                "change": pd.Series([None, *(now / was if was else None for was, now in zip(means, means[1:]))], dtype=object),
            }
        )

    # The counts are few but each zone takes a while, so they are spread on purpose.
    spread = counts.repartition(fact.sparkSession.sparkContext.defaultParallelism, "pu_location_id")
    return spread.groupBy("pu_location_id").applyInPandas(
        zone_runs, "pu_location_id int, from_date date, to_date date, trips_per_day double, change double"
    )


def zone_demand_forecast(fact: DataFrame, start: dt.date) -> DataFrame:
    """Expected and actual pickups per zone for each hour of the week from ``start``.

    Learned from the eight weeks before. A zone's trips spread over the week as
    all zones' trips do, unless its own count for the hour says otherwise. How
    much that count weighs depends on how far counts stray from the common
    pattern beyond chance, so quiet zones lean on the pattern and busy ones on
    their own habits. Zones that had trips only earlier get 0.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    hours = F.floor(F.timestamp_diff("MICROSECOND", begin, F.col("tpep_pickup_datetime")) / 3_600_000_000)
    path = work_dir(fact.sparkSession, "zone-hours")
    (
        fact.where(F.col("pu_location_id").isNotNull())
        .select("pu_location_id", hours.alias("at"))
        .where(F.col("at") < WEEK_HOURS)
        .groupBy("pu_location_id", F.pmod("at", F.lit(WEEK_HOURS)).cast("int").alias("hour"))
        .agg(
            F.count_if(F.col("at") < 0).alias("before"),
            F.count_if(F.col("at").between(-LEARNED_WEEKS * WEEK_HOURS, -1)).alias("learned"),
            F.count_if(F.col("at") >= 0).alias("actual"),
        )
        .write.parquet(path)
    )
    counts = fact.sparkSession.read.parquet(path)

    zones = counts.groupBy("pu_location_id").agg(F.sum("learned").alias("of_zone"), F.sum("before").alias("before")).where("before > 0")
    pattern = counts.groupBy("hour").agg(F.sum("learned").alias("of_hour"))
    everything = counts.agg(F.sum("learned").alias("of_all"))
    grid = (
        zones.select("pu_location_id", "of_zone", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
        .join(counts.drop("before"), ["pu_location_id", "hour"], "left")
        .join(pattern, "hour", "left")
        .join(F.broadcast(everything))
        .select(
            "pu_location_id",
            "hour",
            F.coalesce("learned", F.lit(0)).alias("learned"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            F.coalesce(F.col("of_zone") * F.try_divide("of_hour", "of_all"), F.lit(0.0)).alias("usual"),
        )
    )
    # Counts that follow the pattern stray from it by their own size on average.
    beyond_chance = F.sum((F.col("learned") - F.col("usual")) ** 2 - F.col("usual"))
    stray = grid.agg(F.greatest(F.coalesce(F.try_divide(beyond_chance, F.sum(F.col("usual") ** 2)), F.lit(0.0)), F.lit(0.0)).alias("stray"))
    weight = F.col("stray") * F.col("usual") / (1 + F.col("stray") * F.col("usual"))
    expected = (F.col("usual") + weight * (F.col("learned") - F.col("usual"))) / LEARNED_WEEKS
    return grid.join(F.broadcast(stray)).select(
        "pu_location_id",
        F.timestamp_add("HOUR", F.col("hour"), begin).alias("hour_start"),
        F.round(expected, 9).alias("predicted_trips"),
        F.col("actual").alias("actual_trips"),
    )
