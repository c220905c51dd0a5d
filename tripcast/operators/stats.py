"""Distribution statistics of trips: histogram, summary, correlation,
hexagonal density, and approximate quantiles and counts.

Global bounds are never joined to the rows. The histogram takes its range
from its own small table of distinct durations; the hexagonal grid's extent
and a sample's acceptance rate come from one aggregate row fetched before
the main pass and used as literals.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.numbers import pearson, round_half_away

DURATION_RANGE = (1, 60)
HISTOGRAM_BINS = 60
DISTANCE_RANGE = (0.5, 25)
TIP_PCT_RANGE = (0, 100)
HEX_GRID_WIDTH = 40
DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def report_durations(fact: DataFrame) -> DataFrame:
    """Durations inside the report range (1 to 60 minutes, inclusive)."""
    lo, hi = DURATION_RANGE
    return fact.where(F.col("trip_duration_minutes").between(lo, hi)).select(
        F.col("trip_duration_minutes").alias("d")
    )


def _widened(lo: float, hi: float) -> tuple[float, float]:
    """Equal bounds are widened by 0.5 each way so the width is never zero."""
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def _extent(df: DataFrame, *cols: str):
    """Minimum and maximum of each column: one aggregate row, fetched once so
    later expressions use them as literals."""
    aggs = [f(c).alias(f"{name}_{c}") for c in cols for name, f in (("lo", F.min), ("hi", F.max))]
    return df.agg(*aggs).first()


def duration_histogram(fact: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Durations of 1 to 60 minutes in ``bins`` equal bins between the
    observed minimum and maximum; the last bin is closed. Empty bins appear
    with 0 trips; no rows at all when nothing qualifies.

    One scan of the trips: they are first counted per distinct duration.
    Durations are whole seconds over 60, so that table has at most 3,541 rows
    whatever the trip count. It becomes one row, from which the bounds and all
    bins, empty ones too, are computed.
    """
    values = report_durations(fact).groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    single = values.agg(F.min("d").alias("lo0"), F.max("d").alias("hi0"), F.collect_list(F.struct("d", "n")).alias("held"))
    widen = F.when(F.col("lo0") == F.col("hi0"), 0.5).otherwise(0.0)
    bounded = single.where("lo0 IS NOT NULL").select("held", (F.col("lo0") - widen).alias("lo"), (F.col("hi0") + widen).alias("hi"))
    rows = bounded.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins)).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )

    def in_bin(value: Column) -> Column:
        return F.least(F.floor((value["d"] - F.col("lo")) / F.col("width")) + 1, F.lit(bins)) == F.col("bin")

    return rows.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        F.aggregate(F.filter("held", in_bin), F.lit(0).cast("bigint"), lambda total, value: total + value["n"]).alias("trips"),
    )


def duration_describe(fact: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and interpolated
    quartiles of durations of 1 to 60 minutes, rounded to 2 decimals.

    Quartiles are exact: durations are whole seconds over 60, so the
    aggregate holds at most 3,541 distinct values whatever the row count.
    """
    durations = report_durations(fact)
    quartiles = F.percentile(F.col("d"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = durations.agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("d").alias("mean"),
        F.stddev_samp("d").alias("std"),
        F.min("d").alias("min_minutes"),
        quartiles.alias("q"),
        F.max("d").alias("max_minutes"),
    )
    return stats.select(
        "trips",
        round_half_away(F.col("mean"), 2).alias("mean"),
        round_half_away(F.col("std"), 2).alias("std"),
        round_half_away(F.col("min_minutes"), 2).alias("min_minutes"),
        round_half_away(F.get(F.col("q"), 0), 2).alias("q25"),
        round_half_away(F.get(F.col("q"), 1), 2).alias("q50"),
        round_half_away(F.get(F.col("q"), 2), 2).alias("q75"),
        round_half_away(F.col("max_minutes"), 2).alias("max_minutes"),
    )


def ordinary_trips(fact: DataFrame) -> DataFrame:
    """Trips of 0.5 to 25 distance and 0 to 100 % tip, bounds included."""
    return fact.where(
        F.col("trip_distance").between(*DISTANCE_RANGE) & F.col("tip_percentage").between(*TIP_PCT_RANGE)
    ).select(F.col("trip_distance").alias("x"), F.col("tip_percentage").alias("y"))


def distance_tip_correlation(fact: DataFrame) -> DataFrame:
    """Pearson r (4 decimals) of distance and tip percentage over every
    ordinary trip; NULL with fewer than two rows or a constant side."""
    return ordinary_trips(fact).agg(
        round_half_away(pearson(F.col("x"), F.col("y")), 4).alias("r"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def distance_tip_correlation_sampled(fact: DataFrame, sample_size: int = 50_000, seed: int = 42) -> DataFrame:
    """Pearson r over a uniform random sample of at most ``sample_size``
    ordinary trips, as the exploratory notebook computed it.

    Each row draws a random key; the sample is the ``sample_size`` smallest
    keys. A Bernoulli pre-filter at a rate chosen from the row count (with a
    margin of ten standard deviations) keeps the final top-k small, so no
    single task ever receives more than about ``sample_size`` rows.
    """
    rows = ordinary_trips(fact).withColumn("k", F.rand(seed))
    n = rows.count()
    rate = min(1.0, (sample_size + 10 * math.sqrt(sample_size)) / max(n, 1))
    sample = rows.where(F.col("k") <= rate).orderBy("k").limit(sample_size)
    return sample.agg(
        round_half_away(pearson(F.col("x"), F.col("y")), 4).alias("r"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def distance_tip_hexbin(fact: DataFrame, width: int = HEX_GRID_WIDTH) -> DataFrame:
    """Trips per cell of a hexagonal grid ``width`` cells wide over distance
    (x) and tip percentage (y), non-empty cells only.

    The grid has floor(width / sqrt 3) rows. Cell centres lie on the integer
    lattice and on the lattice offset by (0.5, 0.5); a point joins the centre
    nearest under du^2 + 3 dv^2, the offset centre winning ties. The metric is
    separable, so the nearest centre of each lattice is found by rounding each
    coordinate on its own.
    """
    points = ordinary_trips(fact)
    height = int(width / math.sqrt(3))
    ext = _extent(points, "x", "y")
    if ext["lo_x"] is None:
        return points.sparkSession.createDataFrame([], "cx double, cy double, trips bigint")
    x0, x1 = _widened(ext["lo_x"], ext["hi_x"])
    y0, y1 = _widened(ext["lo_y"], ext["hi_y"])
    x0, y0 = F.lit(x0), F.lit(y0)
    sx, sy = (F.lit(x1) - x0) / F.lit(width), (F.lit(y1) - y0) / F.lit(height)
    u, v = (F.col("x") - x0) / sx, (F.col("y") - y0) / sy
    iu, iv = F.floor(u + 0.5), F.floor(v + 0.5)
    ou, ov = F.floor(u) + 0.5, F.floor(v) + 0.5
    d_int = (u - iu) * (u - iu) + 3 * (v - iv) * (v - iv)
    d_off = (u - ou) * (u - ou) + 3 * (v - ov) * (v - ov)
    offset = d_off <= d_int
    cells = points.select(
        F.when(offset, ou).otherwise(iu).alias("cu"), F.when(offset, ov).otherwise(iv).alias("cv")
    ).groupBy("cu", "cv").agg(F.count(F.lit(1)).alias("trips"))
    return cells.select((x0 + F.col("cu") * sx).alias("cx"), (y0 + F.col("cv") * sy).alias("cy"), "trips")


def duration_quantiles_approx(
    fact: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate duration quantiles with rank error at most n / accuracy.

    ``percentile_approx`` merges fixed-size sketches, so memory does not grow
    with the row count. No rows when there are no trips.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = fact.agg(F.percentile_approx("trip_duration_minutes", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "quantile_value")).select(
        F.get(qs, F.col("i")).alias("q"), "quantile_value"
    )


def total_amount_quantiles_by_bucket_approx(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per distance bucket: trips with a total, and the approximate median and
    90th percentile of the total."""
    q = F.percentile_approx("total_amount", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        fact.where(F.col("total_amount").isNotNull())
        .groupBy("distance_bucket")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("distance_bucket", "trips", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))
    )


def heavy_hitter_zones_approx(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips, with their counts.

    Counts are exact: a partial aggregate per task, then one row per zone
    per task shuffled, which meets any error bound a sketch would. The
    per-zone table is materialised once (a reliable checkpoint) so the total,
    the sum of its counts, needs no second scan of the trips and no
    single-partition window.
    """
    from tripcast.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(fact.sparkSession)
    counts = fact.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("est_trips")).checkpoint()
    total = counts.agg(F.sum("est_trips")).first()[0] or 0
    # Decimal arithmetic: a zone holding exactly ``share`` of the trips is in.
    threshold = F.lit(Decimal(str(share))) * F.lit(total)
    return counts.where(F.col("pu_location_id").isNotNull() & (F.col("est_trips") >= threshold))


def distinct_routes_by_period_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source period: approximate distinct (pickup, dropoff) zone pairs,
    by HyperLogLog++ with relative standard deviation ``rsd``."""
    return fact.groupBy("source_period").agg(
        F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd).alias("routes")
    )


def fare_per_distance_by_period(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per source period and distance bucket: trips, and the approximate
    median and 90th percentile of fare per unit of distance, to follow
    tariff changes month by month.

    Fare per distance takes any value, so an exact median would hold every
    distinct value of a group; the sketch has a fixed size per group.
    """
    rate = F.col("fare_amount") / F.col("trip_distance")
    q = F.percentile_approx(rate, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        fact.groupBy("source_period", "distance_bucket")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "source_period",
            "distance_bucket",
            "trips",
            F.get("q", 0).alias("median_fare_per_distance"),
            F.get("q", 1).alias("p90_fare_per_distance"),
        )
    )
