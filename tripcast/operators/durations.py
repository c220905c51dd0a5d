"""Trip durations in stored summaries that can be merged.

Each source period has one quantile sketch for each pickup zone. Sketches of any
periods merge into one with the same error, so the usual duration over a range
of months needs no trip to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch: ranks are right to about 0.2 % of the trips.
SKETCH_SIZE = 2_000
QUANTILES = (0.1, 0.5, 0.9)


def duration_sketches(fact: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Trips and a sketch of their durations per source period and pickup zone."""
    sketch = F.kll_sketch_agg_double("trip_duration_minutes", F.lit(size))
    return fact.groupBy("source_period", "pu_location_id").agg(F.count("trip_duration_minutes").alias("trips"), sketch.alias("durations"))


def duration_quantiles(sketches: DataFrame, first: str, last: str, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Each of the ``quantiles`` of duration per pickup zone, over the periods
    from ``first`` to ``last``. A zone has one sketch for each period."""
    chosen = sketches.where(F.col("source_period").between(first, last))
    zones = chosen.groupBy("pu_location_id").agg(F.sum("trips").alias("trips"), F.collect_list("durations").alias("parts"))
    merged = F.reduce(F.slice("parts", 2, F.greatest(F.size("parts"), F.lit(1))), F.col("parts")[0], F.kll_sketch_merge_double)
    answers = F.array(*[F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("durations", F.lit(q)).alias("minutes")) for q in quantiles])
    each = zones.select("pu_location_id", "trips", merged.alias("durations")).select("pu_location_id", "trips", F.inline(answers))
    return each.select("pu_location_id", "q", "trips", "minutes")
