"""Connected components of a large graph by alternating stars.

Each pass hangs the neighbours of every node onto the least of them, first the
larger neighbours, then the smaller. Edges never grow in number, and a few
passes turn each component into a star around its least node. Minima are
aggregated before they are shuffled and joined back, so a node with very many
neighbours never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that is not the least of its
    component; ``edges`` has the long columns ``a`` and ``b``. Loops and nulls
    are ignored; no edges give no rows."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.union(least).distinct(), "edges")
