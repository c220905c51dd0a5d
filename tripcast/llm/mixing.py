"""Mix sources to target weights by systematic sampling.

The documents of a source stand in a row, ordered by size. Each takes up as
much of a line as copies are expected of it, the line is shifted by one random
offset, and a document is emitted once for each whole number that falls into
its part. So every document gets its expected copies rounded down or up, and
because neighbours are of like size, the words taken come close to the target.

A place in the row is the number of documents in earlier cells of the source
plus the place within the cell. Cells are size classes, cut further into a
fixed number of parts, so a source has some thousands of them at every size of
the table, and even a very large source is ordered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.tables import bounded, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
#: Parts of each size class of a source.
PARTS = 128
#: Most cells that are broadcast; beyond that they meet the documents by a shuffle.
BROADCAST_CELLS = 1_000_000
OFFSETS = 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target`` from ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on,
    and share the sum of all sizes. A target stops at ``MOST_COPIES`` times the
    size of its source, and the others share the rest by weight. The single
    window runs over one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    # The sources that reach their limit first come first; the level is the
    # words a unit of weight gets once all before have been limited.
    limited = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = limited.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - MOST_COPIES * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / sharing).withColumn("place", F.row_number().over(limited))
    free = F.when(F.col("level") * F.col("weight") <= MOST_COPIES * F.col("source_size"), F.col("place"))
    level = F.min_by("level", free).over(everything)
    return levels.select("source", "source_size", F.least(level * F.col("weight"), F.lit(float(MOST_COPIES)) * F.col("source_size")).alias("target"))


def with_copies(rows: DataFrame, seed: int = 0, broadcast_cells: int = BROADCAST_CELLS) -> DataFrame:
    """``rows`` (``id``, ``source``, ``size`` and any others) with
    ``source_size``, ``target`` and ``copies``, the times a row is taken.

    Repeated rows count each for itself. A source without a word has target
    zero and is not taken. The same rows and seed give the same copies. Of
    ``OFFSETS`` random offsets a source uses the one that meets its target
    best, which matters where one document holds much of a small source.
    """
    sizes = rows.select("id", "source", "size")
    cell = ["source", "size_class", "part"]
    cells = _in_cells(sizes).groupBy(*cell).agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*cell, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    cells = stored(cells.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "cells")

    # Offsets of twenty bits keep sums exact where a whole number of copies is expected.
    draws = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(n)), F.lit(1 << 20)) / F.lit(1 << 20) for n in range(OFFSETS)]
    tried = _placed(sizes, cells, broadcast_cells).groupBy("source", "target").agg(*[F.sum(F.col("size") * _copies(draw)).alias(f"taken{n}") for n, draw in enumerate(draws)])
    misses = F.array(*[F.struct(F.abs(F.col(f"taken{n}") - F.col("target")).alias("miss"), draw.alias("offset")) for n, draw in enumerate(draws)])
    chosen = tried.select(F.col("source").alias("_source"), F.array_min(misses)["offset"].alias("offset"))
    cells = stored(cells.join(chosen, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "cells")
    placed = _placed(rows, cells, broadcast_cells).withColumn("copies", _copies(F.col("offset")).cast("int"))
    return placed.drop("size_class", "part", "place", "before", "offset")


def _in_cells(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("size_class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
    return rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))


def _placed(rows: DataFrame, cells: DataFrame, broadcast_cells: int) -> DataFrame:
    """``rows`` with the columns of their cell and their place within it."""
    own = bounded(cells.withColumnsRenamed({c: f"_{c}" for c in ("source", "size_class", "part")}), broadcast_cells)
    within = Window.partitionBy("source", "size_class", "part").orderBy("size", "id")
    placed = _in_cells(rows).withColumn("place", F.row_number().over(within) - 1)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size_class") == F.col("_size_class")) & (F.col("part") == F.col("_part"))
    return placed.join(own, same).drop("_source", "_size_class", "_part")


def _copies(offset: Column) -> Column:
    """Whole numbers that fall into a document's part of its source's line."""
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.col("before") + F.col("place")
    return F.floor((start + 1) * each + offset) - F.floor(start * each + offset)


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with every row as often as the mix takes it. Null ids, texts
    and sources are allowed; a row without a word adds none."""
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.struct("*").alias("row")
    )
    taken = with_copies(rows, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, root, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("id"), "source", size.alias("size")), "sizes")
    return with_copies(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
