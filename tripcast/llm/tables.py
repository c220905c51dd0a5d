"""Working tables and keys shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.session import work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that a
    lost executor costs a reread and never a recomputation of all before it."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark ``df``, a few numbers a row, for broadcast if it has at most
    ``rows`` rows; beyond that Spark joins it by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A number that stands for a document: its id, or without one a hash of its text."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(F.col(text)))


def in_share(share: Column | float, salt: str) -> Column:
    """Whether a row is among the ``share`` of all that is drawn by a hash of its ``id``."""
    parts = 1 << 40
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(parts)) < F.lit(share) * parts


def sampled(df: DataFrame, rows: int, salt: str) -> DataFrame:
    """About ``rows`` rows of ``df``, drawn by ``id`` where they lie, so that
    no others are moved; of rows with one id, one."""
    return df.where(in_share(min(1.0, rows / max(df.count(), 1)), salt)).dropDuplicates(["id"])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it
    for every element of an array."""
    return F.transform(F.array(value), use)[0]


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4_096) -> float:
    """The ``k``-th largest of all finite values of ``column``, exactly.

    Values are counted in ``bins`` equal parts of their range, and the part that
    holds the answer is parted again until only one value is left. Every pass
    sends the counts alone, whatever the number of rows."""
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        # Where the range is too narrow to part, its ends are parted from each other.
        step = (high - low) / bins
        place = F.least(F.floor((value - F.lit(low)) / F.lit(step)), F.lit(bins)) if step > 0 else (value > F.lit(low)).cast("long")
        parts = df.where(value.between(low, high)).groupBy(place.alias("place")).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, count, low, high in sorted(parts, reverse=True):
            if count >= k:
                break
            k -= count
    return low
