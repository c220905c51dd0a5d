"""Stable placement of documents on shards by a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, and each claims its best free slot until none is left,
so that shares differ by one slot at most. A document's key picks a slot, and
the slot names the shard. When a shard joins or leaves, few slots of the
others change hands.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.tables import document_key, read_table

TABLE_SIZE = 65_537
SHARDS = 256


def slot_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the number of its shard. ``size`` is a prime larger than
    the number of shards; a hundred slots a shard keep shares within a percent."""
    if not 0 < len(shards) < size:
        raise ValueError("there must be at least one shard, and fewer shards than slots")
    if len(set(shards)) < len(shards):
        raise ValueError("two shards have the same name")
    start = [zlib.crc32(name.encode()) % size for name in shards]
    step = [zlib.crc32(b"step:" + name.encode()) % (size - 1) + 1 for name in shards]
    slots, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while slots[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % size
            slots[start[shard]] = shard
            free -= 1
    return slots


def assign_shards(docs: DataFrame, shards: int = SHARDS, column: str = "shard") -> DataFrame:
    """``docs`` with the number of the shard of each row in ``column``.

    Rows of one id go to one shard; rows without an id are placed by their
    text, all null texts alike. A column of that name is replaced. The table
    that is broadcast has ``TABLE_SIZE`` rows whatever the size of ``docs``.
    """
    spark = docs.sparkSession
    slots = slot_table([f"shard-{n}" for n in range(shards)])
    table = spark.createDataFrame(list(enumerate(slots)), f"_slot int, `_{column}` int")
    placed = docs.drop(column).withColumn("_slot", F.pmod(F.xxhash64(document_key()), F.lit(TABLE_SIZE)).cast("int"))
    return placed.join(F.broadcast(table), "_slot").drop("_slot").withColumnRenamed(f"_{column}", column)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "shard")
