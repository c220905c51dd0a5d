"""Token counts of the documents in flat token files without an index.

A token file holds the ids of one document after another, each closed by a
separator id. Files are cut into blocks that any task can read by itself. A
block finds its separators at once, and a prefix scan over one short row per
block tells each where the document that it opens with began.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.tables import stored

BLOCK_TOKENS = 1 << 20


def _separators(separator: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    file.seek(row["begin"] * width)
                    tokens = np.frombuffer(file.read(row["count"] * width), f"<u{width}")
                ends = row["begin"] + np.flatnonzero(tokens == separator)
                # Tokens after the last separator of a file are a document too.
                if row["closing"] and tokens[-1] != separator:
                    ends = np.append(ends, row["begin"] + len(tokens))
                yield pa.RecordBatch.from_pylist([{"path": row["path"], "begin": row["begin"], "ends": ends.tolist()}], pa.schema([("path", pa.string()), ("begin", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    return scan


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` in bytes of every file under ``folder``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")


def token_counts(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path``, ``document`` (its number in the file, from 0), ``start`` and
    ``n_tokens`` without the separator, for every document.

    ``files`` has ``path`` and ``length``; an id takes ``width`` bytes, least
    first. Two separators in a row enclose an empty document. An empty file has
    none, and a file listed twice is read once.
    """
    tokens = F.floor(F.col("length") / width).cast("long")
    sized = files.where(F.col("length") >= width).select("path", tokens.alias("tokens")).distinct()
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long")))
    blocks = sized.select("path", "tokens", begins.alias("begin"))
    blocks = blocks.select("path", "begin", F.least(F.lit(block_tokens), F.col("tokens") - F.col("begin")).alias("count"), (F.col("begin") + block_tokens >= F.col("tokens")).alias("closing"))
    spread = blocks.repartition(F.col("path"), F.col("begin"))
    found = stored(spread.mapInArrow(_separators(separator, width), "path string, begin long, ends array<long>"), "separators")
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    opened = found.select("path", "begin", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "path",
        "begin",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("opened_after"),
    )
    each = found.join(opened, ["path", "begin"]).select(
        "path", "before", F.explode(F.arrays_zip(F.col("ends").alias("end"), F.concat(F.array("opened_after"), F.col("ends")).alias("previous"), F.sequence(F.lit(0), F.size("ends")).alias("place"))).alias("d")
    )
    each = each.where(F.col("d.end").isNotNull())
    return each.select("path", (F.col("before") + F.col("d.place")).alias("document"), (F.col("d.previous") + 1).alias("start"), (F.col("d.end") - F.col("d.previous") - 1).alias("n_tokens"))


def named_counts(counts: DataFrame, contents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` for every document of ``token_counts``.

    ``contents`` tells what the files hold, in any number of rows a file:
    ``doc_ids`` in the order of the file, and the number of the ``first`` of them.
    Ids may repeat or be null; each document has its own row."""
    each = contents.select("path", "first", F.posexplode("doc_ids").alias("place", "doc_id"))
    each = each.select("path", (F.col("first") + F.col("place")).alias("document"), "doc_id")
    return counts.join(each, ["path", "document"]).select("doc_id", "n_tokens")
