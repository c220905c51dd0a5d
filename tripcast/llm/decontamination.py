"""Find documents that contain benchmark items, by MinHash over windows.

Items are partitioned by their number of shingles, and each partition has a
window of its own, an eighth to a quarter of its items. A window is stood for
by the least hash of its shingles. Of a document every window in a row counts,
of an item every window at any offset; so an item that lies anywhere in a
document, however long, shares least hashes with it. Documents with such a
match are then compared by exact containment: an item is found if at least 0.8
of its five-word shingles occur in the document.

Everything runs as DataFrame expressions. Documents are never shuffled, only
the shingles of matching ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.tables import bounded, document_key, let, read_table, stored

SHINGLE = 5
CONTAINMENT = 0.8
#: Least hashes of items that one pass over the documents looks for.
PASS_SIZE = 50_000


def _shingle_hashes(text: Column) -> Column:
    """Hashes of the five-word shingles in order; one of all words if they are
    fewer, none without a word."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashed(w: Column) -> Column:
        # Past the last word ``get`` gives null, which the hash passes over.
        place = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(place, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))

    return F.coalesce(let(F.transform(words, lambda w: F.xxhash64(w)), hashed), F.array().cast("array<long>"))


def _any_window_of(shingles: str, leasts: dict[int, list[int]]) -> Column:
    """Whether a window of the column ``shingles`` has one of the ``leasts`` of
    its size as its least hash. Written as SQL text, since a list of thousands
    of numbers takes long to hand over one by one."""
    windows = [
        f"exists(transform(sequence(1, greatest(size(own), 1), {window}), i -> array_min(slice(own, i, {window}))),"
        f" least -> least in ({','.join(map(str, wanted))}))"
        for window, wanted in sorted(leasts.items())
    ]
    return F.expr(f"transform(array({shingles}), own -> {' or '.join(windows)})[0]")


def _window(shingles: Column) -> Column:
    """The window of an item's partition: a power of two."""
    return F.greatest(F.lit(1), F.pow(2, F.floor(F.log2(F.size(shingles) / 4))).cast("int"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``id``, ``item_id``, ``containment`` for every item found in a document.

    ``id`` is ``tables.document_key``. Words are compared in lower case. Null
    and empty texts contain nothing and are contained in nothing; an item of
    fewer than five words is found only as a whole document. Items of equal
    text are all reported.
    """
    items = items.select("item_id", _shingle_hashes(F.col("text")).alias("shingles")).where("size(shingles) > 0")
    items = stored(items.withColumn("window", _window(F.col("shingles"))), "items")
    starts = F.sequence(F.lit(1), F.greatest(F.size("shingles") - F.col("window") + 1, F.lit(1)))
    leasts = F.explode(F.transform(starts, lambda i: F.array_min(F.slice("shingles", i, F.col("window")))))
    sought = items.select("window", leasts.alias("least")).distinct()
    sought = stored(sought.withColumn("pass", F.pmod(F.xxhash64("least"), F.lit(1 + sought.count() // PASS_SIZE))), "sought")

    texts = docs.select(document_key().alias("id"), _shingle_hashes(F.col("text")).alias("shingles"))
    matches = None
    for turn in sorted(row[0] for row in sought.select("pass").distinct().collect()):
        by_window: dict[int, list[int]] = {}
        for window, least in sought.where(F.col("pass") == turn).select("window", "least").collect():
            by_window.setdefault(window, []).append(least)
        # A document goes on if one of its windows has a least hash of an item.
        found = stored(texts.where(_any_window_of("shingles", by_window)).select("id", F.array_distinct("shingles").alias("shingles")), "matches")
        matches = found if matches is None else matches.union(found)
    if matches is None:
        return docs.sparkSession.createDataFrame([], "id long, item_id long, containment double")

    of_items = items.select("item_id", F.size(F.array_distinct("shingles")).alias("wanted"), F.explode(F.array_distinct("shingles")).alias("shingle"))
    of_docs = matches.select("id", F.explode("shingles").alias("shingle")).distinct()
    shared = of_docs.join(of_items, "shingle").groupBy("id", "item_id", "wanted").agg(F.count("*").alias("shared"))
    return shared.select("id", "item_id", (F.col("shared") / F.col("wanted")).alias("containment")).where(F.col("containment") >= containment)


def drop_contaminated(docs: DataFrame, items: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``docs`` without those that contain an item. Their ids are few, and up
    to ``broadcast_rows`` of them go to the texts, which stay where they are."""
    found = stored(contained_items(docs, items).select(F.col("id").alias("_found")).distinct(), "contaminated")
    return docs.join(bounded(found, broadcast_rows), document_key() == F.col("_found"), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    found = contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
