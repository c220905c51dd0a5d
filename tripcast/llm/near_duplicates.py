"""Near-duplicate documents from MinHash signatures and banded joins.

Texts are compared as sets of five-word shingles, and two texts with a Jaccard
similarity of 0.8 or more belong to one group, as do all that are linked
through others. Signatures give every shingle of a text the same weight however
often it repeats, so they estimate the very similarity that links texts. Texts that agree in a whole band of the signature share a bucket; each
bucket compares its members with one of them, the leader, by exact shingle
sets, so a bucket costs as many comparisons as it has members. The first
leader is the text that meets most others, as the original of a family of
copies does. Further rounds take leaders from groups that a bucket still holds
apart, until a round finds no link.

Texts that are still apart in a bucket then meet by their rarest shingles. Two
sets that are similar enough must share one of the few that come first when
shingles are ordered from rare to common, so all pairs without such a shingle
are ruled out unseen. Texts on one long template, each with words of its own,
have only their own shingles there, and no pair of them is formed in vain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.tables import bounded, document_key, read_table, stored
from tripcast.llm.weighted_minhash import band_keys, signatures
from tripcast.llm.word_arrays import blocks, mix, shingles

THRESHOLD = 0.8
SHINGLE = 5
BANDS = 24
BAND_ROWS = 7
#: Ratio of the largest to the least size in a class of set sizes.
SIZE_STEP = 1.05


def _shingle_sets(block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles by text and their texts."""
    starts, ends = block.words()
    found, owner = shingles(block.hashes(starts, ends), block.owner(starts), length)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def _list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id``, ``text`` -> ``id``, digest of the word sequence, band keys (none without words)."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            starts, ends = block.words()
            words, owner = block.hashes(starts, ends), block.owner(starts)
            count = np.bincount(owner, minlength=block.size)
            place = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
            digest = np.zeros((2, block.size), np.uint64)
            for k in range(2):
                np.add.at(digest[k], owner, mix(words + mix(2 * place.astype(np.uint64) + np.uint64(k))))
            found, of = _shingle_sets(block, SHINGLE)
            keys = band_keys(signatures(found, np.ones(len(found)), of, block.size, BANDS * BAND_ROWS), BANDS)
            keys = keys[count > 0]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(block.first, block.size),
                    pa.array(digest[0].view(np.int64)),
                    pa.array(digest[1].view(np.int64)),
                    _list_column(keys.ravel(), BANDS * (count > 0)),
                ],
                ["id", "digest", "digest2", "keys"],
            )


def _shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            found, of = _shingle_sets(block, SHINGLE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(block.first, block.size), _list_column(found, np.bincount(of, minlength=block.size))],
                ["id", "shingles"],
            )


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    # Sets too different in size cannot reach the threshold.
    small, large = F.least(F.size("of_a"), F.size("of_b")), F.greatest(F.size("of_a"), F.size("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    alike = F.when(small >= threshold * large, common >= threshold * (small + large - common))
    return both.where(alike).select("a", "b")


def _root_links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The roots ``a``, ``b`` of those ``pairs`` that are similar enough."""
    found = _linked(pairs.select("a", "b"), sets, threshold)
    return stored(found.join(pairs, ["a", "b"]).select(F.col("root").alias("a"), F.col("leader_root").alias("b")).distinct(), "links")


def _least_common(a: Column, b: Column, threshold: float) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` share at least if they are similar enough."""
    return F.ceil((a + b) * (threshold / (1 + threshold)) - 1e-6)


def _rare_shingle_pairs(apart: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different roots that may be similar enough, with
    their roots; no similar pair of ``apart`` (``id``, ``root``) is missing."""
    texts = sets.join(apart, "id").select("id", "root", F.size("shingles").alias("size"), "shingles")
    owned = stored(texts.select("id", "root", "size", F.explode("shingles").alias("shingle")), "owned")
    # A shingle of one group alone makes no pair across groups, but takes its place in the order.
    spread = owned.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    shared = owned.join(spread.select("shingle", "texts"), "shingle").groupBy("id", "root", "size").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))

    # Similar sets have similar sizes. A text meets each class of sizes in reach
    # with as many of its first shingles as the least size of that class asks for.
    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP) + 1e-9).cast("int")

    size = F.col("size")
    reach = shared.withColumn("own", size_class(size)).withColumn("other", F.explode(F.sequence(size_class(size * threshold), size_class(size / threshold))))
    least = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("other")) * (1 - 1e-6), size * threshold)
    alone = size - F.size("shared")
    first = F.greatest(size - _least_common(size, least, threshold) + 1 - alone, F.lit(0)).cast("int")
    placed = reach.select("id", "root", "size", alone.alias("alone"), F.least("own", "other").alias("small"), F.greatest("own", "other").alias("large"), F.posexplode(F.slice("shared", 1, first)).alias("place", "at"))
    placed = stored(placed.select("id", "root", "size", (F.col("alone") + F.col("place")).alias("place"), F.xxhash64("at.shingle", "small", "large").alias("meeting")), "placed")

    # Members of a meeting's largest group need not meet each other.
    parties = placed.groupBy("meeting", "root").agg(F.count("*").alias("n")).groupBy("meeting")
    largest = parties.agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").select("meeting", "largest")
    met = stored(placed.join(largest, "meeting"), "met")
    a = met.where("root <> largest").select("meeting", *(F.col(c).alias(f"{c}_a") for c in ("id", "root", "size", "place")))
    b = met.select("meeting", "largest", *(F.col(c).alias(f"{c}_b") for c in ("id", "root", "size", "place")))
    common = _least_common(F.col("size_a"), F.col("size_b"), threshold)
    within = (F.col("size_a") - F.col("place_a") >= common) & (F.col("size_b") - F.col("place_b") >= common)
    once = (F.col("root_b") == F.col("largest")) | (F.col("root_a") < F.col("root_b"))
    pairs = a.join(b, (a["meeting"] == b["meeting"]) & (F.col("root_a") != F.col("root_b")) & once & within)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.col("root_a").alias("root"), F.col("root_b").alias("leader_root")).distinct()


def _merged(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """``roots`` (``id``, ``root``) after the roots ``a`` and ``b`` of each link became one."""
    moved = connected_components(links).withColumnRenamed("root", "new_root")
    first = moved.select(F.col("node").alias("id"), F.col("new_root").alias("root"))
    if roots is None:
        return first
    later = roots.join(moved, roots["root"] == moved["node"], "left").select("id", F.coalesce("new_root", "root").alias("root"))
    return stored(later.union(first), "roots")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``id``, ``group_id`` for every row: the least id among all documents
    that are copies of each other, directly or through others.

    ``id`` is ``tables.document_key``. Texts of the same words are copies
    whatever their white space. Texts without a word, and null texts, form a
    group of their own each. Texts of fewer than five words have one shingle,
    all their words. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(document_key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "id long, digest long, digest2 long, keys array<long>"), "sketches")
    worded = sketches.where(F.size("keys") > 0)
    # Equal texts count once from here on, under their least id.
    distinct = worded.groupBy("digest", "digest2").agg(F.min("id").alias("id"), F.min("keys").alias("keys"))
    members = distinct.select("id", F.explode("keys").alias("key"))
    crowds = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(crowds, "key"), "buckets")
    degree = members.groupBy("id").agg(F.sum("size").alias("degree"))
    members = stored(members.select("key", "id").join(degree, "id"), "members")
    candidates = texts.join(bounded(members.select("id").distinct()), "id", "left_semi")
    sets = stored(candidates.mapInArrow(_shingles_of, "id long, shingles array<long>").groupBy("id").agg(F.min("shingles").alias("shingles")), "shingles")

    grouped = members.withColumn("root", F.col("id"))
    roots = None
    round_number = 0
    while True:
        rank = F.struct("degree", -F.col("id")) if round_number == 0 else F.struct(F.xxhash64("root", "key", F.lit(round_number)), "degree", -F.col("id"))
        leaders = (
            grouped.groupBy("key")
            .agg(F.max_by(F.struct("id", "root"), rank).alias("leader"), F.min("root").alias("low"), F.max("root").alias("high"))
            .where("low < high")
            .select("key", F.col("leader.id").alias("b"), F.col("leader.root").alias("leader_root"))
        )
        pairs = grouped.join(leaders, "key").where("root <> leader_root").select(F.col("id").alias("a"), "b", "root", "leader_root").distinct()
        links = _root_links(stored(pairs, "pairs"), sets, threshold)
        if links.isEmpty():
            break
        roots = _merged(roots, links)
        grouped = stored(members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "grouped")
        round_number += 1
    apart = stored(grouped.join(leaders.select("key"), "key").select("id", "root").distinct(), "apart")
    if not apart.isEmpty():
        links = _root_links(stored(_rare_shingle_pairs(apart, sets, threshold), "pairs"), sets, threshold)
        if not links.isEmpty():
            roots = _merged(roots, links)

    firsts = distinct.select("digest", "digest2", F.col("id").alias("first"))
    if roots is None:
        firsts = firsts.withColumn("root", F.col("first"))
    else:
        firsts = firsts.join(roots.withColumnRenamed("id", "first"), "first", "left").withColumn("root", F.coalesce("root", "first"))
    copies = worded.join(firsts, ["digest", "digest2"]).select("id", F.col("root").alias("group_id"))
    return copies.union(sketches.where(F.size("keys") == 0).select("id", F.col("id").alias("group_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one of least id; rows
    that repeat an id and its text count as copies too."""
    groups = near_duplicate_groups(docs)
    keep = groups.where("id = group_id").select(F.col("id").alias("_kept_key")).distinct()
    keyed = docs.withColumn("_kept_key", document_key())
    return keyed.join(keep, "_kept_key").dropDuplicates(["_kept_key"]).drop("_kept_key")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of its group of near copies."""
    return near_duplicate_groups(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
