"""Exact duplicates: two Bloom filters decide which rows have to meet.

Every text is reduced once to the SHA-256 of its normalised form, which lies
beside the document's id in a working table. The first filter counts how many
rows fall on each of its cells; only the cells' numbers move for that, added up
before they do, and never a row. The second is a compact Bloom filter of the
cells that more than one row fell on, of a fixed size, and every executor gets
it. A row that it does not know has no copy anywhere and passes straight
through. All others are grouped by digest, which settles the false alarms.

The second filter never grows with the table. On more repeated texts than it has
room for, more rows pass for possible copies and are grouped; none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.tables import read_table, stored

#: Bits of the second filter: words of 64 bits, each a row of the broadcast.
FILTER_WORDS = 1 << 19
#: Each cell sets so many bits, all in one word.
FILTER_HASHES = 3
#: A group with more than this share of all possible copies is joined by
#: broadcast; there are at most ``1 / HOT_SHARE`` such groups.
HOT_SHARE = 0.001


def normalised_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space is one space; a null text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _bits(cell: Column) -> Column:
    """The bits that a cell sets in its word of the second filter."""
    mask = F.lit(0).cast("long")
    for k in range(FILTER_HASHES):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(cell, F.lit(k)), F.lit(64)).cast("int")))
    return mask


def possible_copies(rows: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``rows`` (with a column ``digest``) and ``suspect``: false only where no
    other row has the same digest."""
    cell, word = F.xxhash64("digest"), F.pmod(F.col("cell"), F.lit(filter_words)).cast("int")
    repeated = rows.select(cell.alias("cell")).groupBy("cell").agg(F.count("*").alias("hits")).where("hits > 1")
    known = repeated.groupBy(word.alias("_word")).agg(F.bit_or(_bits(F.col("cell"))).alias("_known"))
    marked = rows.withColumn("cell", cell).withColumn("_at", word)
    marked = marked.join(F.broadcast(known), F.col("_at") == F.col("_word"), "left")
    bits = _bits(F.col("cell"))
    return marked.withColumn("suspect", F.coalesce(F.col("_known").bitwiseAND(bits) == bits, F.lit(False))).drop("cell", "_at", "_word", "_known")


def exact_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_words: int = FILTER_WORDS, hot_share: float = HOT_SHARE
) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are equal when they are identical after each run of white space
    became one space. Of equal texts the row with the least id stays, ids that
    are null coming last; of rows with one id too, any one. Null and empty
    texts are equal to each other. An empty table gives no rows; other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised_digest(F.col(text_col)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(possible_copies(stored(rows, "digests"), filter_words), "suspects")
    single = rows.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")

    suspects = rows.where("suspect").select("doc_id", "digest", "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = stored(suspects.groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first")), "groups")
    groups = groups.select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    # Rows of the few largest groups stay where they are; the others meet their group by a shuffle.
    most = F.lit(hot_share) * groups.agg(F.sum("group_size")).scalar()
    hot = groups.where(F.col("group_size") > most).select(F.col("digest").alias("_digest"), F.struct("group_size", "keep_id", "keep_row").alias("group"))
    placed = suspects.join(F.broadcast(hot), F.col("digest") == F.col("_digest"), "left").drop("_digest")
    rest = placed.where("group is null").drop("group").join(groups, "digest")
    copies = placed.where("group is not null").select("doc_id", "digest", "row", "group.*").unionByName(rest)
    copies = copies.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
    return single.union(copies).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact_duplicate_groups(read_table(spark, root, "documents"))


#: What ``exact_duplicate_documents`` returns, for tables whose ids are unique.
EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""
