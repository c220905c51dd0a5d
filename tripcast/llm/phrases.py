"""Collocations: phrases whose parts stand together more often than apart.

Phrases of up to four words are counted in every language. A phrase is no more
frequent than its least frequent part, so the texts are read four times: for
frequent words, for frequent pairs of them, for frequent triples of such pairs,
and for the phrases made of such parts alone. What is frequent is told to all
tasks by bitmaps of fixed size; where two parts share a bit, a rare one is counted
in vain and never the other way round. The last pass counts in a trie
(``phrase_trie``), and the runs that it gives up meet by the first two words of
their phrases.

Most of what the passes send is counted a few times by each task. So a task cuts its
sorted counts into parts and sends each part as a whole: neighbours differ little, and
take a fraction of the room that a row of their own would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.phrase_trie import LONGEST, MOST_WORDS, PhraseTrie, packed
from tripcast.llm.tables import read_table, stored
from tripcast.llm.word_arrays import Block, blocks, mix

LEAST = 30
BEST = 2_000
#: A phrase goes if a longer one holds it in at least so many of 100 cases.
COVERED = 80
#: The bitmap of frequent words, or of pairs and triples, has two to this power bits.
BITMAP_LOG = 26
#: Bits of a counted cell. Fewer take less room on their way; words that share a cell are
#: counted as one, which can only make a rare one look frequent.
CELL_BITS = 40
#: Cells that a task holds before it adds up equal ones and passes them on.
MOST_CELLS = 1 << 20
#: Bytes of text that are handled at once; their words take many times as much.
BLOCK_BYTES = 1 << 20
#: Parts of all counts for each shuffle partition, so that partitions are of like size.
PARTS_EACH = 4
#: Phrases that wait to be added up with those of other tasks.
MOST_PHRASES = 1 << 20
#: Rows of phrases that are taken apart at once.
MOST_PARCELS = 1_000
UNKNOWN_LANGUAGE = "und"

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_WORD = ~_BREAK
_WORD[[9, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

Batches = Iterator[pa.RecordBatch]


class _Words:
    """The words of a block, each with a 64-bit cell for the word in its language."""

    def __init__(self, block: Block, languages: np.ndarray):
        self.data = _LOWER[block.data]
        self.block = Block(block.first, block.size, self.data, block.offsets)
        self.starts, self.ends = self.block.runs(_WORD[self.data])
        self.owner = self.block.owner(self.starts)
        self.cells = mix(self.block.hashes(self.starts, self.ends) + languages[block.first + self.owner])
        # Neighbours are in one piece if no break lies between them.
        piece = np.cumsum(_BREAK[self.data])[self.starts] + self.owner if len(self.starts) else self.starts
        self.joined = piece[1:] == piece[:-1]

    def pairs(self) -> np.ndarray:
        return mix(self.cells[:-1] * np.uint64(3) + self.cells[1:])

    def triples(self) -> np.ndarray:
        return mix(self.pairs()[:-1] * np.uint64(5) + self.cells[2:])


def _among(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether the bit of each cell is set."""
    bit = cells >> np.uint64(64 - BITMAP_LOG)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 up as bytes: the lowest bytes of all, then the next, as far as any
    number needs them. High bytes are mostly equal, and so take no room when compressed."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    numbers = np.zeros((size, 8), np.uint8)
    numbers[:, : len(data) // size] = np.frombuffer(data, np.uint8).reshape(-1, size).T
    return numbers.view("<u8").ravel()


def _met(parts: DataFrame, partitions: int, add_up: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """What all tasks counted of each part, added up in one place."""
    return parts.repartition(partitions, "part").mapInArrow(add_up, schema)


def _frequent_bits(least: int) -> Callable[[Batches], Batches]:
    """Add up cells, and set the bits of those that were counted at least ``least`` times."""

    def add_up(batches: Batches) -> Batches:
        cells, counts = [], []
        for batch in batches:
            for size, first, steps, n in zip(*(batch.column(c).to_pylist() for c in ("size", "first", "steps", "n")), strict=True):
                cells.append(np.cumsum(_unpacked(steps, size)) + np.uint64(first))
                counts.append(_unpacked(n, size).astype(np.uint32))
        if not cells:
            return
        cells, counts = np.concatenate(cells), np.concatenate(counts)
        order = np.argsort(cells)
        cells = cells[order]
        begin = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        bit = cells[begin][np.add.reduceat(counts[order], begin, dtype=np.int64) >= least] >> np.uint64(CELL_BITS - BITMAP_LOG)
        if len(bit):
            at, begin = np.unique(bit >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), begin)
            yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(bits.view(np.int64))], ["at", "bits"])

    return add_up


def _bitmap(texts: DataFrame, partitions: int, least: int, *known: np.ndarray) -> np.ndarray:
    """The bitmap of cells that are counted at least ``least`` times."""
    counted = texts.mapInArrow(_cell_counts(partitions * PARTS_EACH, *known), "part int, size int, first long, steps binary, n binary")
    found = _met(counted, partitions, _frequent_bits(least), "at long, bits long").toPandas()
    bitmap = np.zeros(1 << (BITMAP_LOG - 6), np.uint64)
    np.bitwise_or.at(bitmap, found["at"].to_numpy(np.int64), found["bits"].to_numpy(np.int64).view(np.uint64))
    return bitmap


def _blocks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for batch in batches:
        languages = batch.column("language").to_numpy().view(np.uint64)
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            yield batch, _Words(block, languages)


def _sums(cells: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Equal cells added up: for each part of their range the first cell, the steps from
    each to the next, and their counts."""
    found, n = np.unique(np.concatenate(cells) >> np.uint64(64 - CELL_BITS), return_counts=True)
    part = (found * np.uint64(parts) >> np.uint64(CELL_BITS)).astype(np.int32)
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
    ends = np.append(cuts[1:], len(part))
    steps = np.diff(found, prepend=found[:1])
    steps[cuts] = 0
    rows = [(_packed(steps[i:j]), _packed(n[i:j])) for i, j in zip(cuts.tolist(), ends.tolist(), strict=False)]
    sizes = (ends[: len(cuts)] - cuts).astype(np.int32)
    packed_steps, packed_n = (pa.array([row[k] for row in rows], pa.binary()) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(sizes), pa.array(found[cuts].view(np.int64)), packed_steps, packed_n], ["part", "size", "first", "steps", "n"])


def _cell_counts(parts: int, words_known: np.ndarray | None = None, pairs_known: np.ndarray | None = None) -> Callable[[Batches], Batches]:
    """Count the cells of words, or of pairs of frequent words, or of triples of frequent pairs."""

    def chosen(words: _Words) -> np.ndarray:
        if words_known is None:
            return words.cells
        known = _among(words_known, words.cells)
        pairs, paired = words.pairs(), words.joined & known[:-1] & known[1:]
        if pairs_known is None:
            return pairs[paired]
        paired &= _among(pairs_known, pairs)
        return words.triples()[paired[:-1] & paired[1:]]

    def count(batches: Batches) -> Batches:
        held, size = [], 0
        for _, words in _blocks(batches):
            held.append(chosen(words))
            size += len(held[-1])
            if size >= MOST_CELLS:
                yield _sums(held, parts)
                held, size = [], 0
        if held:
            yield _sums(held, parts)

    return count


def _parcels(run: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """The phrases of a run in one row for each language and part; the first two words
    of a phrase say which part it is in."""
    block = next(blocks(run.column("phrase"), run.nbytes))
    spaces = np.append(np.flatnonzero(block.data == 32), len(block.data))
    second = np.minimum(np.searchsorted(spaces, block.offsets[:-1]) + 1, len(spaces) - 1)
    prefix = block.hashes(block.offsets[:-1], np.minimum(spaces[second], block.offsets[1:]))
    part = ((prefix >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    run, part = run.take(pa.array(order)), part[order]
    group = run.column("group").dictionary_encode().indices.to_numpy()
    cuts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (group[1:] != group[:-1])))
    ends = np.append(cuts, len(part))
    phrases = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), run.column("phrase")), "\n")
    n = run.column("n").to_numpy()
    return _parcel_rows(part[cuts], run.column("group").take(pa.array(cuts)), phrases, [n[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)])


def _parcel_rows(part: np.ndarray, lang: pa.Array, phrases: pa.Array, counts: list[np.ndarray]) -> pa.RecordBatch:
    sizes = pa.array([len(n) for n in counts], pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), lang, phrases, sizes, pa.array(map(_packed, counts), pa.binary())], ["part", "lang", "phrases", "size", "n"])


def _frequent_texts(least: int) -> Callable[[Batches], Batches]:
    """Add up phrases, and keep those that were counted at least ``least`` times."""

    def summed(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return pa.table([found.column(c) for c in ("lang", "phrase", "n_sum")], ["lang", "phrase", "n"])

    def add_up(batches: Batches) -> Batches:
        held, size, most = [], 0, MOST_PHRASES
        for batch in batches:
            for begin in range(0, batch.num_rows, MOST_PARCELS):
                lang, phrases, sizes, counts = (batch.slice(begin, MOST_PARCELS).column(c) for c in ("lang", "phrases", "size", "n"))
                each = pc.split_pattern(phrases, "\n")
                n = np.concatenate([_unpacked(data, count) for data, count in zip(counts.to_pylist(), sizes.to_pylist(), strict=True)])
                held.append(pa.table([lang.take(pc.list_parent_indices(each)), pc.list_flatten(each), pa.array(n.view(np.int64))], ["lang", "phrase", "n"]))
                size += len(n)
                if size >= most:
                    held = [summed(held)]
                    size = len(held[0])
                    most = max(MOST_PHRASES, 2 * size)
        if held:
            found = summed(held)
            yield from found.filter(pc.greater_equal(found.column("n"), least)).to_batches()

    return add_up


def _phrase_counts(parts: int, frequent: np.ndarray, sequences: np.ndarray) -> Callable[[Batches], Batches]:
    """Count all words of each language, as the empty phrase, and all phrases
    whose words, pairs and triples may be frequent."""

    def leaving(trie: PhraseTrie, keep: int) -> Batches:
        return (_parcels(run, parts) for run in trie.spill(keep))

    def count(batches: Batches) -> Batches:
        trie, totals = PhraseTrie(), {}
        for batch, words in _blocks(batches):
            # One text object for each language, however many words refer to it.
            names = [intern(name) for name in batch.column("lang").slice(words.block.first, words.block.size).to_pylist()]
            for name, n in zip(names, np.bincount(words.owner, minlength=words.block.size).tolist(), strict=True):
                totals[name] = totals.get(name, 0) + n
            known = np.flatnonzero(_among(frequent, words.cells))
            cells, example, place = np.unique(words.cells[known], return_index=True, return_inverse=True)
            if len(trie.words) + len(cells) > MOST_WORDS:
                yield from leaving(trie, 0)
                trie.clear()
            for cell, at in zip(cells.tolist(), known[example].tolist(), strict=True):
                if cell not in trie.numbers:
                    trie.number(cell, words.data[words.starts[at] : words.ends[at]].tobytes().decode(), names[words.owner[at]])
            numbers = np.zeros(len(words.cells) + LONGEST, np.int64)
            numbers[known] = np.array([trie.numbers[c] for c in cells.tolist()], np.int64)[place]
            # Whether the pair, and the triple, that begins at a word may be frequent.
            paired, tripled = np.zeros((2, len(numbers)), dtype=bool)
            if len(words.joined):
                paired[: len(words.joined)] = words.joined & (numbers[: len(words.joined)] > 0) & (numbers[1 : len(words.cells)] > 0) & _among(sequences, words.pairs())
                tripled[: len(words.joined) - 1] = _among(sequences, words.triples())
            # Phrases of one word, then those that one more word can follow, and so on.
            begin, following = known, [np.zeros(len(known), np.int64)]
            for length in range(1, LONGEST + 1):
                trie.add(numbers[begin], packed(following))
                goes_on = paired[begin + length - 1]
                if length > 1:
                    goes_on &= tripled[begin + length - 2]
                begin = begin[goes_on]
                following = [numbers[begin + k] for k in range(1, length + 1)]
            if trie.size > trie.most_entries:
                yield from leaving(trie, trie.most_entries // 2)
        yield from leaving(trie, 0)
        # The empty phrases of all tasks meet in one part.
        yield _parcel_rows(np.zeros(len(totals), np.int32), pa.array(list(totals), pa.string()), pa.array([""] * len(totals), pa.string()), [np.array([n]) for n in totals.values()])

    return count


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of all phrases of one to four words that
    occur at least ``least`` times; the empty phrase counts all words."""
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = _bitmap(texts, partitions, least)
    pairs = _bitmap(texts, partitions, least, words)
    sequences = pairs | _bitmap(texts, partitions, least, words, pairs)
    counted = texts.mapInArrow(_phrase_counts(partitions * PARTS_EACH, words, sequences), "part int, lang string, phrases string, size int, n binary")
    return _met(counted, partitions, _frequent_texts(least), "lang string, phrase string, n long")


def _joined(words: Column, begin: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text
    is empty. Returned are ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (all words of
    the language) and ``score``, millionths of how often the parts make the
    phrase; the cut with the lowest score counts, of equal ones the first.
    Phrases mostly seen inside a longer one are left out. Equal scores are
    ordered by occurrences, then by phrase.
    """
    counts = stored(frequent_phrases(docs, least), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _joined(F.col("words"), F.lit(1), F.col("cut")).alias("first"), _joined(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(F.sequence(F.lit(1), F.col("size") - length + 1), lambda begin: _joined(F.col("words"), begin, length)))
    )
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < COVERED * F.col("a")))

    # Each part of a language passes on its own best, so that no task orders all.
    order = (F.desc("lowest.score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = alone.withColumn("part", part).withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The leading collocations of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
