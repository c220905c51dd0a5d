"""Quality rules: document statistics judged by gradient-boosted trees.

The statistics are exact counts over the whole text. Two plain rules fail a
document outright; the trees, fitted on labelled documents, judge the others.
More symbols, more repeated lines or more repeated words never raise a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.gradient_boosting import Forest, fit
from tripcast.llm.tables import document_key, read_table, stored
from tripcast.llm.word_arrays import Block, blocks, shingles

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_same_words"]
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Most labelled documents of either kind that the trees are fitted on.
LABELLED_SAMPLE = 10_000

#: Shares of the words or characters, and whether the score may only rise (1), only fall (-1) or do either with them.
FEATURES = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1, "upper case": 0, "marks": 0, "doubled words": -1}


def _bytes(chars: bytes) -> np.ndarray:
    member = np.zeros(256, dtype=bool)
    member[list(chars)] = True
    return member


_SYMBOL = _bytes(b"#*$%&|<>")
_UPPER = _bytes(bytes(range(65, 91)))
_MARK = _bytes(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127)))
_SPACE = _bytes(b"\t\n\x0b\x0c\r ")


def _repeats(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a value occurs earlier in the same text."""
    order = np.lexsort((np.arange(len(values)), values, owner))
    again = np.zeros(len(values), dtype=bool)
    again[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return again


def _statistics(block: Block) -> np.ndarray:
    """The ``COUNTS`` of each text."""
    starts, ends = block.words()
    words, owner = block.hashes(starts, ends), block.owner(starts)
    result = np.zeros((len(COUNTS), block.size), np.int64)
    result[0] = np.bincount(owner, minlength=block.size)
    # Bytes that do not continue a character, one for each code point.
    first_bytes = ((block.data & 0xC0) != 0x80) & ~_SPACE[block.data]
    for row, member in ((1, first_bytes), (2, _SYMBOL[block.data]), (5, _UPPER[block.data]), (6, _MARK[block.data])):
        upto = np.concatenate([[0], np.cumsum(member)])[block.offsets]
        result[row] = np.diff(upto)

    line_starts, line_ends = block.runs(block.data != 10)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = block.hashes(line_starts[worded], line_ends[worded])
    of = block.owner(line_starts[worded])
    result[3] = np.bincount(of[_repeats(lines, of)], minlength=block.size)

    # Windows that occur twice or more in their text, then the words they cover.
    if len(words) >= WINDOW:
        at = np.flatnonzero(owner[: 1 - WINDOW] == owner[WINDOW - 1 :])
        windows, texts = shingles(words, owner, WINDOW)
        windows, texts = windows[: len(at)], texts[: len(at)]
        order = np.lexsort((windows, texts))
        same = (windows[order[1:]] == windows[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        change = np.zeros(len(words) + 1, np.int64)
        change[at[twice]] += 1
        change[at[twice] + WINDOW] -= 1
        result[4] = np.bincount(owner[np.cumsum(change)[:-1] > 0], minlength=block.size)
    result[7] = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=block.size)
    return result


def _features(counts: np.ndarray) -> np.ndarray:
    words, chars, symbols, lines, repeated, upper, marks, doubled = counts.astype(float)
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([words, chars / per_word, symbols / per_char, lines / per_word, repeated / per_word, upper / per_char, marks / per_char, doubled / per_word], axis=1)


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])


def _counter(forest: Forest | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                counts = _statistics(block)
                score = forest.probability(_features(counts)) if forest else np.ones(block.size)
                failed = base_failed(counts)
                columns = [batch.column("doc_id").slice(block.first, block.size), *map(pa.array, counts), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    return judge


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` for
    every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality`` 1 or 0; null ones are ignored.
    Without labels of both kinds the plain rules alone decide. A null text
    counts as empty and fails. Repeated rows are judged each for itself.
    """
    schema = "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "base_failed boolean, score double, kept boolean"
    order = F.xxhash64("doc_id")
    kinds = [labels.where(F.col("quality") == kind).select("doc_id", "quality").distinct().orderBy(order).limit(LABELLED_SAMPLE) for kind in (1, 0)]
    sample = stored(kinds[0].union(kinds[1]).select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double")), "labelled")
    texts = docs.select(document_key().alias("doc_id"), "text")
    known = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    rows = known.select("doc_id", "text").mapInArrow(_counter(), schema).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    fitted = rows.select(*COUNTS, "quality").toPandas().to_numpy(np.float64)
    forest = None
    if len(np.unique(fitted[:, -1])) == 2:
        forest = fit(_features(fitted[:, :-1].T), fitted[:, -1], np.array(list(FEATURES.values())))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_counter(forest), schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
