"""Language of whole texts by a recurrent network over their bytes.

The network labels every byte of a text, read in segments, and the mean of the
labels' probabilities is the text's. It is trained on a bounded sample of
documents with a known language; a quarter of all documents, by a checksum of
their ids, is held out from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.recurrent import SEGMENT, ByteTagger
from tripcast.llm.tables import document_key, in_share, read_table
from tripcast.llm.word_arrays import Block, blocks

UNKNOWN = "und"
#: About so many documents of each language are learned from.
SAMPLE_OF_LANGUAGE = 1_500
#: Segments that the network reads at a time.
SEGMENTS_AT_ONCE = 2_048


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _segments(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start of each segment of each text, and the end of its text."""
    lengths = np.diff(block.offsets)
    count = -(-lengths // SEGMENT)
    place = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(block.offsets[:-1], count) + SEGMENT * place, np.repeat(block.offsets[1:], count)


def _bytes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The segments as rows, padded with zeros."""
    at = starts[:, None] + np.arange(SEGMENT)
    inside = at < ends[:, None]
    return np.where(inside, block.data[np.minimum(at, len(block.data) - 1)], 0)


def _train(texts: DataFrame) -> tuple[ByteTagger, list[str]] | None:
    """Fit on ``id``, ``text``, ``lang``; None if there is nothing to learn from."""
    known = texts.where("text is not null and lang is not null and length(text) > 0")
    counts = {row[0]: row[1] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_OF_LANGUAGE / n))])
    # A stretch of each text from anywhere in it.
    begin = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.length("text") - 4 * SEGMENT)).cast("int") + 1
    chosen = known.where(in_share(share[F.col("lang")], "language"))
    sample = chosen.select("lang", F.substr("text", begin, F.lit(4 * SEGMENT)).alias("text")).toArrow()
    if not sample.num_rows:
        return None
    languages = sorted(counts)
    number = {lang: n for n, lang in enumerate(languages)}
    labels = np.array([number[lang] for lang in sample["lang"].to_pylist()])
    segments, of = [], []
    for block in blocks(sample["text"].combine_chunks()):
        starts, ends = _segments(block)
        segments.append(_bytes(block, starts, ends))
        of.append(labels[block.first + block.owner(starts)])
    tagger = ByteTagger(len(languages))
    tagger.train(np.concatenate(segments), np.concatenate(of))
    return tagger, languages


def _identify(tagger: ByteTagger, languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(languages, dtype=object)
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, ends = _segments(block)
                owner = block.owner(starts)
                total = np.zeros((block.size, len(names)))
                for first in range(0, len(starts), SEGMENTS_AT_ONCE):
                    part = slice(first, first + SEGMENTS_AT_ONCE)
                    text = _bytes(block, starts[part], ends[part])
                    np.add.at(total, owner[part], (tagger.probabilities(text) * (text.T > 0)[:, None]).sum(axis=0).T)
                share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                rest = [batch.column(c).slice(block.first, block.size) for c in ("doc_id", "held_out")]
                letters = batch.column("has_letter").slice(block.first, block.size).to_numpy(zero_copy_only=False)
                best = np.where(letters, names[share.argmax(axis=1)], UNKNOWN)
                score = np.where(letters, np.clip(share.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*rest, pa.array(best, pa.string()), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    return identify


def identify_language(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row.

    The network learns from ``lang`` of documents that are not held out; a
    prediction depends on the text alone. A null text and one without a letter
    are ``und`` with score 0, and so is everything if no language is known.
    """
    fitted = _train(docs.where(~held_out()).select(document_key().alias("id"), "text", "lang"))
    texts = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if fitted is None:
        return texts.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(_identify(*fitted), "doc_id long, held_out boolean, lang_pred string, score double")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_language(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
