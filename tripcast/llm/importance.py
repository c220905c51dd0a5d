"""Quality classifier by importance resampling.

Two generative models of hashed n-grams, one of text labelled as good and one
of the whole corpus, give each document a log weight: how much likelier the
good text makes its words. Gumbel noise is added to the weights and the k
largest are kept, which samples k documents without replacement in proportion
to their weights. k is the number of documents whose weight is above a cut
fitted on labelled rows, so it follows the corpus and is no fixed quota.

N-grams are single tokens and pairs. A token is a run of letters and digits or
a run of other characters, and a token that repeats the one before counts as
one and the same pair, whatever the token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.tables import document_key, kth_largest, read_table, stored
from tripcast.llm.word_arrays import Block, blocks, mix

BUCKETS = 1 << 16
#: Most labelled documents of either kind that the models and the cut are fitted on.
LABELLED_SAMPLE = 20_000
#: A good document lost weighs as much as so many bad ones kept.
LOSS_OF_GOOD = 10

_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_OTHER = ~_LETTER
_OTHER[[9, 10, 11, 12, 13, 32]] = False


def _ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram and the text it is from."""
    letters, others = block.runs(_LETTER[block.data]), block.runs(_OTHER[block.data])
    starts, ends = (np.concatenate(x) for x in zip(letters, others, strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    tokens, owner = block.hashes(starts, ends), block.owner(starts)
    within = owner[1:] == owner[:-1]
    pairs = np.where(tokens[1:] == tokens[:-1], np.uint64(1), mix(tokens[:-1] * np.uint64(3) + tokens[1:]))
    return (np.concatenate([tokens, pairs[within]]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[1:][within]])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text``, ``fold`` (2 for texts that are not labelled good) -> for each
    bucket its n-grams in good texts of either fold and in all texts."""
    counts = np.zeros((3, BUCKETS), np.int64)
    for batch in batches:
        fold = batch.column("fold").to_numpy()
        for block in blocks(batch.column("text")):
            buckets, owner = _ngrams(block)
            counts += np.bincount(buckets + BUCKETS * fold[block.first + owner], minlength=3 * BUCKETS).reshape(3, BUCKETS)
    counts[2] = counts.sum(axis=0)
    at = np.flatnonzero(counts[2])
    yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(row[at]) for row in counts)], ["bucket", "n_first", "n_second", "n"])


def _log_weights(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weight and Gumbel key of each text; equal texts get equal noise."""
    scores, noise = np.zeros(len(texts)), np.zeros(len(texts), np.uint64)
    for block in blocks(texts):
        buckets, owner = _ngrams(block)
        part = slice(block.first, block.first + block.size)
        scores[part] = np.bincount(owner, weights[buckets], block.size)
        np.add.at(noise[part], owner, mix(buckets.astype(np.uint64)))
    uniform = ((mix(noise) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
    return scores, scores - np.log(-np.log(uniform))


def _scorer(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, keys = _log_weights(batch.column("text"), weights)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "id")), pa.array(scores), pa.array(keys)], ["doc_id", "id", "log_weight", "key"])

    return score


def _log_ratio(good: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram is in good text, with one more of each counted."""
    return np.log((good + 1) / (good + 1).sum()) - np.log((everything + 1) / (everything + 1).sum())


def _unseen_scorer(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Log weights by the model that has not counted the text's own fold."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.stack([_log_weights(batch.column("text"), w)[0] for w in weights])
            own = batch.column("fold").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("quality"), pa.array(scores[1 - own, np.arange(len(own))])], ["id", "quality", "log_weight"])

    return score


@dataclass
class Selection:
    """Fitted weights of the n-grams and the least key that is kept."""

    weights: np.ndarray
    least_key: float
    scores: DataFrame


def _cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that best parts labelled good from bad documents."""
    if not len(good) or not len(bad):
        return -np.inf
    values = np.unique(np.concatenate([good, bad]))
    loss = LOSS_OF_GOOD * np.searchsorted(np.sort(good), values) / len(good) + 1 - np.searchsorted(np.sort(bad), values) / len(bad)
    best = int(np.argmin(loss))
    return float(values[best] + values[max(best - 1, 0)]) / 2


def select(docs: DataFrame, labels: DataFrame) -> Selection:
    """Fit the models on ``docs`` and ``labels`` (``doc_id``, ``quality`` 1 or
    0; nulls are ignored) and score every document.

    Without labels of both kinds among the documents every document is kept.
    Null and empty texts have weight 0. Equal texts get equal noise, and those
    that tie for the last place are all kept.
    """
    order = F.xxhash64("doc_id")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").distinct()
    kinds = [known.where(F.col("quality") == kind).orderBy(order).limit(LABELLED_SAMPLE) for kind in (1, 0)]
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(2)).cast("int")
    sample = kinds[0].union(kinds[1]).groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").cast("int").alias("quality"))
    sample = F.broadcast(stored(sample.withColumn("fold", fold), "labelled"))
    texts = docs.select("doc_id", document_key().alias("id"), "text")
    marked = texts.join(sample, "id", "left").select("text", F.when(F.col("quality") == 1, F.col("fold")).otherwise(2).alias("fold"))
    parts = marked.mapInArrow(_counts, "bucket long, n_first long, n_second long, n long").groupBy("bucket").agg(F.sum("n_first"), F.sum("n_second"), F.sum("n")).toPandas().to_numpy(np.int64)
    counts = np.zeros((3, BUCKETS))
    counts[:, parts[:, 0]] = parts[:, 1:].T
    weights = _log_ratio(counts[0] + counts[1], counts[2])
    # The cut is fitted on documents that their model has not seen, as most have
    # no label. A fold stands for both, so it is scaled to their size.
    both = (counts[0] + counts[1]).sum()
    unseen = np.stack([_log_ratio(good * both / max(good.sum(), 1), counts[2]) for good in counts[:2]])
    labelled = texts.join(sample, "id").select("id", "text", "quality", "fold").mapInArrow(_unseen_scorer(unseen), "id long, quality int, log_weight double")
    labelled = labelled.dropDuplicates(["id"]).select("quality", "log_weight").toPandas().to_numpy(np.float64)
    cut = _cut(labelled[labelled[:, 0] == 1, 1], labelled[labelled[:, 0] == 0, 1])
    scores = stored(texts.mapInArrow(_scorer(weights), "doc_id long, id long, log_weight double, key double"), "scores")
    total, kept = scores.agg(F.count("*"), F.count_if(F.col("log_weight") >= F.lit(cut))).first()
    least = -np.inf
    if kept < total:
        least = kth_largest(scores, "key", kept) if kept else np.inf
    return Selection(weights, least, scores)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged and without a shuffle."""
    fitted = select(docs, labels)
    weights, least = fitted.weights, fitted.least_key

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_log_weights(batch.column("text"), weights)[1] >= least))

    return docs.mapInArrow(kept, docs.schema)


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """The log weight of every document and whether it is kept."""
    fitted = select(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return fitted.scores.select("doc_id", "log_weight", (F.col("key") >= F.lit(fitted.least_key)).alias("kept"))
