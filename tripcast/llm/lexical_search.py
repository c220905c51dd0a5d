"""Ranked lexical search: exact best documents for each of many queries.

The documents are indexed once (``lexical_index``). Sketches give an upper bound
of the score of every document for every query of a batch, by lookups alone.
The documents with the highest bounds are scored exactly first, which tells
what a document needs to get among the best; after that only those whose bound
reaches this threshold are scored. What is below it can be in no result, so the
ranking is exact.

Scores are whole numbers. A term's weight falls with the number of documents
that hold it, and its impact grows with its occurrences and falls with the
length of the document against the mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.lexical_index import COORDINATES, INDEX_SCHEMA, MOST_STORED, coordinate, flat_column, index_rows, text_terms
from tripcast.llm.tables import read_table, stored
from tripcast.llm.word_arrays import blocks

BEST = 50
#: Queries that one pass over the index answers.
QUERIES_PER_PASS = 2_000
#: Rows of the index that are matched with all queries at once.
ROWS_AT_ONCE = 2_000

Batches = Iterator[pa.RecordBatch]


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each ``begin`` to before its ``end``, and the range of each."""
    lengths = end - begin
    of = np.repeat(np.arange(len(begin)), lengths)
    return np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + begin[of], of


@dataclass
class QueryTerms:
    """Terms of a batch of queries, each once for every query that has it."""

    items: list
    terms: np.ndarray
    query: np.ndarray

    @classmethod
    def read(cls, items: list, texts: list[str | None], of: np.ndarray) -> QueryTerms:
        """``of`` names the item of each text; an item of several texts has the terms of all."""
        found = []
        for block in blocks(pa.array(texts, pa.large_string())):
            terms, owner = text_terms(block)
            found.append(np.stack([terms, of[block.first + owner].astype(np.uint64)]))
        both = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.uint64)
        return cls(items, both[0], both[1].astype(np.int64))

    def counter(self) -> Callable[[Batches], Batches]:
        """Index rows -> the number of documents that hold each term, by task."""
        wanted = np.unique(self.terms)

        def count(batches: Batches) -> Batches:
            held = np.zeros(len(wanted), np.int64)
            for batch in batches:
                terms, _ = flat_column(batch.column("terms"), "<u8")
                at = np.searchsorted(wanted, terms)
                at[at == len(wanted)] = 0
                held += np.bincount(at[wanted[at] == terms], minlength=len(wanted))
            yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(held)], ["term", "df"])

        return count


@dataclass
class Scorer:
    """Scores index rows for all queries of a batch."""

    queries: int
    terms: np.ndarray
    query: np.ndarray
    weights: np.ndarray
    documents: int
    length: int

    def __post_init__(self) -> None:
        # Terms by coordinate, for the bounds; ``terms`` themselves are sorted.
        self.begin = np.searchsorted(coordinate(self.terms), np.arange(COORDINATES + 1))

    def norm(self, n: np.ndarray) -> np.ndarray:
        return 50 + 50 * n * self.documents // self.length

    @staticmethod
    def impact(occurrences: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * norm)

    def bounds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Rows x queries: no score is above its bound."""
        at, row = flat_column(batch.column("coordinates"), "<u2")
        peaks = flat_column(batch.column("peaks"), "u1")[0].astype(np.int64)
        begin, end = self.begin[at], self.begin[at.astype(np.int64) + 1]
        used = end > begin
        row, peaks = row[used], peaks[used]
        most = np.where(peaks == MOST_STORED, 1_000_000, self.impact(peaks, self.norm(batch.column("n").to_numpy())[row]))
        term, of = _ranges(begin[used], end[used])
        found = np.bincount(row[of] * self.queries + self.query[term], self.weights[term] * most[of], batch.num_rows * self.queries)
        return found.reshape(batch.num_rows, self.queries)

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Rows x queries, exact."""
        found = np.zeros(batch.num_rows * self.queries, np.int64)
        terms, row = flat_column(batch.column("terms"), "<u8")
        begin, end = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")
        used = end > begin
        row, counts = row[used], flat_column(batch.column("counts"), "<i4")[0][used].astype(np.int64)
        impacts = self.impact(counts, self.norm(batch.column("n").to_numpy())[row])
        term, of = _ranges(begin[used], end[used])
        np.add.at(found, row[of] * self.queries + self.query[term], self.weights[term] * impacts[of])
        return found.reshape(batch.num_rows, self.queries)


def _parts(batches: Batches) -> Batches:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


class _Best:
    """The ``size`` highest values of each query so far, of equal ones those with the least id."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.query, self.value, self.doc = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.ones(queries, np.int64)

    def add(self, values: np.ndarray, docs: np.ndarray, floor: np.ndarray) -> None:
        """``values`` is rows x queries; those below ``floor`` or the least so far are of no use."""
        row, query = np.nonzero(values >= np.maximum(floor, self.least))
        self.query, self.value, self.doc = (np.concatenate(x) for x in ((self.query, query), (self.value, values[row, query]), (self.doc, docs[row])))
        order = np.lexsort((self.doc, -self.value, self.query))
        query = self.query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.size]
        self.least[query[place == self.size - 1]] = self.value[order][place == self.size - 1]
        self.query, self.value, self.doc = self.query[kept], self.value[kept], self.doc[kept]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.query), pa.array(self.doc), pa.array(self.value)], ["query", "doc_id", "score"])


def _highest_bounds(scorer: Scorer, best: int) -> Callable[[Batches], Batches]:
    def find(batches: Batches) -> Batches:
        found = _Best(scorer.queries, best)
        for part in _parts(batches):
            found.add(scorer.bounds(part).astype(np.int64), part.column("doc_id").to_numpy(), found.least)
        yield found.rows()

    return find


def _rescored(scorer: Scorer, best: int, threshold: np.ndarray) -> Callable[[Batches], Batches]:
    def find(batches: Batches) -> Batches:
        found = _Best(scorer.queries, best)
        for part in _parts(batches):
            reach = np.flatnonzero((scorer.bounds(part) >= np.maximum(threshold, found.least)).any(axis=1))
            if len(reach):
                part = part.take(pa.array(reach))
                found.add(scorer.scores(part), part.column("doc_id").to_numpy(), threshold)
        yield found.rows()

    return find


def _top(rows: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


_FOUND = "query long, doc_id long, score long"


def _search(index: DataFrame, documents: int, length: int, terms: QueryTerms, best: int) -> DataFrame:
    spark = index.sparkSession
    held = index.select("terms").mapInArrow(terms.counter(), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    held = dict(zip(held["term"].to_numpy(np.int64).view(np.uint64).tolist(), held["df"].tolist(), strict=True))
    df = np.array([held[t] for t in terms.terms.tolist()], np.float64)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    scorer = Scorer(len(terms.items), terms.terms, terms.query, weights, documents, length)

    # At most ``best`` documents for each query of the batch are broadcast here.
    sketches = index.select("doc_id", "n", "coordinates", "peaks")
    first = _top(sketches.mapInArrow(_highest_bounds(scorer, best), _FOUND), best).select("doc_id").distinct()
    known = index.join(F.broadcast(stored(first, "highest-bounds")), "doc_id")
    scored = _top(known.mapInArrow(_rescored(scorer, best, np.ones(scorer.queries, np.int64)), _FOUND), best)
    threshold = np.ones(scorer.queries, np.int64)
    for query, score in scored.where(F.col("rank") == best).select("query", "score").collect():
        threshold[query] = score

    found = _top(index.mapInArrow(_rescored(scorer, best, threshold), _FOUND), best)
    names = spark.createDataFrame(list(enumerate(terms.items)), "query long, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: for each item its ``best``
    documents with a score above 0, equal scores by ascending id.

    An item is all rows of ``items`` (``item_id``, ``text``) with one id; rows
    without an id are left out, as are documents without one. Null and empty
    texts have no terms, neither as item nor as document. Repeated documents
    are ranked each for itself. Queries are read in batches of
    ``queries_per_pass``, each of which passes over the index.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    index = stored(texts.mapInArrow(index_rows, INDEX_SCHEMA), "lexical-index")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    queries = stored(items.where("item_id is not null").select(F.col("item_id").cast("long"), "text"), "queries")
    passes = -(-queries.select("item_id").distinct().count() // queries_per_pass)
    for turn in range(passes if documents else 0):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect()
        names = sorted({row.item_id for row in rows})
        place = {name: n for n, name in enumerate(names)}
        terms = QueryTerms.read(names, [row.text for row in rows], np.array([place[row.item_id] for row in rows], np.int64))
        if len(terms.terms):
            found = found.union(_search(index, documents, length, terms, best))
    return found


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
