"""Exact duplicates on made-up texts and on whole tables, against plain Python and SQL."""

from __future__ import annotations

import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tripcast.llm.exact_duplicates import EXACT_DUPLICATE_DOCUMENTS_SQL, exact_duplicate_documents, exact_duplicate_groups, possible_copies

SCHEMA = "doc_id long, text string, digest string, row long"


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def plain(rows) -> dict:
    found = {}
    for doc_id, text in rows:
        same = [i for i, t in rows if normal(t) == normal(text)]
        found[doc_id] = (min(same), len(same), doc_id == min(same), hashlib.sha256(normal(text).encode()).hexdigest())
    return found


# Made up for the test: a large group, small ones, and texts that only look alike.
TEXTS = [None, "", " ", "\n\t", "a b", "a  b", "a\n b ", " a b", "A b", "a b", "é", "é", "x" * 50_000, "x" * 50_000, *["hot text"] * 80, *[f"text {n}" for n in range(60)], *[f"text\t{n}" for n in range(0, 60, 3)]]


@pytest.mark.parametrize(("filter_words", "hot_share"), [(1 << 19, 0.001), (1, 0.4), (4, 2.0)])
def test_groups_match_plain_python(spark, filter_words, hot_share):
    """Also with a second filter that is full, and with every group or none joined by broadcast."""
    rows = [(1000 - n, t) for n, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in rows], SCHEMA).repartition(5)
    got = exact_duplicate_groups(docs, filter_words=filter_words, hot_share=hot_share).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r[1:]) for r in got} == plain(rows)


def test_repeated_and_missing_ids_leave_one_row(spark):
    rows = [(None, "same"), (7, "same"), (7, "same"), (9, "same"), (None, "other"), (None, "other")]
    got = exact_duplicate_groups(spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)).collect()
    assert sorted(r.doc_id or 0 for r in got if r.kept) == [0, 7] and {r.group_size for r in got} == {2, 4}
    assert {r.keep_id for r in got if r.group_size == 4} == {7}
    assert exact_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_without_a_copy_pass_straight_through(spark):
    rows = spark.range(5000).select(F.unhex(F.sha2(F.when(F.col("id") < 100, F.lit(0)).otherwise(F.col("id")).cast("string"), 256)).alias("digest"), "id")
    marked = {r.id for r in possible_copies(rows).where("suspect").collect()}
    assert marked >= set(range(100)) and len(marked) < 110


@pytest.mark.parametrize("part", ["odd", "sf0.01"])
def test_whole_table_matches_sql(spark, data_dir, part):
    documents = duckdb.read_parquet(str(data_dir / part / "documents.parquet"))
    want = documents.query("documents", EXACT_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicate_documents(spark, str(data_dir / part)).collect())) == sorted(want)
