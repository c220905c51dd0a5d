"""Ranked search against a plain Python version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tripcast.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, rank string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(docs: list, items: dict, best: int) -> set:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total, everything = len(counted), sum(sum(c.values()) for _, c in counted)
    found = set()
    for item, text in items.items():
        scores = []
        for doc_id, held in counted:
            m, score = 50 + 50 * sum(held.values()) * total // everything, 0
            for term in set(terms(text)) & set(held):
                df = sum(term in c for _, c in counted)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10**9 * held[term] // (1000 * held[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return found


@pytest.mark.parametrize(("best", "queries_per_pass"), [(5, 100), (50, 4)])
def test_ranks_match_scoring_every_document(spark, best, queries_per_pass):
    rng = random.Random(2)
    # Words made up for the test, with a few very common ones.
    words = [f"w{n}" for n in range(400)] + ["The", "É", "été", "x_y", "3.5"]

    def draw(length: int) -> str:
        return " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(length))

    docs = [(n, draw(rng.randint(1, 60))) for n in range(500)]
    docs += [(1000 + n, docs[7][1]) for n in range(60)] + [(2000, None), (2001, ""), (2002, " .,"), (2003, "w1 " * 3000), (2004, draw(20_000))]
    items = {n: draw(12) for n in range(8)} | {20: docs[7][1], 21: None, 22: "", 23: "no such word", 24: "w1 W1 w1"}
    got = search_documents(
        spark.createDataFrame([(i, t, 5, "r") for i, t in docs], DOCS).repartition(3), spark.createDataFrame(list(items.items()), "item_id long, text string"), best, queries_per_pass
    ).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_search(docs, items, best)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0, ""), (1, "a b", 0, ""), (None, "a", 0, ""), (2, "c", 0, "")], DOCS)
    items = spark.createDataFrame([(5, "a"), (5, "c"), (5, "a"), (None, "a")], "item_id long, text string")
    got = search_documents(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in got] == [(5, 1, 2), (5, 2, 1), (5, 3, 1)]
    assert search_documents(docs.limit(0), items).count() == 0 and search_documents(docs, items.limit(0)).count() == 0
