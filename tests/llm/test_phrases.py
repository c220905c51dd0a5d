"""Phrase counts and collocations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripcast.llm import phrases as counting
from tripcast.llm.phrase_trie import RUN_ENTRIES, PhraseTrie, packed
from tripcast.llm.phrases import collocations


def plain_collocations(docs: list, least: int, best: int) -> list:
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in frequent.items():
        inside = (b for (other, *more), b in frequent.items() if other == lang and len(more) > len(words) and any(more[i : i + len(words)] == words for i in range(len(more))))
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    rows, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    # Words made up for the test; some always follow each other.
    words = ["a", "B", "ce", "É", "dé dé", "x-y", "new york", "one two three four five", "the the the"] + [f"w{n}" for n in range(30)]
    texts = [("".join(rng.choice(words) + rng.choice(["  ", " ", " ", "\t", ", ", ".\n", "\r"]) for _ in range(80)), rng.choice(["en", "en", "de", None])) for _ in range(60)]
    return [*texts, (None, "en"), ("", None), (" ;; ", "fr"), ("The Cat " * 5000, "fr")]


@pytest.mark.parametrize("best", [7, 2000])
def test_collocations_match_plain_python(spark, docs, best):
    table = spark.createDataFrame([(*d, 0, "p") for d in docs], "text string, lang string, n long, phrase string").repartition(4)
    got = sorted(map(tuple, collocations(table, 10, best).collect()))
    want = sorted(plain_collocations(docs, 10, best))
    assert got == want and len(got) >= 15
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize(("burst", "most_entries"), [(3, 40), (2, 10**6), (10**6, 10**6)])
def test_trie_counts_survive_bursts_and_spills(burst, most_entries):
    rng = np.random.default_rng(0)
    trie, want, runs = PhraseTrie(burst, most_entries), Counter(), []
    for cell in range(6):
        trie.number(cell, f"w{cell}", "g")
    for _ in range(20):
        phrases = rng.integers(1, 7, (50, 4)) * (np.arange(4) < rng.integers(1, 5, 50)[:, None])
        want.update(" ".join(f"w{w - 1}" for w in p if w) for p in phrases)
        trie.add(phrases[:, 0], packed(list(phrases[:, 1:].T)))
        if trie.size > most_entries:
            runs += trie.spill(most_entries // 2)
            assert trie.size <= most_entries // 2
    runs += trie.spill(0)
    got = Counter()
    for run in runs:
        assert run.column("phrase").to_pylist() == sorted(run.column("phrase").to_pylist())
        for phrase, n in zip(run.column("phrase").to_pylist(), run.column("n").to_pylist(), strict=True):
            got[phrase] += n
    assert got == want and trie.size == 0 and isinstance(runs[0], pa.RecordBatch)


def test_a_full_trie_leaves_in_small_runs():
    trie = PhraseTrie()
    for cell in range(400):
        trie.number(cell, f"w{cell}", "g")
    first, second = np.divmod(np.arange(400 * 400), 400)
    trie.add(first + 1, packed([second + 1]))
    runs = [run.num_rows for run in trie.spill(0)]
    assert sum(runs) == 400 * 400 and max(runs) < RUN_ENTRIES + 400


def test_counts_leave_a_task_in_few_bytes():
    # Words made up for the test.
    texts = [" ".join(f"w{n}" for n in range(begin, begin + 1000)) for begin in range(0, 200_000, 1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([7] * len(texts), pa.int64())], ["text", "language"])
    sent = [row for counted in counting._cell_counts(8)(iter([batch])) for row in counted.to_pylist()]
    assert sum(row["size"] for row in sent) == 200_000 and {row["part"] for row in sent} == set(range(8))
    assert sum(len(pa.compress(row["steps"] + row["n"], "lz4", asbytes=True)) for row in sent) < 5 * 200_000


@pytest.mark.parametrize("numbers", [[0], [0, 255, 256], [2**63 + 1, 0, 5]])
def test_packed_numbers_come_back(numbers):
    numbers = np.array(numbers, np.uint64)
    assert counting._unpacked(counting._packed(numbers), len(numbers)).tolist() == numbers.tolist()


def test_phrases_of_many_tasks_are_added_up_part_by_part(monkeypatch):
    monkeypatch.setattr(counting, "MOST_PHRASES", 20)
    rng, want, parts = random.Random(1), Counter(), {}
    for _ in range(30):
        run = {(rng.choice(["de", "en"]), " ".join(rng.choices(["a", "b", "é"], k=rng.randint(1, 4)))): rng.randint(1, 300) for _ in range(25)}
        want.update(run)
        langs, phrases, n = zip(*((*key, n) for key, n in sorted(run.items())), strict=True)
        sent = counting._parcels(pa.RecordBatch.from_arrays([pa.array(langs), pa.array(phrases), pa.array(n)], ["group", "phrase", "n"]), 5)
        for row in range(sent.num_rows):
            parts.setdefault(sent.column("part")[row].as_py(), []).append(sent.slice(row, 1))
    got = [tuple(row.values()) for part in parts.values() for found in counting._frequent_texts(500)(iter(part)) for row in found.to_pylist()]
    assert sorted(got) == sorted((*key, n) for key, n in want.items() if n >= 500) and len(parts) > 1
