"""The corpus operators on small made-up texts, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripcast.llm import decontamination, importance, language, licences, mixing, near_duplicates, personal_data, quality_rules, sharding, token_counts
from tripcast.llm.components import connected_components
from tripcast.llm.gradient_boosting import fit
from tripcast.llm.weighted_minhash import signatures

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def table(spark, texts, source="s"):
    """Documents with a column ``size`` besides, whose name operators use too."""
    return spark.createDataFrame([(n, t, "en", source, 0, -1) for n, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "two words", "é" * 5000, "x " * 3000, "1.2.3.4 a@b.cd", "###"]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, n % 2) for n in range(40)] + [(99, None)], "doc_id long, quality int")


def shingles(text: str) -> set:
    w = text.split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}


def test_signatures_estimate_weighted_similarity():
    a, b = np.arange(60, dtype=np.uint64), np.arange(20, 80, dtype=np.uint64)
    weights = np.concatenate([1 + a % 3, 1 + b % 3]).astype(float)
    got = signatures(np.concatenate([a, b]), weights, np.repeat([0, 1], 60), 3, 4000)
    both, either = sum(1 + x % 3 for x in range(20, 60)), sum(1 + x % 3 for x in range(80))
    assert abs((got[0] == got[1]).mean() - both / either) < 0.04
    assert not got[2].any()


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (30, 30)] + [(100, n) for n in range(101, 160)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {got[n] for n in (2, 3, 7, 8, 9)} == {1} and got[21] == 20 and got[159] == 100 and 30 not in got


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for base in range(12):
        words = sentence(base, 120).split()
        for copy in range(5):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    texts += [texts[0].replace(" ", "\n"), *ODD]
    got = {r.id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect() if r.id >= 0}
    parent = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            b = texts[j]
            if a and b and a.split() and b.split():
                x, y = shingles(a), shingles(b)
                if len(x & y) >= 0.8 * len(x | y):
                    old, new = parent[i], parent[j]
                    parent = [min(old, new) if p in (old, new) else p for p in parent]
    assert got == dict(enumerate(parent))


def test_pairs_on_one_template_are_all_found(spark):
    rng = random.Random(3)
    template, texts = sentence(500, 240), []
    for pair in range(300):
        # Pairs share most of their own words, and only the template with all others.
        own = sentence(5000 + pair, 40).split()
        changed = [*own[:20], *(f"new{rng.random()}" for _ in range(20))]
        texts += [f"{template} {' '.join(own)}", f"{template} {' '.join(changed)}"]
    x, y, z = (shingles(texts[n]) for n in (0, 1, 2))
    assert len(x & y) >= 0.8 * len(x | y) and len(x & z) < 0.8 * len(x | z)
    got = {r.id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {n: n - n % 2 for n in range(len(texts))}


def test_a_text_written_twice_is_a_copy(spark):
    texts = [sentence(800 + n // 2, 60) for n in range(40)]
    texts = [f"{t} {t}" if n % 2 else t for n, t in enumerate(texts)]
    got = {r.id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {n: n - n % 2 for n in range(40)}


def test_contained_items_match_brute_force(spark):
    items = [(n, sentence(1000 + n, 12 + 9 * n)) for n in range(6)] + [(50, None), (51, ""), (52, "two words")]
    texts = [f"{sentence(n, 400)} {items[n % 6][1]} {sentence(n + 70, 900)}" for n in range(8)]
    half = items[5][1].split()
    texts += [" ".join(half[:20]), " ".join([*half[:30], "changed", *half[31:]]), *ODD]
    got = {(r.id, r.item_id) for r in decontamination.contained_items(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {(i, k) for i, t in enumerate(texts) for k, item in items if t and t.split() and item and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    assert got == want and len(want) >= 9


@pytest.mark.parametrize(("broadcast_rows", "joins"), [(1_000_000, "BroadcastHashJoin"), (1, "SortMergeJoin")])
def test_contaminated_documents_go_and_texts_stay_still(spark, broadcast_rows, joins):
    items = spark.createDataFrame([(1, sentence(1, 40))], "item_id long, text string")
    docs = table(spark, [f"{sentence(n + 9, 100)} {sentence(1, 40) if n % 4 == 0 else ''}" for n in range(20)] + ODD)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = decontamination.drop_contaminated(docs, items, broadcast_rows)
        plan = clean._jdf.queryExecution().executedPlan().toString()
        got = {r.doc_id for r in clean.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == {n for n in range(20 + len(ODD)) if n >= 20 or n % 4}
    assert joins in plan and ("Exchange hashpartitioning" in plan) == (broadcast_rows == 1)


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice(["a", "b", "b", "b", None]), rng.randint(0, 50)) for n in range(3000)]
    table = spark.createDataFrame(rows, "id long, source string, size long")
    got = mixing.with_copies(table).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.with_copies(table, broadcast_cells=1).collect()))
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    total = sum(r.size for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 60
    assert abs(sum({r.source: r.target for r in got}.values()) - total) < 1e-3


def source_targets(sizes: dict) -> dict:
    """Targets by source: shares by weight, and what is above three times a size shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: n % 3 + 1 for n, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[o] for o in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    return target


def test_source_mix_of_a_table_meets_plain_targets(spark, tmp_path):
    rng = random.Random(6)
    rows = [(n, " ".join(["w"] * rng.choice([0, 1, 5, 40])) if n % 50 else None, None, rng.choice(["a", "b", "b", "b", "ß", None]), 0, 0) for n in range(2000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    first, again = (sorted(map(tuple, mixing.source_mix(spark, str(tmp_path)).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    source = {row[0]: row[3] for row in rows}
    size = {row[0]: len((row[1] or "").split()) for row in rows}
    totals = {s: sum(size[n] for n in source if source[n] == s) for s in set(source.values())}
    targets = source_targets(totals)
    taken = dict.fromkeys(totals, 0)
    for doc_id, words, source_size, target, took in first:
        own = source[doc_id]
        assert (words, source_size) == (size[doc_id], totals[own]) and target == pytest.approx(targets[own])
        assert took <= 3 * words and (not words or took % words == 0)
        taken[own] += took
    assert all(abs(taken[s] - targets[s]) <= 80 for s in totals)


def test_shards_are_even_and_stable():
    before, after = (sharding.slot_table([f"s{n}" for n in range(k)], 5003) for k in (20, 21))
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 0.2 * 5003


def test_quality_counts_match_plain_python(spark, labels):
    texts = ["a b c d e f a b c d e g h", "l l\nl l\n \n \nl l", "ß<>　x *|", *ODD, *[sentence(n) for n in range(20)]]
    for row in quality_rules.judge_quality(table(spark, texts), labels).collect():
        text = texts[row.doc_id] if row.doc_id >= 0 and row.doc_id < len(texts) else ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (row.base_failed and row.kept)


def test_boosted_trees_keep_to_their_constraint():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(2000, 3))
    truth = (rows[:, 0] + np.sin(3 * rows[:, 1]) > 0).astype(float)
    forest = fit(rows, truth, np.array([1, 0, 0]))
    assert ((forest.probability(rows) > 0.5) == truth).mean() > 0.9
    risen = rows + np.array([0.7, 0, 0])
    assert (forest.probability(risen) >= forest.probability(rows) - 1e-12).all()


def test_personal_data_spans(spark):
    # Invented addresses and numbers.
    texts = ["a@b.cx_y@d.e 1.2.3.4.5 999.1.1.1", "+1 (017) 555-7713 card 4111 1111 1111 1111 @x.y", *ODD]
    got = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert got[0].spans.startswith("email:0:6,email:6:12,ip:13:20") and (got[0].n_email, got[0].n_ip) == (2, 1)
    assert (got[1].n_phone, got[1].n_card) == (1, 1) and got[2].n_email == 0


def test_random_field_parts_numbers_that_stand_together(spark):
    # Invented numbers; as one match, the last two have too many digits.
    texts = [f"{sentence(n, 9)} +1 ({200 + n}) 555-{1000 + n} {sentence(n + 500, 9)}" for n in range(150)]
    texts += [f"{sentence(n, 9)} 4111111111111111 {sentence(n + 500, 9)}" for n in range(150)]
    texts.append("call +1 (826) 555-4081 4111111111111111 now")
    row = personal_data.find_personal_data(table(spark, texts)).where("doc_id = 300").first()
    assert (row.n_phone, row.n_card, row.n_added) == (0, 0, 2) and row.spans == "phone:5:22,card:23:39"


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text: str) -> list:
    """All matches of the plain patterns that pass their kind's test."""

    def passes(kind: int, match: str) -> bool:
        digits = [int(c) for c in match if c in "0123456789"]
        if kind == 1:
            return max(map(int, match.split("."))) <= 255
        if kind == 2:
            doubled = [d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text) if passes(kind, m.group()))


def test_personal_data_patterns_match_plain_ones():
    rng = random.Random(0)
    found = Counter()
    for alphabet in ("a1@.-", "a@@.. ", "0125.. ", "001.", "0123456789", "0123456789 -", "+0123456789 ().-", "é1+@.٣ \n", "+1 "):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            want = plain_spans(text)
            assert personal_data.pattern_spans(text) == want, text
            found.update(kind for _, kind, _ in want)
    assert min(found[kind] for kind in range(4)) > 100


def test_personal_data_of_long_texts_matches_plain_patterns(spark):
    rng = random.Random(8)
    # Invented addresses and numbers, many in one text.
    made = [lambda: f"a{rng.randrange(10**6)}@mail.test", lambda: f"10.{rng.randrange(300)}.3.4", lambda: f"+1 ({rng.randrange(900)}) 555-{rng.randrange(10**4):04}", lambda: "4111 1111 1111 1111", lambda: "word"]
    texts = [" and ".join(rng.choice(made)() for _ in range(size)) for size in (0, 3, 40, 20_000)] + ODD
    kinds = personal_data.KINDS
    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        written = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(k == n for _, k, _ in spans) for n in range(len(kinds))]
        every = [] if not row.spans else row.spans.split(",")
        assert len(every) == len(spans) + row.n_added and set(filter(None, written.split(","))) <= set(every)


def test_token_counts_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(0)
    tokens = np.where(rng.random(5000) < 0.02, 9, 1).astype("<u2")
    tokens[700:2900] = 1
    tokens[-1] = 1
    (tmp_path / "a.bin").write_bytes(tokens.tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    got = token_counts.token_counts(token_counts.list_token_files(spark, str(tmp_path)), 9, block_tokens=512).orderBy("document").collect()
    ends = [*np.flatnonzero(tokens == 9), 5000]
    assert [r.n_tokens for r in got] == list(np.diff([-1, *ends]) - 1) and [r.document for r in got] == list(range(len(ends)))


def test_language_held_out(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
    odd = table(spark, ODD).select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    got = language.identify_language(docs.select("doc_id", "text", "lang").union(odd.withColumn("doc_id", F.col("doc_id") + 10_000)))
    rows = got.join(docs.select("doc_id", "lang"), "doc_id", "left").collect()
    judged = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    assert np.mean([r.lang == r.lang_pred for r in judged]) > 0.95
    assert {r.lang_pred for r in rows if r.doc_id in (10_000, 10_001, 10_002, 10_009)} == {"und"}


def test_importance_parts_good_from_bad(spark, labels):
    texts = [sentence(n // 2) if n % 2 else "| ".join(sentence(n).split()) for n in range(60)]
    kept = {r.doc_id for r in importance.keep_good(table(spark, texts), labels).collect()}
    # Which documents near the cut are kept is drawn at random.
    assert kept >= {n for n in range(60) if n % 2} and len(kept) <= 33
    no_labels = importance.keep_good(table(spark, ODD), labels.limit(0))
    assert no_labels.count() == len(ODD)


@pytest.mark.parametrize("texts", [[], ODD + ODD])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, labels, texts):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, sentence(1))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns[: len(docs.columns)] == docs.columns, name
        assert result.count() <= 3 * max(len(texts), 1), name
    for operator in (personal_data.find_personal_data, licences.find_licences, language.identify_language):
        operator(docs).collect()
    quality_rules.judge_quality(docs, labels).collect()


def test_null_texts_are_empty_blocks():
    from tripcast.llm.word_arrays import blocks

    found = list(blocks(pa.array(["a b", None, "", "c" * 50]), size=8))
    assert sum(b.size for b in found) == 4 and sum(len(b.words()[0]) for b in found) == 3
