"""Personal data in whole texts: exact patterns, and a random field that adds to them.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
always reported. A skip-chain conditional random field learns from them how
such tokens look and what stands around them, and adds what the patterns miss:
a number that another follows so closely that a pattern takes both for one, or
a repeated number that was recognised elsewhere in the text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.skip_chain import BUCKETS, SkipChain
from tripcast.llm.tables import document_key, read_table, sampled

KINDS = ["email", "ip", "card", "phone"]
#: About so many documents the random field is fitted on, and the length of the longest.
TRAINING_DOCUMENTS = 3_000
TRAINING_LENGTH = 20_000
#: Probability from which the field adds a token.
SURE = 0.95
#: Most digits of a card and of a phone number, which may stand as several tokens.
MOST_DIGITS = {2: 19, 3: 15}

# Possessive repeats give the same matches as greedy ones here, in linear time.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\s])[^\s0-9@]*+[0-9@]\S*+")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every match holds one @; its name reaches back to the match before at most."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and _LOCAL.match(text[begin - 1]):
            begin -= 1
        domain = _DOMAIN.match(text, at) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield begin, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """``start``, number of the kind, ``end`` of all matches, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if "." in m.group() and all(len(p.lstrip("0")) <= 3 and int(p[-3:] if p.lstrip("0") else 0) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m.group()) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(re.sub(r"[^0-9]", "", m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _tokens(text: str, of: int) -> list[tuple[int, int, int, str]]:
    """Text number, start, end and content of the tokens with a digit or an @, without outer punctuation."""
    found = []
    for m in _TOKEN.finditer(text):
        core = m.group().strip("\"'.,;:!?#*$%&|<>()[]{}=")
        if core:
            begin = text.index(core, m.start())
            found.append((of, begin, begin + len(core), core))
    return found


def _describe(tokens: list[tuple[int, int, int, str]], texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashed features of the tokens, and their chain and skip links."""
    features, chain, skip, seen = [], [], [], {}
    for n, (of, begin, _, core) in enumerate(tokens):
        shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]", "9", core[:64])))
        before = texts[of][max(0, begin - 24) : begin].split()
        words = ["s" + shape, "c" + re.sub(r"9+", "9", shape), f"n{min(sum(map(str.isdigit, core)), 20)}", "b" + (before[-1] if before else ""), "bias"]
        features.append([zlib.crc32(w.encode()) % BUCKETS for w in words])
        if n and tokens[n - 1][0] == of and begin - tokens[n - 1][2] <= 24:
            chain.append((n - 1, n))
        alike = of, re.sub(r"[^A-Za-z0-9]", "", core).lower()
        if alike in seen:
            skip.append((seen[alike], n))
        seen[alike] = n
    return np.array(features, np.int64).reshape(-1, 5), [np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip)]


def _unclear(text: str, spans: list[Span]) -> bool:
    """Whether a long run of digits in several pieces passed no test. It may
    hold several numbers, so nothing says what its tokens are."""
    runs = [m for pattern in (_CARD, _PHONE) for m in pattern.finditer(text) if " " in m.group() and sum(map(str.isdigit, m.group())) >= 14]
    return any(not any(a <= m.start() and m.end() <= b for a, _, b in spans) for m in runs)


def _train(texts: list[str]) -> SkipChain:
    """Fit on what the patterns find; texts with unclear numbers teach nothing."""
    model = SkipChain(len(KINDS) + 1)
    tokens, labels = [], []
    for of, text in enumerate(texts):
        spans = pattern_spans(text)
        if _unclear(text, spans):
            continue
        for token in _tokens(text, of):
            tokens.append(token)
            labels.append(next((kind + 1 for a, kind, b in spans if a < token[2] and token[1] < b), 0))
    if tokens:
        model.train(*_describe(tokens, texts), np.array(labels))
    return model


def _continues(text: str, last: Span, kind: int, begin: int, end: int) -> bool:
    """Whether the token belongs to the number that ``last`` has begun."""
    if last[1] != kind or kind not in MOST_DIGITS or text[begin] == "+" or text[last[2] : begin].strip(" ().-"):
        return False
    return sum(map(str.isdigit, text[last[0] : end])) <= MOST_DIGITS[kind]


def _added(texts: list[str], known: list[list[Span]], model: SkipChain) -> list[list[Span]]:
    """Spans of what the field is sure of and no pattern touches; the tokens of
    one number make one span."""
    tokens = [t for of, text in enumerate(texts) for t in _tokens(text, of)]
    extra: list[list[Span]] = [[] for _ in texts]
    if tokens:
        chance = model.marginals(*_describe(tokens, texts))
        begins = [[a for a, _, _ in spans] for spans in known]
        reached = [list(accumulate((b for _, _, b in spans), max)) for spans in known]
        for n in np.flatnonzero(chance[:, 1:].max(axis=1) >= SURE):
            of, begin, end, _ = tokens[n]
            kind = int(chance[n, 1:].argmax())
            # Of the spans that begin before the token ends, does one end after it begins?
            before = bisect_left(begins[of], end)
            if before and reached[of][before - 1] > begin:
                continue
            if extra[of] and _continues(texts[of], extra[of][-1], kind, begin, end):
                begin = extra[of].pop()[0]
            extra[of].append((begin, kind, end))
    return extra


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{begin}:{end}" for begin, kind, end in spans)


def _finder(model: SkipChain) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                known = [pattern_spans(t) for t in texts]
                extra = _added(texts, known, model)
                counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in known], pa.int64()) for kind in range(len(KINDS))]
                digests = pa.array([hashlib.sha256(_written(spans).encode()).hexdigest() for spans in known])
                spans = pa.array([_written(sorted(a + b)) for a, b in zip(known, extra, strict=True)])
                names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, digests, spans, pa.array(map(len, extra), pa.int64())], names)

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For every row its matches by kind (``n_email`` and so on), the SHA-256
    of the matches' list, the list of all spans, and how many the field added.

    A span is ``kind:start:end`` in code points, end exclusive. A null text
    counts as empty and has none; repeated rows are searched each for itself.
    """
    chosen = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_LENGTH)).select(document_key().alias("id"), "text")
    sample = [row.text for row in sorted(sampled(chosen, TRAINING_DOCUMENTS, "personal data").collect())]
    counts = "".join(f"n_{k} long, " for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_finder(_train(sample)), f"doc_id long, {counts}base_sha256 string, spans string, n_added long")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read_table(spark, root, "documents"))
