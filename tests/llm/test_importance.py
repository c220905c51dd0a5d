"""The quality classifier against a plain version of its models and its cut."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripcast.llm import importance
from tripcast.llm.tables import kth_largest
from tripcast.llm.word_arrays import blocks


@pytest.mark.parametrize("bins", [2, 7, 4096])
def test_kth_largest_is_exact(spark, bins):
    rng = random.Random(1)
    values = [rng.gauss(0, 3) for _ in range(400)] + [1.5] * 300 + [float(np.nextafter(1.5, 2)), 1e300, -1e300, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "key double").repartition(4)
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 2, 60, 250, len(ordered)):
        assert kth_largest(df, "key", k, bins) == ordered[k - 1]


def test_weights_and_selection_match_plain_counts(spark):
    rng = random.Random(2)
    # Words made up for the test: good texts use the first ones more, bad ones the last.
    words = [f"word{n}" for n in range(12)]
    texts = [" ".join(words[int(12 * rng.random() ** (2 if n % 3 else 0.5))] for _ in range(200)) for n in range(240)] + [None, "", words[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(120)] * 2 + [(5000, 1), (200, None)], "doc_id long, quality int")
    found = importance.select(docs, labels)

    grams = [Counter() for _ in texts]
    for block in blocks(pa.array(texts)):
        for bucket, owner in zip(*(x.tolist() for x in importance._ngrams(block)), strict=True):
            grams[block.first + owner][bucket] += 1
    everything, good = sum(grams, Counter()), sum((grams[n] for n in range(120) if n % 3), Counter())

    size = importance.BUCKETS

    def ratio(bucket: int) -> float:
        return np.log((good[bucket] + 1) / (good.total() + size)) - np.log((everything[bucket] + 1) / (everything.total() + size))

    rows = found.scores.orderBy("doc_id").collect()
    assert [r.log_weight for r in rows] == pytest.approx([sum(n * ratio(b) for b, n in g.items()) for g in grams])
    kept = {r.doc_id for r in importance.keep_good(docs, labels).collect()}
    assert kept == {r.doc_id for r in rows if r.key >= found.least_key} and 0 < len(kept) < len(texts)
    assert found.least_key in {r.key for r in rows}


def test_good_documents_without_a_label_stay(spark, data_dir):
    docs, labels = (spark.read.parquet(str(data_dir / "sf0.01" / f"{name}.parquet")) for name in ("documents", "labels"))
    seen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    kept = importance.keep_good(docs, labels.where(seen)).select("doc_id")
    good = labels.where(~seen & (F.col("quality") == 1))
    bad = labels.where(~seen & (F.col("quality") == 0))
    assert good.join(kept, "doc_id", "left_anti").count() <= 0.02 * good.count()
    assert bad.join(kept, "doc_id").count() <= bad.count() / 3
