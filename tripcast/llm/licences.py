"""Licence scan: name the licence family of notices in whole texts.

A text is split into paragraphs at blank lines. Each line of a paragraph, and
the paragraph as a whole, for notices that are wrapped, is scored by the
classifier if it has a word on licensing or a telling word of a notice. A
prediction stands only if the words and word pairs of one of the family's
notices are mostly there. All scoring is done by DataFrame expressions within
the row, without Python on executors; only what is found is shuffled, to
settle between a paragraph and its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.licence_model import LEAST_OVERLAP, NONE, NOTICES, STEMS, UNKNOWN, LicenceModel, cue_words, ngrams, train
from tripcast.llm.tables import let, read_table

BLANK_LINE = r"\n[^\S\n]*(?=\n)"


def _ngrams(paragraph: Column) -> Column:
    """As ``licence_model.ngrams``."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit("[a-z0-9]+"), F.lit(0))
    pairs = let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))
    return F.array_distinct(F.concat(words, pairs))


def _cued(text: str) -> Column:
    """Whether a text has a word on licensing or a telling word of a notice."""
    return let(F.lower(text), lambda lower: reduce(lambda found, word: found | lower.contains(word), cue_words(), lower.rlike(STEMS)))


def _numbers(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def _probabilities(grams: Column, model: LicenceModel) -> Column:
    # Only n-grams with a weight are looked up, and most have none.
    vocabulary = F.from_json(F.lit("{" + ",".join(f'"{g}":{w}' for g, w in model.weights.items()) + "}"), "map<string,array<double>>")
    known = F.filter(F.transform(grams, lambda g: F.try_element_at(vocabulary, g)), lambda w: w.isNotNull())
    logits = F.aggregate(known, _numbers(model.bias), lambda total, w: F.zip_with(total, w, lambda a, b: a + b))
    powers = let(logits, lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))
    return let(powers, lambda p: F.transform(p, lambda v: v / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))


def _overlap(grams: Column, family: Column) -> Column:
    """The largest share of a notice of ``family`` that ``grams`` holds."""
    notices = F.create_map(*[x for name, texts in NOTICES.items() for x in (F.lit(name), F.array(*[F.array(*map(F.lit, sorted(ngrams(t)))) for t in texts]))])
    shares = F.transform(F.try_element_at(notices, family), lambda notice: F.size(F.array_intersect(notice, grams)) / F.size(notice))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` and ``line`` (both from 0), ``family``,
    ``probability`` and ``overlap`` for every licence notice.

    ``line`` counts within the paragraph and is null for a notice that only the
    paragraph as a whole confirms. A line on licensing of no known family, and
    one that no notice confirms, is ``unknown``, unless it is part of such a
    paragraph. Null and empty texts have no notices; repeated rows are scanned
    each for itself.
    """
    model = train()
    texts = docs.where(_cued("text")).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    paragraphs = texts.select("doc_id", "row", F.posexplode(F.split("text", BLANK_LINE)).alias("paragraph", "whole")).where(_cued("whole"))
    lines = F.split(F.regexp_replace("whole", r"^\n", ""), "\n")
    # The paragraph itself comes first and has no line number.
    units = paragraphs.select("doc_id", "row", "paragraph", F.posexplode(let(lines, lambda each: F.when(F.size(each) > 1, F.concat(F.array("whole"), each)).otherwise(F.concat(F.array(F.lit("")), each)))).alias("place", "unit"))
    units = units.where(_cued("unit"))
    licensing = F.lower("unit").rlike(STEMS) & (F.col("place") > 0)
    scored = units.select("doc_id", "row", "paragraph", F.when(F.col("place") > 0, F.col("place") - 1).alias("line"), licensing.alias("licensing"), _ngrams(F.col("unit")).alias("grams"))
    scored = scored.withColumn("probabilities", _probabilities(F.col("grams"), model))
    best = F.array_max("probabilities")
    named = F.array(*map(F.lit, model.classes))[F.array_position("probabilities", best).cast("int") - 1]
    scored = scored.select("doc_id", "row", "paragraph", "line", "licensing", "grams", best.alias("probability"), named.alias("named")).where(F.col("named") != NONE)
    scored = scored.withColumn("overlap", _overlap(F.col("grams"), F.col("named"))).drop("grams")
    sure = (F.col("probability") >= model.least_probability) & (F.col("overlap") >= LEAST_OVERLAP)
    found = scored.withColumn("sure", sure).where("sure or licensing")

    together = Window.partitionBy("row", "paragraph")
    in_line = F.col("line").isNotNull()
    settled = found.withColumn("whole", F.max(F.when(F.col("sure") & ~in_line, F.struct("named", "overlap"))).over(together))
    own = F.max(F.when(F.col("sure") & in_line & (F.col("named") == F.col("whole.named")), F.col("overlap"))).over(together)
    settled = settled.withColumn("best_line", own)
    # A notice is wrapped if the paragraph holds more of it than any line.
    wrapped = F.coalesce(F.col("whole.overlap") > F.coalesce("best_line", F.lit(0.0)), F.lit(False))
    reported = F.when(in_line, F.col("sure") | ~wrapped).otherwise(F.col("best_line").isNull())
    return settled.where(reported).select("doc_id", "paragraph", "line", F.when(F.col("sure"), F.col("named")).otherwise(UNKNOWN).alias("family"), "probability", "overlap")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read_table(spark, root, "documents"))
