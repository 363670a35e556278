"""Pairs of similar sets, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest runs of letters, marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_set(text: str | Column) -> Column:
    """Distinct lower-case words of a text, sorted; their order and number don't matter."""
    c = F.col(text) if isinstance(text, str) else text
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(WORD), F.lit(0))))


def similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """``(a, b, similarity)`` for all pairs of different sets whose common part is at
    least ``min_similarity`` (above 0) of both together.

    ``sets`` has one column ``words`` of distinct, non-empty arrays without repeats.
    The rarest words of a set come first.  Two similar sets then share a word within
    a short beginning of each (prefix filter), where few sets meet, and can't differ
    much in size (length filter); only what passes both is compared."""
    frequency = sets.select(F.explode("words").alias("word")).groupBy("word").count()
    words = sets.select("words", F.explode("words").alias("word")).join(frequency, "word")
    ranked = words.groupBy("words").agg(F.transform(F.array_sort(F.collect_list(F.struct("count", "word"))), lambda x: x["word"]).alias("ranked"))
    size = F.size("words")
    # The small reduction keeps rounding from shortening a beginning.
    needed = F.ceil(size * F.lit(min_similarity) - 1e-9).cast("int")
    beginnings = ranked.select("words", size.alias("size"), F.explode(F.slice("ranked", F.lit(1), size - needed + 1)).alias("word"))
    a, b = (beginnings.select(*[F.col(c).alias(f"{c}_{x}") for c in beginnings.columns]) for x in "ab")
    met = (F.col("word_a") == F.col("word_b")) & (F.col("words_a") < F.col("words_b"))
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * min_similarity - 1e-9
    candidates = a.join(b, met & alike).select(F.col("words_a").alias("a"), F.col("words_b").alias("b")).distinct()
    common = F.size(F.array_intersect("a", "b"))
    similarity = common / (F.size("a") + F.size("b") - common)
    return candidates.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
