"""Word statistics over a corpus of documents (doc_id, text).

Tokens come from ``churnlab.functions.text.tokens``.  Work is per document
row (array functions inside one row) followed by ordinary aggregations, so
no step gathers a whole corpus, and the letter counts use 26 string
expressions per document instead of one row per character.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.text import tokens

# The 26 ASCII letters a to z that top_letters counts.
LETTERS = string.ascii_lowercase


def word_occurrences(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: doc_id, word."""
    return docs.select("doc_id", F.explode(tokens(F.col("text"))).alias("word"))


def word_frequencies(docs: DataFrame) -> DataFrame:
    """Per distinct token: occurrences and number of documents containing it."""
    return word_occurrences(docs).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("doc_id").alias("docs")
    )


def hapax_count(docs: DataFrame) -> DataFrame:
    """Number of distinct tokens that occur exactly once in the whole corpus."""
    counts = word_occurrences(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") == 1).alias("n"))


def top_bigrams(docs: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest pairs of consecutive tokens within a document.

    Ties go to the larger first word, then the larger second word.
    """
    t = tokens(F.col("text"))
    per_doc = docs.select(t.alias("t")).where(F.size("t") > 1)
    pairs = per_doc.select(
        F.explode(
            F.zip_with(
                F.slice("t", 1, F.size("t") - 1),
                F.slice("t", 2, F.size("t") - 1),
                lambda a, b: F.struct(a.alias("word_1"), b.alias("word_2")),
            )
        ).alias("p")
    ).select("p.word_1", "p.word_2")
    counts = pairs.groupBy("word_1", "word_2").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("word_1").desc(), F.col("word_2").desc()).limit(k).select(
        "n", "word_1", "word_2"
    )


def top_letters(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k commonest ASCII letters after Unicode lower-casing; ties go to the later letter."""
    lowered = docs.select(F.lower(F.col("text")).alias("t"))
    per_letter = lowered.select(
        *[(F.length("t") - F.length(F.replace(F.col("t"), F.lit(c), F.lit("")))).alias(c) for c in LETTERS]
    )
    totals = per_letter.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in LETTERS])
    long = totals.select(
        F.explode(F.array(*[F.struct(F.col(c).alias("n"), F.lit(c).alias("letter")) for c in LETTERS])).alias("x")
    ).select("x.n", "x.letter")
    return long.where(F.col("n") > 0).orderBy(F.col("n").desc(), F.col("letter").desc()).limit(k)


def corpus_doc_stats(docs: DataFrame) -> DataFrame:
    """Per document: code points, lines (newlines + 1, 0 when empty), tokens, distinct tokens."""
    t = tokens(F.col("text"))
    newlines = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    return docs.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.when(F.length("text") == 0, F.lit(0)).otherwise(newlines + 1).cast("bigint").alias("n_lines"),
        F.size(t).cast("bigint").alias("n_words"),
        F.size(F.array_distinct(t)).cast("bigint").alias("n_distinct"),
    )
