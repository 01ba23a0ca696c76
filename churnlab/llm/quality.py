"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule sets one bit of ``failed`` when
the text breaks it.  Policies are named, versioned selections of rules:
applying another policy, or asking what a rule alone costs, needs only bit
operations on the ledger, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.wordhash import range_hashes, text_bytes, windows, word_ranges

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

#: Each rule's condition for failing, over the measures.  A rule's place is its bit: append, never reorder.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Rules that each policy version applies.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    hashes = windows(words, size)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(hashes), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for i in range(size):
        covered[i : i + len(hashes)] |= twice
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The values of MEASURES for one whole text; a null text counts as empty."""
    text = text or ""
    data = text_bytes(text)
    starts, ends = word_ranges(data)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(starts),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(range_hashes(data, starts, ends)),
    )


def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in MEASURES.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure(text) for text in batch], columns=names, dtype="int64")


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, plus the measures and ``failed``, the bits of all broken rules.

    One row per input row, whatever its other columns hold.  Columns of the
    input that share a name with a measure or ``failed`` are replaced.  Null
    and empty texts have zero measures and break ``few_words``.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")] + ["failed"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *names)]
    measured = docs.select(
        F.struct(*kept, F.lit(0).alias("failed")).alias("row"), F.pandas_udf(_measures, MEASURES)(F.col(text)).alias("measures")
    ).select("row.*", "measures.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits, F.lit(0)))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: rows it rejects, and rows that only it rejects.

    ``rejected_alone`` is what dropping the rule would bring back.  The ledger
    shrinks to one row per distinct set of bits before any rule is looked at.
    """
    chosen = POLICIES[policy]
    sets = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(chosen))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in chosen])
    return (
        sets.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, all columns as they were."""
    columns = docs.columns
    rows = ledger(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("text")))
    return rows.where(passes(policy)).select("row.*")
