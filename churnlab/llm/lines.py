"""Lines that many documents share, such as licence notes and page furniture.

Lines are compared by a key: white space at both ends goes, A to Z become small
letters.  A key that enough documents hold loses its lines everywhere but in
the document with the largest doc_id, so one copy of every text stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.session import stored

SPACE = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter lines are never dropped; a line is common from so many documents on.
MIN_CHARS, MIN_DOCUMENTS = 20, 3


def _marks(text: Column, min_chars: int) -> Column:
    """A digest of each line's key in order, null for short lines."""
    key = lambda line: F.translate(F.btrim(line, F.lit(SPACE)), CAPITALS, SMALL)
    mark = lambda line: F.when(F.length(F.btrim(line, F.lit(SPACE))) >= min_chars, F.unhex(F.md5(key(line).cast("binary"))))
    return F.transform(F.split(text, "\n", -1), mark)


def common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Digests of the keys that at least ``min_documents`` rows hold: mark, n_documents, last_id (the largest doc_id)."""
    held = docs.select("doc_id", F.explode(F.array_distinct(_marks(F.col("text"), min_chars))).alias("mark")).where("mark is not null")
    counts = held.groupBy("mark").agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("last_id"))
    return counts.where(F.col("n_documents") >= min_documents)


def _left(text: Column, dropped: Column) -> Column:
    """The text without the lines at the ``dropped`` positions, in time linear in its lines."""
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    joined = lambda lines: F.array_join(F.transform(kept(lines), lambda at: lines[at]), "\n")
    return F.transform(F.array(F.split(text, "\n", -1)), joined)[0]


def without_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop common lines from ``docs`` (doc_id, text); returns doc_id, text, n_lines (before), n_dropped.

    Every row is a document of its own.  Rows that share a doc_id keep or lose a
    line together, and one without a doc_id keeps a common line only if no row
    that holds it has one.  A null text is one empty line, as is an empty one.
    Other columns are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    common = stored(common_lines(texts, min_chars, min_documents))
    version = F.xxhash64("text").alias("version")
    lines = texts.select("doc_id", version, F.posexplode(_marks(F.col("text"), min_chars)).alias("at", "mark")).where("mark is not null")
    dropped = lines.join(common, "mark").where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
    by_text = dropped.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(F.collect_set("at").alias("dropped"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))
    rows = texts.select("*", version).join(by_text, same, "left")
    return rows.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_left(F.col("text"), F.col("dropped"))).alias("text"),
        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), F.lit(0)).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
