"""The operators applied to stored tables, each as a job of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import captures, decontamination, lines, mixing, neardup, pages, personal, quality, repeats, secrets
from churnlab.llm.matches import listed, ordered
from churnlab.session import scratch_dir
from churnlab.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    rows = quality.ledger(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "n_lines", "failed",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture history of all pages, read back from the archives written for them."""
    folder = scratch_dir(spark, "captures")
    captures.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/archives")
    captures.write_index(spark, f"{folder}/archives", f"{folder}/index")
    return captures.capture_history(spark.read.parquet(f"{folder}/index"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that an earlier document already holds."""
    return repeats.repeated_passages(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near-duplicates, of which the smallest doc_id is kept."""
    groups = neardup.components(_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with source weights 5, 2 and 1 in turn."""
    docs = _table(spark, tables_dir, "documents")
    taken = mixing.taken_words(mixing.mix(docs, mixing.cycled_weights(docs)))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def _span_report(found: DataFrame, kinds: list[str], added: str, by_start: bool) -> DataFrame:
    """Counts per kind, a digest of the spans found by form, and all spans."""
    base = ordered(F.concat(*kinds), kinds, by_start)
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(ordered(F.concat(*kinds, added), kinds, by_start)).alias("spans"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal.find(_table(spark, tables_dir, "documents"))
    return _span_report(found, list(personal.KINDS), "learned", by_start=False)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    found = secrets.find(_table(spark, tables_dir, "documents"))
    return _span_report(found, list(secrets.KINDS), "linked", by_start=True)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = pages.extract(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses for being common, and a digest of what stays."""
    left = lines.without_common_lines(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_COMMON_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
line AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM line
), common AS (
  SELECT key, max(doc_id) AS last_id FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (SELECT keyed.*, coalesce(last_id <> doc_id, FALSE) AS gone FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
