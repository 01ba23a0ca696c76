"""Passages that documents share, found by content-defined chunking.

A gear rolling hash over the last 16 bytes decides before which words a text
is cut, so the cuts depend on the words around them alone: text inserted
anywhere moves no cut beyond its neighbourhood.  Neighbouring chunks are
digested together as stretches long enough for a passage, so that common
phrases from many documents do not add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm import keyfilter
from churnlab.llm.matches import replaced
from churnlab.llm.wordhash import code_points, mix, range_hashes, text_bytes, word_ranges
from churnlab.session import scratch_dir

#: Mean words in a chunk.  A repeated passage loses about one chunk at either end.
CHUNK_WORDS = 4
#: Fewest words that one earlier document must hold in a row.
PASSAGE_WORDS = 14
#: Longest cycle of words that counts as monotonous.
CYCLE_WORDS = 12
#: Stretches gathered before a task hands them on.
BATCH = 200_000

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_STRETCH_SQL = "doc_id long, digest long, first_word int, next_word int, start long, end long"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the rolling hash h = 2 * h + gear[byte] modulo 2**32, cut off after 16 bytes."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        wider = h.copy()
        wider[step:] += h[:-step] << np.uint32(step)
        h = wider
    return h


def chunks(text: str | None, chunk_words: int = CHUNK_WORDS) -> dict[str, np.ndarray]:
    """Digest, first word, next chunk's first word, start and end (code points) of each chunk of a text."""
    data = text_bytes(text)
    starts, ends = word_ranges(data)
    before = gear_hashes(data)[starts - 1] if len(starts) else np.empty(0, np.uint32)
    cut = before < np.uint32((1 << 32) // chunk_words)
    # Where words recur in a short cycle, the hashes do too and may never cut; there every word does.
    for cycle in range(1, min(CYCLE_WORDS, len(starts) - 1) + 1):
        cut[cycle:] |= before[cycle:] == before[:-cycle]
    cut[:1] = True
    first = np.flatnonzero(cut)
    after = np.append(first[1:], len(starts))[: len(first)]
    a, b = starts[first], ends[after - 1]
    return {
        "digest": range_hashes(data, a, b).view(np.int64), "first_word": first, "next_word": after,
        "start": code_points(data, a), "end": code_points(data, b),
    }


def stretches(text: str | None, passage_words: int = PASSAGE_WORDS, chunk_words: int = CHUNK_WORDS) -> dict[str, np.ndarray]:
    """The fields of ``chunks`` for the shortest runs of chunks of at least ``passage_words`` words.

    There is one from every chunk onwards and one from every chunk backwards,
    so those inside a longer run of chunks cover it from end to end.
    """
    parts = chunks(text, chunk_words)
    n = len(parts["digest"])
    each = np.arange(n)
    to = np.searchsorted(parts["next_word"], parts["first_word"] + passage_words)
    since = np.searchsorted(parts["first_word"], parts["next_word"] - passage_words, side="right") - 1
    pairs = np.unique(np.concatenate((each[to < n] * n + to[to < n], since[since >= 0] * n + each[since >= 0])))
    a, b = pairs // max(n, 1), pairs % max(n, 1)
    digest = np.zeros(len(a), dtype=np.uint64)
    for step in range(int((b - a).max()) + 1 if len(a) else 0):
        inside = a + step <= b
        digest[inside] = mix(np.uint64(3) * digest[inside] + parts["digest"].view(np.uint64)[a[inside] + step])
    return {
        "digest": digest.view(np.int64), "first_word": parts["first_word"][a], "next_word": parts["next_word"][b],
        "start": parts["start"][a], "end": parts["end"][b],
    }


def _stretch_table(docs: DataFrame, passage_words: int, chunk_words: int, columns: str, wanted: Broadcast | None = None) -> DataFrame:
    """The columns (DDL, doc_id first) of all stretches of ``docs``, or of those that may be in the filter ``wanted``."""
    names = [field.split()[0] for field in columns.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        n_held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = stretches(text.as_py(), passage_words, chunk_words)
                found["doc_id"] = np.full(len(found["digest"]), doc_id, dtype=np.int64)
                if wanted is not None:
                    keep = keyfilter.hits(wanted.value, found["digest"])
                    found = {name: values[keep] for name, values in found.items()}
                held.append(found)
                n_held += len(found["digest"])
                if n_held >= BATCH:
                    yield joined(held)
                    held, n_held = [], 0
        if held:
            yield joined(held)

    def joined(held: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        arrays = [np.concatenate([x[name] for x in held]) for name in names]
        kinds = [pa.int32() if field.endswith(" int") else pa.int64() for field in columns.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(arrays, kinds)], names=names)

    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    return texts.mapInArrow(rows, columns)


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document already holds.

    Returns one row per passage: doc_id, start and end in code points (end
    exclusive), n_words, and first_id, the smallest doc_id that holds the
    passage's first stretch.  Stretches of at least ``passage_words`` words that
    each stand whole in one earlier document form one passage where they meet.  The first document itself has no row for it, nor
    have repeats inside one document.  Exact copies are passages from end to
    end.  Null and empty texts and rows without a doc_id hold none; equal rows
    count once.

    The texts are read twice: first for the digests alone, then for the few
    stretches whose digest several documents share.
    """
    shared = (
        _stretch_table(docs, passage_words, chunk_words, "doc_id long, digest long")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .select("digest", "first_id")
    )
    folder = scratch_dir(docs.sparkSession, "stretches")
    shared.write.parquet(folder)
    firsts = docs.sparkSession.read.parquet(folder)
    rows = _stretch_table(docs, passage_words, chunk_words, _STRETCH_SQL, keyfilter.build(firsts, "digest"))
    later = rows.join(firsts, "digest").where("first_id < doc_id").dropDuplicates(["doc_id", "first_word", "digest"])
    by_place = Window.partitionBy("doc_id").orderBy("first_word", "next_word", "digest").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max("next_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = F.coalesce(reached < F.col("first_word"), F.lit(True))
    runs = later.withColumn("new_run", starts_run.cast("int")).withColumn("run", F.sum("new_run").over(by_place))
    return (
        runs.groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max("next_word") - F.min("first_word")).cast("long").alias("n_words"),
            F.min_by("first_id", F.struct("first_word", "next_word")).alias("first_id"),
        )
        .drop("run")
    )


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages of ``repeated_passages`` cut out of their texts, other columns as they were."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    cut = replaced(F.col("text"), F.col("spans"), lambda span: F.lit(""))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    return rows.join(spans, "doc_id", "left").select(
        *[text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    )
