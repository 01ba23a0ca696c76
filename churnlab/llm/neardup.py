"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Two permutations of 32-bit integers give all coordinates of a signature: the
first spreads a document's shingles, the second is circularly shifted by k for
coordinate k (Li and Li, "C-MinHash", 2021).  Bands of coordinates put similar
documents into common buckets; every link is then confirmed by the exact
Jaccard similarity, so the buckets only decide what is compared.

Large groups never turn into all their pairs.  Equal shingle sets are one
class from the start.  Each bucket first compares its members with its smallest
one, which settles nearly all of a group in as many comparisons as members.
Only buckets whose members are still apart are compared fully, in blocks inside
the tasks, and only new links leave those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm import keyfilter
from churnlab.llm.wordhash import mix, shingle_set
from churnlab.operators.graph import connected_components
from churnlab.session import scratch_dir

#: A pair with similarity 0.75 shares none of these bands once in 190,000 times.
BANDS, ROWS = 32, 4
#: Members of a bucket compared in one task at a time.
BLOCK = 1000
#: Shingles of a document hashed at a time.
PIECE = 1024

_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
_SKETCH_SQL = "doc_id long, n_shingles long, set_id long, bands array<long>"


def permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a set of at least one 64-bit shingle hash."""
    spread = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_SHIFTS), np.uint32(0xFFFFFFFF))
    for i in range(0, len(spread), PIECE):
        np.minimum(low, permuted(spread[None, i : i + PIECE] + _SHIFTS).min(axis=1), out=low)
    return low


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band; none for an empty set."""
    if not len(shingles):
        return np.empty(0, dtype=np.int64)
    words = signature(shingles).view(np.uint64).reshape(BANDS, ROWS // 2)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in words.T:
        keys = mix(keys ^ column) + column
    return mix(keys).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, bands = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            ids.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
            bands.append(band_keys(shingles))
        offsets = np.concatenate(([0], np.cumsum([len(b) for b in bands])))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(bands)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists],
            names=["doc_id", "n_shingles", "set_id", "bands"],
        )


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``, and of a few others."""
    wanted = keyfilter.build(ids.select(F.xxhash64("doc_id").alias("key")), "key")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = keyfilter.hits(wanted.value, batch.column(1).to_numpy())
            batch = batch.filter(pa.array(keep))
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                sets = [shingle_set(text.as_py()).view(np.int64) for text in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", F.xxhash64("doc_id").alias("key"), "text").mapInArrow(rows, "doc_id long, shingles array<long>")


def _block_links(percent: int):
    """Links between members of different components, for rows sorted by bucket and pair of blocks."""

    def links(rows: list[dict]) -> list[tuple[int, int]]:
        parts = np.array([r["component"] for r in rows])
        sizes = np.array([len(r["shingles"]) for r in rows])
        owner = np.repeat(np.arange(len(rows)), sizes)
        values = np.concatenate([r["shingles"] for r in rows])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        column = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
        often = np.bincount(column) > 1
        column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
        common = np.zeros((len(rows), len(rows)), dtype=np.float32)
        for low in range(0, int(often.sum()), 4096):
            here = (column >= low) & (column < low + 4096)
            member = np.zeros((len(rows), 4096), dtype=np.float32)
            member[owner[here], column[here] - low] = 1
            common += member @ member.T
        alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        a, b = np.nonzero(np.triu(alike & (parts[:, None] != parts[None, :])))
        return sorted(set(zip(parts[a].tolist(), parts[b].tolist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            for i, key in enumerate(keys):
                if key != group:
                    yield from emit(rows)
                    group, rows = key, []
                rows.append({"component": batch.column(3)[i].as_py(), "shingles": batch.column(4)[i].values.to_numpy()})
        yield from emit(rows)

    def emit(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        if found := links(rows) if len(rows) > 1 else []:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return run


def components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group ``docs`` (doc_id, text) into components of near-duplicates.

    Two documents are linked when their sets of distinct 5-word shingles
    share at least ``percent`` percent of their union.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to, for
    every row.  Null and empty texts have no shingles and stand alone; a row
    without a doc_id stands alone with a null component_id.  Rows that repeat a
    doc_id count as one document if their texts agree.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "neardup")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH_SQL), "sketches")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        full.groupBy("set_id", "n_shingles").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("node")),
        "classes",
    )
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("members"))
    shared = stored(buckets.join(centres.where("members > 1"), "bucket"), "shared")
    sets = stored(_sets(texts, shared.select(F.col("node").alias("doc_id")).distinct()), "sets")
    sets = sets.dropDuplicates(["doc_id"])

    pairs = shared.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    near = 100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)
    links = pairs.join(left, "a").join(right, "b").where(near).select("a", "b")
    parts = stored(connected_components(links), "parts")

    placed = shared.join(parts, "node", "left").select(
        "bucket", "node", "members", F.coalesce("component", "node").alias("component")
    )
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    rows = (
        placed.join(apart.where("low < high").select("bucket"), "bucket")
        .select("bucket", "node", "component", mine.alias("mine"), others.alias("other"))
        .select("bucket", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"), "component", "node")
        .join(sets.withColumnRenamed("doc_id", "node"), "node")
        .select("bucket", "x", "y", "component", "shingles")
    )
    late = rows.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y").mapInArrow(_block_links(percent), "a long, b long")
    merged = connected_components(late.distinct()).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    final = parts.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
    alone = merged.select(F.col("component").alias("node"), F.col("merged").alias("component"))
    final = final.union(alone).groupBy("node").agg(F.min("component").alias("component"))

    named = classes.join(final, "node", "left").select(
        "set_id", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    return sketches.select("doc_id", "n_shingles", "set_id").join(named, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` whose doc_id is their component's smallest; rows without a doc_id stay."""
    dropped = components(docs, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
