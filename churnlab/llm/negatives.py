"""Hard negatives: rows of other labels that score almost as high as a positive.

For training an embedding model, each anchor is given its best rows of the same
label as positives, and for each positive the best rows of other labels whose
inner product with the anchor lies a little below the positive's.

Rows are dealt into blocks by a hash of their id.  One task builds a cover tree
over a block, and all anchors pass through it in small batches, so its memory
follows the block and not the number of anchors.  The best of all blocks are
then merged.  Every result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.covertree import CoverTree, Queries
from churnlab.session import stored

#: Rows of a block at least and at most; in between there are BLOCKS blocks.
SMALLEST, LARGEST, BLOCKS = 8192, 131_072, 64
#: Anchors compared at once.
BATCH = 256
FOUND = "anchor_id long, positive_id long, id long, score double"


def usable(rows: DataFrame) -> DataFrame:
    """The rows (id, label, vector) without nulls and non-finite components; of rows that share an id, the smallest."""
    number = lambda x: x.cast("double")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) != float("inf")))
    single = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    least = single.groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    return least.select("id", "row.label", "row.vector")


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix of ``width`` columns or more; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """The batches cut where the block changes, or where its rows end and its anchors begin."""
    for batch in batches:
        block, anchor = batch["block"].to_numpy(), batch["windows"].is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(anchor.astype(int)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(block)]):
            if end > start:
                yield (int(block[start]), bool(anchor[start])), batch.slice(start, end - start)


def _asked(part: pa.RecordBatch, width: int) -> tuple[Queries, np.ndarray]:
    """The queries of some anchors, one per window, and the positives they are for.

    Components beyond ``width`` meet only zeros and are left out.
    """
    windows = part["windows"]
    each = windows.flatten()
    anchor = np.repeat(np.arange(len(part)), np.diff(windows.offsets.to_numpy()))
    field = lambda name: each.field(name).to_numpy(zero_copy_only=False)
    ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
    queries = Queries(_matrix(part["vector"], width)[:, :width], anchor, ids[anchor], labels[anchor], field("low"), field("high"))
    return queries, field("positive_id")


def _searched(rows: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best rows for each window of the ``anchors`` (id, label, vector, windows)."""
    total = rows.count()
    size = min(LARGEST, max(SMALLEST, total // BLOCKS))
    blocks = max(1, -(-total // size))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "*", F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "label", "vector", "windows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, parts, block = None, [], None
        for (number, is_anchor), part in _runs(batches):
            if number != block:
                tree, parts, block = None, [], number
            if not is_anchor:
                parts.append(part)
                continue
            if parts:
                table = pa.Table.from_batches(parts).combine_chunks()
                tree = CoverTree(_matrix(table["vector"].chunk(0)), table["id"].to_numpy(), table["label"].to_numpy())
                parts = []
            if tree is None:  # no row fell into this block
                continue
            for start in range(0, len(part), BATCH):
                queries, positives = _asked(part.slice(start, BATCH), tree.vectors.shape[1])
                query, ids, scores = tree.best(queries, count, same_label)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries.ids[query]), pa.array(positives[query]), pa.array(ids), pa.array(scores)],
                    names=["anchor_id", "positive_id", "id", "score"],
                )

    both = dealt.unionByName(sent).repartition(blocks, "block").sortWithinPartitions("block", F.col("windows").isNotNull())
    found = both.mapInArrow(search, FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """Mine ``rows`` (id, label: whole numbers; vector: numbers) for the rows that meet ``is_anchor``.

    An anchor's positives are its ``positives`` best other rows of the same label.
    For each of them come the ``negatives`` best rows of other labels that score
    from ``low_percent`` to ``high_percent`` of it.  Ties go to the smaller id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score; a positive without such rows has none.

    Rows with a null, or with a null or non-finite component, take no part.
    Shorter vectors count as ending in zeros.  Other columns are left out.
    Scores of whole numbers are exact below 2^53.
    """
    sound = stored(usable(rows))
    anchors = sound.where(is_anchor)
    window = lambda positive, low, high: F.struct(positive.cast("long").alias("positive_id"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    anything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    best = stored(_searched(sound, anchors.withColumn("windows", anything), positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    share = lambda percent: F.col("positive_score") * percent / 100
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(F.col("positive_id"), share(low_percent), share(high_percent))).alias("windows"))
    found = _searched(sound, anchors.join(windows, "id"), negatives, False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
