"""Mixing sources to target weights in fixed-length token blocks.

Each source's documents are packed end to end and cut into blocks.  The mix is
a sequence of slots, one block each, divided into output shards.  Which source
fills a slot comes from one pseudorandom permutation of all slots, so every
shard's source counts are a multinomial draw that still adds up to the target
of each source.  A source's slots run through its blocks by a permutation per
pass, and blocks are joined to slots by index.  Everything follows from the
data and fixed hashes, so reruns agree; tokens here are white-space words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, blocks in an output shard.
BLOCK, SHARD = 1024, 4096
#: Times that a source may be repeated at most.
REPEATS = 3
#: Parts in which a source's documents are packed side by side.
PARTS = 4096
#: Rounds of the permutation; a few per bit of the index make it uniform.
ROUNDS = 24


class Mix(NamedTuple):
    """``documents``: doc_id, digest, source, size, source_size, target.
    ``segments``: shard, slot, position, source, doc_id, digest, first_word, n_words."""

    documents: DataFrame
    segments: DataFrame


def permuted(index: Column, count: Column, *seed: Column) -> Column:
    """The place of ``index`` under a pseudorandom permutation of 0 to count - 1.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each
    round pairs every index with a partner and swaps or keeps both.
    """

    def swapped(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), count) - x, count)
        swap = F.xxhash64(F.greatest(x, partner), turn, *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swapped)


def targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add to ``sources`` (source, source_size, weight) how many words each gives to a mix as large as all of them.

    Shares follow the weights; no source gives more than ``repeats`` times its
    size, and what it can't give is shared again by weight.
    """
    cap = F.lit(repeats) * F.col("source_size")
    by_room = Window.orderBy(cap / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total, weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    before = lambda x: F.coalesce(F.sum(x).over(by_room), F.lit(0))
    ranked = sources.withColumn("capped", cap * (weights - before("weight")) <= F.col("weight") * (total - before(cap)))
    held = lambda x: F.sum(F.when(F.col("capped"), x).otherwise(0)).over(everything)
    rate = (total - held(cap)) / (weights - held(F.col("weight")))
    return ranked.withColumn("target", F.when(F.col("capped"), cap.cast("double")).otherwise(F.col("weight") * rate)).drop("capped")


def _slots(sources: DataFrame) -> DataFrame:
    """One row per slot of the mix: shard, slot, source number, block and the words it takes of the block."""
    size, words = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / BLOCK)
    counted = sources.where("source_size > 0 and target >= 0.5").select(
        "number", size.alias("size"), words.alias("words"), blocks.alias("blocks"),
        (F.floor(words / size) * blocks + F.ceil(F.pmod(words, size) / BLOCK)).alias("slots"),
    )
    by_number = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    ordered = counted.select(
        "*", F.coalesce(F.sum("slots").over(by_number), F.lit(0)).alias("first"), F.sum("slots").over(Window.partitionBy()).alias("total")
    )
    stretches = ordered.withColumn("stretch", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / PARTS))))
    last = F.least(F.col("slots"), (F.col("stretch") + 1) * PARTS) - 1
    turns = stretches.repartition("number", "stretch").withColumn("turn", F.explode(F.sequence(F.col("stretch") * PARTS, last)))
    lap, step = F.floor(F.col("turn") / F.col("blocks")), F.pmod("turn", "blocks")
    whole = F.floor(F.col("size") / BLOCK)
    place = permuted(F.col("first") + F.col("turn"), F.col("total"), F.lit("mix"))
    return turns.select(
        "number", place.alias("place"),
        F.when(step < whole, permuted(step, whole, F.col("number"), lap)).otherwise(whole).alias("block"),
        F.least(F.lit(BLOCK), F.col("words") - lap * F.col("size") - step * BLOCK).alias("takes"),
    )


def mix(docs: DataFrame, weights: DataFrame) -> Mix:
    """Plan a mix of all ``docs`` (doc_id, source, text) by ``weights`` (source, weight above 0).

    The mix has as many words as the documents.  A null source is a source of
    its own, a null text has no words, and a source without a weight gives
    nothing.  Rows that repeat doc_id, source and text count once.  No word is
    taken more than REPEATS times.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "mix")
    docs.select(
        "doc_id", "source", F.xxhash64("text").alias("digest"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).dropDuplicates(["doc_id", "source", "digest"]).withColumn("part", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(PARTS))).write.parquet(folder)
    rows = spark.read.parquet(folder)

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sums = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    weighted = sums.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = targets(weighted.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    starts = starts.join(
        sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left"
    ).select(F.col("source").alias("named"), F.col("part").alias("of"), "part_start", "number", "source_size", "target")
    placed = rows.join(starts, F.col("source").eqNullSafe(F.col("named")) & (F.col("part") == F.col("of")))
    inside = Window.partitionBy("part", "source").orderBy("doc_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("begin", F.col("part_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    end = F.col("begin") + F.col("size")
    cut = placed.where("size > 0 and number is not null").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK), F.floor((end - 1) / BLOCK)))
    )
    low, high = F.greatest("begin", F.col("block") * BLOCK), F.least(end, (F.col("block") + 1) * BLOCK)
    pieces = cut.select(
        "number", "block", "source", "doc_id", "digest", (low - F.col("begin")).alias("first_word"),
        (low - F.col("block") * BLOCK).alias("position"), (high - low).alias("length"),
    )
    taken = F.least("length", F.col("takes") - F.col("position"))
    segments = pieces.join(_slots(sources), ["number", "block"]).where(taken > 0).select(
        F.floor(F.col("place") / SHARD).alias("shard"), F.pmod("place", F.lit(SHARD)).alias("slot"), "position",
        "source", "doc_id", "digest", "first_word", taken.alias("n_words"),
    )
    columns = ("doc_id", "digest", "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
               F.coalesce("target", F.lit(0.0)).alias("target"))
    return Mix(placed.select(*columns), segments)


def taken_words(plan: Mix) -> DataFrame:
    """``plan.documents`` with ``taken``, the words that the mix takes from each, repeats counted."""
    sums = plan.segments.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("hash"), F.col("source").alias("named")).agg(
        F.sum("n_words").alias("taken")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("hash")) & F.col("source").eqNullSafe(F.col("named"))
    return plan.documents.join(sums, same, "left").select(
        *plan.documents.columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources of ``docs`` in code-point order, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, cycle)), F.pmod(number - 1, F.lit(len(cycle))) + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def mixed_texts(docs: DataFrame, plan: Mix) -> DataFrame:
    """The segments of ``plan`` with their text, white space between words as in the documents."""
    of = plan.segments.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("hash"), F.col("source").alias("named")).agg(
        F.collect_list(F.struct("shard", "slot", "position", "first_word", "n_words")).alias("segments")
    )
    texts = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("hash")) & F.col("source").eqNullSafe(F.col("named"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    joined = texts.join(of, same).withColumn("words", words)
    cut = F.transform("segments", lambda s: F.struct(
        s.shard.alias("shard"), s.slot.alias("slot"), s.position.alias("position"),
        F.array_join(F.slice("words", (s.first_word + 1).cast("int"), s.n_words.cast("int")), "").alias("text"),
        s.n_words.alias("n_words"),
    ))
    return joined.select("doc_id", "source", F.explode(cut).alias("s")).select("s.shard", "s.slot", "s.position", "doc_id", "source", "s.n_words", "s.text")
