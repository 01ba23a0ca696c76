"""Regular-expression matches with their places in the text, by built-in functions only.

Patterns use possessive quantifiers and look-behind where a plain one would
retry inside a long run of characters, so time grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint,text:string,before:string>>"

#: Characters before a match that its span keeps; longer strings are no words to learn from.
REACH = 60
#: Characters in the blocks that a text is cut into before parts of it are taken.
TEXT_BLOCK = 4096
#: Matches located together, so that appending to an array stays cheap in texts with very many.
BLOCK = 256


class Pattern(NamedTuple):
    """A regular expression, and a condition that its matches must meet."""

    regex: str
    keep: Callable[[Column], Column] = lambda hit: F.lit(True)


def _pairs(kind: str, pattern: Pattern) -> Column:
    """Each match in the column ``kind`` with the text between it and the one before."""
    gaps = F.slice(F.split("text", pattern.regex, -1), F.lit(1), F.size(kind))
    zipped = F.arrays_zip(gaps.alias("gap"), F.col(kind).alias("hit"))
    return F.when(F.size(kind) > 0, zipped).otherwise(F.expr("cast(array() as array<struct<gap:string,hit:string>>)"))


def _located(kind: str, pattern: Pattern) -> Column:
    """The accepted spans, counted along the pairs in the column ``kind``."""

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.right(F.concat(done["before"], pair["gap"]), F.lit(REACH))
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("text"), before.alias("before")
        )
        found = F.when(pattern.keep(pair["hit"]), F.array_append(done["found"], span)).otherwise(done["found"])
        return F.struct(end.alias("at"), F.right(F.concat(before, pair["hit"]), F.lit(REACH)).alias("before"), found.alias("found"))

    def block(done: Column, number: Column) -> Column:
        start = F.struct(done["at"].alias("at"), done["before"].alias("before"), none.alias("found"))
        pairs = F.slice(kind, number * BLOCK + 1, F.lit(BLOCK))
        return F.aggregate(
            pairs, start, step,
            lambda part: F.struct(part["at"].alias("at"), part["before"].alias("before"), F.array_append(done["found"], part["found"]).alias("found")),
        )

    none = F.expr(f"cast(array() as {SPANS})")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"), F.expr(f"cast(array() as array<{SPANS}>)").alias("found"))
    numbers = F.sequence(F.lit(0), F.floor((F.size(kind) - 1) / BLOCK).cast("int"))
    return F.when(F.size(kind) > 0, F.aggregate(numbers, start, block, lambda done: F.flatten(done["found"]))).otherwise(none)


def with_spans(rows: DataFrame, patterns: dict[str, Pattern]) -> DataFrame:
    """Add to ``rows`` (with a column ``text``) an array of spans per kind of match.

    A span has its kind, start and end in code points (end exclusive), its text
    and up to REACH characters ``before`` it.  Matches are the leftmost ones that do not overlap; one that fails its
    pattern's condition is dropped and not tried again.  A null text has none.
    """
    filled = rows.withColumn("text", F.coalesce("text", F.lit("")))
    hits = {kind: F.regexp_extract_all("text", F.lit(p.regex), F.lit(0)) for kind, p in patterns.items()}
    pairs = {kind: _pairs(kind, p) for kind, p in patterns.items()}
    return filled.withColumns(hits).withColumns(pairs).withColumns({kind: _located(kind, p) for kind, p in patterns.items()})


def clear_of(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """The spans (row, kind, start, end and more, one per row) without those of other kinds that overlap one of ``kinds``."""
    strong = F.col("kind").isin(kinds)
    by_start = Window.partitionBy("row").orderBy("start")
    reached = F.max(F.when(strong, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    # Backwards, since Spark rereads the rest of the rows for every frame that ends with the last one.
    backwards = Window.partitionBy("row").orderBy(F.col("start").desc())
    following = F.min(F.when(strong, F.col("start"))).over(backwards.rangeBetween(Window.unboundedPreceding, -1))
    clear = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(following >= F.col("end"), F.lit(True))
    return spans.withColumn("clear_of_them", strong | clear).where("clear_of_them").drop("clear_of_them")


def listed(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Spans by start and then by kind as listed, or by kind first; unlisted kinds come last."""
    ranks = F.array(*map(F.lit, kinds))

    def key(s: Column) -> Column:
        rank = F.array_position(ranks, s["kind"])
        rank = F.when(rank == 0, F.lit(len(kinds) + 1)).otherwise(rank)
        places = (s["start"].alias("a"), rank.alias("b")) if by_start else (rank.alias("a"), s["start"].alias("b"))
        return F.struct(*places, s["end"].alias("c"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, key)), lambda k: k["span"])


def redacted(text: str, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first names them all."""
    return replaced(F.col(text), spans, lambda span: F.concat(F.lit("<"), span["kind"], F.lit(">")))


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with every span, in order of their starts, replaced by its label; of overlapping spans the first one's.

    Time grows with the text's length and the number of spans, not with their product.
    """
    none = F.expr("cast(array() as array<string>)")

    def within(held: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.floor(start / TEXT_BLOCK)
            count = F.floor((end - 1) / TEXT_BLOCK) - first + 1
            blocks = F.array_join(F.slice(held["blocks"], (first + 1).cast("int"), count.cast("int")), "")
            return F.when(end > start, F.substring(blocks, (start % TEXT_BLOCK + 1).cast("int"), (end - start).cast("int"))).otherwise("")

        def step(done: Column, span: Column) -> Column:
            piece = F.concat(part(done["at"], span["start"]), label(span))
            pieces = F.when(span["start"] >= done["at"], F.array_append(done["pieces"], piece)).otherwise(done["pieces"])
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), pieces.alias("pieces"))

        def some(done: Column, number: Column) -> Column:
            return F.aggregate(
                F.slice(held["spans"], number * BLOCK + 1, F.lit(BLOCK)), F.struct(done["at"].alias("at"), none.alias("pieces")), step,
                lambda last: F.struct(last["at"].alias("at"), F.array_append(done["pieces"], F.array_join(last["pieces"], "")).alias("pieces")),
            )

        start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("pieces"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(held["spans"]) / BLOCK).cast("int"))
        return F.aggregate(numbers, start, some, lambda done: F.concat(F.array_join(done["pieces"], ""), part(done["at"], held["length"])))

    # As an element of an array, the blocks are made once and not for every span.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))
    held = F.struct(blocks.alias("blocks"), spans.alias("spans"), F.length(text).cast("long").alias("length"))
    return F.transform(F.array(held), within)[0]
