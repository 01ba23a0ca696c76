"""Chat conversations as training texts of limited length, with the spans to learn from.

Prefix sums of the turns' words cut a conversation between turns into windows.
Every window repeats the system turn and the last few turns before it, so that
it can be understood alone, but only turns that are new in a window are
learned: each assistant text is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a window, and how many of them are kept for the system turn and for repeated turns.
BUDGET, SYSTEM, HISTORY = 2048, 256, 256
#: Turn numbers that are added up together before a whole conversation is.
STRETCH = 256

TURN, END = "<|turn|>", "<|end|>"
#: What stands for structure in this template and in other common ones.
CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
WORD = r"[^\x20\x09-\x0D]+"


def escaped(text: Column) -> Column:
    """The text with a backslash inside every control string; those that have some already get one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{CONTROL}", "$1$2$3")


def _numbered(turns: DataFrame) -> DataFrame:
    """Add ``place``, the turn's number in its conversation, and ``before``, the words up to it.

    A turn too long to share a window counts for two windows, of which it takes
    the second.  Long conversations are added up by stretches of turn numbers,
    so no task needs a whole one.
    """
    room = BUDGET - SYSTEM - HISTORY
    step = room * 3 // 4
    long = F.col("words") > room - step
    sized = turns.withColumn("weight", F.when(long, 2 * step).otherwise(F.col("words"))).withColumn(
        "stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit((1 << 63) - 1))
    )
    inside = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = sized.withColumns({"place": F.row_number().over(inside), "before": F.coalesce(F.sum("weight").over(earlier), F.lit(0))})
    sums = sized.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"))
    over = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "conv_id", "stretch", F.coalesce(F.sum("n").over(over), F.lit(0)).alias("n"), F.coalesce(F.sum("w").over(over), F.lit(0)).alias("w")
    )
    before = F.col("before") + F.col("w")
    return local.join(offsets, ["conv_id", "stretch"]).select(
        "conv_id", "role", "text", "words", (F.col("place") + F.col("n")).alias("place"),
        F.floor((before + F.when(long, step).otherwise(0)) / step).alias("part"),
    )


def windows(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) as windows of at most BUDGET words.

    Returns per window: conv_id, first_turn (from 1), n_repeated, text, and
    ``loss``, the spans (start, end in code points, end exclusive) of the new
    assistant texts.  Texts are never cut: a turn longer than the budget, or a
    system turn longer than SYSTEM words, makes its windows longer.  Turns
    without a number come last, those with the same number by role and text.  A
    null text or role is empty; rows without a conv_id are left out.  The marks
    around turns count as words where white space sets them apart.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        (F.regexp_count(F.concat(text, F.lit(END)), F.lit(WORD)) + 1).alias("words"),
    )
    part = Window.partitionBy("conv_id", "part")
    placed = _numbered(turns).select(
        "conv_id", "role", "text", "place", F.min("place").over(part).alias("first_turn"), F.max("place").over(part).alias("last_turn"),
        F.sum("words").over(part.orderBy(F.desc("place"))).alias("to_end"),
    )
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    columns = ("conv_id", "first_turn", "place", "role", "text")
    new = placed.select(*columns, F.lit(True).alias("new"))
    repeated = placed.where((F.col("to_end") <= HISTORY) & ~is_system).withColumn("first_turn", F.col("last_turn") + 1)
    system = placed.where(is_system).select("conv_id", "place", "role", "text").join(
        placed.where("place = first_turn and place > 1").select("conv_id", "first_turn"), "conv_id"
    )
    rows = new.union(repeated.select(*columns, F.lit(False))).union(system.select(*columns, F.lit(False)))
    shown = F.struct(
        "place", "new", F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body"),
        (F.col("new") & (F.col("role") == "assistant")).alias("learned"),
    )
    tail = F.lit(END + "\n")
    grouped = rows.groupBy("conv_id", "first_turn").agg(F.array_sort(F.collect_list(shown)).alias("turns")).where(F.exists("turns", lambda t: t["new"]))

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        spans = F.when(t["learned"], F.array_append(done["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(done["spans"])
        return F.struct((end + len(END) + 1).alias("at"), spans.alias("spans"))

    start = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>))")
    return grouped.select(
        "conv_id", "first_turn", F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], tail)), "").alias("text"),
        F.aggregate("turns", start, step, lambda done: done["spans"]).alias("loss"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add to windows ``turns``, their new turns as role and text, and ``learned``, the texts under the loss spans."""
    blocks = F.slice(F.split("text", r"<\|turn\|>", -1), F.col("n_repeated") + 2, F.size(F.split("text", r"<\|turn\|>", -1)))
    role = lambda b: F.url_decode(F.substring_index(b, "\n", 1))
    body = lambda b: b.substr(F.position(F.lit("\n"), b) + 1, F.length(b))
    text = lambda b: unescaped(F.substring_index(body(b), END, 1))
    return formatted.withColumns({
        "turns": F.transform(blocks, lambda b: F.struct(role(b).alias("role"), text(b).alias("text"))),
        "learned": F.transform("loss", lambda s: unescaped(F.col("text").substr(s["start"] + 1, s["end"] - s["start"]))),
    })


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold when read back: turns, learned texts and formatted size."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_turns(formatted).select(
        "conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.struct("first_turn", lines.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(joined("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
