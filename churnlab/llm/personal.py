"""Personal data: known forms, and identifiers found through the words before them.

E-mail and IP addresses, payment cards and phone numbers are found by their
form.  They are the seeds of a bootstrapping: the words in front of them become
patterns, a graph of patterns and the values they introduce is scored in turns,
and patterns that are reliable for a kind add values of that kind whose form
alone would not tell, such as a phone number without country code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.matches import REACH, SPANS, Pattern, clear_of, with_spans
from churnlab.session import scratch_dir, stored

#: A pattern counts for a kind when it introduces so many different known values, with at least this score.
SUPPORT, SCORE = 5, 0.8


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _octets(hit: Column) -> Column:
    return F.forall(F.split(hit, "[.]"), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


#: In the order in which results list them.
KINDS = {
    "email": Pattern(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": Pattern(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets),
    "card": Pattern(r"[0-9](?:[\x20-]?[0-9])++", lambda hit: F.length(_digits(hit)).between(16, 19) & F.call_function("luhn_check", _digits(hit))),
    "phone": Pattern(r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(8, 15)),
}

#: What a value must look like to be taken for a kind on the word of a pattern.
FORMS = {
    "email": r"^[^@]+@[^@]+$",
    "ip": r"^[0-9a-fA-F]*([.:][0-9a-fA-F]*){3,7}$",
    "card": r"^([0-9][ -]?){12,19}$",
    "phone": r"^[0-9(]([ ()./-]*[0-9]){6,14}$",
}

_CODE = r"A-Za-z0-9@._/:#()+-"
_GROUP = r"[0-9(][0-9()./-]*+"
#: What may be a value of some kind: single tokens with a digit, digit groups
#: joined by spaces, and addresses without digits.
_OTHERS = {
    "other": Pattern(rf"(?<![{_CODE}])[A-Za-z@._/:#()+-]*+[0-9][{_CODE}]*+"),
    "groups": Pattern(
        rf"(?<![{_CODE}]){_GROUP}(?:\x20{_GROUP}(?![{_CODE}]))++",
        lambda hit: F.regexp(_trimmed(hit), F.lit(FORMS["card"])) | F.regexp(_trimmed(hit), F.lit(FORMS["phone"])),
    ),
    "address": Pattern(
        rf"(?<![{_CODE}])(?:[A-Za-z._/:#()+-]++@[A-Za-z._/:#()+-]++|[a-fA-F]*+(?:[.:][a-fA-F]*+){{3,7}}+)(?![{_CODE}])",
        lambda hit: F.regexp(hit, F.lit("[A-Za-z]")),
    ),
}


def _trimmed(hit: Column) -> Column:
    """A value without the punctuation that follows it."""
    return F.rtrim(hit, F.lit(".-/:("))


def _has_form(value: str, kind: str) -> Column:
    return F.regexp(value, F.element_at(F.create_map(*[F.lit(x) for pair in FORMS.items() for x in pair]), F.col(kind)))


def reliable_patterns(mentions: DataFrame, support: int = SUPPORT, score: float = SCORE) -> DataFrame:
    """Patterns that introduce values of one kind, with their score.

    ``mentions`` has pattern, value and kind, which is null for values of
    unknown kind.  A pattern scores the share of its different values that are of
    its kind.  Unknown values that reliable patterns introduce, and that look like
    the kind, count as known from then on, until that adds no pattern.
    """
    edges = stored(mentions.where("pattern != ''").groupBy("pattern", "value").agg(F.max("kind").alias("known")))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    seeds = edges.where("known is not null").select("value", F.col("known").alias("kind")).distinct()
    values, found = seeds, 0
    while True:
        backed = edges.join(values, "value").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support)
        scored = backed.join(sizes, "pattern").select("pattern", "kind", (F.col("n") / F.col("size")).alias("score"))
        patterns = stored(scored.where(F.col("score") >= score))
        before, found = found, patterns.count()
        if found == before:
            return patterns
        introduced = edges.where("known is null").join(patterns, "pattern").where(_has_form("value", "kind"))
        values = seeds.unionByName(introduced.select("value", "kind").distinct())


def find(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text), one row per input row.

    Returns doc_id, one array of spans per kind in KINDS found by form, and
    ``learned``, the spans that patterns added.  Learned spans never overlap
    the others.  Null and empty texts have none.
    """
    folder = scratch_dir(docs.sparkSession, "personal")
    spans = with_spans(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), KINDS | _OTHERS)
    spans.select("row", "doc_id", *KINDS, F.concat(*_OTHERS).alias("other")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)

    mentions = clear_of(rows.select("row", F.explode(F.concat(*KINDS, "other")).alias("m")).select("row", "m.*"), list(KINDS))
    mentions = clear_of(mentions, ["groups"])
    known = F.col("kind").isin(*KINDS)
    two_words = r"(\S+\s+\S+)\s*$"
    ahead = lambda pattern: F.regexp_extract("before", pattern, 1)
    pattern = F.when(F.length("before") < REACH, ahead(two_words)).otherwise(ahead(r"\s" + two_words))  # no word cut off
    mentions = mentions.select(
        "row", "start", F.when(known, F.col("kind")).alias("kind"),
        F.lower(F.when(known, F.col("text")).otherwise(_trimmed(F.col("text")))).alias("value"),
        F.lower(pattern).alias("pattern"),
    )
    patterns = reliable_patterns(mentions.select("pattern", "value", "kind"))
    learned = (
        mentions.where("kind is null").drop("kind").join(patterns, "pattern").where(_has_form("value", "kind"))
        .groupBy("row", "start", "value", "pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        .select("row", F.struct("kind", "start", (F.col("start") + F.length("value")).alias("end"), F.col("value").alias("text"), F.col("pattern").alias("before")).alias("span"))
        .groupBy("row").agg(F.array_sort(F.collect_list("span")).cast(SPANS).alias("learned"))
    )
    return rows.select("row", "doc_id", *KINDS).join(learned, "row", "left").select(
        "doc_id", *KINDS, F.coalesce("learned", F.expr(f"cast(array() as {SPANS})")).alias("learned")
    )
