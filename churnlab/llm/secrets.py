"""Secrets in texts: certain forms, and weak parts that only together make a credential.

Assigned passwords, access keys and long hexadecimal strings are reported by
their form.  Bare random strings, account names and endpoints are harmless
alone.  They are reported when the parts that complete them stand within one
scope, found by an interval join inside each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.matches import SPANS, Pattern, clear_of, ordered, redacted, with_spans
from churnlab.session import scratch_dir

#: Characters between the parts of one credential at most.
SCOPE = 400

#: In the order in which results list them.
KINDS = {
    "assign": Pattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        lambda hit: F.length(F.regexp_extract(hit, r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""", 1)) >= 8,
    ),
    "access": Pattern("AKIA[A-Z0-9]{12,}+"),
    "hex": Pattern("[0-9a-f]{32,}+"),
}

_KEY = "A-Za-z0-9/+_-"
_CHANGE = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"


def _random(hit: Column) -> Column:
    """Digits and letters of both cases that change often, unlike in names and paths."""
    mixed = F.regexp(hit, F.lit("[0-9]")) & F.regexp(hit, F.lit("[a-z]")) & F.regexp(hit, F.lit("[A-Z]"))
    return mixed & (4 * F.regexp_count(hit, F.lit(_CHANGE)) >= F.length(hit))


#: Parts that need company.
PARTS = {
    "bare": Pattern(
        rf"(?<![{_KEY}])[{_KEY}]{{20,}}+={{0,2}}+(?![={_KEY}])",
        _random,
    ),
    "account": Pattern(r"""(?<![A-Za-z])(?i:username|user|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""),
    "endpoint": Pattern(r"(?<![A-Za-z])[a-z]{2,12}://[A-Za-z0-9._:/-]+"),
}

#: Each kind of part with the groups of kinds of which one each must be in its scope.
COMPLEMENTS = {
    "bare": [("access", "account")],
    "account": [("assign", "hex", "bare"), ("endpoint",)],
    "endpoint": [("assign", "hex", "bare"), ("account", "access")],
}


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The parts (row and the fields of a span) that stand with their complements in one scope.

    Documents are cut into stretches as long as a scope.  A part stands in all
    stretches that it touches and meets the parts in those that its scope
    touches, so a long document costs no more per part than a short one.
    """

    def touched(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / scope), F.floor(end / scope))).alias("stretch")

    weak = parts.where(F.col("kind").isin(*COMPLEMENTS)).select("*", touched(F.col("start") - scope, F.col("end") + scope))
    near = parts.select(
        "row", touched(F.col("start"), F.col("end")), F.col("kind").alias("other"), F.col("start").alias("a"), F.col("end").alias("b")
    )
    joined = weak.join(near, ["row", "stretch"]).where((F.col("a") <= F.col("end") + scope) & (F.col("start") <= F.col("b") + scope))
    around = joined.groupBy("row", "kind", "start", "end", "text", "before").agg(F.collect_set("other").alias("others"))
    complete = [
        (F.col("kind") == kind) & _all([F.arrays_overlap("others", F.array(*map(F.lit, group))) for group in groups])
        for kind, groups in COMPLEMENTS.items()
    ]
    return around.where(complete[0] | complete[1] | complete[2]).drop("others")


def _all(conditions: list[Column]) -> Column:
    result = F.lit(True)
    for condition in conditions:
        result = result & condition
    return result


def find(docs: DataFrame) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text), one row per input row.

    Returns doc_id, ``digest`` (xxhash64 of the text), one array of spans per
    kind in KINDS, and ``linked``, the weak parts with their complements in
    scope.  Null and empty texts have none.
    """
    folder = scratch_dir(docs.sparkSession, "secrets")
    spans = with_spans(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"), "text"), KINDS | PARTS)
    spans.select("row", "doc_id", "digest", *KINDS, F.concat(*PARTS).alias("weak")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)

    some = rows.where(F.size("weak") > 0).select("row", F.explode(F.concat(*KINDS, "weak")).alias("s"))
    linked = linked_parts(clear_of(some.select("row", "s.*"), list(KINDS)))
    linked = linked.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end", "text", "before"))).cast(SPANS).alias("linked")
    )
    return rows.select("row", "doc_id", "digest", *KINDS).join(linked, "row", "left").select(
        "doc_id", "digest", *KINDS, F.coalesce("linked", F.expr(f"cast(array() as {SPANS})")).alias("linked")
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in its texts replaced by its kind in angle brackets, other columns as they were.

    A null text stays null.
    """
    found = find(docs).select("doc_id", "digest", ordered(F.concat(*KINDS, "linked"), list(KINDS), by_start=True).alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "digest"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("digest"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redacted("text", F.col("spans")))
    return rows.join(found, same, "left").select(
        *[text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    )
