"""Names and e-mail addresses of accounts over time, kept in a table that grows with the commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.activity import distinct_commits
from churnlab.session import checkpointed
from churnlab.streaming.changelog import Changelog

COLUMNS = ("account", "version", "name", "email", "valid_from", "valid_to", "n_commits")
STORED_SCHEMA = (
    "account bigint, version int, name string, email string, valid_from timestamp, valid_to timestamp, "
    "n_commits bigint, merge_no bigint"
)


def _authored(commits: DataFrame) -> DataFrame:
    """One row per sha with an account and an author date: sha, account, at, who."""
    who = F.struct(F.col("commit.author.name").alias("name"), F.col("commit.author.email").alias("email"))
    columns = (F.col("author.id").alias("account"), F.col("commit.author.date").alias("at"), who.alias("who"))
    return distinct_commits(commits, *columns).where("account is not null and at is not null")


def _in_sequence(rows: DataFrame, value: str) -> DataFrame:
    """Add to ``rows`` their ``place`` in the account's order, how many there are, and the neighbours' ``value``.

    ``previous`` and ``following`` wrap the value in a struct and are null at the
    ends.  No task holds more than a day of one account, beside one row per day.
    """
    day, order, wrapped = F.to_date("at"), F.struct("at", "sha"), F.struct(value)
    dated = rows.withColumn("day", day)
    within = Window.partitionBy("account", "day").orderBy("at", "sha")
    placed = dated.withColumns({"place": F.row_number().over(within), "previous": F.lag(wrapped).over(within), "following": F.lead(wrapped).over(within)})
    across = Window.partitionBy("account").orderBy("day")
    days = dated.groupBy("account", "day").agg(F.count(F.lit(1)).alias("n"), F.min_by(wrapped, order).alias("first"), F.max_by(wrapped, order).alias("last")).select(
        "account", "day", F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("skipped"),
        F.sum("n").over(Window.partitionBy("account")).alias("total"), F.lag("last").over(across).alias("day_before"), F.lead("first").over(across).alias("day_after"),
    )
    return placed.join(days, ["account", "day"]).select(
        *rows.columns, (F.col("place") + F.col("skipped")).alias("place"), "total",
        F.coalesce("previous", "day_before").alias("previous"), F.coalesce("following", "day_after").alias("following"),
    )


def _versions(authored: DataFrame) -> DataFrame:
    sequence = _in_sequence(authored, "who")
    opens = F.col("previous").isNull() | ~F.col("previous.who").eqNullSafe(F.col("who"))
    starts = sequence.where(opens).select("account", "at", "sha", "who", F.struct("at", "place").alias("start"), F.col("total").alias("n"))
    ends = F.coalesce(F.col("following.start.place"), F.col("n") + 1)
    return _in_sequence(starts, "start").select(
        "account", F.col("place").cast("int").alias("version"), "who.name", "who.email", F.col("at").alias("valid_from"),
        F.col("following.start.at").alias("valid_to"), (ends - F.col("start.place")).alias("n_commits"),
    )


def account_versions(commits: DataFrame) -> DataFrame:
    """The names and addresses that each account has committed under, with the time each pair was valid.

    Returns account, version (from 1), name, email, valid_from, valid_to,
    n_commits.  A version is a run of an account's commits, by author date and sha,
    with the same name and address; one that comes back later is a new version.
    It is valid until the next one starts, the last one without end.  Commits
    without an account or an author date are left out.
    """
    return _versions(_authored(commits))


def _newest(stored: DataFrame) -> DataFrame:
    """The rows of each account's latest merge."""
    return stored.join(stored.groupBy("account").agg(F.max("merge_no").alias("merge_no")), ["account", "merge_no"], "left_semi")


def merge_account_versions(commits: DataFrame, folder: str) -> DataFrame:
    """Bring the table of versions in ``folder`` up to date with ``commits`` and return it.

    ``commits`` holds all commits so far, in any order.  Accounts whose number of
    commits has changed are worked out again, since a late commit may split or
    lengthen any version; the others keep their rows.  A failed merge leaves the
    table as it was.  Merges into one table must not run at the same time.
    """
    table = Changelog(commits.sparkSession, folder, STORED_SCHEMA, _newest)
    before = table.read()
    last = before.agg(F.max("merge_no")).first()[0] or 0
    authored = checkpointed(_authored(commits))
    known = _newest(before).groupBy("account").agg(F.sum("n_commits").alias("known"))
    changed = authored.groupBy("account").agg(F.count(F.lit(1)).alias("n")).join(known, "account", "left").where(~F.col("n").eqNullSafe(F.col("known")))
    versions = _versions(authored.join(changed, "account", "left_semi"))
    table.append(last + 1, versions.withColumn("merge_no", F.lit(last + 1).cast("long")))
    return _newest(table.read()).select(*COLUMNS)
