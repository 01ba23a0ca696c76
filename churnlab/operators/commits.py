"""Analyses of commit records: who committed what, where and when.

Every function takes the commits DataFrame (the stored nested schema) and
returns a DataFrame.  Unless a function says otherwise, every stored row
counts, so a re-crawled commit that appears twice counts twice.

``repository`` is the short repository name (the NAME of
``https://HOST/repos/OWNER/NAME/commits/SHA``); repositories of different
owners with the same name merge, as they do in the classic reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.files import email_domain, file_entries, loose_extension
from churnlab.functions.urls import repo_owner, repo_short_name
from churnlab.operators.sequences import dense_positions, with_neighbours



def committer_name() -> F.Column:
    return F.col("commit.committer.name")


def committer_date() -> F.Column:
    return F.col("commit.committer.date")


def author_name() -> F.Column:
    return F.col("commit.author.name")


def author_date() -> F.Column:
    return F.col("commit.author.date")


def message() -> F.Column:
    return F.col("commit.message")


def commit_overview(commits: DataFrame) -> DataFrame:
    """Committer, commit time and message length in code points per row."""
    return commits.select(
        committer_name().alias("committer"),
        committer_date().alias("timestamp"),
        F.length(message()).alias("message_length"),
    )


def commits_by_committers(commits: DataFrame, names: Sequence[str] = ("CodeHost",)) -> DataFrame:
    """Commits of the listed committers (exact match), ordered by name then sha."""
    return (
        commits.where(committer_name().isin(list(names)))
        .select(committer_name().alias("committer"), F.col("sha"))
        .orderBy("committer", "sha")
    )


def commit_weekday(commits: DataFrame) -> DataFrame:
    """Each commit with the English three-letter weekday of its UTC commit time."""
    return commits.select(
        F.col("sha"),
        committer_date().alias("date"),
        F.date_format(committer_date(), "EEE").alias("day"),
    )


def cross_committer_parents(commits: DataFrame) -> DataFrame:
    """Per parent committer, links from children committed by someone else.

    A link is a (child row, parent row) pair where the parent's sha is in
    the child's parents.  Repeated rows and repeated parent entries multiply
    links; parents outside the table give none.
    """
    children = commits.select(
        F.explode(F.col("parents.sha")).alias("parent_sha"), committer_name().alias("child_name")
    ).where(F.col("child_name").isNotNull() & F.col("parent_sha").isNotNull())
    parents = commits.select(F.col("sha").alias("parent_sha"), committer_name().alias("parent_name")).where(
        F.col("parent_name").isNotNull()
    )
    links = children.join(parents, "parent_sha").where(F.col("child_name") != F.col("parent_name"))
    return links.groupBy("parent_name").agg(F.count(F.lit(1)).alias("times_parent"))


def commit_count(commits: DataFrame) -> DataFrame:
    """Number of commit rows, repeated rows included."""
    return commits.agg(F.count(F.lit(1)).alias("n"))


def email_domain_counts(commits: DataFrame) -> DataFrame:
    """Distinct author addresses per domain (text after the first ``@``)."""
    emails = commits.select(F.col("commit.author.email").alias("email")).where(F.col("email").isNotNull())
    return (
        emails.withColumn("domain", email_domain(F.col("email")))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.countDistinct("email").alias("n"))
    )


def extension_stats(commits: DataFrame, extensions: Sequence[str] = ("js", "md")) -> DataFrame:
    """Line totals of named files per listed extension, ordered by extension."""
    files = file_entries(commits, ["filename", "changes", "additions", "deletions"])
    return (
        files.where(F.col("filename").isNotNull())
        .withColumn("extension", loose_extension(F.col("filename")))
        .where(F.col("extension").isin(list(extensions)))
        .groupBy("extension")
        .agg(
            F.sum("changes").alias("total"),
            F.sum("additions").alias("additions"),
            F.sum("deletions").alias("deletions"),
        )
        .orderBy("extension")
    )


def revert_rate(commits: DataFrame) -> DataFrame:
    """Per repository, the share of rows whose message mentions ``revert`` in any case."""
    score = F.when(F.lower(message()).contains("revert"), 1.0).otherwise(0.0)
    return (
        commits.select(repo_short_name(F.col("url")).alias("repository"), score.alias("score"))
        .groupBy("repository")
        .agg(F.avg("score").alias("avg_reverts"))
    )


def revert_streak_rate(commits: DataFrame) -> DataFrame:
    """Per repository, the mean revert streak.

    A message that starts with ``Revert`` scores the number of
    non-overlapping ``Revert`` occurrences in it (``Revert "Revert x"`` is
    2); any other message scores 0.
    """
    streak = F.when(message().startswith("Revert"), F.regexp_count(message(), F.lit("Revert"))).otherwise(0)
    return (
        commits.select(repo_short_name(F.col("url")).alias("repository"), streak.alias("streak"))
        .groupBy("repository")
        .agg(F.avg("streak").alias("avg_streak"))
    )


def committer_repos(commits: DataFrame) -> DataFrame:
    """Per committer, the sorted distinct repositories and the number of rows."""
    return (
        commits.select(committer_name().alias("committer"), repo_short_name(F.col("url")).alias("repository"))
        .where(F.col("committer").isNotNull())
        .groupBy("committer")
        .agg(
            F.sort_array(F.collect_set("repository")).alias("repositories"),
            F.count(F.lit(1)).alias("n_commits"),
        )
    )


def repo_first_commits(commits: DataFrame) -> DataFrame:
    """Per repository, each author's earliest author date, sorted by date then author."""
    firsts = (
        commits.select(
            repo_short_name(F.col("url")).alias("repository"),
            author_name().alias("author"),
            author_date().alias("date"),
        )
        .where(F.col("repository").isNotNull() & F.col("author").isNotNull() & F.col("date").isNotNull())
        .groupBy("repository", "author")
        .agg(F.min("date").alias("first_date"))
    )
    return firsts.groupBy("repository").agg(
        F.sort_array(F.collect_list(F.struct("first_date", "author"))).alias("authors")
    )


def file_contributors(commits: DataFrame, repository: str = "platform") -> DataFrame:
    """In one repository, line totals per file and committer, committers sorted."""
    rows = commits.where(repo_short_name(F.col("url")) == repository).where(committer_name().isNotNull())
    files = file_entries(
        rows.withColumn("committer", committer_name()), ["filename", "changes", "additions", "deletions"], ["committer"]
    )
    per_pair = (
        files.where(F.col("filename").isNotNull())
        .groupBy("filename", "committer")
        .agg(
            F.sum("changes").alias("total"),
            F.sum("additions").alias("additions"),
            F.sum("deletions").alias("deletions"),
        )
    )
    return per_pair.groupBy("filename").agg(
        F.sort_array(F.collect_list(F.struct("committer", "total", "additions", "deletions"))).alias("contributors")
    )


def yearly_commit_counts(commits: DataFrame) -> DataFrame:
    """Rows per (repository, committer, UTC year); nulls form their own groups."""
    return (
        commits.select(
            repo_short_name(F.col("url")).alias("repository"),
            committer_name().alias("committer"),
            F.year(committer_date()).alias("year"),
        )
        .groupBy("repository", "committer", "year")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_commit_counts(commits: DataFrame) -> DataFrame:
    """Rows per (repository, UTC month number), all years pooled."""
    return (
        commits.select(repo_short_name(F.col("url")).alias("repository"), F.month(committer_date()).alias("month"))
        .groupBy("repository", "month")
        .agg(F.count(F.lit(1)).alias("commits_per_month"))
    )


def commit_timeline(commits: DataFrame, name: str | None = None) -> DataFrame:
    """Previous and next commit time of the same committer, names matched ignoring case.

    The sequence of one lower-cased committer name is ordered by (committer
    date, sha) across repositories; ``name`` restricts it to one person.
    """
    rows = commits.where(committer_name().isNotNull())
    if name is not None:
        rows = rows.where(F.lower(committer_name()) == F.lower(F.lit(name)))
    rows = rows.select(
        F.col("_id.$oid").alias("oid"),
        F.col("sha"),
        committer_date().alias("date"),
        F.lower(committer_name()).alias("person"),
    )
    linked = with_neighbours(rows, ["person"], "date", "sha", prev_name="prev_date", next_name="next_date")
    return linked.select("oid", "sha", "prev_date", "date", "next_date")


def commit_gaps(commits: DataFrame, name: str | None = None) -> DataFrame:
    """Calendar days and whole minutes since the same author's previous commit.

    Authors are matched exactly and ordered by (author date, sha); the first
    commit of an author has 0 and 0.
    """
    rows = commits.where(author_name().isNotNull())
    if name is not None:
        rows = rows.where(author_name() == F.lit(name))
    rows = rows.select(F.col("_id.$oid").alias("oid"), F.col("sha"), author_date().alias("date"), author_name().alias("person"))
    linked = with_neighbours(rows, ["person"], "date", "sha", prev_name="prev_date", next_name=None)
    minutes = F.floor((F.unix_micros("date") - F.unix_micros("prev_date")) / F.lit(60_000_000))
    return linked.select(
        "oid",
        "sha",
        "date",
        F.coalesce(F.datediff(F.to_date("date"), F.to_date("prev_date")), F.lit(0)).alias("days_diff"),
        F.coalesce(minutes, F.lit(0)).cast("bigint").alias("minutes_diff"),
    )


def author_comment_rank(commits: DataFrame) -> DataFrame:
    """Authors ranked 0, 1, 2... by summed comment count, most first.

    Ties are broken by the lower-cased name, then the name, so no rank is
    shared.  Numbering runs in parallel (see ``dense_positions``).
    """
    totals = (
        commits.select(author_name().alias("author"), F.col("commit.comment_count").alias("comment_count"))
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.coalesce(F.sum("comment_count"), F.lit(0)).cast("bigint").alias("comments"))
    )
    ranked = dense_positions(
        totals, [F.col("comments").desc(), F.lower("author").asc(), F.col("author").asc()], name="rank"
    )
    return ranked.select(F.col("rank").cast("bigint"), "author", "comments")


def most_changed_file(commits: DataFrame) -> DataFrame:
    """The path with the largest sum of changed lines; null names pool as ``unknown``."""
    files = file_entries(commits, ["filename", "changes"]).select(
        F.coalesce(F.col("filename"), F.lit("unknown")).alias("filename"), "changes"
    )
    totals = files.groupBy("filename").agg(F.sum("changes").alias("changes"))
    return totals.orderBy(F.col("changes").desc_nulls_last(), F.col("filename").asc()).limit(1)


def day_part(ts) -> F.Column:
    """``morning`` 5-11, ``afternoon`` 12-16, ``evening`` 17-20, else ``night`` (UTC hours)."""
    hour = F.hour(ts)
    return (
        F.when(hour.between(5, 11), "morning")
        .when(hour.between(12, 16), "afternoon")
        .when(hour.between(17, 20), "evening")
        .otherwise("night")
    )


def busiest_day_part(commits: DataFrame) -> DataFrame:
    """The part of day with most commits, by UTC committer hour."""
    counts = commits.select(day_part(committer_date()).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("part").asc()).limit(1)


def owner_authors(commits: DataFrame) -> DataFrame:
    """Distinct names that are both a repository owner and a commit author."""
    owners = commits.select(repo_owner(F.col("url")).alias("name")).where(F.col("name").isNotNull())
    authors = commits.select(author_name().alias("name")).where(F.col("name").isNotNull())
    return owners.intersect(authors)
