"""The persons behind commit authors: who they are, when they work and how long they stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.urls import repo_full_name
from churnlab.operators.activity import distinct_commits
from churnlab.operators.graph import connected_components
from churnlab.operators.sequences import with_nearest_event, with_neighbours
from churnlab.session import checkpointed


def author_email() -> Column:
    """The author's address without surrounding spaces, in lower case; null without ``@``."""
    email = F.lower(F.trim(F.col("commit.author.email")))
    return F.when(email.contains("@"), email)


def author_identities(commits: DataFrame) -> DataFrame:
    """One row per person: person (their smallest sha), n_commits, emails, accounts, names.

    Commits with the same address or the same account belong to one person, also
    through other commits.  Those with neither are left out; names link nobody.
    """
    rows = distinct_commits(commits, author_email().alias("email"), F.col("author.id").alias("account"), F.col("commit.author.name").alias("name"))
    # Commits shrink to one row per combination of marks before anything joins them.
    marks = rows.where("email is not null or account is not null").groupBy("email", "account", "name").agg(
        F.min("sha").alias("person"), F.count(F.lit(1)).alias("n")
    ).withColumns({"a": F.concat(F.lit("account "), F.col("account").cast("string")), "b": F.concat(F.lit("email "), F.col("email"))})
    linked = connected_components(marks.where("a is not null and b is not null").select("a", "b"))
    mark = F.coalesce("a", "b")
    return marks.withColumn("node", mark).join(linked, "node", "left").groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.min("person").alias("person"), F.sum("n").alias("n_commits"), F.sort_array(F.collect_set("email")).alias("emails"),
        F.sort_array(F.collect_set("account")).alias("accounts"), F.sort_array(F.collect_set("name")).alias("names"),
    ).drop("component")


def contributor_retention(commits: DataFrame) -> DataFrame:
    """Authors by month of first contribution who commit in each later month: cohort, months_later, n_active, n_authors.

    Months without an active author of the cohort have no row.
    """
    active = commits.select(author_email().alias("email"), F.trunc("commit.author.date", "month").alias("month")).where("email is not null and month is not null").distinct()
    # An author has at most one row per month here.
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("email")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = first.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("n_active"))
    return counts.withColumn("n_authors", F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("cohort")))


def author_sessions(commits: DataFrame, gap: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Each author's work sessions: email, started_at, ended_at, n_commits, n_repos, changes.

    A commit continues the session of the author's commit before it if it
    follows by at most ``gap``, in whatever repository.  Sessions run across
    midnight and last as long as they do; still no task holds more than a day of
    one author's commits, beside one row per day.
    """
    columns = (author_email().alias("email"), F.col("commit.author.date").alias("at"), repo_full_name(F.col("url")).alias("repo"), F.coalesce("stats.total", F.lit(0)).alias("changes"))
    rows = distinct_commits(commits, *columns).where("email is not null and at is not null")
    moments = checkpointed(with_neighbours(rows.select("email", "at").distinct(), ["email"], "at", "at", "before", None))
    opens = F.col("before").isNull() | (F.col("at") - F.col("before") > F.lit(gap))
    day = F.to_date("at").alias("day")
    starts = moments.where(opens).select("email", day, "at", F.col("at").alias("started_at"))
    others = moments.where(~opens).select("email", day, "at")
    within = with_nearest_event(others, starts, ["email"], "at", "day", "started_at").unionByName(starts).drop("day")
    return rows.join(within, ["email", "at"]).groupBy("email", "started_at").agg(
        F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("n_commits"), F.count_distinct("repo").alias("n_repos"), F.sum("changes").alias("changes")
    )


def repo_bus_factor(commits: DataFrame) -> DataFrame:
    """Per repository the fewest authors who made at least half of its changes: repo, n_authors, changes, bus_factor.

    Authors with equal changes are counted together first, so a repository has
    one row per different amount when they are ranked.
    """
    columns = (author_email().alias("email"), repo_full_name(F.col("url")).alias("repo"), F.coalesce("stats.total", F.lit(0)).alias("changes"))
    rows = distinct_commits(commits, *columns).where("email is not null and repo is not null")
    amounts = rows.groupBy("repo", "email").agg(F.sum("changes").alias("each")).groupBy("repo", "each").agg(F.count(F.lit(1)).alias("authors"))
    larger = Window.partitionBy("repo").orderBy(F.col("each").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value: F.coalesce(F.sum(value).over(larger), F.lit(0))
    total = F.sum(F.col("each") * F.col("authors")).over(Window.partitionBy("repo"))
    ranked = amounts.select("*", before(F.col("each") * F.col("authors")).alias("done"), before(F.col("authors")).alias("ahead"), total.alias("total"))
    missing = F.greatest(F.lit(0), F.ceil((F.col("total") / 2 - F.col("done")) / F.nullif("each", F.lit(0))))
    enough = F.when(missing <= F.col("authors"), F.col("ahead") + missing)
    return ranked.groupBy("repo").agg(
        F.sum("authors").alias("n_authors"), F.max("total").alias("changes"), F.coalesce(F.min(enough), F.lit(0)).cast("long").alias("bus_factor")
    )
