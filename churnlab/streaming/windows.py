"""Windowed stream jobs that report a window once it is complete.

A stream's clock is the latest event time seen so far; where several streams
feed a job, the slowest one counts.  A window closes when the clock reaches its
end, and its result is then written to the ledger of reports.  Rows that come
later are not dropped: their windows are reported again, and the newest report
of a window counts.

Below the work folder lie three tables (see ``changelog``): ``clock``,
``totals`` (sums per shortest span of time, so that long windows share them) and
``reports``.  Every micro-batch writes its own part of each, and a replayed
batch writes it anew, so each record counts once across restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlab.functions.files import strict_extension
from churnlab.functions.urls import repo_full_name
from churnlab.streaming import runner
from churnlab.streaming.changelog import Changelog
from churnlab.streaming.sources import commit_stream, geo_stream

DAY_LABEL = "dd-MM-yyyy"
MICROSECOND = dt.timedelta(microseconds=1)


class WindowJob(NamedTuple):
    """What a windowed job adds up and reports."""

    #: Columns of the totals: ``span`` (start of the shortest span), keys and the sums.
    totals: str
    sums: tuple[str, ...]
    #: A micro-batch and its number to totals.
    share: Callable[[DataFrame, int], DataFrame]
    #: Totals with their ``window_start`` to the rows reported, which keep it.
    report: Callable[[DataFrame], DataFrame]
    reported: str
    #: Windows of this length start every ``step``, the length of a span.
    length: dt.timedelta
    step: dt.timedelta
    #: Values of the column ``source`` that must all have moved on before a window closes.
    sources: tuple[str, ...] = ()

    def added_up(self, totals: DataFrame) -> DataFrame:
        """Totals with one row per span and key, in order of time so that a read skips other spans."""
        keys = [c for c in totals.columns if c not in self.sums]
        return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in self.sums]).select(*totals.columns).orderBy("span")

    def windows(self, totals: DataFrame) -> DataFrame:
        """Each total once per window that it falls into, with ``window_start`` and ``window_end``."""
        starts = F.sequence(F.col("span") - F.lit(self.length - self.step), F.col("span"), F.lit(self.step))
        return totals.withColumn("window_start", F.explode(starts)).withColumn("window_end", F.col("window_start") + F.lit(self.length))


def _newest(reports: DataFrame) -> DataFrame:
    """The last report of every window."""
    last = reports.groupBy("window_start").agg(F.max("revision").alias("revision"))
    return reports.join(last, ["window_start", "revision"], "left_semi")


def _at(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


class WindowTables:
    """The stored tables of one windowed job."""

    def __init__(self, spark: SparkSession, work: str, job: WindowJob) -> None:
        self.job = job
        latest = lambda rows: rows.groupBy("source").agg(F.max("latest").alias("latest"))
        self.clock = Changelog(spark, f"{work}/clock", "source string, latest timestamp", latest)
        self.totals = Changelog(spark, f"{work}/totals", job.totals, job.added_up)
        self.reports = Changelog(spark, f"{work}/reports", f"window_start timestamp, revision long, row struct<{job.reported}>", _newest)

    def reached(self, upto: int | None = None) -> int | None:
        """The clock in microseconds after a batch; none until every source has sent something."""
        rows = self.clock.read(upto).groupBy("source").agg(F.unix_micros(F.max("latest")).alias("latest")).collect()
        latest = {r.source: r.latest for r in rows if r.latest is not None}
        return min(latest.values()) if latest and latest.keys() >= set(self.job.sources) else None

    def settle(self, batch: DataFrame, number: int) -> None:
        """Add up a micro-batch, report the windows it closes and report again the closed ones it adds to."""
        source = F.col("source") if self.job.sources else F.lit("")
        self.clock.append(number, batch.groupBy(source.alias("source")).agg(F.max("ts").alias("latest")))
        fresh = self.totals.append(number, self.job.share(batch, number))
        before, now = self.reached(number - 1), self.reached(number)
        closing = F.lit(False) if now is None else F.col("window_end") <= _at(now)
        totals = self.totals.read(number)
        if before is not None:
            late = self.job.windows(fresh).where(F.col("window_end") <= _at(before)).select(F.unix_micros("window_start").alias("start"))
            starts = [r.start for r in late.distinct().collect()]  # at most one per window of the calendar
            oldest = min([before - self.job.length // MICROSECOND, *starts])
            totals = totals.where(F.col("span") >= _at(oldest))
            closing &= (F.col("window_end") > _at(before)) | F.unix_micros("window_start").isin(starts)
        due = self.job.windows(totals).where(closing)
        rows = self.job.report(due).select("window_start", F.struct(*self._columns()).alias("row"))
        every = due.select("window_start").distinct().join(rows, "window_start", "left")  # a window may have lost its rows
        self.reports.append(number, every.select("window_start", F.lit(number).cast("long").alias("revision"), "row"))

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.job.reported).names

    def current(self, complete_only: bool = False) -> DataFrame:
        """The newest report of every closed window, and open windows as they stand."""
        closed = _newest(self.reports.read()).where("row is not null").select("row.*")
        if complete_only:
            return closed
        now = self.reached()
        windows = self.job.windows(self.totals.read())
        still_open = windows if now is None else windows.where(F.col("window_end") > _at(now))
        return closed.unionByName(self.job.report(still_open).select(*self._columns()))


def run_windows(stream: DataFrame, work: str, job: WindowJob, complete_only: bool = False) -> DataFrame:
    """Drain ``stream``, which has the event time ``ts``, and return the job's current results."""
    tables = WindowTables(stream.sparkSession, work, job)
    writer = stream.writeStream.foreachBatch(tables.settle).option("checkpointLocation", f"{work}/checkpoint")
    runner.drain(writer.trigger(availableNow=True).start())
    return tables.current(complete_only)


# ------------------------------------------------------------------- the jobs

DAY, HALF_DAY, WEEK = dt.timedelta(days=1), dt.timedelta(hours=12), dt.timedelta(days=7)


def daily_counts(commits: DataFrame, number: int = 0) -> DataFrame:
    return commits.where("ts is not null").groupBy(F.date_trunc("day", "ts").alias("span")).agg(F.count(F.lit(1)).alias("n"))


def daily_report(totals: DataFrame) -> DataFrame:
    return totals.groupBy("window_start").agg(F.sum("n").alias("n")).withColumn("date", F.date_format("window_start", DAY_LABEL))


DAILY_COMMITS = WindowJob("span timestamp, n long", ("n",), daily_counts, daily_report, "date string, n long", DAY, DAY)


def stream_daily_commits(spark: SparkSession, path: str, work: str, complete_only: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Commits per UTC day; date as dd-MM-yyyy."""
    return run_windows(commit_stream(spark, path, files_per_batch), work, DAILY_COMMITS, complete_only)


def size_counts(commits: DataFrame, number: int = 0) -> DataFrame:
    """Small (total 0-20) and large commits per half day."""
    size = F.when(F.col("stats.total").between(0, 20), F.lit("small")).otherwise(F.lit("large"))
    half = F.window("ts", "12 hours")["start"]
    return commits.where("stats is not null and ts is not null").groupBy(half.alias("span"), size.alias("size")).agg(F.count(F.lit(1)).alias("n"))


def size_report(totals: DataFrame) -> DataFrame:
    return totals.groupBy("window_start", "size").agg(F.sum("n").alias("n"))


COMMIT_SIZES = WindowJob(
    "span timestamp, size string, n long", ("n",), size_counts, size_report, "window_start timestamp, size string, n long", 4 * HALF_DAY, HALF_DAY
)


def stream_commit_sizes(spark: SparkSession, path: str, work: str, complete_only: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Every 12 hours, small and large commits of 48 hours."""
    return run_windows(commit_stream(spark, path, files_per_batch), work, COMMIT_SIZES, complete_only)


def committer_totals(commits: DataFrame, number: int = 0) -> DataFrame:
    """Commits and changed lines per day, repository and committer; repo is empty for urls without OWNER/NAME."""
    return commits.where("stats is not null and ts is not null").groupBy(
        F.date_trunc("day", "ts").alias("span"), F.coalesce(repo_full_name(F.col("url")), F.lit("")).alias("repo"),
        F.col("commit.committer.name").alias("committer"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("stats.total").alias("total"))


def busy_repositories(more_than: int, max_committers: int) -> Callable[[DataFrame], DataFrame]:
    """Days of repositories with more than ``more_than`` commits by at most ``max_committers``."""

    def report(totals: DataFrame) -> DataFrame:
        each = totals.groupBy("window_start", "repo", "committer").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        days = each.groupBy("window_start", "repo").agg(
            F.sum("n").alias("n_commits"), F.count("committer").alias("n_committers"),
            F.sum("total").cast("bigint").alias("total_changes"), F.max(F.when(F.col("committer").isNotNull(), F.col("n"))).alias("most"),
        ).where((F.col("n_commits") > more_than) & (F.col("n_committers") <= max_committers))
        top = each.join(days.select("window_start", "repo", "most"), ["window_start", "repo"]).where("n = most and committer is not null")
        named = top.groupBy("window_start", "repo").agg(F.array_join(F.array_sort(F.collect_list("committer")), ",").alias("top_committer"))
        return days.join(named, ["window_start", "repo"], "left").withColumn("date", F.date_format("window_start", DAY_LABEL))

    return report


def stream_repo_daily_summary(
    spark: SparkSession, path: str, work: str, more_than: int = 20, max_committers: int = 2,
    complete_only: bool = False, files_per_batch: int | None = None,
) -> DataFrame:
    """Daily summary of repositories with more than ``more_than`` commits by at most ``max_committers``."""
    job = WindowJob(
        "span timestamp, repo string, committer string, n long, total long", ("n", "total"), committer_totals,
        busy_repositories(more_than, max_committers),
        "repo string, date string, n_commits long, n_committers long, total_changes long, top_committer string", DAY, DAY,
    )
    return run_windows(commit_stream(spark, path, files_per_batch), work, job, complete_only)


PLACED = "source string, sha string, ts timestamp, day date, value long, continent string, n long"


def extension_changes(commits: DataFrame, extension: str) -> DataFrame:
    """Per commit the changed lines in its files of an extension; other commits have none."""
    named = F.arrays_zip(F.col("files.filename").alias("filename"), F.col("files.changes").alias("changes"))
    value = F.aggregate(
        F.filter(named, lambda f: strict_extension(f["filename"]) == extension), F.lit(0).cast("bigint"),
        lambda total, f: total + F.coalesce(f["changes"], F.lit(0)),
    )
    return commits.select("sha", "ts", value.alias("value"))


def new_pairs(events: DataFrame, before: str, after: str) -> DataFrame:
    """Commits with the location events of their sha near their time: ts (the later of both), continent, value.

    ``events`` are PLACED rows with ``known``, true for those of earlier
    batches; pairs of two known rows were counted before and are left out.
    """
    commits = events.where("source = 'commits' and value > 0").select("sha", F.col("ts").alias("committed"), "value", F.col("n").alias("copies"), F.col("known").alias("old"))
    places = events.where("source = 'places'").select("sha", "ts", "continent", "n", "known")
    near = F.col("ts").between(F.col("committed") - F.expr(f"interval {before}"), F.col("committed") + F.expr(f"interval {after}"))
    pairs = commits.join(places, "sha").where(near & ~(F.col("old") & F.col("known")))
    return pairs.select(F.greatest("committed", "ts").alias("ts"), "continent", (F.col("value") * F.col("copies") * F.col("n")).alias("value"))


def stream_weekly_changes_by_continent(
    spark: SparkSession, commits_path: str, geo_path: str, work: str, extension: str = "java",
    before: str = "60 minutes", after: str = "30 minutes", complete_only: bool = False, files_per_batch: int | None = None,
) -> DataFrame:
    """Weekly changed lines of one extension per continent.

    A commit meets the location events of its sha from ``before`` to
    ``after`` its time (each a day at most), inclusive, whichever of the two
    arrived first.  The later time picks the week (7-day windows from the epoch).
    Rows of both streams are kept, and a batch reads back only the days near its own.
    """
    keys = ["source", "sha", "ts", "day", "value", "continent"]
    counted = lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n")).orderBy("day")
    stored = Changelog(spark, f"{work}/placed", PLACED, counted)

    def share(batch: DataFrame, number: int) -> DataFrame:
        rows = batch.where("ts is not null and (source = 'places' or value > 0)").withColumn("day", F.to_date("ts"))
        fresh = stored.append(number, rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        near = fresh.select(F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("day")).distinct()
        days = [r.day for r in near.collect()]  # at most one per calendar day
        known = stored.read(number - 1).where(F.col("day").isin(days))
        pairs = new_pairs(known.withColumn("known", F.lit(True)).unionByName(fresh.withColumn("known", F.lit(False))), before, after)
        return pairs.groupBy(F.window("ts", "7 days")["start"].alias("span"), "continent").agg(F.sum("value").alias("changes"))

    def report(totals: DataFrame) -> DataFrame:
        return totals.groupBy("window_start", "continent").agg(F.sum("changes").alias("changes"))

    commits = extension_changes(commit_stream(spark, commits_path, files_per_batch), extension).select(
        F.lit("commits").alias("source"), "sha", "ts", "value", F.lit(None).cast("string").alias("continent")
    )
    places = geo_stream(spark, geo_path, files_per_batch).select(
        F.lit("places").alias("source"), "sha", F.col("createdAt").alias("ts"), F.lit(None).cast("bigint").alias("value"), "continent"
    )
    job = WindowJob(
        "span timestamp, continent string, changes long", ("changes",), share, report,
        "window_start timestamp, continent string, changes long", WEEK, WEEK, ("commits", "places"),
    )
    return run_windows(commits.unionByName(places), work, job, complete_only)
