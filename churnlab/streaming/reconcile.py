"""Daily repository totals that stay exact when commit records arrive late.

A day closes, for all repositories, with the first record whose commit time is
``delay`` or more past the day's end.  Its totals are reported then.  Records of
the day that come later go to a quarantine table, and the totals are restated
from there.

Records count in stored order: files by name, then rows as they lie.  Files
must arrive in that order; how many make up a micro-batch does not matter.
The tables below the work folder are merged from time to time (see
``changelog``), so a batch reads about one row per day and repository.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.urls import repo_full_name
from churnlab.streaming import runner
from churnlab.streaming.changelog import Changelog


def _first_reached(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.min("row_pos").alias("row_pos"))


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("repo", "day").agg(F.sum("n").alias("n"), F.sum("changes").alias("changes"))


class Tables:
    """What the job stores: when each day was first reached, totals on time, late records, and totals as reported at closing."""

    def __init__(self, spark: SparkSession, work: str) -> None:
        totals = "repo string, day date, n bigint, changes bigint"
        late = "sha string, repo string, day date, ts timestamp, changes bigint, row_pos struct<file: string, index: bigint>"
        self.reached = Changelog(spark, f"{work}/reached", "day date, row_pos struct<file: string, index: bigint>", _first_reached)
        self.on_time = Changelog(spark, f"{work}/on_time", totals, _added_up)
        self.quarantine = Changelog(spark, f"{work}/quarantine", late, lambda rows: rows)
        self.reported = Changelog(spark, f"{work}/reported", totals, lambda rows: rows)


def closings(reached: DataFrame) -> DataFrame:
    """Each closed day with the place of the record that closed it.

    ``reached`` has the days that record times less the delay have reached, and
    where each was first reached.  It has at most one row per calendar day, so
    one task can order it.
    """
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    spans = _first_reached(reached).select("day", F.min("row_pos").over(later).alias("closed_at"), F.min("day").over(later).alias("next")).where("next is not null")
    return spans.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "closed_at")


def run_reconciliation(commits: DataFrame, work: str, delay: str = "0 seconds") -> DataFrame:
    """Drain the commit stream and return the restated totals.

    Columns: repo (empty for urls without one), day, n_at_close, n_late,
    n_commits, changes_at_close, changes.  Records without a commit time are
    left out, repeated ones count each time.
    """

    tables = Tables(commits.sparkSession, work)

    def settle(batch: DataFrame, number: int) -> None:
        rows = batch.where("ts is not null").select(
            "sha", F.coalesce(repo_full_name(F.col("url")), F.lit("")).alias("repo"), F.to_date("ts").alias("day"), "ts",
            F.coalesce("stats.total", F.lit(0)).cast("bigint").alias("changes"), "row_pos",
        ).persist()
        try:
            reached = F.to_date(F.col("ts") - F.expr(f"interval {delay}"))
            tables.reached.append(number, _first_reached(rows.select(reached.alias("day"), "row_pos")))
            closed = closings(tables.reached.read(number))
            placed = rows.join(closed, "day", "left").withColumn("late", F.coalesce(F.col("row_pos") > F.col("closed_at"), F.lit(False)))
            tables.on_time.append(number, placed.where("not late").groupBy("repo", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("changes").alias("changes")))
            tables.quarantine.append(number, placed.where("late").select("sha", "repo", "day", "ts", "changes", "row_pos"))
            newly = closed.join(closings(tables.reached.read(number - 1)), "day", "left_anti")
            tables.reported.append(number, _added_up(tables.on_time.read(number).join(newly, "day", "left_semi")))
        finally:
            rows.unpersist()

    writer = commits.writeStream.foreachBatch(settle).option("checkpointLocation", f"{work}/checkpoint")
    runner.drain(writer.trigger(availableNow=True).start())
    return restated(tables)


def restated(tables: Tables) -> DataFrame:
    """Totals of all days so far, open ones included."""
    zero = F.lit(0).cast("bigint")
    on_time = tables.on_time.read().select("repo", "day", "n", zero.alias("late"), "changes", zero.alias("late_changes"))
    late = tables.quarantine.read().select("repo", "day", zero, F.lit(1).cast("bigint"), zero, "changes")
    return on_time.union(late).groupBy("repo", "day").agg(
        F.sum("n").alias("n_at_close"), F.sum("late").alias("n_late"), F.sum(F.col("n") + F.col("late")).alias("n_commits"),
        F.sum("changes").alias("changes_at_close"), F.sum(F.col("changes") + F.col("late_changes")).alias("changes"),
    )
