"""Files added and later removed in the same repository within one day.

Events are file entries with status ``added`` or ``removed`` (and a file
name) in commits whose url names a repository.  They are ordered by
(committer date, arrival position of the record, position in its file
list).  Each ``added`` event is matched with the first later ``removed``
event of the same (repo, filename) and yields a row when that removal is
less than 24 hours later.  Because later removals are never earlier than
the first one, an addition yields a row exactly when *some* later removal
of the same file lies within 24 hours, which makes the test local in time.

Events are bucketed by UTC day and each removal is also copied
into the previous day's bucket, so a bucket holds everything its additions
can match; a running minimum over the bucket, newest first, gives each
addition its next removal.  No task ever holds more than two days of one
file's events, however busy the file.

As a stream, additions stay pending for one day: the table ``pending`` holds the
events of the last day before the newest one.  Older events move to ``past``, of
which a batch reads only the days around its own late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.files import file_entries
from churnlab.functions.urls import COMMIT_URL_PATTERN, repo_full_name
from churnlab.streaming import runner
from churnlab.streaming.changelog import Changelog
from churnlab.streaming.sources import commit_stream

DAY_US = 86_400_000_000
EVENTS = "repo string, filename string, ts timestamp, ts_us long, file string, row long, fpos long, is_add boolean"


def file_events(commits: DataFrame) -> DataFrame:
    """(repo, filename, ts, ts_us, file, row, fpos, is_add) per added or removed file entry.

    ``commits`` must carry ``ts`` and ``row_pos`` (see ``sources``).
    """
    rows = commits.where(F.col("url").rlike(COMMIT_URL_PATTERN)).select(
        repo_full_name(F.col("url")).alias("repo"),
        F.col("ts"),
        F.unix_micros("ts").alias("ts_us"),
        F.col("row_pos.file").alias("file"),
        F.col("row_pos.index").alias("row"),
        F.col("files"),
    )
    entries = file_entries(rows, ["filename", "status"], ["repo", "ts", "ts_us", "file", "row"], position="fpos")
    return entries.where(
        F.col("filename").isNotNull() & F.col("status").isin("added", "removed") & F.col("ts_us").isNotNull()
    ).select(
        "repo",
        "filename",
        "ts",
        "ts_us",
        "file",
        "row",
        F.col("fpos").cast("bigint").alias("fpos"),
        (F.col("status") == "added").alias("is_add"),
    )


def added_then_removed(commits: DataFrame, window_us: int = DAY_US) -> DataFrame:
    """One (repo, filename) row per addition removed within ``window_us``."""
    return matched(file_events(commits), window_us)


def matched(events: DataFrame, window_us: int = DAY_US) -> DataFrame:
    """``added_then_removed`` for rows of ``file_events``."""
    return newly_matched(events.withColumn("known", F.lit(False)), window_us)


def newly_matched(events: DataFrame, window_us: int = DAY_US) -> DataFrame:
    """Additions that the rows not yet ``known`` match, or that are new themselves; known ones matched by known removals are left out."""
    events = events.withColumn("bucket", F.floor(F.col("ts_us") / F.lit(window_us)))
    removals = events.where(~F.col("is_add"))
    spread = events.unionByName(removals.withColumn("bucket", F.col("bucket") - 1))
    newest_first = Window.partitionBy("repo", "filename", "bucket").orderBy(
        F.col("ts_us").desc(), F.col("file").desc(), F.col("row").desc(), F.col("fpos").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)

    def soon(removal: F.Column) -> F.Column:
        following = F.min(F.when(removal, F.col("ts_us"))).over(newest_first)
        return F.coalesce(following - F.col("ts_us") < window_us, F.lit(False))

    marked = spread.withColumn("now", soon(~F.col("is_add"))).withColumn("earlier", soon(~F.col("is_add") & F.col("known")))
    return marked.where(F.col("is_add") & F.col("now") & ~(F.col("known") & F.col("earlier"))).select("repo", "filename")


def stream_added_then_removed(spark: SparkSession, path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Files added and removed again within a day, however late either of the two arrives."""
    pending = Changelog(spark, f"{work}/pending", EVENTS)
    past = Changelog(spark, f"{work}/past", f"{EVENTS}, day date", lambda rows: rows.orderBy("day"))
    found = Changelog(spark, f"{work}/found", "repo string, filename string", lambda rows: rows)

    def settle(batch: DataFrame, number: int) -> None:
        fresh = file_events(batch).persist()
        try:
            match(fresh, number)
        finally:
            fresh.unpersist()

    def match(fresh: DataFrame, number: int) -> None:
        waiting = pending.read(number - 1)
        newest = lambda rows: rows.agg(F.max("ts_us")).first()[0]
        clock, latest = newest(waiting), newest(fresh)
        if latest is None:
            return
        around = F.explode(F.sequence(F.date_sub(F.to_date("ts"), 1), F.date_add(F.to_date("ts"), 1)))
        late = [] if clock is None else fresh.where(F.col("ts_us") < clock).select(around.alias("day")).distinct().collect()
        expired = past.read(number - 1).where(F.col("day").isin([r.day for r in late])).drop("day")  # a day each at most
        known = waiting.unionByName(expired).withColumn("known", F.lit(True))
        found.append(number, newly_matched(known.unionByName(fresh.withColumn("known", F.lit(False)))))
        both, still = waiting.unionByName(fresh), F.col("ts_us") >= max(latest, clock or latest) - DAY_US
        past.append(number, both.where(~still).withColumn("day", F.to_date("ts")))
        pending.replace(number, both.where(still))

    writer = commit_stream(spark, path, files_per_batch).writeStream.foreachBatch(settle)
    runner.drain(writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    return found.read()
