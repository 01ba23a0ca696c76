"""Windows that close, late rows, pending additions and merged tables, with stops in between."""

from __future__ import annotations

import collections
import datetime as dt
import functools
import random

import pytest
from pyspark.sql import functions as F

from churnlab import schemas
from churnlab.streaming import windows
from tests.builders import commit, commits_df


def arrive(table, folder: str, part: int, parts: int) -> None:
    """Add one part of a stored table, by stored order, to the folder that a stream reads."""
    rows = table.withColumn("row", F.col("_metadata.row_index"))
    size = table.count() // parts + 1
    rows.where(f"row >= {part * size} and row < {(part + 1) * size}").orderBy("row").drop("row").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


def test_each_window_is_reported_at_closing_and_again_when_late_rows_come(spark, scratch):
    arrivals = [["01-01", "01-01", "01-02"], ["01-03", "01-02"], ["01-03"], ["01-02", "01-06"], ["01-01"]]
    want, seen, clock = [], collections.Counter(), None
    for number, days in enumerate(arrivals):
        rows = [commit(f"{number}-{i}", f"2020-{day}T05:00:00") for i, day in enumerate(days)]
        commits_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        windows.stream_daily_commits(spark, f"{scratch}/in", f"{scratch}/job")
        seen.update(days)
        before, clock = clock, max([*days, clock or ""])
        want += [(number, day, seen[day]) for day in seen if day < clock and (before is None or day >= before or day in days)]
    log = windows.WindowTables(spark, f"{scratch}/job", windows.DAILY_COMMITS).reports.read()
    got = [(r.revision, r.window_start.strftime("%m-%d"), r.row.n) for r in log.collect()]
    assert sorted(got) == sorted(want)
    assert (0, "01-01", 2) in got and (4, "01-01", 3) in got and not any(day == "01-06" for _, day, _ in got)
    complete = windows.stream_daily_commits(spark, f"{scratch}/in", f"{scratch}/job", complete_only=True)
    assert sorted(map(tuple, complete.collect())) == [("01-01-2020", 3), ("02-01-2020", 3), ("03-01-2020", 2)]


def test_overlapping_windows_close_one_after_another(spark, scratch):
    for number, when in enumerate(("2020-01-03T01:00:00", "2020-01-04T13:00:00", "2020-01-05T00:00:00")):
        commits_df(spark, [commit(str(number), when)]).write.mode("append").parquet(f"{scratch}/in")
        closed = windows.stream_commit_sizes(spark, f"{scratch}/in", f"{scratch}/job", complete_only=True)
        got = sorted((r.window_start.strftime("%d %H"), r.n) for r in closed.collect())
        assert got == [[], [("01 12", 1), ("02 00", 1), ("02 12", 1)], [("01 12", 1), ("02 00", 1), ("02 12", 1), ("03 00", 2)]][number]


def test_a_day_that_late_rows_disqualify_leaves_the_summary(spark, scratch):
    days = [[("2020-01-01", "ann")] * 3 + [("2020-01-02", "ann")], [("2020-01-01", "bob"), ("2020-01-01", "eve")]]
    for number, rows in enumerate(days):
        made = [commit(f"{number}-{i}", f"{day}T05:00:00", committer=name) for i, (day, name) in enumerate(rows)]
        commits_df(spark, made).write.mode("append").parquet(f"{scratch}/in")
        got = windows.stream_repo_daily_summary(spark, f"{scratch}/in", f"{scratch}/job", more_than=2)
        assert [(r.date, r.top_committer) for r in got.collect()] == [[("01-01-2020", "ann")], []][number]


def test_no_week_closes_while_one_stream_lags(spark, scratch):
    def places(rows):
        stamped = [(sha, dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc), "Asia") for sha, when in rows]
        spark.createDataFrame(stamped, schemas.GEO).write.mode("append").parquet(f"{scratch}/geo")

    def run():
        got = windows.stream_weekly_changes_by_continent(spark, f"{scratch}/in", f"{scratch}/geo", f"{scratch}/job", complete_only=True)
        return [(r.window_start.strftime("%m-%d"), r.changes) for r in got.collect()]

    java = [("a.java", "added", 4, 1)]
    made = [commit("a", "2020-01-03T10:00:00", files=java), commit("b", "2020-02-20T10:00:00", files=java)]
    commits_df(spark, made).write.parquet(f"{scratch}/in")
    places([])
    assert run() == []
    places([("a", "2020-01-03T10:20:00")])
    assert run() == []
    places([("x", "2020-01-09T00:00:00")])
    assert run() == [("01-02", 5)]
    places([("a", "2020-01-03T10:30:00"), ("a", "2020-01-03T10:30:01")])  # the second is out of reach
    assert run() == [("01-02", 10)]
