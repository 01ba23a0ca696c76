"""Hand-built inputs for the corner cases of the operators (rows are made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnlab.functions.files import email_domain, loose_extension, strict_extension
from churnlab.functions.ids import vertex_id
from churnlab.functions.urls import repo_full_name, repo_owner, repo_short_name
from churnlab.operators import activity, commits as ops, lists, games
from churnlab.operators.sequences import with_neighbours
from churnlab.streaming import patterns
from tests.builders import commit, commits_df


def test_extensions_and_domains(spark):
    names = ["Makefile", "js", ".js", "a.min.js", "a.js.", "A.JS", "notes.txt.", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(loose_extension(F.col("n")), strict_extension(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [
        ("Makefile", None), ("js", None), ("js", "js"), ("js", "js"), ("js", ""), ("JS", "JS"), ("txt", ""),
        (None, None),
    ]
    emails = ["a", "a@", "@b", "a@b@c", "x@y.z", None]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    assert [r[0] for r in df.select(email_domain(F.col("e"))).collect()] == [None, None, "b", "b", "y.z", None]


def test_vertex_id_and_urls(spark):
    df = spark.createDataFrame(
        [("CodeHost", "https://h/repos/o/n/commits/s"), ("é", "https://h/commits/s")], "name string, url string"
    )
    rows = df.select(vertex_id(F.col("name")), repo_owner(F.col("url")), repo_short_name(F.col("url")),
                     repo_full_name(F.col("url"))).collect()
    assert rows[0][0] == 5944984917920267266
    assert tuple(rows[0])[1:] == ("o", "n", "o/n")
    assert tuple(rows[1])[1:] == (None, None, None)


def test_neighbours_cross_day_buckets(spark):
    rows = [("p", f"2020-01-0{d} 23:5{m}:00", f"s{d}{m}") for d in range(1, 4) for m in range(2)]
    rows += [("q", "2020-01-01 00:00:00", "q1")]
    df = spark.createDataFrame(rows, "k string, t string, s string").withColumn("t", F.to_timestamp("t"))
    got = with_neighbours(df, ["k"], "t", "s").orderBy("k", "t").collect()
    ts = [r.t for r in got if r.k == "p"]
    prevs = [r.prev for r in got if r.k == "p"]
    nexts = [r.next for r in got if r.k == "p"]
    assert prevs == [None] + ts[:-1]
    assert nexts == ts[1:] + [None]
    assert [(r.prev, r.next) for r in got if r.k == "q"] == [(None, None)]


def test_gaps_and_timeline(spark):
    rows = [
        commit("a", "2020-01-01T23:59:00", author="Ann", committer="Ann"),
        commit("b", "2020-01-02T00:01:00", author="Ann", committer="ann"),
        commit("c", "2020-01-02T00:05:30", author="Ann", committer="ANN"),
        commit("d", "2020-01-02T00:05:30", author="ann", committer=None),
    ]
    df = commits_df(spark, rows)
    gaps = {r.sha: (r.days_diff, r.minutes_diff) for r in ops.commit_gaps(df).collect()}
    assert gaps == {"a": (0, 0), "b": (1, 2), "c": (0, 4), "d": (0, 0)}
    timeline = {r.sha: (r.prev_date, r.next_date) for r in ops.commit_timeline(df, "aNN").collect()}
    assert set(timeline) == {"a", "b", "c"}
    assert timeline["a"][0] is None and timeline["c"][1] is None


def test_rank_is_dense_and_ordered(spark):
    rows = [commit(f"s{i}", "2020-01-01T00:00:00", author=name) for i, name in enumerate(["b", "B", "a", "c", "a"])]
    df = commits_df(spark, rows)
    got = [tuple(r) for r in ops.author_comment_rank(df).orderBy("rank").collect()]
    assert got == [(0, "a", 0), (1, "B", 0), (2, "b", 0), (3, "c", 0)]


def _pattern_rows():
    day = "2020-03-0{}T{}"
    return [
        # add, add, remove -> 2
        commit("1", day.format(1, "01:00:00"), files=[("f1", "added", 1, 0)]),
        commit("2", day.format(1, "02:00:00"), files=[("f1", "added", 1, 0)]),
        commit("3", day.format(1, "03:00:00"), files=[("f1", "removed", 0, 1)]),
        # add, remove, remove -> 1
        commit("4", day.format(2, "01:00:00"), files=[("f2", "added", 1, 0)]),
        commit("5", day.format(2, "02:00:00"), files=[("f2", "removed", 0, 1)]),
        commit("6", day.format(2, "03:00:00"), files=[("f2", "removed", 0, 1)]),
        # add, modify, remove -> 1 (across midnight)
        commit("7", day.format(3, "23:00:00"), files=[("f3", "added", 1, 0)]),
        commit("8", day.format(4, "01:00:00"), files=[("f3", "modified", 1, 0)]),
        commit("9", day.format(4, "02:00:00"), files=[("f3", "removed", 0, 1)]),
        # remove, add -> 0
        commit("10", day.format(5, "01:00:00"), files=[("f4", "removed", 0, 1)]),
        commit("11", day.format(5, "02:00:00"), files=[("f4", "added", 1, 0)]),
        # exactly 24 hours -> 0; one second less -> 1
        commit("12", day.format(6, "01:00:00"), files=[("f5", "added", 1, 0)]),
        commit("13", day.format(7, "01:00:00"), files=[("f5", "removed", 0, 1)]),
        commit("14", day.format(6, "01:00:01"), files=[("f6", "added", 1, 0)]),
        commit("15", day.format(7, "01:00:00"), files=[("f6", "removed", 0, 1)]),
        # same commit: added then removed later in the file list -> 1; other repo does not mix
        commit("16", day.format(8, "01:00:00"), files=[("f7", "added", 1, 0), ("f7", "removed", 0, 1)]),
        commit("17", day.format(8, "02:00:00"), repo="other/app", files=[("f1", "removed", 0, 1)]),
        # unnamed file and a url without a repository are ignored
        commit("18", day.format(8, "03:00:00"), files=[(None, "added", 1, 0)]),
        commit("19", day.format(8, "04:00:00"), url="https://api.example.test/commits/19",
               files=[("f8", "added", 1, 0)]),
        commit("20", day.format(8, "05:00:00"), url="https://api.example.test/commits/20",
               files=[("f8", "removed", 0, 1)]),
    ]


EXPECTED_PATTERN = sorted(
    [("own/app", "f1")] * 2 + [("own/app", "f2"), ("own/app", "f3"), ("own/app", "f6"), ("own/app", "f7")]
)


def test_added_then_removed_batch(spark):
    df = commits_df(spark, _pattern_rows()).withColumn("ts", F.col("commit.committer.date")).withColumn(
        "row_pos", F.struct(F.lit("t").alias("file"), F.monotonically_increasing_id().alias("index"))
    )
    got = sorted(tuple(r) for r in patterns.added_then_removed(df).collect())
    assert got == EXPECTED_PATTERN


def test_added_then_removed_stream_with_restart(spark, scratch):
    rows = _pattern_rows()
    source = os.path.join(scratch, "arrivals")
    # Two arrival files, processed in two runs of the same checkpointed query;
    # the split falls between an addition and its removal.
    commits_df(spark, rows[:2]).coalesce(1).write.parquet(os.path.join(scratch, "p1"))
    commits_df(spark, rows[2:]).coalesce(1).write.parquet(os.path.join(scratch, "p2"))
    os.makedirs(source)
    work = os.path.join(scratch, "work")
    results = None
    for part in ("p1", "p2"):
        for name in os.listdir(os.path.join(scratch, part)):
            if name.endswith(".parquet"):
                os.replace(os.path.join(scratch, part, name), os.path.join(source, f"{part}-{name}"))
        results = patterns.stream_added_then_removed(spark, source, work, files_per_batch=1)
    assert sorted(tuple(r) for r in results.collect()) == EXPECTED_PATTERN


def test_daily_health_merge_on_rerun(spark, scratch):
    first = [commit("a", "2020-01-01T10:00:00", files=[("x", "added", 3, 1)]),
             commit("b", "2020-01-02T10:00:00", message="Revert b", stats=False)]
    grown = first + [commit("c", "2020-01-02T11:00:00", email="Dev@Example.test", files=[("y", "added", 2, 0)]),
                     commit("c", "2020-01-02T11:00:00", email="Dev@Example.test", files=[("y", "added", 2, 0)])]
    table = os.path.join(scratch, "health")
    activity.merge_repo_daily_health(commits_df(spark, first), table)
    merged = activity.merge_repo_daily_health(commits_df(spark, grown), table)
    got = sorted(tuple(r) for r in merged.collect())
    import datetime as dt

    assert got == [
        ("own/app", dt.date(2020, 1, 1), 1, 1, 3, 1, 0, 0),
        ("own/app", dt.date(2020, 1, 2), 2, 1, 2, 0, 1, 1),
    ]


def test_list_operators(spark):
    rows = [(7, p, v) for p, v in enumerate([12, 5, 30, None, 8, 17, 40, 22])] + [(8, 0, -4), (8, 1, -4)] + [(9, 0, None)]
    df = spark.createDataFrame(rows, "list_id long, pos long, value long")
    kept = lists.every_other_match(df.where("list_id = 7"), F.col("value") > 10).orderBy("pos").collect()
    assert [r.value for r in kept] == [12, 17, 22]
    assert {r.list_id: r.second for r in lists.second_largest(df).collect()} == {7: 30, 8: None, 9: None}
    ranges = spark.createDataFrame([(4, -1, 1), (5, 9, 8), (6, 3, None), (7, 0, 0)], "range_id long, lo long, hi long")
    assert sorted((r.range_id, r.n) for r in lists.range_expand(ranges).collect()) == [(4, -1), (4, 0), (4, 1), (7, 0)]


def test_passing_needs_exactly_three_passed_exams(spark):
    # Made-up exam rows.
    results = spark.createDataFrame(
        [("Ines", "optics", 8), ("Ines", "logic", 6), ("Ines", "botany", 10),
         ("Omar", "optics", 10), ("Omar", "logic", 10),
         ("Runa", "optics", 6), ("Runa", "logic", 2), ("Runa", "botany", 8),
         ("Teo", "optics", 7), ("Teo", "logic", 7), ("Teo", "botany", 7), ("Teo", "rhetoric", 7)],
        "student string, course string, grade int",
    )
    members = spark.createDataFrame([("Ines",), ("Omar",), ("Runa",), ("Teo",)], "student string")
    assert [(r.student, r.avg_grade) for r in games.passing_students_avg(results, members).collect()] == [("Ines", 8.0)]


def test_merging_one_repository_keeps_the_others(spark, scratch):
    table = os.path.join(scratch, "health")
    both = [commit("a", "2020-01-01T10:00:00"), commit("b", "2020-01-01T11:00:00", repo="other/app")]
    before = activity.merge_repo_daily_health(commits_df(spark, both), table).where("repo = 'other/app'").collect()
    again = [commit("a", "2020-01-01T10:00:00"), commit("c", "2020-01-01T12:00:00")]
    merged = {r.repo: r for r in activity.merge_repo_daily_health(commits_df(spark, again), table).collect()}
    assert merged["own/app"].n_commits == 2
    assert [merged["other/app"]] == before


def test_small_groups_are_counted_within_bounds(spark):
    rows = spark.range(160_000).select(
        F.concat(F.lit("https://api.example.test/repos/o/r"), F.floor(F.col("id") / 8), F.lit("/commits/x")).alias("url"),
        F.struct(
            F.struct(F.concat("id", F.lit("@example.test")).alias("email")).alias("author"),
            F.struct(F.lit("2020-01-01").cast("timestamp").alias("date")).alias("committer"),
        ).alias("commit"),
    )
    low, high = activity.approx_daily_repo_authors(rows).agg(F.min("authors_est"), F.max("authors_est")).first()
    assert 7.6 <= low and high <= 8.4
