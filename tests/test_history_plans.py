"""Commit history jobs: DuckDB statements, plain-Python versions and made-up corner cases."""

from __future__ import annotations

import bisect
import collections
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from churnlab.operators import accounts, ancestry, cores, history, links, people
from churnlab.plans import history as plans
from churnlab.session import stored
from tests.builders import commit, commits_df
from tests.compare import assert_same_rows, duck, norm, rows_of_duck, rows_of_spark

CASES = [
    (plans.commit_warehouse, plans.COMMIT_WAREHOUSE_SQL),
    (plans.reverted_commits, plans.REVERTED_COMMITS_SQL),
    (plans.file_coupling, plans.FILE_COUPLING_SQL),
    (plans.contributor_retention, plans.CONTRIBUTOR_RETENTION_SQL),
    (plans.author_sessions, plans.AUTHOR_SESSIONS_SQL),
    (plans.repo_bus_factor, plans.REPO_BUS_FACTOR_SQL),
    (plans.contributor_history, plans.CONTRIBUTOR_HISTORY_SQL),
]
URL = re.compile(r"https://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+")


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables, job, sql):
    want = rows_of_duck(duck(tables), sql)
    assert want
    assert_same_rows(rows_of_spark(job(spark, tables)), want)


def _commits(tables):
    """(sha, url, commit, author, files, stats) in stored order."""
    return duck(tables).execute("SELECT sha, url, commit, author, files, stats FROM commits").fetchall()


def _repo(url):
    match = URL.fullmatch(url)
    return match and match[1]


def test_identities_match_union_find(spark, tables):
    parent: dict = {}

    def find(mark):
        parent.setdefault(mark, mark)
        while parent[mark] != mark:
            mark = parent[mark]
        return mark

    marked = {}
    for sha, _, c, account, _, _ in _commits(tables):
        email = ((c["author"] or {}).get("email") or "").strip(" ").lower()
        marks = [email] if "@" in email else []
        marks += [account["id"]] if account and account["id"] is not None else []
        if marks:
            marked[sha] = (marks, (c["author"] or {}).get("name"))
            parent[find(marks[0])] = find(marks[-1])
    persons = collections.defaultdict(list)
    for sha, (marks, name) in marked.items():
        persons[find(marks[0])].append((sha, marks, name))
    want = []
    for rows in persons.values():
        marks = {m for _, ms, _ in rows for m in ms}
        want.append((
            min(r[0] for r in rows), len(rows), tuple(sorted(m for m in marks if isinstance(m, str))),
            tuple(sorted(m for m in marks if isinstance(m, int))), tuple(sorted({r[2] for r in rows if r[2] is not None})),
        ))
    assert_same_rows(rows_of_spark(plans.author_identities(spark, tables)), want)


def test_renames_match_a_walk(spark, tables):
    placed = {sha: (_repo(url), c["committer"]["date"], files) for sha, url, c, _, files, _ in _commits(tables)
              if _repo(url) and c["committer"] and c["committer"]["date"]}
    moves = collections.defaultdict(dict)
    for sha, new, old in duck(tables).execute("SELECT sha, filename, previous_filename FROM file_renames").fetchall():
        if sha in placed and new is not None and old is not None and new != old:
            repo, at, _ = placed[sha]
            known = moves[repo, old]
            known[at, sha] = min(new, known.get((at, sha), new))
    ordered = {key: sorted(known.items()) for key, known in moves.items()}
    totals = collections.defaultdict(lambda: [set(), 0, 0, 0, set()])
    for sha, (repo, at, files) in placed.items():
        for entry in files:
            path, moment = entry["filename"], (at, sha)
            if path is None:
                continue
            while True:
                known = ordered.get((repo, path), [])
                place = bisect.bisect_right([m for m, _ in known], moment)
                if place == len(known):
                    break
                moment, path = known[place]
            total = totals[repo, path]
            total[0].add(sha)
            for i, field in enumerate(("additions", "deletions", "changes"), 1):
                total[i] += entry[field] or 0
            total[4] |= {entry["filename"]} - {path}
    want = [(*key, len(t[0]), *t[1:4], tuple(sorted(t[4]))) for key, t in totals.items()]
    assert any(row[-1] for row in want)
    assert_same_rows(rows_of_spark(plans.commit_file_renames(spark, tables)), want)


def test_files_follow_renames_there_and_back(spark):
    rows = [
        commit("1", "2020-01-01", files=[("a", "added", 1, 0)]),
        commit("2", "2020-01-02", files=[("b", "renamed", 2, 0)]),
        commit("3", "2020-01-02", files=[("a", "renamed", 4, 0)]),
        commit("4", "2020-03-01", files=[("b", "added", 8, 0)]),
    ]
    renames = spark.createDataFrame([("2", "b", "a"), ("3", "a", "b"), ("3", "a", "b"), ("9", "x", "a"), ("4", None, "a")], "sha string, filename string, previous_filename string")
    got = rows_of_spark(history.commit_file_renames(commits_df(spark, rows), renames))
    assert_same_rows(got, [("own/app", "a", 3, 7, 0, 7, ("b",)), ("own/app", "b", 1, 8, 0, 8, ())])


def test_reverts_by_name_and_by_subject(spark):
    named = "f" * 40
    rows = [
        commit(named, "2020-01-01T00:00:00", message="one"),
        commit("b", "2020-01-02T00:00:00", message="two\nmore"),
        commit("a", "2020-01-02T00:00:00", message="two"),
        commit("r1", "2020-01-03T00:00:01", message=f'Revert "two"\n\nThis reverts commit {named}.'),
        commit("r2", "2020-01-03T00:00:02", message='Revert "two"\n\nThis reverts commit 123.'),
        commit("r3", "2020-01-04T00:00:00", message='Revert "Revert "two""'),
        commit("r4", "2020-01-04T00:00:00", message='Revert "two'),
        commit("r5", "2020-01-04T00:00:00", message='Revert "two"', url="elsewhere"),
    ]
    got = rows_of_spark(history.reverted_commits(commits_df(spark, rows)))
    assert_same_rows(got, [
        ("r1", "own/app", named, 172801), ("r2", "own/app", "a", 86402), ("r3", "own/app", "r2", 86398),
        ("r4", "own/app", None, None), ("r5", None, None, None),
    ])


def peeled(edges: set) -> dict:
    """Core numbers by taking away the vertex with fewest neighbours again and again."""
    near = collections.defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    core, result = 0, {}
    while near:
        node = min(near, key=lambda v: len(near[v]))
        core = max(core, len(near[node]))
        result[node] = core
        for other in near.pop(node):
            near[other].discard(node)
    return result


def test_core_numbers_match_peeling(spark, tables):
    pick = random.Random(3)
    edges = {tuple(sorted((pick.randrange(12), pick.randrange(12)))) for _ in range(40)} | {(0, k) for k in range(20, 60)}
    edges |= {(a, b) for a in range(70, 76) for b in range(a + 1, 76)} | {(k, k + 1) for k in range(60, 70)}
    edges = {(a, b) for a, b in edges if a != b}
    got = cores.core_numbers(spark.createDataFrame(list(edges), "a long, b long")).collect()
    assert {r.node: r.core for r in got} == peeled(edges)

    named = [((c["committer"] or {}).get("name"), _repo(url)) for _, url, c, *_ in _commits(tables)]
    want = peeled({(("developer", name), ("repository", repo)) for name, repo in named if name is not None and repo})
    alone = {("developer", n) for n, _ in named if n is not None} | {("repository", r) for _, r in named if r}
    got = {(r.kind, r.name): r.core for r in plans.dev_repo_core_numbers(spark, tables).collect()}
    assert got == {v: want.get(v, 0) for v in alone}


def test_picked_changes_are_found_under_other_shas(spark):
    def change(sha, when, *patches):
        made = commit(sha, when, files=[(name, "modified", 1, 0) for name, _ in patches])
        for entry, (_, patch) in zip(made["files"], patches):
            entry["patch"] = patch
        return made

    rows = [
        change("b", "2020-01-01T00:00:00", ("x", "@@ -1 +1 @@\n+one"), ("y", "@@ -4 +4 @@ f\n-two")),
        change("a", "2020-01-03T00:00:01", ("y", "@@ -9 +9 @@\n-two"), ("x", "@@ -2 +2 @@\n+one")),
        change("a", "2020-01-03T00:00:01", ("y", "@@ -9 +9 @@\n-two"), ("x", "@@ -2 +2 @@\n+one")),
        change("c", "2020-01-04T00:00:00", ("x", "@@ -1 +1 @@\n+one")),
        change("d", "2020-01-04T00:00:00", ("x", "@@ -1 +1 @@\n+one"), ("x", "@@ -1 +1 @@\n+one")),
        change("e", "2020-01-05T00:00:00", ("x", None)), change("f", "2020-01-05T00:00:00", ("x", None)),
        change("g", "2020-01-05T00:00:00"), change("h", "2020-01-05T00:00:00"),
        change("i", "2020-01-06T00:00:00", ("z", "@@ -1 +1 @@\n+one")), change("j", "2020-01-06T00:00:00", ("z", "+one")),
    ]
    got = rows_of_spark(history.repeated_changes(commits_df(spark, rows)))
    assert_same_rows(got, [("a", "b", 172801), ("j", "i", 0)])


def test_empty_commits(spark):
    none = commits_df(spark, [])
    renames = spark.createDataFrame([], "sha string, filename string, previous_filename string")
    for result in (
        history.reverted_commits(none), history.file_coupling(none), history.commit_file_renames(none, renames),
        people.author_identities(none), people.contributor_retention(none), people.author_sessions(none), people.repo_bus_factor(none),
        history.repeated_changes(none), accounts.account_versions(none), cores.dev_repo_core_numbers(none), ancestry.commit_ancestry_depth(none),
    ):
        assert result.collect() == []


def test_late_commits_change_stored_versions(spark, tables, scratch):
    table = spark.read.parquet(f"{tables}/commits.parquet")
    for parts in (2, 5, 5, 8):  # commits arrive in no order; the third merge brings nothing new
        arrived = table.where(F.pmod(F.xxhash64("sha"), F.lit(8)) < parts)
        got = rows_of_spark(accounts.merge_account_versions(arrived, f"{scratch}/versions"))
        assert_same_rows(got, rows_of_spark(accounts.account_versions(arrived)))
    assert_same_rows(got, rows_of_duck(duck(tables), plans.CONTRIBUTOR_HISTORY_SQL))


def test_versions_of_an_account(spark):
    # Made-up authors: one changes the name for a day and back, with two commits at one moment.
    def by(sha, at, name):
        return commit(sha, at, author=name) | {"author": {"id": 7}}

    rows = [by("a", "2020-01-01", "Al"), by("b", "2020-01-05", "Al"), by("d", "2020-01-09", None), by("c", "2020-01-09", "Al"), by("e", "2020-02-01", "Al")]
    got = accounts.account_versions(commits_df(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.name, str(r.valid_from.date()), r.valid_to and str(r.valid_to.date()), r.n_commits) for r in got] == [
        (1, "Al", "2020-01-01", "2020-01-09", 3), (2, None, "2020-01-09", "2020-02-01", 1), (3, "Al", "2020-02-01", None, 1),
    ]


def test_depth_takes_the_longest_way_through_merges(spark):
    # A ladder: each merge has a short way and a longer one whose commits are dated earlier.
    rows, below = [commit("root", "2020-01-01")], "root"
    for i in range(12):
        rows += [commit(f"s{i}", f"2020-03-{i + 1:02}", parents=[below]), commit(f"l{i}", "2019-01-01", parents=[below]),
                 commit(f"k{i}", "2019-01-01", parents=[f"l{i}"]), commit(f"m{i}", f"2020-04-{i + 1:02}", parents=[f"s{i}", f"k{i}", "gone"])]
        below = f"m{i}"
    depths = {r.sha: r.depth for r in ancestry.commit_ancestry_depth(commits_df(spark, rows)).collect()}
    assert len(depths) == len(rows)
    assert [depths[f"m{i}"] for i in range(12)] == [3 * (i + 1) for i in range(12)]
    assert depths["s11"] == 34


def test_depth_sends_no_tables_to_the_driver(spark, monkeypatch):
    plans_run = []

    def noted(df):
        plans_run.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(ancestry, "stored", noted)
    monkeypatch.setattr(links, "stored", noted)
    parents = {"a": [], "b": ["a"], "c": ["a"], "d": ["b", "c"], "e": ["d"]}
    made = [commit(sha, "2020-01-01T00:00:00", parents=above) for sha, above in parents.items()]
    depths = ancestry.commit_ancestry_depth(commits_df(spark, made))
    assert sorted(map(tuple, depths.collect())) == [("a", 0), ("b", 1), ("c", 1), ("d", 2), ("e", 3)]
    noted(depths)
    assert any("SortMergeJoin" in plan for plan in plans_run) and not any("BroadcastExchange" in plan for plan in plans_run)


def test_files_that_stay_put_are_spread_over_the_tasks(spark, monkeypatch):
    """Most changes belong to files that are never renamed; the join with the renames deals them out evenly."""
    largest = []

    def noted(*args):
        joined = led(*args)
        largest.append(max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()))
        return joined

    led = history._led_by_moves
    monkeypatch.setattr(history, "_led_by_moves", noted)
    made = [commit(f"c{i:03}", f"2020-01-01T00:{i // 60:02}:{i % 60:02}", files=[("a", "modified", 1, 0)]) for i in range(400)]
    renames = spark.createDataFrame([("c010", "b", "old")], "sha string, filename string, previous_filename string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = history.commit_file_renames(commits_df(spark, made), renames).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [(r.filename, r.n_commits, r.former_names) for r in got] == [("a", 400, [])]
    assert largest[0] < 200
