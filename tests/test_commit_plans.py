"""Commit jobs against independent DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from churnlab.plans import commits as plans
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (plans.commit_overview, plans.COMMIT_OVERVIEW_SQL),
    (plans.commits_by_committers, plans.COMMITS_BY_COMMITTERS_SQL),
    (plans.commit_weekday, plans.COMMIT_WEEKDAY_SQL),
    (plans.cross_committer_parents, plans.CROSS_COMMITTER_PARENTS_SQL),
    (plans.commit_count, plans.COMMIT_COUNT_SQL),
    (plans.email_domain_counts, plans.EMAIL_DOMAIN_COUNTS_SQL),
    (plans.extension_stats, plans.EXTENSION_STATS_SQL),
    (plans.revert_rate, plans.REVERT_RATE_SQL),
    (plans.revert_streak_rate, plans.REVERT_STREAK_RATE_SQL),
    (plans.committer_repos, plans.COMMITTER_REPOS_SQL),
    (plans.repo_first_commits, plans.REPO_FIRST_COMMITS_SQL),
    (plans.file_contributors, plans.FILE_CONTRIBUTORS_SQL),
    (plans.yearly_commit_counts, plans.YEARLY_COMMIT_COUNTS_SQL),
    (plans.monthly_commit_counts, plans.MONTHLY_COMMIT_COUNTS_SQL),
    (plans.commit_timeline, plans.COMMIT_TIMELINE_SQL),
    (plans.commit_gaps, plans.COMMIT_GAPS_SQL),
    (plans.author_comment_rank, plans.AUTHOR_COMMENT_RANK_SQL),
    (plans.most_changed_file, plans.MOST_CHANGED_FILE_SQL),
    (plans.busiest_day_part, plans.BUSIEST_DAY_PART_SQL),
    (plans.owner_authors, plans.OWNER_AUTHORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, odd_dir, job, sql, folder):
    tables = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert want, "the statement returned no rows"
    assert_same_rows(got, want)
