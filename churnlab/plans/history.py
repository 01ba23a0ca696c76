"""Jobs over the history of commits: flat tables, people, reverts, renames and coupled files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import accounts, cores, history, people, warehouse
from churnlab.session import scratch_dir
from churnlab.sources.tables import commits_table, read_table

_URL_RE = "'^https://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+$'"
_ONE_PER_SHA = f"""
one AS (
  SELECT sha, CASE WHEN regexp_matches(url, {_URL_RE}) THEN regexp_extract(url, {_URL_RE}, 1) END AS repo, commit, files
  FROM commits QUALIFY row_number() OVER (PARTITION BY sha) = 1
)"""


def commit_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the flat tables to a fresh folder below the checkpoint root and returns the file changes."""
    return warehouse.write_warehouse(commits_table(spark, tables_dir), scratch_dir(spark, "commit_warehouse"))


COMMIT_WAREHOUSE_SQL = f"""
WITH {_ONE_PER_SHA}, f AS (
  SELECT *, unnest(files) AS f, generate_subscripts(files, 1) - 1 AS file_no FROM one
)
SELECT sha, file_no::INT AS file_no, repo, commit.committer.date AS committed_at, commit.author.email AS author_email,
       commit.committer.name AS committer, f.filename, f.status, f.additions, f.deletions, f.changes
FROM f
"""


def commit_file_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.commit_file_renames(commits_table(spark, tables_dir), read_table(spark, tables_dir, "file_renames"))


def author_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.author_identities(commits_table(spark, tables_dir))


def reverted_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reverted_commits(commits_table(spark, tables_dir))


REVERTED_COMMITS_SQL = f"""
WITH {_ONE_PER_SHA}, m AS (
  SELECT sha, repo, commit.committer.date AS at, commit.message AS message, split_part(commit.message, chr(10), 1) AS line FROM one
), r AS (
  SELECT *, CASE WHEN contains(message, 'This reverts commit ')
                 THEN substr(message, strpos(message, 'This reverts commit ') + 20, 40) END AS named,
         CASE WHEN length(line) - length(replace(line, '"', '')) > 1
              THEN substr(line, 9, length(line) - 8 - strpos(reverse(line), '"')) END AS subject
  FROM m WHERE starts_with(message, 'Revert "')
), q AS (
  SELECT r.sha, m.sha AS undone, m.at FROM r JOIN m ON m.repo = r.repo AND m.line = r.subject AND m.at < r.at
  QUALIFY row_number() OVER (PARTITION BY r.sha ORDER BY m.at DESC, m.sha) = 1
)
SELECT r.sha, r.repo, coalesce(n.sha, q.undone) AS reverted_sha,
       floor((epoch_us(r.at) - epoch_us(CASE WHEN n.sha IS NOT NULL THEN n.at ELSE q.at END)) / 1000000)::BIGINT AS seconds_stood
FROM r LEFT JOIN m n ON n.sha = r.named LEFT JOIN q ON q.sha = r.sha
"""


def file_coupling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.file_coupling(commits_table(spark, tables_dir))


FILE_COUPLING_SQL = f"""
WITH {_ONE_PER_SHA}, f AS (
  SELECT DISTINCT repo, sha, f.filename AS name FROM (SELECT repo, sha, unnest(files) AS f FROM one)
  WHERE repo IS NOT NULL AND f.filename IS NOT NULL
), n AS (SELECT repo, name, count(*) AS n FROM f GROUP BY ALL),
p AS (
  SELECT a.repo, a.name AS file_a, b.name AS file_b, count(*) AS n_both
  FROM f a JOIN f b ON a.sha = b.sha AND a.name < b.name GROUP BY ALL
)
SELECT p.repo, file_a, file_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS coupling
FROM p JOIN n a ON a.repo = p.repo AND a.name = file_a JOIN n b ON b.repo = p.repo AND b.name = file_b
"""


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.contributor_retention(commits_table(spark, tables_dir))


CONTRIBUTOR_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT lower(trim(commit.author.email)) AS email, date_trunc('month', commit.author.date)::DATE AS month FROM commits
  WHERE contains(commit.author.email, '@') AND commit.author.date IS NOT NULL
), c AS (SELECT email, min(month) AS cohort FROM a GROUP BY email)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS n_active,
       (SELECT count(*) FROM c AS same WHERE same.cohort = c.cohort) AS n_authors
FROM a JOIN c USING (email) GROUP BY cohort, month
"""


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.author_sessions(commits_table(spark, tables_dir))


_AUTHORED = f"""
authored AS (
  SELECT lower(trim(c.commit.author.email, ' ')) AS email, c.commit.author.date AS ts, coalesce(c.stats.total, 0) AS changes,
         CASE WHEN regexp_matches(url, {_URL_RE}) THEN regexp_extract(url, {_URL_RE}, 1) END AS repo
  FROM (SELECT * FROM commits QUALIFY row_number() OVER (PARTITION BY sha) = 1) c WHERE contains(c.commit.author.email, '@')
)"""

AUTHOR_SESSIONS_SQL = f"""
WITH {_AUTHORED}, o AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY email ORDER BY ts) > INTERVAL 2 HOUR, TRUE) AS opens FROM authored WHERE ts IS NOT NULL
), s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY email ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_commits, count(DISTINCT repo) AS n_repos,
       sum(changes)::BIGINT AS changes
FROM s GROUP BY email, session
"""


def repo_bus_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.repo_bus_factor(commits_table(spark, tables_dir))


REPO_BUS_FACTOR_SQL = f"""
WITH {_AUTHORED}, a AS (SELECT repo, email, sum(changes) AS n FROM authored WHERE repo IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY repo) AS total,
             sum(n) OVER (PARTITION BY repo ORDER BY n DESC, email ROWS UNBOUNDED PRECEDING) AS done FROM a)
SELECT repo, count(*) AS n_authors, max(total)::BIGINT AS changes,
       CASE WHEN max(total) = 0 THEN 0 ELSE count(*) FILTER (2 * (done - n) < total) END AS bus_factor
FROM r GROUP BY repo
"""


def contributor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the versions of every account into a fresh table below the checkpoint root and returns it."""
    return accounts.merge_account_versions(commits_table(spark, tables_dir), scratch_dir(spark, "contributor_history"))


CONTRIBUTOR_HISTORY_SQL = """
WITH one AS (
  SELECT sha, c.author.id AS account, c.commit.author.date AS ts, c.commit.author.name AS name, c.commit.author.email AS email
  FROM commits c WHERE c.author.id IS NOT NULL AND c.commit.author.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sha) = 1
), o AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w AS opens
  FROM one WINDOW w AS (PARTITION BY account ORDER BY ts, sha)
), v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY account ORDER BY ts, sha ROWS UNBOUNDED PRECEDING)::INT AS version FROM o)
SELECT account, version, any_value(name) AS name, any_value(email) AS email, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY account ORDER BY version) AS valid_to, count(*) AS n_commits
FROM v GROUP BY account, version
"""


def dev_repo_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cores.dev_repo_core_numbers(commits_table(spark, tables_dir))
