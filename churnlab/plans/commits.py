"""Jobs over the commits table (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import commits as ops
from churnlab.sources.tables import commits_table

# Shared DuckDB fragments: the short repository name and OWNER of a commit url.
_URL_RE = "'^https://([^/]+)/repos/([^/]+)/([^/]+)/commits/([^/]+)$'"
_SHORT_NAME = f"CASE WHEN regexp_matches(c.url, {_URL_RE}) THEN regexp_extract(c.url, {_URL_RE}, 3) END"
_OWNER = f"CASE WHEN regexp_matches(c.url, {_URL_RE}) THEN regexp_extract(c.url, {_URL_RE}, 2) END"


def commit_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.commit_overview(commits_table(spark, tables_dir))


COMMIT_OVERVIEW_SQL = """
SELECT c.commit.committer.name AS committer, c.commit.committer.date AS "timestamp",
       CAST(length(c.commit.message) AS INTEGER) AS message_length
FROM commits c
"""


def commits_by_committers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.commits_by_committers(commits_table(spark, tables_dir))


COMMITS_BY_COMMITTERS_SQL = """
SELECT c.commit.committer.name AS committer, c.sha
FROM commits c WHERE c.commit.committer.name IN ('CodeHost')
ORDER BY committer, sha
"""


def commit_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.commit_weekday(commits_table(spark, tables_dir))


COMMIT_WEEKDAY_SQL = """
SELECT c.sha, c.commit.committer.date AS date,
       strftime(c.commit.committer.date AT TIME ZONE 'UTC', '%a') AS day
FROM commits c
"""


def cross_committer_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cross_committer_parents(commits_table(spark, tables_dir))


CROSS_COMMITTER_PARENTS_SQL = """
WITH children AS (
  SELECT unnest(c.parents).sha AS parent_sha, c.commit.committer.name AS child_name FROM commits c
), parents AS (
  SELECT c.sha AS parent_sha, c.commit.committer.name AS parent_name FROM commits c
)
SELECT p.parent_name, count(*) AS times_parent
FROM children ch JOIN parents p ON ch.parent_sha = p.parent_sha
WHERE ch.child_name IS NOT NULL AND p.parent_name IS NOT NULL AND ch.child_name <> p.parent_name
GROUP BY p.parent_name
"""


def commit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.commit_count(commits_table(spark, tables_dir))


COMMIT_COUNT_SQL = "SELECT count(*) AS n FROM commits"


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.email_domain_counts(commits_table(spark, tables_dir))


EMAIL_DOMAIN_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT c.commit.author.email AS email FROM commits c WHERE c.commit.author.email IS NOT NULL),
d AS (SELECT email, regexp_extract(email, '^[^@]*@([^@]*)', 1) AS domain FROM e)
SELECT domain, count(*) AS n FROM d WHERE domain <> '' GROUP BY domain
"""


def extension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extension_stats(commits_table(spark, tables_dir))


EXTENSION_STATS_SQL = """
WITH f AS (SELECT unnest(c.files) AS f FROM commits c),
x AS (
  SELECT regexp_replace(f.filename, '\\.+$', '') AS stripped, f.changes, f.additions, f.deletions
  FROM f WHERE f.filename IS NOT NULL
),
e AS (
  SELECT CASE WHEN position('.' IN stripped) > 0 THEN regexp_extract(stripped, '([^.]*)$', 1) ELSE stripped END
         AS extension, changes, additions, deletions
  FROM x
)
SELECT extension, CAST(sum(changes) AS BIGINT) AS total, CAST(sum(additions) AS BIGINT) AS additions,
       CAST(sum(deletions) AS BIGINT) AS deletions
FROM e WHERE extension IN ('js', 'md') GROUP BY extension ORDER BY extension
"""


def revert_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revert_rate(commits_table(spark, tables_dir))


REVERT_RATE_SQL = f"""
SELECT {_SHORT_NAME} AS repository,
       avg(CASE WHEN contains(lower(c.commit.message), 'revert') THEN 1.0 ELSE 0.0 END)::DOUBLE AS avg_reverts
FROM commits c GROUP BY 1
"""


def revert_streak_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revert_streak_rate(commits_table(spark, tables_dir))


REVERT_STREAK_RATE_SQL = f"""
SELECT {_SHORT_NAME} AS repository,
       avg(CASE WHEN starts_with(c.commit.message, 'Revert')
                THEN len(regexp_extract_all(c.commit.message, 'Revert')) ELSE 0 END)::DOUBLE AS avg_streak
FROM commits c GROUP BY 1
"""


def committer_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.committer_repos(commits_table(spark, tables_dir))


COMMITTER_REPOS_SQL = f"""
WITH r AS (SELECT c.commit.committer.name AS committer, {_SHORT_NAME} AS repository FROM commits c)
SELECT committer,
       list_sort(list_distinct(list(repository) FILTER (WHERE repository IS NOT NULL))) AS repositories,
       count(*) AS n_commits
FROM r WHERE committer IS NOT NULL GROUP BY committer
"""


def repo_first_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repo_first_commits(commits_table(spark, tables_dir))


REPO_FIRST_COMMITS_SQL = f"""
WITH r AS (
  SELECT {_SHORT_NAME} AS repository, c.commit.author.name AS author, c.commit.author.date AS date FROM commits c
), f AS (
  SELECT repository, author, min(date) AS first_date FROM r
  WHERE repository IS NOT NULL AND author IS NOT NULL AND date IS NOT NULL GROUP BY repository, author
)
SELECT repository, list({{'first_date': first_date, 'author': author}} ORDER BY first_date, author) AS authors
FROM f GROUP BY repository
"""


def file_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.file_contributors(commits_table(spark, tables_dir))


FILE_CONTRIBUTORS_SQL = f"""
WITH r AS (
  SELECT c.commit.committer.name AS committer, unnest(c.files) AS f FROM commits c
  WHERE ({_SHORT_NAME}) = 'platform' AND c.commit.committer.name IS NOT NULL
), p AS (
  SELECT f.filename AS filename, committer, CAST(sum(f.changes) AS BIGINT) AS total,
         CAST(sum(f.additions) AS BIGINT) AS additions, CAST(sum(f.deletions) AS BIGINT) AS deletions
  FROM r WHERE f.filename IS NOT NULL GROUP BY 1, 2
)
SELECT filename,
       list({{'committer': committer, 'total': total, 'additions': additions, 'deletions': deletions}}
            ORDER BY committer) AS contributors
FROM p GROUP BY filename
"""


def yearly_commit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.yearly_commit_counts(commits_table(spark, tables_dir))


YEARLY_COMMIT_COUNTS_SQL = f"""
SELECT {_SHORT_NAME} AS repository, c.commit.committer.name AS committer,
       CAST(year(c.commit.committer.date AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS count
FROM commits c GROUP BY 1, 2, 3
"""


def monthly_commit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_commit_counts(commits_table(spark, tables_dir))


MONTHLY_COMMIT_COUNTS_SQL = f"""
SELECT {_SHORT_NAME} AS repository, CAST(month(c.commit.committer.date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(*) AS commits_per_month
FROM commits c GROUP BY 1, 2
"""


def commit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.commit_timeline(commits_table(spark, tables_dir))


COMMIT_TIMELINE_SQL = """
SELECT c._id."$oid" AS oid, c.sha,
       lag(c.commit.committer.date) OVER w AS prev_date, c.commit.committer.date AS date,
       lead(c.commit.committer.date) OVER w AS next_date
FROM commits c WHERE c.commit.committer.name IS NOT NULL
WINDOW w AS (PARTITION BY lower(c.commit.committer.name) ORDER BY c.commit.committer.date, c.sha)
"""


def commit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.commit_gaps(commits_table(spark, tables_dir))


COMMIT_GAPS_SQL = """
WITH s AS (
  SELECT c._id."$oid" AS oid, c.sha, c.commit.author.date AS date,
         lag(c.commit.author.date) OVER (PARTITION BY c.commit.author.name ORDER BY c.commit.author.date, c.sha) AS prev
  FROM commits c WHERE c.commit.author.name IS NOT NULL
)
SELECT oid, sha, date,
       CAST(coalesce(date_diff('day', (prev AT TIME ZONE 'UTC')::DATE, (date AT TIME ZONE 'UTC')::DATE), 0) AS INTEGER)
         AS days_diff,
       CAST(coalesce(floor((epoch_us(date) - epoch_us(prev)) / 60000000.0), 0) AS BIGINT) AS minutes_diff
FROM s
"""


def author_comment_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.author_comment_rank(commits_table(spark, tables_dir))


AUTHOR_COMMENT_RANK_SQL = """
WITH t AS (
  SELECT c.commit.author.name AS author, CAST(coalesce(sum(c.commit.comment_count), 0) AS BIGINT) AS comments
  FROM commits c WHERE c.commit.author.name IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, lower(author), author) - 1 AS BIGINT) AS rank,
       author, comments
FROM t
"""


def most_changed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_changed_file(commits_table(spark, tables_dir))


MOST_CHANGED_FILE_SQL = """
WITH f AS (SELECT unnest(c.files) AS f FROM commits c)
SELECT coalesce(f.filename, 'unknown') AS filename, CAST(sum(f.changes) AS BIGINT) AS changes
FROM f GROUP BY 1 ORDER BY changes DESC NULLS LAST, filename LIMIT 1
"""


def busiest_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.busiest_day_part(commits_table(spark, tables_dir))


BUSIEST_DAY_PART_SQL = """
WITH h AS (SELECT hour(c.commit.committer.date AT TIME ZONE 'UTC') AS hr FROM commits c),
p AS (
  SELECT CASE WHEN hr BETWEEN 5 AND 11 THEN 'morning' WHEN hr BETWEEN 12 AND 16 THEN 'afternoon'
              WHEN hr BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS part FROM h
)
SELECT part, count(*) AS n FROM p GROUP BY part ORDER BY n DESC, part LIMIT 1
"""


def owner_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.owner_authors(commits_table(spark, tables_dir))


OWNER_AUTHORS_SQL = f"""
SELECT {_OWNER} AS name FROM commits c WHERE {_OWNER} IS NOT NULL
INTERSECT
SELECT c.commit.author.name AS name FROM commits c WHERE c.commit.author.name IS NOT NULL
"""
