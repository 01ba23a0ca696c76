"""Repository activity tables, contributor profiles and data-quality checks.

Functions marked "distinct commits" first reduce the commits to one row per
sha.  Copies of a sha are identical re-crawls, so the reduction keeps only
the columns the report needs and lets the partial aggregation drop the
copies before the shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.files import file_entries, strict_extension
from churnlab.functions.urls import COMMIT_URL_PATTERN, repo_full_name


def distinct_commits(commits: DataFrame, *columns) -> DataFrame:
    """One row per sha with the given column expressions (copies are identical)."""
    projected = commits.select(F.col("sha"), *columns)
    return projected.dropDuplicates(["sha"])


def repo_daily_health(commits: DataFrame) -> DataFrame:
    """Per (repo, UTC day) over distinct commits: activity, authors, line totals, gaps.

    n_authors counts distinct lower-cased author e-mails; additions and
    deletions add 0 for commits without stats; no_stats counts those
    commits; reverts counts messages mentioning ``revert`` in any case.
    """
    rows = distinct_commits(
        commits,
        repo_full_name(F.col("url")).alias("repo"),
        F.to_date(F.col("commit.committer.date")).alias("day"),
        F.lower(F.col("commit.author.email")).alias("email"),
        F.col("stats"),
        F.lower(F.col("commit.message")).contains("revert").alias("is_revert"),
    ).where(F.col("repo").isNotNull())
    return rows.groupBy("repo", "day").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.countDistinct("email").alias("n_authors"),
        F.coalesce(F.sum("stats.additions"), F.lit(0)).cast("bigint").alias("additions"),
        F.coalesce(F.sum("stats.deletions"), F.lit(0)).cast("bigint").alias("deletions"),
        F.count_if(F.col("stats").isNull()).alias("no_stats"),
        F.count_if(F.coalesce(F.col("is_revert"), F.lit(False))).alias("reverts"),
    )


HEALTH_SCHEMA = (
    "repo string, n_commits bigint, n_authors bigint, additions bigint, deletions bigint, "
    "no_stats bigint, reverts bigint, merge_no bigint, day date"
)


def stored_daily_health(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest row of every (repo, day) in the table that ``merge_repo_daily_health`` keeps."""
    columns = ["n_commits", "n_authors", "additions", "deletions", "no_stats", "reverts"]
    stored = spark.read.schema(HEALTH_SCHEMA).parquet(table_path)
    newest = stored.groupBy("repo", "day").agg(F.max(F.struct("merge_no", *columns)).alias("row"))
    return newest.select("repo", "day", *[f"row.{c}" for c in columns])


def merge_repo_daily_health(commits: DataFrame, table_path: str) -> DataFrame:
    """Recompute the daily rows of ``commits`` and merge them by (repo, day) into ``table_path``.

    The table is partitioned by day and only ever grows: each merge adds its
    rows under the next number, and the newest row of a (repo, day) counts.  A
    rerun therefore replaces totals instead of adding to them, other
    repositories keep their rows, and a failed merge leaves the table as it was.
    Merges into one table must not run at the same time.
    """
    spark = commits.sparkSession
    try:
        last = spark.read.schema(HEALTH_SCHEMA).parquet(table_path).agg(F.max("merge_no")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = 0
    # An explicit partition count keeps the write spread over the cluster's
    # shuffle width; each day is still written by exactly one task.
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = repo_daily_health(commits).withColumn("merge_no", F.lit(last + 1).cast("bigint")).repartition(width, "day")
    rows.write.mode("append").partitionBy("day").parquet(table_path)
    return stored_daily_health(spark, table_path)


def contributor_profiles(commits: DataFrame) -> DataFrame:
    """One profile per author e-mail (trimmed, lower-cased) over distinct commits."""
    rows = distinct_commits(
        commits,
        F.lower(F.trim(F.col("commit.author.email"))).alias("email"),
        F.col("commit.author.date").alias("date"),
        F.col("commit.author.name").alias("name"),
        repo_full_name(F.col("url")).alias("repo"),
        F.col("stats.additions").alias("additions"),
        F.col("stats.deletions").alias("deletions"),
    ).where(F.col("email").isNotNull() & F.col("email").contains("@"))
    return rows.groupBy("email").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.min("date").alias("first_commit"),
        F.max("date").alias("last_commit"),
        F.countDistinct("repo").alias("n_repos"),
        F.coalesce(F.sum("additions"), F.lit(0)).cast("bigint").alias("additions"),
        F.coalesce(F.sum("deletions"), F.lit(0)).cast("bigint").alias("deletions"),
        F.sort_array(F.collect_set("name")).alias("names"),
    )


def repo_commit_cadence(commits: DataFrame) -> DataFrame:
    """Per repo over distinct commits: count, first and last commit, active days, mean gap in hours."""
    rows = distinct_commits(
        commits, repo_full_name(F.col("url")).alias("repo"), F.col("commit.committer.date").alias("ts")
    ).where(F.col("repo").isNotNull())
    agg = rows.groupBy("repo").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.min("ts").alias("first_commit"),
        F.max("ts").alias("last_commit"),
        F.countDistinct(F.to_date("ts")).alias("active_days"),
    )
    span_hours = (F.unix_micros("last_commit") - F.unix_micros("first_commit")) / F.lit(3_600_000_000.0)
    return agg.withColumn(
        "mean_gap_hours", F.when(F.col("n_commits") > 1, span_hours / (F.col("n_commits") - 1))
    )


VALIDATION_RULES = (
    "bad_url",
    "no_stats",
    "stats_mismatch",
    "changes_mismatch",
    "no_filename",
    "no_status",
    "bad_email",
    "author_after_committer",
    "repeated_sha",
)


def validate_commits(commits: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule: one (rule, n) row for all nine rules."""
    zero = F.lit(0).cast("bigint")

    # Each check reads the files.<field> arrays it needs, so the scan skips
    # the rest of the file entries.
    def files_sum(field: str):
        return F.aggregate(F.col(f"files.{field}"), zero, lambda acc, v: acc + v)

    stats_mismatch = F.col("stats").isNotNull() & ~(
        F.col("stats.total").eqNullSafe(files_sum("changes"))
        & F.col("stats.additions").eqNullSafe(files_sum("additions"))
        & F.col("stats.deletions").eqNullSafe(files_sum("deletions"))
    )
    counts = F.arrays_zip(
        F.col("files.changes").alias("changes"),
        F.col("files.additions").alias("additions"),
        F.col("files.deletions").alias("deletions"),
    )
    changes_mismatch = F.exists(counts, lambda f: ~f["changes"].eqNullSafe(f["additions"] + f["deletions"]))
    email = F.col("commit.author.email")
    bad_email = email.isNull() | (F.instr(email, "@") == 0) | (F.instr(email, "@") == F.length(email))
    per_row = commits.select(
        (~F.coalesce(F.col("url").rlike(COMMIT_URL_PATTERN), F.lit(False))).alias("bad_url"),
        F.col("stats").isNull().alias("no_stats"),
        stats_mismatch.alias("stats_mismatch"),
        F.coalesce(changes_mismatch, F.lit(False)).alias("changes_mismatch"),
        F.coalesce(F.exists(F.col("files.filename"), lambda v: v.isNull()), F.lit(False)).alias("no_filename"),
        F.coalesce(F.exists(F.col("files.status"), lambda v: v.isNull()), F.lit(False)).alias("no_status"),
        bad_email.alias("bad_email"),
        F.coalesce(F.col("commit.author.date") > F.col("commit.committer.date"), F.lit(False)).alias(
            "author_after_committer"
        ),
    )
    counts = per_row.agg(*[F.count_if(F.col(r)).alias(r) for r in VALIDATION_RULES[:-1]])
    row_rules = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n")) for r in VALIDATION_RULES[:-1]])
        ).alias("r")
    ).select("r.rule", "r.n")
    repeated = (
        commits.groupBy("sha")
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies"))), zero).alias("n"))
        .select(F.lit("repeated_sha").alias("rule"), F.col("n").cast("bigint"))
    )
    return row_rules.unionByName(repeated)


def commit_geo_enrichment(
    commits: DataFrame, geo: DataFrame, before_minutes: int = 60, after_minutes: int = 30
) -> DataFrame:
    """Each distinct commit with the location event nearest its commit time.

    Candidates share the sha and lie from ``before_minutes`` before to
    ``after_minutes`` after the committer date, inclusive.  The nearest wins;
    ties go to the earlier event, then to the smaller continent (null last).
    Commits without a candidate keep null continent and createdAt.
    """
    base = distinct_commits(commits, F.col("commit.committer.date").alias("ts"))
    events = geo.select("sha", "createdAt", "continent")
    lo = F.col("ts") - F.expr(f"INTERVAL {before_minutes} MINUTES")
    hi = F.col("ts") + F.expr(f"INTERVAL {after_minutes} MINUTES")
    candidates = base.join(events, "sha").where(F.col("createdAt").between(lo, hi))
    distance = F.abs(F.unix_micros("createdAt") - F.unix_micros("ts"))
    best = candidates.groupBy("sha").agg(
        F.min(
            F.struct(
                distance.alias("distance"),
                F.col("createdAt"),
                F.col("continent").isNull().alias("no_continent"),
                F.col("continent"),
            )
        ).alias("best")
    )
    return base.join(best, "sha", "left").select("sha", F.col("best.continent"), F.col("best.createdAt"))


def approx_daily_repo_authors(commits: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per (repo, UTC day): a HyperLogLog estimate of distinct author e-mails.

    Sketches are merged map-side.  One lists its values while there are few, so
    small groups stay small and all but exact; large ones are within 5 %.
    """
    rows = commits.select(
        repo_full_name(F.col("url")).alias("repo"),
        F.to_date(F.col("commit.committer.date")).alias("day"),
        F.col("commit.author.email").alias("email"),
    ).where(F.col("repo").isNotNull())
    sketch = F.hll_sketch_agg("email", F.lit(log2_buckets))
    return rows.groupBy("repo", "day").agg(F.hll_sketch_estimate(sketch).cast("double").alias("authors_est"))


def approx_change_percentiles(commits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per strict file extension: exact entry count and approximate p50 and p95 of changes.

    ``percentile_approx`` keeps a bounded quantile summary per group, merged
    map-side; with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    files = file_entries(commits, ["filename", "changes"]).select(
        strict_extension(F.col("filename")).alias("extension"), "changes"
    )
    return (
        files.where(F.col("extension").isNotNull())
        .groupBy("extension")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("changes", [0.5, 0.95], accuracy).alias("p"),
        )
        .select("extension", "n", F.col("p")[0].cast("bigint").alias("p50"), F.col("p")[1].cast("bigint").alias("p95"))
    )
