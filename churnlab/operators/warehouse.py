"""Flat, linked tables of the nested commit crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.files import file_entries
from churnlab.functions.urls import repo_full_name
from churnlab.operators.activity import distinct_commits

FILE_FIELDS = ["filename", "status", "additions", "deletions", "changes"]


def write_warehouse(commits: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables below ``out_dir``, which must not hold them yet; returns file_changes.

    - commits: one row per sha, copies left out;
    - commit_parents: sha, parent_no, parent_sha, one row per entry of ``parents``;
    - file_changes: one row per entry of ``files``, with the commit's repository,
      time and people beside it.

    Every row of the last two belongs to one row of ``commits`` by sha.
    """
    spark = commits.sparkSession
    repo, committed_at = repo_full_name(F.col("url")).alias("repo"), F.col("commit.committer.date").alias("committed_at")
    author_email, committer = F.col("commit.author.email").alias("author_email"), F.col("commit.committer.name").alias("committer")
    distinct_commits(
        commits, repo, committed_at, F.col("commit.author.date").alias("authored_at"),
        F.col("commit.author.name").alias("author"), author_email, committer, F.col("commit.committer.email").alias("committer_email"),
        F.col("commit.message").alias("message"), F.col("commit.comment_count").alias("comment_count"),
        "stats.additions", "stats.deletions", F.col("stats.total").alias("changes"),
    ).write.parquet(f"{out_dir}/commits")
    parents = distinct_commits(commits, F.col("parents.sha").alias("parents"))
    parents.select("sha", F.posexplode("parents").alias("parent_no", "parent_sha")).write.parquet(f"{out_dir}/commit_parents")
    # Only the wanted fields of the file entries are read and shuffled, not their patches.
    entries = F.arrays_zip(*[F.col(f"files.{field}").alias(field) for field in FILE_FIELDS]).alias("files")
    keep = ["sha", "repo", "committed_at", "author_email", "committer"]
    changes = file_entries(distinct_commits(commits, repo, committed_at, author_email, committer, entries), FILE_FIELDS, keep, "file_no")
    changes.select("sha", "file_no", *keep[1:], *FILE_FIELDS).write.parquet(f"{out_dir}/file_changes")
    return spark.read.parquet(f"{out_dir}/file_changes")
