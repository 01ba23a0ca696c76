"""The stored parquet tables, one folder per data set.

A tables folder holds ``<name>.parquet`` for every table.  Readers return
the table as stored; Catalyst prunes columns and pushes filters into the
scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.session import prepare


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def commits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled commit records, nested as the code host's API returns them."""
    return read_table(spark, tables_dir, "commits")


def geo_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location events of commits: sha, createdAt, continent."""
    return read_table(spark, tables_dir, "commit_geo")
