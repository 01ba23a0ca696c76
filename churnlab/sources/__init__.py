"""Readers for the stored tables and the file formats the jobs accept."""

from churnlab.sources.tables import read_table, commits_table, geo_table

__all__ = ["read_table", "commits_table", "geo_table"]
