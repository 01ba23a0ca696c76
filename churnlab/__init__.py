"""churnlab: analytics over software-repository activity on Apache Spark.

The package reads nested commit records (and a few companion tables) and
answers questions about contributors, file churn, reverts, commit cadence
and the developer-repository graph, in batch and as Structured Streaming
jobs.  Every operator is a function from DataFrames to a DataFrame, so it
composes with the rest of a Spark pipeline and is planned by Catalyst.

Layout
------
functions/  Column expressions shared by the operators (URL parsing,
            extensions, tokenizing, vertex ids).
sources/    Readers: the stored tables and the file formats (JSON, CSV,
            XML, text folders, raw catalogue lines).
operators/  DataFrame -> DataFrame operators, grouped by subject.
streaming/  Structured Streaming jobs and their runner.
plans/      Ready-made jobs of (spark, tables_dir) that read the stored
            tables and apply one operator; each has a DuckDB statement of
            the same result where one can be written.
"""

__version__ = "0.1.0"
