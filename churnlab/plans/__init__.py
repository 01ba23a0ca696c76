"""Ready-made jobs over a tables folder.

Each public function takes ``(spark, tables_dir)``, reads the stored tables
it needs and returns the result DataFrame of one operator with its default
parameters.  Next to a job sits a DuckDB statement (``*_SQL``) of the same
result over views named after the tables, used by the tests as an
independent statement of what the job computes.
"""
