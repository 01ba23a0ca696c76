"""Continuous ingestion of JSON-lines files into a stored table.

New files in the source folder are read with a fixed schema and appended
to a parquet table.  The file sink's commit log and the checkpoint make
the ingestion exactly-once: a restart skips files already committed and
never writes a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab import schemas
from churnlab.streaming import runner
from churnlab.streaming.sources import json_lines_stream


def ingest_json_lines(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    schema: str = schemas.GEO,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the not-yet-ingested files of ``source`` to ``table``; return the table."""
    stream = json_lines_stream(spark, source, schema, max_files_per_trigger)
    runner.drain(runner.run_append(stream, table, checkpoint))
    return spark.read.schema(schema).parquet(table)
