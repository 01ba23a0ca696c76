"""Readers for the file formats the jobs accept, bound to fixed schemas.

Each ``load_*`` function reads a file or folder and writes the typed table
to ``table_path`` as parquet, then returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import schemas
from churnlab.session import prepare
from churnlab.sources.binding import bind


def read_commits_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Commit records from JSON (one per line, or pretty-printed with ``multi_line``)."""
    prepare(spark)
    return (
        spark.read.schema(schemas.COMMITS)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")
        .json(path)
    )


def read_commits_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Commit records from JSON whose fields vary in order, number or type, bound to the commits schema.

    The schema is first inferred, which reads the files once more than
    ``read_commits_json`` does.
    """
    prepare(spark)
    inferred = spark.read.option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST").json(path)
    return bind(inferred, schemas.COMMITS)


def read_patrons_csv(spark: SparkSession, path: str) -> DataFrame:
    """Patron CSV export with a header line; empty fields become null, spaces are kept."""
    prepare(spark)
    return (
        spark.read.schema(schemas.PATRONS)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def load_patrons_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write the export as the new table ``table_path`` and return it."""
    read_patrons_csv(spark, path).write.parquet(table_path)
    return spark.read.schema(schemas.PATRONS).parquet(table_path)


BADGE_ATTRIBUTES = "_Id BIGINT, _UserId BIGINT, _Name STRING, _Date STRING, _Class INT, _TagBased STRING"


def read_badges_xml(spark: SparkSession, path: str) -> DataFrame:
    """Badges from an XML dump of ``<row Id UserId Name Date Class TagBased/>`` elements.

    Entities in attribute values are decoded by the XML parser; ``Date`` is
    zoneless ISO text and becomes ``timestamp_ntz``.
    """
    prepare(spark)
    raw = (
        spark.read.format("xml")
        .option("rowTag", "row")
        .option("attributePrefix", "_")
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .schema(BADGE_ATTRIBUTES)
        .load(path)
    )
    return raw.select(
        F.col("_Id").alias("id"),
        F.col("_UserId").alias("uid"),
        F.col("_Name").alias("name"),
        F.to_timestamp_ntz(F.col("_Date")).alias("badge_date"),
        F.col("_Class").alias("badge_class"),
        (F.lower(F.col("_TagBased")) == "true").alias("tag_based"),
    )


def load_badges_xml(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write the dump as the new table ``table_path`` and return it."""
    read_badges_xml(spark, path).write.parquet(table_path)
    return spark.read.schema(schemas.BADGES).parquet(table_path)


def _empty_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the zero-length files of ``folder``, which file sources skip.

    They also skip names that start with a point or underscore.  Such a file is
    an error, except for the markers and checksums that writers leave.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names, hidden = [], []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            if name != "_SUCCESS" and not name.endswith(".crc"):
                hidden.append(name)
        elif status.isFile() and status.getLen() == 0:
            names.append(name)
    if hidden:
        raise ValueError(f"Spark cannot read files whose names start with '.' or '_'; rename {sorted(hidden)[:5]}")
    return names


def read_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``: file_name and its whole UTF-8 text.

    Contents are read JVM-side, one row per file.  Spark's file sources
    skip zero-length files, so those are added from a listing of the folder
    with the empty text; only their names pass through the driver.
    """
    prepare(spark)
    # The metadata column holds the name as part of a URI, where "+" stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    texts = spark.read.text(folder, wholetext=True).select(name.alias("file_name"), F.col("value").alias("text"))
    empty = _empty_file_names(spark, folder)
    if not empty:
        return texts
    blanks = spark.createDataFrame([(name, "") for name in empty], "file_name string, text string")
    return texts.unionByName(blanks)
