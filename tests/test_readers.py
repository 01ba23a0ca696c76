"""Readers: exact round trips through the file formats (files are written by the test)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnlab.sources import files
from churnlab.sources.binding import bind
from churnlab.sources.tables import commits_table
from tests.compare import assert_same_rows, rows_of_spark


def test_commits_json_lines_round_trip(spark, sf0001, scratch):
    original = commits_table(spark, sf0001)
    path = os.path.join(scratch, "commits-json")
    original.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").json(path)
    back = files.read_commits_json(spark, path)
    assert_same_rows(rows_of_spark(back.select(*original.columns)), rows_of_spark(original))


def test_inferred_commits_equal_the_table(spark, sf0001, scratch):
    original = commits_table(spark, sf0001)
    # Fields in reverse order, one more than needed, the storage id as text in half of the files, empty lists of their own type.
    turned = original.select(*[F.col(c) for c in reversed(original.columns)], F.lit(1).alias("score"))
    halves = F.crc32(F.col("sha").cast("binary")) % 2
    turned.where(halves == 0).write.json(os.path.join(scratch, "in"))
    turned.where(halves == 1).withColumn("_id", F.col("_id.`$oid`")).write.mode("append").json(os.path.join(scratch, "in"))
    back = files.read_commits_inferred(spark, os.path.join(scratch, "in"))
    assert back.schema.simpleString() == original.schema.simpleString()
    assert_same_rows(rows_of_spark(back), rows_of_spark(original))


def test_binding_goes_by_name(spark):
    found = spark.createDataFrame(
        [((5, "x"), [("1", 2)], None, "7", "{\"k\": 3}"), (None, None, None, None, "plain")],
        "b struct<z: int, a: string>, list array<struct<q: string, p: int>>, gone string, n string, one string",
    )
    bound = bind(found, "n INT, b STRUCT<a: STRING, new: DATE, z: BIGINT>, list ARRAY<STRUCT<p: BIGINT>>, gone STRUCT<u: INT, v: INT>, one STRUCT<k: STRING>, more ARRAY<INT>")
    assert rows_of_spark(bound) == [(7, ("x", None, 5), ((2,),), None, ("3",), None), (None, None, None, None, ("plain",), None)]


def test_catalogue_quotes_and_comments(spark):
    # Made-up catalogue lines: a quoted comma, an empty field, a '#' inside a field and a comment line.
    lines = spark.createDataFrame(
        [
            (1, "# columns: name,host,stars,planets,method,year,facility"),
            (2, 'A b,A,1,,Transit,2001,"Deep Field, Unit 2"'),
            (3, "B c,B,2,3,Radial Velocity,1999,Station #4 Array"),
            (4, 'C d,C,,1,"Pulsar Timing",,'),
        ],
        "line_no long, line string",
    )
    from churnlab.operators.catalogue import parse_catalogue

    got = [tuple(r) for r in parse_catalogue(lines).orderBy("line_no").collect()]
    assert got == [
        (2, "A b", "A", 1, None, "Transit", 2001, "Deep Field, Unit 2"),
        (3, "B c", "B", 2, 3, "Radial Velocity", 1999, "Station #4 Array"),
        (4, "C d", "C", None, 1, "Pulsar Timing", None, None),
    ]


def test_text_corpus_keeps_whole_files(spark, scratch):
    # Made-up documents, including an empty one and one with tabs and blank lines.
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    texts = {"a.txt": "  Lead\tspace\n\nÉclair don't\n", "b.txt": "", "c.txt": "one"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    got = {r.file_name: r.text for r in files.read_text_corpus(spark, folder).collect()}
    assert got == texts
