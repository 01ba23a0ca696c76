"""Readers against hand-written files."""

from __future__ import annotations

import json
import os

import pytest

from churnlab.sources import files
from tests.builders import commit, commits_df


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_csv_quotes_are_doubled(spark, scratch):
    names = [f.name for f in files.read_patrons_csv(spark, _write(scratch, "empty.csv", "id\n")).schema]
    values = ["1" if n == "id" else "" for n in names]
    values[names.index("home_library")] = '"A ""B"", C"'
    row = files.read_patrons_csv(spark, _write(scratch, "p.csv", ",".join(names) + "\n" + ",".join(values) + "\n")).first()
    assert (row.id, row.home_library) == (1, 'A "B", C')


def test_xml_keeps_spaces_in_values(spark, scratch):
    text = '<badges><row Id="1" UserId="2" Name=" a &amp; b " Date="2020-01-02T03:04:05.678" Class="3" TagBased="True"/></badges>'
    row = files.read_badges_xml(spark, _write(scratch, "b.xml", text)).first()
    assert (row.name, row.tag_based) == (" a & b ", True)


def test_text_files_keep_their_names(spark, scratch):
    folder = os.path.join(scratch, "books")
    expected = {"a b%20é.txt": "one", "c+d.txt": "two\n", "none.txt": ""}
    for name, text in expected.items():
        _write(folder, name, text)
    assert {r.file_name: r.text for r in files.read_text_corpus(spark, folder).collect()} == expected
    _write(folder, "_x.txt", "hidden")
    with pytest.raises(ValueError, match="_x.txt"):
        files.read_text_corpus(spark, folder)


def test_pretty_printed_commits(spark, scratch):
    stored = commits_df(spark, [commit("a", "2020-01-01T00:00:00", files=[("x.py", "added", 1, 0)])])
    record = json.loads(stored.toJSON().first())
    path = _write(scratch, "commits.json", json.dumps([record, record], indent=2))
    read = files.read_commits_json(spark, path, multi_line=True)
    assert read.schema.simpleString() == stored.schema.simpleString()
    assert read.collect() == stored.collect() * 2
