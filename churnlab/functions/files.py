"""File-name and address pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_extension(filename: Column) -> Column:
    """Last dot-separated piece after trailing dots are removed.

    ``Makefile`` -> ``Makefile``, ``a.js.`` and ``a.min.js`` -> ``js``,
    ``A.JS`` -> ``JS``.  Null stays null.
    """
    return F.substring_index(F.regexp_replace(filename, r"\.+$", ""), ".", -1)


def strict_extension(filename: Column) -> Column:
    """Text after the last dot; null when the name has no dot.

    ``notes.txt.`` -> the empty text, ``x.JS`` -> ``JS``, ``Makefile`` -> null.
    """
    return F.when(F.instr(filename, ".") > 0, F.substring_index(filename, ".", -1))


def email_domain(email: Column) -> Column:
    """Text after the first ``@`` up to the next ``@``; null when empty or absent.

    ``a@b@c`` -> ``b``; ``a@`` and ``a`` -> null.
    """
    domain = F.regexp_extract(email, r"^[^@]*@([^@]*)", 1)
    return F.when(domain != "", domain)


def file_entries(commits, fields, keep=(), position: str | None = None):
    """One row per file entry with only ``fields`` of it, plus the ``keep`` columns.

    The entries are rebuilt from ``files.<field>`` arrays, which Spark prunes
    at the scan, so long fields such as ``patch`` are never read.  With
    ``position``, the entry's 0-based index in the list is added under that
    name.
    """
    zipped = F.arrays_zip(*[F.col(f"files.{f}").alias(f) for f in fields])
    if position:
        exploded = commits.select(*keep, F.posexplode(zipped).alias(position, "__f"))
        extra = [F.col(position)]
    else:
        exploded = commits.select(*keep, F.explode(zipped).alias("__f"))
        extra = []
    return exploded.select(*keep, *extra, *[F.col(f"__f.{f}").alias(f) for f in fields])
