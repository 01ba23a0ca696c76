"""The planet catalogue: raw CSV lines parsed into typed rows, and reports.

The catalogue arrives as text lines (line_no, line).  Lines starting with
``#`` are comments; every other line is one CSV record of seven fields,
any of which may be double-quoted to hold a comma.  Parsing uses Spark's
CSV parser on the column (``from_csv``), so quotes are honoured and no
Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLANET_FIELDS = (
    "name STRING, host STRING, n_stars INT, n_planets INT, method STRING, disc_year INT, facility STRING"
)


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Typed planet rows: line_no, name, host, n_stars, n_planets, method, disc_year, facility."""
    data = lines.where(~F.col("line").startswith("#"))
    parsed = data.select("line_no", F.from_csv(F.col("line"), PLANET_FIELDS, {"mode": "PERMISSIVE"}).alias("p"))
    return parsed.select(
        "line_no", "p.name", "p.host", "p.n_stars", "p.n_planets", "p.method", "p.disc_year", "p.facility"
    )


def planets_by_method(planets: DataFrame, method: str = "Pulsar Timing") -> DataFrame:
    """Planets found by one method (exact match): disc_year, name, facility."""
    return planets.where(F.col("method") == method).select("disc_year", "name", "facility")


def planets_in_year_range(planets: DataFrame, lo: int = 1997, hi: int = 2006) -> DataFrame:
    """Number of planets discovered from ``lo`` to ``hi`` inclusive."""
    return planets.agg(F.count_if(F.col("disc_year").between(lo, hi)).alias("n"))


def top_discovery_year(planets: DataFrame) -> DataFrame:
    """The year with most discoveries and its count; ties go to the later year."""
    counts = planets.where(F.col("disc_year").isNotNull()).groupBy("disc_year").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("disc_year").desc()).limit(1).select("n", "disc_year")


def top_planets_by_stars(planets: DataFrame, k: int = 2) -> DataFrame:
    """Names of the k planets whose systems have most stars; ties by name."""
    return (
        planets.where(F.col("n_stars").isNotNull())
        .orderBy(F.col("n_stars").desc(), F.col("name").asc())
        .limit(k)
        .select("name")
    )


def grep_lines(lines: DataFrame, pattern: str = "#", invert: bool = False) -> DataFrame:
    """Lines containing ``pattern`` as a literal substring (or not, with ``invert``)."""
    hit = F.col("line").contains(pattern)
    return lines.where(~hit if invert else hit).select("line_no", "line")


def last_matching_lines(lines: DataFrame, pattern: str = "2001", k: int = 5) -> DataFrame:
    """First comma-separated field of the last k lines containing ``pattern``, in line order."""
    last = lines.where(F.col("line").contains(pattern)).orderBy(F.col("line_no").desc()).limit(k)
    return last.select("line_no", F.substring_index("line", ",", 1).alias("name")).orderBy("line_no")
