"""Word-game players, exam results and tagged unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _good(longer_than: int):
    return (F.size("words") > 0) & F.forall(
        "words", lambda w: w["word"].isNotNull() & (F.length(w["word"]) > longer_than)
    )


def good_players(players: DataFrame, longer_than: int = 3) -> DataFrame:
    """Players with at least one word, all longer than ``longer_than`` code points."""
    return players.where(F.coalesce(_good(longer_than), F.lit(False))).select("name")


def good_players_avg(players: DataFrame, above: float = 7.0, longer_than: int = 3) -> DataFrame:
    """Good players whose mean non-null word score is strictly above ``above``."""
    scores = F.filter("words", lambda w: w["score"].isNotNull())
    total = F.aggregate(scores, F.lit(0).cast("bigint"), lambda acc, w: acc + w["score"])
    avg = F.when(F.size(scores) > 0, total / F.size(scores))
    good = players.where(F.coalesce(_good(longer_than), F.lit(False))).select("name", avg.alias("avg_score"))
    return good.where(F.col("avg_score") > above)


def _qualifying(results: DataFrame, members: DataFrame, exams: int, pass_mark: int) -> DataFrame:
    listed = results.join(members.select("student"), "student", "left_semi")
    per_student = listed.groupBy("student").agg(
        F.count("grade").alias("k"), F.min("grade").alias("low"), F.avg("grade").alias("avg_grade")
    )
    return per_student.where((F.col("k") == exams) & (F.col("low") >= pass_mark))


def passing_students(results: DataFrame, members: DataFrame, exams: int = 3, pass_mark: int = 6) -> DataFrame:
    """Listed students with exactly ``exams`` recorded grades, all at least ``pass_mark``."""
    return _qualifying(results, members, exams, pass_mark).select("student")


def passing_students_avg(results: DataFrame, members: DataFrame, exams: int = 3, pass_mark: int = 6) -> DataFrame:
    """Mean grade of the students who pass as in ``passing_students``."""
    return _qualifying(results, members, exams, pass_mark).select("student", "avg_grade")


def ordered_union(a: DataFrame, b: DataFrame, column: str) -> DataFrame:
    """All rows of ``a`` (part 0) followed by all rows of ``b`` (part 1), duplicates kept."""
    return a.select(F.lit(0).alias("part"), F.col(column)).unionByName(b.select(F.lit(1).alias("part"), F.col(column)))
