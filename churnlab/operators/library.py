"""Library patron and Q&A badge reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def patron_ages(patrons: DataFrame) -> DataFrame:
    """Each patron's id and age band as stored."""
    return patrons.select("id", "age_range")


def _missing_age():
    return F.col("age_range").isNull() | (F.col("age_range") == "")


def _email_gap():
    """Wants e-mail notices (ignoring case, no trimming) but the provided flag is not true."""
    return (F.lower(F.col("notice_preference")) == "email") & ~F.coalesce(F.col("provided_email"), F.lit(False))


def patrons_missing_age(patrons: DataFrame) -> DataFrame:
    """Number of patrons whose age band is null or empty."""
    return patrons.agg(F.count_if(_missing_age()).alias("n"))


def patrons_missing_email(patrons: DataFrame) -> DataFrame:
    """Per patron-type spelling: patrons wanting e-mail without an address, types matched ignoring case."""
    per_spelling = (
        patrons.where(F.coalesce(_email_gap(), F.lit(False)))
        .groupBy("patron_type")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    # One row per spelling of a type, so this window holds a handful of rows.
    return per_spelling.select(
        "patron_type", F.sum("k").over(Window.partitionBy(F.lower("patron_type"))).alias("n")
    )


def top_patron(patrons: DataFrame) -> DataFrame:
    """The patron with most checkouts (ties: smallest id)."""
    return (
        patrons.orderBy(F.col("total_checkouts").desc_nulls_last(), F.col("id").asc())
        .limit(1)
        .select("id", "age_range", "notice_preference")
    )


def library_patron_report(patrons: DataFrame) -> DataFrame:
    """Per home library: patrons, checkouts, renewals and data gaps."""
    return patrons.groupBy("home_library").agg(
        F.count(F.lit(1)).alias("patrons"),
        F.sum("total_checkouts").cast("bigint").alias("checkouts"),
        F.sum("total_renewals").cast("bigint").alias("renewals"),
        F.count_if(_missing_age()).alias("missing_age"),
        F.count_if(F.coalesce(_email_gap(), F.lit(False))).alias("email_gap"),
        F.count_if(F.coalesce(F.col("outside_county"), F.lit(False))).alias("outside"),
        F.count_if(F.coalesce(F.col("active_year") == "None", F.lit(False))).alias("never_active"),
    )


def top_badge(badges: DataFrame) -> DataFrame:
    """The most often awarded badge name and its count (ties: smallest name)."""
    counts = badges.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("name").asc()).limit(1)


def badge_year_extremes(badges: DataFrame) -> DataFrame:
    """Years with fewest and most badges and their counts; ties go to the earliest year."""
    per_year = badges.groupBy(F.year("badge_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    picked = per_year.where(F.col("year").isNotNull()).agg(
        F.min(F.struct("n", "year")).alias("lo"), F.min(F.struct((-F.col("n")).alias("m"), "year")).alias("hi")
    )
    return picked.where(F.col("lo").isNotNull()).select(
        F.col("lo.year").alias("min_year"),
        F.col("lo.n").alias("min_n"),
        F.col("hi.year").alias("max_year"),
        (-F.col("hi.m")).alias("max_n"),
    )


def user_badge_summary(badges: DataFrame) -> DataFrame:
    """Per user: badges by class, tag badges, distinct names and the span of awards."""
    return badges.groupBy("uid").agg(
        F.count_if(F.col("badge_class") == 1).alias("gold"),
        F.count_if(F.col("badge_class") == 2).alias("silver"),
        F.count_if(F.col("badge_class") == 3).alias("bronze"),
        F.count_if(F.coalesce(F.col("tag_based"), F.lit(False))).alias("tag_badges"),
        F.countDistinct("name").alias("distinct_names"),
        F.min("badge_date").alias("first_badge"),
        F.max("badge_date").alias("last_badge"),
    )
