"""Operators over lists stored as rows (list_id, pos, value) and integer ranges.

A list is the rows of one ``list_id`` ordered by ``pos``.  Everything here
is a grouped aggregation (combined map-side, so a very long list does not
load one task) except ``every_other_match`` and ``second_largest``, which
number the values inside a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(lists: DataFrame) -> DataFrame:
    """Frequency of each value; null is a value of its own."""
    return lists.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def sum_defined(lists: DataFrame) -> DataFrame:
    """Per list, the sum of its non-null values, 0 when none are defined."""
    return lists.groupBy("list_id").agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total"))


def group_forall(lists: DataFrame, condition=None) -> DataFrame:
    """Per list, whether every row meets ``condition`` (default value >= 0); null fails."""
    cond = condition if condition is not None else F.col("value") >= 0
    return lists.groupBy("list_id").agg(F.bool_and(F.coalesce(cond, F.lit(False))).alias("holds"))


def adjusted_balance(lists: DataFrame) -> DataFrame:
    """Per list, whether the non-null values sum to 0 once each negative v counts as v + 1."""
    adjusted = F.when(F.col("value") < 0, F.col("value") + 1).otherwise(F.col("value"))
    return lists.groupBy("list_id").agg((F.coalesce(F.sum(adjusted), F.lit(0)) == 0).alias("balanced"))


def every_other_match(lists: DataFrame, condition=None) -> DataFrame:
    """Per list, the 1st, 3rd, 5th... of the rows meeting ``condition`` (default value > 0), by pos."""
    cond = condition if condition is not None else F.col("value") > 0
    matching = lists.where(F.coalesce(cond, F.lit(False)))
    numbered = matching.withColumn("k", F.row_number().over(Window.partitionBy("list_id").orderBy("pos")))
    return numbered.where(F.col("k") % 2 == 1).select("list_id", "pos", "value")


def second_largest(lists: DataFrame) -> DataFrame:
    """Per list, the second-largest distinct non-null value, or null."""
    largest_first = Window.partitionBy("list_id").orderBy(F.col("value").desc_nulls_last())
    ranked = lists.select("list_id", "value").distinct().withColumn("rank", F.row_number().over(largest_first))
    top = ranked.where("rank <= 2")
    return top.groupBy("list_id").agg(F.max(F.when(F.col("rank") == 2, F.col("value"))).alias("second"))


def last_per_group(lists: DataFrame) -> DataFrame:
    """Per list, the value at its largest position (null stays null)."""
    return lists.groupBy("list_id").agg(F.max_by("value", "pos").alias("last"))


def dedupe_keep_first(lists: DataFrame) -> DataFrame:
    """Per list, each distinct value (null included) at its first position."""
    return lists.groupBy("list_id", "value").agg(F.min("pos").alias("pos")).select("list_id", "pos", "value")


def range_expand(ranges: DataFrame) -> DataFrame:
    """One row per integer of each inclusive range [lo, hi]; empty or open ranges give none."""
    ok = F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    return ranges.where(ok).select("range_id", "lo", "hi", F.explode(F.sequence("lo", "hi")).alias("n"))
