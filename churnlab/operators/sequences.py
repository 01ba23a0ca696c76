"""Ordered-sequence helpers that stay parallel when one key is huge.

A window partitioned by person puts all of one person's rows into one task.
When a single committer (a bot, a web-merge account) holds a large share of
all commits that task becomes the bottleneck.  The helpers here split each
key's sequence into day buckets, solve the problem inside each bucket, and
stitch the bucket edges with a small summary table that has one row per
(key, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import checkpointed


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_col: str,
    prev_name: str | None = "prev",
    next_name: str | None = "next",
) -> DataFrame:
    """Add the previous and next ``time_col`` of each row within its key.

    Rows are ordered by (``time_col``, ``tie_col``) inside each key.  The
    result equals ``lag``/``lead`` over ``partitionBy(keys)`` but each window
    task only holds one key's rows of one UTC day.  Rows with a null time
    sort first, as in an ascending Spark window.
    """
    keys = list(keys)
    bucket = "__day"
    staged = df.withColumn(bucket, F.coalesce(F.to_date(F.col(time_col)), F.lit("0001-01-01").cast("date")))
    inner = Window.partitionBy(*keys, bucket).orderBy(F.col(time_col).asc_nulls_first(), F.col(tie_col))
    if prev_name:
        staged = staged.withColumn("__lag", F.lag(F.struct(time_col)).over(inner))
    if next_name:
        staged = staged.withColumn("__lead", F.lead(F.struct(time_col)).over(inner))

    # One row per (key, day): the first and last time of the bucket, and
    # the edges of the neighbouring buckets.  Times are wrapped in a struct
    # to tell a neighbour without a time from no neighbour.
    summary = staged.groupBy(*keys, bucket).agg(
        F.struct(F.min(time_col).alias(time_col)).alias("__first"), F.struct(F.max(time_col).alias(time_col)).alias("__last")
    )
    across = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.select(
        *keys,
        bucket,
        F.lag("__last").over(across).alias("__prev_bucket_last"),
        F.lead("__first").over(across).alias("__next_bucket_first"),
    )
    joined = staged.join(summary, on=[*keys, bucket], how="inner")
    out_cols = [F.col(c) for c in df.columns]
    if prev_name:
        out_cols.append(F.coalesce("__lag", "__prev_bucket_last")[time_col].alias(prev_name))
    if next_name:
        out_cols.append(F.coalesce("__lead", "__next_bucket_first")[time_col].alias(next_name))
    return joined.select(*out_cols)


def dense_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 0, 1, 2... in a total ``order`` without a single-task window.

    The rows are range-partitioned and sorted, written once to the
    checkpoint folder so that the counting pass and the numbering pass see
    the same partitions, and each row's position is its partition's offset
    (a running count over at most one row per partition) plus its index
    inside the partition.  ``order`` must be total (no ties).
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    sorted_df = checkpointed(sorted_df)
    sizes = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # At most one row per partition, so this small table is safe to
    # broadcast and to number in one window.
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    numbered = sorted_df.join(F.broadcast(offsets), "__pid").withColumn(
        name,
        F.col("__off") + F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33),
    )
    return numbered.drop("__pid", "__mid", "__off")


def with_nearest_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], moment: str, day: str, name: str, later: bool = False) -> DataFrame:
    """Add the event of the same keys that lies nearest before each row, or after it if ``later``.

    Both tables have ``keys``, ``moment`` and ``day``, none of them null.  Moments
    are compared strictly, and later days hold later moments.  ``events`` has the
    event itself in column ``name``; of several at one moment the smallest counts.
    Rows without such an event get null.  No task holds more than one day of a
    key, beside one summary row per day.
    """
    keys = list(keys)
    others = [c for c in rows.columns if c not in (*keys, moment, day)]
    single = events.groupBy(*keys, day, moment).agg(F.struct(F.min(name).alias(name)).alias("__event"))
    both = rows.select(*keys, day, moment, F.struct(F.lit(True).alias("__row"), *others).alias("__kept")).unionByName(single, allowMissingColumns=True)

    def towards(column: str) -> Column:
        return F.col(column).desc() if later else F.col(column).asc()

    within = Window.partitionBy(*keys, day).orderBy(towards(moment), F.col("__event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("__near", F.last("__event", ignorenulls=True).over(within)).where("__kept is not null")

    outermost = (F.min if later else F.max)(F.when(F.col("__event").isNotNull(), F.struct(moment, "__event")))
    across = Window.partitionBy(*keys).orderBy(towards(day)).rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*keys, day).agg(outermost.alias("__edge")).select(*keys, day, F.last("__edge", ignorenulls=True).over(across)["__event"].alias("__far"))
    return found.join(days, [*keys, day]).select(*keys, day, moment, *[F.col("__kept")[c].alias(c) for c in others], F.coalesce("__near", "__far")[name].alias(name))
