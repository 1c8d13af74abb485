"""As-of lookups and overlapping intervals, split by day so that no task holds a whole key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.streaming.feed import utc_date


def value_in_force(rows: DataFrame, key: str, time: str, tie: str, value: str) -> DataFrame:
    """Add ``in_force``: the last non-NULL ``value`` of the row's key at or before its ``time``.

    ``in_force`` is a struct of the time, tie-breaker and value of the row that set it, or
    NULL. Of several values set at the same time the one with the greatest ``tie`` holds,
    for every row of that time. Days are searched on their own, and each day starts with
    the value left by the days before, so a key with very many rows is split among tasks.
    """
    setting = F.when(F.col(value).isNotNull(), F.struct(time, tie, value))
    dated = rows.withColumn("_day", utc_date(time)).withColumn("_setting", setting)
    earlier = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(F.max("_setting").alias("_last"))
    days = days.withColumn("_before", F.max("_last").over(earlier))
    so_far = Window.partitionBy(key, "_day").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = dated.withColumn("_today", F.max("_setting").over(so_far)).join(
        days.where(F.col("_before").isNotNull()).select("_key", "_on", "_before"),
        F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_on")),
        "left",
    )
    return joined.select(*rows.columns, F.coalesce("_today", "_before").alias("in_force"))


def peak_overlap(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The most intervals open at once per key, and the first time span in which they are.

    Returns ``key``, ``intervals``, ``peak``, ``peak_start`` and ``peak_end``. ``start``
    belongs to an interval and ``end`` does not. Only the moments at which the number of
    open intervals changes are kept; each day adds up its own changes on top of what the
    days before leave open, so a key with very many intervals is split among tasks.
    """

    def change(at: str, by: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(by).alias("change"), F.lit(int(by > 0)).alias("opened"))

    moments = (
        intervals.select(key, F.inline(F.array(change(start, 1), change(end, -1))))
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
        .withColumn("day", utc_date("at"))
    )
    days = moments.groupBy(key, "day").agg(F.sum("change").alias("change"), F.min(F.when(F.col("change") != 0, F.col("at"))).alias("first"))
    by_day = Window.partitionBy(key).orderBy("day")
    left_open = F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min("first").over(by_day.rowsBetween(1, Window.unboundedFollowing))
    days = days.select(
        F.col(key).alias("_key"), F.col("day").alias("_on"), F.coalesce(left_open, F.lit(0)).alias("before"),
        following.alias("next_day"),
    )
    within = Window.partitionBy(key, "day").orderBy("at")
    counted = (
        moments.where(F.col("change") != 0)
        .withColumn("so_far", F.sum("change").over(within))
        .withColumn("next", F.lead("at").over(within))
        .join(days, F.col(key).eqNullSafe(F.col("_key")) & (F.col("day") == F.col("_on")))
    )
    highest = F.min(F.struct((-F.col("so_far") - F.col("before")).alias("open"), "at", F.coalesce("next", "next_day").alias("end")))
    peaks = counted.groupBy(key).agg(highest.alias("p"))
    totals = moments.groupBy(F.col(key).alias("_key")).agg(F.sum("opened").alias("intervals"))
    return peaks.join(totals, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, "intervals", (-F.col("p.open")).alias("peak"), F.col("p.at").alias("peak_start"), F.col("p.end").alias("peak_end")
    )
