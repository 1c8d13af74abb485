"""Activity sessions per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str | list[str], time: str, gap_minutes: int) -> DataFrame:
    """Sessions of events less than ``gap_minutes`` apart per key, with their event types.

    A session ends one gap after its last event. Events exactly one gap apart
    belong to different sessions, hence the window's gap of one microsecond less.
    """
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    keys = [key] if isinstance(key, str) else key
    sessions = events.groupBy(*keys, F.session_window(time, gap)).agg(
        F.min(time).alias("session_start"),
        (F.max(time) + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set("event_type")).alias("types"),
    )
    return sessions.drop("session_window")


def merge_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """Join sessions of one key that overlap, as when a late event falls between two of them.

    Takes and returns the columns of ``sessionize``. A session that starts just when
    another ends stays apart.
    """
    in_order = Window.partitionBy(key).orderBy("session_start", "session_end")
    ended = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = sessions.withColumn("_starts", F.coalesce(F.col("session_start") >= ended, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_number", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
    ).drop("_number")
