"""Exact order statistics that stay skew-safe.

Sorting all rows of a group in one task fails when one group holds a third of
the data. These operators first count rows per (group, value) with map-side
partial aggregation, so a hot group shrinks to one row per distinct value, and
only then use windows, over that bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value), over non-NULL, non-NaN values."""
    v = F.col(value)
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def ranked_frequencies(freq: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``below`` (rows strictly smaller) and ``n`` (rows in the group)."""
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    return freq.withColumn("below", F.coalesce(F.sum("freq").over(ordered), F.lit(0))).withColumn(
        "n", F.sum("freq").over(whole)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Median per group: the middle value, or the mean of the two middle values.

    Returns ``keys``, ``n`` (values used) and ``median``; groups without values
    are absent.
    """
    ranked = ranked_frequencies(value_frequencies(df, keys, value), keys, value)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def covers(k):
        return (F.col("below") < k) & (k <= F.col("below") + F.col("freq"))

    return ranked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        ((F.min(F.when(covers(lo), F.col(value))) + F.min(F.when(covers(hi), F.col(value)))) / 2).alias(
            "median"
        ),
    )


def percent_rank_by_value(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, pct) with pct = rows strictly below / (n - 1), 0 when n = 1."""
    ranked = ranked_frequencies(value_frequencies(df, keys, value), keys, value)
    return ranked.select(
        *keys,
        value,
        F.when(F.col("n") == 1, F.lit(0.0))
        .otherwise(F.col("below") / (F.col("n") - 1))
        .alias("pct"),
    )
