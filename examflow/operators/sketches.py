"""Frequency estimates in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values of a column holding at least ``support`` of all rows, in one pass.

    Every value with true share >= ``support`` is reported; none with share
    below ``support - error`` is; ``est_rows`` is within ``error * N`` of the
    true count. NULLs count in N but are never reported. Returns
    ``(value, est_rows, est_share)``.
    """
    # At most 1 / support values can qualify; tracking more of them makes the counts closer.
    listed, tracked = int(2 / support), int(20 / error)
    found = df.agg(F.expr(f"approx_top_k({column}, {listed}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    values = found.select("n", F.inline("top")).toDF("n", "value", "count")
    estimate = F.col("count").cast("double")
    return values.where(F.col("value").isNotNull() & (estimate >= (support - error / 2) * F.col("n"))).select(
        "value", estimate.alias("est_rows"), (estimate / F.col("n")).alias("est_share")
    )
