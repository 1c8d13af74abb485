"""Reading the exam tables and small-table broadcast with a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Upper bound on rows for a side that may be broadcast. Dimension tables in
#: this domain (municipalities, answer keys, landed-file manifests) stay far below it.
BROADCAST_MAX_ROWS = 200_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the dataset folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    Meant for stored dimension tables, whose count Parquet answers from
    footers. A larger table is returned unchanged, so the join falls back to a
    shuffle join (and AQE may still broadcast it at runtime).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
