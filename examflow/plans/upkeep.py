"""The published municipality summary, kept current as the processing table changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.merge import upsert
from examflow.operators.summaries import SCORE_MEANS
from examflow.operators.upkeep import (
    CHANGE, change_totals, delete_changes, merge_totals, summary_of_totals, upsert_changes,
)
from examflow.plans.landing import latest_landed_rows
from examflow.plans.municipality import NAME, SUMMARY_COLUMNS
from examflow.session import materialize, workspace
from examflow.tables import read_table

KEY = "NU_INSCRICAO"
#: All that the summary needs to know of a record.
RECORD = [KEY, NAME, "TP_SEXO", *SCORE_MEANS]


def start_summary(table: DataFrame, root: str) -> None:
    """Build version 0 of the summary's state from the whole processing table."""
    change_totals(table.withColumn(CHANGE, F.lit(1)), NAME).write.mode("overwrite").parquet(f"{root}/state/version=0")


def apply_changes(spark: SparkSession, root: str, version: int, find: Callable[[], DataFrame]) -> None:
    """Store the rows that ``version`` adds and removes, and bring the summary's state up to it.

    The state of a version is made from the version before and the stored changes alone, and
    replaces whatever a stopped run left. Applying a version again therefore changes nothing.
    """
    changes = f"{root}/changes/version={version}"
    find().write.mode("overwrite").parquet(changes)
    state = spark.read.parquet(f"{root}/state/version={version - 1}")
    merged = merge_totals(state, change_totals(spark.read.parquet(changes), NAME), NAME)
    merged.write.mode("overwrite").parquet(f"{root}/state/version={version}")


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The municipality summary of every version."""
    return summary_of_totals(spark.read.parquet(f"{root}/state"), NAME).select("version", *SUMMARY_COLUMNS)


def summary_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the summary through a merge of landed records and the erasure of cancelled registrations."""
    root = workspace(spark, "summary_upkeep")
    current = read_table(spark, data_dir, "candidates").select(*RECORD)
    updates = latest_landed_rows(spark, data_dir).select(*RECORD)
    start_summary(current, root)
    apply_changes(spark, root, 1, lambda: upsert_changes(current, updates, KEY))
    merged = upsert(current, updates, KEY)
    cancelled = read_table(spark, data_dir, "registration_events").where(F.col("event_type") == "cancelled")
    requests = materialize(cancelled.select(KEY).where(F.col(KEY).isNotNull()).distinct(), "erasure-requests")
    apply_changes(spark, root, 2, lambda: delete_changes(merged, requests, KEY))
    return stored_summaries(spark, root)
