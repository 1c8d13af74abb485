"""Incremental, restartable ingest of landed files.

Each run takes the files landed at or before its cut-off that no earlier run
committed, parses them and writes their rows into one partition per file
(dynamic partition overwrite), then records the files in a manifest. Readers
only see partitions whose file is in the manifest. A run stopped after writing
rows but before recording them leaves uncommitted partitions that the next run
takes again and overwrites, so no file is lost or counted twice, whatever the
order in which files land.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from examflow.session import materialize
from examflow.sources.landing import landing_schema, parse_landing
from examflow.tables import broadcast_if_small

MANIFEST_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("cutoff", TimestampType()),
    ]
)


def committed_files(spark: SparkSession, manifest_path: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    except Exception as exc:  # no manifest yet: nothing committed
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def pending_files(spark: SparkSession, files: DataFrame, manifest_path: str, cutoff) -> DataFrame:
    """Files landed at or before ``cutoff`` and not yet committed."""
    done = committed_files(spark, manifest_path).select("file_name")
    return files.where(F.col("landed_at") <= F.lit(cutoff)).join(done, "file_name", "left_anti").select(
        "file_name", "landed_at"
    )


def write_file_rows(lines: DataFrame, pending: DataFrame, table_path: str) -> None:
    """Parse the pending files and overwrite exactly their partitions.

    Their lines are picked from all landed ones once and stored, for parsing reads them twice.
    """
    picked = lines.join(broadcast_if_small(pending.select("file_name")), "file_name", "left_semi")
    pending_lines = materialize(picked, "pending-lines")
    rows = parse_landing(pending_lines, keep_source=True).drop("line_no")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(table_path)
    )


def commit_files(pending: DataFrame, manifest_path: str, cutoff) -> None:
    pending.select("file_name", "landed_at", F.lit(cutoff).cast("timestamp").alias("cutoff")).write.mode(
        "overwrite"
    ).parquet(f"{manifest_path}/run={uuid.uuid4().hex}")


def ingest_run(
    spark: SparkSession, lines: DataFrame, files: DataFrame, table_path: str, manifest_path: str, cutoff
) -> int:
    """One run: take pending files up to ``cutoff``, write them, then commit them.

    The pending list is first written to a staging folder, so the rows written
    and the files committed are the same set even if files land meanwhile.
    Returns the number of files taken.
    """
    staging = f"{manifest_path}_pending/run={uuid.uuid4().hex}"
    pending_files(spark, files, manifest_path, cutoff).write.mode("overwrite").parquet(staging)
    pending = spark.read.parquet(staging)
    taken = pending.count()
    if taken:
        write_file_rows(lines, pending, table_path)
        commit_files(pending, manifest_path, cutoff)
    return taken


def read_ingested(spark: SparkSession, table_path: str, manifest_path: str) -> DataFrame:
    """The committed table: rows of files recorded in the manifest only."""
    done = committed_files(spark, manifest_path).select("file_name").distinct()
    schema = StructType([StructField("file_name", StringType()), *landing_schema().fields])
    try:
        rows = spark.read.schema(schema).parquet(table_path)
    except Exception as exc:  # nothing ingested yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return rows.join(broadcast_if_small(done), "file_name", "left_semi").select(*schema.fieldNames())
