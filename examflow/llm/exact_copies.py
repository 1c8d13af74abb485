"""Exact deduplication by grouping text digests in a tree of lanes.

Every task turns its documents into digests. Rows start in one of ``lanes`` lanes and
are grouped by digest within each; every round joins blocks of ``fan_in`` neighbouring
lanes into one and groups again, and the last round leaves one row per digest. On every
level the rows of a digest shrink to one that carries the surviving identifier and the
copies below it. The outcome travels back down the
same tree, so no task ever holds all copies of one text, however many there are.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.scanning import text_blocks
from examflow.session import materialize
from examflow.tables import read_table

_DIGEST_ROW = "doc_id long, text_sha256 binary, text_bytes long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, lower=True):
        view = memoryview(np.ascontiguousarray(block.data))
        spans = zip(block.bounds[:-1].tolist(), (block.bounds[1:] - 1).tolist(), strict=True)
        digests = [hashlib.sha256(view[start:end]).digest() for start, end in spans]
        yield pa.record_batch(
            [block.rows.column("doc_id"), pa.array(digests, pa.binary()), np.diff(block.bounds) - 1],
            ["doc_id", "text_sha256", "text_bytes"],
        )


def text_digests(docs: DataFrame) -> DataFrame:
    """SHA-256 and length of every text after lower-casing A to Z (null: empty)."""
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(_digests, _DIGEST_ROW)


def merge_copies(digests: DataFrame, lanes: int, fan_in: int = 16) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to stored digest rows.

    ``lanes`` is how finely the copies of one text are spread at first. Digests
    merge only when the texts' lengths agree as well. Of equal texts the largest
    ``doc_id`` survives; rows without a ``doc_id`` survive only among themselves.
    """
    key = ["text_sha256", "text_bytes"]
    spread = digests.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)))
    levels = [
        spread.groupBy(*key, "lane").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    ]
    width = lanes
    while width > 1:
        width = -(-width // fan_in)
        levels.append(
            levels[-1]
            .withColumn("lane", F.floor(F.col("lane") / fan_in))
            .groupBy(*key, "lane")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    merged = levels.pop()
    while levels:
        below = levels.pop().select(*key, "lane", F.floor(F.col("lane") / fan_in).alias("above"))
        merged = below.join(merged.withColumnRenamed("lane", "above"), [*key, "above"]).drop("above")
    return spread.join(merged, [*key, "lane"]).drop("lane")


def find_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A to Z; a null text counts as
    empty. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (lower-case hex). Repeated rows with one ``doc_id`` are copies
    of each other and all carry the same ``keep_id``; an empty table gives no rows.
    Other columns of ``docs`` are ignored.
    """
    lanes = max(fan_in, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    merged = merge_copies(materialize(text_digests(docs), "text-digests"), lanes, fan_in)
    return merged.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with the columns given.

    One row of each group of equal texts stays. It is told by its id and its text together,
    as ids can be missing or shared by different texts.
    """
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    digested = docs.withColumn("_digest", F.sha2(lowered.cast("binary"), 256))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_text"))
    return digested.join(kept.distinct(), same).dropDuplicates(["_kept_id", "_digest"]).select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of the dataset."""
    return find_copies(read_table(spark, data_dir, "documents"))
