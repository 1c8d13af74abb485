"""Select documents that read like a target corpus, by importance resampling.

Two generative models over hashed one- and two-word sequences, one of the target text
and one of all text, give every document a log ratio of probabilities. With Gumbel
noise added, the documents with the highest sums are a sample without replacement in
proportion to those ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.sampling import bounded_ids, sampled_documents
from examflow.llm.scanning import TextBlock, text_blocks, window_hashes
from examflow.session import materialize
from examflow.tables import read_table

#: Buckets for hashed sequences of words.
BUCKETS = 1 << 14
#: Documents that make up the target text.
TARGET_DOCUMENTS = 8000
#: Share of all documents that is selected.
SELECT_SHARE = 0.85
#: How strongly the mean log ratio of a document counts against the noise.
SHARPNESS = 20.0


def sequence_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and the text that each is in."""
    owners = block.word_owners
    inside = owners[1:] == owners[:-1]
    codes = np.concatenate((block.word_hashes, window_hashes(block.word_hashes, 2)[inside]))
    return ((codes >> np.uint64(18)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((owners, owners[1:][inside]))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all documents given."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for block in text_blocks(batches, lower=True):
            total += np.bincount(sequence_buckets(block)[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.record_batch([held, total[held]], ["bucket", "found"])

    rows = docs.select("text").mapInArrow(scan, "bucket long, found long").groupBy("bucket").agg(F.sum("found"))
    counts = np.zeros(BUCKETS)
    for bucket, found in rows.collect():  # at most BUCKETS rows
        counts[bucket] = found
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, log of its smoothed probability in the target over that in all text."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def highest(scored: DataFrame, column: str, count: int) -> float | None:
    """The value that ``count`` rows reach, found by narrowing a histogram; None for no rows.

    Only the counts of 1,000 bins reach the driver in each of a few rounds.
    """
    low, high = scored.agg(F.min(column), F.max(column)).first()
    wanted = count
    while low is not None and wanted > 0 and high - low > 1e-12 * max(1.0, abs(high)):
        width = (high - low) / 1000
        inside = scored.where(F.col(column).between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin")).count()
        for place, found in sorted(((row.bin, row["count"]) for row in bins.collect()), reverse=True):
            if found >= wanted:
                low, high = low + place * width, min(high, low + (place + 1) * width)
                break
            wanted -= found
        else:
            return low
    return low


def resample(docs: DataFrame, target: DataFrame, share: float = SELECT_SHARE, seed: int = 3) -> DataFrame:
    """Select a share of all documents by their likeness to the target text.

    Returns ``doc_id``, ``log_ratio`` (mean over the sequences of the text), ``priority``
    (with the noise, which follows from ``doc_id`` and ``seed``) and ``kept``. Null and
    empty texts have ratio 0. Ties at the border are all kept. One row per row given;
    other columns are ignored.
    """
    ratios = log_ratios(bucket_counts(target), bucket_counts(docs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, lower=True):
            buckets, owners = sequence_buckets(block)
            total = np.bincount(owners, weights=ratios[buckets], minlength=block.count)
            found = np.bincount(owners, minlength=block.count)
            yield pa.record_batch([block.rows.column("doc_id"), total / np.maximum(found, 1)], ["doc_id", "log_ratio"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = materialize(
        columns.mapInArrow(score, "doc_id long, log_ratio double").withColumn(
            "priority", SHARPNESS * F.col("log_ratio") - F.log(-F.log(uniform))
        ),
        "resampling-scores",
    )
    wanted = round(share * scored.count())
    border = highest(scored, "priority", wanted) if wanted else None
    return scored.withColumn("kept", F.lit(False) if border is None else F.col("priority") >= border)


def importance_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the dataset selected for their likeness to those labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return resample(docs, sampled_documents(docs, bounded_ids(good, TARGET_DOCUMENTS, "quality")))
