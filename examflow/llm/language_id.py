"""Language identification by the nearest centroid.

A document is a normalised TF-IDF vector over hashed three-byte sequences. Each
language has several centroids, found by clustering a bounded sample of its
documents; a text takes the language of the centroid with the highest cosine, and is
rejected when even that one is far off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.sampling import bounded_ids, sampled_documents
from examflow.llm.scanning import ASCII_LOWER, TextBlock, text_blocks
from examflow.tables import read_table

UNDETERMINED = "und"
#: Buckets for three-byte sequences.
BUCKETS = 4096
#: Documents sampled for all languages together, and centroids of each language.
SAMPLE_DOCUMENTS, CENTROIDS = 4000, 4
#: A text is rejected below this share of the similarity that all but 1 % of the
#: sampled documents of its language reach.
REJECT_BELOW = 0.3


class LanguageModel(NamedTuple):
    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: Similarity from which each centroid accepts a text.
    least: np.ndarray


def _letters_only() -> np.ndarray:
    table = ASCII_LOWER.copy()
    table[: ord("a")] = 32
    table[[*range(ord("A"), ord("Z") + 1)]] = np.arange(ord("a"), ord("z") + 1)
    table[ord("z") + 1 : 128] = 32
    return table


_LETTERS = _letters_only()


def gram_counts(block: TextBlock) -> np.ndarray:
    """Per text, how often each bucket of three-byte sequences occurs; only letters tell apart."""
    data = _LETTERS[block.data].astype(np.uint32)
    codes = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    codes ^= codes >> np.uint32(15)
    buckets = ((codes * np.uint32(0x2C1B3C6D)) >> np.uint32(20)).astype(np.int64)
    counts = np.empty((block.count, BUCKETS), np.float32)
    for row, (start, end) in enumerate(zip(block.bounds[:-1].tolist(), (block.bounds[1:] - 2).tolist(), strict=True)):
        counts[row] = np.bincount(buckets[start : max(start, end)], minlength=BUCKETS)
    return counts


def has_letter(block: TextBlock) -> np.ndarray:
    """Per text, whether it holds a letter of any script."""
    counts = block.byte_counts
    found = (counts[:, 65:91].sum(axis=1) + counts[:, 97:123].sum(axis=1)) > 0
    for row in np.flatnonzero(~found & (counts[:, 128:].sum(axis=1) > 0)):
        text = block.data[block.bounds[row] : block.bounds[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(map(str.isalpha, text))
    return found


def normalised(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of all documents each bucket occurs, and at the end how many documents there are."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for block in text_blocks(batches, block_bytes=1 << 19):
            total[:-1] += (gram_counts(block) > 0).sum(axis=0)
            total[-1] += block.count
        held = np.flatnonzero(total)
        yield pa.record_batch([held, total[held]], ["bucket", "documents"])

    rows = docs.select("text").mapInArrow(scan, "bucket long, documents long").groupBy("bucket").agg(F.sum("documents"))
    frequencies = np.zeros(BUCKETS + 1, np.int64)
    for bucket, documents in rows.collect():  # at most BUCKETS + 1 rows
        frequencies[bucket] = documents
    return frequencies


def cluster(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced starting points; returns unit centroids."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres.astype(np.float32)


def fit_languages(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, centroids: int = CENTROIDS
) -> LanguageModel | None:
    """Learn from the texts and ``lang`` of documents; None if none has both.

    Bucket weights cover all documents given. Centroids come from at most
    ``sample_documents`` documents, shared evenly among the languages.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang")
    texts = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = texts.select("lang").distinct().count()
    if not languages:
        return None
    frequencies = document_frequencies(texts)
    weights = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])).astype(np.float32) + 0.1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=1 << 19):
            rows = normalised(gram_counts(block), weights).astype(np.float16)
            yield pa.record_batch(
                [block.rows.column("lang"), pa.array([row.tobytes() for row in rows], pa.binary()), has_letter(block)],
                ["lang", "vector", "has_letter"],
            )

    ids = bounded_ids(texts, max(1, sample_documents // languages), "lang")
    sample = sampled_documents(texts.drop("lang"), ids).orderBy("lang", "doc_id")
    found = sample.mapInArrow(vectors, "lang string, vector binary, has_letter boolean").where("has_letter").toArrow()
    names, centres, least = [], [], []
    for language in sorted(set(found.column("lang").to_pylist())):
        own = found.filter(pa.compute.equal(found.column("lang"), language)).column("vector").to_pylist()
        matrix = np.frombuffer(b"".join(own), np.float16).reshape(-1, BUCKETS).astype(np.float32)
        own_centres = cluster(matrix, centroids)
        usual = np.quantile((matrix @ own_centres.T).max(axis=1), 0.01)
        names += [language] * len(own_centres)
        centres.append(own_centres)
        least += [REJECT_BELOW * float(usual)] * len(own_centres)
    return LanguageModel(weights, np.concatenate(centres), names, np.array(least)) if names else None


def nearest_languages(block: TextBlock, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the nearest centroid (-1 for none), the cosine with it, and whether the text is rejected."""
    if not model:
        return np.full(block.count, -1), np.zeros(block.count), ~has_letter(block)
    similar = normalised(gram_counts(block), model.weights) @ model.centroids.T
    known = has_letter(block)
    best = np.where(known, similar.argmax(axis=1), -1)
    score = np.where(known, similar.max(axis=1), 0).clip(0, 1).astype(float)
    return best, score, ~known | (score < model.least[best])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every document, from its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine with the nearest centroid, 0 to 1)
    and ``rejected``. Null texts and texts without a letter are ``und``, score 0 and are
    rejected. Without a model every text is ``und`` with score 0, but those with a letter
    are not rejected. One row per row given; other columns are ignored.
    """
    labels = np.array([*(model.languages if model else []), UNDETERMINED], object)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=1 << 19):
            best, score, rejected = nearest_languages(block, model)
            yield pa.record_batch(
                [block.rows.column("doc_id"), pa.array(labels[best], pa.string()), score, rejected],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(scan, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out_from_languages() -> F.Column:
    """Documents whose language is never learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents of the dataset, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out_from_languages()))
    return identify_languages(docs, model).select(
        "doc_id", held_out_from_languages().alias("held_out"), "lang_pred", "score", "rejected"
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with the columns given.

    A row stays or goes by its own text; the model is learned from all rows that have
    a ``lang``. If none has, only texts without a letter go.
    """
    model = fit_languages(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=1 << 19):
            yield block.rows.filter(pa.array(~nearest_languages(block, model)[2]))

    return docs.mapInArrow(scan, docs.schema)
