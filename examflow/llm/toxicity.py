"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of the embeddings of its hash and of the hashes of its
first letters. Filters over one, two and three words look for toxic phrases wherever
they stand, and the strongest response of each filter over the whole text decides.
All labelled documents are learned from: groups of them each train a copy of the
classifier, and the copies are averaged.
The response from which a text counts as toxic is calibrated for each language, which
is recognised from very common words of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.quality_rules import guess_language
from examflow.llm.scanning import WORD_BYTES, TextBlock, text_blocks
from examflow.session import materialize
from examflow.tables import read_table

#: Buckets for hashed words and beginnings of words, and bytes of those beginnings.
BUCKETS, BEGINNINGS = 1 << 16, (4, 5)
DIMENSIONS, WIDTHS, FILTERS = 8, (1, 2, 3), 6
#: Labelled documents that train one copy of the classifier, and copies averaged at once.
GROUP_DOCUMENTS, COPIES_AT_ONCE = 8192, 32
#: Steps of the response, between -30 and 30, among which thresholds are chosen.
STEPS = 512
EPOCHS, RATE, SEED = 4, 0.05, 5
#: Texts are toxic from this score on.
TOXIC_SCORE = 0.7
_OFFSETS = [(width, offset) for width in WIDTHS for offset in range(width)]


class ToxicityModel(NamedTuple):
    #: Per bucket, its part in every filter at every offset.
    parts: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float
    #: Response at which texts turn toxic, by recognised language; the last for none.
    thresholds: np.ndarray


def word_buckets(block: TextBlock) -> np.ndarray:
    """Buckets of every word: one for the word and one for each beginning."""
    hashes = [block.word_hashes]
    hashes += [
        block.hashes(block.word_starts, np.minimum(block.word_ends, block.word_starts + length)) + np.uint64(length)
        for length in BEGINNINGS
    ]
    return np.stack([(h >> np.uint64(20)) % np.uint64(BUCKETS) for h in hashes], axis=1).astype(np.uint16)


def pooled(parts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of each filter in each text, and the word where it begins.

    ``parts`` has the words' parts in the filters, by offset. A text shorter than a
    filter gives it no response.
    """
    count = len(bounds) - 1
    best = np.full((count, len(WIDTHS) * FILTERS), -np.inf, np.float32)
    places = np.zeros(best.shape, np.int64)
    parts = parts.reshape(len(parts), len(_OFFSETS), FILTERS)
    for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        column = 0
        for at, width in enumerate(WIDTHS):
            if end - start >= width:
                response = parts[start : end - width + 1, column]
                for offset in range(1, width):
                    response = response + parts[start + offset : end - width + 1 + offset, column + offset]
                where = response.argmax(axis=0)
                span = slice(at * FILTERS, (at + 1) * FILTERS)
                best[row, span], places[row, span] = response[where, range(FILTERS)], where + start
            column += width
    return best, places


class Weights(NamedTuple):
    """What training changes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def packed(self) -> bytes:
        return b"".join(part.astype(np.float32).tobytes() for part in self)

    def unpacked(self, packed: np.ndarray) -> Weights:
        """Weights of the same shapes from their numbers in a row."""
        ends = np.cumsum([part.size for part in self])
        return Weights(*(part.reshape(own.shape) for part, own in zip(np.split(packed, ends[:-1]), self, strict=True)))


def starting_weights(held: np.ndarray, documents: np.ndarray) -> Weights:
    """Embeddings start from how much more often a bucket occurs in toxic texts.

    ``held`` has the number of clean and of toxic documents with each bucket, ``documents``
    that of all.
    """
    rng = np.random.default_rng(SEED)
    share = (held + 0.5) / (documents[:, None] + 1)
    embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    seen = held.sum(axis=0) >= 3
    embedding[:, 0] = np.where(seen, np.clip(np.log(share[1] / share[0]), -2, 4) / 4, 0)
    filters = rng.normal(0, 0.1, (DIMENSIONS, len(_OFFSETS), FILTERS)).astype(np.float32)
    filters[0, :, 0] = 1
    count = len(WIDTHS) * FILTERS
    return Weights(embedding, filters, np.zeros(count, np.float32), np.full(count, 0.3, np.float32), np.full(1, -1, np.float32))


def train(start: Weights, texts: list[np.ndarray], toxic: np.ndarray) -> Weights:
    """Stochastic gradient descent on the logistic loss; ``texts`` holds the buckets of each text's words."""
    rng = np.random.default_rng(SEED)
    embedding, filters, filter_bias, output, bias = (part.copy() for part in start)
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch)
        for number in rng.permutation(len(texts)):
            text = texts[number]
            if not len(text):
                continue
            vectors = embedding[text].sum(axis=1)
            best, places = pooled(vectors @ filters.reshape(DIMENSIONS, -1), np.array([0, len(text)]))
            response = np.maximum(best[0] + filter_bias, 0)
            error = 1 / (1 + np.exp(-(response @ output + bias[0]))) - toxic[number]
            slopes = np.where(response > 0, error * output, 0)
            output -= rate * error * response
            bias -= rate * error
            filter_bias -= rate * slopes
            for at in np.flatnonzero(slopes):
                width = WIDTHS[at // FILTERS]
                for offset in range(width):
                    cell = _OFFSETS.index((width, offset)), at % FILTERS
                    word = places[0, at] + offset
                    moved = rate * slopes[at]
                    embedding[text[word]] -= moved * filters[:, cell[0], cell[1]]
                    filters[:, cell[0], cell[1]] -= moved * vectors[word]
    return Weights(embedding, filters, filter_bias, output, bias)


def responses(model: ToxicityModel, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Raw response of the classifier to each text; a text without words gives the bias."""
    parts = model.parts[buckets[:, 0]]
    for column in range(1, buckets.shape[1]):
        parts += model.parts[buckets[:, column]]
    best, _ = pooled(parts, bounds)
    return np.maximum(best + model.filter_bias, 0) @ model.output + model.bias


def calibrate(response: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The threshold at the least cost of errors, in the middle of the gap where it lies; of several, the middle one.

    Texts are toxic from a likelihood of TOXIC_SCORE on, so a false alarm costs more than a miss.
    ``toxic`` and ``clean`` count the documents with each response.
    """
    order = np.argsort(response, kind="stable")
    ranked, toxic, clean = response[order], toxic[order], clean[order]
    missed, alarms = np.concatenate(([0], np.cumsum(toxic))), np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    cost = ((1 - TOXIC_SCORE) * missed + TOXIC_SCORE * alarms).round(6)
    best = np.flatnonzero(cost == cost.min())
    cut = int(best[len(best) // 2])
    below, above = ranked[max(cut - 1, 0)], ranked[min(cut, len(ranked) - 1)]
    return float((below + above) / 2)


def bucket_lists(words: pa.Array) -> list[np.ndarray]:
    """The stored buckets of each text's words."""
    return [np.frombuffer(text, np.uint16).reshape(-1, 1 + len(BEGINNINGS)) for text in words.to_pylist()]


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with a label: ``toxic``, its ``words`` as buckets, its recognised ``language``, and ``checks``.

    A quarter, marked by ``checks``, is kept from training to choose thresholds. Where an id
    has several labels, the highest counts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, lower=True, separators=~WORD_BYTES, block_bytes=1 << 19):
            buckets, bounds = word_buckets(block), block.word_bounds
            words = [buckets[start:end].tobytes() for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch(
                [block.rows.column("doc_id"), pa.array(words, pa.binary()), guess_language(block)], ["doc_id", "words", "language"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic").cast("long") > 0).cast("long").alias("toxic"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    words = texts.where(F.col("doc_id").isNotNull()).mapInArrow(scan, "doc_id long, words binary, language long")
    checks = F.pmod(F.xxhash64(F.lit("checks"), "doc_id"), F.lit(4)) == 3
    return words.join(known.hint("merge"), "doc_id").withColumn("checks", checks)


def count_buckets(rows: DataFrame) -> np.ndarray:
    """In how many clean and in how many toxic documents each bucket occurs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(bucket_lists(batch.column("words")), batch.column("toxic").to_pylist(), strict=True):
                held[label, np.unique(text)] += 1
        toxic, bucket = np.nonzero(held)
        yield pa.record_batch([toxic, bucket, held[toxic, bucket]], ["toxic", "bucket", "documents"])

    found = rows.select("words", "toxic").mapInArrow(scan, "toxic long, bucket long, documents long")
    found = found.groupBy("toxic", "bucket").agg(F.sum("documents").alias("documents")).toArrow()  # at most 2 * BUCKETS rows
    held = np.zeros((2, BUCKETS))
    held[found.column("toxic").to_numpy(), found.column("bucket").to_numpy()] = found.column("documents").to_numpy()
    return held


def train_copies(rows: DataFrame, start: Weights, documents: int) -> Weights:
    """Train a copy of the classifier on each group of documents, and average the copies."""
    copy = "part long, documents long, weights binary"

    def train_one(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        weights = train(start, bucket_lists(group.column("words")), group.column("toxic").to_numpy())
        return pa.table({"part": [key[0].as_py()], "documents": [len(group)], "weights": pa.array([weights.packed()], pa.binary())})

    def average(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        counts, total = group.column("documents").to_pylist(), 0.0
        for count, weights in zip(counts, group.column("weights"), strict=True):
            total = total + np.frombuffer(weights.as_py(), np.float32).astype(float) * (count / sum(counts))
        return pa.table({"part": [key[0].as_py()], "documents": [sum(counts)], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    groups = -(-documents // GROUP_DOCUMENTS)
    parts = rows.select("doc_id", "words", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    copies = parts.groupBy("group").applyInArrow(train_one, copy)
    while groups > 1:
        together = F.floor(F.col("part") / COPIES_AT_ONCE).alias("group")
        copies = copies.select("*", together).groupBy("group").applyInArrow(average, copy)
        groups = -(-groups // COPIES_AT_ONCE)
    found = copies.toArrow()
    return start.unpacked(np.frombuffer(found.column("weights")[0].as_py(), np.float32)) if len(found) else start


def choose_thresholds(rows: DataFrame, model: ToxicityModel) -> np.ndarray:
    """The response at which texts of each language turn toxic; the last holds for all other texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bucket_lists(batch.column("words"))
            response = np.array([responses(model, text, np.array([0, len(text)]))[0] for text in texts])
            step = np.rint(np.clip(response, -30, 30) * STEPS).astype(np.int64)
            yield pa.record_batch([batch.column("language"), step, batch.column("toxic")], ["language", "step", "toxic"])

    found = rows.select("words", "language", "toxic").mapInArrow(scan, "language long, step long, toxic long")
    found = found.groupBy("language", "step").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow()
    if not len(found):
        return np.zeros(1)
    language, step, toxic, clean = (found.column(name).to_numpy() for name in ("language", "step", "toxic", "clean"))
    common = calibrate(step / STEPS, toxic, clean)
    thresholds = []
    for code in range(language.max() + 1):
        own = language == code
        enough = min(toxic[own].sum(), clean[own].sum()) >= 10
        thresholds.append(calibrate(step[own] / STEPS, toxic[own], clean[own]) if enough else common)
    return np.array([*thresholds, common])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from all documents that have a label. None unless both classes occur."""
    rows = materialize(labelled_words(docs, labels), "labelled-words")
    sizes = {(row.toxic, row.checks): row["count"] for row in rows.groupBy("toxic", "checks").count().collect()}
    if len({toxic for toxic, _ in sizes}) < 2:
        return None
    learned = rows.where(~F.col("checks"))
    documents = np.array([sizes.get((toxic, False), 0) for toxic in (0, 1)])
    weights = starting_weights(count_buckets(learned), documents)
    if documents.sum():
        weights = train_copies(learned, weights, int(documents.sum()))
    parts = weights.embedding @ weights.filters.reshape(DIMENSIONS, -1)
    model = ToxicityModel(parts, weights.filter_bias, weights.output, float(weights.bias[0]), np.zeros(1))
    return model._replace(thresholds=choose_thresholds(rows.where("checks"), model))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Toxicity of every document, from its text alone.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_SCORE`` on).
    Null and empty texts are scored as texts without words; without a model all scores
    are 0. One row per row given; other columns are ignored.
    """
    shift = np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, lower=True, separators=~WORD_BYTES, block_bytes=1 << 19):
            score = np.zeros(block.count)
            if model:
                response = responses(model, word_buckets(block), block.word_bounds)
                language = guess_language(block)
                language = np.where(language < len(model.thresholds) - 1, language, -1)
                score = 1 / (1 + np.exp(-np.clip(response - model.thresholds[language] + shift, -30, 30)))
            yield pa.record_batch(
                [block.rows.column("doc_id"), score, pa.array(score >= TOXIC_SCORE).cast(pa.int32())],
                ["doc_id", "score", "predicted"],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(scan, "doc_id long, score double, predicted int")


def held_out_from_toxicity() -> F.Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents of the dataset, learned from labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out_from_toxicity())
    return score_toxicity(docs, fit_toxicity(docs.where(~held_out_from_toxicity()), labels)).select(
        "doc_id", held_out_from_toxicity().alias("held_out"), "score", "predicted"
    )
