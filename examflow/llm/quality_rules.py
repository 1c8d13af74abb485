"""Quality rules: repetition limits, and divergence from how a language is written.

Two histograms describe a document: its classes of characters, and its use of very
common words. References for each language come from all documents of the corpus.
A document far from every reference, by Jensen-Shannon distance, is dropped.
Letters count alike in every script, so the classes of characters judge any prose; the
use of common words judges only texts in a language that has a list of them. Documents
too short for a histogram to mean anything are judged by the repetition limits alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.scanning import CONTINUATION, LINE_FEED, SPACE, TextBlock, mix, segment_sums, text_blocks, window_hashes, word_codes
from examflow.session import materialize
from examflow.tables import read_table

#: Very common words by language.
COMMON_WORDS = {
    "de": "der die das und zu den mit von ist nicht ein eine sich auf dem des im für auch als",
    "en": "the of and to a in is that it for was on as with be by at this are from",
    "es": "el la de que y a en los se del las un por con no una su para es al",
    "fr": "le la les de des et à un une du en que qui dans est pour par sur pas au",
}

#: Characters counted as symbols by the repetition limits' report.
SYMBOLS = b"#*$%&|<>"
#: Words in a window looked up for repetition.
WINDOW = 8
#: Documents with fewer words, or with a larger share of repeated words, fail.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

#: Lengths from which a histogram counts, and distances beyond which a document is dropped.
MIN_CHARACTERS, MIN_COMMON_WORDS_LENGTH = 200, 100
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.13, 0.27
#: A text without a language label is taken to be in a language if it uses the common
#: words at least this much as often as its other texts do.
LEAST_COMMON_SHARE = 0.6
#: Labels of texts: none, or a language without a list of common words.
UNLABELLED, OTHER_LANGUAGE = -1, -2


def _byte_classes() -> np.ndarray:
    """Class of each byte: letter, capital, digit, white space, sentence mark, symbol.

    Characters beyond ASCII count by their first byte: C2, E2, EF and F0 on begin signs and
    pictures, the others letters.
    """
    classes = np.full(256, 5)
    classes[97:123], classes[65:91], classes[48:58], classes[0xC3:0xEF] = 0, 1, 2, 0
    classes[0xE2] = 5
    classes[SPACE] = 3
    classes[list(b".,;:!?'\"()-")] = 4
    return classes


N_CLASSES = 6
_CLASS_OF_BYTE = np.eye(N_CLASSES, dtype=np.int64)[_byte_classes()]
_CLASS_OF_BYTE[CONTINUATION] = 0
_LANGUAGES = list(COMMON_WORDS)
_LISTED = {word: code for code, word in enumerate(sorted({w for words in COMMON_WORDS.values() for w in words.split()}))}
_IN_LANGUAGE = np.array([[word in words.split() for word in _LISTED] for words in COMMON_WORDS.values()])


def repeated_lines(block: TextBlock) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    ends = np.flatnonzero(block.data == LINE_FEED)
    starts = np.concatenate((block.bounds[:1], ends[:-1] + 1))
    words = np.diff(np.searchsorted(block.word_starts, np.append(starts, len(block.data))))
    starts, ends = starts[words > 0], ends[words > 0]
    owners = np.searchsorted(block.bounds, starts, "right") - 1
    _, first = np.unique(mix(block.hashes(starts, ends) + owners.astype(np.uint64)), return_index=True)
    again = np.ones(len(starts), bool)
    again[first] = False
    return np.bincount(owners[again], minlength=block.count)


def repeated_words(block: TextBlock, window: int = WINDOW) -> np.ndarray:
    """Per text, words that lie in a window found twice or more in the text."""
    owners = block.word_owners
    codes = window_hashes(block.word_hashes, window)
    codes = mix(codes + owners[: len(codes)].astype(np.uint64))
    inside = owners[: len(codes)] == owners[window - 1 :]
    ordered = np.sort(codes[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(block.count, np.int64)
    places = np.flatnonzero(inside)[np.isin(codes[inside], twice)]
    steps = np.zeros(len(owners) + 1, np.int64)
    np.add.at(steps, places, 1)
    np.add.at(steps, places + window, -1)
    return segment_sums(np.cumsum(steps[:-1]) > 0, block.word_bounds)


def _common_word_counts(block: TextBlock) -> np.ndarray:
    """Per text, how often each listed word occurs, written small or with a capital."""
    forms = word_codes([*_LISTED, *(word.capitalize() for word in _LISTED)])
    order = np.argsort(forms)
    place = np.searchsorted(forms[order], block.word_hashes).clip(max=len(forms) - 1)
    hit = forms[order][place] == block.word_hashes
    cells = block.word_owners[hit] * len(_LISTED) + order[place[hit]] % len(_LISTED)
    return np.bincount(cells, minlength=block.count * len(_LISTED)).reshape(block.count, -1)


def _likeliest_language(common: np.ndarray) -> np.ndarray:
    by_language = common @ _IN_LANGUAGE.T
    return np.where(by_language.any(axis=1), by_language.argmax(axis=1), -1)


def guess_language(block: TextBlock) -> np.ndarray:
    """Per text, the place in ``COMMON_WORDS`` of the language whose words it uses most, or -1."""
    return _likeliest_language(_common_word_counts(block))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        counts = block.byte_counts
        characters = counts * ~CONTINUATION
        common = _common_word_counts(block)
        yield pa.record_batch(
            [
                block.rows.column("doc_id"),
                block.rows.column("label"),
                np.diff(block.word_bounds),
                characters[:, ~SPACE].sum(axis=1),
                counts[:, list(SYMBOLS)].sum(axis=1),
                repeated_lines(block),
                repeated_words(block),
                _likeliest_language(common),
                pa.array(list(counts @ _CLASS_OF_BYTE), pa.list_(pa.int64())),
                pa.array(list(common), pa.list_(pa.int64())),
            ],
            ["doc_id", "label", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "language", "classes", "common"],
        )


def measure(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every document (null text: none of anything).

    ``label`` numbers the language that a column ``lang`` names, if there is one.
    """
    label = F.lit(UNLABELLED)
    if "lang" in docs.columns:
        listed = F.array_position(F.array(*map(F.lit, _LANGUAGES)), F.col("lang").cast("string")) - 1
        label = F.when(F.col("lang").isNull(), UNLABELLED).when(listed < 0, OTHER_LANGUAGE).otherwise(listed)
    columns = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), label.cast("long").alias("label")
    )
    return columns.mapInArrow(
        _measure,
        "doc_id long, label long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "language long, classes array<long>, common array<long>",
    )


def js_distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts from a reference."""
    p = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1e-300)
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        ratio = np.divide(x, middle, out=np.ones_like(middle), where=(x > 0) & (middle > 0))
        return (x * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def language_references(measured: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By language, the summed histograms of its documents that keep the repetition limits.

    One row per language of ``COMMON_WORDS`` reaches the driver.
    """
    fit = measured.where((F.col("language") >= 0) & (F.col("label") != OTHER_LANGUAGE) & ~base_failed())

    def total(column: str, size: int) -> F.Column:
        return F.array(*[F.sum(F.col(column)[i] / F.col("n_words")) for i in range(size)]).alias(column)

    rows = fit.groupBy("language").agg(
        total("classes", N_CLASSES), total("common", len(_LISTED)), F.count("*").alias("documents")
    )
    return {
        row.language: (np.array(row.classes), np.append(row.common, row.documents - sum(row.common)))
        for row in rows.collect()
    }


def in_listed_language(label: np.ndarray, common: np.ndarray, n_words: np.ndarray, references: dict) -> np.ndarray:
    """Which texts are in a language with a reference: by their label, or by their use of its common words."""
    usual = np.full(len(_LANGUAGES), np.inf)
    for language, (_, words) in references.items():
        usual[language] = (words[:-1] @ _IN_LANGUAGE[language]) / words.sum()
    shares = (common @ _IN_LANGUAGE.T) / np.maximum(n_words, 1)[:, None]
    labelled = np.isin(label, list(references))
    return labelled | ((label == UNLABELLED) & (shares >= LEAST_COMMON_SHARE * usual).any(axis=1))


def base_failed() -> F.Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, and the distances
    ``character_distance`` and ``word_distance`` from the nearest language (null for
    texts too short for them, or when no language has a reference; ``word_distance`` also
    for texts in other languages than these). A column ``lang`` may name the language of a
    text. Null and empty texts count 0 of everything and fail. One row per row given; other
    columns are ignored.
    """
    measured = materialize(measure(docs), "quality-measures")
    references = language_references(measured)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = batch.column("n_words").to_numpy()
            classes = np.array(batch.column("classes").to_pylist(), np.int64).reshape(-1, N_CLASSES)
            common = np.array(batch.column("common").to_pylist(), np.int64).reshape(-1, len(_LISTED))
            words = np.column_stack((common, n_words - common.sum(axis=1)))
            long_text = classes.sum(axis=1) >= MIN_CHARACTERS
            listed = in_listed_language(batch.column("label").to_numpy(), common, n_words, references)
            many_words = (n_words >= MIN_COMMON_WORDS_LENGTH) & listed
            known = bool(references)
            near = np.min([js_distance(classes, c) for c, _ in references.values()], axis=0) if known else n_words * 0.0
            usual = np.min([js_distance(words, w) for _, w in references.values()], axis=0) if known else n_words * 0.0
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            odd = (long_text & (near > MAX_CHARACTER_DISTANCE)) | (many_words & (usual > MAX_WORD_DISTANCE))
            yield pa.record_batch(
                [
                    *(batch.column(name) for name in _REPORTED),
                    ~failed & ~odd,
                    pa.array(near, mask=~(long_text & known)),
                    pa.array(usual, mask=~(many_words & known)),
                ],
                [*_REPORTED, "kept", "character_distance", "word_distance"],
            )

    return measured.withColumn("base_failed", base_failed()).mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, character_distance double, word_distance double",
    )


_REPORTED = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents of the dataset."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))
