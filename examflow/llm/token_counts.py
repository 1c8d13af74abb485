"""Token counts of whole texts by finite-state transducers.

A first transducer reads classes of characters and marks where the words of the
tokenizer begin. Texts are cut into chunks of equal length; the map from state to
state that each chunk stands for is found for all chunks at once, and a parallel
prefix scan composes the maps, so that every chunk knows the state it starts in.
A second transducer, over the characters of a word, emits the number of tokens; each
different word passes it once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.bpe import BpeTransducer
from examflow.llm.scanning import mix, segment_sums, span_hashes, text_blocks
from examflow.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Documents with more tokens are flagged.
TOKEN_LIMIT = 512
#: Words whose counts a task remembers.
REMEMBERED_WORDS = 300_000

#: Classes of characters: white space other than the space, letters by their part in
#: the endings 's 't 'm 'd 're 've 'll, digits, the apostrophe, everything else, and
#: the end of a text.
SPACE, WHITE, LETTER, SHORT, OPENS_E, CLOSES_E, DOUBLE_L, DIGIT, APOSTROPHE, OTHER, END = range(11)
#: States: what the current word is made of so far.
(AT_START, IN_LETTERS, IN_DIGITS, IN_OTHERS, AFTER_SPACE, AFTER_WHITE, AT_APOSTROPHE, WANTS_E, WANTS_L, CLOSED) = range(10)
#: What a transition marks: a word begins here, or began one character before.
HERE, BEFORE = 1, 2


def word_transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks by state and class."""
    follow = np.zeros((10, 11), np.uint8)
    marks = np.zeros((10, 11), np.uint8)
    letters = (LETTER, SHORT, OPENS_E, CLOSES_E, DOUBLE_L)
    plain = {SPACE: AFTER_SPACE, WHITE: AFTER_WHITE, DIGIT: IN_DIGITS, APOSTROPHE: AT_APOSTROPHE, OTHER: IN_OTHERS, END: AT_START}
    plain |= dict.fromkeys(letters, IN_LETTERS)
    for state in range(10):
        for kind, after in plain.items():
            follow[state, kind], marks[state, kind] = after, HERE
    for kind in letters:
        marks[IN_LETTERS, kind] = 0
    marks[IN_DIGITS, DIGIT] = 0
    for state in (IN_OTHERS, AT_APOSTROPHE):
        for kind in (OTHER, APOSTROPHE):
            follow[state, kind], marks[state, kind] = IN_OTHERS, 0
    for state in (AFTER_SPACE, AFTER_WHITE):
        marks[state, [SPACE, WHITE]] = 0  # white space goes on
        for kind in (*letters, DIGIT, OTHER, APOSTROPHE):  # its last character stands apart, a space with what follows
            marks[state, kind] = BEFORE if state == AFTER_SPACE else BEFORE | HERE
    follow[AFTER_SPACE, APOSTROPHE] = IN_OTHERS
    for kind, after in ((SHORT, CLOSED), (OPENS_E, WANTS_E), (DOUBLE_L, WANTS_L)):
        follow[AT_APOSTROPHE, kind], marks[AT_APOSTROPHE, kind] = after, 0
    for state, closing in ((WANTS_E, CLOSES_E), (WANTS_L, DOUBLE_L)):
        marks[state] |= BEFORE  # no such ending: the letter before began a word
        marks[state, list(letters)] = BEFORE
        follow[state, closing], marks[state, closing] = CLOSED, 0
    return follow, marks


FOLLOW, MARKS = word_transitions()


@cache
def character_classes() -> np.ndarray:
    """Class of every code point."""
    import regex

    classes = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", WHITE)):
        for match in regex.finditer(pattern, points):
            classes[ord(match[0][0]) : ord(match[0][-1]) + 1] = kind
    for characters, kind in ((" ", SPACE), ("stmd", SHORT), ("rv", OPENS_E), ("e", CLOSES_E), ("l", DOUBLE_L), ("'", APOSTROPHE)):
        classes[[ord(character) for character in characters]] = kind
    return classes


def word_starts(classes: np.ndarray, chunk: int = 1024) -> np.ndarray:
    """Where words begin in a row of character classes that starts a text."""
    count = -(-len(classes) // chunk)
    steps = np.full(count * chunk, END, np.uint8)
    steps[: len(classes)] = classes
    steps = np.ascontiguousarray(steps.reshape(count, chunk).T)
    flat = FOLLOW.ravel()
    maps = np.tile(np.arange(10, dtype=np.uint8), (count, 1)).T.copy()
    for kinds in steps:
        maps = flat[maps * np.uint8(11) + kinds]
    reach = 1
    while reach < count:  # maps[:, i] comes to cover all chunks up to i
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    state = np.concatenate(([AT_START], maps[AT_START, :-1])).astype(np.uint8)
    marks = np.empty_like(steps)
    for row, kinds in enumerate(steps):
        cell = state * np.uint8(11) + kinds
        marks[row] = MARKS.ravel()[cell]
        state = flat[cell]
    marks = marks.T.ravel()[: len(classes)]
    begins = (marks & HERE) > 0
    begins[:-1] |= (marks[1:] & BEFORE) > 0
    return np.flatnonzero(begins)


class TokenCounter:
    """Counts tokens as the library does for a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.transducer = BpeTransducer(path)
        self.known: dict[int, int] = {}

    def count(self, joined: str, bounds: np.ndarray) -> np.ndarray:
        """Tokens of texts that lie end to end, each closed by one line feed."""
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = character_classes()[points]
        classes[bounds[1:] - 1] = END
        starts = word_starts(classes)
        ends = np.append(starts[1:], len(points))
        codes, first, place = np.unique(
            span_hashes(mix(points + np.uint64(1)), starts, ends), return_index=True, return_inverse=True
        )
        if len(self.known) > REMEMBERED_WORDS:
            # The words met first are the most common ones.
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        counts = np.empty(len(codes), np.int64)
        for row, (code, start, end) in enumerate(zip(codes.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True)):
            tokens = self.known.get(code)
            if tokens is None:
                tokens = self.known[code] = self.transducer.count(joined[start:end])
            counts[row] = tokens
        each = counts[place]
        closing = np.searchsorted(starts, bounds[1:] - 1)
        each[closing] = 0
        totals = segment_sums(each, np.searchsorted(starts, bounds))
        if any(token in joined for token in self.special):
            for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), (bounds[1:] - 1).tolist(), strict=True)):
                text = joined[start:end]
                if any(token in text for token in self.special):
                    totals[row] = len(self.library.encode(text, add_special_tokens=False).ids)
        return totals


@cache
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every document, without added special tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. A null text
    counts as empty and has no tokens. The written form of a special token inside a
    text counts as the library reads it: as that one token. One row per row given;
    other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_path)
        for block in text_blocks(batches, block_bytes=1 << 19):
            characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            n_tokens = counter.count(block.data.tobytes().decode("utf-8"), characters[block.bounds])
            yield pa.record_batch(
                [block.rows.column("doc_id"), np.diff(block.bounds) - 1, n_tokens, pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents of the dataset."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path)
