"""Pack tokenized documents into training sequences by minimum bin slack.

Each task packs the documents it reads. Whole windows are cut from long documents;
for the lengths that remain, a subset-sum over a bitset finds the multiset that fills
each window best. Lengths left at the end of a task fill sequences whose length is a
power of two, which need no padding either.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.bpe import byte_characters
from examflow.tables import read_table

#: Tokens of a sequence, and the token that ends every document.
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokens that are packed together, and words whose tokens a task remembers.
BLOCK_TOKENS = 1 << 20
REMEMBERED_WORDS = 600_000
#: Words that a worker keeps from one task to the next.
KEPT_WORDS = 300_000
#: Up to here no character composes with another one.
LAST_LATIN = "\u024f"


class WordTokenizer(dict[str, bytes]):
    """Token ids of texts, looked up by word.

    The tokenizer lower-cases, drops white space and never joins tokens across it, so the
    ids of a text are those of its words in a row, and a word is encoded only once.
    The library's model merges the parts of a word. Words with characters beyond the Latin
    ones, or with the written form of a special token, go through the whole library.
    """

    def __init__(self, path: str) -> None:
        import regex
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.library = Tokenizer.from_file(path)
        self.merge = self.library.model.tokenize
        self.characters = byte_characters()
        self.parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.encoded: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._word(word)
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.encoded.get(part)
        if ids is None:
            shown = "".join([self.characters[byte] for byte in part.encode("utf-8")])
            ids = self.encoded[part] = array("I", [token.id for token in self.merge(shown)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if "<|" in word or (not word.isascii() and max(word) > LAST_LATIN):
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        word = word.lower()
        if word.isalpha():
            return self._part(word)
        if word[-1] in ",.;:!?" and word[:-1].isalpha():
            return self._part(word[:-1]) + self._part(word[-1])
        return b"".join(map(self._part, self.parts(word)))

    def forget(self, kept: int) -> None:
        """Remember only the words met first, which are the most common ones."""
        for known in (self, self.encoded):
            while len(known) > kept:
                known.popitem()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if len(self) > REMEMBERED_WORDS:
            self.forget(REMEMBERED_WORDS // 2)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker: its tables and the common words are the same for each."""
    return WordTokenizer(path)


@dataclass
class Piece:
    """Part of a document: its row, its token ids and where the part starts."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int

    def split(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.ids, self.start, length), Piece(
            self.doc_id, self.ids, self.start + length, self.length - length
        )


def best_filling(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """Which multiset of lengths (given with their counts) comes closest to a capacity, from below.

    Bit ``n`` of the reach says that some multiset sums to ``n``; the reach before
    each step shows on the way back which lengths were used.
    """
    reach, full = 1, (1 << (capacity + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted(lengths, reverse=True):
        left = min(lengths[length], capacity // length)
        group = 1
        while left and not reach >> capacity:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= (reach << (length * group)) & full
            left -= group
            group *= 2
    total = reach.bit_length() - 1
    used: dict[int, int] = defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            used[length] += group
            total -= length * group
    return dict(used)


@dataclass
class Packer:
    """Fills sequences with pieces of documents; pieces that fill none yet wait."""

    capacity: int
    waiting: dict[int, list[Piece]] = field(default_factory=lambda: defaultdict(list))
    tokens: int = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece in; windows that it fills alone come out at once."""
        while piece.length >= self.capacity:
            window, piece = piece.split(self.capacity)
            yield [window]
        self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        if piece.length:
            self.waiting[piece.length].append(piece)
            self.tokens += piece.length

    def _take(self, length: int) -> Piece:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def fill(self) -> Iterator[list[Piece]]:
        """Full sequences, as long as enough tokens wait."""
        while self.tokens >= self.capacity:
            yield self._sequence(self.capacity)

    def finish(self) -> Iterator[list[Piece]]:
        """What still waits, as sequences whose lengths are powers of two."""
        yield from self.fill()
        while self.tokens:
            yield self._sequence(1 << (self.tokens.bit_length() - 1))

    def _sequence(self, capacity: int) -> list[Piece]:
        sequence = []
        fitting = [length for length in self.waiting if length <= capacity]
        if fitting:  # the longest first: it is the hardest to place later
            sequence.append(self._take(max(fitting)))
        slack = capacity - sum(piece.length for piece in sequence)
        counts = {length: len(pieces) for length, pieces in self.waiting.items() if length <= slack}
        for length, count in best_filling(counts, slack).items():
            sequence += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack:  # no multiset fills it: cut the longest piece that waits
            first, rest = self._take(max(self.waiting)).split(slack)
            sequence.append(first)
            self._wait(rest)
        return sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_OF_DOCUMENT,
    keep_tokenizer: bool = True,
) -> DataFrame:
    """Pieces of documents and their places in training sequences.

    Returns per piece ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``
    (with the closing ``end_token``), ``sequence_id`` and ``offset`` in the sequence.
    Every token lies in exactly one piece. A sequence is full or its length is a power
    of two. Null and empty texts give the end token alone; rows with equal or missing
    ``doc_id`` are packed one by one; other columns are ignored. ``sequence_tokens``
    must be a power of two or padding is needed at most once per task.

    With ``keep_tokenizer`` a worker keeps its tokenizer for the next task, which saves time.
    Without, it is freed with each task, for jobs whose other stages need the memory.
    """
    end = np.array([end_token], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path) if keep_tokenizer else WordTokenizer(tokenizer_path)
        packer = Packer(sequence_tokens)
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 40

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            columns: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    part = piece.ids[4 * piece.start : 4 * (piece.start + piece.length)]
                    row = (piece.doc_id, piece.start, piece.length, part, len(piece.ids) // 4, next_id, offset)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += piece.length
                next_id += 1
            if columns[0]:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _PIECE)

        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                windows: list[list[Piece]] = []
                for doc_id, text in zip(*(part.column(name).to_pylist() for name in ("doc_id", "text")), strict=True):
                    ids = tokenizer.encode(text or "") + end
                    windows += packer.add(Piece(doc_id, ids, 0, len(ids) // 4))
                yield from rows(iter(windows))
                if packer.tokens >= BLOCK_TOKENS:
                    yield from rows(packer.fill())
        yield from rows(packer.finish())
        tokenizer.forget(KEPT_WORDS)

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(
        pack,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


_PIECE = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the dataset's documents lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(read_table(spark, data_dir, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
