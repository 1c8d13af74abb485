"""Scan whole texts inside Arrow batches as byte arrays, without a Python object per word.

A task reads its documents in blocks of about a megabyte. Every text in a block is
followed by one line feed, so words and lines never run across documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

LINE_FEED = 10
_LINE_END, _NOTHING = (pa.scalar(text, pa.large_string()) for text in ("\n", ""))
#: White space between words: the space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Letters and digits, and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes that do not begin a UTF-8 character.
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
#: Lower-cases A to Z and leaves every other byte as it is.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count-1, modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


#: The tables stay with a worker, so they grow by no more than a text needs.
_POWER_STEP = 1 << 18
_POWERS = {_BASE: powers(_BASE, 1 << 16), _INVERSE: powers(_INVERSE, 1 << 16)}


def _power_table(base: int, count: int) -> np.ndarray:
    if len(_POWERS[base]) < count:
        _POWERS[base] = powers(base, -(-count // _POWER_STEP) * _POWER_STEP)
    return _POWERS[base][:count]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every bit of the result depends on every bit given."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span, from running sums.

    ``values`` are 64-bit codes; equal spans have equal hashes wherever they stand.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    inverse = _power_table(_INVERSE, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_codes(words: Sequence[str]) -> np.ndarray:
    """The hashes that these words have in a text."""
    parts = [np.frombuffer(word.encode(), np.uint8) for word in words]
    ends = np.cumsum([len(part) for part in parts])
    return span_hashes(_BYTE_CODES[np.concatenate(parts)], np.concatenate(([0], ends[:-1])), ends)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive codes (none if there are fewer)."""
    count = max(0, len(codes) - size + 1)
    total = np.zeros(count, np.uint64)
    for shift in range(size):
        total = total * np.uint64(_BASE) + codes[shift : shift + count]
    return mix(total)


@dataclass
class TextBlock:
    """Some rows of a batch with their texts laid end to end."""

    rows: pa.RecordBatch
    data: np.ndarray
    #: Start of every text in ``data``, and the end of the last.
    bounds: np.ndarray
    #: Which bytes separate words.
    separators: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        gap = self.separators[self.data]
        change = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if len(gap) and not gap[0]:
            change = np.concatenate(([0], change))
        return change[::2], change[1::2]

    @property
    def word_starts(self) -> np.ndarray:
        return self._edges[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.word_starts, self.bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_CODES[self.data], self.word_starts, self.word_ends)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """Which text of the block each word belongs to."""
        return np.repeat(np.arange(self.count), np.diff(self.word_bounds))

    @cached_property
    def byte_counts(self) -> np.ndarray:
        """How often each text holds each byte value, its closing line feed left out."""
        counts = np.empty((self.count, 256), np.int64)
        for row, (start, end) in enumerate(zip(self.bounds[:-1].tolist(), (self.bounds[1:] - 1).tolist(), strict=True)):
            counts[row] = np.bincount(self.data[start:end], minlength=256)
        return counts

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(_BYTE_CODES[self.data], starts, ends)


def text_blocks(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    lower: bool = False,
    separators: np.ndarray = SPACE,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[TextBlock]:
    """Cut Arrow batches into blocks of whole texts; a null text counts as empty.

    ``lower`` lower-cases A to Z. ``separators`` says which bytes part words and
    must include the line feed.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        sizes = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + block_bytes, "right")) - 1)
            part = pc.binary_join_element_wise(texts.slice(first, last - first), _LINE_END, _NOTHING)
            bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
            yield TextBlock(
                batch.slice(first, last - first),
                ASCII_LOWER[data] if lower else data,
                bounds - bounds[0],
                separators,
            )
            first = last


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; an empty segment gives 0."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[bounds])
