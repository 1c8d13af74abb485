"""Group spelling variants: words of a corpus that differ by one letter from a far more frequent word.

Two words one edit apart agree in the first half of either or in the second. Words are
dealt to shards by their halves, and every shard lays its words end to end and sorts all
their suffixes. A search reads a half exactly, then goes on across the other half with one
edit; each letter narrows a range of suffix ranks. First halves are searched in the words
read backwards and second halves in the words as they are, so both begin at an end of the
word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.scanning import CONTINUATION, TextBlock, mix, span_hashes, text_blocks
from examflow.session import materialize
from examflow.tables import read_table

MIN_LETTERS, MIN_COUNT = 6, 5
#: A word is a variant only of a word at least this many times as frequent.
TIMES_AS_FREQUENT = 5
#: One in so many words of a document loses a letter, to stand for slips of the pen.
SLIP_RATE = 199
#: Words that one shard holds, those of neighbouring lengths included.
WORDS_PER_SHARD = 20_000
#: Words searched for at the same time.
SEARCHED_AT_ONCE = 1 << 13
#: Longer runs of letters get their checksum one by one.
_SHORT = 48


# --- words of documents ---------------------------------------------------------------


def _checksum_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return steps


_CHECKSUM_STEPS = _checksum_steps()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of every span, continued from the checksum of what stands ``before`` it."""
    sums, sizes = before ^ np.uint32(0xFFFFFFFF), ends - starts
    order = np.argsort(-np.minimum(sizes, _SHORT + 1), kind="stable")
    order = order[np.count_nonzero(sizes > _SHORT) :]
    state, places, sizes_in_order = sums[order], starts[order], -sizes[order]
    for step in range(-int(sizes_in_order[0]) if len(order) else 0):
        reading = np.searchsorted(sizes_in_order, -step, "left")
        now = state[:reading]
        read = data[places[:reading] + step]
        state[:reading] = _CHECKSUM_STEPS[(now ^ read) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
    sums[order] = state
    sums ^= np.uint32(0xFFFFFFFF)
    for row in np.flatnonzero(sizes > _SHORT).tolist():
        sums[row] = zlib.crc32(data[starts[row] : ends[row]].tobytes(), int(before[row]))
    return sums


def _letter_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs of A-Z, a-z and U+00C0 to U+00FF, lower-cased."""
    # In UTF-8 the accented letters are two bytes, of which the first is always C3.
    accented = block.data == 0xC3
    letters = ((block.data >= 97) & (block.data <= 122)) | accented
    letters[1:] |= accented[:-1]
    edges = np.flatnonzero(np.diff(letters, prepend=False))
    return edges[::2], edges[1::2]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, lower=True):
        starts, ends = _letter_runs(block)
        letters_before = np.concatenate(([0], np.cumsum(~CONTINUATION[block.data])))
        letters = letters_before[ends] - letters_before[starts]
        long_enough = letters >= MIN_LETTERS
        starts, ends, letters = starts[long_enough], ends[long_enough], letters[long_enough]
        names = [b":" if i is None else b"%d:" % i for i in block.rows.column("doc_id").to_pylist()]
        named = np.array([zlib.crc32(name) for name in names], np.uint32)
        sums = checksums(block.data, starts, ends, named[np.searchsorted(block.bounds, starts, "right") - 1])
        slips = sums % SLIP_RATE == 0
        _, first, counts = np.unique(
            block.hashes(starts[~slips], ends[~slips]), return_index=True, return_counts=True
        )
        spans = zip(starts[~slips][first].tolist(), ends[~slips][first].tolist(), strict=True)
        words = [block.data[start:end].tobytes() for start, end in spans]
        for row in np.flatnonzero(slips & (letters > MIN_LETTERS)).tolist():
            word = block.data[starts[row] : ends[row]].tobytes().decode()
            lost = int(sums[row]) % len(word)
            words.append((word[:lost] + word[lost + 1 :]).encode())
        totals = np.concatenate((counts, np.ones(len(words) - len(counts), np.int64)))
        yield pa.record_batch([pa.array(words, pa.binary()).cast(pa.string()), totals], ["word", "n"])


def frequent_words(docs: DataFrame) -> DataFrame:
    """Stored words of at least MIN_LETTERS letters found MIN_COUNT times or more, with their count ``n``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return materialize(counts.where(F.col("n") >= MIN_COUNT), "frequent-words")


# --- search in ranges of suffix ranks -------------------------------------------------


class SuffixRanks:
    """Distinct words laid end to end, each closed by a mark, with all their suffixes sorted.

    ``steps`` holds, for every suffix rank, the letter before that suffix, sorted by letter
    and then by rank. Its place in ``steps`` is the rank of the suffix that begins with this
    letter, so one search in it moves a range of ranks on by a letter. Letters are
    numbered from 1; the mark is 0.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.lengths, count = lengths, len(lengths)
        self.marks = np.cumsum(lengths + 1) - 1
        self.size = len(letters) + count
        self.text = np.zeros(self.size, np.int64)
        inside = np.ones(self.size, bool)
        inside[self.marks] = False
        symbols, self.text[inside] = np.unique(letters, return_inverse=True)
        self.text[inside] += 1
        self.symbols = np.arange(1, len(symbols) + 1)
        order = self._sorted_suffixes()
        self.steps = np.sort(self.text[order - 1] * self.size + np.arange(self.size))
        self.words = np.searchsorted(self.marks, order)

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffixes by their letters up to the mark; equal ones in the order of the words."""
        places = np.arange(self.size)
        to_mark = np.repeat(self.marks, self.lengths + 1) - places
        ranks, known = self.text, 1
        while known <= self.lengths.max():
            following = np.where(to_mark >= known, ranks[np.minimum(places + known, self.size - 1)], 0)
            ranks = np.unique(ranks * (self.size + 1) + following, return_inverse=True)[1]
            known *= 2
        return np.argsort(ranks, kind="stable")

    def _extend(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Put a letter before the suffixes of every state (word, low, high)."""
        moved = states.copy()
        moved[1:] = np.searchsorted(self.steps, letters * self.size + states[1:])
        return moved

    def near_words(self, asking: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words one edit apart that agree in the last ``exact`` letters of the first.

        Words are read from their last letter to their first.
        """
        lengths, last = self.lengths[asking], self.marks[asking] - 1
        # Nothing read yet: the suffixes that begin with a mark.
        unchanged = np.stack((np.arange(len(asking)), np.zeros_like(asking), np.full_like(asking, len(self.lengths))))
        edited, found = np.zeros((3, 0), np.int64), []
        for step in range(int(lengths.max(initial=-1)) + 1):
            free = unchanged[:, exact[unchanged[0]] <= step]
            letters = np.tile(self.symbols, free.shape[1])
            inserted = self._extend(np.repeat(free, len(self.symbols), axis=1), letters)
            possible = inserted[1] < inserted[2]
            inserted, letters = inserted[:, possible], letters[possible]
            edited = np.concatenate((edited, inserted), axis=1)
            done = lengths[edited[0]] == step
            whole = self._extend(edited[:, done], np.int64(0))
            whole = whole[:, whole[1] < whole[2]]
            found.append((asking[whole[0]], self.words[self.steps[whole[1]]]))
            # Read this letter: after an edit, instead of it, or without one.
            edited = edited[:, ~done]
            edited = self._extend(edited, self.text[last[edited[0]] - step])
            more = lengths[inserted[0]] > step
            inserted, letters = inserted[:, more], letters[more]
            replaced = inserted[:, self.text[last[inserted[0]] - step] != letters]
            edited = np.concatenate((edited, replaced, free[:, lengths[free[0]] > step]), axis=1)
            edited = edited[:, edited[1] < edited[2]]
            unchanged = unchanged[:, lengths[unchanged[0]] > step]
            unchanged = self._extend(unchanged, self.text[last[unchanged[0]] - step])
        pairs = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [asking[:0]] * 2
        pairs = np.unique(pairs[0] * len(self.lengths) + pairs[1])
        return pairs // len(self.lengths), pairs % len(self.lengths)


def _agree_in_first_half(ranks: SuffixRanks, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    codes, half = mix(ranks.text.astype(np.uint64) + np.uint64(1)), ranks.lengths[one] // 2
    starts = ranks.marks - ranks.lengths
    hashes = [span_hashes(codes, starts[words], starts[words] + half) for words in (one, other)]
    return hashes[0] == hashes[1]


_NEAR_ROW = "word string, n_near long, form string, form_n long"


def _search_shard(table: pa.Table) -> pa.Table:
    """Number of near words and the most frequent of them, for the words that ask in a shard.

    A shard of second halves leaves out pairs that agree in the first half too.
    """
    first_halves = table.column("side")[0].as_py() == 0
    rows = table.group_by("word").aggregate([("n", "max"), ("asks", "max")]).sort_by("word")
    words = rows.column("word").combine_chunks()
    counts, asking = rows.column("n_max").to_numpy(), np.flatnonzero(rows.column("asks_max").to_numpy())
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    if first_halves:
        ends = np.cumsum(lengths)
        letters = letters[np.repeat(2 * ends - lengths - 1, lengths) - np.arange(len(letters))]
    ranks, pairs = SuffixRanks(letters, lengths), []
    for first in range(0, len(asking), SEARCHED_AT_ONCE):
        some = asking[first : first + SEARCHED_AT_ONCE]
        half = lengths[some] // 2
        pairs.append(ranks.near_words(some, half if first_halves else lengths[some] - half))
    one, other = (np.concatenate(part) for part in zip(*pairs, strict=True)) if pairs else (asking, asking)
    if not first_halves:
        new = ~_agree_in_first_half(ranks, one, other)
        one, other = one[new], other[new]
    order = np.lexsort((other, -counts[other], one))
    found, best, n_near = np.unique(one[order], return_index=True, return_counts=True)
    form = other[order][best]
    return pa.table(
        {"word": words.take(pa.array(found)), "n_near": n_near, "form": words.take(pa.array(form)), "form_n": counts[form]}
    )


# --- jobs -----------------------------------------------------------------------------


def near_forms(words: DataFrame) -> DataFrame:
    """Number of near words of each word and the most frequent one; words without any have no row.

    ``words`` holds distinct words of two letters or more with their count ``n``.
    """
    # A word asks in the shards of its own halves, and is found there by words one letter
    # shorter or longer, whose halves may be cut one letter earlier or later.
    size = F.length("word")
    cuts = []
    for change in (-1, 0, 1):
        first, second = (F.floor((size + n) / 2).cast("int") for n in (change, change + 1))
        for side, half in enumerate((F.left("word", first), F.right("word", second))):
            cuts.append(F.struct(F.lit(side).alias("side"), half.alias("half"), F.lit(change == 0).alias("asks")))
    shards = max(1, -(-words.count() // WORDS_PER_SHARD))
    copies = words.select("word", "n", F.inline(F.array(*cuts))).select(
        "word", "n", "side", "asks", F.pmod(F.xxhash64("half"), F.lit(shards)).alias("shard")
    )
    found = copies.groupBy("side", "shard").applyInArrow(_search_shard, _NEAR_ROW)
    best = F.min(F.struct(-F.col("form_n"), F.col("form"), F.col("form_n")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), F.col("best.form_n").alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one, doubling the distance every time.

    Each form is several times as frequent as the word before, so chains are short.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left"), "word-roots")
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of all documents, each with the word that it is a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. One
    run in SLIP_RATE, chosen by a checksum of the document's id and the run, has lost a
    letter. Returns one row per word of at least MIN_LETTERS letters found MIN_COUNT times:
    ``word``; ``form``, its most frequent near word (ties: the first in code-point order) if
    that is TIMES_AS_FREQUENT times as frequent, else null; ``root``, the last of the forms
    from there, the word itself if none; ``n``; ``n_near``, its near words; and ``form_n``.

    Null and empty texts have no words, repeated rows count each time, and a null ``doc_id``
    stands as empty text in the checksum. An empty table gives no rows. Other columns are
    ignored.
    """
    words = frequent_words(docs)
    counted = words.join(near_forms(words), "word", "left")
    rooted = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    variants = materialize(
        counted.select(
            "word",
            F.when(rooted, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(rooted, F.col("form_n")).alias("form_n"),
        ),
        "spelling-variants",
    )
    roots = last_forms(variants.where(F.col("form").isNotNull()))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents of the dataset."""
    return group_spelling_variants(read_table(spark, data_dir, "documents"))
