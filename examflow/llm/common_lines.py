"""Drop lines that many documents share: menus, notices and other boilerplate.

Every distinct line is counted once over all documents. The counts are then laid out in
shards: a minimal perfect hash gives each line of a shard its own slot in two compact
arrays, one with fingerprints and one with counts. Documents send the hashes of their
lines to the shards and look them up there, so lines are never joined with lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.scanning import ASCII_LOWER, LINE_FEED, SPACE, TextBlock, mix, text_blocks
from examflow.session import materialize
from examflow.tables import read_table

MIN_DOCUMENTS = 10
#: Distinct lines of one shard; its arrays take about eight bytes a line.
LINES_PER_SHARD = 1 << 18
#: Lookups that one task makes. A shard with a very common line is copied to several tasks.
LOOKUPS_PER_TASK = 1 << 21
#: Slots offered to each line at every level of the hash: more take space, fewer take more levels.
SLOTS_PER_LINE = 2


# --- minimal perfect hash -------------------------------------------------------------


def _places(lines: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(lines + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))) % np.uint64(size)


def _fingerprints(lines: np.ndarray) -> np.ndarray:
    return (mix(~lines) >> np.uint64(32)).astype(np.uint32)


@dataclass
class LineIndex:
    """Counts of distinct lines, found by hash without storing the lines.

    On every level a line that shares its place with no other takes it; the rest go on to
    the next level. A line's slot is the number of places taken before its own.
    """

    sizes: list[int]
    taken: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, lines: np.ndarray, counts: np.ndarray) -> LineIndex:
        """Index distinct 64-bit line hashes."""
        rest, sizes, levels = np.arange(len(lines)), [], []
        places, first = np.zeros(len(lines), np.int64), 0
        while len(rest):
            size = SLOTS_PER_LINE * len(rest)
            wanted = _places(lines[rest], len(sizes), size).astype(np.int64)
            alone = np.bincount(wanted, minlength=size) == 1
            settled = alone[wanted]
            places[rest[settled]] = first + wanted[settled]
            sizes.append(size)
            levels.append(alone)
            rest, first = rest[~settled], first + size
        order = np.argsort(places)
        compact = counts[order].astype(np.min_scalar_type(counts.max(initial=0)))
        return cls(sizes, np.concatenate(levels or [np.zeros(0, bool)]), _fingerprints(lines[order]), compact)

    def look_up(self, lines: np.ndarray) -> np.ndarray:
        """Count of each line; 0 if the index does not hold it."""
        found = np.zeros(len(lines), np.int64)
        slots, rest, first = np.cumsum(self.taken) - 1, np.arange(len(lines)), 0
        for level, size in enumerate(self.sizes):
            places = first + _places(lines[rest], level, size).astype(np.int64)
            hit = self.taken[places]
            slot = slots[places[hit]]
            found[rest[hit]] = np.where(self.fingerprints[slot] == _fingerprints(lines[rest[hit]]), self.counts[slot], 0)
            rest, first = rest[~hit], first + size
        return found

    def to_row(self) -> dict[str, list]:
        return {
            "sizes": [self.sizes],
            "taken": [np.packbits(self.taken).tobytes()],
            "fingerprints": [self.fingerprints.tobytes()],
            "count_type": [self.counts.dtype.str],
            "counts": [self.counts.tobytes()],
        }

    @classmethod
    def from_row(cls, row: dict) -> LineIndex:
        taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(row["sizes"])).astype(bool)
        counts = np.frombuffer(row["counts"], row["count_type"])
        return cls(row["sizes"], taken, np.frombuffer(row["fingerprints"], np.uint32), counts)


_INDEX_ROW = (
    "shard long, lookups long, sizes array<long>, taken binary, fingerprints binary, count_type string, counts binary"
)


# --- lines of documents ---------------------------------------------------------------


@dataclass
class Lines:
    """All lines of a block, with a hash of each line's key (0 for an empty key)."""

    starts: np.ndarray
    #: Position of the line feed that closes each line.
    ends: np.ndarray
    #: Index of each text's first line, and the number of lines.
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> Lines:
        """A key is the line without white space at its ends, A to Z lower-cased."""
        ends = np.flatnonzero(block.data == LINE_FEED)
        starts = np.concatenate(([0], ends[:-1] + 1))
        solid = np.flatnonzero(~SPACE[block.data])
        first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        hashes, filled = np.zeros(len(starts), np.uint64), first < last
        lowered = replace(block, data=ASCII_LOWER[block.data])
        keys = lowered.hashes(solid[first[filled]], solid[last[filled] - 1] + 1)
        hashes[filled] = np.maximum(keys, 1)
        return cls(starts, ends, np.searchsorted(starts, block.bounds), hashes)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of every distinct key of each text, empty keys left out."""
        owners = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        order = np.lexsort((self.hashes, owners))
        hashes, owners = self.hashes[order], owners[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        new &= hashes > 0
        return hashes[new], owners[new]


def _line_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        lines, counts = np.unique(Lines.of(block).distinct()[0], return_counts=True)
        yield pa.record_batch([lines.view(np.int64), counts], ["line", "documents"])


def _lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        lines, owners = Lines.of(block).distinct()
        yield pa.record_batch(
            [lines.view(np.int64), block.rows.column("text_key").take(pa.array(owners))], ["line", "text_key"]
        )


def _without_common_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        lines = Lines.of(block)
        # A line that is common in one text of the block is common in all of them.
        common = block.rows.column("common").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        kept = ~np.isin(lines.hashes, common)
        stays = np.repeat(kept, lines.ends + 1 - lines.starts)
        # The last line that a text keeps loses its line feed.
        kept_before = np.concatenate(([0], np.cumsum(kept)))[lines.bounds]
        holding = np.diff(kept_before) > 0
        stays[lines.ends[np.flatnonzero(kept)[kept_before[1:][holding] - 1]]] = False
        offsets = np.concatenate(([0], np.cumsum(stays)))[block.bounds]
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(block.data[stays])]
        texts = pa.Array.from_buffers(pa.large_string(), block.count, buffers)
        n_lines = np.diff(lines.bounds)
        yield pa.record_batch(
            [block.rows.column("doc_id"), texts.cast(pa.string()), n_lines, n_lines - np.diff(kept_before)],
            ["doc_id", "text", "n_lines", "n_dropped"],
        )


# --- jobs -----------------------------------------------------------------------------


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")


def _build_shard(table: pa.Table) -> pa.Table:
    counts = table.column("documents").to_numpy()
    index = LineIndex.build(table.column("line").to_numpy().view(np.uint64), counts)
    head = {"shard": table.column("shard")[:1].to_pylist(), "lookups": [int(counts.sum())]}
    return pa.table(head | index.to_row()).select([part.split()[0] for part in _INDEX_ROW.split(", ")])


def index_lines(docs: DataFrame) -> tuple[DataFrame, int]:
    """Stored index of all distinct lines with the number of documents holding each, and its shards.

    A shard's ``lookups`` are the distinct lines that all documents hold in it.
    """
    partial = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_line_counts, "line long, documents long")
    counts = materialize(partial.groupBy("line").agg(F.sum("documents").alias("documents")), "line-counts")
    shards = max(1, -(-counts.count() // LINES_PER_SHARD))
    rows = counts.select(_shard(shards), "line", "documents")
    return materialize(rows.groupBy("shard").applyInArrow(_build_shard, _INDEX_ROW), "line-index"), shards


def common_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Hashes of the common lines of each text: ``text_key`` and the array ``common``.

    Texts without a common line have no row. ``docs`` holds ``text`` and ``text_key``.
    """
    index, shards = index_lines(docs)
    # Shards with very common lines answer in several lanes, each with a share of the texts.
    lanes = F.ceil(F.col("lookups") / LOOKUPS_PER_TASK)
    crowded = index.where(lanes > 1).select("shard", lanes.alias("lanes"))
    lookups = (
        docs.mapInArrow(_lookups, "line long, text_key long")
        .select(_shard(shards), "line", "text_key")
        .join(crowded, "shard", "left")
        .withColumn("lane", F.pmod("text_key", F.coalesce("lanes", F.lit(1))))
        .drop("lanes")
    )
    copies = index.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), lanes - 1)))

    def look_up(asked: pa.Table, arrays: pa.Table) -> pa.Table:
        common = np.zeros(0, bool)
        if asked.num_rows:
            counts = LineIndex.from_row(arrays.to_pylist()[0]).look_up(asked.column("line").to_numpy().view(np.uint64))
            common = counts >= min_documents
        return asked.select(["text_key", "line"]).filter(pa.array(common))

    answers = lookups.groupBy("shard", "lane").cogroup(copies.groupBy("shard", "lane"))
    found = answers.applyInArrow(look_up, "text_key long, line long")
    return found.groupBy("text_key").agg(F.collect_set("line").alias("common"))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents hold.

    Lines are the same if they agree without white space at their ends and with A to Z
    lower-cased; empty lines always stay. Returns ``doc_id``, ``text`` (the other lines,
    joined by line feeds), ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line, and a text that loses all lines is empty.
    Rows that repeat count as documents of their own and all return. A null ``doc_id``
    stays null, an empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("text_key"),
    )
    marked = texts.join(common_lines(texts.select("text", "text_key"), min_documents), "text_key", "left")
    columns = "doc_id long, text string, n_lines long, n_dropped long"
    return marked.select("doc_id", "text", "common").mapInArrow(_without_common_lines, columns)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document of the dataset keeps, with a digest of the kept text."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
