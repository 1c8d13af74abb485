"""Find the largest sets of items that many rows share, whatever their size.

Rows are stored as bitmaps, one bit per row and item, and never move again. The search
keeps only sets of items; in every round Spark counts, for all sets at once, how many rows
hold the set and each further item. A set that many rows share has all its subsets shared
too, so instead of going through them the search first dives: from every item it adds what
occurs with it more often than by chance, and soon knows the large sets. What is left to
search are sets that are not part of one already known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ItemSet = frozenset[int]
BITMAP_ROW = "part int, rows long, bits binary"


def pack_bits(part: int, holds: np.ndarray) -> pa.RecordBatch:
    """Bitmap of some rows of a part; ``holds`` has a line per item and a column per row."""
    return pa.record_batch(
        [pa.array([part], pa.int32()), pa.array([holds.shape[1]], pa.int64()), pa.array([np.packbits(holds, axis=1).tobytes()])],
        ["part", "rows", "bits"],
    )


def count_with(bitmaps: DataFrame, items: int, sets: dict[int, list[ItemSet]]) -> dict[int, np.ndarray]:
    """For each set of each part: how many rows hold it together with each item.

    Every task counts in its own bitmaps; the counts are added up in parallel.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, bits in zip(batch.column("part").to_pylist(), batch.column("bits").to_pylist(), strict=True):
                wanted = sets.get(part, [])
                held = np.frombuffer(bits, np.uint8).reshape(items, -1)
                held = np.pad(held, ((0, 0), (0, -held.shape[1] % 8))).view(np.uint64)
                counts = totals.setdefault(part, np.zeros((len(wanted), items), np.int64))
                for number, item_set in enumerate(wanted):
                    together = np.bitwise_and.reduce(held[list(item_set)], axis=0)
                    filled = np.flatnonzero(together)
                    counts[number] += np.bitwise_count(held[:, filled] & together[filled]).sum(axis=1, dtype=np.int64)
        for part, counts in totals.items():
            numbers = np.arange(len(counts), dtype=np.int32)
            columns = [np.full(len(counts), part, np.int32), numbers, pa.array(list(counts), pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["part", "number", "counts"])

    def add(table: pa.Table) -> pa.Table:
        parts = table.column("counts").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return table.slice(0, 1).set_column(2, "counts", pa.array([parts.sum(axis=0)], pa.list_(pa.int64())))

    schema = "part int, number int, counts array<long>"
    asked = bitmaps.where(F.col("part").isin([part for part, wanted in sets.items() if wanted]))
    rows = asked.mapInArrow(count, schema).groupBy("part", "number").applyInArrow(add, schema).collect()
    found = {part: np.zeros((len(wanted), items), np.int64) for part, wanted in sets.items()}
    for row in rows:
        found[row.part][row.number] = row.counts
    return found


@dataclass
class Search:
    """The common sets of one part found so far, and the sets still to be counted."""

    rows: int
    single: np.ndarray
    least: int
    #: Maximal common sets with their number of rows.
    found: dict[ItemSet, int] = field(default_factory=dict)
    #: Sets to count next, each with the items that may still join it.
    waiting: list[tuple[ItemSet, ItemSet]] = field(default_factory=list)

    def _shared(self, item_set: ItemSet, counts: np.ndarray) -> tuple[ItemSet, ItemSet]:
        """The set with all that its rows have in common, and what else many of them hold."""
        rows = counts[next(iter(item_set))]
        whole = frozenset(np.flatnonzero(counts == rows).tolist()) if rows else item_set
        return whole, frozenset(np.flatnonzero(counts >= self.least).tolist()) - whole

    def start(self) -> list[ItemSet]:
        return [frozenset([item]) for item in np.flatnonzero(self.single >= self.least).tolist()]

    def dive(self, item_set: ItemSet, counts: np.ndarray) -> ItemSet | None:
        """A larger set to try next, or None if this one is maximal."""
        whole, more = self._shared(item_set, counts)
        if not more:
            self.found[whole] = int(counts[next(iter(item_set))])
            return None
        # Of the items that often join, the one that chance explains least.
        return whole | {max(more, key=lambda item: (counts[item] / self.single[item], -item))}

    def _known(self, item_set: ItemSet) -> bool:
        return any(item_set <= larger for larger in self.found)

    def open(self, item_set: ItemSet, joining: ItemSet, counts: np.ndarray | None = None) -> None:
        """Note which larger sets are worth counting: those not part of a known one."""
        if counts is not None:
            item_set, more = self._shared(item_set, counts)
            if not more:
                self.found[item_set] = int(counts[next(iter(item_set))])
            joining = joining & more
        # Items of the known set that covers most come last: nothing new is left among them.
        covered = max((larger & joining for larger in self.found if item_set <= larger), key=len, default=frozenset())
        order = sorted(joining - covered, key=lambda item: (self.single[item], item)) + sorted(covered)
        for place, item in enumerate(order):
            rest = frozenset(order[place + 1 :])
            if not self._known(item_set | {item} | rest):
                self.waiting.append((item_set | {item}, rest))


def maximal_common_sets(
    bitmaps: DataFrame, items: int, least_rows: Callable[[int], int]
) -> list[tuple[int, Sequence[int], int, float]]:
    """Per part of stored ``bitmaps``: every set of two or more items that enough rows hold and no larger set contains.

    ``least_rows`` tells, from the rows of a part, how many are enough. Returns part, items
    in ascending order, the rows that hold them all, and the rows expected by chance.
    """
    sizes = {row.part: row.n for row in bitmaps.groupBy("part").agg(F.sum("rows").alias("n")).collect()}
    single = {
        part: counts.diagonal() for part, counts in
        count_with(bitmaps, items, {part: [frozenset([item]) for item in range(items)] for part in sizes}).items()
    }
    searches = {part: Search(n, single[part], least_rows(n)) for part, n in sizes.items()}
    dives = {part: search.start() for part, search in searches.items()}
    while any(dives.values()):
        counts = count_with(bitmaps, items, dives)
        deeper = {part: {searches[part].dive(*pair) for pair in zip(sets, counts[part], strict=True)} for part, sets in dives.items()}
        dives = {part: sorted(sets - {None}, key=sorted) for part, sets in deeper.items()}
    for search in searches.values():
        search.open(frozenset(), frozenset().union(*search.start()))
    while any(search.waiting for search in searches.values()):
        rounds = {part: search.waiting for part, search in searches.items()}
        counts = count_with(bitmaps, items, {part: [item_set for item_set, _ in sets] for part, sets in rounds.items()})
        for part, sets in rounds.items():
            searches[part].waiting = []
            for (item_set, joining), held in zip(sets, counts[part], strict=True):
                searches[part].open(item_set, joining, held)
    return [
        (part, sorted(item_set), rows, float(search.rows * np.prod(search.single[sorted(item_set)] / search.rows)))
        for part, search in searches.items()
        for item_set, rows in search.found.items()
        if len(item_set) > 1
    ]
