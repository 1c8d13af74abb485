"""Near-duplicate classes by an exact Jaccard join on word shingles, over a count-vector R-tree.

The shingles of a document are hashed into groups, and the counts of the groups are a
point. Two documents cannot share more shingles than the smaller count of every
group, summed; a box around many points bounds all of them at once in the same way.

1. *Routing.* Documents similar enough share one of their first shingles, in an order
   where very frequent shingles come last. One tile per such shingle meets in a task;
   a large tile is cut into cells that meet in many.
2. *Tree search.* In each tile an R-tree over the points leaves the pairs whose bound
   reaches the overlap needed. Linked up, they give clusters that no true link leaves.
3. *Verification.* Inside a cluster, shingle sets are intersected exactly. Large
   clusters are cut into cells as well.

Where a tile or cluster has several cells, classes are found within each cell first. A
document outside the main class of all is then compared with every cell.

Classes come out without listing the pairs inside them, and no document is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.scanning import TextBlock, mix, text_blocks, window_hashes
from examflow.operators.components import connected_components
from examflow.session import materialize
from examflow.tables import read_table

SHINGLE_WORDS = 5
#: Documents are linked from this Jaccard similarity on.
SIMILAR_PERCENT = 80
#: A shingle in a larger share of all documents counts as frequent. At most the mean
#: number of shingles of a document divided by this share can be frequent.
FREQUENT_SHARE = 0.004
#: Shingles whose frequencies a task counts at a time.
COUNTED_TOGETHER = 1_500_000
#: Groups that shingles are hashed into, by the size of the set from which they apply.
GROUPS_FROM = {0: 64, 800: 256, 5000: 1024}
#: Points in a leaf, documents in a cell of a cluster, points in a cell of a tile.
LEAF, CELL, TILE = 64, 1024, 4096
#: Documents of a cluster or tile that ask all its cells first, however large it is.
PIVOTS = 64
_MIX = np.uint64(0x9FB21C651E98DF25)
Answer = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def shingle_sets(block: TextBlock, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct shingles of each text, as ordered 64-bit hashes.

    A text with fewer words than a shingle has its whole word sequence as one; a text
    without words has none.
    """
    words, bounds = block.word_hashes, block.word_bounds
    hashes = window_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(hashes[start : end - size + 1]))
        else:
            sets.append(window_hashes(words[start:end], end - start) if end > start else hashes[:0])
    return sets


def set_code(shingles: np.ndarray) -> int:
    """A 64-bit code that equal sets share."""
    return int(np.bitwise_xor.reduce(mix(shingles * _MIX)) ^ np.uint64(len(shingles))) if len(shingles) else 0


def point_of(shingles: np.ndarray) -> np.ndarray:
    """Shingles per group; 255 stands for that many or more. Larger sets have more groups."""
    groups = max(count for size, count in GROUPS_FROM.items() if size <= len(shingles))
    codes = (shingles >> np.uint64(65 - groups.bit_length())).astype(np.int64)
    return np.minimum(np.bincount(codes, minlength=groups), 255).astype(np.uint8)


def folded(points: np.ndarray, groups: int) -> np.ndarray:
    """The same points over fewer groups."""
    return np.minimum(points.reshape(len(points), groups, -1).sum(axis=2, dtype=np.int64), 255).astype(np.uint8)


def frequent_shingles(docs: DataFrame, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Shingles in many documents, in order. They steer the routing, not the result."""

    def often(hashes: list[np.ndarray], documents: int) -> pa.RecordBatch:
        ordered = np.sort(np.concatenate(hashes))
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        counts = np.diff(edges)
        many = counts >= max(4, share * documents)
        return pa.record_batch(
            [
                np.append(ordered[edges[:-1][many]].view(np.int64), 0),
                np.append(counts[many], 0),
                np.append(np.zeros(many.sum(), np.int64), documents),
            ],
            ["shingle", "found", "documents"],
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: list[np.ndarray] = []
        documents = 0
        for block in text_blocks(batches, lower=True):
            hashes.append(window_hashes(block.word_hashes, SHINGLE_WORDS))
            documents += block.count
            if sum(map(len, hashes)) > COUNTED_TOGETHER:
                yield often(hashes, documents)
                hashes, documents = [], 0
        if documents:
            yield often(hashes, documents)

    counts = materialize(docs.select("text").mapInArrow(scan, "shingle long, found long, documents long"), "frequent-shingles")
    documents = counts.agg(F.sum("documents")).first()[0] or 0
    found = counts.groupBy("shingle").agg(F.sum("found").alias("found")).where(F.col("found") >= max(4, share * documents))
    return np.sort(np.array([row.shingle for row in found.select("shingle").collect()], np.int64).view(np.uint64))


_PRINT = "doc_id long, key long, set long, n_shingles long, first array<long>, often array<long>, point binary"


def fingerprints(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: code and size of its set, the shingles that route it, and its point.

    The frequent ones of these shingles stand apart. Copies within one task route once.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in text_blocks(batches, lower=True):
            codes, sizes, first, often, points = [], [], [], [], []
            for shingles in shingle_sets(block):
                code, size = set_code(shingles), len(shingles)
                codes.append(code)
                sizes.append(size)
                if not size or code in seen:
                    first.append(None)
                    often.append(None)
                    points.append(None)
                    continue
                seen.add(code)
                routed = size - (size * SIMILAR_PERCENT + 99) // 100 + 1
                late = np.zeros(size, bool)
                if len(frequent):
                    place = np.searchsorted(frequent, shingles).clip(max=len(frequent) - 1)
                    late = frequent[place] == shingles
                first.append(shingles[~late][:routed].view(np.int64))
                often.append(shingles[late][: routed - len(first[-1])].view(np.int64))
                points.append(point_of(shingles).tobytes())
            yield pa.record_batch(
                [
                    block.rows.column("doc_id"),
                    block.rows.column("key"),
                    np.array(codes, np.uint64).view(np.int64),
                    np.array(sizes, np.int64),
                    pa.array(first, pa.list_(pa.int64())),
                    pa.array(often, pa.list_(pa.int64())),
                    pa.array(points, pa.binary()),
                ],
                ["doc_id", "key", "set", "n_shingles", "first", "often", "point"],
            )

    return _texts(docs).mapInArrow(scan, _PRINT)


def _texts(docs: DataFrame) -> DataFrame:
    """Ids and texts, with a ``key`` to find a text again: its id, or a hash of the text if it has none."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ordered (shingle, set) rows, those whose shingle more than one set has, once each."""
    held = np.empty((0, 2), np.int64)
    earlier = False
    for batch in batches:
        rows = np.concatenate((held, np.column_stack([column.to_numpy() for column in batch.columns])))
        rows = rows[np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1)))] if len(rows) else rows
        if not len(rows):
            continue
        same = rows[1:, 0] == rows[:-1, 0]
        shared = np.concatenate(([earlier], same)) | np.concatenate((same, [False]))
        keep = rows[:-1][shared[:-1]]
        held, earlier = rows[-1:], bool(shared[-1])
        yield pa.record_batch([keep[:, 0], keep[:, 1]], ["shingle", "set"])
    if earlier:
        yield pa.record_batch([held[:, 0], held[:, 1]], ["shingle", "set"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join ordered batches so that rows with equal keys are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = [batch.column(key)[-1].as_py() for key in keys]
        start = batch.num_rows
        if any(batch.column(key)[0].as_py() != end for key, end in zip(keys, ends, strict=True)):
            other = np.any([batch.column(key).to_numpy() != end for key, end in zip(keys, ends, strict=True)], axis=0)
            start = int(np.flatnonzero(other)[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        elif held and any(held[-1].column(key)[-1].as_py() != end for key, end in zip(keys, ends, strict=True)):
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class _Forest:
    """Classes of linked items, each named by its smallest member."""

    def __init__(self, count: int) -> None:
        self.parent = list(range(count))

    def root(self, item: int) -> int:
        while self.parent[item] != item:
            self.parent[item] = item = self.parent[self.parent[item]]
        return item

    def link(self, one: int, other: int) -> None:
        low, high = sorted((self.root(one), self.root(other)))
        self.parent[high] = low

    def roots(self) -> np.ndarray:
        return np.array([self.root(item) for item in range(len(self.parent))], np.int64)


def may_link(points: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Which pairs of points, or of boxes given by their highest corners, reach the overlap needed.

    For a box, the size is that of its smallest document.
    """
    bound = np.minimum(points[:, None, :], others[None, :, :]).sum(axis=2, dtype=np.int64)
    full = (points == 255).any(axis=1)[:, None] & (others == 255).any(axis=1)[None, :]
    return full | ((100 + SIMILAR_PERCENT) * bound >= SIMILAR_PERCENT * (sizes[:, None] + other_sizes[None, :]))


def _leaves(points: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Neighbouring points together, the highest corner of each leaf, and its smallest size."""
    order = np.lexsort((points[:, 0], sizes))
    leaves = [order[start : start + LEAF] for start in range(0, len(order), LEAF)]
    return leaves, np.stack([points[leaf].max(axis=0) for leaf in leaves]), np.array([sizes[leaf].min() for leaf in leaves])


def tree_links(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Class of every point of a tile, linked through pairs that the bound leaves."""
    forest = _Forest(len(points))
    leaves, corners, least = _leaves(points, sizes)
    for at, leaf in enumerate(leaves):
        near = at + np.flatnonzero(may_link(corners[at : at + 1], least[at : at + 1], corners[at:], least[at:])[0])
        for other in (leaves[number] for number in near):
            if len({forest.root(item) for item in (*leaf.tolist(), *other.tolist())}) == 1:
                continue
            rows, columns = np.nonzero(may_link(points[leaf], sizes[leaf], points[other], sizes[other]))
            for one, two in zip(leaf[rows].tolist(), other[columns].tolist(), strict=True):
                forest.link(one, two)
    return forest.roots()


def label_links(points: np.ndarray, sizes: np.ndarray, labels: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """Links between the labels of asking points and of the others, through pairs that the bound leaves."""
    names, own = np.unique(labels, return_inverse=True)
    forest = _Forest(len(names))
    asking, members = np.flatnonzero(asks), np.flatnonzero(asks == 0)
    if len(asking) and len(members):
        leaves, corners, least = _leaves(points[members], sizes[members])
        for query in (asking[leaf] for leaf in _leaves(points[asking], sizes[asking])[0]):
            corner, smallest = points[query].max(axis=0)[None], sizes[query].min()[None]
            for number in np.flatnonzero(may_link(corner, smallest, corners, least)[0]):
                other = members[leaves[number]]
                if len({forest.root(item) for item in {*own[query].tolist(), *own[other].tolist()}}) == 1:
                    continue
                rows, columns = np.nonzero(may_link(points[query], sizes[query], points[other], sizes[other]))
                for one, two in set(zip(own[query[rows]].tolist(), own[other[columns]].tolist(), strict=True)):
                    forest.link(one, two)
    roots = forest.roots()
    linked = np.flatnonzero(roots != np.arange(len(names)))
    return np.column_stack((names[linked], names[roots[linked]]))


def tile_links(tiles: np.ndarray, sets: np.ndarray, sizes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Links (set, linked_to) within each tile, at most one fewer than it has points."""
    edges = np.flatnonzero(np.concatenate(([True], tiles[1:] != tiles[:-1], [True])))
    starts, lengths = edges[:-1], np.diff(edges)
    pairs = starts[lengths == 2]
    bound = np.minimum(points[pairs], points[pairs + 1]).sum(axis=1, dtype=np.int64)
    full = (points[pairs] == 255).any(axis=1) & (points[pairs + 1] == 255).any(axis=1)
    fits = full | ((100 + SIMILAR_PERCENT) * bound >= SIMILAR_PERCENT * (sizes[pairs] + sizes[pairs + 1]))
    found = [np.column_stack((sets[pairs[fits] + 1], sets[pairs[fits]]))]
    for start, length in zip(starts[lengths > 2].tolist(), lengths[lengths > 2].tolist(), strict=True):
        own = slice(start, start + length)
        roots = tree_links(points[own], sizes[own])
        linked = np.flatnonzero(roots != np.arange(length))
        found.append(np.column_stack((sets[own][linked], sets[own][roots[linked]])))
    return np.concatenate(found)


def _comparable(sizes: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that can be similar to each other by size, and their points over equal groups.

    Sets are compared over the groups of their size. Those just large enough for more
    groups also meet the smaller ones, over fewer groups.
    """
    steps = [*GROUPS_FROM.items(), (np.inf, 0)]
    for (least, groups), (above, _) in zip(steps[:-1], steps[1:], strict=True):
        rows = np.flatnonzero((sizes >= least) & (SIMILAR_PERCENT * sizes < 100 * above))
        matrix = np.empty((len(rows), groups), np.uint8)
        for size in set(map(len, points[rows])):
            own = np.flatnonzero([len(point) == size for point in points[rows]])
            held = np.frombuffer(b"".join(points[rows][own]), np.uint8).reshape(-1, size)
            matrix[own] = held if size == groups else folded(held, groups)
        if len(rows) > 1:
            yield rows, matrix


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that survive the bound, within each cell of a tile."""
    for table in _runs(batches, ["shingle", "cell"]):
        shingles, cells, sets, sizes = (table.column(name).to_numpy() for name in ("shingle", "cell", "set", "n_shingles"))
        tiles = np.cumsum(np.concatenate(([False], (shingles[1:] != shingles[:-1]) | (cells[1:] != cells[:-1]))))
        points = np.array(table.column("point").to_pylist(), object)
        found = [np.empty((0, 2), np.int64)]
        for rows, matrix in _comparable(sizes, points):
            found.append(tile_links(tiles[rows], sets[rows], sizes[rows], matrix))
        links = np.unique(np.concatenate(found), axis=0)
        yield pa.record_batch([links[:, 0], links[:, 1]], ["set", "linked_to"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The members of each cell with the queries put to it, which follow them, a batch of queries at a time."""
    members: list[pa.RecordBatch] = []
    place: list[int] = []
    for batch in batches:
        keys = np.column_stack([batch.column(name).to_numpy() for name in ("cluster", "cell", "asks")])
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=False):
            part, (*own, asks) = batch.slice(start, end - start), keys[start].tolist()
            if not asks:
                members, place = [*(members if own == place else []), part], own
            elif own == place:
                yield pa.Table.from_batches([*members, part])


def _answer_by_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of queries and of the members of a cell that the bound leaves."""
    for table in _meetings(batches):
        sizes, labels, asks = (table.column(name).to_numpy() for name in ("n_shingles", "label", "asks"))
        points = np.array(table.column("point").to_pylist(), object)
        for rows, matrix in _comparable(sizes, points):
            links = label_links(matrix, sizes[rows], labels[rows], asks[rows])
            yield pa.record_batch([links[:, 0], links[:, 1]], ["set", "linked_to"])


def in_cells(shared: DataFrame) -> DataFrame:
    """Add to (shingle, set) rows the ``cells`` of their tile and the ``cell`` of the set.

    No cell has many more than ``TILE`` sets, however many share the shingle.
    """
    counts = shared.groupBy("shingle").agg(F.ceil(F.count("*") / TILE).alias("cells")).where("cells > 1")
    large = materialize(counts, "large-tiles")
    cells = F.coalesce("cells", F.lit(1).cast("long"))
    tiles = shared.join(large, "shingle", "left").withColumn("cells", cells)
    return tiles.withColumn("cell", F.pmod(F.xxhash64("shingle", "set"), F.col("cells")))


def candidate_clusters(prints: DataFrame) -> DataFrame:
    """(set, cluster) of all sets that the bound links to another one."""
    routed = prints.where(F.col("point").isNotNull())
    postings = routed.select(F.explode("first").alias("shingle"), "set")
    rare = postings.repartition("shingle").sortWithinPartitions("shingle", "set").mapInArrow(_shared_only, "shingle long, set long")
    often = routed.select(F.explode("often").alias("shingle"), "set").distinct()
    shared = in_cells(materialize(rare.unionByName(often), "shared-shingles"))
    points = routed.select("set", "n_shingles", "point").dropDuplicates(["set"])
    tiles = shared.join(points, "set").repartition("shingle", "cell").sortWithinPartitions("shingle", "cell", "set")
    links = materialize(tiles.mapInArrow(_search_tiles, "set long, linked_to long").distinct(), "bounded-links")
    clusters = _classes(links)
    large = shared.where("cells > 1").withColumnRenamed("shingle", "cluster")
    if large.isEmpty():
        return clusters
    labels = clusters.select("set", F.col("cluster").alias("label"))
    members = large.join(points, "set").join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    merged = link_across_cells(materialize(members, "large-tile-members"), TILE, _answer_by_bound)
    across = merged.where("set <> label").select("set", F.col("label").alias("linked_to"))
    return _classes(links.unionByName(across))


def _classes(links: DataFrame) -> DataFrame:
    hubs = links.select(F.col("linked_to").alias("set"), F.col("linked_to").alias("hub"))
    edges = links.select("set", F.col("linked_to").alias("hub")).unionByName(hubs)
    return connected_components(edges, "set", ["hub"]).withColumnRenamed("component", "cluster")


class _Cell(NamedTuple):
    """Shingle sets laid out so that one set's overlap with all others is a single count."""

    shingles: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> _Cell:
        sizes = np.array([len(shingles) for shingles in sets])
        joined = np.concatenate(sets)
        order = np.argsort(joined, kind="stable")
        return cls(joined[order], np.repeat(np.arange(len(sets)), sizes)[order], sizes)

    def similar(self, shingles: np.ndarray) -> np.ndarray:
        """Sets at least as similar as documents must be to count as linked."""
        low, high = (np.searchsorted(self.shingles, shingles, side) for side in ("left", "right"))
        counts = high - low
        places = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        overlap = np.bincount(self.owners[places], minlength=len(self.sizes))
        union = self.sizes + len(shingles) - overlap
        return np.flatnonzero(100 * overlap >= SIMILAR_PERCENT * union)


def exact_classes(sets: list[np.ndarray]) -> np.ndarray:
    """Class of each set under exact links, named by the place of its first member."""
    cell = _Cell.of(sets)
    classes = np.full(len(sets), -1)
    for first in range(len(sets)):
        waiting = [first] if classes[first] < 0 else []
        classes[waiting] = first
        while waiting and (classes < 0).any():
            near = cell.similar(sets[waiting.pop()])
            new = near[classes[near] < 0]
            classes[new] = first
            waiting += new.tolist()
    return classes


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact classes within each cell; shingles are passed on where a cluster has other cells."""
    names = ["set", "cluster", "cell", "cells"]
    for table in _runs(batches, ["cluster", "cell"]):
        codes, cluster, cell, cells = (table.column(name).to_numpy() for name in names)
        stored = table.column("shingles").to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in stored]
        parted = (cluster[1:] != cluster[:-1]) | (cell[1:] != cell[:-1])
        edges = np.flatnonzero(np.concatenate(([True], parted, [True]))).tolist()
        labels = np.concatenate([codes[s:e][exact_classes(sets[s:e])] for s, e in zip(edges[:-1], edges[1:], strict=True)])
        needed = [x if count > 1 else None for x, count in zip(stored, cells.tolist(), strict=True)]
        yield pa.record_batch([codes, cluster, cell, cells, pa.array(needed, pa.binary()), labels], [*names, "shingles", "label"])


def _answer_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of queries and of the members of a cell."""
    for table in _meetings(batches):
        labels, asks = (table.column(name).to_numpy() for name in ("label", "asks"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        members = int((asks == 0).sum())
        held = _Cell.of(sets[:members])
        found: set[tuple[int, int]] = set()
        for query in range(members, len(sets)):
            for label in set(labels[:members][held.similar(sets[query])].tolist()) - {int(labels[query])}:
                found.add((max(label, int(labels[query])), min(label, int(labels[query]))))
        links = np.array(sorted(found), np.int64).reshape(-1, 2)
        yield pa.record_batch([links[:, 0], links[:, 1]], ["set", "linked_to"])


def _relabel(rows: DataFrame, links: DataFrame) -> DataFrame:
    classes = _classes(materialize(links.distinct(), "class-links")).select(F.col("set").alias("label"), F.col("cluster").alias("_new"))
    return rows.join(classes, "label", "left").withColumn("label", F.coalesce("_new", "label")).drop("_new")


def link_across_cells(members: DataFrame, cell_size: int, answer: Answer) -> DataFrame:
    """Merge the classes of clusters that fill several cells; returns (set, label).

    First a few documents of each cluster ask all cells, which joins the main classes.
    Then every document outside the largest class of its cluster asks all cells, so
    that no link between two classes can be missed.
    """

    def ask(rows: DataFrame, asking: DataFrame) -> DataFrame:
        every_cell = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
        queries = asking.withColumn("cell", every_cell).withColumn("asks", F.lit(1))
        met = rows.withColumn("asks", F.lit(0)).unionByName(queries)
        met = met.repartition("cluster", "cell").sortWithinPartitions("cluster", "cell", "asks")
        return _relabel(rows, met.mapInArrow(answer, "set long, linked_to long"))

    few = F.pmod(F.xxhash64("cluster", "set", F.lit(1)), F.col("cells") * cell_size) < PIVOTS
    members = materialize(ask(members, members.where(few)), "linked-members")
    sizes = members.groupBy("cluster", "label").count()
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("count", "label"))["label"].alias("main"))
    rest = members.join(largest, "cluster").where("label <> main").drop("main")
    return ask(members, rest).select("set", "label")


def verified_classes(docs: DataFrame, prints: DataFrame, clusters: DataFrame) -> DataFrame:
    """(set, label): sets with equal labels are linked, directly or through others."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    holders = prints.where("n_shingles > 0").groupBy("set").agg(F.min("key").alias("key"))
    placed = (
        clusters.join(sizes, "cluster")
        .withColumn("cells", F.ceil(F.col("members") / CELL))
        .withColumn("cell", F.pmod(F.xxhash64("set"), F.col("cells")))
        .join(holders, "set")
        .select("key", "set", "cluster", "cell", "cells")
    )

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["set", "cluster", "cell", "cells"]
        seen: set[int] = set()
        for block in text_blocks(batches, lower=True):
            sets = shingle_sets(block)
            own = []
            for shingles, placed_set in zip(sets, block.rows.column("set").to_pylist(), strict=True):
                code = int(np.uint64(set_code(shingles)).view(np.int64))
                own.append(code == placed_set and code not in seen)  # a repeated key can bring another text, or a copy
                if own[-1]:
                    seen.add(code)
            rows = [*(block.rows.column(name) for name in names), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.record_batch(rows, [*names, "shingles"]).filter(pa.array(own))

    sets = (
        _texts(docs).join(placed, "key").mapInArrow(collect_sets, "set long, cluster long, cell long, cells long, shingles binary")
    )
    cells = sets.repartition("cluster", "cell").sortWithinPartitions("cluster", "cell", "set")
    found = materialize(
        cells.mapInArrow(_link_cells, "set long, cluster long, cell long, cells long, shingles binary, label long"), "cell-classes"
    )
    labels = found.select("set", "label").distinct()
    large = found.where("cells > 1")
    if large.isEmpty():
        return labels
    merged = link_across_cells(large, CELL, _answer_exactly).distinct()
    return labels.join(merged.select("set"), "set", "left_anti").unionByName(merged)


def link_near_copies(docs: DataFrame) -> DataFrame:
    """Size of the shingle set and class of every document.

    Texts are lower-cased from A to Z and cut into words at white space. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable
    through documents with a Jaccard similarity of 0.8 or more. Null texts and texts
    without words have no shingles and form classes of their own. One row per row
    given; repeated rows share a class; a row without ``doc_id`` reports none unless
    its class has one. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, frequent_shingles(docs)), "fingerprints")
    classes = verified_classes(docs, prints, candidate_clusters(prints))
    sets = prints.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("lowest"))
    labelled = sets.join(classes, "set", "left").withColumn("label", F.coalesce("label", "set"))
    lowest = labelled.groupBy("label").agg(F.min("lowest").alias("component_id"))
    by_set = labelled.join(lowest, "label").select("set", "component_id")
    return (
        prints.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set"))
        .join(by_set, "set", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes among all documents of the dataset."""
    return link_near_copies(read_table(spark, data_dir, "documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies, with the columns given.

    One row of each class stays: that with the smallest ``doc_id``, or any if none has one.
    Rows are told apart by a stored number, as ids can be missing or repeated.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    linked = link_near_copies(numbered.select(F.col("_row").alias("doc_id"), "text")).where("doc_id <> component_id")
    copies = materialize(linked.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_class")), "near-copies")
    members = copies.unionByName(copies.select(F.col("_class").alias("_row"), "_class").distinct())
    members = members.join(numbered.select("_row", F.col("doc_id").cast("long").alias("_id")), "_row")
    stays = members.groupBy("_class").agg(F.min(F.struct(F.isnull("_id"), "_id", "_row"))["_row"].alias("_stays"))
    gone = members.join(stays, "_class").where("_row <> _stays").select("_row")
    return numbered.join(gone, "_row", "left_anti").select(*docs.columns)
