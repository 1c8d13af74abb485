"""Mix sources to target weights by balanced sampling (the cube method).

A source whose target exceeds its size repeats all its documents; the fraction that
is left gives every document the same chance of one more copy. Those chances then
move through the null space of two constraints, the words and the documents of the
mix, until each is 0 or 1. Blocks of documents settle in parallel, each leaving at
most two open chances; these meet in larger blocks, and the last few of a source are
settled outright at the smallest error.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.llm.scanning import text_blocks
from examflow.session import materialize
from examflow.tables import read_table

#: Weights of the sources in code point order, repeating; a missing source comes last.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Documents that settle their chances together.
BLOCK_DOCUMENTS = 4096


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        names = ["doc_id", "source"]
        yield pa.record_batch(
            [*(block.rows.column(name) for name in names), np.diff(block.word_bounds)], [*names, "size"]
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of every document (null text: 0)."""
    columns = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.col("text").cast("string").alias("text"),
    )
    return columns.mapInArrow(_sizes, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source.

    The mix is as large as all sources together, shared by weight. A source stops at
    ``max_copies`` times its size; what it leaves is shared by weight among the
    others, until none is above its limit. One row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = by_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_copies)
    # Sources reach their limits in the order of limit per weight, as the level rises.
    rise = F.col("limit") / F.col("weight")
    order = Window.orderBy(rise, F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = limits.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(rise, F.col("level").alias("level")))
    settled = F.min(reached).over(everyone)["level"]
    return levels.select(
        "source",
        "source_size",
        "documents",
        F.least(F.col("limit").cast("double"), F.coalesce(settled, F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def settle(chances: Sequence[float], sizes: Sequence[float], rng: random.Random, land: bool = False) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay open. With ``land`` these are settled as well, so that the
    weighted sum changes least; a few units then change sides, also of those settled
    before, if that brings the sum closer: one document can be a large part of a source.
    """
    given = np.asarray(chances, float)
    chances = list(chances)
    open_units: list[int] = []
    for unit, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        a, b, c = (sizes[i] for i in open_units)
        step = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        forward = min((1 - chances[i] if s > 0 else chances[i]) / abs(s) for i, s in zip(open_units, step, strict=True) if s)
        back = min((chances[i] if s > 0 else 1 - chances[i]) / abs(s) for i, s in zip(open_units, step, strict=True) if s)
        move = forward if rng.random() * (forward + back) < back else -back
        for i, s in zip(open_units, step, strict=True):
            moved = chances[i] + move * s
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_units = [i for i in open_units if 0 < chances[i] < 1]
    if land and open_units:
        want = sum(chances[i] * sizes[i] for i in open_units)
        options = [[pick >> k & 1 for k in range(len(open_units))] for pick in range(2 ** len(open_units))]
        best = min(options, key=lambda o: abs(want - sum(x * sizes[i] for x, i in zip(o, open_units, strict=True))))
        for i, value in zip(open_units, best, strict=True):
            chances[i] = float(value)
        weights = np.asarray(sizes, float)
        for _ in range(len(chances)):
            taken = np.asarray(chances)
            excess = ((taken - given) * weights).sum()
            after = np.abs(excess + np.where(taken > 0, -1, 1) * weights)
            if after.min() >= abs(excess):
                break
            chances[after.argmin()] = 1 - chances[after.argmin()]
    return chances


def _settle_blocks(rows: DataFrame, seed: int, land: bool) -> DataFrame:
    def settle_block(block: pd.DataFrame) -> pd.DataFrame:
        # Large documents settle first, so that those left open at the end are small.
        block = block.sort_values(["size", "doc_id", "chance"], ascending=False, kind="stable")
        rng = random.Random(f"{seed} {block['source'].iloc[0]} {block['block'].iloc[0]}")
        block["chance"] = settle(block["chance"].tolist(), block["size"].tolist(), rng, land)
        return block

    return rows.groupBy("source", "block").applyInPandas(settle_block, rows.schema)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 11,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    to take from its source), ``copies`` and ``taken`` (size times copies). Reruns
    agree. A null source is a source of its own, weighed last; null and empty texts
    have size 0 and take up nothing; a source without words has target 0. One row per
    row given; other columns are ignored.
    """
    sizes = materialize(document_sizes(docs), "document-sizes")
    targets = source_targets(sizes, weights, max_copies).withColumnRenamed("source", "target_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / block_documents)
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("repeats", F.floor(ratio))
        .withColumn("chance", ratio - F.floor(ratio))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .drop("target_source")
    )
    most = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    remaining = -(-most // block_documents)
    # Two chances stay open in a block, so half a block's worth of blocks can meet in the next.
    fan_in = block_documents // 2
    settled = materialize(_settle_blocks(rows, seed, land=remaining <= 1), "settled-chances")
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    while remaining > 1:
        remaining = -(-remaining // fan_in)
        # In the end the first block of a source is there too, so that it can even out large documents.
        meets = is_open | (F.col("block") == 0) if remaining == 1 else is_open
        met = settled.where(meets).withColumn("block", F.floor(F.col("block") / fan_in))
        settled = settled.where(~meets).unionByName(_settle_blocks(met, seed, land=remaining <= 1))
        if remaining > 1:
            settled = materialize(settled, "settled-chances")
    copies = (F.col("repeats") + F.col("chance")).cast("long")
    return settled.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with the columns given.

    Every row is taken by itself, as ids can be missing or repeated: rows are known by a
    hash of id, source and text, and those that agree in all three are numbered.
    """
    given = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "source", "text").alias("key"))
    mixed = mix_sources(given.select(F.col("key").alias("doc_id"), "row.source", "row.text"), weights, max_copies)
    taken = mixed.select(F.col("doc_id").alias("key"), "copies")
    alike = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    joined = given.withColumn("number", alike).join(taken.withColumn("number", alike), ["key", "number"])
    repeated = joined.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document of the dataset."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
