"""Bounded, repeatable samples of documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_ids(rows: DataFrame, per_class: int, label: str) -> DataFrame:
    """At most ``per_class`` document ids of each class, with the class.

    The choice follows a hash of the id, so reruns agree. Rows without id or class are
    left out; of a repeated id one row is taken. Classes are few: one row for each is
    broadcast.
    """
    known = rows.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), label).withColumn("_draw", F.xxhash64("doc_id"))
    # Draws beyond about twice the rows wanted never reach the task that ranks a class.
    sizes = known.groupBy(label).agg(F.count("*").alias("_size"))
    early = F.pmod("_draw", F.lit(1 << 30)).cast("double") * F.col("_size") < (2 * per_class + 100) * (1 << 30)
    order = Window.partitionBy(label).orderBy(F.pmod("_draw", F.lit(1 << 30)), "doc_id")
    chosen = known.join(F.broadcast(sizes), label).where(early).withColumn("_place", F.row_number().over(order))
    return chosen.where(F.col("_place") <= per_class).select("doc_id", label).dropDuplicates(["doc_id"])


def sampled_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole texts of the chosen documents with their classes.

    ``ids`` comes from ``bounded_ids``: its size does not grow with the data, so it is
    broadcast.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(ids), "doc_id")
