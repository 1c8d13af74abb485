"""Running a streaming query over the data available now, and the tables its batches keep current."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.session import materialize


def run_available(stream: DataFrame, output_mode: str, sink, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now (possibly several micro-batches), then stop.

    ``sink`` is a ``foreachBatch`` function; with ``checkpoint`` a restarted
    run resumes after the last committed batch and replays an uncommitted one.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def merge_into_parts(
    changes: DataFrame, part: Column, merge: Callable[[DataFrame], DataFrame], path: str, batch_id: int
) -> None:
    """Merge the changes of a batch into a stored table, writing only the parts that they touch.

    ``part`` is a whole number that follows from the key of a row; the table is split by it.
    ``merge`` reduces stored and changed rows together to one row per key. Each part has two
    slots. A batch reads the one written last before it and fills the other, so that a
    replayed batch starts from the same rows again.
    """
    slots = {}
    if batch_id == 0:  # a part without rows gives the table its columns
        merge(changes).limit(0).withColumn("version", F.lit(0)).write.mode("overwrite").parquet(f"{path}/part=-1/slot=0")
    else:
        changes = materialize(changes, "changed-rows")
        touched = [row.part for row in changes.select(part.alias("part")).distinct().collect()]
        table = changes.sparkSession.read.parquet(path)
        stored, slots = _latest_slots(table.where(F.col("part").isin(touched) & (F.col("version") < batch_id)))
        changes = changes.unionByName(stored)
    in_first = [p for p, slot in slots.items() if slot == 0]
    (
        merge(changes).withColumn("version", F.lit(batch_id)).withColumn("part", part)
        .withColumn("slot", F.col("part").isin(in_first).cast("int"))
        .repartition("part")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "slot").parquet(path)
    )


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The latest rows of a table kept by ``merge_into_parts``."""
    return _latest_slots(spark.read.parquet(path))[0]


def _latest_slots(table: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """The rows of the slot written last in each part, and the number of that slot by part."""
    latest = table.groupBy("part").agg(F.max_by("slot", "version").alias("slot")).collect()
    slots = {row.part: row.slot for row in latest}
    first, second = ([p for p, slot in slots.items() if slot == n] for n in (0, 1))
    current = ((F.col("slot") == 0) & F.col("part").isin(first)) | ((F.col("slot") == 1) & F.col("part").isin(second))
    return table.where(current).drop("part", "slot", "version"), slots
