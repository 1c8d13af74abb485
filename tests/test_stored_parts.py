"""Stored tables that batches keep current, part by part."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from examflow.operators.sessions import merge_sessions, sessionize
from examflow.streaming.sinks import merge_into_parts, read_parts


def part():
    return F.pmod("key", F.lit(8)).cast("int")


def add(spark, path: str, batch_id: int, counts: dict[int, int]) -> None:
    changes = spark.createDataFrame(list(counts.items()), "key int, n bigint")
    merge_into_parts(changes, part(), lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")), path, batch_id)


def stored(spark, path: str) -> dict[int, int]:
    return {row.key: row.n for row in read_parts(spark, path).collect()}


def files(path: str) -> set[tuple[str, int]]:
    return {(f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{path}/part=*/slot=*/*.parquet")}


def test_a_batch_writes_only_the_parts_it_touches(spark, scratch):
    path = f"{scratch}/counts"
    add(spark, path, 0, {key: 1 for key in range(40)})
    before = files(path)
    add(spark, path, 1, {3: 5, 11: 5, 100: 1})
    written = {name.split("part=")[1].split("/")[0] for name, _ in files(path) - before}
    assert written == {"3", "4"} and before <= files(path)
    assert stored(spark, path) == {key: 1 for key in range(40)} | {3: 6, 11: 6, 100: 1}


def test_a_replayed_batch_counts_once(spark, scratch):
    path = f"{scratch}/counts"
    add(spark, path, 0, {1: 1, 2: 1})
    add(spark, path, 0, {1: 1, 2: 1})
    add(spark, path, 1, {1: 10})
    add(spark, path, 2, {1: 100, 2: 100})
    add(spark, path, 2, {1: 100, 2: 100})
    assert stored(spark, path) == {1: 111, 2: 101}


def test_a_table_without_rows_keeps_its_columns(spark, scratch):
    add_nothing = spark.createDataFrame([], "key int, n bigint")
    merge_into_parts(add_nothing, part(), lambda rows: rows, f"{scratch}/counts", 0)
    assert read_parts(spark, f"{scratch}/counts").columns == ["key", "n"]
    assert stored(spark, f"{scratch}/counts") == {}


def test_sessions_of_two_batches_join_as_if_they_came_together(spark):
    minutes = {1: [0, 29, 59, 200], 2: [0, 60], None: [5, 10]}
    late = {1: [45, 230, 171], 2: [30, 29, 30], None: [36]}

    def sessions(*batches):
        rows = [(key, m * 60, "paid" if m % 2 else "created") for batch in batches for key, ms in batch.items() for m in ms]
        events = spark.createDataFrame(rows, "key int, s long, event_type string")
        return sessionize(events.withColumn("t", F.timestamp_seconds("s")), "key", "t", 30)

    merged = merge_sessions(sessions(minutes).unionByName(sessions(late)), "key")
    together = sessions(minutes, late)
    assert merged.columns == together.columns
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, together.collect()))
