"""A summary kept up from changed rows equals one built anew. All records are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from compare import diff_rows
from examflow.operators.merge import upsert
from examflow.operators.summaries import group_summary
from examflow.operators.upkeep import delete_changes, upsert_changes
from examflow.plans import upkeep
from examflow.plans.landing import merged_candidates
from examflow.plans.municipality import NAME, SUMMARY_COLUMNS

SCHEMA = "NU_INSCRICAO long, NO_MUNICIPIO_PROVA string, TP_SEXO string, " + ", ".join(
    f"{score} double" for score in ("NU_NOTA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC")
)


def records(rnd: random.Random, keys: list[int | None]) -> list[tuple]:
    def score() -> float | None:
        return rnd.choice([None, float("nan") if rnd.random() < 0.05 else 0.0, *(round(rnd.uniform(250, 985), 1) for _ in range(6))])

    return [
        (key, rnd.choice([None, "A", "B", "C", *map(str, range(20))]), rnd.choice(["M", "F", "F", "f", None]), *(score() for _ in range(4)))
        for key in keys
    ]


def test_every_version_equals_a_full_rebuild(spark, scratch):
    rnd = random.Random(8)
    table = spark.createDataFrame(records(rnd, [rnd.choice([None, *range(120)]) for _ in range(300)]), SCHEMA)
    upkeep.start_summary(table, scratch)
    for version in range(1, 7):
        keys = rnd.sample(range(200), 60)
        if version % 2:
            updates = spark.createDataFrame(records(rnd, keys), SCHEMA)
            changes, table = upsert_changes(table, updates, "NU_INSCRICAO"), upsert(table, updates, "NU_INSCRICAO")
        else:
            gone = spark.createDataFrame([(key,) for key in keys], "NU_INSCRICAO long")
            changes, table = delete_changes(table, gone, "NU_INSCRICAO"), table.join(gone, "NU_INSCRICAO", "left_anti")
        for _ in range(2):  # a rerun applies nothing twice
            upkeep.apply_changes(spark, scratch, version, lambda changes=changes: changes)
        stored = upkeep.stored_summaries(spark, scratch).where(F.col("version") == version).drop("version")
        assert diff_rows(stored, group_summary(table, NAME).select(*SUMMARY_COLUMNS)) is None, version


def test_an_emptied_table_has_no_summary(spark, scratch):
    rows = [(1, "A", "M", 1.5, None, None, float("nan")), (2, "A", "F", 2.5, None, None, 3.0), (2, "A", "F", 2.5, None, None, 3.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    upkeep.start_summary(table, scratch)
    upkeep.apply_changes(spark, scratch, 1, lambda: delete_changes(table, table.select("NU_INSCRICAO").distinct(), "NU_INSCRICAO"))
    assert [(r.version, r.count_f, r.med_mt) for r in upkeep.stored_summaries(spark, scratch).collect()] == [(0, 2, 6.5 / 3)]


def test_stored_tables_through_merge_and_erasure(spark, odd):
    result = upkeep.summary_from_changes(spark, odd)
    merged = merged_candidates(spark, odd)
    cancelled = spark.read.parquet(f"{odd}/registration_events.parquet").where("event_type = 'cancelled'").select("NU_INSCRICAO")
    versions = [spark.read.parquet(f"{odd}/candidates.parquet"), merged, merged.join(cancelled, "NU_INSCRICAO", "left_anti")]
    for version, table in enumerate(versions):
        stored = result.where(F.col("version") == version).drop("version")
        assert diff_rows(stored, group_summary(table, NAME).select(*SUMMARY_COLUMNS)) is None, version
