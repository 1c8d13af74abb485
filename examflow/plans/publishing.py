"""Jobs that hand tables to others: to chosen folders, as files, anonymised, or after an erasure."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.anonymity import k_anonymous
from examflow.operators.summaries import category_counts, group_summary, join_summaries, measure_means
from examflow.plans.municipality import CODE, NAME, STATE, SUMMARY_COLUMNS, masked_extract
from examflow.session import workspace
from examflow.sources.files import (
    check_destination,
    export_exchange_files,
    import_exchange_files,
    overwrite_parquet,
)
from examflow.sources.landing import registration_numbers
from examflow.tables import read_table, table_path

#: Scheduled jobs over the candidates, by the name of the table that each replaces.
CANDIDATE_JOBS = {
    "mask_registration_extract": masked_extract,
    "sex_counts_by_municipality": lambda candidates: category_counts(candidates, NAME, "TP_SEXO"),
    "mean_scores_by_municipality": lambda candidates: measure_means(candidates, NAME),
    "state_summary": lambda candidates: group_summary(candidates, STATE).select(STATE, *SUMMARY_COLUMNS[1:]),
}


def run_candidate_job(name: str, candidates: DataFrame, dst: str, sources: list[str]) -> None:
    """Run one scheduled job on its own, replacing the table at ``dst``."""
    overwrite_parquet(CANDIDATE_JOBS[name](candidates), dst, sources)


def summarise_stored(spark: SparkSession, counts: str, means: str, dst: str) -> None:
    """Replace the municipality summary at ``dst`` from the stored counts and means alone."""
    summary = join_summaries([spark.read.parquet(counts), spark.read.parquet(means)], NAME)
    overwrite_parquet(summary.select(*SUMMARY_COLUMNS), dst, [counts, means])


def publish(spark: SparkSession, candidates: DataFrame, folders: Mapping[str, str], sources: list[str]) -> None:
    """Run all scheduled jobs, each into the folder given under its name."""
    for name in CANDIDATE_JOBS:
        run_candidate_job(name, candidates, folders[name], sources)
    check_destination(folders["municipality_summary"], sources)
    summarise_stored(
        spark, folders["sex_counts_by_municipality"], folders["mean_scores_by_municipality"], folders["municipality_summary"]
    )


def publish_to_caller_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one state's tables, then replace them by the whole country's; report what the folders hold."""
    candidates = read_table(spark, data_dir, "candidates")
    root = workspace(spark, "published")
    folders = {name: f"{root}/{name}" for name in [*CANDIDATE_JOBS, "municipality_summary"]}
    for rows in (candidates.where(F.col(STATE) == "RJ"), candidates):
        publish(spark, rows, folders, [table_path(data_dir, "candidates")])
    tables = {name: spark.read.parquet(folder) for name, folder in folders.items()}
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.array(*map(F.lit, table.columns)).alias("columns"), "rows"
        )
        for name, table in tables.items()
    ])


def csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candidates as ';'-separated files and convert those back to Parquet, value for value."""
    candidates = read_table(spark, data_dir, "candidates")
    root = workspace(spark, "exchange")
    export_exchange_files(candidates, f"{root}/files", sources=[table_path(data_dir, "candidates")])
    return import_exchange_files(spark, f"{root}/files", f"{root}/candidates", candidates.schema)


CSV_EXPORT_RELOAD_SQL = "SELECT * FROM candidates"


def erase(spark: SparkSession, data_dir: str, requests: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the stored tables without the registrations in ``requests`` and rebuild what is published.

    ``requests`` has one column ``NU_INSCRICAO``. Landed lines are matched by the number in
    the field that their own file's header names, in rejected lines too. The inputs stay as
    they are; the new versions lie under ``root``.
    """
    key = "NU_INSCRICAO"
    names = ["candidates", "registration_events", "landing_lines"]
    sources = [table_path(data_dir, name) for name in names]
    requested = requests.where(F.col(key).isNotNull()).select(F.col(key).alias("_requested")).distinct()
    kept = {}
    for name in names:
        table = read_table(spark, data_dir, name)
        numbered = registration_numbers(table, "_number") if name == "landing_lines" else table.withColumn("_number", F.col(key))
        rest = numbered.join(requested, F.col("_number") == F.col("_requested"), "left_anti").select(*table.columns)
        overwrite_parquet(rest, f"{root}/{name}", sources)
        kept[name] = spark.read.parquet(f"{root}/{name}")
    overwrite_parquet(masked_extract(kept["candidates"]), f"{root}/serving/masked_extract", sources)
    summary = group_summary(kept["candidates"], NAME).select(*SUMMARY_COLUMNS)
    overwrite_parquet(summary, f"{root}/serving/municipality_summary", sources)
    return kept


def erase_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase every cancelled registration from the stored tables; rows before and after, per table."""
    events = read_table(spark, data_dir, "registration_events")
    requests = events.where(F.col("event_type") == "cancelled").select("NU_INSCRICAO")
    kept = erase(spark, data_dir, requests, workspace(spark, "erased"))
    none = F.lit(0).cast("bigint")
    counts = reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), (F.col("rows") if before else none).alias("rows_before"),
            (none if before else F.col("rows")).alias("rows_after"),
        )
        for name in kept
        for before, table in ((True, read_table(spark, data_dir, name)), (False, kept[name]))
    ]).groupBy("table_name").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    erased = (F.col("rows_before") - F.col("rows_after")).alias("rows_erased")
    return counts.select("table_name", "rows_before", erased, "rows_after")


#: What a reader of the release may know about a person, and what the release tells.
TRAITS = [STATE, CODE, "TP_SEXO", "TP_FAIXA_ETARIA", "TP_COR_RACA"]
RELEASED_SCORES = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]


def k_anonymous_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Scores with personal traits that at least ``k`` registrations share, replaced in the serving area."""
    candidates = read_table(spark, data_dir, "candidates").select("NU_INSCRICAO", *TRAITS, *RELEASED_SCORES)
    dst = f"{workspace(spark, 'serving')}/anonymous_scores"
    overwrite_parquet(k_anonymous(candidates, "NU_INSCRICAO", TRAITS, CODE, k), dst, [table_path(data_dir, "candidates")])
    return spark.read.parquet(dst)


K_ANONYMOUS_RELEASE_SQL = """
WITH t AS (
  SELECT *, SG_UF_PROVA AS s, CO_MUNICIPIO_PROVA AS c, TP_SEXO AS x, TP_FAIXA_ETARIA AS a, TP_COR_RACA AS r
  FROM candidates WHERE NU_INSCRICAO IS NOT NULL),
sized AS (
  SELECT t.*, g.n FROM t JOIN (SELECT s, c, x, a, r, count(DISTINCT NU_INSCRICAO) AS n FROM t GROUP BY ALL) g
  ON t.s IS NOT DISTINCT FROM g.s AND t.c IS NOT DISTINCT FROM g.c AND t.x IS NOT DISTINCT FROM g.x
     AND t.a IS NOT DISTINCT FROM g.a AND t.r IS NOT DISTINCT FROM g.r),
rest AS (SELECT * FROM sized WHERE n < 5),
pooled AS (
  SELECT rest.* FROM rest JOIN (SELECT s, x, a, r, count(DISTINCT NU_INSCRICAO) AS m FROM rest GROUP BY ALL) g
  ON rest.s IS NOT DISTINCT FROM g.s AND rest.x IS NOT DISTINCT FROM g.x
     AND rest.a IS NOT DISTINCT FROM g.a AND rest.r IS NOT DISTINCT FROM g.r
  WHERE m >= 5)
SELECT s AS SG_UF_PROVA, c AS CO_MUNICIPIO_PROVA, x AS TP_SEXO, a AS TP_FAIXA_ETARIA, r AS TP_COR_RACA,
       NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO FROM sized WHERE n >= 5
UNION ALL
SELECT s, NULL, x, a, r, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO FROM pooled
"""
