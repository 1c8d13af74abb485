"""Jobs over the landing zone: conversion, validation, reconciliation, merges, refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.text import clean_line
from examflow.operators.merge import latest_by_key, resolve_versions, upsert
from examflow.operators.summaries import (
    SCORE_MEANS,
    SEX_CATEGORIES,
    group_summary,
    require_categories,
    summary_aggregates,
)
from examflow.plans.municipality import SUMMARY_COLUMNS, masked_extract
from examflow.session import materialize, workspace
from examflow.sources.files import check_destination, overwrite_parquet
from examflow.sources.incremental import ingest_run, read_ingested
from examflow.sources.landing import (
    LANDING_COLUMNS,
    accepted_rows,
    bind_fields,
    file_line_stats,
    header_drift,
    inferred_types,
    parse_landing,
    rejected_lines,
    require_headers,
    scan_text,
    type_columns,
    validation_reasons,
)
from examflow.tables import broadcast_if_small, read_table, table_path

NAME = "NO_MUNICIPIO_PROVA"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


#: Columns that every landed file must name before its rows replace any table.
REQUIRED_COLUMNS = ["NU_INSCRICAO", NAME, "TP_SEXO", *SCORE_MEANS]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


# --- reading -------------------------------------------------------------------

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed lines as text columns named by each file's own header."""
    return scan_text(_lines(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type (int, bigint, double, string) holding every value of each column."""
    return inferred_types(scan_text(_lines(spark, data_dir)))


def convert_landing(spark: SparkSession, lines: DataFrame, root: str, sources: list[str]) -> dict[str, DataFrame]:
    """Convert landed lines into the typed processing table, keeping rejects and a schema report.

    Writes ``<root>/candidates`` (overwritten), ``<root>/rejected_lines`` and
    ``<root>/schema``; refuses a ``root`` that contains or lies inside an input path.
    """
    check_destination(root, sources)
    table, rejects, schema = f"{root}/candidates", f"{root}/rejected_lines", f"{root}/schema"
    require_headers(lines, REQUIRED_COLUMNS)
    bound = materialize(bind_fields(lines), "bound-lines")  # split once, for the rows and the rejects
    overwrite_parquet(type_columns(accepted_rows(bound)), table, sources=sources)
    overwrite_parquet(rejected_lines(bound), rejects, sources=sources)
    converted = spark.read.parquet(table)
    report = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(converted.schema.fields)],
        "ordinal int, column_name string, data_type string",
    )
    overwrite_parquet(report, schema, sources=sources)
    return {"candidates": converted, "rejected_lines": spark.read.parquet(rejects), "schema": report}


def convert_landing_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every landed file into one typed Parquet table (re-deliveries included)."""
    out = convert_landing(spark, _lines(spark, data_dir), workspace(spark, "processing"),
                          [table_path(data_dir, "landing_lines")])
    return out["candidates"]


def files_to_keep(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``kept_file`` to landed files: of files with the same lines, the one that landed last.

    A file's lines are summed up in two independent hashes, whatever their order, so no file
    is ever held as a whole. Files without lines are copies of none.
    """
    line = [F.col("line_no"), clean_line("line")]
    sums = [F.sum(F.xxhash64(F.lit(salt), *line).cast("decimal(20,0)")).cast("string") for salt in ("a", "b")]
    content = lines.groupBy("file_name").agg(F.concat_ws(" ", F.count(F.lit(1)), *sums).alias("content"))
    known = files.join(content, "file_name", "left").withColumn("content", F.coalesce("content", F.concat(F.lit("no lines "), "file_name")))
    latest = known.groupBy("content").agg(F.max_by("file_name", F.struct("landed_at", "file_name")).alias("kept_file"))
    return known.join(latest, "content").drop("content")


def convert_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processing table and the summary from each landed file once, under whatever name it came again."""
    lines, sources = _lines(spark, data_dir), [table_path(data_dir, name) for name in ("landing_lines", "landing_files")]
    files = materialize(files_to_keep(lines, _files(spark, data_dir)).select("file_name", "kept_file"), "files-to-keep")
    kept = files.where(F.col("file_name") == F.col("kept_file")).select("file_name")
    require_headers(lines, REQUIRED_COLUMNS)
    rows = materialize(parse_landing(lines.join(kept, "file_name", "left_semi"), keep_source=True), "kept-rows")
    root = workspace(spark, "without_redeliveries")
    overwrite_parquet(rows.select(*LANDING_COLUMNS), f"{root}/candidates", sources=sources)
    summary = group_summary(spark.read.parquet(f"{root}/candidates"), NAME)
    overwrite_parquet(summary, f"{root}/serving/municipality_summary", sources=sources)
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "file_name", "left").select("file_name", "kept_file", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# --- quality checks ------------------------------------------------------------

def validate_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed lines that cannot become valid records, with the first failing reason.

    Valid rows are written to the processing table and rejected lines to a
    quarantine table, which is returned.
    """
    root = workspace(spark, "validated")
    src = [table_path(data_dir, "landing_lines")]
    checked = materialize(validation_reasons(_lines(spark, data_dir)), "checked-lines")
    valid = checked.where(F.col("reason").isNull()).select(*LANDING_COLUMNS)
    overwrite_parquet(type_columns(valid), f"{root}/candidates", sources=src)
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    overwrite_parquet(quarantine, f"{root}/quarantine", sources=src)
    return spark.read.parquet(f"{root}/quarantine")


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: declared rows against data lines, accepted and rejected rows."""
    stats = file_line_stats(_lines(spark, data_dir))
    files = _files(spark, data_dir).select("file_name", "declared_rows")
    out = files.join(stats, "file_name", "left")
    data_lines = F.coalesce("data_lines", F.lit(0)).cast("bigint")
    accepted = F.coalesce("accepted", F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        "declared_rows",
        data_lines.alias("data_lines"),
        accepted.alias("accepted"),
        (data_lines - accepted).alias("rejected"),
        (F.col("declared_rows") == data_lines).alias("matches"),
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header differs from the standard column list."""
    return header_drift(_lines(spark, data_dir))


def encoding_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines showing encoding damage per landed file, beside the declared encoding."""
    stats = file_line_stats(_lines(spark, data_dir))
    files = _files(spark, data_dir).select("file_name", "declared_encoding")
    out = files.join(stats, "file_name", "left")
    data_lines = F.coalesce("data_lines", F.lit(0)).cast("bigint")
    damaged = F.coalesce("damaged_lines", F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        "declared_encoding",
        data_lines.alias("data_lines"),
        damaged.alias("damaged_lines"),
        F.try_divide(damaged, data_lines).cast("double").alias("damaged_share"),
    )


ENCODING_DAMAGE_REPORT_SQL = r"""
WITH stats AS (
  SELECT file_name,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '') AS data_lines,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
                          AND regexp_matches(regexp_replace(line, '\r$', ''), '\x{FFFD}|\x{C3}[\x{80}-\x{BF}]')) AS damaged
  FROM landing_lines GROUP BY 1)
SELECT f.file_name, f.declared_encoding, coalesce(s.data_lines, 0) AS data_lines,
       coalesce(s.damaged, 0) AS damaged_lines,
       CASE WHEN coalesce(s.data_lines, 0) > 0 THEN s.damaged / s.data_lines END AS damaged_share
FROM landing_files f LEFT JOIN stats s USING (file_name)
"""


# --- incremental and merged loads -------------------------------------------------

def incremental_landing_ingest(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Append newly landed files over a sequence of runs, each file exactly once.

    The cut-offs split the landing period into ``runs`` equal spans; the last
    one is the latest landing time, so every file is taken by the end.
    """
    files = _files(spark, data_dir)
    lines = _lines(spark, data_dir)
    root = workspace(spark, "incremental")
    table, manifest = f"{root}/candidates", f"{root}/manifest"
    span = files.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if span["lo"] is not None:
        step = (span["hi"] - span["lo"]) / runs
        for i in range(1, runs + 1):
            cutoff = span["hi"] if i == runs else span["lo"] + step * i
            ingest_run(spark, lines, files, table, manifest, cutoff)
    return read_ingested(spark, table, manifest).select(
        "file_name", "NU_INSCRICAO", "TP_SEXO", NAME, "SG_UF_PROVA", "NU_NOTA_MT"
    )


def latest_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed row per registration: latest file by landing time (then name), then last line."""
    parsed = parse_landing(_lines(spark, data_dir), keep_source=True)
    landed = parsed.join(broadcast_if_small(_files(spark, data_dir).select("file_name", "landed_at")), "file_name")
    latest = latest_by_key(landed, "NU_INSCRICAO", ["landed_at", "file_name", "line_no"])
    # Stored, because a merge reads it twice: for the keys it replaces and for the new rows.
    return materialize(latest.select(*LANDING_COLUMNS), "latest-landed-rows")


def merged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    current = read_table(spark, data_dir, "candidates").select(*LANDING_COLUMNS).withColumn(
        "source", F.lit("candidates")
    )
    updates = latest_landed_rows(spark, data_dir).withColumn("source", F.lit("landing"))
    return upsert(current, updates, "NU_INSCRICAO")


def upsert_landing_into_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed records into the processing table by registration number.

    The merged table is written as a new version of the processing table
    (never over its own input) and returned read back.
    """
    dst = f"{workspace(spark, 'merged')}/candidates"
    overwrite_parquet(merged_candidates(spark, data_dir), dst,
                      sources=[table_path(data_dir, "candidates"), table_path(data_dir, "landing_lines")])
    return spark.read.parquet(dst).select(*UPSERT_COLUMNS)


#: Columns returned by the merge job; the written table keeps all landing columns and ``source``.
UPSERT_COLUMNS = [
    "NU_INSCRICAO", "TP_SEXO", NAME, "SG_UF_PROVA", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT",
    "NU_NOTA_REDACAO", "source",
]


def summary_change_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the municipality summary changes when landed records are merged in."""
    old = group_summary(read_table(spark, data_dir, "candidates"), NAME)
    new = group_summary(merged_candidates(spark, data_dir), NAME)
    return summary_changes(old, new)


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new counts and maths mean per name; two missing or two NaN means are equal."""
    o = old.select(NAME, *[F.col(c).alias(f"old_{c}") for c in ["count_m", "count_f", "med_mt"]])
    n = new.select(NAME, *[F.col(c).alias(f"new_{c}") for c in ["count_m", "count_f", "med_mt"]])
    j = o.join(n, NAME, "full_outer")
    om, nm = F.col("old_med_mt"), F.col("new_med_mt")
    mt_same = (
        (om.isNull() & nm.isNull())
        | (F.isnan(om) & F.isnan(nm))
        | (~F.isnan(om) & ~F.isnan(nm) & (F.abs(om - nm) <= F.lit(1e-9) * F.greatest(F.abs(om), F.abs(nm))))
    )
    changed = (
        ~F.col("old_count_m").eqNullSafe(F.col("new_count_m"))
        | ~F.col("old_count_f").eqNullSafe(F.col("new_count_f"))
        | ~F.coalesce(mt_same, F.lit(False))
    )
    status = (
        F.when(F.col("old_count_m").isNull(), "added")
        .when(F.col("new_count_m").isNull(), "removed")
        .when(changed, "changed")
        .otherwise("same")
    )
    return j.select(
        NAME, "old_count_m", "new_count_m", "old_count_f", "new_count_f", "old_med_mt", "new_med_mt",
        status.alias("status"),
    )


# --- scheduled refresh -----------------------------------------------------------

def refresh(spark: SparkSession, lines: DataFrame, root: str, sources: list[str], keep_raw_id: bool = True) -> dict[str, DataFrame]:
    """Rebuild every output from the landed lines, in one session.

    Writes, under ``root``: the processing table, the masked extract, the
    counts and means tables and the serving summary. All counts and means come
    from one aggregate computed before the both-sexes filter (the means table
    needs the municipalities the summary drops), written once and reused.
    Every output is an overwrite of a deterministic result, so a rerun or a
    restart after a stop leaves identical tables. With ``keep_raw_id=False``
    the extract omits the raw registration number. A ``root`` that contains
    or lies inside an input path is refused before anything is written.
    """
    check_destination(root, sources)
    require_headers(lines, REQUIRED_COLUMNS)
    parsed = parse_landing(lines)
    paths = {
        "candidates": f"{root}/processing/candidates",
        "aggregate": f"{root}/processing/municipality_aggregate",
        "sex_counts": f"{root}/processing/sex_counts",
        "mean_scores": f"{root}/processing/mean_scores",
        "masked_extract": f"{root}/serving/masked_extract",
        "municipality_summary": f"{root}/serving/municipality_summary",
    }
    overwrite_parquet(parsed, paths["candidates"], sources=sources)
    cand = spark.read.parquet(paths["candidates"])
    extract = masked_extract(cand)
    overwrite_parquet(extract if keep_raw_id else extract.drop("NU_INSCRICAO"), paths["masked_extract"], sources)
    overwrite_parquet(summary_aggregates(cand, NAME, "TP_SEXO", SEX_CATEGORIES, SCORE_MEANS), paths["aggregate"], sources)
    agg = spark.read.parquet(paths["aggregate"])
    both = require_categories(agg, SEX_CATEGORIES)
    overwrite_parquet(both.select(NAME, "count_m", "count_f"), paths["sex_counts"], sources)
    overwrite_parquet(agg.select(NAME, *SCORE_MEANS.values()), paths["mean_scores"], sources)
    overwrite_parquet(both.select(*SUMMARY_COLUMNS), paths["municipality_summary"], sources)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh from the landed files and return the serving summary."""
    out = refresh(spark, _lines(spark, data_dir), workspace(spark, "refresh"), [table_path(data_dir, "landing_lines")])
    return out["municipality_summary"]


# --- deliveries -----------------------------------------------------------------

def dedupe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registration number: exact repeats dropped, re-deliveries resolved.

    The delivered records carry no delivery time, so among the distinct
    versions of a number the job prefers, in order: an exact 'M'/'F' sex code,
    a present (non-NULL, non-NaN) maths score, the most filled-in columns, then
    a hash of the row for a deterministic choice. ``rows`` and ``versions``
    say how many deliveries and distinct versions were merged. Rows without a
    registration number cannot be keyed and are left out.
    """
    df = read_table(spark, data_dir, "candidates")
    mt = F.col("NU_NOTA_MT")
    filled = sum((F.col(c).isNotNull().cast("int") for c in df.columns), F.lit(0))
    preference = [
        F.coalesce(F.col("TP_SEXO").isin("M", "F"), F.lit(False)),
        mt.isNotNull() & ~F.isnan(F.coalesce(mt, F.lit(0.0))),
        filled,
    ]
    return resolve_versions(df, "NU_INSCRICAO", preference)


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration numbers delivered more than once with differing values."""
    df = read_table(spark, data_dir, "candidates")
    versions = df.where(F.col("NU_INSCRICAO").isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("NU_INSCRICAO")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("TP_SEXO").alias("sex_values"),
            F.count_distinct("NU_NOTA_MT").alias("mt_values"),
        )
        .where(F.col("versions") >= 2)
    )


CONFLICTING_REDELIVERIES_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM candidates WHERE NU_INSCRICAO IS NOT NULL GROUP BY ALL)
SELECT NU_INSCRICAO, sum(copies)::BIGINT AS rows, count(*) AS versions,
       count(DISTINCT TP_SEXO) AS sex_values, count(DISTINCT NU_NOTA_MT) AS mt_values
FROM v GROUP BY 1 HAVING count(*) >= 2
"""
