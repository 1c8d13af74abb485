"""Exam municipality names checked against the official list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.names import accent_places, names_agree, plain_name
from examflow.operators.summaries import (
    SCORE_MEANS,
    SEX_CATEGORIES,
    count_expressions,
    group_summary,
    mean_expressions,
)
from examflow.plans.municipality import CODE, NAME, SUMMARY_COLUMNS
from examflow.session import workspace
from examflow.sources.files import overwrite_parquet
from examflow.tables import broadcast_if_small, read_table, table_path


def repair_names(candidates: DataFrame, municipalities: DataFrame) -> DataFrame:
    """All candidates columns beside ``repaired_name`` and ``status``.

    The municipality code decides which official name a delivered one is compared with,
    so towns of the same name in other states do not matter. Status is ``missing``,
    ``unknown_code``, ``clean``, ``repaired`` or ``conflict``; only names that agree with
    the official one are replaced.
    """
    official = F.col("NO_MUNICIPIO")
    towns = broadcast_if_small(municipalities).select(
        F.col("CO_MUNICIPIO").alias(CODE), official.alias("_official"),
        plain_name(official).alias("_plain"), accent_places(official).alias("_accents"),
    )
    status = (
        F.when(F.col(NAME).isNull(), "missing")
        .when(F.col("_official").isNull(), "unknown_code")
        .when(F.col(NAME) == F.col("_official"), "clean")
        .when(names_agree(F.col(NAME), F.col("_plain"), F.col("_accents")), "repaired")
        .otherwise("conflict")
    )
    joined = candidates.join(towns, CODE, "left").withColumn("status", status)
    name = F.when(F.col("status").isin("clean", "repaired"), F.col("_official")).otherwise(F.col(NAME))
    return joined.select(*candidates.columns, name.alias("repaired_name"), "status")


def municipality_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace misspelt municipality names by the official ones, so that summaries by name stop splitting a town.

    Writes the candidates with their repaired names and the municipality summary over those names.
    """
    sources = [table_path(data_dir, name) for name in ("candidates", "municipalities")]
    root = workspace(spark, "repaired_names")
    repaired = repair_names(read_table(spark, data_dir, "candidates"), read_table(spark, data_dir, "municipalities"))
    overwrite_parquet(repaired, f"{root}/candidates", sources)
    stored = spark.read.parquet(f"{root}/candidates")
    by_name = group_summary(stored.withColumn(NAME, F.col("repaired_name")), NAME)
    overwrite_parquet(by_name.select(*SUMMARY_COLUMNS), f"{root}/municipality_summary", sources)
    return stored.select("NU_INSCRICAO", CODE, NAME, "repaired_name", "status")


MUNICIPALITY_NAME_REPAIR_SQL = r"""
WITH named AS (
  SELECT NU_INSCRICAO, CO_MUNICIPIO_PROVA, NO_MUNICIPIO_PROVA, m.NO_MUNICIPIO AS official,
         lower(trim(regexp_replace(nfc_normalize(NO_MUNICIPIO_PROVA), '\s+', ' ', 'g'))) AS d,
         lower(trim(regexp_replace(nfc_normalize(m.NO_MUNICIPIO), '\s+', ' ', 'g'))) AS o
  FROM candidates c LEFT JOIN municipalities m ON m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA),
judged AS (
  SELECT *, CASE
    WHEN NO_MUNICIPIO_PROVA IS NULL THEN 'missing'
    WHEN official IS NULL THEN 'unknown_code'
    WHEN NO_MUNICIPIO_PROVA = official THEN 'clean'
    WHEN length(d) = length(o) AND len(list_filter(range(1, length(d) + 1), lambda i:
           strip_accents(substr(d, i, 1)) <> strip_accents(substr(o, i, 1))
           AND NOT (substr(d, i, 1) = chr(65533) AND strip_accents(substr(o, i, 1)) <> substr(o, i, 1)))) = 0
      THEN 'repaired'
    ELSE 'conflict' END AS status
  FROM named)
SELECT NU_INSCRICAO, CO_MUNICIPIO_PROVA, NO_MUNICIPIO_PROVA,
       CASE WHEN status IN ('clean', 'repaired') THEN official ELSE NO_MUNICIPIO_PROVA END AS repaired_name, status
FROM judged
"""


def summary_by_code_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of each municipality code beside the quality of its data, as a serving table.

    ``dirty_share`` is the share of delivered names that differ from the official one in
    any character. Codes absent from the list and towns with candidates of one sex are marked.
    """
    towns = broadcast_if_small(read_table(spark, data_dir, "municipalities")).select(
        F.col("CO_MUNICIPIO").alias(CODE), "NO_MUNICIPIO", "SG_UF"
    )
    candidates = read_table(spark, data_dir, "candidates").where(F.col(CODE).isNotNull())
    differs = F.count_if(F.col(NAME) != F.col("NO_MUNICIPIO"))
    summary = (
        candidates.join(towns.withColumn("known", F.lit(True)), CODE, "left")
        .groupBy(CODE)
        .agg(
            F.max("NO_MUNICIPIO").alias("NO_MUNICIPIO"),
            F.max("SG_UF").alias("SG_UF"),
            F.count(F.lit(1)).alias("rows"),
            *count_expressions("TP_SEXO", SEX_CATEGORIES),
            *mean_expressions(SCORE_MEANS),
            F.when(F.max("known"), F.try_divide(differs, F.count(NAME))).cast("double").alias("dirty_share"),
            F.max("known").isNull().alias("unknown_code"),
        )
        .withColumn("single_sex", (F.col("count_m") == 0) != (F.col("count_f") == 0))
    )
    dst = f"{workspace(spark, 'serving')}/summary_by_code_with_quality"
    overwrite_parquet(summary, dst, [table_path(data_dir, name) for name in ("candidates", "municipalities")])
    return spark.read.parquet(dst)


SUMMARY_BY_CODE_WITH_QUALITY_SQL = """
SELECT CO_MUNICIPIO_PROVA, any_value(NO_MUNICIPIO) AS NO_MUNICIPIO, any_value(SG_UF) AS SG_UF, count(*) AS rows,
       count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m, count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f,
       avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn, avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc,
       CASE WHEN count(NO_MUNICIPIO_PROVA) > 0 AND count(CO_MUNICIPIO) > 0
            THEN count(*) FILTER (WHERE NO_MUNICIPIO_PROVA <> NO_MUNICIPIO) / count(NO_MUNICIPIO_PROVA) END AS dirty_share,
       count(CO_MUNICIPIO) = 0 AS unknown_code,
       (count(*) FILTER (WHERE TP_SEXO = 'M') = 0) <> (count(*) FILTER (WHERE TP_SEXO = 'F') = 0) AS single_sex
FROM candidates LEFT JOIN municipalities ON CO_MUNICIPIO = CO_MUNICIPIO_PROVA
WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1
"""
