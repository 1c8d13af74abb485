"""The exam-results jobs: masked extract, sex counts, mean scores, summaries.

These are the scheduled jobs of the exam pipeline and the primitive steps they
are made of (scan, projection, filter, grouped count and mean, joins, string
functions). Summaries use one fused aggregation; see
:mod:`examflow.operators.summaries` for the rules that keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.masking import mask_digits
from examflow.operators.summaries import (
    SCORE_MEANS,
    SEX_CATEGORIES,
    category_counts,
    group_summary,
    join_summaries,
    measure_means,
)
from examflow.session import materialize, workspace
from examflow.sources.files import overwrite_parquet, register_views
from examflow.tables import broadcast_if_small, read_table, table_path

NAME = "NO_MUNICIPIO_PROVA"
STATE = "SG_UF_PROVA"
CODE = "CO_MUNICIPIO_PROVA"
SUMMARY_COLUMNS = [NAME, "count_m", "count_f", "med_mt", "med_cn", "med_ch", "med_lc"]


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def _publish(spark: SparkSession, df: DataFrame, name: str, sources: list[str]) -> DataFrame:
    """Overwrite a table in a fresh workspace and return it read back."""
    dst = f"{workspace(spark, name)}/{name}"
    overwrite_parquet(df, dst, sources=sources)
    return spark.read.parquet(dst)


# --- primitives -------------------------------------------------------------

def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candidates read with only the columns a job needs (pruned scan)."""
    return candidates(spark, data_dir).select("NU_INSCRICAO", NAME, "TP_SEXO", "NU_NOTA_MT")


PARQUET_SCAN_SQL = "SELECT NU_INSCRICAO, NO_MUNICIPIO_PROVA, TP_SEXO, NU_NOTA_MT FROM candidates"


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all candidates, overwrite the folder with the 'RJ' rows, read it back."""
    src = table_path(data_dir, "candidates")
    df = candidates(spark, data_dir)
    dst = f"{workspace(spark, 'parquet_overwrite')}/candidates"
    overwrite_parquet(df, dst, sources=[src])
    overwrite_parquet(df.where(F.col(STATE) == "RJ"), dst, sources=[src])
    return spark.read.parquet(dst).select("NU_INSCRICAO", NAME, STATE, "TP_SEXO", "NU_NOTA_MT")


PARQUET_OVERWRITE_SQL = """
SELECT NU_INSCRICAO, NO_MUNICIPIO_PROVA, SG_UF_PROVA, TP_SEXO, NU_NOTA_MT
FROM candidates WHERE SG_UF_PROVA = 'RJ'
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sex code is exactly 'M' (pushed down to the Parquet scan)."""
    return parquet_scan(spark, data_dir).where(F.col("TP_SEXO") == "M")


FILTER_EQUALS_SQL = """
SELECT NU_INSCRICAO, NO_MUNICIPIO_PROVA, TP_SEXO, NU_NOTA_MT FROM candidates WHERE TP_SEXO = 'M'
"""


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL sex codes per municipality name; the NULL name is its own group."""
    return candidates(spark, data_dir).groupBy(NAME).agg(F.count("TP_SEXO").alias("n"))


GROUPED_COUNT_SQL = "SELECT NO_MUNICIPIO_PROVA, count(TP_SEXO) AS n FROM candidates GROUP BY 1"


def grouped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean maths score per municipality name; the NULL name is its own group."""
    return candidates(spark, data_dir).groupBy(NAME).agg(F.avg("NU_NOTA_MT").alias("med_mt"))


GROUPED_MEAN_SQL = "SELECT NO_MUNICIPIO_PROVA, avg(NU_NOTA_MT) AS med_mt FROM candidates GROUP BY 1"


def inner_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner USING join of the grouped count and grouped mean on the name.

    Both sides are projections of one per-name aggregate, computed in one scan
    and staged as a small table (one row per name), so the join moves only
    aggregated rows; the NULL name never matches.
    """
    agg = materialize(
        candidates(spark, data_dir).groupBy(NAME).agg(F.count("TP_SEXO").alias("n"), F.avg("NU_NOTA_MT").alias("med_mt")),
        "name_aggregate",
    )
    return join_summaries([agg.select(NAME, "n"), agg.select(NAME, "med_mt")], NAME)


INNER_JOIN_USING_SQL = f"""
SELECT * FROM ({GROUPED_COUNT_SQL}) c JOIN ({GROUPED_MEAN_SQL}) m USING (NO_MUNICIPIO_PROVA)
"""


def multiway_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four per-name means placed side by side by a chain of inner joins.

    The four inputs are projections of one aggregate, computed in one scan and
    staged as a small table (left unstaged, column pruning would turn them
    into four separate scans); the joins run on one row per name.
    """
    agg = materialize(measure_means(candidates(spark, data_dir), NAME), "name_means")
    return join_summaries([agg.select(NAME, out) for out in SCORE_MEANS.values()], NAME)


MEAN_SCORES_SQL = """
SELECT mt.NO_MUNICIPIO_PROVA, med_mt, med_cn, med_ch, med_lc
FROM (SELECT NO_MUNICIPIO_PROVA, avg(NU_NOTA_MT) AS med_mt FROM candidates GROUP BY 1) mt
JOIN (SELECT NO_MUNICIPIO_PROVA, avg(NU_NOTA_CN) AS med_cn FROM candidates GROUP BY 1) cn USING (NO_MUNICIPIO_PROVA)
JOIN (SELECT NO_MUNICIPIO_PROVA, avg(NU_NOTA_CH) AS med_ch FROM candidates GROUP BY 1) ch USING (NO_MUNICIPIO_PROVA)
JOIN (SELECT NO_MUNICIPIO_PROVA, avg(NU_NOTA_LC) AS med_lc FROM candidates GROUP BY 1) lc USING (NO_MUNICIPIO_PROVA)
"""


def project_and_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen columns in order plus columns each derived from the previous one."""
    id_text = F.col("NU_INSCRICAO").cast("string")
    return candidates(spark, data_dir).select(
        F.col("NU_INSCRICAO").alias("id"),
        id_text.alias("id_text"),
        F.substring(id_text, 5, 4).alias("id_part"),
        F.col(NAME).alias("municipality"),
    )


PROJECT_AND_DERIVE_SQL = """
SELECT NU_INSCRICAO AS id, CAST(NU_INSCRICAO AS VARCHAR) AS id_text,
       substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) AS id_part, NO_MUNICIPIO_PROVA AS municipality
FROM candidates
"""


def string_slice_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-character slice of the registration text and a bracketed name."""
    return candidates(spark, data_dir).select(
        F.substring(F.col("NU_INSCRICAO").cast("string"), 5, 4).alias("id_slice"),
        F.concat(F.lit("["), F.col(NAME), F.lit("]")).alias("tagged"),
    )


STRING_SLICE_CONCAT_SQL = """
SELECT substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) AS id_slice,
       '[' || NO_MUNICIPIO_PROVA || ']' AS tagged
FROM candidates
"""


# --- scheduled jobs ---------------------------------------------------------

def masked_extract(df: DataFrame) -> DataFrame:
    """Raw number, its mask, maths score and municipality, one row per input row."""
    return df.select(
        "NU_INSCRICAO",
        mask_digits("NU_INSCRICAO").alias("inscricao_oculta"),
        "NU_NOTA_MT",
        NAME,
    )


def mask_registration_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the masked serving extract (no shuffle: one projection)."""
    return _publish(spark, masked_extract(candidates(spark, data_dir)), "masked_extract",
                    [table_path(data_dir, "candidates")])


MASK_REGISTRATION_EXTRACT_SQL = """
SELECT NU_INSCRICAO,
       '*****' || substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) || '***' AS inscricao_oculta,
       NU_NOTA_MT, NO_MUNICIPIO_PROVA
FROM candidates
"""


def sex_counts_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 'M' and 'F' counts per name, names having both; written as the counts table."""
    counts = category_counts(candidates(spark, data_dir), NAME, "TP_SEXO", SEX_CATEGORIES)
    return _publish(spark, counts, "sex_counts", [table_path(data_dir, "candidates")])


SEX_COUNTS_SQL = """
SELECT NO_MUNICIPIO_PROVA, count_m, count_f
FROM (SELECT NO_MUNICIPIO_PROVA, count(*) AS count_m FROM candidates WHERE TP_SEXO = 'M' GROUP BY 1) m
JOIN (SELECT NO_MUNICIPIO_PROVA, count(*) AS count_f FROM candidates WHERE TP_SEXO = 'F' GROUP BY 1) f
USING (NO_MUNICIPIO_PROVA)
"""


def mean_scores_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four mean scores per non-NULL name; written as the means table."""
    means = measure_means(candidates(spark, data_dir), NAME, SCORE_MEANS)
    return _publish(spark, means, "mean_scores", [table_path(data_dir, "candidates")])


def municipality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex counts beside mean scores per name, in one scan; written as the serving summary."""
    summary = group_summary(candidates(spark, data_dir), NAME).select(*SUMMARY_COLUMNS)
    return _publish(spark, summary, "municipality_summary", [table_path(data_dir, "candidates")])


MUNICIPALITY_SUMMARY_SQL = f"""
SELECT c.NO_MUNICIPIO_PROVA, count_m, count_f, med_mt, med_cn, med_ch, med_lc
FROM ({SEX_COUNTS_SQL}) c JOIN ({MEAN_SCORES_SQL}) m USING (NO_MUNICIPIO_PROVA)
"""


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality summary keyed by exam state; written as the state summary table."""
    summary = group_summary(candidates(spark, data_dir), STATE).select(STATE, *SUMMARY_COLUMNS[1:])
    return _publish(spark, summary, "state_summary", [table_path(data_dir, "candidates")])


STATE_SUMMARY_SQL = """
SELECT SG_UF_PROVA, count_m, count_f, med_mt, med_cn, med_ch, med_lc
FROM (SELECT SG_UF_PROVA, count(*) AS count_m FROM candidates WHERE TP_SEXO = 'M' GROUP BY 1) m
JOIN (SELECT SG_UF_PROVA, count(*) AS count_f FROM candidates WHERE TP_SEXO = 'F' GROUP BY 1) f USING (SG_UF_PROVA)
JOIN (SELECT SG_UF_PROVA, avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
             avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
      FROM candidates GROUP BY 1) s USING (SG_UF_PROVA)
"""


def summary_by_state_and_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality summary keyed by (state, name), so homonyms stay apart."""
    return group_summary(candidates(spark, data_dir), [STATE, NAME])


SUMMARY_BY_STATE_AND_NAME_SQL = """
SELECT SG_UF_PROVA, NO_MUNICIPIO_PROVA, count_m, count_f, med_mt, med_cn, med_ch, med_lc
FROM (SELECT SG_UF_PROVA, NO_MUNICIPIO_PROVA,
             count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m,
             count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f,
             avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
             avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
      FROM candidates
      WHERE SG_UF_PROVA IS NOT NULL AND NO_MUNICIPIO_PROVA IS NOT NULL
      GROUP BY 1, 2)
WHERE count_m > 0 AND count_f > 0
"""


def summary_by_municipality_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary keyed by municipality code, with the official name and state.

    Every code is kept (counts may be 0); the municipality list is a fixed-size
    dimension, broadcast after a row-count check.
    """
    agg = (
        candidates(spark, data_dir)
        .where(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("TP_SEXO") == "M").alias("count_m"),
            F.count_if(F.col("TP_SEXO") == "F").alias("count_f"),
            *[F.avg(c).alias(o) for c, o in SCORE_MEANS.items()],
        )
    )
    towns = broadcast_if_small(
        read_table(spark, data_dir, "municipalities").select(
            F.col("CO_MUNICIPIO").alias(CODE), "NO_MUNICIPIO", "SG_UF"
        )
    )
    return agg.join(towns, CODE, "left").select(
        CODE, "NO_MUNICIPIO", "SG_UF", "rows", "count_m", "count_f", "med_mt", "med_cn", "med_ch", "med_lc"
    )


SUMMARY_BY_MUNICIPALITY_CODE_SQL = """
SELECT c.CO_MUNICIPIO_PROVA, m.NO_MUNICIPIO, m.SG_UF, c.rows, c.count_m, c.count_f,
       c.med_mt, c.med_cn, c.med_ch, c.med_lc
FROM (SELECT CO_MUNICIPIO_PROVA, count(*) AS rows,
             count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m,
             count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f,
             avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
             avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
      FROM candidates WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1) c
LEFT JOIN municipalities m ON m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA
"""


TOP_MUNICIPALITIES_QUERY = """
SELECT NO_MUNICIPIO_PROVA, count_m + count_f AS candidates, med_mt
FROM municipality_summary
ORDER BY med_mt DESC NULLS LAST, NO_MUNICIPIO_PROVA
LIMIT 10
"""


def serving_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish summary and masked extract, register them as views, answer a top-10 in SQL.

    Spark orders NaN above every number, so a NaN mean ranks first in
    descending order; NULL means go last.
    """
    root = workspace(spark, "serving")
    src = [table_path(data_dir, "candidates")]
    df = candidates(spark, data_dir)
    paths = {"municipality_summary": f"{root}/municipality_summary", "masked_extract": f"{root}/masked_extract"}
    overwrite_parquet(group_summary(df, NAME).select(*SUMMARY_COLUMNS), paths["municipality_summary"], src)
    overwrite_parquet(masked_extract(df), paths["masked_extract"], src)
    register_views(spark, paths)
    return spark.sql(TOP_MUNICIPALITIES_QUERY)


SERVING_TOP_MUNICIPALITIES_SQL = f"""
SELECT NO_MUNICIPIO_PROVA, count_m + count_f AS candidates, med_mt
FROM ({MUNICIPALITY_SUMMARY_SQL}) s
ORDER BY CASE WHEN isnan(med_mt) THEN 0 WHEN med_mt IS NULL THEN 2 ELSE 1 END,
         med_mt DESC, NO_MUNICIPIO_PROVA
LIMIT 10
"""
