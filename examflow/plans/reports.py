"""Grouped reports over the candidates table.

Every report is one scan feeding a partially aggregated ``groupBy`` (hot
groups are combined map-side before the shuffle). Where a report needs a
window, rank or subtotal, it is applied to the already aggregated table, never
to raw rows of a whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.masking import mask_digits
from examflow.operators.distribution import exact_median, percent_rank_by_value
from examflow.session import workspace
from examflow.sources.files import overwrite_parquet
from examflow.tables import broadcast_if_small, read_table, table_path

STATE = "SG_UF_PROVA"
CODE = "CO_MUNICIPIO_PROVA"
NAME = "NO_MUNICIPIO_PROVA"
AREAS = ["CN", "CH", "LC", "MT"]


def _cand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def _towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipalities")


def _stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> F.Column:
    """Unpivot (label, column) pairs into two columns with a ``stack`` generator."""
    args = ", ".join(f"'{label}', {col}" for label, col in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) as ({names[0]}, {names[1]})")


# --- attendance and scores ------------------------------------------------------

def attendance_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, absent and eliminated counts per municipality code and area.

    Counts are aggregated per code first (16 conditional counts in one pass),
    and only the aggregate is unpivoted into one row per area.
    """
    aggs = []
    for a in AREAS:
        p = F.col(f"TP_PRESENCA_{a}")
        aggs += [
            F.count(p).alias(f"registered_{a}"),
            F.count_if(p == 1).alias(f"present_{a}"),
            F.count_if(p == 0).alias(f"absent_{a}"),
            F.count_if(p == 2).alias(f"eliminated_{a}"),
        ]
    per_code = _cand(spark, data_dir).where(F.col(CODE).isNotNull()).groupBy(CODE).agg(*aggs)
    fields = ["registered", "present", "absent", "eliminated"]
    structs = ", ".join(
        f"'{a}', named_struct({', '.join(f'{chr(39)}{f}{chr(39)}, {f}_{a}' for f in fields)})" for a in AREAS
    )
    long = per_code.select(CODE, F.expr(f"stack({len(AREAS)}, {structs}) as (area, c)"))
    return long.select(
        CODE,
        "area",
        *[F.col(f"c.{f}").alias(f) for f in fields],
        F.try_divide(F.col("c.present"), F.col("c.registered")).cast("double").alias("rate"),
    )


ATTENDANCE_BY_MUNICIPALITY_SQL = """
WITH long AS (
  SELECT CO_MUNICIPIO_PROVA, 'CN' AS area, TP_PRESENCA_CN AS p FROM candidates UNION ALL
  SELECT CO_MUNICIPIO_PROVA, 'CH', TP_PRESENCA_CH FROM candidates UNION ALL
  SELECT CO_MUNICIPIO_PROVA, 'LC', TP_PRESENCA_LC FROM candidates UNION ALL
  SELECT CO_MUNICIPIO_PROVA, 'MT', TP_PRESENCA_MT FROM candidates)
SELECT CO_MUNICIPIO_PROVA, area, count(p) AS registered,
       count(*) FILTER (WHERE p = 1) AS present, count(*) FILTER (WHERE p = 0) AS absent,
       count(*) FILTER (WHERE p = 2) AS eliminated,
       CASE WHEN count(p) > 0 THEN (count(*) FILTER (WHERE p = 1)) / count(p) END AS rate
FROM long WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1, 2
"""


def essay_scores_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normally graded essays per state, their mean total and per-competence means."""
    graded = (F.col("TP_STATUS_REDACAO") == 1) & F.col("NU_NOTA_REDACAO").isNotNull()
    status = F.col("TP_STATUS_REDACAO")
    return (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull())
        .groupBy(STATE)
        .agg(
            F.count_if(graded).alias("graded"),
            F.avg(F.when(graded, F.col("NU_NOTA_REDACAO"))).alias("med_redacao"),
            *[F.avg(F.when(graded, F.col(f"NU_NOTA_COMP{i}"))).alias(f"med_comp{i}") for i in range(1, 6)],
            F.count_if(status.isNotNull() & (status != 1)).alias("other_status"),
        )
    )


ESSAY_SCORES_BY_STATE_SQL = """
SELECT SG_UF_PROVA,
  count(*) FILTER (WHERE TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL) AS graded,
  avg(NU_NOTA_REDACAO) FILTER (WHERE TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL) AS med_redacao,
  avg(NU_NOTA_COMP1) FILTER (WHERE TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL) AS med_comp1,
  avg(NU_NOTA_COMP2) FILTER (WHERE TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL) AS med_comp2,
  avg(NU_NOTA_COMP3) FILTER (WHERE TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL) AS med_comp3,
  avg(NU_NOTA_COMP4) FILTER (WHERE TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL) AS med_comp4,
  avg(NU_NOTA_COMP5) FILTER (WHERE TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL) AS med_comp5,
  count(*) FILTER (WHERE TP_STATUS_REDACAO IS NOT NULL AND TP_STATUS_REDACAO <> 1) AS other_status
FROM candidates WHERE SG_UF_PROVA IS NOT NULL GROUP BY 1
"""


def scores_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores per family income band over rows with all four objective scores."""
    scores = [F.col(f"NU_NOTA_{a}") for a in AREAS]
    complete = scores[0].isNotNull() & scores[1].isNotNull() & scores[2].isNotNull() & scores[3].isNotNull()
    overall = (scores[0] + scores[1] + scores[2] + scores[3]) / 4
    return (
        _cand(spark, data_dir)
        .groupBy("Q006")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(complete).alias("complete"),
            *[F.avg(F.when(complete, F.col(f"NU_NOTA_{a}"))).alias(f"med_{a.lower()}") for a in ["MT", "CN", "CH", "LC"]],
            F.avg(F.when(complete, overall)).alias("med_overall"),
        )
    )


SCORES_BY_INCOME_BAND_SQL = """
SELECT Q006, count(*) AS rows, count(*) FILTER (WHERE c) AS complete,
  avg(NU_NOTA_MT) FILTER (WHERE c) AS med_mt, avg(NU_NOTA_CN) FILTER (WHERE c) AS med_cn,
  avg(NU_NOTA_CH) FILTER (WHERE c) AS med_ch, avg(NU_NOTA_LC) FILTER (WHERE c) AS med_lc,
  avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) FILTER (WHERE c) AS med_overall
FROM (SELECT *, NU_NOTA_CN IS NOT NULL AND NU_NOTA_CH IS NOT NULL AND NU_NOTA_LC IS NOT NULL
                AND NU_NOTA_MT IS NOT NULL AS c FROM candidates)
GROUP BY 1
"""


def scores_by_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean objective and essay scores per (state, school type), NULLs as groups."""
    return (
        _cand(spark, data_dir)
        .groupBy(STATE, "TP_ESCOLA")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.avg(f"NU_NOTA_{a}").alias(f"med_{a.lower()}") for a in ["MT", "CN", "CH", "LC"]],
            F.avg("NU_NOTA_REDACAO").alias("med_redacao"),
        )
    )


SCORES_BY_SCHOOL_TYPE_SQL = """
SELECT SG_UF_PROVA, TP_ESCOLA, count(*) AS rows, avg(NU_NOTA_MT) AS med_mt, avg(NU_NOTA_CN) AS med_cn,
       avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc, avg(NU_NOTA_REDACAO) AS med_redacao
FROM candidates GROUP BY 1, 2
"""


def sex_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male minus female mean maths score per state (exact 'M' / 'F' codes)."""
    mt, sex = F.col("NU_NOTA_MT"), F.col("TP_SEXO")
    out = (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull())
        .groupBy(STATE)
        .agg(
            F.count(F.when(sex == "M", mt)).alias("n_m"),
            F.count(F.when(sex == "F", mt)).alias("n_f"),
            F.avg(F.when(sex == "M", mt)).alias("mean_m"),
            F.avg(F.when(sex == "F", mt)).alias("mean_f"),
        )
    )
    return out.withColumn("gap", F.col("mean_m") - F.col("mean_f"))


SEX_GAP_BY_STATE_SQL = """
SELECT SG_UF_PROVA, n_m, n_f, mean_m, mean_f, mean_m - mean_f AS gap FROM (
  SELECT SG_UF_PROVA, count(NU_NOTA_MT) FILTER (WHERE TP_SEXO = 'M') AS n_m,
         count(NU_NOTA_MT) FILTER (WHERE TP_SEXO = 'F') AS n_f,
         avg(NU_NOTA_MT) FILTER (WHERE TP_SEXO = 'M') AS mean_m,
         avg(NU_NOTA_MT) FILTER (WHERE TP_SEXO = 'F') AS mean_f
  FROM candidates WHERE SG_UF_PROVA IS NOT NULL GROUP BY 1)
"""


def race_counts_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per colour/race code per municipality code, one column per code (0 when absent)."""
    race = F.col("TP_COR_RACA")
    return (
        _cand(spark, data_dir)
        .where(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(race == i).alias(f"c{i}") for i in range(7)],
            F.count_if(race.isNull()).alias("c_null"),
        )
    )


RACE_COUNTS_BY_MUNICIPALITY_SQL = (
    "SELECT CO_MUNICIPIO_PROVA, count(*) AS rows, "
    + ", ".join(f"count(*) FILTER (WHERE TP_COR_RACA = {i}) AS c{i}" for i in range(7))
    + ", count(*) FILTER (WHERE TP_COR_RACA IS NULL) AS c_null "
    "FROM candidates WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1"
)


def age_band_shares_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each age band among a state's rows (window over the aggregate only)."""
    counts = (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull())
        .groupBy(STATE, "TP_FAIXA_ETARIA")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy(STATE)))


AGE_BAND_SHARES_BY_STATE_SQL = """
SELECT SG_UF_PROVA, TP_FAIXA_ETARIA, rows, rows / sum(rows) OVER (PARTITION BY SG_UF_PROVA) AS share
FROM (SELECT SG_UF_PROVA, TP_FAIXA_ETARIA, count(*) AS rows FROM candidates
      WHERE SG_UF_PROVA IS NOT NULL GROUP BY 1, 2)
"""


def exam_outside_school_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with a known school municipality who sat the exam elsewhere, per state."""
    known = F.col("CO_MUNICIPIO_ESC").isNotNull() & F.col(CODE).isNotNull()
    out = (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull())
        .groupBy(STATE)
        .agg(
            F.count_if(known).alias("known"),
            F.count_if(known & (F.col("CO_MUNICIPIO_ESC") != F.col(CODE))).alias("outside"),
        )
    )
    return out.withColumn("share", F.try_divide(F.col("outside"), F.col("known")).cast("double"))


EXAM_OUTSIDE_SCHOOL_MUNICIPALITY_SQL = """
SELECT SG_UF_PROVA, known, outside, CASE WHEN known > 0 THEN outside / known END AS share FROM (
  SELECT SG_UF_PROVA,
         count(*) FILTER (WHERE CO_MUNICIPIO_ESC IS NOT NULL AND CO_MUNICIPIO_PROVA IS NOT NULL) AS known,
         count(*) FILTER (WHERE CO_MUNICIPIO_ESC IS NOT NULL AND CO_MUNICIPIO_PROVA IS NOT NULL
                          AND CO_MUNICIPIO_ESC <> CO_MUNICIPIO_PROVA) AS outside
  FROM candidates WHERE SG_UF_PROVA IS NOT NULL GROUP BY 1)
"""


def trainee_comparison_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainees against regular candidates per state: counts, maths and essay means."""
    return (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull())
        .groupBy(STATE, "IN_TREINEIRO")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("NU_NOTA_MT").alias("med_mt"),
            F.avg("NU_NOTA_REDACAO").alias("med_redacao"),
        )
    )


TRAINEE_COMPARISON_BY_STATE_SQL = """
SELECT SG_UF_PROVA, IN_TREINEIRO, count(*) AS rows, avg(NU_NOTA_MT) AS med_mt,
       avg(NU_NOTA_REDACAO) AS med_redacao
FROM candidates WHERE SG_UF_PROVA IS NOT NULL GROUP BY 1, 2
"""


# --- reference list joins ---------------------------------------------------------

def municipalities_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed municipalities whose code no candidate row uses.

    The candidates side is reduced to its distinct codes first, so the
    anti-join runs between two small tables.
    """
    used = _cand(spark, data_dir).where(F.col(CODE).isNotNull()).select(F.col(CODE).alias("CO_MUNICIPIO")).distinct()
    return (
        _towns(spark, data_dir)
        .join(used, "CO_MUNICIPIO", "left_anti")
        .select("CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF", "NU_POPULACAO")
    )


MUNICIPALITIES_WITHOUT_CANDIDATES_SQL = """
SELECT CO_MUNICIPIO, NO_MUNICIPIO, SG_UF, NU_POPULACAO FROM municipalities m
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.CO_MUNICIPIO_PROVA = m.CO_MUNICIPIO)
"""


def rank_municipalities_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listed municipalities within their state by mean maths score (ties share)."""
    means = _cand(spark, data_dir).where(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.avg("NU_NOTA_MT").alias("med_mt"))
    towns = broadcast_if_small(_towns(spark, data_dir).select(F.col("CO_MUNICIPIO").alias(CODE), "SG_UF"))
    kept = means.join(towns, CODE, "inner").where(F.col("med_mt").isNotNull() & ~F.isnan("med_mt"))
    return kept.select(
        "SG_UF",
        CODE,
        "med_mt",
        F.rank().over(Window.partitionBy("SG_UF").orderBy(F.col("med_mt").desc())).cast("int").alias("rank"),
    )


RANK_MUNICIPALITIES_IN_STATE_SQL = """
SELECT SG_UF, CO_MUNICIPIO_PROVA, med_mt,
       CAST(rank() OVER (PARTITION BY SG_UF ORDER BY med_mt DESC) AS INTEGER) AS rank
FROM (SELECT CO_MUNICIPIO_PROVA, avg(NU_NOTA_MT) AS med_mt FROM candidates
      WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1) c
JOIN municipalities m ON m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA
WHERE med_mt IS NOT NULL AND NOT isnan(med_mt)
"""


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean scores per region, found through the exam municipality code.

    The fixed-size municipality list is broadcast (after a row-count check),
    so rows are tagged map-side and only the region aggregate is shuffled.
    """
    regions = broadcast_if_small(_towns(spark, data_dir).select(F.col("CO_MUNICIPIO").alias(CODE), "NO_REGIAO"))
    sex = F.col("TP_SEXO")
    return (
        _cand(spark, data_dir)
        .join(regions, CODE, "left")
        .groupBy("NO_REGIAO")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(sex == "M").alias("count_m"),
            F.count_if(sex == "F").alias("count_f"),
            *[F.avg(f"NU_NOTA_{a}").alias(f"med_{a.lower()}") for a in ["MT", "CN", "CH", "LC"]],
        )
    )


REGION_SUMMARY_SQL = """
SELECT m.NO_REGIAO, count(*) AS rows, count(*) FILTER (WHERE TP_SEXO = 'M') AS count_m,
       count(*) FILTER (WHERE TP_SEXO = 'F') AS count_f, avg(NU_NOTA_MT) AS med_mt,
       avg(NU_NOTA_CN) AS med_cn, avg(NU_NOTA_CH) AS med_ch, avg(NU_NOTA_LC) AS med_lc
FROM candidates c LEFT JOIN municipalities m ON m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA
GROUP BY 1
"""


def unknown_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam municipality codes missing from the municipality list, with rows and names."""
    known = broadcast_if_small(_towns(spark, data_dir).select(F.col("CO_MUNICIPIO").alias(CODE)))
    return (
        _cand(spark, data_dir)
        .where(F.col(CODE).isNotNull())
        .join(known, CODE, "left_anti")
        .groupBy(CODE)
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set(NAME)).alias("names"))
    )


UNKNOWN_MUNICIPALITY_CODES_SQL = """
SELECT CO_MUNICIPIO_PROVA, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(NO_MUNICIPIO_PROVA))), []) AS names
FROM candidates c
WHERE CO_MUNICIPIO_PROVA IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA)
GROUP BY 1
"""


def homonym_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed in two or more states, and the candidate rows each name merges."""
    names = (
        _towns(spark, data_dir)
        .groupBy("NO_MUNICIPIO")
        .agg(F.array_sort(F.collect_set("SG_UF")).alias("states"), F.count("CO_MUNICIPIO").alias("codes"))
        .where(F.size("states") >= 2)
    )
    per_name = (
        _cand(spark, data_dir)
        .where(F.col(NAME).isNotNull())
        .groupBy(F.col(NAME).alias("NO_MUNICIPIO"))
        .agg(F.count(F.lit(1)).alias("candidate_rows"))
    )
    return names.join(per_name, "NO_MUNICIPIO", "left").select(
        "NO_MUNICIPIO", "states", "codes", F.coalesce("candidate_rows", F.lit(0)).alias("candidate_rows")
    )


HOMONYM_MUNICIPALITIES_SQL = """
SELECT h.NO_MUNICIPIO, h.states, h.codes, coalesce(c.n, 0) AS candidate_rows
FROM (SELECT NO_MUNICIPIO, list_sort(list_distinct(list(SG_UF))) AS states, count(CO_MUNICIPIO) AS codes
      FROM municipalities GROUP BY 1 HAVING count(DISTINCT SG_UF) >= 2) h
LEFT JOIN (SELECT NO_MUNICIPIO_PROVA, count(*) AS n FROM candidates GROUP BY 1) c
  ON c.NO_MUNICIPIO_PROVA = h.NO_MUNICIPIO
"""


# --- order statistics -----------------------------------------------------------

def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 50-point score bucket and area."""
    long = _cand(spark, data_dir).select(_stack([(a, f"NU_NOTA_{a}") for a in AREAS], ("area", "score")))
    return (
        long.where(F.col("score").isNotNull() & ~F.isnan("score"))
        .groupBy("area", (F.floor(F.col("score") / 50) * 50).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


SCORE_HISTOGRAM_SQL = """
WITH long AS (
  SELECT 'CN' AS area, NU_NOTA_CN AS s FROM candidates UNION ALL
  SELECT 'CH', NU_NOTA_CH FROM candidates UNION ALL
  SELECT 'LC', NU_NOTA_LC FROM candidates UNION ALL
  SELECT 'MT', NU_NOTA_MT FROM candidates)
SELECT area, CAST(50 * floor(s / 50) AS INTEGER) AS bucket, count(*) AS rows
FROM long WHERE s IS NOT NULL AND NOT isnan(s) GROUP BY 1, 2
"""


def median_scores_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each objective score per municipality code (skew-safe)."""
    cand = _cand(spark, data_dir).where(F.col(CODE).isNotNull())
    long = cand.select(CODE, _stack([(a, f"NU_NOTA_{a}") for a in AREAS], ("area", "score")))
    medians = exact_median(long, [CODE, "area"], "score")
    wide = medians.groupBy(CODE).agg(
        F.max(F.when(F.col("area") == "MT", F.col("n"))).alias("n_mt"),
        *[F.max(F.when(F.col("area") == a, F.col("median"))).alias(f"p50_{a.lower()}") for a in ["MT", "CN", "CH", "LC"]],
    )
    codes = cand.select(CODE).distinct()
    return codes.join(wide, CODE, "left").select(
        CODE, F.coalesce("n_mt", F.lit(0)).alias("n_mt"), "p50_mt", "p50_cn", "p50_ch", "p50_lc"
    )


MEDIAN_SCORES_BY_MUNICIPALITY_SQL = """
SELECT CO_MUNICIPIO_PROVA,
  count(NU_NOTA_MT) FILTER (WHERE NOT isnan(NU_NOTA_MT)) AS n_mt,
  median(NU_NOTA_MT) FILTER (WHERE NOT isnan(NU_NOTA_MT)) AS p50_mt,
  median(NU_NOTA_CN) FILTER (WHERE NOT isnan(NU_NOTA_CN)) AS p50_cn,
  median(NU_NOTA_CH) FILTER (WHERE NOT isnan(NU_NOTA_CH)) AS p50_ch,
  median(NU_NOTA_LC) FILTER (WHERE NOT isnan(NU_NOTA_LC)) AS p50_lc
FROM candidates WHERE CO_MUNICIPIO_PROVA IS NOT NULL GROUP BY 1
"""


def percentile_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's percentile rank of maths score within its state.

    Ranks are computed on per-(state, score) counts, a table bounded by the
    number of distinct scores, and joined back to the rows on (state, score).
    """
    rows = _cand(spark, data_dir).where(
        F.col(STATE).isNotNull() & F.col("NU_NOTA_MT").isNotNull() & ~F.isnan("NU_NOTA_MT")
    ).select("NU_INSCRICAO", STATE, "NU_NOTA_MT")
    ranks = percent_rank_by_value(rows, [STATE], "NU_NOTA_MT")
    return rows.join(ranks, [STATE, "NU_NOTA_MT"], "inner").select("NU_INSCRICAO", STATE, "NU_NOTA_MT", "pct")


PERCENTILE_RANK_IN_STATE_SQL = """
SELECT NU_INSCRICAO, SG_UF_PROVA, NU_NOTA_MT,
       CASE WHEN count(*) OVER w = 1 THEN 0.0 ELSE percent_rank() OVER (w ORDER BY NU_NOTA_MT) END AS pct
FROM candidates
WHERE SG_UF_PROVA IS NOT NULL AND NU_NOTA_MT IS NOT NULL AND NOT isnan(NU_NOTA_MT)
WINDOW w AS (PARTITION BY SG_UF_PROVA)
"""


def top_candidates_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best distinct (state, registration, overall) triples per state, ties included."""
    s = [F.col(f"NU_NOTA_{a}") for a in AREAS]
    ok = F.col("NU_INSCRICAO").isNotNull() & F.col(STATE).isNotNull()
    for c in s:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    triples = (
        _cand(spark, data_dir)
        .where(ok)
        .select(STATE, "NU_INSCRICAO", ((s[0] + s[1] + s[2] + s[3]) / 4).alias("overall"))
        .distinct()
    )
    # Spark trims each task to its own best three before the shuffle.
    place = F.rank().over(Window.partitionBy(STATE).orderBy(F.col("overall").desc()))
    return triples.withColumn("rank", place).where(F.col("rank") <= 3).select(STATE, "NU_INSCRICAO", "overall", "rank")


TOP_CANDIDATES_PER_STATE_SQL = """
SELECT SG_UF_PROVA, NU_INSCRICAO, overall, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY SG_UF_PROVA ORDER BY overall DESC) AS INTEGER) AS rank FROM (
    SELECT DISTINCT SG_UF_PROVA, NU_INSCRICAO, (NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4 AS overall
    FROM candidates
    WHERE NU_INSCRICAO IS NOT NULL AND SG_UF_PROVA IS NOT NULL
      AND NU_NOTA_CN IS NOT NULL AND NOT isnan(NU_NOTA_CN) AND NU_NOTA_CH IS NOT NULL AND NOT isnan(NU_NOTA_CH)
      AND NU_NOTA_LC IS NOT NULL AND NOT isnan(NU_NOTA_LC) AND NU_NOTA_MT IS NOT NULL AND NOT isnan(NU_NOTA_MT)))
WHERE rank <= 3
"""


# --- subtotals ----------------------------------------------------------------

def rollup_state_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean maths score per municipality, per state and for the country.

    Raw rows are aggregated once to (state, code) with sums and counts; the
    rollup then runs on that small table, so the data is not expanded threefold.
    """
    base = _cand(spark, data_dir).groupBy(STATE, CODE).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("NU_NOTA_MT").alias("s"), F.count("NU_NOTA_MT").alias("k")
    )
    rolled = base.rollup(STATE, CODE).agg(
        F.sum("rows").alias("rows"), F.sum("s").alias("s"), F.sum("k").alias("k"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "municipality").when(F.col("g") == 1, "state").otherwise("total")
    return rolled.select(
        level.alias("level"), STATE, CODE, "rows",
        F.when(F.col("k") > 0, F.col("s") / F.col("k")).alias("med_mt"),
    )


ROLLUP_STATE_MUNICIPALITY_SQL = """
SELECT 'municipality' AS level, SG_UF_PROVA, CO_MUNICIPIO_PROVA, count(*) AS rows, avg(NU_NOTA_MT) AS med_mt
FROM candidates GROUP BY 2, 3
UNION ALL
SELECT 'state', SG_UF_PROVA, NULL, count(*), avg(NU_NOTA_MT) FROM candidates GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, count(*), avg(NU_NOTA_MT) FROM candidates
"""


def cube_sex_school_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean maths score for every subset of (sex, school type, income band)."""
    dims = ["TP_SEXO", "TP_ESCOLA", "Q006"]
    base = _cand(spark, data_dir).groupBy(*dims).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("NU_NOTA_MT").alias("s"), F.count("NU_NOTA_MT").alias("k")
    )
    cubed = base.cube(*dims).agg(
        F.sum("rows").alias("rows"),
        F.sum("s").alias("s"),
        F.sum("k").alias("k"),
        *[(F.grouping(d) == 1).alias(f"all_{n}") for d, n in zip(dims, ["sex", "school", "income"])],
    )
    return cubed.select(
        *dims, "all_sex", "all_school", "all_income", "rows",
        F.when(F.col("k") > 0, F.col("s") / F.col("k")).alias("med_mt"),
    )


CUBE_SEX_SCHOOL_INCOME_SQL = """
SELECT TP_SEXO, TP_ESCOLA, Q006, grouping(TP_SEXO) = 1 AS all_sex, grouping(TP_ESCOLA) = 1 AS all_school,
       grouping(Q006) = 1 AS all_income, count(*) AS rows, avg(NU_NOTA_MT) AS med_mt
FROM candidates GROUP BY CUBE (TP_SEXO, TP_ESCOLA, Q006)
"""


# --- identifiers, profiles, writes, samples ----------------------------------------

def masked_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masks shared by two or more distinct registration numbers."""
    ids = _cand(spark, data_dir).where(F.col("NU_INSCRICAO").isNotNull())
    per_id = ids.groupBy(mask_digits("NU_INSCRICAO").alias("inscricao_oculta"), "NU_INSCRICAO").agg(
        F.count(F.lit(1)).alias("r")
    )
    return (
        per_id.groupBy("inscricao_oculta")
        .agg(F.count(F.lit(1)).alias("distinct_ids"), F.sum("r").alias("rows"))
        .where(F.col("distinct_ids") >= 2)
    )


MASKED_ID_COLLISIONS_SQL = """
SELECT '*****' || substring(CAST(NU_INSCRICAO AS VARCHAR), 5, 4) || '***' AS inscricao_oculta,
       count(DISTINCT NU_INSCRICAO) AS distinct_ids, count(*) AS rows
FROM candidates WHERE NU_INSCRICAO IS NOT NULL GROUP BY 1 HAVING count(DISTINCT NU_INSCRICAO) >= 2
"""


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, distinct and NaN counts for every candidates column.

    NULL and NaN counts come from one aggregate. Distinct counts unpivot every
    column to (name, value-as-text) and count distinct pairs, which shuffles
    only each task's distinct values after partial aggregation.
    """
    df = _cand(spark, data_dir)
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[
            (F.count_if(F.isnan(f.name)) if f.dataType.simpleString() in ("double", "float") else F.lit(0).cast("bigint")).alias(f"x_{i}")
            for i, f in enumerate(fields)
        ],
    )
    per_col = counts.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{i}").alias("nulls"),
                               F.col(f"x_{i}").cast("bigint").alias("nan_values")) for i, f in enumerate(fields)])
        ).alias("c"),
    ).select("c.column_name", "rows", "c.nulls", "c.nan_values")

    def as_text(f):
        c = F.col(f.name)
        if f.dataType.simpleString() in ("double", "float"):
            return F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))
        return c.cast("string")

    pairs = ", ".join(f"'{f.name}', v{i}" for i, f in enumerate(fields))
    values = df.select(*[as_text(f).alias(f"v{i}") for i, f in enumerate(fields)]).select(
        F.expr(f"stack({len(fields)}, {pairs}) as (column_name, value)")
    )
    distinct = (
        values.where(F.col("value").isNotNull()).distinct().groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_col.join(distinct, "column_name", "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "nan_values"
    )


def partitioned_write_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write candidates with one folder per exam state; report rows per folder read back.

    The rows are rebalanced on the state: small states land in few files, and a
    large one is split by its size.
    """
    df = _cand(spark, data_dir)
    dst = f"{workspace(spark, 'by_state')}/candidates"
    overwrite_parquet(
        df.hint("rebalance", F.col(STATE)), dst, sources=[table_path(data_dir, "candidates")], partition_by=[STATE]
    )
    # A table without rows has no folder to infer the columns from.
    back = spark.read.schema(df.schema).parquet(dst)
    return back.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("NU_INSCRICAO").alias("distinct_ids")
    )


PARTITIONED_WRITE_BY_STATE_SQL = """
SELECT SG_UF_PROVA, count(*) AS rows, count(DISTINCT NU_INSCRICAO) AS distinct_ids
FROM candidates GROUP BY 1
"""


def stratified_sample_by_state(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20200117) -> DataFrame:
    """A reproducible Bernoulli sample: each row with a state is kept with ``fraction``.

    Whether a row stays follows from the seed and the row's place in its stored file,
    so the same seed and input give the same rows however the files are split.
    """
    df = _cand(spark, data_dir)
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30)) / F.lit(1 << 30)
    return df.where(F.col(STATE).isNotNull() & (draw < fraction)).select(
        "NU_INSCRICAO", STATE, NAME, "TP_SEXO", "NU_NOTA_MT"
    )


#: The candidates columns in table order; the double-typed ones can hold NaN.
CANDIDATE_COLUMNS = [
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESTADO_CIVIL", "TP_COR_RACA",
    "TP_ST_CONCLUSAO", "TP_ESCOLA", "IN_TREINEIRO", "CO_MUNICIPIO_ESC", "CO_MUNICIPIO_PROVA",
    "NO_MUNICIPIO_PROVA", "CO_UF_PROVA", "SG_UF_PROVA", "TP_PRESENCA_CN", "TP_PRESENCA_CH",
    "TP_PRESENCA_LC", "TP_PRESENCA_MT", "CO_PROVA_CN", "CO_PROVA_CH", "CO_PROVA_LC", "CO_PROVA_MT",
    "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "TP_LINGUA", "NU_NOTA_COMP1",
    "NU_NOTA_COMP2", "NU_NOTA_COMP3", "NU_NOTA_COMP4", "NU_NOTA_COMP5", "TP_STATUS_REDACAO",
    "NU_NOTA_REDACAO", "Q001", "Q002", "Q006", "Q025", "TX_RESPOSTAS_CN", "TX_RESPOSTAS_CH",
    "TX_RESPOSTAS_LC", "TX_RESPOSTAS_MT",
]
DOUBLE_COLUMNS = {c for c in CANDIDATE_COLUMNS if c.startswith("NU_NOTA_")}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in DOUBLE_COLUMNS else "CAST(0 AS BIGINT)")
    + f" AS nan_values FROM candidates"
    for c in CANDIDATE_COLUMNS
)


# --- text and score consistency ----------------------------------------------------

def essay_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normally graded essays whose total is not the sum of the five competence scores, per state.

    ``graded`` counts rows with status 1 and a total; ``missing_components``
    counts those lacking any competence; ``mismatched`` counts those with all
    five whose sum differs from the total by more than 0.001.
    """
    comps = [F.col(f"NU_NOTA_COMP{i}") for i in range(1, 6)]
    graded = (F.col("TP_STATUS_REDACAO") == 1) & F.col("NU_NOTA_REDACAO").isNotNull()
    complete = comps[0].isNotNull() & comps[1].isNotNull() & comps[2].isNotNull() & comps[3].isNotNull() & comps[4].isNotNull()
    total = comps[0] + comps[1] + comps[2] + comps[3] + comps[4]
    return (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull())
        .groupBy(STATE)
        .agg(
            F.count_if(graded).alias("graded"),
            F.count_if(graded & ~complete).alias("missing_components"),
            F.count_if(graded & complete & (F.abs(total - F.col("NU_NOTA_REDACAO")) > 0.001)).alias("mismatched"),
        )
    )


ESSAY_TOTAL_MISMATCHES_SQL = """
SELECT SG_UF_PROVA,
  count(*) FILTER (WHERE g) AS graded,
  count(*) FILTER (WHERE g AND NOT c) AS missing_components,
  count(*) FILTER (WHERE g AND c AND abs(NU_NOTA_COMP1 + NU_NOTA_COMP2 + NU_NOTA_COMP3 + NU_NOTA_COMP4
                                         + NU_NOTA_COMP5 - NU_NOTA_REDACAO) > 0.001) AS mismatched
FROM (SELECT *, TP_STATUS_REDACAO = 1 AND NU_NOTA_REDACAO IS NOT NULL AS g,
             NU_NOTA_COMP1 IS NOT NULL AND NU_NOTA_COMP2 IS NOT NULL AND NU_NOTA_COMP3 IS NOT NULL
             AND NU_NOTA_COMP4 IS NOT NULL AND NU_NOTA_COMP5 IS NOT NULL AS c
      FROM candidates WHERE SG_UF_PROVA IS NOT NULL)
GROUP BY 1
"""


def municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam municipality names that differ from the official name of their code.

    One row per (listed code, name variant) with the rows carrying it;
    ``case_or_space_only`` is true when trimming and lower-casing both names
    makes them equal, i.e. a mechanical fix would merge the variant back.
    Variants like these split one town across several name-keyed summary rows.
    """
    towns = broadcast_if_small(_towns(spark, data_dir).select(F.col("CO_MUNICIPIO").alias(CODE), "NO_MUNICIPIO"))
    per_name = (
        _cand(spark, data_dir)
        .where(F.col(CODE).isNotNull() & F.col(NAME).isNotNull())
        .groupBy(CODE, NAME)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_name.join(towns, CODE, "inner")
        .where(F.col(NAME) != F.col("NO_MUNICIPIO"))
        .select(
            CODE, "NO_MUNICIPIO", F.col(NAME).alias("variant"), "rows",
            (F.lower(F.trim(F.col(NAME))) == F.lower(F.col("NO_MUNICIPIO"))).alias("case_or_space_only"),
        )
    )


MUNICIPALITY_NAME_VARIANTS_SQL = """
SELECT c.CO_MUNICIPIO_PROVA, m.NO_MUNICIPIO, c.NO_MUNICIPIO_PROVA AS variant, count(*) AS rows,
       lower(trim(c.NO_MUNICIPIO_PROVA)) = lower(m.NO_MUNICIPIO) AS case_or_space_only
FROM candidates c JOIN municipalities m ON m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA
WHERE c.NO_MUNICIPIO_PROVA IS NOT NULL AND c.NO_MUNICIPIO_PROVA <> m.NO_MUNICIPIO
GROUP BY 1, 2, 3
"""
