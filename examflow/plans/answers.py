"""Answer-sheet analytics: scoring, item statistics, copying signals, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions.answers import compared_positions, correct_count, count_char, mark_count, right_answers
from examflow.operators.calibration import calibrate
from examflow.operators.components import connected_components, with_component_size
from examflow.session import checkpoint_root, materialize
from examflow.tables import broadcast_if_small, read_table

AREAS = ["CN", "CH", "LC", "MT"]
STATE = "SG_UF_PROVA"
#: Minimum count of A-E marks for a sheet to count as a copying signal.
MIN_MARKS = 40


def _cand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "answer_keys")


def area_sheets(cand: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per (row, area): area, booklet code and answer string (unpivoted)."""
    triples = ", ".join(f"'{a}', CO_PROVA_{a}, TX_RESPOSTAS_{a}" for a in AREAS)
    return cand.select(*keep, F.expr(f"stack({len(AREAS)}, {triples}) as (area, CO_PROVA, answers)"))


def distinct_sheets(spark: SparkSession, data_dir: str, by_registration: bool = False) -> DataFrame:
    """Distinct (registration, area, booklet, answers) with a known booklet, beside its key.

    ``by_registration`` brings all sheets of a registration together in sorted order, so that
    a join by registration needs no further shuffle or sort of them.
    """
    cand = _cand(spark, data_dir).where(F.col("NU_INSCRICAO").isNotNull())
    if by_registration:
        cand = cand.repartition("NU_INSCRICAO")
    sheets = area_sheets(cand, ["NU_INSCRICAO"]).where(F.col("CO_PROVA").isNotNull() & F.col("answers").isNotNull())
    if by_registration:
        # The join needs the sheets sorted anyway; distinct() would hash them all in memory besides.
        equals = Window.partitionBy(*sheets.columns).orderBy("NU_INSCRICAO")
        sheets = sheets.withColumn("copy", F.row_number().over(equals)).where(F.col("copy") == 1).drop("copy")
    else:
        sheets = sheets.distinct()
    keys = broadcast_if_small(_keys(spark, data_dir).select("CO_PROVA", "TX_GABARITO"))
    return sheets.join(keys, "CO_PROVA", "inner")


def score_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, blank and double-marked answers of each distinct sheet against its key."""
    s = distinct_sheets(spark, data_dir)
    a, k = F.col("answers"), F.col("TX_GABARITO")
    return s.select(
        "NU_INSCRICAO", "area", "CO_PROVA", "answers",
        correct_count(a, k).alias("correct"),
        mark_count(a, k, ".").alias("blank"),
        mark_count(a, k, "*").alias("double_marked"),
    )


SHEETS_SQL = """
sheets AS (
  SELECT DISTINCT NU_INSCRICAO, area, CO_PROVA, answers FROM (
    SELECT NU_INSCRICAO, 'CN' AS area, CO_PROVA_CN AS CO_PROVA, TX_RESPOSTAS_CN AS answers FROM candidates UNION ALL
    SELECT NU_INSCRICAO, 'CH', CO_PROVA_CH, TX_RESPOSTAS_CH FROM candidates UNION ALL
    SELECT NU_INSCRICAO, 'LC', CO_PROVA_LC, TX_RESPOSTAS_LC FROM candidates UNION ALL
    SELECT NU_INSCRICAO, 'MT', CO_PROVA_MT, TX_RESPOSTAS_MT FROM candidates)
  WHERE NU_INSCRICAO IS NOT NULL AND CO_PROVA IS NOT NULL AND answers IS NOT NULL),
keyed AS (SELECT s.*, k.TX_GABARITO AS g, least(length(s.answers), length(k.TX_GABARITO)) AS n
          FROM sheets s JOIN answer_keys k USING (CO_PROVA))
"""

SCORE_ANSWER_SHEETS_SQL = "WITH " + SHEETS_SQL + """
SELECT NU_INSCRICAO, area, CO_PROVA, answers,
  CAST(len(list_filter(range(1, n + 1), lambda i: substr(answers, i, 1) = substr(g, i, 1))) AS INTEGER) AS correct,
  CAST(len(list_filter(range(1, n + 1), lambda i: substr(answers, i, 1) = '.')) AS INTEGER) AS blank,
  CAST(len(list_filter(range(1, n + 1), lambda i: substr(answers, i, 1) = '*')) AS INTEGER) AS double_marked
FROM keyed
"""


def item_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct answers per booklet question position.

    Each sheet is exploded into its compared positions inside the map stage
    and immediately combined by the partial aggregate, so the shuffle carries
    at most one row per (booklet, position) per task. Position 0 stands for the
    sheet itself, so that the small stored counts also tell which booklets were used.
    """
    n = F.least(F.length("answers"), F.length("TX_GABARITO"))
    pos = distinct_sheets(spark, data_dir).select(
        "CO_PROVA", "answers", "TX_GABARITO", F.explode(F.sequence(F.lit(0), n)).alias("position")
    )
    mark = F.substring("answers", F.col("position"), 1)
    counts = materialize(pos.groupBy("CO_PROVA", "position").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count_if(mark == F.substring("TX_GABARITO", F.col("position"), 1)).alias("correct"),
        F.count_if(mark == ".").alias("blank"),
    ), "item-counts")
    grid = (
        _keys(spark, data_dir)
        .join(counts.where(F.col("position") == 0), "CO_PROVA", "left_semi")
        .where(F.length("TX_GABARITO") > 0)
        .select("CO_PROVA", F.explode(F.sequence(F.lit(1), F.length("TX_GABARITO"))).alias("position"))
    )
    out = grid.join(counts, ["CO_PROVA", "position"], "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "CO_PROVA",
        F.col("position").cast("int").alias("position"),
        F.coalesce("sheets", z).alias("sheets"),
        F.coalesce("correct", z).alias("correct"),
        F.coalesce("blank", z).alias("blank"),
        F.try_divide(F.col("correct"), F.col("sheets")).cast("double").alias("p_correct"),
    )


ITEM_DIFFICULTY_SQL = "WITH " + SHEETS_SQL + """,
pos AS (SELECT CO_PROVA, answers, g, unnest(range(1, n + 1)) AS position FROM keyed),
counts AS (SELECT CO_PROVA, position, count(*) AS sheets,
                  count(*) FILTER (WHERE substr(answers, position, 1) = substr(g, position, 1)) AS correct,
                  count(*) FILTER (WHERE substr(answers, position, 1) = '.') AS blank
           FROM pos GROUP BY 1, 2),
grid AS (SELECT CO_PROVA, unnest(range(1, length(TX_GABARITO) + 1)) AS position FROM answer_keys
         WHERE CO_PROVA IN (SELECT CO_PROVA FROM keyed))
SELECT grid.CO_PROVA, CAST(grid.position AS INTEGER) AS position, coalesce(sheets, 0) AS sheets,
       coalesce(correct, 0) AS correct, coalesce(blank, 0) AS blank,
       CASE WHEN coalesce(sheets, 0) > 0 THEN correct / sheets END AS p_correct
FROM grid LEFT JOIN counts USING (CO_PROVA, position)
"""


def item_bias_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mantel-Haenszel odds ratio of a right answer, men to women of equal result, per booklet question.

    Only registrations recorded with one sex take part. Above 1, a question favours men.
    """
    sex = (
        _cand(spark, data_dir)
        .where(F.col("TP_SEXO").isin("M", "F") & F.col("NU_INSCRICAO").isNotNull())
        .groupBy("NU_INSCRICAO")
        .agg(F.min("TP_SEXO").alias("sex"), F.max("TP_SEXO").alias("other"))
        .where(F.col("sex") == F.col("other"))
        .select("NU_INSCRICAO", "sex")
    )
    answers, key = F.col("answers"), F.col("TX_GABARITO")
    # The result of a sheet is counted before its positions become rows, so once a sheet.
    scored = distinct_sheets(spark, data_dir, by_registration=True).join(sex, "NU_INSCRICAO").select(
        "CO_PROVA", "sex", right_answers(answers, key).alias("marks"), compared_positions(answers, key).alias("positions")
    )
    scored = scored.withColumn("correct", F.size(F.filter("marks", lambda right: right)))
    sheets = scored.select("CO_PROVA", "sex", "correct", "marks", F.explode("positions").alias("position"))
    men, right = F.col("sex") == "M", F.get("marks", F.col("position") - 1)
    groups = {"a": men & right, "b": men & ~right, "c": ~men & right, "d": ~men & ~right}
    equals = sheets.groupBy("CO_PROVA", "position", "correct").agg(
        *[F.count_if(rows).alias(name) for name, rows in groups.items()]
    )
    a, b, c, d = map(F.col, groups)
    n = a + b + c + d
    return equals.groupBy("CO_PROVA", "position").agg(
        F.sum(a + b).alias("sheets_m"), F.sum(c + d).alias("sheets_f"),
        F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("odds_ratio"),
    )


ITEM_BIAS_BY_SEX_SQL = "WITH " + SHEETS_SQL + """,
sexes AS (SELECT NU_INSCRICAO, min(TP_SEXO) AS sex FROM candidates WHERE TP_SEXO IN ('M', 'F')
          GROUP BY 1 HAVING count(DISTINCT TP_SEXO) = 1),
scored AS (SELECT CO_PROVA, sex, answers, g, n,
                  len(list_filter(range(1, n + 1), lambda i: substr(answers, i, 1) = substr(g, i, 1))) AS correct
           FROM keyed JOIN sexes USING (NU_INSCRICAO)),
pos AS (SELECT *, unnest(range(1, n + 1)) AS position FROM scored),
strata AS (SELECT CO_PROVA, position, correct,
                  count(*) FILTER (WHERE sex = 'M' AND substr(answers, position, 1) = substr(g, position, 1)) AS a,
                  count(*) FILTER (WHERE sex = 'M' AND substr(answers, position, 1) <> substr(g, position, 1)) AS b,
                  count(*) FILTER (WHERE sex = 'F' AND substr(answers, position, 1) = substr(g, position, 1)) AS c,
                  count(*) FILTER (WHERE sex = 'F' AND substr(answers, position, 1) <> substr(g, position, 1)) AS d
           FROM pos GROUP BY 1, 2, 3)
SELECT CO_PROVA, CAST(position AS INTEGER) AS position, sum(a + b)::BIGINT AS sheets_m, sum(c + d)::BIGINT AS sheets_f,
       sum(a * d / (a + b + c + d)) / nullif(sum(b * c / (a + b + c + d)), 0) AS odds_ratio
FROM strata GROUP BY 1, 2
"""


def qualifying_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area, answers, NU_INSCRICAO) for sheets with enough A-E marks to signal copying."""
    cand = _cand(spark, data_dir).where(F.col("NU_INSCRICAO").isNotNull())
    marks = F.length(F.regexp_replace("answers", "[^A-E]", ""))
    return (
        area_sheets(cand, ["NU_INSCRICAO"])
        .where(F.col("answers").isNotNull() & (marks >= MIN_MARKS))
        .select("area", "answers", "NU_INSCRICAO")
        .distinct()
    )


def identical_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer strings of one area shared by two or more registrations, with the ids."""
    return (
        qualifying_answers(spark, data_dir)
        .groupBy("area", "answers")
        .agg(F.count(F.lit(1)).alias("distinct_ids"), F.array_sort(F.collect_list("NU_INSCRICAO")).alias("ids"))
        .where(F.col("distinct_ids") >= 2)
    )


_QUALIFYING_SQL = """
q AS (SELECT DISTINCT area, answers, NU_INSCRICAO FROM (
    SELECT NU_INSCRICAO, 'CN' AS area, TX_RESPOSTAS_CN AS answers FROM candidates UNION ALL
    SELECT NU_INSCRICAO, 'CH', TX_RESPOSTAS_CH FROM candidates UNION ALL
    SELECT NU_INSCRICAO, 'LC', TX_RESPOSTAS_LC FROM candidates UNION ALL
    SELECT NU_INSCRICAO, 'MT', TX_RESPOSTAS_MT FROM candidates)
  WHERE NU_INSCRICAO IS NOT NULL AND answers IS NOT NULL
    AND length(regexp_replace(answers, '[^A-E]', '', 'g')) >= 40)
"""

IDENTICAL_ANSWER_SHEETS_SQL = "WITH " + _QUALIFYING_SQL + """
SELECT area, answers, count(*) AS distinct_ids, list_sort(list(NU_INSCRICAO)) AS ids
FROM q GROUP BY 1, 2 HAVING count(*) >= 2
"""


def answer_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations linked through shared answer strings, grouped into components."""
    checkpoint_root(spark)
    edges = materialize(qualifying_answers(spark, data_dir), "qualifying-answers")
    shared = edges.groupBy("area", "answers").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    edges = edges.join(shared.select("area", "answers"), ["area", "answers"], "left_semi")
    comps = connected_components(edges, "NU_INSCRICAO", ["area", "answers"])
    return with_component_size(comps, "NU_INSCRICAO")


def mark_quality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets with blank ('.') or double ('*') marks per state and area."""
    pairs = ", ".join(f"'{a}', TX_RESPOSTAS_{a}" for a in AREAS)
    long = _cand(spark, data_dir).where(F.col(STATE).isNotNull()).select(
        STATE, F.expr(f"stack({len(AREAS)}, {pairs}) as (area, answers)")
    )
    a = F.col("answers")
    return (
        long.where(a.isNotNull())
        .groupBy(STATE, "area")
        .agg(
            F.count(F.lit(1)).alias("sheets"),
            F.sum(count_char(a, ".")).cast("bigint").alias("blank_marks"),
            F.sum(count_char(a, "*")).cast("bigint").alias("double_marks"),
            F.count_if(a.contains(".")).alias("sheets_with_blank"),
        )
    )


MARK_QUALITY_BY_STATE_SQL = """
WITH long AS (
  SELECT SG_UF_PROVA, 'CN' AS area, TX_RESPOSTAS_CN AS a FROM candidates UNION ALL
  SELECT SG_UF_PROVA, 'CH', TX_RESPOSTAS_CH FROM candidates UNION ALL
  SELECT SG_UF_PROVA, 'LC', TX_RESPOSTAS_LC FROM candidates UNION ALL
  SELECT SG_UF_PROVA, 'MT', TX_RESPOSTAS_MT FROM candidates)
SELECT SG_UF_PROVA, area, count(*) AS sheets,
       sum(length(a) - length(replace(a, '.', '')))::BIGINT AS blank_marks,
       sum(length(a) - length(replace(a, '*', '')))::BIGINT AS double_marks,
       count(*) FILTER (WHERE contains(a, '.')) AS sheets_with_blank
FROM long WHERE SG_UF_PROVA IS NOT NULL AND a IS NOT NULL GROUP BY 1, 2
"""


def booklet_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets and mean score per booklet, to check that booklet colours are equivalent."""
    triples = ", ".join(f"'{a}', CO_PROVA_{a}, NU_NOTA_{a}" for a in AREAS)
    long = _cand(spark, data_dir).select(F.expr(f"stack({len(AREAS)}, {triples}) as (SG_AREA, CO_PROVA, score)"))
    per = (
        long.where(F.col("CO_PROVA").isNotNull())
        .groupBy("SG_AREA", "CO_PROVA")
        .agg(F.count(F.lit(1)).alias("sheets"), F.count("score").alias("scored"), F.avg("score").alias("mean_score"))
    )
    z = F.lit(0).cast("bigint")
    return (
        _keys(spark, data_dir)
        .join(per, ["SG_AREA", "CO_PROVA"], "left")
        .select(
            "CO_PROVA", "SG_AREA", "TX_COR", "TP_APLICACAO",
            F.coalesce("sheets", z).alias("sheets"), F.coalesce("scored", z).alias("scored"), "mean_score",
        )
    )


BOOKLET_SCORE_COMPARISON_SQL = """
WITH long AS (
  SELECT 'CN' AS SG_AREA, CO_PROVA_CN AS CO_PROVA, NU_NOTA_CN AS s FROM candidates UNION ALL
  SELECT 'CH', CO_PROVA_CH, NU_NOTA_CH FROM candidates UNION ALL
  SELECT 'LC', CO_PROVA_LC, NU_NOTA_LC FROM candidates UNION ALL
  SELECT 'MT', CO_PROVA_MT, NU_NOTA_MT FROM candidates),
per AS (SELECT SG_AREA, CO_PROVA, count(*) AS sheets, count(s) AS scored, avg(s) AS mean_score
        FROM long WHERE CO_PROVA IS NOT NULL GROUP BY 1, 2)
SELECT k.CO_PROVA, k.SG_AREA, k.TX_COR, k.TP_APLICACAO, coalesce(per.sheets, 0) AS sheets,
       coalesce(per.scored, 0) AS scored, per.mean_score
FROM answer_keys k LEFT JOIN per USING (SG_AREA, CO_PROVA)
"""


SHEET_KEY = ["NU_INSCRICAO", "area", "CO_PROVA", "answers"]


def calibration_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int], int]:
    """Distinct sheets with their key and the index of their booklet's first item.

    Item ``r * width + p - 1`` is position ``p`` of the booklet ranked ``r``
    among the answer keys. Returns the sheets (spread over the shuffle
    partitions and checkpointed), the ordered booklet codes and the width.
    """
    keys = _keys(spark, data_dir).select("CO_PROVA", F.length("TX_GABARITO").alias("n"))
    shape = keys.agg(F.array_sort(F.collect_list("CO_PROVA")).alias("codes"), F.max("n").alias("width")).first()
    codes, width = list(shape["codes"] or []), int(shape["width"] or 0)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sheets = (
        distinct_sheets(spark, data_dir)
        .where((F.length("answers") > 0) & (F.length("TX_GABARITO") > 0))
        .select(
            *SHEET_KEY,
            F.col("TX_GABARITO").alias("key"),
            ((F.array_position(F.lit(codes), F.col("CO_PROVA")) - 1) * width).cast("int").alias("base"),
        )
        .repartition(parts)
    )
    return materialize(sheets, "calibration_sheets"), codes, width


def _calibrated(spark: SparkSession, data_dir: str):
    checkpoint_root(spark)
    sheets, codes, width = calibration_sheets(spark, data_dir)
    items, fitted = calibrate(sheets, SHEET_KEY, width, max(len(codes) * width, 1))
    booklets = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "rank int, CO_PROVA int")
    items = items.withColumn("rank", (F.col("item") / width).cast("int")).join(F.broadcast(booklets), "rank").select(
        "CO_PROVA", ((F.col("item") % width) + 1).cast("int").alias("position"),
        "sheets", "p_correct", "difficulty", "discrimination",
    )
    return items, fitted


def item_response_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item difficulty (Rasch, logits) and discrimination (item-rest correlation) per booklet question.

    Candidate abilities per area are fitted alongside; see
    :func:`candidate_abilities` for that table.
    """
    items, _ = _calibrated(spark, data_dir)
    return items


def candidate_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted ability (logits) per registration and area, averaged over its sheets."""
    _, fitted = _calibrated(spark, data_dir)
    return fitted.groupBy("NU_INSCRICAO", "area").agg(F.avg("theta").alias("ability"))
