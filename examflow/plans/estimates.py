"""Approximate statistics, clustering and predictive models over candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.clustering import kmeans, standardize
from examflow.operators.factors import factor_effects
from examflow.operators.models import fit_predict_classifier, fit_predict_regression
from examflow.operators.sketches import heavy_hitters
from examflow.session import checkpoint_root, materialize
from examflow.tables import read_table

STATE = "SG_UF_PROVA"
CODE = "CO_MUNICIPIO_PROVA"


def _cand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def approx_distinct_registrations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct registrations per state (about 1% error)."""
    return (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull())
        .groupBy(STATE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("NU_INSCRICAO", rsd=0.01).cast("double").alias("distinct_ids"),
        )
    )


def approx_score_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate maths quartiles per state (rank error about 1/10000 of n)."""
    mt = F.col("NU_NOTA_MT")
    q = F.percentile_approx(mt, [0.25, 0.5, 0.75], 10000)
    return (
        _cand(spark, data_dir)
        .where(F.col(STATE).isNotNull() & mt.isNotNull() & ~F.isnan(mt))
        .groupBy(STATE)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(STATE, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def approx_heavy_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam municipality codes with at least 1% of all rows, from a bounded-memory summary."""
    checkpoint_root(spark)
    hh = heavy_hitters(_cand(spark, data_dir), CODE, support=0.01, error=0.001)
    return hh.select(F.col("value").alias(CODE), "est_rows", "est_share")


SCORES = ["NU_NOTA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC"]


def municipality_profiles(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    """Mean of the four scores per municipality code, over rows having all four (n >= min_rows)."""
    ok = F.col(CODE).isNotNull()
    for s in SCORES:
        ok = ok & F.col(s).isNotNull() & ~F.isnan(s)
    return (
        _cand(spark, data_dir)
        .where(ok)
        .groupBy(CODE)
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(s).alias(s) for s in SCORES])
        .where(F.col("n") >= min_rows)
    )


def kmeans_municipality_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster standardised municipality score profiles into ``k`` groups.

    The start is deterministic: the profiles of the ``k`` codes with most
    qualifying rows (ties to the smaller code) are the initial centres.
    """
    checkpoint_root(spark)
    profiles = materialize(municipality_profiles(spark, data_dir), "profiles")
    profiles = materialize(standardize(profiles, SCORES), "standardised-profiles")
    seeds = profiles.orderBy(F.col("n").desc(), F.col(CODE).asc()).limit(k).collect()
    if not seeds:
        return profiles.select(CODE, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")).limit(0)
    centres = [[r[s] for s in SCORES] for r in seeds]
    clustered = kmeans(profiles, SCORES, centres)
    return clustered.select(CODE, "cluster", "distance")


MATH_FEATURES_NUMERIC = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_REDACAO"]
MATH_FEATURES_CATEGORICAL = ["Q001", "Q002", "Q006", "Q025", "TP_ESCOLA", "TP_COR_RACA", "TP_FAIXA_ETARIA", STATE]


def predict_math_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the maths score for the held-out fifth of registrations (number mod 5 = 0)."""
    mt = F.col("NU_NOTA_MT")
    usable = _cand(spark, data_dir).where(F.col("NU_INSCRICAO").isNotNull() & mt.isNotNull() & ~F.isnan(mt))
    held = F.pmod(F.col("NU_INSCRICAO"), F.lit(5)) == 0
    scored = fit_predict_regression(
        usable.where(~held), usable.where(held), "NU_NOTA_MT", MATH_FEATURES_NUMERIC, MATH_FEATURES_CATEGORICAL
    )
    return scored.select("NU_INSCRICAO", "NU_NOTA_MT", "prediction")


ABSENCE_FEATURES = [
    "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESTADO_CIVIL", "TP_COR_RACA", "TP_ST_CONCLUSAO", "TP_ESCOLA",
    "IN_TREINEIRO", "Q001", "Q002", "Q006", "Q025", STATE,
]


def predict_day2_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of missing day 2 from registration answers, for the held-out fifth."""
    usable = _cand(spark, data_dir).where(F.col("NU_INSCRICAO").isNotNull() & F.col("TP_PRESENCA_MT").isin(0, 1, 2))
    labelled = usable.withColumn("label", (F.col("TP_PRESENCA_MT") == 0).cast("double"))
    held = F.pmod(F.col("NU_INSCRICAO"), F.lit(5)) == 0
    scored = fit_predict_classifier(labelled.where(~held), labelled.where(held), "label", [], ABSENCE_FEATURES)
    return scored.select("NU_INSCRICAO", (F.col("label") == 1).alias("absent"), F.col("probability_1").alias("probability"))


SCORE_FACTORS = ["TP_SEXO", "TP_ESCOLA", "Q006", "TP_COR_RACA"]


def maths_score_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sex, school type, income and colour/race relate to the maths score, the others held equal."""
    return factor_effects(_cand(spark, data_dir).where(F.col("TP_SEXO").isin("M", "F")), "NU_NOTA_MT", SCORE_FACTORS)
