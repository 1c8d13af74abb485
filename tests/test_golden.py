"""Hand-computed results on eleven rows that pin the summary, mask and state rules."""

from __future__ import annotations

import math

import pytest

from examflow.functions.masking import mask_digits
from examflow.operators.summaries import (
    SCORE_MEANS,
    category_counts,
    group_summary,
    join_summaries,
    measure_means,
)
from examflow.plans.municipality import masked_extract

SCHEMA = (
    "NU_INSCRICAO bigint, NO_MUNICIPIO_PROVA string, TP_SEXO string, NU_NOTA_MT double, "
    "NU_NOTA_CN double, NU_NOTA_CH double, NU_NOTA_LC double, STATE string"
)
# Invented rows: NULL and short registration numbers, lower-case sex, a NULL
# municipality, an all-NULL score group and a zero score.
ROWS = [
    (200001234567, "São Alfa", "M", 600.0, 500.0, 400.0, 300.0, "S1"),
    (200001234999, "São Alfa", "F", 700.0, None, 500.0, 0.0, "S1"),
    (200002345678, "São Alfa", "F", None, None, None, None, "S2"),
    (200003456789, "São Alfa", None, 800.0, 600.0, 600.0, 600.0, "S1"),
    (200004567890, "Beta", "M", 450.5, 460.5, 470.5, 480.5, "S1"),
    (200005678901, "Beta", "f", 549.5, 539.5, 529.5, 519.5, "S1"),
    (200006789012, "Gama", "F", 510.0, 520.0, 530.0, 540.0, "S2"),
    (200007890123, "Delta", "M", None, None, None, None, "S2"),
    (123456, "Delta", "F", None, None, None, None, "S2"),
    (1234, None, "M", 900.0, 900.0, 900.0, 900.0, "S2"),
    (None, None, "F", 100.0, 100.0, 100.0, 100.0, None),
]
NAME = "NO_MUNICIPIO_PROVA"


@pytest.fixture(scope="module")
def exam(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def as_dict(df, key):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_counts_drop_null_keys_and_single_sex_groups(exam):
    got = as_dict(category_counts(exam, NAME, "TP_SEXO"), NAME)
    assert got == {"São Alfa": (1, 2), "Delta": (1, 1)}


def test_means_skip_nulls_keep_zeros_and_all_null_groups(exam):
    got = as_dict(measure_means(exam, NAME, SCORE_MEANS), NAME)
    assert got["São Alfa"] == (700.0, 550.0, 500.0, 300.0)
    assert got["Beta"] == (500.0, 500.0, 500.0, 500.0)
    assert got["Gama"] == (510.0, 520.0, 530.0, 540.0)
    assert got["Delta"] == (None, None, None, None)
    assert None not in got


def test_fused_summary_equals_join_of_aggregates(exam):
    fused = as_dict(group_summary(exam, NAME), NAME)
    joined = as_dict(join_summaries([category_counts(exam, NAME, "TP_SEXO"), measure_means(exam, NAME)], NAME), NAME)
    assert fused == joined
    assert fused["São Alfa"] == (1, 2, 700.0, 550.0, 500.0, 300.0)
    assert fused["Delta"] == (1, 1, None, None, None, None)


def test_state_summary_uses_all_rows_for_means(exam):
    got = as_dict(group_summary(exam, "STATE"), "STATE")
    assert got == {
        "S1": (2, 1, 620.0, 525.0, 500.0, 380.0),
        "S2": (2, 3, 705.0, 710.0, 715.0, 720.0),
    }


def test_mask_template_in_input_order(exam):
    got = [r[0] for r in exam.select(mask_digits("NU_INSCRICAO")).collect()]
    assert got == [
        "*****0123***", "*****0123***", "*****0234***", "*****0345***", "*****0456***", "*****0567***",
        "*****0678***", "*****0789***", "*****56***", "********", None,
    ]


def test_masked_extract_keeps_every_row_and_raw_id(exam):
    out = masked_extract(exam)
    assert out.columns == ["NU_INSCRICAO", "inscricao_oculta", "NU_NOTA_MT", NAME]
    assert out.count() == len(ROWS)


def test_nan_propagates_into_mean(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", float("nan")), ("A", None)], "n string, s double")
    (value,) = measure_means(df, "n", {"s": "m"}).select("m").first()
    assert math.isnan(value)


def test_text_scores_are_averaged_leniently(spark):
    # A score column read as text because one value uses a decimal comma.
    df = spark.createDataFrame([("A", "500.0"), ("A", "2,5"), ("A", "700.0")], "n string, s string")
    (value,) = measure_means(df, "n", {"s": "m"}).select("m").first()
    assert value == 600.0


def test_categories_match_exactly(spark):
    df = spark.createDataFrame([("A", "M"), ("A", "M "), ("A", "m"), ("A", "F")], "n string, sex string")
    got = category_counts(df, "n", "sex", require_all=False).select("count_m", "count_f").first()
    assert tuple(got) == (1, 1)
