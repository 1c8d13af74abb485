"""Comparing answer strings with keys, and the plans of the jobs that do it. All rows are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection
from examflow.functions.answers import correct_count, mark_count, right_answers
from examflow.plans import answers

KEYS = "CO_PROVA int, SG_AREA string, TX_COR string, TP_APLICACAO string, TP_LINGUA int, TX_GABARITO string"
CANDIDATES = "NU_INSCRICAO long, TP_SEXO string, " + ", ".join(
    f"CO_PROVA_{area} int, TX_RESPOSTAS_{area} string" for area in answers.AREAS
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def data_dir(spark, scratch):
    keys = [(1, "CN", "AZUL", "P1", None, "ABCDE"), (2, "MT", "AZUL", "P1", None, "AAA")]
    nothing = (None, None)
    rows = [
        (7, "M", 1, "ABC.*", *nothing, *nothing, 2, "AAAAA"),
        (7, "M", 1, "ABC.*", *nothing, *nothing, 2, "AAB"),  # one sheet again, one corrected
        (8, "F", 1, "ABxyz", 1, "ABxyz", *nothing, 2, ""),  # the same booklet and answers in two areas
        (9, "M", 1, "EEEEE", *nothing, *nothing, *nothing),
        (9, "F", 1, "EEEEE", *nothing, *nothing, *nothing),  # recorded with both sexes
        (10, None, 1, "ABCDE", *nothing, *nothing, *nothing),
        (10, "F", *nothing, *nothing, *nothing, 2, None),  # its sex stands in another row than its sheet
        (11, "m", 1, "ABCDE", *nothing, *nothing, 3, "AAA"),  # no such sex, no such booklet
        (None, "M", 1, "ABCDE", *nothing, *nothing, *nothing),
    ]
    spark.createDataFrame(keys, KEYS).write.parquet(f"{scratch}/answer_keys.parquet")
    spark.createDataFrame(rows, CANDIDATES).write.parquet(f"{scratch}/candidates.parquet")
    return scratch


def test_answers_are_compared_over_the_shorter_string(spark):
    cases = {
        ("ABC", "ABD"): (2, 0), ("A.C..", "ABC"): (2, 1), ("A", "ABC"): (1, 0), ("aB.", "AB."): (2, 1), ("é.C", "éBC"): (2, 1),
        ("", "ABC"): (0, 0), ("ABC", ""): (0, 0), ("", ""): (0, 0), (None, "A.C"): (0, 0), ("A.C", None): (0, 1), (None, None): (0, 0),
    }
    given, key = F.col("given"), F.col("key")
    rows = spark.createDataFrame(list(cases), "given string, key string").select(
        "given", "key", correct_count(given, key).alias("correct"), mark_count(given, key, ".").alias("blank"),
        F.size(right_answers(given, key)).alias("compared"),
    ).collect()
    assert {(r.given, r.key): (r.correct, r.blank) for r in rows} == cases
    assert all(r.compared == min(len(r.given or ""), len(r.key or "")) for r in rows)


def test_answers_and_marks_are_not_taken_out_one_by_one(spark, data_dir):
    scored = answers.score_answer_sheets(spark, data_dir)
    assert "sequence(" not in plan(scored)
    assert sorted(tuple(r) for r in scored.drop("area").collect()) == [
        (7, 1, "ABC.*", 3, 1, 1), (7, 2, "AAAAA", 3, 0, 0), (7, 2, "AAB", 2, 0, 0), (8, 1, "ABxyz", 2, 0, 0), (8, 1, "ABxyz", 2, 0, 0),
        (8, 2, "", 0, 0, 0), (9, 1, "EEEEE", 1, 0, 0), (10, 1, "ABCDE", 5, 0, 0), (11, 1, "ABCDE", 5, 0, 0),
    ]


def test_sheets_travel_once_to_meet_the_sex_of_their_registration(spark, data_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # large tables are joined by shuffles
    try:
        bias = answers.item_bias_by_sex(spark, data_dir)
        shuffles = re.findall(r"Exchange hashpartitioning\((\w+)", plan(bias))
        assert sorted(shuffles) == ["CO_PROVA", "CO_PROVA", "NU_INSCRICAO", "NU_INSCRICAO"]
        assert diff(bias, duck_connection(data_dir), answers.ITEM_BIAS_BY_SEX_SQL) is None
    finally:
        spark.conf.set(threshold, before)


def test_sheets_are_the_same_when_brought_together(spark, data_dir):
    together, spread = (answers.distinct_sheets(spark, data_dir, by_registration=x).collect() for x in (True, False))
    assert sorted(together) == sorted(spread) and len(spread) == 9
