"""Physical-plan shape of the main jobs: scans, shuffles, pushdown and pruning."""

from __future__ import annotations

import os
import re

import pytest

from examflow.operators.summaries import group_summary
from examflow.plans import municipality, reports


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, text, re.M))


def test_summary_is_one_scan_and_one_shuffle(spark, data_dir):
    df = group_summary(municipality.candidates(spark, data_dir), "NO_MUNICIPIO_PROVA")
    text = formatted(df)
    assert count(r"^\(\d+\) Scan parquet", text) == 1
    assert count(r"^\(\d+\) Exchange", text) == 1
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_summary_reads_only_needed_columns_and_pushes_not_null(spark, data_dir):
    df = group_summary(municipality.candidates(spark, data_dir), "NO_MUNICIPIO_PROVA")
    text = formatted(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["NO_MUNICIPIO_PROVA", "TP_SEXO", "NU_NOTA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC"]
    )
    assert "IsNotNull(NO_MUNICIPIO_PROVA)" in text


def test_mask_needs_no_shuffle(spark, data_dir):
    df = municipality.masked_extract(municipality.candidates(spark, data_dir))
    text = formatted(df)
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_equality_filter_reaches_the_scan(spark, data_dir):
    text = formatted(municipality.filter_equals(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(TP_SEXO,M\)", text)


def test_joins_read_one_staged_aggregate(spark, data_dir):
    for job in (municipality.multiway_join, municipality.inner_join_using):
        text = formatted(job(spark, data_dir))
        assert "candidates.parquet" not in text
        assert count(r"^\(\d+\) Scan parquet", text) == len(re.findall(r"staged/name_", text)) >= 2


def test_skew_safe_median_never_sorts_whole_groups(spark, data_dir):
    text = formatted(reports.median_scores_by_municipality(spark, data_dir))
    # The window runs after an aggregate keyed on (code, area, score), never on raw rows.
    assert count(r"^\(\d+\) Window", text) >= 1
    assert re.search(r"Keys \[3\]: \[CO_MUNICIPIO_PROVA#\d+L?, area#\d+, score#\d+\]", text)
