"""Damaged lines, refused writes, NaN means and repeatable samples. All input is made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from examflow.functions.numbers import parse_typed
from examflow.functions.text import clean_line, split_outside_quotes
from examflow.plans import landing, reports
from examflow.sources.files import check_destination, csv_to_parquet, write_csv
from examflow.sources.landing import LANDING_COLUMNS


def test_a_line_with_very_many_quotes_is_split(spark):
    line = 'a;"x;y";' + '"q"' * 10_000 + ";z"
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(F.size(split_outside_quotes("line"))).first()[0] == 4


def test_line_ends_are_not_part_of_numbers(spark):
    df = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "v string")
    assert [r[0] for r in df.select(parse_typed(F.col("v"), "int")).collect()] == [None, None, 12]
    two = spark.createDataFrame([("a\r\r",)], "v string")
    assert two.select(clean_line("v")).first()[0] == "a\r"


@pytest.mark.parametrize("job", [landing.refresh, landing.convert_landing])
def test_files_without_required_columns_are_refused_before_any_write(spark, scratch, job):
    lines = spark.createDataFrame(
        [("good", 1, ";".join(LANDING_COLUMNS)), ("bad", 1, "A;B"), ("bad", 2, "1;2")], "file_name string, line_no long, line string"
    )
    with pytest.raises(ValueError, match="bad: NU_INSCRICAO"):
        job(spark, lines, f"{scratch}/out", [])
    assert not os.path.exists(f"{scratch}/out")


@pytest.mark.parametrize("spelling", ["{0}/exam", "file://{0}/exam", "file:{0}/exam/", "{0}//exam", "{0}/other/../exam", "{0}/exam/sub", "{0}"])
def test_an_input_path_is_refused_in_any_spelling(spark, scratch, spelling):
    with pytest.raises(ValueError, match="refusing"):
        check_destination(spelling.format(scratch), [f"{scratch}/exam"])
    check_destination(f"{scratch}/examples", [f"{scratch}/exam"])


def test_nan_means_equal_only_each_other(spark):
    nan = float("nan")
    schema = "NO_MUNICIPIO_PROVA string, count_m long, count_f long, med_mt double"
    old = spark.createDataFrame([("a", 1, 1, nan), ("b", 1, 1, 500.0), ("c", 1, 1, nan), ("d", 1, 1, None)], schema)
    new = spark.createDataFrame([("a", 1, 1, 500.0), ("b", 1, 1, nan), ("c", 1, 1, nan), ("d", 1, 1, None)], schema)
    status = {r.NO_MUNICIPIO_PROVA: r.status for r in landing.summary_changes(old, new).collect()}
    assert status == {"a": "changed", "b": "changed", "c": "same", "d": "same"}


def test_the_sample_does_not_depend_on_how_files_are_split(spark, scratch):
    rows = spark.range(20_000).select(
        F.col("id").alias("NU_INSCRICAO"), F.lit("SP").alias("SG_UF_PROVA"), F.lit("x").alias("NO_MUNICIPIO_PROVA"),
        F.lit("M").alias("TP_SEXO"), F.lit(1.0).alias("NU_NOTA_MT"),
    )
    rows.coalesce(2).write.option("parquet.block.size", 16_384).parquet(f"{scratch}/candidates.parquet")
    samples = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            samples.append(sorted(r[0] for r in reports.stratified_sample_by_state(spark, scratch).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and 140 <= len(samples[0]) <= 260


def test_delimited_files_convert_and_a_second_run_replaces_the_first(spark, scratch):
    for rows in ([("é;x", 1.5), (None, 2.0)], [("b", 3.0)]):
        write_csv(spark.createDataFrame(rows, "name string, score double"), f"{scratch}/csv")
        table = csv_to_parquet(spark, f"{scratch}/csv", f"{scratch}/table")
        assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
