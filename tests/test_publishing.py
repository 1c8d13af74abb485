"""Tables handed to others: chosen folders, exact files, repaired names, erasures. All small input is made up."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from examflow.functions.names import accent_places, names_agree, plain_name
from examflow.operators.anonymity import k_anonymous
from examflow.plans import municipality, publishing
from examflow.sources.files import export_exchange_files, import_exchange_files


def test_jobs_replace_the_tables_in_chosen_folders(spark, sf001, scratch):
    candidates = municipality.candidates(spark, sf001)
    folders = {name: f"{scratch}/{name}" for name in [*publishing.CANDIDATE_JOBS, "municipality_summary"]}
    for rows in (candidates.where("SG_UF_PROVA = 'RJ'"), candidates, candidates.limit(0)):
        publishing.publish(spark, rows, folders, [f"{sf001}/candidates.parquet"])
        if rows is candidates:
            for name, folder in folders.items():
                want = getattr(municipality, name)(spark, sf001)
                got = spark.read.parquet(folder)
                assert got.columns == want.columns
                assert got.count() == want.count() and got.drop(*MEANS).exceptAll(want.drop(*MEANS)).isEmpty()
    assert all(spark.read.parquet(folder).count() == 0 for folder in folders.values())
    with pytest.raises(ValueError, match="refusing"):
        publishing.summarise_stored(
            spark, folders["sex_counts_by_municipality"], folders["mean_scores_by_municipality"],
            folders["mean_scores_by_municipality"],
        )


MEANS = ["med_mt", "med_cn", "med_ch", "med_lc"]  # their last digits depend on the order of addition


def test_exchange_files_give_back_every_value(spark, scratch):
    texts = [
        None, "", " ", " a ", "\\", "\\N", "\\\\n", "\\n", "\n", "\r\n", "a;b", '"', '""', 'a"b;"', "0012", "NaN", "null",
        "S�o", "São", "\t", "#x", "\\\n\\r\r", "'", "x\\",
    ]
    numbers = [None, float("nan"), 0.1 + 0.2, 1e300, -0.0, float("inf")]
    rows = [(i, t, numbers[i % len(numbers)], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, t string, x double, `last` string")
    for part in (df.limit(3), df):
        export_exchange_files(part, f"{scratch}/files")
        table = import_exchange_files(spark, f"{scratch}/files", f"{scratch}/table", part.schema)
        assert table.dtypes == part.dtypes
        assert sorted(map(repr, table.collect())) == sorted(map(repr, part.collect()))


@pytest.mark.parametrize("delivered, official, agree", [
    ("SÃO  joão ", "São João", True),
    ("São Joao", "São João", True),
    ("S�o Joao", "São João", True),
    ("S�o", "Sao", False),
    ("S�o", "São", True),
    ("S�", "São", False),
    ("Sao-Joao", "São João", False),
])
def test_names_agree_but_for_case_accents_and_spaces(spark, delivered, official, agree):
    df = spark.createDataFrame([(delivered, official)], "d string, o string")
    o = F.col("o")
    assert df.select(names_agree(F.col("d"), plain_name(o), accent_places(o))).first()[0] is agree


def test_erasure_leaves_no_requested_number(spark, sf001, scratch):
    header = "TP_SEXO;NU_INSCRICAO"
    lines = [header, "M;0007", "F;8", "M;7;rejected", "M;x7", "", "7;", "F;\r", '"M";"7"\r']
    spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string") \
        .write.parquet(f"{scratch}/in/landing_lines.parquet")
    for name in ("candidates", "registration_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    some = [r[0] for r in spark.read.parquet(f"{sf001}/candidates.parquet").select("NU_INSCRICAO").dropna().limit(20).collect()]
    requests = spark.createDataFrame([(i,) for i in [7, None, *some]], "NU_INSCRICAO long")
    kept = publishing.erase(spark, f"{scratch}/in", requests, f"{scratch}/out")
    assert sorted(r.line_no for r in kept["landing_lines"].collect()) == [1, 3, 5, 6, 7, 8]
    for name in ("candidates", "registration_events"):
        want = duckdb.sql(
            f"SELECT count(*) FROM '{sf001}/{name}.parquet' WHERE NU_INSCRICAO IS NULL OR NU_INSCRICAO NOT IN {tuple(some)}"
        ).fetchall()[0][0]
        assert kept[name].count() == want
    assert os.path.isdir(f"{scratch}/out/serving/municipality_summary")


def test_rare_traits_are_pooled_or_withheld(spark):
    people = [(i, "a", 1) for i in (1, 2)] + [(i, "a", None) for i in (3, 3, 4)] + [(5, "b", 1), (6, "b", 2), (7, "c", 1), (None, "a", 1)]
    df = spark.createDataFrame([(*p, 1.0) for p in people], "id long, state string, town int, score double")
    got = sorted(map(tuple, k_anonymous(df, "id", ["state", "town"], "town", 2).collect()), key=repr)
    assert got == sorted([("a", 1, 1.0)] * 2 + [("a", None, 1.0)] * 3 + [("b", None, 1.0)] * 2, key=repr)
