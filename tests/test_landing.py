"""Landing-zone jobs against an independent Python parser of the same lines."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force_landing as ref
from examflow.plans import landing
from examflow.sources.incremental import ingest_run, pending_files, read_ingested, write_file_rows
from examflow.sources.landing import LANDING_COLUMNS, file_line_stats, parse_landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    lines = pd.read_parquet(os.path.join(path, "landing_lines.parquet"))
    files = pd.read_parquet(os.path.join(path, "landing_files.parquet"))
    return path, lines, files, ref.parse(lines)


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def test_csv_scan_rows_and_text(spark, dataset):
    path, _, _, parsed = dataset
    want = Counter(tuple([r["file_name"], r["line_no"], *[r[c] for c in ref.STANDARD]]) for r in parsed if r["accepted"])
    got = Counter(tuple(r) for r in landing.csv_scan(spark, path).collect())
    assert got == want
    assert landing.csv_scan(spark, path).columns == ["file_name", "line_no", *ref.STANDARD]


def test_conversion_types_and_values(spark, dataset):
    path, _, _, parsed = dataset
    want = Counter(tuple(norm(ref.typed(r[c], ref.TYPES[c])) for c in ref.STANDARD) for r in parsed if r["accepted"])
    df = landing.convert_landing_to_parquet(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [ref.TYPES[c] for c in ref.STANDARD]
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert got == want


def test_schema_report(spark, dataset):
    path, _, _, parsed = dataset
    rows = {r["column_name"]: r for r in landing.schema_report(spark, path).collect()}
    for i, c in enumerate(ref.STANDARD):
        values = [r[c] for r in parsed if r["accepted"] and r[c] is not None]
        assert rows[c]["ordinal"] == i + 1
        assert rows[c]["non_null"] == len(values)
        assert rows[c]["data_type"] == ref.narrowest(values), c


def test_validation_reasons(spark, dataset):
    path, _, _, parsed = dataset
    want = {(r["file_name"], r["line_no"]): (ref.reason(r), r["line"]) for r in parsed if not r["blank"] and ref.reason(r)}
    got = {(r["file_name"], r["line_no"]): (r["reason"], r["line"]) for r in landing.validate_landing_rows(spark, path).collect()}
    assert got == want


def test_reconciliation_and_damage(spark, dataset):
    path, lines, files, parsed = dataset
    data = lines[(lines.line_no > 1) & (lines.line.str.replace("\r$", "", regex=True) != "")]
    damaged = data.line.str.replace("\r$", "", regex=True).str.contains("�|Ã[\u0080-¿]", regex=True)
    accepted = Counter(r["file_name"] for r in parsed if r["accepted"])
    recon = {r["file_name"]: r for r in landing.landing_reconciliation(spark, path).collect()}
    damage = {r["file_name"]: r for r in landing.encoding_damage_report(spark, path).collect()}
    assert set(recon) == set(files.file_name) == set(damage)
    for f in files.itertuples():
        n = int((data.file_name == f.file_name).sum())
        assert recon[f.file_name]["data_lines"] == n
        assert recon[f.file_name]["accepted"] == accepted.get(f.file_name, 0)
        assert recon[f.file_name]["rejected"] == n - accepted.get(f.file_name, 0)
        assert recon[f.file_name]["matches"] == (f.declared_rows == n)
        assert damage[f.file_name]["damaged_lines"] == int(damaged[data.file_name == f.file_name].sum())


def test_header_drift(spark, dataset):
    path, lines, _, _ = dataset
    want = {}
    for r in lines[lines.line_no == 1].itertuples():
        h = ref.clean(r.line).split(";")
        if h != ref.STANDARD:
            moved = [x for i, x in enumerate(h) if x in ref.STANDARD and ref.STANDARD.index(x) != i]
            want[r.file_name] = (moved, [x for x in ref.STANDARD if x not in h], [x for x in h if x not in ref.STANDARD])
    got = {r["file_name"]: (list(r["moved"]), list(r["missing"]), list(r["extra"]))
           for r in landing.header_drift_report(spark, path).collect()}
    assert got == want
    assert want, "the fixture should contain a file with swapped columns"


def test_split_follows_quotes_left_to_right(spark):
    from examflow.functions.text import split_outside_quotes

    cases = ['a;"b;c";d', 'a;"b;c', '"";x;', "plain", 'x;"unterminated;y;z']
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = [list(r[0]) for r in df.select(split_outside_quotes("line")).collect()]
    assert got == [ref.split(c) for c in cases]


def test_incremental_ingest_takes_each_file_once(spark, dataset, scratch):
    path, _, files, parsed = dataset
    lines_df = spark.read.parquet(os.path.join(path, "landing_lines.parquet"))
    files_df = spark.read.parquet(os.path.join(path, "landing_files.parquet"))
    table, manifest = f"{scratch}/table", f"{scratch}/manifest"
    times = sorted(files.landed_at)
    middle = times[len(times) // 2]
    # A run that stops after writing rows but before committing them.
    write_file_rows(lines_df, pending_files(spark, files_df, manifest, middle), table)
    assert ingest_run(spark, lines_df, files_df, table, manifest, middle) > 0
    assert ingest_run(spark, lines_df, files_df, table, manifest, middle) == 0
    ingest_run(spark, lines_df, files_df, table, manifest, times[-1])
    got = Counter((r["file_name"], r["NU_INSCRICAO"]) for r in read_ingested(spark, table, manifest).collect())
    want = Counter((r["file_name"], ref.typed(r["NU_INSCRICAO"], "bigint")) for r in parsed if r["accepted"])
    assert got == want


def test_upsert_replaces_by_latest_landed_version(spark, dataset):
    path, _, files, parsed = dataset
    landed_at = dict(zip(files.file_name, files.landed_at))
    latest = {}
    for r in parsed:
        if not r["accepted"]:
            continue
        key = ref.typed(r["NU_INSCRICAO"], "bigint")
        if key is None:
            continue
        rank = (landed_at[r["file_name"]], r["file_name"], r["line_no"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, r)
    cand = pd.read_parquet(os.path.join(path, "candidates.parquet"))
    kept = cand[cand.NU_INSCRICAO.isna() | ~cand.NU_INSCRICAO.isin(list(latest))]
    merged = landing.upsert_landing_into_candidates(spark, path)
    assert merged.count() == len(kept) + len(latest)
    landed = {r["NU_INSCRICAO"]: r for r in merged.where(F.col("source") == "landing").collect()}
    assert set(landed) == set(latest)
    for key, (_, r) in latest.items():
        assert norm(landed[key]["NU_NOTA_MT"]) == norm(ref.typed(r["NU_NOTA_MT"], "double"))
        assert landed[key]["TP_SEXO"] == r["TP_SEXO"]


def test_refresh_is_repeatable_and_matches_summary(spark, dataset, scratch):
    from examflow.operators.summaries import group_summary

    path, _, _, _ = dataset
    lines = spark.read.parquet(os.path.join(path, "landing_lines.parquet"))
    first = landing.refresh(spark, lines, scratch, [path])
    snapshot = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in first.items()}
    second = landing.refresh(spark, lines, scratch, [path])
    assert {k: sorted(map(tuple, v.collect()), key=repr) for k, v in second.items()} == snapshot
    expected = group_summary(parse_landing(lines), "NO_MUNICIPIO_PROVA")
    assert sorted(map(tuple, expected.collect()), key=repr) == snapshot["municipality_summary"]
    assert first["candidates"].columns == LANDING_COLUMNS


def test_jobs_refuse_an_output_root_holding_their_input(spark, dataset, scratch):
    path, lines_pd, _, _ = dataset
    inputs = f"{scratch}/inputs"
    spark.read.parquet(os.path.join(path, "landing_lines.parquet")).write.parquet(f"{inputs}/landing_lines.parquet")
    lines = spark.read.parquet(f"{inputs}/landing_lines.parquet")
    sources = [f"{inputs}/landing_lines.parquet"]
    with pytest.raises(ValueError):
        landing.refresh(spark, lines, inputs, sources)
    with pytest.raises(ValueError):
        landing.convert_landing(spark, lines, f"{inputs}/landing_lines.parquet/out", sources)
    assert sorted(os.listdir(inputs)) == ["landing_lines.parquet"]


def test_a_file_delivered_again_counts_once(spark):
    # Made-up files: b repeats a with other line ends and in another order, d differs from c in one letter.
    content = {"a": ["\ufeffH;I", "1;x", "2;y"], "b": ["H;I\r", "1;x\r", "2;y"], "c": ["H;I", "3;x"], "d": ["H;I", "3;z"], "stray": ["H;I", "1;x", "2;y"]}
    lines = [(name, number + 1, line) for name, text in content.items() for number, line in enumerate(text)]
    files = [("a", 2), ("b", 2), ("c", 1), ("d", 3), ("e", 1), ("f", 1)]
    kept = landing.files_to_keep(
        spark.createDataFrame(lines[::-1], "file_name string, line_no long, line string"),
        spark.createDataFrame(files, "file_name string, landed_at int"),
    )
    assert dict(kept.select("file_name", "kept_file").collect()) == {"a": "b", "b": "b", "c": "c", "d": "d", "e": "e", "f": "f"}


def test_line_counts_of_odd_files(spark):
    # Made-up lines: a header stored twice, a file without a header, one without data.
    rows = [
        ("a", 1, "X;Y"), ("a", 1, "X;Y"), ("a", 2, "1;2\r"), ("a", 3, "1"), ("a", 4, "\r"), ("a", 5, '"1;2";\ufffd'),
        ("b", 2, "1;2"), ("c", 1, "X"),
    ]
    stats = file_line_stats(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    counts = {r.file_name: (r.data_lines, r.accepted, r.damaged_lines) for r in stats.collect()}
    assert counts == {"a": (3, 2, 1), "b": (1, 0, 0), "c": (0, 0, 0)}
