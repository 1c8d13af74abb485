"""Language, toxicity and likeness models, by their accuracy on documents held out from them."""

from __future__ import annotations

import os

import pytest
from conftest import data_root
from odd_documents import TEXTS, documents, without_rows
from pyspark.sql import functions as F

from examflow.llm import importance_sampling, language_id, toxicity
from examflow.tables import read_table


@pytest.fixture(scope="module")
def dataset() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_held_out_languages_are_recognised(spark, dataset):
    docs = read_table(spark, dataset, "documents")
    found = language_id.language_id(spark, dataset).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    total, right, rejected = found.agg(
        F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if("rejected")
    ).first()
    assert right >= 0.99 * total and rejected <= 0.002 * total


def test_languages_of_odd_texts(spark):
    docs = documents(spark)
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = TEXTS[row.doc_id] if row.doc_id is not None else "no id"
        letters = any(map(str.isalpha, text or ""))
        assert (row.lang_pred == "und") == (not letters) and 0 <= row.score <= 1 and (letters or row.rejected)
    empty = without_rows(spark)
    assert language_id.fit_languages(empty) is None and language_id.keep_identified(empty).count() == 0


def test_rows_are_kept_by_their_own_text(spark):
    clean = "the cat and the dog of the house"
    learned = [(n, clean, "en") for n in range(20)]
    rows = [(None, None, None), (None, clean, None), (50, "12 34", None), (50, clean, None)]
    kept = language_id.keep_identified(spark.createDataFrame([*learned, *rows], "doc_id long, text string, lang string"))
    assert sorted(str(row.doc_id) for row in kept.where("lang IS NULL").collect()) == ["50", "None"]
    assert kept.where("text IS NULL OR text = '12 34'").count() == 0


def test_texts_stay_where_no_language_can_be_learned(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "12 34", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert [row.doc_id for row in language_id.keep_identified(docs).collect()] == [1]
    found = language_id.identify_languages(docs, None).collect()
    assert [(row.lang_pred, row.rejected) for row in sorted(found)] == [("und", False), ("und", True), ("und", True)]


def test_held_out_toxic_documents_are_found(spark, dataset):
    found = toxicity.toxicity(spark, dataset).where("held_out").join(read_table(spark, dataset, "labels"), "doc_id")
    counts = {(row.toxic, row.predicted): row["count"] for row in found.groupBy("toxic", "predicted").count().collect()}
    # The starting values alone, without any training, find 79%.
    assert counts[1, 1] >= 0.83 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_toxicity_of_odd_texts_and_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(20)] + [(None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(found) == len(TEXTS) + 2
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in found)
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 1")) is None
    assert toxicity.score_toxicity(without_rows(spark), None).count() == 0


def test_toxicity_is_learned_from_every_labelled_document(spark):
    # Made-up words, each in four documents only: those from 1000 on are toxic, those from 5000 on are clean.
    rows = [(i, f"so {1000 + i // 4 if i < 8000 else 5000 + (i - 8000) // 4} then", int(i < 8000)) for i in range(16_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text")))
    right = found.join(docs, "doc_id").where("toxic = predicted").count()
    assert right >= 0.98 * len(rows)


def test_resampling_prefers_the_target_and_keeps_the_share(spark, dataset):
    found = importance_sampling.importance_sampling(spark, dataset)
    total, kept = found.agg(F.count("*"), F.count_if("kept")).first()
    assert kept == round(importance_sampling.SELECT_SHARE * total)
    by_quality = found.join(read_table(spark, dataset, "labels"), "doc_id").groupBy("quality")
    shares = {row.quality: row.share for row in by_quality.agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.3


def test_resampling_learns_what_held_out_documents_are_good(spark, dataset):
    docs, labels = (read_table(spark, dataset, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    target = docs.join(labels.where((F.col("quality") == 1) & ~held_out), "doc_id").select(*docs.columns)
    found = importance_sampling.resample(docs, target, share=0.5).where(held_out).join(labels, "doc_id")
    shares = {row.quality: row.share for row in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.5 > 5 * shares[0]


def test_a_share_that_rounds_to_no_document_selects_none(spark):
    docs = documents(spark, ["some text here"] * 39)
    assert importance_sampling.resample(docs, docs, share=0.01).where("kept").count() == 0


def test_resampling_odd_texts(spark):
    docs = documents(spark)
    rows = importance_sampling.resample(docs, docs.where("doc_id > 5"), share=0.5).collect()
    assert len(rows) == len(TEXTS) + 2 and sum(row.kept for row in rows) >= len(rows) // 2
    empty = without_rows(spark)
    assert importance_sampling.resample(empty, empty).count() == 0
