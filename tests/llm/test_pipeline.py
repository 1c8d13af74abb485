"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from conftest import data_root
from odd_documents import documents

from examflow.session import materialize


def test_every_stage_keeps_the_columns_and_only_drops_or_repeats_rows(spark):
    docs = documents(spark)
    ids = {row.doc_id for row in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert {row.doc_id for row in left.collect()} <= ids


def test_stages_keep_one_document_of_each_group_and_all_clean_ones(spark):
    # Made-up prose: 40 different texts, with copies in capitals, near copies, missing and shared ids.
    rng = random.Random(1)
    words = "the of and to in is that for it was on with house garden river bird old tree north wind day road".split()
    clean = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    rows = [(i if i % 3 else None, text) for i, text in enumerate(clean)]
    rows += [(rng.choice([None, 1, 100 + i]), text.upper()) for i, text in enumerate(clean[:20])]
    rows += [(rng.choice([None, 2, 200 + i]), text + " indeed") for i, text in enumerate(clean[10:30])]
    rows += [(None, None), (3, "12 34 %%")]
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text in rows], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, ""), "pipeline-test")
    left = sorted(row.text.lower().removesuffix(" indeed") for row in docs.collect())
    assert left == sorted(clean)


def test_pipeline_packs_what_the_stages_leave(spark):
    packed = corpus_pipeline.run(spark, os.path.join(data_root(), "sf0.001"))
    totals = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert totals and all(row[1] <= 4096 for row in totals)
