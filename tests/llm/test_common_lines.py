"""Lines shared by many documents, against counting them in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from examflow.llm import common_lines
from examflow.llm.common_lines import LineIndex, documents_without_common_lines, drop_common_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def brute_force(texts: list[str | None], min_documents: int) -> list[tuple[str, int, int]]:
    split = [(text or "").split("\n") for text in texts]
    counts = Counter(k for lines in split for k in {key(line) for line in lines} if k)
    kept = [[line for line in lines if counts[key(line)] < min_documents] for lines in split]
    return [("\n".join(k), len(s), len(s) - len(k)) for k, s in zip(kept, split, strict=True)]


@pytest.mark.parametrize("size", [0, 1, 2, 5_000])
def test_index_gives_every_line_its_count(size):
    lines = np.unique(np.random.default_rng(1).integers(1, 1 << 63, size).astype(np.uint64))
    counts = np.arange(1, len(lines) + 1)
    index = LineIndex.from_row({k: v[0] for k, v in LineIndex.build(lines, counts).to_row().items()})
    assert index.look_up(lines).tolist() == counts.tolist()
    assert len(index.counts) == len(lines)
    assert not index.look_up(lines + np.uint64(1 << 63)).any()


def test_whole_table_matches_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = brute_force([doc.text for doc in docs], 10)
    assert sum(dropped for _, _, dropped in want) > 0
    expected = {
        doc.doc_id: (n, dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc, (text, n, dropped) in zip(docs, want, strict=True)
    }
    assert {row.doc_id: tuple(row[1:]) for row in documents_without_common_lines(spark, sf001).collect()} == expected


@pytest.mark.parametrize("lookups", [common_lines.LOOKUPS_PER_TASK, 3])
def test_odd_documents(spark, monkeypatch, lookups):
    monkeypatch.setattr(common_lines, "LOOKUPS_PER_TASK", lookups)
    monkeypatch.setattr(common_lines, "LINES_PER_SHARD", lookups)
    texts = [
        None, "", "\n", "\n\n", "Home\nHome", " home \t\nnews", "HOME\r\n\n", " home", "É\né", "é", "é\n", "only\n",
        "home", "news\nhome\nnews\nlast", "news " * 5_000, *["copy"] * 5, "\x00home", "home\n\nhome",
    ]
    rows = [(i if i % 7 else None, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, common int")
    want = brute_force([*texts, texts[-1]], 3)
    got = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in drop_common_lines(docs, 3).collect()]
    ids = [row[0] for row in rows + rows[-1:]]
    assert Counter(got) == Counter((i, *row) for i, row in zip(ids, want, strict=True))


def test_no_documents(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
