"""Spelling variants against comparing every two words in plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from examflow.llm import spelling_variants
from examflow.llm.spelling_variants import checksums, group_spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: list[tuple[int | None, str | None]]) -> dict[str, int]:
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 199 == 0:
                lost = h % len(word)
                word = word[:lost] + word[lost + 1 :]
            counts[word] += 1
    return {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def brute_force(docs: list[tuple[int | None, str | None]]) -> set[tuple]:
    counts, rows = word_counts(docs), {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit_apart(word, other)]
        form = min(near, key=lambda other: (-counts[other], other), default=None)
        form = form if form and counts[form] >= 5 * n else None
        rows[word] = (form, n, len(near), counts.get(form))
    result = set()
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        result.add((word, form, root, n, n_near, form_n))
    return result


def test_checksums_continue_those_before():
    texts = [b"", b"a", "não".encode(), b"x" * 47, b"y" * 48, b"z" * 49, b"w" * 500]
    ends = np.cumsum([len(text) for text in texts])
    before = np.array([zlib.crc32(b"%d:" % i) for i in range(len(texts))], np.uint32)
    got = checksums(np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], ends[:-1])), ends, before)
    assert got.tolist() == [zlib.crc32(b"%d:%s" % (i, text)) for i, text in enumerate(texts)]


def test_whole_table_matches_brute_force(spark, sf001):
    docs = [tuple(row) for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = brute_force(docs)
    assert any(row[1] for row in want)
    assert {tuple(row) for row in spelling_variants.spelling_variants(spark, sf001).collect()} == want


@pytest.mark.parametrize("words_per_shard", [20_000, 7])
def test_dense_and_odd_words(spark, monkeypatch, words_per_shard):
    monkeypatch.setattr(spelling_variants, "WORDS_PER_SHARD", words_per_shard)
    # Made-up words over few letters, so that many are one edit apart, some in several ways.
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("abé"), random.integers(5, 9))) for _ in range(150)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ÀAAAAA", "x" * 3_000, "x" * 3_001, "straße", "strasse", "×÷×÷×÷"]
    texts = [" ".join([word] * int(random.integers(4, 7) * 5 ** random.integers(0, 4))) for word in words]
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    rows += [(None, "unsigned " * 9, 1), (None, None, 1), (5, "", 1), (7, "a1b2 łabcdefł", 1)] + rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int")
    got = group_spelling_variants(docs).collect()
    want = brute_force([row[:2] for row in rows])
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_no_words(spark):
    schema = "doc_id long, text string"
    assert group_spelling_variants(spark.createDataFrame([], schema)).count() == 0
    assert group_spelling_variants(spark.createDataFrame([(1, None), (2, "few short words")], schema)).count() == 0
