"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from odd_documents import TEXTS, documents, without_rows
from test_counting_and_rules import UPPER_TO_LOWER, WORDS

from examflow.llm import shingle_join


def edited_copies(seed: int) -> list[str]:
    """Made-up texts of many lengths, with copies in which some words differ, and a passage that many share."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(400)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 6, 8, 12, 40, 150, 400, 840]))
        if rng.random() < 0.5:
            base += passage
        texts.append(base)
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy[: rng.randrange(len(copy) - len(copy) // 12, len(copy) + 1)])
    return [" ".join(text) for text in texts]


def classes_by_all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for number, text in texts.items():
        words = WORDS.findall((text or "").translate(UPPER_TO_LOWER))
        sets[number] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    lowest = {number: number for number in sets}
    for one, two in combinations(sorted(sets), 2):
        shared = len(sets[one] & sets[two])
        if shared and 100 * shared >= 80 * len(sets[one] | sets[two]):
            low, high = sorted((lowest[one], lowest[two]))
            lowest = {number: low if label == high else label for number, label in lowest.items()}
    return {number: (len(sets[number]), lowest[number]) for number in sets}


@pytest.mark.parametrize(("cell", "tile", "pivots"), [(1024, 4096, 64), (4, 4096, 64), (4, 3, 1)])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, cell, tile, pivots):
    monkeypatch.setattr(shingle_join, "CELL", cell)
    monkeypatch.setattr(shingle_join, "TILE", tile)
    monkeypatch.setattr(shingle_join, "PIVOTS", pivots)
    texts = dict(enumerate([*TEXTS, *edited_copies(cell)]))
    docs = documents(spark, list(texts.values()))
    found = shingle_join.link_near_copies(docs).collect()
    assert len(found) == len(texts) + 2
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found if row.doc_id is not None} == classes_by_all_pairs(texts)


def test_no_task_has_to_hold_a_whole_large_group(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE", 50)
    rng = random.Random(3)
    template = [f"w{n}" for n in range(200)]
    texts = [" ".join([*template[:at], f"x{n}", *template[at + 1 :]]) for n in range(600) for at in [rng.randrange(200)]]
    docs = documents(spark, texts)
    prints = shingle_join.fingerprints(docs, shingle_join.frequent_shingles(docs))
    shared = prints.selectExpr("explode(concat(first, often)) AS shingle", "set").distinct()
    assert shared.groupBy("shingle").count().agg({"count": "max"}).first()[0] > 300
    assert shingle_join.in_cells(shared).groupBy("shingle", "cell").count().agg({"count": "max"}).first()[0] < 100
    found = shingle_join.link_near_copies(docs).where("n_shingles > 1")
    assert {row.component_id for row in found.collect()} == {0}


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, ["a b c d e f g", "A b c d e f g", "x", None, None]).dropDuplicates(["doc_id"])
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["0", "2", "3", "4", "None"]
    assert shingle_join.drop_near_copies(without_rows(spark)).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_are_decided_one_by_one(spark):
    one, two, three = (" ".join(f"{letter}{n}" for n in range(60)) for letter in "abc")
    rows = [(1, one), (2, one + " x"), (2, two), (None, two + " x"), (None, three), (None, three + " x"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(row.doc_id, row.text) for row in shingle_join.drop_near_copies(docs).collect()]
    assert len(kept) == 4 and {(1, one), (2, two), (None, None)} < set(kept)
    chain = [(None, three), (None, three + " x y z p q r s"), (5, three + " x y z p q r s t u v w k l m")]
    found = shingle_join.link_near_copies(spark.createDataFrame(chain, "doc_id long, text string"))
    assert [row.component_id for row in found.collect()] == [5, 5, 5]


def test_bound_never_drops_a_similar_pair():
    rng = np.random.default_rng(1)
    for size in (5, 40, 900, 30_000):
        shingles = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        other = shingles[: len(shingles) - len(shingles) // 6]
        points = [shingle_join.point_of(s) for s in (shingles, other)]
        groups = min(map(len, points))
        points = np.concatenate([shingle_join.folded(point[None], groups) for point in points])
        sizes = np.array([len(shingles), len(other)])
        assert shingle_join.tree_links(points, sizes).tolist() == [0, 0]
