"""Maximal common sets against trying out all sets, and planted large sets. All sheets are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from examflow.operators.common_sets import maximal_common_sets
from examflow.plans import booklets

KEY = "ABCDEABCDEABCDEABCDEABCDEABCDEABCDEABCDEABCDE"
SHEETS = "CO_PROVA int, answers string"


def find(spark, sheets: list[tuple[int, str]], keys: dict[int, str], least: int) -> dict[tuple, int]:
    rows, keyed = spark.createDataFrame(sheets, SHEETS).repartition(5), spark.createDataFrame(list(keys.items()), "CO_PROVA int, TX_GABARITO string")
    bitmaps, answers = booklets.wrong_answer_bitmaps(rows, keyed)
    return {(part, *items): (n, expected) for part, items, n, expected in maximal_common_sets(bitmaps, answers, lambda _: least)}


def wrong(answers: str, key: str) -> frozenset[int]:
    return frozenset(5 * i + "ABCDE".index(a) for i, (a, k) in enumerate(zip(answers, key)) if a in "ABCDE" and a != k)


@pytest.mark.parametrize("least", [2, 5, 8])
def test_all_maximal_sets_are_found(spark, least):
    rnd = random.Random(least)
    keys = {1: "ABCAB", 2: "AAAAAAA", 3: "C"}
    sheets = [(b, "".join(rnd.choice("AAABBC.*E") for _ in range(rnd.choice([len(keys[b]), len(keys[b]), 3, 9])))) for b in keys for _ in range(90)]
    want = {}
    for booklet, key in keys.items():
        held = [wrong(answers, key) for b, answers in sheets if b == booklet]
        common = {}
        for size in range(1, len(key) + 1):
            for items in {c for h in held for c in combinations(sorted(h), size)}:
                n = sum(h.issuperset(items) for h in held)
                if n >= least:
                    common[frozenset(items)] = n
        for items, n in common.items():
            if len(items) > 1 and not any(items < larger for larger in common):
                chance = len(held)
                for item in items:
                    chance *= common[frozenset([item])] / len(held)
                want[(booklet, *sorted(items))] = (n, pytest.approx(chance))
    assert find(spark, sheets, keys, least) == want and want


def test_large_planted_sets_are_found_whole(spark):
    rnd = random.Random(3)

    def sheet(copied: dict[int, str]) -> str:
        return "".join(copied.get(i) or (k if rnd.random() < 0.5 else rnd.choice("ABCDE")) for i, k in enumerate(KEY))

    leaks = [{i: "ABCDE"[(i + shift) % 5] for i in places} for shift, places in ((1, range(0, 40)), (2, range(5, 45, 2)))]
    sheets = [(1, sheet({})) for _ in range(900)] + [(1, sheet(leak)) for leak in leaks for _ in range(30)]
    found = find(spark, sheets, {1: KEY}, 30)
    for leak in leaks:
        planted = {5 * i + "ABCDE".index(letter) for i, letter in leak.items()}
        assert any(planted <= set(items[1:]) and n >= 30 for items, (n, _) in found.items())


def test_answers_are_named_by_position_and_letter(spark, scratch):
    row = {"NU_INSCRICAO": 0, **{f"{c}_{a}": None for a in ("CN", "CH", "LC", "MT") for c in ("CO_PROVA", "TX_RESPOSTAS")}}
    schema = "NU_INSCRICAO long, " + ", ".join(f"{c} {'int' if 'CO' in c else 'string'}" for c in list(row)[1:])
    people = [tuple({**row, "NU_INSCRICAO": i, "CO_PROVA_MT": 7, "TX_RESPOSTAS_MT": "AB." if i % 3 else "BCA"}.values()) for i in range(45)]
    spark.createDataFrame(people, schema).write.parquet(f"{scratch}/candidates.parquet")
    spark.createDataFrame([(7, "BBA"), (8, "A")], "CO_PROVA int, TX_GABARITO string").write.parquet(f"{scratch}/answer_keys.parquet")
    assert booklets.common_wrong_answers(spark, scratch).collect() == []
    changed = [(*p[:-1], "AC*" if i % 3 else "BCA") for i, p in enumerate(people)]
    spark.createDataFrame(changed, schema).write.mode("overwrite").parquet(f"{scratch}/candidates.parquet")
    result = booklets.common_wrong_answers(spark, scratch).collect()
    assert [(r.CO_PROVA, r.answers, r.sheets, r.expected) for r in result] == [(7, ["1A", "2C"], 30, 30.0)]
