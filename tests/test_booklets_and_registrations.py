"""Equated scores, estimates over periods and noisy counts. All rows are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from examflow.operators.equating import equipercentile
from examflow.plans import registrations
from test_streaming import first_arrivals, make_files, write_file

COUNTS = "form int, score int, sheets long, area string, language int"


def equate(counts: dict[int, int], reference: dict[int, int]) -> dict[int, Fraction]:
    def share(of: dict[int, int], x: int) -> Fraction:
        return Fraction(2 * sum(n for k, n in of.items() if k < x) + of[x], 2 * sum(of.values()))

    result = {}
    for x in counts:
        left = share(counts, x) * sum(reference.values())
        for k in sorted(reference):
            if left <= reference[k]:
                result[x] = k - Fraction(1, 2) + left / reference[k]
                break
            left -= reference[k]
    return result


def test_equal_standing_matches_exact_fractions(spark):
    rnd = random.Random(4)
    groups = {("LC", 0): [1, 2, 3], ("LC", None): [4, 5], ("MT", None): [6]}
    forms = {form: {x: rnd.randint(1, 40) for x in rnd.sample(range(46), 25)} for group in groups.values() for form in group}
    forms[5] = {x + 3: n for x, n in forms[4].items()}  # as many sheets, all three points better
    rows = [(form, x, n, *group) for group, members in groups.items() for form in members for x, n in forms[form].items()]
    result = equipercentile(spark.createDataFrame(rows, COUNTS), "form", "score", ["area", "language"]).collect()
    assert len(result) == len(rows)
    for members in groups.values():
        reference = max(members, key=lambda form: (sum(forms[form].values()), -form))
        for form in members:
            got = {row.score: row.equated for row in result if row.form == form}
            assert {row.reference for row in result if row.form == form} == {reference}
            assert got == pytest.approx({x: float(y) for x, y in equate(forms[form], forms[reference]).items()}, abs=1e-9)
            assert [got[x] for x in sorted(got)] == sorted(got.values())
            if form == reference:
                assert got == {x: x for x in forms[form]}
    assert {row.score - row.equated for row in result if row.form == 5} == {3}


def test_periods_are_answered_from_sketches_that_grow_with_the_feed(spark, scratch):
    folder, root = f"{scratch}/feed", f"{scratch}/job"
    os.makedirs(folder)
    seen = []
    for index, rows in enumerate(make_files(n_files=3, per_file=400, seed=2)):
        for row in rows:
            row["NU_INSCRICAO"] += 100 * (int(row["event_id"][1:]) % 9)
        write_file(folder, index, rows)
        seen += rows
        result = registrations.distinct_in_periods(registrations.daily_sketches(spark, folder, "*.parquet", root)).collect()
        active = defaultdict(set)
        for event in first_arrivals(seen).itertuples():
            active[event.event_time.date()].add(event.NU_INSCRICAO)
        assert len(result) == len(active) * (len(active) + 1) // 2
        for row in result:
            exact = len(set().union(*(ids for day, ids in active.items() if row.from_date <= day <= row.to_date)))
            assert row.registrations == pytest.approx(exact, rel=0.02, abs=0.5)
    batches = spark.read.parquet(f"{root}/daily_sketches")
    assert batches.select("batch_id").distinct().count() == 3  # one part for each new file


def test_counts_place_each_registration_once_and_totals_agree(spark):
    listed = [(code, code // 100) for code in (101, 102, 201, 301)]
    homes = [(1, 102), (1, 101), (1, 101), (2, 999), (2, 201), (3, 999), (4, None), (None, 101), (5, 101)]
    counts = registrations.registrations_by_municipality(
        spark.createDataFrame(homes, "NU_INSCRICAO long, CO_MUNICIPIO_PROVA long"),
        spark.createDataFrame(listed, "CO_MUNICIPIO long, CO_UF int"),
    )
    exact = {(row.level, row.code): row.registrations for row in registrations.publish_with_noise(counts, lambda: 0).collect()}
    assert exact == {
        ("municipality", 101): 2, ("municipality", 102): 0, ("municipality", 201): 1, ("municipality", 301): 0,
        ("state", 1): 2, ("state", 2): 1, ("state", 3): 0, ("country", 0): 3,
    }
    noisy = {(row.level, row.code): row.registrations for row in registrations.publish_with_noise(counts).collect()}
    assert noisy["country", 0] == sum(noisy["municipality", code] for code, _ in listed) == sum(noisy["state", s] for s in (1, 2, 3))


def test_noise_follows_its_distribution():
    draws = Counter(registrations.discrete_noise() for _ in range(60_000))
    assert sum(abs(d) * n for d, n in draws.items()) / 60_000 == pytest.approx(0.851, abs=0.03)
    for d in range(3):  # each step away from 0 is e times less likely, on both sides
        assert draws[d] / draws[d + 1] == pytest.approx(2.718, rel=0.15)
        assert draws[-d] / draws[-d - 1] == pytest.approx(2.718, rel=0.15)


def test_means_without_spread_or_with_one_group(spark):
    def adjusted(rows: list[tuple[int, float]]) -> set[tuple]:
        result = registrations.shrunken_means(spark.createDataFrame(rows, "town int, score double"), "town", "score")
        return {(row.town, row.reliability, row.adjusted_mean) for row in result.collect()}

    assert adjusted([(1, 5.0), (1, 7.0)]) == {(1, None, None)} and adjusted([(1, 5.0), (2, 7.0)]) == {(1, None, None), (2, None, None)}
    assert adjusted([(1, 5.0), (1, 7.0), (2, 5.0), (2, 7.0)]) == {(1, 0.0, 6.0), (2, 0.0, 6.0)}
    assert adjusted([(1, 5.0), (1, 5.0), (2, 7.0)]) == {(1, 1.0, 5.0), (2, 1.0, 7.0)}
