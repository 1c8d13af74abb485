"""Approximate, iterative and learned jobs against exact or brute-force answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from examflow.operators.calibration import calibrate
from examflow.operators.factors import factor_effects
from examflow.operators.sketches import heavy_hitters
from examflow.plans import answers, estimates, landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, pd.read_parquet(os.path.join(path, "candidates.parquet"))


def test_approx_distinct_within_five_percent(spark, data):
    path, cand = data
    exact = cand[cand.SG_UF_PROVA.notna()].groupby("SG_UF_PROVA").NU_INSCRICAO.nunique()
    rows = cand[cand.SG_UF_PROVA.notna()].groupby("SG_UF_PROVA").size()
    for r in estimates.approx_distinct_registrations_by_state(spark, path).collect():
        assert abs(r.distinct_ids - exact[r.SG_UF_PROVA]) <= 0.05 * exact[r.SG_UF_PROVA]
        assert r.rows == rows[r.SG_UF_PROVA]


def test_approx_quartiles_rank_error(spark, data):
    path, cand = data
    ok = cand[cand.SG_UF_PROVA.notna() & cand.NU_NOTA_MT.notna() & ~np.isnan(cand.NU_NOTA_MT.astype(float))]
    for r in estimates.approx_score_quantiles_by_state(spark, path).collect():
        values = np.sort(ok[ok.SG_UF_PROVA == r.SG_UF_PROVA].NU_NOTA_MT.to_numpy())
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def check_heavy(got: dict, counts: pd.Series, n: int) -> None:
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        exact = counts.get(code, 0)
        assert exact >= 0.009 * n
        assert abs(est - exact) <= 0.001 * n


def test_heavy_hitters_bounds(spark, data):
    path, cand = data
    got = {r.CO_MUNICIPIO_PROVA: r.est_rows for r in estimates.approx_heavy_municipalities(spark, path).collect()}
    check_heavy(got, cand.CO_MUNICIPIO_PROVA.value_counts(), len(cand))


def test_heavy_hitters_with_a_hot_key_over_many_partitions(spark):
    # A made-up column where one value holds a third of 60,000 rows, spread over 24 partitions.
    rng = np.random.default_rng(3)
    values = np.where(rng.random(60_000) < 1 / 3, 7, rng.integers(100, 5_000, 60_000))
    values[::997] = -1
    df = spark.createDataFrame(pd.DataFrame({"v": values})).repartition(24)
    df = df.withColumn("v", F.when(F.col("v") == -1, None).otherwise(F.col("v")))
    got = {r.value: r.est_rows for r in heavy_hitters(df, "v", 0.01, 0.001).collect()}
    counts = pd.Series(values[values != -1]).value_counts()
    check_heavy(got, counts, len(values))
    assert 7 in got


def test_stratified_sample_is_reproducible_and_bounded(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    a = estimates_sample(spark, path)
    b = estimates_sample(spark, path)
    assert a == b
    cand = pd.read_parquet(os.path.join(path, "candidates.parquet"), columns=["SG_UF_PROVA"])
    sizes = cand.SG_UF_PROVA.value_counts()
    kept = pd.Series([r[1] for r in a]).value_counts()
    for state, n in sizes.items():
        assert abs(kept.get(state, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def estimates_sample(spark, path):
    from examflow.plans.reports import stratified_sample_by_state

    return sorted(map(tuple, stratified_sample_by_state(spark, path).collect()), key=repr)


def test_kmeans_matches_numpy_lloyd(spark, data):
    path, _ = data
    profiles = estimates.municipality_profiles(spark, path).toPandas()
    feats = estimates.SCORES
    z = (profiles[feats] - profiles[feats].mean()) / profiles[feats].std(ddof=0)
    order = profiles.assign(i=range(len(profiles))).sort_values(["n", "CO_MUNICIPIO_PROVA"], ascending=[False, True]).i
    k = min(5, len(profiles))
    pts = z.to_numpy()
    centres = pts[order.to_numpy()[:k]]
    assign = None
    for _ in range(100):
        d = np.sqrt(((pts[:, None, :] - centres[None]) ** 2).sum(-1))
        new = d.argmin(1)
        centres = np.array([pts[new == j].mean(0) if (new == j).any() else centres[j] for j in range(k)])
        if assign is not None and (new == assign).all():
            break
        assign = new
    dist = np.sqrt(((pts - centres[assign]) ** 2).sum(-1))
    want = dict(zip(profiles.CO_MUNICIPIO_PROVA, zip(assign, dist)))
    got = {r.CO_MUNICIPIO_PROVA: (r.cluster, r.distance) for r in estimates.kmeans_municipality_profiles(spark, path).collect()}
    assert set(got) == set(want)
    for code, (c, d) in want.items():
        assert got[code][0] == c
        assert got[code][1] == pytest.approx(d, rel=1e-6, abs=1e-9)


def test_copy_components_match_union_find(spark, data):
    path, cand = data
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for area in ["CN", "CH", "LC", "MT"]:
        col = cand[["NU_INSCRICAO", f"TX_RESPOSTAS_{area}"]].dropna()
        col = col[col[f"TX_RESPOSTAS_{area}"].str.count("[A-E]") >= 40]
        for ans, ids in col.groupby(f"TX_RESPOSTAS_{area}").NU_INSCRICAO:
            ids = sorted(set(int(i) for i in ids))
            if len(ids) >= 2:
                groups[(area, ans)] = ids
    for ids in groups.values():
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.NU_INSCRICAO: (r.component, r.size) for r in answers.answer_copy_components(spark, path).collect()}
    assert got == want


def test_models_reach_their_quality_bars(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cand = pd.read_parquet(os.path.join(path, "candidates.parquet"))
    usable = cand[cand.NU_INSCRICAO.notna() & cand.NU_NOTA_MT.notna() & ~np.isnan(cand.NU_NOTA_MT.astype(float))]
    train_mean = usable[usable.NU_INSCRICAO % 5 != 0].NU_NOTA_MT.mean()
    pred = estimates.predict_math_score(spark, path).toPandas()
    assert len(pred) == (usable.NU_INSCRICAO % 5 == 0).sum()
    assert pred.prediction.notna().all()
    rmse = np.sqrt(((pred.prediction - pred.NU_NOTA_MT) ** 2).mean())
    assert rmse <= 0.85 * np.sqrt(((train_mean - pred.NU_NOTA_MT) ** 2).mean())
    absent = estimates.predict_day2_absence(spark, path).toPandas()
    assert absent.probability.between(0, 1).all()
    ranks = absent.probability.rank().to_numpy()
    y = absent.absent.to_numpy(bool)
    auc = (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    assert auc >= 0.60


def test_dedupe_keeps_one_version_per_registration(spark, data):
    path, cand = data
    got = landing.dedupe_candidates(spark, path)
    rows = got.collect()
    ids = [r.NU_INSCRICAO for r in rows]
    assert len(ids) == len(set(ids)) == cand.NU_INSCRICAO.nunique()
    conflicts = {r.NU_INSCRICAO: r.versions for r in landing.conflicting_redeliveries(spark, path).collect()}
    for r in rows:
        assert r.versions == conflicts.get(r.NU_INSCRICAO, 1)
        assert r.rows == int((cand.NU_INSCRICAO == r.NU_INSCRICAO).sum())


def test_calibration_orders_items_by_difficulty(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    items = answers.item_response_calibration(spark, path).toPandas().dropna()
    for _, booklet in items.groupby("CO_PROVA"):  # each booklet has its own zero
        assert booklet.p_correct.rank().corr(booklet.difficulty.rank()) < -0.95
    abilities = answers.candidate_abilities(spark, path).toPandas()
    scored = answers.score_answer_sheets(spark, path).toPandas()
    merged = scored.groupby(["NU_INSCRICAO", "area"]).correct.mean().reset_index().merge(abilities)
    assert merged.correct.rank().corr(merged.ability.rank()) > 0.9


def test_calibration_recovers_known_difficulties_and_abilities(spark):
    # Simulated sheets: 4,000 candidates answer one booklet of 40 questions by the model itself.
    rng = np.random.default_rng(11)
    difficulty = np.linspace(-2, 2, 40)
    ability = rng.normal(0, 1.5, 4_000)
    right = rng.random((4_000, 40)) < 1 / (1 + np.exp(difficulty - ability[:, None]))
    texts = ["".join("A" if r else "B" for r in row) for row in right]
    sheets = spark.createDataFrame(pd.DataFrame({"id": range(4_000), "answers": texts, "key": "A" * 40, "base": 0}))
    items, fitted = calibrate(sheets.withColumn("base", F.col("base").cast("int")), ["id"], 40, 40)
    got = items.toPandas().sort_values("item").difficulty.to_numpy()
    assert abs(got.mean()) < 1e-9
    assert np.abs(got - difficulty).max() < 0.2
    # The shares of right answers alone, from which the fit starts, are too flat to pass.
    start = -np.log(right.mean(0) / (1 - right.mean(0)))
    assert np.abs(start - start.mean() - difficulty).max() > 0.3
    theta = fitted.toPandas().sort_values("id").theta.to_numpy()
    inner = (right.sum(1) > 5) & (right.sum(1) < 35)
    assert np.abs(theta - ability)[inner].mean() < 0.4


def test_factor_effects_match_least_squares_and_leave_out_dependent_terms(spark):
    rng = np.random.default_rng(5)
    df = pd.DataFrame({"sex": rng.choice(["F", "M"], 500), "school": rng.integers(1, 4, 500)})
    df["same"] = df.sex.map({"F": "x", "M": "y"})  # tells nothing beyond sex
    df["score"] = 500 + 20 * (df.sex == "M") - 7 * (df.school == 3) + rng.normal(0, 10, 500)
    got = {(r.factor, r.level): r for r in factor_effects(spark.createDataFrame(df), "score", ["sex", "school", "same"]).collect()}
    x = np.column_stack([np.ones(500), df.sex == "M", df.school == 2, df.school == 3]).astype(float)
    want, (rss,), *_ = np.linalg.lstsq(x, df.score, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / 496)
    keys = [("intercept", "intercept"), ("sex", "M"), ("school", "2"), ("school", "3")]
    assert [got[k].coefficient for k in keys] == pytest.approx(list(want))
    assert [got[k].std_error for k in keys] == pytest.approx(list(errors))
    assert got["same", "y"].coefficient is None and got["same", "y"].rows == (df.sex == "M").sum()
    assert factor_effects(spark.createDataFrame(df).limit(0), "score", ["sex"]).count() == 0
