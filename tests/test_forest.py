"""Gradient forests on small made-up designs: planted thresholds, determinism, split search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import forest as fr
from shelfwatch.operators import forest_curves as fc


def _design(spark, n=60, seed=1):
    # Made-up rows: response `y` steps up where x1 crosses 0.5; x2 and x3 are noise.
    rng = np.random.default_rng(seed)
    rows = []
    for model in ("A", "B"):
        for i in range(n):
            x1, x2, x3 = rng.uniform(0, 1, 3)
            y = (1.0 if x1 > 0.5 else 0.0) + rng.normal(0, 0.05)
            z = rng.normal(0, 1)
            rows.append((model, 2000 + i, float(x1), float(x2), float(x3), float(y), float(z)))
    rows.append(("A", 3000, None, 0.5, 0.5, 1.0, 0.0))  # odd row: NULL predictor, left out
    return spark.createDataFrame(rows, "area string, year int, x1 double, x2 double, x3 double, "
                                       "y double, z double")


@pytest.fixture(scope="module")
def forest(spark):
    d = _design(spark)
    preds, resps = ["x1", "x2", "x3"], ["y", "z"]
    long = fr.long_design(d, ["area"], "year", preds, resps)
    raw = fr.train(long, preds, n_trees=60, trees_per_block=20, seed=7).checkpoint()
    fits = fr.fit(raw, long)
    imp = fr.importance(raw, fits)
    spl = fr.splits(raw, imp)
    obs = fr.observations(d, ["area"], "year", preds)
    return dict(design=d, long=long, raw=raw, fits=fits, imp=imp, splits=spl, obs=obs, preds=preds)


def test_null_predictor_rows_are_left_out(forest):
    assert forest["obs"].filter(F.col("row_id") == 3000).count() == 0


def test_planted_threshold_is_found(forest):
    fits = {(r.model, r.response): r.r2 for r in forest["fits"].collect()}
    assert fits[("A", "y")] > 0.8 and fits[("B", "y")] > 0.8
    w = fr.weighted_importance(forest["imp"], forest["fits"])
    for model in ("A", "B"):
        ranked = fc.rank_predictors(w.filter(F.col("model") == model)).collect()
        assert ranked[0].predictor == "x1"
    ratio = fc.density_ratio(forest["splits"], forest["obs"], w)
    th = {(r.model, r.predictor): r.threshold for r in fc.thresholds(ratio, w).collect()}
    assert abs(th[("A", "x1")] - 0.5) < 0.1


def test_noise_response_gets_little(forest):
    fits = {(r.model, r.response): r.r2 for r in forest["fits"].collect()}
    assert fits[("A", "z")] < 0.2


def test_training_does_not_depend_on_partitioning(spark, forest):
    long = forest["long"].repartition(5)
    raw = fr.train(long, forest["preds"], n_trees=60, trees_per_block=20, seed=7)
    cols = ["model", "response", "tree", "kind", "predictor", "split", "gain", "row_id", "value"]
    a = sorted(tuple(r) for r in forest["raw"].select(*cols).collect())
    b = sorted(tuple(r) for r in raw.select(*cols).collect())
    assert a == b


def test_best_split_matches_brute_force():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 10, 40).astype(float)
    y = rng.normal(size=40)
    thr, gain = fr._best_split(x, y)
    best = None
    for t in np.unique(x)[:-1]:
        left, right = y[x <= t], y[x > t]
        sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
        if best is None or sse < best[1]:
            nxt = np.unique(x)[np.unique(x) > t][0]
            best = ((t + nxt) / 2, sse)
    parent = ((y - y.mean()) ** 2).sum()
    assert thr == pytest.approx(best[0])
    assert gain == pytest.approx(parent - best[1])


def test_max_level():
    assert fr.max_level(25) == 2
    assert fr.max_level(5) is None
    assert fr.max_level(100) == 4


def test_shares_sum_to_r2_and_gains_to_shares(forest):
    imp = forest["imp"].groupBy("model", "response").agg(F.sum("r2_share").alias("s"), F.first("r2").alias("r2"))
    for r in imp.collect():
        assert r.s == pytest.approx(r.r2, rel=1e-9) or r.s == 0
    g = forest["splits"].groupBy("model", "response", "predictor").agg(F.sum("gain_norm").alias("g"))
    shares = {(r.model, r.response, r.predictor): r.r2_share for r in forest["imp"].collect()}
    for r in g.collect():
        assert r.g == pytest.approx(shares[(r.model, r.response, r.predictor)], abs=1e-9)


def test_curves_rise_and_end_at_importance(forest):
    curves = fc.cumulative_importance(forest["splits"], forest["fits"])
    inc = fc.curve_increments(curves).filter(F.col("dy") < -1e-12)
    assert inc.count() == 0
    w = {(r.model, r.predictor): r.importance
         for r in fr.weighted_importance(forest["imp"], forest["fits"]).collect()}
    ends = (curves.filter(F.col("response").isNull()).groupBy("model", "predictor")
            .agg(F.max("y").alias("end")).collect())
    for r in ends:
        assert r.end == pytest.approx(w[(r.model, r.predictor)], rel=1e-9)


def test_histogram_area_is_importance(forest):
    w = fr.weighted_importance(forest["imp"], forest["fits"])
    curves = fc.cumulative_importance(forest["splits"], forest["fits"])
    h = fc.importance_histogram(curves, w).toPandas()
    wd = {(r.model, r.predictor): r.importance for r in w.collect()}
    for (m, p), g in h.groupby(["model", "predictor"]):
        assert len(g) == 100
        dx = np.diff(np.sort(g["x"].to_numpy())).min()
        assert (g["y"] * dx).sum() == pytest.approx(wd[(m, p)], rel=1e-6)


def test_transform_and_pca(forest):
    curves = fc.cumulative_importance(forest["splits"], forest["fits"])
    t = fc.transformed_predictors(forest["obs"], curves)
    pca = fc.principal_components(t).toPandas()
    tp = t.toPandas()
    for m, g in tp.groupby("model"):
        mat = g.pivot(index="row_id", columns="predictor", values="y").sort_index()
        cov = np.cov(mat.to_numpy(), rowvar=False)
        vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
        got = pca[(pca.model == m) & (pca.part == "variance")].sort_values("component")["value"].to_numpy()
        assert np.allclose(got, 100 * vals / vals.sum(), atol=1e-6)
        centred = mat.to_numpy() - mat.to_numpy().mean(axis=0)
        load = pca[(pca.model == m) & (pca.part == "loading") & (pca.component == 1)] \
            .set_index("predictor").loc[mat.columns, "value"].to_numpy()
        score = pca[(pca.model == m) & (pca.part == "score") & (pca.component == 1)] \
            .set_index("row_id").loc[mat.index, "value"].to_numpy()
        assert np.allclose(score, centred @ load, atol=1e-9)


def test_combined_curves_methods(forest):
    curves = fc.cumulative_importance(forest["splits"], forest["fits"])
    m2 = fc.combined_curves(curves, forest["obs"], forest["imp"], forest["fits"], method=2).toPandas()
    assert set(m2["scheme"]) == set(fc.SCHEMES)
    for _, g in m2.groupby(["predictor", "scheme"]):
        assert (g.sort_values("idx")["y"].diff().dropna() >= -1e-12).all()
    m1 = fc.combined_curves(curves, forest["obs"], forest["imp"], forest["fits"], method=1).toPandas()
    nr = forest["fits"].filter(F.col("r2") > 0).count()
    shares = forest["imp"].groupBy("predictor").agg(F.sum("r2_share").alias("s")).toPandas()
    for _, r in shares.iterrows():
        ends = m1[(m1.predictor == r.predictor)].sort_values("idx").groupby("scheme")["y"].last()
        ends = ends.dropna()
        assert np.allclose(ends.to_numpy(), r.s / nr)
