"""Binned kernel densities against an exact NumPy evaluation on rows built here."""

from __future__ import annotations

import numpy as np
import pandas as pd

from shelfwatch.operators import density as dn


def _exact(x, grid_n=512):
    x = np.asarray(x, dtype=float)
    n = len(x)
    q1, q3 = np.percentile(x, [25, 75])
    bw = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * n ** -0.2
    if bw <= 0:
        bw = (x.max() - x.min()) / 50
    g = np.linspace(x.min(), x.max(), grid_n)
    d = np.exp(-0.5 * ((g[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (n * bw * np.sqrt(2 * np.pi))
    return g, d, bw


def test_binned_density_within_one_percent(spark):
    rng = np.random.default_rng(5)
    groups = {"s1": rng.normal(100, 20, 400), "s2": np.r_[rng.uniform(0, 10, 50), [5.0] * 30],
              "s3": [1.0, 1.0, 1.0, 2.0]}          # odd group: IQR 0 -> range / 50 bandwidth
    pdf = pd.DataFrame([(k, float(v)) for k, vals in groups.items() for v in vals], columns=["g", "x"])
    pdf.loc[len(pdf)] = ["s1", float("nan")]       # odd row: a NaN value counts as missing
    pdf.loc[len(pdf)] = ["s4", 3.0]                # a single value gives no density
    df = spark.createDataFrame(pdf, "g string, x double")
    got = dn.kernel_density(df, ["g"], "x").toPandas()
    assert set(got["g"]) == {"s1", "s2", "s3"}
    for k, vals in groups.items():
        g, d, bw = _exact(vals)
        mine = got[got.g == k].sort_values("idx")
        assert len(mine) == 512
        assert np.allclose(mine["x"], g)
        assert np.isclose(mine["bw"].iloc[0], bw)
        assert np.max(np.abs(mine["density"].to_numpy() - d)) <= 0.01 * d.max()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(9)
    # A hot group holding most rows, heavy duplicates, a tight cluster, and tiny groups.
    hot = np.r_[rng.normal(0, 1, 20000), np.full(5000, 0.25), rng.uniform(1e6, 1e6 + 1e-6, 300)]
    groups = {"hot": hot, "two": np.array([3.0, 7.0]), "one": np.array([4.0]), "same": np.full(50, 2.0)}
    pdf = pd.DataFrame([(k, float(v)) for k, vals in groups.items() for v in vals], columns=["g", "x"])
    df = spark.createDataFrame(pdf, "g string, x double").repartition(7)
    got = dn.exact_quantiles(df, ["g"], "x", (0.0, 0.25, 0.5, 0.75, 1.0))
    got = {r.g: r for r in got.collect()}
    for k, vals in groups.items():
        exp = np.percentile(vals, [0, 25, 50, 75, 100])
        mine = [got[k].q0, got[k].q25, got[k].q50, got[k].q75, got[k].q100]
        assert np.allclose(mine, exp, rtol=0, atol=1e-12), (k, mine, exp)
