"""Densities of saved threshold models against a direct sum of kernels, and the laws of the indicator table."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwatch.operators.saved_forests import saved_forest_densities
from shelfwatch.plans import jobs
from shelfwatch.sources.schemas import SAVED_SHARES, SAVED_SITES


def bandwidth(x, width):
    quartiles = np.quantile(x, [0.25, 0.75])
    rule = 0.9 * min(np.std(x, ddof=1), np.ptp(quartiles) / 1.34) * len(x) ** -0.2 if len(x) > 1 else 0
    return max(rule, width / 50)


def kernels(grid, x, weight, bw):
    z = (grid[:, None] - x[None, :]) / bw
    return (np.exp(-z * z / 2) * weight).sum(axis=1) / weight.sum() / bw / np.sqrt(2 * np.pi)


def test_saved_forest_densities_equal_direct_sums(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(10, 3, 40)
    # One split lies outside the data, one has no place, and one has no gain.
    places = [*draw.normal(12, 1, 15).tolist(), float(data.max()) + 0.2, None, 9.0]
    gains = [*draw.uniform(1, 5, 15).tolist(), 2.0, 3.0, -1.0]
    shares = [(1, "4X", "all", "h", "depth", 0.4, [(1, p, g) for p, g in zip(places, gains)]),
              (1, "4X", "all", "h", "single", 0.1, [(1, 0.5, 1.0)]),
              (1, "4X", "all", "h", "constant", 0.1, [(1, 0.5, 1.0)]),
              (1, "4X", "all", "h", "unused", 0.0, [(1, 0.5, 0.0)]),
              (1, "4X", "all", "h", "none", 0.0, None)]
    sites = [(1, 2000 + i, "depth", float(v)) for i, v in enumerate(data)] + [(1, 2000, "depth", None)]
    sites += [(1, 2000 + i, p, v) for p, v0 in (("single", (0.0, 1.0)), ("constant", (2.0, 2.0)), ("unused", (0.0, 1.0)))
              for i, v in enumerate(v0)]
    rows = saved_forest_densities(spark.createDataFrame(shares, SAVED_SHARES),
                                  spark.createDataFrame(sites, SAVED_SITES)).toPandas()
    assert set(rows.predictor) == {"depth", "single"}
    assert (rows.groupby("predictor").size() == 512).all()
    got = rows[rows.predictor == "depth"].sort_values("idx")
    grid, width = np.linspace(data.min(), data.max(), 512), np.ptp(data)
    kept = np.array([p for p in places if p is not None])
    weight = np.array([max(g, 0) for p, g in zip(places, gains) if p is not None])
    of_splits = kernels(grid, kept, weight, bandwidth(kept, width))
    of_data = 0.9 * kernels(grid, data, np.ones(len(data)), bandwidth(data, width)) + 0.1 / width
    assert np.allclose(got.x, grid)
    assert np.abs(got.split_density - of_splits).max() < 0.01 * of_splits.max()
    assert np.abs(got.data_density - of_data).max() < 0.01 * of_data.max()
    assert np.allclose(got.ratio, got.split_density / got.data_density)


def test_indicator_table_adds_up_over_scales(spark, small_dir):
    rows = jobs.ecosystem_indicators(spark, small_dir).toPandas()
    assert not rows.duplicated(["scale", "area", "year"]).any()
    total = rows.groupby(["year", "scale"]).biomass.sum().unstack()
    assert np.allclose(total.shelf, total.nafo) and np.allclose(total.shelf, total.esswss)
    landed = rows[rows.landings.notna()]
    assert len(landed) and landed.pressure.to_numpy() == pytest.approx((landed.landings * 1000 / landed.biomass).to_numpy())
    assert rows[rows.landings.isna()][["pressure", "mtl", "n_target_species"]].isna().all().all()
