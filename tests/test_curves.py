"""Curve utilities against NumPy on rows built here, including one-point and flat curves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import forest_curves as fc


@pytest.fixture(scope="module")
def curves(spark):
    rows = [("a", "p", x, y) for x, y in [(0.0, 0.0), (1.0, 2.0), (3.0, 3.0)]]
    rows += [("b", "p", 2.0, 5.0)]                     # one-point curve
    rows += [("c", "p", 1.0, 1.0), ("c", "p", 2.0, 1.0)]  # flat curve
    return spark.createDataFrame(rows, "model string, predictor string, x double, y double")


@pytest.fixture(scope="module")
def grid(spark):
    xs = [-1.0, 0.0, 0.5, 1.0, 2.0, 3.0, 4.0]
    rows = [(m, "p", i, x) for m in ("a", "b", "c") for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "model string, predictor string, idx int, x double"), xs


def _read(df):
    return {(r.model, r.idx): r.y for r in df.collect()}


def test_clamp_matches_numpy(curves, grid):
    g, xs = grid
    got = _read(fc.interpolate(curves, g, ["model", "predictor"], "clamp"))
    exp = np.interp(xs, [0, 1, 3], [0, 2, 3])
    assert [got[("a", i)] for i in range(len(xs))] == pytest.approx(list(exp))
    # a one-point curve is a step from 0
    assert [got[("b", i)] for i in range(len(xs))] == [0.0, 0.0, 0.0, 0.0, 5.0, 5.0, 5.0]


def test_zero_outside(curves, grid):
    g, xs = grid
    got = _read(fc.interpolate(curves, g, ["model", "predictor"], "zero"))
    assert got[("a", 0)] == 0.0 and got[("a", 6)] == 0.0
    assert got[("a", 2)] == pytest.approx(1.0)


def test_extrapolate_follows_end_to_end_slope(curves, grid):
    g, xs = grid
    got = _read(fc.interpolate(curves, g, ["model", "predictor"], "extrapolate"))
    slope = 3.0 / 3.0
    assert got[("a", 0)] == pytest.approx(-1.0 * slope)
    assert got[("a", 6)] == pytest.approx(3.0 + 1.0 * slope)
    assert got[("c", 0)] == pytest.approx(1.0)


def test_thin_curve_keeps_ends_and_at_most_n(spark):
    rows = [("m", "r", "p", float(i), float(i)) for i in range(1234)]
    df = spark.createDataFrame(rows, "model string, response string, predictor string, x double, y double")
    out = fc.thin_curve(df, n=500).toPandas()
    assert len(out) <= 500 and len(out) > 400
    assert out["x"].min() == 0.0 and out["x"].max() == 1233.0
    short = fc.thin_curve(df.limit(10), n=500)
    assert short.count() == 10


def test_curve_increments_start_from_zero(spark):
    df = spark.createDataFrame([("m", None, "p", 1.0, 0.5), ("m", None, "p", 2.0, 0.75)],
                               "model string, response string, predictor string, x double, y double")
    out = sorted(fc.curve_increments(df).collect(), key=lambda r: r.x)
    assert [r.dy for r in out] == [0.5, 0.25]


def test_combination_weights_by_hand(spark):
    obs = spark.createDataFrame([("A", 1, "p", 0.0), ("A", 2, "p", 1.0), ("B", 1, "p", 2.0)],
                                "model string, row_id int, predictor string, x double")
    fits = spark.createDataFrame([("A", "y1", 0.5), ("A", "y2", 0.2), ("B", "y1", 0.4), ("B", "y2", -0.1)],
                                 "model string, response string, r2 double")
    imp = spark.createDataFrame([("A", "y1", "p", 0.3), ("A", "y2", "p", 0.1), ("B", "y1", "p", 0.4)],
                                "model string, response string, predictor string, r2_share double")
    w = {(r.model, r.scheme): r.weight for r in fc.combination_weights(obs, imp, fits).collect()}
    assert w[("A", "species")] == 2 and w[("B", "species")] == 1
    assert w[("A", "rsq.total")] == pytest.approx(0.4) and w[("A", "rsq.mean")] == pytest.approx(0.2)
    assert w[("A", "site.rsq.total")] == pytest.approx(0.8) and w[("B", "site")] == 1
    assert len(w) == 16


def test_density_holds_at_the_end_of_its_range(spark):
    points = spark.createDataFrame([("m", 0.0, 1.0), ("m", 1.0, 3.0)], "k string, x double, y double")
    grid = spark.createDataFrame([("m", 1, 0.5), ("m", 2, 1.0), ("m", 3, 1.0 + 1e-12), ("m", 4, 1.1)],
                                 "k string, idx int, x double")
    got = {r.idx: r.y for r in fc.interpolate(points, grid, ["k"], "zero").collect()}
    assert got == {1: 2.0, 2: 3.0, 3: 3.0, 4: 0.0}
