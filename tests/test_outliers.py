"""Weight outliers: a planted typing error is found, exact weights and fish on a limit aren't listed."""

from __future__ import annotations

import numpy as np

from shelfwatch.operators.outliers import weight_outliers, weight_residuals

FISH = "mission string, set_no long, species int, fish_no long, length_cm int, weight_g double"


def _found(spark, weights, factor=1.0) -> dict:
    rows = [("A", 1, 10, i, 10 + i % 40, factor * w * 0.01 * (10 + i % 40) ** 3) for i, w in enumerate(weights)]
    rows += [rows[0], ("A", 1, 10, 900, 0, 5.0), ("A", 1, 10, 901, 20, None), ("A", 1, 11, 902, 20, 5.0), ("B", 1, 10, 903, 20, 5.0)]
    tows = spark.createDataFrame([("A", 1, 2001)], "mission string, set_no long, year int")
    fits = spark.createDataFrame([(10, 2001, float(np.log(0.01 * factor)), 3.0), (11, 2001, None, None)],
                                 "species int, year int, a double, b double")
    residuals = weight_residuals(spark.createDataFrame(rows, FISH), tows, fits).checkpoint()
    assert residuals.count() == len(weights)
    return {r.fish_no: (r.side, round(r.residual, 9)) for r in weight_outliers(residuals).collect()}


def test_exact_weights_have_no_outliers_but_the_planted_ones(spark):
    assert _found(spark, [1.0] * 200) == {}
    planted = [1.0] * 200 + [10.0, 0.1]
    assert {k: side for k, (side, _) in _found(spark, planted).items()} == {200: "heavy", 201: "light"}


def test_limits_match_numpy_whatever_the_unit(spark):
    residuals = np.random.default_rng(3).standard_t(2, 500)
    low, high = np.quantile(residuals, [0.25, 0.75])
    expected = {i: "light" if r < low else "heavy" for i, r in enumerate(residuals)
                if r < low - 1.5 * (high - low) or r > high + 1.5 * (high - low)}
    found = _found(spark, np.exp(residuals).tolist())
    assert {k: side for k, (side, _) in found.items()} == expected and len(expected) > 10
    assert _found(spark, np.exp(residuals).tolist(), factor=1000.0) == found


def test_fish_on_a_limit_is_no_outlier(spark):
    # Quartiles -1 and 1, so the limits are -4 and 4.
    residuals = [-4.0, -1.0, -1.0, 0.0, 1.0, 1.0, 4.0]
    assert _found(spark, np.exp(residuals).tolist()) == {}
