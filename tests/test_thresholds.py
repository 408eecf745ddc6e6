"""Threshold curves per division and period."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwatch.plans import forest_jobs as fj


def test_lags_are_of_calendar_years(spark):
    rows = [("4X", 2000, 1.0), ("4X", 2001, 2.0), ("4X", 2003, 4.0), ("4W", 2002, 9.0)]
    found = fj.with_lags(spark.createDataFrame(rows, "area string, year int, t double"), "t", 2).collect()
    assert {(r.area, r.year): (r.t_lag1, r.t_lag2) for r in found} == {
        ("4X", 2000): (None, None), ("4X", 2001): (1.0, None), ("4X", 2003): (None, 2.0), ("4W", 2002): (None, None)}


def test_curves_find_a_step(spark):
    draw = np.random.default_rng(11)
    rows = [("4X", 1900 + i, x, float(draw.normal()), 5.0 * float(x > 0.3) + 0.05 * float(draw.normal()))
            for i, x in enumerate(draw.uniform(-1, 1, 80).tolist())]
    design = spark.createDataFrame(rows, "area string, year int, cause double, noise double, h double")
    curves = fj.threshold_curves(fj.Forest(design, ["cause", "noise"], ["h"], 100)).toPandas()
    cause = curves[curves.predictor == "cause"].sort_values("idx")
    assert cause[cause.is_threshold].x.item() == pytest.approx(0.3, abs=0.15)
    assert (np.diff(cause.cumulative_importance) >= -1e-12).all()
    assert cause.cumulative_importance.iloc[-1] == pytest.approx(cause.importance.iloc[0])
    assert cause.importance.iloc[0] > 5 * curves[curves.predictor == "noise"].importance.max()


def test_each_period_has_its_predictors(spark, small_dir):
    years = [(a, y, float(y % 7)) for a in ("4VN", "4VS", "4W", "4X") for y in range(1970, 2023)]
    outside = spark.createDataFrame(years, "area string, year int, ice double")
    found = fj.gradient_forest_thresholds(spark, small_dir, n_trees=30, pressures=outside).toPandas()
    by_period = found.groupby("period").predictor.agg(set)
    # Predictors that no tree splits on don't appear.
    assert "ice" in by_period["all"] <= {"bottom_temp", "bottom_temp_lag1", "bottom_temp_lag2", "ice"}
    assert "landings_all" in by_period["recent"]
    assert not found.duplicated(["area", "period", "predictor", "idx"]).any()
    assert (found.groupby(["area", "period", "predictor"]).is_threshold.sum() <= 1).all()
