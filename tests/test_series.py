"""Series operators on rows built here, against plain pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfwatch.operators import series as se


def test_status_report_matches_pandas(spark):
    rng = np.random.default_rng(2)
    rows = [("4X", "b", y, float(v)) for y, v in zip(range(1985, 2023), rng.normal(10, 2, 38))]
    rows += [("4W", "b", 1990, 1.0), ("4W", "b", 1991, 1.0), ("4W", "b", 1992, None)]  # constant, NULL
    df = spark.createDataFrame(rows, "area string, indicator string, year int, value double")
    got = se.status_report(df).toPandas().set_index(["area", "year"])
    pdf = pd.DataFrame(rows, columns=["area", "indicator", "year", "value"]).dropna()
    for area, g in pdf.groupby("area"):
        base = g[(g.year >= 1991) & (g.year <= 2020)]["value"]
        slope = np.polyfit(g.year, g.value, 1)[0] if len(g) > 1 else np.nan
        recent = set(sorted(g.year)[-5:])
        for _, r in g.iterrows():
            m = got.loc[(area, r.year)]
            assert m["mean"] == pytest.approx(g.value.mean())
            assert m["recent"] == (r.year in recent)
            assert m["anomaly"] == pytest.approx(r.value - base.mean())
            assert m["trend"] == pytest.approx(slope * 10, abs=1e-9)
            if len(base) > 1 and base.std() > 0:
                assert m["z"] == pytest.approx((r.value - base.mean()) / base.std())
            else:
                assert m["z"] is None or np.isnan(m["z"])
    assert len(got.loc["4W"]) == 2


def test_observed_vessel_percent_fills_fixed_gear_only(spark):
    # Made-up coverage counts for two fleets.
    rows = [("fixed", 2001, 2.0, 10.0), ("fixed", 2002, None, 5.0), ("fixed", 2003, 1.0, 0.0),
            ("mobile", 2001, 3.0, 4.0), ("mobile", 2002, None, 4.0)]
    df = spark.createDataFrame(rows, "fleet string, year int, observed double, total double")
    got = {(r.fleet, r.year): r.percent for r in se.observed_vessel_percent(df).collect()}
    assert got == {("fixed", 2001): 20.0, ("fixed", 2002): 0.0, ("fixed", 2003): 0.0,
                   ("mobile", 2001): 75.0, ("mobile", 2002): None}


def _t_p_numeric(t, df):
    # Two-sided p by integrating Student's t density numerically (independent of the library's method).
    from math import gamma, pi, sqrt
    xs = np.linspace(abs(t), abs(t) + 400, 400001)
    c = gamma((df + 1) / 2) / (sqrt(df * pi) * gamma(df / 2))
    dens = c * (1 + xs * xs / df) ** (-(df + 1) / 2)
    return float(2 * np.trapezoid(dens, xs))


def test_series_correlations_against_numeric_p(spark):
    rng = np.random.default_rng(4)
    years = list(range(1990, 2010))
    a = rng.normal(size=20)
    rows = [("4X", "g1", y, float(v)) for y, v in zip(years, a)]
    rows += [("4X", "g2", y, float(v + rng.normal(scale=0.8))) for y, v in zip(years, a)]
    rows += [("4X", "g3", y, 5.0) for y in years]                      # constant series
    rows += [("4W", "g1", 2000, 1.0), ("4W", "g2", 2000, 2.0)]          # n < 3
    df = spark.createDataFrame(rows, "area string, grp string, year int, biomass double")
    got = {(r.area, r.g1, r.g2): r for r in se.series_correlations(df).collect()}
    r12 = got[("4X", "g1", "g2")]
    x, y = a, np.array([v for (ar, g, _, v) in rows if g == "g2" and ar == "4X"])
    r = abs(np.corrcoef(x, y)[0, 1])
    assert r12.r == pytest.approx(r) and r12.n == 20
    t = r * np.sqrt(18) / np.sqrt(1 - r * r)
    assert r12.p == pytest.approx(_t_p_numeric(t, 18), rel=1e-4, abs=1e-12)
    assert got[("4X", "g1", "g3")].r is None and got[("4X", "g1", "g3")].stars == ""
    assert got[("4W", "g1", "g2")].p is None and got[("4W", "g1", "g2")].stars == ""


def test_regime_shift_found_at_planted_step(spark):
    rng = np.random.default_rng(8)
    vals = np.r_[rng.normal(0, 0.3, 20), rng.normal(5, 0.3, 20)]
    rows = [("4X", 1980 + i, float(v)) for i, v in enumerate(vals)]
    rows += [("4W", 1980 + i, 1.0) for i in range(30)]                  # flat series: no shift
    df = spark.createDataFrame(rows, "area string, year int, total double")
    got = se.regime_shifts(df, cutoff=10, p=0.05).collect()
    fwd = [r for r in got if r.area == "4X" and r["pass"] == "forward"]
    assert [(r.year, r.direction) for r in fwd] == [(2000, "up")]
    back = [r for r in got if r.area == "4X" and r["pass"] == "backward"]
    assert [(r.year, r.direction) for r in back] == [(2000, "up")]
    assert all(r.mean_before < 1 and r.mean_after > 4 for r in fwd + back)
    assert not [r for r in got if r.area == "4W"]


def test_regime_shift_in_a_short_series(spark):
    rows = [("4X", 2000 + i, float(i % 2) / 10 + 9 * (i > 8)) for i in range(18)]
    df = spark.createDataFrame(rows, "area string, year int, total double")
    got = se.regime_shifts(df, cutoff=6, p=0.05).collect()
    assert {(r["pass"], r.year, r.direction) for r in got} == {("forward", 2009, "up"), ("backward", 2009, "up")}
    assert se.regime_shifts(df.where("year < 2015"), cutoff=10, p=0.05).count() > 0
