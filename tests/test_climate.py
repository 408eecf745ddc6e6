"""Climate anomalies: season shifts, gaps, readings without an area, series that never change."""

from __future__ import annotations

import pytest

from shelfwatch.operators.climate import climate_anomalies

SCHEMA = "reading_id long, series string, area string, year int, month int, value double"


def _table(spark, values: dict) -> list:
    rows = [(i, *key, value) for i, (key, value) in enumerate(values.items())]
    found = climate_anomalies(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    return sorted(found, key=lambda r: (r.series, str(r.area), r.year))


def test_a_shift_of_one_month_changes_nothing(spark):
    values = {("sst", "4X", year, month): float(month + year * 7 % 5) for year in range(1990, 2000) for month in (1, 7, 8)}
    values[" SST ", None, 2000, 1] = 3.0
    del values["sst", "4X", 1995, 1]
    shifted = {key: value + 100 * (key[3] == 7) for key, value in values.items()}
    plain, moved = _table(spark, values), _table(spark, shifted)
    # The year without an area lies in the base period and is its own normal.
    assert len(plain) == 11 and [r.anomaly for r in plain if r.area is None] == [0.0]
    for a, b in zip(plain, moved):
        assert a[:3] == b[:3] and a.anomaly == pytest.approx(b.anomaly) and a["class"] == b["class"]


def test_constant_series_has_no_class_and_gaps_no_running_mean(spark):
    rows = _table(spark, {("ice", None, year, month): 0.1 * 3 for year in (1991, 1992, 1993, 1994, 1995, 1997) for month in range(1, 12)})
    assert all(r.z is None and r["class"] is None for r in rows)
    assert [r.year for r in rows if r.running_mean is not None] == [1993]


def test_months_without_a_normal_are_left_out(spark):
    rows = _table(spark, {("nao", "4W", 1991, 1): 1.0, ("nao", "4W", 2021, 1): 4.0, ("nao", "4W", 2021, 2): 99.0,
                          ("nao", "4W", 2022, 2): 9.0, ("nao", "4W", 1992, 1): None})
    assert [(r.year, r.anomaly, r.rnk) for r in rows] == [(1991, 0.0, 2), (2021, 3.0, 1)]
