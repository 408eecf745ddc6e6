"""Saved forests: reading back, training only what changed, and models that can't be trained."""

from __future__ import annotations

import glob
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import forest as fr
from shelfwatch.operators import model_store as ms
from shelfwatch.operators.forest import predict_tree
from shelfwatch.plans import forest_jobs as fj

ROWS = "area string, response string, row_id int, x array<double>, y double"
KEYS = ["area", "response"]


def _rows(step: float = 5.0):
    draw = np.random.default_rng(3)
    rows = []
    for year in range(1980, 2020):
        x = draw.normal(size=3).tolist()
        rows.append(("4X", "h", year, x, step * (x[0] > 0) + 0.1 * x[1]))
        rows.append(("4W", "h", year, x[:2], x[1]))
        rows.append(("4V", "constant", year, x, 1.0))
    return rows + [("4V", "short", year, [1.0, float(year)], float(year)) for year in range(5)]


def test_only_changed_models_are_trained(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    df = spark.createDataFrame(_rows(), ROWS)
    first = {(r.area, r.response): r for r in ms.train_changed(df, KEYS, store, 60).collect()}
    assert first["4X", "h"].r2 > 0.7 and first["4X", "h"].n_rows == 40 and first["4X", "h"].max_level == 2
    assert first["4V", "constant"].r2 is None and first["4V", "constant"].max_level == 2
    assert first["4V", "short"].r2 is None and first["4V", "short"].max_level is None
    assert ms.load_trees(spark, store).count() == 120
    files = set(glob.glob(f"{store}/*/*.parquet"))

    again = ms.train_changed(df.repartition(5, "y"), KEYS, store, 60).collect()
    assert {(r.area, r.response): r for r in again} == first
    assert set(glob.glob(f"{store}/*/*.parquet")) == files

    changed = {(r.area, r.response): r for r in
               ms.train_changed(spark.createDataFrame(_rows(step=4.0), ROWS), KEYS, store, 60).collect()}
    assert changed["4W", "h"] == first["4W", "h"] and changed["4X", "h"].fingerprint != first["4X", "h"].fingerprint
    assert ms.load_trees(spark, store).count() == 180


def test_loaded_models_predict_as_when_saved(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    df = spark.createDataFrame([r for r in _rows() if r[0] == "4X"], ROWS)
    model = ms.train_changed(df, KEYS, store, 30).first()
    rows = df.withColumn("fingerprint", F.lit(model.fingerprint))
    grown = ms.grow_forests(rows, 30, 627).collect()
    x = np.array([r.x for r in df.orderBy("row_id").collect()])
    expected = np.mean([predict_tree([np.array(part) for part in t[2:7]], x) for t in grown], axis=0)
    got = ms.predict(ms.load_trees(spark, store), rows).orderBy("row_id").toPandas().prediction
    assert got.to_numpy() == pytest.approx(expected)


def test_gradient_forests_are_trained_only_where_rows_changed(spark, monkeypatch):
    store, asked = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store", []
    train = fr.train
    monkeypatch.setattr(fr, "train", lambda rows, *a, **k: asked.append(
        {tuple(r) for r in rows.select("model", "response").distinct().collect()}) or train(rows, *a, **k))
    draw = np.random.default_rng(8)
    rows = [(area, year, *draw.normal(size=4).tolist()) for area in ("4W", "4X") for year in range(1980, 2010)]

    def forest(rows):
        design = spark.createDataFrame(rows, "area string, year int, a double, b double, h double, r double")
        f = fj.Forest(design, ["a", "b"], ["h", "r"], 40, store=store)
        return f, sorted(map(str, f.raw.collect()))

    first, saved = forest(rows)
    assert saved == sorted(map(str, train(first.long, ["a", "b"], n_trees=40).collect()))
    assert forest(rows[::-1])[1] == saved and asked == [{(m, r) for m in ("4W", "4X") for r in ("h", "r")}]
    changed, found = forest([*rows[:-1], (*rows[-1][:-1], 9.0)])
    assert asked[1:] == [{("4X", "r")}]
    assert found == sorted(map(str, train(changed.long, ["a", "b"], n_trees=40).collect()))
    assert forest([])[1] == []


def test_no_rows_give_no_models(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    assert ms.train_changed(spark.createDataFrame([], ROWS), KEYS, store, 10).count() == 0


def test_threshold_models_cover_their_training_rows(spark, small_dir):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    found = fj.threshold_model_store(spark, small_dir, store, n_trees=20).toPandas()
    design = fj.climate_threshold_design(spark, small_dir).where("complete").toPandas()
    expected = {(p, a, r): len(g) for (p, a), whole in design.groupby(["period", "area"])
                for r in fj.RESPONSES if len(g := whole[whole[r].notna()])}
    assert {(r.period, r.area, r.response): r.n_years for r in found.itertuples()} == expected
    assert (found.r2.dropna() <= 1).all()
