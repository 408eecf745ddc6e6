"""Shares of a forest's accuracy: values are dealt exactly once, and shares agree with those found model by model."""

from __future__ import annotations

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import permutation
from shelfwatch.operators import tall_forests as tf
from shelfwatch.operators.forest import predict_tree
from shelfwatch.operators.permutation import exchanged, permutation_shares

NAMES = ["a", "b", "c"]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/f"


def test_values_stay_in_their_group_and_are_dealt_once(spark):
    rows = [(k, i, float(i % 50)) for k, n in ((1, 900), (2, 1), (3, 2)) for i in range(n)]
    table = spark.createDataFrame(rows + rows[:200], "k int, i int, v double").repartition(5)
    found = exchanged(table, ["k"], "v", F.rand(5), _folder()).collect()
    assert Counter((r.k, r.v) for r in found) == Counter((r.k, r.other) for r in found)
    assert len(found) == len(rows) + 200
    # One in fifty rows of a group of 1100 happens to meet its own value again.
    assert sum(r.k == 1 and r.v != r.other for r in found) > 1000 and [r.other for r in found if r.k == 2] == [0.0]


def test_large_groups_exchange_in_parts(spark, monkeypatch):
    monkeypatch.setattr(permutation, "_HANDFUL", 100)
    table = spark.range(3000).selectExpr("int(1) as k", "id", "double(id) as v")
    found = exchanged(table, ["k"], "v", F.xxhash64("id"), _folder()).collect()
    assert sorted(r.v for r in found) == sorted(r.other for r in found) == [float(i) for i in range(3000)]
    assert all(r.v != r.other for r in found)


def _data(seed: int, n: int = 700) -> list:
    draw = np.random.default_rng(seed)
    a, b = draw.uniform(0, 1, n), draw.uniform(0, 1, n)
    c = a + draw.normal(0, 0.1, n)  # follows a, but has no effect of its own
    return [(1, [float(p), float(q), float(r)], float(2 * (p > 0.5) + q)) for p, q, r in zip(a, b, c)]


def _by_hand(trees: list, rows: list) -> dict:
    """Shares by shuffling each predictor in memory, within quarters of those that follow it."""
    x, y, draw = np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), np.random.default_rng(0)
    error = lambda at: np.mean((y - np.mean([predict_tree([np.asarray(part) for part in t], at) for t in trees], axis=0)) ** 2)
    quarter = np.array([np.searchsorted(np.quantile(column, [0.25, 0.5, 0.75]), column) for column in x.T]).T
    rises = []
    for j, like in enumerate([2, None, 0]):
        found = []
        for _ in range(20):
            other = x.copy()
            for cell in range(4) if like is not None else [None]:
                members = np.flatnonzero(quarter[:, like] == cell) if like is not None else np.arange(len(x))
                other[members, j] = x[draw.permutation(members), j]
            found.append(error(other) - error(x))
        rises.append(max(np.mean(found), 0))
    return dict(zip(NAMES, np.array(rises) / sum(rises) * (1 - error(x) / np.var(y))))


def test_shares_equal_those_shuffled_in_memory(spark):
    schema = "model int, x array<double>, y double"
    train, unseen = _data(1), _data(2, 3000)
    trees = tf.train_forests(spark.createDataFrame(train, schema), "model", _folder(), trees=12)
    table = spark.createDataFrame(unseen, schema)
    rows = permutation_shares(trees, table.repartition(7), "model", NAMES, _folder()).collect()
    shares = {r.predictor: r.r2_share for r in rows}
    assert sum(shares.values()) == pytest.approx(rows[0].r2) and rows[0].r2 > 0.9 and rows[0].n == 3000
    expected = _by_hand(trees.select("feature", "threshold", "left", "right", "value").collect(), unseen)
    assert shares == pytest.approx(expected, abs=0.03)
    assert shares["a"] > shares["b"] > 0.05 > shares["c"]
    again = permutation_shares(trees, table.repartition(2), "model", NAMES, _folder()).collect()
    assert {r.predictor: r.r2_share for r in again} == pytest.approx(shares)


def test_repeated_values_are_exchanged_too(spark):
    rows = [(i, k, [*x[:2], 1.0], y) for i, (k, x, y) in enumerate(_data(2, 40) * 30)]
    table = spark.createDataFrame(rows, "id int, model int, x array<double>, y double")
    trees = tf.train_forests(spark.createDataFrame(_data(1), "model int, x array<double>, y double"), "model", _folder(), trees=6)
    shares = {r.predictor: r for r in permutation_shares(trees, table, "model", NAMES, _folder()).collect()}
    assert shares["b"].rise > 0.05 and shares["c"].rise == pytest.approx(0)  # c never changes here


def test_models_that_explain_nothing_are_left_out(spark):
    schema = "model int, x array<double>, y double"
    flat = [(2, x, 1.0) for _, x, _ in _data(3, 60)]
    table = spark.createDataFrame(flat, schema)
    trees = tf.train_forests(table, "model", _folder(), trees=3)
    assert permutation_shares(trees, table, "model", NAMES, _folder()).collect() == []
