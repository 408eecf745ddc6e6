"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shelfwatch.llm.hard_negatives import hard_negatives, slots

SCHEMA = "vec_id long, embedding array<double>, label string, anchor_id string"


def _usable(row):
    vec_id, vector, label, *_ = row
    return vec_id is not None and label is not None and vector is not None and \
        all(x is not None and math.isfinite(x) for x in vector)


def _expected(rows, every, n_positives, n_negatives):
    rows = sorted({(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label, *_ in filter(_usable, rows)})
    score = lambda a, b: sum(x * y for x, y in zip(a[1], b[1]))
    found = []
    for anchor in rows:
        if anchor[0] % every:
            continue
        ranked = sorted((-score(anchor, r), r[0], r[2]) for r in rows if r[0] != anchor[0])
        positives = [r for r in ranked if r[2] == anchor[2]][:n_positives]
        for positive, positive_id, _ in positives:
            near = [r for r in ranked if r[2] != anchor[2] and -30 * positive <= -100 * r[0] <= -90 * positive]
            found += [(anchor[0], positive_id, k, r[1], -positive, -r[0]) for k, r in enumerate(near[:n_negatives], 1)]
    return sorted(found)


def _rows(n=400, dims=6, seed=1):
    draw = np.random.default_rng(seed)
    # Few different values, so that many scores are equal.
    return [(i, draw.integers(-2, 4, dims).astype(float).tolist(), "abc"[draw.integers(3)], "not used") for i in range(n)]


def test_equals_search_over_all_pairs(spark):
    rows = _rows()
    rows += [(1000, None, "a", None), (1001, [1.0, None, 1.0], "a", None), (1010, [float("nan")] * 6, "b", None),
             (1020, [float("inf")] * 6, "b", None), (1030, [1.0] * 6, None, None), (None, [1.0] * 6, "a", None),
             (1040, [0.0] * 6, "a", None), (1050, [-3.0] * 6, "c", None), (1060, [2.0] * 3, "b", None), (1070, [], "b", None)]
    rows += rows[:30]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = _expected(rows, 10, 5, 10)
    for block in (20_000, 7):
        found = hard_negatives(table, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 500


def test_one_label_holds_nearly_all_rows(spark):
    rows = [(i, v, "a" if i % 50 else "b", None) for i, v, *_ in _rows(300, seed=2)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, positives=3, negatives=2)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 20, 3, 2)


def test_slots_cover_the_windows_once():
    lower, upper = slots([(30, 90), (20, 60), (27, 81), (20, 60), (5, -5)], 5)
    assert list(zip(lower, upper))[:3] == [(82, 90), (61, 81), (20, 60)]
    assert all(low > high for low, high in list(zip(lower, upper))[3:])


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
