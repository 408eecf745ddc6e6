"""Forests grown in tasks and by MLlib find the same planted threshold."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import tall_forests as tf
from shelfwatch.plans import forest_jobs as fj


@pytest.mark.parametrize("rows_per_task", [200_000, 0])
def test_planted_threshold(spark, rows_per_task):
    draw = np.random.default_rng(4)
    x = draw.uniform(0, 1, (1500, 3))
    rows = [(k, row.tolist(), float((row[0] > 0.6) * k + 0.1 * row[1])) for k in (1, 2) for row in x]
    table = spark.createDataFrame(rows, "species int, x array<double>, y double")
    trees = tf.train_forests(table, "species", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/f", rows_per_task=rows_per_task)
    splits = tf.split_table(trees, "species", ["a", "b", "c"])
    best = splits.groupBy("species", "tree").agg(F.max_by("split", "gain").alias("at"), F.max_by("predictor", "gain").alias("p")).collect()
    assert len(best) == 24 and all(r.p == "a" and abs(r.at - 0.6) < 0.02 for r in best)
    shares = {(r.species, r.predictor): r.share for r in tf.explained_shares(splits, "species", ["a", "b", "c"]).collect()}
    assert shares[1, "a"] > 0.95 and sum(v for (k, _), v in shares.items() if k == 1) == pytest.approx(1)
    found = tf.predict(trees, table, "species").collect()
    assert len(found) == len(rows) and np.mean([(r.y - r.predicted) ** 2 for r in found]) < 0.002


def test_rows_of_a_tall_model_are_read_by_many_tasks(spark):
    rows = spark.range(4000).selectExpr("cast(id % 2 as int) as species", "array(double(id), double(id % 7)) as x", "double(id > 900) as y")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/f"
    trees = tf.train_forests(rows, "species", folder, trees=2, rows_per_task=500)
    files = spark.read.parquet(f"{folder}/rows").groupBy("species", F.input_file_name()).count().collect()
    assert len(files) == 8 and all(r["count"] <= 500 for r in files)
    assert sorted((r.species, r.tree) for r in trees.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_fish_weights_in_tows_never_seen(spark, small_dir):
    rows = fj.fish_weight_forest(spark, small_dir).toPandas()
    training = spark.read.parquet(f"{small_dir}/specimens.parquet").filter("length_cm > 0 and weight_g > 0 and set_no % 5 <> 0") \
        .groupBy("species").agg(F.avg(F.log("weight_g")).alias("m")).toPandas().set_index("species").m
    assert len(rows) > 100 and (rows.set_no % 5 == 0).all()
    error = ((rows.ln_weight - rows.predicted) ** 2).sum()
    assert error <= 0.1 * ((rows.ln_weight - rows.species.map(training)) ** 2).sum()


def test_length_explains_most_of_the_weight(spark, small_dir):
    rows = fj.fish_weight_drivers(spark, small_dir).collect()
    assert {r.predictor for r in rows} == set(fj.FISH_PREDICTORS) and len(rows) % 4 == 0
    for r in rows:
        assert 0 <= r.r2_share <= r.r2 <= 1 and (r.predictor != "length_cm" or r.r2_share > 0.5 * r.r2)
