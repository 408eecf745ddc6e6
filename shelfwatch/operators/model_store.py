"""Regression forests that are saved once and loaded by later jobs.

A store is a folder with two Parquet tables that are only ever added to: `trees` with one row per
tree, and `models` with one row per finished model. Models are found by a fingerprint of the rows and
settings they were trained with, so a model is trained again only when its rows change. A model's trees
are written before its row; a run that stops in between leaves trees that no model names yet, and the
next run, which draws the same random numbers, writes them once more.

`trained_once` keeps whole training results of gradient forests in the same way, each run in a folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.forest import TRAIN_SCHEMA, _seed, grow_tree, max_level, predict_tree
from shelfwatch.session import shared_dir
from shelfwatch.sources.upsert import _exists

NODES = "feature array<int>, threshold array<double>, `left` array<int>, `right` array<int>, value array<double>"
TREES = f"fingerprint string, tree int, {NODES}, oob_rows array<int>, oob_values array<double>"
MODELS = "fingerprint string, r2 double"
RUNS = "fingerprint string, run string"
_TREES_AT_ONCE = 100


def summarize_models(rows: DataFrame, keys: list[str], settings: str) -> DataFrame:
    """One row per model: its number of rows, first and last row_id, depth cap, and fingerprint.

    `rows` has (`keys`, row_id, x, y), with x the array of predictor values. Numbers are taken to nine
    significant digits, as the last bits of a sum depend on the order of adding up. `trainable` is
    false for models with too few rows for a depth cap or with a constant response.
    """
    digits = lambda c: F.format_string("%.8e", c)
    hashes = [F.sum(F.xxhash64(F.lit(salt), "row_id", digits(F.col("y")), F.transform("x", digits))
                    .cast("decimal(38,0)")).cast("string") for salt in (1, 2)]
    return (rows.groupBy(*keys)
            .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"),
                 (F.min(digits(F.col("y"))) != F.max(digits(F.col("y")))).alias("_varies"),
                 F.sha2(F.concat_ws("|", F.lit(settings), *keys, F.count("*"), *hashes), 256).alias("fingerprint"))
            .withColumn("max_level", max_level(F.col("n_rows")))
            .withColumn("trainable", F.col("max_level").isNotNull() & F.col("_varies")).drop("_varies"))


def _grow(n_trees: int, seed: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row_id", kind="mergesort")
        fingerprint, first = group["fingerprint"].iloc[0], int(group["first_tree"].iloc[0])
        x, y = np.stack(group["x"].to_numpy()), group["y"].to_numpy(float)
        ids, made = group["row_id"].to_numpy(), []
        for tree in range(first, min(first + _TREES_AT_ONCE, n_trees)):
            draw = np.random.default_rng(_seed(seed, fingerprint, tree))
            chosen = draw.integers(0, len(y), len(y))
            grown = grow_tree(x[chosen], y[chosen], draw, max(x.shape[1] // 3, 1), 5)
            left_out = np.setdiff1d(np.arange(len(y)), chosen)
            made.append((fingerprint, tree, *grown[:5], ids[left_out], predict_tree(grown, x[left_out])))
        return pd.DataFrame(made, columns=["fingerprint", "tree", "feature", "threshold", "left", "right", "value",
                                           "oob_rows", "oob_values"])
    return run


def grow_forests(rows: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """The trees of each model of `rows` (fingerprint, row_id, x, y), spread over tasks in blocks of trees."""
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1), F.lit(_TREES_AT_ONCE)))
    return (rows.select("fingerprint", "row_id", "x", "y", blocks.alias("first_tree"))
            .repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, "fingerprint", "first_tree")
            .groupBy("fingerprint", "first_tree").applyInPandas(_grow(n_trees, seed), TREES))


def out_of_bag_r2(trees: DataFrame, rows: DataFrame) -> DataFrame:
    """(fingerprint, r2): 1 less the mean squared error of out-of-bag predictions over the variance."""
    guess = (trees.select("fingerprint", F.explode(F.arrays_zip("oob_rows", "oob_values")).alias("o"))
             .groupBy("fingerprint", F.col("o.oob_rows").alias("row_id")).agg(F.avg("o.oob_values").alias("guess")))
    return (rows.join(guess, ["fingerprint", "row_id"], "left").groupBy("fingerprint")
            .agg((1 - F.avg((F.col("y") - F.col("guess")) ** 2) / F.var_pop("y")).alias("r2")))


def load_trees(spark, store: str) -> DataFrame:
    """The trees of all finished models in `store`, each once."""
    models = spark.read.schema(MODELS).parquet(f"{store}/models").select("fingerprint").distinct()
    return (spark.read.schema(TREES).parquet(f"{store}/trees").join(models, "fingerprint", "left_semi")
            .dropDuplicates(["fingerprint", "tree"]))


def train_changed(rows: DataFrame, keys: list[str], store: str, n_trees: int = 1500, seed: int = 627) -> DataFrame:
    """Save a forest for each model of `rows` that `store` doesn't hold yet, and describe all models.

    `rows` has (`keys`, row_id, x, y) without nulls; a model is a combination of `keys`, with at most
    some thousand rows. Returns the columns of `summarize_models` and r2, which is null for
    models that can't be trained; those aren't saved.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = rows.checkpoint()
    models = summarize_models(rows, keys, f"{n_trees} trees, seed {seed}").checkpoint()
    wanted = models.where("trainable")
    if _exists(spark, f"{store}/models"):
        wanted = wanted.join(spark.read.schema(MODELS).parquet(f"{store}/models"), "fingerprint", "left_anti")
    wanted = wanted.select(*keys, "fingerprint").checkpoint()
    if not wanted.isEmpty():
        training = rows.join(wanted, keys)
        grow_forests(training, n_trees, seed).write.mode("append").parquet(f"{store}/trees")
        trees = (spark.read.schema(TREES).parquet(f"{store}/trees").join(wanted, "fingerprint", "left_semi")
                 .dropDuplicates(["fingerprint", "tree"]))
        out_of_bag_r2(trees, training).write.mode("append").parquet(f"{store}/models")
    if not _exists(spark, f"{store}/models"):
        return models.withColumn("r2", F.lit(None).cast("double"))
    saved = spark.read.schema(MODELS).parquet(f"{store}/models").dropDuplicates(["fingerprint"])
    return models.join(saved, "fingerprint", "left")


def trained_once(rows: DataFrame, predictors: list[str], store: str, settings: str,
                 train: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of `train` for each (model, response) of `rows`, computed only where `store` doesn't hold it yet.

    `rows` has (model, response, row_id, y) and the predictors; `settings` names all else that a result depends on.
    A run's folder counts once its models are listed, so one that stopped in between is never read.
    """
    spark, keys = rows.sparkSession, ["model", "response"]
    wanted = summarize_models(rows.select(*keys, "row_id", "y", F.array(*predictors).alias("x")), keys,
                              "|".join([settings, *predictors])).select(*keys, "fingerprint").checkpoint()
    new = wanted
    if _exists(spark, f"{store}/runs"):
        new = wanted.join(spark.read.schema(RUNS).parquet(f"{store}/runs"), "fingerprint", "left_anti").checkpoint()
    if not new.isEmpty():
        run = uuid.uuid4().hex
        train(rows.join(F.broadcast(new.select(*keys)), keys, "left_semi")).write.parquet(f"{store}/rows/run={run}")
        new.select("fingerprint", F.lit(run).alias("run")).write.mode("append").parquet(f"{store}/runs")
    elif wanted.isEmpty():
        return spark.createDataFrame([], TRAIN_SCHEMA)
    runs = (spark.read.schema(RUNS).parquet(f"{store}/runs").join(wanted, "fingerprint")
            .groupBy(*keys).agg(F.min("run").alias("run")).checkpoint())
    # At most one run for each model: named in the filter, other runs' folders aren't opened.
    named = [r.run for r in runs.select("run").distinct().collect()]
    saved = spark.read.schema(f"{TRAIN_SCHEMA}, run string").parquet(f"{store}/rows").where(F.col("run").isin(named))
    return saved.join(F.broadcast(runs), [*keys, "run"], "left_semi").drop("run")


def predict(trees: DataFrame, rows: DataFrame) -> DataFrame:
    """(fingerprint, row_id, prediction) for `rows` (fingerprint, row_id, x): the mean over the model's trees."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [predict_tree([np.asarray(part) for part in row[:5]], np.asarray(row[5])[None, :])[0]
                      for row in zip(*[batch[c] for c in ("feature", "threshold", "left", "right", "value", "x")],
                                     strict=True)]
            yield pd.DataFrame({"fingerprint": batch["fingerprint"], "row_id": batch["row_id"], "value": values})

    return (trees.drop("oob_rows", "oob_values").join(rows.select("fingerprint", "row_id", "x"), "fingerprint")
            .mapInPandas(run, "fingerprint string, row_id int, value double")
            .groupBy("fingerprint", "row_id").agg(F.avg("value").alias("prediction")))
