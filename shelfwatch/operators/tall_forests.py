"""Regression forests for many models at once, from a hundred rows to more than a task can hold.

Models whose rows fit into a task are grown in parallel, one task for each model and block of trees. Each
taller one is trained by MLlib over all tasks. Both give the same table: one row per tree, with its nodes as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.forest import _seed, grow_tree, predict_tree
from shelfwatch.sources.stages import materialize

# Predictor of each node (-1 for a leaf), where it splits, the nodes below, the mean there, and the squared error saved.
NODES = ("feature array<int>, threshold array<double>, `left` array<int>, `right` array<int>, value array<double>, "
         "gain array<double>")
_TREES_AT_ONCE, _LEAVES, _DEPTH, _FORESTS_AT_ONCE = 3, 256, 8, 8


def train_forests(rows: DataFrame, model: str, folder: str, trees: int = 12, rows_per_task: int = 200_000,
                  seed: int = 11) -> DataFrame:
    """Grow a forest for each value of `model` (an int) in `rows` (model, x, y), with x the array of predictors.

    Returns (model, tree, and the columns of NODES), saved in `folder`. A row goes left where its predictor is at most
    the threshold. Missing predictors must be filled in first; a value below all others lets a tree set them apart.
    """
    spark = rows.sparkSession
    # Files of a tall model hold what a task can take, so that its rows are read by many tasks.
    rows.select(model, "x", "y").hint("rebalance", model).write.partitionBy(model) \
        .option("maxRecordsPerFile", rows_per_task).parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    tall = [r[0] for r in rows.groupBy(model).count().where(F.col("count") > rows_per_task).collect()]
    first = F.explode(F.sequence(F.lit(0), F.lit(trees - 1), F.lit(_TREES_AT_ONCE)))

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        key, start = int(group[model].iloc[0]), int(group["first"].iloc[0])
        x, y = np.stack(group["x"].to_numpy()), group["y"].to_numpy(float)
        order = np.lexsort((y, *x.T))
        x, y, made = x[order], y[order], []
        for tree in range(start, min(start + _TREES_AT_ONCE, trees)):
            draw = np.random.default_rng(_seed(seed, key, tree))
            chosen = draw.integers(0, len(y), len(y))
            nodes = grow_tree(x[chosen], y[chosen], draw, max(1, x.shape[1] * 2 // 3), max(5, 2 * len(y) // _LEAVES))
            made.append((key, tree, *nodes[:5], nodes[6]))
        return pd.DataFrame(made, columns=[model, "tree", "feature", "threshold", "left", "right", "value", "gain"])

    parts = [rows.where(~F.col(model).isin(tall)).withColumn("first", first)
             .repartition(4 * spark.sparkContext.defaultParallelism, model, "first")
             .groupBy(model, "first").applyInPandas(grow, f"{model} int, tree int, {NODES}")]

    def fit(key: int) -> None:
        learner = RandomForestRegressor(featuresCol="vector", labelCol="y", numTrees=trees, maxDepth=_DEPTH, maxBins=128,
                                        featureSubsetStrategy="0.67", seed=seed)
        learner.fit(rows.where(F.col(model) == key).select(array_to_vector("x").alias("vector"), "y")) \
            .write().save(f"{folder}/mllib/{key}")

    # Each forest takes many short jobs: several are trained at a time, so that no task waits for another model's.
    with ThreadPoolExecutor(_FORESTS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(fit), tall))
    if tall:
        saved = spark.read.parquet(*[f"{folder}/mllib/{key}/data" for key in tall])
        key = F.regexp_extract(F.col("_metadata.file_path"), r"/mllib/(-?\d+)/data/", 1).cast("int")
        parts.append(_read_nodes(saved.withColumn(model, key), model))
    return materialize(spark, reduce(DataFrame.unionByName, parts), f"{folder}/trees")


def _read_nodes(saved: DataFrame, model: str) -> DataFrame:
    """Trees as MLlib saves them, one row per node, turned into one row per tree."""
    node = saved.select(model, F.col("treeID").alias("tree"), "nodeData.*")
    leaf = F.col("leftChild") < 0
    columns = {"feature": F.when(leaf, -1).otherwise(F.col("split.featureIndex")),
               "threshold": F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).otherwise(float("nan")),
               "left": F.col("leftChild"), "right": F.col("rightChild"), "value": F.col("prediction"),
               "gain": F.when(leaf, 0.0).otherwise(F.col("gain") * F.col("rawCount"))}
    nodes = node.groupBy(model, "tree").agg(F.sort_array(F.collect_list(F.struct("id", *[v.alias(k) for k, v in columns.items()]))).alias("n"))
    return nodes.select(model, "tree", *[F.col(f"n.{k}").alias(k) for k in columns])


def split_table(trees: DataFrame, model: str, predictors: list[str]) -> DataFrame:
    """(model, tree, predictor, split, gain) for every split of every tree."""
    names = F.array(*map(F.lit, predictors))
    return trees.select(model, "tree", F.explode(F.arrays_zip("feature", "threshold", "gain")).alias("s")).where("s.feature >= 0") \
        .select(model, "tree", F.get(names, F.col("s.feature")).alias("predictor"), F.col("s.threshold").alias("split"), "s.gain")


def explained_shares(splits: DataFrame, model: str, predictors: list[str]) -> DataFrame:
    """(model, predictor, share): the part of the squared error saved by a model's splits that falls to each predictor."""
    total = [F.sum(F.when(F.col("predictor") == p, F.col("gain")).otherwise(0.0)).alias(p) for p in predictors]
    wide = splits.groupBy(model).agg(F.sum("gain").alias("_all"), *total)
    return wide.select(model, F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), (F.col(p) / F.col("_all")).alias("share"))
                                                  for p in predictors])).alias("s")).select(model, "s.*")


def predict(trees: DataFrame, rows: DataFrame, model: str) -> DataFrame:
    """Add `predicted` to `rows` (model, x, ...): the mean over the trees of the row's model.

    All trees go to every task: their size depends on the number of models, with some hundred nodes a tree, not on
    the number of rows.
    """
    forests: dict[int, list] = {}
    for r in trees.select(model, "feature", "threshold", "left", "right", "value").collect():
        forests.setdefault(r[0], []).append([np.asarray(part) for part in r[1:]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.full(len(batch), np.nan)
            for key, places in batch.groupby(model).indices.items():
                x = np.stack(batch["x"].to_numpy()[places])
                found[places] = np.mean([predict_tree(tree, x) for tree in forests[key]], axis=0)
            yield batch.assign(predicted=found)

    return rows.mapInPandas(run, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", predicted double")
