"""Gradient forests: regression forests of many responses on shared predictors.

A model is one table of rows (for example one area and period, one row per
year) with predictor columns and response columns. For every (model,
response) a regression forest is grown; each split's position and impurity
decrease are kept, together with out-of-bag predictions and conditional
permutation importances. From those:

* out-of-bag R-squared per response (predictions merged across trees with a
  grouped mean, so trees can be grown anywhere);
* each response's R-squared shared among predictors in proportion to their
  permutation importance;
* split gains rescaled so that, per response and predictor, they add up to
  that predictor's share.

Training is distributed as (model, response, tree block) groups through
`applyInPandas`; every tree draws its random numbers from a generator seeded
by its own keys, so results do not depend on how rows are partitioned.
Everything after training is grouped aggregates and joins.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN_SCHEMA = ("model string, response string, tree int, kind string, predictor string, "
                "split double, gain double, depth int, row_id int, value double")


# ------------------------------------------------------------------ design

def long_design(design: DataFrame, model_cols: list[str], row_col: str, predictors: list[str],
                responses: list[str]) -> DataFrame:
    """One row per (model, row, response) with the predictor columns and y.

    Rows with a NULL predictor are left out of the model; NULL responses are
    left out of that response's forest.
    """
    model = F.concat_ws(":", *[F.col(c).cast("string") for c in model_cols])
    complete = design.dropna(subset=predictors)
    stack = F.explode(F.array(*[F.struct(F.lit(r).alias("response"), F.col(r).cast("double").alias("y"))
                                for r in responses]))
    return (complete.select(model.alias("model"), F.col(row_col).cast("int").alias("row_id"),
                            *[F.col(p).cast("double").alias(p) for p in predictors], stack.alias("_r"))
            .select("model", "row_id", *predictors, "_r.response", "_r.y")
            .filter(F.col("y").isNotNull()))


def observations(design: DataFrame, model_cols: list[str], row_col: str,
                 predictors: list[str]) -> DataFrame:
    """Long predictor table (model, row_id, predictor, x) of complete rows."""
    model = F.concat_ws(":", *[F.col(c).cast("string") for c in model_cols])
    stack = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("x"))
                                for p in predictors]))
    return (design.dropna(subset=predictors)
            .select(model.alias("model"), F.col(row_col).cast("int").alias("row_id"), stack.alias("_o"))
            .select("model", "row_id", "_o.predictor", "_o.x"))


def max_level(n: Column | int):
    """Depth cap of the conditioning partition: floor(log2(n * 0.368 / 2)); NULL below 1."""
    if isinstance(n, (int, float)):
        arg = n * 0.368 / 2
        return int(math.floor(math.log2(arg))) if arg >= 1 else None
    arg = n * F.lit(0.368) / F.lit(2.0)
    return F.when(arg >= 1, F.floor(F.log(2.0, arg)).cast("int"))



# ------------------------------------------------------------ tree growing

def _seed(*parts) -> int:
    return zlib.crc32("|".join(str(p) for p in parts).encode())


def _best_split(x: np.ndarray, y: np.ndarray):
    """Best threshold of one predictor by decrease in squared error; None if no split."""
    order = np.argsort(x, kind="mergesort")
    xs, ys = x[order], y[order]
    n = len(ys)
    cs, cs2 = np.cumsum(ys), np.cumsum(ys * ys)
    nl = np.arange(1, n)
    sl, sl2 = cs[:-1], cs2[:-1]
    sr, sr2 = cs[-1] - sl, cs2[-1] - sl2
    nr = n - nl
    sse = (sl2 - sl * sl / nl) + (sr2 - sr * sr / nr)
    ok = xs[1:] > xs[:-1]
    if not ok.any():
        return None
    sse = np.where(ok, sse, np.inf)
    i = int(np.argmin(sse))
    parent = cs2[-1] - cs[-1] * cs[-1] / n
    gain = parent - sse[i]
    if not gain > 0:
        return None
    return (xs[i] + xs[i + 1]) / 2.0, gain


def grow_tree(X: np.ndarray, y: np.ndarray, rng: np.random.Generator, mtry: int, nodesize: int):
    """Regression tree as arrays; nodes with at most `nodesize` rows are leaves."""
    feat, thr, left, right, val, depth, gain = [], [], [], [], [], [], []
    stack = [(np.arange(len(y)), 0, -1, False)]
    while stack:
        idx, d, parent, is_right = stack.pop()
        node = len(feat)
        feat.append(-1), thr.append(np.nan), left.append(-1), right.append(-1)
        val.append(float(np.mean(y[idx]))), depth.append(d), gain.append(0.0)
        if parent >= 0:
            (right if is_right else left)[parent] = node
        if len(idx) <= nodesize:
            continue
        best = None
        for f in rng.choice(X.shape[1], size=mtry, replace=False):
            s = _best_split(X[idx, f], y[idx])
            if s is not None and (best is None or s[1] > best[2]):
                best = (int(f), s[0], s[1])
        if best is None:
            continue
        f, t, g = best
        feat[node], thr[node], gain[node] = f, t, g
        go_left = X[idx, f] <= t
        stack.append((idx[~go_left], d + 1, node, True))
        stack.append((idx[go_left], d + 1, node, False))
    return (np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(val),
            np.array(depth), np.array(gain))


def predict_tree(tree, X: np.ndarray) -> np.ndarray:
    feat, thr, left, right, val = tree[:5]
    node = np.zeros(len(X), dtype=int)
    active = feat[node] >= 0
    while active.any():
        f = feat[node[active]]
        go_left = X[active, f] <= thr[node[active]]
        node[active] = np.where(go_left, left[node[active]], right[node[active]])
        active = feat[node] >= 0
    return val[node]


def _cells(tree, X: np.ndarray, cond: list[int], level: int | None) -> np.ndarray:
    """Cell id of each row in the grid formed by the tree's splits on `cond` above `level`."""
    feat, thr, depth = tree[0], tree[1], tree[5]
    if not cond or level is None or level < 1:
        return np.zeros(len(X), dtype=np.int64)
    pick = np.isin(feat, cond) & (depth < level)
    code = np.zeros(len(X), dtype=np.int64)
    for f, t in zip(feat[pick], thr[pick]):
        code = code * 2 + (X[:, f] > t)
    return code


def train_block(pdf: pd.DataFrame, predictors: list[str], trees_per_block: int, seed: int,
                nodesize: int = 5, corr_threshold: float = 0.5) -> pd.DataFrame:
    """Grow one block of trees for one (model, response); emit splits, OOB predictions, importances."""
    pdf = pdf.sort_values("row_id", kind="mergesort")
    model, response, block = pdf["model"].iloc[0], pdf["response"].iloc[0], int(pdf["block"].iloc[0])
    X = pdf[predictors].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    rows = pdf["row_id"].to_numpy()
    n, p = X.shape
    mtry = max(p // 3, 1)
    level = max_level(n)
    if n > 2:
        with np.errstate(invalid="ignore", divide="ignore"):
            corr = np.nan_to_num(np.corrcoef(X, rowvar=False).reshape(p, p))
    else:
        corr = np.eye(p)
    cond = [[z for z in range(p) if z != j and abs(corr[j, z]) > corr_threshold] for j in range(p)]
    out = []
    for k in range(trees_per_block):
        t = block * trees_per_block + k
        rng = np.random.default_rng(_seed(seed, model, response, t))
        boot = rng.integers(0, n, n)
        tree = grow_tree(X[boot], y[boot], rng, mtry, nodesize)
        feat, thr, depth, gain = tree[0], tree[1], tree[5], tree[6]
        for i in np.flatnonzero(feat >= 0):
            out.append((t, "split", predictors[feat[i]], float(thr[i]), float(gain[i]), int(depth[i]),
                        None, None))
        oob = np.ones(n, dtype=bool)
        oob[boot] = False
        if not oob.any():
            continue
        Xo, yo = X[oob], y[oob]
        pred = predict_tree(tree, Xo)
        for r, v in zip(rows[oob], pred):
            out.append((t, "oob", None, None, None, None, int(r), float(v)))
        if oob.sum() < 2:
            continue
        base = float(np.mean((yo - pred) ** 2))
        for j in range(p):
            cells = _cells(tree, Xo, cond[j], level)
            Xp = Xo.copy()
            for c in np.unique(cells):
                members = np.flatnonzero(cells == c)
                Xp[members, j] = Xo[rng.permutation(members), j]
            delta = float(np.mean((yo - predict_tree(tree, Xp)) ** 2)) - base
            out.append((t, "perm", predictors[j], None, None, None, None, delta))
    cols = ["tree", "kind", "predictor", "split", "gain", "depth", "row_id", "value"]
    res = pd.DataFrame(out, columns=cols)
    res.insert(0, "response", response)
    res.insert(0, "model", model)
    return res.astype({"tree": "int32", "depth": "Int32", "row_id": "Int32"})


def train(long: DataFrame, predictors: list[str], n_trees: int = 1500, trees_per_block: int = 100,
          seed: int = 627, nodesize: int = 5, corr_threshold: float = 0.5) -> DataFrame:
    """Grow `n_trees` per (model, response) in blocks; returns the raw training rows."""
    blocks = max(1, math.ceil(n_trees / trees_per_block))
    per = math.ceil(n_trees / blocks)
    work = long.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    preds = list(predictors)
    # An explicit partition count keeps adaptive execution from merging the
    # (tiny in bytes, heavy in CPU) training groups into a few tasks.
    parts = max(long.sparkSession.sparkContext.defaultParallelism * 4, blocks)
    return (work.repartition(parts, "model", "response", "block")
            .groupBy("model", "response", "block")
            .applyInPandas(lambda pdf: train_block(pdf, preds, per, seed, nodesize, corr_threshold),
                           schema=TRAIN_SCHEMA))


# ------------------------------------------------------------ forest tables

def fit(raw: DataFrame, long: DataFrame) -> DataFrame:
    """Out-of-bag R-squared per (model, response): 1 - MSE(OOB mean prediction) / var(y)."""
    oob = (raw.filter(F.col("kind") == "oob").groupBy("model", "response", "row_id")
           .agg(F.avg("value").alias("pred")))
    ys = long.select("model", "response", "row_id", "y")
    var = ys.groupBy("model", "response").agg(F.var_pop("y").alias("_var"), F.count(F.lit(1)).alias("n"))
    mse = (oob.join(ys, ["model", "response", "row_id"])
           .groupBy("model", "response").agg(F.avg((F.col("y") - F.col("pred")) ** 2).alias("mse")))
    r2 = F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var"))
    return var.join(mse, ["model", "response"], "left").select("model", "response", "n", "mse",
                                                               r2.alias("r2"))


def importance(raw: DataFrame, fits: DataFrame) -> DataFrame:
    """Each positive R-squared shared among predictors by conditional permutation importance."""
    imp = (raw.filter(F.col("kind") == "perm").groupBy("model", "response", "predictor")
           .agg(F.avg("value").alias("perm_importance")))
    pos = fits.filter(F.col("r2") > 0).select("model", "response", "r2")
    clip = F.greatest(F.col("perm_importance"), F.lit(0.0))
    total = F.sum(clip).over(Window.partitionBy("model", "response"))
    share = F.when(total > 0, clip / total * F.col("r2")).otherwise(F.lit(0.0))
    return (imp.join(pos, ["model", "response"])
            .select("model", "response", "predictor", "r2", "perm_importance", share.alias("r2_share")))


def splits(raw: DataFrame, imp: DataFrame) -> DataFrame:
    """Every split of responses with R-squared > 0, with gains rescaled to the predictor's share."""
    s = raw.filter(F.col("kind") == "split").select("model", "response", "tree", "predictor", "split", "gain")
    by = Window.partitionBy("model", "response", "predictor")
    total = F.sum("gain").over(by)
    return (s.join(imp.select("model", "response", "predictor", "r2_share"),
                   ["model", "response", "predictor"])
            .select("model", "response", "tree", "predictor", "split", "gain",
                    F.when(total > 0, F.col("gain") / total * F.col("r2_share")).otherwise(0.0)
                    .alias("gain_norm")))


def responses_per_model(fits: DataFrame) -> DataFrame:
    """Number of responses with R-squared > 0 per model."""
    return fits.filter(F.col("r2") > 0).groupBy("model").agg(F.count(F.lit(1)).alias("n_responses"))


def predictor_importance(imp: DataFrame, fits: DataFrame) -> DataFrame:
    """Weighted (sum of shares / responses), raw (sum of share / R-squared / responses) and per-response R-squared."""
    n = responses_per_model(fits)
    w = (imp.groupBy("model", "predictor")
         .agg(F.sum("r2_share").alias("_w"), F.sum(F.col("r2_share") / F.col("r2")).alias("_r"))
         .join(n, "model"))
    weighted = w.select("model", F.lit("weighted").alias("kind"), F.col("predictor").alias("name"),
                        (F.col("_w") / F.col("n_responses")).alias("importance"))
    raw = w.select("model", F.lit("raw").alias("kind"), F.col("predictor").alias("name"),
                   (F.col("_r") / F.col("n_responses")).alias("importance"))
    species = fits.filter(F.col("r2") > 0).select("model", F.lit("response").alias("kind"),
                                                  F.col("response").alias("name"),
                                                  F.col("r2").alias("importance"))
    return weighted.unionByName(raw).unionByName(species)


def weighted_importance(imp: DataFrame, fits: DataFrame) -> DataFrame:
    """(model, predictor, importance): the weighted importance only."""
    return (predictor_importance(imp, fits).filter(F.col("kind") == "weighted")
            .select("model", F.col("name").alias("predictor"), "importance"))
