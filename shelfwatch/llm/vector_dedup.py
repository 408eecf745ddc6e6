"""Near-duplicate vectors, found with a forest of random-projection trees.

Every tree splits the space again and again along random directions; vectors near a split go
to both sides. Only vectors that meet in a leaf are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import read_table
from shelfwatch.llm.components import connected_components
from shelfwatch.session import shared_dir

# The longest list of leaves that is sent to every task; a longer one is joined by a shuffle.
_BROADCAST_ROWS = 200_000


@dataclass
class Forest:
    """directions[tree, level, dimension]; cuts[tree][level] is where each node is split.

    Deep levels have fewer cuts than nodes: nodes under the same ancestor share one.
    """

    directions: np.ndarray
    cuts: list[list[np.ndarray]]
    spill: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of unit `vectors` and the leaf of each, several for rows near a split."""
        rows, leaves = [], []
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts, strict=True)):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level, (direction, cut) in enumerate(zip(directions[:, :vectors.shape[1]], cuts, strict=True)):
                off = (vectors @ direction)[row] - cut[node * len(cut) >> level]
                low, high = off <= self.spill, off > -self.spill
                row, node = np.r_[row[low], row[high]], np.r_[2 * node[low], 2 * node[high] + 1]
            rows.append(row)
            leaves.append(node + (tree << 40))
        return np.concatenate(rows), np.concatenate(leaves)


def grow_forest(sample: np.ndarray, n: int, leaf_size: int, trees: int, spill: float, seed: int = 3) -> Forest:
    """Split at the medians of `sample` until `n` vectors would give leaves of about `leaf_size`.

    Nodes are split at their own median while the sample has eight vectors for each; below that, at the median of
    the last ancestor that has. So the depth follows `n`, not the sample.
    """
    levels = max(0, int(np.ceil(np.log2(max(1, n / leaf_size))))) if len(sample) else 0
    fitted = int(np.log2(max(1, len(sample) / 8)))
    dims = sample.shape[1] if len(sample) else 1
    directions = np.random.default_rng(seed).normal(size=(trees, levels, dims))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts = []
    for tree in range(trees):
        node, own = np.zeros(len(sample), np.int64), []
        for level in range(levels):
            along = sample @ directions[tree, level]
            cut = np.array([np.median(along[node == k]) if (node == k).any() else 0.0 for k in range(1 << min(level, fitted))])
            own.append(cut)
            if level < fitted:
                node = 2 * node + (along > cut[node])
        cuts.append(own)
    return Forest(directions, cuts, spill)


def unit(vectors: list) -> np.ndarray:
    table = np.array(vectors, np.float64)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def compare(left: pd.DataFrame, right: pd.DataFrame | None, leaf: int, least: float) -> pd.DataFrame:
    """Links within one part of a leaf, or between two: (node, links, root) for each vector that has any.

    A pair that meets in several leaves is counted in the first only. Root is the least node
    that these links reach.
    """
    rows = left if right is None else pd.concat([left, right], ignore_index=True)
    table, node, copies = unit(list(rows.vector)), rows.node.to_numpy(), rows.copies.to_numpy()
    size = max(map(len, rows.leaves))
    met = np.array([np.r_[x, np.full(size - len(x), -1)] for x in rows.leaves])
    linked = table @ table.T >= least
    np.fill_diagonal(linked, False)
    if right is not None:
        linked[:len(left), :len(left)] = linked[len(left):, len(left):] = False
    a, b = np.nonzero(linked)
    links, root = np.zeros(len(rows), np.int64), node.copy()
    for at in range(0, len(a), 1 << 16):
        i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        earlier = np.zeros(len(i), bool)
        for column in range(size):
            code = met[i, column]
            earlier |= (code >= 0) & (code < leaf) & (met[j] == code[:, None]).any(axis=1)
        np.add.at(links, i[~earlier], copies[j[~earlier]])
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        if (lower == root).all():
            break
        root = lower
    found = linked.any(axis=1)
    return pd.DataFrame({"node": node[found], "links": links[found], "root": root[found]})


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           least: float = 0.98, trees: int = 6, leaf_size: int = 400, spill: float = 0.16,
                           sample: int = 20_000, part: int = 1000) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of `vectors`.

    Vectors with equal, non-null labels and equal length are linked when their cosine, in double
    precision, is `least` or more. n_links counts the other rows linked directly, component_id is
    the least id reachable by links, and kept marks the row that bears it. Vectors that are null,
    empty, zero, or have null or non-finite components link with nothing.

    Equal vectors are one node with a number of copies. The forest is fitted on about `sample` nodes,
    and all nodes go through it. Vectors within `spill` / sqrt(dimensions) of a split go to both sides, as the
    distance of two near vectors along a random direction shrinks with that root. A leaf larger than `part` is cut into parts, each pair of
    which is compared in a task of its own, so no leaf must fit into one task.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    keys = {"k1": F.xxhash64("label", "vector"), "k2": F.xxhash64(F.lit(7), "vector", "label")}
    nodes = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")) \
        .withColumns(keys).checkpoint()
    n = nodes.count()
    drawn = nodes.where(F.pmod("k1", F.lit(1 << 30)) < int(min(1, sample / max(1, n)) * (1 << 30))) \
        .select("vector").collect()
    dims = max([len(r.vector) for r in drawn], default=1)
    known = np.array([np.r_[r.vector, np.zeros(dims - len(r.vector))] for r in drawn]).reshape(-1, dims)
    # Only equal labels are compared, so leaves are sized for the most common label.
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    forest = grow_forest(known / np.linalg.norm(known, axis=1, keepdims=True), largest, leaf_size, trees,
                         spill / dims ** 0.5)

    def drop_in(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for length, own in frame.groupby(frame.vector.map(len)):
                table = unit(list(own.vector))[:, :dims]
                row, leaf = forest.leaves(table)
                order = np.lexsort((leaf, row))
                ends = np.cumsum(np.bincount(row, minlength=len(own)))[:-1]
                yield pa.RecordBatch.from_pandas(own.assign(leaves=np.split(leaf[order], ends)), preserve_index=False)

    placed = nodes.select("node", "copies", "label", "vector") \
        .mapInArrow(drop_in, f"node long, copies long, label {rows.schema['label'].dataType.simpleString()}, "
                             "vector array<double>, leaves array<long>") \
        .withColumn("length", F.size("vector")).checkpoint()
    where = ["label", "length", "leaf"]
    large = placed.select("label", "length", F.explode("leaves").alias("leaf")).groupBy(*where).count() \
        .where("count > 1").select(*where, F.ceil(F.col("count") / part).cast("int").alias("parts")).checkpoint()
    if large.count() <= _BROADCAST_ROWS:
        large = F.broadcast(large)
    # Part p of a leaf meets itself and every other part, in the task named after both.
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = placed.withColumn("leaf", F.explode("leaves")).join(large, where).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumns({"p": F.least("own", "other"), "q": F.greatest("own", "other")})

    def meet(key, frame: pd.DataFrame) -> pd.DataFrame:
        leaf, p, q = key[2], key[3], key[4]
        if p == q:
            return compare(frame, None, leaf, least)
        left, right = frame[frame.own == p], frame[frame.own == q]
        return compare(left, right, leaf, least) if len(left) and len(right) else \
            pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")

    # Without this, all parts of a leaf would stay in the task that the join has put them in.
    met = dealt.repartition(*where, "p", "q").groupBy(*where, "p", "q").applyInPandas(meet, "node long, links long, root long").checkpoint()
    roots = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.select("k1", "k2", "node", "copies").join(links, "node", "left").join(roots, "node", "left") \
        .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("root")).checkpoint()
    keyed = rows.select("vec_id", *[F.when(usable, x).alias(k) for k, x in keys.items()])
    return keyed.join(found, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
