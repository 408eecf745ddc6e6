"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Each positive allows a window of scores, and the windows of one anchor overlap. Their upper limits cut the scores
into slots that don't. Every task keeps the best few rows of each slot; read from a window's own slot downward,
they hold the best rows of the window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.session import run_dir

_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 2048
_LEAST, _MOST = -(1 << 62), 1 << 62
_FOUND = "anchor_id long, slot int, score long, vec_id long"


@dataclass
class Anchors:
    """A block of anchors, and the score limits of each one's slots (anchors by slots)."""

    ids: np.ndarray
    labels: list
    vectors: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


def whole_numbers(vectors: list, scale: int, dims: int | None = None) -> np.ndarray:
    """floor(scale * x) of each component; shorter vectors are filled up with zeros."""
    dims = max(map(len, vectors), default=0) if dims is None else dims
    table = np.zeros((len(vectors), dims))
    for row, vector in zip(table, vectors, strict=True):
        row[:len(vector)] = vector[:dims]
    return np.floor(scale * table)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of a and b, which must fit in a long."""
    if a.size and b.size and a.shape[1] * np.abs(a).max() * np.abs(b).max() >= 1 << 53:
        a, b = a.astype(np.int64), b.astype(np.int64)
    return (a @ b.T).astype(np.int64)


def first_of_each(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `k` different columns (anchor, slot, score, id) of each anchor and slot, and the last one of each full k.

    The best score comes first, then the least id.
    """
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    found = found[:, np.r_[True, (found[:, 1:] != found[:, :-1]).any(axis=0)][:found.shape[1]]]
    start = np.r_[True, (found[:2, 1:] != found[:2, :-1]).any(axis=0)][:found.shape[1]]
    rank = np.arange(found.shape[1]) - np.flatnonzero(start)[np.cumsum(start) - 1]
    return found[:, rank < k], found[:, rank == k - 1]


def best_in_slots(rows: DataFrame, block: Anchors, k: int, same_label: bool, scale: int) -> DataFrame:
    """The best `k` rows of each slot that a task has seen: (anchor_id, slot, score, vec_id).

    `rows` has (vec_id, label, vector). Only rows of the anchor's label count, or only those of other labels.
    """
    def run(batches):
        code = {label: i for i, label in enumerate(dict.fromkeys(block.labels))}
        own = np.array([code[label] for label in block.labels], np.int64)
        tiles = [slice(at, at + _ANCHORS_AT_ONCE) for at in range(0, len(own), _ANCHORS_AT_ONCE)]
        kept = [np.zeros((4, 0), np.int64) for _ in tiles]
        bar = block.lower.copy()
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                ids, labels, vectors = batch.slice(at, _ROWS_AT_ONCE).columns
                ids, table = ids.to_numpy(), whole_numbers(vectors.to_pylist(), scale, block.vectors.shape[1])
                labels = np.array([code.get(label, -1) for label in labels.to_pylist()], np.int64)
                for i, tile in enumerate(tiles):
                    scores = products(block.vectors[tile], table)
                    fits = ((own[tile, None] == labels) == same_label) & (block.ids[tile, None] != ids)
                    found = [kept[i]]
                    for slot in range(bar.shape[1]):
                        a, r = np.nonzero(fits & (scores >= bar[tile, slot, None]) & (scores <= block.upper[tile, slot, None]))
                        found.append(np.stack([a + tile.start, np.full(len(a), slot), scores[a, r], ids[r]]))
                    kept[i], last = first_of_each(np.concatenate(found, axis=1), k)
                    bar[last[0], last[1]] = last[2]
        anchor, slot, score, vec_id = np.concatenate([np.zeros((4, 0), np.int64), *kept], axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(vec_id)],
            ["anchor_id", "slot", "score", "vec_id"])

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, _FOUND).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def slots(limits: list[tuple[int, int]], n: int) -> tuple[list[int], list[int]]:
    """Lower and upper limits of `n` slots for overlapping windows (lower, upper): between one upper limit and the next."""
    limits = [(low, high) for low, high in limits if low <= high]
    uppers = sorted({high for _, high in limits}, reverse=True)
    lowers = [high + 1 for high in uppers[1:]] + [min(low for low, _ in limits)] if limits else []
    least = lowers[-1] if lowers else 0
    empty = n - len(uppers)
    return [max(low, least) for low in lowers] + [_MOST] * empty, uppers + [_LEAST] * empty


def hard_negatives(vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, block: int = 20_000) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become floor(scale * x); a score is the integer inner product with the anchor, best first, ties by
    least id. Anchors are the rows where the condition `anchors` holds. The positives of an anchor are its first
    `positives` other rows with its label. For each, the first `negatives` rows of other labels are returned whose
    score is between the two `percent` of the positive's. A positive with a negative score has none.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Shorter vectors count
    as filled up with zeros. Repeated rows count once; of several vectors under the id of an anchor, the least
    is the anchor. Anchors go to the tasks in blocks of about `block`, each of which reads the rows twice; no row
    is shuffled, only the best few of every task.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard_negatives")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")) \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    chosen = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least")) \
        .checkpoint()
    rows = rows.select("vec_id", "label", "vector")
    blocks = max(1, -(-chosen.count() // block))
    for number in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").collect()
        ids, n = np.array([r.vec_id for r in own], np.int64), len(own)
        table = whole_numbers([r.least.vector for r in own], scale)
        near = Anchors(ids, [r.least.label for r in own], table, np.full((n, 1), _LEAST), np.full((n, 1), _MOST))
        pairs = f"{folder}/positives/{number}"
        best_in_slots(rows, near, positives, True, scale).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(pairs)
        limits: dict[int, list] = {i: [] for i in ids.tolist()}
        for anchor_id, score in spark.read.parquet(pairs).select("anchor_id", "positive_score").collect():
            limits[anchor_id].append((-(-percent[0] * score // 100), percent[1] * score // 100))
        cut = np.array([slots(x, positives) for x in limits.values()], np.int64).reshape(n, 2, positives)
        below = Anchors(ids, near.labels, table, cut[:, 0], cut[:, 1])
        best_in_slots(rows, below, negatives, False, scale).write.parquet(f"{folder}/negatives/{number}")
    pairs = spark.read.parquet(*[f"{folder}/positives/{number}" for number in range(blocks)])
    best = spark.read.parquet(*[f"{folder}/negatives/{number}" for number in range(blocks)]).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("best"))
    inside = F.filter("best", lambda x: (-100 * x["below"]).between(
        percent[0] * F.col("positive_score"), percent[1] * F.col("positive_score")))
    return pairs.join(best, "anchor_id") \
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "hit")) \
        .select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("negative_id"),
                "positive_score", (-F.col("hit.below")).alias("negative_score"))
