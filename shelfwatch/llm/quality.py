"""Text quality by a small convolutional network over bytes, in numpy.

Filters look at overlapping chunks of eight bytes over the whole text, the strongest answer
to each filter is kept, and these are combined into one probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.columns import add_columns, read_table
from shelfwatch.llm.labelled import balanced_sample, held_out

CHUNK, STRIDE = 8, 4
_LAGS = range(1, 41)
_BYTES_AT_ONCE = 1 << 20


@dataclass
class Network:
    """bytes[place, byte, filter] and echo[filter] make a filter's answer to a chunk; out combines them."""

    bytes: np.ndarray
    echo: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    base: float

    def answers(self, data: np.ndarray, echoes: np.ndarray) -> np.ndarray:
        chunks = len(echoes)
        total = echoes[:, None] * self.echo + self.bias
        for place in range(CHUNK):
            total += self.bytes[place][data[place:place + STRIDE * (chunks - 1) + 1:STRIDE]]
        return total

    def score(self, text: str | None) -> float:
        """Probability of label 1. A long text is read in pieces that overlap by a chunk's surroundings."""
        data = padded(text)
        best = np.full(len(self.bias), -np.inf, np.float32)
        for at in range(0, max(1, len(data) - 64), _BYTES_AT_ONCE):
            piece = data[at:at + _BYTES_AT_ONCE + 64]
            best = np.maximum(best, self.answers(piece, repetition(piece)).max(axis=0))
        return float(1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ self.out + self.base, -30, 30))))


def padded(text: str | None) -> np.ndarray:
    """UTF-8 bytes, filled with zeros to a whole number of strides and one chunk at least."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return np.r_[data, np.zeros(max(CHUNK - len(data), -len(data) % CHUNK), np.uint8)]


def repetition(data: np.ndarray) -> np.ndarray:
    """For each chunk, how much of the 32 bytes from it on repeats what stood shortly before (0 to 1)."""
    blocks = len(data) // 8
    same = np.zeros(blocks, bool)
    for lag in _LAGS:
        equal = np.zeros(8 * blocks, bool)
        equal[lag:] = data[lag:8 * blocks] == data[:max(0, 8 * blocks - lag)]
        same |= equal.view(np.uint64) == 0x0101010101010101
    sums = np.cumsum(np.r_[0, same, 0, 0, 0])
    four = (sums[4:] - sums[:-4])[:blocks] == 4
    return np.repeat(four, 2)[:(len(data) - CHUNK) // STRIDE + 1].astype(np.float32)


def fit(texts: list[str], labels: list[int], filters: int = 12, steps: int = 12_000, seed: int = 5) -> Network:
    """Train on whole texts, one at a time and `steps` in all; both labels weigh the same."""
    draw = np.random.default_rng(seed)
    net = Network(draw.normal(0, 0.05, (CHUNK, 256, filters)).astype(np.float32),
                  draw.normal(0.5, 0.5, filters).astype(np.float32), np.zeros(filters, np.float32),
                  np.where(np.arange(filters) % 2, 0.5, -0.5).astype(np.float32), 0.0)
    ready = [(data := padded(t), repetition(data)) for t in texts]
    weight = {k: len(labels) / 2 / labels.count(k) for k in set(labels)}
    rate, place = 0.1, np.arange(CHUNK)
    # Per-weight step sizes shrink with the squares of past gradients.
    past = [np.full_like(x, 1e-2) for x in (net.bytes, net.echo, net.bias, net.out)]
    past_base = 1e-2
    for _ in range(math.ceil(steps / len(ready))):
        for i in draw.permutation(len(ready)):
            data, echoes = ready[i]
            answers = net.answers(data, echoes)
            top = answers.argmax(axis=0)
            best = answers[top, np.arange(filters)]
            p = 1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ net.out + net.base, -30, 30)))
            error = np.float32((p - labels[i]) * weight[labels[i]])
            back = error * net.out * (best > 0)
            seen = data[top[:, None] * STRIDE + place]
            for values, sums, gradient, index in (
                    (net.out, past[3], error * np.maximum(best, 0) + 1e-4 * net.out, slice(None)),
                    (net.bias, past[2], back, slice(None)), (net.echo, past[1], back * echoes[top], slice(None)),
                    (net.bytes, past[0], np.repeat(back[:, None], CHUNK, 1),
                     (np.broadcast_to(place, seen.shape), seen, np.arange(filters)[:, None]))):
                sums[index] += gradient ** 2
                values[index] -= rate * gradient / np.sqrt(sums[index])
            past_base += error ** 2
            net.base -= rate * error / past_base ** 0.5
    return net


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1000, max_chars: int = 10_000_000,
                  label: str = "quality") -> Network | float:
    """Fit the network on about `per_label` documents of each label, of any length, until they have `max_chars` together.

    If only one label is known, that label is returned in place of a network, and 0.5 if none is.
    """
    chosen = balanced_sample(labels.select("doc_id", F.col(label).alias("label")), "label", "doc_id", per_label)
    before = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null") \
        .withColumn("before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))) \
        .where(F.col("before") < max_chars).select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    known = [int(r.label) for r in rows]
    return fit([r.text for r in rows], known) if len(set(known)) > 1 else float(known[0]) if known else 0.5


def score_quality(docs: DataFrame, network: Network | float, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add `score` (double, probability of label 1) and `predicted` (int, 1 from `threshold` on).

    Null and empty texts are scored as a text of no bytes. Columns of those names are replaced.
    """
    one = network.score if isinstance(network, Network) else lambda _: network
    return add_columns(docs, text, "score double", lambda: lambda texts: [[one(t) for t in texts]]) \
        .drop("predicted").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2))
    return score_quality(docs.withColumn("held_out", held_out("doc_id", 4, 2)), train_quality(docs, labels)) \
        .select("doc_id", "held_out", "score", "predicted")
