"""Cut passages that occur more than once anywhere in a corpus.

A passage is a window of consecutive words. Windows are counted exactly, but only
those that a count-min sketch of the corpus doesn't rule out take part in the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import add_columns, read_table
from shelfwatch.session import shared_dir

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Cells of the sketch that are added up together, as a power of two.
_SEGMENT_BITS = 20
_ROWS_AT_ONCE, _CELLS_AT_ONCE = 200_000, 1 << 21


class RollingHash:
    """64-bit hashes of many spans of one byte array, at the same cost whatever their length."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self.byte = draw.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.base = int(draw.integers(1 << 60)) * 8 + 5
        self.up = self.down = np.ones(1, np.uint64)

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[s:e] for each s, e of `starts` and `ends`."""
        if len(self.up) < len(data):
            size = 2 * len(data)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, np.uint64(b))])
                                  for b in (self.base, pow(self.base, -1, 1 << 64)))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte[data] * self.up[:len(data)], out=total[1:])
        return mixed((total[ends] - total[starts]) * self.down[starts])


def mixed(x: np.ndarray, step: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(step)
    return x ^ (x >> np.uint64(29))


def sliding(best: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """Minimum or maximum of each `size` neighbours of x."""
    span = 1
    while 2 * span <= size:
        x = best(x[:-span], x[span:])
        span *= 2
    rest = size - span
    return best(x[:-rest], x[rest:]) if rest else x


class Words:
    """The words of a text (runs without ASCII white space) as one byte array, each followed by a space."""

    def __init__(self, text: str | None):
        self.raw = np.frombuffer((text or "").encode(), np.uint8)
        inside = np.r_[False, ~_SPACE[self.raw], False]
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        self.first, self.last = turns[::2], turns[1::2]
        self.at = np.r_[0, np.cumsum(self.last - self.first + 1)]
        self.n = len(self.first)

    def joined(self) -> np.ndarray:
        keep = ~_SPACE[self.raw]
        keep[self.last[self.last < len(self.raw)]] = True
        data = self.raw[keep]
        data = np.where(_SPACE[data], np.uint8(32), data)
        return data if len(data) == self.at[-1] else np.r_[data, np.uint8(32)]

    def kept(self, drop: np.ndarray) -> str:
        """The text without the words marked in `drop`; the others keep the white space after them."""
        change = np.zeros(len(self.raw) + 1, np.int8)
        change[self.first] = np.diff(np.r_[False, ~drop].astype(np.int8))
        return self.raw[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes().decode().rstrip(" \t\n\r\v\f")


class Windows:
    """Hashes of each window of `size` words, and its anchor: the least hash of the `gram`-word runs in it.

    Equal windows have equal anchors, so the count of an anchor bounds the count of its
    windows from above, and there are far fewer anchors than windows to count.
    """

    def __init__(self, size: int, gram: int):
        self.size, self.gram = size, min(gram, size)
        self.hashes = [RollingHash(seed) for seed in (11, 12, 13)]

    def anchors(self, words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of each window, and the hashes at all places that are the anchor of a window."""
        runs = self.hashes[0].spans(data, words.at[:-self.gram], words.at[self.gram:])
        width = self.size - self.gram + 1
        least = sliding(np.minimum, runs, width)
        edge = np.zeros(width - 1, np.uint64)
        return least, runs[sliding(np.maximum, np.r_[edge, least, edge], width) == runs]

    def identities(self, words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each window, 128 bits together."""
        spans = words.at[:-self.size], words.at[self.size:]
        return tuple(h.spans(data, *spans).view(np.int64) for h in self.hashes[1:])


def _cells(anchors: np.ndarray, bits: int, depth: int) -> list[np.ndarray]:
    """The cell of each anchor in each row of the sketch."""
    return [(mixed(anchors, 2 * row + 0xA24BAED4963EE407) >> np.uint64(64 - bits)) + np.uint64(row << bits)
            for row in range(depth)]


def sketch_size(docs: DataFrame, text: str, windows: Windows, most: int) -> int:
    """Bits that number the cells of a sketch row: three cells for each anchor that the texts are likely to have.

    So the share of windows that the sketch rules out doesn't depend on the size of the corpus. `most` bounds the size.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    anchors = size / 6 * 2 / (windows.size - windows.gram + 2)
    return min(most, max(10, int(np.ceil(np.log2(3 * anchors + 1)))))


def repeated_anchor_sketch(docs: DataFrame, text: str, windows: Windows, bits: int, depth: int) -> np.ndarray:
    """Count-min sketch of the anchors in all texts, as one bit per cell: counted twice or more.

    Each task counts its own texts and sends only the cells it has counted, by segment; the
    counts of a segment are added up. Memory in a task doesn't depend on the size of the sketch. The result has
    depth * 2**bits bits.
    """
    segment = min(_SEGMENT_BITS, bits)

    def part(held: list[np.ndarray]) -> pa.RecordBatch:
        """The counts of some cells: for each segment, the cells counted once and those counted more often."""
        cells, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        segments, starts = np.unique(cells >> np.uint64(segment), return_index=True)
        inside = (cells & np.uint64((1 << segment) - 1)).astype("<u4")
        rows = list(zip(np.split(inside, starts[1:]), np.split(n, starts[1:])))[:len(segments)]
        return pa.RecordBatch.from_arrays(
            [pa.array(segments.astype(np.int32))] + [pa.array([c[(k > 1) == more].tobytes() for c, k in rows], pa.binary())
                                                     for more in (False, True)], ["segment", "once", "more"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                words = Words(value)
                if words.n >= windows.size:
                    held += _cells(windows.anchors(words, words.joined())[1], bits, depth)
                    n += depth * len(held[-1])
                if n >= _CELLS_AT_ONCE:
                    yield part(held)
                    held, n = [], 0
        yield part(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, once, more in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                total = sums.setdefault(k, np.zeros(1 << segment, np.uint8))
                total[np.frombuffer(more, "<u4")] = 2
                cells = np.frombuffer(once, "<u4")
                total[cells] = np.minimum(2, total[cells] + 1)
        for k, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([np.packbits(total > 1).tobytes()])],
                                             ["segment", "bits"])

    merged = docs.select(text).mapInArrow(count, "segment int, once binary, more binary") \
        .repartition("segment").mapInArrow(merge, "segment int, bits binary")
    sketch = np.zeros((depth << bits) // 8, np.uint8)
    for k, own in merged.collect():
        sketch[(k << segment) // 8:(k + 1 << segment) // 8] = np.frombuffer(own, np.uint8)
    return sketch


def _maybe_repeated(anchors: np.ndarray, sketch: np.ndarray, bits: int, depth: int) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for cells in _cells(anchors, bits, depth):
        found &= (sketch[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return found


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 35,
                             gram: int = 12, sketch_bits: int | None = None, sketch_depth: int = 2,
                             most_sketch_bits: int = 30) -> DataFrame:
    """Remove each word covered by a window of `window` words that also starts anywhere else in `docs`.

    Both places lose the words, whether they are in one document or two; windows are those
    of the input texts. Returns `docs` with the texts cut and three more columns: n_words and
    n_removed (long), and kept_sha256, the digest of the kept words joined by single
    spaces. Texts that lose nothing stay as they are, null too; shorter texts than a
    window lose nothing. Columns of those three names are replaced, others pass through.

    First a count-min sketch of `sketch_depth` * 2**`sketch_bits` cells is taken. It never
    counts too few, so windows it has once are unique. The other windows are grouped by a
    128-bit hash, which finds those that the sketch has counted too high; all the rest
    are repeated. By default the sketch grows with the texts, up to 2**`most_sketch_bits` cells a row (256 MB in
    every task that reads it, enough for some 30 GB of text); a larger corpus only makes that shuffle larger.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    windows = Windows(window, gram)
    sketch_bits = sketch_bits or sketch_size(docs, text, windows, most_sketch_bits)
    sketch = spark.sparkContext.broadcast(
        repeated_anchor_sketch(docs, text, windows, sketch_bits, sketch_depth))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["h1", "h2", "place", "start"]
        held, n = [], 0
        for batch in batches:
            for place, value in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                words = Words(value)
                if words.n < window:
                    continue
                data = words.joined()
                starts = np.flatnonzero(_maybe_repeated(windows.anchors(words, data)[0], sketch.value,
                                                        sketch_bits, sketch_depth))
                if len(starts):
                    one, two = windows.identities(words, data)
                    held.append([one[starts], two[starts], np.full(len(starts), place), starts.astype(np.int32)])
                    n += len(starts)
                if n >= _ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names)
                    held, n = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names)

    place = F.xxhash64(doc_id, text)
    unique = docs.select(place.alias("place"), text) \
        .mapInArrow(candidates, "h1 long, h2 long, place long, start int") \
        .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("place").alias("__place"), F.min("start").alias("start")) \
        .where("n = 1").groupBy("__place").agg(F.collect_list("start").alias("__unique")).checkpoint()

    def start():
        def cut(rows: list) -> list:
            made = [_cut(row["text"], row["unique"], windows, sketch.value, sketch_bits, sketch_depth) for row in rows]
            return [list(x) for x in zip(*made, strict=True)] if made else [[], [], [], []]
        return cut

    joined = docs.withColumn("__place", place).join(unique, "__place", "left") \
        .withColumn("__both", F.struct(F.col(text).alias("text"), F.col("__unique").alias("unique")))
    made = add_columns(joined.drop("__place", "__unique"), "__both",
                       f"`{text}` string, n_words long, n_removed long, kept_sha256 string", start, keep_input=False)
    return made.select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("n_words", "n_removed", "kept_sha256")],
                       "n_words", "n_removed", "kept_sha256")


def _cut(text: str | None, unique: list[int] | None, windows: Windows, sketch: np.ndarray, bits: int,
         depth: int) -> tuple[str | None, int, int, str]:
    words = Words(text)
    kept, removed = text, 0
    if words.n >= windows.size:
        repeated = _maybe_repeated(windows.anchors(words, words.joined())[0], sketch, bits, depth)
        repeated[unique or []] = False
        if repeated.any():
            edge = np.zeros(windows.size - 1, bool)
            drop = sliding(np.maximum, np.r_[edge, repeated, edge], windows.size)
            kept, removed = words.kept(drop), int(drop.sum())
    return kept, words.n, removed, hashlib.sha256(b" ".join((kept or "").encode().split())).hexdigest()


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and digest of what is kept for every document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_words", "n_removed", "kept_sha256")
