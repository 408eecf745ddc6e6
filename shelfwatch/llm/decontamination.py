"""Find documents that contain benchmark passages, also with a few characters changed.

By the q-gram lemma a passage of L characters with at most e edits still shares
L + 1 - q - q * e of its q-character runs with the original, all near one diagonal. Runs are
counted in overlapping bands of diagonals, and only bands with that many are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import read_table

Q = 12
# Pairs of equal runs that are listed one by one, and bands that are aligned together.
_PAIRS_AT_ONCE, _BANDS_AT_ONCE = 1 << 20, 1 << 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normal(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def runs(data: np.ndarray) -> np.ndarray:
    """A hash of each run of 12 bytes: its first eight and its last four, packed and mixed."""
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return (eight[:-4] * _MIX) ^ (four[8:] * np.uint64(0xC2B2AE3D27D4EB4F) + (eight[:-4] >> np.uint64(31)))


def edits_in_band(item: bytes, region: bytes, budget: int) -> int | None:
    """Least number of edits that turn `item` into some part of `region`, or None if over `budget`.

    `region` starts at most its surplus length before the match, so the path stays within a
    band of that width plus the budget on either side.
    """
    if item in region:
        return 0
    item_, text = np.frombuffer(item, np.uint8), np.frombuffer(region, np.uint8)
    width = max(len(text) - len(item_), 0) + 2 * budget + 1
    # Column k of row i stands for region place i + k - budget.
    place = np.arange(width, dtype=np.int32)
    padded = np.full(len(item_) + width + budget + 1, 256, np.int16)
    padded[budget:budget + len(text)] = text[:len(padded) - budget]
    inside = lambda i: (i + place - budget >= 0) & (i + place - budget <= len(text))
    far = np.int32(1 << 20)
    row = np.where(inside(0), np.int32(0), far)
    for i, byte in enumerate(item_, 1):
        change = row + (padded[i - 1:i - 1 + width] != byte)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(np.where(inside(i), change, far) - place) + place
        if row.min() > budget:
            return None
    best = int(row[inside(len(item_))].min())
    return best if best <= budget else None


class Finder:
    """The passages of one block of benchmark items, ready to be looked for in many texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        # Passages that are equal after all are looked for once.
        ids: dict[bytes, list[int]] = {}
        for k, text in items:
            if len(data := normal(text).encode()) >= Q:
                ids.setdefault(data, []).append(k)
        self.items = [(own, data) for data, own in ids.items()]
        size = np.array([len(data) for _, data in self.items], np.int64)
        self.budget = np.minimum((size * edit_rate).astype(np.int64), size // Q - 1)
        self.needed = size + 1 - Q - Q * self.budget
        hashes = [runs(np.frombuffer(data, np.uint8)) for _, data in self.items]
        found = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(found, kind="stable")
        self.hash = found[order]
        self.item = np.repeat(np.arange(len(size)), size + 1 - Q)[order]
        self.place = np.concatenate([*map(np.arange, map(len, hashes)), np.zeros(0, int)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hash >> np.uint64(42)] = True

    def __call__(self, text: str | None) -> list[tuple[int, int]]:
        """Each item that `text` contains, with its least number of edits."""
        data = normal(text).encode()
        if len(data) < Q or not self.items:
            return []
        hashes = runs(np.frombuffer(data, np.uint8))
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        low, high = (np.searchsorted(self.hash, hashes[at], side) for side in ("left", "right"))
        n = high - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        if not len(at):
            return []
        found: dict[int, int] = {}
        for k, bands in self._dense(at, low, n) if n.sum() > _PAIRS_AT_ONCE else self._sparse(at, low, n):
            e, own = int(self.budget[k]), self.items[k][1]
            # Neighbouring bands are aligned together, a bounded number at once.
            for part in np.split(bands, np.flatnonzero(np.diff(bands) > 1) + 1):
                for some in np.split(part, range(_BANDS_AT_ONCE, len(part), _BANDS_AT_ONCE)):
                    if found.get(k) == 0:
                        break
                    start, end = int(some[0]) * (e + 1) - e, int(some[-1]) * (e + 1) + 3 * e + 2 + len(own)
                    if (edits := edits_in_band(own, data[max(0, start):end], e)) is not None:
                        found[k] = min(edits, found.get(k, edits))
        return [(item_id, edits) for k, edits in sorted(found.items()) for item_id in self.items[k][0]]

    def _sparse(self, at: np.ndarray, low: np.ndarray, n: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Each item with the bands of diagonals that have enough of its runs, from a list of all pairs of places."""
        entry = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        item = self.item[entry]
        band = (np.repeat(at, n) - self.place[entry]) // (self.budget[item] + 1)
        # Band b covers the diagonals of steps b and b + 1, so edits never spread a match over more than one.
        keys, counts = np.unique(np.r_[item << 40 | band + (1 << 39), item << 40 | band - 1 + (1 << 39)],
                                 return_counts=True)
        keys = keys[counts >= self.needed[keys >> 40]]
        items, starts = np.unique(keys >> 40, return_index=True)
        return list(zip(items.tolist(), np.split((keys & (1 << 40) - 1) - (1 << 39), starts[1:])))

    def _dense(self, at: np.ndarray, low: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The same for texts that repeat a few runs very often, as in table rules: one counter per diagonal.

        All places of a run are counted at once for each place in an item, so memory follows the text, not the pairs.
        """
        order = np.argsort(low, kind="stable")
        groups, starts, sizes = np.unique(low[order], return_index=True, return_counts=True)
        places = np.split(at[order], starts[1:])
        width = n[order][starts]
        entry = np.repeat(groups - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
        group = np.repeat(np.arange(len(groups)), width)
        order = np.argsort(self.item[entry], kind="stable")
        entry, group = entry[order], group[order]
        items, starts = np.unique(self.item[entry], return_index=True)
        total = int(at[-1]) + 1
        masks: dict[int, np.ndarray] = {}
        for k, entries, own in zip(items.tolist(), np.split(entry, starts[1:]), np.split(group, starts[1:])):
            if len(entries) < self.needed[k]:
                continue
            length, step = len(self.items[k][1]), int(self.budget[k]) + 1
            # Counter d stands for diagonal d - shift, where a step begins at counter 0.
            shift = -(-length // step) * step
            counts = np.zeros(shift + total + 2 * step, np.int32)
            for place, g in zip(self.place[entries].tolist(), own.tolist()):
                if sizes[g] * 16 < total:
                    counts[places[g] + (shift - place)] += 1
                    continue
                if g not in masks:
                    if len(masks) >= 16:
                        masks.clear()
                    masks[g] = np.zeros(total, bool)
                    masks[g][places[g]] = True
                counts[shift - place:shift - place + total] += masks[g]
            steps = np.add.reduceat(counts, np.arange(0, len(counts), step))
            steps = np.r_[0, steps, 0]
            bands = np.flatnonzero(steps[:-1] + steps[1:] >= self.needed[k]) - 1 - shift // step
            if len(bands):
                yield k, bands


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           edit_rate: float = 0.05, block_chars: int = 4_000_000) -> DataFrame:
    """Return (doc_id, item_id, edits) for each document of `docs` and passage of `benchmark` that it contains.

    A passage counts as contained if at most `edit_rate` of its bytes must be edited, after
    lower-casing and with white space taken as one space; passages of less than 24 bytes only count
    unedited. Every whole text is searched for every passage. Passages go to the tasks in blocks of about `block_chars` characters, one
    pass over the documents for each block. Null and empty texts contain nothing; passages
    under 12 bytes are too short to tell where a text comes from and match nothing. Each
    repeated row of `docs` gets its rows.
    """
    passages = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = passages.agg(F.coalesce(F.ceil(F.sum(F.length("text")) / block_chars), F.lit(1))).first()[0]
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = None
    for block in range(max(1, blocks)):
        chosen = passages.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block)
        items = sorted((tuple(row) for row in chosen.collect()), key=str)
        rows = source.mapInArrow(_search(items, edit_rate, source.schema["doc_id"].dataType.simpleString()),
                                 f"doc_id {source.schema['doc_id'].dataType.simpleString()}, item_id long, edits int")
        found = rows if found is None else found.unionByName(rows)
    return found


def _search(items: list, edit_rate: float, id_type: str):
    def run(batches):
        finder = Finder(items, edit_rate)
        for batch in batches:
            found = [(i, *hit) for i, value in enumerate(batch.column(1).to_pylist()) for hit in finder(value)]
            rows, ids, edits = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(edits, pa.int32())],
                ["doc_id", "item_id", "edits"])
    return run


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the passage and its number of edits."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
