"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. The vectors of the letters in an n-gram are
permuted by place and multiplied, the results are added up over a text, and the sum is
compared by cosine with such sums of known languages.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import add_columns, read_table
from shelfwatch.llm.labelled import balanced_sample, held_out

_VECTORS_KEPT = 1 << 15
_CHARS_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Profiler:
    """Turns a text into the unit vector of its letter n-grams."""

    def __init__(self, dims: int, n: int):
        self.dims, self.n = dims, n
        self.letter: dict[int, np.ndarray] = {}
        self.row: dict[int, int] = {}
        self.table = np.zeros((_VECTORS_KEPT, dims), np.float32)

    def _letter(self, code: int) -> np.ndarray:
        """The vector of a code point, the same in every process; 0 is a gap between words."""
        if code not in self.letter:
            self.letter[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), self.dims)
        return self.letter[code]

    def _rows(self, grams: np.ndarray) -> np.ndarray:
        known = self.row
        for gram in grams.tolist():
            if gram not in known:
                vector = np.ones(self.dims, np.int8)
                for place in range(self.n):
                    vector = vector * np.roll(self._letter(gram >> 21 * place & 0x1FFFFF), place)
                self.table[len(known)] = vector
                known[gram] = len(known)
        return np.fromiter(map(known.__getitem__, grams.tolist()), np.int64, len(grams))

    def __call__(self, text: str | None) -> np.ndarray | None:
        """None if the text is null or has no letter."""
        total = np.zeros(self.dims)
        for at in range(0, len(text or ""), _CHARS_AT_ONCE):
            codes = np.frombuffer(text[at:at + _CHARS_AT_ONCE].lower().encode("utf-32-le"), "<u4")
            codes = np.where(_letters()[codes], codes, 0)
            if not codes.any():
                continue
            codes = np.r_[0, codes, 0].astype(np.uint64)
            codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
            grams = codes[:len(codes) - self.n + 1].copy()
            for place in range(1, self.n):
                grams |= codes[place:len(codes) - self.n + 1 + place] << np.uint64(21 * place)
            grams, counts = np.unique(grams, return_counts=True)
            for k in range(0, len(grams), _VECTORS_KEPT // 2):
                part = grams[k:k + _VECTORS_KEPT // 2]
                if len(self.row) + len(part) > _VECTORS_KEPT:
                    self.row.clear()
                total += counts[k:k + len(part)].astype(np.float32) @ self.table[self._rows(part)]
        size = np.linalg.norm(total)
        return total / size if size else None


@lru_cache(maxsize=1)
def _profiler(dims: int, n: int) -> Profiler:
    return Profiler(dims, n)


def language_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang", dims: int = 512,
                        n: int = 3) -> dict[str, np.ndarray]:
    """The summed profile of each language over all of `docs`; texts without letters or language add nothing.

    Each task adds up its own texts, so what is shuffled is a vector per task and language.
    """
    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        profile = _profiler(dims, n)
        for batch in batches:
            for value, label in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                vector = profile(value)
                if vector is not None:
                    sums[label] = sums.get(label, 0) + vector
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])],
                                             ["lang", "profile"])

    sums = docs.where(F.col(lang).isNotNull()).select(text, lang) \
        .mapInArrow(add_up, "lang string, profile array<double>") \
        .select("lang", F.posexplode("profile").alias("place", "value")) \
        .groupBy("lang", "place").agg(F.sum("value").alias("value")) \
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("profile"))
    found = {row.lang: np.array([x.value for x in row.profile]) for row in sums.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                       n: int = 3) -> DataFrame:
    """Add `lang_pred` (string) and `score` (double), the nearest language and its cosine, not below 0.

    A text that is null or has no letter gets `und` and 0, as does every text if no language is
    known. Of equally near languages the first by name is taken.
    """
    names = list(prototypes)
    table = np.array([prototypes[k] for k in names])

    def start():
        def predict(texts: list) -> list:
            langs, scores = [], []
            for value in texts:
                vector = _profiler(table.shape[1], n)(value) if names else None
                near = None if vector is None else table @ vector
                langs.append("und" if near is None else names[int(near.argmax())])
                scores.append(0.0 if near is None else float(np.clip(near.max(), 0, 1)))
            return [langs, scores]
        return predict

    return add_columns(docs, text, "lang_pred string, score double", start)


def document_languages(spark: SparkSession, data_dir: str, per_language: int = 5000) -> DataFrame:
    """Predicted language of every document.

    Learned from about `per_language` documents of each known language outside the held-out quarter.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", held_out("doc_id", 4, 2))
    prototypes = language_prototypes(balanced_sample(docs.where("not held_out"), "lang", "doc_id", per_language))
    return identify_languages(docs.select("doc_id", "text", "held_out"), prototypes) \
        .select("doc_id", "held_out", "lang_pred", "score")
