"""Toxicity of texts whose insults may be disguised.

Suspicious words are read as a noisy form of plain ones: a digit or sign may stand for a
letter, letters may be repeated or set apart. The likeliest reading under a character
model of the corpus is found first, then the restored words are scored.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from copy import copy
from functools import lru_cache
from itertools import accumulate, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import add_columns, read_table
from shelfwatch.llm.labelled import balanced_sample, held_out
from shelfwatch.session import shared_dir

# Letters that a sign often stands for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
         "!": "i", "+": "t", "|": "il"}
_SIGN = "".join(map(re.escape, SIGNS))
_CHAR = r"(?:[^\W_]|[@$!+|])"
# A word with a sign before or between letters, or with a letter three times in a row.
_DISGUISED = re.compile(rf"(?<![\w@$!+|])(?={_CHAR}*[{_SIGN}][^\W\d_]|[^\W\d_]*([^\W\d_])\1\1){_CHAR}++")
# Single letters or signs set apart, or pairs of them, at least three of either.
_GAP = r"[\s.\-_*]"
_SPACED = re.compile(rf"(?<![^\W_])(?:{_CHAR}{{1,2}}{_GAP}++){{2,}}{_CHAR}{{1,2}}(?![^\W_]|[@$!+|]+[^\W_])")
_PIECES = re.compile(rf"{_CHAR}+")
# A character with its repeats, which may be set apart, and the gap after them.
_PARTS = re.compile(rf"(.)((?:{_GAP}*+\1)*)({_GAP}*)", re.S)
_WORDS = re.compile(r"[^\W\d_]+")
_SYMBOLS = 64
_STEMS = (4, 5, 6)
# Characters decoded at once, and how many more are looked at to choose their readings.
_PIECE, _AHEAD = 2000, 50
# The longest new word that letters set apart are read as; known words may be longer.
_LONGEST = 40
_WORDS_AT_ONCE = 200_000
# A word of one or two letters is common if it makes up one in ten thousand words.
_COMMON = math.log(1e-4)


def symbols(text: str) -> np.ndarray:
    """A number for each character: 0 between words, 1 to 26 for a to z, 27 to 63 for other letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.int64)
    plain = (codes >= 97) & (codes <= 122)
    return np.where(plain, codes - 96, np.where(codes >= 0xAA, 27 + codes % 37, 0))


class CharacterModel:
    """Log-probability of a character after the two before it, from counts of triples, and of common words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        three = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS).astype(np.float64)
        two = three.sum(axis=0)
        one = two.sum(axis=0) + 1
        pair = (two + 20 * one / one.sum()) / (two.sum(axis=1, keepdims=True) + 20)
        self.log = np.log((three + 5 * pair) / (three.sum(axis=2, keepdims=True) + 5)).tolist()
        total = sum((words or {}).values())
        self.words = {word: math.log(n / total) for word, n in (words or {}).items()}
        self.lengths = sorted(set(map(len, self.words)))

    def with_words(self, words: Iterable[str]) -> CharacterModel:
        """The same model that also knows `words`, as likely as the rarest if they are new."""
        more = copy(self)
        more.words = dict.fromkeys(words, min(self.words.values(), default=-10.0)) | self.words
        more.lengths = sorted(set(map(len, more.words)))
        return more

    def restore(self, run: str, sign_cost: float = 1.0, repeat_cost: float = 0.5, gap_cost: float = 3.0) -> list[str]:
        """The likeliest plain words of a disguised word or of letters set apart.

        The letters are the best path through the lattice of readings, where each gap is either dropped
        or a space between words; a gap wider than the narrowest costs `gap_cost` to drop. Letters set
        apart are then divided into the likeliest words, and also returned as one where they are few
        enough, which may be a new form of a known word. Long runs are decoded piece by piece, each
        going on from the readings chosen before it.
        """
        run = run.lower()
        narrow = min(map(len, re.findall(f"{_GAP}+", run)), default=0)
        matches, text, last, wide = _PARTS.finditer(run), [], (0, 0), []
        parts = list(islice(matches, _PIECE + _AHEAD))
        while parts:
            chosen = self._path([self._readings(m, narrow, sign_cost, repeat_cost, gap_cost) for m in parts], last)
            done = len(parts) if len(parts) <= _AHEAD else min(_PIECE, len(parts))
            text += chosen[:done]
            wide += [len(m[3]) > narrow for m in parts[:done]]
            last = tuple([0, 0, *symbols("".join(text[-2:])).tolist()][-2:])
            parts = parts[done:] + list(islice(matches, done))
        if not narrow:
            return ["".join(text)]
        letters = [part.replace(" ", "") for part in text]
        ends = compress(accumulate(map(len, letters)), wide)
        words, whole = self._divided("".join(letters), set(ends), gap_cost), "".join(letters)
        return words + [whole] * (len(words) > 1 and len(whole) <= max(_LONGEST, *self.lengths[-1:]))

    def _divided(self, letters: str, wide: set[int], gap_cost: float, new_word: float = 4.0) -> list[str]:
        """The likeliest words that make up `letters`; one not among the common words costs `new_word` more than its letters."""
        found, start = [], 0
        while start < len(letters):
            piece = letters[start:start + _PIECE + _AHEAD]
            codes = [0, 0, *symbols(piece).tolist()]
            # Price of all letters up to each place, and of the wide gaps passed.
            inner = [0.0, *accumulate(self.log[x][y][z] for x, y, z in zip(codes, codes[1:], codes[2:]))]
            gaps = [0, *accumulate(start + k in wide for k in range(1, len(piece) + 1))]
            best = [(0.0, 0)]
            for end in range(1, len(piece) + 1):
                choices = []
                long = [end - n for n in self.lengths[bisect_right(self.lengths, _LONGEST):] if n <= end]
                for at in [*long, *range(max(0, end - _LONGEST), end)]:
                    price = self.words.get(piece[at:end])
                    if price is None and end - at > _LONGEST:
                        continue
                    if price is None:
                        a, b = codes[at + 2], codes[at + 3] if end - at > 1 else 0
                        price = self.log[0][0][a] - new_word + (self.log[0][a][b] if b else 0) \
                            + inner[end] - inner[min(at + 2, end)] + self.log[codes[end] if end - at > 1 else 0][codes[end + 1]][0]
                    choices.append((best[at][0] + price - gap_cost * (gaps[end - 1] - gaps[at]), at))
                best.append(max(choices))
            ends = [len(piece)]
            while ends[-1]:
                ends.append(best[ends[-1]][1])
            ends = ends[::-1]
            if start + len(piece) < len(letters):
                ends = [end for end in ends if end <= _PIECE]
            found += [piece[a:b] for a, b in zip(ends, ends[1:])]
            start += ends[-1]
        return found

    @staticmethod
    def _readings(part: re.Match, narrow: int, sign_cost: float, repeat_cost: float,
                  gap_cost: float) -> list[tuple[str, float]]:
        """What a character with its repeats and the gap after them may stand for, each with its cost."""
        char, repeats, gap = part.groups()
        n = 1 + repeats.count(char)
        found = []
        for letter in SIGNS.get(char, char):
            cost = sign_cost * (letter != char) * min(n, 2) + repeat_cost * (n > 2)
            found += [(letter * times, cost + 3 * (times < n == 2)) for times in range(1, min(n, 2) + 1)]
            if len(repeats) >= n:
                found += [(f"{letter * a} {letter * b}", cost) for a, b in ((1, 1), (1, 2), (2, 1)) if a + b <= n]
        if not gap:
            return found
        return [(text + space, cost + gap_cost * (not space and len(gap) > narrow))
                for text, cost in found for space in ("", " ")]

    def _path(self, parts: list[list[tuple[str, float]]], last: tuple[int, int]) -> list[str]:
        """The likeliest reading of each part, after two characters with the codes `last`."""
        best = {last: (0.0, None)}
        for readings in parts:
            ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for text, cost in readings:
                codes = _codes(text)
                for (x, y), (score, path) in best.items():
                    total = score - cost
                    for code in codes:
                        total += self.log[x][y][code]
                        x, y = y, code
                    if (x, y) not in ahead or total > ahead[x, y][0]:
                        ahead[x, y] = total, (path, text)
            best = ahead
        # The end of a word is priced once, whether or not a space was read there.
        path = max(((score + (self.log[a][b][0] if b else 0), path) for (a, b), (score, path) in best.items()),
                   key=lambda found: found[0])[1]
        chosen = []
        while path:
            path, text = path
            chosen.append(text)
        return chosen[::-1]


@lru_cache(maxsize=10_000)
def _codes(text: str) -> tuple[int, ...]:
    return tuple(symbols(text).tolist())


def character_model(docs: DataFrame, text: str = "text", least_share: float = 1e-6) -> CharacterModel:
    """Count character triples and words over all whole texts; each task sends the sums of its own.

    Common words are those that make up `least_share` of all words or more, so there can't be more than
    1 / `least_share` of them, however large the corpus.
    """
    shared_dir(docs.sparkSession)

    def of_words(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(words), pa.int32()), pa.array(words.keys(), pa.string()),
                                           pa.array(words.values(), pa.int64())], ["code", "word", "n"])

    def count(batches):
        sums, words = np.zeros(_SYMBOLS ** 3, np.int64), Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                lower = (value or "").lower()
                words.update(_WORDS.findall(lower) if len(lower) < 1 << 20 else (m[0] for m in _WORDS.finditer(lower)))
                if len(words) > _WORDS_AT_ONCE:
                    yield of_words(words)
                    words = Counter()
                for at in range(0, len(value or ""), 1 << 20):
                    codes = np.r_[0, 0, symbols(value[at:at + (1 << 20)]), 0]
                    sums += 0 if len(codes) < 4 else np.bincount(
                        codes[:-2] * _SYMBOLS ** 2 + codes[1:-1] * _SYMBOLS + codes[2:], minlength=len(sums)) \
                        if len(codes) > 50_000 else _added(sums, codes)
        codes = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.nulls(len(codes), pa.string()),
                                          pa.array(sums[codes])], ["code", "word", "n"])
        yield of_words(words)

    found = docs.select(text).mapInArrow(count, "code int, word string, n long").groupBy("code", "word") \
        .agg(F.sum("n").alias("n")).checkpoint()
    counts = np.zeros(_SYMBOLS ** 3, np.int64)
    for code, n in found.where("code is not null").select("code", "n").collect():
        counts[code] = n
    words = found.where("word is not null").select("word", "n")
    least = (words.agg(F.sum("n")).first()[0] or 0) * least_share
    return CharacterModel(counts, dict(map(tuple, words.where(F.col("n") >= least).orderBy("word").collect())))


def _added(sums: np.ndarray, codes: np.ndarray) -> int:
    """Add the triples of a short text in place."""
    np.add.at(sums, codes[:-2] * _SYMBOLS ** 2 + codes[1:-1] * _SYMBOLS + codes[2:], 1)
    return 0


class Reader:
    """The words of a text, with disguised ones restored."""

    def __init__(self, model: CharacterModel):
        self._known = model.words
        self._decode = model.restore
        self._restore = lru_cache(maxsize=100_000)(model.restore)

    def restored(self, text: str) -> list[tuple[str, str]]:
        """Each disguised word in plain form, with the characters before it.

        Single letters in a row always are one. Where pairs are among them, each may also be a common word, as in "it is so".
        """
        return [(word, text[max(0, m.start() - 12):m.start()])
                for pattern in (_DISGUISED, _SPACED) for m in pattern.finditer(text)
                if pattern is _DISGUISED or self._set_apart(_PIECES.findall(m[0].lower()))
                for word in (self._restore if len(m[0]) <= 60 else self._decode)(m[0])]

    def _set_apart(self, pieces: list[str]) -> bool:
        return max(map(len, pieces)) == 1 or min(self._known.get(piece, -math.inf) for piece in pieces) < _COMMON

    def words(self, text: str | None) -> set[str]:
        """The distinct words."""
        return set(_WORDS.findall((text or "").lower())).union(word for word, _ in self.restored(text or ""))

    def places(self, text: str | None) -> set[tuple[str, int]]:
        """Each word with a hash of its neighbours, which copies of a passage have in common."""
        plain = ["", *_WORDS.findall((text or "").lower()), ""]
        around = [(word, f"{a} {b}") for a, word, b in zip(plain, plain[1:], plain[2:])]
        return {(word, zlib.crc32(near.encode())) for word, near in around + self.restored(text or "")}


def marks(word: str) -> list[str]:
    """What a word is known by: itself and its first letters."""
    return [word + "$", *[word[:n] for n in _STEMS if len(word) >= n]]


def toxic_marks(docs: DataFrame, labels: DataFrame, model: CharacterModel, per_label: int = 3000,
                label: str = "toxic") -> dict[str, float]:
    """Marks that tell toxic documents, each with the share of toxic places among those where it occurs.

    Learned from about `per_label` documents of each label. A place is a word with its neighbours,
    counted once however many copies of the passage there are, and as clean if any clean document
    has it. A mark is taken if it is so much commoner in toxic documents that chance would hardly
    make one such mark among all. Without labels of both kinds there are none.
    """
    chosen = balanced_sample(labels.select("doc_id", F.col(label).cast("int").alias("label")), "label", "doc_id",
                             per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def spell(batches):
        read = Reader(model)
        for batch in batches:
            for value, toxic in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                words, near = zip(*found, strict=True) if (found := read.places(value)) else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array(near, pa.int64()), pa.array([toxic] * len(words), pa.int32())],
                    ["word", "near", "toxic"])

    stems = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in _STEMS]
    words = sample.mapInArrow(spell, "word string, near long, toxic int") \
        .groupBy("word", "near").agg(F.min("toxic").alias("toxic")) \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).checkpoint()
    toxic, clean = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return {}
    share, all_marks = toxic / (toxic + clean), Observation()
    gain = F.expr(f"toxic * ln(toxic / (toxic + clean) / {share!r}D)"
                  f" + if(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - share!r}D))")
    kept = words.select(F.explode(F.array(F.concat("word", F.lit("$")), *stems)).alias("mark"), "toxic", "clean") \
        .where("mark is not null").groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .observe(all_marks, F.count("*").alias("n")).where("toxic > 4 * clean").withColumn("gain", gain) \
        .where("gain > 5").collect()
    least = math.log(all_marks.get["n"]) + 1
    return {r.mark: (r.toxic + 0.5) / (r.toxic + r.clean + 1) for r in kept if r.gain > least}


def score_toxicity(docs: DataFrame, model: CharacterModel, known: dict[str, float], text: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """Add `score` (double: chance that at least one word is toxic) and `predicted` (int, 1 from `threshold` on).

    Null and empty texts score 0. Columns of those names are replaced.
    """
    taught = model.with_words(mark[:-1] for mark in known if mark.endswith("$"))

    def start():
        read = Reader(taught)

        def score(value: str | None) -> float:
            clean = 1.0
            for word in read.words(value):
                if hits := [known[m] for m in marks(word) if m in known]:
                    clean *= 1 - max(hits)
            return 1 - clean
        return lambda texts: [[score(t) for t in texts]]

    return add_columns(docs, text, "score double", start) \
        .drop("predicted").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    model = character_model(docs)
    return score_toxicity(docs.withColumn("held_out", held_out("doc_id", 5, 0)), model,
                          toxic_marks(docs, labels, model)).select("doc_id", "held_out", "score", "predicted")
