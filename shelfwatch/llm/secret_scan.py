"""Find secrets in texts: keys of known form, and passwords that would be hard to guess.

A value in a credential context is priced by what it costs to guess: the cheapest way to put it together from
words, dates, repeats, keyboard walks and single characters. Words are priced by how often the corpus has them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import add_columns, read_table
from shelfwatch.session import shared_dir

# What a span is, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")
# Secrets of known form, with the group whose length counts and its least length.
_FORMS = (
    (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 12),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
# Values that stand where a credential is given: after its name, or between user name and host of a URL.
_NAMED = re.compile(r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _-]?key|credentials?|private[ _-]?key)"""
                    r"""["']?(?:\s*[:=]\s*|\s+is\s+)["'`]?([^\s"'`<>]{6,})""", re.A | re.I)
_LOGIN = re.compile(r"://[^\s/:@]+:([^\s/@]{6,})@")
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential")

_KEYS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_PLACE = {key: (row, column) for row, keys in enumerate(_KEYS) for column, key in enumerate(keys) if key != " "}
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
# Dates, and the bits that it takes to guess one.
_DATES = [(re.compile(f"(?=({form}))"), bits) for form, bits in (
    (_YEAR, 7), (rf"{_YEAR}([-/._]?){_MONTH}\2{_DAY}", 16), (rf"{_DAY}([-/._]?){_MONTH}\2{_YEAR}", 16),
    (rf"{_MONTH}([-/._]?){_DAY}\2{_YEAR}", 16), (rf"{_DAY}([-/._]?){_MONTH}\2\d\d", 15))]
_LETTERS = re.compile(r"[^\W\d_]+")
_WORD = range(3, 25)
_LONGEST_REPEAT = 8


def spans_of(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str]]]:
    """Secrets of known form as (start, kind, end), and further values in credential contexts as (start, end, value)."""
    found = sorted((m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(_FORMS)
                   for m in form.finditer(text) if len(m[group]) >= least)
    values = {}
    lower = text.lower()
    for form in [_NAMED] * any(hint in lower for hint in _HINTS) + [_LOGIN] * ("://" in text and "@" in text):
        for m in form.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            values[m.start(1), m.start(1) + len(value)] = value
    taken, at, further = 0, 0, []
    for (start, end), value in sorted(values.items()):
        while at < len(found) and found[at][0] < end:
            taken, at = max(taken, found[at][2]), at + 1
        if start >= taken and len(value) >= 6:
            further.append((start, end, value))
            taken = end
    return found, further


def _lower(value: str) -> str:
    """Lower case, character by character, so that places stay the same."""
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in value)


def possible_words(value: str) -> Iterator[str]:
    """Every run of 3 to 24 letters inside a value, in lower case."""
    for m in _LETTERS.finditer(_lower(value)):
        for at in range(len(m[0])):
            yield from (m[0][at:at + n] for n in _WORD if at + n <= len(m[0]))


def _links(value: str, i: int) -> set:
    """How a character may follow from those before it: as a repeat, the next of a sequence, or a neighbouring key."""
    found: set = {back for back in range(1, min(i, _LONGEST_REPEAT) + 1) if value[i] == value[i - back]}
    if i and abs(step := ord(value[i]) - ord(value[i - 1])) == 1 and value[i - 1:i + 1].isalnum():
        found.add(("next", step))
    here, last = _PLACE.get(value[i]), _PLACE.get(value[i - 1]) if i else None
    if here and last and here != last and max(abs(here[0] - last[0]), abs(here[1] - last[1])) == 1:
        found.add(("key", here[0] - last[0], here[1] - last[1]))
    return found


def guess_bits(value: str, words: dict[str, float]) -> float:
    """The bits that it takes to guess `value`, put together in the cheapest way.

    `words` has the bits of each known word. A repeat, sequence or keyboard walk costs its kind and length once,
    however long it goes on; a character by itself costs the choice among its like.
    """
    plain, ends = _lower(value), {}
    for form, bits in _DATES:
        for m in form.finditer(plain):
            ends.setdefault(m.end(1), []).append((m.start(1), bits))
    longest = max(map(len, words), default=0)
    best, going = [0.0], {}
    for i, char in enumerate(value):
        alone = 3.4 if char.isdigit() else 4.7 if char.isascii() and char.isalpha() else 5.1 if char.isascii() else 7.0
        going = {link: min(going.get(link, math.inf), best[i] + 6) for link in _links(plain, i)}
        choices = [best[i] + alone, *going.values(), *(best[at] + bits for at, bits in ends.get(i + 1, ()))]
        for at in range(max(0, i + 1 - longest), i - 1):
            if (bits := words.get(plain[at:i + 1])) is not None:
                part = value[at:i + 1]
                capitals = sum(map(str.isupper, part))
                choices.append(best[at] + bits + (capitals if 0 < capitals < len(part) else capitals > 0))
        best.append(min(choices))
    return best[-1]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) for each word of 3 to 24 letters in all whole texts, in lower case."""
    words = docs.select(F.explode(F.split(F.lower(text), r"\P{L}+")).alias("word"))
    return words.where(F.length("word").between(_WORD[0], _WORD[-1])).groupBy("word").agg(F.count("*").alias("n"))


def hard_to_guess(values: DataFrame, counts: DataFrame, least_bits: float) -> DataFrame:
    """The different values of `values` (value) that take `least_bits` or more to guess, with their `bits`.

    `counts` (word, n) prices the words. Only words that some value might hold are looked up.
    """
    values = values.select("value").distinct()

    def split(batches):
        for batch in batches:
            for value in batch.column(0).to_pylist():
                words = list(dict.fromkeys(possible_words(value)))
                yield pa.RecordBatch.from_arrays([pa.array([value] * len(words), pa.string()), pa.array(words, pa.string())],
                                                 ["value", "word"])

    total = counts.agg(F.sum("n")).first()[0] or 1
    known = values.mapInArrow(split, "value string, word string").join(counts, "word").groupBy("value") \
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))

    def start():
        return lambda rows: [[guess_bits(r["value"], {w["word"]: math.log2(total / w["n"]) for w in r["words"] or ()})
                              for r in rows]]

    priced = values.join(known, "value", "left").select("value", F.struct("value", "words").alias("both"))
    return add_columns(priced, "both", "bits double", start, keep_input=False).where(F.col("bits") >= least_bits)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_bits: float = 33.0) -> DataFrame:
    """Return (doc_id, base, spans) for each row of `docs`: arrays of (start, kind, end), in code points, end exclusive.

    `base` has the secrets of known form: kind 0 for assigned values, 1 for access keys and 2 for long hexadecimal
    numbers. `spans` has these and, as kind 3, each further value in a credential context that would take
    2**`least_bits` guesses or more (33 bits: ten billion). Null and empty texts have none. Repeated rows each
    get a row.
    """
    shared_dir(docs.sparkSession)
    span = "array<struct<start: int, kind: int, end: int>>"

    def start():
        def scan(texts):
            found = [spans_of(text or "") for text in texts]
            return [[[dict(zip(("start", "kind", "end"), s)) for s in base] for base, _ in found],
                    [[dict(zip(("start", "end", "value"), s)) for s in further] for _, further in found]]
        return scan

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                      F.xxhash64(doc_id, text).alias("k1"), F.xxhash64(F.lit(7), text, doc_id).alias("k2"))
    found = add_columns(own, "text", f"base {span}, further array<struct<start: int, end: int, value: string>>", start,
                        keep_input=False).checkpoint()
    values = found.select("k1", "k2", F.explode("further").alias("at")).select("k1", "k2", "at.*")
    hard = hard_to_guess(values, word_counts(docs, text).checkpoint(), least_bits)
    more = values.join(hard, "value").groupBy("k1", "k2").agg(
        F.collect_set(F.struct("start", F.lit(3).alias("kind"), "end")).alias("more"))
    return found.join(more, ["k1", "k2"], "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(span)))).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each known form in every document, and all spans."""
    n = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", n(0).alias("n_assign"), n(1).alias("n_access"), n(2).alias("n_hex"),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
