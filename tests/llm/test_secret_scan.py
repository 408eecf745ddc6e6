"""Secret scans on texts whose credentials are all made up for the tests."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from shelfwatch.llm.secret_scan import find_secrets, guess_bits, listed, possible_words, spans_of

SCHEMA = "doc_id long, text string, base string, spans int"
KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef0123"


def _plain(text):
    """Secrets of known form, matched literally and filtered afterwards."""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


TEXTS = [None, "", f'é token = "{HEX}"', f"key {KEY} and {KEY[:17]}, {KEY}{KEY}", "password: short", "PASSWORD:long_enough_value",
         "secret: token: abcdefghijklmnop", "api_key='abc.def-ghi=jkl' apikey=abcdefghijkl", f"AKIA{KEY} {HEX}{KEY}",
         "paſsword=abcdefghijklmnop toKen=abcdefghijklmnop", HEX * 500, "😀" * 20 + f" passwd = {HEX}.",
         "the password is Xk9#vT2$qLw8", "the password is swordfish", "see https://me:Xk9vT2qLw8zR@host.example/a"]


def test_known_forms_equal_plain_matching():
    words = ["password", "Token", ":", "=", " ", "'", "abcdefghijkl", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "api_key"]
    for text in [*filter(None, TEXTS), *map("".join, itertools.product(words, repeat=4))]:
        assert spans_of(text)[0] == _plain(text)


def test_table(spark):
    rows = [(i, text, None, 1) for i, text in enumerate(TEXTS)] + [(None, TEXTS[2], None, 1)] + 2 * [(12, TEXTS[12], None, 1)]
    words = [(100 + i, "the password is swordfish and more words stand here", "", 0) for i in range(50)]
    found = find_secrets(spark.createDataFrame(rows + words, SCHEMA).repartition(3))
    found = found.select("doc_id", "base", "spans", listed("spans").alias("text")).collect()
    assert len(found) == len(rows) + len(words)
    for r in found:
        text = TEXTS[2] if r.doc_id is None else TEXTS[r.doc_id] if r.doc_id < 100 else ""
        assert [tuple(s) for s in r.base] == _plain(text or "")
        assert [s for s in r.spans if s.kind < 3] == r.base
    more = sorted((r.doc_id, TEXTS[r.doc_id][s.start:s.end]) for r in found for s in r.spans if s.kind == 3)
    assert more == [(12, "Xk9#vT2$qLw8")] * 3 + [(14, "Xk9vT2qLw8zR")]
    assert next(r.text for r in found if r.doc_id == 2) == f"assign:2:{2 + len('token = ') + 1 + len(HEX)},hex:11:31"


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


def _cheapest(value, words):
    """The cheapest division into words and single characters, over all divisions."""
    alone = lambda c: 3.4 if c.isdigit() else 4.7
    costs = []
    for cuts in itertools.product((0, 1), repeat=len(value) - 1):
        parts, last = [], 0
        for at in [i + 1 for i, cut in enumerate(cuts) if cut] + [len(value)]:
            parts, last = [*parts, value[last:at]], at
        price = lambda p: words.get(p, alone(p) if len(p) == 1 else float("inf"))
        costs.append(sum(map(price, parts)))
    return min(costs)


def test_guess_cost():
    words = {"horse": 9.0, "hor": 8.0, "rse": 5.0, "stable": 10.0, "tab": 6.0}
    for value in ("horse", "xhorsew", "stablehorse", "horsetab", "kvm"):
        assert abs(guess_bits(value, words) - _cheapest(value, words)) < 1e-9
    assert guess_bits("Horse", words) == 10 and guess_bits("hOrSe", words) == 11
    # Repeats, walks and dates cost little, however long they are.
    assert all(guess_bits(v, {}) < 25 for v in ("a" * 5000, "xyxyxyxyxyxyxyxy", "qwertyuiop", "abcdefghijk", "1987-06-05", "05.06.1987"))
    assert guess_bits("Xk9vT2qLw8zR", {}) > 45
    assert set(possible_words("ab1Cat!")) == {"cat"} and max(map(len, possible_words("z" * 40))) == 24
