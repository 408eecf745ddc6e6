"""Fill-in-middle outputs against the same assembled in one piece."""

from __future__ import annotations

import hashlib

from shelfwatch.llm.fill_in_middle import division, fill_in_middle, pieces, restored

SCHEMA = "doc_id long, text string, n string, form int"


def _expected(doc_id, text):
    """The output by plain slicing."""
    text = text or ""
    draws = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(draws[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or three % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if four % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def _digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_outputs_equal_plain_slicing(spark):
    texts = [None, "", "a", "ab", "é😀z" * 40, "<P>", "x <M> y", "ends in <S", "P>a<", "line\nline\r\n\t", "w" * 5000]
    rows = [(i, texts[i % len(texts)], "kept out", 1) for i in range(120)]
    rows += [(None, "no id", None, None), (7, "same id, other text", None, None)] + 3 * [(8, "repeated row " * 30, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = fill_in_middle(docs, size=7).collect()
    expected = [(doc_id, *(made := _expected(doc_id, text)), _digest(made[-1]), _digest(text)) for doc_id, text, *_ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert all(restored(r.output, r.form) == text for r in found for doc_id, text, *_ in rows
               if doc_id == r.doc_id and _digest(text) == r.restored_sha256 and text)
    without = fill_in_middle(docs, keep_output=False)
    assert "output" not in without.columns
    assert sorted(map(tuple, without.collect()), key=str) == sorted((e[:5] + e[6:] for e in expected), key=str)


def test_pieces_are_small_and_join_to_the_output():
    text = "abcdefghij" * 100
    for doc_id in map(str, range(50)):
        made = list(pieces(text, *division(doc_id, text), 64))
        assert "".join(made) == _expected(doc_id, text)[-1] and max(map(len, made)) <= 64 + 3


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
