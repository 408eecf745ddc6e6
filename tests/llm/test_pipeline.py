"""The stages of the corpus pipeline on documents made up for the tests, with missing and repeated ids."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(2, 8))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


def ids_and_texts(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, words(1, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_language_stage_drops_texts_without_letters(spark, folder):
    rows = [(i, words(i, 60)) for i in range(10)]
    odd = [(20, None), (21, ""), (22, "12 - 3"), (None, words(30, 60)), (None, None)]
    assert ids_and_texts(cp.known_language(spark, frame(spark, rows + odd), folder)) == sorted(rows + [odd[3]], key=str)


def test_one_document_of_each_group_stays(spark, folder):
    a, b, c, d = (words(k, 60) for k in range(40, 44))
    rows = [(5, a), (3, a), (12, a), (None, a), (7, b), (7, c), (7, b), (None, d), (None, d), (None, words(50, 60))]
    found = ids_and_texts(cp.one_of_each_group(spark, frame(spark, rows), folder))
    assert found == sorted([(3, a), (7, b), (7, c), (None, d), (None, words(50, 60))], key=str)


def test_passages_that_repeat_are_cut(spark, folder):
    shared, own = words(60, 50), [words(k, 20) for k in (61, 62, 63)]
    rows = [(1, f"{own[0]} {shared}"), (None, f"{shared} {own[1]}"), (2, own[2]), (4, None)]
    found = cp.without_repeats(spark, frame(spark, rows), folder)
    assert ids_and_texts(found) == sorted([(1, own[0]), (None, own[1]), (2, own[2]), (4, None)], key=str)
    assert all(r.n_chars == len(r.text or "") for r in found.collect())


def test_only_leaking_documents_go(spark, folder):
    leak = f"{words(70, 30)} {words(1, 40)} {words(71, 30)}"
    clean = [(None, words(72, 50)), (3, words(73, 50)), (4, None)]
    rows = [(None, leak), (3, leak), *clean]
    assert ids_and_texts(cp.without_benchmark(spark, frame(spark, rows), folder)) == sorted(clean, key=str)


def test_tokens_come_last(spark, folder):
    found = cp.encoded(spark, frame(spark, [(1, "some text"), (None, None)]), folder).collect()
    assert [(r.doc_id, r.n_tokens > 0) for r in sorted(found, key=str)] == [(1, True), (None, False)]


def test_empty_documents_pass_through_all_stages(spark, folder):
    docs = frame(spark, [(1, "x")]).limit(0)
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
