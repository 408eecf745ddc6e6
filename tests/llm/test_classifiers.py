"""Language, quality and toxicity on texts made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from shelfwatch.llm import language_id, quality, toxicity

ODD = [(900, None), (901, ""), (902, "12 ... 34"), (903, "ab " * 60_000)]


def texts(letters: str, seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(80)) for _ in range(n)]


def frame(spark, rows):
    """Extra columns bear the names of outputs."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, score string, Predicted string")


def test_languages_of_unseen_texts(spark):
    groups = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "жзийклмн"}
    rows = [(i, t, k) for k, letters in groups.items() for i, t in enumerate(texts(letters, ord(k[0]), 30))]
    rows += [(99, None, "aa"), (98, "words without language", None)]
    learned = language_id.language_prototypes(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert list(learned) == ["aa", "bb", "cc"]
    unseen = [(100 * n + i, t) for n, letters in enumerate(groups.values()) for i, t in enumerate(texts(letters, n, 20))]
    got = {r.doc_id: r for r in language_id.identify_languages(frame(spark, unseen + ODD), learned).collect()}
    assert all(got[i].lang_pred == list(groups)[i // 100] and 0 < got[i].score <= 1 for i, _ in unseen)
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in language_id.identify_languages(frame(spark, unseen), {}).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    good = texts("abcdefghij", 1, 60)
    junk = [" ".join(w + "%%%" for w in t.split()) for t in texts("abcdefghij", 2, 60)]
    rows = [(i, t) for i, t in enumerate(good + junk)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None)], "doc_id long, quality int")
    network = quality.train_quality(frame(spark, rows), labels)
    got = {r.doc_id: r for r in quality.score_quality(frame(spark, rows + ODD), network).collect()}
    assert sum(got[i].predicted == (i < 60) for i in range(1, 120, 2)) >= 57
    assert len(got) == 124 and all(0 <= r.score <= 1 for r in got.values())
    assert quality.train_quality(frame(spark, rows), labels.limit(0)) == 0.5


def test_long_texts_are_read_to_their_end():
    good, junk = " ".join(texts("abcdefghij", 3, 40)), "%%% " * 20
    network = quality.fit([good[:900], good[900:1800], junk, "%%% " * 9], [1, 1, 0, 0], steps=400)
    long = (good * 100)[:2_500_000]
    assert network.score(long) > 0.7 > 0.5 > network.score(long + junk)


@pytest.fixture(scope="module")
def plain():
    """Made-up insults: `grobnik` and its relatives."""
    clean, mild = texts("abcdeilnorstu", 5, 120), texts("abcdeilnorstu", 6, 60)
    return clean, [t + f" grobnik{'aeiou'[i % 5]} " + t[::-1] for i, t in enumerate(mild)]


def test_disguised_insults_are_found(spark, plain):
    clean, toxic = plain
    rows = list(enumerate(clean + toxic))
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i >= 120)) for i, _ in rows if i % 3], "doc_id long, toxic int")
    model = toxicity.character_model(docs)
    known = toxicity.toxic_marks(docs, labels, model)
    assert "grobni" in known
    hidden = [(500, "such a gr0bn1ka here"), (501, "you g r o b n i k a"), (502, "grooooobnika!"), (503, "nothing of it, 100 %")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, rows + hidden + ODD), model, known).collect()}
    assert [got[i].predicted for i in (500, 501, 502, 503)] == [1, 1, 1, 0]
    assert all(got[i].predicted == 1 for i in range(120, 180)) and sum(got[i].predicted for i in range(120)) <= 3
    assert got[900].score == got[901].score == 0
    assert toxicity.toxic_marks(docs, labels.limit(0), model) == {}


def test_insults_set_apart_beside_other_words(spark, plain):
    """The disguised texts are made up for the test."""
    clean, toxic = plain
    docs = frame(spark, list(enumerate(clean + toxic)))
    model, known = toxicity.character_model(docs), {"grobnika$": 0.9, "grobni": 0.9}
    near = clean[0].split()[:2]
    hidden = ["you are a g r o b n i k a", " ".join(near[0] + "grobnika"), " ".join("grobnika" + near[1]),
              " ".join(near[0] + "grobnika" + near[1]), "g  r  o  b  n  i  k  a", "g - r - 0 - b - n - 1 - k - a",
              "(g r o b n i k a)", "g r o b n i k u"]
    rows = list(enumerate(hidden + [" ".join(near[0] + near[1])]))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame(spark, rows), model, known).collect()}
    assert [got[i] for i, _ in rows] == [1] * len(hidden) + [0]


def test_short_and_grouped_letters(spark, plain):
    """The disguised texts are made up for the test."""
    clean, toxic = plain
    docs = frame(spark, list(enumerate(clean + toxic)))
    model, known = toxicity.character_model(docs), {"grobnika$": 0.9, "idi$": 0.9, "grobni": 0.9, "b" * 50 + "$": 0.9}
    hidden = ["i d i", "gr ob ni ka", "g ro b n ik a", "gr o bn i ka", " ".join("b" * 50)]
    short = [w for t in clean for w in t.split() if len(w) == 2]
    rows = list(enumerate(hidden + [" ".join(short[k:k + 6]) for k in range(0, 240, 6)]))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame(spark, rows), model, known).collect()}
    assert [got[i] for i in range(4)] == [1] * 4 and sum(got[i] for i in range(5, len(rows))) == 0


def test_restored_word_is_the_best_of_all_readings(spark, plain):
    model = toxicity.character_model(frame(spark, list(enumerate(plain[0]))))

    def price(texts_and_costs):
        codes = [0, 0, *toxicity.symbols("".join(t for t, _ in texts_and_costs)).tolist()]
        return sum(model.log[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:])) + model.log[codes[-2]][codes[-1]][0] \
            - sum(cost for _, cost in texts_and_costs)

    for word in ("1l1", "gr0b", "b00", "ss5s", "a1b3", "||o", "lllo0", "7r3e"):
        parts = [model._readings(m, 0, 1.0, 0.5, 3.0) for m in toxicity._PARTS.finditer(word)]
        best = max(itertools.product(*parts), key=price)
        assert price(best) == pytest.approx(max(price(c) for c in itertools.product(*parts)
                                                if "".join(t for t, _ in c) == model.restore(word)[0]))


def test_scores_do_not_depend_on_partitions(spark, plain):
    docs = frame(spark, list(enumerate(plain[0] + plain[1])))
    one, many = (toxicity.character_model(docs.repartition(n)) for n in (1, 200))
    assert one.words == many.words and one.log == many.log
    assert len(one.words) == len({w for t in plain[0] + plain[1] for w in t.split()})


def test_long_disguises_are_decoded(spark, plain):
    """The disguised texts are made up for the test."""
    clean, toxic = plain
    docs = frame(spark, list(enumerate(clean + toxic)))
    model, known = toxicity.character_model(docs), {"grobnika$": 0.9}
    sentence = "".join(clean[0].split()[:12])
    long = "".join("".join(t.split()) for t in clean[:20])
    hidden = [" ".join(sentence + "grobnika" + sentence), "gr" + "o" * 90 + "bnika", " ".join("gr" + "o" * 90 + "bnika"),
              " ".join(long + "grobnika")]
    rows = list(enumerate(hidden + [" ".join(long)]))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame(spark, rows), model, known).collect()}
    assert [got[i] for i, _ in rows] == [1] * len(hidden) + [0]
