"""Text operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pytest
import tiktoken
import xxhash

from shelfwatch.llm import byte_bpe, decontamination, simhash, substring_dedup

SCHEMA = "doc_id long, text string, n_words string, simhash string, place string, n_chars long"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, blank, short, very long, repeated and overlapping texts; the extra columns bear names of outputs."""
    shared, long = words(1, 60), words(2, 30_000)
    texts = [None, "", " \n\t", "one", "One", "a b", shared, words(3, 20) + " " + shared + "\n" + words(4, 20),
             shared.replace(" ", "  ", 5), "tick " * 50, long, long + " end", words(5, 34), words(5, 34), words(6, 300)]
    return spark.createDataFrame([(i, t, "x", "y", "z", None) for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages_match_brute_force(docs):
    rows = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    counts = Counter(tuple(w[i:i + 35]) for w in rows.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, sketch_bits=16).collect()}
    assert set(got) == set(rows)
    for k, w in rows.items():
        drop = set()
        for i in range(len(w) - 34):
            if counts[tuple(w[i:i + 35])] > 1:
                drop.update(range(i, i + 35))
        kept = b" ".join(x for i, x in enumerate(w) if i not in drop)
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(drop))
        assert got[k].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert b" ".join((got[k].text or "").encode().split()) == kept and got[k].place == "z"
    assert got[0].text is None and got[9].n_removed == 50


def test_simhash_groups_match_brute_force(docs, spark):
    near = spark.createDataFrame([(100 + i, words(6, 300 + i), "", "", "", 0) for i in range(4)], SCHEMA)
    both = docs.unionByName(near)
    prints = {}
    for r in both.collect():
        w = (r.text or "").encode().lower().split()
        runs = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.simhash % (1 << 64), r.component_id) for r in simhash.near_duplicates(both).collect()}
    assert got == {k: (prints[k], root[k]) for k in prints}


def test_sketch_rules_out_as_much_in_a_larger_corpus(spark):
    windows = substring_dedup.Windows(35, 12)
    full = []
    for n in (20, 200):
        docs = spark.createDataFrame([(words(1000 + i, 2000),) for i in range(n)], "text string").repartition(3)
        bits = substring_dedup.sketch_size(docs, "text", windows, 30)
        sketch = substring_dedup.repeated_anchor_sketch(docs, "text", windows, bits, 2)
        text = substring_dedup.Words(words(5, 20_000))
        full.append(substring_dedup._maybe_repeated(windows.anchors(text, text.joined())[0], sketch, bits, 2).mean())
        assert len(sketch) == 2 * 2 ** bits / 8
    assert max(full) < 0.02


def test_every_close_pair_of_fingerprints_is_found(spark):
    draw = random.Random(7)
    base = [draw.getrandbits(64) for _ in range(20)]
    near = [x ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for x in base]
    far = [x ^ 0b111 for x in base]
    signed = {x - (1 << 64) if x >> 63 else x for x in base + near + far}
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    found = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "simhash long")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_match_the_reference_encoder_and_decode(docs, spark, vocabulary):
    tokens = byte_bpe.read_ranks(vocabulary)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                                 special_tokens={})
    odd = ["it's  3½ 日本語 🎉\x00\x1c\x85\n\n ", "<|endoftext|>", "▁▁ don'T", "x" * 50_000, "  a\u00a0b²"]
    both = docs.unionByName(spark.createDataFrame([(100 + i, t, "", "", "", 0) for i, t in enumerate(odd)], SCHEMA))
    model = byte_bpe.piece_model(tokens)
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(both, model), model).collect():
        ids = expected.encode_ordinary(r.text or "")
        assert bytes(r.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids) and r.n_tokens == len(ids)
        assert bytes(r.decoded) == (r.text or "").encode()
    at_once = byte_bpe.encode_documents(both, model, keep_text=False, decode=True)
    assert "text" not in at_once.columns
    assert {r.doc_id: bytes(r.decoded) for r in at_once.collect()} == \
        {r.doc_id: (r.text or "").encode() for r in both.collect()}


def test_passages_are_found_within_the_edit_budget(spark):
    passage = words(21, 50).replace("é", "f")
    size = len(passage.encode())
    edited = passage[:40] + "Q" + passage[41:90] + passage[91:]
    garbled = "".join("Q" if i % 8 == 0 else c for i, c in enumerate(passage))
    texts = {1: f"{words(22, 80)} {passage.upper()} {words(23, 9)}", 2: f"{words(24, 5000)}\n{edited}", 3: garbled,
             4: passage[:size // 2], 5: None, 6: "", 7: passage.replace(" ", "\n "), 8: words(25, 500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "short"), (1, passage)],
                                      "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 0), (2, 1, 2), (7, 1, 0)}
    in_blocks = decontamination.contaminated_documents(docs, benchmark, block_chars=100)
    assert sorted(in_blocks.collect()) == sorted(found.collect())
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def _least_edits(passage: bytes, text: bytes) -> int:
    """Edits that turn `passage` into some part of `text`, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


@pytest.mark.parametrize("listed", [1 << 20, 0])
def test_passages_equal_a_plain_search(monkeypatch, listed):
    """Both ways to count shared runs, on texts and passages with long repeats."""
    monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", listed)
    monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", 3)
    draw = random.Random(31)
    piece = lambda: draw.choice(["-" * draw.randint(5, 40), "-=" * draw.randint(3, 20), "| a " * draw.randint(2, 9),
                                 "".join(draw.choices("abcdef", k=draw.randint(3, 25)))])
    items = [(i, "".join(piece() for _ in range(4))[:90]) for i in range(12)] + [(20, "short of it"), (21, "exactly 21 bytes long")]
    finder = decontamination.Finder(items, 0.05)
    hits = 0
    for _ in range(60):
        own = list(decontamination.normal(draw.choice(items)[1]))
        for _ in range(draw.randint(0, 5)):
            own[draw.randrange(len(own))] = draw.choice(["", "x", "-", "yz"])
        text = decontamination.normal(piece() + "".join(own) + piece())
        expected = {}
        for k, item in items:
            data = decontamination.normal(item).encode()
            edits = _least_edits(data, text.encode())
            if len(data) >= 12 and edits <= (int(len(data) * 0.05) if len(data) >= 24 else 0):
                expected[k] = edits
        assert dict(finder(text)) == expected
        hits += len(expected)
    assert hits > 30


def test_long_table_rules_take_little_memory():
    finder = decontamination.Finder([(i, "-" * 400) for i in range(20)] + [(30, "-" * 200 + " heading " + "-" * 200)], 0.05)
    tracemalloc.start()
    assert dict(finder("-" * 300_000)) == dict.fromkeys(range(20), 0) | {30: 9}
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_empty_tables(docs, vocabulary, spark):
    none = docs.limit(0)
    model = byte_bpe.vocabulary_model(os.path.dirname(vocabulary))
    for made in (substring_dedup.remove_repeated_passages(none, sketch_bits=10), simhash.near_duplicates(none),
                 byte_bpe.encode_documents(none, model)):
        assert made.count() == 0
