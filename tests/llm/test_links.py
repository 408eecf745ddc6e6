"""Components, vectors, pages and the pipeline on rows made up for the tests."""

from __future__ import annotations

import inspect
import random

import numpy as np
import pytest

from shelfwatch.llm import components, url_filter, vector_dedup


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star, ring = [(100, i) for i in range(101, 160)], [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links = chain + star + ring + chain[:5] + [(7, 7), (None, 3), (500, 500)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in range(200, 209)}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(150, 16))
    near = np.repeat(base[:30], 6, axis=0) + draw.normal(size=(180, 16)) * 0.09
    table = np.r_[base, near, base[:5], 3 * base[5:8]]
    label = [int(x) for x in draw.integers(0, 2, len(table))]
    rows = [(i, v.tolist(), k, "x") for i, (v, k) in enumerate(zip(table, label))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, base[0].tolist()]
    rows += [(1000 + i, v, None if i == 6 else 0, "x") for i, v in enumerate(odd)] + [(1100, [1.0, 2.0], 0, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, leaf string")
    own = table / np.linalg.norm(table, axis=1, keepdims=True)
    linked = (own @ own.T >= 0.98) & (np.array(label)[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(len(table))
    for _ in range(len(table)):
        root = np.minimum(root, np.where(linked, root, len(table)).min(axis=1))
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df, leaf_size=60, part=25).collect()}
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(table))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(table))] == root.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in [*range(1000, 1007), 1100])
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("dims", [16, 64, 384])
def test_near_vectors_meet_in_a_leaf(dims):
    """With the default trees and margin, also far below the depth that the sample can fit."""
    draw, defaults = np.random.default_rng(dims), inspect.signature(vector_dedup.near_duplicate_vectors).parameters
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(draw.normal(size=(1500, dims)))
    side = draw.normal(size=one.shape)
    side = unit(side - (side * one).sum(axis=1, keepdims=True) * one)
    two = 0.981 * one + (1 - 0.981 ** 2) ** 0.5 * side
    forest = vector_dedup.grow_forest(unit(draw.normal(size=(4000, dims))), 400 << 14, 400, defaults["trees"].default,
                                      defaults["spill"].default / dims ** 0.5)
    assert len(forest.cuts[0]) == 14 and max(map(len, forest.cuts[0])) <= 512
    met = [set(zip(*map(np.ndarray.tolist, forest.leaves(x)))) for x in (one, two)]
    assert len({row for row, _ in met[0] & met[1]}) >= 0.99 * len(one)
    assert len(met[0]) / len(one) < 60


def test_page_rules_and_link_graph(spark):
    link = '<a href="https://{}/x">there</a>'
    pages = [(1, "http://A.Example.NET/en/1?q", None), (2, "https://example.net/fr/", ""), (3, "x://b.org/fr/1#/en", ""),
             (4, "http://example.com/de/1", ""), (5, "http://example.com/en/1", ""), (6, None, ""), (7, "no address", ""),
             (8, "http://notnet", ""), (9, "http://pals.com/", link.format("bad.net")), (10, "http://bad.net/a", ""),
             (11, "http://good.com/", ""), (12, "http://b.org/fr/2", link.format("good.com")), (13, "http://net", "")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(df).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/fr/", "net/", "block"),
        3: ("b.org", "/fr/1", "org/fr/", "allow"), 4: ("example.com", "/de/1", "example.com/de/", "block"),
        5: ("example.com", "/en/1", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notnet", "", None, "allow"), 9: ("pals.com", "/", None, "block"), 10: ("bad.net", "/a", "net/", "block"),
        11: ("good.com", "/", None, "allow"), 12: ("b.org", "/fr/2", "org/fr/", "allow"), 13: ("net", "", None, "block")}
    assert url_filter.judge_pages(df.limit(0)).count() == 0


def test_distrust_reaches_far_hosts_among_many_blocked_ones(spark):
    link = '<a href="http://{}/">there</a>'
    chain = ["h0.net"] + [f"far{k}.com" for k in range(12)]
    linked = [(f"http://{a}/", link.format(b)) for b, a in zip(chain, chain[1:])] + [("http://alone.com/", "")]
    blocked = spark.range(200_000).selectExpr("concat('http://h', id, '.net/') url", "'' html")
    got = url_filter.judge_pages(blocked.union(spark.createDataFrame(linked, "url string, html string"))) \
        .where("rule is null").select("host", "verdict").collect()
    assert dict(map(tuple, got)) == dict.fromkeys(chain[1:], "block") | {"alone.com": "allow"}
