"""Source mixing and address rules on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from filing_triage.llm import mixing, url_filter
from tests.llm import rows as R


def _fill(sizes: dict, weights: dict) -> dict:
    """Targets by repeated clamping."""
    total, held = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in sizes if s not in held]
        if not rest:
            return held
        level = (total - sum(held.values())) / sum(weights[s] for s in rest)
        over = [s for s in rest if level * weights[s] > 2 * sizes[s]]
        if not over:
            return held | {s: level * weights[s] for s in rest}
        held |= {s: 2.0 * sizes[s] for s in over}


def test_targets_and_sizes(spark):
    rows = [(i, "w " * (1 + i % 50), "en", [None, "a", "b", "c", "d"][min(4, i % 9)]) for i in range(3000)]
    rows += [(5000, None, "en", "a"), (5001, "", "en", "a"), (None, "x y", "en", "b"), (7, "w w", "en", "c")]
    docs = R.documents(spark, rows)
    got = mixing.mix_sizes(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {(r[0], len((r[1] or "").split())): r[3] for r in rows}
    for r in got:
        s = source[r.doc_id, r.size]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert 0 <= r.taken <= 2 * r.size
    want = _fill(sizes, dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1])))
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 4 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sizes(docs.repartition(7)).collect()))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in got)


def test_small_sources_come_as_close_as_their_documents_allow(spark):
    chance = random.Random(8)
    rows = [(i, "w " * chance.randint(5, 300), "en", f"s{i % 12}") for i in range(120)]
    rows += [(None, f"n{i} " * chance.randint(5, 300), "en", "t") for i in range(10)]
    rows += [(7777, f"m{i} " * chance.randint(5, 300), "en", "u") for i in range(10)]
    sizes, taken, targets = defaultdict(list), defaultdict(int), {}
    docs = R.documents(spark, rows)
    for r in mixing.mix_sizes(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect():
        sizes[r.source].append(r.size)
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert len(targets) == 13
    for s, target in targets.items():
        sums = {0}
        for n in sizes[s]:
            sums |= {x + n for x in sums}
        whole = target // sum(sizes[s]) * sum(sizes[s])
        best = min(abs(whole + x - target) for x in sums)
        assert abs(taken[s] - target) <= best + 0.02 * target
    lone = mixing.mix_sizes(R.documents(spark, [r for r in rows if r[0] is None])).collect()
    assert abs(sum(r.taken for r in lone) - lone[0].target) < 0.05 * lone[0].target


def test_mixing_nothing(spark):
    assert mixing.mix_sizes(R.documents(spark, [])).collect() == []
    assert [r.taken for r in mixing.mix_sizes(R.documents(spark, [(1, None), (2, "")])).collect()] == [0, 0]


URLS = [
    ("https://WWW.Shop.example.NET/en/1?x#y", "www.shop.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/english", "example.net", "/english", "net/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("http://a.org/fr/x://y", "a.org", "/fr/x://y", "org/fr/", "allow"),
    ("http://a.net?q=/en/", "a.net", "", None, "allow"), ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net/", "a.net", "/", "net/", "block"),
    ("a.net/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
]


def test_addresses(spark):
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(URLS)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: u[1:] for i, u in enumerate(URLS)}


def test_random_addresses_match_brute_force(spark):
    chance = random.Random(6)
    labels, parts = ["net", "org", "com", "example", "Example", "a"], ["en", "fr", "de", "", "english", "x"]
    urls = [chance.choice(["http://", "https://", "", "//"]) + ".".join(chance.choices(labels, k=chance.randint(1, 4)))
            + "".join("/" + p for p in chance.choices(parts, k=chance.randint(0, 3)))
            + chance.choice(["", "", "?q=/en/", "#/fr/"]) for _ in range(2000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages).collect():
        rest = urls[r.page_id].partition("://")[2]
        host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
        fits = [rule for rule in url_filter.RULES if path.startswith(rule.path)
                and ("." + host.lower()).endswith("." + rule.host)]
        best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (
            host.lower(), path, best and best.host + best.path, best.verdict if best else "allow")
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_longest_rule():
    rules = [url_filter.Rule("block", "a.b", "/x/"), url_filter.Rule("allow", "a.b", "/x/y"),
             url_filter.Rule("block", "c.a.b"), url_filter.Rule("allow", "b", "/x/y/z/")]
    trie = url_filter.build_trie(rules)
    for host, path, want in [("a.b", "/x/yes", 1), ("a.b", "/x/n", 0), ("d.c.a.b", "/x/y", 2), ("b", "/x/y/z/1", 3),
                             ("a.b", "/x/y/z/1", 1), ("b", "/x/y/z", None), ("ca.b", "/", None)]:
        found = url_filter.longest_rule(trie, host, path)
        assert found == (None if want is None else rules[want])
