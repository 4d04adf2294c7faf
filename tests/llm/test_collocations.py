"""Collocations against counting all phrases."""

from __future__ import annotations

import collections
import random
import re

import pytest

from filing_triage.llm import collocations
from tests.llm import rows as R


def _best(rows, least: int, top: int) -> list[tuple]:
    count, total = collections.Counter(), collections.Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", R.lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                count.update((lang or "und", *words[i:i + n]) for i in range(len(words) - n + 1))
    phrases = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    out = collections.defaultdict(list)
    for (lang, *words), a in phrases.items():
        longer = [b for q, b in phrases.items() if q[0] == lang and len(q) > len(words) + 1
                  and any(list(q[i:i + len(words)]) == words for i in range(1, len(q)))]
        if any(100 * b >= 80 * a for b in longer):
            continue
        parts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        out[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, x, y, total[lang], -s) for lang, found in out.items()
                  for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1))


def _rows() -> list[tuple]:
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdeéß#", k=chance.randint(1, 4))) for _ in range(60)]
    fixed = [" ".join(chance.choices(words, k=k)) for k in (2, 3, 4, 5, 6, 4, 3)]
    rows = []
    for i in range(400):
        parts = [chance.choice(fixed) if chance.random() < 0.4 else chance.choice(words) for _ in range(40)]
        text = "".join(p + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for p in parts)
        rows.append((i, text.upper() if i % 7 == 0 else text, ["en", "de", None][i % 3], "web"))
    return rows + [(900, None, "en", "x"), (901, "", "fr", "x"), (902, "One", "fr", "x"),
                   (903, "so it is " * 40_000, "fr", "x"), (None, "a b " * 50, None, None)]


@pytest.mark.parametrize("trie, table, top", [(400_000, 20_000, 2000), (300, 20, 25)])
def test_phrases_match_brute_force(spark, monkeypatch, trie, table, top):
    monkeypatch.setattr(collocations, "TRIE_SIZE", trie)
    monkeypatch.setattr(collocations, "TABLE_SIZE", table)
    rows = _rows()
    got = collocations.find_collocations(R.documents(spark, rows), top=top).collect()
    want = _best(rows, 30, top)
    assert len(want) > 60 and sorted(map(tuple, got)) == want


def test_trie_splits_and_spills():
    chance = random.Random(9)
    trie, want, runs = collocations.PhraseTrie(), collections.Counter(), collections.Counter()
    table, collocations.TABLE_SIZE = collocations.TABLE_SIZE, 10
    try:
        for i in range(5000):
            phrase = b"".join(chance.choice([b"000a", b"000b", b"000c"]) for _ in range(chance.randint(1, 4)))
            trie.add(phrase, 2)
            want[phrase] += 2
            if i % 500 == 0:
                runs.update(dict(trie.spill(20)))
                assert trie.size <= 20
        runs.update(dict(trie.spill(0)))
    finally:
        collocations.TABLE_SIZE = table
    assert runs == want and trie.size == 0 and trie.inner


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "a b")]])
def test_no_phrases(spark, rows):
    assert collocations.find_collocations(R.documents(spark, rows)).collect() == []
