"""Fingerprint groups against comparing all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from filing_triage.llm import simhash_dedup
from tests.llm import rows as R


def _fingerprint(text: str | None) -> int:
    words = R.SPACED.findall(R.lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, set[int]]) -> dict[int, int]:
    """The smallest id of each document's group, from comparing all pairs."""
    group = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if any((a ^ b).bit_count() <= 2 for a in prints[i] for b in prints[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_match_all_pairs(spark):
    docs = R.odd_texts(5)
    got = simhash_dedup.near_duplicates(R.documents(spark, docs)).collect()
    want = _groups({i: {_fingerprint(t)} for i, t in docs if i is not None})
    assert len(got) == len(docs) and len(set(want.values())) < len(want) - 5
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.component_id is None for r in got if r.doc_id is None)
    assert {(r.doc_id, r.fingerprint) for r in got} == {(i, f"{_fingerprint(t):016x}") for i, t in docs}


def test_links_join_all_close_fingerprints(spark):
    chance = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        fp = chance.getrandbits(64)
        for _ in range(6):
            prints.add(fp)
            for b in chance.sample(range(64), chance.choice([1, 2, 2, 3])):
                fp ^= 1 << b
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    links = [(r.a, r.b) for r in simhash_dedup._links(table).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    group = {p: p for p in prints}
    for a, b in links:
        low, high = sorted((group[a % (1 << 64)], group[b % (1 << 64)]))
        group = {k: low if g == high else g for k, g in group.items()}
    assert group == _groups({p: {p} for p in prints})


def test_rows_of_one_id_count_as_one_document(spark):
    a, b = "a b c d e f g h", "p q r s t u v w"
    got = simhash_dedup.near_duplicates(R.documents(spark, [(1, a), (2, b), (3, a), (3, b), (3, b)])).collect()
    assert {r.component_id for r in got} == {1} and len(got) == 5


@pytest.mark.parametrize("rows, n", [([], 0), ([(None, None)], 1), ([(4, None), (9, "")], 2)])
def test_no_text(spark, rows, n):
    got = simhash_dedup.near_duplicates(R.documents(spark, rows)).collect()
    assert len(got) == n and {r.fingerprint for r in got} <= {"0" * 16}
    assert all(r.component_id in (None, 4) for r in got)
