"""Connected components over hand-made graphs."""

from __future__ import annotations

import random

from filing_triage.operators import components


def _groups(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in components.connected_components(df).collect()}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._to_larger
    monkeypatch.setattr(components, "_to_larger", lambda s: rounds.append(1) or step(s))
    ids = list(range(400))
    random.Random(5).shuffle(ids)
    got = _groups(spark, list(zip(ids, ids[1:])))
    assert got == {i: 0 for i in range(1, 400)}
    assert len(rounds) <= 12


def test_odd_links(spark):
    got = _groups(spark, [(1, 1), (2, 3), (3, 2), (2, 3), (None, 4), (5, None), (9, 7), (8, 9)])
    assert got == {3: 2, 8: 7, 9: 7}
    assert _groups(spark, [(1, 1)]) == {}
