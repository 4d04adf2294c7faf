"""The unlimited ranking against a plain sort, on a made-up skewed input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from filing_triage.operators import ranking


def test_positions_are_dense_and_ordered_under_skew(spark):
    # Made-up rows: one team holds nine tenths of them, with ties and NULLs in the order columns.
    rnd = random.Random(5)
    rows = []
    for i in range(6000):
        team = "hot" if i % 10 else rnd.choice(["a", "b", "c"])
        rows.append((team, rnd.choice([None, 1, 2, 3]), rnd.randint(0, 50), f"id{i:05d}"))
    df = spark.createDataFrame(rows, "team string, due int, backlog int, id string").repartition(17)
    order = [F.col("due").asc_nulls_first(), F.col("backlog").desc(), F.col("id").asc()]
    got = {(r.team, r.id): r.priority for r in ranking.positions(df, order, ["team"]).collect()}
    want = {}
    for team in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == team]
        members.sort(key=lambda r: (r[1] is not None, r[1] or 0, -r[2], r[3]))
        for pos, r in enumerate(members, start=1):
            want[(team, r[3])] = pos
    assert got == want
