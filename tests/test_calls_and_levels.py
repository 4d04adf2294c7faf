"""Input age of model calls, misspelt names, filing times, backlog levels and the portfolio cube."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from filing_triage import jobs
from filing_triage.functions.text import normalise_name
from filing_triage.operators import extract, filings, input_age, levels, near_names, replies, summaries
from filing_triage.operators.filings_sql import FILING_TIME_CURVE_SQL
from filing_triage.operators.input_age import CALL_INPUT_AGE_SQL
from filing_triage.operators.summaries_sql import PORTFOLIO_CUBE_SQL
from filing_triage.sources import schemas, tables
from tests.conftest import assert_same, duck
from tests.rows import frame, snapshot, snapshots, ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.call_input_age, CALL_INPUT_AGE_SQL),
                                      (jobs.filing_time_curve, FILING_TIME_CURVE_SQL),
                                      (jobs.portfolio_cube, PORTFOLIO_CUBE_SQL)])
def test_jobs_match_sql(spark, scale, job, sql):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, source), duck(source), sql)


def test_a_call_sees_only_what_was_loaded_by_then(spark):
    april = [dt.date(2026, 4, d) for d in range(1, 11)]
    rows = snapshots(spark, [
        snapshot(companyid="A", day=april[0], loaded_at=ts("2026-04-02 03:00")),
        snapshot(companyid="A", day=april[2], loaded_at=ts("2026-04-04 03:00")),
        snapshot(companyid="A", day=april[1], loaded_at=ts("2026-04-05 03:00")),  # late, not newer
        snapshot(companyid="B", day=april[0], loaded_at=ts("2026-04-02 07:00")),
        snapshot(companyid="B", day=april[3], loaded_at=ts("2026-04-05 03:00"), staff_grouping="ampoc 2"),
        snapshot(companyid="C", day=april[0], loaded_at=ts("2026-04-02 03:00"), entity_code="OTHER")])
    due = ["2026-04-01 07:00", "2026-04-02 07:00", "2026-04-04 07:00", "2026-04-04 07:00", "2026-04-09 23:00"]
    calls = frame(spark, [{"call_id": i, "staff_grouping": "ampoc 1", "scheduled_at": ts(t)} for i, t in enumerate(due)],
                  schemas.TABLES["model_calls"])
    got = input_age.call_input_age(calls, rows).orderBy("call_id").collect()
    assert [tuple(r)[4:] for r in got] == [(0, 0, None, None), (2, 2, 1.0, 1), (2, 1, 2.0, 3), (2, 1, 2.0, 3),
                                           (1, 0, 6.0, 6)]
    assert input_age.call_input_age(calls.limit(0), rows).collect() == []
    assert {r.companies for r in input_age.call_input_age(calls, rows.limit(0)).collect()} == {0}


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_no_close_pair_is_missed(spark, most):
    chance = random.Random(most)
    names = {"", "a", "ab", "𝔘𝔫𝔦", "e" * 250}
    for _ in range(25):
        name = "".join(chance.choices("abé𝔘 ", k=chance.randint(0, 14)))
        for _ in range(6):
            at = chance.randint(0, len(name))
            name = name[:at] + chance.choice(["", "b", "é𝔘"]) + name[at + chance.randint(0, 1):]
            names.add(name)
    table = spark.createDataFrame([("x", n) for n in names], "team string, name string")
    got = {(r.name, r.known): r.distance for r in near_names.close_names(table, table, ["team"], most).collect()}
    want = {(a, b): d for a, b in itertools.product(names, repeat=2) if (d := _distance(a, b)) <= most}
    assert got == want


def test_close_names_are_not_broadcast(spark):
    """Each name is looked up in many places, so even a small table of names can outgrow one machine."""
    table = spark.range(50).selectExpr("'x' AS team", "concat('name ', id) AS name")
    plan = near_names.close_names(table, table, ["team"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_companies(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    # Company names lose their third letter, so that the replies' names are off by one.
    snaps = tables.snapshots(spark, source).withColumn("companyname", F.regexp_replace("companyname", "^(..).", "$1"))
    answers = tables.replies(spark, source)
    parsed = replies.parse_model_replies(answers).cache()
    asked = {r.reply_id: (r.run_date, r.staff_grouping) for r in answers.collect()}
    known: dict = {}
    for r in snaps.where(extract.team_and_entity()).where("companyname is not null").select(
            "day", "staff_grouping", "companyid", "companyname").distinct().collect():
        known.setdefault((r.day, r.staff_grouping), []).append((normalise_name(r.companyname), r.companyid))
    matched = replies.reply_company_match(parsed, snaps)
    got = near_names.near_name_matches(parsed, matched, snaps).collect()
    assert len(got) == matched.where("matches = 0").count() and sum(r.distance == 1 for r in got) > 50
    assert jobs.near_name_matches(spark, source).count() > 0
    for r in got:
        name = normalise_name(r.company_name)
        near = [(d, i) for n, i in known.get(asked[r.reply_id], []) if abs(len(n) - len(name)) <= 2
                and (d := _distance(n, name)) <= 2]
        least = min(near)[0] if near else None
        ids = {i for d, i in near if d == least}
        assert (r.distance, r.candidates, r.company_id) == (least, len(ids), min(ids) if len(ids) == 1 else None)


def test_filing_times_by_hand(spark):
    """Four companies with a year end on 1 March: filed after 5 and 8 days, seen until 6 and 9."""
    end, start = dt.date(2026, 3, 1), dt.date(2026, 3, 3)
    rows = []
    for i, (last, filed) in enumerate([(6, 5), (9, 8), (6, None), (9, None)]):
        for d in range((end + dt.timedelta(last) - start).days + 1):
            day = start + dt.timedelta(d)
            done = filed is not None and day >= end + dt.timedelta(filed)
            rows.append(snapshot(companyid=str(i), day=day, next_fye_to_file="2027-03-01" if done else "2026-03-01",
                                 last_filed_fye=end if done else dt.date(2025, 3, 1), tier="accounting-premium"))
    got = filings.filing_time_curve(snapshots(spark, rows)).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [("Monthly", 5, 4, 1), ("Monthly", 8, 2, 1)]
    assert [r.share_filed for r in got] == pytest.approx([1 / 4, 1 - 3 / 4 / 2])


def _cheapest(totals: list[int]) -> list[int]:
    """The splits of a series from trying all."""
    noise = max(1, median(abs(a - b) for a, b in zip(totals, totals[1:])))
    options = []
    for n in range(len(totals) // 7):
        for cuts in itertools.combinations(range(7, len(totals) - 6), n):
            parts = [totals[a:z] for a, z in zip((0, *cuts), (*cuts, len(totals)))]
            if all(len(p) >= 7 for p in parts):
                options.append((sum(abs(v - median(p)) for p in parts for v in p) + 10 * noise * n, n, cuts))
    return list(min(options)[2])


def test_levels_match_trying_all():
    chance = random.Random(3)
    for _ in range(60):
        level, totals = 50, []
        for _ in range(chance.randint(7, 30)):
            level += chance.choice([0] * 9 + [30, -30])
            totals.append(level + chance.randint(-3, 3))
        assert [at for at, _ in levels.find_levels(totals)][1:] == _cheapest(totals)


def test_planted_shift_and_steady_series(spark):
    days = [dt.date(2026, 3, 1) + dt.timedelta(i) for i in range(30)]
    rows = [snapshot(companyid="A", day=d, sb_stock_l_3mos=100 + i % 3 + (80 if i >= 12 else 0))
            for i, d in enumerate(days)]
    rows += [snapshot(companyid="B", day=d, staff_grouping="ampoc 2", xero_stock_m_3mos=5) for d in days]
    rows += [snapshot(companyid="C", day=d, staff_grouping="ampoc 3", xero_stock_m_3mos=50 * (i > 6))
             for i, d in enumerate(days[:13])]
    assert [tuple(r) for r in levels.backlog_shifts(snapshots(spark, rows)).collect()] == [
        ("ampoc 1", days[12], 101.0, 181.0)]


def test_subtotals_add_up_and_differ_from_missing_values(spark):
    rows = snapshots(spark, [snapshot(companyid="A", accounting_software="unknown", sb_stock_l_3mos=2),
                             snapshot(companyid="B", accounting_software="xero", sb_stock_m_3mos=3)])
    cube = summaries.portfolio_cube(rows)
    assert {tuple(r) for r in cube.groupBy("grouped_by").agg(F.sum("companies"), F.sum("backlog")).collect()} == {
        (r.grouped_by, 2, 5) for r in cube.collect()}
    assert cube.select("grouped_by").distinct().count() == 16
    assert cube.where("software is null and grouped_by = 'software'").first().backlog == 2
