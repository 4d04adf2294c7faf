"""Invariants and physical plans of the main jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from filing_triage import jobs
from filing_triage.operators import extract
from filing_triage.plans import report
from filing_triage.rules import DEFAULT_RULES
from filing_triage.sources import tables


def _source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_count_does_not_change_results(spark):
    src = _source()
    snaps, subs = tables.snapshots(spark, src), tables.subscriptions(spark, src)
    base = sorted(report.priority_report(snaps, subs, DEFAULT_RULES.as_of).collect())
    shuffled = sorted(report.priority_report(snaps.repartition(13), subs.repartition(3),
                                             DEFAULT_RULES.as_of).collect())
    assert base == shuffled


def test_one_pass_equals_single_team_runs(spark):
    src = _source()
    snaps, subs = tables.snapshots(spark, src), tables.subscriptions(spark, src)
    together = sorted(extract.extract_by_group(snaps, subs, DEFAULT_RULES.as_of).drop("frame").collect())
    alone = []
    for g in DEFAULT_RULES.groups:
        rules = DEFAULT_RULES.with_(groups=(g,))
        alone += extract.extract_by_group(snaps, subs, rules.as_of, rules).drop("frame").collect()
    assert together == sorted(alone)


def test_full_ranking_is_dense_and_agrees_with_top_k(spark):
    src = _source()
    full = jobs.priority_rank(spark, src).collect()
    by_team = {}
    for r in full:
        by_team.setdefault(r.staff_grouping, []).append(r.priority)
    for ranks in by_team.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    top = {(r.staff_grouping, r.priority): r.company_id for r in jobs.top_k_per_group(spark, src).collect()}
    assert top == {(r.staff_grouping, r.priority): r.company_id for r in full if r.priority <= 10}
    bigger = {(r.staff_grouping, r.priority) for r in jobs.top_k_per_group(spark, src, k=20).collect()}
    assert set(top) <= bigger


def test_report_plan_limits_before_shuffle_and_stays_in_the_jvm(spark):
    src = _source()
    rows = report.priority_report(tables.snapshots(spark, src), tables.subscriptions(spark, src),
                                  DEFAULT_RULES.as_of)
    plan = _plan(rows)
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_current_filter_reaches_the_scan(spark):
    src = _source()
    plan = _plan(jobs.current_snapshot(spark, src))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,2026-04-30)" in plan.replace("\n", " ") or (
        "EqualTo(day" in plan and "EqualTo(entity_code,HOUSE_SG)" in plan)
    assert "ReadSchema: struct<day:date,companyid:string,uen:string,entity_code:string," in plan


def test_breakdowns_are_exclusive(spark):
    rows = jobs.company_profile(spark, _source()).collect()
    assert rows and all((r.active_category_breakdown is None) != (r.not_active_category_breakdown is None)
                        for r in rows)


def test_approximations_within_bounds(spark):
    src = _source()
    snaps = tables.snapshots(spark, src)
    exact = {(r.day, r.staff_grouping): r.n for r in
             snaps.groupBy("day", "staff_grouping").agg(F.countDistinct("companyid").alias("n")).collect()}
    est = {(r.day, r.staff_grouping): r.companies_est for r in jobs.approx_distinct_companies(spark, src).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    import math
    from filing_triage.operators.summaries import latest_current
    from filing_triage.functions.classify import four_stock_backlog
    from filing_triage.operators.history import STOCK_COLUMNS as STOCKS
    latest = latest_current(snaps, DEFAULT_RULES.as_of, columns=STOCKS).withColumn("b", four_stock_backlog())
    values = {}
    for r in latest.collect():
        values.setdefault(r.staff_grouping, []).append(r.b)
    for r in jobs.approx_backlog_quantiles(spark, src).collect():
        v = sorted(values[r.staff_grouping])
        assert r.n == len(v)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            want_rank = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            slack = max(1, 0.01 * len(v))
            assert any(abs(k - want_rank) <= slack for k in ranks)


def test_audit_sample_is_seeded_and_complete(spark):
    src = _source()
    a = sorted(jobs.audit_sample_per_group(spark, src, seed=3).collect())
    b = sorted(jobs.audit_sample_per_group(spark, src, seed=3).collect())
    c = sorted(jobs.audit_sample_per_group(spark, src, seed=4).collect())
    assert a == b and a != c
    current = jobs.current_snapshot(spark, src).select("staff_grouping", "companyid").distinct().collect()
    pool = {}
    for r in current:
        pool.setdefault(r.staff_grouping, set()).add(r.companyid)
    picked = {}
    for r in a:
        picked.setdefault(r.staff_grouping, set()).add(r.companyid)
    for team, members in pool.items():
        assert picked[team] <= members and len(picked[team]) == min(25, len(members))


def test_multi_day_report_limits_per_day_and_team_before_the_shuffle(spark):
    src = _source()
    rows = report.priority_report_by_day(tables.snapshots(spark, src), tables.subscriptions(spark, src))
    plan = _plan(rows)
    assert "WindowGroupLimit" in plan and "Python" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
