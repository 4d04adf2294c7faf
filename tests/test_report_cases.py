"""The worklist, cleaning, deadlines and ranking on hand-made rows."""

from __future__ import annotations

import datetime as dt

from filing_triage.plans import report
from filing_triage.rules import DEFAULT_RULES
from tests.rows import AS_OF, snapshot, snapshots, subscription, subscriptions


def _report(spark, snaps, subs, rules=DEFAULT_RULES):
    return report.priority_report(snapshots(spark, snaps), subscriptions(spark, subs), AS_OF, rules)


def test_ranking_order_ties_and_cut(spark):
    # Deadlines follow from year ends six months earlier (no extension).
    cases = [("1", "2025-10-29", "accounting-payroll", 9, 9),
             ("2", "2025-10-31", "accounting-annual-filling", 0, 0),
             ("3", "2025-11-30", "accounting-annual-filling", 50, 0),
             ("4", "2025-11-30", "accounting-payroll", 1, 1),
             ("5", "2025-11-30", "accounting-premium", 0, 3),
             ("6", "2025-11-30", "accounting-payroll,accounting-annual-filling", 2, 0),
             ("7", "2025-11-30", "other", 99, 0),
             ("8", None, "accounting-payroll", 5, 5)]
    rows = [snapshot(companyid=c, companyname=f"Company {c}", next_fye_to_file=ye, tier=tier,
                     sb_stock_l_3mos=sb, sb_stock_m_3mos=0, xero_stock_l_3mos=x, xero_stock_m_3mos=0)
            for c, ye, tier, sb, x in cases]
    got = {r.company_id: r.priority for r in _report(spark, rows, []).collect()}
    assert got == {"2": 1, "5": 2, "4": 3, "6": 4, "3": 5, "7": 6}


def test_extension_moves_deadline_only_when_matched(spark):
    rows = [snapshot(companyid="A", next_fye_to_file="2025-08-31"),
            snapshot(companyid="B", next_fye_to_file="2025-08-31")]
    subs = [subscription(subscription_id=1, company="A"),
            subscription(subscription_id=2, company="B", original_status=None)]
    prepared = report.prepared_worklist(snapshots(spark, rows), subscriptions(spark, subs), AS_OF)
    got = {r.company_id: (r.eot_extension, r.filing_deadline) for r in prepared.collect()}
    assert got == {"A": ("extension_of_time_agm", dt.date(2026, 4, 28)),
                   "B": ("", dt.date(2026, 2, 28))}
    as_written = report.prepared_worklist(snapshots(spark, rows), subscriptions(spark, subs), AS_OF,
                                          report.as_written())
    got = {r.company_id: (r.eot_extension, r.filing_deadline) for r in as_written.collect()}
    assert got == {"A": ("extension_of_time_agm", dt.date(2026, 4, 28)),
                   "B": ("0", dt.date(2026, 4, 28))}


def test_dedup_fill_and_fanout(spark):
    rows = [snapshot(companyid="A", sb_stock_l_3mos=5, sb_stock_m_3mos=None),
            snapshot(companyid="A", sb_stock_l_3mos=5, sb_stock_m_3mos=None),
            snapshot(companyid="B", sb_stock_l_3mos=0, sb_stock_m_3mos=0, uen=None),
            snapshot(companyid="B", sb_stock_l_3mos=None, sb_stock_m_3mos=0, uen=None),
            snapshot(companyid="C", staff_grouping="ampoc 2"),
            snapshot(companyid="C", staff_grouping="ampoc 3"),
            snapshot(companyid="D", staff_grouping="Ampoc 1"),
            snapshot(companyid="E", entity_code="HOUSE_HK"),
            snapshot(companyid="F", day=dt.date(2026, 4, 29))]
    subs = [subscription(subscription_id=1, company="C"), subscription(subscription_id=2, company="C")]
    snaps, sub_df = snapshots(spark, rows), subscriptions(spark, subs)
    from filing_triage.operators import extract
    assert extract.worklist(snaps, sub_df, AS_OF).count() == 2 + 2 + 2 + 2
    prepared = report.prepared_worklist(snaps, sub_df, AS_OF).collect()
    by_company = {}
    for r in prepared:
        by_company.setdefault(r.company_id, []).append(r)
    assert len(by_company["A"]) == 1 and by_company["A"][0].unreconciled_statements_housebooks == 0
    assert len(by_company["B"]) == 2 and {r.uen for r in by_company["B"]} == {""}
    assert sorted(r.staff_grouping for r in by_company["C"]) == ["ampoc 2", "ampoc 3"]
    assert set(by_company) == {"A", "B", "C"}


def test_team_without_rows_gets_empty_list(spark):
    from filing_triage.operators import ranking
    rows = [snapshot(companyid="A", next_fye_to_file="2025-12-31")]
    ranked = _report(spark, rows, [])
    nested = {r.staff_grouping: (r.company_ids, r.priority_list)
              for r in ranking.nest_priority_list(ranked).collect()}
    assert set(nested) == set(DEFAULT_RULES.groups)
    assert nested["ampoc 1"][0] == ["A"] and nested["ampoc 1"][1][0].priority == "1"
    assert nested["ampoc 2"] == ([], [])


def test_very_large_and_undefined_invoices_count(spark):
    from filing_triage.operators import summaries

    rows = [("a", 1e21), ("a", 5.0), ("b", float("nan")), ("b", 7.0), ("c", 0.1), ("c", 0.2), ("d", None)]
    amounts = spark.createDataFrame(rows, "staff_grouping string, x double")
    for c in summaries.INVOICES:
        amounts = amounts.withColumn(c, amounts["x"])
    got = {r[0]: r[1] for r in summaries.invoice_totals(amounts).collect()}
    assert got["a"] == 1e21 + 5.0 and got["b"] != got["b"] and got["c"] == 0.3 and got["d"] is None
