"""The accountants' work plan, the audits of snapshots and delivered lists, and masked requests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from filing_triage import jobs
from filing_triage.operators import masking, workplan
from filing_triage.operators.faults import SNAPSHOT_FAULT_REPORT_SQL, snapshot_faults
from filing_triage.operators.workplan import ACCOUNTANT_WORKPLAN_SQL
from filing_triage.plans import report_checks
from tests.conftest import assert_same, duck
from tests.rows import AS_OF, snapshot, snapshots, subscriptions, ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.accountant_workplan, ACCOUNTANT_WORKPLAN_SQL),
                                      (jobs.snapshot_fault_report, SNAPSHOT_FAULT_REPORT_SQL)])
def test_jobs_match_sql(spark, scale, job, sql):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, source), duck(source), sql)


def test_plan_skips_weekends_and_shows_what_comes_too_late(spark):
    # Saturday: work starts on Monday the 4th, two filings a day.
    saturday = dt.date(2026, 5, 2)
    rows = [(f"C{i:02}", "ampoc 1", "ann", dt.date(2026, 5, 8), "Monthly", 0, i) for i in range(1, 13)]
    rows += [("C01", "ampoc 2", "ben", dt.date(2026, 5, 9), "Monthly", 0, 1),
             ("D01", "ampoc 2", "", dt.date(2026, 5, 9), "Monthly", 0, 2)]
    ranked = spark.createDataFrame(rows, "company_id string, staff_grouping string, accountant string, "
                                         "filing_deadline date, plan string, backlog bigint, priority bigint")
    got = {r.company_id: r for r in workplan.accountant_workplan(ranked, saturday).collect()}
    assert len(got) == 13 and got["C01"].accountant == "ann"
    assert [got[f"C{i:02}"].planned_day.day for i in range(1, 13)] == [4, 4, 5, 5, 6, 6, 7, 7, 8, 8, 11, 11]
    assert (got["C10"].days_spare, got["C10"].late, got["C11"].days_spare, got["C11"].late) == (0, False, -3, True)
    assert tuple(got["D01"])[4:] == (None, None, None, None)
    assert workplan.accountant_workplan(ranked.limit(0), saturday).collect() == []


def test_faults_of_single_values(spark):
    usual = [snapshot(day=AS_OF - dt.timedelta(days=i), sb_stock_l_3mos=20) for i in range(1, 4)]
    rows = [*usual, snapshot(sb_stock_l_3mos=221, xero_stock_l_3mos=10**6, staff_grouping="Ampoc 1",
                             entity_code="house_sg ", companystatus="LIVE", tier="premium",
                             accounting_software="Xero(House)", next_fye_to_file="N/A",
                             r_max_createdat=ts("2026-05-01 00:00"), bsm_createdat=ts("2026-04-30 23:59"))]
    found = snapshot_faults(snapshots(spark, rows + rows[-1:])).collect()
    assert {(r.column_name, r.fault, r.known_value) for r in found} == {
        ("sb_stock_l_3mos", "outlier", None), ("staff_grouping", "misspelt", "ampoc 1"),
        ("entity_code", "misspelt", "HOUSE_SG"), ("companystatus", "misspelt", "live"),
        ("accounting_software", "misspelt", "xero (house)"), ("next_fye_to_file", "unreadable", None),
        ("r_max_createdat", "future", None)}
    assert len(found) == 7 and snapshot_faults(snapshots(spark, [])).collect() == []


def test_findings_on_delivered_lists(spark):
    rows = snapshots(spark, [
        snapshot(companyid="A", companyname="Alpha Ltd", next_fye_to_file="2025-12-31"),  # due 2026-06-30
        snapshot(companyid="B", companyname="Beta", next_fye_to_file="2025-01-31"),
        snapshot(companyid="C", companyname="Twin"), snapshot(companyid="D", companyname="twin"),
        snapshot(companyid="E", companyname="Other team", staff_grouping="ampoc 2")])
    items = [(1, "ALPHA  ltd", "due on 2026-06-30 or 2026-07-01"), (2, "Alpha Ltd", None), (3, "Beta", "soon"),
             (4, "Twin", None), (5, "Other team", None), (6, None, None), (None, None, None)]
    given = spark.createDataFrame([(AS_OF, "ampoc 1", *i) for i in items],
                                  "run_date date, staff_grouping string, item_no long, company_name string, "
                                  "priority_reason string")
    got = report_checks.audit_lists(given, rows, subscriptions(spark, [])).orderBy("item_no").collect()
    assert [(r.finding, r.company_id) for r in got] == [
        ("ok", "A"), ("repeated", "A"), ("not_due", "B"), ("ambiguous_company", None), ("unknown_company", None),
        ("unknown_company", None)]
    assert (got[0].due_priority, got[0].filing_deadline) == (1, dt.date(2026, 6, 30))
    reasons = {"2026-07-01": "wrong_deadline", "12026-07-01": "ok", "2026-02-30": "ok", "x2026-06-30y": "ok"}
    for reason, finding in reasons.items():
        one = given.where("item_no = 1").withColumn("priority_reason", F.lit(reason))
        assert report_checks.audit_lists(one, rows, subscriptions(spark, [])).first().finding == finding


def test_every_delivered_item_is_audited(spark, sf0001):
    audited = jobs.delivered_list_audit(spark, sf0001)
    key = ["run_date", "staff_grouping", "item_no"]
    items = jobs.delivered_priority_lists(spark, sf0001).where("item_no IS NOT NULL")
    assert audited.count() == items.count() == audited.select(*key).distinct().count()
    assert {"unknown_company", "not_due", "wrong_deadline"} <= {r.finding for r in audited.select("finding").distinct().collect()}


def _lines(requests) -> dict[str, list[list[str]]]:
    found = {}
    for r in requests.collect():
        text = r.messages[1].content
        found[r.staff_grouping] = list(csv.reader(io.StringIO(text[text.index("company_name,company_id"):])))
    return found


def test_masked_requests_hide_only_who_it_is(spark, sf0001, tmp_path):
    plain = _lines(jobs.render_model_requests(spark, sf0001))
    hidden = _lines(jobs.masked_model_requests(spark, sf0001, secret="made up for the test",
                                               key_dir=str(tmp_path / "key")))
    key = {r.company_id: r.token for r in spark.read.parquet(str(tmp_path / "key/key")).collect()}
    assert len(set(key.values())) == len(key) and all(re.fullmatch(masking.TOKEN, t) for t in key.values())
    assert plain.keys() == hidden.keys()
    at = {name: i for i, name in enumerate(plain["ampoc 1"][0])}
    for team, lines in plain.items():
        assert hidden[team][0] == lines[0]
        for line in lines[1:]:
            if len(line) == len(at):
                line[at["company_name"]] = key[line[at["company_id"]]]
                for column in masking.IDENTIFYING:
                    line[at[column]] = ""
        assert sorted(hidden[team][1:]) == sorted(lines[1:])


def test_tokens_turn_back_into_names(spark):
    rows = spark.createDataFrame([("1", "Same"), ("2", "Same"), ("3", ""), ("1", "Same")],
                                 "company_id string, company_name string")
    keyed = masking.with_token(rows, "a")
    key = masking.token_key(keyed)
    token = {r.company_id: r.token for r in key.collect()}
    assert len(token) == 3 and token["1"] != token["2"]
    assert {r.token for r in masking.with_token(rows, "b").collect()}.isdisjoint(token.values())
    items = spark.createDataFrame(
        [(1, token["1"], f"{token['3']} after {token['1']}"), (2, "C" + "0" * 32, None), (3, None, "none")],
        "item_no int, company_name string, priority_reason string")
    got = [tuple(r) for r in masking.unmasked(items, key).orderBy("item_no").collect()]
    assert got == [(1, "Same", "3 after Same"), (2, "C" + "0" * 32, None), (3, None, "none")]
