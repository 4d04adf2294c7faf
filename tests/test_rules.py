"""Classification, date and deadline rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.functions import dates as D
from tests.rows import AS_OF, snapshot, snapshots, ts


def _one(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_deadlines_clamp_in_two_steps(spark):
    cases = [("2025-08-31", "2026-02-28", "2026-04-28"),
             ("2025-10-31", "2026-04-30", "2026-06-30"),
             ("2025-12-31", "2026-06-30", "2026-08-30"),
             ("2026-02-28", "2026-08-28", "2026-10-28"),
             ("2027-08-31", "2028-02-29", "2028-04-29")]
    df = spark.createDataFrame([(a,) for a, _, _ in cases], "t string")
    year_end = D.lenient_date(F.col("t"))
    out = df.select(D.base_deadline(year_end).alias("b"),
                    D.filing_deadline(year_end, F.lit(True)).alias("e")).collect()
    assert [(str(r.b), str(r.e)) for r in out] == [(b, e) for _, b, e in cases]


def test_lenient_date_never_fails(spark):
    texts = ["2026-09-30", " 2026-09-30 ", "2026-09-30 13:45:00", "30/09/2026", "", "N/A", None,
             "2026-02-30", "2026-09-30T00:00:00", "2026-09-30 25:00:00", "2026-9-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = _one(df, D.lenient_date(F.col("t")))
    want = [dt.date(2026, 9, 30)] * 3 + [None] * 8
    assert got == want


def test_scope_status_order_and_case(spark):
    cases = [("live", True, True, "Recently Incorporated (3 Months ago)"),
             ("draft", True, True, "Not Incorp / Pending Transfer"),
             ("Draft", False, False, "Inscope"),
             ("churn_process", False, True, "Adhoc (One Time) + Dormant"),
             ("Churn_Process", False, False, "SO + Churned"),
             ("striking_off", False, False, "Inscope"),
             (None, None, None, "Inscope")]
    rows = [snapshot(companystatus=s, incorp_l_6mos=i, dormant=d, adhoc=False) for s, i, d, _ in cases]
    assert _one(snapshots(spark, rows), C.scope_status()) == [c[-1] for c in cases]


def test_activity_and_breakdowns(spark):
    cases = [
        (dict(accounting_software="housebooks", sb_max_trans_dt=ts("2026-02-28 00:00:00")),
         "Active", "Active and up to date", None),
        (dict(accounting_software="housebooks", sb_max_trans_dt=ts("2026-02-28 10:00:00"),
              sb_stock_m_3mos=1), "Active", "Active not up to date", None),
        (dict(accounting_software="housebooks", r_max_createdat=ts("2026-04-01 00:00:00")),
         "Active", "Active not up to date", None),
        (dict(accounting_software="housebooks", sb_max_trans_dt=ts("2026-02-27 23:59:59")),
         "Not Active", None, "Bank Transactin is Past 2 Months"),
        (dict(accounting_software="HouseBooks", r_max_createdat=ts("2026-04-01 00:00:00")),
         "Not Active", None, "With Accounting Software but no BT"),
        (dict(accounting_software="xero", max_statement=ts("2026-07-01 00:00:00")),
         "Active", "Active and up to date", None),
        (dict(accounting_software="xero", max_statement=ts("2025-01-01 00:00:00")),
         "Not Active", None, "With Accounting Software but no BT"),
        (dict(accounting_software="xero", transactiondate=ts("2026-04-01 00:00:00"), dormant=True),
         "Not Active", None, "Bank Transactin is Past 2 Months"),
        (dict(accounting_software="xero (client)", transactiondate=ts("2026-04-01 00:00:00")),
         "Not Active", None, "Bank Transactin is Past 2 Months"),
        (dict(accounting_software=None, bsm_createdat=ts("2026-04-01 00:00:00")),
         "Not Active", None, "No Accounting Software"),
    ]
    rows = [snapshot(companyid=f"C{i}", companystatus="live", **v) for i, (v, *_) in enumerate(cases)]
    df = C.with_classes(snapshots(spark, rows), AS_OF).orderBy("companyid")
    got = [(r.active_or_not, r.active_category_breakdown, r.not_active_category_breakdown)
           for r in df.collect()]
    want = [tuple(c[1:]) for c in sorted(cases, key=lambda c: f"C{cases.index(c)}")]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all((a is None) != (b is None) for _, a, b in got)


def test_labels_are_exact(spark):
    tiers = ["accounting-annual-filling", "accounting-payroll", "accounting-premium",
             "accounting-payroll,accounting-annual-filling", "Accounting-Payroll",
             "accounting-premium ", None]
    df = spark.createDataFrame([(t,) for t in tiers], "tier string")
    assert _one(df, C.billing_plan(F.col("tier"))) == [
        "Yearly", "Monthly", "Monthly", "Both Monthly and Yearly", "None", "None", "None"]
    software = ["housebooks", "HouseBooks", "xero (client)", "xero", "xero (house)", "Xero",
                None, "no software matched", "No Software Matched", "quickbooks"]
    df = spark.createDataFrame([(s,) for s in software], "s string")
    assert _one(df, C.software_label(F.col("s"))) == [
        "Housebooks", None, "Xero Client", "Xero", "Xero", None, "No Software", "No Software",
        None, None]
