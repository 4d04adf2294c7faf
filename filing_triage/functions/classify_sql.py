"""Reference SQL (DuckDB dialect) for the classification rules.

Used by the tests to check the Spark expressions against an independent
statement of each rule. Fragments are SQL expressions over snapshot
columns; ``AS_OF`` is the default as-of date literal.
"""

from __future__ import annotations

from filing_triage.rules import DEFAULT_RULES as R


def _lits(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


AS_OF = f"DATE '{R.as_of.isoformat()}'"
CUTOFF = f"CAST({AS_OF} - INTERVAL {R.recent_months} MONTH AS DATE)"

PLAN = f"""CASE
  WHEN tier IN ({_lits(R.tier_yearly)}) THEN 'Yearly'
  WHEN tier IN ({_lits(R.tier_monthly)}) THEN 'Monthly'
  WHEN tier IN ({_lits(R.tier_both)}) THEN 'Both Monthly and Yearly'
  ELSE 'None' END"""

SOFTWARE = f"""CASE
  WHEN accounting_software = '{R.ledger}' THEN '{R.ledger_label}'
  WHEN accounting_software = '{R.xero_client}' THEN 'Xero Client'
  WHEN accounting_software IN ({_lits(R.xero_values)}) THEN 'Xero'
  WHEN accounting_software IS NULL OR accounting_software = '{R.no_software}' THEN 'No Software'
  END"""

SCOPE = f"""CASE
  WHEN incorp_l_6mos = true AND companystatus = 'live' THEN 'Recently Incorporated (3 Months ago)'
  WHEN companystatus IN ({_lits(R.pending_statuses)}) THEN 'Not Incorp / Pending Transfer'
  WHEN dormant = true OR adhoc = true THEN 'Adhoc (One Time) + Dormant'
  WHEN lower(companystatus) IN ({_lits(R.leaving_statuses)}) THEN 'SO + Churned'
  ELSE 'Inscope' END"""


def recent(col: str, as_of: str = AS_OF) -> str:
    return f"(CAST({col} AS DATE) >= CAST({as_of} - INTERVAL {R.recent_months} MONTH AS DATE))"


def activity(as_of: str = AS_OF, scope: str = SCOPE) -> str:
    def r(c: str) -> str:
        return recent(c, as_of)
    return f"""CASE
  WHEN accounting_software = '{R.ledger}' AND ({scope}) = 'Inscope'
   AND ({r('sb_max_trans_dt')} OR {r('r_max_createdat')} OR {r('bsm_createdat')}) THEN 'Active'
  WHEN accounting_software IN ({_lits(R.xero_values)}) AND ({scope}) = 'Inscope'
   AND ({r('transactiondate')} OR {r('max_statement')} OR {r('r_max_createdat')} OR {r('bsm_createdat')})
   THEN 'Active'
  ELSE 'Not Active' END"""


def active_breakdown(as_of: str = AS_OF) -> str:
    act = f"(({activity(as_of)}) = 'Active' AND ({SCOPE}) = 'Inscope')"

    def r(c: str) -> str:
        return recent(c, as_of)
    return f"""CASE
  WHEN {act} AND lower(accounting_software) = '{R.ledger}' AND {r('sb_max_trans_dt')}
   AND coalesce(sb_stock_m_3mos, 0) = 0 THEN 'Active and up to date'
  WHEN {act} AND accounting_software IN ({_lits(R.xero_values)})
   AND ({r('max_statement')} OR {r('transactiondate')})
   AND coalesce(xero_stock_m_3mos, 0) = 0 THEN 'Active and up to date'
  WHEN {act} THEN 'Active not up to date' END"""


def inactive_breakdown(as_of: str = AS_OF) -> str:
    idle = f"(({activity(as_of)}) = 'Not Active')"
    return f"""CASE
  WHEN {idle} AND (accounting_software IS NULL OR lower(accounting_software) = '{R.no_software}')
   THEN 'No Accounting Software'
  WHEN {idle} AND lower(accounting_software) = '{R.ledger}' AND sb_max_trans_dt IS NULL
   THEN 'With Accounting Software but no BT'
  WHEN {idle} AND accounting_software IN ({_lits(R.xero_values)}) AND transactiondate IS NULL
   THEN 'With Accounting Software but no BT'
  WHEN {idle} THEN 'Bank Transactin is Past 2 Months' END"""


CURRENT_ROWS = f"""current_rows AS (
  SELECT * FROM portfolio_snapshots
  WHERE day = {AS_OF} AND entity_code = '{R.entity}' AND staff_grouping IN ({_lits(R.groups)}))"""

LATEST_CURRENT_ROWS = CURRENT_ROWS + """,
latest_current AS (
  SELECT DISTINCT * FROM current_rows
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY companyid, day))"""

BILLING_PLAN_SQL = f"""
SELECT tier, {PLAN} AS plan, count(*) AS row_count
FROM portfolio_snapshots GROUP BY tier"""

SOFTWARE_LABEL_SQL = f"""
SELECT accounting_software, {SOFTWARE} AS accounting_clients_software, count(*) AS row_count
FROM portfolio_snapshots GROUP BY accounting_software"""

SCOPE_STATUS_SQL = f"""
SELECT DISTINCT companyid, day, loaded_at, {SCOPE} AS company_accounting_status
FROM portfolio_snapshots"""

ND_FLAG_SQL = """
SELECT DISTINCT companyid, day, loaded_at,
  CASE WHEN nd_cnt_active > 0 THEN 'Yes' ELSE 'No' END AS nd
FROM portfolio_snapshots"""

UNRECONCILED_TOTALS_SQL = """
SELECT DISTINCT companyid, day, loaded_at,
  sb_stock_l_3mos + sb_stock_m_3mos AS unreconciled_statements_housebooks,
  xero_stock_l_3mos + xero_stock_m_3mos AS unreconciled_statements_xero
FROM portfolio_snapshots"""

CURRENT_INVOICES_SQL = f"""
SELECT DISTINCT companyid, day, loaded_at,
  CASE WHEN day = {AS_OF} THEN invoice_amount_re END AS invoice_amount_re,
  CASE WHEN day = {AS_OF} THEN invoice_amount_re_acc END AS invoice_amount_re_nonacc,
  CASE WHEN day = {AS_OF} THEN invoice_amount_ot END AS invoice_amount_ot,
  CASE WHEN day = {AS_OF} THEN invoice_amount_ot_disc END AS invoice_amount_ot_disc
FROM portfolio_snapshots"""

PLAN_PRECEDENCE_SQL = f"""
SELECT DISTINCT {PLAN} AS plan,
  CAST(CASE {PLAN} WHEN 'Monthly' THEN 0 WHEN 'Both Monthly and Yearly' THEN 0
       WHEN 'Yearly' THEN 1 ELSE 2 END AS BIGINT) AS plan_rank
FROM portfolio_snapshots"""

ACTIVITY_FLAG_SQL = f"""
WITH {CURRENT_ROWS}
SELECT DISTINCT companyid, day, loaded_at, {activity()} AS active_or_not FROM current_rows"""

ACTIVE_BREAKDOWN_SQL = f"""
WITH {CURRENT_ROWS}
SELECT DISTINCT companyid, day, loaded_at, {active_breakdown()} AS active_category_breakdown
FROM current_rows"""

INACTIVE_BREAKDOWN_SQL = f"""
WITH {CURRENT_ROWS}
SELECT DISTINCT companyid, day, loaded_at, {inactive_breakdown()} AS not_active_category_breakdown
FROM current_rows"""

RECENT_ACTIVITY_SQL = f"""
WITH {CURRENT_ROWS}
SELECT DISTINCT companyid, day, loaded_at,
  {recent('sb_max_trans_dt')} AS recent_sb_trans,
  {recent('r_max_createdat')} AS recent_receipt,
  {recent('bsm_createdat')} AS recent_statement,
  {recent('transactiondate')} AS recent_xero_trans,
  {recent('max_statement')} AS recent_xero_statement
FROM current_rows"""
