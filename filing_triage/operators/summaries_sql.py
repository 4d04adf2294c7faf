"""Reference SQL (DuckDB dialect) for the per-team summaries."""

from __future__ import annotations

from filing_triage.functions.classify_sql import (
    AS_OF,
    CURRENT_ROWS,
    LATEST_CURRENT_ROWS,
    PLAN,
    SCOPE,
    SOFTWARE,
    active_breakdown,
    activity,
    inactive_breakdown,
)
from filing_triage.operators.extract_sql import ELIGIBLE, LAST_RECONCILIATION_SQL
from filing_triage.operators.history_sql import CURRENT_ROWS_BY_DAY

BACKLOG = ("coalesce(sb_stock_l_3mos, 0) + coalesce(sb_stock_m_3mos, 0)"
           " + coalesce(xero_stock_l_3mos, 0) + coalesce(xero_stock_m_3mos, 0)")
DOCUMENT_COUNTS = ["receipts_in_inbox_coding_engine", "receipts_in_inbox_dext",
                   "receipts_in_inbox_hubdoc", "doc_count", "l_1_month_bucket",
                   "b_1_3_months_bucket", "b_3_6_months_bucker", "b_6_12_months_bucket",
                   "m_12_months_bucket"]
INVOICES = ["invoice_amount_re", "invoice_amount_re_acc", "invoice_amount_ot",
            "invoice_amount_ot_disc"]

TEAM_SCOPE_SUMMARY_SQL = f"""
WITH {LATEST_CURRENT_ROWS}
SELECT staff_grouping, {SCOPE} AS company_accounting_status, count(DISTINCT companyid) AS companies
FROM latest_current GROUP BY ALL"""

ACTIVITY_BREAKDOWN_SUMMARY_SQL = f"""
WITH {LATEST_CURRENT_ROWS}
SELECT staff_grouping, {activity()} AS active_or_not,
  coalesce({active_breakdown()}, {inactive_breakdown()}) AS category,
  count(DISTINCT companyid) AS companies
FROM latest_current GROUP BY ALL"""

PLAN_MIX_BY_GROUP_SQL = f"""
WITH {LATEST_CURRENT_ROWS}
SELECT staff_grouping, {PLAN} AS plan, count(DISTINCT companyid) AS companies
FROM latest_current GROUP BY ALL"""

EXTENSION_COVERAGE_SQL = f"""
WITH {LATEST_CURRENT_ROWS}, {ELIGIBLE},
held AS (SELECT company, count(*) AS n FROM eligible GROUP BY company)
SELECT staff_grouping, count(DISTINCT companyid) AS companies,
  count(DISTINCT CASE WHEN n >= 1 THEN companyid END) AS with_extension,
  count(DISTINCT CASE WHEN n >= 2 THEN companyid END) AS several
FROM latest_current l LEFT JOIN held h ON l.companyid = h.company
GROUP BY staff_grouping"""

ACCOUNTANT_BACKLOG_SQL = f"""
WITH {LATEST_CURRENT_ROWS}
SELECT a_tl_name AS accountant, count(DISTINCT companyid) AS companies,
  CAST(sum({BACKLOG}) AS BIGINT) AS backlog, max({BACKLOG}) AS worst
FROM latest_current GROUP BY a_tl_name"""

INVOICE_TOTALS_BY_GROUP_SQL = f"""
WITH {LATEST_CURRENT_ROWS}
SELECT staff_grouping,
  {', '.join(f'CAST(CAST(sum(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18))) AS VARCHAR) AS DOUBLE) AS {c}' for c in INVOICES)},
  count(*) AS row_count
FROM latest_current GROUP BY staff_grouping"""

DOCUMENT_AGE_SUMMARY_SQL = f"""
WITH {LATEST_CURRENT_ROWS}
SELECT staff_grouping, {', '.join(f'CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}' for c in DOCUMENT_COUNTS)}
FROM latest_current GROUP BY staff_grouping"""

RECONCILIATION_STALENESS_SQL = f"""
WITH {LATEST_CURRENT_ROWS},
recon AS ({LAST_RECONCILIATION_SQL})
SELECT l.staff_grouping, l.companyid, l.uen, r.recon_xero AS last_recon,
  date_diff('day', r.recon_xero, {AS_OF}) AS days_since
FROM latest_current l LEFT JOIN recon r ON l.uen = r.uen"""

COMPANIES_WITHOUT_ATTRIBUTES_SQL = f"""
WITH {CURRENT_ROWS},
per_key AS (
  SELECT companyid, entitycode, count(*) AS versions
  FROM (SELECT DISTINCT * FROM client_attributes) GROUP BY companyid, entitycode)
SELECT c.staff_grouping, count(DISTINCT c.companyid) AS companies,
  count(DISTINCT CASE WHEN p.versions IS NULL THEN c.companyid END) AS missing,
  count(DISTINCT CASE WHEN p.versions >= 2 THEN c.companyid END) AS several
FROM current_rows c LEFT JOIN per_key p
  ON c.companyid = p.companyid AND c.entity_code = p.entitycode
GROUP BY c.staff_grouping"""

TOP_BACKLOG_COMPANIES_SQL = f"""
WITH {LATEST_CURRENT_ROWS},
b AS (SELECT staff_grouping, companyid, {BACKLOG} AS backlog FROM latest_current),
r AS (SELECT *, row_number() OVER (PARTITION BY staff_grouping ORDER BY backlog DESC, companyid)
      AS backlog_rank FROM b)
SELECT staff_grouping, backlog_rank, companyid, backlog FROM r WHERE backlog_rank <= 20"""


EXTENSION_EXPIRY_SQL = f"""
WITH {LATEST_CURRENT_ROWS}, {ELIGIBLE},
held AS (SELECT company, count(*) AS extensions, max(created_at) AS newest_extension
         FROM eligible GROUP BY company)
SELECT l.staff_grouping, l.companyid, h.extensions, h.newest_extension,
  date_diff('day', CAST(h.newest_extension AS DATE), {AS_OF}) AS age_days
FROM latest_current l JOIN held h ON l.companyid = h.company
WHERE date_diff('day', CAST(h.newest_extension AS DATE), {AS_OF}) > 365"""

PORTFOLIO_CUBE_SQL = f"""
WITH cur AS ({CURRENT_ROWS_BY_DAY}),
latest AS (
  SELECT DISTINCT * FROM cur QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY companyid, day)),
valued AS (
  SELECT day, companyid, staff_grouping, {PLAN} AS plan, {SOFTWARE} AS software, {SCOPE} AS scope,
    {BACKLOG} AS backlog FROM latest)
SELECT day,
  concat_ws(',', CASE WHEN grouping(staff_grouping) = 0 THEN 'staff_grouping' END,
            CASE WHEN grouping(plan) = 0 THEN 'plan' END, CASE WHEN grouping(software) = 0 THEN 'software' END,
            CASE WHEN grouping(scope) = 0 THEN 'scope' END) AS grouped_by,
  staff_grouping, plan, software, scope, count(DISTINCT companyid) AS companies, sum(backlog) AS backlog
FROM valued GROUP BY day, CUBE (staff_grouping, plan, software, scope)"""
