"""Reference SQL (DuckDB dialect) for the daily extract and its joins."""

from __future__ import annotations

from filing_triage.functions.classify_sql import (
    AS_OF,
    CURRENT_ROWS,
    LATEST_CURRENT_ROWS,
    PLAN,
    SCOPE,
    SOFTWARE,
    _lits,
    active_breakdown,
    activity,
    inactive_breakdown,
)
from filing_triage.rules import DEFAULT_RULES as R

ELIGIBLE = f"""eligible AS (
  SELECT subscription_id, company, internalname, created_at FROM subscriptions
  WHERE type = '{R.extension_type}' AND internalname = '{R.extension_product}'
    AND original_status NOT IN ({_lits(R.dead_original_statuses)})
    AND company_status NOT IN ({_lits(R.dead_company_statuses)}))"""


def worklist_cte(current: str = "current_rows", keys: str = "") -> str:
    """The worklist of ``current`` rows as a CTE named ``worklist``."""
    return f"""worklist AS (
  SELECT {keys}c.staff_grouping, c.companyname AS company_name, c.companyid AS company_id, c.uen,
    {PLAN} AS plan, c.next_fye_to_file, c.a_tl_name AS accountant,
    {SOFTWARE} AS accounting_clients_software,
    c.r_max_createdat AS latest_created_receipt_date,
    c.bsm_createdat AS latest_bank_statement_bsm_date,
    c.sb_stock_l_3mos + c.sb_stock_m_3mos AS unreconciled_statements_housebooks,
    c.xero_stock_l_3mos + c.xero_stock_m_3mos AS unreconciled_statements_xero,
    e.internalname AS eot_extension
  FROM {current} c LEFT JOIN eligible e ON c.companyid = e.company)"""


WORKLIST_WITH = f"WITH {CURRENT_ROWS},\n{ELIGIBLE},\n{worklist_cte()}"

CURRENT_SNAPSHOT_SQL = f"""
WITH {CURRENT_ROWS}
SELECT companyid, day, loaded_at, staff_grouping, entity_code, uen FROM current_rows"""

ELIGIBLE_EXTENSIONS_SQL = f"""
WITH {ELIGIBLE}
SELECT subscription_id, company, internalname FROM eligible"""

JOIN_EXTENSION_SQL = f"""
WITH {CURRENT_ROWS}, {ELIGIBLE}
SELECT c.companyid, c.loaded_at, c.staff_grouping, e.subscription_id, e.internalname AS eot_extension
FROM current_rows c LEFT JOIN eligible e ON c.companyid = e.company"""

JOIN_CLIENT_ATTRIBUTES_SQL = f"""
WITH {CURRENT_ROWS}
SELECT c.companyid, c.loaded_at, c.staff_grouping, a.entitycode, a.exemption, a.reason_exemption,
  a.is_core_client, a.cessation_date
FROM current_rows c LEFT JOIN client_attributes a
  ON c.companyid = a.companyid AND c.entity_code = a.entitycode"""

CLIENT_DEFAULTS_SQL = f"""
WITH {CURRENT_ROWS}
SELECT c.companyid, c.loaded_at, coalesce(a.exemption, 'No') AS exemption, a.reason_exemption,
  coalesce(a.is_core_client, 'No') AS is_core_client, CAST(a.cessation_date AS DATE) AS cessation_date
FROM current_rows c LEFT JOIN client_attributes a
  ON c.companyid = a.companyid AND c.entity_code = a.entitycode"""

LAST_RECONCILIATION_SQL = """
SELECT uen, max(CASE WHEN recon_24h > 0 THEN day END) AS recon_xero
FROM portfolio_snapshots GROUP BY uen"""

JOIN_LAST_RECONCILIATION_SQL = f"""
WITH {CURRENT_ROWS},
recon AS ({LAST_RECONCILIATION_SQL})
SELECT c.companyid, c.loaded_at, c.uen, r.recon_xero AS latest_reconciliation_date_xero_xero_client
FROM current_rows c LEFT JOIN recon r ON c.uen = r.uen"""

WORKLIST_SQL = f"""
{WORKLIST_WITH}
SELECT * FROM worklist"""

EXTRACT_BY_GROUP_SQL = f"""
{WORKLIST_WITH}
SELECT 'df_' || CAST(list_position([{_lits(R.groups)}], staff_grouping) AS VARCHAR) AS frame,
  staff_grouping, company_id, company_name, eot_extension
FROM worklist"""

_PROFILE_ROWS = f"""WITH {CURRENT_ROWS},
recon AS ({LAST_RECONCILIATION_SQL}),
joined AS (
  SELECT c.*, a.exemption, a.reason_exemption, a.is_core_client,
    a.cessation_date AS client_cessation_date, r.recon_xero
  FROM current_rows c
  LEFT JOIN client_attributes a ON c.companyid = a.companyid AND c.entity_code = a.entitycode
  LEFT JOIN recon r ON c.uen = r.uen)"""

COMPANY_PROFILE_SQL = f"""
{_PROFILE_ROWS}
SELECT companyid AS company_id, loaded_at, staff_grouping, companystatus AS status,
  coalesce(exemption, 'No') AS exemption, coalesce(is_core_client, 'No') AS is_core_client,
  CAST(client_cessation_date AS DATE) AS cessation_date, {PLAN} AS plan,
  CASE WHEN nd_cnt_active > 0 THEN 'Yes' ELSE 'No' END AS nd,
  {SOFTWARE} AS accounting_clients_software, {SCOPE} AS company_accounting_status,
  {activity()} AS active_or_not, {active_breakdown()} AS active_category_breakdown,
  {inactive_breakdown()} AS not_active_category_breakdown,
  CASE WHEN day = {AS_OF} THEN invoice_amount_re_acc END AS invoice_amount_re_nonacc,
  a_tl_name AS accountant, recon_xero AS latest_reconciliation_date_xero_xero_client
FROM joined"""

FULL_COMPANY_PROFILE_SQL = f"""
{_PROFILE_ROWS}
SELECT companyid AS company_id, loaded_at, staff_grouping, companyname,
  coalesce(exemption, 'No') AS exemption, reason_exemption, coalesce(is_core_client, 'No') AS is_core_client,
  entity_code, uen, companystatus AS status, {PLAN} AS plan, accounting_client_status, createdat,
  incorporation_date, last_filed_fye, next_fye_to_file, invoice_amount_re,
  invoice_amount_re_acc AS invoice_amount_re_nonacc, invoice_amount_ot, invoice_amount_ot_disc,
  receipts_in_inbox_coding_engine, receipts_in_inbox_dext, receipts_in_inbox_hubdoc, doc_count,
  l_1_month_bucket, b_1_3_months_bucket, b_3_6_months_bucker, b_6_12_months_bucket, m_12_months_bucket,
  sb_stock_l_3mos, xero_stock_l_3mos, CASE WHEN nd_cnt_active > 0 THEN 'Yes' ELSE 'No' END AS nd,
  CAST(client_cessation_date AS DATE) AS cessation_date, ptf_lead_name, a_tl_name AS accountant,
  {SOFTWARE} AS accounting_clients_software, {SCOPE} AS company_accounting_status, accounting_software,
  r_max_createdat, bsm_createdat, transactiondate, max_statement, sb_max_trans_dt, sb_stock_m_3mos,
  xero_stock_m_3mos, r_max_createdat AS latest_created_receipt_creation_dt,
  bsm_createdat AS latest_bank_statement_bsm_creation_dt,
  sb_max_trans_dt AS latest_bank_transaction_sb_transaction_dt,
  sb_max_recon_trans_dt AS latest_reconciliation_sb_transaction_dt,
  transactiondate AS latest_bank_transaction_xero_account_transaction,
  max_statement AS latest_bank_transaction_xero_ui_path,
  recon_xero AS latest_reconciliation_date_xero_xero_client, {activity()} AS active_or_not,
  {active_breakdown()} AS active_category_breakdown,
  {inactive_breakdown()} AS not_active_category_breakdown
FROM joined"""

PLAN_SUBSCRIPTION_AUDIT_SQL = f"""
WITH {LATEST_CURRENT_ROWS},
companies AS (SELECT companyid, staff_grouping, tier FROM latest_current),
products AS (SELECT unnest(['accounting-annual-filling', 'accounting-payroll', 'accounting-premium']) AS product),
planned AS (
  SELECT DISTINCT companyid, lower(trim(part)) AS product
  FROM (SELECT companyid, unnest(string_split(tier, ',')) AS part FROM companies)),
subscribed AS (
  SELECT DISTINCT company AS companyid, lower(trim(internalname)) AS product FROM subscriptions
  WHERE original_status NOT IN ({_lits(R.dead_original_statuses)})
    AND company_status NOT IN ({_lits(R.dead_company_statuses)}))
SELECT c.companyid, p.product, c.staff_grouping, 'not_subscribed' AS finding
FROM companies c, products p
WHERE (c.companyid, p.product) IN (FROM planned) AND (c.companyid, p.product) NOT IN
  (FROM subscribed WHERE companyid IS NOT NULL)
UNION ALL
SELECT c.companyid, p.product, c.staff_grouping, 'not_planned'
FROM companies c, products p
WHERE (c.companyid, p.product) IN (FROM subscribed) AND (c.companyid, p.product) NOT IN (FROM planned)"""

DROP_IF_PRESENT_SQL = f"""
WITH {CURRENT_ROWS}
SELECT day, loaded_at, uen, staff_grouping, companyname FROM current_rows"""

SCAN_SNAPSHOTS_SQL = "SELECT * FROM portfolio_snapshots"
SCAN_CLIENTS_SQL = "SELECT * FROM client_attributes"
SCAN_SUBSCRIPTIONS_SQL = "SELECT * FROM subscriptions"
