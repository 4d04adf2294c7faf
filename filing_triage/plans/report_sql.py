"""Reference SQL (DuckDB dialect) for the prepared worklist and the report."""

from __future__ import annotations

from filing_triage.functions.classify_sql import AS_OF
from filing_triage.operators.extract_sql import WORKLIST_WITH
from filing_triage.rules import DEFAULT_RULES as R

_STRINGS = ["staff_grouping", "company_name", "company_id", "uen", "plan", "next_fye_to_file",
            "accountant", "accounting_clients_software", "eot_extension"]
_COUNTS = ["unreconciled_statements_housebooks", "unreconciled_statements_xero"]
COLUMNS = ["staff_grouping", "company_name", "company_id", "uen", "plan", "next_fye_to_file",
           "accountant", "accounting_clients_software", "latest_created_receipt_date",
           "latest_bank_statement_bsm_date", "unreconciled_statements_housebooks",
           "unreconciled_statements_xero", "eot_extension"]

_DAY = r"'^\s*(\d{4}-\d{2}-\d{2})( (\d{2}:\d{2}:\d{2}))?\s*$'"


def lenient(col: str) -> str:
    """yyyy-MM-dd text, optionally with a valid time, as a DATE; anything else NULL."""
    return f"""(CASE WHEN regexp_matches({col}, {_DAY})
   AND (regexp_extract({col}, {_DAY}, 3) = ''
        OR try_strptime(regexp_extract({col}, {_DAY}, 3), '%H:%M:%S') IS NOT NULL)
  THEN CAST(try_strptime(regexp_extract({col}, {_DAY}, 1), '%Y-%m-%d') AS DATE) END)"""


def add_months(col: str, n: int) -> str:
    return f"CAST({col} + INTERVAL {n} MONTH AS DATE)"


def filled(source: str, string_fill: str, keys: str = "") -> str:
    cols = []
    for c in COLUMNS:
        if c in _STRINGS:
            cols.append(f"coalesce({c}, '{string_fill}') AS {c}")
        elif c in _COUNTS:
            cols.append(f"coalesce({c}, 0) AS {c}")
        else:
            cols.append(c)
    return f"SELECT {keys}{', '.join(cols)}, extended FROM {source}"


def prepared_ctes(extension: str = "matched", string_fill: str = "", keys: str = "") -> str:
    """CTEs from ``worklist`` to ``prepared`` (with ``extended``)."""
    ext = "true" if extension == "all" else "(eot_extension IS NOT NULL AND eot_extension <> '')"
    base = add_months("year_end", R.deadline_months)
    return f"""dedup AS (SELECT DISTINCT * FROM worklist),
flagged AS (SELECT *, {ext} AS extended FROM dedup),
filled AS ({filled('flagged', string_fill, keys)}),
dated AS (SELECT *, {lenient('next_fye_to_file')} AS year_end FROM filled),
prepared AS (
  SELECT * EXCLUDE (year_end),
    CASE WHEN extended THEN {add_months(base, R.extension_months)} ELSE {base} END AS filing_deadline
  FROM dated)"""


PLAN_RANK = """CASE plan WHEN 'Monthly' THEN 0 WHEN 'Both Monthly and Yearly' THEN 0
  WHEN 'Yearly' THEN 1 ELSE 2 END"""

_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "company_name", "uen", "plan", "next_fye_to_file", "accountant", "accounting_clients_software",
    "latest_created_receipt_date", "latest_bank_statement_bsm_date",
    "unreconciled_statements_housebooks", "unreconciled_statements_xero", "eot_extension"])


def ranked_ctes(as_of: str = AS_OF, keys: str = "") -> str:
    return f"""upcoming AS (
  SELECT *, coalesce(unreconciled_statements_housebooks, 0)
          + coalesce(unreconciled_statements_xero, 0) AS backlog
  FROM prepared WHERE filing_deadline >= {as_of}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {keys}staff_grouping
    ORDER BY filing_deadline, {PLAN_RANK}, backlog DESC, company_id ASC NULLS FIRST, {_TIES}
  ) AS priority
  FROM upcoming)"""


def reason(as_of: str = AS_OF) -> str:
    return f"""printf('Filing deadline %s, %d days left; %s plan; backlog of %d unreconciled statements',
  strftime(filing_deadline, '%Y-%m-%d'), date_diff('day', {as_of}, filing_deadline), plan, backlog)"""


def report_sql(extension: str = "matched", string_fill: str = "") -> str:
    return f"""
{WORKLIST_WITH},
{prepared_ctes(extension, string_fill)},
{ranked_ctes()}
SELECT staff_grouping, priority, company_id, company_name, plan, filing_deadline, backlog,
  {reason()} AS priority_reason
FROM ranked WHERE priority <= {R.k}"""


PREPARED_WITH = f"{WORKLIST_WITH},\n{prepared_ctes()}"
PREPARED_COLUMNS = ", ".join(COLUMNS + ["filing_deadline"])

DISTINCT_ROWS_SQL = f"""
{WORKLIST_WITH}
SELECT DISTINCT * FROM worklist"""

FILL_BY_TYPE_SQL = f"""
{WORKLIST_WITH},
dedup AS (SELECT DISTINCT * FROM worklist),
flagged AS (SELECT *, false AS extended FROM dedup),
filled AS ({filled('flagged', '')})
SELECT * EXCLUDE (extended) FROM filled"""

PREPARED_WORKLIST_SQL = f"""
{PREPARED_WITH}
SELECT {PREPARED_COLUMNS} FROM prepared"""

EXTENDED_DEADLINE_SQL = f"""
{PREPARED_WITH}
SELECT staff_grouping, company_id, eot_extension, extended, filing_deadline FROM prepared"""

UPCOMING_DEADLINES_SQL = f"""
{PREPARED_WITH}
SELECT staff_grouping, company_id, filing_deadline, plan FROM prepared
WHERE filing_deadline >= {AS_OF}"""

COMBINED_BACKLOG_SQL = f"""
{PREPARED_WITH}
SELECT staff_grouping, company_id,
  coalesce(unreconciled_statements_housebooks, 0) + coalesce(unreconciled_statements_xero, 0) AS backlog
FROM prepared"""

PRIORITY_RANK_SQL = f"""
{PREPARED_WITH},
{ranked_ctes()}
SELECT staff_grouping, priority, company_id, filing_deadline, plan, backlog FROM ranked"""

TOP_K_PER_GROUP_SQL = PRIORITY_RANK_SQL + f"\nWHERE priority <= {R.k}"

PRIORITY_REPORT_SQL = report_sql()

PRIORITY_REPORT_AS_WRITTEN_SQL = report_sql("all", "0")

OVERDUE_FILINGS_SQL = f"""
{PREPARED_WITH}
SELECT DISTINCT staff_grouping, company_id, filing_deadline,
  CAST(date_diff('day', filing_deadline, {AS_OF}) AS BIGINT) AS days_overdue
FROM prepared WHERE filing_deadline < {AS_OF}"""

DEADLINE_CALENDAR_SQL = f"""
{PREPARED_WITH}
SELECT staff_grouping, CAST(date_trunc('month', filing_deadline) AS DATE) AS deadline_month,
  count(DISTINCT company_id) AS companies,
  count(DISTINCT CASE WHEN eot_extension IS NOT NULL AND eot_extension <> '' THEN company_id END)
    AS extended,
  count(DISTINCT CASE WHEN filing_deadline < {AS_OF} THEN company_id END) AS overdue
FROM prepared WHERE filing_deadline IS NOT NULL
GROUP BY 1, 2"""

LENIENT_DATE_SQL = f"""
SELECT next_fye_to_file, {lenient('next_fye_to_file')} AS year_end, count(*) AS row_count
FROM portfolio_snapshots GROUP BY next_fye_to_file"""

BASE_DEADLINE_SQL = f"""
SELECT DISTINCT year_end, {add_months('year_end', R.deadline_months)} AS base_deadline
FROM (SELECT {lenient('next_fye_to_file')} AS year_end FROM portfolio_snapshots)
WHERE year_end IS NOT NULL"""


INGEST_SNAPSHOTS_SQL = """
WITH t AS (
  SELECT companyid, day, loaded_at, count(*) AS copies FROM portfolio_snapshots
  WHERE day IS NOT NULL AND companyid IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY companyid, day) AS versions FROM t"""

INGEST_CLIENT_ATTRIBUTES_SQL = """
WITH t AS (SELECT *, count(*) AS copies FROM client_attributes GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY companyid, entitycode) > 1 AS conflict FROM t"""

INGEST_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, company,
  CASE WHEN company IS NULL THEN 'null_company'
       WHEN company NOT IN (SELECT companyid FROM portfolio_snapshots) THEN 'unknown_company'
       ELSE 'ok' END AS check_result
FROM subscriptions"""


def _current_by_day(day_filter: str) -> str:
    from filing_triage.functions.classify_sql import _lits
    return f"""current_rows AS (
  SELECT *, day AS as_of FROM portfolio_snapshots
  WHERE ({day_filter}) AND entity_code = '{R.entity}' AND staff_grouping IN ({_lits(R.groups)}))"""


def report_by_day_sql(day_filter: str = "true") -> str:
    """The report of every day passing ``day_filter``, keyed by ``as_of``."""
    from filing_triage.operators.extract_sql import ELIGIBLE, worklist_cte
    return f"""
WITH {_current_by_day(day_filter)},
{ELIGIBLE},
{worklist_cte(keys='c.as_of, ')},
{prepared_ctes(keys='as_of, ')},
{ranked_ctes('as_of', keys='as_of, ')}
SELECT as_of, staff_grouping, priority, company_id, company_name, plan, filing_deadline, backlog,
  {reason('as_of')} AS priority_reason
FROM ranked WHERE priority <= {R.k}"""


PRIORITY_REPORT_BACKFILL_SQL = report_by_day_sql()

PRIORITY_RANK_CHANGES_SQL = f"""
WITH r AS ({report_by_day_sql("day IN (DATE '2026-04-29', DATE '2026-04-30')")}),
p AS (
  SELECT staff_grouping, company_id,
    min(CASE WHEN as_of = DATE '2026-04-29' THEN priority END) AS prev_priority,
    min(CASE WHEN as_of = DATE '2026-04-30' THEN priority END) AS curr_priority
  FROM r GROUP BY ALL)
SELECT *, CASE WHEN prev_priority IS NULL THEN 'new' WHEN curr_priority IS NULL THEN 'dropped'
  WHEN curr_priority < prev_priority THEN 'up' WHEN curr_priority > prev_priority THEN 'down'
  ELSE 'same' END AS change_kind
FROM p"""


def _worklist_pairs(day: str) -> str:
    from filing_triage.functions.classify_sql import _lits
    return f"""(SELECT DISTINCT c.staff_grouping, c.companyid AS company_id
   FROM portfolio_snapshots c
   WHERE c.day = {day} AND c.entity_code = '{R.entity}' AND c.staff_grouping IN ({_lits(R.groups)}))"""


WORKLIST_DAILY_DIFF_SQL = f"""
WITH now AS {_worklist_pairs("DATE '2026-04-30'")},
prev AS {_worklist_pairs("DATE '2026-04-29'")}
SELECT staff_grouping, company_id, 'added' AS change_kind FROM (SELECT * FROM now EXCEPT SELECT * FROM prev)
UNION ALL
SELECT staff_grouping, company_id, 'removed' FROM (SELECT * FROM prev EXCEPT SELECT * FROM now)"""

DAILY_RUN_SQL = f"""
WITH prepared_rows AS ({PREPARED_WORKLIST_SQL}),
report AS ({PRIORITY_REPORT_SQL}),
teams AS (SELECT unnest([{", ".join("'" + g + "'" for g in R.groups)}]) AS staff_grouping)
SELECT {AS_OF} AS as_of, t.staff_grouping,
  (SELECT count(*) FROM prepared_rows p WHERE p.staff_grouping = t.staff_grouping) AS worklist_rows,
  (SELECT count(*) FROM report r WHERE r.staff_grouping = t.staff_grouping) AS ranked_rows
FROM teams t"""

COMPANY_PROFILE_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, min(day) OVER (PARTITION BY companyid) AS first_seen_day,
    row_number() OVER (PARTITION BY companyid ORDER BY day DESC, loaded_at DESC) AS rn
  FROM portfolio_snapshots)
SELECT companyid, day, loaded_at, first_seen_day, companyname, uen, entity_code, staff_grouping,
  companystatus, tier, accounting_software, next_fye_to_file, sb_stock_l_3mos, sb_stock_m_3mos,
  xero_stock_l_3mos, xero_stock_m_3mos
FROM ranked WHERE rn = 1"""

DEADLINE_ALERTS_BY_ACCOUNTANT_SQL = f"""
{PREPARED_WITH}
SELECT accountant, count(DISTINCT company_id) AS due_companies,
  count(DISTINCT CASE WHEN eot_extension IS NOT NULL AND eot_extension <> '' THEN company_id END)
    AS with_extension,
  min(filing_deadline) AS next_deadline
FROM prepared
WHERE filing_deadline >= {AS_OF} AND filing_deadline <= CAST({AS_OF} + INTERVAL 30 DAY AS DATE)
GROUP BY accountant"""

REPORT_STABILITY_SQL = f"""
WITH r AS ({report_by_day_sql()}),
top AS (SELECT DISTINCT as_of, staff_grouping, company_id FROM r),
prev AS (SELECT CAST(as_of + INTERVAL 1 DAY AS DATE) AS as_of, staff_grouping, company_id FROM top),
had AS (SELECT DISTINCT as_of, staff_grouping FROM prev)
SELECT t.as_of, t.staff_grouping, count(*) AS top_size,
  CASE WHEN max(h.as_of) IS NOT NULL THEN count(p.company_id) END AS kept
FROM top t
LEFT JOIN prev p ON t.as_of = p.as_of AND t.staff_grouping = p.staff_grouping
  AND t.company_id = p.company_id
LEFT JOIN had h ON t.as_of = h.as_of AND t.staff_grouping = h.staff_grouping
GROUP BY t.as_of, t.staff_grouping"""

NEST_PRIORITY_LIST_SQL = f"""
WITH report AS ({PRIORITY_REPORT_SQL}),
teams AS (SELECT unnest([{", ".join("'" + g + "'" for g in R.groups)}]) AS staff_grouping)
SELECT t.staff_grouping,
  coalesce(list(r.company_id ORDER BY r.priority) FILTER (WHERE r.priority IS NOT NULL), [])
    AS company_ids,
  coalesce(list({{'company_name': r.company_name, 'priority': CAST(r.priority AS VARCHAR),
                  'priority_reason': r.priority_reason}} ORDER BY r.priority)
           FILTER (WHERE r.priority IS NOT NULL), []) AS priority_list
FROM teams t LEFT JOIN report r ON t.staff_grouping = r.staff_grouping
GROUP BY t.staff_grouping"""

PRIORITY_REASON_SQL = f"""
{PREPARED_WITH},
{ranked_ctes()}
SELECT staff_grouping, priority, date_diff('day', {AS_OF}, filing_deadline) AS days_left,
  {reason()} AS priority_reason
FROM ranked WHERE priority <= {R.k}"""
