"""Reference SQL (DuckDB dialect) for the snapshot-history reports."""

from __future__ import annotations

from filing_triage.functions.classify_sql import SOFTWARE, _lits, activity
from filing_triage.rules import DEFAULT_RULES as R

LATEST = """latest AS (
  SELECT DISTINCT * FROM portfolio_snapshots
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY companyid, day))"""


def _changes(column: str, from_name: str, to_name: str) -> str:
    return f"""
WITH {LATEST},
l AS (
  SELECT companyid, day, {column},
    lag(day) OVER w AS prev_day, lag({column}) OVER w AS prev
  FROM latest WINDOW w AS (PARTITION BY companyid ORDER BY day))
SELECT companyid, day, prev_day, prev AS {from_name}, {column} AS {to_name}
FROM l WHERE prev_day IS NOT NULL AND {column} IS DISTINCT FROM prev"""


STATUS_TRANSITIONS_SQL = _changes("companystatus", "from_status", "to_status")

TEAM_REASSIGNMENTS_SQL = _changes("staff_grouping", "from_group", "to_group")

SNAPSHOT_DAY_GAPS_SQL = """
SELECT companyid, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS present,
  date_diff('day', min(day), max(day)) + 1 - count(DISTINCT day) AS missing
FROM portfolio_snapshots GROUP BY companyid
HAVING date_diff('day', min(day), max(day)) + 1 - count(DISTINCT day) > 0"""

DUPLICATE_SNAPSHOT_ROWS_SQL = """
WITH copies AS (SELECT *, count(*) AS copies FROM portfolio_snapshots GROUP BY ALL)
SELECT companyid, day, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
  count(DISTINCT loaded_at) AS versions
FROM copies GROUP BY companyid, day HAVING sum(copies) >= 2"""

LATE_SNAPSHOT_ROWS_SQL = """
SELECT day, count(*) AS row_count,
  count(*) FILTER (WHERE loaded_at >= CAST(day + INTERVAL 2 DAY AS TIMESTAMP)) AS late,
  (epoch_us(max(loaded_at)) - epoch_us(CAST(day AS TIMESTAMP))) / 3600000000.0 AS max_delay_hours
FROM portfolio_snapshots GROUP BY day"""

CURRENT_ROWS_BY_DAY = f"""
  SELECT * FROM portfolio_snapshots
  WHERE entity_code = '{R.entity}' AND staff_grouping IN ({_lits(R.groups)})"""

DAILY_ACTIVE_TREND_SQL = f"""
WITH cur AS ({CURRENT_ROWS_BY_DAY}),
latest AS (
  SELECT DISTINCT * FROM cur QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY companyid, day))
SELECT day, staff_grouping, count(DISTINCT companyid) AS companies,
  count(DISTINCT CASE WHEN ({activity('day')}) = 'Active' THEN companyid END) AS active
FROM latest GROUP BY day, staff_grouping"""

BACKLOG_TREND_7D_SQL = f"""
WITH {LATEST},
b AS (
  SELECT companyid, day, coalesce(sb_stock_l_3mos, 0) + coalesce(sb_stock_m_3mos, 0)
    + coalesce(xero_stock_l_3mos, 0) + coalesce(xero_stock_m_3mos, 0) AS backlog
  FROM latest)
SELECT companyid, day, backlog, avg(backlog) OVER w AS avg_7d, count(*) OVER w AS days_used
FROM b WINDOW w AS (PARTITION BY companyid ORDER BY day
  RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

SOFTWARE_MIX_TREND_SQL = f"""
WITH {LATEST}
SELECT day, {SOFTWARE} AS label, count(DISTINCT companyid) AS companies
FROM latest GROUP BY ALL"""

SHARED_REGISTRATION_NUMBERS_SQL = """
SELECT uen, count(DISTINCT companyid) AS companies, count(*) AS row_count
FROM portfolio_snapshots WHERE uen IS NOT NULL GROUP BY uen
HAVING count(DISTINCT companyid) >= 2"""

BACKLOG_MOVERS_SQL = f"""
WITH now AS (
  SELECT DISTINCT * FROM portfolio_snapshots
  WHERE day = DATE '2026-04-30' AND entity_code = '{R.entity}' AND staff_grouping IN ({_lits(R.groups)})
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY companyid, day)),
earlier AS (
  SELECT DISTINCT * FROM portfolio_snapshots WHERE day = DATE '2026-04-23'
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY companyid, day)),
g AS (
  SELECT n.staff_grouping, n.companyid,
    coalesce(t.sb_stock_l_3mos, 0) + coalesce(t.sb_stock_m_3mos, 0) + coalesce(t.xero_stock_l_3mos, 0)
      + coalesce(t.xero_stock_m_3mos, 0) AS backlog_then,
    coalesce(n.sb_stock_l_3mos, 0) + coalesce(n.sb_stock_m_3mos, 0) + coalesce(n.xero_stock_l_3mos, 0)
      + coalesce(n.xero_stock_m_3mos, 0) AS backlog_now
  FROM now n JOIN earlier t ON n.companyid = t.companyid),
r AS (
  SELECT *, backlog_now - backlog_then AS growth,
    row_number() OVER (PARTITION BY staff_grouping ORDER BY backlog_now - backlog_then DESC, companyid)
      AS mover_rank
  FROM g WHERE backlog_now - backlog_then > 0)
SELECT staff_grouping, mover_rank, companyid, backlog_then, backlog_now, growth FROM r
WHERE mover_rank <= 10"""

_MASTER = ("companyname, uen, entity_code, staff_grouping, companystatus, tier, accounting_software, "
           "a_tl_name")

COMPANY_HISTORY_SQL = f"""
WITH {LATEST},
marked AS (
  SELECT companyid, day, {_MASTER},
    coalesce(row({_MASTER}) IS DISTINCT FROM lag(row({_MASTER})) OVER w, true) AS starts
  FROM latest WINDOW w AS (PARTITION BY companyid ORDER BY day)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY companyid ORDER BY day) AS period
             FROM marked),
periods AS (SELECT companyid, period, min(day) AS valid_from, count(*) AS days_present, {_MASTER}
            FROM numbered GROUP BY ALL)
SELECT companyid, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY companyid ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
  days_present, {_MASTER}
FROM periods"""

GAP_FILLED_SNAPSHOTS_SQL = f"""
WITH {LATEST},
calendar AS (
  SELECT companyid, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM latest GROUP BY companyid)
SELECT c.companyid, c.day, l.day AS source_day, l.day < c.day AS filled, l.loaded_at, l.entity_code,
  l.staff_grouping, l.companystatus, l.next_fye_to_file, l.sb_stock_l_3mos, l.sb_stock_m_3mos,
  l.xero_stock_l_3mos, l.xero_stock_m_3mos
FROM calendar c ASOF JOIN latest l ON c.companyid = l.companyid AND c.day >= l.day"""
