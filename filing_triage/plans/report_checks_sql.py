"""Reference SQL (DuckDB dialect) for the checks on the priority report."""

from __future__ import annotations

from filing_triage.functions.classify_sql import AS_OF, _lits
from filing_triage.plans.report_sql import (
    PREPARED_WORKLIST_SQL,
    PRIORITY_REPORT_BACKFILL_SQL,
    PRIORITY_REPORT_SQL,
)
from filing_triage.rules import DEFAULT_RULES as R

REPORT_COVERAGE_SQL = f"""
WITH report AS ({PRIORITY_REPORT_SQL}),
worklist_rows AS ({PREPARED_WORKLIST_SQL}),
today AS (SELECT * FROM portfolio_snapshots WHERE day = {AS_OF}),
places AS (SELECT company_id, min(priority) AS priority FROM report GROUP BY company_id)
SELECT c.companyid, CASE
  WHEN p.priority IS NOT NULL THEN 'ranked'
  WHEN c.companyid IN (SELECT company_id FROM worklist_rows WHERE filing_deadline >= {AS_OF}) THEN 'below_top'
  WHEN c.companyid IN (SELECT company_id FROM worklist_rows WHERE filing_deadline < {AS_OF})
    THEN 'deadline_passed'
  WHEN c.companyid IN (SELECT company_id FROM worklist_rows) THEN 'no_deadline'
  WHEN c.companyid NOT IN (SELECT companyid FROM today WHERE entity_code = '{R.entity}') THEN 'other_entity'
  WHEN c.companyid IN (SELECT companyid FROM today WHERE entity_code = '{R.entity}'
                       AND lower(trim(staff_grouping)) IN ({_lits(R.groups)})) THEN 'team_spelling'
  ELSE 'other_team' END AS outcome, p.priority
FROM (SELECT DISTINCT companyid FROM today) c LEFT JOIN places p ON c.companyid = p.company_id"""

_IN_TIME = """(SELECT * FROM portfolio_snapshots
   WHERE loaded_at < CAST(day + INTERVAL 2 DAY AS TIMESTAMP))"""
_FIRST_REPORT_SQL = PRIORITY_REPORT_BACKFILL_SQL.replace("portfolio_snapshots", _IN_TIME)

REPORT_RESTATEMENTS_SQL = f"""
WITH first_places AS (
  SELECT as_of, staff_grouping, company_id, min(priority) AS first_priority
  FROM ({_FIRST_REPORT_SQL}) GROUP BY ALL),
final_places AS (
  SELECT as_of, staff_grouping, company_id, min(priority) AS final_priority
  FROM ({PRIORITY_REPORT_BACKFILL_SQL}) GROUP BY ALL)
SELECT * FROM first_places FULL JOIN final_places USING (as_of, staff_grouping, company_id)
WHERE first_priority IS DISTINCT FROM final_priority"""
