"""Reference SQL (DuckDB dialect) for filings and what became of reported companies."""

from __future__ import annotations

from filing_triage.functions.classify_sql import PLAN
from filing_triage.operators.extract_sql import ELIGIBLE
from filing_triage.operators.history_sql import LATEST
from filing_triage.plans.report_sql import PRIORITY_REPORT_BACKFILL_SQL, lenient

FILING_OUTCOMES_SQL = f"""
WITH {LATEST},
{ELIGIBLE},
filings AS (
  SELECT l.companyid, l.last_filed_fye, l.day, l.staff_grouping, l.a_tl_name,
    CAST(l.last_filed_fye + INTERVAL 6 MONTH AS DATE) AS base
  FROM latest l
  WHERE l.last_filed_fye > (SELECT max(e.last_filed_fye) FROM latest e
                            WHERE e.companyid = l.companyid AND e.day < l.day)),
dated AS (
  SELECT *, CASE WHEN companyid IN (SELECT company FROM eligible WHERE company IS NOT NULL)
    THEN CAST(base + INTERVAL 2 MONTH AS DATE) ELSE base END AS filing_deadline
  FROM filings)
SELECT companyid, last_filed_fye AS filed_year_end, day AS seen_day, staff_grouping,
  a_tl_name AS accountant, filing_deadline, date_diff('day', filing_deadline, day) AS days_late,
  day <= filing_deadline AS on_time
FROM dated"""

REPORT_OUTCOMES_SQL = f"""
WITH reports AS ({PRIORITY_REPORT_BACKFILL_SQL}),
filings AS ({FILING_OUTCOMES_SQL}),
listed AS (
  SELECT staff_grouping, company_id, min(as_of) AS first_listed, max(as_of) AS last_listed,
    count(DISTINCT as_of) AS days_listed, min(priority) AS best_priority
  FROM reports GROUP BY ALL)
SELECT l.*, f.seen_day AS filed_day, date_diff('day', l.first_listed, f.seen_day) AS days_to_file, f.on_time
FROM listed l ASOF LEFT JOIN filings f ON l.company_id = f.companyid AND l.first_listed < f.seen_day"""

FILING_TIME_CURVE_SQL = f"""
WITH {LATEST},
filings AS ({FILING_OUTCOMES_SQL}),
shown AS (SELECT companyid, day, {PLAN} AS plan, {lenient('next_fye_to_file')} AS year_end FROM latest),
cases AS (
  SELECT s.companyid, s.year_end, arg_min(s.plan, s.day) AS plan, min(s.day) - s.year_end AS first_time,
    coalesce(min(f.seen_day), max(s.day)) - s.year_end AS end_time, count(f.seen_day) > 0 AS filed
  FROM shown s LEFT JOIN filings f ON f.companyid = s.companyid AND f.filed_year_end = s.year_end
  WHERE s.year_end IS NOT NULL GROUP BY s.companyid, s.year_end),
per_day AS (
  SELECT t.plan, t.days, count(*) AS at_risk, count(*) FILTER (c.filed AND c.end_time = t.days) AS filed
  FROM (SELECT DISTINCT plan, end_time AS days FROM cases WHERE filed AND end_time >= 1) t
  JOIN cases c ON c.plan = t.plan AND c.first_time < t.days AND t.days <= c.end_time GROUP BY ALL)
SELECT *, 1 - product(1 - filed / at_risk) OVER (PARTITION BY plan ORDER BY days) AS share_filed
FROM per_day WHERE filed > 0"""
