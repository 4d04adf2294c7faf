"""Reference SQL (DuckDB dialect) for the CSV text, rendered requests and exports."""

from __future__ import annotations

from filing_triage.functions.classify_sql import AS_OF
from filing_triage.plans.report_sql import PREPARED_WITH, report_sql

COLUMNS = ["company_name", "company_id", "uen", "plan", "next_fye_to_file", "accountant",
           "accounting_clients_software", "latest_created_receipt_date",
           "latest_bank_statement_bsm_date", "unreconciled_statements_housebooks",
           "unreconciled_statements_xero", "eot_extension", "filing_deadline"]
_TIMESTAMPS = {"latest_created_receipt_date", "latest_bank_statement_bsm_date"}


def field_text(c: str) -> str:
    if c in _TIMESTAMPS:
        return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '')"
    if c == "filing_deadline":
        return f"coalesce(strftime({c}, '%Y-%m-%d'), '')"
    return f"coalesce(CAST({c} AS VARCHAR), '')"


def quoted(c: str) -> str:
    t = field_text(c)
    return (f"CASE WHEN regexp_matches({t}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({t}, '\"', '\"\"') || '\"' ELSE {t} END")


LINE = " || ',' || ".join(quoted(c) for c in COLUMNS)
ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["company_id"] + [c for c in COLUMNS if c != "company_id"])
HEADER = ",".join(COLUMNS)

GROUP_CSV_TEXT_SQL = f"""
{PREPARED_WITH}
SELECT staff_grouping,
  '{HEADER}' || chr(10) || string_agg({LINE}, chr(10) ORDER BY {ORDER}) || chr(10) AS csv_text,
  count(*) AS row_count
FROM prepared GROUP BY staff_grouping"""

EXPORT_GROUP_CSV_SQL = f"""
{PREPARED_WITH}
SELECT staff_grouping, {', '.join(f'{field_text(c)} AS {c}' for c in COLUMNS)} FROM prepared"""

EXPORT_RESULT_JSON_SQL = f"""
WITH report AS ({report_sql()})
SELECT staff_grouping, CAST(priority AS VARCHAR) AS priority, company_name, priority_reason
FROM report"""

RENDER_MODEL_REQUESTS_SQL = f"""
WITH csv AS ({GROUP_CSV_TEXT_SQL}),
t AS (SELECT * FROM prompt_templates WHERE template_id = 'v1')
SELECT c.staff_grouping, t.template_id,
  [{{'role': 'system', 'content': t.system_message}},
   {{'role': 'user', 'content': replace(replace(replace(t.user_template,
      '{{today_date}}', strftime({AS_OF}, '%Y-%m-%d')), '{{json_format}}', t.json_format),
      '{{csv_data}}', c.csv_text)}}] AS messages
FROM csv c, t"""
