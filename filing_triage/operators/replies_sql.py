"""Reference SQL (DuckDB dialect) for reply cleaning, parsing and checks."""

from __future__ import annotations

# Unicode white space, as a character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    opened = f"regexp_replace({trimmed}, '^```(json)?', '')"
    closed = f"regexp_replace({opened}, '```$', '')"
    return f"regexp_replace({closed}, '^{_WS}+|{_WS}+$', '', 'g')"


STRIP_CODE_FENCE_SQL = f"""
SELECT reply_id, {strip('content')} AS cleaned FROM model_replies"""

STATUS = """CASE
  WHEN content IS NULL THEN 'call_failed'
  WHEN cleaned = '' OR NOT coalesce(json_valid(cleaned), false) THEN 'invalid_json'
  WHEN json_type(cleaned) <> 'OBJECT'
    OR json_type(cleaned, '$.priority_list') IS DISTINCT FROM 'ARRAY'
    OR NOT coalesce(list_bool_and(list_transform(json_type(cleaned, '$.priority_list[*]'),
                                                 lambda t: t = 'OBJECT')), true)
    THEN 'wrong_shape'
  ELSE 'ok' END"""

STATUSES = f"""cleaned AS (SELECT *, {strip('content')} AS cleaned FROM model_replies),
statuses AS (SELECT *, {STATUS} AS status FROM cleaned)"""

PARSE_MODEL_REPLIES_SQL = f"""
WITH {STATUSES},
ok AS (SELECT * FROM statuses WHERE status = 'ok'
       AND json_array_length(cleaned, '$.priority_list') > 0),
items AS (
  SELECT reply_id, staff_grouping, run_date, status, i AS item_no,
    json_extract_string(cleaned, '$.priority_list[' || (i - 1) || '].company_name') AS company_name,
    json_extract_string(cleaned, '$.priority_list[' || (i - 1) || '].priority') AS priority,
    json_extract_string(cleaned, '$.priority_list[' || (i - 1) || '].priority_reason') AS priority_reason
  FROM ok, range(1, CAST(json_array_length(cleaned, '$.priority_list') AS BIGINT) + 1) AS t(i))
SELECT * FROM items
UNION ALL
SELECT reply_id, staff_grouping, run_date, status, NULL, NULL, NULL, NULL FROM statuses
WHERE status <> 'ok' OR json_array_length(cleaned, '$.priority_list') = 0"""

REPLY_STATUS_SUMMARY_SQL = f"""
WITH {STATUSES}
SELECT run_date, staff_grouping, status, count(*) AS replies, count(DISTINCT content) AS distinct_texts
FROM statuses GROUP BY ALL"""

TEMPLATE_CHECK_SQL = r"""
WITH t AS (
  SELECT template_id,
    contains(user_template, '{today_date}') AS has_today_date,
    contains(user_template, '{json_format}') AS has_json_format,
    contains(user_template, '{csv_data}') AS has_csv_data,
    list_sort(list_distinct(list_filter(
      regexp_extract_all(user_template, '\{([\p{L}\p{Nd}_]+)\}', 1),
      lambda p: p NOT IN ('today_date', 'json_format', 'csv_data')))) AS other_placeholders,
    coalesce(json_valid(json_format) AND json_type(json_format) = 'OBJECT'
             AND json_type(json_format, '$.priority_list') IS NOT DISTINCT FROM 'ARRAY', false)
      AS json_ok
  FROM prompt_templates)
SELECT *, has_today_date AND has_json_format AND has_csv_data AND json_ok AS usable FROM t"""

INGEST_MODEL_REPLIES_SQL = """
WITH checked AS (
  SELECT r.*, CASE WHEN t.template_id IS NULL THEN 'unknown_template'
    WHEN r.content IS NULL THEN 'no_content' ELSE 'ok' END AS check_result
  FROM model_replies r LEFT JOIN (SELECT DISTINCT template_id FROM prompt_templates) t
    ON r.template_id = t.template_id)
SELECT c.reply_id, c.check_result,
  (SELECT min(e.reply_id) FROM model_replies e
   WHERE e.run_date = c.run_date AND e.staff_grouping = c.staff_grouping
     AND e.content = c.content AND e.requested_at < c.requested_at) AS retry_of
FROM checked c"""

DELIVERED_PRIORITY_LISTS_SQL = f"""
WITH cleaned AS (SELECT *, {strip('content')} AS cleaned FROM model_calls),
statuses AS (SELECT *, {STATUS} AS status FROM cleaned),
teams AS (SELECT run_date, staff_grouping, count(*) AS calls FROM statuses GROUP BY ALL),
last_ok AS (
  SELECT * FROM statuses WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY run_date, staff_grouping
                             ORDER BY scheduled_at DESC, call_id DESC) = 1),
items AS (
  SELECT call_id, i AS item_no, json_extract(cleaned, '$.priority_list[' || (i - 1) || ']') AS item
  FROM last_ok, range(1, CAST(json_array_length(cleaned, '$.priority_list') AS BIGINT) + 1) AS t(i))
SELECT t.run_date, t.staff_grouping, t.calls, l.call_id, i.item_no,
  json_extract_string(item, '$.company_name') AS company_name,
  json_extract_string(item, '$.priority') AS priority,
  json_extract_string(item, '$.priority_reason') AS priority_reason
FROM teams t
LEFT JOIN last_ok l ON t.run_date = l.run_date AND t.staff_grouping = l.staff_grouping
LEFT JOIN items i ON l.call_id = i.call_id"""

MODEL_REPLY_LATENCY_SQL = """
WITH t AS (
  SELECT *, CASE WHEN content IS NOT NULL
    THEN (epoch_us(replied_at) - epoch_us(scheduled_at)) / 1000000.0 END AS seconds
  FROM model_calls)
SELECT run_date, template_id, count(*) AS calls, count(*) FILTER (WHERE content IS NULL) AS failed,
  count(*) FILTER (WHERE content IS NULL) / count(*) AS failed_share, count(seconds) AS timed,
  median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM t GROUP BY ALL"""
