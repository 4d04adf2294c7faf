"""Each accountant's coming filings, laid out over working days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.operators import ranking
from filing_triage.plans.report_sql import PREPARED_WITH, PLAN_RANK, ranked_ctes
from filing_triage.rules import DEFAULT_RULES, Rules

WORKPLAN_COLUMNS = ["company_id", "staff_grouping", "accountant", "filing_deadline", "queue_no", "planned_day",
                    "days_spare", "late"]


def accountant_workplan(ranked: DataFrame, as_of: dt.date, per_day: int = 2,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """When each company's filing gets its turn, and whether that is too late.

    ``ranked`` holds the upcoming worklist rows with their ``priority``. A
    company is planned once, from its most urgent row. An accountant's
    companies queue by urgency whatever their team, and each working day
    (Monday to Friday, from ``as_of`` on) takes the next ``per_day`` of them.
    Companies without an accountant stay, unplanned.
    """
    plan_rank = C.plan_rank(F.col("plan"), rules)
    row = F.struct("staff_grouping", "accountant", "filing_deadline", "plan", "backlog")
    urgency = F.struct(F.col("filing_deadline"), plan_rank, -F.col("backlog"), F.col("staff_grouping"),
                       F.col("priority"))
    companies = (ranked.groupBy("company_id").agg(F.min_by(row, urgency).alias("_row"))
                 .select("company_id", "_row.*"))
    order = [F.col("filing_deadline").asc(), plan_rank.asc(), F.col("backlog").desc(), F.col("company_id").asc()]
    queued = ranking.positions(companies, order, ["accountant"], "_place")

    start = as_of if as_of.weekday() < 5 else as_of + dt.timedelta(days=7 - as_of.weekday())
    monday = start - dt.timedelta(days=start.weekday())
    # Working days since that Monday; every five of them skip a weekend.
    slot = F.floor((F.col("queue_no") - 1) / per_day) + start.weekday()
    planned = F.date_add(F.lit(monday), (slot + 2 * F.floor(slot / 5)).cast("int"))
    return (queued.withColumn("queue_no", F.when(F.col("accountant") != "", F.col("_place")))
            .withColumn("planned_day", planned)
            .withColumn("days_spare", F.datediff("filing_deadline", "planned_day").cast("bigint"))
            .withColumn("late", F.col("days_spare") < 0)
            .select(*WORKPLAN_COLUMNS))


#: What the plan holds for Thursday 2026-04-30 with two filings a day, in DuckDB's dialect.
ACCOUNTANT_WORKPLAN_SQL = f"""
{PREPARED_WITH},
{ranked_ctes()},
companies AS (
  SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY company_id
    ORDER BY filing_deadline, {PLAN_RANK}, backlog DESC, staff_grouping, priority) = 1),
queued AS (
  SELECT *, row_number() OVER (PARTITION BY accountant
    ORDER BY filing_deadline, {PLAN_RANK}, backlog DESC, company_id) AS queue_no
  FROM companies WHERE accountant <> ''),
working AS (
  SELECT CAST(d AS DATE) AS planned_day, row_number() OVER (ORDER BY d) AS nth
  FROM range(TIMESTAMP '2026-04-30', TIMESTAMP '2056-04-30', INTERVAL 1 DAY) AS t(d) WHERE isodow(d) <= 5)
SELECT c.company_id, c.staff_grouping, c.accountant, c.filing_deadline, q.queue_no, w.planned_day,
  date_diff('day', w.planned_day, c.filing_deadline) AS days_spare, w.planned_day > c.filing_deadline AS late
FROM companies c LEFT JOIN queued q USING (company_id) LEFT JOIN working w ON w.nth = (q.queue_no + 1) // 2"""
