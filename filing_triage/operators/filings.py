"""Filings: when companies filed, whether in time, and who is likely to file next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.functions import dates as D
from filing_triage.operators import extract, history
from filing_triage.rules import DEFAULT_RULES, Rules


def _by_day(first: int, last: int) -> WindowSpec:
    return Window.partitionBy("companyid").orderBy("day").rowsBetween(first, last)


def _with_filed(days: DataFrame) -> DataFrame:
    """Adds ``filed``: whether the last filed year end is later than any seen before that day.

    A company's first known year end is no filing, nor is one that goes back.
    """
    known = F.max("last_filed_fye").over(_by_day(Window.unboundedPreceding, -1))
    return days.withColumn("filed", F.coalesce(F.col("last_filed_fye") > known, F.lit(False)))


def filing_outcomes(snapshots: DataFrame, subscriptions: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every filing in the snapshot history, its deadline and by how many days it was late."""
    days = history.company_days(snapshots, ["last_filed_fye", "staff_grouping", "a_tl_name"])
    filings = _with_filed(days).where("filed")
    holders = extract.extension_holders(subscriptions, rules)
    rows = filings.join(holders, filings["companyid"] == holders["_ext_company"], "left")
    deadline = D.filing_deadline(F.col("last_filed_fye"), F.col("_ext_company").isNotNull(), rules)
    late = F.datediff("day", "filing_deadline").cast("bigint")
    return rows.withColumn("filing_deadline", deadline).select(
        "companyid", F.col("last_filed_fye").alias("filed_year_end"), F.col("day").alias("seen_day"),
        "staff_grouping", F.col("a_tl_name").alias("accountant"), "filing_deadline",
        late.alias("days_late"), (late <= 0).alias("on_time"))


def report_outcomes(reports: DataFrame, filings: DataFrame) -> DataFrame:
    """Per team and company of the daily reports, its first filing after it was first listed.

    ``reports`` is keyed by ``as_of``; a company listed twice on one day counts once.
    """
    daily = reports.groupBy("staff_grouping", "company_id", "as_of").agg(F.min("priority").alias("_best"))
    listed = daily.groupBy("staff_grouping", "company_id").agg(
        F.min("as_of").alias("first_listed"), F.max("as_of").alias("last_listed"),
        F.count(F.lit(1)).alias("days_listed"), F.min("_best").alias("best_priority"))
    filings = filings.select("companyid", "seen_day", "on_time")
    later = (listed.join(filings, (F.col("company_id") == F.col("companyid"))
                         & (F.col("seen_day") > F.col("first_listed")), "left")
             .groupBy(*listed.columns)
             .agg(F.min(F.when(F.col("seen_day").isNotNull(), F.struct("seen_day", "on_time"))).alias("_next")))
    return later.select(*listed.columns, F.col("_next.seen_day").alias("filed_day"),
                        F.datediff("_next.seen_day", "first_listed").cast("bigint").alias("days_to_file"),
                        F.col("_next.on_time").alias("on_time"))


def filing_forecast(snapshots: DataFrame, as_of: dt.date, horizon_days: int = 14,
                    rules: Rules = DEFAULT_RULES, prior_weight: float = 50.0) -> DataFrame:
    """How likely each current company is to file within ``horizon_days`` after ``as_of``.

    The chance is learned from the history up to ``as_of``: of all company-days
    whose following ``horizon_days`` are known, the share that was followed by a
    filing, by the months since the last filed year end. Months with few
    company-days lean towards the overall share, as if ``prior_weight`` more had
    been seen at it. Without any such company-day the chance is one half.
    """
    known = history.company_days(snapshots.where(F.col("day") <= F.lit(as_of)), ["last_filed_fye"])
    upto = _by_day(Window.unboundedPreceding, Window.currentRow)
    after = _by_day(1, Window.unboundedFollowing)
    days = (_with_filed(known)
            .withColumn("_months", F.floor(F.datediff("day", F.max("last_filed_fye").over(upto)) / 30))
            .withColumn("_next", F.min(F.when(F.col("filed"), F.col("day"))).over(after)))
    soon = F.coalesce(F.datediff("_next", "day") <= horizon_days, F.lit(False))
    past = days.where(F.col("day") <= F.lit(as_of - dt.timedelta(days=horizon_days)))
    by_month = past.groupBy("_months").agg(F.count(F.lit(1)).alias("_n"), F.count_if(soon).alias("_filed"))
    overall = by_month.agg(((F.coalesce(F.sum("_filed"), F.lit(0)) + 1)
                            / (F.coalesce(F.sum("_n"), F.lit(0)) + 2)).alias("_overall"))
    today = days.where(F.col("day") == F.lit(as_of)).select("companyid", "_months")
    companies = extract.current_rows(snapshots, as_of, rules).select("companyid").distinct()
    rows = (companies.join(today, "companyid")
            .join(by_month.withColumnRenamed("_months", "_m"), F.col("_months").eqNullSafe(F.col("_m")), "left"))
    seen = F.coalesce("_n", F.lit(0))
    chance = (F.coalesce("_filed", F.lit(0)) + prior_weight * overall.scalar()) / (seen + prior_weight)
    return rows.select("companyid", chance.alias("probability"))


def filing_time_curve(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per plan, the share of companies that have filed by each number of days after the year end.

    A case is a company's year end, watched from the first day that shows it
    until it is filed or last seen. Companies that have not filed yet count for
    as long as they are watched (the Kaplan-Meier estimate). A case's plan is
    that of its first day.
    """
    days = _with_filed(history.company_days(snapshots, ["last_filed_fye", "next_fye_to_file", "tier"]))
    seen = F.explode(F.array(
        F.struct(D.lenient_date(F.col("next_fye_to_file")).alias("year_end"), F.lit(False).alias("filed")),
        F.struct(F.when(F.col("filed"), F.col("last_filed_fye")).alias("year_end"), F.lit(True).alias("filed"))))
    open_day = F.when(~F.col("_seen.filed"), F.col("day"))
    cases = (days.select("companyid", "day", "tier", seen.alias("_seen")).where("_seen.year_end is not null")
             .groupBy("companyid", F.col("_seen.year_end").alias("year_end"))
             .agg(F.min(open_day).alias("_first"), F.max(open_day).alias("_last"),
                  F.min_by("tier", open_day).alias("_tier"),
                  F.min(F.when(F.col("_seen.filed"), F.col("day"))).alias("_filed")))
    start, end = (F.datediff(day, F.col("year_end")).cast("bigint")
                  for day in (F.col("_first"), F.coalesce("_filed", "_last")))
    watched = cases.select(C.billing_plan(F.col("_tier"), rules).alias("plan"), start.alias("_start"),
                           end.alias("_end"), F.col("_filed").isNotNull().alias("_done")).where("_start < _end")
    changes = watched.select("plan", F.explode(F.array(
        F.struct(F.col("_start").alias("days"), F.lit(1).alias("n"), F.lit(False).alias("done")),
        F.struct(F.col("_end").alias("days"), F.lit(-1).alias("n"), F.col("_done").alias("done")))).alias("_at"))
    per_day = changes.groupBy("plan", F.col("_at.days").alias("days")).agg(
        F.sum("_at.n").alias("_n"), F.count_if("_at.done").alias("filed"))
    by_day = Window.partitionBy("plan").orderBy("days")
    rows = (per_day.withColumn("at_risk", F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
            .where("filed > 0 and days >= 1"))
    left = F.product(1 - F.col("filed") / F.col("at_risk")).over(by_day)
    return rows.select("plan", "days", "at_risk", "filed", (1 - left).alias("share_filed"))
