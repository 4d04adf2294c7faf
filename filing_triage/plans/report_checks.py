"""Checks on the priority report and on the model's lists: whom they leave out, what is wrong in them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.functions import text
from filing_triage.operators import replies
from filing_triage.plans import report
from filing_triage.rules import DEFAULT_RULES, Rules


def coverage(snapshots: DataFrame, subscriptions: DataFrame, as_of: dt.date,
             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One outcome for every company of the day, whatever its entity or team.

    ``ranked`` (with its best place), or the first reason that holds for not
    being listed: ``below_top``, ``deadline_passed``, ``no_deadline``,
    ``other_entity``, ``team_spelling`` (a listed team but for case and outer
    white space) or ``other_team``.
    """
    of_entity = F.coalesce(F.col("entity_code") == rules.entity, F.lit(False))
    of_team = F.coalesce(text.plain(F.col("staff_grouping")).isin([g.strip().lower() for g in rules.groups]),
                         F.lit(False))
    companies = snapshots.where(F.col("day") == F.lit(as_of)).groupBy("companyid").agg(
        F.max(of_entity).alias("_entity"), F.max(of_entity & of_team).alias("_team"))
    prepared = report.prepared_worklist(snapshots, subscriptions, as_of, rules)
    worklist = prepared.groupBy(F.col("company_id").alias("companyid")).agg(
        F.lit(True).alias("_listed"), F.max("filing_deadline").alias("_deadline"))
    places = (report.report_rows(prepared, as_of, rules)
              .groupBy(F.col("company_id").alias("companyid")).agg(F.min("priority").alias("priority")))
    outcome = (F.when(F.col("priority").isNotNull(), "ranked")
               .when(F.col("_deadline") >= F.lit(as_of), "below_top")
               .when(F.col("_deadline").isNotNull(), "deadline_passed")
               .when(F.col("_listed"), "no_deadline")
               .when(~F.col("_entity"), "other_entity")
               .when(F.col("_team"), "team_spelling")
               .otherwise("other_team"))
    return (companies.join(worklist, "companyid", "left").join(places, "companyid", "left")
            .select("companyid", outcome.alias("outcome"), "priority"))


def restatements(snapshots: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES,
                 in_time_days: int = 2) -> DataFrame:
    """Companies whose place in a past day's report differs from the one it had at first.

    The first report of a day knows the rows loaded before midnight
    ``in_time_days`` after the day began, the final one all of them. A place
    is NULL where that report doesn't list the company.
    """
    closing = F.date_add("day", in_time_days).cast("timestamp_ntz")
    first = report.priority_report_by_day(snapshots.where(F.col("loaded_at") < closing), subscriptions, rules)
    final = report.priority_report_by_day(snapshots, subscriptions, rules)
    both = (first.withColumn("_final", F.lit(False)).unionByName(final.withColumn("_final", F.lit(True)))
            .groupBy("as_of", "staff_grouping", "company_id").agg(
                F.min(F.when(~F.col("_final"), F.col("priority"))).alias("first_priority"),
                F.min(F.when(F.col("_final"), F.col("priority"))).alias("final_priority")))
    return both.where(~F.col("first_priority").eqNullSafe(F.col("final_priority")))


#: A date in running text, not part of a longer number.
_DATE = r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"


def audit_lists(items: DataFrame, snapshots: DataFrame, subscriptions: DataFrame,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each item of the model's delivered lists checked against the client data of its day.

    ``finding`` is the first that holds: ``unknown_company``,
    ``ambiguous_company`` (several companies of the team have the name),
    ``repeated`` (listed further up), ``not_due`` (no coming deadline),
    ``wrong_deadline`` (the reason names dates, but not the deadline) or ``ok``.
    """
    item, company = ["run_date", "staff_grouping", "item_no"], ["run_date", "staff_grouping", "company_id"]
    items = items.where(F.col("item_no").isNotNull())
    matched = replies.reply_company_match(items.withColumn("status", F.lit("ok")), snapshots, rules, item)
    prepared = report.prepared_worklist_by_day(snapshots, subscriptions, rules,
                                               days=items.select(F.col("run_date").alias("day")))
    due = (report.ranked(prepared, F.col("as_of"), rules, ("as_of",)).withColumnRenamed("as_of", "run_date")
           .groupBy(*company).agg(F.min("priority").alias("due_priority"),
                                  F.min_by("filing_deadline", "priority").alias("filing_deadline")))
    dates = F.array_compact(F.transform(
        F.regexp_extract_all("priority_reason", F.lit(_DATE), F.lit(0)), lambda d: F.try_to_date(d, "yyyy-MM-dd")))
    above = F.min("item_no").over(Window.partitionBy(*company))
    finding = (F.when(F.coalesce("matches", F.lit(0)) == 0, "unknown_company")
               .when(F.col("matches") > 1, "ambiguous_company")
               .when(above < F.col("item_no"), "repeated")
               .when(F.col("due_priority").isNull(), "not_due")
               .when((F.size(dates) > 0) & ~F.array_contains(dates, F.col("filing_deadline")), "wrong_deadline")
               .otherwise("ok"))
    return (items.join(matched.drop("company_name"), item, "left").join(due, company, "left")
            .select(*item, "company_name", "company_id", "due_priority", "filing_deadline",
                    finding.alias("finding")))
