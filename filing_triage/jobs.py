"""Runnable jobs: one function per report, taking a session and the input folder.

Each job reads the tables it needs from ``source_dir`` with their schemas
checked, builds its plan and returns a DataFrame. Jobs that store results
write them under ``out_dir`` (default: a new folder under the cluster's
shared folder) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.functions import dates as D
from filing_triage.functions import text
from filing_triage.operators import (
    clean,
    extract,
    faults,
    filings,
    history,
    identity,
    input_age,
    levels,
    masking,
    near_names,
    ranking,
    replies,
    requests,
    sampling,
    summaries,
    workplan,
)
from filing_triage.plans import ingest, report, report_checks, runs, upsert
from filing_triage.rules import DEFAULT_RULES, Rules
from filing_triage.session import run_folder, shared_folder
from filing_triage.sources import sinks, tables

AS_OF = DEFAULT_RULES.as_of


def _rules(rules: Rules | None, **changes) -> Rules:
    rules = rules or DEFAULT_RULES
    changes = {k: v for k, v in changes.items() if v is not None}
    return rules.with_(**changes) if changes else rules


# --- the report ------------------------------------------------------------

def priority_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                    rules: Rules | None = None, out_dir: str | None = None) -> DataFrame:
    """Top ten companies per team by filing urgency, with a reason each.

    Writes the ranked rows as a table and the lists as one JSON document
    keyed by team under ``out_dir``; returns the stored ranked rows.
    """
    rules = _rules(rules, as_of=as_of)
    snaps = tables.snapshots(spark, source_dir)
    subs = tables.subscriptions(spark, source_dir)
    out_dir = out_dir or run_folder(spark, "priority_report")
    rows = report.priority_report(snaps, subs, rules.as_of, rules)
    stored = sinks.write_table(rows, f"{out_dir}/ranked")
    sinks.export_result_json(ranking.nest_priority_list(stored, rules), f"{out_dir}/document")
    return stored.select(*report.REPORT_COLUMNS)


def priority_report_as_written(spark: SparkSession, source_dir: str,
                               as_of: dt.date | None = None) -> DataFrame:
    """The report with every dated row extended and missing text filled with '0'."""
    rules = report.as_written(_rules(None, as_of=as_of))
    snaps = tables.snapshots(spark, source_dir)
    subs = tables.subscriptions(spark, source_dir)
    return report.priority_report(snaps, subs, rules.as_of, rules)


def prepared_worklist(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                      rules: Rules | None = None, out_dir: str | None = None) -> DataFrame:
    """Each team's deduplicated, filled and dated worklist, stored one partition per team."""
    rules = _rules(rules, as_of=as_of)
    snaps = tables.snapshots(spark, source_dir)
    subs = tables.subscriptions(spark, source_dir)
    out_dir = out_dir or run_folder(spark, "prepared_worklist")
    rows = report.prepared_worklist(snaps, subs, rules.as_of, rules)
    stored = sinks.write_table(rows, f"{out_dir}/prepared", partition_by=("staff_grouping",))
    return stored.select(*report.PREPARED_COLUMNS)


def worklist(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The twelve-column worklist per team, extensions attached, repeats kept."""
    rules = _rules(None, as_of=as_of)
    return extract.worklist(tables.snapshots(spark, source_dir),
                            tables.subscriptions(spark, source_dir), rules.as_of, rules)


def _current(spark: SparkSession, source_dir: str, rules: Rules) -> DataFrame:
    return extract.current_rows(tables.snapshots(spark, source_dir), rules.as_of, rules)


_ROW_KEY = ["companyid", "day", "loaded_at"]


# --- per-row classification -------------------------------------------------

def billing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct tier with its billing plan and how many snapshot rows carry it."""
    snaps = tables.snapshots(spark, source_dir)
    return (snaps.groupBy("tier").agg(F.count(F.lit(1)).alias("row_count"))
            .select("tier", C.billing_plan(F.col("tier")).alias("plan"), "row_count"))


def software_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct software name with its display label and row count."""
    snaps = tables.snapshots(spark, source_dir)
    return (snaps.groupBy("accounting_software").agg(F.count(F.lit(1)).alias("row_count"))
            .select("accounting_software",
                    C.software_label(F.col("accounting_software")).alias("accounting_clients_software"),
                    "row_count"))


def plan_precedence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each billing plan that occurs with its rank in the priority order."""
    snaps = tables.snapshots(spark, source_dir)
    plans = snaps.select(C.billing_plan(F.col("tier")).alias("plan")).distinct()
    return plans.select("plan", C.plan_rank(F.col("plan")).alias("plan_rank"))


def scope_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifecycle scope class of every snapshot row."""
    snaps = tables.snapshots(spark, source_dir)
    return snaps.select(*_ROW_KEY, C.scope_status().alias("company_accounting_status")).distinct()


def nd_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each snapshot row's company has an active nominee director."""
    snaps = tables.snapshots(spark, source_dir)
    return snaps.select(*_ROW_KEY, C.nd_flag(F.col("nd_cnt_active")).alias("nd")).distinct()


def unreconciled_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both age buckets of unreconciled statements added per ledger platform."""
    snaps = tables.snapshots(spark, source_dir)
    return snaps.select(
        *_ROW_KEY,
        C.unreconciled(F.col("sb_stock_l_3mos"), F.col("sb_stock_m_3mos"))
        .alias("unreconciled_statements_housebooks"),
        C.unreconciled(F.col("xero_stock_l_3mos"), F.col("xero_stock_m_3mos"))
        .alias("unreconciled_statements_xero"),
    ).distinct()


def current_invoices(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Invoice amounts shown only on the as-of day's rows; NULL on every other day."""
    rules = _rules(None, as_of=as_of)
    snaps = tables.snapshots(spark, source_dir)
    on_day = F.col("day") == F.lit(rules.as_of)
    return snaps.select(
        *_ROW_KEY,
        F.when(on_day, F.col("invoice_amount_re")).alias("invoice_amount_re"),
        F.when(on_day, F.col("invoice_amount_re_acc")).alias("invoice_amount_re_nonacc"),
        F.when(on_day, F.col("invoice_amount_ot")).alias("invoice_amount_ot"),
        F.when(on_day, F.col("invoice_amount_ot_disc")).alias("invoice_amount_ot_disc"),
    ).distinct()


def recent_activity(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per current row, whether each activity timestamp falls in the activity window."""
    rules = _rules(None, as_of=as_of)
    cur = _current(spark, source_dir, rules)
    flags = [("recent_sb_trans", "sb_max_trans_dt"), ("recent_receipt", "r_max_createdat"),
             ("recent_statement", "bsm_createdat"), ("recent_xero_trans", "transactiondate"),
             ("recent_xero_statement", "max_statement")]
    return cur.select(*_ROW_KEY, *[C.recent(F.col(src), rules.as_of, rules).alias(name)
                                   for name, src in flags]).distinct()


def activity_flag(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """'Active' or 'Not Active' for each current row."""
    rules = _rules(None, as_of=as_of)
    cur = C.with_classes(_current(spark, source_dir, rules), rules.as_of, rules)
    return cur.select(*_ROW_KEY, "active_or_not").distinct()


def active_breakdown(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Whether each active in-scope company's books are up to date."""
    rules = _rules(None, as_of=as_of)
    cur = C.with_classes(_current(spark, source_dir, rules), rules.as_of, rules)
    return cur.select(*_ROW_KEY, "active_category_breakdown").distinct()


def inactive_breakdown(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The reason each inactive company is not active."""
    rules = _rules(None, as_of=as_of)
    cur = C.with_classes(_current(spark, source_dir, rules), rules.as_of, rules)
    return cur.select(*_ROW_KEY, "not_active_category_breakdown").distinct()


# --- extract and joins --------------------------------------------------------

def current_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Today's snapshot rows of the entity and the chosen teams, repeats kept."""
    rules = _rules(None, as_of=as_of)
    return _current(spark, source_dir, rules).select(
        "companyid", "day", "loaded_at", "staff_grouping", "entity_code", "uen")


def eligible_extensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live filing-extension subscriptions."""
    subs = tables.subscriptions(spark, source_dir)
    return extract.eligible_extensions(subs).select("subscription_id", "company", "internalname")


def join_extension(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Today's rows paired with each eligible extension of their company, or once without."""
    rules = _rules(None, as_of=as_of)
    joined = extract.join_extension(_current(spark, source_dir, rules),
                                    tables.subscriptions(spark, source_dir), rules)
    return joined.select("companyid", "loaded_at", "staff_grouping", "subscription_id", "eot_extension")


def join_client_attributes(spark: SparkSession, source_dir: str,
                           as_of: dt.date | None = None) -> DataFrame:
    """Today's rows left-joined to client attributes on company and entity."""
    rules = _rules(None, as_of=as_of)
    joined = extract.join_client_attributes(_current(spark, source_dir, rules),
                                            tables.clients(spark, source_dir))
    return joined.select("companyid", "loaded_at", "staff_grouping", "entitycode", "exemption",
                         "reason_exemption", "is_core_client", "cessation_date")


def client_defaults(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Client attributes of today's rows with 'No' defaults and the cessation day."""
    rules = _rules(None, as_of=as_of)
    joined = extract.client_defaults(extract.join_client_attributes(
        _current(spark, source_dir, rules), tables.clients(spark, source_dir)))
    return joined.select("companyid", "loaded_at", "exemption", "reason_exemption",
                         "is_core_client", "cessation_date")


def last_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest reconciliation day per registration number over the whole history."""
    return extract.last_reconciliation(tables.snapshots(spark, source_dir))


def join_last_reconciliation(spark: SparkSession, source_dir: str,
                             as_of: dt.date | None = None) -> DataFrame:
    """Today's rows with the latest reconciliation day of their registration number."""
    rules = _rules(None, as_of=as_of)
    snaps = tables.snapshots(spark, source_dir)
    joined = extract.join_last_reconciliation(extract.current_rows(snaps, rules.as_of, rules), snaps)
    return joined.select("companyid", "loaded_at", "uen", "latest_reconciliation_date_xero_xero_client")


def company_profile(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The full classified profile of today's companies."""
    rules = _rules(None, as_of=as_of)
    return extract.company_profile(tables.snapshots(spark, source_dir),
                                   tables.clients(spark, source_dir), rules.as_of, rules)


def extract_by_group(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                     groups: tuple[str, ...] | None = None) -> DataFrame:
    """The worklist of every listed team in one pass, labelled by list position."""
    rules = _rules(None, as_of=as_of, groups=groups)
    rows = extract.extract_by_group(tables.snapshots(spark, source_dir),
                                    tables.subscriptions(spark, source_dir), rules.as_of, rules)
    return rows.select("frame", "staff_grouping", "company_id", "company_name", "eot_extension")


def drop_if_present(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Today's full snapshot rows without their ``companyid`` column."""
    rules = _rules(None, as_of=as_of)
    dropped = clean.drop_if_present(_current(spark, source_dir, rules), "companyid")
    return dropped.select("day", "loaded_at", "uen", "staff_grouping", "companyname")


# --- cleaning, dates and ranking ---------------------------------------------

def _prepared(spark: SparkSession, source_dir: str, rules: Rules,
              with_extended: bool = False) -> DataFrame:
    return report.prepared_worklist(tables.snapshots(spark, source_dir),
                                    tables.subscriptions(spark, source_dir), rules.as_of, rules,
                                    with_extended=with_extended)


def _distinct_worklist(spark: SparkSession, source_dir: str, rules: Rules) -> DataFrame:
    return extract.distinct_worklist(_current(spark, source_dir, rules),
                                     tables.subscriptions(spark, source_dir), rules)


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The worklist without exact duplicates within each team."""
    return _distinct_worklist(spark, source_dir, DEFAULT_RULES)


def fill_by_type(spark: SparkSession, source_dir: str, string_fill: str = "") -> DataFrame:
    """The deduplicated worklist with NULL counts 0 and NULL text ``string_fill``."""
    return clean.fill_by_type(_distinct_worklist(spark, source_dir, DEFAULT_RULES), string_fill)


def lenient_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct exported year-end text with the day it names, or NULL."""
    snaps = tables.snapshots(spark, source_dir)
    return (snaps.groupBy("next_fye_to_file").agg(F.count(F.lit(1)).alias("row_count"))
            .select("next_fye_to_file", D.lenient_date(F.col("next_fye_to_file")).alias("year_end"),
                    "row_count"))


def base_deadline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each readable year end with its filing deadline six months later."""
    snaps = tables.snapshots(spark, source_dir)
    ends = (snaps.select(D.lenient_date(F.col("next_fye_to_file")).alias("year_end"))
            .where(F.col("year_end").isNotNull()).distinct())
    return ends.select("year_end", D.base_deadline(F.col("year_end")).alias("base_deadline"))


def extended_deadline(spark: SparkSession, source_dir: str, extension: str = "matched") -> DataFrame:
    """Prepared rows with their extension decision and filing deadline."""
    rules = _rules(None, extension=extension)
    rows = _prepared(spark, source_dir, rules, with_extended=True)
    return rows.select("staff_grouping", "company_id", "eot_extension", "extended", "filing_deadline")


def upcoming_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared rows whose filing deadline is today or later."""
    rules = DEFAULT_RULES
    rows = ranking.upcoming_deadlines(_prepared(spark, source_dir, rules), rules.as_of)
    return rows.select("staff_grouping", "company_id", "filing_deadline", "plan")


def combined_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both platforms' unreconciled totals added per prepared row."""
    rows = ranking.with_backlog(_prepared(spark, source_dir, DEFAULT_RULES))
    return rows.select("staff_grouping", "company_id", "backlog")


def priority_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every upcoming prepared row ranked within its team, with no limit."""
    rules = DEFAULT_RULES
    rows = report.ranked(_prepared(spark, source_dir, rules), rules.as_of, rules)
    return rows.select("staff_grouping", "priority", "company_id", "filing_deadline", "plan", "backlog")


def top_k_per_group(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    """The k most urgent prepared rows of each team."""
    rules = _rules(None, k=k)
    rows = report.ranked(_prepared(spark, source_dir, rules), rules.as_of, rules, k=rules.k)
    return rows.select("staff_grouping", "priority", "company_id", "filing_deadline", "plan", "backlog")


def priority_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days left and a sentence explaining each of the top k rows of each team."""
    rules = DEFAULT_RULES
    rows = report.ranked(_prepared(spark, source_dir, rules), rules.as_of, rules, k=rules.k)
    return rows.select("staff_grouping", "priority", ranking.days_left(rules.as_of).alias("days_left"),
                       ranking.priority_reason(rules.as_of).alias("priority_reason"))


def nest_priority_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per team with its ranked rows as one ordered list."""
    rules = DEFAULT_RULES
    rows = report.priority_report(tables.snapshots(spark, source_dir),
                                  tables.subscriptions(spark, source_dir), rules.as_of, rules)
    return ranking.nest_priority_list(rows, rules)


# --- snapshot history ------------------------------------------------------------

def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a company's status between consecutive present days."""
    latest = history.company_days(tables.snapshots(spark, source_dir), ["companystatus"])
    return history.changes(latest, "companystatus", "from_status", "to_status")


def team_reassignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every move of a company between teams over the snapshot history."""
    latest = history.company_days(tables.snapshots(spark, source_dir), ["staff_grouping"])
    return history.changes(latest, "staff_grouping", "from_group", "to_group")


def snapshot_day_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose daily history has missing days."""
    return history.day_gaps(tables.snapshots(spark, source_dir))


def duplicate_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-days held more than once, split into exact repeats and re-loads."""
    return history.duplicate_rows(tables.snapshots(spark, source_dir))


def late_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot day, how many rows arrived late and the longest delay."""
    return history.late_rows(tables.snapshots(spark, source_dir))


def daily_active_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and team, companies and those active by that day's activity rule."""
    return history.daily_active(tables.snapshots(spark, source_dir))


def backlog_trend_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day average of each company's combined backlog."""
    return history.backlog_trend(tables.snapshots(spark, source_dir))


def software_mix_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily count of companies by accounting software label."""
    return history.software_mix(tables.snapshots(spark, source_dir))


def shared_registration_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration numbers carried by more than one company."""
    return summaries.shared_registration_numbers(tables.snapshots(spark, source_dir))


# --- team summaries on the as-of date -----------------------------------------------

def _latest_current(spark: SparkSession, source_dir: str, rules: Rules,
                    columns: list[str]) -> DataFrame:
    return summaries.latest_current(tables.snapshots(spark, source_dir), rules.as_of, rules, columns)


def team_scope_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each team's companies by lifecycle scope class."""
    rules = _rules(None, as_of=as_of)
    return summaries.team_scope(_latest_current(spark, source_dir, rules, history.CLASS_COLUMNS[:4]),
                                rules)


def activity_breakdown_summary(spark: SparkSession, source_dir: str,
                               as_of: dt.date | None = None) -> DataFrame:
    """Each team's companies by activity and breakdown label."""
    rules = _rules(None, as_of=as_of)
    return summaries.activity_breakdown(
        _latest_current(spark, source_dir, rules, history.CLASS_COLUMNS), rules.as_of, rules)


def plan_mix_by_group(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each team's companies by billing plan."""
    rules = _rules(None, as_of=as_of)
    return summaries.plan_mix(_latest_current(spark, source_dir, rules, ["tier"]), rules)


def extension_coverage(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per team, companies holding one or several eligible filing extensions."""
    rules = _rules(None, as_of=as_of)
    return summaries.extension_coverage(_latest_current(spark, source_dir, rules, []),
                                        tables.subscriptions(spark, source_dir), rules)


def accountant_backlog(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Total and worst unreconciled backlog per accountant."""
    rules = _rules(None, as_of=as_of)
    return summaries.accountant_backlog(
        _latest_current(spark, source_dir, rules, ["a_tl_name", *history.STOCK_COLUMNS]))


def invoice_totals_by_group(spark: SparkSession, source_dir: str,
                            as_of: dt.date | None = None) -> DataFrame:
    """The as-of day's invoice amounts summed per team."""
    rules = _rules(None, as_of=as_of)
    return summaries.invoice_totals(_latest_current(spark, source_dir, rules, summaries.INVOICES))


def document_age_summary(spark: SparkSession, source_dir: str,
                         as_of: dt.date | None = None) -> DataFrame:
    """Per team, receipts waiting in each inbox and documents per age bucket."""
    rules = _rules(None, as_of=as_of)
    return summaries.document_ages(
        _latest_current(spark, source_dir, rules, summaries.DOCUMENT_COUNTS))


def reconciliation_staleness(spark: SparkSession, source_dir: str,
                             as_of: dt.date | None = None) -> DataFrame:
    """Days since each current company's registration number was last reconciled."""
    rules = _rules(None, as_of=as_of)
    snaps = tables.snapshots(spark, source_dir)
    latest = summaries.latest_current(snaps, rules.as_of, rules, ["uen"])
    return summaries.reconciliation_staleness(latest, snaps, rules.as_of)


def companies_without_attributes(spark: SparkSession, source_dir: str,
                                 as_of: dt.date | None = None) -> DataFrame:
    """Per team, current companies lacking client attributes or with conflicting ones."""
    rules = _rules(None, as_of=as_of)
    return summaries.missing_attributes(_current(spark, source_dir, rules),
                                        tables.clients(spark, source_dir))


def top_backlog_companies(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          k: int = 20) -> DataFrame:
    """The companies per team with the largest combined unreconciled backlog."""
    rules = _rules(None, as_of=as_of)
    return summaries.top_backlog(_latest_current(spark, source_dir, rules, history.STOCK_COLUMNS), k)


def overdue_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared rows whose filing deadline has already passed."""
    rules = DEFAULT_RULES
    rows = _prepared(spark, source_dir, rules).where(F.col("filing_deadline") < F.lit(rules.as_of))
    return rows.select("staff_grouping", "company_id", "filing_deadline").distinct().withColumn(
        "days_overdue", F.datediff(F.lit(rules.as_of), F.col("filing_deadline")).cast("bigint"))


def deadline_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upcoming and overdue filing deadlines per team and calendar month."""
    rules = DEFAULT_RULES
    rows = _prepared(spark, source_dir, rules).where(F.col("filing_deadline").isNotNull())
    ext = F.col("eot_extension")
    return rows.groupBy("staff_grouping",
                        F.trunc("filing_deadline", "month").alias("deadline_month")).agg(
        F.countDistinct("company_id").alias("companies"),
        F.countDistinct(F.when(ext.isNotNull() & (ext != ""), F.col("company_id"))).alias("extended"),
        F.countDistinct(F.when(F.col("filing_deadline") < F.lit(rules.as_of), F.col("company_id")))
        .alias("overdue"))


# --- model requests and replies --------------------------------------------------

def strip_code_fence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw model reply without outer white space and a surrounding code fence."""
    rep = tables.replies(spark, source_dir)
    return rep.select("reply_id", text.strip_code_fence(F.col("content")).alias("cleaned"))


def parse_model_replies(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw reply parsed into ranked items with a per-reply status.

    Stores the parsed items as a table and the raw text of every reply
    that did not parse in a side table; returns the stored items.
    """
    rep = tables.replies(spark, source_dir)
    out_dir = out_dir or run_folder(spark, "parse_model_replies")
    replies.rejected_replies(rep).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return sinks.write_table(replies.parse_model_replies(rep), f"{out_dir}/items").select(
        *replies.PARSED_COLUMNS)


def reply_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model replies per day, team and parse outcome."""
    return replies.reply_status_summary(tables.replies(spark, source_dir))


def template_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored prompt template checked for the placeholders the renderer fills."""
    return replies.template_check(tables.templates(spark, source_dir))


def reply_company_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names in parsed replies matched to the team's companies on the run date."""
    answers = tables.replies(spark, source_dir)
    return replies.reply_company_match(replies.parse_model_replies(answers),
                                       _on_run_dates(tables.snapshots(spark, source_dir), answers))


def _on_run_dates(snapshots: DataFrame, answers: DataFrame) -> DataFrame:
    """Snapshot rows of the days on which a model was asked, a calendar-bounded list."""
    days = [r["run_date"] for r in answers.select("run_date").distinct().collect() if r["run_date"]]
    return runs.on_days(snapshots, days)


def reply_rank_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parsed model list compared with the deterministic top k of its day and team."""
    answers = tables.replies(spark, source_dir)
    snaps = _on_run_dates(tables.snapshots(spark, source_dir), answers)
    shared_folder(spark)
    # The parse feeds three branches; checkpointing it once keeps them consistent and cheap.
    parsed = replies.parse_model_replies(answers).checkpoint()
    matched = replies.reply_company_match(parsed, snaps)
    days = parsed.where(F.col("status") == "ok").select(F.col("run_date").alias("day"))
    top = report.priority_report_by_day(snaps, tables.subscriptions(spark, source_dir),
                                        DEFAULT_RULES, days=days)
    return replies.reply_rank_agreement(parsed, matched, top)


def group_csv_text(spark: SparkSession, source_dir: str, candidates: int | None = None) -> DataFrame:
    """Each team's prepared worklist as one CSV text with a header."""
    rules = DEFAULT_RULES
    return requests.group_csv_text(_prepared(spark, source_dir, rules), rules.as_of, rules, candidates)


def render_model_requests(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          template_id: str = "v1", candidates: int | None = None) -> DataFrame:
    """One chat request per team from its prepared worklist and a stored template."""
    rules = _rules(None, as_of=as_of)
    csv = requests.group_csv_text(_prepared(spark, source_dir, rules), rules.as_of, rules, candidates)
    return requests.render_requests(csv, tables.templates(spark, source_dir), rules.as_of, template_id)


def masked_model_requests(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          template_id: str = "v1", candidates: int | None = None, secret: str | None = None,
                          out_dir: str | None = None, key_dir: str | None = None) -> DataFrame:
    """The chat requests without data that identifies clients or staff, stored as a table.

    Companies are named by tokens that stay the same under the same
    ``secret``; without one, a new secret is drawn and the tokens hold for
    this run only. The key from token to company is stored apart, under
    ``key_dir``; ``masking.unmasked`` turns parsed replies back with it.
    """
    rules = _rules(None, as_of=as_of)
    out_dir = out_dir or run_folder(spark, "masked_model_requests")
    key_dir = key_dir or run_folder(spark, "masked_model_keys")
    rows = _prepared(spark, source_dir, rules)
    if candidates is not None:
        rows = requests.most_urgent(rows, rules.as_of, candidates, rules)
    rows = masking.with_token(rows, secret or secrets.token_hex(32))
    sinks.write_table(masking.token_key(rows), f"{key_dir}/key")
    csv = requests.group_csv_text(masking.masked(rows), rules.as_of, rules)
    rendered = requests.render_requests(csv, tables.templates(spark, source_dir), rules.as_of, template_id)
    return sinks.write_table(rendered, f"{out_dir}/requests")


def batch_inference(spark: SparkSession, source_dir: str, complete: requests.Complete,
                    as_of: dt.date | None = None, template_id: str = "v1",
                    candidates: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Each team's request sent once to ``complete``; replies stored and returned.

    The model's options (name and temperature) come from the template.
    """
    rules = _rules(None, as_of=as_of)
    tmpl = requests.template_row(tables.templates(spark, source_dir), template_id)
    reqs = render_model_requests(spark, source_dir, rules.as_of, template_id, candidates)
    options = {"model": tmpl["model_name"], "temperature": tmpl["temperature"]}
    out_dir = out_dir or run_folder(spark, "batch_inference")
    calls = requests.batch_inference(reqs, complete, options).select(
        F.lit(rules.as_of).alias("run_date"), "staff_grouping", F.lit(template_id).alias("template_id"),
        "content", "error")
    return sinks.write_table(calls, f"{out_dir}/replies")


def llm_priority_report(spark: SparkSession, source_dir: str, complete: requests.Complete,
                        as_of: dt.date | None = None, template_id: str = "v1",
                        candidates: int | None = None) -> DataFrame:
    """Each team's worklist sent to ``complete``; returns the parsed priority lists.

    One row per team of the group list, with the parse status of its reply
    and the list it gave (empty when the reply was unusable or absent).
    """
    rules = _rules(None, as_of=as_of)
    stored = batch_inference(spark, source_dir, complete, rules.as_of, template_id, candidates)
    parsed = replies.with_status(stored)
    items = parsed.select("staff_grouping", "status", "content", "error",
                          F.coalesce("priority_list", F.array()).alias("priority_list"))
    teams = ranking.group_list(spark, rules)
    out = teams.join(items, "staff_grouping", "left")
    return out.select(
        "staff_grouping", F.coalesce("status", F.lit("no_request")).alias("status"),
        F.coalesce("priority_list", F.array().cast(items.schema["priority_list"].dataType))
        .alias("priority_list"), "error").orderBy("position")


# --- exports ---------------------------------------------------------------------

def export_group_csv(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Each team's prepared worklist written as CSV, one folder per team; read back as text."""
    rules = _rules(None, as_of=as_of)
    out_dir = out_dir or run_folder(spark, "export_group_csv")
    prepared = _prepared(spark, source_dir, rules)
    sinks.export_group_csv(prepared, f"{out_dir}/csv")
    columns = [c for c in report.PREPARED_COLUMNS if c != "staff_grouping"]
    return sinks.read_group_csv(spark, f"{out_dir}/csv", columns)


def export_result_json(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """The priority lists written as one JSON document keyed by team; read back per item."""
    rules = _rules(None, as_of=as_of)
    out_dir = out_dir or run_folder(spark, "export_result_json")
    rows = report.priority_report(tables.snapshots(spark, source_dir),
                                  tables.subscriptions(spark, source_dir), rules.as_of, rules)
    sinks.export_result_json(ranking.nest_priority_list(rows, rules), f"{out_dir}/document")
    return sinks.read_result_json(spark, f"{out_dir}/document")


# --- ingest ---------------------------------------------------------------------

def ingest_snapshots(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw snapshot export stored by day without exact repeats."""
    return ingest.ingest_snapshots(spark, source_dir, out_dir or run_folder(spark, "ingest_snapshots"))


def ingest_client_attributes(spark: SparkSession, source_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Client attributes stored without exact repeats, conflicts flagged."""
    return ingest.ingest_client_attributes(
        spark, source_dir, out_dir or run_folder(spark, "ingest_client_attributes"))


def ingest_subscriptions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Subscriptions checked for missing or unknown companies."""
    return ingest.ingest_subscriptions(
        spark, source_dir, out_dir or run_folder(spark, "ingest_subscriptions"))


def ingest_model_replies(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model replies checked for unknown templates and missing content, retries linked."""
    return ingest.ingest_model_replies(
        spark, source_dir, out_dir or run_folder(spark, "ingest_model_replies"))


# --- runs -------------------------------------------------------------------------

def priority_report_backfill(spark: SparkSession, source_dir: str, from_day: dt.date | None = None,
                             to_day: dt.date | None = None, out_dir: str | None = None,
                             days_per_batch: int = 31) -> DataFrame:
    """The priority report of every snapshot day in a range, resumable after a stop."""
    out_dir = out_dir or run_folder(spark, "priority_report_backfill")
    return runs.backfill(tables.snapshots(spark, source_dir), tables.subscriptions(spark, source_dir),
                         out_dir, DEFAULT_RULES, from_day, to_day, days_per_batch)


def priority_rank_changes(spark: SparkSession, source_dir: str, before: dt.date | None = None,
                          after: dt.date | None = None) -> DataFrame:
    """How each team's top ten moved between two as-of dates."""
    after = after or AS_OF
    before = before or after - dt.timedelta(days=1)
    return runs.rank_changes(tables.snapshots(spark, source_dir),
                             tables.subscriptions(spark, source_dir), before, after)


def worklist_daily_diff(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Companies that entered or left each team's worklist since the previous day."""
    return runs.worklist_diff(tables.snapshots(spark, source_dir),
                              tables.subscriptions(spark, source_dir), as_of or AS_OF)


def daily_run(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
              out_dir: str | None = None, complete: requests.Complete | None = None,
              template_id: str = "v1") -> DataFrame:
    """Every output of one as-of date in one run; a rerun of the date replaces them."""
    rules = _rules(None, as_of=as_of)
    snaps = tables.snapshots(spark, source_dir)
    subs = tables.subscriptions(spark, source_dir)
    tmpl = tables.templates(spark, source_dir) if complete is not None else None
    out_dir = out_dir or run_folder(spark, "daily_run")
    return runs.daily_run(snaps, subs, out_dir, rules.as_of, rules, complete, tmpl, template_id)


def company_profile_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current profile table, one row per company, after merging every snapshot row."""
    table = f"{out_dir or run_folder(spark, 'company_profile_upsert')}/profiles"
    stored = upsert.upsert(tables.snapshots(spark, source_dir), table)
    return stored.select("companyid", "day", "loaded_at", "first_seen_day", "companyname", "uen",
                         "entity_code", "staff_grouping", "companystatus", "tier",
                         "accounting_software", "next_fye_to_file", "sb_stock_l_3mos",
                         "sb_stock_m_3mos", "xero_stock_l_3mos", "xero_stock_m_3mos")


# --- sketches, samples and identity ------------------------------------------------

def approx_distinct_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct companies per snapshot day and team."""
    return sampling.approx_distinct_companies(tables.snapshots(spark, source_dir))


def approx_backlog_quantiles(spark: SparkSession, source_dir: str,
                             as_of: dt.date | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile backlog per team."""
    rules = _rules(None, as_of=as_of)
    return sampling.approx_backlog_quantiles(
        _latest_current(spark, source_dir, rules, history.STOCK_COLUMNS))


def audit_sample_per_group(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                           size: int = 25, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of companies from each team for a manual audit."""
    rules = _rules(None, as_of=as_of)
    return sampling.audit_sample(_current(spark, source_dir, rules), size, seed)


def company_identity_clusters(spark: SparkSession, source_dir: str, max_holders: int = 20) -> DataFrame:
    """Company records grouped by shared registration number or normalised name."""
    return identity.identity_clusters(tables.snapshots(spark, source_dir), max_holders)


# --- further reports ---------------------------------------------------------------

def deadline_alerts_by_accountant(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                                  horizon_days: int = 30) -> DataFrame:
    """Per accountant, companies whose filing deadline falls within the next 30 days."""
    rules = _rules(None, as_of=as_of)
    return summaries.deadline_alerts(_prepared(spark, source_dir, rules), rules.as_of, horizon_days)


def accountant_workplan(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                        rules: Rules | None = None, per_day: int = 2, out_dir: str | None = None) -> DataFrame:
    """Each accountant's coming filings by working day, and which come too late; stored as a table."""
    rules = _rules(rules, as_of=as_of)
    out_dir = out_dir or run_folder(spark, "accountant_workplan")
    ranked = report.ranked(_prepared(spark, source_dir, rules), rules.as_of, rules)
    return sinks.write_table(workplan.accountant_workplan(ranked, rules.as_of, per_day, rules), f"{out_dir}/plan")


def backlog_movers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per team, the companies whose combined backlog grew most over the last seven days."""
    rules = _rules(None, as_of=as_of)
    return history.backlog_movers(tables.snapshots(spark, source_dir), rules.as_of, rules)


def report_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and team, how much of the top ten carries over from the day before."""
    return runs.report_stability(tables.snapshots(spark, source_dir),
                                 tables.subscriptions(spark, source_dir))


# --- checks on past reports ---------------------------------------------------------

def report_coverage(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """For every company of the day, its place in the report or why it has none."""
    rules = _rules(None, as_of=as_of)
    return report_checks.coverage(tables.snapshots(spark, source_dir),
                                  tables.subscriptions(spark, source_dir), rules.as_of, rules)


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places in past daily reports that late or corrected snapshot rows have changed."""
    return report_checks.restatements(tables.snapshots(spark, source_dir),
                                      tables.subscriptions(spark, source_dir))


def delivered_list_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every company in the model's delivered lists checked against the client data, stored by run date."""
    out_dir = out_dir or run_folder(spark, "delivered_list_audit")
    audited = report_checks.audit_lists(delivered_priority_lists(spark, source_dir),
                                        tables.snapshots(spark, source_dir),
                                        tables.subscriptions(spark, source_dir))
    return sinks.write_table(audited, f"{out_dir}/audit", partition_by=("run_date",)).select(*audited.columns)


def snapshot_fault_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot values that drop a company from the reports or distort its rank, stored as a table."""
    out_dir = out_dir or run_folder(spark, "snapshot_fault_report")
    return sinks.write_table(faults.snapshot_faults(tables.snapshots(spark, source_dir)), f"{out_dir}/faults")


def report_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the companies of the daily top tens went on to file, and how soon."""
    return filings.report_outcomes(priority_report_backfill(spark, source_dir),
                                   filing_outcomes(spark, source_dir))


# --- company history and filings ----------------------------------------------------

def company_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The periods in which each company's master data stayed the same, stored as a table."""
    out_dir = out_dir or run_folder(spark, "company_history")
    return sinks.write_table(history.company_periods(tables.snapshots(spark, source_dir)),
                             f"{out_dir}/periods")


def gap_filled_snapshots(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The snapshot history with the days that companies skip filled in, stored by day."""
    out_dir = out_dir or run_folder(spark, "gap_filled_snapshots")
    stored = sinks.write_table(history.gap_filled(tables.snapshots(spark, source_dir)),
                               f"{out_dir}/snapshots", partition_by=("day",))
    return stored.select("companyid", "day", "source_day", "filled", "loaded_at", "entity_code",
                         "staff_grouping", "companystatus", "next_fye_to_file", *history.STOCK_COLUMNS)


def filing_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every filing seen in the snapshot history and whether it met its deadline."""
    return filings.filing_outcomes(tables.snapshots(spark, source_dir),
                                   tables.subscriptions(spark, source_dir))


def filing_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per plan, the share of companies that have filed by each number of days after the year end."""
    return filings.filing_time_curve(tables.snapshots(spark, source_dir))


def backlog_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a team's unreconciled backlog moved to a new level and stayed there."""
    return levels.backlog_shifts(tables.snapshots(spark, source_dir))


def portfolio_cube(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Companies and backlog by team, plan, software and scope with all subtotals, stored by day."""
    out_dir = out_dir or run_folder(spark, "portfolio_cube")
    cube = summaries.portfolio_cube(tables.snapshots(spark, source_dir))
    return sinks.write_table(cube, f"{out_dir}/cube", partition_by=("day",)).select(*cube.columns)


def filing_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 4, 16),
                    horizon_days: int = 14) -> DataFrame:
    """How likely each current company is to file within the next two weeks."""
    return filings.filing_forecast(tables.snapshots(spark, source_dir), as_of, horizon_days)


def full_company_profile(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The complete profile of today's companies for dashboards, stored as a table."""
    rules = _rules(None, as_of=as_of)
    out_dir = out_dir or run_folder(spark, "full_company_profile")
    rows = extract.full_company_profile(tables.snapshots(spark, source_dir),
                                        tables.clients(spark, source_dir), rules.as_of, rules)
    return sinks.write_table(rows, f"{out_dir}/profiles")


def plan_subscription_audit(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Products in a current company's plan without a live subscription, and the reverse."""
    rules = _rules(None, as_of=as_of)
    latest = _latest_current(spark, source_dir, rules, ["tier"])
    return extract.plan_audit(latest, tables.subscriptions(spark, source_dir), rules)


# --- model calls -------------------------------------------------------------------

def delivered_priority_lists(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The list the model delivered for each scheduled day and team.

    Stored by run date, with one JSON document per run date keyed by team;
    teams without a usable list stay in the table but not in the document.
    """
    out_dir = out_dir or run_folder(spark, "delivered_priority_lists")
    lists = sinks.write_table(replies.delivered_lists(tables.calls(spark, source_dir)), f"{out_dir}/lists",
                              partition_by=("run_date",))
    sinks.export_daily_json(lists.where(F.col("call_id").isNotNull()), f"{out_dir}/documents", "run_date")
    return replies.delivered_items(lists)


def model_reply_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and template, how long replies took after the scheduled run and how many calls failed."""
    return replies.reply_latency(tables.calls(spark, source_dir))


def call_input_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scheduled model call, how old the client data was that the tables held when it was due."""
    return input_age.call_input_age(tables.calls(spark, source_dir), tables.snapshots(spark, source_dir))


def near_name_matches(spark: SparkSession, source_dir: str, max_distance: int = near_names.MAX_DISTANCE) -> DataFrame:
    """The likeliest company for each name in the model's replies that matches none exactly."""
    answers = tables.replies(spark, source_dir)
    # The parsed items and their exact matches are used more than once, so they are stored.
    out_dir = run_folder(spark, "near_name_matches")
    parsed = sinks.write_table(replies.parse_model_replies(answers), f"{out_dir}/items")
    snaps = _on_run_dates(tables.snapshots(spark, source_dir), answers)
    matched = sinks.write_table(replies.reply_company_match(parsed, snaps), f"{out_dir}/matches")
    return near_names.near_name_matches(parsed, matched, snaps, max_distance=max_distance)


# --- scans -------------------------------------------------------------------------

def scan_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily snapshot table with its declared schema checked."""
    return tables.snapshots(spark, source_dir)


def scan_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client attribute view with its declared schema checked."""
    return tables.clients(spark, source_dir)


def scan_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subscription table with its declared schema checked."""
    return tables.subscriptions(spark, source_dir)


def extension_expiry(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                     max_age_days: int = 365) -> DataFrame:
    """Current companies whose newest eligible filing extension is more than a year old."""
    rules = _rules(None, as_of=as_of)
    return summaries.stale_extensions(_latest_current(spark, source_dir, rules, []),
                                      tables.subscriptions(spark, source_dir), rules.as_of, rules,
                                      max_age_days)
