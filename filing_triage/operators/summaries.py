"""Per-team summaries of today's companies.

Each works on the latest load of every current company-day and is a
single aggregation (with partial aggregation before the shuffle) keyed by
team or accountant, so its output is bounded by the number of teams.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.operators import extract
from filing_triage.operators.history import STOCK_COLUMNS, latest_loads
from filing_triage.operators.ranking import top_k
from filing_triage.rules import DEFAULT_RULES, Rules

DOCUMENT_COUNTS = ["receipts_in_inbox_coding_engine", "receipts_in_inbox_dext",
                   "receipts_in_inbox_hubdoc", "doc_count", "l_1_month_bucket",
                   "b_1_3_months_bucket", "b_3_6_months_bucker", "b_6_12_months_bucket",
                   "m_12_months_bucket"]
INVOICES = ["invoice_amount_re", "invoice_amount_re_acc", "invoice_amount_ot",
            "invoice_amount_ot_disc"]


def latest_current(snapshots: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Today's current rows, latest load per company-day, with ``columns`` (default all)."""
    cols = None if columns is None else ["staff_grouping", *columns]
    return latest_loads(extract.current_rows(snapshots, as_of, rules), cols)


def _companies() -> F.Column:
    """Distinct companies of latest-load rows, which hold one row per company for the day.

    A plain count is exact there and needs no second aggregation level.
    """
    return F.count(F.lit(1)).alias("companies")


def team_scope(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (latest.withColumn("company_accounting_status", C.scope_status(rules))
            .groupBy("staff_grouping", "company_accounting_status").agg(_companies()))


def activity_breakdown(latest: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = C.with_classes(latest, as_of, rules).withColumn(
        "category", F.coalesce("active_category_breakdown", "not_active_category_breakdown"))
    return rows.groupBy("staff_grouping", "active_or_not", "category").agg(_companies())


def plan_mix(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (latest.withColumn("plan", C.billing_plan(F.col("tier"), rules))
            .groupBy("staff_grouping", "plan").agg(_companies()))


def extension_coverage(latest: DataFrame, subscriptions: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per team: companies, those holding an eligible extension and those holding several.

    Extensions are counted per company before the join, so a company with
    dozens of subscriptions meets its snapshot row once.
    """
    held = (extract.eligible_extensions(subscriptions, rules)
            .groupBy(F.col("company").alias("_company")).agg(F.count(F.lit(1)).alias("_held")))
    rows = latest.join(held, latest["companyid"] == held["_company"], "left")
    return rows.groupBy("staff_grouping").agg(
        _companies(),
        F.count(F.when(F.col("_held") >= 1, True)).alias("with_extension"),
        F.count(F.when(F.col("_held") >= 2, True)).alias("several"))


def accountant_backlog(latest: DataFrame) -> DataFrame:
    rows = latest.withColumn("_backlog", C.four_stock_backlog())
    return rows.groupBy(F.col("a_tl_name").alias("accountant")).agg(
        _companies(), F.sum("_backlog").alias("backlog"), F.max("_backlog").alias("worst"))


def invoice_totals(latest: DataFrame) -> DataFrame:
    """Invoice amounts summed per team.

    Adding doubles one by one drifts in the last digits with the order of
    addition. Amounts below 10^12 are therefore added as the decimals they
    print as (40082.15, not its binary neighbour). Larger ones, infinities
    and NaN are added as doubles.
    """
    def total(c: str) -> F.Column:
        usual = F.abs(c) < 1e12
        exact = F.sum(F.when(usual, F.col(c).cast("string").cast("decimal(38,18)"))).cast("double")
        rest = F.sum(F.when(~usual, F.col(c)))
        return F.coalesce(exact + rest, exact, rest).alias(c)
    return latest.groupBy("staff_grouping").agg(
        *[total(c) for c in INVOICES], F.count(F.lit(1)).alias("row_count"))


def document_ages(latest: DataFrame) -> DataFrame:
    return latest.groupBy("staff_grouping").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in DOCUMENT_COUNTS])


def reconciliation_staleness(latest: DataFrame, snapshots: DataFrame, as_of) -> DataFrame:
    rows = extract.join_last_reconciliation(latest, snapshots)
    last = F.col("latest_reconciliation_date_xero_xero_client")
    return rows.select("staff_grouping", "companyid", "uen", last.alias("last_recon"),
                       F.datediff(C.as_date(as_of), last).cast("bigint").alias("days_since"))


def missing_attributes(current: DataFrame, clients: DataFrame) -> DataFrame:
    """Per team: companies, those without client attributes and those with conflicting ones."""
    per_key = (clients.distinct().groupBy("companyid", "entitycode")
               .agg(F.count(F.lit(1)).alias("_versions"))
               .withColumnRenamed("companyid", "_client_companyid"))
    cond = ((current["companyid"] == per_key["_client_companyid"])
            & (current["entity_code"] == per_key["entitycode"]))
    rows = current.join(per_key, cond, "left")
    # Current rows keep repeats and re-loads, so companies are counted distinct here.
    return rows.groupBy("staff_grouping").agg(
        F.countDistinct("companyid").alias("companies"),
        F.countDistinct(F.when(F.col("_versions").isNull(), F.col("companyid"))).alias("missing"),
        F.countDistinct(F.when(F.col("_versions") >= 2, F.col("companyid"))).alias("several"))


def shared_registration_numbers(snapshots: DataFrame) -> DataFrame:
    """Registration numbers held by two or more companies, placeholders included."""
    return (snapshots.where(F.col("uen").isNotNull()).groupBy("uen")
            .agg(F.countDistinct("companyid").alias("companies"),
                 F.count(F.lit(1)).alias("row_count"))
            .where(F.col("companies") >= 2))


def top_backlog(latest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies per team with the largest combined backlog."""
    rows = latest.select("staff_grouping", "companyid", C.four_stock_backlog().alias("backlog"))
    ranked = top_k(rows, [F.col("backlog").desc(), F.col("companyid").asc()], k,
                   ["staff_grouping"], name="backlog_rank")
    return ranked.select("staff_grouping", "backlog_rank", "companyid", "backlog")


def deadline_alerts(prepared: DataFrame, as_of, horizon_days: int = 30) -> DataFrame:
    """Per accountant: companies due within ``horizon_days`` of ``as_of``, extended ones, next due day."""
    start = C.as_date(as_of)
    due = prepared.where((F.col("filing_deadline") >= start)
                         & (F.col("filing_deadline") <= F.date_add(start, horizon_days)))
    ext = F.col("eot_extension")
    return due.groupBy("accountant").agg(
        F.countDistinct("company_id").alias("due_companies"),
        F.countDistinct(F.when(ext.isNotNull() & (ext != ""), F.col("company_id"))).alias("with_extension"),
        F.min("filing_deadline").alias("next_deadline"))


def stale_extensions(latest: DataFrame, subscriptions: DataFrame, as_of,
                     rules: Rules = DEFAULT_RULES, max_age_days: int = 365) -> DataFrame:
    """Current companies whose newest eligible extension is older than ``max_age_days``.

    An extension of time covers one filing year; a company whose latest
    one was created more than a year before ``as_of`` probably should not
    get the extra months, so this lists them for review. Extensions are
    aggregated per company before the join.
    """
    held = (extract.eligible_extensions(subscriptions, rules)
            .groupBy(F.col("company").alias("_company"))
            .agg(F.count(F.lit(1)).alias("extensions"), F.max("created_at").alias("newest_extension")))
    rows = latest.join(held, latest["companyid"] == held["_company"], "inner")
    age = F.datediff(C.as_date(as_of), F.to_date(F.col("newest_extension"))).cast("bigint")
    return (rows.withColumn("age_days", age).where(F.col("age_days") > max_age_days)
            .select("staff_grouping", "companyid", "extensions", "newest_extension", "age_days"))


CUBE_COLUMNS = ["staff_grouping", "plan", "software", "scope"]


def portfolio_cube(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Companies and backlog of every day by team, plan, software and scope, with all subtotals.

    ``grouped_by`` names the columns that a row is grouped by, so that a missing
    value and a subtotal can be told apart. Companies are first counted by
    all four columns; the subtotals then add up these few rows.
    """
    rows = latest_loads(extract.current_rows_by_day(snapshots, rules),
                        ["staff_grouping", "tier", "accounting_software", "companystatus", "incorp_l_6mos",
                         "dormant", "adhoc", *STOCK_COLUMNS])
    values = rows.select("day", "staff_grouping", C.billing_plan(F.col("tier"), rules).alias("plan"),
                         C.software_label(F.col("accounting_software"), rules).alias("software"),
                         C.scope_status(rules).alias("scope"), C.four_stock_backlog().alias("backlog"))
    base = values.groupBy("day", *CUBE_COLUMNS).agg(_companies().alias("companies"), F.sum("backlog").alias("backlog"))
    subsets = [["day", *chosen] for n in range(len(CUBE_COLUMNS) + 1) for chosen in combinations(CUBE_COLUMNS, n)]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    return base.groupingSets(subsets, "day", *CUBE_COLUMNS).agg(
        names.alias("grouped_by"), F.sum("companies").alias("companies"), F.sum("backlog").alias("backlog")
    ).select("day", "grouped_by", *CUBE_COLUMNS, "companies", "backlog")
