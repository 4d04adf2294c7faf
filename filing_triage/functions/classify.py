"""Classification rules as Column expressions.

Rules are tried in order and the first match wins; a NULL test does not
match. Comparisons are exact unless a rule lower-cases its input.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from filing_triage.rules import DEFAULT_RULES, LABELS, Rules


def as_date(as_of: dt.date | Column | str) -> Column:
    """A date literal, or the column it already is."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def billing_plan(tier: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Subscription tier to billing plan; anything unknown is the text 'None'."""
    return (
        F.when(tier.isin(*rules.tier_yearly), "Yearly")
        .when(tier.isin(*rules.tier_monthly), "Monthly")
        .when(tier.isin(*rules.tier_both), "Both Monthly and Yearly")
        .otherwise("None")
    )


def plan_rank(plan: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Precedence of a plan in the ranking: monthly plans first."""
    expr = None
    for name, rank in rules.plan_ranks:
        expr = (F.when(plan == name, F.lit(rank)) if expr is None
                else expr.when(plan == name, F.lit(rank)))
    return expr.otherwise(F.lit(rules.plan_rank_other)).cast("bigint")


def software_label(software: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Display label of the accounting software; unknown names give NULL."""
    return (
        F.when(software == rules.ledger, rules.ledger_label)
        .when(software == rules.xero_client, "Xero Client")
        .when(software.isin(*rules.xero_values), "Xero")
        .when(software.isNull() | (software == rules.no_software), "No Software")
    )


def nd_flag(nd_cnt_active: Column) -> Column:
    """'Yes' when the company has an active nominee director, else 'No'."""
    return F.when(nd_cnt_active > 0, "Yes").otherwise("No")


def unreconciled(younger: Column, older: Column) -> Column:
    """Both age buckets added; NULL when either is NULL."""
    return younger + older


def stock_backlog(*counts: Column) -> Column:
    """Counts summed with NULL as zero."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in counts])


def four_stock_backlog() -> Column:
    return stock_backlog(F.col("sb_stock_l_3mos"), F.col("sb_stock_m_3mos"),
                         F.col("xero_stock_l_3mos"), F.col("xero_stock_m_3mos"))


def recent(ts: Column, as_of, rules: Rules = DEFAULT_RULES) -> Column:
    """Whether a timestamp's date is on or after as_of minus the activity window.

    The window start is clamped to the month's end (2026-04-30 gives
    2026-02-28). There is no upper bound; NULL stays NULL.
    """
    return F.to_date(ts) >= F.add_months(as_date(as_of), -rules.recent_months)


def scope_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Five-way lifecycle class of a snapshot row."""
    status = F.col("companystatus")
    return (
        F.when((F.col("incorp_l_6mos") == F.lit(True)) & (status == "live"),
               LABELS["recent_incorp"])
        .when(status.isin(*rules.pending_statuses), LABELS["pending"])
        .when((F.col("dormant") == F.lit(True)) | (F.col("adhoc") == F.lit(True)),
              LABELS["adhoc_dormant"])
        .when(F.lower(status).isin(*rules.leaving_statuses), LABELS["leaving"])
        .otherwise(LABELS["inscope"])
    )


def _any(*flags: Column) -> Column:
    return reduce(lambda a, b: a | b, flags)


def activity_flag(as_of, rules: Rules = DEFAULT_RULES, scope: Column | None = None) -> Column:
    """'Active' for an in-scope company with a recent signal of its software."""
    sw = F.col("accounting_software")
    inscope = (scope if scope is not None else scope_status(rules)) == LABELS["inscope"]

    def rec(name: str) -> Column:
        return recent(F.col(name), as_of, rules)

    ledger_signal = _any(rec("sb_max_trans_dt"), rec("r_max_createdat"), rec("bsm_createdat"))
    xero_signal = _any(rec("transactiondate"), rec("max_statement"),
                       rec("r_max_createdat"), rec("bsm_createdat"))
    return (
        F.when((sw == rules.ledger) & inscope & ledger_signal, LABELS["active"])
        .when(sw.isin(*rules.xero_values) & inscope & xero_signal, LABELS["active"])
        .otherwise(LABELS["not_active"])
    )


def active_breakdown(as_of, active: Column, scope: Column,
                     rules: Rules = DEFAULT_RULES) -> Column:
    """Whether an active company's books are up to date; NULL otherwise."""
    sw = F.col("accounting_software")
    act = (active == LABELS["active"]) & (scope == LABELS["inscope"])
    ledger_current = ((F.lower(sw) == rules.ledger)
                      & recent(F.col("sb_max_trans_dt"), as_of, rules)
                      & (F.coalesce(F.col("sb_stock_m_3mos"), F.lit(0)) == 0))
    xero_current = (sw.isin(*rules.xero_values)
                    & (recent(F.col("max_statement"), as_of, rules)
                       | recent(F.col("transactiondate"), as_of, rules))
                    & (F.coalesce(F.col("xero_stock_m_3mos"), F.lit(0)) == 0))
    return (
        F.when(act & ledger_current, LABELS["up_to_date"])
        .when(act & xero_current, LABELS["up_to_date"])
        .when(act, LABELS["not_up_to_date"])
    )


def inactive_breakdown(active: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Why a company is not active; NULL for active companies."""
    sw = F.col("accounting_software")
    idle = active == LABELS["not_active"]
    return (
        F.when(idle & (sw.isNull() | (F.lower(sw) == rules.no_software)),
               LABELS["no_software"])
        .when(idle & (F.lower(sw) == rules.ledger) & F.col("sb_max_trans_dt").isNull(),
              LABELS["no_bank_txn"])
        .when(idle & sw.isin(*rules.xero_values) & F.col("transactiondate").isNull(),
              LABELS["no_bank_txn"])
        .when(idle, LABELS["stale_bank_txn"])
    )


def with_classes(df, as_of, rules: Rules = DEFAULT_RULES):
    """Adds scope, activity and both breakdowns to snapshot rows."""
    df = df.withColumn("company_accounting_status", scope_status(rules))
    scope = F.col("company_accounting_status")
    df = df.withColumn("active_or_not", activity_flag(as_of, rules, scope))
    active = F.col("active_or_not")
    return (df.withColumn("active_category_breakdown",
                          active_breakdown(as_of, active, scope, rules))
              .withColumn("not_active_category_breakdown", inactive_breakdown(active, rules)))
