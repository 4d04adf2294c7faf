"""Snapshot history: versions, transitions, gaps, lateness and trends.

The snapshot holds exact repeats and re-loads of a company-day with a
later ``loaded_at``. ``latest_loads`` keeps one row per (company, day):
an aggregation with ``max_by``, which combines map-side, so repeats
collapse before the shuffle. Per-company windows (transitions, periods,
trailing averages) partition by company, whose history is bounded by the
number of days, never by a team or a placeholder value; ``company_days``
gives them the same rows already partitioned that way, so that one shuffle
and one sort serve both steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.operators import extract
from filing_triage.operators.ranking import top_k
from filing_triage.rules import DEFAULT_RULES, Rules

DAY_KEY = ["companyid", "day"]


# Inputs of the scope, activity and breakdown rules.
CLASS_COLUMNS = ["companystatus", "incorp_l_6mos", "dormant", "adhoc", "accounting_software",
                 "sb_max_trans_dt", "r_max_createdat", "bsm_createdat", "transactiondate",
                 "max_statement", "sb_stock_m_3mos", "xero_stock_m_3mos"]
STOCK_COLUMNS = ["sb_stock_l_3mos", "sb_stock_m_3mos", "xero_stock_l_3mos", "xero_stock_m_3mos"]


# Values whose changes end a period of a company's history.
MASTER_DATA = ["companyname", "uen", "entity_code", "staff_grouping", "companystatus", "tier",
               "accounting_software", "a_tl_name"]


def _only(snapshots: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    if columns is None:
        return snapshots
    return snapshots.select(*DAY_KEY, "loaded_at",
                            *[c for c in columns if c not in (*DAY_KEY, "loaded_at")])


def latest_loads(snapshots: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (companyid, day): the one with the latest ``loaded_at``.

    With ``columns`` only those are kept (besides the key and
    ``loaded_at``); the projection comes before the aggregation, so the
    scan reads nothing else.
    """
    snapshots = _only(snapshots, columns)
    others = [c for c in snapshots.columns if c not in DAY_KEY]
    latest = snapshots.groupBy(*DAY_KEY).agg(
        F.max_by(F.struct(*others), F.col("loaded_at")).alias("_row"))
    return latest.select(*DAY_KEY, "_row.*").select(*snapshots.columns)


def company_days(snapshots: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``latest_loads`` for use in per-company windows: partitioned by company from the start."""
    return latest_loads(_only(snapshots, columns).repartition("companyid"))


def company_periods(snapshots: DataFrame) -> DataFrame:
    """One row per period in which a company's master data stayed the same.

    A period starts at a company's first day and at each present day whose
    values differ from the previous present day's, NULL being a value. It
    ends the day before the next one starts; the last has no end.
    """
    by_day = Window.partitionBy("companyid").orderBy("day")
    values = F.struct(*MASTER_DATA)
    rows = (company_days(snapshots, MASTER_DATA)
            .withColumn("_starts", ~values.eqNullSafe(F.lag(values).over(by_day)))
            .withColumn("_nth", F.row_number().over(by_day))
            .withColumn("_days", F.count(F.lit(1)).over(Window.partitionBy("companyid"))))
    next_nth = F.coalesce(F.lead("_nth").over(by_day), F.col("_days") + 1)
    return rows.where("_starts").select(
        "companyid", F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
        (next_nth - F.col("_nth")).cast("bigint").alias("days_present"), *MASTER_DATA)


def gap_filled(snapshots: DataFrame) -> DataFrame:
    """Every calendar day from a company's first to its last, absent days taken from the day before.

    ``source_day`` is the day a row was copied from and ``filled`` whether
    that is an earlier one. NULLs of a present day stay NULL.
    """
    following = F.lead("day").over(Window.partitionBy("companyid").orderBy("day"))
    last = F.coalesce(F.date_sub(following, 1), F.col("day"))
    rows = company_days(snapshots).withColumn("_until", last)
    others = [c for c in snapshots.columns if c not in DAY_KEY]
    days = rows.select("companyid", F.explode(F.sequence("day", "_until")).alias("_day"),
                       F.col("day").alias("source_day"), *others)
    return days.select("companyid", F.col("_day").alias("day"), "source_day",
                       (F.col("source_day") < F.col("_day")).alias("filled"), *others)


def changes(latest: DataFrame, column: str, from_name: str, to_name: str) -> DataFrame:
    """Days on which a company's ``column`` differs from its previous present day.

    NULL is compared as a value; missing days are skipped; a company's
    first day gives no row.
    """
    w = Window.partitionBy("companyid").orderBy("day")
    rows = (latest.select("companyid", "day", column)
            .withColumn("prev_day", F.lag("day").over(w))
            .withColumn("_prev", F.lag(column).over(w)))
    return (rows.where(F.col("prev_day").isNotNull() & ~F.col(column).eqNullSafe(F.col("_prev")))
            .select("companyid", "day", "prev_day", F.col("_prev").alias(from_name),
                    F.col(column).alias(to_name)))


def day_gaps(snapshots: DataFrame) -> DataFrame:
    """Companies with at least one missing day between their first and last day."""
    days = snapshots.select(*DAY_KEY).distinct()
    spans = days.groupBy("companyid").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("present"))
    spans = spans.withColumn(
        "missing", (F.datediff("last_day", "first_day") + 1 - F.col("present")).cast("bigint"))
    return spans.where(F.col("missing") > 0)


def duplicate_rows(snapshots: DataFrame) -> DataFrame:
    """Company-days held more than once: rows, distinct rows and distinct loads.

    Rows of one company-day are told apart by their ``loaded_at`` and a hash
    of all values, so only these few columns are shuffled.
    """
    # The hash skips NULLs, so it also covers which values are missing.
    missing = [F.col(c).isNull() for c in snapshots.columns]
    rows = snapshots.select(*DAY_KEY, "loaded_at", F.xxhash64(*snapshots.columns, *missing).alias("_hash"))
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = copies.groupBy(*DAY_KEY).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("loaded_at").alias("versions"))
    return per_day.where(F.col("row_count") >= 2)


def late_rows(snapshots: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per day: rows, rows loaded ``late_after_days`` or more after midnight, worst delay."""
    midnight = F.col("day").cast("timestamp_ntz")
    cutoff = F.date_add(F.col("day"), late_after_days).cast("timestamp_ntz")
    per_day = snapshots.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("loaded_at") >= cutoff, True)).alias("late"),
        F.max("loaded_at").alias("_latest"))
    # Wall-clock times are subtracted as they are, whatever the session's time zone.
    seconds = (F.col("_latest") - midnight).cast("interval second").cast("decimal(18,6)")
    delay = (seconds * 1_000_000).cast("long") / F.lit(3_600_000_000.0)
    return per_day.select("day", "row_count", "late", delay.alias("max_delay_hours"))


def daily_active(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per day and team: companies and how many the activity rule marks active that day."""
    rows = latest_loads(extract.current_rows_by_day(snapshots, rules),
                        ["staff_grouping", *CLASS_COLUMNS])
    rows = C.with_classes(rows, F.col("day"), rules)
    # One latest row per company-day, so counts are distinct companies.
    return rows.groupBy("day", "staff_grouping").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count(F.when(F.col("active_or_not") == "Active", True)).alias("active"))


def backlog_trend(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Trailing average of each company's combined backlog over ``days`` calendar days."""
    rows = company_days(snapshots, STOCK_COLUMNS).select(
        "companyid", "day", C.four_stock_backlog().alias("backlog"))
    w = (Window.partitionBy("companyid").orderBy(F.unix_date(F.col("day")))
         .rangeBetween(-(days - 1), 0))
    return rows.select("companyid", "day", "backlog",
                       F.avg("backlog").over(w).alias("avg_7d"),
                       F.count(F.lit(1)).over(w).alias("days_used"))


def software_mix(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily count of companies by accounting software label, whole portfolio."""
    rows = latest_loads(snapshots, ["accounting_software"])
    return (rows.select("day", "companyid",
                        C.software_label(F.col("accounting_software"), rules).alias("label"))
            .groupBy("day", "label").agg(F.count(F.lit(1)).alias("companies")))


def backlog_movers(snapshots: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES,
                   days_back: int = 7, k: int = 10) -> DataFrame:
    """Per team, the ``k`` companies whose combined backlog grew most over ``days_back`` days.

    Compares each current company's latest load on ``as_of`` with its latest
    load ``days_back`` days earlier (any team); companies missing on either
    day, or whose backlog did not grow, are left out.
    """
    then_day = as_of - dt.timedelta(days=days_back)
    now = (latest_loads(extract.current_rows(snapshots, as_of, rules), ["staff_grouping", *STOCK_COLUMNS])
           .select("staff_grouping", "companyid", C.four_stock_backlog().alias("backlog_now")))
    then = (latest_loads(snapshots.where(F.col("day") == F.lit(then_day)), STOCK_COLUMNS)
            .select("companyid", C.four_stock_backlog().alias("backlog_then")))
    grown = (now.join(then, "companyid")
             .withColumn("growth", F.col("backlog_now") - F.col("backlog_then"))
             .where(F.col("growth") > 0))
    ranked = top_k(grown, [F.col("growth").desc(), F.col("companyid").asc()], k, ["staff_grouping"],
                   name="mover_rank")
    return ranked.select("staff_grouping", "mover_rank", "companyid", "backlog_then", "backlog_now",
                         "growth")
