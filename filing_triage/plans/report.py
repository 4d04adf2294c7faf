"""The prepared worklist and the priority report.

``prepared_worklist`` is the input every ranking and export uses:
extract, deduplicate within each team, decide the extension, fill NULLs
by type and compute the filing deadline. ``priority_report`` ranks it by
filing urgency and keeps the top k per team with a reason each.

Both run for one as-of date, or, keyed by an ``as_of`` column, for many
days at once in the same plan (backfills, trends, comparisons).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import dates as D
from filing_triage.operators import clean, extract, ranking
from filing_triage.rules import DEFAULT_RULES, Rules

PREPARED_COLUMNS = extract.WORKLIST_COLUMNS + ["filing_deadline"]
REPORT_COLUMNS = ["staff_grouping", "priority", "company_id", "company_name", "plan",
                  "filing_deadline", "backlog", "priority_reason"]


def _extended(rules: Rules):
    if rules.extension == "all":
        return F.lit(True)
    if rules.extension == "matched":
        ext = F.col("eot_extension")
        return ext.isNotNull() & (ext != "")
    raise ValueError(f"extension must be 'matched' or 'all', not {rules.extension!r}")


def dated_worklist(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Decide the extension, fill and date distinct worklist rows.

    Keeps the ``extended`` flag. The extension is decided before filling,
    so a filled '0' or '' never looks like an extension.
    """
    rows = rows.withColumn("extended", _extended(rules))
    rows = clean.fill_by_type(rows, rules.string_fill, skip=("extended",))
    year_end = D.lenient_date(F.col("next_fye_to_file"))
    return rows.withColumn("filing_deadline", D.filing_deadline(year_end, F.col("extended"), rules))


def prepared_worklist(snapshots: DataFrame, subscriptions: DataFrame, as_of: dt.date,
                      rules: Rules = DEFAULT_RULES, with_extended: bool = False) -> DataFrame:
    """Each team's deduplicated, filled and dated worklist for ``as_of``."""
    current = extract.current_rows(snapshots, as_of, rules)
    rows = dated_worklist(extract.distinct_worklist(current, subscriptions, rules), rules)
    return rows if with_extended else rows.select(*PREPARED_COLUMNS)


def prepared_worklist_by_day(snapshots: DataFrame, subscriptions: DataFrame,
                             rules: Rules = DEFAULT_RULES, first: dt.date | None = None,
                             last: dt.date | None = None,
                             days: DataFrame | None = None) -> DataFrame:
    """The prepared worklist of every day in a range, keyed by ``as_of``."""
    current = extract.current_rows_by_day(snapshots, rules, first, last, days)
    rows = extract.distinct_worklist(current, subscriptions, rules, ("as_of",))
    return dated_worklist(rows, rules).select("as_of", *PREPARED_COLUMNS)


def ranked(prepared: DataFrame, as_of, rules: Rules = DEFAULT_RULES,
           keys: Sequence[str] = (), k: int | None = None) -> DataFrame:
    """Upcoming rows of each team numbered by urgency; the first ``k`` if given."""
    rows = ranking.with_backlog(ranking.upcoming_deadlines(prepared, as_of))
    order = ranking.urgency_order(rules)
    by = [*keys, "staff_grouping"]
    if k is None:
        return ranking.positions(rows, order, by)
    return ranking.top_k(rows, order, k, by)


def report_rows(prepared: DataFrame, as_of, rules: Rules = DEFAULT_RULES,
                keys: Sequence[str] = ()) -> DataFrame:
    """Top k per team with a reason each, in the report's columns."""
    top = ranked(prepared, as_of, rules, keys, rules.k)
    return top.select(*keys, "staff_grouping", "priority", "company_id", "company_name",
                      "plan", "filing_deadline", "backlog",
                      ranking.priority_reason(as_of).alias("priority_reason"))


def priority_report(snapshots: DataFrame, subscriptions: DataFrame, as_of: dt.date,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Top k companies per team by filing urgency on ``as_of``, with reasons."""
    prepared = prepared_worklist(snapshots, subscriptions, as_of, rules)
    return report_rows(prepared, as_of, rules)


def priority_report_by_day(snapshots: DataFrame, subscriptions: DataFrame,
                           rules: Rules = DEFAULT_RULES, first: dt.date | None = None,
                           last: dt.date | None = None,
                           days: DataFrame | None = None) -> DataFrame:
    """The priority report of every day in a range, each day evaluated at itself."""
    prepared = prepared_worklist_by_day(snapshots, subscriptions, rules, first, last, days)
    return report_rows(prepared, F.col("as_of"), rules, keys=("as_of",))


def as_written(rules: Rules = DEFAULT_RULES) -> Rules:
    """The as-written settings: every dated row extended, missing text filled with '0'."""
    return rules.with_(extension="all", string_fill="0")
