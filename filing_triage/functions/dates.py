"""Date rules: reading exported year ends and turning them into deadlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filing_triage.rules import DEFAULT_RULES, Rules

# A year end as exported: yyyy-MM-dd, optionally with a time, white space around.
_YEAR_END = r"^\s*(\d{4}-\d{2}-\d{2})( (\d{2}:\d{2}:\d{2}))?\s*$"


def lenient_date(text: Column) -> Column:
    """The day named by ``yyyy-MM-dd`` text (optionally with ``HH:mm:ss``).

    Anything else, an impossible day included, gives NULL instead of
    failing the job.
    """
    day = F.regexp_extract(text, _YEAR_END, 1)
    clock = F.regexp_extract(text, _YEAR_END, 3)
    parsed = F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")
    clock_ok = (clock == "") | F.try_to_timestamp(
        F.concat(F.lit("1970-01-01 "), clock), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(clock_ok, parsed)


def base_deadline(year_end: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The year end plus six calendar months, clamped to the month's end."""
    return F.add_months(year_end, rules.deadline_months)


def filing_deadline(year_end: Column, extended: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Base deadline, plus the extension months when extended.

    Two clamped steps, never one of eight months: 2025-08-31 gives
    2026-02-28, then 2026-04-28.
    """
    base = base_deadline(year_end, rules)
    return F.when(extended, F.add_months(base, rules.extension_months)).otherwise(base)
