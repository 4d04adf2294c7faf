"""Snapshot values that drop a company from the reports or distort its rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import dates as D
from filing_triage.operators.history import STOCK_COLUMNS, latest_loads
from filing_triage.operators.history_sql import LATEST
from filing_triage.plans.report_sql import lenient
from filing_triage.rules import DEFAULT_RULES, Rules

ACTIVITY_COLUMNS = ["sb_max_trans_dt", "r_max_createdat", "bsm_createdat", "transactiondate", "max_statement",
                    "sb_max_recon_trans_dt"]
#: A count is an outlier this far above the company's median and this many times as large.
OUTLIER_ABOVE, OUTLIER_TIMES = 100, 10


def known_values(rules: Rules = DEFAULT_RULES) -> dict[str, tuple[str, ...]]:
    """Per text column, the values that the rules compare exactly."""
    return {
        "staff_grouping": rules.groups,
        "entity_code": (rules.entity,),
        "tier": rules.tier_yearly + rules.tier_monthly + rules.tier_both,
        "accounting_software": (rules.ledger, rules.xero_client, *rules.xero_values, rules.no_software),
        "companystatus": ("live", *rules.pending_statuses),
    }


def _meant(column: str, known: tuple[str, ...]) -> Column:
    """The known value that a text misspells in case or white space only, else NULL."""
    squeezed = F.lower(F.regexp_replace(column, r"(?U)\s+", ""))
    meant = F.lit(None).cast("string")
    for value in known:
        meant = F.when(squeezed == "".join(value.split()).lower(), value).otherwise(meant)
    return F.when(~F.col(column).isin(*known), meant)


def snapshot_faults(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per faulty value of each load of a company's day.

    ``misspelt``: a team, entity, tier, software or status that equals a
    known value but for case and white space, given as ``known_value``.
    ``unreadable``: a year end that names no day. ``future``: latest activity
    after the snapshot's day. ``outlier``: a count of unreconciled statements
    far above the company's median over its days. Missing values are no fault.
    """
    medians = (latest_loads(snapshots, STOCK_COLUMNS).groupBy("companyid")
               .agg(*[F.median(c).alias(f"_median_{c}") for c in STOCK_COLUMNS]))
    known = known_values(rules)
    rows = snapshots.select("companyid", "day", "loaded_at", "next_fye_to_file", *known, *ACTIVITY_COLUMNS,
                            *STOCK_COLUMNS).join(medians, "companyid", "left")

    def fault(column: str, name: str, holds: Column, value: Column | None = None) -> Column:
        value = F.lit(None).cast("string") if value is None else value
        return F.when(holds, F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("fault"),
                                      value.alias("known_value")))

    year_end = F.col("next_fye_to_file")
    faults = [fault("next_fye_to_file", "unreadable",
                    year_end.rlike(r"(?U)\S") & D.lenient_date(year_end).isNull())]
    faults += [fault(c, "misspelt", _meant(c, v).isNotNull(), _meant(c, v)) for c, v in known.items()]
    faults += [fault(c, "future", F.to_date(c) > F.col("day")) for c in ACTIVITY_COLUMNS]
    faults += [fault(c, "outlier", (F.col(c) > F.col(f"_median_{c}") + OUTLIER_ABOVE)
                     & (F.col(c) > F.col(f"_median_{c}") * OUTLIER_TIMES)) for c in STOCK_COLUMNS]
    found = rows.select("companyid", "day", "loaded_at",
                        F.explode(F.array_compact(F.array(*faults))).alias("_fault"))
    # A load that is stored twice has its faults once.
    return (found.select("companyid", "day", "loaded_at", "_fault.*")
            .groupBy("companyid", "day", "loaded_at", "column_name")
            .agg(F.min("fault").alias("fault"), F.min("known_value").alias("known_value")))


_TEXTS = "staff_grouping, entity_code, tier, accounting_software, companystatus"
#: The same in DuckDB's dialect, with every known value written out.
SNAPSHOT_FAULT_REPORT_SQL = rf"""
WITH {LATEST},
medians AS (
  SELECT companyid, {', '.join(f'median({c}) AS {c}' for c in STOCK_COLUMNS)} FROM latest GROUP BY companyid),
known(column_name, known_value) AS (VALUES
  ('staff_grouping', 'ampoc 1'), ('staff_grouping', 'ampoc 2'), ('staff_grouping', 'ampoc 3'),
  ('staff_grouping', 'ampoc 4'), ('staff_grouping', 'ampoc 5'), ('entity_code', 'HOUSE_SG'),
  ('tier', 'accounting-annual-filling'), ('tier', 'accounting-payroll'), ('tier', 'accounting-premium'),
  ('tier', 'accounting-annual-filling,accounting-payroll'),
  ('tier', 'accounting-payroll,accounting-annual-filling'),
  ('accounting_software', 'housebooks'), ('accounting_software', 'xero (client)'),
  ('accounting_software', 'xero'), ('accounting_software', 'xero (house)'),
  ('accounting_software', 'no software matched'), ('companystatus', 'live'),
  ('companystatus', 'processing_incorp_transfer'), ('companystatus', 'live_post_incorporation'),
  ('companystatus', 'paid_and_awaiting_company_detail'), ('companystatus', 'draft'),
  ('companystatus', 'processing_by_house'), ('companystatus', 'processing_by_companies_house'),
  ('companystatus', 'referred_to_acra'), ('companystatus', 'paid_and_incomplete')),
texts AS (
  UNPIVOT (SELECT companyid, day, loaded_at, {_TEXTS} FROM portfolio_snapshots)
  ON {_TEXTS} INTO NAME column_name VALUE v),
activity AS (
  UNPIVOT (SELECT companyid, day, loaded_at, {', '.join(ACTIVITY_COLUMNS)} FROM portfolio_snapshots)
  ON {', '.join(ACTIVITY_COLUMNS)} INTO NAME column_name VALUE v),
counts AS (
  UNPIVOT (SELECT companyid, day, loaded_at, {', '.join(STOCK_COLUMNS)} FROM portfolio_snapshots)
  ON {', '.join(STOCK_COLUMNS)} INTO NAME column_name VALUE v),
usual AS (UNPIVOT medians ON {', '.join(STOCK_COLUMNS)} INTO NAME column_name VALUE middle)
SELECT DISTINCT companyid, day, loaded_at, column_name, 'misspelt' AS fault, known_value
FROM texts JOIN known USING (column_name)
WHERE v <> known_value AND lower(regexp_replace(v, '\s', '', 'g')) = replace(lower(known_value), ' ', '')
UNION SELECT companyid, day, loaded_at, 'next_fye_to_file', 'unreadable', NULL FROM portfolio_snapshots
WHERE regexp_matches(next_fye_to_file, '\S') AND {lenient('next_fye_to_file')} IS NULL
UNION SELECT companyid, day, loaded_at, column_name, 'future', NULL FROM activity WHERE CAST(v AS DATE) > day
UNION SELECT companyid, day, loaded_at, column_name, 'outlier', NULL
FROM counts JOIN usual USING (companyid, column_name) WHERE v > middle + 100 AND v > 10 * middle"""
