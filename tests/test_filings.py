"""Filings, forecasts and company periods on hand-made rows and on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from filing_triage.operators import filings, history
from filing_triage.sources import tables
from tests.conftest import data_dir
from tests.rows import snapshot, snapshots, subscription, subscriptions

MARCH = dt.date(2026, 3, 1)


def _days(spark, values, column, **others):
    """One snapshot row per value on consecutive days; a day whose value is ``...`` is absent."""
    return snapshots(spark, [snapshot(day=MARCH + dt.timedelta(days=i), **{column: v}, **others)
                             for i, v in enumerate(values) if v is not ...])


def test_filing_needs_an_earlier_year_end_and_counts_clamped_months(spark):
    old, new = dt.date(2024, 8, 31), dt.date(2025, 8, 31)
    rows = _days(spark, [None, old, old, None, new, old, new], "last_filed_fye")
    plain = filings.filing_outcomes(rows, subscriptions(spark, [subscription(company="other")])).collect()
    assert [(r.filed_year_end, r.seen_day, r.filing_deadline, r.days_late, r.on_time) for r in plain] == [
        (new, dt.date(2026, 3, 5), dt.date(2026, 2, 28), 5, False)]
    extended = filings.filing_outcomes(rows, subscriptions(spark, [subscription()])).first()
    assert (extended.filing_deadline, extended.on_time) == (dt.date(2026, 4, 28), True)


def test_periods_span_absent_days_and_reopen_for_returning_values(spark):
    got = history.company_periods(_days(spark, ["a", ..., "a", None, "a"], "tier")).orderBy("valid_from")
    assert [(r.tier, r.valid_from.day, r.valid_to and r.valid_to.day, r.days_present)
            for r in got.collect()] == [("a", 1, 3, 2), (None, 4, 4, 1), ("a", 5, None, 1)]


def test_absent_days_repeat_the_day_before(spark):
    got = history.gap_filled(_days(spark, ["a", ..., ..., None], "tier")).orderBy("day").collect()
    assert [(r.day.day, r.source_day.day, r.filled, r.tier) for r in got] == [
        (1, 1, False, "a"), (2, 1, True, "a"), (3, 1, True, "a"), (4, 4, False, None)]


def test_forecast_uses_only_the_past_and_tells_filers_apart(spark):
    as_of = dt.date(2026, 4, 16)
    source = data_dir("sf0.1")
    rows = tables.snapshots(spark, source)
    later = F.col("day") > F.lit(as_of)
    changed = rows.withColumn("last_filed_fye", F.when(~later, F.col("last_filed_fye")))
    got = filings.filing_forecast(rows, as_of).cache()
    assert filings.filing_forecast(changed, as_of).exceptAll(got).isEmpty()
    filed = (filings.filing_outcomes(rows, tables.subscriptions(spark, source))
             .where(F.col("seen_day").between(as_of + dt.timedelta(1), as_of + dt.timedelta(14)))
             .select("companyid").distinct().withColumn("filed", F.lit(1)))
    per = (got.join(filed, "companyid", "left").groupBy("filed")
           .agg(F.avg("probability").alias("mean"), F.count(F.lit(1)).alias("n"), F.min("probability").alias("low"))
           .collect())
    yes, no = (next(r for r in per if r.filed == flag) for flag in (1, None))
    assert yes.n >= 100 and yes["mean"] > no["mean"] and min(yes.low, no.low) >= 0
    average = (yes["mean"] * yes.n + no["mean"] * no.n) / (yes.n + no.n)
    assert abs(average - yes.n / (yes.n + no.n)) < 0.1


def test_forecast_without_history(spark):
    """With one day of snapshots nothing can be learned, and no company is dropped."""
    rows = snapshots(spark, [snapshot(companyid="A", last_filed_fye=None), snapshot(companyid="B")])
    got = filings.filing_forecast(rows, dt.date(2026, 4, 30)).collect()
    assert sorted((r.companyid, r.probability) for r in got) == [("A", 0.5), ("B", 0.5)]
