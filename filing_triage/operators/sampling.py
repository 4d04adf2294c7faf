"""Approximate aggregates and seeded samples.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge map-side, so a team or day holding a third of all rows
costs one sketch per task. The audit sample ranks companies by a seeded
hash and keeps the first s per team through a ``WindowGroupLimit``, so
the same seed and input give the same sample whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.operators.ranking import top_k


def approx_distinct_companies(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct companies per (day, team), NULL team included."""
    return snapshots.groupBy("day", "staff_grouping").agg(
        F.approx_count_distinct("companyid", rsd).cast("double").alias("companies_est"))


def approx_backlog_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate 50th, 90th and 99th percentile backlog per team.

    The rank error of each value is at most n / ``accuracy``.
    """
    rows = latest.withColumn("_backlog", C.four_stock_backlog())
    q = F.percentile_approx("_backlog", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("staff_grouping").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("staff_grouping", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                                for i, name in enumerate(["p50", "p90", "p99"])])


def audit_sample(current: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Up to ``size`` distinct companies per team, every subset equally likely."""
    companies = current.select("staff_grouping", "companyid").distinct()
    keyed = companies.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("companyid")))
    picked = top_k(keyed, [F.col("_draw"), F.col("companyid")], size, ["staff_grouping"], "_n")
    return picked.select("staff_grouping", "companyid")
