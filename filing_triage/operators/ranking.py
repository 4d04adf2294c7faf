"""Ranking: urgency order, top-k per team, reasons and nested lists.

Top-k uses ``row_number`` over a team window filtered to ``<= k``, which
Spark plans as a ``WindowGroupLimit`` on both sides of the shuffle: each
task forwards at most k rows per team, so a team holding a third of all
rows never lands whole in one task. The unlimited ranking instead
range-partitions by the order and numbers rows inside each range, adding
a small per-range offset table, so no task holds a whole team either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.rules import DEFAULT_RULES, Rules
from filing_triage.session import shared_folder

# Worklist columns after the explicit keys, as tie-breakers.
_TIE_COLUMNS = [
    "company_name",
    "uen",
    "plan",
    "next_fye_to_file",
    "accountant",
    "accounting_clients_software",
    "latest_created_receipt_date",
    "latest_bank_statement_bsm_date",
    "unreconciled_statements_housebooks",
    "unreconciled_statements_xero",
    "eot_extension",
]


def upcoming_deadlines(df: DataFrame, as_of) -> DataFrame:
    """Rows whose filing deadline is on or after ``as_of``; NULL deadlines dropped."""
    return df.where(F.col("filing_deadline") >= C.as_date(as_of))


def with_backlog(df: DataFrame) -> DataFrame:
    """Both platforms' unreconciled totals added, NULL counted as 0."""
    return df.withColumn("backlog", C.stock_backlog(
        F.col("unreconciled_statements_housebooks"), F.col("unreconciled_statements_xero")))


def urgency_order(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Deadline, plan precedence, backlog (largest first), company, then the rest."""
    return ([F.col("filing_deadline").asc(),
             C.plan_rank(F.col("plan"), rules).asc(),
             F.col("backlog").desc(),
             F.col("company_id").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in _TIE_COLUMNS])


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str],
          name: str = "priority") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("bigint"))
            .where(F.col(name) <= k))


def positions(df: DataFrame, order: Sequence[Column], by: Sequence[str],
              name: str = "priority") -> DataFrame:
    """Every row numbered 1..n within its ``by`` group in ``order``, without a limit.

    The rows are range-partitioned on (``by``, ``order``) and sorted inside
    each range; a row's position is its index inside the range plus the
    rows of its group in earlier ranges. Those offsets come from a table
    with at most one row per range and group, which is broadcast. The
    indexed rows are checkpointed so both uses see the same numbering,
    even if an executor is lost.
    """
    spark: SparkSession = df.sparkSession
    shared_folder(spark)
    full = [F.col(c).asc_nulls_first() for c in by] + list(order)
    # No explicit range count: adaptive execution may merge neighbouring
    # ranges, which keeps them contiguous and in order.
    ranged = df.repartitionByRange(*full).sortWithinPartitions(*full)
    mono = F.monotonically_increasing_id()
    indexed = (ranged.withColumn("_mono", mono)
               .withColumn("_range", F.shiftright(F.col("_mono"), 33))
               .withColumn("_index", F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1)))
               .drop("_mono")
               .checkpoint(eager=True))
    sizes = indexed.groupBy("_range", *by).agg(
        F.min("_index").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    # At most one row per (range, group): bounded by ranges + groups.
    numbered = indexed.join(F.broadcast(offsets), [*by, "_range"], "inner")
    return (numbered
            .withColumn(name, (F.col("_offset") + F.col("_index") - F.col("_first") + 1).cast("bigint"))
            .drop("_range", "_index", "_first", "_rows", "_offset"))


def priority_reason(as_of) -> Column:
    """A sentence naming the deadline, days left, plan and backlog."""
    days_left = F.datediff(F.col("filing_deadline"), C.as_date(as_of))
    return F.format_string(
        "Filing deadline %s, %d days left; %s plan; backlog of %d unreconciled statements",
        F.date_format(F.col("filing_deadline"), "yyyy-MM-dd"), days_left,
        F.col("plan"), F.col("backlog"))


def days_left(as_of) -> Column:
    return F.datediff(F.col("filing_deadline"), C.as_date(as_of)).cast("bigint")


def group_list(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The configured teams with their 1-based positions."""
    return spark.createDataFrame(
        [(g, i + 1) for i, g in enumerate(rules.groups)], "staff_grouping string, position int")


def nest_priority_list(ranked: DataFrame, rules: Rules = DEFAULT_RULES,
                       keys: Sequence[str] = ()) -> DataFrame:
    """One row per team with its ranked rows as an ordered list.

    ``ranked`` holds at most k rows per team, so each list is bounded.
    Teams of the group list without rows get two empty arrays.
    """
    items = F.struct(F.col("priority"), F.col("company_id"), F.col("company_name"),
                     F.col("priority_reason"))
    lists = (ranked.groupBy(*keys, "staff_grouping")
             .agg(F.array_sort(F.collect_list(items)).alias("_items")))
    if keys:
        teams = ranked.select(*keys).distinct().select(
            *keys, F.posexplode(F.array(*[F.lit(g) for g in rules.groups]))
            .alias("position", "staff_grouping"))
    else:
        teams = group_list(ranked.sparkSession, rules)
    out = teams.join(lists, [*keys, "staff_grouping"], "left")
    items_col = F.coalesce(F.col("_items"), F.array().cast(lists.schema["_items"].dataType))
    return out.select(
        *keys,
        "staff_grouping",
        F.transform(items_col, lambda x: x["company_id"]).alias("company_ids"),
        F.transform(items_col, lambda x: F.struct(
            x["company_name"].alias("company_name"),
            x["priority"].cast("string").alias("priority"),
            x["priority_reason"].alias("priority_reason"))).alias("priority_list"),
        "position",
    ).orderBy(*keys, "position").drop("position")
