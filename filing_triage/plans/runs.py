"""Scheduled runs: the daily run, the resumable backfill and day-over-day comparisons.

The backfill evaluates many days in one plan (the extract, deduplication
and ranking are keyed by ``as_of``), writes each batch of days with
dynamic partition overwrite, and records finished days in a marker
table, so a restarted run skips finished days and replaces a partly
written one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from filing_triage.operators import extract, ranking, replies, requests
from filing_triage.plans import report
from filing_triage.rules import DEFAULT_RULES, Rules
from filing_triage.session import path_exists
from filing_triage.sources import sinks

_DAYS = StructType([StructField("day", DateType())])


def _days(spark: SparkSession, days) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], _DAYS)


def on_days(snapshots: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows of the given days; as literals, the dates prune files and partitions in the scan."""
    return snapshots.where(F.col("day").isin(days))


def snapshot_days(snapshots: DataFrame, first: dt.date | None, last: dt.date | None) -> list[dt.date]:
    """The days in the range that have snapshot rows (a calendar-bounded list)."""
    rows = snapshots.select("day")
    if first is not None:
        rows = rows.where(F.col("day") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("day") <= F.lit(last))
    return sorted(r["day"] for r in rows.distinct().collect() if r["day"] is not None)


def backfill(snapshots: DataFrame, subscriptions: DataFrame, out_dir: str,
             rules: Rules = DEFAULT_RULES, first: dt.date | None = None,
             last: dt.date | None = None, days_per_batch: int = 31) -> DataFrame:
    """The priority report of every snapshot day in the range, written per day.

    Each batch of days is written, partitioned by ``as_of``, into a new
    batch folder; only then are its days recorded in the table of complete
    days, which names the batch. A restart skips recorded days and computes
    the rest again into a new batch, so rows come only from recorded
    batches: a day a stopped run wrote partly is replaced, and nothing is
    deleted.
    """
    spark = snapshots.sparkSession
    report_dir, marks_dir = f"{out_dir}/report", f"{out_dir}/complete_days"
    done = set()
    if path_exists(spark, marks_dir):
        done = {r["day"] for r in spark.read.parquet(marks_dir).select("day").collect()}
    todo = [d for d in snapshot_days(snapshots, first, last) if d not in done]
    for start in range(0, len(todo), days_per_batch):
        batch = todo[start:start + days_per_batch]
        batch_id = "b" + uuid.uuid4().hex
        rows = report.priority_report_by_day(on_days(snapshots, batch), subscriptions, rules,
                                             days=_days(spark, batch))
        (sinks.rebalanced(rows, ["as_of"]).write.mode("errorifexists")
         .partitionBy("as_of").parquet(f"{report_dir}/batch={batch_id}"))
        (_days(spark, batch).withColumn("batch", F.lit(batch_id))
         .write.mode("append").parquet(marks_dir))
    columns = ["as_of", *report.REPORT_COLUMNS]
    if not path_exists(spark, marks_dir) or not path_exists(spark, report_dir):
        empty = report.priority_report_by_day(snapshots, subscriptions, rules, days=_days(spark, []))
        return empty.select(*columns)
    committed = (spark.read.parquet(marks_dir)
                 .groupBy(F.col("day").alias("as_of")).agg(F.max("batch").alias("batch")))
    if first is not None:
        committed = committed.where(F.col("as_of") >= F.lit(first))
    if last is not None:
        committed = committed.where(F.col("as_of") <= F.lit(last))
    stored = spark.read.parquet(report_dir)
    # The table of complete days has one row per day, a calendar-bounded size.
    return stored.join(F.broadcast(committed), ["as_of", "batch"], "left_semi").select(*columns)


def rank_changes(snapshots: DataFrame, subscriptions: DataFrame, before: dt.date, after: dt.date,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How each team's top k moved between two as-of dates, in one aggregation."""
    spark = snapshots.sparkSession
    days = sorted({before, after})
    rows = report.priority_report_by_day(on_days(snapshots, days), subscriptions, rules, days=_days(spark, days))
    per = rows.groupBy("staff_grouping", "company_id").agg(
        F.min(F.when(F.col("as_of") == F.lit(before), F.col("priority"))).alias("prev_priority"),
        F.min(F.when(F.col("as_of") == F.lit(after), F.col("priority"))).alias("curr_priority"))
    prev, curr = F.col("prev_priority"), F.col("curr_priority")
    kind = (F.when(prev.isNull(), "new").when(curr.isNull(), "dropped")
            .when(curr < prev, "up").when(curr > prev, "down").otherwise("same"))
    return per.withColumn("change_kind", kind)


def worklist_diff(snapshots: DataFrame, subscriptions: DataFrame, as_of: dt.date,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Team-company pairs that entered or left the worklist since the day before."""
    spark = snapshots.sparkSession
    before = as_of - dt.timedelta(days=1)
    # Team-company pairs do not depend on extensions, so no subscription is joined.
    days = [before, as_of]
    rows = (extract.current_rows_by_day(on_days(snapshots, days), rules, days=_days(spark, days))
            .select("as_of", "staff_grouping", F.col("companyid").alias("company_id")))
    per = rows.groupBy("staff_grouping", "company_id").agg(
        F.max(F.col("as_of") == F.lit(as_of)).alias("_now"),
        F.max(F.col("as_of") == F.lit(before)).alias("_then"))
    kind = F.when(F.col("_now") & ~F.col("_then"), "added").when(~F.col("_now") & F.col("_then"), "removed")
    return (per.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull())
            .select("staff_grouping", "company_id", "change_kind"))


def _commits(day_dir: str) -> str:
    return f"{day_dir}/_runs"


def current_run_dir(spark: SparkSession, out_dir: str, as_of: dt.date) -> str | None:
    """The folder of the latest committed daily run of ``as_of``, if any."""
    day_dir = f"{out_dir}/as_of={as_of.isoformat()}"
    if not path_exists(spark, _commits(day_dir)):
        return None
    latest = (spark.read.parquet(_commits(day_dir)).orderBy(F.col("committed_at").desc(), "run")
              .select("run").first())
    return None if latest is None else f"{day_dir}/run={latest['run']}"


def daily_run(snapshots: DataFrame, subscriptions: DataFrame, out_dir: str, as_of: dt.date,
              rules: Rules = DEFAULT_RULES, complete: Callable[..., str] | None = None,
              templates: DataFrame | None = None, template_id: str = "v1") -> DataFrame:
    """Every output of one as-of date, written under its date; a rerun replaces them.

    Writes the prepared worklist (one partition per team), the report,
    the per-team CSV and the JSON document; with a model, also its
    replies and parsed lists. The prepared rows are stored first and
    every later output reads them back, so they are computed once.

    Each run writes into a new run folder and, once everything is
    written, appends a commit row for the date; the date's outputs are
    those of its latest committed run (``current_run_dir``). A rerun thus
    replaces the outputs without deleting anything, and a run that stops
    half-way is never seen.
    """
    spark = snapshots.sparkSession
    day_dir = f"{out_dir}/as_of={as_of.isoformat()}"
    run_dir = f"{day_dir}/run=r{uuid.uuid4().hex}"
    prepared = sinks.write_table(report.prepared_worklist(snapshots, subscriptions, as_of, rules),
                                 f"{run_dir}/prepared_worklist", partition_by=("staff_grouping",))
    prepared = prepared.select(*report.PREPARED_COLUMNS)
    ranked = sinks.write_table(report.report_rows(prepared, as_of, rules), f"{run_dir}/priority_report")
    sinks.export_group_csv(prepared, f"{run_dir}/csv")
    sinks.export_result_json(ranking.nest_priority_list(ranked, rules), f"{run_dir}/document")
    if complete is not None and templates is not None:
        csv = requests.group_csv_text(prepared, as_of, rules)
        reqs = requests.render_requests(csv, templates, as_of, template_id)
        template = requests.template_row(templates, template_id)
        options = {"model": template["model_name"], "temperature": template["temperature"]}
        calls = sinks.write_table(requests.batch_inference(reqs, complete, options), f"{run_dir}/model_replies")
        sinks.write_table(replies.with_status(calls), f"{run_dir}/model_status")
    counts = (ranking.group_list(spark, rules)
              .join(prepared.groupBy("staff_grouping").agg(F.count(F.lit(1)).alias("worklist_rows")),
                    "staff_grouping", "left")
              .join(ranked.groupBy("staff_grouping").agg(F.count(F.lit(1)).alias("ranked_rows")),
                    "staff_grouping", "left"))
    out = sinks.write_table(counts.select(
        F.lit(as_of).alias("as_of"), "staff_grouping",
        F.coalesce("worklist_rows", F.lit(0)).cast("bigint").alias("worklist_rows"),
        F.coalesce("ranked_rows", F.lit(0)).cast("bigint").alias("ranked_rows"), "position"),
        f"{run_dir}/summary")
    (spark.createDataFrame([(run_dir.rsplit("=", 1)[1],)], "run string")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(_commits(day_dir)))
    return out.orderBy("position").drop("position")


def report_stability(snapshots: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES,
                     first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per day and team: the top-k size and how many of its companies were in the previous day's.

    All days are ranked in one plan; the previous day's list is the same
    rows shifted by one day, so the comparison is one join on (day, team,
    company). ``kept`` is NULL when the team had no list the day before.
    """
    top = (report.priority_report_by_day(snapshots, subscriptions, rules, first, last)
           .select("as_of", "staff_grouping", "company_id").distinct())
    before = top.select(F.date_add("as_of", 1).alias("_next_day"),
                        F.col("staff_grouping").alias("_prev_team"),
                        F.col("company_id").alias("_prev_company"))
    had_list = (before.select(F.col("_next_day").alias("as_of"), F.col("_prev_team").alias("staff_grouping"))
                .distinct().withColumn("_had", F.lit(True)))
    kept = top.join(before, (F.col("as_of") == F.col("_next_day"))
                    & (F.col("staff_grouping") == F.col("_prev_team"))
                    & (F.col("company_id") == F.col("_prev_company")), "left")
    sizes = kept.groupBy("as_of", "staff_grouping").agg(
        F.count(F.lit(1)).alias("top_size"), F.count("_prev_company").alias("_kept"))
    out = sizes.join(had_list, ["as_of", "staff_grouping"], "left")
    return out.select("as_of", "staff_grouping", "top_size",
                      F.when(F.col("_had"), F.col("_kept")).alias("kept"))
