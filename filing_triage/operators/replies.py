"""Model replies: cleaning, strict parsing, monitoring and checks.

Python's JSON parser reads the cleaned texts in Arrow batches: it accepts
exactly one strict JSON value and keeps numbers as they were written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.functions import text
from filing_triage.operators import extract, ranking
from filing_triage.rules import DEFAULT_RULES, Rules
from filing_triage.session import ship_package

PARSED_COLUMNS = ["reply_id", "staff_grouping", "run_date", "status", "item_no",
                  "company_name", "priority", "priority_reason"]
PLACEHOLDERS = ["today_date", "json_format", "csv_data"]


def with_status(replies: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``cleaned``, ``status`` and, where it is ``ok``, the parsed ``priority_list`` to raw replies."""
    ship_package(replies.sparkSession)
    rows = (replies.withColumn("cleaned", text.strip_code_fence(F.col(content)))
            .withColumn("_reply", text.priority_list("cleaned")))
    status = (F.when(F.col(content).isNull(), "call_failed")
              .when(~F.col("_reply.is_json"), "invalid_json")
              .when(F.col("_reply.items").isNull(), "wrong_shape")
              .otherwise("ok"))
    return (rows.withColumn("status", status)
            .withColumn("priority_list", F.col("_reply.items"))
            .drop("_reply"))


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """One row per item of each well-formed reply, one NULL-item row for every other reply."""
    exploded = with_status(replies).select("reply_id", "staff_grouping", "run_date", "status",
                                           F.posexplode_outer("priority_list").alias("_pos", "_item"))
    return exploded.select(
        "reply_id", "staff_grouping", "run_date", "status",
        (F.col("_pos") + 1).cast("bigint").alias("item_no"),
        *[F.col(f"_item.{f}").alias(f) for f in text.ITEM_FIELDS])


def delivered_lists(calls: DataFrame) -> DataFrame:
    """Per run date and team, its number of calls and the list of the last call that gave one.

    The last call is the one scheduled latest, then the one with the largest
    id. ``call_id`` and ``priority_list`` are NULL when no call gave a list.
    """
    ok = F.col("status") == "ok"
    per_team = with_status(calls).groupBy("run_date", "staff_grouping").agg(
        F.count(F.lit(1)).alias("calls"),
        F.max_by(F.struct("call_id", "priority_list"),
                 F.when(ok, F.struct("scheduled_at", "call_id"))).alias("_last"))
    return per_team.select("run_date", "staff_grouping", "calls", "_last.call_id", "_last.priority_list")


def delivered_items(lists: DataFrame) -> DataFrame:
    """One row per item of each delivered list; one without an item for an empty or missing list."""
    rows = lists.select("run_date", "staff_grouping", "calls", "call_id",
                        F.posexplode_outer("priority_list").alias("_pos", "_item"))
    return rows.select("run_date", "staff_grouping", "calls", "call_id",
                       (F.col("_pos") + 1).cast("bigint").alias("item_no"),
                       *[F.col(f"_item.{f}").alias(f) for f in text.ITEM_FIELDS])


def reply_latency(calls: DataFrame) -> DataFrame:
    """Per run date and template: calls, failures, and median and longest time to a reply.

    The time runs from when the run was due, in seconds; failed calls and
    calls without a reply time have none. The median is exact: the times are
    numbered in order without gathering a template's calls in one task.
    """
    keys = ["run_date", "template_id"]
    waited = (F.col("replied_at") - F.col("scheduled_at")).cast("interval second").cast("decimal(18,6)")
    rows = calls.select(*keys, F.col("content").isNull().alias("_failed"),
                        F.when(F.col("content").isNotNull(), waited.cast("double")).alias("_seconds"))
    sizes = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("_failed").alias("failed"),
        F.count("_seconds").alias("timed"), F.max("_seconds").alias("max_seconds"))
    timed = rows.where(F.col("_seconds").isNotNull()).select(*keys, "_seconds")
    nth = ranking.positions(timed, [F.col("_seconds").asc()], keys, "_nth")
    # Twice the position is the size, the size + 1 or the size + 2 for the middle one or two.
    middle = (nth.join(sizes.select(*keys, "timed"), keys)
              .where((2 * F.col("_nth")).between(F.col("timed"), F.col("timed") + 2))
              .groupBy(*keys).agg(F.avg("_seconds").alias("median_seconds")))
    return sizes.join(middle, keys, "left").select(
        *keys, "calls", "failed", (F.col("failed") / F.col("calls")).alias("failed_share"), "timed",
        "median_seconds", "max_seconds")


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Replies that did not parse to a priority list, with their raw text."""
    rows = with_status(replies).where(F.col("status") != "ok")
    return rows.select("reply_id", "staff_grouping", "run_date", "status", "content", "error")


def reply_status_summary(replies: DataFrame) -> DataFrame:
    """Replies per day, team and parse outcome, with distinct texts among them."""
    rows = with_status(replies)
    return rows.groupBy("run_date", "staff_grouping", "status").agg(
        F.count(F.lit(1)).alias("replies"), F.countDistinct("content").alias("distinct_texts"))


def template_check(templates: DataFrame) -> DataFrame:
    """Whether each prompt template has the placeholders the renderer fills."""
    tmpl = F.col("user_template")
    found = F.array_distinct(F.regexp_extract_all(tmpl, F.lit(r"\{([\p{L}\p{Nd}_]+)\}"), 1))
    others = F.array_sort(F.filter(found, lambda p: ~p.isin(*PLACEHOLDERS)))
    ship_package(templates.sparkSession)
    json_ok = text.priority_list("json_format")["has_list"]
    checks = [F.coalesce(tmpl.contains("{" + p + "}"), F.lit(False)).alias(f"has_{p}")
              for p in PLACEHOLDERS]
    rows = templates.select("template_id", *checks, others.alias("other_placeholders"),
                            json_ok.alias("json_ok"))
    return rows.withColumn("usable", F.col("has_today_date") & F.col("has_json_format")
                           & F.col("has_csv_data") & F.col("json_ok"))


def reply_company_match(parsed: DataFrame, snapshots: DataFrame, rules: Rules = DEFAULT_RULES,
                        keys: Sequence[str] = ("reply_id", "item_no")) -> DataFrame:
    """Each named item, told apart by ``keys``, matched to the companies of its team on the run date.

    Candidates are the current rows of the run dates only; names are
    compared by their normalised key, so invented names match nothing and
    shared names match several companies.
    """
    ship_package(parsed.sparkSession)
    items = parsed.where((F.col("status") == "ok") & F.col("company_name").isNotNull())
    days = items.select(F.col("run_date").alias("day")).distinct()
    cands = (snapshots.join(days, "day", "left_semi").where(extract.team_and_entity(rules))
             .select("day", "staff_grouping", "companyid", "companyname").distinct()
             .withColumn("_key", text.name_key(F.col("companyname"))))
    keyed = items.withColumn("_key", text.name_key(F.col("company_name")))
    # Stored names take little room, so the companies' size is underrated; they are never broadcast.
    joined = keyed.join(cands.select("day", F.col("staff_grouping").alias("_team"), "companyid",
                                     F.col("_key").alias("_ckey")).hint("merge"),
                        (keyed["run_date"] == F.col("day")) & (keyed["staff_grouping"] == F.col("_team"))
                        & (keyed["_key"] == F.col("_ckey")), "left")
    per_item = joined.groupBy(*keys, "company_name").agg(
        F.countDistinct("companyid").alias("matches"), F.min("companyid").alias("_only"))
    return per_item.select(*keys, "company_name", "matches",
                           F.when(F.col("matches") == 1, F.col("_only")).alias("company_id"))


def reply_rank_agreement(parsed: DataFrame, matched: DataFrame, report: DataFrame) -> DataFrame:
    """Per well-formed reply: items, matched companies, and overlap with the report's top k.

    ``report`` holds the priority report keyed by ``as_of`` for the run dates.
    """
    ok = parsed.where(F.col("status") == "ok")
    listed = ok.groupBy("reply_id", "run_date", "staff_grouping").agg(
        F.count("item_no").alias("listed"))
    ids = matched.where(F.col("company_id").isNotNull()).select("reply_id", "company_id").distinct()
    top = report.select(F.col("as_of").alias("run_date"), "staff_grouping", "company_id").distinct()
    sizes = top.groupBy("run_date", "staff_grouping").agg(F.count(F.lit(1)).alias("report_size"))
    in_top = (ids.join(listed.select("reply_id", "run_date", "staff_grouping"), "reply_id")
              .join(top, ["run_date", "staff_grouping", "company_id"], "left_semi"))
    matched_n = ids.groupBy("reply_id").agg(F.count(F.lit(1)).alias("matched"))
    overlap_n = in_top.groupBy("reply_id").agg(F.count(F.lit(1)).alias("overlap"))
    out = (listed.join(matched_n, "reply_id", "left").join(overlap_n, "reply_id", "left")
           .join(sizes, ["run_date", "staff_grouping"], "left"))
    return out.select("reply_id", "listed",
                      F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                      F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap"),
                      F.coalesce("report_size", F.lit(0)).cast("bigint").alias("report_size"))


def check_replies(replies: DataFrame, templates: DataFrame) -> DataFrame:
    """Each reply's load check and, for retries, the first reply they repeat."""
    known = templates.select(F.col("template_id").alias("_tid")).distinct()
    rows = replies.join(known, replies["template_id"] == known["_tid"], "left")
    check = (F.when(F.col("_tid").isNull(), "unknown_template")
             .when(F.col("content").isNull(), "no_content").otherwise("ok"))
    earlier = (Window.partitionBy("run_date", "staff_grouping", "content")
               .orderBy(F.unix_micros(F.col("requested_at").cast("timestamp")))
               .rangeBetween(Window.unboundedPreceding, -1))
    retry_of = F.when(F.col("content").isNotNull(), F.min("reply_id").over(earlier))
    return rows.select(*replies.columns, check.alias("check_result"), retry_of.alias("retry_of"))

