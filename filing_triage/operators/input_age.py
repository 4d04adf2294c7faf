"""How old the client data was that each scheduled model call could see."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.rules import DEFAULT_RULES, Rules


def _call_times(calls: DataFrame, loads: DataFrame) -> DataFrame:
    """(_date, _today, _later): for each day of loads or calls, that day's call times in
    order and the first one after that day."""
    times = calls.select("scheduled_at").distinct().groupBy(F.to_date("scheduled_at").alias("_date")).agg(
        F.array_sort(F.collect_list("scheduled_at")).alias("_today"))
    first = loads.agg(F.min(F.to_date("loaded_at")).alias("_first"))
    last = times.agg(F.max("_date").alias("_last"))
    days = first.join(last, F.col("_first") <= F.col("_last")).select(
        F.explode(F.sequence("_first", "_last")).alias("_date"))
    after = Window.orderBy("_date").rowsBetween(1, Window.unboundedFollowing)
    return days.join(times, "_date", "left").withColumn("_later", F.min(F.get("_today", F.lit(0))).over(after))


def call_input_age(calls: DataFrame, snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per model call: the companies of its team as known when it was due, and their data's age.

    Each load is first assigned to the next call time, so that a company has
    at most one row per call time; its newest row then holds from there until
    a newer one is known. These spans are added up per team and snapshot day,
    and only the sums meet the calls, so calls and loads are never paired.
    """
    loads = snapshots.select("companyid", "day", "loaded_at", "entity_code", "staff_grouping")
    times = _call_times(calls, loads)
    seen_at = F.coalesce(F.get(F.filter("_today", lambda t: t >= F.col("loaded_at")), F.lit(0)), F.col("_later"))
    newest = F.struct("day", "loaded_at", "entity_code", "staff_grouping")
    known = (loads.join(times, F.to_date("loaded_at") == F.col("_date")).withColumn("_from", seen_at)
             .where(F.col("_from").isNotNull()).groupBy("companyid", "_from").agg(F.max(newest).alias("_row")))
    by_time = Window.partitionBy("companyid").orderBy("_from")
    spans = (known.select("_from", F.lead("_from").over(by_time).alias("_to"), F.max("_row").over(by_time).alias("_row"))
             .where(F.col("_row.entity_code") == rules.entity)
             .select(F.col("_row.staff_grouping").alias("_team"), F.col("_row.day").alias("_day"), F.explode(F.array(
                 F.struct(F.col("_from").alias("at"), F.lit(1).alias("step")),
                 F.struct(F.col("_to").alias("at"), F.lit(-1).alias("step")))).alias("_change")))
    steps = (spans.where("_change.at is not null and _team is not null")
             .groupBy("_team", "_day", F.col("_change.at").alias("_from")).agg(F.sum("_change.step").alias("_step")))
    by_step = Window.partitionBy("_team", "_day").orderBy("_from")
    held = (steps.withColumn("_n", F.sum("_step").over(by_step)).withColumn("_to", F.lead("_from").over(by_step))
            .where("_n > 0").join(times.agg(F.max("_date").alias("_last")))
            .select("_team", "_day", "_from", "_to", "_n",
                    F.explode(F.sequence(F.to_date("_from"), F.coalesce(F.to_date("_to"), "_last"))).alias("_date")))
    due = F.col("scheduled_at")
    age = F.datediff(F.to_date(due), F.col("_day")).cast("bigint")
    rows = calls.select("call_id", "run_date", "staff_grouping", "scheduled_at").join(
        held, (F.col("staff_grouping") == F.col("_team")) & (F.to_date(due) == F.col("_date"))
        & (due >= F.col("_from")) & (F.col("_to").isNull() | (due < F.col("_to"))), "left")
    return rows.groupBy("call_id", "run_date", "staff_grouping", "scheduled_at").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("companies"),
        F.coalesce(F.sum(F.when(age <= 1, F.col("_n"))), F.lit(0)).alias("up_to_date"),
        (F.sum(age * F.col("_n")) / F.sum("_n")).alias("mean_age"), F.max(age).alias("max_age"))


CALL_INPUT_AGE_SQL = """
WITH known AS (
  SELECT c.call_id, c.scheduled_at, c.staff_grouping AS team, s.companyid, s.day, s.entity_code, s.staff_grouping
  FROM model_calls c JOIN portfolio_snapshots s ON s.loaded_at <= c.scheduled_at
  QUALIFY row_number() OVER (PARTITION BY c.call_id, s.companyid ORDER BY s.day DESC, s.loaded_at DESC) = 1),
ages AS (
  SELECT call_id, CAST(scheduled_at AS DATE) - day AS age FROM known
  WHERE entity_code = 'HOUSE_SG' AND staff_grouping = team)
SELECT c.call_id, c.run_date, c.staff_grouping, c.scheduled_at, count(a.age) AS companies,
       count(*) FILTER (a.age <= 1) AS up_to_date, avg(a.age) AS mean_age, max(a.age) AS max_age
FROM model_calls c LEFT JOIN ages a USING (call_id) GROUP BY ALL"""
