"""Model requests: per-team CSV text, rendered chat requests and batch inference.

The CSV text of a team is one value by nature (it is a prompt), but the
work behind it is distributed: rows are rendered to lines in the JVM,
numbered in order by the range-partitioned ``positions``, joined into
blocks of lines per task, and only the blocks of a team are concatenated.

Inference calls a caller-supplied function once per request inside
``mapInPandas``. Calls are not repeatable, so callers store the replies
before using them twice; each call's failure is caught and kept with its
request.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.operators import ranking
from filing_triage.rules import DEFAULT_RULES, Rules
from filing_triage.session import ship_package
from filing_triage.sources import sinks

LINES_PER_BLOCK = 10_000
MESSAGES = "array<struct<role:string,content:string>>"


def most_urgent(prepared: DataFrame, as_of, candidates: int, rules: Rules = DEFAULT_RULES,
                keys: Sequence[str] = ()) -> DataFrame:
    """Each team's first ``candidates`` rows in urgency order."""
    top = ranking.top_k(ranking.with_backlog(ranking.upcoming_deadlines(prepared, as_of)),
                        ranking.urgency_order(rules), candidates, [*keys, "staff_grouping"], name="_urgency")
    return top.select(*prepared.columns)


def group_csv_text(prepared: DataFrame, as_of, rules: Rules = DEFAULT_RULES,
                   candidates: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """One CSV text per team: a header, then one line per row.

    Rows are ordered by ``company_id`` then the remaining columns. With
    ``candidates`` only the team's first n rows in urgency order are kept.
    """
    columns = [c for c in prepared.columns if c not in ("staff_grouping", *keys)]
    by = [*keys, "staff_grouping"]
    rows = prepared if candidates is None else most_urgent(prepared, as_of, candidates, rules, keys)
    rows = rows.withColumn("_line", sinks.csv_line(rows, columns))
    order = [F.col("company_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in columns if c != "company_id"]
    numbered = ranking.positions(rows.select(*by, *columns, "_line"), order, by, name="_pos")
    blocks = (numbered.withColumn("_block", F.floor((F.col("_pos") - 1) / LINES_PER_BLOCK))
              .groupBy(*by, "_block").agg(
                  F.array_sort(F.collect_list(F.struct("_pos", "_line"))).alias("_lines"),
                  F.count(F.lit(1)).alias("_n")))
    blocks = blocks.withColumn(
        "_text", F.concat(F.array_join(F.transform("_lines", lambda x: x["_line"]), "\n"), F.lit("\n")))
    header = ",".join(columns) + "\n"
    per_team = blocks.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("_block", "_text"))).alias("_blocks"),
        F.sum("_n").alias("row_count"))
    return per_team.select(
        *by,
        F.concat(F.lit(header), F.array_join(F.transform("_blocks", lambda x: x["_text"]), ""))
        .alias("csv_text"),
        F.col("row_count").cast("bigint").alias("row_count"))


class UnknownTemplate(LookupError):
    """No stored prompt template has the requested id."""


def template_row(templates: DataFrame, template_id: str):
    """The stored template with ``template_id``; the table is small and fixed."""
    rows = (templates.where(F.col("template_id") == template_id)
            .select("template_id", "system_message", "user_template", "json_format",
                    "model_name", "temperature").limit(2).collect())
    if len(rows) != 1:
        raise UnknownTemplate(f"{len(rows)} prompt templates with id {template_id!r}")
    return rows[0]


def render_requests(csv: DataFrame, templates: DataFrame, as_of, template_id: str = "v1",
                    keys: Sequence[str] = ()) -> DataFrame:
    """One chat request per team: the system message and the filled user template.

    ``{today_date}``, ``{json_format}`` and ``{csv_data}`` are replaced; other
    braces stay as written. The template is one row of a small fixed table,
    so its texts enter the plan as literals and no join is needed.
    """
    tmpl = template_row(templates, template_id)
    today = F.date_format(C.as_date(as_of), "yyyy-MM-dd")
    user = F.replace(F.lit(tmpl["user_template"]), F.lit("{today_date}"), today)
    user = F.replace(user, F.lit("{json_format}"), F.lit(tmpl["json_format"]))
    user = F.replace(user, F.lit("{csv_data}"), F.col("csv_text"))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(tmpl["system_message"]).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")))
    return csv.select(*keys, "staff_grouping", F.lit(tmpl["template_id"]).alias("template_id"),
                      messages.alias("messages"))


Complete = Callable[..., str]


def batch_inference(requests: DataFrame, complete: Complete, options: dict | None = None,
                    keys: Sequence[str] = ("staff_grouping",), partitions: int | None = None) -> DataFrame:
    """Call ``complete(messages, **options)`` once per request; keep its text or its error.

    ``messages`` reaches the callable as a list of ``{"role", "content"}``
    dicts. Requests are spread over ``partitions`` tasks so calls run in
    parallel.
    """
    ship_package(requests.sparkSession)
    options = dict(options or {})
    parts = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = requests.select(*keys, F.to_json("messages").alias("_messages")).repartition(parts, *keys)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents, errors = [], []
            for raw in batch["_messages"]:
                try:
                    reply = complete(json.loads(raw), **options)
                    contents.append(None if reply is None else str(reply))
                    errors.append(None if reply is not None else "empty reply")
                except Exception as exc:
                    contents.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = batch[list(keys)].copy()
            out["content"] = contents
            out["error"] = errors
            yield out

    schema = ", ".join([f"{k} {requests.schema[k].dataType.simpleString()}" for k in keys]
                       + ["content string", "error string"])
    return spread.mapInPandas(call, schema)
