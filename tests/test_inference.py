"""The model stage with made-up chat models: calls, failures and parsed lists."""

from __future__ import annotations

import json
import os
import tempfile

from filing_triage import jobs
from filing_triage.plans import runs
from filing_triage.rules import DEFAULT_RULES


def _source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _team_of(messages):
    # The stand-ins below are made up for the tests; they read the team from the CSV rows.
    user = next(m["content"] for m in messages if m["role"] == "user")
    return len(user)


def fenced_model(messages, model="", temperature=0.0):
    """Replies with one made-up company in a json code fence; fails for one prompt length."""
    size = _team_of(messages)
    if size % 2 == 0:
        raise TimeoutError("made-up timeout")
    return "```json\n" + json.dumps({"priority_list": [
        {"company_name": "Made Up Pte Ltd", "priority": 1, "priority_reason": f"{size} chars"}]}) + "\n```"


def test_batch_inference_keeps_each_failure_with_its_team(spark):
    rows = jobs.batch_inference(spark, _source(), fenced_model).collect()
    teams = {r.staff_grouping for r in rows}
    assert len(rows) == len(teams) == 5
    for r in rows:
        assert (r.content is None) != (r.error is None)
        if r.error is not None:
            assert r.error.startswith("TimeoutError")


def test_llm_report_parses_fenced_replies_and_marks_failures(spark):
    rows = {r.staff_grouping: r for r in jobs.llm_priority_report(spark, _source(), fenced_model).collect()}
    assert len(rows) == 5
    for r in rows.values():
        if r.status == "ok":
            assert [(i.company_name, i.priority) for i in r.priority_list] == [("Made Up Pte Ltd", "1")]
        else:
            assert r.status == "call_failed" and r.priority_list == [] and r.error.startswith("TimeoutError")


def test_model_options_come_from_the_template(spark):
    seen = []

    def recording_model(messages, model="", temperature=None):
        return json.dumps({"priority_list": [], "model": model, "temperature": temperature})

    rows = jobs.batch_inference(spark, _source(), recording_model).collect()
    for r in rows:
        seen.append(json.loads(r.content))
    assert {(s["model"], s["temperature"]) for s in seen} == {("chat-large", 0.01)}


def test_daily_run_stores_the_model_stage_only_when_a_model_is_given(spark):
    import datetime as dt
    import uuid

    from filing_triage.plans.runs import current_run_dir
    from filing_triage.session import path_exists, shared_folder
    day = dt.date(2026, 4, 30)
    with_model = f"{shared_folder(spark)}/tests/daily_model/{uuid.uuid4().hex}"
    jobs.daily_run(spark, _source(), out_dir=with_model, complete=fenced_model)
    run_dir = current_run_dir(spark, with_model, day)
    calls = spark.read.parquet(f"{run_dir}/model_replies").collect()
    statuses = {r.staff_grouping: r.status for r in spark.read.parquet(f"{run_dir}/model_status").collect()}
    assert len(calls) == len(statuses) == 5
    assert set(statuses.values()) <= {"ok", "call_failed"}
    without = f"{shared_folder(spark)}/tests/daily_plain/{uuid.uuid4().hex}"
    jobs.daily_run(spark, _source(), out_dir=without)
    assert not path_exists(spark, f"{current_run_dir(spark, without, day)}/model_replies")


def test_daily_run_passes_the_templates_options_and_stores_the_lists(spark):
    def telling_model(messages, **options):
        # A made-up reply that repeats the options it was called with.
        return json.dumps({"priority_list": [{"company_name": options["model"], "priority": "1",
                                              "priority_reason": str(options["temperature"])}]})

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.daily_run(spark, _source(), out_dir=out, complete=telling_model)
    run_dir = runs.current_run_dir(spark, out, DEFAULT_RULES.as_of)
    template = spark.read.parquet(f"{_source()}/prompt_templates.parquet").where("template_id = 'v1'").first()
    lists = [r.priority_list for r in spark.read.parquet(f"{run_dir}/model_status").collect()]
    assert lists and all([tuple(i) for i in items] == [(template.model_name, "1", str(template.temperature))]
                         for items in lists)
