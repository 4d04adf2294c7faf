"""Reply cleaning and strict parsing on made-up model replies."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa

from filing_triage.functions import text
from filing_triage.operators import replies
from filing_triage.sources import schemas
from tests.rows import frame

GOOD = json.dumps({"priority_list": [
    {"company_name": "Made Up One Pte. Ltd.", "priority": "1", "priority_reason": "due soon"},
    {"company_name": "Made Up Two LLP", "priority": 2, "priority_reason": None}]})

# Invented replies covering each parse outcome.
CASES = [
    (1, GOOD, "ok"),
    (2, "\n  ```json\n" + GOOD + "\n```\n ", "ok"),
    (3, "```\n" + GOOD + "```", "ok"),
    (4, "```JSON\n" + GOOD + "\n```", "invalid_json"),
    (5, "Here is the list:\n" + GOOD, "invalid_json"),
    (6, GOOD + "\nHope this helps.", "invalid_json"),
    (7, GOOD.replace('"', "'"), "invalid_json"),
    (8, GOOD[:40], "invalid_json"),
    (9, json.dumps({"companies": ["A", "B"]}), "wrong_shape"),
    (10, json.dumps({"priority_list": ["A"]}), "wrong_shape"),
    (11, None, "call_failed"),
    (12, json.dumps({"priority_list": []}), "ok"),
    (13, "", "invalid_json"),
    (14, '1],[2', "invalid_json"),
    (15, '{"priority_list": []}]{"x": 1', "invalid_json"),
    (16, '{"priority_list": []}}{"x": 1', "invalid_json"),
    (17, '"just text"', "wrong_shape"),
    (18, '{"priority_list": [], "priority_list": [{"priority": 1}]}', "ok"),
    (19, '{"priority_list": [{"priority": NaN}]}', "invalid_json"),
]


def _replies(spark):
    rows = [{"reply_id": i, "run_date": dt.date(2026, 4, 30), "staff_grouping": "ampoc 1",
             "template_id": "v1", "requested_at": dt.datetime(2026, 4, 30, 7, i),
             "content": c, "error": None if c is not None else "timeout"} for i, c, _ in CASES]
    return frame(spark, rows, schemas.REPLIES)


def test_statuses(spark):
    got = {r.reply_id: r.status for r in replies.with_status(_replies(spark)).collect()}
    assert got == {i: s for i, _, s in CASES}


def test_items_and_failures_stay_visible(spark):
    rows = replies.parse_model_replies(_replies(spark)).collect()
    by_reply = {}
    for r in rows:
        by_reply.setdefault(r.reply_id, []).append(r)
    assert all(len(by_reply[i]) == 1 and by_reply[i][0].item_no is None
               for i, _, s in CASES if s != "ok" or i == 12)
    assert set(by_reply) == {i for i, _, _ in CASES}
    items = sorted(by_reply[1], key=lambda r: r.item_no)
    assert [(r.item_no, r.company_name, r.priority, r.priority_reason) for r in items] == [
        (1, "Made Up One Pte. Ltd.", "1", "due soon"), (2, "Made Up Two LLP", "2", None)]
    assert [r.company_name for r in by_reply[2]] == [r.company_name for r in by_reply[1]]


def test_numbers_keep_their_text(spark):
    # Invented values: numbers as a model may write them, and half of a surrogate pair.
    written = ["1.0", "1.50", "1e2", "-0", "1" * 41, "true", '{"a":1.50}']
    items = ", ".join(f'{{"priority": {n}}}' for n in [*written, '"\\ud800"', "null"])
    df = spark.createDataFrame([(1, "t", None, '{"priority_list": [' + items + "]}")],
                               "reply_id long, staff_grouping string, run_date date, content string")
    rows = replies.parse_model_replies(df).orderBy("item_no").collect()
    assert [r.priority for r in rows] == [*written, "\ufffd", None]


def test_fence_keeps_inner_text(spark):
    df = spark.createDataFrame([("　```json\n{\"a\": \" x \"}\n``` ",)], "content string")
    from filing_triage.functions.text import strip_code_fence
    assert df.select(strip_code_fence(df.content)).first()[0] == '{"a": " x "}'


def test_name_matching_and_agreement_against_python(spark):
    """Reply names matched by a plain-Python normaliser; overlap with the report's SQL."""
    import os

    from filing_triage import jobs
    from filing_triage.functions.text import normalise_name
    from filing_triage.plans import report_sql
    from tests.conftest import duck
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck(source)
    parsed = [r for r in replies.parse_model_replies(
        frame(spark, [r.asDict() for r in spark.read.parquet(f"{source}/model_replies.parquet").collect()],
              schemas.REPLIES)).collect() if r.status == "ok" and r.company_name is not None]
    snaps = con.execute("""SELECT day, staff_grouping, companyid, companyname FROM portfolio_snapshots
                           WHERE entity_code = 'HOUSE_SG' AND staff_grouping IN
                           ('ampoc 1','ampoc 2','ampoc 3','ampoc 4','ampoc 5')""").fetchall()
    by_key = {}
    for day, team, cid, name in snaps:
        if name is not None:
            by_key.setdefault((day, team, normalise_name(name)), set()).add(cid)
    want = {}
    for r in parsed:
        ids = by_key.get((r.run_date, r.staff_grouping, normalise_name(r.company_name)), set())
        want[(r.reply_id, r.item_no)] = (len(ids), next(iter(ids)) if len(ids) == 1 else None)
    got = {(r.reply_id, r.item_no): (r.matches, r.company_id)
           for r in jobs.reply_company_match(spark, source).collect()}
    assert got == want
    days = sorted({r.run_date for r in parsed})
    day_list = ", ".join(f"DATE '{d}'" for d in days)
    top = {}
    for as_of, team, cid in con.execute(
            f"SELECT as_of, staff_grouping, company_id FROM ({report_sql.report_by_day_sql(f'day IN ({day_list})')})"
    ).fetchall():
        top.setdefault((as_of, team), set()).add(cid)
    meta = {r.reply_id: (r.run_date, r.staff_grouping) for r in parsed}
    for r in jobs.reply_rank_agreement(spark, source).collect():
        if r.reply_id not in meta:
            continue
        ids = {v[1] for k, v in want.items() if k[0] == r.reply_id and v[1] is not None}
        report_ids = top.get(meta[r.reply_id], set())
        assert (r.matched, r.overlap, r.report_size) == (len(ids), len(ids & report_ids), len(report_ids))


def test_parsing_a_batch_holds_few_replies_as_objects():
    # A made-up reply.
    reply = json.dumps({"priority_list": [{"company_name": f"Company {i}", "priority": str(i),
                                           "priority_reason": "Deadline " * 5} for i in range(10)]})
    texts = pa.array([reply] * 5000)
    tracemalloc.start()
    parsed = text.priority_list.func(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(parsed) == 5000 and parsed[4999].as_py() == text.read_priority_list(reply)
    assert most < 5_000_000
