"""Streams, backfills and upserts survive restarts and repeats."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from filing_triage import jobs
from filing_triage.operators import extract, identity, replies
from filing_triage.plans import upsert
from filing_triage.session import shared_folder
from filing_triage.sources import tables
from filing_triage.streaming import daily_team_counts, last_reconciliation, missing_companies, reply_parsing
from tests.rows import snapshot, snapshots


def _source(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _fresh(spark, name):
    return f"{shared_folder(spark)}/tests/{name}/{uuid.uuid4().hex}"


def _write_parts(df, col, base, parts):
    """The rows split into ``parts`` files by ``col`` order, written oldest first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{base}/part_{i:03d}")


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_last_reconciliation_stream_restarts_without_loss(spark):
    snaps = tables.snapshots(spark, _source())
    base = _fresh(spark, "recon")
    _write_parts(snaps.where(F.col("loaded_at") < F.lit(dt.datetime(2026, 4, 1))), "loaded_at",
                 f"{base}/src", 3)
    last_reconciliation.run(spark, f"{base}/src/part_*", f"{base}/table", f"{base}/ckpt")
    _write_parts(snaps.where(F.col("loaded_at") >= F.lit(dt.datetime(2026, 4, 1))), "loaded_at",
                 f"{base}/src2", 3)
    for p in ["part_001", "part_002", "part_003"]:
        spark.read.parquet(f"{base}/src2/{p}").coalesce(1).write.parquet(f"{base}/src/{p}b")
    got = last_reconciliation.run(spark, f"{base}/src/part_*", f"{base}/table", f"{base}/ckpt")
    assert _sorted(got) == _sorted(extract.last_reconciliation(snaps))


def test_daily_counts_stream_drops_too_late_rows(spark):
    snaps = tables.snapshots(spark, _source())
    base = _fresh(spark, "counts")
    _write_parts(snaps, "loaded_at", f"{base}/src", 4)
    got = daily_team_counts.run(spark, f"{base}/src/part_*", f"{base}/out", f"{base}/ckpt", 3)
    again = daily_team_counts.run(spark, f"{base}/src/part_*", f"{base}/out", f"{base}/ckpt", 3)
    kept = snaps.where(F.col("loaded_at") < F.date_add("day", 3).cast("timestamp_ntz"))
    want = kept.groupBy("day", "staff_grouping").agg(
        F.countDistinct("companyid").alias("companies"), F.count(F.lit(1)).alias("row_count"))
    assert _sorted(got) == _sorted(want) == _sorted(again)
    late = daily_team_counts.late_rows(spark, f"{base}/out").count()
    assert late == snaps.count() - kept.count()


def test_reply_stream_equals_batch_parse(spark):
    rep = tables.replies(spark, _source("sf0.01"))
    base = _fresh(spark, "replies")
    _write_parts(rep, "requested_at", f"{base}/src", 3)
    got = reply_parsing.run(spark, f"{base}/src/part_*", f"{base}/table", f"{base}/ckpt")
    again = reply_parsing.run(spark, f"{base}/src/part_*", f"{base}/table", f"{base}/ckpt")
    want = replies.parse_model_replies(rep)
    assert _sorted(got) == _sorted(want.select(*replies.PARSED_COLUMNS)) == _sorted(again)


def test_backfill_resumes_and_replaces_partial_days(spark):
    src = _source()
    out = _fresh(spark, "backfill")
    first, last = dt.date(2026, 4, 20), dt.date(2026, 4, 30)
    full = _sorted(jobs.priority_report_backfill(spark, src, first, last, out_dir=_fresh(spark, "b")))
    jobs.priority_report_backfill(spark, src, first, dt.date(2026, 4, 24), out_dir=out, days_per_batch=2)
    # A stopped run left rows of an unfinished day behind, in a batch it never recorded.
    partial = (spark.read.parquet(f"{out}/report").where(F.col("as_of") == F.lit(dt.date(2026, 4, 24)))
               .drop("batch"))
    (partial.withColumn("as_of", F.lit(dt.date(2026, 4, 27)))
     .write.partitionBy("as_of").parquet(f"{out}/report/batch=bstopped"))
    resumed = _sorted(jobs.priority_report_backfill(spark, src, first, last, out_dir=out, days_per_batch=2))
    assert resumed == full
    marks = [r.day for r in spark.read.parquet(f"{out}/complete_days").collect()]
    assert len(marks) == len(set(marks))


def test_upsert_keeps_newest_day_and_is_idempotent(spark):
    table = _fresh(spark, "upsert") + "/profiles"
    t = dt.datetime
    newer = snapshots(spark, [snapshot(companyid="A", day=dt.date(2026, 4, 30), loaded_at=t(2026, 5, 1),
                                       companystatus="live")])
    older_late = snapshots(spark, [snapshot(companyid="A", day=dt.date(2026, 4, 20), loaded_at=t(2026, 5, 2),
                                            companystatus="draft"),
                                   snapshot(companyid="B", day=dt.date(2026, 4, 20), loaded_at=t(2026, 4, 21))])
    upsert.upsert(newer, table)
    once = _sorted(upsert.upsert(older_late, table))
    twice = _sorted(upsert.upsert(older_late, table))
    assert once == twice
    rows = {r.companyid: r for r in once}
    assert rows["A"].companystatus == "live" and rows["A"].first_seen_day == dt.date(2026, 4, 20)
    assert rows["B"].day == dt.date(2026, 4, 20)


def test_unfinished_versions_are_not_read(spark):
    table = _fresh(spark, "unfinished")
    rows = snapshots(spark, [snapshot(companyid="A"), snapshot(companyid="B")])
    upsert.upsert(rows, table)
    # A stopped run leaves some rows behind, without the mark that ends a write.
    (rows.where("companyid = 'A'").withColumn("recon_xero", F.col("day"))
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=2"))
    assert upsert.latest_version(spark, table).count() == 2
    assert upsert.upsert(rows, table).count() == 2
    half = _fresh(spark, "half")
    spark.range(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{half}/version=1")
    assert last_reconciliation.current(spark, half).count() == 0


def test_daily_run_twice_leaves_the_same_outputs(spark):
    from filing_triage.plans.runs import current_run_dir
    out = _fresh(spark, "daily")
    day = dt.date(2026, 4, 30)
    first = _sorted(jobs.daily_run(spark, _source(), out_dir=out))
    first_dir = current_run_dir(spark, out, day)
    first_report = _sorted(spark.read.parquet(f"{first_dir}/priority_report"))
    second = _sorted(jobs.daily_run(spark, _source(), out_dir=out))
    second_dir = current_run_dir(spark, out, day)
    assert first == second and first_dir != second_dir
    assert _sorted(spark.read.parquet(f"{second_dir}/priority_report")) == first_report
    assert len(first_report) == sum(r.ranked_rows for r in first)
    doc = spark.read.text(f"{second_dir}/document").collect()
    assert len(doc) == 1


def test_identity_clusters_match_union_find(spark):
    src = _source("sf0.01")
    snaps = tables.snapshots(spark, src)
    got = {r.companyid: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(snaps).collect()}
    from filing_triage.functions.text import normalise_name
    rows = snaps.select("companyid", "uen", "companyname").distinct().collect()
    holders = {}
    for r in rows:
        if r.uen is not None:
            holders.setdefault(("u", r.uen), set()).add(r.companyid)
        if r.companyname is not None:
            holders.setdefault(("n", normalise_name(r.companyname)), set()).add(r.companyid)
    parent = {r.companyid: r.companyid for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in holders.values():
        if len(members) <= 20:
            members = sorted(members)
            for m in members[1:]:
                a, b = find(members[0]), find(m)
                parent[max(a, b)] = min(a, b)
    clusters = {}
    for c in parent:
        clusters.setdefault(find(c), []).append(c)
    want = {c: (min(m), len(m)) for m in clusters.values() for c in m}
    assert got == want


def test_jobs_read_the_ingested_day_partitioned_store(spark):
    src = _source()
    out = _fresh(spark, "ingested")
    jobs.ingest_snapshots(spark, src, out_dir=out)
    spark.read.parquet(tables.table_path(src, "subscriptions")).write.parquet(f"{out}/subscriptions.parquet")
    stored = jobs.current_snapshot(spark, out)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    raw = jobs.current_snapshot(spark, src).distinct()
    assert _sorted(stored) == _sorted(raw)


def test_daily_counts_stream_resumes_with_new_files(spark):
    snaps = tables.snapshots(spark, _source())
    base = _fresh(spark, "counts_resume")
    cut = F.lit(dt.datetime(2026, 4, 10))
    _write_parts(snaps.where(F.col("loaded_at") < cut), "loaded_at", f"{base}/src", 2)
    daily_team_counts.run(spark, f"{base}/src/part_*", f"{base}/out", f"{base}/ckpt", 3)
    later = snaps.where(F.col("loaded_at") >= cut)
    _write_parts(later, "loaded_at", f"{base}/more", 2)
    for p in ["part_001", "part_002"]:
        spark.read.parquet(f"{base}/more/{p}").coalesce(1).write.parquet(f"{base}/src/{p}b")
    got = daily_team_counts.run(spark, f"{base}/src/part_*", f"{base}/out", f"{base}/ckpt", 3)
    kept = snaps.where(F.col("loaded_at") < F.date_add("day", 3).cast("timestamp_ntz"))
    want = kept.groupBy("day", "staff_grouping").agg(
        F.countDistinct("companyid").alias("companies"), F.count(F.lit(1)).alias("row_count"))
    assert _sorted(got) == _sorted(want)


def _alerts(snaps) -> set:
    """Company, last day and team of each absence of three days, from all rows at once."""
    counted = snaps.where(F.col("loaded_at") < F.date_add("day", 3).cast("timestamp_ntz")).collect()
    present = {}
    for row in sorted(counted, key=lambda r: r.loaded_at):
        present[row.companyid, row.day] = row.staff_grouping
    newest = max(day for _, day in present)
    return {(c, day, team) for (c, day), team in present.items() if day + dt.timedelta(5) <= newest
            and not any((c, day + dt.timedelta(i)) in present for i in (1, 2, 3))}


def test_missing_company_alerts_across_a_restart(spark):
    snaps = tables.snapshots(spark, _source("odd"))
    base = _fresh(spark, "missing")
    args = spark, f"{base}/src/part_*", f"{base}/alerts", f"{base}/ckpt"
    half = dt.datetime(2026, 4, 3)
    for name, part in [("part_1", F.col("loaded_at") < half), ("part_2", F.col("loaded_at") >= half)]:
        early = missing_companies.run(*args, shuffle_partitions=4).collect() if name == "part_2" else []
        rows = snaps.where(part)
        _write_parts(rows, "loaded_at", f"{base}/{name}", 5)
        for i in range(1, 6):
            spark.read.parquet(f"{base}/{name}/part_{i:03d}").coalesce(1).write.parquet(f"{base}/src/{name}_{i}")
    got = [tuple(r) for r in missing_companies.run(*args, shuffle_partitions=4).collect()]
    assert early and len(got) == len(set(got)) > len(early) and set(got) == _alerts(snaps)
    assert {tuple(r) for r in early} == _alerts(snaps.where(F.col("loaded_at") < half))


def test_absences_by_hand(spark):
    """A gap of two days is none, one of three gives an alert, and days too near the newest one stay open."""
    def days(company, *numbers, team="t"):
        return [snapshot(companyid=company, day=dt.date(2026, 4, n), loaded_at=dt.datetime(2026, 4, n + 1, 2),
                         staff_grouping=team) for n in numbers]
    late = [snapshot(companyid="A", day=dt.date(2026, 4, 4), loaded_at=dt.datetime(2026, 4, 6), staff_grouping=None)]
    rows = snapshots(spark, days("A", 1, 4, 8) + late + days("B", 7) + days("C", 8, 13))
    got = missing_companies.absences(rows, dt.date(2026, 4, 12)).collect()
    assert {tuple(r) for r in got} == {("A", dt.date(2026, 4, 4), None), ("B", dt.date(2026, 4, 7), "t")}
    assert len(got) == 2
