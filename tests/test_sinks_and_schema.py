"""CSV and JSON sinks round trip awkward text; bad inputs fail before writing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from filing_triage.session import run_folder
from filing_triage.sources import sinks, tables
from filing_triage.sources.tables import SchemaError


def test_csv_keeps_text_byte_for_byte(spark):
    # Invented names with commas, quotes, line breaks, outer spaces and non-Latin letters.
    names = ['Plain Ltd', ' Outer Spaces Pte ', 'Comma, "Quoted" LLP', 'Two\nLines', 'Cr\rLf\r\n',
             'Ψηφιακή Λtd', '', None]
    df = spark.createDataFrame(
        [("ampoc 1", n, i, dt.datetime(2026, 1, 2, 3, 4, 5, 6), dt.date(2026, 5, 31))
         for i, n in enumerate(names)],
        "staff_grouping string, company_name string, n bigint, ts timestamp_ntz, d date")
    path = run_folder(spark, "csv_test")
    sinks.export_group_csv(df, path, lines_per_file=3)
    back = sinks.read_group_csv(spark, path, ["company_name", "n", "ts", "d"]).collect()
    got = sorted((r.company_name, r.n, r.ts, r.d) for r in back)
    want = sorted(("" if n is None else n, str(i), "2026-01-02 03:04:05.000006", "2026-05-31")
                  for i, n in enumerate(names))
    assert got == want
    files = [f for root, _, fs in os.walk(path.replace("file:", "")) for f in fs if f.endswith(".txt")]
    assert files, "one text file per block"
    for root, _, fs in os.walk(path.replace("file:", "")):
        for f in fs:
            if f.endswith(".txt"):
                with open(os.path.join(root, f), encoding="utf-8", newline="") as fh:
                    assert fh.readline() == "company_name,n,ts,d\n"


def test_missing_or_mistyped_column_fails_first(spark, tmp_path):
    good = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bad = tmp_path / "bad"
    snaps = spark.read.parquet(tables.table_path(good, "portfolio_snapshots"))
    snaps.drop("tier").write.parquet(str(bad / "portfolio_snapshots.parquet"))
    with pytest.raises(SchemaError, match="missing column tier"):
        tables.snapshots(spark, str(bad))
    worse = tmp_path / "worse"
    snaps.withColumn("recon_24h", F.col("recon_24h").cast("string")).write.parquet(
        str(worse / "portfolio_snapshots.parquet"))
    with pytest.raises(SchemaError, match="recon_24h is string"):
        tables.snapshots(spark, str(worse))


def test_daily_run_fails_before_writing_when_a_column_is_missing(spark, tmp_path):
    from filing_triage import jobs
    good = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bad = tmp_path / "inputs"
    spark.read.parquet(tables.table_path(good, "portfolio_snapshots")).write.parquet(
        str(bad / "portfolio_snapshots.parquet"))
    spark.read.parquet(tables.table_path(good, "subscriptions")).drop("internalname").write.parquet(
        str(bad / "subscriptions.parquet"))
    out = tmp_path / "out"
    with pytest.raises(SchemaError, match="subscriptions: missing column internalname"):
        jobs.daily_run(spark, str(bad), out_dir=str(out))
    assert not out.exists()


def test_ingest_splits_rows_between_table_and_quarantine(spark):
    import uuid

    from filing_triage import jobs
    from filing_triage.session import shared_folder
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job, table in [(jobs.ingest_subscriptions, "subscriptions"),
                       (jobs.ingest_model_replies, "model_replies")]:
        out = f"{shared_folder(spark)}/tests/ingest/{uuid.uuid4().hex}"
        checked = job(spark, odd, out_dir=out)
        bad = checked.where(F.col("check_result") != "ok").count()
        good = checked.where(F.col("check_result") == "ok").count()
        assert spark.read.parquet(f"{out}/quarantine").count() == bad
        assert spark.read.parquet(f"{out}/{table}").count() == good
        assert bad + good == spark.read.parquet(tables.table_path(odd, table)).count()
    out = f"{shared_folder(spark)}/tests/ingest/{uuid.uuid4().hex}"
    stored = jobs.ingest_snapshots(spark, odd, out_dir=out)
    raw = spark.read.parquet(tables.table_path(odd, "portfolio_snapshots"))
    assert stored.agg(F.sum("copies")).first()[0] == raw.count()
    assert spark.read.parquet(f"{out}/portfolio_snapshots").count() == raw.distinct().count()


def test_wall_clock_times_ignore_the_session_time_zone(spark):
    """Over the night on which New York skips the hour from two to three."""
    from filing_triage.operators import history
    rows = spark.sql("""SELECT DATE'2026-03-08' AS day, TIMESTAMP_NTZ'2026-03-09 02:30:00.5' AS loaded_at
                        UNION ALL SELECT DATE'2026-03-07', TIMESTAMP_NTZ'2026-03-08 02:30:00'""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        delays = {str(r.day): r.max_delay_hours for r in history.late_rows(rows).collect()}
        lines = {r[0] for r in rows.select(sinks.csv_line(rows, ["day", "loaded_at"])).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert delays == {"2026-03-07": 26.5, "2026-03-08": (26.5 * 3600 + 0.5) / 3600}
    assert lines == {"2026-03-07,2026-03-08 02:30:00.000000", "2026-03-08,2026-03-09 02:30:00.500000"}
