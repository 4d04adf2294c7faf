"""Loading the raw exports into stored tables.

Every loader checks the declared schema against the file footers before
anything is read or written, counts exact repeats with one aggregation
(partial aggregation collapses repeats before the shuffle), quarantines
rows it cannot store, and writes the stored table. Each returns the
stored rows with their checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filing_triage.operators import replies as R
from filing_triage.sources import sinks, tables


def with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal) with ``copies``, the rows it stands for."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def ingest_snapshots(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Snapshot export to a day-partitioned table of distinct rows.

    Rows without ``day`` or ``companyid`` go to a quarantine with a reason.
    Returns one row per stored (companyid, day, loaded_at) with its copies
    and the number of distinct versions of its company-day.
    """
    snaps = tables.snapshots(spark, source_dir)
    reason = (F.when(F.col("day").isNull(), "missing day")
              .when(F.col("companyid").isNull(), "missing companyid"))
    flagged = snaps.withColumn("_reason", reason)
    (flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    distinct = with_copies(flagged.where(F.col("_reason").isNull()).drop("_reason"))
    stored = sinks.write_table(distinct, f"{out_dir}/portfolio_snapshots", partition_by=("day",))
    versions = Window.partitionBy("companyid", "day")
    return stored.select("companyid", "day", "loaded_at", "copies",
                         F.count(F.lit(1)).over(versions).alias("versions"))


def ingest_client_attributes(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Client attributes to a table of distinct rows, with conflicts flagged.

    A row conflicts when another distinct row has the same companyid and
    entitycode (NULL equal to NULL).
    """
    distinct = with_copies(tables.clients(spark, source_dir))
    stored = sinks.write_table(distinct, f"{out_dir}/client_attributes")
    per_key = Window.partitionBy("companyid", "entitycode")
    return stored.withColumn("conflict", F.count(F.lit(1)).over(per_key) > 1)


def ingest_subscriptions(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Subscriptions labelled by whether their company is missing or unknown.

    Known companies are the distinct ``companyid`` values of the whole
    snapshot history; ok rows are stored, the rest quarantined.
    """
    subs = tables.subscriptions(spark, source_dir)
    known = (tables.read_table(spark, source_dir, "portfolio_snapshots", ["companyid"])
             .select(F.col("companyid").alias("_known")).distinct())
    rows = subs.join(known, subs["company"] == known["_known"], "left")
    check = (F.when(F.col("company").isNull(), "null_company")
             .when(F.col("_known").isNull(), "unknown_company").otherwise("ok"))
    labelled = rows.select(*subs.columns, check.alias("check_result"))
    stored = sinks.write_table(labelled, f"{out_dir}/checked")
    stored.where(F.col("check_result") != "ok").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    stored.where(F.col("check_result") == "ok").drop("check_result").write.mode("errorifexists").parquet(
        f"{out_dir}/subscriptions")
    return stored.select("subscription_id", "company", "check_result")


def ingest_model_replies(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Model replies checked against the known templates, with retries linked."""
    checked = R.check_replies(tables.replies(spark, source_dir), tables.templates(spark, source_dir))
    stored = sinks.write_table(checked, f"{out_dir}/checked")
    stored.where(F.col("check_result") != "ok").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    stored.where(F.col("check_result") == "ok").write.mode("errorifexists").parquet(f"{out_dir}/model_replies")
    return stored.select("reply_id", "check_result", "retry_of")
