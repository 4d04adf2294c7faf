"""A current profile table with one row per company, upserted from snapshot rows.

The table is stored as numbered versions, each in a folder of its own; a
merge reads the latest finished version, combines it with the new rows in
one aggregation per company and writes the next version, so readers never
see a half-written table and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_triage.session import versions


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of the newest finished version, or None for a new table."""
    finished = versions(spark, table)
    return spark.read.parquet(f"{table}/version={finished[-1]}") if finished else None


def merge(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Per company, the row with the latest day and, within it, the latest load.

    A row older by day never replaces a newer one, however late it
    loads; ``first_seen_day`` is the earliest day seen.
    """
    incoming = rows.withColumn("first_seen_day", F.col("day"))
    combined = incoming if current is None else current.unionByName(incoming)
    others = [c for c in combined.columns if c not in ("companyid", "first_seen_day")]
    merged = combined.groupBy("companyid").agg(
        F.max_by(F.struct(*others), F.struct("day", "loaded_at")).alias("_row"),
        F.min("first_seen_day").alias("first_seen_day"))
    return merged.select("companyid", "_row.*", "first_seen_day")


def upsert(rows: DataFrame, table: str) -> DataFrame:
    """Merge ``rows`` into the profile table at ``table``; returns the new version."""
    spark = rows.sparkSession
    number = max(versions(spark, table, finished=False), default=0) + 1
    merge(latest_version(spark, table), rows).write.parquet(f"{table}/version={number}")
    return latest_version(spark, table)
