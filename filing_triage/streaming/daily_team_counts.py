"""Per-day, per-team company counts from the snapshot stream, with a fixed lateness.

A row is too late when it loads at or after midnight starting its day
plus ``lateness_days``; such rows go to a side output and never count.
Each micro-batch pre-aggregates its counted rows per (day, team,
company) before writing them under its batch id, so the stored rows
shrink with repeats and a replayed batch overwrites itself. Counts are
the aggregation of the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_triage.sources import schemas
from filing_triage.streaming import drain, read_exports, stream_partitions


def too_late(lateness_days: int = 3):
    return F.col("loaded_at") >= F.date_add(F.col("day"), lateness_days).cast("timestamp_ntz")


def start(spark: SparkSession, source: str, out_dir: str, checkpoint: str, lateness_days: int = 3,
          files_per_batch: int = 1, available_now: bool = True,
          shuffle_partitions: int | None = None):
    stream = read_exports(spark, source, schemas.SNAPSHOTS, files_per_batch).withColumn(
        "_late", too_late(lateness_days))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("_late")).drop("_late")
         .write.mode("overwrite").parquet(f"{out_dir}/too_late/batch_id={batch_id}"))
        (batch.where(~F.col("_late")).groupBy("day", "staff_grouping", "companyid")
         .agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{out_dir}/counted/batch_id={batch_id}"))
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_partitions(spark, shuffle_partitions):
        return writer.start()


def counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Companies and counted rows per (day, team), NULL team included."""
    counted = spark.read.parquet(f"{out_dir}/counted")
    return counted.groupBy("day", "staff_grouping").agg(
        F.countDistinct("companyid").alias("companies"),
        F.sum("rows").cast("bigint").alias("row_count"))


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/too_late")


def run(spark: SparkSession, source: str, out_dir: str, checkpoint: str, lateness_days: int = 3,
        files_per_batch: int = 1, shuffle_partitions: int | None = None) -> DataFrame:
    drain(start(spark, source, out_dir, checkpoint, lateness_days, files_per_batch,
                shuffle_partitions=shuffle_partitions))
    return counts(spark, out_dir)
