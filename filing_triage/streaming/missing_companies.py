"""Alerts from the snapshot stream when a company stops appearing.

A day is settled once the snapshots are far enough ahead that no row for
the days after it can still count; each company that appeared on it and is
missing on all of the next days then gives an alert. A micro-batch stores
its counted rows, then settles the days that its newest day closes, reading
back only the batches that reach beyond the days settled before. All of it
is written under the batch id, so a replayed batch overwrites itself and a
restarted stream neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filing_triage.sources import schemas
from filing_triage.streaming import drain, read_exports, stream_partitions
from filing_triage.streaming.daily_team_counts import too_late

#: Days a company must be missing for, and days by which the newest snapshot must be
#: ahead of its last one before the days between are closed.
MISSING_DAYS, CLOSED_AFTER = 3, 5
ALERTS = "companyid string, last_day date, staff_grouping string"


def absences(rows: DataFrame, newest: object) -> DataFrame:
    """Each company's days, settled when ``newest`` is the newest one, that none of the next days follow."""
    days = rows.groupBy("companyid", "day").agg(F.max_by("staff_grouping", "loaded_at").alias("staff_grouping"))
    following = F.lead("day").over(Window.partitionBy("companyid").orderBy("day"))
    return (days.withColumn("_next", following)
            .where((F.col("day") <= F.date_sub(F.lit(newest), CLOSED_AFTER))
                   & (F.col("_next").isNull() | (F.date_diff("_next", "day") > MISSING_DAYS)))
            .select("companyid", F.col("day").alias("last_day"), "staff_grouping"))


def start(spark: SparkSession, source: str, table: str, checkpoint: str, lateness_days: int = 3,
          files_per_batch: int = 1, available_now: bool = True, shuffle_partitions: int | None = None):
    rows = (read_exports(spark, source, schemas.SNAPSHOTS, files_per_batch).where(~too_late(lateness_days))
            .select("companyid", "day", "staff_grouping", "loaded_at"))

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counted = f"{table}/counted/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(counted)
        (session.read.parquet(counted).agg(F.max("day").alias("newest"))
         .write.mode("overwrite").parquet(f"{table}/newest/batch_id={batch_id}"))
        # One row per batch.
        newest = {r["batch_id"]: r["newest"] for r in session.read.parquet(f"{table}/newest").collect()
                  if r["newest"] is not None and r["batch_id"] <= batch_id}
        before = max((day for b, day in newest.items() if b < batch_id), default=None)
        settled = F.lit(True) if before is None else F.col("day") > F.date_sub(F.lit(before), CLOSED_AFTER)
        reaching = [b for b, day in newest.items() if before is None or (before - day).days < CLOSED_AFTER]
        recent = session.read.parquet(*[f"{table}/counted/batch_id={b}" for b in reaching or [batch_id]])
        (absences(recent.where(settled), max(newest.values(), default=None))
         .write.mode("overwrite").parquet(f"{table}/alerts/batch_id={batch_id}"))

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_partitions(spark, shuffle_partitions):
        return writer.start()


def alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(f"{table}/alerts/batch_id=*")


def run(spark: SparkSession, source: str, table: str, checkpoint: str, lateness_days: int = 3,
        files_per_batch: int = 1, shuffle_partitions: int | None = None) -> DataFrame:
    drain(start(spark, source, table, checkpoint, lateness_days, files_per_batch,
                shuffle_partitions=shuffle_partitions))
    return alerts(spark, table)
