"""Latest reconciliation day per registration number, kept current from the snapshot stream.

A streaming aggregation keeps one ``max`` per ``uen`` in the state store.
In complete mode each micro-batch emits the whole current table (one row
per ``uen``, a size bounded by the registration numbers, not by the rows
read), which is written as the next numbered version: batch ``n`` writes
version ``n + 1``. A replayed batch rewrites the same version from the
same state, so restarts neither lose nor double count, and readers always
see a complete table (the newest finished version). A late row for an old day
still counts, since the state is a maximum over all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_triage.session import versions
from filing_triage.sources import schemas
from filing_triage.streaming import drain, read_exports, stream_partitions


def _rows(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table}/version={version}")


def start(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1,
          available_now: bool = True,
          shuffle_partitions: int | None = None):
    stream = read_exports(spark, source, schemas.SNAPSHOTS, files_per_batch)
    latest = stream.groupBy("uen").agg(
        F.max(F.when(F.col("recon_24h") > 0, F.col("day"))).alias("recon_xero"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.select("uen", "recon_xero").write.mode("overwrite").parquet(
            f"{table}/version={batch_id + 1}")

    writer = (latest.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_partitions(spark, shuffle_partitions):
        return writer.start()


def current(spark: SparkSession, table: str) -> DataFrame:
    """The stored table's newest version: one row per ``uen``, NULL included."""
    finished = versions(spark, table)
    if not finished:
        return spark.createDataFrame([], "uen string, recon_xero date")
    return _rows(spark, table, finished[-1]).select("uen", "recon_xero")


def run(spark: SparkSession, source: str, table: str, checkpoint: str,
        files_per_batch: int = 1, shuffle_partitions: int | None = None) -> DataFrame:
    """Process every file available now, then return the current rows."""
    drain(start(spark, source, table, checkpoint, files_per_batch,
                shuffle_partitions=shuffle_partitions))
    return current(spark, table)
