"""Model replies parsed as they arrive, appended to a table exactly once.

The parse is the batch parser applied to the stream (it is stateless),
and the file sink's commit log makes each reply's items appear once even
when a micro-batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filing_triage.operators import replies
from filing_triage.sources import schemas
from filing_triage.streaming import drain, read_exports, stream_partitions


def start(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1,
          available_now: bool = True,
          shuffle_partitions: int | None = None):
    parsed = replies.parse_model_replies(read_exports(spark, source, schemas.REPLIES, files_per_batch))
    writer = (parsed.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_partitions(spark, shuffle_partitions):
        return writer.start()


def run(spark: SparkSession, source: str, table: str, checkpoint: str,
        files_per_batch: int = 1, shuffle_partitions: int | None = None) -> DataFrame:
    drain(start(spark, source, table, checkpoint, files_per_batch,
                shuffle_partitions=shuffle_partitions))
    return spark.read.parquet(table).select(*replies.PARSED_COLUMNS)
