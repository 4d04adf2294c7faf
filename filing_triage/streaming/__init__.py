"""Structured Streaming jobs over export files as they land.

Each job reads a folder of Parquet export files with the declared schema
(oldest file first, a bounded number per micro-batch), keeps its progress
in a checkpoint folder and writes each micro-batch so that replaying it
after a restart overwrites the same output: nothing is lost or counted
twice.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None):
    """Start a stream with its own shuffle partition count.

    A streaming query copies the session's settings when it starts, and a
    stateful query keeps its partition count for life (it is stored in the
    checkpoint), so the count is set only around the start and restored
    afterwards.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_exports(spark: SparkSession, source: str, schema: StructType,
                 files_per_batch: int = 1) -> DataFrame:
    """A stream of the export files under ``source``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(source))


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
