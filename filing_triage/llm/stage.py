"""Reading tables and keeping what several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filing_triage.session import run_folder, ship_package


#: Bytes of a batch that goes to a Python worker; texts are long, and both sides hold it.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the folder; readies the executors for the package's Python steps."""
    ship_package(spark)
    if int(spark.conf.get(_BATCH_SETTING).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the cluster's shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor costs no more than the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def groups(spark: SparkSession, per_partition: int = 1) -> int:
    """How many groups to deal packed rows to: follows the shuffle partitions."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
