"""Table readers.

Each reader takes the folder that holds the tables (one Parquet file or
folder per table, such as ``portfolio_snapshots.parquet``), checks the
columns it needs against the declared schema and projects them in the
declared order. The check reads only Parquet footers, so it fails the job
before any data is scanned or written; the projection lets Catalyst prune
every column a query does not use down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filing_triage.session import path_exists
from filing_triage.sources import schemas


class SchemaError(ValueError):
    """An input lacks a required column or carries it with the wrong type."""


def check_schema(df: DataFrame, declared: StructType, name: str,
                 required: Iterable[str] | None = None) -> DataFrame:
    """Fail unless ``df`` has every required column of ``declared`` with its type.

    Names are compared without case, as Spark resolves them. Returns the
    declared columns, in declared order.
    """
    have = {f.name.lower(): f for f in df.schema.fields}
    need = list(required) if required is not None else declared.fieldNames()
    problems = []
    for field in declared.fields:
        if field.name not in need:
            continue
        found = have.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields if f.name in need])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read one input table with its declared schema checked.

    The table is ``<name>.parquet`` (a file or folder) under
    ``source_dir``, or else a folder ``<name>`` such as the day-partitioned
    snapshot store the ingest job writes; there, a filter on ``day``
    prunes whole partitions.
    """
    declared = schemas.TABLES[name]
    path = table_path(source_dir, name)
    if not path_exists(spark, path) and path_exists(spark, f"{source_dir.rstrip('/')}/{name}"):
        path = f"{source_dir.rstrip('/')}/{name}"
    df = spark.read.parquet(path)
    return check_schema(df, declared, name, required)


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "portfolio_snapshots")


def clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "client_attributes")


def subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "subscriptions")


def templates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "prompt_templates")


def replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "model_replies")


def calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "model_calls")
