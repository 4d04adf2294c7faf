"""Sinks: stored tables, per-team CSV folders and the single JSON document.

Writes go to folders under the shared folder; each writer returns what it
wrote read back, so a returned DataFrame never recomputes the plan that
produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRIORITY_ITEM = StructType([
    StructField("company_name", StringType()),
    StructField("priority", StringType()),
    StructField("priority_reason", StringType()),
])
DOCUMENT = MapType(StringType(), ArrayType(PRIORITY_ITEM))


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by the partition columns for writing, split into advisory-sized tasks.

    The rebalance hint lets adaptive execution split a large partition value
    (a busy day or team) over several tasks and merge small ones, so each
    partition folder gets a few files of sensible size, never one task per
    value.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and read it back.

    By default the target must not exist yet: jobs write into folders of
    their own run and never delete what is already there.
    """
    writer = rebalanced(df, partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_text(c, kind) -> object:
    """One CSV field: dates as yyyy-MM-dd, timestamps with microseconds, NULL empty."""
    if isinstance(kind, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(kind, TimestampNTZType):
        # As text it keeps its wall-clock time; date_format would pass through the session's time zone.
        parts = F.split(c.cast("string"), "[.]")
        return F.concat(parts[0], F.lit("."), F.rpad(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), 6, "0"))
    if isinstance(kind, TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def quote_field(text) -> object:
    """Quote a field holding a comma, double quote, CR or LF; double inner quotes."""
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def csv_line(df: DataFrame, columns: Sequence[str]):
    """The CSV line of each row over ``columns`` (no line ending)."""
    fields = [quote_field(csv_text(F.col(c), df.schema[c].dataType)) for c in columns]
    return F.concat_ws(",", *fields)


def export_group_csv(df: DataFrame, path: str, group: str = "staff_grouping",
                     lines_per_file: int = 100_000) -> None:
    """Write each team's rows as CSV with a header, one folder per team.

    Rows are rendered to CSV lines in the JVM (quoted only when a field
    holds a comma, quote, CR or LF; NULL empty). Each team's lines are
    spread by hash over as many blocks as it needs for about
    ``lines_per_file`` lines each (from a per-team count, one row per
    team), and each block is written as one file starting with the header.
    Text is kept byte for byte, and no file or task holds more than a block.
    """
    columns = [c for c in df.columns if c != group]
    header = ",".join(columns)
    lines = df.select(group, csv_line(df, columns).alias("_line"))
    per_team = lines.groupBy(group).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(lines_per_file))).alias("_blocks"))
    files = (lines.join(per_team, group)
             .withColumn("_block", F.pmod(F.xxhash64("_line"), F.col("_blocks")))
             .groupBy(group, "_block")
             .agg(F.concat_ws("\n", F.lit(header), F.array_join(F.collect_list("_line"), "\n"))
                  .alias("value")))
    (files.select(group, "value")
     .write.mode("errorifexists").partitionBy(group).option("maxRecordsPerFile", 1)
     .text(path))


def read_group_csv(spark: SparkSession, path: str, columns: Sequence[str],
                   group: str = "staff_grouping") -> DataFrame:
    """Read per-team CSV folders back, every column as its exact field text.

    Lines are split with a quote-aware parser and quotes removed; the team
    comes from the folder name.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", True).option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", None).option("emptyValue", "").option("encoding", "UTF-8")
          .schema(schema).csv(path + f"/{group}=*"))
    team = F.regexp_extract(F.col("_metadata.file_path"), f"{group}=([^/]*)/", 1)
    # Partition folder names escape special characters as %XX.
    team = F.url_decode(F.replace(team, F.lit("+"), F.lit("%2B")))
    return df.select(team.alias(group),
                     *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def export_result_json(nested: DataFrame, path: str, group: str = "staff_grouping") -> None:
    """Write one JSON object mapping each team to its ordered priority list.

    ``nested`` has one row per team with a bounded list (k items), so the
    document is gathered into a single row without holding any team's
    worklist.
    """
    doc = nested.agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct(F.col(group), F.col("priority_list"))))).alias("value"))
    doc.coalesce(1).write.mode("errorifexists").text(path)


def export_daily_json(lists: DataFrame, path: str, day: str, group: str = "staff_grouping") -> None:
    """Write one JSON object per day, mapping each team to its priority list.

    ``lists`` has one row per day and team; each day's object is the only line in its folder.
    """
    docs = lists.groupBy(day).agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct(F.col(group), F.col("priority_list"))))), {"ignoreNullFields": "false"}).alias("value"))
    docs.write.mode("errorifexists").partitionBy(day).text(path)


def read_result_json(spark: SparkSession, path: str, group: str = "staff_grouping") -> DataFrame:
    """The JSON document read back: one row per list item, or one NULL row per empty team."""
    doc = spark.read.text(path).select(F.from_json("value", DOCUMENT).alias("doc"))
    teams = doc.select(F.explode("doc").alias(group, "items"))
    return teams.select(group, F.explode_outer("items").alias("item")).select(
        group,
        F.col("item.priority").alias("priority"),
        F.col("item.company_name").alias("company_name"),
        F.col("item.priority_reason").alias("priority_reason"),
    )
