"""From raw documents to a training mix, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
passages that an earlier document has are cut out, documents with benchmark
text go, and the sources are mixed by weight. Each stage's result is written
as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filing_triage.llm import decontaminate, mixing, near_dedup, queries, suffix_dedup, toxicity
from filing_triage.llm.stage import stored, table


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = queries.toxicity_model(docs, table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of similar texts: that with the smallest id, or one without.

    Texts are told apart by a hash of id and text, so that two texts under
    one id are two documents. Rows equal in both are one.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_dedup.near_duplicates(keyed.select("_key", "text"), doc_id="_key")
    members = stored(groups.select(F.col("doc_id").alias("_key"), "component_id").distinct(), "near_duplicate_groups")
    ids = keyed.select("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key").alias("_place"))
    first = (members.join(ids, "_key").groupBy("component_id").agg(F.min("_place").alias("_place"))
             .select("_place._key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents less what earlier ones also say; one of which nothing is left goes."""
    found = suffix_dedup.remove_repeats(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return (found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes")))
            .select(*[columns[c].alias(c) for c in docs.columns]))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    found = decontaminate.find_contamination(docs, table(spark, source_dir, "benchmark"))
    return (docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti")
            .select(docs.columns))


def mixed_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_text", without_benchmark_text),
    ("source_mix", mixed_by_source),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
