"""One function per job on training text, taking ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from filing_triage.llm import (
    collocations,
    decontaminate,
    fertility,
    graph_dedup,
    language,
    licences,
    mixing,
    near_dedup,
    simhash_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
)
from filing_triage.llm.stage import table


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the group of near-duplicates it belongs to and whether it stays."""
    return near_dedup.near_duplicates(table(spark, source_dir, "documents"))


def documents_by_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its fingerprint and the group of documents with almost the same one."""
    return simhash_dedup.near_duplicates(table(spark, source_dir, "documents"))


def language_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language, the phrases that stand together more often than their parts suggest."""
    return collocations.find_collocations(table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its words are benchmark text and from how many items."""
    return decontaminate.find_contamination(table(spark, source_dir, "documents"),
                                            table(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its words a weighted mix of the sources takes."""
    return mixing.mix_sizes(table(spark, source_dir, "documents")).drop("times")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page, the address rule that holds for it and whether it may be used."""
    return url_filter.judge_urls(table(spark, source_dir, "pages"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many bytes repeat an earlier document's and a digest of the rest."""
    return suffix_dedup.kept_digests(table(spark, source_dir, "documents"))


def repeated_word_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier text and a digest of the rest."""
    return graph_dedup.kept_digests(table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its language as learned from the labelled four fifths."""
    docs = table(spark, source_dir, "documents")
    known = language.learn_languages(docs.where(~language.held_out()), "doc_id", "text", "lang")
    return (language.identify_languages(docs, known)
            .select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document, length and repetition counts, tokenizer measures and whether it stays."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return fertility.judge_quality(table(spark, source_dir, "documents"), ranks_path)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Toxicity:
    """Learn from the labelled documents that are not held out."""
    labelled = toxicity.labelled_texts(docs.where(~language.held_out()), labels)
    return toxicity.learn_toxicity(labelled, "doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic."""
    docs = table(spark, source_dir, "documents")
    model = toxicity_model(docs, table(spark, source_dir, "labels"))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc.doc_id", language.held_out("doc.doc_id").alias("held_out"), "score", "predicted"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the licence families that its paragraphs state."""
    docs = table(spark, source_dir, "documents")
    return licences.find_licences(docs, licences.learn_licences(docs))
