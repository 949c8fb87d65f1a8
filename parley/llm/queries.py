"""Each operator over its whole table: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parley.llm import (
    decontaminate,
    lexical_search,
    mixing,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_text,
    token_rollup,
    url_filter,
    vector_duplicates,
)
from parley.session import new_scratch_dir

#: Which hosts and paths may be used; the longest entry that fits a URL decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the counts that the quality rules use, and their verdict."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources to rotating weights takes of every document."""
    return mixing.source_mix(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels."""
    return quality_classifier.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 400 bytes that repeat anywhere are removed."""
    return repeated_text.repeats_report(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the rule that fits its URL and whether it may be used."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    listed = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.filter_urls(pages, listed).drop("url")


def token_totals(batches: dict[str, DataFrame], vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after committing named batches of changes to a new rollup."""
    spark = next(iter(batches.values())).sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rollup = new_scratch_dir(spark, "token-rollup")
    for name, changes in batches.items():
        token_rollup.commit_changes(token_rollup.counted(changes, vocabulary), rollup, name)
    return token_rollup.token_totals(spark, rollup)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with the words of each benchmark item."""
    return lexical_search.search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near duplicates of the same label counted, and the first vector of its component."""
    return vector_duplicates.near_vectors(_table(spark, folder, "embeddings"))
