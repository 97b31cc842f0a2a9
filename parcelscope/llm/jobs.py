"""Each corpus operator over a folder of Parquet tables, with the parameters used in production.

The folder holds ``documents.parquet`` and, where a job needs them,
``labels.parquet`` and ``benchmark.parquet``. Every job reads whole tables and
whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.llm import (
    bpe, collocations, decontamination, line_dedup, near_dedup, packing, passage_dedup, quality_rules, secret_scan, sharding, suffix_dedup, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, so that shards can be read and shuffled evenly in training."""
    return sharding.assign_shards(_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, so that they can be masked before training."""
    return secret_scan.secret_digests(_table(spark, folder, "documents"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return suffix_dedup.byte_digests(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one document that stands for it."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that resemble an earlier line, such as navigation and legal notes."""
    return line_dedup.count_repeated_lines(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    return passage_dedup.passage_digests(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that stand in a benchmark, which would spoil an evaluation."""
    return decontamination.leak_digests(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document and digests that prove an exact round trip."""
    return bpe.token_digests(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind the verdict."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of a document in training sequences of equal length."""
    return packing.piece_digests(_table(spark, folder, "documents"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best, such as names, terms and boilerplate."""
    return collocations.collocations(_table(spark, folder, "documents"))
