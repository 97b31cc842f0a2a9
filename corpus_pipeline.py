"""From raw documents to token ids: quality rules, deduplication, decontamination and encoding.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns their tokens. :func:`run` writes every
stage's result, so a later failure costs that stage alone.

Documents may share a ``doc_id`` or have none. So the first stage adds a
``_number`` to each, in the order of ``doc_id``, by which later stages know it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import bpe, decontamination, line_dedup, near_dedup, quality_rules
from parcelscope.llm.workspace import Workspace, sent_if_small


NUMBER = "_number"


def _by_number(docs: DataFrame) -> DataFrame:
    """``docs`` with their numbers as ``doc_id``."""
    return docs.withColumn("doc_id", F.col(NUMBER))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose number is a ``doc_id`` of ``rejected``."""
    work = Workspace(docs.sparkSession, "rejected")
    return docs.join(sent_if_small(work.keep(rejected.select(F.col("doc_id").alias(NUMBER)))), NUMBER, "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept, numbered."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    numbered = docs.orderBy(F.col("doc_id").cast("long"), F.xxhash64("text")).withColumn(NUMBER, F.monotonically_increasing_id())
    return quality_rules.keep_good(Workspace(spark, "numbered").keep(numbered), labels, NUMBER)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that resemble an earlier line. Those that lose all their text go."""
    left = line_dedup.remove_repeated_lines(_by_number(docs.withColumn("_id", F.col("doc_id"))))
    left = left.withColumn("doc_id", F.col("_id")).select(*docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(_by_number(docs)).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontamination.find_leaks(_by_number(docs), benchmark).where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded_sha256)``: token ids, and a digest of the text that they decode to."""
    vocabulary = bpe.load(spark, bpe.ranks_path())
    tokens = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("data", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, folder))
    return docs
