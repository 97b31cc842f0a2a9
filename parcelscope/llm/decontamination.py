"""Documents that contain passages of a benchmark, found by winnowing.

Of every six consecutive five-word grams the one with the smallest hash is kept
as a fingerprint, on both sides. Ten words hold exactly six such grams, so any
ten words that a document and an item share have a fingerprint in common. Only
documents with a common fingerprint are then compared, window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.workspace import Workspace, sent_if_small

WINDOW, GRAM = 10, 5
#: What lies between words, in a text without A-Z.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands for a missing id: the smallest of all.
MISSING = -(2**63)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: str = "text") -> Column:
    """The words of a text with A-Z in lower case: runs of letters, digits and characters beyond ASCII."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, BETWEEN), "")


def grams(hashes: str, n: int) -> Column:
    """A hash of every ``n`` consecutive values."""
    each = F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(F.col(hashes), i + k) for k in range(1, n))))
    return F.slice(each, F.lit(1), F.greatest(F.size(hashes) - n + 1, F.lit(0)))


def fingerprints(hashes: str, window: int = WINDOW, n: int = GRAM) -> Column:
    """The smallest of every ``window - n + 1`` consecutive grams in ``hashes``, each once."""
    reach = window - n + 1
    lowest = F.transform(hashes, lambda x, i: F.least(x, *(F.get(F.col(hashes), i + k) for k in range(1, reach))))
    return F.array_distinct(F.slice(lowest, F.lit(1), F.greatest(F.size(hashes) - reach + 1, F.lit(0))))


def _windows(rows: DataFrame, *keep: str) -> DataFrame:
    """Every run of ``n`` words of ``(..., words, n)``, beginning at word ``at``."""
    begins = F.explode(F.expr("sequence(1, size(words) - n + 1)"))
    return rows.where("size(words) >= n").withColumn("at", begins).select(*keep, "n", F.expr("slice(words, at, n)").alias("window"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` per row: words inside a benchmark window, and the items that have such windows.

    A window is ten consecutive words of an item; an item of fewer words is one
    window. A missing or empty text has no words and hits nothing. Rows that
    share a ``doc_id`` share their hits. Items that share an id count once.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)).alias("doc_id"), "text")
    items = work.keep(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words().alias("words")).where("size(words) > 0"))
    hashed = lambda rows: rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))

    items = items.withColumn("n", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted(r.n for r in items.select("n").distinct().collect())
    short = [n for n in lengths if n < WINDOW]
    by_length = F.when(F.col("n") == WINDOW, fingerprints("grams"))
    for n in short:
        by_length = by_length.when(F.col("n") == n, grams("hashes", n))
    prepared = hashed(items).withColumn("grams", grams("hashes", GRAM))
    item_prints = work.keep(prepared.select(F.explode(by_length).alias("print")).distinct())

    marked = work.keep(
        hashed(texts.select("doc_id", words().alias("words"))).withColumn("grams", grams("hashes", GRAM))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(fingerprints("grams"), *(grams("hashes", n) for n in short)).alias("prints"))
    )
    common = marked.select("doc_id", F.explode("prints").alias("print")).join(sent_if_small(item_prints), "print", "left_semi")
    suspects = work.keep(common.select("doc_id").distinct())

    targets = work.keep(_windows(items.select("item_id", "words", "n"), "item_id").distinct())
    near = texts.join(sent_if_small(suspects), "doc_id", "left_semi").select("doc_id", words().alias("words"))
    near = near.withColumn("n", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
    hits = _windows(near, "doc_id", "at").join(sent_if_small(targets, 50_000), ["n", "window"])
    hits = work.keep(hits.select("doc_id", "at", "n", "item_id"))
    covered = hits.select("doc_id", F.explode(F.expr("sequence(at, at + n - 1)")).alias("word")).groupBy("doc_id").agg(F.count_distinct("word").alias("n_hit"))
    found = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    joined = marked.select("doc_id", "n_words").join(covered.join(found, "doc_id"), "doc_id", "left")
    return joined.select(
        F.when(F.col("doc_id") != MISSING, F.col("doc_id")).alias("doc_id"), "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def leak_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`find_leaks` with the items as a number and a SHA-256 of their ids."""
    return find_leaks(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
