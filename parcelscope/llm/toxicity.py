"""Toxicity scores from a linear model on character n-grams, scaled by naive Bayes log-count ratios.

The ratio compares how many toxic and how many other labelled texts hold an
n-gram. N-grams whose ratio stands out from chance become the features, each
worth its ratio where it occurs, and a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.words import mix, slices, utf8
from parcelscope.llm.workspace import Workspace

#: Lengths of the n-grams, in characters.
SIZES = (4, 5)
#: N-grams are told apart by so many bits of their hash.
HASH_BITS = 22
#: Most features, and the least number of standard errors of a feature's ratio.
FEATURES, LEAST_EVIDENCE = 4096, 4.0
#: Most labelled documents that a model is fitted on, drawn evenly by the hash of their id.
SAMPLE = 20_000
#: Score from which a document is called toxic.
CUTOFF = 0.7


@dataclass
class Model:
    """Weight of each feature, by its hash, and the score of a text without any, in log odds."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For one slice of texts after another: its range, the hash of the n-gram at each position, and the text it is in."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        points = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
        points += np.uint64(32) * ((points >= 65) & (points <= 90)).astype(np.uint64)
        points[(points >= 9) & (points <= 13)] = 32
        chars = np.concatenate([[0], np.cumsum(part & 0xC0 != 0x80)])[offsets[first : last + 1] - offsets[first]]
        text = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(chars))
        found = []
        for n in SIZES:
            size = max(0, len(points) - n + 1)
            total = np.full(size, n, np.uint64)
            for i in range(n):
                total *= np.uint64(0x9E3779B97F4A7C15)
                total += points[i : i + size]
            inside = text[:size] == text[n - 1 : n - 1 + size]
            found.append(((mix(total) >> np.uint64(64 - HASH_BITS)).astype(np.int32)[inside], text[:size][inside]))
        yield first, last, *(np.concatenate(x) for x in zip(*found))


def _distinct(gram: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram of a text once."""
    pairs = np.unique(text.astype(np.int64) << HASH_BITS | gram)
    return (pairs & ((1 << HASH_BITS) - 1)).astype(np.int32), pairs >> HASH_BITS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for first, last, gram, text in grams(batch.column(0)):
            gram, text = _distinct(gram, text)
            toxic = labels[first:last][text] == 1
            counts[0] += np.bincount(gram[~toxic], minlength=counts.shape[1]).astype(np.int32)
            counts[1] += np.bincount(gram[toxic], minlength=counts.shape[1]).astype(np.int32)
    seen = np.flatnonzero(counts.any(0))
    for at in range(0, len(seen), 100_000):
        part = seen[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[1, part]), pa.array(counts[0, part])], ["gram", "toxic", "other"])


def fit(labelled: DataFrame) -> Model:
    """Learn from ``(text, label)`` with label 1 for toxic texts.

    With one class only, or nothing that tells the classes apart, every text scores the share of toxic ones.
    """
    work = Workspace(labelled.sparkSession, "toxicity")
    rows = work.keep(labelled.where("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")))
    toxic, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    other = total - toxic
    prior = float(np.log((toxic + 1) / (other + 1)))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    counts = rows.mapInArrow(_count, "gram int, toxic int, other int").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    evidence = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    chosen = counts.withColumn("ratio", ratio).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    features = chosen.orderBy(F.desc("evidence"), "gram").select("gram", "ratio").limit(FEATURES).collect()
    names = np.array([r.gram for r in features], np.int32)
    ratios = np.array([r.ratio for r in features])
    if not toxic or not other or not len(names):
        return Model(names[:0], ratios[:0], prior)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(1 << HASH_BITS, -1, np.int32)
        column[names] = np.arange(len(names))
        for batch in batches:
            for first, last, gram, text in grams(batch.column(0)):
                hit = column[gram] >= 0
                gram, text = _distinct(gram[hit], text[hit])
                order = np.lexsort((column[gram], text))
                bounds = np.searchsorted(text[order], np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first), pa.ListArray.from_arrays(pa.array(bounds), pa.array(column[gram][order]))], ["label", "columns"])

    vector = F.udf(lambda columns: Vectors.sparse(len(names), columns, ratios[columns]), VectorUDT())
    table = work.keep(rows.mapInArrow(present, "label int, columns array<int>")).select(F.col("label").cast("double").alias("label"), vector("columns").alias("features"))
    fitted = LogisticRegression(maxIter=60, regParam=0.001, elasticNetParam=0.0, standardization=False).fit(table)
    return Model(names, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` per row, from 0 to 1, over the whole text. A missing text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[model.grams] = model.weights
        for batch in batches:
            for first, last, gram, text in grams(batch.column(0)):
                hit = np.flatnonzero(weights[gram])
                gram, text = _distinct(gram[hit], text[hit])
                total = model.intercept + np.bincount(text, weights[gram], last - first)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["doc_id", "score"])

    return docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, told by id, from which no label is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Fit on at most ``sample`` labelled documents outside the held-out third and score every document."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
    return score(docs, fit(labelled)).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
