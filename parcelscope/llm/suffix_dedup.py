"""Removal of byte strings that an earlier document already holds.

Passages around a shared anchor form a collection, aligned at the anchor. Its
sorted order is built column by column from the right: each round puts one more
byte in front of every passage, which reorders the collection by that byte alone
(the step of a Burrows-Wheeler transform) and updates the common prefix of each
passage with its neighbour. Once the prefixes reach the window's length, equal
windows stand side by side. The collections come as sequential shuffle files,
and a task holds only the bytes around the repeated anchors of its buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.anchors import (
    GATHERED, MISSING, PACKED, Symbols, bucket_count, by_doc, by_document, candidate_seeds, covered, deal, gathered, groups, received, repeated_anchors,
    runs, settled, texts_by_id,
)
from parcelscope.llm.words import slices, span_hashes, utf8

WINDOW, GRAM = 50, 20


def _read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.arange(max(0, len(data) - GRAM + 1))
    return data, offsets, span_hashes(data, at, at + GRAM)


BYTES = Symbols(WINDOW, GRAM, _read_bytes)


def equal_windows(columns: np.ndarray, group: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column where windows begin: the passages in sorted order, and whether each starts another window than the one before.

    ``columns``: the aligned passages, a row for each column of bytes. Passages of different groups stay apart.
    """
    order = np.argsort(group, kind="stable")
    group = np.unique(group[order], return_inverse=True)[1] << 8
    common = np.zeros(len(order) + 1, np.int32)
    for column in range(len(columns) - 1, -1, -1):
        key = group | columns[column][order]
        move = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[move[1:]] == key[move[:-1]]) + 1
        between = np.stack([move[same - 1] + 1, move[same] + 1], 1).ravel()
        longer = np.zeros(len(order) + 1, np.int32)
        if len(same):
            longer[same] = 1 + np.minimum.reduceat(common, between)[::2]
        order, common = order[move], longer
        if column + window <= len(columns):
            yield column, order, common[:-1] < window


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The bytes around each repeated anchor, aligned at the anchor."""
    width = BYTES.reach + WINDOW - 1
    for batch in batches:
        for ids, data, bounds, seeds in candidate_seeds(batch, BYTES):
            if len(seeds.gram):
                start, end = seeds.anchor - BYTES.reach + 1, seeds.first + seeds.count + WINDOW - 1
                place = start[:, None] + np.arange(width)
                inside = (place >= seeds.first[:, None]) & (place < end[:, None])
                yield {
                    "gram": seeds.gram, "doc": ids[seeds.text], "start": (seeds.first - bounds[seeds.text]).astype(np.int32),
                    "lead": (seeds.first - start).astype(np.uint8), "count": seeds.count.astype(np.int32), "whole": span_hashes(data, seeds.first, end),
                    "passage": np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint8),
                }


def _send(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in gathered(_passages(batches), GATHERED):
            order, begins = groups(part.pop("whole"))
            doc = part["doc"]
            earliest = np.repeat(np.minimum.reduceat(doc[order], begins), np.diff(np.append(begins, len(order))))
            later = np.zeros(len(order), bool)
            later[order] = doc[order] > earliest
            if later.any():
                yield settled({name: part[name][later] for name in ("doc", "start", "count")})
            yield deal({name: a[~later] for name, a in part.items()}, part["gram"][~later], buckets)

    return run


def _compare(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sent = received(batches)
        if sent:
            doc, lead, count = sent["doc"], sent["lead"].astype(np.int32), sent["count"]
            found = []
            for column, order, new in equal_windows(np.ascontiguousarray(sent.pop("passage").T), sent["gram"], WINDOW):
                real = (lead[order] <= column) & (column < lead[order] + count[order])
                begins = np.flatnonzero(new)
                docs = np.where(real, doc[order], np.iinfo(np.int64).max)
                earliest = np.repeat(np.minimum.reduceat(docs, begins), np.diff(np.append(begins, len(order))))
                later = order[real & (docs > earliest)]
                found.append((doc[later], sent["start"][later] + column - lead[later]))
            known.append(runs(*(np.concatenate(x) for x in zip(*found))))
        yield from by_doc(known, buckets)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for a, b in slices(offsets):
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            gone = covered(bounds, batch.column(2).slice(a, b - a), WINDOW)
            kept = np.concatenate([[0], np.cumsum(~gone)])[bounds]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = bounds[:-1][np.diff(bounds) > 0]
            begins[edges] = gone[edges]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(part[~gone]))])
            spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(kept)), pa.array(spans), texts.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row, without bytes in any 50-byte string that starts in a document of smaller id.

    Strings are judged on the input. ``kept`` is binary, since a cut may part a
    character. A missing text is an empty one; a missing id counts as the
    smallest. Rows that share an id never cost each other anything; if their
    texts differ, what is cut from one is cut at the same place of the other.
    """
    texts = texts_by_id(docs)
    buckets = bucket_count(docs)
    near = texts.join(repeated_anchors(texts, BYTES, buckets), "doc_id").select("doc_id", "text", "places")
    repeats = by_document(near.mapInArrow(_send(buckets), PACKED).repartition("bucket").mapInArrow(_compare(buckets), PACKED), "start", "count")
    joined = texts.join(repeats, "doc_id", "left").select("doc_id", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    cut = joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != MISSING, F.col("doc_id")))


def byte_digests(docs: DataFrame) -> DataFrame:
    """What :func:`remove_repeated_bytes` removes, and the SHA-256 of what it keeps."""
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
