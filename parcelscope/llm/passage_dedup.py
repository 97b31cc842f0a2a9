"""Removal of passages of words that occur earlier in the corpus, by seed and extend.

Seeds are winnowed anchors of eight words. Where an anchor occurs again, the
match is extended to both sides, window by window, against all occurrences at
once. Windows that repeat join into maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.anchors import (
    GATHERED, MISSING, PACKED, Symbols, bucket_count, by_doc, by_document, candidate_seeds, covered, deal, gathered, received, repeated_anchors, runs,
    settled, texts_by_id,
)
from parcelscope.llm.words import NOT_SPACE, find_words, ragged, shingle_hashes, slices, span_hashes, utf8

WINDOW, GRAM = 20, 8


def _read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
    words = span_hashes(data, starts, ends)
    return words, bounds, shingle_hashes(words, GRAM)


WORDS = Symbols(WINDOW, GRAM, _read_words)


def _later(window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows also start earlier: in a document of smaller id, or before in the same one."""
    order = np.lexsort((start, doc, window))
    new = np.ones(len(order), bool)
    new[1:] = window[order[1:]] != window[order[:-1]]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def _around_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The windows around each repeated anchor."""
    for batch in batches:
        for ids, words, bounds, seeds in candidate_seeds(batch, WORDS):
            if len(seeds.gram):
                place, text = ragged(seeds.first, seeds.count), np.repeat(seeds.text, seeds.count)
                yield {
                    "gram": np.repeat(seeds.gram, seeds.count), "window": shingle_hashes(words, WINDOW)[place],
                    "doc": ids[text], "start": (place - bounds[text]).astype(np.int32),
                }


def _send(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in gathered(_around_seeds(batches), GATHERED):
            gram = part.pop("gram")
            later = _later(part["window"], part["doc"], part["start"])
            if later.any():
                yield settled(runs(part["doc"][later], part["start"][later]))
            yield deal({name: a[~later] for name, a in part.items()}, gram[~later], buckets)

    return run


def _compare(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sent = received(batches)
        if sent:
            later = _later(sent["window"], sent["doc"], sent["start"])
            known.append(runs(sent["doc"][later], sent["start"][later]))
        yield from by_doc(known, buckets)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for a, b in slices(offsets):
            part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            starts, ends, bounds = find_words(part, own, NOT_SPACE)
            gone = covered(bounds, batch.column(2).slice(a, b - a), WINDOW)
            kept = np.concatenate([[0], np.cumsum(~gone)])[bounds]
            starts, sizes = starts[~gone], (ends - starts)[~gone] + 1
            spaced = np.append(part, np.uint8(0x20))[ragged(starts, sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            spaced[ends[1:] - 1] = 0x20
            last = np.zeros(len(spaced), bool)
            last[ends[kept[1:][np.diff(kept) > 0]] - 1] = True  # no space after a text's last word
            size = ends[kept] - np.concatenate([[0], np.cumsum(np.diff(kept) > 0)])
            texts = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(spaced[~last])))
            counts = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(counts), pa.array(counts - np.diff(kept)), texts.cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` per row, without words in any run of 20 that also starts earlier.

    Earlier is in a document of smaller id, or before in the same document; runs
    are judged on the input. ``kept`` has the other words, one space between
    them. A missing text has no words; a missing id counts as the smallest.
    Repeated rows are one document and don't cost each other anything; if rows
    share an id but not a text, what is cut from one is cut at the same place of
    the other.
    """
    texts = texts_by_id(docs)
    buckets = bucket_count(docs)
    near = texts.join(repeated_anchors(texts, WORDS, buckets), "doc_id").select("doc_id", "text", "places")
    repeats = by_document(near.mapInArrow(_send(buckets), PACKED).repartition("bucket").mapInArrow(_compare(buckets), PACKED), "start", "count")
    joined = texts.join(repeats, "doc_id", "left").select("doc_id", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    cut = joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != MISSING, F.col("doc_id")))


def passage_digests(docs: DataFrame) -> DataFrame:
    """What :func:`remove_repeated_passages` removes, and the SHA-256 of what it keeps."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
