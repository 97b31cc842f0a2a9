"""Repeated passages across a corpus, found through winnowed anchors.

A window is a fixed number of consecutive symbols of one text: bytes or words.
Of the short grams in a window the one with the smallest hash is its anchor, so
equal windows have equal anchors at the same place. Consecutive windows mostly
share their anchor; such a run is a seed. Only seeds whose anchor occurs more
than once in the corpus can repeat, and only their surroundings are compared.

What travels between tasks is packed: arrays of many seeds in one row, dealt to
buckets by anchor. Whatever repeats within one batch of texts is settled there,
so a passage that a third of all documents share is sent once for each batch.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.words import mix, ragged, slices, utf8

PACKED = "bucket int, settled boolean, packed binary"
#: Bytes of text whose anchors are compared before anything is sent.
BATCH_BYTES = 16 << 20
#: Candidates that are compared before anything is sent.
GATHERED = 200_000
#: Stands for a missing id: the smallest of all.
MISSING = -(2**63)


@dataclass(frozen=True)
class Symbols:
    """What a text is made of.

    ``read`` takes the bytes of several texts and where each begins, and returns
    the symbols, where each text's symbols begin, and the hash of the gram at each symbol.
    """

    window: int
    gram: int
    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

    @property
    def reach(self) -> int:
        """Windows that may share an anchor."""
        return self.window - self.gram + 1


@dataclass
class Seeds:
    """Runs of windows with one anchor: its hash and place, the first window, the number of windows, and the text."""

    gram: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray
    text: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Seeds:
        return Seeds(self.gram[which], self.anchor[which], self.first[which], self.count[which], self.text[which])


def find_seeds(grams: np.ndarray, bounds: np.ndarray, kind: Symbols) -> Seeds:
    """All seeds of several texts. Of equal grams in a window the first is the anchor."""
    counts = np.maximum(np.diff(bounds) - kind.window + 1, 0)
    windows = ragged(bounds[:-1], counts)
    if not len(windows):
        none = np.empty(0, np.int64)
        return Seeds(np.empty(0, np.uint64), none, none, none, none)
    bits = np.uint64(len(grams).bit_length())
    low = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span < kind.reach:
        step = min(span, kind.reach - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    anchor = (low[windows] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    first = windows[begins]
    return Seeds(grams[anchor[begins]], anchor[begins], first, np.diff(np.append(begins, len(windows))), np.searchsorted(bounds, first, "right") - 1)


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Several arrays as one compressed value. Ids of documents, which mostly rise slowly, are kept as steps."""
    step = lambda name, a: np.diff(a, prepend=a.dtype.type(0)) if name == "doc" else np.ascontiguousarray(a)
    return pickle.dumps({name: (a.dtype.str, a.shape, pa.compress(step(name, a).tobytes(), "zstd", asbytes=True)) for name, a in arrays.items()})


def unpack(values: list[bytes]) -> dict[str, np.ndarray]:
    """The arrays of several packed values, one after another."""
    parts: dict[str, list[np.ndarray]] = {}
    for value in values:
        for name, (kind, shape, data) in pickle.loads(value).items():
            size = int(np.dtype(kind).itemsize * np.prod(shape))
            array = np.frombuffer(pa.decompress(data, size, "zstd"), kind).reshape(shape)
            parts.setdefault(name, []).append(np.cumsum(array, dtype=array.dtype) if name == "doc" else array)
    return {name: np.concatenate(arrays) for name, arrays in parts.items()}


def deal(arrays: dict[str, np.ndarray], keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One packed row for each bucket, with the entries whose key belongs there."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int32)
    order = np.argsort(bucket, kind="stable")
    present, begins = np.unique(bucket[order], return_index=True)
    rows = [pack({name: a[part] for name, a in arrays.items()}) for part in np.split(order, begins[1:])] if len(order) else []
    return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), pa.array([False] * len(rows), pa.bool_()), pa.array(rows, pa.binary())], ["bucket", "settled", "packed"])


def settled(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A packed row that needs no comparison any more; it may go to any task."""
    bucket = int(mix(arrays["doc"][:1].astype(np.uint64))[0] >> np.uint64(34)) if len(arrays["doc"]) else 0
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([True]), pa.array([pack(arrays)], pa.binary())], ["bucket", "settled", "packed"])


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order


def lists_by_doc(doc: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row ``(doc_id, places)`` for each document, ``values`` side by side in its list."""
    order, begins = groups(doc)
    flat = np.stack(values, 1)[order].astype(np.int32).ravel()
    bounds = np.append(begins, len(doc)) * len(values)
    return pa.RecordBatch.from_arrays([pa.array(doc[order[begins]].astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat))], ["doc_id", "places"])


def repeated_anchors(docs: DataFrame, kind: Symbols, buckets: int) -> DataFrame:
    """``(doc_id, places)``: where a document has anchors that occur more than once in the corpus."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets, BATCH_BYTES):
                parts = []
                for c, d in slices(offsets[a : b + 1]):
                    c, d = a + c, a + d
                    _, bounds, grams = kind.read(data[offsets[c] : offsets[d]], offsets[c : d + 1] - offsets[c])
                    seeds = find_seeds(grams, bounds, kind)
                    parts.append((seeds.gram, ids[c:d][seeds.text], (seeds.anchor - bounds[seeds.text]).astype(np.int32)))
                gram, doc, place = (np.concatenate(x) for x in zip(*parts))
                if not len(gram):
                    continue
                order, begins = groups(gram)
                many = np.repeat(np.diff(np.append(begins, len(gram))) > 1, np.diff(np.append(begins, len(gram))))
                if many.any():
                    yield settled({"doc": doc[order[many]], "place": place[order[many]]})
                one = np.sort(order[begins])
                # The bucket and 48 more bits of the hash; a false match costs a comparison, no more.
                high, low = (gram[one] >> np.uint64(48)).astype(np.uint16), gram[one].astype(np.uint32)
                yield deal({"high": high, "low": low, "doc": doc[one], "place": place[one]}, gram[one], buckets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sent = received(batches)
        if sent:
            key = sent["high"].astype(np.uint64) << np.uint64(32) | sent["low"]
            order, begins = groups(key)
            sizes = np.diff(np.append(begins, len(order)))
            many = np.sort(order[np.repeat(sizes > 1, sizes)])
            known.append({"doc": sent["doc"][many], "place": sent["place"][many]})
        yield from by_doc(known, buckets)

    sent = docs.mapInArrow(send, PACKED).repartition("bucket")
    return by_document(sent.mapInArrow(compare, PACKED), "place")


def received(batches: Iterator[pa.RecordBatch]) -> tuple[list[dict[str, np.ndarray]], dict[str, np.ndarray]]:
    """All that was sent to a task: what is settled, and what is to be compared."""
    known, rows = [], []
    for batch in batches:
        for done, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if done:
                known.append(unpack([packed]))
            else:
                rows.append(packed)
    return known, unpack(rows)


def by_doc(found: list[dict[str, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed rows of what was found, dealt by document."""
    if found:
        joined = {name: np.concatenate([f[name] for f in found]) for name in found[0]}
        order = np.argsort(joined["doc"], kind="stable")
        yield deal({name: a[order] for name, a in joined.items()}, joined["doc"][order].astype(np.uint64), buckets)


def by_document(packed: DataFrame, *names: str) -> DataFrame:
    """``(doc_id, places)``: all places of a document in one row; there are no more of them than it has symbols."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, sent = received(batches)
        if sent:
            yield lists_by_doc(sent["doc"], *(sent[name] for name in names))

    return packed.repartition("bucket").mapInArrow(collect, "doc_id long, places array<int>")


def candidate_seeds(batch: pa.RecordBatch, kind: Symbols) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Seeds]]:
    """For one slice of ``(doc_id, text, places)`` after another: ids, symbols, bounds, and the seeds whose anchors lie at ``places``."""
    ids = batch.column(0).to_numpy()
    data, offsets = utf8(batch.column(1))
    lists = batch.column(2)
    at = lists.offsets.to_numpy()
    places = lists.values.to_numpy()
    for a, b in slices(offsets):
        symbols, bounds, grams = kind.read(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        seeds = find_seeds(grams, bounds, kind)
        wanted = np.zeros(bounds[-1] + 1, bool)
        own = np.repeat(bounds[:-1], np.diff(at[a : b + 1])) + places[at[a] : at[b]]
        wanted[np.minimum(own, bounds[-1])] = True
        yield ids[a:b], symbols, bounds, seeds[np.flatnonzero(wanted[seeds.anchor])]


def gathered(parts: Iterator[dict[str, np.ndarray]], least: int) -> Iterator[dict[str, np.ndarray]]:
    """The same rows in groups of ``least`` or more."""
    held: list[dict[str, np.ndarray]] = []
    for part in parts:
        held.append(part)
        if sum(len(h["doc"]) for h in held) >= least:
            yield {name: np.concatenate([h[name] for h in held]) for name in part}
            held = []
    if held:
        yield {name: np.concatenate([h[name] for h in held]) for name in held[0]}


def runs(doc: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """The windows at ``start`` as runs: document, first window and number of windows."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return {"doc": doc[first], "start": start[first].astype(np.int32), "count": (start[last] - start[first] + 1).astype(np.int32)}


def covered(bounds: np.ndarray, lists: pa.ListArray, window: int) -> np.ndarray:
    """Which symbols of several texts lie in the windows of ``lists``, pairs of first window and number of windows."""
    at = lists.offsets.to_numpy()
    pairs = lists.values.to_numpy()[at[0] : at[-1]].reshape(-1, 2)
    per_text = np.diff(at) // 2
    begin = np.repeat(bounds[:-1], per_text) + pairs[:, 0]
    end = np.minimum(begin + pairs[:, 1] + window - 1, np.repeat(bounds[1:], per_text))
    edges = np.zeros(bounds[-1] + 1, np.int64)
    keep = begin < end
    np.add.at(edges, begin[keep], 1)
    np.add.at(edges, end[keep], -1)
    return np.cumsum(edges)[:-1] > 0


def bucket_count(docs: DataFrame) -> int:
    """Some buckets for each shuffle partition, so that partitions come out even."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def texts_by_id(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with a missing id as the smallest and a missing text as an empty one, dealt by id."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
