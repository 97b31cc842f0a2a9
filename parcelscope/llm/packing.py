"""Packing of documents into training sequences of fixed length, by dynamic programming over the places to cut.

Documents keep their order. The stream of their tokens may be cut where a
document ends, where a sentence ends, or, at a higher price, within a sentence.
Among all ways to cut it into sequences, the one with the least padding and the
cheapest cuts is chosen. The best sequence that ends at a place starts where
``cost + position`` is least among the places within reach, and a monotone queue
always has that place in front, so the choice takes time linear in the places.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelscope.llm.words import NOT_SPACE, distinct_words, find_words, ragged, slices, utf8

#: Tokens of a full sequence. One that has fewer is padded, unless its length is a power of two.
LENGTH = 2048
#: The token after each document.
END = 1
#: What a cut costs at the end of a sentence and within one, and what a sequence below full length costs, in tokens of padding.
SENTENCE, WITHIN, SHORT = 8, 64, 16
#: Places to cut within a sentence are this many tokens apart.
STRIDE = 64

#: Bytes of text that are packed together.
PACKED_BYTES = 1 << 22
#: Words whose tokens a worker remembers, twice at most.
CACHED_WORDS = 250_000
#: Stands between words that are encoded together. It is always one token.
_MARK = "\x00"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer's file in the tokenizer folder, which ``TOKENIZER_DIR`` names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens:
    """Token ids of words parted by white space, each distinct word encoded once.

    The tokenizer drops white space and never joins what it parts, so the ids of a
    text are those of its words, one after another.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._mark = self._ids([_MARK])[0][0]
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words that are not known yet, many in one text."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [i for i, text in enumerate(texts) if _MARK not in text]
        for group in (plain[i : i + 64] for i in range(0, len(plain), 64)):
            ids = np.array(self._ids([f" {_MARK} ".join(texts[i] for i in group)])[0], np.uint32)
            ends = np.append(np.flatnonzero(ids == self._mark), len(ids)).tolist()
            begin = 0
            for i, end in zip(group, ends):
                self._recent[words[i]] = ids[begin:end].tobytes()
                begin = end + 1
        for i in set(range(len(texts))).difference(plain):
            self._recent[words[i]] = np.array(self._ids([texts[i]])[0], np.uint32).tobytes()

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the number of ids of each."""
        if len(self._recent) > CACHED_WORDS:
            self._older, self._recent = self._recent, {}
        for word in words:
            if word not in self._recent and word in self._older:
                self._recent[word] = self._older[word]
        self._learn([word for word in words if word not in self._recent])
        ids = [self._recent[word] for word in words]
        return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


_known: dict[int, WordTokens] = {}


def _word_tokens(definition: str) -> WordTokens:
    """The encoder of this worker, which keeps its words from one task to the next."""
    if hash(definition) not in _known:
        _known.clear()
        _known[hash(definition)] = WordTokens(definition)
    return _known[hash(definition)]


def _encode(data: np.ndarray, offsets: np.ndarray, encoder: WordTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all texts, each with its end, the number of ids of each text, and where sentences end among them."""
    starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
    numbers, words = distinct_words(data, starts, ends, NOT_SPACE)
    ids, counts = encoder.of(words.to_pylist())
    begins = np.cumsum(counts) - counts
    own = ids[ragged(begins[numbers], counts[numbers])]
    stops = np.concatenate([[0], np.cumsum(counts[numbers])])
    texts = len(offsets) - 1
    out = np.full(len(own) + texts, END, np.uint32)
    sizes = np.diff(stops[bounds])
    out[ragged(stops[bounds[:-1]] + np.arange(texts), sizes)] = own
    closing = np.isin(data[ends - 1], list(b"\"')]")) & (ends - starts > 1)
    sentence = np.isin(data[ends - 1 - closing], list(b".!?"))
    text = np.repeat(np.arange(texts), np.diff(bounds))
    return out, sizes + 1, (stops[1:] + text)[sentence]


def _places(total: int, documents: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places to cut up to ``total``, in order, and what each costs."""
    price = np.full(total + 1, -1, np.int16)
    price[sentences] = SENTENCE
    price[documents] = 0
    ends = np.concatenate([[0], np.flatnonzero(price >= 0), [total]])
    more = np.maximum(np.diff(ends) - 1, 0) // STRIDE
    within = np.repeat(ends[:-1], more) + STRIDE * (ragged(np.zeros(len(more), np.int64), more) + 1)
    price[within] = WITHIN
    price[0] = -1
    places = np.flatnonzero(price >= 0)
    return np.concatenate([[0], places]), np.concatenate([[0], price[places]])


def best_cuts(places: np.ndarray, prices: np.ndarray, length: int = LENGTH, last: bool = True) -> np.ndarray:
    """Where the sequences of the cheapest packing end, as places.

    ``places`` begin with 0 and are at most ``length`` apart. Unless this is the
    ``last`` stretch, less than a sequence may stay behind the last cut.
    """
    below = 1 << np.arange((length - 1).bit_length())
    at = np.searchsorted(places, places[:, None] - below)
    to, power = np.nonzero(places[at] == places[:, None] - below)
    exact = {}
    for i, j in zip(to.tolist(), at[to, power].tolist()):
        exact.setdefault(i, []).append(j)
    spots, fees = places.tolist(), prices.tolist()
    cost, before = [0] * len(spots), [0] * len(spots)
    queue = deque([0])
    for i in range(1, len(spots)):
        spot = spots[i]
        while spots[queue[0]] < spot - length:
            queue.popleft()
        j = queue[0]
        least = cost[j] + length - spot + spots[j]
        for k in exact.get(i, ()):
            if cost[k] + SHORT < least:
                j, least = k, cost[k] + SHORT
        cost[i], before[i] = least + fees[i], j
        rank = cost[i] + spot
        while queue and cost[queue[-1]] + spots[queue[-1]] >= rank:
            queue.pop()
        queue.append(i)
    i = len(spots) - 1
    if not last:
        i = min((k for k in range(len(spots)) if spots[-1] - spots[k] < length), key=lambda k: (cost[k], -k))
    chosen = []
    while i:
        chosen.append(spots[i])
        i = before[i]
    return np.array(chosen[::-1], np.int64)


def _pack(definition, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokens(definition.value)
        sequence = TaskContext.get().partitionId() << 33
        # What is left of earlier texts: their ids, and which documents these belong to.
        ids, sentences = np.empty(0, np.uint32), np.empty(0, np.int64)
        docs, begins, sizes = pa.array([], pa.int64()), np.empty(0, np.int64), np.empty(0, np.int64)

        def cut(ends: np.ndarray) -> pa.RecordBatch:
            """The pieces of the sequences that end at ``ends``."""
            firsts = np.concatenate([[0], ends[:-1]])
            starts = np.union1d(firsts, begins[(begins > 0) & (begins < ends[-1])])
            doc, number = np.searchsorted(begins, starts, "right") - 1, np.searchsorted(ends, starts, "right")
            bounds = np.append(starts, ends[-1])
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
            columns = [docs.take(pa.array(doc)), starts - begins[doc], np.diff(bounds), data.cast(pa.binary()), sizes[doc], sequence + number, starts - firsts[number]]
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in slices(offsets, PACKED_BYTES):
                new, counts, stops = _encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], encoder)
                begins = np.concatenate([begins, len(ids) + np.cumsum(counts) - counts])
                sizes, sentences = np.concatenate([sizes, counts]), np.concatenate([sentences, len(ids) + stops])
                docs = pa.concat_arrays([docs, batch.column(0).slice(first, last - first)])
                ids = np.concatenate([ids, new])
                ends = best_cuts(*_places(len(ids), begins + sizes, sentences), length, last=False)
                if len(ends):
                    yield cut(ends)
                    sequence += len(ends)
                    open_ = begins + sizes > ends[-1]
                    docs, sizes, begins = docs.filter(pa.array(open_)), sizes[open_], begins[open_] - ends[-1]
                    ids, sentences = ids[ends[-1] :].copy(), sentences[sentences > ends[-1]] - ends[-1]
        if len(ids):  # less than a sequence: it may be cut anywhere
            places = np.arange(len(ids) + 1)
            yield cut(best_cuts(places, np.where(np.isin(places, begins + sizes), 0, np.where(np.isin(places, sentences), SENTENCE, WITHIN)), length))

    return run


def pack(docs: DataFrame, path: str | None = None, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: the sequence it went to, its place there, and its token ids.

    ``start`` is the number of its document's ids before the piece, ``ids`` are
    little-endian unsigned 32-bit numbers, and ``offset`` is the place in the
    sequence. Each partition of ``docs`` is packed by itself in its order, so
    nothing is shuffled. Pieces in the order of ``(sequence_id, offset)`` give the
    partition's documents again.

    A missing or empty text has its closing token alone. Ids may repeat or be
    missing. A table without rows gives none. Texts that are not valid UTF-8 are
    encoded with replacement characters.
    """
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # some megabytes, whatever the data
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_pack(definition, length), PIECES)


def piece_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The pieces of :func:`pack` with the CRC-32 of their ids."""
    return pack(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
