"""Byte-level BPE: text to token ids and back, a whole column of texts at a time.

Token boundaries come from array operations instead of a regular expression.
Each character's class is a function on the four states of a small automaton.
Functions compose associatively, so one scan over blocks of characters gives the
state at every character, and states and classes give the boundaries. Distinct
slices between boundaries are then merged once and kept in a cache.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.words import ragged, slices, span_hashes, utf8

SPACE, BLANK, LETTER, NUMBER, OTHER, SHORT, LONG = range(7)
#: States: a contraction may open here, none may, one letter of a contraction is left, two are left.
FREE, BOUND, ONE_LEFT, TWO_LEFT = range(4)
#: State after a character, by class (row) and state before.
NEXT_STATE = np.array(
    [
        [BOUND, BOUND, FREE, ONE_LEFT],  # a space joins what follows
        [FREE, FREE, FREE, ONE_LEFT],  # other white space
        [FREE, FREE, FREE, ONE_LEFT],  # letter
        [FREE, FREE, FREE, ONE_LEFT],  # number
        [BOUND, BOUND, FREE, ONE_LEFT],  # anything else
        [ONE_LEFT, BOUND, FREE, ONE_LEFT],  # apostrophe before s, t, m or d
        [TWO_LEFT, BOUND, FREE, ONE_LEFT],  # apostrophe before re, ve or ll
    ],
    np.uint8,
)
#: Code points of white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Longer slices are merged one by one with a heap.
LONG_SLICE = 64
CACHED_SLICES = 400_000
_NO_PAIR = np.int32(2**31 - 1)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = BLANK
    table[0x20] = SPACE
    return table


def _pack(states: np.ndarray) -> np.ndarray:
    """Functions on the four states as bytes, two bits for each state's value."""
    return (states << np.array([0, 2, 4, 6], np.uint8)).sum(-1).astype(np.uint8)


@lru_cache(maxsize=1)
def _composed() -> np.ndarray:
    """The function 'f, then g' at ``256 * f + g``."""
    values = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
    return _pack(np.stack([values[:, f] for f in values]).reshape(-1, 4).astype(np.uint8))


def scan(functions: np.ndarray, width: int = 256) -> np.ndarray:
    """All prefix compositions of a row of functions: within blocks side by side, then across blocks."""
    n = len(functions)
    if n <= width:
        out = functions.copy()
        table = _composed()
        for i in range(1, n):
            out[i] = table[int(out[i - 1]) << 8 | int(functions[i])]
        return out
    table = _composed()
    identity = np.uint8(0b11100100)
    rows = -(-n // width)
    block = np.full(rows * width, identity)
    block[:n] = functions
    block = np.ascontiguousarray(block.reshape(rows, width).T)
    for i in range(1, width):
        block[i] = table[block[i - 1].astype(np.uint16) << 8 | block[i]]
    before = np.concatenate([[identity], scan(block[-1], width)[:-1]]).astype(np.uint16) << 8
    return table[before | block].T.ravel()[:n]


def boundaries(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether a slice begins at each code point. ``firsts``: where each non-empty text begins."""
    n = len(points)
    kind = _classes()[points]
    begins = np.zeros(n + 2, bool)
    begins[firsts] = True
    begins[n:] = True
    ahead = np.zeros(n + 2, np.uint32)
    ahead[:n] = points
    quote = np.flatnonzero((points == ord("'")) & ~begins[1 : n + 1])
    one, two = ahead[quote + 1], np.where(begins[quote + 2], 0, ahead[quote + 2])
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kind[quote[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]] = LONG

    functions = _pack(NEXT_STATE)[kind]
    functions[firsts] = _pack(np.repeat(NEXT_STATE[:, :1], 4, 1))[kind[firsts]]
    after = scan(functions) & 3
    before = np.concatenate([[FREE], after[:-1]]).astype(np.uint8)
    before[firsts] = FREE

    group = np.array([0, 0, 1, 2, 3, 3, 3], np.uint8)[kind]
    blank = group == 0
    last = np.concatenate([[0], group[:-1]])
    after_space = np.concatenate([[False], kind[:-1] == SPACE])
    next_is_text = np.concatenate([~blank[1:], [False]]) & ~begins[1 : n + 1]
    opens = np.where(blank, (last != 0) | next_is_text, (last != group) & ~after_space)
    opens &= before < ONE_LEFT
    opens[1:] |= before[:-1] == ONE_LEFT
    opens[firsts] = True
    return opens


@dataclass
class Vocabulary:
    """Token bytes by id, and for each pair of tokens whose bytes together are a token, that token's id."""

    tokens: list[bytes]
    slots: np.ndarray
    joined: np.ndarray
    shift: int
    singles: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file of lines ``base64(token) rank``."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        bits = max(4, (4 * len(pairs)).bit_length())
        slots, joined = np.full(1 << bits, -1, np.int64), np.full(1 << bits, _NO_PAIR, np.int32)
        for pair, rank in pairs.items():
            at = (pair * _SPREAD & _ALL) >> (64 - bits)
            while slots[at] >= 0:
                at = (at + 1) & ((1 << bits) - 1)
            slots[at], joined[at] = pair, rank
        return cls(tokens, slots, joined, 64 - bits, np.array([ranks[bytes([b])] for b in range(256)], np.int32))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or the largest integer."""
        pairs = left.astype(np.int64) << 32 | right
        at = (pairs.view(np.uint64) * np.uint64(_SPREAD) >> np.uint64(self.shift)).astype(np.int64)
        seen = self.slots[at]
        found = np.where(seen == pairs, self.joined[at], _NO_PAIR)
        open_ = np.flatnonzero((seen != pairs) & (seen >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            seen = self.slots[at[open_]]
            hit = seen == pairs[open_]
            found[open_[hit]] = self.joined[at[open_[hit]]]
            open_ = open_[~hit & (seen >= 0)]
        return found


_SPREAD, _ALL = 0x9E3779B97F4A7C15, (1 << 64) - 1


def merge_long(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge one slice: always the pair of lowest rank, the leftmost of equals."""
    n = len(ids)
    after, before = [*range(1, n), -1], list(range(-1, n - 1))
    rank = lambda i: int(vocabulary.pair_ranks(np.array([ids[i]], np.int32), np.array([ids[after[i]]], np.int32))[0])
    ranks = vocabulary.pair_ranks(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)).tolist() + [int(_NO_PAIR)]
    heap = [(r, i) for i, r in enumerate(ranks) if r != _NO_PAIR]
    heapq.heapify(heap)
    while heap:
        r, i = heapq.heappop(heap)
        if ranks[i] != r:
            continue
        gone = after[i]
        ids[i], after[i] = r, after[gone]
        ranks[gone] = -1
        ids[gone] = -1
        if after[i] >= 0:
            before[after[i]] = i
        for j in (before[i], i):
            if j >= 0:
                ranks[j] = rank(j) if after[j] >= 0 else int(_NO_PAIR)
                if ranks[j] != _NO_PAIR:
                    heapq.heappush(heap, (ranks[j], j))
    return [i for i in ids if i >= 0]


def merge(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge many short slices side by side, one pair of each in a round. Returns their ids in order, and how many each has."""
    done: list[tuple[np.ndarray, np.ndarray]] = []
    piece = np.repeat(np.arange(len(counts)), counts)
    while len(ids):
        ranks = np.full(len(ids), _NO_PAIR)
        ranks[:-1] = np.where(piece[:-1] == piece[1:], vocabulary.pair_ranks(ids[:-1], ids[1:]), _NO_PAIR)
        begins = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(ids))))
        over = lowest == _NO_PAIR
        done.append((piece[over], ids[over]))
        hits = np.flatnonzero((ranks == lowest) & ~over)
        hits = hits[np.concatenate([[True], piece[hits[1:]] != piece[hits[:-1]]])] if len(hits) else hits
        ids[hits] = ranks[hits]
        over[hits + 1] = True
        ids, piece = ids[~over], piece[~over]
    if not done:
        return np.empty(0, np.int32), np.zeros(len(counts), np.int64)
    piece, ids = (np.concatenate(x) for x in zip(*done))
    return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(counts))


@dataclass
class Encoder:
    """Encodes texts and keeps the ids of the slices that it met last."""

    vocabulary: Vocabulary
    known: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    begins: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    def learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Merge slices that the cache lacks and add them to it."""
        short = sizes <= LONG_SLICE
        ids, counts = merge(self.vocabulary.singles[data[ragged(starts[short], sizes[short])]], sizes[short], self.vocabulary)
        long = [merge_long(self.vocabulary.singles[data[a : a + n]].tolist(), self.vocabulary) for a, n in zip(starts[~short].tolist(), sizes[~short].tolist())]
        keys = np.concatenate([self.known, keys[short], keys[~short]])
        counts = np.concatenate([self.counts, counts, [len(x) for x in long]]).astype(np.int64)
        begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(counts[len(self.counts) :]) - counts[len(self.counts) :]])
        self.ids = np.concatenate([self.ids, ids, *(np.array(x, np.int32) for x in long)])
        order = np.argsort(keys)
        self.known, self.begins, self.counts = keys[order], begins[order], counts[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the end of each token in its text's bytes, and each text's number of tokens."""
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        at = np.flatnonzero(data & 0xC0 != 0x80)
        firsts = np.searchsorted(at, np.unique(offsets[:-1][np.diff(offsets) > 0]))
        starts = at[boundaries(points, firsts)] if len(points) else np.empty(0, np.int64)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_SLICES:
            self.known, self.begins, self.counts, self.ids = self.known[:0], self.begins[:0], self.counts[:0], self.ids[:0]
        spot = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool) if not len(self.known) else self.known[np.minimum(spot, len(self.known) - 1)] != keys
        if new.any():
            self.learn(data, keys[new], starts[first[new]], (ends - starts)[first[new]])
            spot = np.searchsorted(self.known, keys)
        spot = spot[which]
        ids = self.ids[ragged(self.begins[spot], self.counts[spot])]
        per_slice = np.concatenate([[0], np.cumsum(self.counts[spot])])
        texts = per_slice[np.searchsorted(starts, offsets)]
        ends = np.cumsum(self.lengths[ids])
        counts = np.diff(texts)
        return ids, ends - np.repeat(offsets[:-1], counts), counts

    @property
    def lengths(self) -> np.ndarray:
        return _lengths(self.vocabulary)


_token_lengths: dict[int, np.ndarray] = {}


def _lengths(vocabulary: Vocabulary) -> np.ndarray:
    if id(vocabulary) not in _token_lengths:
        _token_lengths.clear()
        _token_lengths[id(vocabulary)] = np.array([len(t) for t in vocabulary.tokens], np.int64)
    return _token_lengths[id(vocabulary)]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values.astype(np.int32)))


def ranks_path(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, which ``TOKENIZER_DIR`` names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    """Read a vocabulary on the driver and send it to the executors. It has a fixed size: some megabytes."""
    return spark.sparkContext.broadcast(Vocabulary.read(path))


def encode(docs: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """``(doc_id, ids, ends)`` per row: token ids, and where each token ends in the text's UTF-8 bytes.

    A missing or empty text has no tokens. Ids of rows may repeat or be missing; each row stands alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in slices(offsets):
                ids, ends, counts = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), _lists(ids, counts), _lists(ends, counts)], ["doc_id", "ids", "ends"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>, ends array<int>")


def decode(tokens: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """Adds ``data``, the bytes that ``ids`` stand for, to ``(doc_id, ids, ends)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(vocabulary.value)
        begins = np.cumsum(lengths) - lengths
        known = np.frombuffer(b"".join(vocabulary.value.tokens), np.uint8)
        for batch in batches:
            lists = batch.column(1)
            bounds = lists.offsets.to_numpy()
            for a, b in slices(bounds.astype(np.int64), 1 << 20):
                ids = lists.values.to_numpy()[bounds[a] : bounds[b]]
                data = known[ragged(begins[ids], lengths[ids])]
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[bounds[a : b + 1] - bounds[a]]
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns), texts.cast(pa.binary())], ["doc_id", "ids", "ends", "data"])

    return tokens.select("doc_id", "ids", "ends").mapInArrow(run, "doc_id long, ids array<int>, ends array<int>, data binary")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per row the number of tokens, and SHA-256 of its ids as text and of the bytes that they decode to."""
    vocabulary = load(docs.sparkSession, path or ranks_path())
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
