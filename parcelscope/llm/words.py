"""Words, shingles and their hashes over a whole Arrow column of texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; a longer text is taken by itself, whole.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values get unrelated ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        made = np.cumprod(up), np.cumprod(down)
        if size > SLICE_BYTES + 1:  # one very long text; not worth keeping
            return made
        _powers = made
    return _powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text begins, with one end more; a missing text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts that hold about ``size`` bytes, one text at least."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, and the number of the first word of each text, with one end more."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    begins, ends = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes that depends on its content alone."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of each run of ``k`` consecutive values, in order."""
    n = max(0, len(words) - k + 1)
    total = words[:n].copy()
    for i in range(1, k):
        total *= _STEP
        total += words[i : i + n]
    return mix(total)


#: Bytes of a word when words are parted by a space or by the control characters 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For one slice of texts after another: its range, its words' hashes, and the first word of each text, with one end more."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        part = LOWER[part] if lower else part
        starts, ends, bounds = find_words(part, offsets[first : last + 1] - offsets[first], NOT_SPACE)
        yield first, last, span_hashes(part, starts, ends), bounds


def ragged(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``begin, begin + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - counts), counts)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for every word, equal for equal words, and the distinct words in the order of their numbers."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[is_word[data]])]).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One text for each range ``bounds[i]`` to ``bounds[i + 1]`` of words, with one space between them."""
    sizes = ends - starts + 1
    stops = np.concatenate([[0], np.cumsum(sizes)])
    spaced = np.append(data, np.uint8(0x20))[ragged(starts, sizes)]
    spaced[stops[1:] - 1] = 0x20
    full = np.diff(bounds) > 0
    inner = np.ones(len(spaced), bool)
    inner[stops[bounds[1:][full]] - 1] = False  # no space after a text's last word
    offsets = stops[bounds] - np.concatenate([[0], np.cumsum(full)])
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spaced[inner])).cast(pa.string())
