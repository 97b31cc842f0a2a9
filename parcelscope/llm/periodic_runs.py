"""Runs in which a text repeats itself over and over, such as a phrase printed a hundred times.

A run with period ``q`` holds an aligned block of ``q / 2`` to ``q`` words that
occurs again ``q`` words later. So at each dyadic scale every block is laid
against the window behind it. The sum of squared differences is zero where the
block occurs again. All offsets of a block come from one convolution, done
exactly with integers by a number-theoretic transform. Each distance found is a
seed, which is extended to both sides by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.words import NOT_SPACE, distinct_words, find_words, join_words, slices, utf8

#: A run has at least this many words, and repeats its period at least this often.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Words in the smallest block. Runs of 24 words with any period up to 9 hold one that occurs again.
SMALLEST = 8

#: The transform's modulus, 15 * 2**27 + 1, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
_P = np.uint64(PRIME)
#: Numbers that one call transforms.
BATCH = 1 << 20

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(max(size // 2, 1), np.uint64)
    done = 1
    while done < len(powers):
        step = np.uint64(pow(root, done, PRIME))
        powers[done : 2 * done] = powers[:done] * step % _P
        done *= 2
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; its length is a power of two.

    Halves are combined and written side by side, so that the result is in its
    natural order without a separate reordering.
    """
    count, size = rows.shape
    rows = rows.reshape(count, size, 1)
    left = size
    while left > 1:
        half = left // 2
        a, b = rows[:, :half], rows[:, half:]
        turned = (a + _P - b) * _roots(left, inverse)[None, :, None] % _P
        total = a + b
        rows = np.stack([np.where(total >= _P, total - _P, total), turned], 2).reshape(count, half, -1)
        left = half
    rows = rows.reshape(count, size)
    return rows * np.uint64(pow(size, -1, PRIME)) % _P if inverse else rows


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words and the distances from ``nearest`` to ``2 * size - 1`` at which they occur again.

    ``words`` are numbers below the prime. A sum of squared differences that is a
    multiple of the prime passes as zero, so a hit still has to be confirmed.
    """
    reach = 2 * size - nearest
    width = size + reach - 1
    length = 1 << (width - 1).bit_length()
    padded = np.concatenate([words, np.zeros(3 * size, words.dtype)])
    found = []
    for group in (blocks[i : i + max(1, BATCH // length)] for i in range(0, len(blocks), max(1, BATCH // length))):
        block = np.zeros((len(group), length), np.uint64)
        window = np.zeros((len(group), length), np.uint64)
        block[:, :size] = padded[group[:, None] + np.arange(size)]
        window[:, :width] = padded[group[:, None] + nearest + np.arange(width)]
        squares = np.zeros((len(group), width + 1), np.uint64)
        np.cumsum(window[:, :width] * window[:, :width] % _P, axis=1, out=squares[:, 1:])
        own = (block * block % _P).sum(1) % _P
        turned = np.concatenate([block[:, :1], block[:, :0:-1]], 1)  # backwards, so that the product is a correlation
        product = transform(transform(turned) * transform(window) % _P, inverse=True)[:, :reach]
        apart = (own[:, None] + (squares[:, size:] - squares[:, :reach])) % _P
        inside = group[:, None] + np.arange(nearest, 2 * size) + size <= len(words)
        row, offset = np.nonzero((apart == 2 * product % _P) & inside)
        found.append((group[row], offset + nearest))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (blocks, blocks)


def _agree(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal those one period later."""
    done, size = 0, 32
    while True:
        if step > 0:
            low, high = at + done, min(at + done + size, len(words) - period)
        else:
            low, high = max(0, at - done - size + 1), at - done + 1
        differ = np.flatnonzero(words[low:high] != words[low + period : high + period])
        if len(differ):
            return done + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        done += max(0, high - low)
        if high - low < size:
            return done
        size *= 2


def _smallest(words: np.ndarray, start: int, stop: int, period: int) -> bool:
    """Whether no part of the period is one too. A run holds its period three times, so a smaller one divides it."""
    left, factor = period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            part = period // factor
            if _agree(words, start, part, 1) >= stop - start - part:
                return False
            while left % factor == 0:
                left //= factor
        factor += 1
    return True


def _outside(runs: list[tuple[int, int, int]], size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which stretches lie in no run with a period of ``size`` or less.

    Within such a run a block comes again after multiples of the run's period
    alone, and these start no other run.
    """
    known = np.array(sorted(r for r in runs if r[2] <= size)).reshape(-1, 3)
    if not len(known) or not len(starts):
        return np.ones(len(starts), bool)
    reached = np.maximum.accumulate(known[:, 0] + known[:, 1])
    at = np.searchsorted(known[:, 0], starts, "right") - 1
    return (at < 0) | (stops > reached[at])


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of all runs in a row of numbers, ordered by start and period."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gap = np.full(n, n, np.int64)  # to the next occurrence of the same word
    gap[order[again]] = order[again + 1] - order[again]

    runs: list[tuple[int, int, int]] = []
    size = SMALLEST
    widest = gap[: n // size * size].reshape(-1, size).max(1)
    while len(widest) and 3 * size <= n:
        blocks = np.flatnonzero(widest < 2 * size) * size  # others hold a word that doesn't come again in time
        blocks = blocks[_outside(runs, size, blocks, blocks + 3 * size)]
        near, apart = occurrences(words, blocks, size, 1 if size == SMALLEST else size)
        new = _outside(runs, size, near, near + apart + size)
        near, apart = near[new], apart[new]
        order = np.lexsort((near, apart))
        near, apart = near[order], apart[order]
        edges = np.flatnonzero(np.diff(apart, prepend=0, append=0))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            period, seeds = int(apart[a]), near[a:b]
            seeds = seeds[_outside(runs, size, seeds, seeds + period + size)]
            i = 0
            while i < len(seeds):
                at = int(seeds[i])
                ahead = _agree(words, at, period, 1)
                start, stop = at - _agree(words, at - 1, period, -1), at + ahead + period
                if ahead >= size and stop - start >= max(LEAST_WORDS, LEAST_TIMES * period) and _smallest(words, start, stop, period):
                    runs.append((start, stop - start, period))
                i = max(i + 1, int(np.searchsorted(seeds, stop - period - size, "right")))  # past this run's other blocks
        widest = widest[: len(widest) // 2 * 2].reshape(-1, 2).max(1)
        size *= 2
    return np.array(sorted(set(runs)), np.int64).reshape(-1, 3)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for a, b in slices(offsets):
            part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            starts, ends, bounds = find_words(part, own, NOT_SPACE)
            numbers, distinct = distinct_words(part, starts, ends, NOT_SPACE)
            # Texts stand in one row with a number of its own between two, so no run crosses from one to the next.
            text = np.repeat(np.arange(b - a), np.diff(bounds))
            row = np.zeros(len(numbers) + b - a, np.int64)
            shift = np.arange(b - a)
            row[np.arange(len(numbers)) + text] = numbers
            row[bounds[1:] + shift] = len(distinct) + shift
            runs = find_runs(row)
            of = np.searchsorted(bounds[1:] + shift, runs[:, 0])
            gone = np.zeros(len(row) + 1, np.int64)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(gone)[np.arange(len(numbers)) + text] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[bounds]
            fields = [runs[:, 0] - bounds[of] - of, runs[:, 1], runs[:, 2]]
            records = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(b - a + 1)).astype(np.int32)), records)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(bounds)), lists, join_words(part, starts[kept], ends[kept], left)], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` per row: its runs, and its words without all but the first period of each.

    A run is a stretch of at least 24 words that repeats its smallest period at
    least three times and can't be longer. ``start`` is the number of its first word,
    from 0. Runs come in the order of start and period. ``collapsed`` has one space
    between words.

    Each row stands alone, whatever its id. A missing or empty text has no words
    and no runs.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_collapse, RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each text the run that repeats its period most often, and digests of all runs and of what is left without them."""
    better = lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", F.reduce("runs", none, better)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
