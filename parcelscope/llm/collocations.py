"""Phrases whose words stand together more often than chance, counted exactly in tiles of word pairs.

Words are counted first, then phrases one word longer at a time. Only words and
phrases that occur often enough can be part of a longer one that does, so each
pass leaves out all others. Within a task, phrases and the words after them are
ranked by frequency, which splits their table of pairs into tiles. A tile of
frequent ones is counted by direct address, all sparse tiles by sorting. Pairs
that remain get ranks of their own and meet the next word in the same way. Spark
then adds up the counts of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.words import LOWER, distinct_words, find_words, join_words, shingle_hashes, slices, span_hashes, utf8
from parcelscope.llm.workspace import Workspace

LONGEST = 3
#: Least number of occurrences of a phrase.
LEAST = 10
#: A phrase goes if a longer one that holds it has at least this share of its occurrences, in hundredths.
CONTAINED = 50
#: Phrases reported for each language.
TOP = 2000
#: Score of words that never stand apart.
SCALE = 1_000_000

#: Words that a tile is wide and high. It is dense if it has at least one pair for every ``DENSE`` cells.
TILE, DENSE = 1024, 8
#: Bytes of text that are counted together.
COUNTED_BYTES = 1 << 21
#: Bits of the table that tells which phrases are frequent: 16 MB, whatever the data. A wrong bit costs time, not the result.
FILTER_BITS = 27
#: Tasks that share the phrases of one language, or those with one word in common.
PARTS = 16
#: Texts that are taken from a batch at once.
ROWS = 1024

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False

COUNTS = "lang string, phrase string, n long"


def ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's rank by frequency, from 0, and where a value of each rank stands."""
    _, first, number, count = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[number], first[order]


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and how often each occurs. Frequent ones stand in few tiles, which are counted by direct address."""
    if not len(a):
        return a, b, a
    across = int(b.max()) // TILE + 1
    tile = a // TILE * across + b // TILE
    found = []
    sparse = np.ones(len(a), bool)
    for t in np.flatnonzero(np.bincount(tile) >= TILE * TILE // DENSE):
        here = tile == t
        sparse &= ~here
        cells = np.bincount(a[here] % TILE * TILE + b[here] % TILE, minlength=TILE * TILE)
        full = np.flatnonzero(cells)
        found.append((t // across * TILE + full // TILE, t % across * TILE + full % TILE, cells[full]))
    width = across * TILE
    keys, counts = np.unique(a[sparse] * width + b[sparse], return_counts=True)
    found.append((keys // width, keys % width, counts))
    return tuple(np.concatenate(part) for part in zip(*found))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - FILTER_BITS)


def _known(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may belong to a frequent phrase."""
    slots = _slots(hashes)
    return frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def _phrases(lang: pa.Array, data: np.ndarray, offsets: np.ndarray, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """All phrases of ``size`` words in these texts that can be frequent, with their languages and counts."""
    starts, ends, bounds = find_words(data, offsets, _WORD)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    languages = lang.dictionary_encode()
    names, language = languages.dictionary, languages.indices.to_numpy().astype(np.int64)[text]
    words, _ = distinct_words(data, starts, ends, _WORD)
    words = words.astype(np.int64)
    first, width = language * (len(words) + 1) + words, 1
    if size == 1:
        first, at = ranks(first)
        counts = np.bincount(first, minlength=len(at))
        totals = np.bincount(language, minlength=len(names))
        phrases = pa.concat_arrays([join_words(data, starts[at], ends[at], np.arange(len(at) + 1)), pa.array([""] * len(names), pa.string())])
        return pa.RecordBatch.from_arrays([names.take(pa.array(np.concatenate([language[at], np.arange(len(names))]))), phrases, pa.array(np.concatenate([counts, totals]))], ["lang", "phrase", "n"])

    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    joined = np.zeros(len(starts), bool)  # with the next word
    joined[:-1] = (breaks[starts[1:]] == breaks[starts[:-1]]) & (text[1:] == text[:-1])
    # A phrase can be frequent only if it is so without its last and without its first word.
    shorter = np.zeros(len(starts), bool)
    hashes = shingle_hashes(span_hashes(data, starts, ends), size - 1)
    shorter[: len(hashes)] = _known(frequent, hashes)
    for i in range(size - 2):
        shorter[: len(joined) - i] &= joined[i:]
    whole = np.zeros(len(starts), bool)
    whole[:-1] = shorter[:-1] & shorter[1:] & joined[:-1]
    place = np.flatnonzero(whole)
    first, at = ranks(first[place])
    for i in range(1, size - 1):  # a pair of a phrase and a word becomes one phrase with a rank
        first, at = ranks(first * (len(words) + 1) + words[place + i])
    second, after = ranks(words[place + size - 1])
    a, b, counts = count_pairs(first, second)
    begin, end = place[at[a]], place[after[b]] + size - 1
    parts = np.column_stack([*(begin + i for i in range(size - 1)), end]).ravel()
    phrases = join_words(data, starts[parts], ends[parts], np.arange(len(a) + 1) * size)
    return pa.RecordBatch.from_arrays([names.take(pa.array(language[begin])), phrases, pa.array(counts)], ["lang", "phrase", "n"])


def _count(texts: DataFrame, size: int, frequent: Broadcast | None, least: int) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of ``size`` words that occur ``least`` times. Single words come with an empty phrase, which counts all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            data, offsets = utf8(batch.column(1))
            for first, last in slices(offsets, COUNTED_BYTES):
                own = offsets[first : last + 1]
                if own[-1] > own[0]:
                    yield _phrases(batch.column(0).slice(first, last - first), LOWER[data[own[0] : own[-1]]], own - own[0], size, frequent.value if frequent else None)

    counts = texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("phrase") == ""))


def _filter(counts: DataFrame, size: int) -> Broadcast:
    """A bit for every phrase of ``counts``, in a table of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            starts, ends, _ = find_words(data, offsets, _WORD)
            slots = _slots(shingle_hashes(span_hashes(data, starts, ends), size)[::size])
            yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)), pa.array((np.uint64(1) << (slots & np.uint64(63))).view(np.int64))], ["place", "bits"])

    bits = counts.where("phrase <> ''").select("phrase").mapInArrow(run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[bits["place"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return counts.sparkSession.sparkContext.broadcast(table)


def _with_count(phrases: DataFrame, first: int, size: int, counts: DataFrame, name: str) -> DataFrame:
    """Add how often the ``size`` words from number ``first`` on of each phrase occur. A word that many phrases share is split among tasks."""
    parts = PARTS if size == 1 else 1
    part = F.array_join(F.slice(F.split("phrase", " "), first, size), " ")
    known = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(name), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_split"))
    return phrases.withColumns({"_part": part, "_split": F.pmod(F.xxhash64("phrase"), F.lit(parts)).cast("int")}).join(known, ["lang", "_part", "_split"]).drop("_part", "_split")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> list[DataFrame]:
    """For each length up to ``longest`` words, ``(lang, phrase, n)`` of the phrases that occur ``least`` times.

    The first table also has an empty phrase for each language, with the number of all its words.
    """
    work = Workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    tables, frequent = [], None
    for size in range(1, longest + 1):
        tables.append(work.keep(_count(texts, size, frequent, least)))
        if size < longest:
            frequent = _filter(tables[-1], size)
    return tables


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: for each language the phrases that hold together best.

    A-Z count as lower case. Phrases don't cross the punctuation marks ``.,;:!?``
    or line ends. ``a`` is how often the phrase occurs. It is cut in two where
    ``a * a / (l * r)`` is lowest; ``l`` and ``r`` count the parts, ``n`` all words of
    the language, and ``score`` is that share in millionths, rounded down. A phrase
    within a longer one that has half its occurrences or more is left out.

    A missing language is ``und``. A missing or empty text has no words, and a
    repeated row counts again. A table without rows gives none.
    """
    return score(phrase_counts(docs, longest, least), top)


def score(tables: list[DataFrame], top: int = TOP) -> DataFrame:
    """:func:`collocations` from the tables of :func:`phrase_counts`."""
    scored = None
    for size in range(2, len(tables) + 1):
        cuts = None
        for k in range(1, size):
            part = _with_count(tables[size - 1], 1, k, tables[k - 1], "l")
            part = _with_count(part, k + 1, size - k, tables[size - k - 1], "r")
            share = F.expr(f"CAST({SCALE}BD * n * n AS DECIMAL(38,0)) DIV CAST(CAST(l AS DECIMAL(19,0)) * r AS DECIMAL(38,0))")
            part = part.select("lang", "phrase", F.struct(share.alias("score"), F.lit(k).alias("k"), "l", "r", F.col("n").alias("a")).alias("cut"))
            cuts = part if cuts is None else cuts.union(part)
        if size > 2:
            cuts = cuts.groupBy("lang", "phrase").agg(F.min("cut").alias("cut"))
        longer = _longest_holders(tables, size)
        cuts = cuts if longer is None else cuts.join(longer, ["lang", "phrase"], "left").where(f"held IS NULL OR 100 * held < {CONTAINED} * cut.a").drop("held")
        scored = cuts if scored is None else scored.union(cuts)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = scored.select("lang", "phrase", "cut.*").withColumn("_split", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_split").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = tables[0].where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _longest_holders(tables: list[DataFrame], size: int) -> DataFrame | None:
    """``(lang, phrase, held)``: for phrases of ``size`` words, the most occurrences of a longer phrase that holds them."""
    found = None
    for longer in range(size + 1, len(tables) + 1):
        words = F.split("phrase", " ")
        parts = F.array(*(F.array_join(F.slice(words, i + 1, size), " ") for i in range(longer - size + 1)))
        part = tables[longer - 1].select("lang", F.explode(parts).alias("phrase"), "n")
        found = part if found is None else found.union(part)
    return None if found is None else found.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
