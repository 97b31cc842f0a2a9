"""Near-duplicate documents by MinHash with tensored banding, every link confirmed on the full shingle sets.

A plain index of T tables needs T groups of minhashes. Here two collections of
``GROUPS`` groups are hashed, and each of the ``GROUPS * GROUPS`` tables is keyed
by one group of the first joined with one of the second: 48 minhashes serve 144
tables. Two documents with a similarity of 0.75 miss each other in all tables
with probability 0.0001; closer ones practically never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.components import connected_components
from parcelscope.llm.words import mix, shingle_hashes, word_hashes
from parcelscope.llm.workspace import Workspace, sent_if_small

SHINGLE = 5
GROUPS, ROWS = 12, 2
#: Bits that number the groups of both collections.
PLACE_BITS = 5
#: Similarity of a link, in hundredths.
SIMILARITY = 75

#: Pairs that the last step may look at for each row of the tables.
PAIRS_PER_ROW = 16
#: A set's sketch has a bit for each remainder of its hashes, set if an odd number of them have it. Sets that differ in ``n`` shingles differ in at most ``n`` bits.
SKETCH = ("s0", "s1", "s2", "s3")

_SEEDS = mix(np.arange(1, 2 * GROUPS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: pa.Array, k: int = SHINGLE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For one slice of texts after another: its range, its texts' distinct shingles, and where each set begins.

    Words are lower-cased. A text of fewer than ``k`` words has its whole word sequence as its one shingle.
    """
    for first, last, words, bounds in word_hashes(texts, lower=True):
        counts = np.diff(bounds)
        sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        begins = np.concatenate([[0], np.cumsum(sizes)])
        full = shingle_hashes(words, k)
        shingles = np.empty(begins[-1], np.uint64)
        for i, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
            w = int(bounds[i])
            if counts[i] >= k:
                shingles[a:b] = full[w : w + b - a]
                shingles[a:b].sort()
            elif b > a:
                shingles[a] = shingle_hashes(words[w : w + int(counts[i])], int(counts[i]))[0]
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[begins[:-1][sizes > 0]] = True
        kept = np.concatenate([[0], np.cumsum(new)])
        yield first, last, shingles[new], kept[begins]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, begins in shingle_sets(batch.column(1)):
            sizes = np.diff(begins)
            some = sizes > 0
            at = begins[:-1][some]
            low, high = np.zeros(last - first, np.uint64), np.zeros(last - first, np.uint64)
            bands, sketch = np.zeros((last - first, 2 * GROUPS), np.uint64), np.zeros((len(SKETCH), last - first), np.uint64)
            if len(at):
                low[some] = np.add.reduceat(shingles * (shingles | np.uint64(1)), at)
                high[some] = np.add.reduceat(mix(shingles), at)
                bit, word = np.uint64(1) << (shingles & np.uint64(63)), shingles >> np.uint64(6) & np.uint64(3)
                for i in range(len(SKETCH)):
                    sketch[i, some] = np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), at)
                for i, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat((shingles ^ (seed >> np.uint64(7))) * seed, at)
                    bands[some, i // ROWS] = mix(bands[some, i // ROWS] + least)
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(x).view(np.int64).ravel()), GROUPS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(first, last - first) for i in (0, 2)), pa.array(sizes), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), lists(bands[:, :GROUPS]), lists(bands[:, GROUPS:]), *(pa.array(x.view(np.int64)) for x in sketch)],
                ["doc_id", "text_hash", "n_shingles", "low", "high", "left", "right", *SKETCH],
            )


def _long_sketches(shingles: np.ndarray, begins: np.ndarray) -> pa.Array:
    """As ``SKETCH``, but with two to four bits for each shingle, so that sketches of long texts tell them apart too.

    The number of 64-bit words is a power of two. One half of a sketch XOR the other is the sketch of half the length.
    """
    sizes = np.diff(begins)
    words = 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(words)])
    place = np.repeat(starts[:-1], sizes) + (shingles >> np.uint64(6) & np.repeat(words - 1, sizes).astype(np.uint64)).astype(np.int64)
    sketches = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(sketches, place, np.uint64(1) << (shingles & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(sketches.view(np.int64)))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, begins in shingle_sets(batch.column(1)):
            sets = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), sets, _long_sketches(shingles, begins)], ["id", "shingles", "sketch"])


def _bits_apart(a: str, b: str) -> F.Column:
    """In how many bits two long sketches differ, at the length of the shorter; 0 if one is over twice as long."""
    length = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)
    halved = lambda c: F.when(F.size(c) == length, F.col(c)).otherwise(F.zip_with(F.slice(c, 1, length), F.slice(c, length + 1, length), xor))
    bits = F.aggregate(F.zip_with(halved(a), halved(b), xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    return F.when(F.greatest(F.size(a), F.size(b)) <= 2 * length, bits).otherwise(0)


def _confirmed(work: Workspace, pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Of the candidate pairs ``(a, b)``, those similar enough on their full sets.

    Nearly all candidates fall on their long sketches, so few full sets have to move.
    """
    sketches = sets.select("id", "sketch", F.size("shingles").alias("size"))
    sketched = pairs.join(sketches.toDF("b", "sketch_b", "size_b"), "b").join(sketches.toDF("a", "sketch_a", "size_a"), "a")
    possible = (100 + similarity) * _bits_apart("sketch_a", "sketch_b") <= (100 - similarity) * (F.col("size_a") + F.col("size_b"))
    pairs = work.keep(sketched.where(possible).select("a", "b"))
    named = lambda side: sets.join(sent_if_small(work.keep(pairs.select(F.col(side).alias("id")).distinct())), "id", "left_semi").select("id", "shingles")
    left, right = named("a").toDF("a", "of_a"), named("b").toDF("b", "of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(right, "b").join(left, "a").where(100 * shared >= similarity * union).select("a", "b")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per row: its near-duplicate group, named by its smallest id.

    Texts with equal shingle sets are one node, so a text copied a million times
    is compared once. In each table the smallest node of a bucket is compared
    with the others, which joins large groups. Nodes that stay in other
    components meet again without it, until the pairs left are few for each node;
    those are compared all together. No pair between components is
    left out.

    A missing or empty text has no shingles and links with nothing. Rows that
    share a ``doc_id`` are judged each by its own text. A missing ``doc_id``
    counts as the smallest possible integer and stays missing in the result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    missing = F.lit(-(2**63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), missing).alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    signed = work.keep(texts.mapInArrow(_signatures, "doc_id long, text_hash long, n_shingles long, low long, high long, left array<long>, right array<long>, s0 long, s1 long, s2 long, s3 long"))
    same = ["n_shingles", "low", "high"]
    nodes = signed.where("n_shingles > 0").groupBy(same).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), *(F.any_value(c).alias(c) for c in ("left", "right", *SKETCH)))
    # Different texts may share a doc_id, so nodes have numbers of their own.
    nodes = work.keep(nodes.withColumn("id", F.monotonically_increasing_id()))
    components = _link(work, texts, nodes, similarity)
    lowest = nodes.select("id", *same, F.col("first.doc_id").alias("lowest")).join(components, "id", "left")
    names = work.keep(lowest.where("component is not null").groupBy("component").agg(F.min("lowest").alias("name")))
    groups = lowest.join(sent_if_small(names), "component", "left").select(*same, F.coalesce("name", "lowest").alias("component_id"))
    found = signed.select("doc_id", *same).join(groups, same, "left")
    component = F.coalesce("component_id", "doc_id")
    real = lambda c: F.when(c != missing, c)
    return found.select(real(F.col("doc_id")).alias("doc_id"), "n_shingles", real(component).alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _shared(keys: DataFrame) -> DataFrame:
    """The keys that more than one node has."""
    return keys.groupBy("key").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest").select("key")


def _open_buckets(rows: DataFrame) -> DataFrame:
    """``(key, leader, main, pairs)`` of the buckets whose nodes are in several components.

    Only nodes outside the largest component, ``main``, need to be compared with the others, which takes so many ``pairs``.
    A large group that is already linked thus costs nothing for the pairs within it.
    """
    parts = rows.groupBy("key", "component").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
    buckets = parts.groupBy("key").agg(F.min("leader").alias("leader"), F.max_by("component", "n").alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
    return buckets.where("n > most").select("key", "leader", "main", ((F.col("n") - F.col("most")) * F.col("n")).alias("pairs"))


def _first_shared() -> F.Column:
    """Whether two nodes meet in no earlier table than this one, so that a pair leaves one table only."""
    # Spelt out for each place, this would make the join's condition too long for the JVM to compile.
    first = lambda side: F.array_position(F.zip_with(f"{side}_a", f"{side}_b", lambda a, b: a == b), True) - 1
    return (first("left") == F.col("from_left_a")) & (first("right") + GROUPS == F.col("from_right_a"))


def _link(work: Workspace, texts: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """``(id, component)`` of the nodes that are linked with another."""
    # A table can only match where both of its halves do, so halves that no other node has are left out first.
    # A half's key holds its place in the last bits.
    halves = nodes.select("id", F.posexplode(F.concat("left", "right")).alias("place", "half"))
    halves = halves.select("id", F.shiftleft("half", PLACE_BITS).bitwiseOR(F.col("place").cast("long")).alias("key")).repartition("key")
    keys = halves.join(_shared(halves), "key").groupBy("id").agg(F.collect_list("key").alias("halves"))
    place = lambda key: key.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
    keys = keys.select("id", "halves", F.explode(F.filter("halves", lambda h: place(h) < GROUPS)).alias("l"))
    keys = keys.select("id", "l", F.explode(F.filter("halves", lambda h: place(h) >= GROUPS)).alias("r"))
    keys = keys.select("id", F.xxhash64("l", "r").alias("key"), place(F.col("l")).alias("from_left"), place(F.col("r")).alias("from_right")).repartition("key")
    rows = work.keep(keys.join(_shared(keys), "key").select("key", "from_left", "from_right", "id", F.col("id").alias("component")))
    most = nodes.count() * GROUPS * GROUPS * PAIRS_PER_ROW
    wanted = work.keep(nodes.join(rows.select("id").distinct(), "id", "left_semi").select("id", "first.doc_id", "first.text_hash"))
    sets = work.keep(texts.join(sent_if_small(wanted), ["doc_id", "text_hash"]).select("id", "text").mapInArrow(_sets, "id long, shingles array<long>, sketch array<long>"))
    if sets.count() > wanted.count():  # rows repeated with id and text
        sets = work.keep(sets.dropDuplicates(["id"]))
    facts = ("n_shingles", *SKETCH)
    carried = ("from_left", "from_right", *facts)
    rows = work.keep(rows.join(nodes.select("id", *facts), "id").select("key", "id", "component", *carried))
    sided = lambda frame, side: frame.select("key", *(F.col(c).alias(f"{c}_{side}") for c in frame.columns if c not in ("key", "leader", "pairs")))

    size_a, size_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    bits = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
    possible = (100 * F.least(size_a, size_b) >= similarity * F.greatest(size_a, size_b)) & ((100 + similarity) * bits <= (100 - similarity) * (size_a + size_b))
    links = None
    while True:
        open_ = work.keep(_open_buckets(rows))
        pairs_left = open_.agg(F.sum("pairs")).first()[0]
        if not pairs_left:
            break
        last = links is not None and pairs_left <= most
        rest = rows.join(open_, "key")
        if last:
            rest = rest.join(nodes.select("id", "left", "right"), "id")
        apart = (F.col("component_a") != F.col("component_b")) & possible
        if last:
            # A pair with the main component comes up once, any other pair from both of its ends.
            once = (F.col("component_a") == F.col("main_b")) | (F.col("id_a") < F.col("id_b"))
            pairs = sided(rest.where("component != main"), "b").join(sided(rest, "a"), "key").where(once & apart & _first_shared())
        else:
            pairs = sided(rest, "b").join(sided(rest.where("id = leader"), "a"), "key").where((F.col("id_a") < F.col("id_b")) & apart)
        found = _confirmed(work, pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct(), sets, similarity)
        links = work.keep(found if links is None else links.union(found))
        if last:
            break
        named = connected_components(links, work).withColumnRenamed("component", "joined")
        rest = rest.where("id > leader").join(named, "id", "left")
        rows = work.keep(rest.select("key", "id", F.coalesce("joined", "id").alias("component"), *carried))
    if links is None:
        return nodes.select("id", F.col("id").alias("component")).limit(0)
    return connected_components(links, work)
