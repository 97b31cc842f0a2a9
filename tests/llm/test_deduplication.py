"""Deduplication operators against plain versions that compare everything with everything."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm import line_dedup, near_dedup, passage_dedup, suffix_dedup
from parcelscope.llm.workspace import Workspace
from tests.llm.texts import SCHEMA, as_rows, documents

LOWEST = -(2**63)
key = lambda doc_id: LOWEST if doc_id is None else doc_id
digest = lambda data: hashlib.sha256(data).hexdigest()
words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_bytes(spark):
    rows, first = documents(), {}
    texts = [(d, (t or "").encode()) for d, t in rows]
    for d, data in texts:
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], 1 << 62), key(d))
    expected = []
    for d, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < key(d):
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((d, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), digest(kept)))
    assert as_rows(suffix_dedup.byte_digests(spark.createDataFrame(rows, SCHEMA).repartition(3))) == sorted(expected, key=str)


def test_repeated_passages(spark):
    rows, first = documents(), {}
    for d, t in rows:
        w = words(t)
        for i in range(len(w) - 19):
            first[tuple(w[i : i + 20])] = min(first.get(tuple(w[i : i + 20]), (1 << 62, 0)), (key(d), i))
    expected = []
    for d, t in rows:
        w = words(t)
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            if first[tuple(w[i : i + 20])] < (key(d), i):
                gone[i : i + 20] = [True] * 20
        expected.append((d, len(w), sum(gone), digest(" ".join(x for x, g in zip(w, gone) if not g).encode())))
    assert as_rows(passage_dedup.passage_digests(spark.createDataFrame(rows, SCHEMA).repartition(3))) == sorted(expected, key=str)


@pytest.mark.parametrize("shared", [False, True])
def test_near_duplicate_groups(spark, shared):
    rows = documents()
    if shared:
        rows = [(None if i % 2 else i % 5, t) for i, (_, t) in enumerate(rows)]
    sets = []
    for _, t in rows:
        w = words((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min(key(rows[i][0]) for i in range(len(rows)) if group[i] == g) for g in group}
    real = lambda v: None if v == LOWEST else v
    expected = [(d, len(sets[i]), real(lowest[group[i]]), key(d) == lowest[group[i]]) for i, (d, _) in enumerate(rows)]
    assert as_rows(near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA))) == sorted(expected, key=str)


def test_long_texts_are_told_apart_before_their_sets_move(spark):
    texts = {"whole": range(3400), "near": range(250, 3400), "longer": range(4200), "half": [*range(1700), *range(9000, 10700)]}
    frame = spark.createDataFrame([(k, " ".join(f"w{i}" for i in v)) for k, v in texts.items()], "id string, text string")
    sets = frame.mapInArrow(near_dedup._sets, "id string, shingles array<long>, sketch array<long>")
    pairs = sets.toDF("a", "of_a", "sketch_a").crossJoin(sets.toDF("b", "of_b", "sketch_b")).where("a = 'whole'")
    rows = pairs.select("b", near_dedup._bits_apart("sketch_a", "sketch_b").alias("bits"), "of_a", "of_b").collect()
    assert len(rows) == 4
    for r in rows:
        assert r.bits <= len(set(r.of_a) ^ set(r.of_b))
        assert (175 * r.bits > 25 * (len(r.of_a) + len(r.of_b))) == (r.b == "half")


def test_linked_groups_are_not_compared_within(spark):
    linked = [("big", i, 0) for i in range(1000)]
    rows = spark.createDataFrame([*linked, ("big", 1000, 1000), ("done", 1, 0), ("done", 2, 0)], "key string, id long, component long")
    assert [tuple(r) for r in near_dedup._open_buckets(rows).collect()] == [("big", 0, 0, 1001)]


def test_repeated_lines(spark):
    rows = [(d, None if t is None else t.replace(" w1 ", "\n")) for d, t in documents(n=60)]
    lines = [((key(d), i), {w for w in line.split(" ") if w}) for d, t in rows for i, line in enumerate((t or "").split("\n"))]
    found = {}
    for place, a in lines:
        if a and any(other < place and 100 * len(a & b) >= 75 * len(a | b) for other, b in lines):
            found.setdefault(place[0], set()).add(place[1])
    expected = [(None if d == LOWEST else d, len(n), sorted(n)) for d, n in found.items()]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert as_rows(line_dedup.count_repeated_lines(frame)) == sorted(expected, key=str)
    left = Counter(r.doc_id for r in line_dedup.remove_repeated_lines(frame.selectExpr("*", "1 AS set", "'x' AS line")).collect())
    assert left == Counter(d for d, _ in rows)


def test_word_counts_stay_out_of_plans(spark):
    frame = spark.createDataFrame([(1, "a b\na"), (2, "a  a a")], SCHEMA)
    counts = frame.select(line_dedup._frequencies(Workspace(spark, "test"), frame).alias("levels"))
    levels = counts.first().levels
    assert len(levels) == 1 << line_dedup.GROUP_BITS
    assert sorted(level for level in levels if level) == [1, 3]
    assert len(counts._jdf.queryExecution().toString()) < 20_000


def test_long_lines_are_told_apart_by_their_sketches(spark):
    lines = {"whole": range(120), "near": range(10, 120), "short": range(40), "other": range(500, 620)}
    frame = spark.createDataFrame([(k, list(v)) for k, v in lines.items()], "id string, words array<long>")
    frame = frame.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    size = F.size("words")
    sketches = frame.select("id", size.alias("size"), line_dedup._parity("words").alias("bits"), line_dedup._odd_parity("words", size).alias("odd"))
    pairs = line_dedup._sided(sketches, "a").crossJoin(line_dedup._sided(sketches, "b"))
    for r in pairs.withColumn("apart", line_dedup._bits_apart()).collect():
        assert r.apart <= len(set(lines[r.id_a]) ^ set(lines[r.id_b]))
        if {r.id_a, r.id_b} == {"whole", "other"}:
            assert 175 * r.apart > 25 * (r.size_a + r.size_b)


def test_very_long_lines_are_told_apart_by_their_sketches(spark):
    lines = {"whole": range(300), "near": range(25, 300), "short": range(90), "other": range(500, 800)}
    frame = spark.createDataFrame([(k, list(v)) for k, v in lines.items()], "id string, words array<long>")
    frame = frame.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    size = F.size("words")
    sketches = frame.select("id", size.alias("size"), line_dedup._parity("words").alias("bits"), line_dedup._odd_parity("words", size).alias("odd"), *line_dedup._quarter_parities("words", size))
    pairs = line_dedup._sided(sketches, "a").crossJoin(line_dedup._sided(sketches, "b"))
    for r in pairs.withColumn("apart", line_dedup._quarter_bits_apart()).collect():
        assert r.apart <= len(set(lines[r.id_a]) ^ set(lines[r.id_b]))
        if {r.id_a, r.id_b} == {"whole", "other"}:
            assert 175 * r.apart > 25 * (r.size_a + r.size_b)


def test_large_group_of_line_variants(spark):
    vary = lambda i: {f"{'w' * (j % 9 + 1)}{j}" for j in range(24) if j not in (i % 24, i // 24)} | {f"other{i % 7}"}
    sets = [vary(i) for i in range(300)]
    expected = [i for i, a in enumerate(sets) if any(100 * len(a & b) >= 75 * len(a | b) for b in sets[:i])]
    frame = spark.createDataFrame([(i, " ".join(sorted(a))) for i, a in enumerate(sets)], SCHEMA)
    assert sorted(r.doc_id for r in line_dedup.count_repeated_lines(frame).collect()) == expected


def test_lines_with_many_candidates_need_few_of_them(spark, monkeypatch):
    pick, rare, common = random.Random(1), [f"rare{i}" for i in range(24)], [f"common{i}" for i in range(120)]
    # The earliest lines that hold a rare word resemble none of the variants that follow.
    others = [{*pick.sample(rare, 12), *pick.sample(common, 30)} for _ in range(600)]
    variants = [{*pick.sample(rare, 23), f"own{i}"} for i in range(300)]
    sets = [*others, *variants]
    expected = [i for i, a in enumerate(sets) if any(100 * len(a & b) >= 75 * len(a | b) for b in sets[:i])]
    compared, confirmed = [], line_dedup._confirmed

    def count_pairs(*args):
        compared.extend(a.count() for a in args if isinstance(a, DataFrame) and set(a.columns) == {"rank_a", "rank_b"})
        return confirmed(*args)

    monkeypatch.setattr(line_dedup, "_confirmed", count_pairs)
    copies = (len(sets), "\n".join([" ".join(common)] * 4000))
    frame = spark.createDataFrame([*((i, " ".join(sorted(a))) for i, a in enumerate(sets)), copies], SCHEMA)
    assert sorted(r.doc_id for r in line_dedup.count_repeated_lines(frame).collect()) == [*expected, len(sets)]
    assert sum(compared) < 20 * len(variants), compared


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (suffix_dedup.byte_digests, passage_dedup.passage_digests, near_dedup.near_duplicates, line_dedup.count_repeated_lines):
        assert run(none).count() == 0
