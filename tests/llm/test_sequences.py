"""Periodic runs, packing and collocations against plain versions, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelscope.llm import collocations, packing, periodic_runs
from tests.llm.texts import SCHEMA, as_rows, documents

words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(w):
    found = []
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q) and not any(w[i : j + q - p] == w[i + p : j + q] for p in range(1, q)):
                found.append((i, j - i + q, q))
            i = j + 1
    return sorted(found)


def repetitive(rnd, longest=400):
    kinds, w = rnd.choice([1, 2, 3, 50]), []
    while len(w) < rnd.choice([10, 100, longest]):
        part = [rnd.randrange(kinds) for _ in range(rnd.choice([1, 2, 7, 9, 15, 16, 17, 33, 60]))]
        w += (part * rnd.randrange(1, 30))[: rnd.randrange(1, 150)]
    return w[:longest]


def test_runs_of_numbers():
    rnd = random.Random(5)
    for _ in range(300):
        w = repetitive(rnd)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(w))] == plain_runs(w)
    assert periodic_runs.find_runs(np.array([], np.int64)).shape == (0, 3)


def test_transform_is_a_convolution():
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(0, periodic_runs.PRIME, (2, 1, 16)).astype(np.uint64)
    product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % np.uint64(periodic_runs.PRIME), inverse=True)
    expected = [sum(int(a[0, i]) * int(b[0, (k - i) % 16]) for i in range(16)) % periodic_runs.PRIME for k in range(16)]
    assert product[0].tolist() == expected


def test_runs_of_texts(spark):
    rnd = random.Random(6)
    rows = documents() + [(7000 + i, "\t ".join(f"w{n}" for n in repetitive(rnd))) for i in range(40)]
    expected = []
    for d, t in rows:
        w = words(t)
        runs = plain_runs(w)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((d, len(w), runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert periodic_runs.run_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_run_by_exact_ratio(spark):
    row = periodic_runs.run_digests(spark.createDataFrame([(1, " ".join(["a"] * 24 + ["b", "c"] * 24)), (2, None)], SCHEMA)).collect()
    assert tuple(row[0])[1:6] == (2, 0, 24, 1, 24000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)


def test_cheapest_cuts():
    rnd = random.Random(2)
    for length in (8, 32):
        for _ in range(200):
            places = [0]
            while len(places) < 30:
                places.append(places[-1] + rnd.randrange(1, length // 2))
            prices = [0] + [rnd.choice([0, 8, 64]) for _ in places[1:]]
            cost = [0] + [10**9] * (len(places) - 1)
            price = lambda n: min([length - n] + [packing.SHORT] * (n < length and n & (n - 1) == 0))
            for i in range(1, len(places)):
                cost[i] = prices[i] + min(cost[j] + price(places[i] - places[j]) for j in range(i) if places[i] - places[j] <= length)
            ends = packing.best_cuts(np.array(places), np.array(prices), length).tolist()
            at = dict(zip(places, prices))
            assert ends[-1] == places[-1]
            assert sum(price(b - a) + at[b] for a, b in zip([0] + ends, ends)) == cost[-1]


def test_packed_documents(spark):
    rnd = random.Random(3)
    odd = [(8000, "ÀB́ it's 3.14\x00x \x00 <|endoftext|> ½ ǅ z"), (8001, "no end " * 3000), (8002, "One. Two! " * 900), (8003, "x" * 5000)]
    rows = [(d, t and re.sub(r"(w\d) ", lambda m: m[1] + rnd.choice([" ", ". "]), t)) for d, t in documents()] + odd
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).coalesce(2)).orderBy("sequence_id", "offset").collect()
    sequences, texts, ids = defaultdict(int), [], []
    for p in pieces:
        assert p.offset == sequences[p.sequence_id] and p.length * 4 == len(p.ids)
        sequences[p.sequence_id] += p.length
        assert p.start == len(ids)
        ids += np.frombuffer(p.ids, np.uint32).tolist()
        if len(ids) == p.doc_tokens:
            texts.append((p.doc_id, ids))
            ids = []
    assert texts == [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END]) for d, t in rows]
    padding = sum(packing.LENGTH - n for n in sequences.values() if n & (n - 1))
    assert max(sequences.values()) <= packing.LENGTH and padding < 0.02 * sum(sequences.values())
    assert packing.piece_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_collocations(rows, top=2000):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            count.update((lang, tuple(w[i : i + k])) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    found, held = defaultdict(list), Counter()
    phrases = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= 10}
    for (lang, p), a in phrases.items():
        for part in (p[:2], p[1:]) if len(p) == 3 else ():
            held[lang, part] = max(held[lang, part], a)
    for (lang, p), a in phrases.items():
        score, k = min((10**6 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p)))
        if 100 * held[lang, p] < 50 * a:
            found[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return [
        (lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
        for lang, best in found.items() for i, (score, a, p, l, r) in enumerate(sorted(best)[:top])
    ]


def test_collocations(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["en", "de", None]), t and re.sub(" ", lambda m: rnd.choice([" ", " ", "\t ", ", ", ".\n"]), t)) for _, t in documents(n=400)]
    rows += [("en", "New York city, New York!"), ("en", "é É É. é")] * 12
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3))
    assert as_rows(got) == sorted(plain_collocations(rows), key=str)
    assert collocations.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


@pytest.mark.parametrize("tile", [4, 1024])
def test_pairs_in_dense_and_sparse_tiles(monkeypatch, tile):
    monkeypatch.setattr(collocations, "TILE", tile)
    a, b = np.random.default_rng(3).geometric(0.1, (2, 3000)) - 1
    assert {(x, y): n for x, y, n in zip(*(c.tolist() for c in collocations.count_pairs(a, b)))} == Counter(zip(a.tolist(), b.tolist()))


def test_scores_of_very_frequent_phrases(spark):
    """Products beyond 64 bits are exact."""
    n = 3_000_000_019
    tables = [[("en", "", 9 * n), ("en", "a", n + 7), ("en", "b", n + 12)], [("en", "a b", n)]]
    frames = [spark.createDataFrame(t, "lang string, phrase string, n long") for t in tables]
    assert collocations.score(frames).select("score").first()[0] == 10**6 * n * n // ((n + 7) * (n + 12))
