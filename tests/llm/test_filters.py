"""Filters, scores and shards: exact counts, guarantees, and held-out accuracy on made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from parcelscope.llm import decontamination, quality_rules, secret_scan, sharding, toxicity
from tests.llm.texts import SCHEMA, as_rows, documents


def test_leaks_with_short_items(spark):
    rows = documents()
    items = [(1, rows[0][1]), (2, "w1 w2"), (3, None), (4, " ".join(rows[5][1].split()[:12]))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, t in items:
        w = split(t)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    expected = []
    for d, t in rows:
        w, hit, found = split(t), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        expected.append((d, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = decontamination.leak_digests(spark.createDataFrame(dict.fromkeys(rows), SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert as_rows(got) == sorted(set(expected), key=str)


def test_secrets_by_form_and_by_randomness(spark):
    rnd = random.Random(3)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    plain = [(i, " ".join("".join(rnd.choice(["ing", "er", "the", "on"]) for _ in range(10)) for _ in range(20))) for i in range(40)]
    made_up = "".join(rnd.sample(signs, 40))  # a random string made for this test, no real credential
    rows = plain + [(100, f"é😀 API_Key = '{made_up[:9]}'"), (101, f"see {made_up} here"), (102, None), (103, "token=abc")]
    found = {r.doc_id: r for r in secret_scan.secret_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[100].n_assign == 1 and found[100].spans == "assign:3:23"
    assert found[101].spans == "random:4:44"
    assert found[102].spans == found[103].spans == found[5].spans == ""


def test_known_secrets_against_a_plain_scan(spark):
    forms = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    long_enough = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    rnd = random.Random(6)
    # Credentials made up for this test.
    parts = ["token=abc", "Secret: 'abcdef12'", "AKIA" + "A1" * 8, "AKIA12", "0f" * 12, "api_key==" + "9a" * 13, "é😀", "\n", "plain words", "password"]
    rows = [(i, " ".join(rnd.choice(parts) for _ in range(n))) for i, n in enumerate([1, 5, 40, 299, 300, 301, 3000])] + [(90, None), (91, "")]
    found = {r.doc_id: r for r in secret_scan.secret_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text in rows:
        spans = [(m.start(), rank, m.end(), kind) for rank, kind in enumerate(forms) for m in re.finditer(forms[kind], text or "") if long_enough[kind](m)]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[3] == kind for s in spans) for kind in forms]


def test_random_strings_with_few_words_or_many_identifiers(spark):
    rnd = random.Random(4)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = lambda n: "".join(rnd.sample(signs, n))  # random strings made for this test, no real credentials
    few = [(1, f"see {made_up(40)} here"), (2, f"or {made_up(16)}"), (3, "4000123412341234 INTERNATIONALLY internationally")]
    found = {r.doc_id: r.spans for r in secret_scan.secret_digests(spark.createDataFrame(few, SCHEMA)).collect()}
    assert found == {1: "random:4:44", 2: "random:3:19", 3: ""}

    parts = ["order", "status", "seller", "parcel", "report", "customer", "delivery", "month"]
    name = lambda sep: sep.join(rnd.choice(parts) for _ in range(5))
    many = [(i, " ".join([name("") for _ in range(1)] + [name("_") for _ in range(100)])) for i in range(300)]
    many += [(1000 + i, made_up(40)) for i in range(300)]
    found = {r.doc_id: r.spans for r in secret_scan.secret_digests(spark.createDataFrame(many, SCHEMA)).collect()}
    assert sum(found[1000 + i] == "random:0:40" for i in range(300)) > 290
    assert not any(found[i] for i in range(300))


def test_quality_counts_and_guarantee(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(2000)]
    poor = [(5000 + i, " ".join(f"w{i}x{j}***" for j in range(60))) for i in range(200)]
    docs = spark.createDataFrame(good + poor + [(9000, None), (9001, "a b a b a b")], SCHEMA).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(d, 1) for d, _ in good] + [(d, 0) for d, _ in poor[::2]], "doc_id long, quality int")
    verdict = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert all(verdict[d].kept for d, _ in good) and not any(verdict[d].kept for d, _ in poor)
    assert verdict[9000].base_failed and verdict[9000].n_words == 0
    assert (verdict[9001].n_words, verdict[9001].word_chars, verdict[9001].n_repeat_words) == (6, 6, 6)
    few = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels.limit(50)).collect()}
    assert few[5000]  # too few labels to prove a cutoff


def test_quality_cutoffs_in_small_strata(spark):
    langs = ["de", "en", "es", "fr"]
    words = lambda i, tail: " ".join(f"{'W' if (i + j) % 9 == 0 else 'w'}{i}x{j}{tail}" for j in range(60))
    rows = [(i, words(i, "***" if i % 10 == 0 else ""), langs[i // 10 % 4]) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    for share in (1, 9):  # all documents labelled, or nearly all
        labels = docs.where(f"{share} = 1 or doc_id % 90 > 0").selectExpr("doc_id", "cast(doc_id % 10 > 0 as int) AS quality")
        assert {r.doc_id for r in quality_rules.judge(docs, labels).where("not kept").collect()} == {i for i in range(0, 1200, 10)}


def test_binomial_tail():
    assert abs(quality_rules.at_most(1, 3, 0.5) - 0.5) < 1e-12
    assert quality_rules.at_most(3, 3, 0.1) == 1.0


def test_toxicity_on_unseen_words(spark):
    rnd = random.Random(1)
    neutral = ["ba", "de", "ki", "lo", "mu", "ra", "se"]
    word = lambda: "".join(rnd.choice(neutral) for _ in range(4))
    text = lambda bad: " ".join([word() for _ in range(40)] + [f"grulf{rnd.choice(neutral)}{rnd.choice(neutral)}" for _ in range(4 * bad)])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_documents(table.drop("toxic"), table.drop("text")).join(table, "doc_id").where("held_out").collect()
    assert len(scores) > 100 and sum(r.predicted == r.toxic for r in scores) / len(scores) > 0.97
    none = toxicity.score_documents(spark.createDataFrame([(1, None)], SCHEMA), table.drop("text").limit(0)).first()
    assert 0 <= none.score <= 1


def test_shards_fit_even_with_one_key(spark):
    docs = spark.range(3000).select((F.col("id") % 2).alias("doc_id"), F.lit("x" * 100).alias("text"))
    shards = sharding.assign_shards(docs, limit=5000).groupBy("shard", "depth", "shard_bytes").agg(F.sum("n_bytes").alias("n")).collect()
    assert sum(s.n for s in shards) == 300_000
    assert all(s.n == s.shard_bytes <= 5000 and len(s.shard) == s.depth for s in shards)
    assert not any(a.shard != b.shard and b.shard.startswith(a.shard) for a in shards for b in shards)
    assert sharding.assign_shards(docs.limit(0)).count() == 0
