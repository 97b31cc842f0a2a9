"""The stages from raw documents to token ids on documents that share an id or have none."""

import random

import corpus_pipeline


def test_documents_are_dropped_one_by_one(spark, tmp_path):
    rnd = random.Random(2)
    text = lambda: " ".join("".join(rnd.choice("abdeiklmnorstu") for _ in range(6)) for _ in range(80))
    clean, leaked, copied = [text() for _ in range(4)], text(), text()
    rows = [(None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (None, "too short"), (7, "short"), (None, leaked), (7, leaked[:-7])]
    rows += [(None, copied.replace(" ", "\n", 1)), (None, copied + " end"), (7, copied + " stop")]
    docs = spark.createDataFrame([(d, t, "en", len(t), d) for d, t in rows], "doc_id long, text string, lang string, n_chars long, `page-url` long")
    spark.createDataFrame([(1, " ".join(leaked.split()[20:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ["keep_good", "keep_one_of_each", "drop_benchmark_leaks"]
    for i, name in enumerate(names):
        getattr(corpus_pipeline, name)(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
    assert docs.columns == ["doc_id", "text", "lang", "n_chars", "page-url", corpus_pipeline.NUMBER]
    assert all(r["page-url"] == r.doc_id for r in docs.collect())
    left = sorted(r.text for r in docs.collect())
    assert [t for t in left if t in clean] == sorted(clean)
    assert len(left) == 5 and sum(copied[10:] in t for t in left) == 1
