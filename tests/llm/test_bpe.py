"""Byte-level BPE against the public tokenizer library, and exact round trips."""

import base64
import random

import tiktoken

from parcelscope.llm import bpe
from tests.llm.texts import SCHEMA

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_same_ids_and_round_trip(spark):
    path = bpe.ranks_path()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    signs = "aab bc  \n\t''''srtvelmd!?12é ñ中 　😀ẞ"
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randrange(40))) for _ in range(3000)]
    texts += ["a" * 500, "ab" * 3000, " " * 300, "'s" * 200, "", "x'sy's 's\n's", None, "<|endoftext|>"]
    vocabulary = bpe.load(spark, path)
    rows = bpe.decode(bpe.encode(spark.createDataFrame(list(enumerate(texts)), SCHEMA), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.data) == text.encode()
        assert not row.ids or row.ends[-1] == len(text.encode())
