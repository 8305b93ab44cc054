"""Token counts against the tokenizer library itself, and reuse of stored counts."""

import os
import random

import pytest

from rackhouse.llm import token_counts

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id BIGINT, text STRING, digest STRING"


def texts():
    rng = random.Random(3)
    parts = ["word", "été", " ", "  ", "\n", "\t", " ", "'s", "don't", "12", "…", "<|endoftext|>", "<|end", "日本語", "　", "!", "\r\n", "𝒳"]
    return [None, "", " ", "long " * 30_000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(600)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        count = SentencePieceProcessor(model_file=path).encode
        count = lambda t, encode=count: len(encode(t))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts() * 2)], SCHEMA)
    got = token_counts.count_tokens(docs, path, f"{scratch}/counts").collect()
    assert len(got) == 2 * len(texts())
    for r in got:
        assert r["n_tokens"] == count(r["doc"]["text"] or ""), r["doc"]["text"][:80]
        assert r["n_bytes"] == len((r["doc"]["text"] or "").encode())


def test_only_new_texts_are_encoded(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = lambda: spark.read.parquet(f"{scratch}/counts").count()
    docs = lambda *t: spark.createDataFrame([(i, x, None) for i, x in enumerate(t)], SCHEMA)
    token_counts.count_tokens(docs("one", "two", "two", None), path, f"{scratch}/counts")
    assert stored() == 3
    again = token_counts.count_tokens(docs("two", "three", ""), path, f"{scratch}/counts")
    assert stored() == 4 and again.count() == 3
    assert token_counts.count_tokens(docs(), path, f"{scratch}/counts").count() == 0
