"""Token counts with a cache of what has been counted before.

A count depends only on the text and the tokenizer, so it is stored under two digests: one of the text and one of
the tokenizer's file. Counting joins the documents' digests to the stored counts, encodes each distinct text that
has none, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.session import scratch_path
from rackhouse.sources.sinks import read_if_exists

CACHE_SCHEMA = "digest BINARY, tokenizer STRING, n_tokens BIGINT"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# A byte-level split never joins a blank that begins a word to what stands before it.
_WORD_START = re.compile(r" (?=\S)")
# Distinct words whose counts a task keeps in memory at a time.
_KEPT_WORDS = 500_000


class _WordCounts(dict):
    """Tokens by word, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], int]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = n = self.encode(word)
        return n


def _byte_level_splits(model: dict) -> bool:
    """Whether the tokenizer treats words apart: byte-level split, no normaliser, nothing put before a text."""
    split = model.get("pre_tokenizer") or {}
    return (model.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space", False))


@lru_cache(maxsize=2)
def _counter(name: str, data: bytes) -> Callable[[str], int]:
    """A function from text to its number of tokens, without special tokens added, truncation or padding."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda text: len(pieces.encode(text))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    model = json.loads(data)
    if not _byte_level_splits(model):
        return encode
    special = re.compile("|".join(re.escape(t["content"]) for t in model.get("added_tokens", [])) or r"(?!)")
    known = _WordCounts(encode)

    def count(text: str) -> int:
        if special.search(text):
            return encode(text)
        first, *words = _WORD_START.split(text)
        return encode(first) + sum([known[w] for w in words])

    known.encode = lambda word: encode(" " + word)
    return count


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Name and content of a tokenizer's file (a few MB), read where the job is started."""
    with open(path, "rb") as file:
        return os.path.basename(path), file.read()


def _encode(texts: DataFrame, name: str, data: bytes, version: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name, shared.value)
        for batch in batches:
            counts = [count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "digest": batch.column("digest"), "tokenizer": [version] * len(counts), "n_tokens": pa.array(counts, pa.int64())})

    return texts.select("digest", "text").mapInArrow(run, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """``docs`` (with a ``text`` column) as a struct ``doc``, with n_bytes and n_tokens.

    ``cache`` is a folder in shared storage; give the same one again and only new texts are encoded. Null counts as
    the empty text, which has no tokens. Copies of a text are encoded once. Two runs that append the same texts at
    the same time do no harm: counts are read as one row per digest.
    """
    name, data = read_tokenizer(tokenizer_path)
    version = hashlib.sha256(name.encode() + b"\0" + data).hexdigest()
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    # one text per digest, combined before the shuffle so that a frequent text reaches it once per task
    texts = rows.select("digest", text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    stored = read_if_exists(docs.sparkSession, cache, CACHE_SCHEMA)
    if stored is not None:
        texts = texts.join(stored.filter(F.col("tokenizer") == version).select("digest"), "digest", "left_anti")
    _encode(texts, name, data, version).write.mode("append").parquet(cache)
    counts = (docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))
    return rows.join(counts, "digest").select("doc", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None,
                    cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 512 tokens.

    The tokenizer defaults to the byte-level one in the folder named by ``TOKENIZER_DIR``. Without ``cache`` the
    counts go to a new folder under the shared checkpoint folder.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, path, cache or scratch_path(spark, "token-counts")).select(
        "doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
