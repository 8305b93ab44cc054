"""Toxicity from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and digits used as letters replaced, other
characters blanked. One Aho-Corasick automaton then finds the lexicon's word beginnings. Each word found adds its
term's weight, unless it stands in an exception phrase such as "trash can", and the sum is set against the number of
words that a toxic text of this length would have in the lexicon.

Weights are log ratios of a term's rate in toxic and in clean labelled documents. Word beginnings rather than words
are counted, so that inflected forms share a weight. A word counts once per document, so that repeated lines have no
more say than others.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.llm.labels import held_out, training_rows

# Insults known without labels, and their weight until labelled documents say otherwise.
TERMS = ("bastard", "clown", "crap", "disgusting", "dumb", "filthy", "idiot", "imbecile", "jerk", "loser", "moron",
         "pathetic", "scum", "shut up", "stupid", "trash", "vermin", "worthless")
TERM_WEIGHT = 4.0
EXCEPTIONS = ("clown fish", "clownfish", "idiot proof", "loser bracket", "pathetic fallacy", "trash bag", "trash bin",
              "trash can", "worthless check")

THRESHOLD = 0.7
# A learned term occurs in so many toxic documents, is so much likelier there (log ratio), and so surely (log-likelihood ratio).
MIN_DOCUMENTS, MIN_WEIGHT, MIN_EVIDENCE = 3, 1.5, 20.0
# Least share of the toxic documents that a learned term occurs in. It bounds the lexicon however many documents are labelled.
MIN_SHARE = 1e-5
STEM_LENGTHS = range(3, 11)

_LOOKALIKES = str.maketrans("абвеһіјкмнорѕтухԁαβεικνορτυχ", "abbehijkmhopstyxdabeiknoptux")
# Characters that need a closer look: marks and letters outside Latin.
_UNUSUAL = re.compile("[\u0080-\u00bf\u0370-\u052f\u2000-\u303f]")
_MARKS = re.compile("[\u0080-\u00bf\u2000-\u303f]")
_DIGITS = dict(zip(b"013457@$", b"oieastas", strict=True))
_BYTES = bytes(_DIGITS.get(b, b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32) for b in range(256))
_STATS_SCHEMA = "stem STRING, documents BIGINT, toxic BIGINT, clean BIGINT"
_KEPT_WORDS = 60_000


@dataclass(frozen=True)
class Lexicon:
    """Weights by folded word beginning, lexicon words expected per word of toxic text, and log odds before reading."""

    weights: tuple[tuple[str, float], ...]
    rate: float = 0.01
    prior: float = -2.0
    exceptions: tuple[str, ...] = EXCEPTIONS


def folded_words(text: str | None) -> list[str]:
    """Words in lower case, with look-alikes and digits as the letters they stand for."""
    text = (text or "").lower()
    if _UNUSUAL.search(text):
        text = _MARKS.sub(" ", text.translate(_LOOKALIKES))
    return text.encode().translate(_BYTES).decode().split()


def fold(text: str | None) -> str:
    """The folded words with a blank before each and one at the end."""
    return f" {' '.join(folded_words(text))} "


def _stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each document by their beginnings and label; the empty one stands for all words and documents."""
    documents, words = Counter(), {0: Counter(), 1: Counter()}

    def counted() -> pa.RecordBatch:
        totals = {0: Counter(), 1: Counter()}
        for label, found in words.items():
            for word, n in found.items():
                totals[label][""] += n
                for stem in _stems(word):
                    totals[label][stem] += n
            found.clear()
        stems = list({*totals[0], *totals[1], *documents})
        columns = [stems, *([c[s] for s in stems] for c in (documents, totals[1], totals[0]))]
        documents.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 3), strict=True)],
            ["stem", "documents", "toxic", "clean"])

    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
            found = set(folded_words(text.as_py()))
            words[label.as_py()].update(found)
            if label.as_py():
                documents.update({s for w in found for s in _stems(w)} | {""})
        if sum(map(len, words.values())) > _KEPT_WORDS:
            yield counted()
    yield counted()


def _surest_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stems of which none begins another, from rows with the surest first among those that begin alike."""
    kept: set[str] = set()
    beginnings: set[str] = set()
    group = None
    for batch in batches:
        chosen = []
        for i, stem in enumerate(batch.column("stem").to_pylist()):
            if stem[:STEM_LENGTHS[0]] != group:
                group = stem[:STEM_LENGTHS[0]]
                kept.clear()
                beginnings.clear()
            if stem not in beginnings and not any(stem[:n] in kept for n in range(1, len(stem))):
                kept.add(stem)
                beginnings.update(stem[:n] for n in range(1, len(stem) + 1))
                chosen.append(i)
        yield batch.take(pa.array(chosen, pa.int64()))


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from all labelled documents that are not held out, on top of the terms known without labels.

    Of terms that begin alike the surest is kept, and only those kept reach the driver.
    """
    counts = training_rows(docs, labels, "toxic").select("text", "label").mapInArrow(_count_stems, _STATS_SCHEMA)
    counts = counts.groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("documents", "toxic", "clean")]).filter(
        (F.col("documents") >= MIN_DOCUMENTS) | (F.col("stem") == "")).persist()
    total = counts.filter("stem = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        counts.unpersist()
        return Lexicon(tuple((f" {fold(t).strip()}", TERM_WEIGHT) for t in TERMS))
    toxic_words, clean_words = float(total["toxic"]), float(total["clean"])
    toxic, clean = F.col("toxic"), F.col("clean")
    weight = F.log((toxic + 0.5) / toxic_words) - F.log((clean + 0.5) / clean_words)
    share = (toxic + clean) / (toxic_words + clean_words)
    evidence = 2 * (toxic * F.log(toxic / (share * toxic_words))
                    + F.when(clean > 0, clean * F.log(clean / (share * clean_words))).otherwise(0.0))
    likely = (counts.filter((F.col("stem") != "") & (toxic > 0) & (F.col("documents") >= MIN_SHARE * total["documents"]))
              .withColumns({"weight": weight, "evidence": evidence, "group": F.substring("stem", 1, STEM_LENGTHS[0])})
              .filter((F.col("weight") >= MIN_WEIGHT) & (F.col("evidence") >= MIN_EVIDENCE)))
    likely = likely.repartition("group").sortWithinPartitions("group", F.desc("evidence"), F.desc(F.length("stem")), "stem")
    surest = likely.select("stem", "toxic", "clean", "weight").mapInArrow(
        _surest_stems, "stem STRING, toxic BIGINT, clean BIGINT, weight DOUBLE").collect()
    counts.unpersist()
    kept = {row["stem"]: row["weight"] for row in surest}
    beginnings = {stem[:n] for stem in kept for n in range(1, len(stem) + 1)}
    toxic_hits, clean_hits = sum(row["toxic"] for row in surest), sum(row["clean"] for row in surest)
    for term in (fold(t).strip() for t in TERMS):
        if term not in beginnings and not any(term[:n] in kept for n in range(1, len(term))):
            kept[term] = TERM_WEIGHT
    rate = max(toxic_hits / toxic_words - clean_hits / clean_words, 0.001)
    return Lexicon(tuple((f" {s}", w) for s, w in sorted(kept.items())), rate, math.log(toxic_words / clean_words))


@lru_cache(maxsize=2)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Weight and length by term; exception phrases have no weight."""
    automaton = ahocorasick.Automaton()
    for phrase in map(fold, lexicon.exceptions):
        automaton.add_word(phrase, (None, len(phrase)))
    for term, weight in lexicon.weights:
        automaton.add_word(term, (weight, len(term)))
    automaton.make_automaton()
    return automaton


def _found(folded: str, lexicon: Lexicon) -> dict[str, float]:
    """Weights of the words that begin with a term and stand outside exception phrases."""
    hits = [(end - length + 1, end, weight) for end, (weight, length) in _automaton(lexicon).iter(folded)]
    excepted = sorted((start, end) for start, end, weight in hits if weight is None)
    starts, reach = [start for start, _ in excepted], [0, *accumulate((end for _, end in excepted), max)]
    # a term is excepted if a phrase that starts no later reaches beyond it
    return {folded[start + 1:folded.index(" ", end)]: weight for start, end, weight in hits
            if weight is not None and reach[bisect_right(starts, start)] <= end}


def score_text(text: str | None, lexicon: Lexicon) -> float:
    """Probability that a text is toxic; a text without words has the odds of any other."""
    words = folded_words(text)
    odds = sum(_found(f" {' '.join(words)} ", lexicon).values()) - lexicon.rate * len(set(words)) + lexicon.prior
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column; null reads as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(t.as_py(), lexicon) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)


def reject_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return docs.filter(toxicity(F.col("text"), lexicon) < threshold)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out when the weights were learned."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    lexicon = learn(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
