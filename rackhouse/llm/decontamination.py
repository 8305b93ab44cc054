"""Finding benchmark questions and answers inside training documents.

All windows of ten consecutive words of the benchmark items go into one Aho-Corasick automaton. Each document is
scanned once, as normalised words, and the hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table

WINDOW = 10
# Bytes of benchmark text in one automaton; a larger benchmark is scanned for in parts of this size.
PART_BYTES = 16_000_000

# Bytes of words: digits, letters in lower case, and everything outside ASCII. All others part words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")


def words_of(text: str | None) -> list[bytes]:
    """Normalised words as UTF-8 bytes."""
    return (text or "").encode().translate(_FOLD).split()


def _line(words: list[bytes]) -> str:
    """Words with a blank on both sides; one character per byte keeps the scan's strings small."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


@lru_cache(maxsize=4)
def _automaton(items: tuple[tuple[int, str], ...], window: int) -> ahocorasick.Automaton | None:
    found: dict[str, tuple[int, set[int]]] = {}
    for number, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            found.setdefault(_line(words[i:i + size]), (size, set()))[1].add(number)
    if not found:
        return None
    automaton = ahocorasick.Automaton()
    for key, (size, numbers) in found.items():
        automaton.add_word(key, (size, tuple(numbers)))
    automaton.make_automaton()
    return automaton


def _find(words: list[bytes], automaton: ahocorasick.Automaton | None) -> list[tuple[int, int, int]]:
    """(first word, last word, item number) of every occurrence."""
    if automaton is None or not words:
        return []
    line = _line(words)
    hits = list(automaton.iter(line))
    if not hits:
        return []
    blanks = [i for i, c in enumerate(line) if c == " "]
    return [(last - size, last - 1, number) for end, (size, numbers) in hits
            for last in (bisect_left(blanks, end),) for number in numbers]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def scan(docs: DataFrame, items: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Benchmark passages in each document.

    ``docs`` has a ``text`` column; ``items`` has ``item_id`` and ``text``. The result has the documents as a
    struct ``doc``, and: n_words; n_hit, the words inside any occurrence; n_run, the words of the longest unbroken
    run of them; item_ids, the items with occurrences (those without an id count as hits but have no entry); spans,
    the character ranges of the hits. An item of
    fewer than ``window`` words is matched as a whole; null and empty texts have no words and match nothing.

    The benchmark is read to the driver in parts of at most ``part_bytes`` (one part in practice), and each part's
    items travel with the tasks that scan for them.
    """
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    packed = packed.select("doc", F.col("doc.text").alias("text"), F.lit(0).alias("n_words"),
                           F.lit(0).alias("n_hit"), F.lit(0).alias("n_run"), F.array().cast("array<string>").alias("item_ids"),
                           F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    wanted = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text IS NOT NULL")
    for part in range(parts):
        rows = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        packed = _scan_part(packed, [(r["item_id"], r["text"]) for r in rows], window)
    return packed.drop("text")


def _scan_part(packed: DataFrame, items: list[tuple[str | None, str]], window: int) -> DataFrame:
    spark = packed.sparkSession
    shared = spark.sparkContext.broadcast((tuple(i for i, _ in items), tuple(enumerate(t for _, t in items))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        automaton = _automaton(texts, window)
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            found = [_document(t.as_py(), automaton, ids, s.as_py(), i.as_py()) for t, s, i in zip(
                columns["text"], columns["spans"], columns["item_ids"], strict=True)]
            for k, name in enumerate(("n_words", "n_hit", "n_run", "item_ids", "spans")):
                columns[name] = pa.array([f[k] for f in found], batch.schema.field(name).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return packed.mapInArrow(run, packed.schema)


def _document(text: str | None, automaton, ids: tuple, spans: list[dict], known: list[str]) -> tuple:
    """n_words, n_hit, n_run, item ids and spans of one text, with what earlier parts of the benchmark found in it."""
    words = words_of(text)
    hits = _find(words, automaton)
    if not hits and not spans:
        return len(words), 0, 0, known, []
    places = [m.span() for m in _WORD.finditer(text)]
    starts = [a for a, _ in places]
    earlier = [(bisect_left(starts, s["start"]), bisect_left(starts, s["end"]) - 1) for s in spans]
    runs = _merged(earlier + [(first, last) for first, last, _ in hits])
    items = sorted({*known, *(ids[n] for _, _, n in hits if ids[n] is not None)})
    sizes = [last - first + 1 for first, last in runs]
    return (len(words), sum(sizes), max(sizes), items,
            [{"start": places[first][0], "end": places[last][1]} for first, last in runs])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that each document holds, and how many of its words they cover."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc.doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.col("n_hit").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
