"""Passages that stand in more than one place of a corpus, found byte by byte with sorted suffixes.

Sorting all suffixes of a corpus would move each byte hundreds of times. Only suffixes at anchors are sorted: places
that a text's own content picks, so that any two equal strings of the wanted length hold an anchor at the same
distance from their start. Of those, only the ones whose next bytes occur again can start a repeat. They are sorted
where they stand, exchanged as front-coded runs, and merged with loser trees that keep the common prefixes. Around
anchors that share a long prefix, every string of the wanted length is compared, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.llm.arrow_groups import whole_groups
from rackhouse.llm.shingles import mix
from rackhouse.llm.suffix_merge import front_coded, merged
from rackhouse.operators.series import bounded_broadcast
from rackhouse.session import cut_lineage

LENGTH = 400
# Bytes whose hash decides where anchors lie.
GRAM = 24
# Anchors whose suffixes a task sorts at a time, and those that meet in one merge, on average.
RUN_ANCHORS = 40_000
MERGE_ANCHORS = 20_000
# Anchors whose surroundings are compared at a time; a larger group that shares a prefix stays together.
COMPARE_ANCHORS = 4_096
BROADCAST_TEXTS = 1_000_000
BROADCAST_PREFIXES = 1_000_000
# Places of candidates that may travel to the texts' tasks (about 40 MB); more are joined by a shuffle.
BROADCAST_PLACES = 8_000_000
_CHUNK_BYTES = 400_000

_ANCHORS_SCHEMA = "key BIGINT, doc_id BIGINT, places ARRAY<INT>, prefixes ARRAY<BIGINT>"
_RUNS_SCHEMA = ("part BIGINT, shared ARRAY<INT>, rests ARRAY<BINARY>, lefts ARRAY<BINARY>, keys ARRAY<BIGINT>, "
                "places ARRAY<INT>")
_SPANS_SCHEMA = "key BIGINT, start INT, end INT"
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each full window of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    up_to = np.minimum.accumulate(rows, axis=1).ravel()
    down_to = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(down_to[:n], up_to[width - 1:width - 1 + n])


def _anchors_of(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place, and hash of the next ``length - length // 2`` bytes of every anchor.

    An anchor is the leftmost smallest hash among the first ``length // 2`` places of some string of ``length``.
    """
    reach, gram = length // 2, min(GRAM, length - length // 2)
    data = np.frombuffer(b"".join(texts), np.uint8)
    powers, inverses = _powers(1 << max(19, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[:len(data)], dtype=np.uint64)])
    at = np.arange(len(data) - gram + 1, dtype=np.uint64)
    hashes = mix((sums[gram:] - sums[:-gram]) * inverses[:len(at)])
    least = _window_minima(hashes >> np.uint64(32) << np.uint64(32) | at, reach)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts, ends, strict=True)])
    found = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    found = found[np.diff(found, prepend=-1) != 0]
    prefixes = mix((sums[found + length - reach] - sums[found]) * inverses[found]).view(np.int64)
    number = np.searchsorted(ends, found, side="right")
    return number, found - starts[number], prefixes


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            keys, texts, numbers, size = batch.column("key"), [], [], 0
            for i in range(batch.num_rows + 1):
                if i < batch.num_rows:
                    text = batch.column("text")[i].as_py().encode()
                    if len(text) >= length:
                        texts.append(text)
                        numbers.append(i)
                        size += len(text)
                if texts and (size > _CHUNK_BYTES or i == batch.num_rows):
                    number, place, prefix = _anchors_of(texts, length)
                    bounds = np.searchsorted(number, np.arange(len(texts) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        keys.take(pa.array(numbers)), ids.take(pa.array(numbers)),
                        pa.ListArray.from_arrays(bounds, place.astype(np.int32)),
                        pa.ListArray.from_arrays(bounds, prefix)], ["key", "doc_id", "places", "prefixes"])
                    texts, numbers, size = [], [], 0
    return run


def _sorted_runs(length: int, parts: int):
    """Front-coded runs of the suffixes at candidate places, by part; equal prefixes go to one part."""
    reach = length // 2

    def coded(by_part: dict[int, list[tuple[bytes, bytes, int, int]]]) -> Iterator[pa.RecordBatch]:
        for part, suffixes in by_part.items():
            suffixes.sort()
            texts, lefts, keys, places = zip(*suffixes, strict=True)
            shared, rests = front_coded(list(texts))
            row = ([part], [shared], [rests], [lefts], [keys], [places])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, _RUN_TYPES, strict=True)], _RUN_NAMES)
        by_part.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part, size = {}, 0
        for batch in batches:
            for key, text, places, prefixes in zip(*(batch.column(c) for c in ("key", "text", "places", "prefixes")), strict=True):
                data, name = text.as_py().encode(), key.as_py()
                for place, prefix in zip(places.as_py(), prefixes.as_py(), strict=True):
                    by_part.setdefault(prefix % parts, []).append(
                        (data[place:place + length], data[max(0, place - reach + 1):place], name, place))
                    size += 1
                    if size >= RUN_ANCHORS:
                        yield from coded(by_part)
                        size = 0
        yield from coded(by_part)
    return run


_RUN_NAMES = ["part", "shared", "rests", "lefts", "keys", "places"]
_RUN_TYPES = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int32())]


def _repeated_around(group: list[tuple[bytes, bytes]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats reach to the left and right of each anchor, given the bytes after and before it; -1: none.

    Strings of ``length`` that begin at one distance before their anchors are compared by hash. All of an anchor's
    repeated strings hold the anchor, so their union is one span from the farthest start to the farthest end.
    """
    reach, n = length // 2, len(group)
    width = reach - 1 + length
    data = np.frombuffer(b"".join(left.rjust(reach - 1, b"\0") + right.ljust(length, b"\0") for right, left in group), np.uint8)
    powers, _ = _powers(1 << 19)
    sums = np.zeros((n, width + 1), np.uint64)
    np.cumsum(data.reshape(n, width) * powers[:width], axis=1, out=sums[:, 1:])
    lefts, rights = np.array([len(left) for _, left in group]), np.array([len(right) for right, _ in group])
    farthest_left, farthest_right = np.full(n, -1), np.full(n, -1)
    for before in range(reach):
        whole = np.flatnonzero((lefts >= before) & (rights >= length - before))
        strings = sums[whole, reach - 1 - before + length] - sums[whole, reach - 1 - before]
        order = np.argsort(strings)
        equal = np.diff(strings[order]) == 0
        again = whole[order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]] if len(whole) else whole
        farthest_left[again] = before
        new = again[farthest_right[again] < 0]
        farthest_right[new] = length - before
    return farthest_left, farthest_right


def _merge_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield from _spans_of_part(table.slice(a, b - a).to_pylist(), length)
    return run


def _spans_of_part(runs: list[dict], length: int) -> Iterator[pa.RecordBatch]:
    prefix = length - length // 2
    waiting: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
    group: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
    texts, members = [b""] * len(runs), 0

    def compared() -> pa.RecordBatch:
        """Spans of the anchors that wait; those with equal surroundings are compared as two at most."""
        around = [x for x, places in waiting.items() for _ in places[:2]]
        owners = [p for places in waiting.values() for p in ([places[:1], places[1:]] if len(places) > 1 else [places])]
        left, right = _repeated_around(around, length)
        rows = [(key, place - left[i], place + right[i]) for i in np.flatnonzero(left >= 0) for key, place in owners[i]]
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True) if rows else ([], [], []), (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["key", "start", "end"])

    for shared, number, at in merged([(r["shared"], r["rests"]) for r in runs]):
        own = runs[number]
        texts[number] = texts[number][:own["shared"][at]] + own["rests"][at]
        if shared < prefix:
            if members > 1:
                waiting.update(group)
            if len(waiting) >= COMPARE_ANCHORS:
                yield compared()
            group, members = {}, 0
        group.setdefault((texts[number], own["lefts"][at]), []).append((own["keys"][at], own["places"][at]))
        members += 1
    if members > 1:
        waiting.update(group)
    if waiting:
        yield compared()


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key`` and ``spans`` (start and end in bytes) of the texts that hold repeated strings of ``length`` bytes.

    ``docs`` has doc_id, text and key, a hash of the text. A span is a maximal run of bytes inside strings that also
    begin somewhere else, in this or another text. A text that occurs twice is one span as a whole.
    """
    texts = docs.select("key", "doc_id", "text")
    anchors = texts.mapInArrow(_find_anchors(length), _ANCHORS_SCHEMA)
    # of copies one text takes part; the others are repeats anyway
    anchors = cut_lineage(anchors.groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "places", "prefixes")).alias("one")))
    each = anchors.select("key", F.col("one.doc_id").alias("doc_id"), F.explode(F.arrays_zip("one.places", "one.prefixes")).alias("at")).select(
        "key", "doc_id", F.col("at.places").alias("place"), F.col("at.prefixes").alias("prefix"))
    again = cut_lineage(each.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("prefix"))
    # kept apart from the count's partitions, so that a prefix with very many places can be split or needs no shuffle
    candidates = cut_lineage(each.join(bounded_broadcast(again, BROADCAST_PREFIXES), "prefix").groupBy("key", "doc_id").agg(
        F.collect_list("place").alias("places"), F.collect_list("prefix").alias("prefixes")))
    n_places = candidates.agg(F.sum(F.size("places"))).first()[0] or 0
    if n_places <= BROADCAST_PLACES:
        candidates = bounded_broadcast(candidates, BROADCAST_TEXTS)
    own = candidates.withColumnRenamed("key", "k").withColumnRenamed("doc_id", "d")
    parts = max(1, n_places // MERGE_ANCHORS)
    runs = texts.join(own, (F.col("key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("d"))).select("key", "text", "places", "prefixes")
    runs = runs.mapInArrow(_sorted_runs(length, parts), _RUNS_SCHEMA)
    found = runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_merge_runs(length), _SPANS_SCHEMA)
    partial = found.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    union = F.aggregate("spans", F.array().cast("array<struct<start: int, end: int>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end")))
    copied = anchors.filter("copies > 1").select("key", whole.alias("spans"))
    return cut_lineage(partial.join(copied, "key", "left_anti").select("key", union.alias("spans")).unionByName(copied))


def _cut(text: str, spans: list[dict]) -> bytes:
    data, kept, at = text.encode(), [], 0
    for span in spans:
        kept.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]])


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """The documents as ``doc`` with the repeated spans of their texts, null if there are none."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc", text.alias("text"), F.xxhash64(text).alias("key"))
    spans = repeated_spans(packed.select("key", F.xxhash64("doc.doc_id").alias("doc_id"), "text"), length)
    return packed.join(bounded_broadcast(spans, BROADCAST_TEXTS), "key", "left")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``.

    A character that is cut in part goes as a whole. Documents stay even if nothing of their text does; null texts
    stay null.
    """
    kept = F.arrow_udf(lambda texts, spans: pa.array(
        [None if s is None else _cut(t.as_py(), s).decode(errors="ignore") for t, s in zip(texts, spans.to_pylist(), strict=True)],
        pa.string()), "string")
    touched = F.col("spans").isNotNull()
    found = _with_spans(docs, length).select("doc", F.when(touched, kept(F.when(touched, F.col("text")), "spans")).otherwise(F.col("doc.text")).alias("kept"))
    return found.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


_CUT_SCHEMA = "n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING"


def _cut_digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans.to_pylist(), strict=True):
        if found is None:
            rows.append(None)
            continue
        kept, size = _cut(text.as_py(), found), len(text.as_py().encode())
        rows.append({"n_removed": size - len(kept), "n_spans": len(found), "kept_sha256": hashlib.sha256(kept).hexdigest()})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document inside passages of 400 bytes that occur elsewhere, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    touched = F.col("spans").isNotNull()
    found = _with_spans(docs, LENGTH).select(
        "doc.doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha256"),
        F.arrow_udf(_cut_digests, _CUT_SCHEMA)(F.when(touched, F.col("text")), "spans").alias("cut"))
    return found.select("doc_id", "n_bytes", F.coalesce("cut.n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
                        F.coalesce("cut.n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
                        F.coalesce("cut.kept_sha256", "sha256").alias("kept_sha256"))
