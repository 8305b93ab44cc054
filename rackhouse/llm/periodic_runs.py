"""Stretches of a text that repeat a short piece over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that is at least ``MIN_PERIODS``
periods and ``MIN_WORDS`` words long and that no neighbouring word extends. Periods are searched by octaves, from ``P``
to ``2P - 1``. For each octave the document is cut into tiles that grow with ``P`` and overlap. In a tile, boundaries
stand ``2P`` words apart, so that no run slips between them. Two Z-functions at a boundary say for every period of the
octave how far the words after and before it repeat. A run longer than a tile comes out in fragments, which Spark
brings together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackhouse.operators.series import bounded_broadcast
from rackhouse.session import cut_lineage

MIN_PERIODS = 4
MIN_WORDS = 6
# Words that a tile holds at least, and in periods of its octave.
TILE_WORDS, TILE_PERIODS = 8192, 16
# Texts with runs up to this number travel with the tasks; more are joined by a shuffle.
BROADCAST_TEXTS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FRAGMENTS_SCHEMA = "low BIGINT, high BIGINT, period BIGINT, first BIGINT, stop BIGINT"
_FRAGMENTS = pa.schema([(c, pa.int64()) for c in ("low", "high", "period", "first", "stop")])
_COLLAPSED_SCHEMA = "doc_id {}, text STRING, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space."""
    return (text or "").encode().split()


def z_function(s: list[int], upto: int) -> list[int]:
    """For each place before ``upto``, how many values from there on equal those at the start of ``s``."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (upto - 1)
    for i in range(1, upto):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _minimal(ahead: np.ndarray, octave: int) -> np.ndarray:
    """Which periods of the octave are no multiples of a shorter one that holds from the boundary on."""
    minimal = np.ones(octave, bool)
    shorter = np.arange(1, octave)
    for q in shorter[ahead[1:octave] + shorter >= octave]:
        minimal[-(-octave // q) * q - octave:max(0, q + int(ahead[q]) - octave + 1):q] = False
    return minimal


def at_boundary(words: np.ndarray, at: int, octave: int) -> list[tuple[int, int, int]]:
    """Fragments ``(period, first, stop)`` around one boundary: words ``first`` to ``stop - 1`` recur a period later.

    A fragment reaches at most two octaves to each side. Those under two octaves belong to no run.
    """
    reach = 2 * octave
    after = words[at:at + 2 * reach].tolist()
    upto = min(reach, len(after))
    if upto <= octave:
        return []
    ahead = np.array(z_function(after, upto))
    # read backwards: the words before the boundary, a mark that equals no word, and all words before the last period
    before = words[max(0, at - reach):at][::-1].tolist()
    backwards = before + [-1] + words[max(0, at - reach):at + upto][::-1].tolist()
    behind = np.array(z_function(backwards, len(before) + 1 + upto))
    periods = np.arange(octave, upto)
    forth = np.minimum(ahead[periods], reach)
    back = np.minimum(behind[len(before) + 1 + upto - periods], len(before)) if before else np.zeros_like(forth)
    found = (forth + back >= reach) & _minimal(ahead, octave)[:len(periods)]
    return [(int(p), at - int(b), at + int(f)) for p, b, f in zip(periods[found], back[found], forth[found], strict=True)]


def _echoes(blocks: np.ndarray, octave: int) -> np.ndarray:
    """Every ``octave``-th place whose block of words recurs at a distance of the octave. ``blocks``: hashes by place."""
    later = blocks[octave:]
    rows = -(-len(later) // octave)
    same = np.zeros(rows * octave, bool)
    same[:len(later)] = later == np.repeat(blocks[:rows * octave:octave], octave)[:len(later)]
    return np.flatnonzero(same.reshape(rows, octave).any(axis=1)) * octave


def _repeats_faster(words: np.ndarray, blocks: np.ndarray, at: int, octave: int) -> bool:
    """Whether all words that count at a boundary repeat a period below the octave, so that it can show no other."""
    first, stop = max(0, at - 2 * octave), at + 4 * octave
    shorter = np.flatnonzero(blocks[first + 1:first + octave] == blocks[first])
    if not len(shorter):
        return False
    period = int(shorter[0]) + 1
    return np.array_equal(words[first + period:stop], words[first:stop][:-period])


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, list[int]]]:
    """Overlapping tiles ``(octave, offset, words, boundaries)`` of a document, for all octaves that a run fits in.

    Boundaries that can't lie in a run of the octave are left out: no block of words beside them recurs within the
    octave, or all words around them repeat a shorter period. Tiles without boundaries are left out too.
    """
    octave, blocks = 1, words.astype(np.uint64) * _MIX
    while octave * MIN_PERIODS <= len(words):
        echoes = _echoes(blocks, octave)
        near = np.union1d(echoes, echoes + octave)
        near = np.array([at for at in near[near % (2 * octave) == 0].tolist() if at >= len(blocks)
                         or not _repeats_faster(words, blocks, at, octave)], np.int64)
        size = max(TILE_WORDS, TILE_PERIODS * octave)
        for start in np.unique(near // size) * size:
            first = max(0, int(start) - 2 * octave)
            own = near[(near >= start) & (near < start + size)] - first
            yield octave, first, words[first:start + size + 4 * octave], own.tolist()
        joined = (blocks[:-octave] ^ (blocks[:-octave] >> np.uint64(31))) * _MIX + blocks[octave:]
        blocks, octave = (joined ^ (joined >> np.uint64(29))) * _MIX, octave * 2


def solve(tile: tuple[int, int, np.ndarray, list[int]]) -> list[tuple[int, int, int]]:
    """Fragments of one tile, those that touch within it joined."""
    octave, offset, words, bounds = tile
    done, open_ones = [], {}
    for at in bounds:
        for period, first, stop in at_boundary(words, at, octave):
            if period in open_ones and first <= open_ones[period][1]:
                open_ones[period] = (open_ones[period][0], stop)
                continue
            if period in open_ones:
                done.append((period, *open_ones[period]))
            open_ones[period] = (first, stop)
    done += [(period, *ends) for period, ends in open_ones.items()]
    return [(period, first + offset, stop + offset) for period, first, stop in done]


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, low, high in zip(*batch.columns, strict=True):
            words = words_of(text.as_py())
            if len(words) >= MIN_WORDS:
                numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
                rows += [(low.as_py(), high.as_py(), *f) for tile in tiles(numbers) for f in solve(tile)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=_FRAGMENTS)


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with two hashes that stand for the text."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high"))


def text_runs(docs: DataFrame) -> DataFrame:
    """The runs of each different text: ``low, high`` (hashes of the text) and ``runs``, sorted by start and period."""
    fragments = _keyed(docs).select("text", "low", "high").mapInArrow(_fragments, _FRAGMENTS_SCHEMA).distinct()
    series = Window.partitionBy("low", "high", "period").orderBy("first", "stop")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first") > F.max("stop").over(earlier), F.lit(True)).cast("int")
    length = F.max("stop") - F.min("first") + F.col("period")
    run = F.struct(F.min("first").alias("start"), length.alias("length"), F.col("period").alias("period"))
    return (fragments.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(series))
            .groupBy("low", "high", "period", "stretch").agg(run.alias("run"))
            .filter((F.col("run.length") >= MIN_WORDS) & (F.col("run.length") >= MIN_PERIODS * F.col("period")))
            .groupBy("low", "high").agg(F.sort_array(F.collect_list(F.struct("run.start", "run.period", "run.length"))).alias("runs"))
            .withColumn("runs", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"]))))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words that only repeat a run's first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            words = words_of(text.as_py())
            if runs.is_valid:
                steps = np.zeros(len(words) + 1, np.int64)
                for r in runs.as_py():
                    steps[r["start"] + r["period"]] += 1
                    steps[r["start"] + r["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("runs")],
                                         names=["doc_id", "text", "runs"])


def collapsed(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, its ``runs`` (start, length and period in words; null without any), and its ``text``
    with every run cut down to its first period and single spaces between the words.

    Null and empty texts come back empty. Repeated rows stay repeated; other columns play no part. The time grows
    with a text's length times its logarithm. An empty table gives an empty result.
    """
    runs = bounded_broadcast(cut_lineage(text_runs(docs)), BROADCAST_TEXTS)
    schema = _COLLAPSED_SCHEMA.format(docs.schema["doc_id"].dataType.simpleString())
    return _keyed(docs).join(runs, ["low", "high"], "left").select("doc_id", "text", "runs").mapInArrow(_collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    def more_periods(a, b):
        """-1 if ``a`` has more periods than ``b``; the arrays are sorted by start and period already."""
        ours, theirs = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(ours > theirs, -1).when(ours < theirs, 1).when(a["start"] < b["start"], -1)
                .when(a["start"] > b["start"], 1).when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))

    runs = F.coalesce("runs", F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.get(F.array_sort("runs", more_periods), F.lit(0))
    return collapsed(docs).withColumn("runs", runs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
