"""Documents whose word shingles overlap: an exact Jaccard join through chosen paths.

Each text gets a few sampled tokens (the smallest of its shingles under as many orders). Texts are split into buckets
by a token they share; buckets that are still large are split again by further tokens, and small ones are compared in
full by short sketches. This repeats with other first tokens until a pair at the wanted similarity is found with the
target recall. Texts found alike this way form loose groups, and inside each group all pairs are compared by their
real shingle sets, so that every link reported is exact and none inside a group is left out.

Pairs are never written out: a comparison returns for each text how many others it links to and the smallest text
that it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.llm.arrow_groups import whole_groups
from rackhouse.llm.components import connected_components
from rackhouse.llm.shingles import hashed_shingles, mix
from rackhouse.operators.series import bounded_broadcast
from rackhouse.session import cut_lineage

SIMILARITY = 0.8
RECALL = 1 - 1e-8
# Smallest shingles per text; the share of equal ones estimates the similarity of two texts.
SKETCH = 64
# Two texts are worth an exact comparison if so many are equal. At a similarity of 0.8, 1 pair in a billion has fewer.
SKETCH_MATCHES = 30
# A larger bucket is split again, by SPLITS further tokens of each text; at MAX_DEPTH shared tokens it is one loose group.
BUCKET = 4096
SPLITS = 4
MAX_DEPTH = 6
# Texts of a loose group that meet in one comparison; larger groups are compared block by block.
BLOCK = 512
BROADCAST_TEXTS = 1_000_000

_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_TOKENS_SCHEMA = "key BIGINT, tokens ARRAY<BIGINT>, sketch BINARY"
_LINKS_SCHEMA = "key BIGINT, root BIGINT, links BIGINT"


def runs_for(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """First tokens needed so that a pair at ``similarity`` shares one of them with probability ``recall``."""
    return min(SKETCH, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))


def _sample(runs: int):
    """Tokens and sketch of each text that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, hashes, bounds in hashed_shingles(batch.column("text")):
                some = np.flatnonzero(np.diff(bounds))
                if not len(some):
                    continue
                least = np.empty((len(some), SKETCH), np.uint64)
                for k, seed in enumerate(_SEEDS):
                    order = hashes * seed
                    order ^= order >> np.uint64(31)
                    least[:, k] = np.minimum.reduceat(order, bounds[some])
                sketches = mix(least).astype(np.uint16)
                yield pa.RecordBatch.from_pydict({
                    "key": keys[first + some], "tokens": list(least[:, :runs].view(np.int64)),
                    "sketch": [s.tobytes() for s in sketches]})
    return run


def _spread(similar_to, n: int) -> np.ndarray:
    """For each of ``n`` items the smallest item it hangs together with; ``similar_to(i, others)`` compares one."""
    root, left = np.full(n, -1), np.arange(n)
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start], waiting, left = start, [start], left[left != start]
        while waiting and len(left):
            found = similar_to(waiting.pop(), left)
            waiting.extend(left[found])
            root[left[found]] = start
            left = left[~found]
    return root


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (key, root) inside each bucket between texts whose sketches agree enough."""
    for table, bounds in whole_groups(batches, "path"):
        keys, sketches, out = table.column("key").to_numpy(), table.column("sketch"), []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            a, b = bounds[i], bounds[i + 1]
            own = np.frombuffer(b"".join(sketches[a:b].to_pylist()), np.uint16).reshape(b - a, SKETCH)
            root = _spread(lambda one, others: (own[others] == own[one]).sum(axis=1) >= SKETCH_MATCHES, b - a)
            linked = np.flatnonzero(root != np.arange(b - a))
            out.append((keys[a + linked], keys[a + root[linked]]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["a", "b"])


def _loose_links(samples: DataFrame) -> DataFrame:
    """Links between texts that share a path of tokens and look alike; no pair is left out for a bucket's size."""
    paths = samples.select(F.posexplode("tokens").alias("run", "token"), "key", "sketch").select(
        F.xxhash64("run", "token").alias("path"), "key", "sketch")
    links, depth = None, 1
    while True:
        large = cut_lineage(paths.groupBy("path").agg(F.count("key").alias("n"), F.min("key").alias("least")).filter(F.col("n") > BUCKET))
        some_large = not large.isEmpty()  # there are at most rows / BUCKET of them
        large = bounded_broadcast(large.select("path", "least"), BROADCAST_TEXTS)
        small = paths.join(large.select("path"), "path", "left_anti") if some_large else paths
        found = small.repartition("path").sortWithinPartitions("path").mapInArrow(_compare_buckets, "a BIGINT, b BIGINT")
        links = found if links is None else links.unionByName(found)
        if not some_large:
            return links
        if depth == MAX_DEPTH:
            return links.unionByName(paths.join(large, "path").select(F.col("key").alias("a"), F.col("least").alias("b")))
        paths = paths.join(large.select("path"), "path").select("path", "key", "sketch", F.explode(F.array(*map(F.lit, range(SPLITS)))).alias("k"))
        place = F.pmod(F.xxhash64("path", "k"), F.lit(SKETCH)) * 2 + 1
        paths = cut_lineage(paths.select(F.xxhash64("path", place, F.substring("sketch", place, F.lit(2))).alias("path"), "key", "sketch").distinct())
        depth += 1


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of every two sets."""
    n = len(sets)
    if n == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    kept = count[place] > 1
    owner, place = owner[kept], column[place[kept]]
    out = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        inside = (place >= at) & (place < at + 4096)
        part = np.zeros((n, 4096), np.float32)
        part[owner[inside], place[inside] - at] = 1
        out += part @ part.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def _compare_sets(similarity: float):
    """Links of each text in a comparison, counted with copies, and the smallest text it hangs together with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "meeting"):
            keys, copies, block = (table.column(c).to_numpy() for c in ("key", "copies", "block"))
            twice = table.column("twice").to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [np.unique(h[x:y]) for _, h, at in hashed_shingles(table.column("text")[a:b])
                        for x, y in zip(at[:-1], at[1:], strict=True)]
                sizes = np.array([len(s) for s in sets])
                shared = _overlaps(sets) if b - a > 1 else np.zeros((1, 1))
                linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
                np.fill_diagonal(linked, False)
                if twice[a]:  # two blocks meet; pairs inside one are compared where it meets itself
                    linked &= block[a:b, None] != block[None, a:b]
                root = _spread(lambda one, others: linked[one, others], b - a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a:b]), pa.array(keys[a:b][root]), pa.array(linked @ copies[a:b])], ["key", "root", "links"])
    return run


def linked_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Texts with links to other texts: key, root (the smallest key it hangs together with) and links.

    ``docs`` has ``key``, a hash of the text, and ``text``. Links are documents whose text is another one and shares
    at least ``similarity`` of the shingles.
    """
    samples = docs.select("key", "text").mapInArrow(_sample(runs_for(similarity, recall)), _TOKENS_SCHEMA)
    samples = cut_lineage(samples.dropDuplicates(["key"]))
    groups = connected_components(_loose_links(samples)).withColumnRenamed("root", "loose")
    sizes = groups.groupBy("loose").agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    groups = cut_lineage(groups.join(sizes, "loose").select(F.col("node").alias("key"), "loose", "blocks"))
    texts = (docs.select("key", "text").join(bounded_broadcast(groups, BROADCAST_TEXTS), "key")
             .groupBy("key", "loose", "blocks").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")))
    # a block meets itself once, and each other block of its group once
    meetings = (texts.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
                    F.xxhash64("loose", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
                    "key", "text", "copies", "block", (F.col("block") != F.col("other")).alias("twice")))
    compared = meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_compare_sets(similarity), _LINKS_SCHEMA)
    compared = cut_lineage(compared)
    roots = connected_components(compared.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links")).filter("links > 0")
    return links.join(roots.withColumnRenamed("node", "key"), "key")


def document_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, key, class_id, n_links and kept.

    A class holds all documents that hang together through links, copies included; class_id is its smallest doc_id.
    n_links counts the other documents with an equal text or at least ``similarity`` of its shingles in common.
    Documents without words link to nothing and are each a class of their own. ``kept`` marks the documents that
    stand for their class; rows repeated with one doc_id and text are marked alike.
    """
    words = F.col("text").rlike("[0-9A-Za-z\u0080-\U0010ffff]")
    keyed = docs.select("doc_id", F.when(words, F.xxhash64("text")).alias("key"), "text")
    worded = keyed.filter("key IS NOT NULL")
    linked = linked_texts(worded, similarity, recall)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("first")
    texts = worded.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), first).join(linked, "key", "left").select(
        "key", F.coalesce("root", "key").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "first")
    texts = cut_lineage(texts)
    best = texts.groupBy("root").agg(F.min(F.struct("first", "key")).alias("best"))
    texts = texts.join(best, "root").select("key", "n_links", "best")
    found = keyed.select("doc_id", "key").join(texts, "key", "left")
    alone = F.col("key").isNull()
    return found.select(
        "doc_id", "key", F.when(alone, F.col("doc_id")).otherwise(F.col("best.first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        (alone | ((F.col("key") == F.col("best.key")) & F.col("doc_id").eqNullSafe(F.col("best.first.doc_id")))).alias("kept"))


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class left, the one with the smallest doc_id; documents without words stay."""
    classes = cut_lineage(document_classes(docs.select("doc_id", "text"), similarity))
    kept = classes.filter("kept AND key IS NOT NULL").groupBy("doc_id", "key").agg(F.count(F.lit(1)).alias("rows"))
    key = F.when(F.col("doc.text").rlike("[0-9A-Za-z\u0080-\U0010ffff]"), F.xxhash64("doc.text"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).withColumn("own_key", key)
    match = (F.col("own_key") == F.col("key")) & F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
    found = packed.filter("own_key IS NOT NULL").join(bounded_broadcast(kept, BROADCAST_TEXTS), match)
    repeated = found.filter("rows > 1").groupBy("own_key", "doc_id").agg(F.first("doc").alias("doc"))
    return (found.filter("rows = 1").select("doc.*").unionByName(repeated.select("doc.*"))
            .unionByName(packed.filter("own_key IS NULL").select("doc.*")))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of near or exact copies of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return document_classes(docs).select("doc_id", "class_id", "n_links")
