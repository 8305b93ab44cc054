"""WARC archives of web pages, and the audit of their replicas by Merkle trees.

``write_archives`` stores pages as WARC records, ``record_tree`` hashes the records of each archive and then ranges
of ``FANOUT`` nodes, in order of their offsets, up to one root. ``damaged_records`` compares the roots of two
replicas and follows only the branches that differ, down to the records.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 64
ARCHIVE_BYTES = 32_000_000
WARC_DATE = "1970-01-01T00:00:00Z"

_RECORDS_SCHEMA = "archive INT, place BIGINT, offset BIGINT, length BIGINT, record_id STRING, digest STRING"
_RECORDS = pa.schema([("archive", pa.int32()), ("place", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
                      ("record_id", pa.string()), ("digest", pa.string())])
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
_ID = re.compile(rb"\r\nWARC-Record-ID: *([^\r\n]*)", re.IGNORECASE)


def _record(page_id: Column, url: Column, html: Column) -> Column:
    body = F.coalesce(html, F.lit(""))
    uri = F.regexp_replace(F.coalesce(url, F.lit("about:blank")), r"\s", "%20")
    header = ["WARC/1.1", "WARC-Type: resource", F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">")),
              F.concat(F.lit("WARC-Target-URI: "), uri), f"WARC-Date: {WARC_DATE}", "Content-Type: text/html",
              F.concat(F.lit("Content-Length: "), F.octet_length(body)), "", body]
    return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in header])


def archive_number(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """How many archives hold the pages at about ``archive_bytes`` each."""
    return max(1, -(-(pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // archive_bytes))


def write_archives(pages: DataFrame, folder: str, archives: int) -> None:
    """Store ``pages`` (page_id, url, html) as compressed WARC files, one per folder ``archive=N`` of ``folder``.

    Pages are dealt to archives by a hash of id and address and stand in order of the id. Null addresses are written
    as about:blank and null pages as empty ones; repeated rows are repeated records.
    """
    pack = F.arrow_udf(lambda records: pa.array([zlib.compress(r.as_py().encode(), 1) for r in records], pa.binary()), "binary")
    unpack = F.arrow_udf(lambda records: pa.array([zlib.decompress(r.as_py()).decode() for r in records], pa.string()), "string")
    record = _record(F.col("page_id"), F.col("url"), F.col("html"))
    dealt = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)).cast("int").alias("archive"), "page_id",
                         pack(record).alias("record"))  # compressed, since all of it is shuffled
    (dealt.repartition(archives, "archive").sortWithinPartitions("archive", "page_id", "record")
     .select("archive", unpack("record").alias("value"))
     .write.partitionBy("archive").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def _unpacked(data: bytes) -> bytes:
    """Content of a file, unpacked if it is compressed; up to the damage if it is damaged."""
    if not data.startswith(b"\x1f\x8b"):
        return data
    out = []
    while data:
        unpacker = zlib.decompressobj(31)
        try:
            for at in range(0, len(data), 1 << 16):
                out.append(unpacker.decompress(data[at:at + (1 << 16)]))
                if unpacker.eof:
                    break
        except zlib.error:
            break
        data = unpacker.unused_data + data[at + (1 << 16):] if unpacker.eof else b""
    return b"".join(out)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records by the length in their headers; what can't be read as a record reaches to the next one's start."""
    for batch in batches:
        for archive, content in zip(batch.column("archive"), batch.column("content"), strict=True):
            data, at, rows = _unpacked(content.as_py()), 0, []
            while at < len(data):
                head = data.find(b"\r\n\r\n", at)
                length = _LENGTH.search(data, at, head) if head >= 0 and data.startswith(b"WARC/", at) else None
                end = head + 8 + int(length[1]) if length else 0
                if not length or end > len(data) or data[end - 4:end] != b"\r\n\r\n":
                    following = data.find(b"\r\n\r\nWARC/", at + 1)
                    end = following + 4 if following >= 0 else len(data)
                name = _ID.search(data, at, max(head, at))
                rows.append((archive.as_py(), len(rows), at, end - at, name[1].decode("utf-8", "replace") if name else None,
                             hashlib.sha256(data[at:end]).hexdigest()))
                at = end
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _RECORDS.types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=_RECORDS)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Place, offset, length, id and digest of every record of the archives in ``folder``.

    Offsets and lengths are those of the unpacked content.
    Each archive is read as a whole, so its size bounds the memory of a task.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    archive = F.regexp_extract("path", r"archive=(\d+)", 1).cast("int")
    return files.select(archive.alias("archive"), "content").mapInArrow(_parse, _RECORDS_SCHEMA)


def record_tree(records: DataFrame, folder: str) -> int:
    """Write the tree over ``records`` to ``folder``, one table per level; the number of levels."""
    spark, level = records.sparkSession, 0
    records.write.parquet(os.path.join(folder, "level=0"))
    while True:
        nodes = spark.read.parquet(os.path.join(folder, f"level={level}"))
        if (nodes.agg(F.max("place")).first()[0] or 0) == 0:
            return level + 1
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))  # FANOUT at most
        parents = nodes.groupBy("archive", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256).alias("digest"))
        level += 1
        parents.write.parquet(os.path.join(folder, f"level={level}"))


def damaged_records(spark: SparkSession, first: str, second: str, scratch: str) -> DataFrame:
    """Records of the archives in folder ``first`` that differ from those in ``second``, and those only one has.

    One row per archive and place, with offset, length, record_id and digest of both replicas; null where a replica
    has no such record. Two equal replicas give no rows. Trees are written under ``scratch``, a new shared folder.
    """
    trees = [os.path.join(scratch, name) for name in ("first", "second")]
    levels = [record_tree(read_records(spark, archives), tree) for archives, tree in zip((first, second), trees, strict=True)]
    suspects = None
    for level in reversed(range(max(levels))):
        sides = []
        for tree, height in zip(trees, levels, strict=True):
            nodes = spark.read.parquet(os.path.join(tree, f"level={min(level, height - 1)}"))
            if suspects is not None:
                nodes = nodes.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(suspects, ["archive", "parent"], "left_semi")
            sides.append(nodes.drop("parent"))
        a, b = sides[0].alias("a"), sides[1].alias("b")
        compared = a.join(b, ["archive", "place"], "full").filter(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
        suspects = compared.select("archive", F.col("place").alias("parent"))
    details = [F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("a", "first"), ("b", "second"))
               for c in ("offset", "length", "record_id", "digest")]
    return compared.select("archive", "place", *details)
