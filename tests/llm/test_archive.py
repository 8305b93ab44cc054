"""Archives and their audit. Pages and damage are made up for the test."""

import glob
import gzip

from rackhouse.llm import archive


def pages(spark, changed=()):
    rows = [(i, f"https://example.org/{i}", f"<p>{i}\r\n\r\nWARC/1.1 é</p>" * (i % 5)) for i in range(700)]
    rows += [(None, None, None), (5, "https://example.org/5", "again"), (5, "https://example.org/5", "again"), (800, "a\nb", "x" * 200_000)]
    return spark.createDataFrame([(i, u, "damaged" if i in changed else h, 1) for i, u, h in rows],
                                 "page_id BIGINT, url STRING, html STRING, archive INT")


def test_records_cover_the_archives_and_hold_their_pages(spark, scratch):
    archive.write_archives(pages(spark), f"{scratch}/a", 3)
    records = archive.read_records(spark, f"{scratch}/a").collect()
    assert len(records) == 704 and sum("urn:page:" in r["record_id"] for r in records) == 704
    for path in glob.glob(f"{scratch}/a/archive=*/part-*"):
        data, number = archive._unpacked(open(path, "rb").read()), int(path.split("archive=")[1].split("/")[0])
        own = sorted((r["offset"], r["length"]) for r in records if r["archive"] == number)
        assert sum(n for _, n in own) == len(data) and all(data[a:a + 5] == b"WARC/" for a, _ in own)


def test_audit_finds_just_the_damaged_records(spark, scratch):
    archive.write_archives(pages(spark), f"{scratch}/a", 3)
    archive.write_archives(pages(spark, changed={17, 400}), f"{scratch}/b", 3)
    found = archive.damaged_records(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/t1").collect()
    assert {r["first_record_id"] for r in found} == {"<urn:page:17>", "<urn:page:400>"} and len(found) == 2
    assert archive.damaged_records(spark, f"{scratch}/a", f"{scratch}/a", f"{scratch}/t2").count() == 0


def test_lost_records_are_reported(spark, scratch):
    archive.write_archives(pages(spark), f"{scratch}/a", 1)
    archive.write_archives(pages(spark).filter("page_id < 800"), f"{scratch}/b", 1)
    found = archive.damaged_records(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/t").collect()
    assert any(r["first_digest"] and r["second_digest"] is None for r in found)


def test_unreadable_headers_cost_one_record(spark, scratch):
    archive.write_archives(pages(spark), f"{scratch}/a", 1)
    [path] = glob.glob(f"{scratch}/a/archive=0/part-*")
    data = bytearray(archive._unpacked(open(path, "rb").read()))
    at = data.index(b"Content-Length", 5000)
    data[at:at + 7] = b"damaged"
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"archive": pa.array([0], pa.int32()), "content": [bytes(data)]})
    [parsed] = archive._parse(iter([batch]))
    assert 700 <= parsed.num_rows <= 712


def test_damaged_compression_costs_what_follows():
    text = b"".join(b"line %d\n" % i for i in range(50_000))
    packed = gzip.compress(text[:200_000]) + gzip.compress(text[200_000:])
    assert archive._unpacked(packed) == text and archive._unpacked(text) == text
    broken = archive._unpacked(packed[:90_000] + b"\xff" * 50 + packed[90_050:])
    assert broken != text and text.startswith(broken[:100_000])


def test_no_pages(spark, scratch):
    none = pages(spark).limit(0)
    assert archive.archive_number(none) == 1
