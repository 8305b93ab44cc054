"""Streams equal their batch twins, across a stop and restart in the middle of the input."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rackhouse.catalog import read_table
from rackhouse.plans.vmware_load import perf_rollups, perf_samples
from rackhouse.sources.pages import unwrap_pages
from rackhouse.sources.store import Store
from rackhouse.streaming import deltas, dedup, ingest, latest
from tests.conftest import rows_of


def _split(src_root: str, table: str, time_col: str, parts: int, landing: str) -> list[str]:
    """Write ``table`` as ``parts`` files split on distinct ``time_col`` values; return their staged paths."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    times = sorted(set(t.column(time_col).to_pylist()))
    cuts = [times[i * len(times) // parts] for i in range(1, parts)]
    staged = []
    for i in range(parts):
        lo = cuts[i - 1] if i > 0 else None
        hi = cuts[i] if i < parts - 1 else None
        mask = None
        if lo is not None:
            mask = pc.greater_equal(t.column(time_col), lo)
        if hi is not None:
            upper = pc.less(t.column(time_col), hi)
            mask = upper if mask is None else pc.and_(mask, upper)
        chunk = t if mask is None else t.filter(mask)
        path = os.path.join(landing, f"{table}-{i:02d}.parquet.staged")
        pq.write_table(chunk, path)
        staged.append(path)
    return staged


def _land(path: str) -> None:
    os.rename(path, path[: -len(".staged")])


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_streams_without_results_are_empty(spark, small, scratch):
    os.makedirs(f"{scratch}/nothing")
    assert deltas.counter_delta_stream(spark, f"{scratch}/nothing", f"{scratch}/deltas").count() == 0
    assert ingest.records_stream_ingest(spark, f"{scratch}/nothing", f"{scratch}/items").count() == 0
    read_table(spark, small, "api_pages").filter("http_status <> 200").write.parquet(f"{scratch}/failed/api_pages.parquet")
    assert ingest.records_stream_ingest(spark, f"{scratch}/failed", f"{scratch}/more").count() == 0


def test_ingest_stream_routes_every_item_once(spark, small):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    files = _split(small, "api_pages", "page_id", 3, landing)
    _land(files[0])
    ingest.ingest_pages(spark, landing, out, max_files=1)
    for f in files[1:]:
        _land(f)
    ingest.ingest_pages(spark, landing, out, max_files=1)
    got = ingest.ingested_items(spark, out)
    items, quarantine = unwrap_pages(read_table(spark, small, "api_pages"))
    assert rows_of(got) == rows_of(items.select(*got.columns))
    q = ingest.read_batches(spark, out, "quarantine")
    assert sorted(r.page_id for r in q.collect()) == sorted(r.page_id for r in quarantine.collect())


def test_dedup_stream_keeps_one_row_per_key_and_all_null_key_rows(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    got = dedup.sample_dedup_stream(spark, small, out)
    series = read_table(spark, small, "perf_series")
    keyed = series.dropna(subset=dedup.DEDUP_KEY).dropDuplicates(dedup.DEDUP_KEY)
    nulls = series.filter("instance IS NULL")
    want = keyed.unionByName(nulls).select(*dedup.OUTPUT_COLUMNS)
    assert rows_of(got) == rows_of(want)


def test_latest_views_equal_a_full_rebuild_after_each_batch(spark, small, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(landing)
    objects, landed = read_table(spark, small, "vc_objects"), []
    # the second batch holds one vCenter only, the third the oldest rows
    table = pq.read_table(os.path.join(small, "host_snapshots.parquet")).to_pandas().sort_values("collection_timestamp")
    one = table["vcenter_uuid"] == table["vcenter_uuid"].iloc[0]
    third = len(table) // 3
    for i, rows in enumerate((table[third:2 * third], table[2 * third:][one[2 * third:]], table[:third])):
        spark_rows = read_table(spark, small, "host_snapshots").limit(0).toArrow().schema
        pq.write_table(pa.Table.from_pandas(rows, spark_rows, preserve_index=False), f"{landing}/host_snapshots-{i}.parquet")
        latest.run_latest_stream(spark, landing, out, objects=objects)
        landed.append(f"{landing}/host_snapshots-{i}.parquet")
        store = Store(spark, out)
        for view, want in latest.latest_views(spark.read.parquet(*landed), objects).items():
            assert rows_of(store.read(view)) == rows_of(want), (i, view)
