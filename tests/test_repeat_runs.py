"""Loads that run again, and inputs that repeat what they should not. All values are made up for the test."""

import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.functions.numeric import exact_percent
from rackhouse.functions.time import parse_utc
from rackhouse.plans import assets, crm, hmc, itsm, landed_texts
from rackhouse.plans.vmware_discovery import discovery_current
from rackhouse.sources.cli import parse_cli_tables
from rackhouse.sources.sinks import append_new
from tests.conftest import rows_of


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_percentages_are_rounded_once(spark):
    cases = [(123_449_999_997, 10**12, "12.34"), (123_450_000_000, 10**12, "12.35"), (123_450_000_001, 10**12, "12.35"),
             (-123_450_000_000, 10**12, "-12.35"), (1, 3, "33.33"), (0, 5, "0.00"), (2**60, 2**62, "25.00"), (2**62, 2**62, "100.00"), (1, 0, None), (None, 4, None)]
    got = spark.createDataFrame([c[:2] for c in cases], "n BIGINT, d BIGINT").select(exact_percent(F.col("n"), F.col("d"))).collect()
    assert [r[0] for r in got] == [c[2] and Decimal(c[2]) for c in cases]


def test_all_forms_of_iso_times_parse(spark):
    noon = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)
    forms = {"2026-03-02T12:00:00Z": noon, "2026-03-02T15:00:00+0300": noon, "2026-03-02 15:00:00 +03:00": noon, "2026-03-02T15:00+03": noon,
             "2026-03-02T12:00:00.1234567Z": noon.replace(microsecond=123456), "2026-03-02 12:00": noon, "2026-03-02": noon.replace(hour=0),
             "": None, "soon": None, "2026-13-02": None, "2026-03-02T25:00Z": None, "12:00": None, None: None}
    rows = spark.createDataFrame([(f,) for f in forms], "t STRING").select("t", F.unix_micros(parse_utc(F.col("t"))).alias("u")).collect()
    assert {r["t"]: r["u"] for r in rows} == {f: t and round(t.timestamp() * 1_000_000) for f, t in forms.items()}


def test_rows_with_null_keys_are_stored_once(spark, scratch):
    rows = spark.createDataFrame([("a", None, None), ("b", 1, "d1")], "k STRING, n INT, day STRING")
    for _ in range(3):
        append_new(rows, f"{scratch}/t", ["k", "n", "day"], partition_by=["day"])
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_older_pages_and_polls_change_nothing(spark, small):
    pages, polls = read_table(spark, small, "api_pages"), read_table(spark, small, "vc_objects")
    middle = pages.filter("source = 'crm'").agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).first()[0]
    for current in (crm.accounts_current, crm.products_current):
        stored = current(pages).checkpoint()
        assert rows_of(current(pages.filter(F.unix_micros("fetched_at") <= middle), current=stored)) == rows_of(stored)
    stored = discovery_current(polls).checkpoint()
    first = polls.agg(F.min("poll_time")).first()[0]
    assert rows_of(discovery_current(polls.filter(F.col("poll_time") == F.lit(first)), current=stored)) == rows_of(stored)


def test_listings_with_repeated_column_names(spark):
    listing = spark.createDataFrame([("c", "id,name,name\n1,a,b\n2,,\n"), ("d", "id"), ("e", None)], "command STRING, output STRING")
    assert [(r["line_no"], r["fields"]) for r in parse_cli_tables(listing).collect()] == [(1, {"id": "1", "name": "b"}), (2, {"id": "2", "name": None})]


def test_landed_texts_give_typed_rows(spark, small):
    volumes = landed_texts.storage_listings_load(spark, small).filter("command = 'lsvdisk'")
    assert volumes.filter("id IS NULL OR capacity_bytes IS NULL").count() == 0 < volumes.count()
    stats = landed_texts.storage_stats_pivot(spark, small)
    assert stats.filter("cpu_pc IS NOT NULL").count() > 0 and stats.filter("power_w IS NOT NULL").count() > 0
    assert landed_texts.legacy_report_backfill(spark, small).filter("host IS NOT NULL AND report_time IS NOT NULL").count() > 0
    assert landed_texts.measurement_lines_read(spark, small).count() > 0
    linked = landed_texts.legacy_vm_link(spark, small)
    assert linked.filter("vm_moid IS NOT NULL").count() > linked.count() / 2
    assert linked.count() == spark.read.parquet(f"{small}/legacy_vm_metrics.parquet").count()


STORED = {"itsm_incidents": itsm.itsm_incidents_current, "itsm_requests": itsm.itsm_requests_current,
          "itsm_users": itsm.itsm_users_current, "asset_vms": assets.asset_vm_inventory,
          "crm_orders": crm.crm_orders_current, "crm_order_lines": crm.crm_order_lines_current, "crm_accounts": crm.crm_accounts_current}


@pytest.mark.parametrize("table", sorted(STORED))
def test_stored_tables_keep_the_newest_version(spark, small, scratch, table):
    pages = read_table(spark, small, "api_pages")
    middle = pages.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).first()[0]
    pages.filter(F.unix_micros("fetched_at") <= middle).write.parquet(f"{scratch}/older/api_pages.parquet")
    load, expected = STORED[table], rows_of(STORED[table](spark, small))
    for root in (f"{scratch}/older", small, f"{scratch}/older"):      # the older pages come back at the end
        stored = rows_of(load(spark, root, warehouse=scratch))
    assert stored == expected


def test_sample_tables_are_appended_once(spark, small, scratch):
    for load, table in ((hmc.hmc_server_rollup, "hmc_servers"), (hmc.hmc_lpar_rollup, "hmc_lpars")):
        rows = [load(spark, small, scratch).count() for _ in range(2)]
        assert spark.read.parquet(f"{scratch}/{table}").count() == rows[0] > 0


def test_broken_measurement_lines_are_kept_once(spark, scratch):
    """One point and two broken lines, one of them twice."""
    bodies = ["{'measurement': 'm', 'time': '2026-03-02T00:00:00Z', 'fields': {'x': 1}}", "{'measurement': 'm', 'ti", "{'measurement': 'm', 'ti", "{}"]
    spark.createDataFrame([(i, "measurement", "f", b) for i, b in enumerate(bodies)], "text_id BIGINT, kind STRING, file_name STRING, body STRING"
                          ).write.parquet(f"{scratch}/in/legacy_texts.parquet")
    for _ in range(2):
        assert landed_texts.measurement_lines_read(spark, f"{scratch}/in", f"{scratch}/out").count() == 1
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/out/rejected_measurements").collect()) == sorted(set(bodies[1:]))
