"""Text that older collectors and storage controllers leave behind, as typed rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.plans.vmware_load import vm_collection
from rackhouse.session import scratch_path
from rackhouse.sources.cli import parse_cli_tables, pivot_stats
from rackhouse.sources.legacy import link_legacy_vms, parse_reports
from rackhouse.sources.measurements import parse_measurement_lines
from rackhouse.sources.sinks import append_new

# Statistics of storage nodes and enclosures.
STORAGE_STATS = ["cpu_pc", "fc_mb", "fc_io", "vdisk_r_ms", "vdisk_w_ms", "power_w", "temp_c", "temp_f"]
_UNITS = {"KB": 10, "MB": 20, "GB": 30, "TB": 40, "PB": 50}


def capacity_bytes(text: Column) -> Column:
    """Bytes of a capacity such as ``20.00GB`` (binary multiples); NULL if it doesn't read so."""
    number, unit = (F.regexp_extract(text, r"^([\d.]+)([KMGTP]?B)$", i) for i in (1, 2))
    factor = F.lit(1).cast("double")
    for name, power in _UNITS.items():
        factor = F.when(unit == name, F.lit(float(2**power))).otherwise(factor)
    return (number.try_cast("double") * factor).cast("bigint")


def cli_listing_parse(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every storage listing, with its controller, command and named fields."""
    return parse_cli_tables(read_table(spark, root, "storage_listings").withColumnRenamed("system_ip", "host_ip"))


def storage_listings_load(spark: SparkSession, root: str) -> DataFrame:
    """Storage hosts, pools, volumes, ports, mappings and managed disks with typed common fields."""
    rows = cli_listing_parse(spark, root).filter(~F.col("command").endswith("stats"))
    field = lambda *names: F.coalesce(*[F.col("fields")[n] for n in names])
    return rows.select(
        "host_ip", "collected_at", "command", "line_no", field("id").try_cast("int").alias("id"), field("name").alias("name"),
        field("status").alias("status"), capacity_bytes(field("capacity")).alias("capacity_bytes"),
        capacity_bytes(field("free_capacity")).alias("free_bytes"), field("mdisk_grp_name").alias("pool_name"),
        field("vdisk_id").try_cast("int").alias("volume_id"), field("vdisk_name").alias("volume_name"),
        F.lower(field("WWPN")).alias("wwpn"), "fields")


def storage_stats_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per controller poll and node or enclosure with a column per statistic; the last value counts."""
    rows = cli_listing_parse(spark, root).filter(F.col("command").endswith("stats"))
    field = F.col("fields")
    stats = rows.select("host_ip", "collected_at", "command", F.coalesce(field["node_id"], field["enclosure_id"]).alias("part_id"),
                        field["stat_name"].alias("stat_name"), field["stat_current"].try_cast("double").alias("stat_current"), "line_no")
    return pivot_stats(stats, ["host_ip", "collected_at", "command", "part_id"], STORAGE_STATS)


def legacy_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows from the 'Key: value' reports of older collectors on hosts and clusters, told apart by ``kind``."""
    texts = read_table(spark, root, "legacy_texts").filter(F.col("kind").isin("host_report", "cluster_report"))
    return parse_reports(texts.select("text_id", "kind", "file_name", F.col("body").alias("block")))


def measurement_lines_read(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Measurement points from landed single-quoted lines.

    Broken lines are kept, each once, in ``rejected_measurements`` under ``warehouse`` or a fresh scratch folder.
    """
    texts = read_table(spark, root, "legacy_texts").filter("kind = 'measurement'")
    points, rejects = parse_measurement_lines(texts.select(F.col("body").alias("value")))
    append_new(rejects, os.path.join(warehouse or scratch_path(spark, "measurement-lines"), "rejected_measurements"), ["line"])
    return points


def legacy_vm_link(spark: SparkSession, root: str) -> DataFrame:
    """VM performance rows of older collectors with the VM they belong to, if it is still there."""
    rows = spark.read.parquet(os.path.join(root, "legacy_vm_metrics.parquet"))
    key = F.concat(F.substring_index("uuid", ":", 1), F.lit(":"), F.lower(F.substring_index("uuid", ":", -1)))
    configs = vm_collection(read_table(spark, root, "vm_snapshots"))["config"]
    return link_legacy_vms(configs, rows.withColumn("vm_uuid", key)).drop("vm_uuid")
