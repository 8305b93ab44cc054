"""Legacy outputs re-read for backfill: 'Key: value' text reports and legacy VM performance rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labels of the legacy host and cluster reports (as patterns), in report order, with the column and type they fill.
REPORT_FIELDS = [
    ("Datacenter", "datacenter", "string"),
    ("Cluster", "cluster", "string"),
    ("VMHost", "host", "string"),
    ("Timestamp", "report_time", "timestamp"),
    ("vHost Count", "host_count", "bigint"),
    ("VM Count", "vm_count", "bigint"),
    ("ESXi System UUID", "system_uuid", "string"),
    ("ESXi BIOS UUID", "bios_uuid", "string"),
    ("CPU GHz Capacity", "cpu_ghz_capacity", "double"),
    ("CPU GHz Used", "cpu_ghz_used", "double"),
    ("CPU GHz Free", "cpu_ghz_free", "double"),
    ("Memory Capacity GB", "memory_gb_capacity", "double"),
    ("Memory Used GB", "memory_gb_used", "double"),
    ("Memory Free GB", "memory_gb_free", "double"),
    ("Disk Usage Avg KBps", "disk_avg_kbps", "double"),
    ("Disk Usage Min KBps", "disk_min_kbps", "double"),
    ("Disk Usage Max KBps", "disk_max_kbps", "double"),
    ("Network Usage Avg KBps", "net_avg_kbps", "double"),
    ("Network Usage Min KBps", "net_min_kbps", "double"),
    ("Network Usage Max KBps", "net_max_kbps", "double"),
    ("Memory Usage Avg perc", "mem_avg_percent", "double"),
    ("Memory Usage Min perc", "mem_min_percent", "double"),
    ("Memory Usage Max perc", "mem_max_percent", "double"),
    ("CPU Usage Avg perc", "cpu_avg_percent", "double"),
    ("CPU Usage Min perc", "cpu_min_percent", "double"),
    ("CPU Usage Max perc", "cpu_max_percent", "double"),
    (r"Total Capacity\s*GB", "storage_gb_capacity", "double"),
    (r"Total FreeSpace\s*GB", "storage_gb_free", "double"),
    ("Power Usage", "power", "double"),
    ("Uptime", "uptime", "string"),
]


def read_report_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per report block (blocks are separated by a blank line), column ``block``."""
    return (spark.read.option("lineSep", "\n\n").text(path).withColumnRenamed("value", "block")
            .filter(F.trim("block") != ""))


def parse_reports(blocks: DataFrame, fields=REPORT_FIELDS, column: str = "block") -> DataFrame:
    """Typed columns from 'Key: value' lines; values may contain ':' (only the first one splits).

    A missing key or a value that does not parse gives NULL.
    """
    cols = []
    for label, name, kind in fields:
        pattern = r"(?m)^" + label.replace(" ", r"\s+") + r":[ \t]*(.*?)[ \t]*$"
        raw = F.nullif(F.regexp_extract(F.col(column), pattern, 1), F.lit(""))
        if kind == "timestamp":
            value = F.coalesce(F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm")),
                               F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")))
        elif kind == "string":
            value = raw
        else:
            value = raw.try_cast(kind)
        cols.append(value.alias(name))
    return blocks.select(*[c for c in blocks.columns if c != column], *cols)


def legacy_vm_key(vm_moid, instance_uuid):
    """The legacy VM identifier ``VirtualMachine-<moid>:<instance_uuid>``."""
    return F.concat(F.lit("VirtualMachine-"), vm_moid, F.lit(":"), instance_uuid)


def link_legacy_vms(configs: DataFrame, legacy: DataFrame, legacy_key: str = "vm_uuid") -> DataFrame:
    """Legacy VM rows with the VM they belong to (newest config per VM), joined on the legacy key.

    Both sides are keyed once; the join shuffles on the key (or broadcasts a
    small side at run time).  Rows whose key matches no VM keep NULL VM columns.
    """
    from rackhouse.operators.latest import latest_per_key

    newest = latest_per_key(configs.select("vcenter_uuid", "vm_moid", "instance_uuid", "name", "host_moid",
                                           "cluster_moid", "collection_timestamp"),
                            ["vcenter_uuid", "vm_moid"], ["collection_timestamp"])
    keyed = newest.select(legacy_vm_key(F.col("vm_moid"), F.lower("instance_uuid")).alias("_key"),
                          "vcenter_uuid", "vm_moid", F.col("name").alias("vm_name"), "host_moid", "cluster_moid")
    return legacy.join(keyed, F.col(legacy_key) == F.col("_key"), "left").drop("_key")
