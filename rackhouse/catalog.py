"""Table contracts of the landed inputs and a reader for them.

Schemas are declared, never inferred: the reader hands Spark the schema, so
a scan only touches the columns a plan needs and filters reach Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "perf_counters": (
        "counter_id INT, group_key STRING, name_key STRING, rollup_type STRING, unit_key STRING, "
        "stats_type STRING, level INT"
    ),
    "vc_objects": (
        "poll_time TIMESTAMP, vcenter_uuid STRING, moid STRING, object_type STRING, name STRING, "
        "parent_moid STRING, host_moid STRING, is_template BOOLEAN, power_state STRING, "
        "connection_state STRING, in_maintenance BOOLEAN, overall_status STRING, reachable BOOLEAN"
    ),
    "host_snapshots": (
        "collection_timestamp TIMESTAMP, vcenter_uuid STRING, datacenter_moid STRING, cluster_moid STRING, "
        "host_moid STRING, name STRING, vendor STRING, model STRING, memory_size BIGINT, cpu_mhz INT, "
        "num_cpu_pkgs INT, num_cpu_cores INT, num_cpu_threads INT, "
        "runtime STRUCT<connection_state: STRING, power_state: STRING, overall_status: STRING, "
        "in_maintenance_mode: BOOLEAN, in_quarantine_mode: BOOLEAN, overall_cpu_usage: INT, "
        "overall_memory_usage: INT, uptime: BIGINT, boot_time: TIMESTAMP>, "
        "datastores ARRAY<STRUCT<datastore_moid: STRING, name: STRING, type: STRING, capacity: BIGINT, "
        "free_space: BIGINT, accessible: BOOLEAN>>"
    ),
    "vm_snapshots": (
        "collection_timestamp TIMESTAMP, vcenter_uuid STRING, datacenter_moid STRING, cluster_moid STRING, "
        "host_moid STRING, vm_moid STRING, name STRING, instance_uuid STRING, guest_id STRING, "
        "folder_moid STRING, template BOOLEAN, num_cpu INT, memory_size_mb INT, max_cpu_usage INT, "
        "annotation STRING, runtime STRUCT<power_state: STRING, connection_state: STRING, "
        "overall_status: STRING, overall_cpu_usage: INT, guest_memory_usage: INT, host_memory_usage: INT, "
        "uptime_seconds: BIGINT>, datastores ARRAY<STRUCT<datastore_moid: STRING, name: STRING, "
        "committed: BIGINT, uncommitted: BIGINT, unshared: BIGINT>>"
    ),
    "perf_series": (
        "collection_timestamp TIMESTAMP, vcenter_uuid STRING, entity_type STRING, entity_moid STRING, "
        "counter_id INT, instance STRING, interval_id INT, start_time TIMESTAMP, values ARRAY<BIGINT>"
    ),
    "storage_iostats": (
        "file_name STRING, system_ip STRING, element STRING, idx STRING, id STRING, "
        + ", ".join(f"{c} BIGINT" for c in (
            "ro wo rb wb re we rq wq ure uwe urq uwq pre pwe pro pwo rxl wxl rl wl rlw wlw".split()))
    ),
    "san_port_counters": (
        "switch_host STRING, switch_name STRING, port_index INT, port_name STRING, port_wwn STRING, "
        "port_state STRING, collection_timestamp TIMESTAMP, in_octets BIGINT, out_octets BIGINT, "
        "in_frames BIGINT, out_frames BIGINT, crc_errors BIGINT, class_3_discards BIGINT, "
        "link_failures BIGINT, loss_of_signal BIGINT, loss_of_sync BIGINT, "
        "invalid_transmission_words BIGINT, logged_in_wwpns ARRAY<STRING>"
    ),
    "monitor_items": (
        "polled_at TIMESTAMP, itemid BIGINT, hostid BIGINT, host STRING, group_name STRING, "
        "host_status INT, item_name STRING, item_key STRING, lastvalue STRING, units STRING, "
        "item_status INT, item_state INT, lastclock TIMESTAMP, "
        "host_tags ARRAY<STRUCT<tag: STRING, value: STRING>>"
    ),
    "api_pages": (
        "page_id BIGINT, source STRING, endpoint STRING, fetched_at TIMESTAMP, page_no INT, "
        "http_status INT, body STRING"
    ),
    "device_pages": (
        "page_id BIGINT, source STRING, endpoint STRING, source_ip STRING, fetched_at TIMESTAMP, page_no INT, "
        "http_status INT, body STRING"
    ),
    "customer_aliases": (
        "crm_accountid STRING, crm_account_name STRING, canonical_customer_key STRING, "
        "netbox_musteri_value STRING, source STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "hci_series": (
        "polled_at TIMESTAMP, source_ip STRING, entity_type STRING, entity_uuid STRING, metric STRING, "
        "successful BOOLEAN, message STRING, values ARRAY<BIGINT>"
    ),
    "storage_listings": "system_ip STRING, collected_at TIMESTAMP, command STRING, output STRING",
    "legacy_texts": "text_id BIGINT, kind STRING, file_name STRING, body STRING",
    "service_mappings": (
        "productid STRING, category STRING, unit STRING, source STRING, updated_at TIMESTAMP"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).host_snapshots``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
