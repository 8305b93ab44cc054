"""Object-storage vaults: an inventory row, a metrics row and a row per non-empty storage pool.

Input: vault records as JSON text (``vault`` column) with the fetch time and the
storage manager's address; vaults without an id give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rackhouse.catalog import Tables
from rackhouse.operators.shape import as_bool, as_double, as_int, as_long, stack_tables, string_schema
from rackhouse.sources.pages import items_of

POOL = string_schema(["id", "name", "usableSize", "usedPhysicalSizeFromStorage", "usedLogicalSizeFromStorage",
                      "estimateUsableUsedLogicalSizeFromStorage", "estimateUsableTotalLogicalSizeFromStorage"])
VAULT = StructType(string_schema([
    "id", "name", "uuid", "description", "type", "width", "threshold", "writeThreshold", "privacyEnabled",
    "vaultPurpose", "softQuota", "hardQuota", "allottedSize", "usableSize", "usedPhysicalSizeFromStorage",
    "usedLogicalSizeFromStorage", "estimateObjectCount", "allotmentUsage",
    "estimateUsableUsedLogicalSizeFromStorage", "estimateUsableTotalLogicalSizeFromStorage"]).fields
    + [StructField("storagePools", ArrayType(StructType([StructField("storagePool", POOL)])))])


def vault_tables(vaults: DataFrame) -> dict[str, DataFrame]:
    """``inventory``, ``metrics`` and ``pools`` tables from vault records."""
    v = vaults.select("collection_timestamp", "manager", F.from_json("vault", VAULT).alias("v")).filter(
        F.col("v.id").isNotNull())
    base = [F.col("collection_timestamp"), F.col("manager"), F.col("v.id").alias("vault_id"),
            F.col("v.name").alias("vault_name")]
    inventory = v.select(*base, F.col("v.uuid").alias("uuid"), F.col("v.description").alias("description"),
                         F.col("v.type").alias("type"), as_int(F.col("v.width")).alias("width"),
                         as_int(F.col("v.threshold")).alias("threshold"),
                         as_int(F.col("v.writeThreshold")).alias("write_threshold"),
                         as_bool(F.col("v.privacyEnabled")).alias("privacy_enabled"),
                         F.col("v.vaultPurpose").alias("vault_purpose"),
                         as_long(F.col("v.softQuota")).alias("soft_quota_bytes"),
                         as_long(F.col("v.hardQuota")).alias("hard_quota_bytes"))
    metrics = v.select(*base, as_long(F.col("v.allottedSize")).alias("allotted_size_bytes"),
                       as_long(F.col("v.usableSize")).alias("usable_size_bytes"),
                       as_long(F.col("v.usedPhysicalSizeFromStorage")).alias("used_physical_size_bytes"),
                       as_long(F.col("v.usedLogicalSizeFromStorage")).alias("used_logical_size_bytes"),
                       as_long(F.col("v.estimateObjectCount")).alias("object_count_estimate"),
                       as_double(F.col("v.allotmentUsage")).alias("allotment_usage"),
                       as_long(F.col("v.estimateUsableUsedLogicalSizeFromStorage"))
                       .alias("estimate_usable_used_logical_size_bytes"),
                       as_long(F.col("v.estimateUsableTotalLogicalSizeFromStorage"))
                       .alias("estimate_usable_total_logical_size_bytes"))
    pools = (v.select(*base, F.explode_outer("v.storagePools").alias("p"))
             .filter(F.col("p.storagePool").isNotNull() & F.col("p.storagePool.id").isNotNull())
             .select("collection_timestamp", "manager", "vault_id", "vault_name",
                     F.col("p.storagePool.id").alias("pool_id"), F.col("p.storagePool.name").alias("pool_name"),
                     as_long(F.col("p.storagePool.usableSize")).alias("usable_size_bytes"),
                     as_long(F.col("p.storagePool.usedPhysicalSizeFromStorage")).alias("used_physical_size_bytes"),
                     as_long(F.col("p.storagePool.usedLogicalSizeFromStorage")).alias("used_logical_size_bytes")))
    return {"inventory": inventory, "metrics": metrics, "pools": pools}


def object_vault_load(spark: SparkSession, root: str) -> DataFrame:
    """Inventory, metrics and pool rows of all fetched vaults, told apart by ``table_name``."""
    items = items_of(Tables(spark, root).device_pages, "objectstore", "listVaults")
    return stack_tables(vault_tables(items.select(
        F.col("fetched_at").alias("collection_timestamp"), F.col("source_ip").alias("manager"),
        F.col("item").alias("vault")).distinct()))
