"""Asset registry: virtual machines flattened with nested names, customer field and slot columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rackhouse.catalog import Tables
from rackhouse.operators.latest import latest_per_key
from rackhouse.operators.shape import as_double, as_long, as_time, spread_slots
from rackhouse.sources.pages import items_of, parse_items
from rackhouse.sources.store import keep_newest

VERSION_ORDER = ["fetched_at", "page_id", "item_position"]
NAMED = StructType([StructField("name", StringType())])
VM_SCHEMA = StructType([
    StructField("id", StringType()), StructField("name", StringType()),
    StructField("status", StructType([StructField("value", StringType())])),
    StructField("site", NAMED), StructField("cluster", NAMED), StructField("device", NAMED),
    StructField("role", NAMED), StructField("vcpus", StringType()), StructField("memory", StringType()),
    StructField("disk", StringType()),
    StructField("custom_fields", StructType([StructField("musteri", StringType())])),
    StructField("tags", ArrayType(NAMED)),
    StructField("disks", ArrayType(StructType([StructField("name", StringType()), StructField("size", StringType())]))),
    StructField("last_updated", StringType()),
])


def _nonempty(c: Column) -> Column:
    """Empty strings count as NULL (empty objects and lists already parse to NULL fields)."""
    return F.nullif(c, F.lit(""))


def asset_vms(pages: DataFrame) -> DataFrame:
    """Registered virtual machines as they are now."""
    return asset_vm_versions(pages).drop(*VERSION_ORDER)


def asset_vm_versions(pages: DataFrame) -> DataFrame:
    """Newest version per VM id, with its place among the pages, status, site, cluster, device, role, customer and slots."""
    v = parse_items(items_of(pages, "netbox", "virtualization/virtual-machines"), VM_SCHEMA)

    def r(c):
        return F.col("r").getField(c)

    shaped = v.select(
        *VERSION_ORDER, as_long(r("id")).alias("id"), r("name").alias("name"),
        _nonempty(r("status")["value"]).alias("status"),
        _nonempty(r("site")["name"]).alias("site_name"), _nonempty(r("cluster")["name"]).alias("cluster_name"),
        _nonempty(r("device")["name"]).alias("device_name"), _nonempty(r("role")["name"]).alias("role_name"),
        r("custom_fields")["musteri"].alias("musteri"),
        as_double(r("vcpus")).alias("vcpus"), as_long(r("memory")).alias("memory"), as_long(r("disk")).alias("disk"),
        *spread_slots(r("tags"), 5, "tag", lambda x: x["name"]),
        *[as_long(F.get(r("disks"), i)["size"]).alias(f"disk_{i + 1}_size") for i in range(5)],
        as_time(r("last_updated")).alias("last_updated"))
    return latest_per_key(shaped.filter(F.col("id").isNotNull()), ["id"], VERSION_ORDER)


def asset_vm_inventory(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Registered virtual machines, merged into the stored table where a warehouse is given."""
    pages = Tables(spark, root).api_pages
    if not warehouse:
        return asset_vms(pages)
    return keep_newest(asset_vm_versions(pages), f"{warehouse}/asset_vms", ["id"], VERSION_ORDER).drop(*VERSION_ORDER)


# ---- reference SQL (DuckDB dialect), used by the tests ----

def _name(path: str) -> str:
    return f"nullif(json_extract_string(item, '{path}.name'), '')"


ASSET_VMS_SQL = """
WITH items AS (
    SELECT page_id, fetched_at, generate_subscripts(arr, 1) - 1 AS item_position, unnest(arr) AS item
    FROM (SELECT page_id, fetched_at,
                 CASE json_type(json_extract(body, '$.results')) WHEN 'ARRAY' THEN json_extract(body, '$.results')::JSON[]
                      WHEN 'OBJECT' THEN [json_extract(body, '$.results')] ELSE []::JSON[] END AS arr
          FROM api_pages WHERE source = 'netbox' AND endpoint = 'virtualization/virtual-machines'
            AND http_status = 200 AND json_valid(body))
)
SELECT TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id, json_extract_string(item, '$.name') AS name,
       nullif(json_extract_string(item, '$.status.value'), '') AS status, """ + _name("$.site") + """ AS site_name,
       """ + _name("$.cluster") + """ AS cluster_name, """ + _name("$.device") + """ AS device_name,
       """ + _name("$.role") + """ AS role_name, json_extract_string(item, '$.custom_fields.musteri') AS musteri,
       TRY_CAST(json_extract_string(item, '$.vcpus') AS DOUBLE) AS vcpus,
       TRY_CAST(json_extract_string(item, '$.memory') AS BIGINT) AS memory,
       TRY_CAST(json_extract_string(item, '$.disk') AS BIGINT) AS disk,
       """ + ",\n       ".join(f"json_extract_string(item, '$.tags[{i}].name') AS tag_{i + 1}" for i in range(5)) + """,
       """ + ",\n       ".join(f"TRY_CAST(json_extract_string(item, '$.disks[{i}].size') AS BIGINT) AS disk_{i + 1}_size"
                                for i in range(5)) + """,
       TRY_CAST(nullif(json_extract_string(item, '$.last_updated'), '') AS TIMESTAMPTZ) AS last_updated
FROM items WHERE TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(item, '$.id') AS BIGINT)
                           ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""


# ---- DCIM: devices, device types, locations, racks ----------------------------

DCIM_ENDPOINTS = {"device": "dcim/devices", "device_type": "dcim/device-types", "location": "dcim/locations",
                  "rack": "dcim/racks"}
DCIM_SCHEMA = StructType([
    StructField("id", StringType()), StructField("name", StringType()), StructField("model", StringType()),
    StructField("slug", StringType()), StructField("serial", StringType()), StructField("asset_tag", StringType()),
    StructField("position", StringType()), StructField("u_height", StringType()),
    StructField("status", StructType([StructField("value", StringType())])),
    StructField("manufacturer", NAMED), StructField("device_type", StructType([StructField("model", StringType())])),
    StructField("role", NAMED), StructField("site", NAMED), StructField("location", NAMED), StructField("rack", NAMED),
    StructField("parent", NAMED), StructField("tenant", NAMED),
    StructField("primary_ip4", StructType([StructField("address", StringType())])),
    StructField("tags", ArrayType(NAMED)),
    StructField("last_updated", StringType()),
])


def dcim_records(pages: DataFrame) -> DataFrame:
    """Devices, device types, locations and racks (newest version per kind and id), flattened.

    Nested objects give their names; empty objects count as NULL; the first
    five tags become slot columns; custom fields stay JSON text.
    """
    parts = []
    for kind, endpoint in DCIM_ENDPOINTS.items():
        items = items_of(pages, "netbox", endpoint)
        parts.append(parse_items(items, DCIM_SCHEMA).select(
            F.lit(kind).alias("kind"), *VERSION_ORDER, "r", F.get_json_object("item", "$.custom_fields")
            .alias("custom_fields")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)

    def r(c):
        return F.col("r").getField(c)

    shaped = allp.select(
        "kind", *VERSION_ORDER, as_long(r("id")).alias("id"), r("name").alias("name"),
        _nonempty(r("status")["value"]).alias("status"), _nonempty(r("manufacturer")["name"]).alias("manufacturer"),
        F.coalesce(_nonempty(r("device_type")["model"]), r("model")).alias("model"), r("slug").alias("slug"),
        _nonempty(r("role")["name"]).alias("role_name"), _nonempty(r("site")["name"]).alias("site_name"),
        _nonempty(r("location")["name"]).alias("location_name"), _nonempty(r("rack")["name"]).alias("rack_name"),
        _nonempty(r("parent")["name"]).alias("parent_name"), _nonempty(r("tenant")["name"]).alias("tenant_name"),
        r("serial").alias("serial"), r("asset_tag").alias("asset_tag"), as_double(r("position")).alias("position"),
        as_double(r("u_height")).alias("u_height"), r("primary_ip4")["address"].alias("primary_ip4"),
        *spread_slots(r("tags"), 5, "tag", lambda x: x["name"]),
        F.when(F.col("custom_fields").isin("{}", "null"), F.lit(None)).otherwise(F.col("custom_fields"))
        .alias("custom_fields"),
        as_time(r("last_updated")).alias("last_updated"))
    newest = latest_per_key(shaped.filter(F.col("id").isNotNull()), ["kind", "id"], VERSION_ORDER)
    return newest.drop(*VERSION_ORDER)


def asset_dcim_load(spark: SparkSession, root: str) -> DataFrame:
    return dcim_records(Tables(spark, root).device_pages)
