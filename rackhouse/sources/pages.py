"""Landed REST pages -> one row per item, with a quarantine for pages that cannot be used.

Each source wraps its items in an envelope: CRM in ``value``, the service desk
and the backup server in ``data``, the asset registry in ``results``, the
partition listing of the power servers and the hyper-converged listings in
``entities``, object-storage vaults in ``responseData.vaults``; a processed-metrics,
shared-storage-pool or server-management document is itself the item.  Pages are independent, so unwrapping is a
narrow (shuffle-free) projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (source, endpoint or None for every endpoint) -> JSON path of the item list; None = whole body
ENVELOPES: list[tuple[str, str | None, str | None]] = [
    ("crm", None, "$.value"),
    ("itsm", None, "$.data"),
    ("netbox", None, "$.results"),
    ("netbackup", None, "$.data"),
    ("hmc", "LogicalPartition", "$.entities"),
    ("hmc", "ProcessedMetrics", None),
    ("hmc", "SharedStoragePool", None),
    ("nutanix", "clusters", "$.entities"),
    ("nutanix", "hosts", "$.entities"),
    ("nutanix", "vms", "$.entities"),
    ("nutanix", "protection_domains/dr_snapshots", "$.entities"),
    ("nutanix", None, None),
    ("veeam", None, "$.data"),
    ("objectstore", None, "$.responseData.vaults"),
    ("redfish", None, None),
    ("storage", None, None),
]


def _envelope_text(source: Column, endpoint: Column, body: Column) -> Column:
    expr = None
    for src, ep, path in ENVELOPES:
        cond = source == src
        if ep is not None:
            cond = cond & (endpoint == ep)
        value = body if path is None else F.get_json_object(body, path)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _as_items(text: Column) -> Column:
    """JSON list -> its elements as JSON text; a single object -> one item; anything else -> none."""
    trimmed = F.ltrim(text)
    return (F.when(trimmed.startswith("["), F.from_json(text, "array<string>"))
            .when(trimmed.startswith("{"), F.array(text))
            .otherwise(F.array().cast("array<string>")))


def page_checks(pages: DataFrame) -> DataFrame:
    """Pages with ``reject_reason``: NULL when usable, else why not."""
    valid_json = F.json_object_keys(F.col("body")).isNotNull() | F.json_array_length(F.col("body")).isNotNull()
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_status "), F.col("http_status").cast("string")))
              .when(~valid_json | F.col("body").isNull(), F.lit("invalid_json")))
    return pages.withColumn("reject_reason", reason)


def unwrap_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items, quarantine).

    items: ``page_id, source, endpoint, fetched_at, item_position, item`` (item as JSON text), and
    ``source_ip`` where the pages name the polled device.
    quarantine: ``page_id, source, endpoint, fetched_at, reason`` for failed or malformed pages.
    """
    checked = page_checks(pages)
    good = checked.filter(F.col("reject_reason").isNull())
    device = [c for c in ("source_ip",) if c in pages.columns]
    items = good.select(
        "page_id", "source", "endpoint", "fetched_at", *device,
        F.posexplode(F.coalesce(_as_items(_envelope_text(F.col("source"), F.col("endpoint"), F.col("body"))),
                                F.array().cast("array<string>"))).alias("item_position", "item"))
    items = items.withColumn("item_position", F.col("item_position").cast("int"))
    quarantine = checked.filter(F.col("reject_reason").isNotNull()).select(
        "page_id", "source", "endpoint", "fetched_at", F.col("reject_reason").alias("reason"))
    return items, quarantine


def items_of(pages: DataFrame, source: str, endpoint: str | None = None) -> DataFrame:
    """Items of one source (and endpoint), filtered before the JSON work so the scan prunes pages."""
    cond = F.col("source") == source
    if endpoint is not None:
        cond = cond & (F.col("endpoint") == endpoint)
    items, _ = unwrap_pages(pages.filter(cond))
    return items


def parse_items(items: DataFrame, schema) -> DataFrame:
    """Parse item JSON text with a declared schema into column ``r``; keeps the page coordinates."""
    return items.withColumn("r", F.from_json("item", schema))
