"""Service desk discovery: incidents, service requests and users, merged newest-wins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rackhouse.catalog import Tables
from rackhouse.operators.latest import latest_per_key
from rackhouse.operators.shape import as_bool, as_long, as_time, json_array_text, string_schema, text
from rackhouse.sources.pages import items_of, parse_items
from rackhouse.sources.store import keep_newest

VERSION_ORDER = ["fetched_at", "page_id", "item_position"]
DEFAULT_AS_OF = datetime(2026, 3, 4)

INCIDENT_SCHEMA = StructType(
    string_schema(["TicketId", "TicketSubject", "State", "StatusId", "PriorityId", "TimesReopen", "OriginFromName",
                   "CreatedDate", "LastUpdatedDate", "IsActive", "IsDeleted", "IsMerged", "AssignedUserId"]).fields
    + [StructField("AttachmentFiles", ArrayType(StringType())),
       StructField("Ticket_OriginFrom", string_schema(["TicketOriginFromName"]))])
REQUEST_SCHEMA = StructType(
    string_schema(["ServiceRequestId", "RequesterId", "ServiceRequestName", "Subject", "RequestDate", "State",
                   "IsActive", "Tags"]).fields
    + [StructField("AttachmentFiles", ArrayType(StringType()))])
USER_SCHEMA = string_schema(["UserId", "Email", "FullName", "JobTitle", "IsEnabled", "SoftDeleted"])


def _versions(pages: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    return parse_items(items_of(pages, "itsm", endpoint), schema)


def incidents(pages: DataFrame) -> DataFrame:
    """Current incidents: origin from the flat field, else the nested one; attachments as JSON text."""
    v = _versions(pages, "incidents", INCIDENT_SCHEMA).select(*VERSION_ORDER, "r.*")
    shaped = v.select(
        *VERSION_ORDER, as_long(F.col("TicketId")).alias("ticket_id"), text(F.col("TicketSubject")).alias("subject"),
        as_long(F.col("State")).alias("state"), as_long(F.col("StatusId")).alias("status_id"),
        as_long(F.col("PriorityId")).alias("priority_id"), as_long(F.col("TimesReopen")).alias("times_reopen"),
        F.coalesce(text(F.col("OriginFromName")), F.col("Ticket_OriginFrom.TicketOriginFromName")).alias("origin"),
        as_time(F.col("CreatedDate")).alias("created_at"), as_time(F.col("LastUpdatedDate")).alias("updated_at"),
        as_bool(F.col("IsActive")).alias("is_active"), as_bool(F.col("IsDeleted")).alias("is_deleted"),
        as_bool(F.col("IsMerged")).alias("is_merged"), json_array_text(F.col("AttachmentFiles")).alias("attachments"),
        as_long(F.col("AssignedUserId")).alias("assigned_user_id"))
    newest = latest_per_key(shaped.filter(F.col("ticket_id").isNotNull()), ["ticket_id"], VERSION_ORDER)
    return newest


def requests(pages: DataFrame) -> DataFrame:
    """Current service requests: subject falls back to the request name; time to UTC."""
    v = _versions(pages, "servicerequests", REQUEST_SCHEMA).select(*VERSION_ORDER, "r.*")
    shaped = v.select(
        *VERSION_ORDER, as_long(F.col("ServiceRequestId")).alias("request_id"),
        as_long(F.col("RequesterId")).alias("requester_id"), F.col("ServiceRequestName").alias("name"),
        F.coalesce(text(F.col("Subject")), F.col("ServiceRequestName")).alias("subject"),
        as_time(F.col("RequestDate")).alias("request_date"), as_long(F.col("State")).alias("state"),
        as_bool(F.col("IsActive")).alias("is_active"), F.col("Tags").alias("tags"),
        json_array_text(F.col("AttachmentFiles")).alias("attachments"))
    newest = latest_per_key(shaped.filter(F.col("request_id").isNotNull()), ["request_id"], VERSION_ORDER)
    return newest


def users(pages: DataFrame) -> DataFrame:
    v = _versions(pages, "users", USER_SCHEMA).select(*VERSION_ORDER, "r.*")
    shaped = v.select(
        *VERSION_ORDER, as_long(F.col("UserId")).alias("user_id"), text(F.col("Email")).alias("email"),
        text(F.col("FullName")).alias("full_name"), text(F.col("JobTitle")).alias("job_title"),
        as_bool(F.col("IsEnabled")).alias("is_enabled"), as_bool(F.col("SoftDeleted")).alias("soft_deleted"))
    newest = latest_per_key(shaped.filter(F.col("user_id").isNotNull()), ["user_id"], VERSION_ORDER)
    return newest


def workload(incidents: DataFrame, users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per assignee, what is open and how long closed incidents took; deleted and merged incidents don't count.

    Open incidents are stranded when nobody, an unknown user or a disabled or deleted one is assigned.
    """
    live = incidents.filter(~F.coalesce("is_deleted", F.lit(False)) & ~F.coalesce("is_merged", F.lit(False)))
    is_open = F.coalesce("is_active", F.lit(False))
    micros = F.unix_micros("updated_at") - F.unix_micros("created_at")
    now = F.unix_micros(F.lit(as_of.isoformat(sep=" ")).cast("timestamp"))
    counted = live.groupBy("assigned_user_id").agg(
        F.count_if(is_open).alias("open_count"), F.count_if(~is_open).alias("closed_count"),
        F.count_if(F.col("times_reopen") > 0).alias("reopened_count"),
        ((now - F.min(F.when(is_open, F.unix_micros("created_at")))) / 86_400_000_000).alias("oldest_open_days"),
        (F.median(F.when(~is_open & (micros >= 0), micros)) / 3_600_000_000).alias("median_close_hours"))
    can_work = F.coalesce(F.col("is_enabled"), F.lit(True)) & ~F.coalesce("soft_deleted", F.lit(False))
    known = users.select(F.col("user_id").alias("assigned_user_id"), "full_name", can_work.alias("can_work"))
    stranded = F.when(F.coalesce("can_work", F.lit(False)), F.lit(0)).otherwise(F.col("open_count")).cast("bigint")
    return counted.join(known, "assigned_user_id", "left").select(
        "assigned_user_id", "full_name", "open_count", "closed_count", "reopened_count", "oldest_open_days", "median_close_hours",
        stranded.alias("stranded_count"))


def service_desk_workload(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open, closed, reopened and stranded incidents per assignee."""
    pages = Tables(spark, root).api_pages
    return workload(incidents(pages), users(pages), as_of)


def _kept(rows: DataFrame, warehouse: str | None, table: str, key: str) -> DataFrame:
    """``rows`` merged into the stored table where a warehouse is given."""
    if warehouse:
        rows = keep_newest(rows, f"{warehouse}/{table}", [key], VERSION_ORDER)
    return rows.drop(*VERSION_ORDER)


def itsm_incidents_current(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _kept(incidents(Tables(spark, root).api_pages), warehouse, "itsm_incidents", "ticket_id")


def itsm_requests_current(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _kept(requests(Tables(spark, root).api_pages), warehouse, "itsm_requests", "request_id")


def itsm_users_current(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _kept(users(Tables(spark, root).api_pages), warehouse, "itsm_users", "user_id")


# ---- reference SQL (DuckDB dialect), used by the tests ----

ITSM_USERS_SQL = """
WITH items AS (
    SELECT page_id, fetched_at, generate_subscripts(arr, 1) - 1 AS item_position, unnest(arr) AS item
    FROM (SELECT page_id, fetched_at, json_extract(body, '$.data')::JSON[] AS arr FROM api_pages
          WHERE source = 'itsm' AND endpoint = 'users' AND http_status = 200 AND json_valid(body))
)
SELECT TRY_CAST(json_extract_string(item, '$.UserId') AS BIGINT) AS user_id,
       nullif(json_extract_string(item, '$.Email'), '') AS email,
       nullif(json_extract_string(item, '$.FullName'), '') AS full_name,
       nullif(json_extract_string(item, '$.JobTitle'), '') AS job_title,
       TRY_CAST(json_extract_string(item, '$.IsEnabled') AS BOOLEAN) AS is_enabled,
       TRY_CAST(json_extract_string(item, '$.SoftDeleted') AS BOOLEAN) AS soft_deleted
FROM items WHERE TRY_CAST(json_extract_string(item, '$.UserId') AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(item, '$.UserId') AS BIGINT)
                           ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""

_ITSM_ITEMS = """
    SELECT page_id, fetched_at, generate_subscripts(arr, 1) - 1 AS item_position, unnest(arr) AS item
    FROM (SELECT page_id, fetched_at,
                 CASE json_type(json_extract(body, '$.data')) WHEN 'ARRAY' THEN json_extract(body, '$.data')::JSON[]
                      WHEN 'OBJECT' THEN [json_extract(body, '$.data')] ELSE []::JSON[] END AS arr
          FROM api_pages WHERE source = 'itsm' AND endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body))
"""


def _attachments_sql(field: str) -> str:
    arr = f"json_extract(item, '$.{field}')"
    return (f"CASE WHEN json_type({arr}) = 'ARRAY' THEN '[' || array_to_string(list_transform({arr}::VARCHAR[], "
            f"lambda x: to_json(x)::VARCHAR), ', ') || ']' END")


ITSM_INCIDENTS_SQL = "WITH items AS (" + _ITSM_ITEMS.format(endpoint="incidents") + """)
SELECT TRY_CAST(json_extract_string(item, '$.TicketId') AS BIGINT) AS ticket_id,
       nullif(json_extract_string(item, '$.TicketSubject'), '') AS subject,
       TRY_CAST(json_extract_string(item, '$.State') AS BIGINT) AS state,
       TRY_CAST(json_extract_string(item, '$.StatusId') AS BIGINT) AS status_id,
       TRY_CAST(json_extract_string(item, '$.PriorityId') AS BIGINT) AS priority_id,
       TRY_CAST(json_extract_string(item, '$.TimesReopen') AS BIGINT) AS times_reopen,
       coalesce(nullif(json_extract_string(item, '$.OriginFromName'), ''),
                json_extract_string(item, '$.Ticket_OriginFrom.TicketOriginFromName')) AS origin,
       TRY_CAST(nullif(trim(json_extract_string(item, '$.CreatedDate')), '') AS TIMESTAMPTZ) AS created_at,
       TRY_CAST(nullif(trim(json_extract_string(item, '$.LastUpdatedDate')), '') AS TIMESTAMPTZ) AS updated_at,
       TRY_CAST(json_extract_string(item, '$.IsActive') AS BOOLEAN) AS is_active,
       TRY_CAST(json_extract_string(item, '$.IsDeleted') AS BOOLEAN) AS is_deleted,
       TRY_CAST(json_extract_string(item, '$.IsMerged') AS BOOLEAN) AS is_merged,
       """ + _attachments_sql("AttachmentFiles") + """ AS attachments,
       TRY_CAST(json_extract_string(item, '$.AssignedUserId') AS BIGINT) AS assigned_user_id
FROM items WHERE TRY_CAST(json_extract_string(item, '$.TicketId') AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(item, '$.TicketId') AS BIGINT)
                           ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""

ITSM_REQUESTS_SQL = "WITH items AS (" + _ITSM_ITEMS.format(endpoint="servicerequests") + """)
SELECT TRY_CAST(json_extract_string(item, '$.ServiceRequestId') AS BIGINT) AS request_id,
       TRY_CAST(json_extract_string(item, '$.RequesterId') AS BIGINT) AS requester_id,
       json_extract_string(item, '$.ServiceRequestName') AS name,
       coalesce(nullif(json_extract_string(item, '$.Subject'), ''), json_extract_string(item, '$.ServiceRequestName'))
         AS subject,
       TRY_CAST(nullif(trim(json_extract_string(item, '$.RequestDate')), '') AS TIMESTAMPTZ) AS request_date,
       TRY_CAST(json_extract_string(item, '$.State') AS BIGINT) AS state,
       TRY_CAST(json_extract_string(item, '$.IsActive') AS BOOLEAN) AS is_active,
       json_extract_string(item, '$.Tags') AS tags,
       """ + _attachments_sql("AttachmentFiles") + """ AS attachments
FROM items WHERE TRY_CAST(json_extract_string(item, '$.ServiceRequestId') AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(item, '$.ServiceRequestId') AS BIGINT)
                           ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""

WORKLOAD_SQL = "WITH users AS (" + ITSM_USERS_SQL + "), incidents AS (" + ITSM_INCIDENTS_SQL + """),
live AS (
    SELECT *, coalesce(is_active, false) AS is_open, epoch_us(updated_at) - epoch_us(created_at) AS took FROM incidents
    WHERE NOT coalesce(is_deleted, false) AND NOT coalesce(is_merged, false)
),
counted AS (
    SELECT assigned_user_id, count(*) FILTER (is_open) AS open_count, count(*) FILTER (NOT is_open) AS closed_count,
           count(*) FILTER (times_reopen > 0) AS reopened_count,
           (epoch_us(TIMESTAMPTZ '2026-03-04 00:00:00+00') - min(epoch_us(created_at)) FILTER (is_open)) / 86400000000 AS oldest_open_days,
           median(took) FILTER (NOT is_open AND took >= 0) / 3600000000 AS median_close_hours
    FROM live GROUP BY ALL
)
SELECT assigned_user_id, full_name, open_count, closed_count, reopened_count, oldest_open_days, median_close_hours,
       CASE WHEN user_id IS NULL OR soft_deleted OR is_enabled = false THEN open_count ELSE 0 END AS stranded_count
FROM counted LEFT JOIN users ON user_id = assigned_user_id
"""
