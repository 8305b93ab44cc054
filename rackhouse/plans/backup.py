"""Backup server jobs: attributes lifted to typed columns, each (job, update time) stored once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rackhouse.catalog import Tables
from rackhouse.functions.numeric import exact_percent
from rackhouse.operators.latest import latest_per_key
from rackhouse.operators.shape import as_bool, as_int, as_long, as_time, string_schema, text
from rackhouse.sources.pages import items_of, parse_items

JOB_ATTRS = ["jobId", "parentJobId", "jobType", "policyName", "clientName", "scheduleName", "status", "state",
             "startTime", "endTime", "lastUpdateTime", "kilobytesTransferred", "numberOfFiles", "isPartial"]
JOB_SCHEMA = StructType(string_schema(["type", "id"]).fields
                        + [StructField("attributes", string_schema(JOB_ATTRS))])
JOB_KEY = ["job_id", "last_update_time"]
VERSION_ORDER = ["fetched_at", "page_id", "item_position"]
DEFAULT_AS_OF = datetime(2026, 3, 4)


def backup_jobs(pages: DataFrame) -> DataFrame:
    """One row per job version."""
    return backup_job_versions(pages).drop(*VERSION_ORDER)


def backup_job_versions(pages: DataFrame) -> DataFrame:
    """Job versions with their place among the pages; a missing partial flag is false; the real update time is kept."""
    v = parse_items(items_of(pages, "netbackup", "admin/jobs"), JOB_SCHEMA)

    def a(c):
        return F.col("r.attributes").getField(c)

    shaped = v.filter(F.coalesce(F.col("r.type"), F.lit("job")) == "job").select(
        "fetched_at", "page_id", "item_position",
        as_long(a("jobId")).alias("job_id"), as_time(a("lastUpdateTime")).alias("last_update_time"),
        as_long(a("parentJobId")).alias("parent_job_id"), text(a("jobType")).alias("job_type"),
        text(a("policyName")).alias("policy_name"), text(a("clientName")).alias("client_name"),
        text(a("scheduleName")).alias("schedule_name"), as_int(a("status")).alias("status"),
        text(a("state")).alias("state"), as_time(a("startTime")).alias("start_time"),
        as_time(a("endTime")).alias("end_time"), as_long(a("kilobytesTransferred")).alias("kilobytes_transferred"),
        as_long(a("numberOfFiles")).alias("number_of_files"),
        F.coalesce(as_bool(a("isPartial")), F.lit(False)).alias("is_partial"))
    return latest_per_key(shaped.filter(F.col("job_id").isNotNull()), JOB_KEY, VERSION_ORDER)


def client_protection(jobs: DataFrame, as_of: datetime = DEFAULT_AS_OF, max_age: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per client, how its finished backups went and whether the last good one is recent enough.

    A run that was at least partly done is good. Runs are counted per client and end time first, so that a client
    with most of the runs is no burden when its failures are compared with its last good run.
    """
    client = F.lower(F.trim("client_name"))
    newest = latest_per_key(jobs, ["job_id"], ["last_update_time"]).filter(F.col("job_type").isin("BACKUP", "DBBACKUP") & (client != ""))
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp")
    run = F.coalesce((F.col("state") == "DONE") & (F.col("end_time") <= now), F.lit(False))
    good = run & F.coalesce(F.col("status").isin(0, 1), F.lit(False))
    ended = newest.groupBy(client.alias("client_name"), F.when(run, F.col("end_time")).alias("ended_at")).agg(
        F.count_if(run).alias("runs"), F.count_if(good).alias("good"))
    last = ended.groupBy("client_name").agg(F.max(F.when(F.col("good") > 0, F.col("ended_at"))).alias("last_good_at"))
    since = F.col("last_good_at").isNull() | (F.col("ended_at") > F.col("last_good_at"))
    counted = ended.join(last, "client_name").groupBy("client_name", "last_good_at").agg(
        F.sum("runs").alias("run_count"), F.sum("good").alias("good_count"),
        F.coalesce(F.sum(F.when(since, F.col("runs") - F.col("good"))), F.lit(0)).alias("failures_since"))
    oldest = F.lit((as_of - max_age).isoformat(sep=" ")).cast("timestamp")
    return counted.select(
        "client_name", "run_count", "good_count", exact_percent(F.col("good_count"), F.col("run_count")).alias("success_percent"),
        "last_good_at", "failures_since", F.coalesce(F.col("last_good_at") >= oldest, F.lit(False)).alias("is_protected"))


def backup_success_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, max_age_hours: int = 24) -> DataFrame:
    """Which clients have no recent good backup."""
    return client_protection(backup_jobs(Tables(spark, root).api_pages), as_of, timedelta(hours=max_age_hours))


def backup_jobs_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    out = backup_jobs(Tables(spark, root).api_pages)
    if warehouse:
        from rackhouse.sources.sinks import append_new

        append_new(out.withColumn("update_date", F.to_date("last_update_time")), f"{warehouse}/backup_jobs",
                   JOB_KEY, ["update_date"])
    return out


# ---- reference SQL (DuckDB dialect), used by the tests ----

BACKUP_JOBS_SQL = """
WITH items AS (
    SELECT page_id, fetched_at, generate_subscripts(arr, 1) - 1 AS item_position, unnest(arr) AS item
    FROM (SELECT page_id, fetched_at, json_extract(body, '$.data')::JSON[] AS arr FROM api_pages
          WHERE source = 'netbackup' AND endpoint = 'admin/jobs' AND http_status = 200 AND json_valid(body))
),
a AS (
    SELECT page_id, fetched_at, item_position, json_extract(item, '$.attributes') AS attrs FROM items
    WHERE coalesce(json_extract_string(item, '$.type'), 'job') = 'job'
)
SELECT TRY_CAST(json_extract_string(attrs, '$.jobId') AS BIGINT) AS job_id,
       TRY_CAST(nullif(json_extract_string(attrs, '$.lastUpdateTime'), '') AS TIMESTAMPTZ) AS last_update_time,
       TRY_CAST(json_extract_string(attrs, '$.parentJobId') AS BIGINT) AS parent_job_id,
       nullif(json_extract_string(attrs, '$.jobType'), '') AS job_type,
       nullif(json_extract_string(attrs, '$.policyName'), '') AS policy_name,
       nullif(json_extract_string(attrs, '$.clientName'), '') AS client_name,
       nullif(json_extract_string(attrs, '$.scheduleName'), '') AS schedule_name,
       TRY_CAST(json_extract_string(attrs, '$.status') AS INT) AS status,
       nullif(json_extract_string(attrs, '$.state'), '') AS state,
       TRY_CAST(nullif(json_extract_string(attrs, '$.startTime'), '') AS TIMESTAMPTZ) AS start_time,
       TRY_CAST(nullif(json_extract_string(attrs, '$.endTime'), '') AS TIMESTAMPTZ) AS end_time,
       TRY_CAST(json_extract_string(attrs, '$.kilobytesTransferred') AS BIGINT) AS kilobytes_transferred,
       TRY_CAST(json_extract_string(attrs, '$.numberOfFiles') AS BIGINT) AS number_of_files,
       coalesce(TRY_CAST(json_extract_string(attrs, '$.isPartial') AS BOOLEAN), false) AS is_partial
FROM a WHERE TRY_CAST(json_extract_string(attrs, '$.jobId') AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY TRY_CAST(json_extract_string(attrs, '$.jobId') AS BIGINT),
                 TRY_CAST(nullif(json_extract_string(attrs, '$.lastUpdateTime'), '') AS TIMESTAMPTZ)
    ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""

BACKUP_SUCCESS_SQL = "WITH jobs AS (" + BACKUP_JOBS_SQL + """),
newest AS (
    SELECT lower(trim(client_name)) AS client_name, end_time,
           coalesce(state = 'DONE' AND end_time <= TIMESTAMPTZ '2026-03-04 00:00:00+00', false) AS ran,
           coalesce(status IN (0, 1), false) AS fine
    FROM (SELECT * FROM jobs QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY last_update_time DESC NULLS LAST) = 1)
    WHERE job_type IN ('BACKUP', 'DBBACKUP') AND trim(client_name) <> ''
),
last AS (SELECT client_name, max(end_time) FILTER (ran AND fine) AS last_good_at FROM newest GROUP BY ALL)
SELECT client_name, count(*) FILTER (ran) AS run_count, count(*) FILTER (ran AND fine) AS good_count,
       CASE WHEN count(*) FILTER (ran) > 0 THEN
         floor((count(*) FILTER (ran AND fine) * 20000 + count(*) FILTER (ran)) // (2 * count(*) FILTER (ran))) / 100 END AS success_percent,
       last_good_at, count(*) FILTER (ran AND NOT fine AND (last_good_at IS NULL OR end_time > last_good_at)) AS failures_since,
       coalesce(last_good_at >= TIMESTAMPTZ '2026-03-03 00:00:00+00', false) AS is_protected
FROM newest JOIN last USING (client_name) GROUP BY client_name, last_good_at
"""


POOL_ATTRS = ["name", "sType", "storageCategory", "highWaterMark", "lowWaterMark", "diskPoolState", "rawSizeBytes",
              "usableSizeBytes", "availableSpaceBytes", "usedCapacityBytes", "wormCapable", "readOnly",
              "mediaServersCount"]
VOLUME_ATTRS = ["name", "id", "diskMediaId", "state", "rawSizeBytes", "freeSizeBytes", "isReplicationSource",
                "isReplicationTarget"]
POOL_SCHEMA = StructType(string_schema(["type", "id"]).fields + [StructField("attributes", StructType(
    string_schema(POOL_ATTRS).fields
    + [StructField("diskVolumes", ArrayType(string_schema(VOLUME_ATTRS))),
       StructField("maximumIoStreams", string_schema(["limitIoStreams"]))]))])


def backup_pools(pages: DataFrame) -> DataFrame:
    """Disk pools per fetch: sizes and watermarks, the first disk volume only, stream limit 0 when absent."""
    v = parse_items(items_of(pages, "netbackup", "storage/disk-pools"), POOL_SCHEMA)
    a = F.col("r.attributes")
    vol = F.get(a["diskVolumes"], 0)

    def flag(c: Column) -> Column:
        return F.coalesce(as_bool(c), F.lit(False))

    rows = v.select(
        "fetched_at", "page_id", "item_position", text(F.col("r.id")).alias("pool_id"),
        text(F.col("r.type")).alias("type"), text(a["name"]).alias("name"), text(a["sType"]).alias("stype"),
        text(a["storageCategory"]).alias("storage_category"),
        text(vol["name"]).alias("volume_name"), text(vol["id"]).alias("volume_id"),
        text(vol["diskMediaId"]).alias("volume_disk_media_id"), text(vol["state"]).alias("volume_state"),
        as_long(vol["rawSizeBytes"]).alias("volume_raw_size_bytes"),
        as_long(vol["freeSizeBytes"]).alias("volume_free_size_bytes"),
        flag(vol["isReplicationSource"]).alias("volume_is_replication_source"),
        flag(vol["isReplicationTarget"]).alias("volume_is_replication_target"),
        as_int(a["highWaterMark"]).alias("high_water_mark"), as_int(a["lowWaterMark"]).alias("low_water_mark"),
        F.coalesce(as_long(a["maximumIoStreams"]["limitIoStreams"]), F.lit(0).cast("bigint"))
        .alias("max_limit_io_streams"),
        text(a["diskPoolState"]).alias("disk_pool_state"), as_long(a["rawSizeBytes"]).alias("raw_size_bytes"),
        as_long(a["usableSizeBytes"]).alias("usable_size_bytes"),
        as_long(a["availableSpaceBytes"]).alias("available_space_bytes"),
        as_long(a["usedCapacityBytes"]).alias("used_capacity_bytes"), flag(a["wormCapable"]).alias("worm_capable"),
        flag(a["readOnly"]).alias("read_only"), as_long(a["mediaServersCount"]).alias("media_servers_count"))
    newest = latest_per_key(rows.filter(F.col("pool_id").isNotNull()), ["pool_id", "fetched_at"],
                            ["page_id", "item_position"])
    return newest.withColumnRenamed("fetched_at", "collection_timestamp").drop("page_id", "item_position")


def backup_pools_load(spark: SparkSession, root: str) -> DataFrame:
    return backup_pools(Tables(spark, root).device_pages)


# ---- backup-server (Veeam-style) records ----------------------------------------

RECORD_KINDS = ["proxies", "managedServers", "repositories_states", "jobs_states", "sessions"]
TIME_FIELDS = [("lastRun", "last_run_ms"), ("nextRun", "next_run_ms"), ("creationTime", "creation_time_ms"),
               ("endTime", "end_time_ms")]


def _snake_keys(m: Column) -> Column:
    def snake(k: Column) -> Column:
        s = F.regexp_replace(k, r"(.)([A-Z][a-z]+)", "$1_$2")
        return F.lower(F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2"))

    return F.transform_keys(m, lambda k, v: snake(k))


def backup_server_records(records: DataFrame) -> DataFrame:
    """Records of the five kinds with their fields as a snake_case map; server and result flattened.

    Input: ``data_type, source_ip, collection_time, record`` (record as JSON text).
    The four time fields also become UTC epoch milliseconds; text that does
    not parse as a time gives NULL there and stays as given in the map.
    """
    from rackhouse.functions.time import parse_utc

    m = F.from_json("record", "map<string,string>")
    rows = records.filter(F.col("data_type").isin(RECORD_KINDS)).select(
        "data_type", "source_ip", "collection_time", m.alias("m"))
    nested = {"server": F.from_json(F.col("m")["server"], "map<string,string>"),
              "result": F.from_json(F.col("m")["result"], "map<string,string>")}
    own = F.map_filter("m", lambda k, v: ~k.isin("server", "result"))
    def prefixer(prefix: str):
        return lambda k, v: F.concat(F.lit(prefix + "_"), k)

    prefixed = [F.transform_keys(F.coalesce(nested[p], F.create_map().cast("map<string,string>")), prefixer(p))
                for p in ("server", "result")]
    return rows.select(
        "data_type", "source_ip", "collection_time",
        *[F.unix_millis(parse_utc(F.col("m")[src])).alias(dst) for src, dst in TIME_FIELDS],
        _snake_keys(F.map_concat(own, *prefixed)).alias("fields"))


def veeam_records_load(spark: SparkSession, root: str) -> DataFrame:
    """Records of every backup-server poll, the kind taken from the page's endpoint."""
    items = items_of(Tables(spark, root).device_pages, "veeam")
    kind = F.regexp_replace(F.regexp_replace("endpoint", "^v1/(backupInfrastructure/)?", ""), "/", "_")
    return backup_server_records(items.select(
        kind.alias("data_type"), "source_ip", F.col("fetched_at").alias("collection_time"),
        F.col("item").alias("record")).distinct())
