"""Power servers (HMC processed metrics): server, VIOS and LPAR rollups, energy, errors, points.

A processed-metrics document holds one managed server's samples; each metric
is a one-element array.  Samples are exploded once and every job works on the
exploded rows with higher-order array functions, so a document is never
re-parsed per metric and nothing shuffles until the final de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from rackhouse.catalog import Tables
from rackhouse.functions.text import last_value_map
from rackhouse.functions.time import parse_utc
from rackhouse.operators.latest import latest_per_key
from rackhouse.operators.shape import stack_tables
from rackhouse.sources.pages import items_of
from rackhouse.sources.sinks import append_new

METRIC = ArrayType(DoubleType())


def _metrics(*names: str) -> StructType:
    return StructType([StructField(n, METRIC) for n in names])


def _with(base: StructType, *extra: StructField) -> StructType:
    return StructType(list(base.fields) + list(extra))


NET = _with(_metrics("receivedBytes", "sentBytes", "receivedPackets", "sentPackets", "transferredBytes"),
            StructField("id", StringType()), StructField("physicalLocation", StringType()))
STO = _with(_metrics("readBytes", "writeBytes", "numOfReads", "numOfWrites", "transmittedBytes"),
            StructField("id", StringType()), StructField("wwpn", StringType()),
            StructField("physicalLocation", StringType()))
TEMP = StructType([StructField("entityId", StringType()), StructField("temperatureReading", METRIC)])
NET_FAMILIES_VIOS = ["sharedAdapters", "genericAdapters", "virtualEthernetAdapters", "sriovLogicalPorts"]
STO_FAMILIES_VIOS = ["fiberChannelAdapters", "genericPhysicalAdapters", "genericVirtualAdapters", "sharedStoragePools"]
NET_FAMILIES_LPAR = ["virtualEthernetAdapters", "sriovLogicalPorts"]
STO_FAMILIES_LPAR = ["virtualFiberChannelAdapters", "genericVirtualAdapters"]

VIOS = StructType([
    StructField("name", StringType()),
    StructField("memory", _metrics("assignedMem", "utilizedMem")),
    StructField("processor", _metrics("entitledProcUnits", "utilizedProcUnits", "maxVirtualProcessors")),
    StructField("network", StructType([StructField(f, ArrayType(NET)) for f in NET_FAMILIES_VIOS])),
    StructField("storage", StructType([StructField(f, ArrayType(STO)) for f in STO_FAMILIES_VIOS])),
])
LPAR = StructType([
    StructField("name", StringType()), StructField("state", StringType()),
    StructField("processor", _metrics("maxVirtualProcessors", "entitledProcUnits", "utilizedProcUnits",
                                      "utilizedCappedProcUnits", "utilizedUncappedProcUnits")),
    StructField("memory", _metrics("logicalMem", "backedPhysicalMem")),
    StructField("network", StructType([StructField(f, ArrayType(NET)) for f in NET_FAMILIES_LPAR])),
    StructField("storage", StructType([StructField(f, ArrayType(STO)) for f in STO_FAMILIES_LPAR])),
])
SAMPLE = StructType([
    StructField("sampleInfo", StructType([
        StructField("timeStamp", StringType()), StructField("status", IntegerType()),
        StructField("errorInfo", ArrayType(StructType([StructField(n, StringType()) for n in
                                                       ("errId", "errMsg", "uuid", "reportedBy")])))])),
    StructField("serverUtil", StructType([
        StructField("processor", _metrics("totalProcUnits", "utilizedProcUnits", "availableProcUnits",
                                          "configurableProcUnits")),
        StructField("memory", _metrics("totalMem", "availableMem", "configurableMem", "assignedMemToLpars"))])),
    StructField("viosUtil", ArrayType(VIOS)),
    StructField("lparsUtil", ArrayType(LPAR)),
    StructField("energyUtil", StructType([
        StructField("powerUtil", _metrics("powerReading")),
        StructField("thermalUtil", StructType([StructField(g, ArrayType(TEMP)) for g in
                                               ("inletTemperatures", "cpuTemperatures", "baseboardTemperatures")]))])),
])
DOCUMENT = StructType([StructField("systemUtil", StructType([
    StructField("utilInfo", StructType([StructField(n, StringType()) for n in
                                        ("name", "mtms", "metricType", "frequency", "startTimeStamp",
                                         "endTimeStamp")])),
    StructField("utilSamples", ArrayType(SAMPLE))]))])


def first(metric: Column) -> Column:
    """First element of a metric array (NULL when empty or absent)."""
    return F.get(metric, 0)


def zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def samples(pages: DataFrame) -> DataFrame:
    """One row per sample: server, mtms, sample_time, status and the sample struct ``s``."""
    docs = items_of(pages, "hmc", "ProcessedMetrics").select(
        "page_id", "fetched_at", F.from_json("item", DOCUMENT).alias("d"))
    return docs.select(
        "page_id", "fetched_at", F.col("d.systemUtil.utilInfo.name").alias("server"),
        F.col("d.systemUtil.utilInfo.mtms").alias("mtms"),
        F.explode(F.col("d.systemUtil.utilSamples")).alias("s")).select(
        "page_id", "fetched_at", "server", "mtms", parse_utc(F.col("s.sampleInfo.timeStamp")).alias("sample_time"),
        F.col("s.sampleInfo.status").alias("status"), "s")


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; a document fetched twice (or overlapping windows) counts once, newest fetch wins."""
    return latest_per_key(df, keys, ["fetched_at", "page_id"]).drop("fetched_at", "page_id")


def _sum_over(arr: Column, value) -> Column:
    """Sum of ``value(x)`` over array items, absent values as 0."""
    return F.aggregate(F.coalesce(arr, F.array()), F.lit(0.0), lambda acc, x: acc + zero(value(x)))


def _family_sum(parent: Column, families: list[str], metric: str) -> Column:
    total = F.lit(0.0)
    for fam in families:
        total = total + _sum_over(parent[fam], lambda a: first(a[metric]))
    return total


def vios_rollup(pages: DataFrame) -> DataFrame:
    """Per virtual I/O server and good sample: memory, processor and summed adapter traffic."""
    v = F.col("v")
    rows = samples(pages).filter(F.col("status") == 0).select(
        "page_id", "fetched_at", "server", "sample_time", F.explode("s.viosUtil").alias("v")).select(
        "page_id", "fetched_at", "server", F.col("v.name").alias("vios"), "sample_time",
        first(v["memory"]["assignedMem"]).alias("mem_assigned"), first(v["memory"]["utilizedMem"]).alias("mem_used"),
        first(v["processor"]["entitledProcUnits"]).alias("proc_entitled"),
        first(v["processor"]["utilizedProcUnits"]).alias("proc_used"),
        first(v["processor"]["maxVirtualProcessors"]).alias("proc_max_virtual"),
        _family_sum(v["network"], NET_FAMILIES_VIOS, "receivedBytes").alias("net_rbytes"),
        _family_sum(v["network"], NET_FAMILIES_VIOS, "sentBytes").alias("net_wbytes"),
        _family_sum(v["storage"], STO_FAMILIES_VIOS, "readBytes").alias("disk_rbytes"),
        _family_sum(v["storage"], STO_FAMILIES_VIOS, "writeBytes").alias("disk_wbytes"))
    return _newest(rows, ["server", "vios", "sample_time"])


def hmc_vios_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Virtual I/O server figures per good sample, optionally appended to a table by date."""
    return _stored(vios_rollup(Tables(spark, root).api_pages), warehouse, "hmc_vios", ["server", "vios", "sample_time"])


def _stored(rows: DataFrame, warehouse: str | None, table: str, keys: list[str]) -> DataFrame:
    """Append new samples to a table by date where a warehouse is given; the rows are returned as they are."""
    if warehouse:
        append_new(rows.withColumn("sample_date", F.to_date("sample_time")), f"{warehouse}/{table}", keys, ["sample_date"])
    return rows


def server_rollup(pages: DataFrame) -> DataFrame:
    """Per server and good sample (status 0, with VIOS data): server figures and sums over all VIOS."""
    good = samples(pages).filter((F.col("status") == 0) & F.col("s.viosUtil").isNotNull())
    p, m, v = F.col("s.serverUtil.processor"), F.col("s.serverUtil.memory"), F.col("s.viosUtil")
    rows = good.select(
        "page_id", "fetched_at", "server", "sample_time",
        first(p["totalProcUnits"]).alias("cpu_total"), first(p["utilizedProcUnits"]).alias("cpu_used"),
        first(p["availableProcUnits"]).alias("cpu_avail"), first(p["configurableProcUnits"]).alias("cpu_conf"),
        first(m["totalMem"]).alias("mem_total"), first(m["availableMem"]).alias("mem_avail"),
        first(m["configurableMem"]).alias("mem_conf"), first(m["assignedMemToLpars"]).alias("mem_assigned"),
        _sum_over(v, lambda x: first(x["memory"]["assignedMem"])).alias("vios_mem_conf"),
        _sum_over(v, lambda x: first(x["memory"]["utilizedMem"])).alias("vios_mem_used"),
        _sum_over(v, lambda x: first(x["processor"]["entitledProcUnits"])).alias("vios_proc_entitled"),
        _sum_over(v, lambda x: first(x["processor"]["utilizedProcUnits"])).alias("vios_proc_used"),
        _sum_over(v, lambda x: _family_sum(x["network"], NET_FAMILIES_VIOS, "receivedBytes")).alias("vios_net_rbytes"),
        _sum_over(v, lambda x: _family_sum(x["network"], NET_FAMILIES_VIOS, "sentBytes")).alias("vios_net_wbytes"),
        _sum_over(v, lambda x: _family_sum(x["storage"], STO_FAMILIES_VIOS, "readBytes")).alias("vios_fc_rbytes"),
        _sum_over(v, lambda x: _family_sum(x["storage"], STO_FAMILIES_VIOS, "writeBytes")).alias("vios_fc_wbytes"))
    return _newest(rows, ["server", "sample_time"])


def lpar_rollup(pages: DataFrame) -> DataFrame:
    """Per LPAR and good sample: processors, entitlement, CPU used, memory, virtual I/O sums."""
    good = samples(pages).filter(F.col("status") == 0)
    lp = good.select("page_id", "fetched_at", "server", "sample_time", F.explode("s.lparsUtil").alias("l"))
    pr = F.col("l.processor")
    rows = lp.select(
        "page_id", "fetched_at", "server", F.col("l.name").alias("lpar"), "sample_time",
        F.col("l.state").alias("state"),
        first(pr["maxVirtualProcessors"]).alias("cpu_vp"), first(pr["entitledProcUnits"]).alias("cpu_entitled"),
        first(pr["utilizedProcUnits"]).alias("cpu_used_plain"),
        (zero(first(pr["utilizedProcUnits"])) + zero(first(pr["utilizedCappedProcUnits"]))
         + zero(first(pr["utilizedUncappedProcUnits"]))).alias("cpu_used"),
        first(F.col("l.memory.logicalMem")).alias("mem_conf"),
        _family_sum(F.col("l.network"), NET_FAMILIES_LPAR, "receivedBytes").alias("net_rbytes"),
        _family_sum(F.col("l.network"), NET_FAMILIES_LPAR, "sentBytes").alias("net_wbytes"),
        _family_sum(F.col("l.storage"), STO_FAMILIES_LPAR, "readBytes").alias("disk_rbytes"),
        _family_sum(F.col("l.storage"), STO_FAMILIES_LPAR, "writeBytes").alias("disk_wbytes"))
    return _newest(rows, ["server", "lpar", "sample_time"])


def _readings(group: Column, n: int, prefix: str) -> list[Column]:
    """``n`` first readings of a sensor group: -1 when the group is absent or empty, 0 for a missing entry."""
    present = F.coalesce(F.size(group) > 0, F.lit(False))
    return [F.when(present, zero(first(F.get(group, i)["temperatureReading"]))).otherwise(F.lit(-1.0))
            .alias(f"{prefix}{i + 1}" if n > 1 else prefix) for i in range(n)]


def energy(pages: DataFrame) -> DataFrame:
    """Per server and good sample: watts and inlet, board and CPU temperatures; type and serial from mtms."""
    good = samples(pages).filter(F.col("status") == 0)
    th = F.col("s.energyUtil.thermalUtil")
    rows = good.select(
        "page_id", "fetched_at", "server", "sample_time",
        F.split_part(F.col("mtms"), F.lit("*"), F.lit(1)).alias("machine_type"),
        F.when(F.col("mtms").contains("*"), F.expr("substring(mtms, instr(mtms, '*') + 1)")).alias("serial"),
        first(F.col("s.energyUtil.powerUtil.powerReading")).alias("power_watts"),
        *_readings(th["inletTemperatures"], 1, "inlet_temp"),
        *_readings(th["baseboardTemperatures"], 4, "board_temp_"),
        *_readings(th["cpuTemperatures"], 8, "cpu_temp_"))
    return _newest(rows, ["server", "sample_time"])


def sample_errors(pages: DataFrame) -> DataFrame:
    """Distinct (server, status, error id, reporter, message) of failed samples."""
    bad = samples(pages).filter(F.col("status") != 0)
    errs = bad.select("server", "status", F.explode_outer("s.sampleInfo.errorInfo").alias("e"))
    return errs.select("server", "status", F.col("e.errId").alias("err_id"),
                       F.col("e.reportedBy").alias("reported_by"), F.col("e.errMsg").alias("message")).distinct()


# ---- measurement points --------------------------------------------------------

SERVER_POINTS = {"server_processor": ("s.serverUtil.processor", ["totalProcUnits", "utilizedProcUnits",
                                                                 "availableProcUnits", "configurableProcUnits"]),
                 "server_memory": ("s.serverUtil.memory", ["totalMem", "availableMem", "configurableMem",
                                                           "assignedMemToLpars"])}
VIOS_POINTS = {"vios_memory": ("memory", ["assignedMem", "utilizedMem"]),
               "vios_processor": ("processor", ["entitledProcUnits", "utilizedProcUnits", "maxVirtualProcessors"])}
LPAR_POINTS = {"lpar_processor": ("processor", ["maxVirtualProcessors", "entitledProcUnits", "utilizedProcUnits",
                                                "utilizedCappedProcUnits", "utilizedUncappedProcUnits"]),
               "lpar_memory": ("memory", ["logicalMem", "backedPhysicalMem"])}
NET_FIELDS = ["receivedBytes", "sentBytes", "receivedPackets", "sentPackets"]
STO_FIELDS = ["readBytes", "writeBytes", "numOfReads", "numOfWrites"]


def _field_map(parent: Column, names: list[str]) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                             F.array(*[first(parent[n]) for n in names]))


def _point(measurement: str, time: Column, tags: dict[str, Column], fields: Column) -> Column:
    return F.struct(F.lit(measurement).alias("measurement"), time.alias("time"),
                    F.create_map(*[x for k, v in tags.items() for x in (F.lit(k), v)]).alias("tags"),
                    fields.alias("fields"))


def measurement_points(pages: DataFrame, uptimes: DataFrame | None = None) -> DataFrame:
    """Tagged points for servers, VIOS, LPARs and their adapters (``measurement, time, tags, fields``).

    Arrays give their first value; bridged-adapter lists and transmitted bytes
    are left out; LPARs that are not activated have no adapter points.  Uptime
    (``server, uptime``) is joined by server name, default 'Unknown'.
    """
    good = _newest(samples(pages).filter(F.col("status") == 0), ["server", "sample_time"])
    if uptimes is None:
        good = good.withColumn("uptime", F.lit("Unknown"))
    else:
        from rackhouse.operators.series import bounded_broadcast

        table = bounded_broadcast(uptimes.select("server", F.col("uptime").cast("string")), 100_000)
        good = good.join(table, "server", "left") \
            .withColumn("uptime", F.coalesce("uptime", F.lit("Unknown")))
    t = F.date_format("sample_time", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    srv_tags = {"servername": F.col("server"), "uptime": F.col("uptime")}
    server_pts = [_point(m, t, srv_tags, _field_map(F.col(path), names)) for m, (path, names) in SERVER_POINTS.items()]

    def adapter_points(prefix: str, tags: dict, family: str, fields: list[str], storage: bool):
        def point(a: Column) -> Column:
            ident = F.coalesce(a["id"], a["wwpn"]) if storage else a["id"]
            return _point(f"{prefix}_{family}", t, {**tags, "id": ident}, _field_map(a, fields))
        return point

    def vios_points(x: Column) -> Column:
        tags = {"servername": F.col("server"), "viosname": x["name"]}
        own = [_point(m, t, tags, _field_map(x[p], names)) for m, (p, names) in VIOS_POINTS.items()]
        return F.concat(
            F.array(*own),
            *[F.transform(F.coalesce(x["network"][fam], F.array()),
                          adapter_points("vios_network", tags, fam, NET_FIELDS, False)) for fam in NET_FAMILIES_VIOS],
            *[F.transform(F.coalesce(x["storage"][fam], F.array()),
                          adapter_points("vios_storage", tags, fam, STO_FIELDS, True)) for fam in STO_FAMILIES_VIOS])

    def lpar_points(x: Column) -> Column:
        tags = {"servername": F.col("server"), "lparname": x["name"], "state": x["state"]}
        own = F.array(*[_point(m, t, tags, _field_map(x[p], names)) for m, (p, names) in LPAR_POINTS.items()])
        adapters = F.concat(
            *[F.transform(F.coalesce(x["network"][fam], F.array()),
                          adapter_points("lpar_network", tags, fam, NET_FIELDS, False)) for fam in NET_FAMILIES_LPAR],
            *[F.transform(F.coalesce(x["storage"][fam], F.array()),
                          adapter_points("lpar_storage", tags, fam, STO_FIELDS, True)) for fam in STO_FAMILIES_LPAR])
        return F.concat(own, F.when(x["state"] == "Not Activated", F.array()).otherwise(adapters))

    allp = F.concat(F.array(*server_pts),
                    F.flatten(F.transform(F.coalesce(F.col("s.viosUtil"), F.array()), vios_points)),
                    F.flatten(F.transform(F.coalesce(F.col("s.lparsUtil"), F.array()), lpar_points)))
    return good.select(F.explode(allp).alias("p")).select("p.*")


ENTITY_MEASUREMENTS = {"server": list(SERVER_POINTS), "vios": list(VIOS_POINTS), "lpar": list(LPAR_POINTS)}
ENTITY_TAG = {"server": "servername", "vios": "viosname", "lpar": "lparname"}


def widen_measurements(points: DataFrame) -> dict[str, DataFrame]:
    """One row per server, VIOS or LPAR (lower-cased) and time with ``<measurement>_<field>`` columns.

    Adapter measurements stay long in their own tables.  The pivot columns
    are known from the point definitions, so no extra job discovers them.
    """
    out: dict[str, DataFrame] = {}
    field_lists = {**{m: n for m, (_, n) in SERVER_POINTS.items()}, **{m: n for m, (_, n) in VIOS_POINTS.items()},
                   **{m: n for m, (_, n) in LPAR_POINTS.items()}}
    for kind, measurements in ENTITY_MEASUREMENTS.items():
        rows = points.filter(F.col("measurement").isin(measurements)).select(
            F.lower(F.col("tags")[ENTITY_TAG[kind]]).alias("name"),
            F.lower(F.col("tags")["servername"]).alias("server"), "time", "measurement",
            F.explode("fields").alias("field", "value"))
        cols = [f"{m}_{f}" for m in measurements for f in field_lists[m]]
        keyed = rows.withColumn("column", F.concat_ws("_", "measurement", "field"))
        wide = keyed.groupBy("server", "name", "time").pivot("column", cols).agg(F.max("value"))
        out[kind] = wide
    adapters = points.filter(~F.col("measurement").isin([m for ms in ENTITY_MEASUREMENTS.values() for m in ms]))
    out["adapters"] = adapters
    return out


# ---- entry points ----------------------------------------------------------

def hmc_server_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(server_rollup(Tables(spark, root).api_pages), warehouse, "hmc_servers", ["server", "sample_time"])


def hmc_lpar_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(lpar_rollup(Tables(spark, root).api_pages), warehouse, "hmc_lpars", ["server", "lpar", "sample_time"])


def hmc_energy_readings(spark: SparkSession, root: str) -> DataFrame:
    return energy(Tables(spark, root).api_pages)


def hmc_sample_errors(spark: SparkSession, root: str) -> DataFrame:
    return sample_errors(Tables(spark, root).api_pages)


def hmc_measurement_points(spark: SparkSession, root: str) -> DataFrame:
    return measurement_points(Tables(spark, root).api_pages)


def hmc_measurement_widen(spark: SparkSession, root: str) -> DataFrame:
    """The widened server, VIOS and LPAR tables and the adapters' points, told apart by ``table_name``."""
    return stack_tables(widen_measurements(measurement_points(Tables(spark, root).api_pages)))


# ---- reference SQL (DuckDB dialect), used by the tests ----

def _m(doc: str, path: str) -> str:
    """First element of a metric array at ``path`` as DOUBLE."""
    return f"TRY_CAST(json_extract({doc}, '{path}')->>0 AS DOUBLE)"


def _arr(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type(json_extract({doc}, '{path}')) = 'ARRAY' "
            f"THEN json_extract({doc}, '{path}')::JSON[] ELSE []::JSON[] END")


def _fam_sum(doc: str, parent: str, families: list[str], metric: str) -> str:
    parts = [f"coalesce(list_sum(list_transform({_arr(doc, f'$.{parent}.{fam}')}, "
             f"lambda a: coalesce({_m('a', f'$.{metric}')}, 0))), 0)" for fam in families]
    return "(" + " + ".join(parts) + ")"


_SAMPLES_SQL = """
WITH docs AS (
    SELECT page_id, fetched_at, body FROM api_pages
    WHERE source = 'hmc' AND endpoint = 'ProcessedMetrics' AND http_status = 200 AND json_valid(body)
),
s AS (
    SELECT page_id, fetched_at, json_extract_string(body, '$.systemUtil.utilInfo.name') AS server,
           json_extract_string(body, '$.systemUtil.utilInfo.mtms') AS mtms,
           unnest(""" + _arr("body", "$.systemUtil.utilSamples") + """) AS smp
    FROM docs
),
g AS (
    SELECT *, TRY_CAST(json_extract_string(smp, '$.sampleInfo.timeStamp') AS TIMESTAMPTZ) AS sample_time,
           TRY_CAST(json_extract_string(smp, '$.sampleInfo.status') AS INT) AS status
    FROM s
)
"""

HMC_SERVER_ROLLUP_SQL = _SAMPLES_SQL + """
SELECT server, sample_time,
       """ + ",\n       ".join(f"{_m('smp', '$.serverUtil.processor.' + k)} AS {c}" for k, c in [
    ("totalProcUnits", "cpu_total"), ("utilizedProcUnits", "cpu_used"), ("availableProcUnits", "cpu_avail"),
    ("configurableProcUnits", "cpu_conf")]) + """,
       """ + ",\n       ".join(f"{_m('smp', '$.serverUtil.memory.' + k)} AS {c}" for k, c in [
    ("totalMem", "mem_total"), ("availableMem", "mem_avail"), ("configurableMem", "mem_conf"),
    ("assignedMemToLpars", "mem_assigned")]) + """,
       """ + ",\n       ".join(
    f"coalesce(list_sum(list_transform({_arr('smp', '$.viosUtil')}, lambda v: coalesce({_m('v', p)}, 0))), 0) AS {c}"
    for p, c in [("$.memory.assignedMem", "vios_mem_conf"), ("$.memory.utilizedMem", "vios_mem_used"),
                 ("$.processor.entitledProcUnits", "vios_proc_entitled"),
                 ("$.processor.utilizedProcUnits", "vios_proc_used")]) + """,
       """ + ",\n       ".join(
    f"coalesce(list_sum(list_transform({_arr('smp', '$.viosUtil')}, lambda v: {_fam_sum('v', parent, fams, metric)})), 0)"
    f" AS {c}" for parent, fams, metric, c in [
        ("network", NET_FAMILIES_VIOS, "receivedBytes", "vios_net_rbytes"),
        ("network", NET_FAMILIES_VIOS, "sentBytes", "vios_net_wbytes"),
        ("storage", STO_FAMILIES_VIOS, "readBytes", "vios_fc_rbytes"),
        ("storage", STO_FAMILIES_VIOS, "writeBytes", "vios_fc_wbytes")]) + """
FROM g
WHERE status = 0 AND json_type(json_extract(smp, '$.viosUtil')) IS NOT NULL
  AND json_type(json_extract(smp, '$.viosUtil')) != 'NULL'
QUALIFY row_number() OVER (PARTITION BY server, sample_time ORDER BY fetched_at DESC, page_id DESC) = 1
"""

HMC_LPAR_ROLLUP_SQL = _SAMPLES_SQL + """
, l AS (SELECT page_id, fetched_at, server, sample_time, unnest(""" + _arr("smp", "$.lparsUtil") + """) AS lp
        FROM g WHERE status = 0)
SELECT server, json_extract_string(lp, '$.name') AS lpar, sample_time, json_extract_string(lp, '$.state') AS state,
       """ + _m("lp", "$.processor.maxVirtualProcessors") + """ AS cpu_vp,
       """ + _m("lp", "$.processor.entitledProcUnits") + """ AS cpu_entitled,
       """ + _m("lp", "$.processor.utilizedProcUnits") + """ AS cpu_used_plain,
       coalesce(""" + _m("lp", "$.processor.utilizedProcUnits") + """, 0)
         + coalesce(""" + _m("lp", "$.processor.utilizedCappedProcUnits") + """, 0)
         + coalesce(""" + _m("lp", "$.processor.utilizedUncappedProcUnits") + """, 0) AS cpu_used,
       """ + _m("lp", "$.memory.logicalMem") + """ AS mem_conf,
       """ + _fam_sum("lp", "network", NET_FAMILIES_LPAR, "receivedBytes") + """ AS net_rbytes,
       """ + _fam_sum("lp", "network", NET_FAMILIES_LPAR, "sentBytes") + """ AS net_wbytes,
       """ + _fam_sum("lp", "storage", STO_FAMILIES_LPAR, "readBytes") + """ AS disk_rbytes,
       """ + _fam_sum("lp", "storage", STO_FAMILIES_LPAR, "writeBytes") + """ AS disk_wbytes
FROM l
QUALIFY row_number() OVER (PARTITION BY server, json_extract_string(lp, '$.name'), sample_time
                           ORDER BY fetched_at DESC, page_id DESC) = 1
"""


def _readings_sql(group: str, n: int, prefix: str) -> str:
    arr = _arr("smp", f"$.energyUtil.thermalUtil.{group}")
    cols = []
    for i in range(n):
        name = f"{prefix}{i + 1}" if n > 1 else prefix
        cols.append(f"CASE WHEN len({arr}) > 0 THEN coalesce(TRY_CAST(json_extract({arr}[{i + 1}], "
                    f"'$.temperatureReading')->>0 AS DOUBLE), 0) ELSE -1 END AS {name}")
    return ",\n       ".join(cols)


HMC_ENERGY_SQL = _SAMPLES_SQL + """
SELECT server, sample_time, split_part(mtms, '*', 1) AS machine_type,
       CASE WHEN contains(mtms, '*') THEN split_part(mtms, '*', -1) END AS serial,
       """ + _m("smp", "$.energyUtil.powerUtil.powerReading") + """ AS power_watts,
       """ + _readings_sql("inletTemperatures", 1, "inlet_temp") + """,
       """ + _readings_sql("baseboardTemperatures", 4, "board_temp_") + """,
       """ + _readings_sql("cpuTemperatures", 8, "cpu_temp_") + """
FROM g WHERE status = 0
QUALIFY row_number() OVER (PARTITION BY server, sample_time ORDER BY fetched_at DESC, page_id DESC) = 1
"""

HMC_SAMPLE_ERRORS_SQL = _SAMPLES_SQL + """
, e AS (
    SELECT server, status, unnest(CASE WHEN len(""" + _arr("smp", "$.sampleInfo.errorInfo") + """) = 0
                                       THEN [NULL::JSON] ELSE """ + _arr("smp", "$.sampleInfo.errorInfo") + """ END)
             AS err
    FROM g WHERE status != 0
)
SELECT DISTINCT server, status, json_extract_string(err, '$.errId') AS err_id,
       json_extract_string(err, '$.reportedBy') AS reported_by, json_extract_string(err, '$.errMsg') AS message
FROM e
"""


# ---- shared storage pools ------------------------------------------------------

SSP_DOCUMENT = StructType([StructField("sspUtil", StructType([
    StructField("utilInfo", StructType([StructField(n, StringType()) for n in ("name", "clusterName", "frequency",
                                                                               "startTimeStamp", "endTimeStamp")])),
    StructField("utilSamples", ArrayType(StructType([
        StructField("sampleInfo", StructType([StructField("timeStamp", StringType()),
                                              StructField("status", IntegerType())])),
        StructField("poolUtil", _with(
            _metrics("size", "free", "numOfReads", "numOfWrites", "readBytes", "writeBytes", "readServiceTime",
                     "writeServiceTime"),
            StructField("nodeUtil", ArrayType(_with(_metrics("readBytes", "writeBytes"),
                                                    StructField("name", StringType())))))),
    ])))]))])


def shared_pool_stats(pages: DataFrame) -> DataFrame:
    """Per pool and sample: size, free space, operations, bytes and service times, plus per-VIOS
    read and write kilobytes (VIOS name up to its first dot).

    Reads the shared-storage-pool documents (``{"sspUtil": ...}``) among the
    power-server pages; each sample is handled within its own row.
    """
    docs = items_of(pages, "hmc").filter(F.get_json_object("item", "$.sspUtil").isNotNull()).select(
        "page_id", "fetched_at", F.from_json("item", SSP_DOCUMENT).alias("d"))
    s = docs.select("page_id", "fetched_at", F.col("d.sspUtil.utilInfo.name").alias("pool"),
                    F.col("d.sspUtil.utilInfo.clusterName").alias("cluster"),
                    F.explode("d.sspUtil.utilSamples").alias("s"))
    p = F.col("s.poolUtil")
    nodes = F.coalesce(p["nodeUtil"], F.array())
    vios = F.transform(nodes, lambda n: F.split_part(n["name"], F.lit("."), F.lit(1)))
    rows = s.select(
        "page_id", "fetched_at", "pool", "cluster", parse_utc(F.col("s.sampleInfo.timeStamp")).alias("sample_time"),
        *[first(p[m]).alias(c) for m, c in [
            ("size", "size"), ("free", "free"), ("numOfReads", "reads"), ("numOfWrites", "writes"),
            ("readBytes", "read_bytes"), ("writeBytes", "write_bytes"), ("readServiceTime", "read_service_time"),
            ("writeServiceTime", "write_service_time")]],
        last_value_map(vios, F.transform(nodes, lambda n: first(n["readBytes"]) / 1024)).alias("vios_read_kb"),
        last_value_map(vios, F.transform(nodes, lambda n: first(n["writeBytes"]) / 1024)).alias("vios_write_kb"))
    return latest_per_key(rows.drop("vios_read_kb", "vios_write_kb"), ["pool", "sample_time"],
                          ["fetched_at", "page_id"]).join(
        rows.select("pool", "sample_time", "page_id", "vios_read_kb", "vios_write_kb"),
        ["pool", "sample_time", "page_id"]).drop("fetched_at", "page_id")


def hmc_shared_pool_stats(spark: SparkSession, root: str) -> DataFrame:
    return shared_pool_stats(Tables(spark, root).device_pages)
