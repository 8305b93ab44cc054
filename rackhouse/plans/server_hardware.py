"""Server management (Redfish) documents -> inventory and metric tables per chassis serial.

Input: one row per server and collection with the documents as JSON text:
``collection_timestamp, chassis, system, thermal, power`` and ``drives`` (array of
drive documents).  Every document is parsed with a declared schema; per-CPU
metrics come from ``sequence`` over the processor count and a map lookup of
the ``CPU{i}Power`` / ``AvgCPU{i}Freq`` keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, MapType, StringType, StructField, StructType

from rackhouse.catalog import Tables
from rackhouse.operators.shape import stack_tables
from rackhouse.session import cut_lineage
from rackhouse.sources.pages import items_of

STATUS = StructType([StructField("State", StringType()), StructField("Health", StringType()),
                     StructField("HealthRollup", StringType())])
CHASSIS = StructType([StructField(n, StringType()) for n in ("SerialNumber", "Model", "Manufacturer")])
SYSTEM = StructType([
    StructField("HostName", StringType()), StructField("PowerState", StringType()),
    StructField("ProcessorSummary", StructType([StructField("Count", LongType()), StructField("Model", StringType()),
                                                StructField("Status", STATUS)])),
    StructField("MemorySummary", StructType([StructField("TotalSystemMemoryGiB", DoubleType()),
                                             StructField("Status", STATUS)])),
    StructField("Oem", StructType([StructField("Hpe", StructType([
        StructField("SystemUsage", MapType(StringType(), DoubleType()))]))])),
])
NAMED_READING = StructType([StructField("Name", StringType()), StructField("ReadingCelsius", DoubleType()),
                            StructField("Reading", DoubleType()), StructField("ReadingUnits", StringType()),
                            StructField("Status", STATUS)])
THERMAL = StructType([StructField("Temperatures", ArrayType(NAMED_READING)),
                      StructField("Fans", ArrayType(NAMED_READING))])
POWER = StructType([StructField("PowerSupplies", ArrayType(StructType([
    StructField("MemberId", StringType()), StructField("Model", StringType()), StructField("SerialNumber", StringType()),
    StructField("SparePartNumber", StringType()), StructField("FirmwareVersion", StringType()),
    StructField("PowerCapacityWatts", DoubleType()), StructField("Status", STATUS)])))])
DRIVE = StructType([StructField("Id", StringType()), StructField("Model", StringType()),
                    StructField("CapacityMiB", LongType()), StructField("InterfaceType", StringType()),
                    StructField("MediaType", StringType()), StructField("SerialNumber", StringType()),
                    StructField("PowerOnHours", DoubleType()), StructField("CurrentTemperatureCelsius", DoubleType()),
                    StructField("SSDEnduranceUtilizationPercentage", DoubleType()), StructField("Status", STATUS)])


def _enabled(items: Column) -> Column:
    return F.filter(F.coalesce(items, F.array()), lambda x: x["Status"]["State"] == "Enabled")


def server_hardware(docs: DataFrame) -> dict[str, DataFrame]:
    """``inventory``, ``disks``, ``disk_metrics``, ``psus``, ``system_metrics``, ``cpu_metrics``,
    ``temperatures`` and ``fans`` tables, each keyed by chassis serial and collection time."""
    d = docs.select(
        "collection_timestamp", F.from_json("chassis", CHASSIS).alias("c"), F.from_json("system", SYSTEM).alias("s"),
        F.from_json("thermal", THERMAL).alias("t"), F.from_json("power", POWER).alias("p"),
        F.transform(F.coalesce("drives", F.array().cast("array<string>")), lambda x: F.from_json(x, DRIVE))
        .alias("drives")).withColumn("chassis_serial_number", F.col("c.SerialNumber"))
    key = ["collection_timestamp", "chassis_serial_number"]
    usage = F.col("s.Oem.Hpe.SystemUsage")
    inventory = d.select(*key, F.col("c.Model").alias("chassis_model"),
                         F.col("c.Manufacturer").alias("chassis_manufacturer"),
                         F.col("s.HostName").alias("system_hostname"), F.col("s.PowerState").alias("system_power_state"),
                         F.col("s.ProcessorSummary.Count").alias("processor_count"),
                         F.col("s.ProcessorSummary.Model").alias("processor_model"),
                         F.col("s.ProcessorSummary.Status.HealthRollup").alias("processor_status_health"),
                         F.col("s.MemorySummary.TotalSystemMemoryGiB").alias("total_system_memory_gib"),
                         F.col("s.MemorySummary.Status.HealthRollup").alias("memory_status_health"))
    drives = d.select(*key, F.explode("drives").alias("x"))
    disks = drives.select(*key, F.col("x.Id").alias("disk_id"), F.col("x.Model").alias("model"),
                          (F.col("x.CapacityMiB") * F.lit(1024 * 1024)).alias("capacity_bytes"),
                          F.col("x.InterfaceType").alias("protocol"), F.col("x.MediaType").alias("media_type"),
                          F.col("x.SerialNumber").alias("serial_number"),
                          F.col("x.Status.Health").alias("status_health"), F.col("x.Status.State").alias("status_state"))
    disk_metrics = drives.select(*key, F.col("x.Id").alias("disk_id"), F.col("x.PowerOnHours").alias("power_on_hours"),
                                 F.col("x.CurrentTemperatureCelsius").alias("temperature_celsius"),
                                 F.col("x.SSDEnduranceUtilizationPercentage").alias("endurance_utilization_percent"))
    psus = (d.select(*key, F.explode(_enabled(F.col("p.PowerSupplies"))).alias("x"))
            .select(*key, F.col("x.MemberId").try_cast("int").alias("psu_id"), F.col("x.Model").alias("model"),
                    F.col("x.SerialNumber").alias("serial_number"), F.col("x.SparePartNumber").alias("part_number"),
                    F.col("x.FirmwareVersion").alias("firmware_version"),
                    F.col("x.PowerCapacityWatts").alias("power_capacity_watts"),
                    F.col("x.Status.Health").alias("status_health"))
            .filter(F.col("psu_id").isNotNull()))
    system_metrics = d.filter(usage.isNotNull()).select(
        *key, usage["CPUUtil"].alias("cpu_utilization_percent"),
        usage["MemoryBusUtil"].alias("memory_bus_utilization_percent"))
    count = F.coalesce(F.col("s.ProcessorSummary.Count"), F.lit(0))
    cpu_metrics = (d.filter(usage.isNotNull() & (count > 0))
                   .select(*key, usage.alias("u"), F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("i"))
                   .select(*key, (F.col("i") + 1).cast("int").alias("cpu_id"),
                           F.col("u")[F.concat(F.lit("CPU"), F.col("i").cast("string"), F.lit("Power"))]
                           .alias("power_watts"),
                           F.col("u")[F.concat(F.lit("AvgCPU"), F.col("i").cast("string"), F.lit("Freq"))]
                           .alias("frequency_mhz")))
    temperatures = (d.select(*key, F.explode(_enabled(F.col("t.Temperatures"))).alias("x"))
                    .select(*key, F.col("x.Name").alias("sensor_name"), F.col("x.ReadingCelsius").alias("reading_celsius"),
                            F.col("x.Status.Health").alias("status_health")))
    fans = (d.select(*key, F.explode(_enabled(F.col("t.Fans"))).alias("x"))
            .select(*key, F.col("x.Name").alias("fan_name"), F.col("x.Reading").alias("reading_percent"),
                    F.col("x.ReadingUnits").alias("reading_units"), F.col("x.Status.Health").alias("status_health")))
    return {"inventory": inventory, "disks": disks, "disk_metrics": disk_metrics, "psus": psus,
            "system_metrics": system_metrics, "cpu_metrics": cpu_metrics, "temperatures": temperatures, "fans": fans}


# Where each document lives under the server's management address.
DOCUMENT_PATHS = {
    "chassis": r"^/redfish/v1/Chassis/[^/]+/$",
    "system": r"^/redfish/v1/Systems/[^/]+/$",
    "thermal": r"/Thermal/$",
    "power": r"/Power/$",
}
DRIVE_PATH = r"/DiskDrives/[^/]+/$"


def documents_by_server(pages: DataFrame) -> DataFrame:
    """One row per server and poll with its documents side by side; polls without a chassis serial are left out."""
    items = items_of(pages, "redfish").filter(
        F.col("endpoint").rlike("|".join([*DOCUMENT_PATHS.values(), DRIVE_PATH])))
    docs = items.groupBy("source_ip", F.col("fetched_at").alias("collection_timestamp")).agg(
        *[F.max(F.when(F.col("endpoint").rlike(path), F.col("item"))).alias(name)
          for name, path in DOCUMENT_PATHS.items()],
        F.collect_set(F.when(F.col("endpoint").rlike(DRIVE_PATH), F.col("item"))).alias("drives"))
    return docs.filter(F.get_json_object("chassis", "$.SerialNumber").isNotNull())


def server_hardware_load(spark: SparkSession, root: str) -> DataFrame:
    """Inventory and metric rows of every polled server, told apart by ``table_name``."""
    # eight tables read the same documents, so they are put together once
    documents = cut_lineage(documents_by_server(Tables(spark, root).device_pages))
    return stack_tables(server_hardware(documents))
