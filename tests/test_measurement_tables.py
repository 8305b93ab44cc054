"""Widened measurement points: every point is in one of the tables."""

import os

from pyspark.sql import functions as F

from rackhouse.plans import hmc


def test_widening_keeps_servers_vios_lpars_and_adapters(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    points = hmc.hmc_measurement_points(spark, root).select("measurement", "time", "tags").collect()
    kinds = {m: kind for kind, names in hmc.ENTITY_MEASUREMENTS.items() for m in names}
    want = {kind: len({(p["tags"]["servername"].lower(), p["tags"][tag].lower(), p["time"]) for p in points if kinds.get(p["measurement"]) == kind})
            for kind, tag in hmc.ENTITY_TAG.items()}
    want["adapters"] = sum(p["measurement"] not in kinds for p in points)
    found = hmc.hmc_measurement_widen(spark, root).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r["table_name"]: r["n"] for r in found} == want and all(want.values())
