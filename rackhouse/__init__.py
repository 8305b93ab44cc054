"""rackhouse: infrastructure telemetry and inventory analytics on Spark.

Landed payloads from virtualization, storage, SAN, power, monitoring, backup,
asset, service-desk and CRM systems become typed tables, current-state tables,
rollups and reports.  Every job is a plain DataFrame function; Catalyst plans
the work and Spark partitions it.
"""

__all__ = ["session", "catalog"]
