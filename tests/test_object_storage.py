"""Object-storage vault records split into inventory, metrics and pool rows."""

from __future__ import annotations

import json
from datetime import datetime

from rackhouse.plans.object_storage import vault_tables


def test_vaults_without_id_and_empty_pools(spark):
    # made-up vault records for the test
    vaults = [
        {"id": 1, "name": "v1", "width": 12, "privacyEnabled": True, "usableSize": 100, "allotmentUsage": 0.5,
         "storagePools": [{"storagePool": {"id": 7, "name": "p7", "usableSize": 50}}, {"storagePool": {}}, {}]},
        {"id": 2, "name": "v2", "storagePools": []},
        {"name": "no-id"},
    ]
    df = spark.createDataFrame([(datetime(2026, 3, 2), "10.0.0.9", json.dumps(v)) for v in vaults],
                               "collection_timestamp TIMESTAMP, manager STRING, vault STRING")
    t = vault_tables(df)
    assert sorted(r.vault_id for r in t["inventory"].collect()) == ["1", "2"]
    m = {r.vault_id: r for r in t["metrics"].collect()}
    assert (m["1"].usable_size_bytes, m["1"].allotment_usage) == (100, 0.5)
    assert [(r.vault_id, r.pool_id, r.usable_size_bytes) for r in t["pools"].collect()] == [("1", "7", 50)]
    assert t["inventory"].filter("vault_id = '1'").first().privacy_enabled is True
