"""Record files, routing, source combination, flattening, look-back windows and XML counter dumps."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rackhouse.operators.shape import flatten, lookback
from rackhouse.sources.records import combine_sources, read_records, route


def test_record_arrays_with_a_reject(spark, scratch):
    # made-up landed batches for the test: one good array, one truncated file
    with open(os.path.join(scratch, "a.json"), "w") as f:
        f.write('[{"data_type": "vm", "id": 1}, {"data_type": "host", "id": 2}, {"data_type": "x", "id": 3}]')
    with open(os.path.join(scratch, "b.json"), "w") as f:
        f.write('[{"data_type": "vm", "id": 4}, {"data_')
    schema = StructType([StructField("data_type", StringType()), StructField("id", LongType())])
    records, rejects = read_records(spark, scratch, schema)
    assert sorted(r.id for r in records.collect()) == [1, 2, 3]
    assert [r.file_name for r in rejects.collect()] == ["b.json"]
    routed = route(records, ["vm", "host"])
    assert {k: v.count() for k, v in routed.items()} == {"vm": 1, "host": 1, "unmatched": 1}


def test_combine_sources_tags_and_fills(spark):
    a = spark.createDataFrame([(1, "x")], "id INT, a STRING")
    b = spark.createDataFrame([(2, 3.5)], "id INT, b DOUBLE")
    out = sorted(tuple(r) for r in combine_sources({"s1": a, "s2": b}).select("id", "a", "b", "source").collect())
    assert out == [(1, "x", None, "s1"), (2, None, 3.5, "s2")]


def test_flatten_nested_and_first_of_metric_arrays(spark):
    df = spark.createDataFrame([((("v1", [7.0, 8.0]), 3),)],
                               "systemInfo STRUCT<serverName: STRUCT<host_name: STRING, cpuUsed: ARRAY<DOUBLE>>, "
                               "lpar_count: INT>")
    out = flatten(df, first_of_arrays=["cpuUsed"])
    assert out.columns == ["system_info_server_name_host_name", "system_info_server_name_cpu_used",
                           "system_info_lpar_count"]
    assert tuple(out.first()) == ("v1", 7.0, 3)


def test_lookback_bounds(spark):
    as_of = datetime(2026, 3, 4)
    times = [as_of - timedelta(hours=24), as_of - timedelta(hours=23), as_of, as_of + timedelta(seconds=1)]
    df = spark.createDataFrame([(t,) for t in times], "t TIMESTAMP")
    assert lookback(df, "t", as_of, timedelta(hours=24)).count() == 3
    assert lookback(df, "t", as_of, timedelta(hours=24), closed=False).count() == 2
