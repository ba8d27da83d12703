"""A small hand-worked case: expected rows were derived by reading the rules.

All names, sizes and tags below are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from poolscope.plans import compute, storage
from poolscope.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 1, 31)
TS = dt.datetime(2024, 1, 30, 2, 0)


def frame(spark, name, rows, cols):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f.name, TS if f.dataType.typeName() == "timestamp" else None)
                          for f in schema))
    return spark.createDataFrame(full, schema)


def inputs(spark):
    host_hw = frame(spark, "host_hw", [
        ("vc1", "KC01-prod", "ESX1.a.example", "M1", "Xeon 10", 512.0, "e1"),
        ("vc1", "KC01-prod", "ESX2.a.example", "M2", "Xeon 8", 256.0, "e1"),
        ("vc1", "KC01-prod", "ESX3.a.example", "M1", "Xeon 10", 512.0, "e1"),
        ("vc1", "LS02-db-gold", "ESX4.a.example", "M1", "Xeon 10", 512.0, "e2"),
        ("vc2", "ZZ03", "esx5", "M1", "Xeon 10", 512.0, None),
        ("vc2", "NSX-edge", "esx6", "M1", "Xeon 10", 512.0, "e1"),
        ("vc2", "KCESXC1", "esx7", "M1", "Xeon 10", 512.0, "e1"),
    ], ["vcenter", "cluster_name", "host_name", "model", "cpu_model", "memory_gb", "evc"])
    vms = frame(spark, "vm_inventory", [
        ("v1", "u1", "ESX1.a.example", 1), ("v2", "u2", "ESX1.a.example", 1),
        ("v3", "u3", "ESX2.a.example", 1), ("v4", "u4", "ESX3.a.example", 1),
        ("v5", "u4", "ESX4.a.example", 1), ("v6", "u1", "ESX3.a.example", 0),
        ("v7", None, "ESX4.a.example", 1), ("v8", "u8", "esx5", 1), ("v9", "u9", "esx6", 1),
        ("v10", "u2", "esx7", 1),
    ], ["vm_name", "vm_uuid", "host_name", "is_active"])
    tags = frame(spark, "tag_assignment", [
        ("KC01-prod", "ClusterComputeResource", "FZ1"), ("KC01-prod", "ClusterComputeResource", "Linux"),
        ("KC01-dev", "ClusterComputeResource", "FZ2"), ("LS02-db-gold", "ClusterComputeResource", "Backup"),
        ("NSX-edge", "VirtualMachine", "Windows"),
    ], ["entity", "entity_type", "tag_name"])
    feed = frame(spark, "capacity_feed", [
        ("KC01-prod", "app", "644245094400", "134217728", "2.5", "dc1"),
        ("LS02-x", "db", "-1073741824", "", "", "dc2"),
        ("NSX-edge", "", "1099511627776", "1073741824", "1", "dc1"),
    ], ["cluster_name", "functionality", "mem_allocable_bytes", "stg_allocable_bytes",
        "vcpu_density", "datacenter"])
    host_dim = frame(spark, "host_dim", [(1, "esx1.b.example"), (2, "ESX2"), (4, "esx4.a.example"),
                                         (9, "esx9")], ["host_tk", "host_name"])
    storage_dim = frame(spark, "storage_dim", [
        (1, "arrA", "T1", "Block", "5.1", "sn1"), (2, "arrB", "T2", "SVC", "7.8", "sn2"),
        (3, "arrC", "T2", "NAS", "ONTAP 9", "sn3"), (4, "arrD", "T1", "Block", None, "sn4"),
    ], ["storage_tk", "array_name", "tier", "family", "microcode_version", "storage_name"])
    date_dim = frame(spark, "date_dim", [(1, dt.date(2024, 1, 29), 0), (2, dt.date(2024, 1, 30), 1)],
                     ["date_tk", "day", "latest"])
    fact = frame(spark, "chargeback_fact", [
        (1, 1, 2, 1, 2097152, 1048576), (2, 1, 2, 1, 2097152, 1048576), (4, 1, 2, 1, 1000000, 32768),
        (9, 1, 2, 1, 5, 5), (1, 1, 1, 1, 5, 5), (1, 1, 2, 0, 5, 5), (1, 2, 2, 1, 5, 5),
        (1, 3, 2, 1, 5, 5), (1, 4, 2, 1, 5, 5),
    ], ["host_tk", "storage_tk", "date_tk", "mapped_by_vm", "provisioned_mb", "used_mb"])
    return host_hw, vms, tags, feed, host_dim, storage_dim, date_dim, fact


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cluster_audit(spark):
    host_hw, vms, *_ = inputs(spark)
    assert rows(compute.cluster_audit(host_hw, vms)) == sorted([
        ("vc1", "KC01", 2, "prod", "M2", "Xeon 8", 256.0, 2, 3, "e1"),
        ("vc1", "LS02", 1, "db-gold", "M1", "Xeon 10", 512.0, 1, 0, "e2"),
    ])


def test_cluster_report(spark):
    host_hw, vms, tags, feed, *_ = inputs(spark)
    got = compute.cluster_report(host_hw, vms, feed, tags, AS_OF)
    d = "2024-01-31"
    expected = [
        ("KC", "vc1", "KC01", "prod", 2, "app", "M2", "Xeon 8", 256.0, 2, 3, 0.12, 600.0, 2.5, "e1", 2,
         "Linux", None, "FZ1", None, d, "dc1"),
        ("KC", "vc1", "KC01", "prod", 2, "app", "M2", "Xeon 8", 256.0, 2, 3, 0.12, 600.0, 2.5, "e1", 2,
         None, None, None, "FZ2", d, "dc1"),
        ("LS", "vc1", "LS02", "db-gold", 1, "db", "M1", "Xeon 10", 512.0, 1, 0, None, -1.0, None, "e2", -1,
         None, None, None, None, d, "dc2"),
        ("other", None, "NSX", None, None, None, None, None, None, None, None, 1.0, 1024.0, 1.0, None, None,
         None, None, None, None, d, "dc1"),
    ]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, expected))


def test_cluster_storage(spark):
    host_hw, vms, _, _, host_dim, storage_dim, date_dim, fact = inputs(spark)
    vm_cluster = (vms.where("is_active = 1").alias("v")
                  .join(host_hw.alias("h"), F.lower("v.host_name") == F.lower("h.host_name"))
                  .select("v.vm_name", "v.host_name", "h.cluster_name"))
    got = storage.cluster_storage(fact, host_dim, storage_dim, date_dim, vm_cluster, AS_OF)
    assert rows(got) == sorted([
        ("KC01", "prod", 2.0, 1.0, "arrA", "T1", "01.31.2024"),
        ("LS02", "db-gold", 0.9537, 0.0313, "arrA", "T1", "01.31.2024"),
    ])


def test_report_order(spark):
    host_hw, vms, *_ = inputs(spark)
    top = compute.report_preview(host_hw, vms, n=1).collect()
    assert [r.cluster_base for r in top] == ["KC01"]


def test_cluster_without_complete_configuration(spark):
    host_hw = frame(spark, "host_hw", [
        ("vc1", "KC09-x", "h1", None, "Xeon 10", 512.0, "e1"),
        ("vc1", "KC09-x", "h2", "M1", "Xeon 10", None, "e1"),
        ("vc2", "KC09-x", "h3", "M1", "Xeon 10", 512.0, None),
    ], ["vcenter", "cluster_name", "host_name", "model", "cpu_model", "memory_gb", "evc"])
    vms = frame(spark, "vm_inventory", [("v1", "u1", "h1", 1), ("v2", "u2", "h2", 1)],
                ["vm_name", "vm_uuid", "host_name", "is_active"])
    assert rows(compute.cluster_audit(host_hw, vms)) == [
        ("vc1", "KC09", None, "x", None, None, None, 2, 2, "e1")]
