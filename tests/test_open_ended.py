"""Datasets without a fixed output: checked on small made-up inputs whose answer is known."""

import datetime as dt

from pyspark.sql import functions as F

from poolscope.plans.chargeback import chargeback_anomalies
from poolscope.plans.billing import storage_monthly_bill, vm_storage_showback
from poolscope.plans.compliance import array_fault_zone_exposure, placement_compliance_verdict
from test_golden import frame

DAY0 = dt.date(2024, 1, 1)


def test_placement_verdicts(spark):
    # Made-up inventory: C1 is clean, C2 has a host in the other zone, C3 has no zone,
    # C4 shares an array with C1 across zones, C5 has no storage.
    host_hw = frame(spark, "host_hw", [
        ("vc", "C1", "h1", "M", "X", 1.0, "e"), ("vc", "C2", "h2", "M", "X", 1.0, "e"),
        ("vc", "C3", "h3", "M", "X", 1.0, "e"), ("vc", "C4", "h4", "M", "X", 1.0, "e"),
        ("vc", "C5", "h5", "M", "X", 1.0, "e"), ("vc", "C6", "h6", "M", "X", 1.0, "e"),
    ], ["vcenter", "cluster_name", "host_name", "model", "cpu_model", "memory_gb", "evc"])
    tags = frame(spark, "tag_assignment", [
        ("C1", "ClusterComputeResource", "FZ1"), ("h1", "HostSystem", "FZ1"),
        ("C2", "ClusterComputeResource", "FZ1"), ("h2", "HostSystem", "FZ2"),
        ("C4", "ClusterComputeResource", "FZ2"), ("h4", "HostSystem", "FZ2"),
        ("C5", "ClusterComputeResource", "FZ1"), ("h5", "HostSystem", "FZ1"),
        ("C6", "ClusterComputeResource", "FZ2"), ("h6", "HostSystem", "FZ2"),
    ], ["entity", "entity_type", "tag_name"])
    host_dim = frame(spark, "host_dim", [(i, f"h{i}") for i in range(1, 7)], ["host_tk", "host_name"])
    storage_dim = frame(spark, "storage_dim", [(1, "A", "T1", "Block", "5", "s1"),
                                               (2, "B", "T1", "Block", "5", "s2"),
                                               (3, "C", "T1", "Block", "5", "s3")],
                        ["storage_tk", "array_name", "tier", "family", "microcode_version",
                         "storage_name"])
    date_dim = frame(spark, "date_dim", [(1, DAY0, 1)], ["date_tk", "day", "latest"])
    fact = frame(spark, "chargeback_fact", [(1, 1, 1, 1, 10, 1), (4, 1, 1, 1, 10, 1),
                                            (2, 2, 1, 1, 10, 1), (3, 2, 1, 1, 10, 1),
                                            (6, 3, 1, 1, 10, 1)],
                 ["host_tk", "storage_tk", "date_tk", "mapped_by_vm", "provisioned_mb", "used_mb"])
    vm_cluster = frame(spark, "vm_cluster", [(f"v{i}", f"h{i}", f"C{i}") for i in range(1, 7)],
                       ["vm_name", "host_name", "cluster_name"])
    got = {r.cluster_name: r for r in placement_compliance_verdict(
        host_hw, tags, fact, host_dim, storage_dim, date_dim, vm_cluster).collect()}
    assert got["C1"].verdict == "non_compliant" and got["C1"].arrays_shared_across_zones == 1
    assert got["C4"].verdict == "non_compliant" and got["C4"].compute_ok
    assert got["C2"].verdict == "non_compliant" and got["C2"].hosts_other_zone == 1
    assert got["C3"].verdict == "unknown" and "no fault zone on cluster" in got["C3"].reasons
    assert got["C5"].verdict == "unknown" and "no storage known" in got["C5"].reasons
    assert got["C6"].verdict == "compliant" and got["C6"].reasons == []


def test_anomaly_is_a_jump_per_volume(spark):
    # Made-up arrays over 30 days, day 20 missing. Array 7 grows by 1 TB a day except one jump of
    # 50 TB; array 8 keeps 1 TB a volume but reports forty volumes instead of two on the last day.
    days = [DAY0 + dt.timedelta(days=i) for i in range(30)]
    date_dim = frame(spark, "date_dim", [(i, d, int(i == 29)) for i, d in enumerate(days)],
                     ["date_tk", "day", "latest"])
    tb = 1048576
    rows = [(1, 7, i, 1, 10, i * tb + (50 * tb if i >= 15 else 0)) for i in range(30)]
    rows += [(2, 8, i, 1, k, tb) for i in range(30) for k in range(40 if i == 29 else 2)]
    fact = frame(spark, "chargeback_fact", [r for r in rows if r[2] != 20],
                 ["host_tk", "storage_tk", "date_tk", "mapped_by_vm", "provisioned_mb", "used_mb"])
    hosts = frame(spark, "host_dim", [(1, "h1")], ["host_tk", "host_name"])
    arrays = frame(spark, "storage_dim", [(7, "A7"), (8, "A8")], ["storage_tk", "array_name"])
    flagged = chargeback_anomalies(fact, hosts, arrays, date_dim)
    assert {(r.kind, r.key, r.name, r.day) for r in flagged.collect()} == {
        ("array", 7, "A7", days[15]), ("host", 1, "h1", days[15])}


def one_array(spark, hosts, mb):
    """Made-up dimensions and facts: one array that charges every host ``mb`` on one latest day."""
    return (frame(spark, "chargeback_fact", [(k, 1, 1, 1, mb, mb) for k in range(len(hosts))],
                  ["host_tk", "storage_tk", "date_tk", "mapped_by_vm", "provisioned_mb", "used_mb"]),
            frame(spark, "host_dim", list(enumerate(hosts)), ["host_tk", "host_name"]),
            frame(spark, "storage_dim", [(1, "A", "T1", "Block", "5")],
                  ["storage_tk", "array_name", "tier", "family", "microcode_version"]),
            frame(spark, "date_dim", [(1, DAY0, 1)], ["date_tk", "day", "latest"]))


def test_cluster_with_both_zones_counts_for_both(spark):
    # Made-up clusters: C1 carries both zones, C2 none; they share the only array.
    tags = frame(spark, "tag_assignment", [("C1", "ClusterComputeResource", "FZ1"),
                                           ("C1", "ClusterComputeResource", "FZ2")],
                 ["entity", "entity_type", "tag_name"])
    placed = frame(spark, "vm_cluster", [("v1", "h1", "C1"), ("v2", "h2", "C2")],
                   ["vm_name", "host_name", "cluster_name"])
    storage = one_array(spark, ["h1", "h2"], 10)
    row, = array_fault_zone_exposure(tags, *storage, placed).collect()
    assert tuple(row) == ("A", 2, 1, 1, 1, "both")
    hw = frame(spark, "host_hw", [("vc", "C1", "h1"), ("vc", "C2", "h2")],
               ["vcenter", "cluster_name", "host_name"])
    verdicts = {r.cluster_name: r for r in placement_compliance_verdict(hw, tags, *storage, placed).collect()}
    assert verdicts["C1"].verdict == "non_compliant" and verdicts["C2"].verdict == "unknown"
    assert verdicts["C2"].arrays_shared_across_zones == 1


def test_storage_is_shared_out_without_loss(spark):
    # Made-up hosts with 4 TB each: h1 in two clusters, h2 in none.
    tb = 1048576
    storage = one_array(spark, ["h1.x", "h2.x"], 4 * tb)
    placed = frame(spark, "vm_cluster", [("v1", "H1", "C1"), ("v2", "h1.y", "C2"), ("v3", "h1", "C1")],
                   ["vm_name", "host_name", "cluster_name"])
    bill = storage_monthly_bill(*storage, placed)
    assert {(r.month, r.cluster_name, r.allocated_tb_days) for r in bill.collect()} == {
        (DAY0, "C1", 2.0), (DAY0, "C2", 2.0), (DAY0, None, 4.0)}
    # h1 runs two VMs, one with three times the storage of the other; an inactive one has no part.
    vms = frame(spark, "vm_inventory", [("v1", "u1", "h1", 1), ("v2", "u2", "H1.x", 1), ("v3", "u3", "h1", 0)],
                ["vm_name", "vm_uuid", "host_name", "is_active"])
    sizes = frame(spark, "vm_storage", [("V1", 3.0), ("v2", 1.0), ("v2", 1.0), ("v2", -5.0)],
                  ["vm_name", "vm_allocated_tb"])
    shares = vm_storage_showback(vms, sizes, *storage)
    assert {(r.host_name, r.vm_uuid, r.allocated_tb) for r in shares.collect()} == {
        ("h1", "u1", 3.0), ("h1", "u2", 1.0), ("h2", None, 4.0)}
