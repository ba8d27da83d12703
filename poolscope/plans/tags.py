"""Tag coverage and consistency: fault zones and OS tags on clusters, hosts and VMs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.names import joined_name, site_bucket
from poolscope.operators.relational import count_distinct_ci
from poolscope.plans.compute import CLUSTER_ENTITY_TYPE, EXCLUDED_CLUSTER_FRAGMENT, cluster_tags

FAULT_ZONES = ("fz1", "fz2")
HOST_ENTITY_TYPE = "HostSystem"
VM_ENTITY_TYPE = "VirtualMachine"


def _of_type(tags: DataFrame, entity_type: str) -> DataFrame:
    return tags.where(F.lower("entity_type") == entity_type.lower())


def fault_zone_tags(tags: DataFrame, entity_type: str) -> DataFrame:
    """Distinct (entity, zone) with the zone upper-cased."""
    return (_of_type(tags, entity_type).where(F.lower("tag_name").isin(list(FAULT_ZONES)))
            .select("entity", F.upper("tag_name").alias("zone")).distinct())


def tag_conflicts(tag_assignment: DataFrame) -> DataFrame:
    """Clusters tagged with both fault zones, both operating systems, or both kinds."""
    t = cluster_tags(tag_assignment)
    fz = F.col("fz1").isNotNull() & F.col("fz2").isNotNull()
    os_ = F.col("linux").isNotNull() & F.col("windows").isNotNull()
    return (t.where(fz | os_)
            .select(joined_name("cluster_base", "cluster_suffix").alias("entity"),
                    F.when(fz & os_, "both").when(fz, "fault_zone").otherwise("os")
                    .alias("conflict")))


def clusters_without_fault_zone(host_hw: DataFrame, tag_assignment: DataFrame) -> DataFrame:
    """Inventory clusters that carry no fault-zone tag at all."""
    zoned = fault_zone_tags(tag_assignment, CLUSTER_ENTITY_TYPE) \
        .select(F.col("entity").alias("cluster_name")).distinct()
    return (host_hw.where(F.col("cluster_name").isNotNull())
            .join(zoned, "cluster_name", "left_anti")
            .groupBy("vcenter", "cluster_name")
            .agg(count_distinct_ci("host_name").alias("hosts")))


def zone_label():
    """'FZ1', 'FZ2', 'both' or 'none' from the widened tag columns fz1 and fz2."""
    f1, f2 = F.col("fz1").isNotNull(), F.col("fz2").isNotNull()
    return F.when(f1 & f2, "both").when(f1, "FZ1").when(f2, "FZ2").otherwise("none")


def fault_zone_coverage(tag_assignment: DataFrame) -> DataFrame:
    """Tagged clusters per site by fault zone: FZ1, FZ2, both or none."""
    t = cluster_tags(tag_assignment)
    return (t.groupBy(site_bucket("cluster_base").alias("location"), zone_label().alias("fault_zone"))
            .agg(F.count(F.lit(1)).alias("clusters")))


def host_fault_zone_mismatch(host_hw: DataFrame, tag_assignment: DataFrame) -> DataFrame:
    """Hosts whose own fault-zone tag is not among their cluster's zones.

    A cluster has at most two zones, so its zone list is a tiny aggregate."""
    host_zones = fault_zone_tags(tag_assignment, HOST_ENTITY_TYPE) \
        .select(F.col("entity").alias("host_name"), F.col("zone").alias("host_zone"))
    cluster_zones = (fault_zone_tags(tag_assignment, CLUSTER_ENTITY_TYPE)
                     .groupBy(F.col("entity").alias("cluster_name"))
                     .agg(F.sort_array(F.collect_set("zone")).alias("__zones")))
    hosts = host_hw.where(F.col("cluster_name").isNotNull()) \
        .select("cluster_name", "host_name").distinct()
    return (hosts.join(host_zones, "host_name").join(cluster_zones, "cluster_name")
            .where(~F.array_contains("__zones", F.col("host_zone")))
            .select("cluster_name", "host_name", "host_zone",
                    F.array_join("__zones", ",").alias("cluster_zones")))


def tag_orphans(tag_assignment: DataFrame, host_hw: DataFrame,
                vm_inventory: DataFrame) -> DataFrame:
    """Tags on clusters, hosts or VMs that the inventory does not know."""
    clusters = host_hw.where(F.col("cluster_name").isNotNull()) \
        .select(F.col("cluster_name").alias("__k")).distinct()
    hosts = host_hw.select(F.lower("host_name").alias("__k")).distinct()
    vms = vm_inventory.select(F.col("vm_name").alias("__k")).distinct()
    parts = [
        _of_type(tag_assignment, CLUSTER_ENTITY_TYPE).withColumn("__k", F.col("entity"))
        .join(clusters, "__k", "left_anti").withColumn("kind", F.lit("cluster")),
        _of_type(tag_assignment, HOST_ENTITY_TYPE).withColumn("__k", F.lower("entity"))
        .join(hosts, "__k", "left_anti").withColumn("kind", F.lit("host")),
        _of_type(tag_assignment, VM_ENTITY_TYPE).withColumn("__k", F.col("entity"))
        .join(vms, "__k", "left_anti").withColumn("kind", F.lit("vm")),
    ]
    orphans = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (orphans.groupBy("kind", "entity")
            .agg(F.count(F.lit(1)).alias("tags"), F.count_distinct("tag_name").alias("tag_names")))


def vm_os_mix(host_hw: DataFrame, vm_inventory: DataFrame, tag_assignment: DataFrame) -> DataFrame:
    """Active VMs per cluster by the OS tag on the VM: Linux, Windows, both or none."""
    tag = F.lower("tag_name")
    os_tags = (_of_type(tag_assignment, VM_ENTITY_TYPE)
               .groupBy(F.col("entity").alias("vm_name"))
               .agg(F.max(tag == "linux").alias("__linux"), F.max(tag == "windows").alias("__windows")))
    h = (host_hw.where(F.col("cluster_name").isNotNull()
                       & ~F.lower("cluster_name").contains(EXCLUDED_CLUSTER_FRAGMENT))
         .select("cluster_name", F.lower("host_name").alias("__host_key")))
    v = (vm_inventory.where(F.col("is_active") == 1)
         .select("vm_name", F.lower("host_name").alias("__host_key")))
    vms = h.join(v, "__host_key").select("cluster_name", "vm_name")
    lin = F.coalesce("__linux", F.lit(False))
    win = F.coalesce("__windows", F.lit(False))
    os_ = F.when(lin & win, "both").when(lin, "Linux").when(win, "Windows").otherwise("none")
    return (vms.join(os_tags, "vm_name", "left")
            .groupBy("cluster_name", os_.alias("os"))
            .agg(F.count_distinct("vm_name").alias("vms")))
