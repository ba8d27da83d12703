"""Inventory hygiene: hosts and VMs that the audit never sees or counts twice,
hardware mix, density, and agreement between the inventory and placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.names import short_hostname
from poolscope.operators.relational import count_distinct_ci, newest_value
from poolscope.plans.compute import hosts_per_config, vm_host_inventory

HOURS = 3600.0 * 1e6  # microseconds per hour


def hosts_in_several_vcenters(host_hw: DataFrame) -> DataFrame:
    """Hosts (by lower-cased name) that two or more vcenters report, with the
    newest record's vcenter and cluster and the oldest collection time."""
    pick = F.struct((-F.unix_micros("collected_at")).alias("neg_ts"), F.col("vcenter"),
                    F.col("cluster_name").isNull().alias("no_cluster"), F.col("cluster_name"))
    return (host_hw.groupBy(F.lower("host_name").alias("host_name"))
            .agg(F.count_distinct("vcenter").alias("vcenters"),
                 F.min(pick).alias("__newest"),
                 F.min("collected_at").alias("oldest_collected_at"))
            .where(F.col("vcenters") >= 2)
            .select("host_name", "vcenters", F.col("__newest.vcenter").alias("newest_vcenter"),
                    F.col("__newest.cluster_name").alias("newest_cluster"),
                    "oldest_collected_at"))


def busiest_hosts(host_hw: DataFrame, vm_inventory: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` hosts (by lower-cased name) running the most active VMs;
    ties go to the smaller name. ``known`` says whether the host inventory
    lists the host."""
    active = F.col("is_active") == 1
    per_host = (vm_inventory.where(F.col("host_name").isNotNull())
                .groupBy(F.lower("host_name").alias("host_name"))
                .agg(F.count(F.when(active, F.lit(1))).alias("active_vms"),
                     F.count_distinct(F.when(active, F.col("vm_uuid"))).alias("distinct_uuids")))
    order = [F.desc("active_vms"), F.asc("host_name")]
    top = per_host.orderBy(*order).limit(k)
    # The window sees at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    known = host_hw.select(F.lower("host_name").alias("host_name")).distinct() \
        .withColumn("known", F.lit(True))
    return (ranked.join(known, "host_name", "left")
            .select("rank", "host_name", "active_vms", "distinct_uuids",
                    F.coalesce("known", F.lit(False)).alias("known")))


def cluster_vm_density(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Active VMs per host for each cluster, from the inventory join.

    One grouping-sets pass counts the distinct VMs of every host and of every cluster."""
    counts = (vm_host_inventory(host_hw, vm_inventory)
              .groupingSets([["cluster_name", "host_name"], ["cluster_name"]],
                            "cluster_name", "host_name")
              .agg(F.count_distinct("vm_uuid").alias("__vms"), F.grouping_id().alias("__set")))
    per_host, whole = F.col("__set") == 0, F.col("__set") == 1
    return (counts.groupBy("cluster_name")
            .agg(F.count(F.when(per_host, F.lit(1))).alias("hosts"),
                 F.max(F.when(whole, F.col("__vms"))).alias("vms"),
                 F.max(F.when(per_host, F.col("__vms"))).alias("max_vms_on_host"))
            .select("cluster_name", "hosts", "vms",
                    (F.col("vms") / F.col("hosts")).alias("vms_per_host"), "max_vms_on_host"))


def memory_per_vm(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Host memory available per active VM in each cluster.

    One grouping-sets pass finds the distinct (host, memory) pairs and counts the
    distinct VMs of every cluster."""
    counts = (vm_host_inventory(host_hw, vm_inventory)
              .groupingSets([["cluster_name", "host_name", "memory_gb"], ["cluster_name"]],
                            "cluster_name", "host_name", "memory_gb")
              .agg(F.count_distinct("vm_uuid").alias("__vms"), F.grouping_id().alias("__set")))
    host_row = F.col("__set") == 0
    return (counts.groupBy("cluster_name")
            .agg(F.count_distinct(F.when(host_row, F.col("host_name"))).alias("hosts"),
                 F.sum(F.when(host_row, F.col("memory_gb"))).alias("memory_gb"),
                 F.max(F.when(~host_row, F.col("__vms"))).alias("vms"))
            .select("cluster_name", "hosts", "memory_gb", "vms",
                    F.when(F.col("vms") > 0, F.col("memory_gb") / F.col("vms")).alias("gb_per_vm")))


def vm_moves(vm_cluster: DataFrame) -> DataFrame:
    """VMs that placement shows on two or more (host, cluster) pairs."""
    p = vm_cluster.select("vm_name", short_hostname("host_name").alias("host_key"), "cluster_name")
    return (p.groupBy("vm_name")
            .agg(F.count_distinct(F.struct("host_key", "cluster_name")).alias("placements"),
                 F.count_distinct("host_key").alias("hosts"),
                 F.count_distinct("cluster_name").alias("clusters"))
            .where(F.col("placements") >= 2))


def placement_mismatch(vm_inventory: DataFrame, vm_cluster: DataFrame) -> DataFrame:
    """Active VMs whose short host name differs between inventory and placement;
    a missing inventory host counts as a difference."""
    inv = (vm_inventory.where(F.col("is_active") == 1)
           .select("vm_name", short_hostname("host_name").alias("inventory_host")).distinct())
    plc = vm_cluster.select("vm_name", short_hostname("host_name").alias("placement_host")).distinct()
    return (inv.join(plc, "vm_name", "inner")
            .where(~F.col("inventory_host").eqNullSafe(F.col("placement_host")))
            .select("vm_name", "inventory_host", "placement_host"))


def stale_inventory_rows(vm_inventory: DataFrame, host_hw: DataFrame,
                         max_age_hours: float = 24.0) -> DataFrame:
    """Records collected more than ``max_age_hours`` before their table's newest one."""
    def stale(df: DataFrame, source: str, name: str) -> DataFrame:
        newest = newest_value(df, "collected_at")
        age = (F.unix_micros(newest) - F.unix_micros("collected_at")) / F.lit(HOURS)
        return (df.where(age > F.lit(float(max_age_hours)))
                .select(F.lit(source).alias("source"), F.col(name).alias("name"), "collected_at",
                        age.alias("age_hours")))
    return stale(vm_inventory, "vm_inventory", "vm_name").unionByName(
        stale(host_hw, "host_hw", "host_name"))


def duplicate_vm_uuids(vm_inventory: DataFrame) -> DataFrame:
    """uuids on two or more inventory records, with how often and where."""
    return (vm_inventory.where(F.col("vm_uuid").isNotNull())
            .groupBy("vm_uuid")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("is_active") == 1, F.lit(1))).alias("active_records"),
                 F.count_distinct("vm_name").alias("names"),
                 count_distinct_ci("host_name").alias("hosts"))
            .where(F.col("records") >= 2))


def hardware_census(host_hw: DataFrame) -> DataFrame:
    """Hosts by server model, CPU and memory across all clusters."""
    return (host_hw.groupBy("model", "cpu_model", "memory_gb")
            .agg(count_distinct_ci("host_name").alias("hosts"),
                 F.count_distinct("cluster_name").alias("clusters"),
                 F.count_distinct("vcenter").alias("vcenters")))


def host_name_reconcile(host_hw: DataFrame, host_dim: DataFrame) -> DataFrame:
    """Inventory short host names matched to warehouse host keys; status says
    whether none, one or several keys match. Placeholders never match."""
    inv = (host_hw.groupBy(short_hostname("host_name").alias("short_name"))
           .agg(F.count_distinct("host_name").alias("inventory_names")))
    wh = (host_dim.where(F.col("host_name").isNotNull() & (F.lower("host_name") != "n/a"))
          .groupBy(short_hostname("host_name").alias("short_name"))
          .agg(F.count(F.lit(1)).alias("host_tks"), F.min("host_tk").alias("host_tk")))
    n = F.coalesce(F.col("host_tks"), F.lit(0))
    return (inv.join(wh, "short_name", "left")
            .select("short_name", "host_tk", n.alias("host_tks"),
                    F.when(n == 0, "none").when(n == 1, "one").otherwise("many").alias("status"),
                    "inventory_names"))


def _vm_host_stats(vm_inventory: DataFrame) -> DataFrame:
    return (vm_inventory.where(F.col("host_name").isNotNull())
            .groupBy(F.lower("host_name").alias("__host_key"))
            .agg(F.count(F.when(F.col("is_active") == 1, F.lit(1))).alias("__active"),
                 F.count(F.when(F.col("is_active") == 0, F.lit(1))).alias("__inactive")))


def idle_hosts(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Inventory hosts that run no active VM, with their count of inactive VM records."""
    hosts = (host_hw.select("vcenter", "cluster_name", "host_name").distinct()
             .withColumn("__host_key", F.lower("host_name")))
    return (hosts.join(_vm_host_stats(vm_inventory), "__host_key", "left")
            .where(F.coalesce("__active", F.lit(0)) == 0)
            .select("vcenter", "cluster_name", "host_name",
                    F.coalesce("__inactive", F.lit(0)).alias("vms_inactive")))


def orphan_vms(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """VM records whose host is missing from the host inventory (or NULL)."""
    known = host_hw.select(F.lower("host_name").alias("__host_key")).distinct()
    return (vm_inventory.withColumn("__host_key", F.lower("host_name"))
            .join(known, "__host_key", "left_anti").drop("__host_key"))


def memory_text(c) -> "F.Column":
    """A memory size in its shortest decimal form: 512.0 is written 512."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.floor(col), col.cast("bigint").cast("string")) \
        .otherwise(col.cast("string"))


def mixed_hardware_clusters(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Clusters whose active hosts span two or more hardware configurations.

    The configuration list is gathered from the per-configuration table,
    which holds one row per configuration of a cluster, not per host."""
    cfg = hosts_per_config(host_hw, vm_inventory)
    text = F.concat_ws("|", "model", "cpu_model", memory_text("memory_gb"))
    return (cfg.groupBy("cluster_name")
            .agg(F.count(F.lit(1)).alias("configs"), F.sum("hosts").alias("hosts"),
                 F.max("hosts").alias("top_hosts"),
                 F.sort_array(F.collect_set(text)).alias("configurations"))
            .where(F.col("configs") >= 2))


def cross_vcenter_clusters(host_hw: DataFrame) -> DataFrame:
    """Cluster names used in two or more vcenters; the list holds the vcenter
    names (a handful per cluster), sorted."""
    return (host_hw.where(F.col("cluster_name").isNotNull())
            .groupBy("cluster_name")
            .agg(F.count_distinct("vcenter").alias("vcenters"),
                 count_distinct_ci("host_name").alias("hosts"),
                 F.sort_array(F.collect_set("vcenter")).alias("vcenter_list"))
            .where(F.col("vcenters") >= 2))


def approx_vms_per_cluster(host_hw: DataFrame, vm_inventory: DataFrame,
                           rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active VMs per cluster (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return (vm_host_inventory(host_hw, vm_inventory).groupBy("cluster_name")
            .agg(F.approx_count_distinct("vm_uuid", rsd).alias("vms_estimate")))


def vcenter_summary(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Per vcenter: clusters, hosts, distinct active VMs on its hosts, complete
    hardware configurations and hosts reporting no memory."""
    hosts = host_hw.withColumn("__host_key", F.lower("host_name"))
    per_vcenter = (hosts.groupBy("vcenter")
                   .agg(F.count_distinct("cluster_name").alias("clusters"),
                        F.count_distinct("__host_key").alias("hosts"),
                        F.count_distinct("model", "cpu_model", "memory_gb").alias("configs"),
                        F.count_distinct(F.when((F.col("memory_gb") == 0)
                                                | F.col("memory_gb").isNull(),
                                                F.col("__host_key"))).alias("hosts_without_memory")))
    placed = hosts.select("vcenter", "__host_key").distinct()
    vms = (vm_inventory.where((F.col("is_active") == 1) & F.col("vm_uuid").isNotNull())
           .select(F.lower("host_name").alias("__host_key"), "vm_uuid").distinct())
    active = (placed.join(vms, "__host_key").groupBy("vcenter")
              .agg(F.count_distinct("vm_uuid").alias("active_vms")))
    return (per_vcenter.join(active, "vcenter", "left")
            .select("vcenter", "clusters", "hosts", F.coalesce("active_vms", F.lit(0))
                    .alias("active_vms"), "configs", "hosts_without_memory"))
