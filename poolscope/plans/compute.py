"""Compute-side datasets: VM and host inventory, cluster audit, tags, capacity
feed and the per-cluster report that combines them.

Inputs are DataFrames; nothing is collected.  Counting and pivoting use the
full cluster name; the base/suffix split comes after, so clusters that share
a base name multiply rows in the report joins, as intended.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.names import site_bucket, with_split_name
from poolscope.functions.units import (bytes_to_unit, extra_hosts, field_ok, format_bytes,
                                       parse_number, stamp_date, unit_exponent)
from poolscope.operators.graph import number_nodes
from poolscope.operators.relational import (blank_to_null, exclude_like,
                                            exclude_names, newest_rows, pivot_tags, preview)

# Clusters outside the audit's scope, matched exactly against the base name.
OUT_OF_SCOPE_CLUSTERS = ("Templates", "templates", "KC2", "Compute", "NSX", "VIO", "LSSSA2",
                         "Maint temp", "Maintenance02", "Maintenance101", "Maintenance102")

# Cluster name fragment marking clusters kept out of the inventory, any case.
EXCLUDED_CLUSTER_FRAGMENT = "esxc"

# Tag values widened into report columns, and the column each becomes.
TAG_VALUES = ("FZ1", "FZ2", "Linux", "Windows")
TAG_COLUMNS = ("fz1", "fz2", "linux", "windows")
CLUSTER_ENTITY_TYPE = "ClusterComputeResource"

INVENTORY_COLUMNS = ("vcenter", "cluster_name", "host_name", "model", "cpu_model",
                     "memory_gb", "vm_uuid", "evc")
AUDIT_COLUMNS = ("vcenter", "cluster_base", "config_count", "cluster_suffix", "model",
                 "cpu_model", "memory_gb", "host_count", "vm_count", "evc")
CAPACITY_COLUMNS = ("cluster_name", "functionality", "mem_allocable_gb", "stg_allocable_gb",
                    "vcpu_density", "datacenter", "cluster_base", "cluster_suffix", "export_ts")
REPORT_COLUMNS = ("location", "vcenter", "cluster_base", "cluster_suffix", "config_count",
                  "functionality", "model", "cpu_model", "memory_gb", "host_count", "vm_count",
                  "stg_allocable_gb", "mem_allocable_gb", "vcpu_density", "evc", "extra_hosts",
                  "linux", "windows", "fz1", "fz2", "date_update", "dc")
TAGS_COLUMNS = ("cluster_base",) + TAG_COLUMNS + ("cluster_suffix",)
FEED_NUMERIC = ("mem_allocable_bytes", "stg_allocable_bytes", "vcpu_density")
REPORT_ORDER_COLUMNS = ("cluster_base", "cluster_suffix", "vcenter", "evc")


def report_order():
    """Report order: base name, suffix, vcenter, EVC, ascending, NULLs last."""
    return [F.asc_nulls_last(c) for c in REPORT_ORDER_COLUMNS]


def vm_host_inventory(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Active VMs paired with their host's hardware.

    Host names match ignoring case; clusters whose name contains ESXC (any
    case) and unassigned hosts are left out.  Repeated rows on either side
    multiply, like the SQL join they replace."""
    h = (exclude_like(host_hw, "cluster_name", [EXCLUDED_CLUSTER_FRAGMENT])
         .select("vcenter", "cluster_name", "host_name", "model", "cpu_model", "memory_gb", "evc",
                 F.lower("host_name").alias("__host_key")))
    v = (vm_inventory.where(F.col("is_active") == 1)
         .select("vm_uuid", F.lower("host_name").alias("__host_key")))
    return h.join(v, "__host_key", "inner").select(*INVENTORY_COLUMNS)


HOST_ROW_COLUMNS = ("vcenter", "cluster_name", "host_name", "model", "cpu_model", "memory_gb",
                    "evc")


def _inventory_hosts(host_hw: DataFrame) -> DataFrame:
    """Distinct in-scope host rows with their number of copies and an exact id."""
    rows = (exclude_like(host_hw, "cluster_name", [EXCLUDED_CLUSTER_FRAGMENT])
            .groupBy(*HOST_ROW_COLUMNS).agg(F.count(F.lit(1)).alias("__copies")))
    return (number_nodes(rows, list(HOST_ROW_COLUMNS), distinct=False)
            .withColumn("__host_key", F.lower("host_name")))


def surviving_host_rows(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Host rows of the inventory join that keep at least one VM row once every
    copy of a repeated vm_uuid is dropped, with ``vms`` = their surviving
    non-NULL uuids.

    Same result as de-duplicating the joined rows, but VM rows only carry
    (uuid, host row id): a uuid's joined rows are counted by summing the
    host rows' copy counts, a hash aggregation that combines map-side even
    for a hot uuid, and the host attributes return through a join with the
    small host table at the end."""
    hosts = _inventory_hosts(host_hw)
    vms = (vm_inventory.where(F.col("is_active") == 1)
           .select("vm_uuid", F.lower("host_name").alias("__host_key")))
    pairs = vms.join(hosts.select("__host_key", "__id", "__copies"), "__host_key")
    per_uuid = (pairs.groupBy("vm_uuid")
                .agg(F.sum("__copies").alias("__n"), F.max("__id").alias("__id")))
    survivors = (per_uuid.where(F.col("__n") == 1).groupBy("__id")
                 .agg(F.count("vm_uuid").alias("vms")))
    return hosts.join(survivors, "__id").select(*HOST_ROW_COLUMNS, "vms")


def hosts_per_config_from(host_rows: DataFrame) -> DataFrame:
    """Distinct hosts per cluster and complete hardware configuration."""
    keys = ["cluster_name", "model", "cpu_model", "memory_gb"]
    return (host_rows.dropna(subset=keys).groupBy(*keys)
            .agg(F.count_distinct("host_name").alias("hosts")))


def hosts_per_config(host_hw: DataFrame, vm_inventory: DataFrame) -> DataFrame:
    """Hosts per cluster and hardware configuration, after dropping repeated uuids;
    a cluster with several rows has mixed hardware."""
    return hosts_per_config_from(surviving_host_rows(host_hw, vm_inventory))


def _config_order(left, right):
    """Comparator: greater cpu_model first, then greater memory_gb, then smaller model."""
    return (F.when(left.cpu_model > right.cpu_model, -1).when(left.cpu_model < right.cpu_model, 1)
            .when(left.memory_gb > right.memory_gb, -1).when(left.memory_gb < right.memory_gb, 1)
            .when(left.model < right.model, -1).when(left.model > right.model, 1)
            .otherwise(0))


def audit_from_host_rows(host_rows: DataFrame, excluded=OUT_OF_SCOPE_CLUSTERS) -> DataFrame:
    """Cluster audit from the surviving host rows, in one aggregation per cluster.

    Besides the counts it gathers two small sets per cluster: the complete
    hardware configurations (bounded by hardware variety) and the (vcenter,
    EVC) pairs.  The top configuration is the first of the sorted set; the
    pairs become the output rows."""
    complete = (F.col("model").isNotNull() & F.col("cpu_model").isNotNull()
                & F.col("memory_gb").isNotNull())
    keyed = F.col("vcenter").isNotNull() & F.col("evc").isNotNull()
    per_cluster = (host_rows.groupBy("cluster_name")
                   .agg(F.count_distinct("host_name").alias("host_count"),
                        F.sum("vms").alias("vm_count"),
                        F.collect_set(F.when(complete, F.struct("cpu_model", "memory_gb", "model")))
                        .alias("__configs"),
                        F.collect_set(F.when(keyed, F.struct("vcenter", "evc"))).alias("__grain")))
    top = F.get(F.array_sort("__configs", _config_order), 0)
    audit = (per_cluster
             .withColumn("__g", F.explode("__grain"))
             .select("cluster_name", F.col("__g.vcenter").alias("vcenter"),
                     F.col("__g.evc").alias("evc"), "host_count", "vm_count",
                     F.when(F.size("__configs") > 0, F.size("__configs")).alias("config_count"),
                     top.model.alias("model"), top.cpu_model.alias("cpu_model"),
                     top.memory_gb.alias("memory_gb")))
    audit = with_split_name(audit, "cluster_name")
    audit = exclude_names(audit, "cluster_base", excluded)
    return audit.select(
        "vcenter", "cluster_base", F.col("config_count").cast("bigint").alias("config_count"),
        "cluster_suffix", "model", "cpu_model", "memory_gb",
        F.col("host_count").cast("bigint").alias("host_count"),
        F.col("vm_count").cast("bigint").alias("vm_count"), "evc")


def cluster_audit(host_hw: DataFrame, vm_inventory: DataFrame,
                  excluded=OUT_OF_SCOPE_CLUSTERS) -> DataFrame:
    """Per (vcenter, cluster, EVC): host and VM counts, top hardware and the
    number of hardware configurations, for in-scope clusters.

    Rows of the inventory join whose vm_uuid repeats are all dropped first
    (two NULLs both go, a lone NULL stays).  Statistics are keyed on the full
    cluster name alone, so same-named clusters in different vcenters pool
    their counts."""
    return audit_from_host_rows(surviving_host_rows(host_hw, vm_inventory), excluded)


def sort_clusters(df: DataFrame) -> DataFrame:
    """Report order: base name, suffix, vcenter, EVC, ascending, NULLs last."""
    return df.orderBy(*report_order())


def report_preview(host_hw: DataFrame, vm_inventory: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` audit rows in report order."""
    return preview(cluster_audit(host_hw, vm_inventory), report_order(), n)


def cluster_tags(tag_assignment: DataFrame) -> DataFrame:
    """Fault-zone and OS tags per tagged cluster, one column per tag value.

    Every cluster entity gets a row, even one carrying none of the four
    tags; the entity name is then split into base and suffix."""
    clusters = tag_assignment.where(F.lower("entity_type") == CLUSTER_ENTITY_TYPE.lower())
    wide = pivot_tags(clusters, "entity", "tag_name", TAG_VALUES, TAG_COLUMNS)
    return with_split_name(wide, "entity").select(*TAGS_COLUMNS)


def _valid_feed_rows(feed: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in FEED_NUMERIC:
        ok = ok & field_ok(c)
    return feed.where(ok)


def newest_export(feed: DataFrame) -> DataFrame:
    """Distinct rows of the newest export whose numeric text all parses."""
    return _valid_feed_rows(newest_rows(feed, "export_ts").distinct())


def capacity_clean(capacity_feed: DataFrame) -> DataFrame:
    """The newest capacity export, typed, with byte columns in GB (2 decimals,
    ties to even) and cluster names split into base and suffix."""
    rows = blank_to_null(newest_export(capacity_feed),
                         ["cluster_name", "functionality", "mem_allocable_bytes",
                          "stg_allocable_bytes", "vcpu_density", "datacenter"])
    rows = rows.select(
        "cluster_name", "functionality",
        bytes_to_unit(parse_number("mem_allocable_bytes"), "GB").alias("mem_allocable_gb"),
        bytes_to_unit(parse_number("stg_allocable_bytes"), "GB").alias("stg_allocable_gb"),
        parse_number("vcpu_density").alias("vcpu_density"),
        "datacenter", "export_ts")
    return with_split_name(rows, "cluster_name").select(*CAPACITY_COLUMNS)


def capacity_bytes_text(capacity_feed: DataFrame, unit: str = "GB") -> DataFrame:
    """Newest export's allocable memory and storage as unit-less text in ``unit``."""
    unit_exponent(unit)
    rows = newest_export(capacity_feed)
    return rows.select(
        "cluster_name", "export_ts",
        format_bytes(parse_number("mem_allocable_bytes"), unit).alias("mem_text"),
        format_bytes(parse_number("stg_allocable_bytes"), unit).alias("stg_text"))


def capacity_with_audit(capacity: DataFrame, audit: DataFrame) -> DataFrame:
    """Every capacity row with every audit row of its base name, or alone.

    The feed decides which clusters appear: excluded or unknown clusters
    return here with empty audit columns."""
    c = capacity.select("cluster_name", "cluster_base", "functionality", "stg_allocable_gb",
                        "mem_allocable_gb", "vcpu_density", F.col("datacenter").alias("dc"))
    a = audit.select("cluster_base", "vcenter", "cluster_suffix", "config_count", "model",
                     "cpu_model", "memory_gb", "host_count", "vm_count", "evc")
    return (c.join(a, "cluster_base", "left")
            .withColumn("location", site_bucket("cluster_base"))
            .withColumn("extra_hosts", extra_hosts("mem_allocable_gb", "memory_gb")))


def cluster_report_from(audit: DataFrame, capacity: DataFrame, tags: DataFrame,
                        as_of: _dt.date) -> DataFrame:
    """The report from already built audit, capacity and tag datasets."""
    t = tags.select("cluster_base", *TAG_COLUMNS)
    return (capacity_with_audit(capacity, audit)
            .join(t, "cluster_base", "left")
            .withColumn("date_update", stamp_date(as_of, "yyyy-MM-dd"))
            .select(*REPORT_COLUMNS))


def cluster_report(host_hw: DataFrame, vm_inventory: DataFrame, capacity_feed: DataFrame,
                   tag_assignment: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per-cluster report for every cluster of the newest capacity export:
    size, hardware, spare hosts, site, fault-zone and OS tags."""
    return cluster_report_from(cluster_audit(host_hw, vm_inventory),
                               capacity_clean(capacity_feed),
                               cluster_tags(tag_assignment), as_of)
