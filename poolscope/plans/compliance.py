"""Fault-zone placement verdict per cluster, the question the data set serves.

A cluster meets the placement rules when:

- compute: it carries exactly one fault zone (FZ1 or FZ2), and every one of
  its hosts that carries a zone carries that same zone;
- storage: none of the arrays behind its hosts also serves a cluster of the
  other fault zone, so losing one zone's storage cannot take down both.

The verdict is 'compliant', 'non_compliant', or 'unknown' when the cluster
has no zone or no known storage.  ``reasons`` lists every rule that failed
or could not be checked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.names import joined_name
from poolscope.plans.compute import CLUSTER_ENTITY_TYPE
from poolscope.plans.storage import cluster_storage
from poolscope.plans.tags import FAULT_ZONES, HOST_ENTITY_TYPE

VERDICT_COLUMNS = ("cluster_name", "vcenters", "fault_zone", "hosts", "hosts_in_zone",
                   "hosts_other_zone", "hosts_untagged", "arrays", "arrays_shared_across_zones",
                   "compute_ok", "storage_ok", "verdict", "reasons")


def _zones(tags: DataFrame, entity_type: str) -> DataFrame:
    """(entity, zones) with the distinct upper-cased fault zones of each entity (at most two)."""
    return (tags.where((F.lower("entity_type") == entity_type.lower())
                       & F.lower("tag_name").isin(list(FAULT_ZONES)))
            .groupBy("entity").agg(F.sort_array(F.collect_set(F.upper("tag_name"))).alias("zones")))


def placement_compliance_verdict(host_hw: DataFrame, tag_assignment: DataFrame,
                                 chargeback_fact: DataFrame, host_dim: DataFrame,
                                 storage_dim: DataFrame, date_dim: DataFrame,
                                 vm_cluster: DataFrame,
                                 as_of: _dt.date = _dt.date(2024, 1, 31)) -> DataFrame:
    """One verdict row per inventory cluster name."""
    cluster_zones = _zones(tag_assignment, CLUSTER_ENTITY_TYPE) \
        .select(F.col("entity").alias("cluster_name"), F.col("zones").alias("cluster_zones"))
    host_zones = _zones(tag_assignment, HOST_ENTITY_TYPE) \
        .select(F.lower("entity").alias("__host"), F.col("zones").alias("host_zones"))
    single = F.when(F.size("cluster_zones") == 1, F.col("cluster_zones")[0])

    hosts = (host_hw.where(F.col("cluster_name").isNotNull())
             .select("cluster_name", "vcenter", F.lower("host_name").alias("__host")))
    per_host = (hosts.join(host_zones, "__host", "left")
                .join(cluster_zones, "cluster_name", "left")
                .withColumn("fault_zone", single))
    in_zone = F.array_contains(F.coalesce("host_zones", F.array()), F.col("fault_zone"))
    tagged = F.size(F.coalesce("host_zones", F.array())) > 0
    compute = (per_host.groupBy("cluster_name")
               .agg(F.count_distinct("vcenter").alias("vcenters"),
                    F.first("fault_zone", ignorenulls=True).alias("fault_zone"),
                    F.max(F.size(F.coalesce("cluster_zones", F.array()))).alias("__zone_count"),
                    F.count_distinct("__host").alias("hosts"),
                    F.count_distinct(F.when(tagged & in_zone, F.col("__host"))).alias("hosts_in_zone"),
                    F.count_distinct(F.when(tagged & ~in_zone, F.col("__host")))
                    .alias("hosts_other_zone"),
                    F.count_distinct(F.when(~tagged, F.col("__host"))).alias("hosts_untagged")))

    # Which zones each array serves, through the clusters placed on it.
    links = (cluster_storage(chargeback_fact, host_dim, storage_dim, date_dim, vm_cluster, as_of)
             .where(F.col("array_name").isNotNull() & F.col("cluster_base").isNotNull())
             .select(joined_name("cluster_base", "cluster_suffix").alias("cluster_name"),
                     "array_name").distinct()
             .join(cluster_zones, "cluster_name", "left"))
    # A cluster with both zones counts for both of them.
    array_zones = (links.select("array_name", F.explode("cluster_zones").alias("__zone")).groupBy("array_name")
                   .agg(F.count_distinct("__zone").alias("__array_zones")))
    storage = (links.join(array_zones, "array_name", "left")
               .groupBy("cluster_name")
               .agg(F.count(F.lit(1)).alias("arrays"),
                    F.count(F.when(F.col("__array_zones") > 1, F.lit(1)))
                    .alias("arrays_shared_across_zones")))

    out = compute.join(storage, "cluster_name", "left")
    arrays = F.coalesce("arrays", F.lit(0))
    shared = F.coalesce("arrays_shared_across_zones", F.lit(0))
    zone_known = F.col("fault_zone").isNotNull()
    compute_ok = F.when(zone_known, F.col("hosts_other_zone") == 0)
    storage_ok = F.when(zone_known & (arrays > 0), shared == 0)
    reasons = F.array_compact(F.array(
        F.when(F.col("__zone_count") == 0, F.lit("no fault zone on cluster")),
        F.when(F.col("__zone_count") > 1, F.lit("cluster tagged with both fault zones")),
        F.when(zone_known & (F.col("hosts_other_zone") > 0), F.lit("hosts in the other fault zone")),
        F.when(F.col("hosts_untagged") > 0, F.lit("hosts without a fault zone")),
        F.when(arrays == 0, F.lit("no storage known")),
        F.when(shared > 0, F.lit("arrays shared with the other fault zone"))))
    verdict = (F.when(F.col("__zone_count") > 1, "non_compliant")
               .when((compute_ok == F.lit(False)) | (storage_ok == F.lit(False)), "non_compliant")
               .when(compute_ok & storage_ok, "compliant")
               .otherwise("unknown"))
    return out.select("cluster_name", "vcenters", "fault_zone", "hosts", "hosts_in_zone",
                      "hosts_other_zone", "hosts_untagged", arrays.alias("arrays"),
                      shared.alias("arrays_shared_across_zones"),
                      compute_ok.alias("compute_ok"), storage_ok.alias("storage_ok"),
                      verdict.alias("verdict"), reasons.alias("reasons"))


def array_fault_zone_exposure(tag_assignment: DataFrame,
                              chargeback_fact: DataFrame, host_dim: DataFrame,
                              storage_dim: DataFrame, date_dim: DataFrame, vm_cluster: DataFrame,
                              as_of: _dt.date = _dt.date(2024, 1, 31)) -> DataFrame:
    """Per storage array: how many clusters of each fault zone it serves.

    A cluster tagged with both zones counts for both, as in the verdict; one without
    a zone counts as unzoned.  ``exposure`` is 'both' when the array serves clusters
    of both zones (one array failure reaches both), else the one zone it
    serves, else 'none'."""
    cluster_zones = _zones(tag_assignment, CLUSTER_ENTITY_TYPE) \
        .select(F.col("entity").alias("cluster_name"), "zones")
    links = (cluster_storage(chargeback_fact, host_dim, storage_dim, date_dim, vm_cluster, as_of)
             .where(F.col("array_name").isNotNull() & F.col("cluster_base").isNotNull())
             .select("array_name",
                     joined_name("cluster_base", "cluster_suffix").alias("cluster_name"))
             .distinct()
             .join(cluster_zones, "cluster_name", "left"))
    fz1, fz2 = (F.count_if(F.coalesce(F.array_contains("zones", z), F.lit(False))) for z in ("FZ1", "FZ2"))
    out = (links.groupBy("array_name")
           .agg(F.count(F.lit(1)).alias("clusters"), fz1.alias("fz1_clusters"),
                fz2.alias("fz2_clusters"),
                F.count_if(F.col("zones").isNull()).alias("unzoned_clusters")))
    exposure = (F.when((F.col("fz1_clusters") > 0) & (F.col("fz2_clusters") > 0), "both")
                .when(F.col("fz1_clusters") > 0, "FZ1").when(F.col("fz2_clusters") > 0, "FZ2")
                .otherwise("none"))
    return out.withColumn("exposure", exposure)
