"""Capacity pools: each cluster's compute, free capacity, fault zone and storage in one
place, whether one zone can take over the other, and zones for untagged clusters.

Every source is reduced to one row per cluster name before it is joined, so no
source multiplies another's figures."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.names import joined_name, split_base
from poolscope.functions.units import exact_sum
from poolscope.operators.relational import exclude_like, exclude_names
from poolscope.plans.compute import (EXCLUDED_CLUSTER_FRAGMENT, OUT_OF_SCOPE_CLUSTERS,
                                     capacity_clean, cluster_tags)
from poolscope.plans.inventory import cluster_vm_density
from poolscope.plans.jobs import merge_host_hw
from poolscope.plans.storage import cluster_storage, storage_by_tier
from poolscope.plans.tags import (HOST_ENTITY_TYPE, clusters_without_fault_zone, fault_zone_tags,
                                  zone_label)


def _zone_per_cluster(tag_assignment: DataFrame) -> DataFrame:
    return cluster_tags(tag_assignment).select(
        joined_name("cluster_base", "cluster_suffix").alias("cluster_name"),
        zone_label().alias("fault_zone"))


def capacity_pools(host_hw: DataFrame, vm_inventory: DataFrame, capacity_feed: DataFrame,
                   tag_assignment: DataFrame, chargeback_fact: DataFrame, host_dim: DataFrame,
                   storage_dim: DataFrame, date_dim: DataFrame, vm_cluster: DataFrame) -> DataFrame:
    """One row per in-scope cluster known to the inventory, the newest export or placement.

    Hosts and VMs are 0, and the fault zone is 'none', where nothing is known;
    free capacity and storage stay NULL."""
    capacity = capacity_clean(capacity_feed)
    names = (host_hw.select("cluster_name").unionByName(capacity.select("cluster_name"))
             .unionByName(vm_cluster.select("cluster_name")).distinct())
    names = exclude_like(names, "cluster_name", [EXCLUDED_CLUSTER_FRAGMENT])
    names = exclude_names(names.withColumn("__base", split_base("cluster_name")), "__base",
                          OUT_OF_SCOPE_CLUSTERS).drop("__base")
    compute = cluster_vm_density(host_hw, vm_inventory).select("cluster_name", "hosts", "vms")
    free = (capacity.groupBy("cluster_name")
            .agg(exact_sum("mem_allocable_gb", 2).alias("mem_allocable_gb"),
                 exact_sum("stg_allocable_gb", 2).alias("stg_allocable_gb")))
    behind = (storage_by_tier(chargeback_fact, host_dim, storage_dim, date_dim, vm_cluster)
              .groupBy(joined_name("cluster_base", "cluster_suffix").alias("cluster_name"))
              .agg(F.count_distinct("array_name").alias("arrays"),
                   F.array_sort(F.collect_set("tier")).alias("tiers"),
                   exact_sum("allocated_tb").alias("allocated_tb"),
                   exact_sum("used_tb").alias("used_tb")))
    for part in (compute, free, _zone_per_cluster(tag_assignment), behind):
        names = names.join(part, "cluster_name", "left")
    return names.select(
        "cluster_name", F.coalesce("hosts", F.lit(0)).alias("hosts"),
        F.coalesce("vms", F.lit(0)).alias("vms"), "mem_allocable_gb", "stg_allocable_gb",
        F.coalesce("fault_zone", F.lit("none")).alias("fault_zone"),
        F.coalesce("arrays", F.lit(0)).alias("arrays"),
        F.coalesce("tiers", F.array().cast("array<string>")).alias("tiers"),
        "allocated_tb", "used_tb")


def _free_memory(capacity_feed: DataFrame) -> DataFrame:
    """Datacenter and allocable memory of each cluster name in the newest export."""
    return (capacity_clean(capacity_feed).where(F.col("cluster_name").isNotNull())
            .groupBy("cluster_name")
            .agg(F.min("datacenter").alias("dc"), exact_sum("mem_allocable_gb", 2).alias("free")))


def fault_zone_failover(host_hw: DataFrame, capacity_feed: DataFrame,
                        tag_assignment: DataFrame) -> DataFrame:
    """Per datacenter and fault zone, the memory in use and what the other zone has free.

    A zone's load is the installed memory of its hosts less what the newest
    export calls allocable.  ``shortfall_gb`` above zero means that the other
    zone cannot take the load over."""
    free = _free_memory(capacity_feed)
    installed = (merge_host_hw(None, host_hw).groupBy("cluster_name")
                 .agg(F.sum("memory_gb").alias("installed")))
    zones = (free.join(installed, "cluster_name", "left")
             .join(_zone_per_cluster(tag_assignment), "cluster_name", "left")
             .groupBy("dc", F.coalesce("fault_zone", F.lit("none")).alias("fault_zone"))
             .agg(F.count(F.lit(1)).alias("clusters"), F.sum("free").alias("free_gb"),
                  F.sum(F.col("installed") - F.col("free")).alias("load_gb")))
    # A datacenter has at most four rows here: FZ1, FZ2, both and none.
    dc = Window.partitionBy("dc")

    def free_in(zone: str) -> Column:
        present = F.max(F.col("fault_zone") == zone).over(dc)
        return F.when(present, F.max(F.when(F.col("fault_zone") == zone, F.col("free_gb"))).over(dc)) \
            .otherwise(0.0)

    other = F.when(F.col("fault_zone") == "FZ1", free_in("FZ2")) \
        .when(F.col("fault_zone") == "FZ2", free_in("FZ1"))
    return (zones.withColumn("other_free_gb", other)
            .withColumn("shortfall_gb", F.col("load_gb") - F.col("other_free_gb")))


def memory_relief_plan(capacity_feed: DataFrame, tag_assignment: DataFrame) -> DataFrame:
    """Load moves from clusters below zero memory to clusters with free memory of the same
    datacenter and fault zone, the largest needs and the largest offers first.

    Needs and offers are each laid end to end on a line of gigabytes.  Between two
    successive starts on that line one need meets one offer, so one pass in order finds
    all moves.  A need beyond the last offer is a row without ``to_cluster``."""
    group = ["dc", "fault_zone"]
    clusters = (_free_memory(capacity_feed).where(F.col("free") != 0)
                .join(_zone_per_cluster(tag_assignment), "cluster_name", "left")
                .select("dc", F.coalesce("fault_zone", F.lit("none")).alias("fault_zone"), "cluster_name",
                        (F.col("free") < 0).alias("needs"), F.abs("free").cast("decimal(38,2)").alias("gb")))
    # The windows run over the clusters of one datacenter's zone, one row each.
    largest_first = Window.partitionBy(*group, "needs").orderBy(F.desc("gb"), "cluster_name")
    end = F.sum("gb").over(largest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = clusters.withColumns({"end": end, "last": F.lead("gb").over(largest_first).isNull()})
    begins = F.struct((F.col("end") - F.col("gb")).alias("at"), F.struct("cluster_name").alias("of"))
    stops = F.struct(F.col("end").alias("at"), F.struct(F.lit(None).cast("string").alias("cluster_name")).alias("of"))
    starts = (laid.select(*group, "needs", F.explode(F.when(F.col("last"), F.array(begins, stops))
                                                     .otherwise(F.array(begins))).alias("start"))
              .select(*group, "needs", "start.*"))
    along = Window.partitionBy(*group).orderBy("at", "needs", F.col("of.cluster_name").isNotNull())
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def current(needs: bool) -> Column:
        return F.last(F.when(F.col("needs") == needs, F.col("of")), ignorenulls=True).over(so_far)["cluster_name"]

    return (starts.select(*group, current(True).alias("from_cluster"), current(False).alias("to_cluster"),
                          (F.lead("at").over(along) - F.col("at")).alias("gb"))
            .where(F.col("from_cluster").isNotNull() & (F.col("gb") > 0))
            .select(*group, "from_cluster", "to_cluster", F.col("gb").cast("double").alias("moved_gb")))


def fault_zone_suggestions(host_hw: DataFrame, tag_assignment: DataFrame,
                           chargeback_fact: DataFrame, host_dim: DataFrame,
                           storage_dim: DataFrame, date_dim: DataFrame, vm_cluster: DataFrame,
                           as_of: _dt.date = _dt.date(2024, 1, 31)) -> DataFrame:
    """A fault zone for every inventory cluster without one, with what speaks for it.

    The zone that more of the cluster's hosts are tagged with wins; on a tie, the
    zone for which more of its arrays vote.  An array votes for the zone that
    more of its clusters carry.  Without a majority there is no suggestion."""
    untagged = clusters_without_fault_zone(host_hw, tag_assignment).select("cluster_name").distinct()
    host_zones = (fault_zone_tags(tag_assignment, HOST_ENTITY_TYPE)
                  .select(F.lower("entity").alias("__host"), "zone").distinct())
    by_host = (host_hw.select("cluster_name", F.lower("host_name").alias("__host")).distinct()
               .join(host_zones, "__host")
               .groupBy("cluster_name").agg(*_zone_counts("zone", "hosts")))
    links = (cluster_storage(chargeback_fact, host_dim, storage_dim, date_dim, vm_cluster, as_of)
             .where(F.col("array_name").isNotNull())
             .select(joined_name("cluster_base", "cluster_suffix").alias("cluster_name"),
                     "array_name").distinct())
    votes = (links.join(_zone_per_cluster(tag_assignment), "cluster_name")
             .groupBy("array_name")
             .agg(F.count(F.when(F.col("fault_zone") == "FZ1", 1)).alias("__fz1"),
                  F.count(F.when(F.col("fault_zone") == "FZ2", 1)).alias("__fz2"))
             .select("array_name", _majority(("__fz1", "__fz2")).alias("vote")))
    by_array = (links.join(votes, "array_name").groupBy("cluster_name")
                .agg(*_zone_counts("vote", "arrays")))
    counts = ("fz1_hosts", "fz2_hosts", "fz1_arrays", "fz2_arrays")
    return (untagged.join(by_host, "cluster_name", "left").join(by_array, "cluster_name", "left")
            .fillna(0, counts)
            .select("cluster_name", *counts,
                    _majority(counts[:2], counts[2:]).alias("suggested_zone")))


def _zone_counts(zone: str, what: str) -> list[Column]:
    return [F.count(F.when(F.col(zone) == z, 1)).alias(f"{z.lower()}_{what}") for z in ("FZ1", "FZ2")]


def _majority(*pairs: tuple) -> Column:
    """'FZ1' or 'FZ2' by the first pair of counts that differs; else NULL."""
    choice = [F.when(F.col(a) > F.col(b), "FZ1").when(F.col(a) < F.col(b), "FZ2") for a, b in pairs]
    return F.coalesce(*choice)
