"""Dependencies between compute clusters and storage arrays: fan-out, shared
arrays, linked storage domains and capacity per site and tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.names import site_bucket
from poolscope.functions.units import exact_sum
from poolscope.operators.graph import connected_components, distinct_neighbour_counts


def array_cluster_fanout(cluster_storage_rows: DataFrame) -> DataFrame:
    """Clusters, base names and tiers depending on each array (NULL array kept)."""
    return (cluster_storage_rows.groupBy("array_name")
            .agg(F.count_distinct(F.struct("cluster_base", "cluster_suffix")).alias("clusters"),
                 F.count_distinct("cluster_base").alias("bases"),
                 F.count_distinct("tier").alias("tiers")))


def shared_storage_clusters(cluster_storage_rows: DataFrame) -> DataFrame:
    """For each cluster, its arrays and how many other clusters share one of them."""
    edges = cluster_storage_rows.where(F.col("cluster_base").isNotNull())
    shared = distinct_neighbour_counts(edges, ["cluster_base", "cluster_suffix"], "array_name")
    return shared.select("cluster_base", "cluster_suffix", F.col("targets").alias("arrays"),
                         (F.col("reach") - F.lit(1)).cast("bigint").alias("neighbours"))


def storage_domains(cluster_storage_rows: DataFrame) -> DataFrame:
    """Connected groups of cluster bases and arrays linked by shared storage.

    Every base is labelled with the smallest base of its component: bases
    sort before arrays, so the smallest node of a component is a base."""
    def node(kind: int, name: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))

    edges = (cluster_storage_rows
             .where(F.col("cluster_base").isNotNull() & F.col("array_name").isNotNull())
             .select(node(0, "cluster_base").alias("src"), node(1, "array_name").alias("dst")))
    labels = connected_components(edges).select("node.kind", "node.name",
                                                F.col("component.name").alias("domain"))
    sizes = (labels.groupBy("domain")
             .agg(F.count(F.when(F.col("kind") == 0, F.lit(1))).alias("domain_bases"),
                  F.count(F.when(F.col("kind") == 1, F.lit(1))).alias("domain_arrays")))
    return (labels.where(F.col("kind") == 0).join(sizes, "domain")
            .select(F.col("name").alias("cluster_base"), "domain",
                    "domain_bases", "domain_arrays"))


def tier_capacity_by_site(storage_by_tier_rows: DataFrame) -> DataFrame:
    """Allocated and used TB per site and tier behind the clusters."""
    return (storage_by_tier_rows
            .groupBy(site_bucket("cluster_base").alias("location"), "tier")
            .agg(F.count_distinct(F.struct("cluster_base", "cluster_suffix")).alias("clusters"),
                 F.count_distinct("array_name").alias("arrays"),
                 exact_sum("allocated_tb").alias("allocated_tb"),
                 exact_sum("used_tb").alias("used_tb")))
