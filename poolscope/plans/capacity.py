"""Capacity-feed analysis: coverage against the inventory, change and trend
across exports, headroom per site, and validation of landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.names import site_bucket
from poolscope.functions.units import bytes_to_unit, field_ok, parse_number
from poolscope.operators.relational import count_distinct_ci, newest_rows, newest_value
from poolscope.plans.compute import (FEED_NUMERIC, capacity_clean, capacity_with_audit,
                                     cluster_audit)

GIB = float(1 << 30)
MICROS_PER_DAY = 86400.0 * 1e6


def _all_fields_ok():
    ok = F.lit(True)
    for c in FEED_NUMERIC:
        ok = ok & field_ok(c)
    return ok


def site_headroom(host_hw: DataFrame, vm_inventory: DataFrame,
                  capacity_feed: DataFrame) -> DataFrame:
    """Spare hosts and allocable memory per site and datacenter, from the
    newest export paired with the audit by base name."""
    cap = capacity_clean(capacity_feed)
    pairs = capacity_with_audit(cap, cluster_audit(host_hw, vm_inventory))
    by_pairs = (pairs.groupBy("location", "dc")
                .agg(F.count_distinct("cluster_name").alias("clusters"),
                     F.count_distinct(F.when(F.col("extra_hosts") < 0, F.col("cluster_name")))
                     .alias("short_clusters"),
                     F.sum("extra_hosts").alias("spare_hosts")))
    memory = (cap.distinct()
              .groupBy(site_bucket("cluster_base").alias("__location"),
                       F.col("datacenter").alias("__dc"))
              .agg(F.sum("mem_allocable_gb").alias("mem_allocable_gb")))
    cond = (F.col("location") == F.col("__location")) & F.col("dc").eqNullSafe(F.col("__dc"))
    return by_pairs.join(memory, cond, "left").select(
        "location", "dc", "clusters", "short_clusters", "spare_hosts", "mem_allocable_gb")


def feed_only_clusters(capacity_feed: DataFrame, host_hw: DataFrame) -> DataFrame:
    """Clusters of the newest export that the host inventory does not know."""
    known = host_hw.select("cluster_name").where(F.col("cluster_name").isNotNull()).distinct()
    return (newest_rows(capacity_feed, "export_ts").join(known, "cluster_name", "left_anti")
            .groupBy("cluster_name").agg(F.min("datacenter").alias("datacenter")))


def inventory_only_clusters(capacity_feed: DataFrame, host_hw: DataFrame) -> DataFrame:
    """Inventory clusters absent from the newest export."""
    fed = newest_rows(capacity_feed, "export_ts").select("cluster_name").distinct()
    return (host_hw.where(F.col("cluster_name").isNotNull())
            .join(fed, "cluster_name", "left_anti")
            .groupBy("cluster_name")
            .agg(count_distinct_ci("host_name").alias("hosts"),
                 F.count_distinct("vcenter").alias("vcenters")))


def single_row_clusters(capacity_feed: DataFrame) -> DataFrame:
    """Distinct feed rows of cluster names that have exactly one distinct row in
    every export they appear in (same-named clusters are left out)."""
    rows = capacity_feed.distinct()
    multi = (rows.groupBy("cluster_name", "export_ts").agg(F.count(F.lit(1)).alias("__n"))
             .where(F.col("__n") > 1).select("cluster_name").distinct())
    return rows.join(multi, "cluster_name", "left_anti")


def capacity_export_changes(capacity_feed: DataFrame) -> DataFrame:
    """Change of allocable memory per cluster between consecutive exports.

    A cluster has one row per export here, so the window per cluster holds
    at most one row per export."""
    rows = single_row_clusters(capacity_feed).select(
        "cluster_name", "export_ts",
        bytes_to_unit(parse_number("mem_allocable_bytes"), "GB").alias("mem_gb"))
    w = Window.partitionBy("cluster_name").orderBy("export_ts")
    return (rows.withColumn("prev_export_ts", F.lag("export_ts").over(w))
            .withColumn("prev_mem_gb", F.lag("mem_gb").over(w))
            .where(F.col("prev_export_ts").isNotNull())
            .select("cluster_name", "export_ts", "prev_export_ts", "mem_gb", "prev_mem_gb",
                    (F.col("mem_gb") - F.col("prev_mem_gb")).alias("change_gb")))


def clusters_missing_from_latest_export(capacity_feed: DataFrame) -> DataFrame:
    """Clusters seen in earlier exports but missing from the newest one."""
    newest = newest_value(capacity_feed, "export_ts")
    return (capacity_feed.groupBy("cluster_name")
            .agg(F.max("export_ts").alias("last_seen"),
                 F.count_distinct("export_ts").alias("exports_seen"))
            .where(F.col("last_seen") < newest))


def capacity_trend(capacity_feed: DataFrame) -> DataFrame:
    """Per cluster: exports, range and mean of allocable memory, mean storage (GB, unrounded)."""
    rows = capacity_feed.distinct().where(_all_fields_ok())
    mem = parse_number("mem_allocable_bytes") / F.lit(GIB)
    stg = parse_number("stg_allocable_bytes") / F.lit(GIB)
    return (rows.groupBy("cluster_name")
            .agg(F.count_distinct("export_ts").alias("exports"),
                 F.min(mem).alias("min_mem_gb"), F.max(mem).alias("max_mem_gb"),
                 F.avg(mem).alias("avg_mem_gb"), F.avg(stg).alias("avg_stg_gb")))


def vcpu_density_by_site(capacity_feed: DataFrame) -> DataFrame:
    """vCPU density per site and datacenter in the newest export."""
    cap = capacity_clean(capacity_feed)
    return (cap.groupBy(site_bucket("cluster_base").alias("location"), "datacenter")
            .agg(F.count(F.lit(1)).alias("clusters"),
                 F.count("vcpu_density").alias("with_density"),
                 F.min("vcpu_density").alias("min_density"),
                 F.max("vcpu_density").alias("max_density"),
                 F.avg("vcpu_density").alias("avg_density")))


def memory_exhaustion_forecast(capacity_feed: DataFrame, min_points: int = 3) -> DataFrame:
    """Per cluster, days until allocable memory reaches zero on its least-squares
    line across exports; NULL unless the line falls. x is days since the
    table's first export."""
    first = capacity_feed.select(F.min("export_ts")).scalar()
    x = (F.unix_micros("export_ts") - F.unix_micros(first)) / F.lit(MICROS_PER_DAY)
    pts = (single_row_clusters(capacity_feed)
           .select("cluster_name", x.alias("x"),
                   (parse_number("mem_allocable_bytes") / F.lit(GIB)).alias("y"))
           .where(F.col("y").isNotNull()))
    fit = (pts.groupBy("cluster_name")
           .agg(F.count(F.lit(1)).alias("points"),
                F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
                F.max("x").alias("x_newest"))
           .where(F.col("points") >= min_points))
    return fit.select(
        "cluster_name", "points", F.col("b").alias("slope_gb_per_day"),
        F.when(F.col("b") < 0, -F.col("a") / F.col("b") - F.col("x_newest")).alias("days_to_zero"))


def validate_feed(capacity_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed exports into typed good rows and quarantined bad rows.

    Good rows have numeric text parsed to doubles (exactly empty text gives
    NULL) and empty functionality as NULL.  Bad rows keep their text unchanged
    and list the names of their failing fields."""
    failing = F.array_compact(F.array(*[F.when(~field_ok(c), F.lit(c)) for c in FEED_NUMERIC]))
    tagged = capacity_feed.withColumn("failing_fields", failing)
    ok = F.size("failing_fields") == 0
    good = tagged.where(ok).select(
        "cluster_name", F.when(F.col("functionality") != "", F.col("functionality"))
        .alias("functionality"),
        *[parse_number(c).alias(c) for c in FEED_NUMERIC[:2]],
        parse_number("vcpu_density").alias("vcpu_density"), "datacenter", "export_ts")
    bad = tagged.where(~ok)
    return good, bad
