"""Datasets by name, each built from a folder of input tables.

Every function here takes a SparkSession and the folder holding the
``<table>.parquet`` inputs and returns the dataset as a lazy DataFrame.
Parameters that a scheduled run would pass (run date, unit, limits) take
their documented defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from poolscope.plans import (billing, capacity, chargeback, compliance, compute, inventory, jobs,
                             pools, storage, tags, timelines, topology)
from poolscope.session import run_folder
from poolscope.sources.tables import Tables, read_table
from poolscope.streaming import capacity as capacity_stream
from poolscope.streaming import chargeback as chargeback_stream
from poolscope.streaming import tags as tags_stream

# Run date stamped on the report and storage map when none is given.
DEFAULT_RUN_DATE = _dt.date(2024, 1, 31)

# Run dates of the history datasets when none are given: three runs, the
# last repeating the first to show that a rerun replaces its date.
DEFAULT_HISTORY_DATES = (_dt.date(2024, 1, 31), _dt.date(2024, 2, 29), _dt.date(2024, 1, 31))


def vm_host_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return compute.vm_host_inventory(t.host_hw, t.vm_inventory)


def cluster_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return compute.cluster_audit(t.host_hw, t.vm_inventory)


def hosts_per_config(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return compute.hosts_per_config(t.host_hw, t.vm_inventory)


def report_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return compute.report_preview(t.host_hw, t.vm_inventory, n)


def cluster_tags(spark: SparkSession, root: str) -> DataFrame:
    return compute.cluster_tags(Tables(spark, root).tag_assignment)


def capacity_clean(spark: SparkSession, root: str) -> DataFrame:
    return compute.capacity_clean(Tables(spark, root).capacity_feed)


def capacity_bytes_text(spark: SparkSession, root: str, unit: str = "GB") -> DataFrame:
    return compute.capacity_bytes_text(Tables(spark, root).capacity_feed, unit)


def cluster_report(spark: SparkSession, root: str,
                   as_of: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    return compute.cluster_report(t.host_hw, t.vm_inventory, t.capacity_feed,
                                  t.tag_assignment, as_of)


def host_storage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.host_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim)


def host_storage_no_placeholders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.host_storage_no_placeholders(t.chargeback_fact, t.host_dim, t.storage_dim,
                                                t.date_dim)


def cluster_storage(spark: SparkSession, root: str,
                    as_of: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    return storage.cluster_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                   t.vm_cluster, as_of)


def storage_by_tier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.storage_by_tier(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                   t.vm_cluster)


def vm_storage_by_host(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.vm_storage_by_host(t.vm_cluster, t.vm_storage)


def vm_storage_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.vm_storage_by_cluster(t.vm_cluster, t.vm_storage)


def vm_storage_unmatched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.vm_storage_unmatched(t.vm_cluster, t.vm_storage)


def excluded_storage_capacity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.excluded_storage_capacity(t.chargeback_fact, t.storage_dim, t.date_dim)


# Inventory hygiene


def hosts_in_several_vcenters(spark: SparkSession, root: str) -> DataFrame:
    return inventory.hosts_in_several_vcenters(Tables(spark, root).host_hw)


def busiest_hosts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    t = Tables(spark, root)
    return inventory.busiest_hosts(t.host_hw, t.vm_inventory, k)


def cluster_vm_density(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.cluster_vm_density(t.host_hw, t.vm_inventory)


def memory_per_vm(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.memory_per_vm(t.host_hw, t.vm_inventory)


def vm_moves(spark: SparkSession, root: str) -> DataFrame:
    return inventory.vm_moves(Tables(spark, root).vm_cluster)


def placement_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.placement_mismatch(t.vm_inventory, t.vm_cluster)


def stale_inventory_rows(spark: SparkSession, root: str, max_age_hours: float = 24.0) -> DataFrame:
    t = Tables(spark, root)
    return inventory.stale_inventory_rows(t.vm_inventory, t.host_hw, max_age_hours)


def duplicate_vm_uuids(spark: SparkSession, root: str) -> DataFrame:
    return inventory.duplicate_vm_uuids(Tables(spark, root).vm_inventory)


def hardware_census(spark: SparkSession, root: str) -> DataFrame:
    return inventory.hardware_census(Tables(spark, root).host_hw)


def host_name_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.host_name_reconcile(t.host_hw, t.host_dim)


def idle_hosts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.idle_hosts(t.host_hw, t.vm_inventory)


def orphan_vms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.orphan_vms(t.host_hw, t.vm_inventory)


def mixed_hardware_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.mixed_hardware_clusters(t.host_hw, t.vm_inventory)


def cross_vcenter_clusters(spark: SparkSession, root: str) -> DataFrame:
    return inventory.cross_vcenter_clusters(Tables(spark, root).host_hw)


def approx_vms_per_cluster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.approx_vms_per_cluster(t.host_hw, t.vm_inventory)


# Tags


def tag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_conflicts(Tables(spark, root).tag_assignment)


def clusters_without_fault_zone(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tags.clusters_without_fault_zone(t.host_hw, t.tag_assignment)


def fault_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    return tags.fault_zone_coverage(Tables(spark, root).tag_assignment)


def host_fault_zone_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tags.host_fault_zone_mismatch(t.host_hw, t.tag_assignment)


def tag_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tags.tag_orphans(t.tag_assignment, t.host_hw, t.vm_inventory)


def vm_os_mix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tags.vm_os_mix(t.host_hw, t.vm_inventory, t.tag_assignment)


# Capacity feed


def site_headroom(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capacity.site_headroom(t.host_hw, t.vm_inventory, t.capacity_feed)


def feed_only_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capacity.feed_only_clusters(t.capacity_feed, t.host_hw)


def inventory_only_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capacity.inventory_only_clusters(t.capacity_feed, t.host_hw)


def capacity_export_changes(spark: SparkSession, root: str) -> DataFrame:
    return capacity.capacity_export_changes(Tables(spark, root).capacity_feed)


def clusters_missing_from_latest_export(spark: SparkSession, root: str) -> DataFrame:
    return capacity.clusters_missing_from_latest_export(Tables(spark, root).capacity_feed)


def capacity_trend(spark: SparkSession, root: str) -> DataFrame:
    return capacity.capacity_trend(Tables(spark, root).capacity_feed)


def vcpu_density_by_site(spark: SparkSession, root: str) -> DataFrame:
    return capacity.vcpu_density_by_site(Tables(spark, root).capacity_feed)


def memory_exhaustion_forecast(spark: SparkSession, root: str) -> DataFrame:
    return capacity.memory_exhaustion_forecast(Tables(spark, root).capacity_feed)


# Chargeback


def array_utilisation_latest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.array_utilisation_latest(t.chargeback_fact, t.storage_dim, t.date_dim)


def storage_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.storage_daily_trend(t.chargeback_fact, t.storage_dim, t.date_dim)


def array_growth_30d(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.array_growth(t.chargeback_fact, t.storage_dim, t.date_dim, days)


def late_chargeback_rows(spark: SparkSession, root: str, max_delay_hours: float = 48.0) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.late_chargeback_rows(t.chargeback_fact, t.date_dim, max_delay_hours)


def chargeback_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.chargeback_orphans(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim)


def storage_hosts_not_in_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.storage_hosts_not_in_inventory(t.host_hw, t.chargeback_fact, t.host_dim,
                                                     t.date_dim)


def hosts_without_storage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.hosts_without_storage(t.host_hw, t.vm_inventory, t.chargeback_fact,
                                            t.host_dim, t.storage_dim, t.date_dim)


def approx_hosts_per_array(spark: SparkSession, root: str) -> DataFrame:
    return chargeback.approx_hosts_per_array(Tables(spark, root).chargeback_fact)


def hosts_per_array_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Saves the daily sketches, then merges them for each period."""
    t = Tables(spark, root)
    saved = f"{run_folder(spark, 'host_sketches')}/daily"
    chargeback.daily_host_sketches(t.chargeback_fact, t.date_dim).write.parquet(saved)
    return chargeback.hosts_per_array_by_period(spark.read.parquet(saved))


def array_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.array_level_shifts(t.chargeback_fact, t.storage_dim, t.date_dim)


def approx_used_percentiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.approx_used_percentiles(t.chargeback_fact, t.date_dim)


def sampled_tier_usage(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.sampled_tier_usage(t.chargeback_fact, t.storage_dim, t.date_dim, fraction)


def storage_used_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.storage_used_forecast(t.chargeback_fact, t.storage_dim, t.date_dim)


def chargeback_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chargeback.chargeback_anomalies(t.chargeback_fact, t.host_dim, t.storage_dim,
                                           t.date_dim)


# Cluster-to-array topology


def array_cluster_fanout(spark: SparkSession, root: str) -> DataFrame:
    return topology.array_cluster_fanout(cluster_storage(spark, root))


def shared_storage_clusters(spark: SparkSession, root: str) -> DataFrame:
    return topology.shared_storage_clusters(cluster_storage(spark, root))


def storage_domains(spark: SparkSession, root: str) -> DataFrame:
    return topology.storage_domains(cluster_storage(spark, root))


def tier_capacity_by_site(spark: SparkSession, root: str) -> DataFrame:
    return topology.tier_capacity_by_site(storage_by_tier(spark, root))


def placement_compliance_verdict(spark: SparkSession, root: str,
                                 as_of: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    return compliance.placement_compliance_verdict(t.host_hw, t.tag_assignment, t.chargeback_fact,
                                                   t.host_dim, t.storage_dim, t.date_dim,
                                                   t.vm_cluster, as_of)


def array_fault_zone_exposure(spark: SparkSession, root: str,
                              as_of: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    return compliance.array_fault_zone_exposure(t.tag_assignment, t.chargeback_fact, t.host_dim,
                                                t.storage_dim, t.date_dim, t.vm_cluster, as_of)


def vcenter_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.vcenter_summary(t.host_hw, t.vm_inventory)


# Capacity pools and billing


def capacity_pools(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pools.capacity_pools(t.host_hw, t.vm_inventory, t.capacity_feed, t.tag_assignment,
                                t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                t.vm_cluster)


def fault_zone_failover(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pools.fault_zone_failover(t.host_hw, t.capacity_feed, t.tag_assignment)


def memory_relief_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pools.memory_relief_plan(t.capacity_feed, t.tag_assignment)


def fault_zone_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pools.fault_zone_suggestions(t.host_hw, t.tag_assignment, t.chargeback_fact, t.host_dim,
                                        t.storage_dim, t.date_dim, t.vm_cluster)


def storage_monthly_bill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.storage_monthly_bill(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                        t.vm_cluster)


def storage_bill_closing(spark: SparkSession, root: str,
                         close_after: _dt.timedelta = _dt.timedelta(days=3)) -> DataFrame:
    t = Tables(spark, root)
    return billing.storage_bill_closing(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                        t.vm_cluster, close_after)


def vm_storage_monthly_bill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.vm_storage_monthly_bill(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                           t.vm_placement_log, t.vm_storage)


def vm_storage_showback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.vm_storage_showback(t.vm_inventory, t.vm_storage, t.chargeback_fact, t.host_dim,
                                       t.storage_dim, t.date_dim)


def reclaimable_storage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.reclaimable_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim)


# Jobs with outputs: each run writes into a new folder under the session's
# checkpoint folder and returns what a reader of its outputs now sees.


def compute_report_job(spark: SparkSession, root: str,
                       as_of: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    out = run_folder(spark, "compute_report")
    return jobs.compute_report_job(spark, t.host_hw, t.vm_inventory, t.capacity_feed,
                                   t.tag_assignment, as_of, f"{out}/report",
                                   f"{out}/cluster_tags_tsv")


def storage_map_job(spark: SparkSession, root: str,
                    as_of: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, root)
    out = run_folder(spark, "storage_map")
    return jobs.storage_map_job(spark, t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                t.vm_cluster, as_of, f"{out}/cluster_storage_csv",
                                f"{out}/cluster_storage_table")


def storage_table_reload(spark: SparkSession, root: str,
                         as_of: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Loads an earlier run's map into the table, then replaces it from the
    staged file of this run's map."""
    t = Tables(spark, root)
    out = run_folder(spark, "storage_reload")
    target = f"{out}/cluster_storage_table"
    earlier = storage.cluster_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                      t.vm_cluster, as_of - _dt.timedelta(days=1))
    jobs.write_delimited(earlier, f"{out}/earlier_csv", "csv")
    jobs.reload_from_file(spark, f"{out}/earlier_csv", target, null_tokens=("",))
    rows = storage.cluster_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                   t.vm_cluster, as_of)
    jobs.write_delimited(rows, f"{out}/staged_csv", "csv")
    return jobs.reload_from_file(spark, f"{out}/staged_csv", target, null_tokens=("",))


def cluster_report_history(spark: SparkSession, root: str,
                           run_dates=DEFAULT_HISTORY_DATES) -> DataFrame:
    t = Tables(spark, root)
    out = run_folder(spark, "report_history")
    return jobs.cluster_report_history(spark, t.host_hw, t.vm_inventory, t.capacity_feed,
                                       t.tag_assignment, run_dates, f"{out}/history",
                                       f"{out}/staging")


def cluster_storage_history(spark: SparkSession, root: str,
                            run_dates=DEFAULT_HISTORY_DATES) -> DataFrame:
    t = Tables(spark, root)
    out = run_folder(spark, "storage_history")
    return jobs.cluster_storage_history(spark, t.chargeback_fact, t.host_dim, t.storage_dim,
                                        t.date_dim, t.vm_cluster, run_dates, f"{out}/history",
                                        f"{out}/staging")


def host_hw_current(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "host_hw_current")
    return jobs.upsert_host_hw(spark, Tables(spark, root).host_hw, f"{out}/current")


def vm_inventory_merge(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "vm_inventory_current")
    return jobs.upsert_vm_inventory(spark, Tables(spark, root).vm_inventory, f"{out}/current",
                                    f"{out}/rejects", "full-table")


def capacity_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "feed_ingest")
    return jobs.ingest_capacity_feed(spark, Tables(spark, root).capacity_feed, f"{out}/good",
                                     f"{out}/quarantine")


def chargeback_hardware_asof(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timelines.chargeback_hardware_asof(t.chargeback_fact, t.host_dim, t.host_hw)


def missing_snapshot_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timelines.missing_snapshot_runs(t.chargeback_fact, t.date_dim)


def simultaneous_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    return timelines.simultaneous_shortfalls(Tables(spark, root).capacity_feed)


def vm_placement_history(spark: SparkSession, root: str) -> DataFrame:
    return timelines.vm_placement_history(Tables(spark, root).vm_placement_log)


def fault_zone_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timelines.fault_zone_history(t.vm_placement_log, t.tag_assignment)


def host_master(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timelines.host_master(t.host_hw, t.vm_inventory, t.vm_cluster, t.host_dim)


# Streams over the landed table files.


def capacity_feed_incremental(spark: SparkSession, root: str) -> DataFrame:
    return capacity_stream.capacity_feed_incremental(
        spark, root, run_folder(spark, "feed_incremental"), glob="capacity_feed.parque[t]")


def capacity_shortfall_alerts(spark: SparkSession, root: str) -> DataFrame:
    return capacity_stream.capacity_shortfall_alerts(
        spark, root, run_folder(spark, "shortfall_alerts"), glob="capacity_feed.parque[t]")


def silent_clusters_stream(spark: SparkSession, root: str,
                           max_silence: _dt.timedelta = _dt.timedelta(hours=36)) -> DataFrame:
    return capacity_stream.silent_clusters_stream(
        spark, root, run_folder(spark, "silent_clusters"), glob="capacity_feed.parque[t]", max_silence=max_silence)


def cluster_tags_stream(spark: SparkSession, root: str) -> DataFrame:
    return tags_stream.cluster_tags_stream(
        spark, root, run_folder(spark, "tags_stream"), glob="tag_assignment.parque[t]")


def chargeback_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "chargeback_ingest")
    return chargeback_stream.chargeback_stream_ingest(
        spark, root, f"{out}/table", f"{out}/state", glob="chargeback_fact.parque[t]")


def chargeback_daily_stream_totals(spark: SparkSession, root: str,
                                   allowed_delay_hours: float = 72.0) -> DataFrame:
    return chargeback_stream.chargeback_daily_stream_totals(
        spark, root, read_table(spark, root, "date_dim"), run_folder(spark, "daily_totals"),
        allowed_delay_hours, glob="chargeback_fact.parque[t]")
