"""Storage-side datasets: the latest chargeback per host, and the map from
compute clusters to the arrays and tiers behind their hosts.

The chargeback fact is the large table.  It is filtered to the latest
snapshot by a semi join with the one-row-per-day calendar, joined to the
array dimension (a few hundred rows, broadcast when Spark's size check
allows) and reduced to distinct or summed rows before it meets VM placement,
so the placement join never multiplies VMs by volumes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.names import short_hostname, with_split_name
from poolscope.functions.units import exact_sum, mb_to_tb, stamp_date, sum_mb_as_tb
from poolscope.operators.relational import exclude_equal, exclude_like

# Array family and firmware fragments whose storage the host-storage dataset
# leaves out (matched ignoring case).
EXCLUDED_FAMILY = "SVC"
EXCLUDED_FIRMWARE = ("ONTAP", "7-Mode")
PLACEHOLDER_NAME = "N/A"

# Per-VM TB values are summed as this decimal type.
VM_TB_DECIMAL = "decimal(38,10)"

HOST_STORAGE_COLUMNS = ("host_name", "array_name", "tier", "allocated_tb", "used_tb")
CLUSTER_STORAGE_COLUMNS = ("cluster_base", "cluster_suffix", "allocated_tb", "used_tb",
                           "array_name", "tier", "date_update")


def latest_dates(date_dim: DataFrame) -> DataFrame:
    """date_tk of the latest snapshot."""
    return date_dim.where(F.col("latest") == 1).select("date_tk")


def latest_facts(chargeback_fact: DataFrame, date_dim: DataFrame,
                 mapped_only: bool = True) -> DataFrame:
    """Chargeback rows on the latest snapshot date, optionally only volumes a VM maps."""
    fact = chargeback_fact
    if mapped_only:
        fact = fact.where(F.col("mapped_by_vm") == 1)
    return fact.join(latest_dates(date_dim), "date_tk", "left_semi")


def storage_accepted(storage_dim: DataFrame) -> DataFrame:
    """Arrays whose family and firmware the host-storage dataset keeps; a NULL
    family or firmware is left out."""
    kept = exclude_equal(storage_dim, "family", EXCLUDED_FAMILY)
    return exclude_like(kept, "microcode_version", EXCLUDED_FIRMWARE)


def latest_storage_rows(chargeback_fact: DataFrame, host_dim: DataFrame,
                        storage_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Latest mapped chargeback rows with their warehouse host and accepted array."""
    fact = latest_facts(chargeback_fact, date_dim).select(
        "host_tk", "storage_tk", "provisioned_mb", "used_mb")
    hosts = host_dim.select("host_tk", F.col("host_name").alias("warehouse_host"))
    arrays = storage_accepted(storage_dim).select("storage_tk", "array_name", "tier",
                                                  "storage_name")
    return fact.join(arrays, "storage_tk", "inner").join(hosts, "host_tk", "inner")


def _host_storage_projection(rows: DataFrame) -> DataFrame:
    return rows.select(short_hostname("warehouse_host").alias("host_name"), "array_name", "tier",
                       mb_to_tb("provisioned_mb").alias("allocated_tb"),
                       mb_to_tb("used_mb").alias("used_tb"))


def host_storage(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                 date_dim: DataFrame) -> DataFrame:
    """Latest-snapshot storage charged to each host, one row per qualifying
    chargeback row, in TB (4 decimals, halves away from zero); SVC, ONTAP and
    7-Mode arrays are left out. The host name is the short lower-case name."""
    return _host_storage_projection(
        latest_storage_rows(chargeback_fact, host_dim, storage_dim, date_dim))


def host_storage_no_placeholders(chargeback_fact: DataFrame, host_dim: DataFrame,
                                 storage_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """host_storage without placeholder hosts or arrays named N/A (or NULL),
    tested on the warehouse names before normalising."""
    rows = latest_storage_rows(chargeback_fact, host_dim, storage_dim, date_dim)
    ph = PLACEHOLDER_NAME.lower()
    rows = rows.where((F.lower("warehouse_host") != ph) & (F.lower("storage_name") != ph))
    return _host_storage_projection(rows)


def placements(vm_cluster: DataFrame) -> DataFrame:
    """Distinct (host key, cluster base, suffix) of VM placement."""
    p = vm_cluster.select(short_hostname("host_name").alias("host_key"), "cluster_name")
    p = with_split_name(p, "cluster_name")
    return p.select("host_key", "cluster_base", "cluster_suffix").distinct()


def cluster_storage_from(vm_cluster: DataFrame, host_storage_rows: DataFrame,
                         as_of: _dt.date) -> DataFrame:
    """Distinct cluster-to-array map from placement and host storage rows.

    Placement is made distinct first, so no storage row is multiplied by the
    VMs of its host.  The storage rows join as they are: placement is small
    enough to be broadcast (Spark checks its size; beyond that a shuffle
    join with adaptive skew splitting takes over), and the final distinct is
    the only shuffle of the storage rows."""
    storage = host_storage_rows.select(F.col("host_name").alias("host_key"), "allocated_tb",
                                       "used_tb", "array_name", "tier")
    pairs = placements(vm_cluster).join(storage, "host_key", "inner")
    return (pairs.select("cluster_base", "cluster_suffix", "allocated_tb", "used_tb",
                         "array_name", "tier").distinct()
            .withColumn("date_update", stamp_date(as_of, "MM.dd.yyyy"))
            .select(*CLUSTER_STORAGE_COLUMNS))


def cluster_storage(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                    date_dim: DataFrame, vm_cluster: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct map from cluster to the arrays and tiers behind its hosts, with
    allocated and used TB, stamped with the run date (MM.dd.yyyy)."""
    hs = host_storage(chargeback_fact, host_dim, storage_dim, date_dim)
    return cluster_storage_from(vm_cluster, hs, as_of)


def storage_by_tier(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                    date_dim: DataFrame, vm_cluster: DataFrame) -> DataFrame:
    """Allocated and used TB summed per cluster base, suffix, array and tier.

    Placement is reduced to distinct (cluster, host) first, so a host's
    storage counts once per cluster it is placed in.  The storage rows then
    join placement directly and are summed once, map-side first."""
    hs = host_storage(chargeback_fact, host_dim, storage_dim, date_dim) \
        .withColumnRenamed("host_name", "host_key")
    pairs = placements(vm_cluster).join(hs, "host_key", "inner")
    # TB values carry four decimals, so the sums are exact decimals.
    return (pairs.groupBy("cluster_base", "cluster_suffix", "array_name", "tier")
            .agg(exact_sum("allocated_tb").alias("allocated_tb"),
                 exact_sum("used_tb").alias("used_tb")))


def vm_storage_by_host(vm_cluster: DataFrame, vm_storage: DataFrame) -> DataFrame:
    """Storage allocated to VMs, summed per full cluster name and short host name.

    Each placement row pairs with every storage row of its VM name (ignoring
    case).  Both sides are pre-aggregated per VM name first, which keeps the
    sum over pairs exact and a VM with many rows from inflating the join. Only
    NULL amounts are skipped: NaN and infinity, which no decimal holds, are summed apart."""
    # Sums run as decimals exact to 1e-10 TB, independent of combine order.
    amount = F.col("vm_allocated_tb")
    finite = F.abs(amount) < F.lit(float("inf"))
    per_vm = (vm_storage.groupBy(F.lower("vm_name").alias("vm_key"))
              .agg(F.sum(F.when(finite, amount).cast(VM_TB_DECIMAL)).alias("vm_tb"),
                   F.sum(F.when(~finite, amount)).alias("not_finite")))
    placed = (vm_cluster.where(F.col("cluster_name").isNotNull() & F.col("host_name").isNotNull())
              .groupBy("cluster_name", short_hostname("host_name").alias("host_name"),
                       F.lower("vm_name").alias("vm_key"))
              .agg(F.count(F.lit(1)).alias("copies")))
    pairs = placed.join(per_vm, "vm_key", "left")
    total = F.sum(F.col("vm_tb").cast("decimal(27,10)") * F.col("copies").cast("decimal(10,0)")).cast("double")
    return (pairs.groupBy("cluster_name", "host_name")
            .agg((F.coalesce(total, F.lit(0.0)) + F.coalesce(F.sum("not_finite"), F.lit(0.0)))
                 .alias("vm_allocated_tb")))


def vm_storage_by_cluster(vm_cluster: DataFrame, vm_storage: DataFrame) -> DataFrame:
    """VM storage per cluster base and suffix, from the per-host sums."""
    rows = with_split_name(vm_storage_by_host(vm_cluster, vm_storage), "cluster_name")
    return (rows.groupBy("cluster_base", "cluster_suffix")
            .agg(F.count(F.lit(1)).alias("hosts"),
                 exact_sum("vm_allocated_tb", 10).alias("vm_allocated_tb")))


def vm_storage_unmatched(vm_cluster: DataFrame, vm_storage: DataFrame) -> DataFrame:
    """Per-VM storage rows whose VM name (ignoring case) placement does not know."""
    known = vm_cluster.select(F.lower("vm_name").alias("vm_key")).distinct()
    return (vm_storage.withColumn("vm_key", F.lower("vm_name"))
            .join(known, "vm_key", "left_anti").select("vm_name", "vm_allocated_tb"))


def excluded_storage_capacity(chargeback_fact: DataFrame, storage_dim: DataFrame,
                              date_dim: DataFrame) -> DataFrame:
    """Latest mapped storage the host-storage dataset leaves out, by reason and family."""
    fam, micro = F.lower("family"), F.lower("microcode_version")
    reason = (F.when(fam == EXCLUDED_FAMILY.lower(), F.lit("svc"))
              .when(micro.contains("ontap"), F.lit("ontap"))
              .when(micro.contains("7-mode"), F.lit("7-mode"))
              .when(F.col("family").isNull() | F.col("microcode_version").isNull(),
                    F.lit("unknown")))
    arrays = storage_dim.select("storage_tk", "family", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    rows = latest_facts(chargeback_fact, date_dim).join(arrays, "storage_tk", "inner")
    return (rows.groupBy("reason", "family")
            .agg(F.count(F.lit(1)).alias("rows"),
                 sum_mb_as_tb("provisioned_mb").alias("allocated_tb"),
                 sum_mb_as_tb("used_mb").alias("used_tb")))
