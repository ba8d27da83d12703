"""Who pays for the storage: monthly statements per cluster, shares per VM, and
storage still charged though no VM uses it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.names import short_hostname
from poolscope.functions.units import MB_PER_TB, exact_sum, sum_mb_as_tb
from poolscope.plans.jobs import merge_vm_inventory
from poolscope.plans.storage import host_storage, latest_facts
from poolscope.plans.timelines import host_key, vm_places

MICROS_PER_DAY = 86400 * 1_000_000
BITS = 64  # of a bigint, one per placement collection


def _charged_days(chargeback_fact: DataFrame, storage_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Every distinct chargeback row, one volume on one day, with its day, month and tier."""
    return (chargeback_fact.distinct()
            .join(date_dim.select("date_tk", "day", F.trunc("day", "month").alias("month")), "date_tk")
            .join(storage_dim.select("storage_tk", "tier"), "storage_tk"))


def _megabytes(*columns: str) -> list[Column]:
    """Exact sums of megabyte columns, under their own names."""
    return [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns]


def _charge_clusters(charged_days: DataFrame, months: Sequence[str], host_dim: DataFrame,
                     vm_cluster: DataFrame) -> DataFrame:
    """TB-days per ``months``, cluster and tier.

    A host placed in several clusters charges each an equal part; what belongs to
    no cluster is charged to a NULL cluster name, so every month adds up.  The
    rows are summed per (months, host, tier) before they meet the clusters."""
    per_host = (charged_days.groupBy(*months, "host_tk", "tier")
                .agg(*_megabytes("provisioned_mb", "used_mb")))
    # The clusters of one host are few, whatever the number of its VMs.
    clusters = (vm_cluster.groupBy(short_hostname("host_name").alias("__host"))
                .agg(F.collect_set("cluster_name").alias("__clusters")))
    placed = (per_host.join(host_dim.select("host_tk", short_hostname("host_name").alias("__host")),
                            "host_tk", "left")
              .join(clusters, "__host", "left"))
    parts = F.greatest(F.size(F.coalesce("__clusters", F.array())), F.lit(1)) * F.lit(float(MB_PER_TB))

    def charged(column: str):
        return F.sum(F.coalesce(F.col(column).cast("double"), F.lit(0.0)) / F.col("__parts"))

    return (placed.select(*months, "tier", "provisioned_mb", "used_mb", parts.alias("__parts"),
                          F.explode_outer("__clusters").alias("cluster_name"))
            .groupBy(*months, "cluster_name", "tier")
            .agg(charged("provisioned_mb").alias("allocated_tb_days"),
                 charged("used_mb").alias("used_tb_days")))


def storage_monthly_bill(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                         date_dim: DataFrame, vm_cluster: DataFrame) -> DataFrame:
    """TB-days charged to each cluster per month and tier over all snapshots."""
    return _charge_clusters(_charged_days(chargeback_fact, storage_dim, date_dim), ["month"],
                            host_dim, vm_cluster)


def storage_bill_closing(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                         date_dim: DataFrame, vm_cluster: DataFrame,
                         close_after: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Monthly bills that no later row changes: TB-days per bill, month of use, cluster and tier.

    A month's bill closes ``close_after`` its end.  A row loaded after that goes on the
    first bill still open, as an adjustment with a ``usage_month`` before ``bill_month``."""
    # The last month whose end lies before the load less close_after has closed; the next is open.
    in_time = F.unix_micros("loaded_at") - F.lit(close_after // dt.timedelta(microseconds=1)) - 1
    first_open = F.trunc(F.date_from_unix_date(F.floor(in_time / F.lit(MICROS_PER_DAY)).cast("int")), "month")
    billed = (_charged_days(chargeback_fact, storage_dim, date_dim)
              .withColumn("bill_month", F.greatest("month", first_open))
              .withColumnRenamed("month", "usage_month"))
    return _charge_clusters(billed, ["bill_month", "usage_month"], host_dim, vm_cluster)


def _vm_weights(vm_storage: DataFrame) -> DataFrame:
    """Storage allocated to each VM name, in lower case; only amounts above zero count."""
    amount = F.col("vm_allocated_tb")
    return (vm_storage.distinct().groupBy(F.lower("vm_name").alias("__vm"))
            .agg(F.sum(F.when((amount > 0) & ~F.isnan(amount), amount).otherwise(0.0))
                 .alias("__weight")))


def _vm_share() -> Column:
    """A VM's part of its host: by weight, equal where no VM has any, all of it without VMs."""
    return (F.when(F.col("__vms").isNull(), 1.0)
            .when(F.col("__all") > 0, F.try_divide("__weight", "__all"))
            .otherwise(F.try_divide(F.lit(1.0), "__vms")))


def vm_storage_monthly_bill(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                            date_dim: DataFrame, vm_placement_log: DataFrame,
                            vm_storage: DataFrame) -> DataFrame:
    """TB-days charged to each VM per month, following it from host to host.

    The VMs of a host on a day are those of the newest placement collection before the
    day's end, or of the first collection for days before it.  They share the host's storage
    as in ``vm_storage_showback``; storage of hosts without VMs goes to a NULL name.

    The fact is summed per host and collection before it meets the VMs.  A VM mostly stays
    where it is, so it travels to its host as one row per stay, with one bit per collection."""
    # One element per collection, not per row.
    collections = vm_placement_log.select("collected_at").distinct().agg(F.collect_set("collected_at")).scalar()
    day_end = (F.unix_date("day").cast("bigint") + 1) * F.lit(MICROS_PER_DAY)
    before = F.filter("__collections", lambda c: F.unix_micros(c) < day_end)
    days = (date_dim.withColumn("__collections", collections)
            .select("date_tk", F.trunc("day", "month").alias("month"),
                    F.coalesce(F.array_max(before), F.array_min("__collections")).alias("collected_at")))
    # The collections that decide some day, at most one row per day of the calendar.
    number = F.row_number().over(Window.orderBy("collected_at"))
    deciding = F.broadcast(days.select("collected_at").distinct().where(F.col("collected_at").isNotNull())
                           .withColumn("__number", number)
                           .select("collected_at", F.floor(F.col("__number") / BITS).alias("__block"),
                                   F.expr(f"shiftleft(1L, __number % {BITS})").alias("__bit")))
    host = ["host_key", "__block"]
    place = ["month", "collected_at", *host]

    def terabytes(column: str) -> Column:
        return F.coalesce(F.col(column).cast("double"), F.lit(0.0)) / F.lit(float(MB_PER_TB))

    period = ["host_tk", "month", "collected_at"]
    charged = (chargeback_fact.join(days, "date_tk").join(storage_dim.select("storage_tk"), "storage_tk")
               .repartition(*period).distinct()
               .groupBy(*period).agg(*_megabytes("provisioned_mb", "used_mb"))
               .join(host_dim.select("host_tk", host_key("host_name").alias("host_key")), "host_tk", "left")
               .groupBy("month", "collected_at", "host_key").agg(*_megabytes("provisioned_mb", "used_mb"))
               .join(deciding, "collected_at", "left")
               .select(*place, "__bit", F.xxhash64(*place).alias("__hash"), terabytes("provisioned_mb").alias("__allocated"),
                       terabytes("used_mb").alias("__used"))
               .repartition(*host))
    # The bill asks for a VM's host, not for its cluster.  Hashes come before names in the
    # keys because numbers sort faster.
    log = (vm_placement_log.join(deciding, "collected_at", "left_semi")
           .withColumns({"cluster_name": F.lit(None).cast("string"), "__hash": F.xxhash64("vm_name")}))
    stays = (vm_places(log, "__hash").where(F.col("place.host_key").isNotNull()).join(deciding, "collected_at")
             .groupBy("__hash", "vm_name", F.col("place.host_key").alias("host_key"), "__block")
             .agg(F.bit_or("__bit").alias("__seen"))
             .withColumn("__vm", F.lower("vm_name")).join(_vm_weights(vm_storage), "__vm", "left")
             .select(*host, "__seen", "vm_name", F.coalesce("__weight", F.lit(0.0)).alias("__weight"))
             .repartition(*host))
    there = F.col("__seen").bitwiseAND(F.col("__bit")) != 0
    on_host = Window.partitionBy("__hash", *place)
    shared = (charged.alias("c").join(stays.alias("s"), [F.col(f"c.{k}") == F.col(f"s.{k}") for k in host] + [there], "left")
              .select("c.*", "vm_name", "__seen", "__weight")
              .withColumns({"__all": F.sum("__weight").over(on_host),
                            "__vms": F.nullif(F.count("__seen").over(on_host), F.lit(0))}))

    return (shared.groupBy("month", "vm_name")
            .agg(F.sum(F.col("__allocated") * _vm_share()).alias("allocated_tb_days"),
                 F.sum(F.col("__used") * _vm_share()).alias("used_tb_days")))


def vm_storage_showback(vm_inventory: DataFrame, vm_storage: DataFrame, chargeback_fact: DataFrame,
                        host_dim: DataFrame, storage_dim: DataFrame,
                        date_dim: DataFrame) -> DataFrame:
    """Each host's latest charged storage shared out among its active VMs.

    VMs share by the storage allocated to them, or equally where none has any.
    A host without VMs keeps its storage in a row without a VM, so the rows add
    up to what the hosts are charged."""
    totals = (host_storage(chargeback_fact, host_dim, storage_dim, date_dim).groupBy("host_name")
              .agg(F.coalesce(exact_sum("allocated_tb"), F.lit(0.0)).alias("__allocated"),
                   F.coalesce(exact_sum("used_tb"), F.lit(0.0)).alias("__used")))
    vms = (merge_vm_inventory(None, vm_inventory).where(F.col("is_active") == 1)
           .select(short_hostname("host_name").alias("host_name"), "vm_uuid", "vm_name",
                   F.lower("vm_name").alias("__vm"))
           .join(_vm_weights(vm_storage), "__vm", "left")
           .select("host_name", "vm_uuid", "vm_name",
                   F.coalesce("__weight", F.lit(0.0)).alias("__weight")))
    per_host = vms.groupBy("host_name").agg(F.sum("__weight").alias("__all"),
                                            F.count(F.lit(1)).alias("__vms"))
    return (totals.join(per_host, "host_name", "left").join(vms, "host_name", "left")
            .select("host_name", "vm_uuid", "vm_name",
                    (F.col("__allocated") * _vm_share()).alias("allocated_tb"),
                    (F.col("__used") * _vm_share()).alias("used_tb")))


def reclaimable_storage(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                        date_dim: DataFrame) -> DataFrame:
    """Storage charged on the latest snapshot to a host that no longer maps it to any VM.

    One row per (host, array) of which every latest row is unmapped, with the
    last day on which a VM mapped any of it."""
    idle = (latest_facts(chargeback_fact, date_dim, mapped_only=False).distinct()
            .groupBy("host_tk", "storage_tk")
            .agg(F.bool_and(F.coalesce(F.col("mapped_by_vm") == 0, F.lit(False))).alias("__idle"),
                 sum_mb_as_tb("provisioned_mb").alias("allocated_tb"),
                 sum_mb_as_tb("used_mb").alias("used_tb"))
            .where("__idle"))
    mapped = (chargeback_fact.where(F.col("mapped_by_vm") == 1)
              .select("host_tk", "storage_tk", "date_tk")
              .join(date_dim.select("date_tk", "day"), "date_tk")
              .groupBy("host_tk", "storage_tk").agg(F.max("day").alias("last_mapped_day")))
    return (idle.join(mapped, ["host_tk", "storage_tk"], "left")
            .join(host_dim.select("host_tk", "host_name"), "host_tk", "left")
            .join(storage_dim.select("storage_tk", "array_name", "tier"), "storage_tk", "left")
            .select("host_tk", "storage_tk", "host_name", "array_name", "tier", "allocated_tb",
                    "used_tb", "last_mapped_day"))
