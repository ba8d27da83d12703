"""What held when: hardware at load time, days missing from the bill, shortages at the same
time, and where every VM ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.names import short_hostname
from poolscope.functions.units import parse_number, sum_mb_as_tb
from poolscope.plans.compute import CLUSTER_ENTITY_TYPE
from poolscope.plans.tags import fault_zone_tags

HARDWARE = ("vcenter", "cluster_name", "model", "cpu_model", "memory_gb", "evc")
BIN_SECONDS = 7 * 86400  # of a host's history that one join key covers
BIN_EXPORTS = 7  # successive exports that one join key covers
GIB = float(1 << 30)


def host_key(name: str) -> Column:
    """Short lower-case host name; NULL and the placeholder N/A have none."""
    return F.nullif(short_hostname(name), F.lit("n/a"))


def chargeback_hardware_asof(chargeback_fact: DataFrame, host_dim: DataFrame, host_hw: DataFrame) -> DataFrame:
    """Each chargeback row with its host's newest hardware record at or before the row was loaded.

    A record holds until the host's next one. That time is cut into weeks, and a record
    is repeated for each week it reaches into, so rows meet records by host and week: one
    host with very many rows is spread over as many keys as there are weeks."""
    def week(at: str) -> Column:
        return F.floor(F.unix_seconds(at) / BIN_SECONDS)

    first, last = (chargeback_fact.agg(least("loaded_at")).scalar() for least in (F.min, F.max))
    records = (host_hw.where(F.col("collected_at").isNotNull())
               .groupBy(host_key("host_name").alias("__key"), F.col("collected_at").alias("hw_collected_at"))
               .agg(F.min(F.struct(*HARDWARE)).alias("__hw"))
               .withColumn("__until", F.lead("hw_collected_at").over(Window.partitionBy("__key").orderBy("hw_collected_at")))
               .withColumns({"first": first, "last": last})
               .where((F.col("hw_collected_at") <= F.col("last")) & (F.coalesce("__until", "last") >= F.col("first")))
               .withColumn("__week", F.explode(F.sequence(week(F.greatest("hw_collected_at", "first")),
                                                          week(F.least(F.coalesce("__until", "last"), "last"))))))
    held = (records.join(host_dim.select(F.col("host_tk").alias("__tk"), host_key("host_name").alias("__key")), "__key")
            .select("__tk", "__week", "__hw", "hw_collected_at", "__until"))
    at = F.col("loaded_at")
    return chargeback_fact.join(
        held, (F.col("host_tk") == F.col("__tk")) & (week("loaded_at") == F.col("__week"))
        & (at >= F.col("hw_collected_at")) & (F.col("__until").isNull() | (at < F.col("__until"))), "left",
    ).select(*chargeback_fact.columns, *[F.col("__hw")[c].alias(c) for c in HARDWARE], "hw_collected_at")


def missing_snapshot_runs(chargeback_fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Days missing between two charged days of a host's storage on an array, with what was charged before."""
    pair = ["host_tk", "storage_tk"]
    days = (chargeback_fact.distinct().join(date_dim.select("date_tk", "day"), "date_tk")
            .groupBy(*pair, "day").agg(sum_mb_as_tb("provisioned_mb").alias("allocated_tb_before")))
    following = F.lead("day").over(Window.partitionBy(*pair).orderBy("day"))
    return (days.withColumn("__next", following).where(F.date_diff("__next", "day") > 1)
            .select(*pair, F.date_add("day", 1).alias("first_missing"), F.date_sub("__next", 1).alias("last_missing"),
                    (F.date_diff("__next", "day") - 1).cast("bigint").alias("days"), "allocated_tb_before"))


def simultaneous_shortfalls(capacity_feed: DataFrame) -> DataFrame:
    """Periods in which two clusters of one datacenter are both below zero memory.

    Each cluster's shortages are first joined into runs of successive exports. Two runs
    meet in the bin of exports in which their common part begins, so a pair is found once
    per period, however long it lasts."""
    exports = capacity_feed.select("export_ts").distinct().withColumn(  # one row per export
        "__no", F.row_number().over(Window.orderBy("export_ts")))
    cluster = ["datacenter", "cluster_name"]
    short = (capacity_feed.where(F.col("datacenter") != "").where(F.col("cluster_name").isNotNull()).distinct()
             .groupBy(*cluster, "export_ts").agg((F.sum(parse_number("mem_allocable_bytes")) / GIB).alias("free"))
             .where(F.col("free") < 0).join(F.broadcast(exports), "export_ts"))
    in_order = Window.partitionBy(*cluster).orderBy("__no")
    runs = (short.withColumn("__run", F.col("__no") - F.row_number().over(in_order))
            .groupBy(*cluster, "__run")
            .agg(F.min("__no").alias("low"), F.max("__no").alias("high"),
                 F.array_sort(F.collect_list(F.struct("__no", "export_ts", "free"))).alias("points")))
    bins = F.sequence(F.floor(F.col("low") / BIN_EXPORTS), F.floor(F.col("high") / BIN_EXPORTS))
    binned = runs.withColumn("bin", F.explode(bins))
    a, b = binned.alias("a"), binned.alias("b")
    low, high = F.greatest("a.low", "b.low"), F.least("a.high", "b.high")
    both = a.join(b, (F.col("a.datacenter") == F.col("b.datacenter")) & (F.col("a.bin") == F.col("b.bin"))
                  & (F.col("a.cluster_name") < F.col("b.cluster_name"))
                  & (low <= high) & (F.floor(low / BIN_EXPORTS) == F.col("a.bin")))

    def common(side: str) -> Column:
        return F.slice(f"{side}.points", (low - F.col(f"{side}.low") + 1).cast("int"), (high - low + 1).cast("int"))

    sums = F.zip_with(common("a"), common("b"), lambda x, y: x["free"] + y["free"])
    return both.select(
        F.col("a.datacenter").alias("datacenter"), F.col("a.cluster_name").alias("cluster_a"),
        F.col("b.cluster_name").alias("cluster_b"), F.get(common("a"), F.lit(0))["export_ts"].alias("from_ts"),
        F.element_at(common("a"), -1)["export_ts"].alias("to_ts"), (high - low + 1).cast("bigint").alias("exports"),
        F.array_min(sums).alias("lowest_gb"))


def vm_places(vm_placement_log: DataFrame, vm: str = "vm_name") -> DataFrame:
    """One place (host_key, cluster_name) per VM and collection.

    The log is shuffled by ``vm``, a column that the VM's name decides, so that later steps
    over that column need no further shuffle."""
    place = F.min(F.struct("host_key", "cluster_name")).alias("place")
    return (vm_placement_log.withColumn("host_key", host_key("host_name")).repartition(vm)
            .groupBy(*dict.fromkeys([vm, "vm_name"]), "collected_at").agg(place))


def vm_placement_history(vm_placement_log: DataFrame) -> DataFrame:
    """Every VM's stays: successive collections that show it on one host and cluster."""
    by_time = Window.partitionBy("vm_name").orderBy("collected_at")
    moved = (F.row_number().over(by_time) == 1) | ~F.col("place").eqNullSafe(F.lag("place").over(by_time))
    stays = (vm_places(vm_placement_log).withColumn("__moved", moved.cast("int"))
             .withColumn("__stay", F.sum("__moved").over(by_time))
             .groupBy("vm_name", "__stay")
             .agg(F.first("place").alias("place"), F.min("collected_at").alias("valid_from"),
                  F.max("collected_at").alias("last_seen"), F.count(F.lit(1)).alias("sightings")))
    following = F.lead("valid_from").over(Window.partitionBy("vm_name").orderBy("valid_from"))
    return stays.select("vm_name", "place.host_key", "place.cluster_name", "valid_from",
                        following.alias("valid_to"), "last_seen", "sightings")


def fault_zone_history(vm_placement_log: DataFrame, tag_assignment: DataFrame) -> DataFrame:
    """VMs in each fault zone at every collection, and those that came or went since they were last seen."""
    zones = (fault_zone_tags(tag_assignment, CLUSTER_ENTITY_TYPE).groupBy(F.col("entity").alias("cluster_name"))
             .agg(F.when(F.count(F.lit(1)) > 1, "both").otherwise(F.max("zone")).alias("zone")))
    seen = (vm_places(vm_placement_log).select("vm_name", "collected_at", "place.cluster_name")
            .join(zones, "cluster_name", "left").withColumn("zone", F.coalesce("zone", F.lit("none"))))
    before = F.lag("zone").over(Window.partitionBy("vm_name").orderBy("collected_at"))
    moves = seen.withColumn("before", before).withColumn("crossed", F.coalesce(F.col("before") != F.col("zone"), F.lit(False)))
    counted = moves.groupBy("collected_at", "before", "zone", "crossed").agg(F.count(F.lit(1)).alias("n"))
    here = F.struct(F.col("zone").alias("fault_zone"), F.col("n").alias("vms"),
                    F.when(F.col("crossed"), F.col("n")).otherwise(0).alias("came_in"), F.lit(0).cast("bigint").alias("went_out"))
    left = F.struct(F.col("before").alias("fault_zone"), F.lit(0).cast("bigint").alias("vms"),
                    F.lit(0).cast("bigint").alias("came_in"), F.col("n").alias("went_out"))
    parts = F.explode(F.when(F.col("crossed"), F.array(here, left)).otherwise(F.array(here)))
    return (counted.select("collected_at", parts.alias("part")).select("collected_at", "part.*")
            .groupBy("collected_at", "fault_zone")
            .agg(*[F.sum(c).alias(c) for c in ("vms", "came_in", "went_out")]))


def host_master(host_hw: DataFrame, vm_inventory: DataFrame, vm_cluster: DataFrame, host_dim: DataFrame) -> DataFrame:
    """One row per host known to any of four sources, with what each says about it.

    Every source is reduced to one row per host before they meet."""
    key = host_key("host_name").alias("host_key")
    newest = F.max_by("__place", "collected_at")
    hardware = (host_hw.groupBy(key, "collected_at").agg(F.min(F.struct("vcenter", "cluster_name")).alias("__place"))
                .groupBy("host_key").agg(newest.alias("hw")))
    active = F.when(F.col("is_active") == 1, F.col("vm_uuid"))
    inventory = vm_inventory.groupBy(key).agg(F.count_distinct(active).alias("active_vms"))
    placed = (vm_cluster.groupBy(key, "cluster_name").agg(F.count_distinct("vm_name").alias("n"))
              .groupBy("host_key").agg(F.min(F.when(F.col("cluster_name").isNotNull(), F.struct((-F.col("n")).alias("less"), "cluster_name")))
                                       .alias("best"), F.lit(True).alias("in_placement")))
    storage = host_dim.groupBy(key).agg(F.count(F.lit(1)).alias("host_tks"))
    joined = hardware.join(inventory, "host_key", "full").join(placed, "host_key", "full").join(storage, "host_key", "full")
    cluster, other = F.col("hw.cluster_name"), F.col("best.cluster_name")
    return joined.where(F.col("host_key").isNotNull()).select(
        "host_key", F.col("hw").isNotNull().alias("in_hardware"), F.col("active_vms").isNotNull().alias("in_vm_inventory"),
        F.col("in_placement").isNotNull().alias("in_placement"), F.col("host_tks").isNotNull().alias("in_storage"),
        F.col("hw.vcenter").alias("vcenter"), cluster.alias("cluster_name"), other.alias("placement_cluster"),
        F.coalesce(cluster != other, F.lit(False)).alias("clusters_differ"),
        F.coalesce("active_vms", F.lit(0)).alias("active_vms"), F.coalesce("host_tks", F.lit(0)).alias("host_tks"))
