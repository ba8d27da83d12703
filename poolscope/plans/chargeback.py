"""Chargeback-fact analysis: array utilisation and trend, load delays,
orphaned keys, hosts on one side only, approximate statistics and forecasts.

The fact table is the large input.  Every dataset here aggregates it with
partial (map-side) aggregation before any join with a dimension, so a hot
array costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.names import short_hostname
from poolscope.functions.units import sum_mb_as_tb
from poolscope.plans.compute import vm_host_inventory
from poolscope.plans.storage import host_storage, latest_facts

MICROS_PER_HOUR = 3600.0 * 1e6
SECONDS_PER_DAY = 86400


def _day_end_micros(day: str = "day"):
    """Microseconds since the epoch at 24:00 UTC of a DATE column."""
    return (F.unix_date(F.col(day)).cast("bigint") + 1) * F.lit(SECONDS_PER_DAY * 1_000_000)


def _latest_day(date_dim: DataFrame):
    return date_dim.where(F.col("latest") == 1).select(F.max("day")).scalar()


def array_utilisation_latest(chargeback_fact: DataFrame, storage_dim: DataFrame,
                             date_dim: DataFrame) -> DataFrame:
    """Provisioned and used TB per array on the latest snapshot, with the used share."""
    rows = latest_facts(chargeback_fact, date_dim, mapped_only=False).distinct()
    per_array = (rows.groupBy("storage_tk")
                 .agg(F.count_distinct("host_tk").alias("hosts"),
                      sum_mb_as_tb("provisioned_mb").alias("provisioned_tb"),
                      sum_mb_as_tb("used_mb").alias("used_tb")))
    arrays = storage_dim.select("storage_tk", "array_name", "tier", "family")
    return (per_array.join(arrays, "storage_tk")
            .select("storage_tk", "array_name", "tier", "family", "hosts", "provisioned_tb",
                    "used_tb",
                    F.try_divide("used_tb", F.when(F.col("provisioned_tb") != 0,
                                                   F.col("provisioned_tb")))
                    .alias("used_share")))


def storage_daily_trend(chargeback_fact: DataFrame, storage_dim: DataFrame,
                        date_dim: DataFrame) -> DataFrame:
    """Daily provisioned and used TB per array over the days of ``date_dim``.

    Rows of other days leave before the distinct, so a caller that needs a few
    days passes only those."""
    rows = chargeback_fact.join(date_dim.select("date_tk"), "date_tk", "left_semi").distinct()
    per_day = (rows.groupBy("storage_tk", "date_tk")
               .agg(F.count(F.lit(1)).alias("rows"),
                    sum_mb_as_tb("provisioned_mb").alias("provisioned_tb"),
                    sum_mb_as_tb("used_mb").alias("used_tb")))
    return (per_day.join(date_dim.select("date_tk", "day"), "date_tk")
            .join(storage_dim.select("storage_tk"), "storage_tk", "left_semi")
            .select("storage_tk", "day", "rows", "provisioned_tb", "used_tb"))


def array_growth(chargeback_fact: DataFrame, storage_dim: DataFrame, date_dim: DataFrame,
                 days: int = 30) -> DataFrame:
    """Change in used TB per array between the latest snapshot and ``days`` before."""
    latest = _latest_day(date_dim)
    before = F.date_sub(latest, days)
    both = date_dim.where((F.col("day") == latest) | (F.col("day") == before))
    trend = storage_daily_trend(chargeback_fact, storage_dim, both)
    g = (trend.groupBy("storage_tk")
         .agg(F.max(F.when(F.col("day") == latest, F.col("used_tb"))).alias("used_tb_latest"),
              F.max(F.when(F.col("day") == before, F.col("used_tb"))).alias("used_tb_before")))
    growth = F.col("used_tb_latest") - F.col("used_tb_before")
    return g.select("storage_tk", "used_tb_latest", "used_tb_before", growth.alias("growth_tb"),
                    F.try_divide(growth, F.when(F.col("used_tb_before") != 0,
                                                F.col("used_tb_before"))).alias("growth_share"))


def late_chargeback_rows(chargeback_fact: DataFrame, date_dim: DataFrame,
                         max_delay_hours: float = 48.0) -> DataFrame:
    """Rows per snapshot day, how many were loaded more than ``max_delay_hours``
    after the day ended, and the greatest delay in hours."""
    delay_h = (F.unix_micros("loaded_at") - _day_end_micros()) / F.lit(MICROS_PER_HOUR)
    rows = chargeback_fact.select("date_tk", "loaded_at").join(
        date_dim.select("date_tk", "day"), "date_tk")
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay_h > F.lit(float(max_delay_hours)), F.lit(1))).alias("late_rows"),
                 F.max(delay_h).alias("max_delay_hours")))


def chargeback_orphans(chargeback_fact: DataFrame, host_dim: DataFrame,
                       storage_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Fact rows whose host, array or date key has no dimension row, per date key and kind.

    The fact is counted once per (date, host, array), which folds the
    one-row-per-volume detail; the counts then pass all three dimensions."""
    counts = (chargeback_fact.groupBy("date_tk", "host_tk", "storage_tk")
              .agg(F.count(F.lit(1)).alias("__rows")))
    missing = []
    for kind, key, dim in (("host", "host_tk", host_dim), ("storage", "storage_tk", storage_dim),
                           ("date", "date_tk", date_dim)):
        known = dim.select(key, F.lit(True).alias(f"__{kind}"))
        counts = counts.join(known, key, "left")
        missing.append(F.when(F.col(f"__{kind}").isNull(),
                              F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"))))
    return (counts.select("date_tk", "__rows",
                          F.explode(F.array_compact(F.array(*missing))).alias("__orphan"))
            .groupBy("date_tk", "__orphan").agg(F.sum("__rows").alias("__rows"))
            .groupBy("date_tk", F.col("__orphan.kind").alias("kind"))
            .agg(F.sum("__rows").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")))


def storage_hosts_not_in_inventory(host_hw: DataFrame, chargeback_fact: DataFrame,
                                   host_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Warehouse hosts charged on the latest snapshot that the host inventory does not know."""
    per_host = (latest_facts(chargeback_fact, date_dim, mapped_only=False)
                .groupBy("host_tk")
                .agg(F.count(F.lit(1)).alias("rows"), sum_mb_as_tb("used_mb").alias("used_tb")))
    known = host_hw.select(short_hostname("host_name").alias("__short")).distinct()
    hosts = (host_dim.where(F.col("host_name").isNotNull() & (F.lower("host_name") != "n/a"))
             .withColumn("__short", short_hostname("host_name"))
             .join(known, "__short", "left_anti"))
    return per_host.join(hosts, "host_tk").select("host_tk", "host_name", "rows", "used_tb")


def hosts_without_storage(host_hw: DataFrame, vm_inventory: DataFrame,
                          chargeback_fact: DataFrame, host_dim: DataFrame,
                          storage_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Inventory hosts with active VMs but no charged storage on the latest snapshot."""
    charged = host_storage(chargeback_fact, host_dim, storage_dim, date_dim) \
        .select(F.col("host_name").alias("short_name")).where(F.col("short_name").isNotNull()) \
        .distinct()
    inv = vm_host_inventory(host_hw, vm_inventory) \
        .withColumn("short_name", short_hostname("host_name"))
    return (inv.join(charged, "short_name", "left_anti")
            .groupBy("cluster_name", "short_name")
            .agg(F.count_distinct("vm_uuid").alias("vms")))


def approx_hosts_per_array(chargeback_fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct hosts (HyperLogLog++) per array, whole history."""
    return (chargeback_fact.groupBy("storage_tk")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("host_tk", rsd).alias("hosts_estimate")))


def daily_host_sketches(chargeback_fact: DataFrame, date_dim: DataFrame, precision: int = 14) -> DataFrame:
    """A sketch of the distinct hosts charged on each array and day.

    Sketches of any days can be merged later, so saved once, they answer for every
    period without the fact.  ``precision`` is the log2 of a sketch's size: 14 errs
    by about 1 %."""
    return (chargeback_fact.join(date_dim.select("date_tk", "day"), "date_tk").groupBy("storage_tk", "day")
            .agg(F.hll_sketch_agg("host_tk", precision).alias("hosts")))


def hosts_per_array_by_period(sketches: DataFrame, periods: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Approximate distinct hosts per array over the last ``periods`` days of ``sketches``.

    An array without charges in a period has no row for it."""
    newest = sketches.agg(F.max("day")).scalar()
    each = F.explode(F.array(*map(F.lit, periods))).alias("last_days")
    return (sketches.where(F.col("day") > F.date_sub(newest, max(periods)))
            .select("storage_tk", "day", "hosts", each)
            .where(F.col("day") > F.date_sub(newest, F.col("last_days")))
            .groupBy("storage_tk", "last_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts_estimate")))


def array_level_shifts(chargeback_fact: DataFrame, storage_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per array, the day from which its used TB stand on another level than before.

    It is the day that splits the history into the two parts with the least squared distance
    from their means, the earliest on ties; ``explained`` is the share of the variance that
    the split removes, near 1 for a clean step.  Arrays whose usage never changes have no
    row.  The windows run over the snapshot days of one array; whole megabytes keep sums exact."""
    trend = storage_daily_trend(chargeback_fact, storage_dim, date_dim).where(F.col("used_tb").isNotNull())
    array, by_day = Window.partitionBy("storage_tk"), Window.partitionBy("storage_tk").orderBy("day")
    days = trend.select(
        "storage_tk", "used_tb", F.lead("day").over(by_day).alias("shift_day"),
        F.row_number().over(by_day).cast("bigint").alias("k"), F.count(F.lit(1)).over(array).alias("n"),
        F.sum("used_tb").over(by_day).alias("so_far"), F.sum("used_tb").over(array).alias("total"))
    rest = F.col("n") - F.col("k")
    apart = F.col("n") * F.col("so_far") - F.col("k") * F.col("total")
    removed = F.try_divide(apart * apart, F.col("n") * F.col("k") * rest)
    split = F.struct((-removed).alias("less"), "shift_day", F.col("k").alias("days_before"), rest.alias("days_after"),
                     F.try_divide("so_far", "k").alias("used_tb_before"),
                     F.try_divide(F.col("total") - F.col("so_far"), rest).alias("used_tb_after"))
    from_mean = F.col("used_tb") - F.col("total") / F.col("n")
    best = days.groupBy("storage_tk").agg(F.min(F.when(removed > 0, split)).alias("best"),
                                          F.sum(from_mean * from_mean).alias("spread"))
    return best.where(F.col("best").isNotNull()).select(
        "storage_tk", *[F.col("best")[c].alias(c) for c in
                        ("shift_day", "days_before", "days_after", "used_tb_before", "used_tb_after")],
        (-F.col("best")["less"] / F.col("spread")).alias("explained"))


def approx_used_percentiles(chargeback_fact: DataFrame, date_dim: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of used MB per array on the
    latest snapshot; each is a value of the array within 1/accuracy of rank."""
    rows = latest_facts(chargeback_fact, date_dim, mapped_only=False) \
        .where(F.col("used_mb").isNotNull())
    q = F.percentile_approx("used_mb", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("storage_tk")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("storage_tk", "n", F.col("__q")[0].alias("p50_mb"),
                    F.col("__q")[1].alias("p90_mb"), F.col("__q")[2].alias("p99_mb")))


def sampled_tier_usage(chargeback_fact: DataFrame, storage_dim: DataFrame,
                       date_dim: DataFrame, fraction: float = 0.01,
                       seed: int = 17) -> DataFrame:
    """Latest used TB per tier estimated from a Bernoulli sample of the fact rows."""
    rows = (latest_facts(chargeback_fact, date_dim, mapped_only=False)
            .select("storage_tk", "used_mb")
            .sample(withReplacement=False, fraction=fraction, seed=seed))
    return (rows.join(storage_dim.select("storage_tk", "tier"), "storage_tk")
            .groupBy("tier")
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 (sum_mb_as_tb("used_mb") / F.lit(fraction)).alias("used_tb_estimate")))


def storage_used_forecast(chargeback_fact: DataFrame, storage_dim: DataFrame,
                          date_dim: DataFrame, window_days: int = 60,
                          horizon_days: int = 30) -> DataFrame:
    """Per array, used TB forecast ``horizon_days`` past the latest snapshot from
    a least-squares line over the last ``window_days`` days."""
    latest = _latest_day(date_dim)
    first = F.date_sub(latest, window_days - 1)
    window = date_dim.where((F.col("day") >= first) & (F.col("day") <= latest))
    pts = (storage_daily_trend(chargeback_fact, storage_dim, window)
           .select("storage_tk", F.datediff("day", first).cast("double").alias("x"),
                   F.col("used_tb").alias("y")))
    x_last = F.datediff(latest, first).cast("double") + F.lit(float(horizon_days))
    fit = (pts.groupBy("storage_tk")
           .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("x").alias("__days"),
                F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"))
           .where(F.col("__days") >= 2))
    return fit.select("storage_tk", "points", F.col("b").alias("slope_tb_per_day"),
                      (F.col("a") + F.col("b") * x_last).alias("forecast_tb"))


def chargeback_anomalies(chargeback_fact: DataFrame, host_dim: DataFrame, storage_dim: DataFrame,
                         date_dim: DataFrame, z_threshold: float = 3.0,
                         min_days: int = 10) -> DataFrame:
    """Arrays and hosts whose used size per volume jumps unusually between snapshots.

    Usage is taken per volume, so a day that merely reports more volumes
    flags nothing.  The change since the object's last snapshot is divided by
    the days between them; it is flagged where it lies more than
    ``z_threshold`` standard deviations from the object's mean daily change
    (objects with at least ``min_days`` changes).

    The distinct fact rows are summed per (array, day) and per (host, day) in
    one grouping-sets aggregation, so the fact is de-duplicated once.  Every
    window is partitioned by one array or host and holds one row per
    snapshot day, so it is bounded by the history length."""
    names = (storage_dim.select(F.lit("array").alias("kind"), F.col("storage_tk").alias("key"),
                                F.col("array_name").alias("name"))
             .unionByName(host_dim.select(F.lit("host").alias("kind"), F.col("host_tk").alias("key"),
                                          F.col("host_name").alias("name"))))
    # grouping_id sets a bit per column left out: 2 = host left out, the array set.
    is_array = F.col("__set") == 2
    daily = (chargeback_fact.where(F.col("used_mb").isNotNull()).distinct()
             .groupingSets([["storage_tk", "date_tk"], ["host_tk", "date_tk"]],
                           "storage_tk", "host_tk", "date_tk")
             .agg(F.count(F.lit(1)).alias("volumes"), sum_mb_as_tb("used_mb").alias("used_tb"),
                  F.grouping_id().alias("__set"))
             .select(F.when(is_array, "array").otherwise("host").alias("kind"),
                     F.when(is_array, F.col("storage_tk")).otherwise(F.col("host_tk")).alias("key"),
                     "date_tk", "volumes", "used_tb",
                     (F.col("used_tb") / F.col("volumes")).alias("tb_per_volume"))
             .join(date_dim.select("date_tk", "day"), "date_tk"))
    w = Window.partitionBy("kind", "key").orderBy("day")
    step = F.col("tb_per_volume") - F.lag("tb_per_volume").over(w)
    changes = daily.withColumn("daily_change_tb",
                               F.try_divide(step, F.datediff("day", F.lag("day").over(w))))
    stats = Window.partitionBy("kind", "key")
    scored = (changes
              .withColumn("__mean", F.avg("daily_change_tb").over(stats))
              .withColumn("__sd", F.stddev_samp("daily_change_tb").over(stats))
              .withColumn("__n", F.count("daily_change_tb").over(stats))
              .withColumn("zscore", F.try_divide(F.col("daily_change_tb") - F.col("__mean"),
                                                 F.when(F.col("__sd") > 0, F.col("__sd")))))
    return (scored.where((F.col("__n") >= min_days)
                         & (F.abs("zscore") > F.lit(float(z_threshold))))
            .join(names, ["kind", "key"], "left")
            .select("kind", "key", "name", "day", "volumes", "used_tb", "tb_per_volume",
                    "daily_change_tb", "zscore"))
