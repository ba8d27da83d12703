"""Streaming jobs over landed capacity exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.functions.units import bytes_to_unit, parse_number
from poolscope.sources.store import VersionedStore, read_if_written
from poolscope.sources.tables import SCHEMAS
from poolscope.streaming.sources import append_new, file_stream, run_available

FEED_COLUMNS = SCHEMAS["capacity_feed"].fieldNames()
ALERT_COLUMNS = ("cluster_name", "export_ts", "datacenter", "mem_allocable_gb")
ALERT_SCHEMA = T.StructType([
    T.StructField("cluster_name", T.StringType()), T.StructField("export_ts", T.TimestampType()),
    T.StructField("datacenter", T.StringType()), T.StructField("mem_allocable_gb", T.DoubleType()),
    T.StructField("export_day", T.LongType())])
SECONDS_PER_DAY = 86400
PRESENCE_SCHEMA = T.StructType([
    T.StructField("cluster_name", T.StringType()), T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType())])
SILENCE_SCHEMA = T.StructType([
    T.StructField("cluster_name", T.StringType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("alert_at", T.TimestampType()), T.StructField("back_at", T.TimestampType())])


def newest_export_per_cluster(rows: DataFrame) -> DataFrame:
    """Distinct rows of each cluster name's newest export."""
    newest = rows.groupBy(F.col("cluster_name").alias("__name")) \
        .agg(F.max("export_ts").alias("__newest"))
    cond = (F.col("cluster_name") == F.col("__name")) & (F.col("export_ts") == F.col("__newest"))
    return rows.join(newest, cond, "left_semi").distinct()


def capacity_feed_incremental(spark: SparkSession, source: str, state: str,
                              glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep, per cluster name, the rows of its newest export while exports
    arrive as files. Late older exports never replace newer rows.

    ``state`` holds the current table and the stream's checkpoint.
    Returns the current table after all available files."""
    store, schema = VersionedStore(spark, f"{state}/current"), SCHEMAS["capacity_feed"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FEED_COLUMNS)
        store.update(lambda current: newest_export_per_cluster(current.unionByName(rows)), schema)

    stream = file_stream(spark, source, SCHEMAS["capacity_feed"], glob, max_files_per_trigger)
    run_available(stream, f"{state}/checkpoint", upsert)
    return store.read("data", schema).select(*FEED_COLUMNS)


def shortfall_rows(feed: DataFrame) -> DataFrame:
    """Distinct (cluster, export, datacenter, GB) where allocable memory parses and is negative."""
    raw = parse_number("mem_allocable_bytes")
    return (feed.where(raw < 0)
            .select("cluster_name", "export_ts", "datacenter",
                    bytes_to_unit(raw, "GB").alias("mem_allocable_gb"))
            .distinct())


def capacity_shortfall_alerts(spark: SparkSession, source: str, state: str,
                              glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert per export row whose allocable memory is below zero.

    Late rows of older exports still alert; a row landed twice, or a batch
    replayed after a restart, adds no second alert.  Alerts are stored by the
    day of their export, counted from the epoch, so that a batch is compared only
    with the alerts of its own days."""
    alerts = f"{state}/alerts"
    day = F.floor(F.unix_seconds("export_ts") / F.lit(SECONDS_PER_DAY))

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new(spark, shortfall_rows(batch).withColumn("export_day", day), alerts,
                   ALERT_SCHEMA, "export_day")

    stream = file_stream(spark, source, SCHEMAS["capacity_feed"], glob, max_files_per_trigger)
    run_available(stream, f"{state}/checkpoint", append)
    found = read_if_written(spark, alerts, ALERT_SCHEMA)
    if found is None:
        found = spark.createDataFrame([], ALERT_SCHEMA)
    return found.select(*ALERT_COLUMNS)


def joined_presence(stretches: DataFrame, max_silence: Column) -> DataFrame:
    """Stretches of time in which a cluster was never silent for longer than ``max_silence``.

    An export inside such a stretch cannot change it, and one outside can only lengthen it
    or join it to the next, so the stretches replace the exports they came from."""
    in_order = Window.partitionBy("cluster_name").orderBy("first_seen", "last_seen")
    until = F.max("last_seen").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_seen") > until + max_silence, F.lit(False)).cast("int")
    return (stretches.withColumn("__begins", begins)
            .withColumn("__stretch", F.sum("__begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("cluster_name", "__stretch")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .drop("__stretch"))


def silences(presence: DataFrame, max_silence: Column) -> DataFrame:
    """One alert per silence between or after a cluster's stretches of presence."""
    now = presence.agg(F.max("last_seen")).scalar()
    back = F.lead("first_seen").over(Window.partitionBy("cluster_name").orderBy("first_seen"))
    alert = F.col("last_seen") + max_silence
    return (presence.where(F.col("cluster_name").isNotNull())
            .select("cluster_name", "last_seen", alert.alias("alert_at"), back.alias("back_at"))
            .where(F.col("back_at").isNotNull() | (F.col("alert_at") < now)))


def silent_clusters_stream(spark: SparkSession, source: str, state: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None,
                           max_silence: dt.timedelta = dt.timedelta(hours=36)) -> DataFrame:
    """Alerts for clusters that stay out of the exports for longer than ``max_silence``.

    Time is that of the newest export read, so a cluster that sends nothing more is found as
    soon as others have moved on.  Every batch publishes the stretches of presence and
    the alerts they leave in one step: a late export shortens, splits or withdraws its alert,
    and a batch that runs again changes nothing.  Returns the current alerts."""
    store = VersionedStore(spark, f"{state}/alerts")
    longest = F.make_dt_interval(secs=F.lit(max_silence.total_seconds()).cast("decimal(18,6)"))

    def follow(batch: DataFrame, batch_id: int) -> None:
        seen = (batch.where(F.col("export_ts").isNotNull())
                .select("cluster_name", F.col("export_ts").alias("first_seen"), F.col("export_ts").alias("last_seen"))
                .distinct())
        version, folder = store.begin()
        joined_presence(store.read("presence", PRESENCE_SCHEMA).unionByName(seen), longest) \
            .write.parquet(f"{folder}/presence")
        presence = spark.read.schema(PRESENCE_SCHEMA).parquet(f"{folder}/presence")
        silences(presence, longest).write.parquet(f"{folder}/silences")
        store.publish(version, folder, ["presence", "silences"])

    stream = file_stream(spark, source, SCHEMAS["capacity_feed"], glob, max_files_per_trigger)
    run_available(stream, f"{state}/checkpoint", follow)
    return store.read("silences", SILENCE_SCHEMA)
