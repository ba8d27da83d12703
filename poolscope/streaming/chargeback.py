"""Streaming ingestion of chargeback rows and daily totals with late-row handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.functions.units import sum_mb_as_tb
from poolscope.sources.store import VersionedStore, read_if_written, replacing
from poolscope.sources.tables import SCHEMAS
from poolscope.streaming.sources import append_new, file_stream, kept_on_disk, run_available

FACT_SCHEMA = SCHEMAS["chargeback_fact"]
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
TOTALS_SCHEMA = T.StructType([
    T.StructField("date_tk", T.LongType()), T.StructField("storage_tk", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("provisioned_tb", T.DoubleType()),
    T.StructField("used_tb", T.DoubleType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("newest_load", T.LongType())])
MICROS_PER_DAY = 86400 * 1_000_000
MICROS_PER_HOUR = 3600 * 1_000_000


def chargeback_stream_ingest(spark: SparkSession, source: str, table: str, state: str,
                             glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Append streamed chargeback rows into ``table`` partitioned by date_tk,
    each distinct row once however often it lands or a batch is replayed."""
    def append(batch: DataFrame, batch_id: int) -> None:
        append_new(spark, batch, table, FACT_SCHEMA, "date_tk")

    stream = file_stream(spark, source, FACT_SCHEMA, glob, max_files_per_trigger)
    run_available(stream, f"{state}/checkpoint", append)
    stored = read_if_written(spark, table, FACT_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return stored.select(*FACT_COLUMNS)


def _deadlines(date_dim: DataFrame, allowed_delay_hours: float) -> DataFrame:
    """Per snapshot date: the end of its day (24:00 UTC) plus the allowed delay,
    in microseconds."""
    end = (F.unix_date("day").cast("bigint") + 1) * F.lit(MICROS_PER_DAY)
    return date_dim.select(
        "date_tk", (end + F.lit(int(allowed_delay_hours * MICROS_PER_HOUR))).alias("__deadline"))


def daily_totals(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("date_tk", "storage_tk")
            .agg(F.count(F.lit(1)).alias("rows"),
                 sum_mb_as_tb("provisioned_mb").alias("provisioned_tb"),
                 sum_mb_as_tb("used_mb").alias("used_tb")))


def chargeback_daily_stream_totals(spark: SparkSession, source: str, date_dim: DataFrame,
                                   state: str, allowed_delay_hours: float = 72.0,
                                   glob: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily totals per (date, array) over rows loaded within the allowed delay
    after their snapshot day; later rows go once each to ``state/late``.

    Rows of both kinds are stored once each, partitioned by date.  The totals of the dates
    a batch touches are recomputed and replaced.  Once the newest load seen
    lies past a day's deadline, the day's totals are also published in the
    table of closed days (``closed_days``); on-time rows that land after that
    correct them there.  Returns the totals table."""
    deadlines = _deadlines(date_dim, allowed_delay_hours)
    on_time_path, progress_path = f"{state}/on_time", f"{state}/progress"
    totals, closed = VersionedStore(spark, f"{state}/totals"), VersionedStore(spark, f"{state}/closed")

    def process(batch: DataFrame, batch_id: int) -> None:
        on_time = F.coalesce(F.unix_micros("loaded_at") <= F.col("__deadline"), F.lit(False))
        with kept_on_disk(batch.select(*FACT_COLUMNS).join(deadlines, "date_tk", "left")) as rows:
            append_new(spark, rows.where(~on_time), f"{state}/late", FACT_SCHEMA, "date_tk")
            touched = append_new(spark, rows.where(on_time), on_time_path, FACT_SCHEMA, "date_tk")
            newest = _newest_load(rows.select(F.unix_micros("loaded_at").alias("newest_load")))
        if touched:
            stored = spark.read.schema(FACT_SCHEMA).parquet(on_time_path)
            anew = daily_totals(stored.where(F.col("date_tk").isin(touched)))
            totals.update(replacing("date_tk", touched, anew), TOTALS_SCHEMA)
        before = _newest_load(read_if_written(spark, progress_path, PROGRESS_SCHEMA))
        newest = max(before, newest)
        passed = F.col("__deadline") < newest
        changed = (F.col("__deadline") >= before) | F.col("date_tk").isin(touched)
        # At most one value per day of the calendar.
        due = [r.date_tk for r in deadlines.where(passed & changed).select("date_tk").collect()]
        if due:
            final = totals.read("data", TOTALS_SCHEMA).where(F.col("date_tk").isin(due))
            closed.update(replacing("date_tk", due, final), TOTALS_SCHEMA)
        # Written last: a batch that stops before this finds the same days due again.
        spark.createDataFrame([(newest,)], PROGRESS_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(progress_path)

    stream = file_stream(spark, source, FACT_SCHEMA, glob, max_files_per_trigger)
    run_available(stream, f"{state}/checkpoint", process)
    return totals.read("data", TOTALS_SCHEMA)


def _newest_load(loads: DataFrame | None) -> int:
    """The greatest load time in microseconds; 0 where nothing was loaded."""
    found = loads.agg(F.max("newest_load")).first()[0] if loads is not None else None
    return found or 0


def closed_days(spark: SparkSession, state: str) -> DataFrame:
    """Totals of the days whose deadline has passed."""
    return VersionedStore(spark, f"{state}/closed").read("data", TOTALS_SCHEMA)


def late_rows(spark: SparkSession, state: str) -> DataFrame:
    """Rows set aside as late by ``chargeback_daily_stream_totals``."""
    found = read_if_written(spark, f"{state}/late", FACT_SCHEMA)
    if found is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return found.select(*FACT_COLUMNS)
