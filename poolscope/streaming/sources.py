"""Streaming sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.sources.store import read_if_written


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, with a declared schema.

    ``glob`` is a pattern below the folder, for example ``table.parque[t]``: it
    matches a table stored as one file and one stored as a folder of files."""
    reader = spark.readStream.format("parquet").schema(schema)
    if glob:
        folder = f"{folder.rstrip('/')}/{glob}"
    else:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now through ``handler`` and stop.

    Batches already committed in ``checkpoint`` are not processed again."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows that several steps of a batch read, computed once; lost parts are computed again."""
    kept = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def only_new(rows: DataFrame, existing: DataFrame | None, cols) -> DataFrame:
    """Rows not already present in ``existing`` (all ``cols`` equal, NULLs equal)."""
    if existing is None:
        return rows
    renamed = existing.select(*[F.col(c).alias(f"__e_{c}") for c in cols])
    cond = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(f"__e_{c}"))
        cond = part if cond is None else cond & part
    return rows.join(renamed, cond, "left_anti")


def append_new(spark: SparkSession, rows: DataFrame, table: str, schema: T.StructType,
               day: str) -> list:
    """Append rows not yet in ``table`` (exact match on every column, NULLs equal).

    The table is partitioned by ``day``, a column with one value per day, and only
    the days of ``rows`` are read.  Returns those days, whether or not they
    gained a row."""
    columns = schema.fieldNames()
    with kept_on_disk(rows.select(*columns).distinct()) as new:
        days = [r[0] for r in new.select(day).distinct().collect()]
        if days:
            existing = read_if_written(spark, table, schema)
            if existing is not None:
                existing = existing.where(F.col(day).isin(days))
            only_new(new, existing, columns).write.mode("append").partitionBy(day).parquet(table)
    return days
