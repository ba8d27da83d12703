"""Parquet tables that are replaced atomically, as a whole.

A store folder holds numbered versions.  Each version is a folder with one
or more named datasets, written in full before a one-row commit record is
appended to ``<store>/commits``.  Readers resolve the newest commit record
and read that version, so they see either the previous version or the new
one, never a mix, and a failed write leaves the previous version current.
Old versions are left in place for readers still holding them; nothing is
deleted.  One writer per store at a time is assumed, as for a scheduled job.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("datasets", T.ArrayType(T.StringType()), False),
    T.StructField("committed_at", T.TimestampType(), False),
])


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``; None where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedStore:
    """A folder of atomically replaced named datasets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def current(self):
        """The newest commit record as a Row, or None before the first commit."""
        log = read_if_written(self.spark, self._commits, COMMIT_SCHEMA)
        if log is None:
            return None
        rows = log.orderBy(F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def begin(self) -> tuple[int, str]:
        """Number and folder of the next version; write datasets under the
        folder, then ``publish`` them."""
        head = self.current()
        version = (head.version + 1) if head else 1
        return version, f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def publish(self, version: int, folder: str, names) -> int:
        """Make the datasets written under ``folder`` the current version, in one step."""
        record = self.spark.createDataFrame(
            [(version, folder, sorted(names), _dt.datetime.now(_dt.timezone.utc)
              .replace(tzinfo=None))], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self._commits)
        return version

    def commit(self, datasets: dict[str, DataFrame], partition_by: dict | None = None) -> int:
        """Write every dataset into a new version, then make it current in one step."""
        version, folder = self.begin()
        for name, df in datasets.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{folder}/{name}")
        return self.publish(version, folder, datasets)

    def read(self, name: str = "data", schema: T.StructType | None = None) -> DataFrame | None:
        """A dataset of the current version; None when nothing is committed."""
        head = self.current()
        if head is None or name not in head.datasets:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{head.folder}/{name}")

    def update(self, change: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
        """Keep one table, "data", in this store: write ``change`` of its current rows as the
        next version and return that. Interrupted before the commit, it leaves the old rows."""
        self.commit({"data": change(self.read("data", schema)).select(*schema.fieldNames())})
        return self.read("data", schema)


def replacing(column: str, values: Sequence, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A change after which ``rows`` are all rows that have one of ``values`` in ``column``."""
    given = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return lambda current: current.where(~given).unionByName(rows)
