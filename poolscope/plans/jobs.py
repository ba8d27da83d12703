"""Whole jobs: the compute report publication, the storage map load, run
histories, current-state merges and feed validation.

Each job writes its outputs to folders it is given and returns the rows a
reader would now see.  Intermediate results are written and read back
rather than cached, so a lost executor costs at most the stage in flight.
"""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.operators.relational import newest_per_key
from poolscope.plans import compute, storage
from poolscope.plans.capacity import validate_feed
from poolscope.sources.delimited import read_delimited, write_delimited
from poolscope.sources.store import VersionedStore, replacing
from poolscope.sources.tables import SCHEMAS

REPORT_DATASETS = ("cluster_report", "cluster_audit", "capacity_clean")


def compute_report_job(spark: SparkSession, host_hw: DataFrame, vm_inventory: DataFrame,
                       capacity_feed: DataFrame, tag_assignment: DataFrame, as_of: _dt.date,
                       report_store: str, tags_file: str) -> DataFrame:
    """Build the audit, the typed capacity export and the tag table, publish
    report, audit and capacity together as one new version of
    ``report_store``, write the tags as a tab-separated file with a header
    (replacing the last one), and return the published report."""
    store = VersionedStore(spark, report_store)
    version, folder = store.begin()
    compute.cluster_audit(host_hw, vm_inventory).write.parquet(f"{folder}/cluster_audit")
    compute.capacity_clean(capacity_feed).write.parquet(f"{folder}/capacity_clean")
    compute.cluster_tags(tag_assignment).write.parquet(f"{folder}/cluster_tags")
    audit = spark.read.parquet(f"{folder}/cluster_audit")
    capacity = spark.read.parquet(f"{folder}/capacity_clean")
    tags = spark.read.parquet(f"{folder}/cluster_tags")
    compute.cluster_report_from(audit, capacity, tags, as_of) \
        .write.parquet(f"{folder}/cluster_report")
    write_delimited(tags, tags_file, "tsv")
    store.publish(version, folder, REPORT_DATASETS)
    return store.read("cluster_report")


def read_report(spark: SparkSession, report_store: str, name: str = "cluster_report") -> DataFrame:
    """One dataset of the currently published report."""
    return VersionedStore(spark, report_store).read(name)


def storage_map_job(spark: SparkSession, chargeback_fact: DataFrame, host_dim: DataFrame,
                    storage_dim: DataFrame, date_dim: DataFrame, vm_cluster: DataFrame,
                    as_of: _dt.date, staged_file: str, target_store: str) -> DataFrame:
    """Build the cluster-to-array map, stage it as a comma-separated file with a
    header (replacing the last one), then replace the target table's whole
    content with the file's rows in one step. Returns the table's content."""
    rows = storage.cluster_storage(chargeback_fact, host_dim, storage_dim, date_dim, vm_cluster,
                                   as_of)
    write_delimited(rows, staged_file, "csv")
    return reload_from_file(spark, staged_file, target_store)


def _cluster_storage_schema():
    return T.StructType([
        T.StructField("cluster_base", T.StringType()), T.StructField("cluster_suffix", T.StringType()),
        T.StructField("allocated_tb", T.DoubleType()), T.StructField("used_tb", T.DoubleType()),
        T.StructField("array_name", T.StringType()), T.StructField("tier", T.StringType()),
        T.StructField("date_update", T.StringType())])


def reload_from_file(spark: SparkSession, staged_file: str, target_store: str,
                     null_tokens=()) -> DataFrame:
    """Replace the target table's content with a staged comma-separated file.

    Columns match by name and an unquoted empty field loads as NULL; a file
    whose header names other columns than the table's fails before anything
    changes, as does any line that does not
    load.  The new content becomes visible in one commit."""
    store = VersionedStore(spark, target_store)
    schema = _cluster_storage_schema()
    current = store.read("data")
    if current is not None:
        schema = current.schema
    header = spark.read.option("header", True).csv(staged_file).columns
    if sorted(header) != sorted(schema.fieldNames()):
        raise ValueError(f"file columns {header} differ from table columns {schema.fieldNames()}")
    by_file = T.StructType([schema[c] for c in header])
    rows = read_delimited(spark, staged_file, by_file, "csv", null_tokens).select(
        *schema.fieldNames())
    store.commit({"data": rows})
    return store.read("data")


def _run_history(spark: SparkSession, undated: DataFrame, columns, run_dates, fmt: str,
                 history: str, staging: str) -> DataFrame:
    """Replace the rows of every run date in ``history`` and return the whole history.

    The rows do not depend on the run date, so they are built once, written to
    ``staging`` and stamped per date.  A date run again holds only its new rows,
    also when there are none."""
    undated.write.mode("overwrite").parquet(staging)
    base = spark.read.parquet(staging)
    schema = base.withColumn("date_update", F.lit("")).select(*columns).schema
    store = VersionedStore(spark, history)
    if not run_dates:
        return store.read("data", schema)
    stamps = sorted({d.strftime(fmt) for d in run_dates})
    dated = base.withColumn("date_update", F.explode(F.lit(stamps))).select(*columns)
    return store.update(replacing("date_update", stamps, dated), schema)


def cluster_report_history(spark: SparkSession, host_hw: DataFrame, vm_inventory: DataFrame,
                           capacity_feed: DataFrame, tag_assignment: DataFrame,
                           run_dates: list[_dt.date] | tuple, history: str,
                           staging: str) -> DataFrame:
    """Keep one cluster report per run date in ``history``; a date run again replaces only its own rows."""
    undated = compute.cluster_report(host_hw, vm_inventory, capacity_feed, tag_assignment,
                                     _dt.date(1970, 1, 1)).drop("date_update")
    return _run_history(spark, undated, compute.REPORT_COLUMNS, run_dates, "%Y-%m-%d", history,
                        staging)


def cluster_storage_history(spark: SparkSession, chargeback_fact: DataFrame, host_dim: DataFrame,
                            storage_dim: DataFrame, date_dim: DataFrame, vm_cluster: DataFrame,
                            run_dates: list[_dt.date] | tuple, history: str,
                            staging: str) -> DataFrame:
    """Keep one cluster-to-array map per run date in ``history``; rerunning a date replaces only that date."""
    undated = storage.cluster_storage(chargeback_fact, host_dim, storage_dim, date_dim,
                                      vm_cluster, _dt.date(1970, 1, 1)).drop("date_update")
    return _run_history(spark, undated, storage.CLUSTER_STORAGE_COLUMNS, run_dates, "%m.%d.%Y",
                        history, staging)


HOST_CURRENT_COLUMNS = ("host_name", "vcenter", "cluster_name", "model", "cpu_model",
                        "memory_gb", "evc", "collected_at")
VM_CURRENT_COLUMNS = ("vm_uuid", "vm_name", "host_name", "is_active", "collected_at")


def merge_host_hw(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current host state after merging ``batch``: one row per lower-cased host
    name, newest collection winning, ties to the smallest hardware tuple.

    The choice is a minimum over a total order, so merging is idempotent and
    independent of batch order and split."""
    rows = batch.withColumn("host_name", F.lower("host_name")).select(*HOST_CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*HOST_CURRENT_COLUMNS).unionByName(rows)
    return newest_per_key(rows, ["host_name"], "collected_at",
                          ["vcenter", "cluster_name", "model", "cpu_model", "memory_gb", "evc"]) \
        .select(*HOST_CURRENT_COLUMNS)


HOST_CURRENT_SCHEMA = T.StructType([SCHEMAS["host_hw"][c] for c in HOST_CURRENT_COLUMNS])
VM_CURRENT_SCHEMA = T.StructType([SCHEMAS["vm_inventory"][c] for c in VM_CURRENT_COLUMNS])


def upsert_host_hw(spark: SparkSession, batch: DataFrame, current_table: str) -> DataFrame:
    """Merge a batch of host rows into the current-state table and return it."""
    return VersionedStore(spark, current_table).update(lambda current: merge_host_hw(current, batch),
                                                       HOST_CURRENT_SCHEMA)


def merge_vm_inventory(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current VM state after merging ``batch``: one row per uuid, newest
    collection winning, ties to the smallest (name, host, active) with a
    NULL host first. Rows without a uuid are not merged."""
    rows = batch.where(F.col("vm_uuid").isNotNull()).select(*VM_CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*VM_CURRENT_COLUMNS).unionByName(rows)
    return newest_per_key(rows, ["vm_uuid"], "collected_at",
                          ["vm_name", "host_name", "is_active"]).select(*VM_CURRENT_COLUMNS)


def upsert_vm_inventory(spark: SparkSession, batch: DataFrame, current_table: str,
                        rejects: str, batch_id: str) -> DataFrame:
    """Merge a batch of VM records into the current-state table; records with no uuid go
    unchanged to ``rejects`` under the batch's id, so a re-merged batch
    replaces its own rejects. Returns the current table."""
    (batch.where(F.col("vm_uuid").isNull()).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(rejects))
    return VersionedStore(spark, current_table).update(lambda current: merge_vm_inventory(current, batch),
                                                       VM_CURRENT_SCHEMA)


def ingest_capacity_feed(spark: SparkSession, capacity_feed: DataFrame, good_path: str,
                         quarantine_path: str) -> DataFrame:
    """Validate landed exports: typed good rows to ``good_path``, failing rows
    unchanged with their failing field names to ``quarantine_path``.
    Returns the good rows as written."""
    good, bad = validate_feed(capacity_feed)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(good_path)


def read_feed_file(spark: SparkSession, path: str, fmt: str = "tsv", null_tokens=None) -> DataFrame:
    """Capacity exports landed as a delimited file, read with the feed's schema."""
    kwargs = {} if null_tokens is None else {"null_tokens": null_tokens}
    return read_delimited(spark, path, SCHEMAS["capacity_feed"], fmt, **kwargs)


def read_capacity_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed capacity exports in any of the formats they arrive in: Parquet,
    JSON lines, or tab- or comma-separated text. Numbers stay text, as the
    feed sends them; typing is the job of the datasets that read them."""
    schema = SCHEMAS["capacity_feed"]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return read_feed_file(spark, path, fmt)
