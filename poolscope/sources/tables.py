"""Input tables of the capacity data set.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the inputs, in column order.
SCHEMAS = {
    "host_hw": _schema(("host_name", S), ("vcenter", S), ("cluster_name", S), ("model", S),
                       ("cpu_model", S), ("memory_gb", D), ("evc", S), ("collected_at", TS)),
    "vm_inventory": _schema(("vm_name", S), ("vm_uuid", S), ("host_name", S),
                            ("is_active", I), ("collected_at", TS)),
    "tag_assignment": _schema(("entity", S), ("entity_type", S), ("tag_name", S), ("category", S)),
    "capacity_feed": _schema(("cluster_name", S), ("functionality", S),
                             ("mem_allocable_bytes", S), ("stg_allocable_bytes", S),
                             ("vcpu_density", S), ("datacenter", S), ("export_ts", TS)),
    "host_dim": _schema(("host_tk", L), ("host_name", S)),
    "storage_dim": _schema(("storage_tk", L), ("array_name", S), ("tier", S), ("family", S),
                           ("microcode_version", S), ("storage_name", S)),
    "date_dim": _schema(("date_tk", L), ("day", DT), ("latest", I)),
    "chargeback_fact": _schema(("host_tk", L), ("storage_tk", L), ("date_tk", L),
                               ("mapped_by_vm", I), ("provisioned_mb", L), ("used_mb", L),
                               ("loaded_at", TS)),
    "vm_storage": _schema(("vm_name", S), ("vm_allocated_tb", D)),
    "vm_cluster": _schema(("vm_name", S), ("host_name", S), ("cluster_name", S)),
    "vm_placement_log": _schema(("vm_name", S), ("host_name", S), ("cluster_name", S), ("collected_at", TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, with its declared column order."""
    df = spark.read.parquet(table_path(root, name))
    if name in SCHEMAS:
        df = df.select(*SCHEMAS[name].fieldNames())
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).host_hw``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
