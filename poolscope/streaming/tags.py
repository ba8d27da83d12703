"""The widened cluster tag table kept current from a stream of tag assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.functions.names import with_split_name
from poolscope.plans.compute import CLUSTER_ENTITY_TYPE, TAG_COLUMNS, TAG_VALUES, TAGS_COLUMNS
from poolscope.sources.store import VersionedStore
from poolscope.sources.tables import SCHEMAS
from poolscope.streaming.sources import file_stream, run_available

STATE_SCHEMA = T.StructType([T.StructField("entity", T.StringType())] +
                            [T.StructField(c, T.StringType()) for c in TAG_COLUMNS])


def cluster_tags_stream(spark: SparkSession, source: str, state: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per cluster entity, the greatest text of each of the four tags seen so far.

    The per-entity maxima are a streaming aggregation whose state lives in
    the checkpoint; each batch's updated entities are merged into the
    current table, so no entity ever has two rows."""
    store = VersionedStore(spark, f"{state}/current")
    tags = file_stream(spark, source, SCHEMAS["tag_assignment"], glob, max_files_per_trigger)
    lowered = F.lower("tag_name")
    wide = (tags.where(F.lower("entity_type") == CLUSTER_ENTITY_TYPE.lower())
            .groupBy("entity")
            .agg(*[F.max(F.when(lowered == v.lower(), F.col("tag_name"))).alias(n)
                   for v, n in zip(TAG_VALUES, TAG_COLUMNS)]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Each column is a running maximum, so merging is idempotent and
        # independent of the order batches are applied in.
        rows = batch.select("entity", *TAG_COLUMNS)
        store.update(lambda current: current.unionByName(rows).groupBy("entity")
                     .agg(*[F.max(c).alias(c) for c in TAG_COLUMNS]), STATE_SCHEMA)

    run_available(wide, f"{state}/checkpoint", upsert, output_mode="update")
    return with_split_name(store.read("data", STATE_SCHEMA), "entity").select(*TAGS_COLUMNS)
