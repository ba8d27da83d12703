"""Jobs: atomic publication, reloads that fail cleanly, histories, merges,
feed validation and delimited files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import norm_rows
from poolscope.plans import compute, jobs, storage
from poolscope.plans.capacity import validate_feed
from poolscope.sources.delimited import read_delimited, write_delimited
from poolscope.sources.store import VersionedStore, replacing
from poolscope.sources.tables import SCHEMAS, Tables

AS_OF = dt.date(2024, 1, 31)


def scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_compute_report_job_publishes_together(spark, roots):
    t = Tables(spark, roots["odd"])
    out = scratch("report-job-")
    first = jobs.compute_report_job(spark, t.host_hw, t.vm_inventory, t.capacity_feed,
                                    t.tag_assignment, AS_OF, f"{out}/report", f"{out}/tags")
    expected = compute.cluster_report(t.host_hw, t.vm_inventory, t.capacity_feed,
                                      t.tag_assignment, AS_OF)
    assert norm_rows(first.collect()) == norm_rows(expected.collect())
    later = dt.date(2024, 2, 1)
    jobs.compute_report_job(spark, t.host_hw, t.vm_inventory, t.capacity_feed, t.tag_assignment,
                            later, f"{out}/report", f"{out}/tags")
    store = VersionedStore(spark, f"{out}/report")
    assert store.current().version == 2
    assert sorted(store.current().datasets) == sorted(jobs.REPORT_DATASETS)
    assert {r.date_update for r in store.read("cluster_report").collect()} == {"2024-02-01"}
    audit = store.read("cluster_audit")
    assert audit.columns == list(compute.AUDIT_COLUMNS)
    assert norm_rows(audit.collect()) == norm_rows(
        compute.cluster_audit(t.host_hw, t.vm_inventory).collect())
    tags = read_delimited(spark, f"{out}/tags", compute.cluster_tags(t.tag_assignment).schema,
                          null_tokens=("",))
    assert tags.count() == compute.cluster_tags(t.tag_assignment).count()


def test_storage_map_job_and_failed_reload(spark, roots):
    t = Tables(spark, roots["odd"])
    out = scratch("storage-job-")
    target = f"{out}/table"
    loaded = jobs.storage_map_job(spark, t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                  t.vm_cluster, AS_OF, f"{out}/file", target)
    expected = storage.cluster_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                       t.vm_cluster, AS_OF)
    assert norm_rows(loaded.collect()) == norm_rows(expected.collect())
    # A staged file with a missing column changes nothing.
    write_delimited(expected.drop("tier"), f"{out}/bad", "csv")
    with pytest.raises(ValueError):
        jobs.reload_from_file(spark, f"{out}/bad", target)
    # A line that does not load leaves the previous rows too.
    broken = expected.withColumn("used_tb", F.lit("lots"))
    write_delimited(broken, f"{out}/broken", "csv")
    with pytest.raises(Exception):
        jobs.reload_from_file(spark, f"{out}/broken", target)
    after = VersionedStore(spark, target).read("data")
    assert norm_rows(after.collect()) == norm_rows(expected.collect())


def test_histories_replace_a_rerun_date(spark, roots):
    t = Tables(spark, roots["sf0.001"])
    out = scratch("history-")
    dates = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    jobs.cluster_storage_history(spark, t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                 t.vm_cluster, dates, f"{out}/h", f"{out}/s1")
    again = jobs.cluster_storage_history(spark, t.chargeback_fact, t.host_dim, t.storage_dim,
                                         t.date_dim, t.vm_cluster, [dates[0]], f"{out}/h",
                                         f"{out}/s2")
    one = storage.cluster_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                  t.vm_cluster, dates[0])
    assert again.count() == 2 * one.count()
    assert again.select("date_update").distinct().count() == 2
    rep = jobs.cluster_report_history(spark, t.host_hw, t.vm_inventory, t.capacity_feed,
                                      t.tag_assignment, dates + [dates[1]], f"{out}/r", f"{out}/s3")
    base = compute.cluster_report(t.host_hw, t.vm_inventory, t.capacity_feed, t.tag_assignment,
                                  dates[0])
    assert rep.count() == 2 * base.count()
    assert dict(rep.groupBy("date_update").count().collect()) == {
        "2024-01-31": base.count(), "2024-02-29": base.count()}


def split(df, parts, seed):
    return df.randomSplit([1.0] * parts, seed)


def test_merges_are_order_independent_and_idempotent(spark, roots):
    t = Tables(spark, roots["odd"])
    for merge, table, key in ((jobs.merge_host_hw, t.host_hw, "host_name"),
                              (jobs.merge_vm_inventory, t.vm_inventory, "vm_uuid")):
        whole = merge(None, table)
        a, b, c = split(table, 3, 11)
        current = None
        for batch in (c, a, b, a):
            current = merge(current, batch)
        assert norm_rows(current.collect()) == norm_rows(whole.collect())
        assert whole.count() == whole.select(key).distinct().count()


def test_vm_merge_rejects(spark, roots):
    t = Tables(spark, roots["odd"])
    out = scratch("vm-merge-")
    cur = jobs.upsert_vm_inventory(spark, t.vm_inventory, f"{out}/cur", f"{out}/rej", "b1")
    cur = jobs.upsert_vm_inventory(spark, t.vm_inventory, f"{out}/cur", f"{out}/rej", "b1")
    rejects = spark.read.parquet(f"{out}/rej")
    assert rejects.count() == t.vm_inventory.where("vm_uuid IS NULL").count()
    assert cur.count() == t.vm_inventory.select("vm_uuid").dropna().distinct().count()


def test_feed_validation_partitions_rows(spark, roots):
    feed = Tables(spark, roots["odd"]).capacity_feed
    good, bad = validate_feed(feed)
    assert good.count() + bad.count() == feed.count()
    assert bad.where(F.size("failing_fields") == 0).count() == 0
    assert good.columns == SCHEMAS["capacity_feed"].fieldNames()
    assert dict(good.dtypes)["mem_allocable_bytes"] == "double"
    # Each quarantined row keeps its text unchanged.
    assert bad.drop("failing_fields").exceptAll(feed).count() == 0


def test_delimited_formats(spark, roots):
    feed = Tables(spark, roots["odd"]).capacity_feed
    out = scratch("delimited-")
    with pytest.raises(ValueError):
        write_delimited(feed, f"{out}/x", "xlsx")
    with pytest.raises(ValueError):
        read_delimited(spark, f"{out}/x", SCHEMAS["capacity_feed"], "parquet")
    write_delimited(feed, f"{out}/csv", "csv")
    back = read_delimited(spark, f"{out}/csv", SCHEMAS["capacity_feed"], "csv", null_tokens=("",))
    expected = feed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c != "export_ts"
                             else F.col(c) for c in feed.columns])
    assert norm_rows(back.collect()) == norm_rows(expected.collect())
    os.makedirs(f"{out}/bad")
    # Made-up lines for the test: the second has one field too many.
    with open(f"{out}/bad/x.tsv", "w") as fh:
        fh.write("a\tb\n1\t2\n3\t4\t5\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    with pytest.raises(Exception):
        read_delimited(spark, f"{out}/bad", schema).collect()


def test_read_capacity_feed_formats(spark, roots):
    from poolscope.plans.jobs import read_capacity_feed
    feed = Tables(spark, roots["odd"]).capacity_feed
    out = scratch("feed-formats-")
    feed.write.json(f"{out}/json")
    feed.write.parquet(f"{out}/parquet")
    assert norm_rows(read_capacity_feed(spark, f"{out}/json", "json").collect()) == \
        norm_rows(feed.collect())
    assert norm_rows(read_capacity_feed(spark, f"{out}/parquet").collect()) == \
        norm_rows(feed.collect())
    with pytest.raises(ValueError):
        read_capacity_feed(spark, f"{out}/json", "xml")


def test_bucketed_merges_match_one_shot(spark, roots):
    t = Tables(spark, roots["odd"])
    out = scratch("bucketed-")
    a, b, c = split(t.host_hw, 3, 5)
    for batch in (b, a, c, a):
        current = jobs.upsert_host_hw(spark, batch, f"{out}/hosts")
    assert norm_rows(current.collect()) == norm_rows(jobs.merge_host_hw(None, t.host_hw).collect())
    x, y = split(t.vm_inventory, 2, 9)
    jobs.upsert_vm_inventory(spark, y, f"{out}/vms", f"{out}/rej", "y")
    vms = jobs.upsert_vm_inventory(spark, x, f"{out}/vms", f"{out}/rej", "x")
    assert norm_rows(vms.collect()) == norm_rows(jobs.merge_vm_inventory(None, t.vm_inventory)
                                                 .collect())
    assert spark.read.parquet(f"{out}/rej").count() == t.vm_inventory.where("vm_uuid IS NULL").count()


def test_interrupted_merge_keeps_every_row(spark, monkeypatch):
    # Made-up readings: the second merge stops after its rows are written, before its commit.
    store = VersionedStore(spark, scratch("interrupted-"))
    schema = spark.createDataFrame([], "k int, v int").schema
    first = spark.createDataFrame([(k, 1) for k in range(20)], schema)
    batch = spark.createDataFrame([(k, 2) for k in range(5)], schema)

    def newest(rows):
        return lambda current: current.unionByName(rows).groupBy("k").agg(F.max("v").alias("v"))

    store.update(newest(first), schema)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            store.update(newest(batch), schema)
    assert sorted(store.read("data", schema).collect()) == [(k, 1) for k in range(20)]
    again = store.update(newest(batch), schema)
    assert sorted(again.collect()) == [(k, 2 if k < 5 else 1) for k in range(20)]


def test_values_replaced_by_no_rows_become_empty(spark):
    rows = spark.createDataFrame([("2024-01-31", 1), ("2024-02-29", 2), (None, 3)], "day string, v int")
    store = VersionedStore(spark, scratch("emptied-"))
    assert store.read("data", rows.schema).count() == 0
    store.update(replacing("day", ["2024-01-31", "2024-02-29"], rows), rows.schema)
    left = store.update(replacing("day", ["2024-01-31"], rows.limit(0)), rows.schema)
    assert sorted(map(tuple, left.collect()), key=str) == [("2024-02-29", 2), (None, 3)]
    assert store.update(replacing("day", ["2024-02-29"], rows.limit(0)), rows.schema).count() == 1


def test_history_without_run_dates_is_the_stored_history(spark, roots):
    t = Tables(spark, roots["sf0.001"])
    out = scratch("history-kept-")
    args = (t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim, t.vm_cluster)
    first = jobs.cluster_storage_history(spark, *args, [AS_OF], f"{out}/h", f"{out}/s1")
    kept = jobs.cluster_storage_history(spark, *args, [], f"{out}/h", f"{out}/s2")
    assert norm_rows(kept.collect()) == norm_rows(first.collect()) != []
