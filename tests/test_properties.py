"""Properties of the skew-safe operators against brute force on generated rows."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from poolscope.operators.relational import drop_all_duplicates, newest_per_key

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                       T.StructField("ts", T.TimestampType())])
rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                                   st.sampled_from(["x", "y", None]),
                                   st.integers(0, 3).map(lambda h: dt.datetime(2024, 1, 1, h))),
                         max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 4))
def test_drop_all_duplicates(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = sorted(map(tuple, drop_all_duplicates(df, "k").collect()), key=repr)
    counts = Counter(r[0] for r in rows)
    expected = sorted((r for r in rows if counts[r[0]] == 1), key=repr)
    assert got == expected
    again = sorted(map(tuple, drop_all_duplicates(drop_all_duplicates(df, "k"), "k").collect()),
                   key=repr)
    assert again == got


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 4))
def test_newest_per_key(spark, rows, parts):
    rows = [r for r in rows if r[0] is not None]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = sorted(map(tuple, newest_per_key(df, ["k"], "ts", ["v"]).select("k", "v", "ts")
                     .collect()), key=repr)
    expected = []
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        newest = max(r[2] for r in mine)
        cands = sorted((r for r in mine if r[2] == newest),
                       key=lambda r: (r[1] is not None, r[1] or ""))
        expected.append(cands[0])
    assert got == sorted(expected, key=repr)


def test_results_do_not_depend_on_partitioning(spark, roots):
    from compare import norm_rows
    from poolscope.plans import compute, storage
    from poolscope.sources.tables import Tables
    t = Tables(spark, roots["odd"])
    host_hw, vms = t.host_hw, t.vm_inventory
    base = norm_rows(compute.cluster_audit(host_hw, vms).collect())
    for n in (1, 7):
        shuffled = norm_rows(compute.cluster_audit(host_hw.repartition(n), vms.repartition(n))
                             .collect())
        assert shuffled == base
    base = norm_rows(storage.storage_by_tier(t.chargeback_fact, t.host_dim, t.storage_dim,
                                             t.date_dim, t.vm_cluster).collect())
    again = storage.storage_by_tier(t.chargeback_fact.repartition(5), t.host_dim, t.storage_dim,
                                    t.date_dim, t.vm_cluster.repartition(3))
    assert norm_rows(again.collect()) == base


def test_every_feed_row_reaches_the_report(spark, roots):
    import datetime as dt

    from pyspark.sql import functions as F

    from poolscope.plans import compute
    from poolscope.sources.tables import Tables
    t = Tables(spark, roots["odd"])
    cap = compute.capacity_clean(t.capacity_feed)
    report = compute.cluster_report(t.host_hw, t.vm_inventory, t.capacity_feed, t.tag_assignment,
                                    dt.date(2024, 1, 31))
    keys = ["cluster_base", "functionality", "mem_allocable_gb", "stg_allocable_gb", "vcpu_density"]
    left = cap.withColumnRenamed("datacenter", "dc").select(*keys, "dc").alias("l")
    right = report.select(*keys, "dc").alias("r")
    cond = None
    for k in keys + ["dc"]:
        part = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = part if cond is None else cond & part
    assert left.join(right, cond, "left_anti").count() == 0


def test_early_deduplication_keeps_the_storage_map(spark, roots):
    import datetime as dt

    from pyspark.sql import functions as F

    from compare import norm_rows
    from poolscope.functions.names import short_hostname, with_split_name
    from poolscope.plans import storage
    from poolscope.sources.tables import Tables
    t = Tables(spark, roots["odd"])
    hs = storage.host_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim)
    vc = with_split_name(t.vm_cluster.withColumn("host_key", short_hostname("host_name")),
                         "cluster_name")
    naive = (vc.join(hs, vc["host_key"] == hs["host_name"])
             .select("cluster_base", "cluster_suffix", "allocated_tb", "used_tb", "array_name",
                     "tier").distinct()
             .withColumn("date_update", F.lit("01.31.2024")))
    fast = storage.cluster_storage(t.chargeback_fact, t.host_dim, t.storage_dim, t.date_dim,
                                   t.vm_cluster, dt.date(2024, 1, 31))
    assert norm_rows(fast.collect()) == norm_rows(naive.collect())
