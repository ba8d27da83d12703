"""Streams over files landed in batches, with stops and restarts, end where
the batch datasets over the whole table end."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from compare import norm_rows
from poolscope.plans import compute
from poolscope.sources.tables import SCHEMAS, Tables, read_table
from poolscope.streaming import capacity as capacity_stream
from poolscope.streaming import chargeback as chargeback_stream
from poolscope.streaming import tags as tags_stream
from test_golden import frame


def land(df, folder, parts, key):
    """Write ``df`` as several files, one per bucket of ``key``, returning the buckets' paths."""
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i}"
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_capacity_feed_incremental_restarts(spark, roots):
    feed = read_table(spark, roots["odd"], "capacity_feed")
    work = tempfile.mkdtemp(prefix="feed-stream-", dir="/tmp")
    source = f"{work}/landing"
    # Newest exports land first, older ones later: late exports must not win.
    newest = feed.where(F.col("export_ts") >= F.lit("2025-06-20").cast("timestamp"))
    older = feed.where(F.col("export_ts") < F.lit("2025-06-20").cast("timestamp"))
    newest.coalesce(1).write.parquet(f"{source}/a")
    first = capacity_stream.capacity_feed_incremental(spark, source, f"{work}/state",
                                                      max_files_per_trigger=1)
    assert first.count() > 0
    older.repartition(3).write.parquet(f"{source}/b")
    newest.coalesce(1).write.parquet(f"{source}/c")  # the same rows land twice
    got = capacity_stream.capacity_feed_incremental(spark, source, f"{work}/state",
                                                    max_files_per_trigger=1)
    expected = capacity_stream.newest_export_per_cluster(feed)
    assert norm_rows(got.collect()) == norm_rows(expected.collect())


def test_cluster_tags_stream_matches_batch(spark, roots):
    tags = read_table(spark, roots["odd"], "tag_assignment")
    work = tempfile.mkdtemp(prefix="tags-stream-", dir="/tmp")
    source = f"{work}/landing"
    paths = land(tags, f"{work}/all", 4, "tag_name")
    for i, p in enumerate(paths):
        spark.read.parquet(p).write.parquet(f"{source}/b{i}")
        got = tags_stream.cluster_tags_stream(spark, source, f"{work}/state")
    assert norm_rows(got.collect()) == norm_rows(compute.cluster_tags(tags).collect())


def test_chargeback_ingest_and_totals(spark, roots):
    root = roots["odd"]
    t = Tables(spark, root)
    fact = t.chargeback_fact
    work = tempfile.mkdtemp(prefix="fact-stream-", dir="/tmp")
    source = f"{work}/landing"
    paths = land(fact, f"{work}/all", 3, "storage_tk")
    spark.read.parquet(paths[0]).write.parquet(f"{source}/p0")
    chargeback_stream.chargeback_stream_ingest(spark, source, f"{work}/table", f"{work}/state")
    chargeback_stream.chargeback_daily_stream_totals(spark, source, t.date_dim, f"{work}/totals")
    for i, p in enumerate(paths[1:], 1):
        spark.read.parquet(p).write.parquet(f"{source}/p{i}")
    spark.read.parquet(paths[0]).write.parquet(f"{source}/again")  # a landed copy
    stored = chargeback_stream.chargeback_stream_ingest(spark, source, f"{work}/table",
                                                        f"{work}/state")
    assert norm_rows(stored.collect()) == norm_rows(fact.distinct().collect())

    totals = chargeback_stream.chargeback_daily_stream_totals(spark, source, t.date_dim,
                                                              f"{work}/totals")
    end = (F.unix_date("day").cast("bigint") + 1) * 86400 * 1000000 + 72 * 3600 * 1000000
    on_time = (fact.join(t.date_dim, "date_tk")
               .where(F.unix_micros("loaded_at") <= end).select(*fact.columns).distinct())
    expected = chargeback_stream.daily_totals(on_time)
    assert norm_rows(totals.collect()) == norm_rows(expected.select(*totals.columns).collect())
    late = chargeback_stream.late_rows(spark, f"{work}/totals")
    expected_late = fact.distinct().subtract(on_time)
    assert norm_rows(late.collect()) == norm_rows(expected_late.collect())


def test_shortfall_alerts_once(spark, roots):
    feed = read_table(spark, roots["odd"], "capacity_feed")
    work = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    source = f"{work}/landing"
    feed.write.parquet(f"{source}/a")
    capacity_stream.capacity_shortfall_alerts(spark, source, f"{work}/state")
    feed.write.parquet(f"{source}/b")
    got = capacity_stream.capacity_shortfall_alerts(spark, source, f"{work}/state")
    expected = capacity_stream.shortfall_rows(feed)
    assert got.count() == expected.count() > 0
    assert norm_rows(got.collect()) == norm_rows(expected.collect())


def test_closed_days_follow_rows_that_land_later(spark, roots):
    t = Tables(spark, roots["odd"])
    work = tempfile.mkdtemp(prefix="closed-days-", dir="/tmp")
    source = f"{work}/landing"
    fact = t.chargeback_fact
    # Half of every day's rows land after the newest ones, which close nearly all days.
    second = F.pmod(F.xxhash64(*fact.columns), F.lit(2)) == 1
    for name, rows in (("a", fact.where(~second)), ("b", fact.where(second))):
        rows.write.parquet(f"{source}/{name}")
        totals = chargeback_stream.chargeback_daily_stream_totals(spark, source, t.date_dim,
                                                                  f"{work}/s")
    closed = chargeback_stream.closed_days(spark, f"{work}/s")
    newest = fact.select(F.max("loaded_at")).first()[0]
    passed = [d.date_tk for d in t.date_dim.collect()
              if dt.datetime.combine(d.day, dt.time()) + dt.timedelta(days=1, hours=72) < newest]
    expected = totals.where(F.col("date_tk").isin(passed)).collect()
    assert len(expected) > 0 and norm_rows(closed.collect()) == norm_rows(expected)


def test_first_batch_of_late_rows_only(spark):
    # Made-up rows: the first loaded ten days after its snapshot day, the second on that day.
    day = dt.date(2024, 1, 1)
    dates = frame(spark, "date_dim", [(1, day, 1)], ["date_tk", "day", "latest"])
    work = tempfile.mkdtemp(prefix="late-first-", dir="/tmp")
    columns = ["host_tk", "storage_tk", "date_tk", "mapped_by_vm", "provisioned_mb", "used_mb",
               "loaded_at"]
    found = []
    for k, loaded in enumerate((dt.datetime(2024, 1, 11), dt.datetime(2024, 1, 1, 12))):
        frame(spark, "chargeback_fact", [(1, 1, 1, 1, 1048576, None, loaded)], columns) \
            .write.parquet(f"{work}/landing/{k}")
        found.append(chargeback_stream.chargeback_daily_stream_totals(
            spark, f"{work}/landing", dates, f"{work}/s").collect())
    assert found[0] == [] and [tuple(r) for r in found[1]] == [(1, 1, 1, 1.0, None)]
    assert chargeback_stream.late_rows(spark, f"{work}/s").count() == 1
    assert chargeback_stream.closed_days(spark, f"{work}/s").collect() == found[1]


def test_silences_end_alike_in_any_order_of_landing(spark):
    # Made-up exports in hours after midnight. One batch per file, each in a run of its own.
    start = dt.datetime(2025, 3, 1)
    exports = {"steady": range(0, 241, 24), "gone": [0, 24], "back": [0, 24, 96, 240], "edge": [204], "once": [203]}
    rows = [(name, None, None, None, None, None, start + dt.timedelta(hours=h)) for name, hours in exports.items() for h in hours]
    expected = set()
    for name, hours in exports.items():
        for seen, back in zip(hours, [*hours[1:], None]):
            if (240 if back is None else back) - seen > 36:
                expected.add((name, *[None if h is None else start + dt.timedelta(hours=h) for h in (seen, seen + 36, back)]))
    order = random.Random(5)
    for _ in range(2):
        work = tempfile.mkdtemp(prefix="silences-", dir="/tmp")
        order.shuffle(rows)
        for k, part in enumerate((rows[::3], rows[1::3], rows[2::3] + rows[:4])):
            spark.createDataFrame(part, SCHEMAS["capacity_feed"]).coalesce(1).write.parquet(f"{work}/landing/{k}")
            got = capacity_stream.silent_clusters_stream(spark, f"{work}/landing", f"{work}/state").collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
