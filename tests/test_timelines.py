"""Hand-worked cases of datasets over time. All names and amounts are made up for the tests."""

import datetime as dt
import math

from poolscope.plans import chargeback, storage, timelines
from poolscope.sources.tables import SCHEMAS


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


def test_hardware_at_load_time(spark):
    hw = [(name, "v1", cluster, None, None, None, None, seen) for name, cluster, seen in (
        ("ESX1.a.example", "old", at(1)), ("esx1", "new", at(20)), ("esx1", "also", at(20)), ("N/A", "none", at(1)))]
    facts = [(tk, 1, 1, 1, 1, 1, loaded) for tk, loaded in (
        (1, at(1)), (1, at(19, 23)), (1, at(20)), (1, at(28)), (1, at(28)), (2, at(28)), (9, at(28)))]
    facts.append((1, 1, 1, 1, 1, 1, dt.datetime(2025, 2, 28)))
    rows = timelines.chargeback_hardware_asof(
        spark.createDataFrame(facts, SCHEMAS["chargeback_fact"]),
        spark.createDataFrame([(1, "esx1.san.example"), (2, "n/a")], SCHEMAS["host_dim"]),
        spark.createDataFrame(hw, SCHEMAS["host_hw"])).collect()
    got = sorted((r["host_tk"], r["loaded_at"], r["cluster_name"]) for r in rows)
    assert got == [(1, dt.datetime(2025, 2, 28), None), (1, at(1), "old"), (1, at(19, 23), "old"), (1, at(20), "also"),
                   (1, at(28), "also"), (1, at(28), "also"), (2, at(28), None), (9, at(28), None)]


def test_long_shortfalls_are_one_period(spark):
    feed = [(name, None, "-1e9", None, None, "dc", at(day)) for day in range(1, 29) for name in "abc"
            if (name, day) != ("b", 20)] + [("a", None, "-1e9", None, None, "", at(3))]
    rows = timelines.simultaneous_shortfalls(spark.createDataFrame(feed, SCHEMAS["capacity_feed"])).collect()
    got = sorted((r["cluster_a"], r["cluster_b"], r["from_ts"].day, r["to_ts"].day, r["exports"]) for r in rows)
    assert got == [("a", "b", 1, 19, 19), ("a", "b", 21, 28, 8), ("a", "c", 1, 28, 28),
                   ("b", "c", 1, 19, 19), ("b", "c", 21, 28, 8)]


def test_only_missing_amounts_are_skipped(spark):
    placed = spark.createDataFrame([("v1", "h1", "c"), ("v2", "h2", "c"), ("v3", "h3", "c")], SCHEMAS["vm_cluster"])
    amounts = [("V1", math.nan), ("v1", 1.0), ("v2", math.inf), ("v3", 2.5), ("v3", None)]
    rows = storage.vm_storage_by_host(placed, spark.createDataFrame(amounts, SCHEMAS["vm_storage"])).collect()
    found = {r["host_name"]: r["vm_allocated_tb"] for r in rows}
    assert math.isnan(found["h1"]) and found["h2"] == math.inf and found["h3"] == 2.5


def test_a_step_in_usage_is_found_where_it_happens(spark):
    days = [dt.date(2025, 3, d) for d in range(1, 9)]
    used = {1: [2, 2, 2, 6, 6, 6, 6, 6], 2: [3] * 8, 3: [1, None, 5], 4: [1], 5: [1, 2, 1, 2]}
    tb = 1048576
    facts = [(1, array, k, 1, tb, None if x is None else x * tb, at(9)) for array, xs in used.items() for k, x in enumerate(xs)]
    arrays = [(k, "a", None, "NAS", None, None) for k in used]
    rows = chargeback.array_level_shifts(
        spark.createDataFrame(facts * 2, SCHEMAS["chargeback_fact"]), spark.createDataFrame(arrays, SCHEMAS["storage_dim"]),
        spark.createDataFrame([(k, d, 0) for k, d in enumerate(days)], SCHEMAS["date_dim"])).collect()
    found = {r["storage_tk"]: tuple(r)[1:] for r in rows}
    assert found.keys() == {1, 3, 5}
    assert found[1] == (days[3], 3, 5, 2.0, 6.0, 1.0) and found[3] == (days[2], 1, 1, 1.0, 5.0, 1.0)
    assert found[5][:5] == (days[1], 1, 3, 1.0, 5 / 3) and 0 < found[5][5] < 1
