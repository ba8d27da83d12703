"""Bills that close, bills per VM and load moves on hand-worked cases. All rows are made up for the tests."""

import datetime as dt

from poolscope.plans import billing, pools
from poolscope.sources.tables import SCHEMAS

TB = 1048576


def tables(spark, **rows):
    return [spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()]


def test_rows_loaded_after_closing_go_on_the_next_open_bill(spark):
    closes = dt.datetime(2025, 4, 4)  # three days after March ends
    loads = [dt.datetime(2025, 3, 2), closes, closes + dt.timedelta(microseconds=1), dt.datetime(2025, 5, 4, 1)]
    fact, hosts, arrays, days, placed = tables(
        spark, chargeback_fact=[(1, 1, 1, 1, TB << k, None, at) for k, at in enumerate(loads)] * 2,
        host_dim=[(1, "H1.san.example")], storage_dim=[(1, "a", None, "NAS", None, None)],
        date_dim=[(1, dt.date(2025, 3, 1), 1)], vm_cluster=[("v", "h1", "c")])
    rows = billing.storage_bill_closing(fact, hosts, arrays, days, placed).collect()
    assert {(r["bill_month"].month, r["usage_month"].month, r["cluster_name"], r["allocated_tb_days"]) for r in rows} \
        == {(3, 3, "c", 3.0), (4, 3, "c", 4.0), (5, 3, "c", 8.0)}


def test_bill_follows_a_vm_to_its_new_host(spark):
    fact, hosts, arrays, days, log, amounts = tables(
        spark, chargeback_fact=[(h, 1, d, 1, 8 * TB, 4 * TB, dt.datetime(2025, 3, 9)) for h in (1, 2, 3) for d in (1, 2)],
        host_dim=[(1, "H1.san.example"), (2, "h2"), (3, None)], storage_dim=[(1, "a", None, "NAS", None, None)],
        date_dim=[(1, dt.date(2025, 3, 1), 0), (2, dt.date(2025, 3, 5), 1)],
        vm_placement_log=[("moves", "h1", "c", dt.datetime(2025, 3, 2)), ("stays", "h1", "c", dt.datetime(2025, 3, 2)),
                          ("moves", "h2", "c", dt.datetime(2025, 3, 5, 23)), ("stays", "h1", "c", dt.datetime(2025, 3, 5, 23)),
                          ("moves", "h1", "c", dt.datetime(2025, 3, 6))],
        vm_storage=[("MOVES", 3.0), ("stays", 1.0), ("stays", None)])
    rows = billing.vm_storage_monthly_bill(fact, hosts, arrays, days, log, amounts).collect()
    # First day: h1 is shared 3 to 1 and h2 has no VM. Second day: each host has one VM.
    assert {(r["vm_name"], r["allocated_tb_days"], r["used_tb_days"]) for r in rows} \
        == {("moves", 14.0, 7.0), ("stays", 10.0, 5.0), (None, 24.0, 12.0)}


def test_bill_over_more_collections_than_a_bigint_has_bits(spark):
    first = dt.date(2025, 1, 1)
    days = [first + dt.timedelta(days=k) for k in range(150)]
    hosts_of = {"stays": lambda k: 1, "moves": lambda k: 1 + k % 2, "late": lambda k: 2 if k >= 100 else None}
    seen = [(vm, f"h{at(k)}", "c", dt.datetime(d.year, d.month, d.day, 4))
            for vm, at in hosts_of.items() for k, d in enumerate(days) if at(k)]
    fact, hosts, arrays, calendar, log, amounts = tables(
        spark, chargeback_fact=[(h, 1, k, 1, h * TB, None, dt.datetime(2025, 7, 1)) for h in (1, 2) for k in range(150)],
        host_dim=[(1, "h1"), (2, "h2")], storage_dim=[(1, "a", None, "NAS", None, None)],
        date_dim=[(k, d, 0) for k, d in enumerate(days)], vm_placement_log=seen, vm_storage=[("stays", None)])
    expected = {}
    for k, d in enumerate(days):
        for host in (1, 2):
            there = [vm for vm, at in hosts_of.items() if at(k) == host] or [None]
            for vm in there:
                key = d.replace(day=1), vm
                expected[key] = expected.get(key, 0) + host / len(there)
    rows = billing.vm_storage_monthly_bill(fact, hosts, arrays, calendar, log, amounts).collect()
    assert {(r["month"], r["vm_name"]): r["allocated_tb_days"] for r in rows} == expected


def test_largest_needs_take_the_largest_offers(spark):
    def cluster(name, gb, datacenter="dc"):
        return (name, None, str(gb * 1024 ** 3), None, None, datacenter, dt.datetime(2025, 3, 1))

    feed, tags = tables(
        spark, capacity_feed=[cluster("n1", -10), cluster("n2", -4), cluster("o1", 6), cluster("o2", 6), cluster("zero", 0),
                              cluster("far", 99, "other"), cluster("alone", -2, ""), cluster("tagged", -1)],
        tag_assignment=[("tagged", "ClusterComputeResource", "FZ1", None)])
    rows = pools.memory_relief_plan(feed, tags).collect()
    assert sorted((r["from_cluster"], r["to_cluster"] or "", r["moved_gb"]) for r in rows) == [
        ("alone", "", 2.0), ("n1", "o1", 6.0), ("n1", "o2", 4.0), ("n2", "", 2.0), ("n2", "o2", 2.0), ("tagged", "", 1.0)]
