"""Approximate and sampled datasets stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from poolscope import datasets
from poolscope.plans.compute import vm_host_inventory
from poolscope.plans.storage import latest_facts
from poolscope.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_bounds(spark, roots, scale):
    root = roots[scale]
    t = Tables(spark, root)
    est = {r.storage_tk: (r.rows, r.hosts_estimate)
           for r in datasets.approx_hosts_per_array(spark, root).collect()}
    exact = {r.storage_tk: (r.rows, r.n) for r in t.chargeback_fact.groupBy("storage_tk")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("host_tk").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert est[k][0] == rows
        assert abs(est[k][1] - n) <= (1 if n < 20 else 0.05 * n), (k, est[k], n)
    vms = {r.cluster_name: r.vms_estimate for r in datasets.approx_vms_per_cluster(spark, root).collect()}
    exact_vms = {r.cluster_name: r.n for r in vm_host_inventory(t.host_hw, t.vm_inventory)
                 .groupBy("cluster_name").agg(F.count_distinct("vm_uuid").alias("n")).collect()}
    assert vms.keys() == exact_vms.keys()
    for k, n in exact_vms.items():
        assert abs(vms[k] - n) <= (1 if n < 20 else 0.05 * n), (k, vms[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentile_ranks(spark, roots, scale):
    root = roots[scale]
    t = Tables(spark, root)
    got = {r.storage_tk: r for r in datasets.approx_used_percentiles(spark, root).collect()}
    values = (latest_facts(t.chargeback_fact, t.date_dim, mapped_only=False)
              .where(F.col("used_mb").isNotNull())
              .groupBy("storage_tk").agg(F.collect_list("used_mb").alias("v")).collect())
    assert got.keys() == {r.storage_tk for r in values}
    for r in values:
        v = sorted(r.v)
        n = len(v)
        g = got[r.storage_tk]
        assert g.n == n
        for q, p in ((0.5, g.p50_mb), (0.9, g.p90_mb), (0.99, g.p99_mb)):
            assert p in v
            le = sum(1 for x in v if x <= p)
            ge = sum(1 for x in v if x >= p)
            assert le >= (q - 0.01) * n and ge >= (1 - q - 0.01) * n, (r.storage_tk, q, p)


def test_sampled_tier_usage_is_unbiased_enough(spark, roots):
    root = roots["sf0.1"]
    t = Tables(spark, root)
    est = {r.tier: r for r in datasets.sampled_tier_usage(spark, root, fraction=0.2).collect()}
    exact = (latest_facts(t.chargeback_fact, t.date_dim, mapped_only=False)
             .join(t.storage_dim, "storage_tk").groupBy("tier")
             .agg(F.count(F.lit(1)).alias("n"), (F.sum("used_mb") / 1048576).alias("tb")).collect())
    for r in exact:
        if r.n >= 20000:
            assert abs(est[r.tier].used_tb_estimate - r.tb) <= 0.15 * r.tb
    assert sum(r.sampled_rows for r in est.values()) < sum(r.n for r in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hosts_per_period_merge_to_the_distinct_hosts(spark, roots, scale):
    root = roots[scale]
    t = Tables(spark, root)
    got = {(r.storage_tk, r.last_days): r.hosts_estimate
           for r in datasets.hosts_per_array_by_period(spark, root).collect()}
    charged = t.chargeback_fact.join(t.date_dim, "date_tk").select("storage_tk", "host_tk", "day").distinct().collect()
    newest, exact = max(r.day for r in charged), {}
    for r in charged:
        for days in (7, 30, 90):
            if (newest - r.day).days < days:
                exact.setdefault((r.storage_tk, days), set()).add(r.host_tk)
    assert got.keys() == exact.keys()
    for k, hosts in exact.items():
        assert abs(got[k] - len(hosts)) <= (1 if len(hosts) < 20 else 0.05 * len(hosts)), k
