"""Plan checks: no Python evaluation, no cartesian products, filters reach the scan."""

import pytest

from poolscope import datasets

PLAIN = [n for n in dir(datasets) if not n.startswith("_") and callable(getattr(datasets, n))
         and getattr(getattr(datasets, n), "__module__", "") == datasets.__name__]
SIDE_EFFECTS = {"compute_report_job", "storage_map_job", "storage_table_reload",
                "cluster_report_history", "cluster_storage_history", "host_hw_current",
                "vm_inventory_merge", "capacity_feed_ingest", "capacity_feed_incremental",
                "capacity_shortfall_alerts", "cluster_tags_stream", "chargeback_stream_ingest",
                "chargeback_daily_stream_totals", "storage_domains"}


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(set(PLAIN) - SIDE_EFFECTS))
def test_plan_is_jvm_only_and_has_no_cartesian_product(spark, roots, name):
    df = getattr(datasets, name)(spark, roots["sf0.001"])
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_filters_and_pruning_reach_parquet(spark, roots):
    df = datasets.host_storage(spark, roots["sf0.001"])
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(mapped_by_vm), EqualTo(mapped_by_vm,1)" in text
    assert "PushedFilters: [IsNotNull(latest), EqualTo(latest,1)" in text
    assert "ReadSchema: struct<host_tk:bigint,storage_tk:bigint,date_tk:bigint,mapped_by_vm:int," \
           "provisioned_mb:bigint,used_mb:bigint>" in text


def test_newest_export_filter_reaches_the_scan(spark, roots):
    text = plan_text(datasets.capacity_clean(spark, roots["sf0.001"]))
    assert "EqualTo(export_ts,ScalarSubquery" in text


@pytest.mark.parametrize("name, table", [("cluster_vm_density", "vm_inventory"),
                                         ("memory_per_vm", "vm_inventory"),
                                         ("chargeback_orphans", "chargeback_fact")])
def test_large_table_is_scanned_once(spark, roots, name, table):
    text = plan_text(getattr(datasets, name)(spark, roots["sf0.001"]))
    locations = [x for x in text.splitlines() if x.startswith("Location:") and f"{table}.parquet" in x]
    assert len(locations) == 1


@pytest.mark.parametrize("name", ["array_growth_30d", "storage_used_forecast"])
def test_days_are_chosen_before_the_distinct(spark, roots, name):
    df = getattr(datasets, name)(spark, roots["sf0.001"])
    tree = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    fact = next(k for k, line in enumerate(tree) if "loaded_at" in line and "Relation" in line)
    above = [line for line in reversed(tree[:fact]) if "Join LeftSemi" in line or "Aggregate" in line]
    assert "Join LeftSemi" in above[0]


def test_vm_bill_works_out_the_places_once(spark, roots):
    df = datasets.vm_storage_monthly_bill(spark, roots["sf0.001"])
    tree = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert len([line for line in tree if "Aggregate" in line and "min(struct(" in line]) == 1


def test_vm_bill_sends_stays_to_the_hosts(spark, roots):
    df = datasets.vm_storage_monthly_bill(spark, roots["sf0.001"])
    tree = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    stays = next((k for k, line in enumerate(tree) if "Aggregate" in line and "bit_or(" in line), 0)
    to_hosts = [line for line in tree[:stays] if "RepartitionByExpression [host_key" in line]
    assert len(to_hosts) == 2  # the charges and the stays, each before they meet
