"""Tables stored as several files, and values too small for six decimals."""

from poolscope import datasets
from poolscope.plans import storage


def test_stream_reads_a_table_of_several_files(spark, roots, tmp_path):
    whole = spark.read.parquet(f"{roots['sf0.001']}/tag_assignment.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/tag_assignment.parquet")
    found = datasets.cluster_tags_stream(spark, str(tmp_path))
    one = datasets.cluster_tags_stream(spark, roots["sf0.001"])
    assert found.count() > 0 and found.exceptAll(one).count() == one.exceptAll(found).count() == 0


def test_small_vm_storage_keeps_its_value(spark):
    placed = spark.createDataFrame([("vm", "h", "c")], "vm_name string, host_name string, cluster_name string")
    used = spark.createDataFrame([("VM", 0.0000004321)], "vm_name string, vm_allocated_tb double")
    assert storage.vm_storage_by_host(placed, used).first()["vm_allocated_tb"] == 0.0000004321
