"""Small intermediate results take few files, whatever the number of shuffle partitions."""

from pyspark.sql import functions as F

from rainledger.session import cut_lineage


def test_small_results_take_few_files(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        counts = cut_lineage(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counts.count() == 100
    assert counts.rdd.getNumPartitions() <= 8
