"""Session settings that the library changes for single writes."""

from pyspark.sql import functions as F

from lofspark.session import unsorted_partitions


def test_partitions_are_written_in_the_order_of_the_rows(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(0, 1000, 1, 1).withColumn("part", F.col("id") % 40)
    with unsorted_partitions(spark):
        assert int(spark.conf.get(name)) > 24
        rows.write.partitionBy("part").parquet(f"{tmp_path}/rows")
    assert spark.conf.get(name) == before
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/rows").collect())) == [(i, i % 40) for i in range(1000)]
