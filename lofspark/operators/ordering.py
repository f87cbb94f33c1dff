"""Distributed dense positions (0, 1, 2, ...) in a sort order, without one-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based rank of each row by ``order_col`` (unique values assumed).

    Rows are range-partitioned and sorted; each partition's row count gives
    an offset (a table with one row per partition), and a row's position is
    its partition offset plus its rank inside the partition. No step moves
    all rows into one task.
    """
    tagged = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
    )
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    inner = F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    return (
        tagged.withColumn("_in", inner)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_in")).cast("int"))
        .drop("_part", "_in", "_off")
    )
