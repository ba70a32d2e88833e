"""Surrogate key assignment that scales and does not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.session import checkpoint_root


def surrogate_keys(df: DataFrame, key_col: str, order_by: Sequence[str], start: int) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_by`` order, with no gaps or repeats.

    Equal to ``start + row_number() over (order by order_by)`` but without funnelling the rows into
    one task: the rows are range-partitioned and sorted, then materialised with ``checkpoint()`` so
    the partition contents are fixed (range bounds are sampled). Each row's position inside its
    partition comes from ``monotonically_increasing_id``; the per-partition row counts (one small
    row per partition) give each partition's offset. ``order_by`` must be unique per row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # No number of partitions is given, so that Spark joins small ones and a few new rows don't cost hundreds of tasks.
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    pos = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    sizes = pos.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = pos.join(F.broadcast(offsets), "_part").withColumn(
        key_col, (F.lit(int(start)) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint"))
    return keyed.drop("_part", "_pos", "_first", "_offset")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing surrogate key, 0 for an empty table."""
    v = df.agg(F.max(key_col)).collect()[0][0]
    return int(v) if v is not None else 0
