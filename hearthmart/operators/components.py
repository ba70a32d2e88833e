"""Groups of items that are connected by shared values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.session import scratch_dir


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_dir(df.sparkSession, "connected")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(shared: DataFrame, item: str, value: str) -> DataFrame:
    """``item`` and ``group`` (its smallest connected item) for all items of ``shared``, which has a row per item and value.

    Each round, values take the smallest group among their items and items the smallest among their
    values; then every item takes the group of the item it points to, which halves long chains. Items
    of one value are never paired, and minima are combined before the shuffle, so a value that
    very many items share costs no more than others. Ends when a round changes nothing.
    """
    shared = _stored(shared.select(item, value).where(F.col(item).isNotNull() & F.col(value).isNotNull()).distinct())
    groups = _stored(shared.select(item).distinct().withColumn("group", F.col(item)))
    while True:
        least = shared.join(groups, item).groupBy(value).agg(F.min("group").alias("group"))
        reached = _stored(shared.join(least, value).groupBy(item).agg(F.min("group").alias("group")))
        jump = reached.select(F.col(item).alias("group"), F.col("group").alias("next"))
        after = _stored(reached.join(jump, "group").select(item, F.col("next").alias("group")))
        changed = after.join(groups.withColumnRenamed("group", "before"), item).where("group <> before")
        if changed.isEmpty():
            return after
        groups = after
