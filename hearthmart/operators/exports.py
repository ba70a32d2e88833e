"""Comparing two full exports of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets whose digests are compared first; their numbers are small enough to broadcast.
BUCKETS = 1 << 14


def export_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key`` and ``change`` (``inserted``, ``updated`` or ``deleted``) of the rows that differ between two exports.

    Keys are dealt into buckets by hash, and each export gives one digest per bucket, summed up before the
    shuffle. Only rows of buckets whose digests differ are compared by key, so where little changed little
    is shuffled. Column order and row order don't matter. Rows that repeat a key are compared together.
    """
    def digests(df: DataFrame) -> DataFrame:
        row = F.xxhash64(*sorted(after.columns)).cast("decimal(38,0)")
        return df.select(F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket"), F.col(key), row.alias("digest"))

    old, new = digests(before), digests(after)
    sums = [d.groupBy("bucket").agg(F.sum("digest").alias(name), F.count("*").alias(f"{name}_rows"))
            for d, name in ((old, "old"), (new, "new"))]
    differing = (sums[0].join(sums[1], "bucket", "full")
                 .where("old IS DISTINCT FROM new OR old_rows IS DISTINCT FROM new_rows").select("bucket"))
    rows = [d.join(F.broadcast(differing), "bucket", "left_semi").groupBy(key).agg(
        F.sum("digest").alias(name), F.count("*").alias(f"{name}_rows")) for d, name in ((old, "old"), (new, "new"))]
    both = rows[0].withColumnRenamed(key, "_key").join(rows[1], F.col("_key").eqNullSafe(F.col(key)), "full")
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return (both.where("old IS DISTINCT FROM new OR old_rows IS DISTINCT FROM new_rows")
            .select(F.coalesce(key, "_key").alias(key), change.alias("change")))
