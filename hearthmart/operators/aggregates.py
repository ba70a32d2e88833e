"""Aggregations used by the reports: totals with empty-set fallbacks, top-k and the commonest group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_and_sum(df: DataFrame, col: str, count_name: str = "services", sum_name: str = "total_amount") -> DataFrame:
    """One row: row count and exact decimal sum; an empty input gives 0 and 0.00."""
    return df.agg(
        F.count("*").cast("bigint").alias(count_name),
        F.coalesce(F.sum(F.col(col).cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)"))
        .cast("decimal(38,2)").alias(sum_name))


def average(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: the mean as a double (exact sum divided by count), NULL for an empty input."""
    return df.agg((F.sum(F.col(col).cast("decimal(28,2)")).cast("double") / F.count(F.col(col))).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``. ``order`` must break every tie.

    Runs as a per-partition top-k followed by a merge of at most ``k`` rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_frequent(counts: DataFrame, label_cols: Sequence[str], count_col: str,
                  tie_cols: Sequence[str] | None = None) -> DataFrame:
    """One row: the group with the largest count, ties by ``tie_cols`` ascending, and its count.

    ``counts`` holds one row per group. An empty input still yields one row, with NULL labels and
    count 0. A global ``min_by`` is used instead of a sort so the result is one aggregation.
    """
    ties = list(tie_cols or label_cols)
    order = F.struct((-F.col(count_col)).alias("_neg"), *[F.col(c) for c in ties])
    best = F.min_by(F.struct(*[F.col(c) for c in label_cols]), order)
    out = counts.agg(best.alias("_best"), F.max(count_col).alias("_n"))
    return out.select(*[F.col(f"_best.{c}").alias(c) for c in label_cols],
                      F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_col))
