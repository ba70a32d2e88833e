"""Validation and audit operators.

``required_split`` routes rows to quarantine; the audits measure how far a table strays from its
declared rules (NOT NULL, length, CHECK lists, primary and foreign keys). Each audit is a single
aggregation pass with map-side partial aggregation, so a hot key never concentrates raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REASONS = "reasons"


def null_reasons(cols: Sequence[str]):
    """Array of the names of the listed columns that are NULL (empty strings pass)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def required_split(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with all ``cols`` set and rejected rows with a ``reasons`` array."""
    tagged = df.withColumn(REASONS, null_reasons(cols))
    ok = tagged.where(F.size(REASONS) == 0).drop(REASONS)
    bad = tagged.where(F.size(REASONS) > 0)
    return ok, bad


def column_audit(df: DataFrame, table: str, not_null: Iterable[str], max_length: Mapping[str, int]) -> DataFrame:
    """Breaches of NOT NULL and maximum-length rules in one pass.

    Returns (table_name, column_name, rule, violations) for rules with at least one violating row.
    Lengths count characters (code points); NULL never breaks a length rule.
    """
    checks = []
    for c in not_null:
        checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for c, n in max_length.items():
        checks.append((c, "max_length", F.count_if(F.length(F.col(c)) > n)))
    if not checks:
        return df.sparkSession.range(0).select(F.lit("").alias("table_name"), F.lit("").alias("column_name"),
                                               F.lit("").alias("rule"), F.lit(0).cast("bigint").alias("violations"))
    row = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, (c, rule, _) in enumerate(checks)
    ])
    return (row.select(F.inline(entries))
            .where(F.col("violations") > 0)
            .select(F.lit(table).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint")))


def domain_audit(df: DataFrame, table: str, col: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct values of ``col`` outside ``allowed`` (exact comparison; NULL is allowed), with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)))
            .groupBy(F.col(col).alias("value")).agg(F.count("*").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"))


def primary_key_audit(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """One row: NULL keys, repeated non-NULL keys and the rows beyond the first of each repeat."""
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(*key).agg(F.count("*").alias("n")).withColumn("has_null", any_null)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~F.col("has_null") & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(~F.col("has_null") & (F.col("n") > 1), F.col("n") - 1)), F.lit(0))
        .cast("bigint").alias("excess_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "*")


def foreign_key_audit(child: DataFrame, col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """One row: child rows whose non-NULL ``col`` has no parent. NULL references pass.

    Child values are counted per distinct value before the anti-join, so a hot reference value
    crosses the shuffle as one pre-aggregated row.
    """
    per_value = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_ref")).agg(F.count("*").alias("n"))
    parents = parent.select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull())
    orphans = per_value.join(parents, "_ref", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans")).select(
        F.lit(name).alias("reference"), "orphans")
