"""Lookup joins used to resolve natural keys, counts, bands and default members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A batch with at most this many rows is small enough to broadcast its distinct keys (8 bytes each).
SMALL_BATCH_ROWS = 1_000_000


def keys_if_small(df: DataFrame, key: str, rows: int | None, target_rows: int | None,
                  limit: int = SMALL_BATCH_ROWS) -> DataFrame | None:
    """The distinct non-NULL keys of ``df`` marked for broadcast, when they are worth broadcasting.

    ``rows`` (the batch) and ``target_rows`` (the table it will filter) must be measured counts,
    for example observed while they were written. Keys are broadcast only when the batch is under
    ``limit`` rows and under a tenth of the target, as in a daily load against a large table; for
    a backfill, an unknown count or a large batch the result is None and callers use shuffle joins.
    """
    if rows is None or target_rows is None or rows > limit or rows * 10 > target_rows:
        return None
    return F.broadcast(df.select(key).where(F.col(key).isNotNull()).distinct())


def restrict_to(table: DataFrame, keys: DataFrame | None, key: str) -> DataFrame:
    """Semi-join reduction: keep the rows of a large ``table`` whose key is in the broadcast ``keys``.

    The filter runs map-side, so the large table is scanned but never shuffled.
    """
    return table if keys is None else table.join(keys, key, "left_semi")


def unique_lookup(df: DataFrame, other: DataFrame, on: str, cols: Sequence[str], other_on: str | None = None,
                  what: str = "lookup", count_col: str | None = None) -> DataFrame:
    """Left-join ``cols`` of the single ``other`` row matching ``df[on]``.

    No match gives NULLs. Several matches make the job fail, instead of silently multiplying rows:
    ``other`` is first reduced to one row per key with its match count (partial aggregation, so
    a hot key is combined map-side), and a filter after the join raises for keys that are looked
    up and ambiguous. Keys of ``other`` never looked up do no harm.
    """
    key = other_on or on
    n = count_col or f"_{what}_matches"
    reduced = other.groupBy(F.col(key).alias(on)).agg(
        F.count("*").alias(n), *[F.any_value(F.col(c)).alias(c) for c in cols])
    joined = df.join(reduced, on, "left")
    guard = F.when(F.col(n) > 1, F.raise_error(F.concat(
        F.lit(f"ambiguous {what}: "), F.col(on).cast("string"), F.lit(" has "), F.col(n).cast("string"),
        F.lit(" matches")))).otherwise(F.lit(True))
    out = joined.where(guard)
    return out if count_col else out.drop(n)


def child_count(parent: DataFrame, child: DataFrame, on: str, name: str, child_on: str | None = None) -> DataFrame:
    """Add ``name``: the number of ``child`` rows per parent key, 0 when none; repeats count."""
    counts = child.groupBy(F.col(child_on or on).alias(on)).agg(F.count("*").alias(name))
    return parent.join(counts, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


def band_join(df: DataFrame, value: str, bands: DataFrame, lo: str, hi: str, cols: Sequence[str],
              prefix: str) -> DataFrame:
    """Attach ``cols`` of the band with ``lo <= value <= hi``; NULL when no band covers the value.

    ``bands`` must be a small, bounded table (the static age bands), so it is broadcast and the
    range condition runs as a broadcast nested-loop join without shuffling ``df``.
    """
    b = bands.select(F.col(lo).alias(f"_{prefix}_lo"), F.col(hi).alias(f"_{prefix}_hi"),
                     *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    cond = F.col(value).between(F.col(f"_{prefix}_lo"), F.col(f"_{prefix}_hi"))
    return df.join(F.broadcast(b), cond, "left").drop(f"_{prefix}_lo", f"_{prefix}_hi")


def current_version_lookup(df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str],
                           dim_on: str | None = None) -> DataFrame:
    """Resolve a natural key to its current history version (not the version valid at event time)."""
    current = dim.where(F.col("is_current")).select(F.col(dim_on or on).alias(on), *cols)
    return df.join(current, on, "left")


def default_member(col: str, default: str):
    """The member name, or ``default`` when it is missing."""
    return F.coalesce(F.col(col), F.lit(default))


def member_lookup(df: DataFrame, members: DataFrame, on: str, member_col: str, key_col: str) -> DataFrame:
    """Attach ``key_col`` of a small static member table by name (broadcast)."""
    m = members.select(F.col(member_col).alias(on), key_col)
    return df.join(F.broadcast(m), on, "left")


def calendar_lookup(df: DataFrame, calendar: DataFrame, date_col: str, key_name: str) -> DataFrame:
    """Attach the calendar key of the DAY row of ``date_col``; NULL outside the calendar.

    The calendar is bounded by its generated date range (about 370 rows a year), so it is broadcast.
    """
    days = calendar.where(F.col("level") == "DAY").select(F.col("date").alias(date_col),
                                                          F.col("calendar_key").alias(key_name))
    return df.join(F.broadcast(days), date_col, "left")
