"""Slowly changing dimension merges.

``scd1_merge`` overwrites known members in place and keeps their surrogate keys;
``scd2_merge`` keeps history: a change to a tracked column closes the current version and opens a
new one. Both are set-based: one shuffle join on the natural key, plus surrogate keys for new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.dates import as_date
from hearthmart.operators.joins import keys_if_small
from hearthmart.operators.keys import max_key, surrogate_keys


def unique_batch(batch: DataFrame, key: str, cols: Sequence[str], what: str) -> DataFrame:
    """One row per ``key``; a key repeated in the batch fails the job.

    The check is part of the merge plan: the aggregation is hash-partitioned on the key, which is
    the partitioning the merge join needs anyway, so it adds no shuffle and no extra job.
    """
    agg = batch.groupBy(key).agg(F.count("*").alias("_n"), *[F.any_value(F.col(c)).alias(c) for c in cols])
    guard = F.when(F.col("_n") > 1, F.raise_error(F.concat(
        F.lit(f"{what}: key "), F.col(key).cast("string"), F.lit(" appears more than once in the batch"))))
    return agg.where(guard.otherwise(F.lit(True))).drop("_n")


def scd1_merge(dim: DataFrame, batch: DataFrame, key: str, cols: Sequence[str], surrogate: str,
               insert_only: Sequence[str] = (), start_key: int | None = None,
               batch_rows: int | None = None, dim_rows: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``dim`` (overwrite dimension).

    A known ``key`` takes every column of the batch row (except ``insert_only`` ones) and keeps its
    surrogate key; a new key is inserted with the next surrogate key; keys absent from the batch
    are untouched. A key repeated in the batch is an error. ``start_key`` is the current largest
    surrogate key when the caller knows it (computed from ``dim`` otherwise).

    When ``batch_rows`` and ``dim_rows`` (measured counts) show the batch is small next to the
    dimension, the dimension is split map-side
    by a broadcast of the batch keys, and only the touched members take part in the merge join;
    otherwise the whole dimension is shuffle-joined with the batch.
    """
    b = unique_batch(batch, key, cols, f"merge into {surrogate}").withColumn("_in_batch", F.lit(True))
    d = dim.select(surrogate, key, *cols)
    keys = keys_if_small(b, key, batch_rows, dim_rows)
    untouched = None if keys is None else d.join(keys, key, "left_anti")
    d = d if keys is None else d.join(keys, key, "left_semi")
    existing = d.alias("d").join(b.alias("b"), key, "left").select(
        F.col(f"d.{surrogate}").alias(surrogate), F.col(key),
        *[(F.col(f"d.{c}") if c in insert_only else
           F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"d.{c}"))).alias(c) for c in cols])
    new = b.join(d.select(key), key, "left_anti").drop("_in_batch")
    start = start_key if start_key is not None else max_key(dim, surrogate)
    keyed = surrogate_keys(new, surrogate, [key], start)
    merged = existing.unionByName(keyed.select(surrogate, key, *cols))
    return merged if untouched is None else untouched.unionByName(merged)


def scd2_merge(history: DataFrame, batch: DataFrame, key: str, tracked: Sequence[str], cols: Sequence[str],
               surrogate: str, effective: str | dt.date, start_key: int | None = None,
               batch_rows: int | None = None, dim_rows: int | None = None) -> DataFrame:
    """Merge ``batch`` into a history dimension with ``valid_from``, ``valid_to``, ``is_current``.

    Compared with the **current** version of each key (NULL-safe, exact): a new key opens a version;
    a change in any ``tracked`` column closes the current version (``valid_to`` = ``effective``) and
    opens one with a new surrogate key; anything else changes nothing. Closed versions are never
    touched. Versions are half-open ``[valid_from, valid_to)``. A batch dated before the current
    version's start is rejected, since history must be loaded in order. A batch that is small next
    to the history (measured ``batch_rows`` and ``dim_rows``) only joins the current versions it
    touches, found map-side through a broadcast of its keys.
    """
    eff = as_date(effective)
    hist_cols = [surrogate, key, *cols, "valid_from", "valid_to", "is_current"]
    h = history.select(*hist_cols)
    closed_before = h.where(~F.col("is_current"))
    current = h.where(F.col("is_current"))
    b = unique_batch(batch, key, cols, f"merge into {surrogate}").withColumn("_in_batch", F.lit(True))
    keys = keys_if_small(b, key, batch_rows, dim_rows)
    untouched = None if keys is None else current.join(keys, key, "left_anti")
    current = current if keys is None else current.join(keys, key, "left_semi")

    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"b.{c}"))
    j = current.alias("c").join(b.alias("b"), key, "full_outer").select(
        F.col(key),
        F.col("c.is_current").isNotNull().alias("_has_current"),
        F.coalesce(F.col("b._in_batch"), F.lit(False)).alias("_in_batch"),
        same.alias("_same"),
        F.col("c.valid_from").alias("_cur_from"),
        *[F.col(f"c.{c}").alias(f"_c_{c}") for c in [surrogate, *cols, "valid_from", "valid_to"]],
        *[F.col(f"b.{c}").alias(f"_b_{c}") for c in cols],
    )
    order_guard = F.when(F.col("_has_current") & F.col("_in_batch") & (F.col("_cur_from") > F.lit(eff)),
                         F.raise_error(F.concat(F.lit(f"batch dated {eff} is older than the current version of "),
                                                F.col(key).cast("string")))).otherwise(F.lit(True))
    j = j.where(order_guard)
    changed = F.col("_has_current") & F.col("_in_batch") & ~F.col("_same")

    kept_or_closed = j.where(F.col("_has_current")).select(
        F.col(f"_c_{surrogate}").alias(surrogate), F.col(key),
        *[F.col(f"_c_{c}").alias(c) for c in cols],
        F.col("_c_valid_from").alias("valid_from"),
        F.when(changed, F.lit(eff)).otherwise(F.col("_c_valid_to")).alias("valid_to"),
        (~changed).alias("is_current"),
    )
    opened = j.where(F.col("_in_batch") & (~F.col("_has_current") | changed)).select(
        F.col(key), *[F.col(f"_b_{c}").alias(c) for c in cols])
    start = start_key if start_key is not None else max_key(h, surrogate)
    keyed = surrogate_keys(opened, surrogate, [key], start).select(
        surrogate, key, *cols, F.lit(eff).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))
    out = closed_before.unionByName(kept_or_closed).unionByName(keyed)
    return out if untouched is None else out.unionByName(untouched)
