"""Applying a change table to a keyed table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.dates import timestamp_literal


def keyed_update(target: DataFrame, changes: DataFrame, key: str, cols: Sequence[str], run_ts: dt.datetime,
                 ts_col: str = "updated_at") -> DataFrame:
    """Set ``cols`` of the target rows whose ``key`` appears in ``changes`` and refresh ``ts_col``.

    ``changes`` must hold at most one row per key. Unknown keys change nothing and add no rows;
    rows without a change keep all their values. Column order of ``target`` is kept.
    """
    c = changes.select(key, *[F.col(x).alias(f"_new_{x}") for x in cols]).withColumn("_hit", F.lit(True))
    j = target.join(c, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for name in target.columns:
        if name in cols:
            out.append(F.when(hit, F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name))
        elif name == ts_col:
            out.append(F.when(hit, timestamp_literal(run_ts)).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return j.select(*out)
