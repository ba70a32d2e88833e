"""Dimensions stored in buckets of their natural key, so that a small load rewrites only the buckets it touches."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthmart.functions.frames import empty_frame
from hearthmart.plans.staging import observed_write
from hearthmart.sources import fs
from hearthmart.sources.warehouse import Manifest, Warehouse


@dataclass(frozen=True)
class Portion:
    """The rows of a table in the buckets that a change touches, the files it leaves alone, and the number of buckets."""

    rows: DataFrame
    share: float
    kept: list[str]
    buckets: int


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")


def touched_portion(wh: Warehouse, base: Manifest, table: str, schema: T.StructType, changed: DataFrame, key: str,
                    rows: int, bucket_rows: int) -> Portion:
    """What must be read and rewritten of ``table`` when the members in ``changed`` change.

    A table gets a bucket for every ``bucket_rows`` of its ``rows`` and keeps that number until it has
    outgrown it twofold or all buckets are touched; then it is laid out anew.
    """
    wanted, buckets, paths = max(1, math.ceil(rows / bucket_rows)), base.buckets.get(table, 1), base.tables.get(table, [])
    if 1 < buckets and wanted <= 2 * buckets:
        touched = {r[0] for r in changed.select(bucket_of(key, buckets)).distinct().collect()}
        if len(touched) < buckets:
            read = [p for p in paths if int(p.rpartition("=")[2]) in touched]
            found = wh.spark.read.schema(schema).parquet(*read) if read else empty_frame(wh.spark, schema)
            return Portion(found, len(touched) / buckets, [p for p in paths if p not in read], buckets)
    return Portion(wh.read_table(table, schema, base), 1.0, [], wanted)


def write_portion(wh: Warehouse, table: str, run_id: str, portion: Portion, rows: DataFrame, key: str,
                  **metrics: Column) -> tuple[list[str], dict]:
    """Write ``rows`` in place of the portion's; return all files of the table and the ``metrics`` of the rows written.

    Each bucket is written by one task, so that the number of files doesn't grow with that of tasks.
    """
    written: list[str] = []

    def write(df: DataFrame) -> None:
        if portion.buckets == 1:
            written.extend(wh.write_version(table, run_id, df))
            return
        dealt = df.withColumn("bucket", bucket_of(key, portion.buckets)).repartition("bucket")
        root = wh.write_partitions(table, run_id, dealt, "bucket")
        written.extend(f"{root}/{name}" for name in fs.list_names(wh.spark, root) if name.startswith("_bucket="))

    measured = observed_write(rows, write, **metrics)
    return [*portion.kept, *written], measured
