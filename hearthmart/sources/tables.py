"""Reading operational source tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.sources.schemas import SOURCE_SCHEMAS


def table_scan(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one exported source table, ``<source_dir>/<table>.parquet``, under its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


class SourceTables:
    """Lazy accessors for the operational tables of one export folder.

    Each attribute is a fresh DataFrame scan, so column pruning and filters reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
