"""Storage of one warehouse: staging and quarantine partitions plus published table versions.

Layout under the warehouse root::

    staging/<table>/load_date=YYYY-MM-DD/run=<id>/     one folder per write of a load date's batch
    staging/<table>/_current/load_date=.../<n>.json  numbered pointers; the newest names the current batch
    quarantine/<table>/...                           rejected rows, laid out the same way
    tables/<table>/run=<id>/...                      immutable versions of dimensions, fact, aggregate
    tables/<dimension>/run=<id>/.../_bucket=<n>/     one folder per bucket of a large dimension
    _manifests/<seq>.json                            which version of every table is current

Parquet files cannot be updated in place, and a plan must never overwrite a path it is reading, so a
load writes new table versions into fresh ``run=`` folders and then publishes them together by
writing the next manifest. Readers always read through the latest manifest, so they never see a
half-written version, and a load that stops part-way leaves only unpublished folders behind, which
the next run ignores. One writer per warehouse is assumed.

The fact table is stored per load date (``_load_date=`` folders inside a run folder) so that a load
rewrites only the load dates holding facts it supersedes. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthmart.functions.frames import empty_frame
from hearthmart.sources import fs


@dataclass
class Manifest:
    """One published state of the warehouse."""

    seq: int = 0
    load_date: str | None = None
    base: int | None = None
    tables: dict[str, list[str]] = field(default_factory=dict)
    partitions: dict[str, dict[str, str]] = field(default_factory=dict)
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    max_keys: dict[str, int] = field(default_factory=dict)
    partition_counts: dict[str, dict[str, int]] = field(default_factory=dict)
    calendar_ranges: list[list[str]] = field(default_factory=list)
    buckets: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True, indent=1)

    @staticmethod
    def from_json(text: str) -> "Manifest":
        return Manifest(**json.loads(text))


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return empty_frame(spark, schema)


class Warehouse:
    """Handle on one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- batch partitions (staging and quarantine) -------------------------------------------

    def _batch_dir(self, area: str, table: str) -> str:
        return f"{self.root}/{area}/{table}"

    def _pointer_dir(self, area: str, table: str, load_date: str) -> str:
        return f"{self._batch_dir(area, table)}/_current/load_date={load_date}"

    def replace_batch(self, area: str, table: str, load_date: str, df: DataFrame) -> None:
        """Replace the ``load_date`` batch of ``area/table`` with ``df`` (which has no load_date column).

        The rows go to a fresh folder under ``load_date=<date>/``; the batch becomes current when a
        numbered pointer naming that folder is published. Readers follow the newest pointer, so an
        empty ``df`` leaves the date empty, a stopped write is never seen, other dates are untouched
        and nothing written earlier is deleted.
        """
        folder = f"{self._batch_dir(area, table)}/load_date={load_date}/run={uuid.uuid4().hex[:16]}"
        df.select(F.lit(load_date).cast("date").alias("load_date"), *df.columns).write.parquet(folder)
        pointers = self._pointer_dir(area, table, load_date)
        seqs = [int(n[:-5]) for n in fs.list_names(self.spark, pointers) if n.endswith(".json") and n[:-5].isdigit()]
        fs.write_text_atomic(self.spark, f"{pointers}/{(max(seqs) if seqs else 0) + 1:08d}.json",
                             json.dumps({"path": folder}))

    def _current_batch(self, area: str, table: str, load_date: str) -> str | None:
        pointers = self._pointer_dir(area, table, load_date)
        seqs = [int(n[:-5]) for n in fs.list_names(self.spark, pointers) if n.endswith(".json") and n[:-5].isdigit()]
        if not seqs:
            return None
        return json.loads(fs.read_text(self.spark, f"{pointers}/{max(seqs):08d}.json"))["path"]

    def batch_dates(self, area: str, table: str) -> list[str]:
        prefix = "load_date="
        return [n[len(prefix):] for n in fs.list_names(self.spark, f"{self._batch_dir(area, table)}/_current")
                if n.startswith(prefix)]

    def _read_paths(self, paths: list[str], schema: T.StructType) -> DataFrame:
        full = T.StructType([T.StructField("load_date", T.DateType(), True), *schema.fields])
        if not paths:
            return _empty(self.spark, full)
        return self.spark.read.schema(full).parquet(*paths).select(*full.fieldNames())

    def read_batches(self, area: str, table: str, schema: T.StructType) -> DataFrame:
        """The current batch of every load date of ``area/table``, with its load_date column."""
        paths = [self._current_batch(area, table, d) for d in self.batch_dates(area, table)]
        return self._read_paths([p for p in paths if p], schema)

    def read_batch(self, area: str, table: str, load_date: str, schema: T.StructType) -> DataFrame:
        """The current batch of one load date; ``schema`` lists the stored columns besides load_date."""
        path = self._current_batch(area, table, load_date)
        return self._read_paths([path] if path else [], schema)

    # ---- published table versions -------------------------------------------------------------

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def manifests(self) -> list[int]:
        return sorted(int(n[:-5]) for n in fs.list_names(self.spark, self._manifest_dir())
                      if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, seq: int | None = None) -> Manifest:
        """The manifest ``seq``, or the latest published one; an empty warehouse gives seq 0."""
        seqs = self.manifests()
        if seq is None:
            if not seqs:
                return Manifest()
            seq = seqs[-1]
        if seq == 0:
            return Manifest()
        return Manifest.from_json(fs.read_text(self.spark, f"{self._manifest_dir()}/{seq:08d}.json"))

    def new_run_id(self) -> str:
        return uuid.uuid4().hex[:16]

    def version_dir(self, table: str, run_id: str) -> str:
        return f"{self.root}/tables/{table}/run={run_id}"

    def read_table(self, table: str, schema: T.StructType, manifest: Manifest | None = None) -> DataFrame:
        """The published version of ``table`` in ``manifest`` (default: latest), empty if absent."""
        m = manifest if manifest is not None else self.manifest()
        if table in m.partitions:
            paths = list(m.partitions[table].values())
        else:
            paths = m.tables.get(table, [])
        if not paths:
            return _empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_version(self, table: str, run_id: str, df: DataFrame) -> list[str]:
        """Write a complete new version of ``table`` into a fresh folder; it is visible once published."""
        path = f"{self.version_dir(table, run_id)}/part={uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return [path]

    def write_partitions(self, table: str, run_id: str, df: DataFrame, by: str, sort_by: tuple[str, ...] = ()) -> str:
        """Write rows of a date-partitioned table into ``run=<id>/<by>=<value>`` folders.

        The partition column stays inside the files as well, so any set of partition folders can
        be read together without partition discovery. Rows are sorted by ``sort_by`` inside each
        file (after the partition column, which the writer needs first anyway).
        """
        path = f"{self.version_dir(table, run_id)}/part={uuid.uuid4().hex[:8]}"
        staged = df.withColumn(f"_{by}", F.col(by))
        if sort_by:
            staged = staged.sortWithinPartitions(f"_{by}", *sort_by)
        staged.write.partitionBy(f"_{by}").parquet(path)
        return path

    def publish(self, manifest: Manifest) -> Manifest:
        """Publish ``manifest`` as the next state: all tables it names become current together."""
        seqs = self.manifests()
        manifest.seq = (seqs[-1] if seqs else 0) + 1
        fs.write_text_atomic(self.spark, f"{self._manifest_dir()}/{manifest.seq:08d}.json", manifest.to_json())
        return manifest
