"""Bringing a warehouse in line with a new full export, also where timestamps don't tell what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.dates import timestamp_literal
from hearthmart.operators.exports import export_changes
from hearthmart.plans.params import LoadParams
from hearthmart.plans.pipeline import Star, full_load, remove_services
from hearthmart.session import scratch_dir
from hearthmart.sources.tables import SourceTables
from hearthmart.sources.warehouse import Warehouse

KEYS = {"app_users": "user_id", "provider_profiles": "provider_id", "care_types": "type_id", "opportunities": "opportunity_id",
        "services": "service_id", "meetings": "meeting_id", "payments": "payment_id"}


class ChangedTables(SourceTables):
    """An export whose changed rows carry the time of the comparison, so that a load of that time extracts them."""

    def __init__(self, export: SourceTables, changed: dict[str, DataFrame], at) -> None:
        super().__init__(export.spark, export.source_dir)
        self.export, self.changed, self.at = export, changed, at

    def table(self, name: str) -> DataFrame:
        df = self.export.table(name)
        if name not in self.changed:
            return df
        key = KEYS[name]
        changed = self.changed[name].select(key).distinct().withColumn("_changed", F.lit(True))
        stamped = F.when(F.col("_changed"), timestamp_literal(self.at)).otherwise(F.col("updated_at"))
        return df.join(changed, key, "left").withColumn("updated_at", stamped).select(*df.columns)


def list_changes(before: SourceTables, after: SourceTables) -> dict[str, DataFrame]:
    """The changed, new and deleted keys of every source table that the warehouse is built from."""
    found = {}
    for table, key in KEYS.items():
        path = scratch_dir(after.spark, f"changes-{table}")
        export_changes(before.table(table), after.table(table), key).write.parquet(path)
        found[table] = after.spark.read.parquet(path)
    return found


def sync_export(spark: SparkSession, before: SourceTables, after: SourceTables, wh: Warehouse, p: LoadParams) -> dict[str, DataFrame]:
    """Load what differs between the export last loaded and a new one; returns the changes found per table.

    Changed and new rows go through a normal load of ``p.load_date``; a service counts as changed, too, if a
    meeting or payment of it did. Deleted services then lose their fact, and their current version ends.
    Other deleted rows stay in their dimensions, since older facts may refer to them.
    """
    changes = list_changes(before, after)
    parts = [changes[table].join(source.table(table), KEYS[table]).select("service_id")
             for table in ("meetings", "payments") for source in (before, after)]
    touched = reduce(DataFrame.unionByName, parts, changes["services"].select("service_id"))
    full_load(spark, ChangedTables(after, changes | {"services": touched}, p.since), wh, p)
    remove_services(spark, wh, changes["services"].where("change = 'deleted'").select("service_id"), p)
    return changes


def service_versions(star: Star) -> DataFrame:
    """Every version in the service history, and whether the fact table holds a fact of it."""
    facts = star.fact_service.select("service_key", F.lit(True).alias("found"))
    return star.dim_service.join(facts, "service_key", "left").select(
        "service_id", "status", "valid_from", "valid_to", "is_current", F.coalesce("found", F.lit(False)).alias("has_fact"))
