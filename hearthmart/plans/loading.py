"""Staging-to-warehouse jobs: validate batches, merge dimensions, resolve facts, aggregate months.

Every job reads one staged batch (partition-pruned), splits off rows with a NULL required column
into the batch's quarantine partition (with the names of the failing columns and the run time),
and merges the rest. Results are written as new table versions and published by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthmart.functions.dates import as_date, timestamp_literal
from hearthmart.functions.bands import AGE_BAND_SCHEMA, PAYMENT_SCHEMA, age_band_frame, payment_frame
from hearthmart.operators.joins import (band_join, calendar_lookup, current_version_lookup, keys_if_small, member_lookup,
                                        restrict_to)
from hearthmart.operators.keys import surrogate_keys
from hearthmart.operators.quality import REASONS, null_reasons
from hearthmart.operators.scd import scd1_merge, scd2_merge
from hearthmart.plans.buckets import touched_portion, write_portion
from hearthmart.plans.generated import CALENDAR_SCHEMA
from hearthmart.plans.params import LoadParams
from hearthmart.plans.staging import STAGING_SCHEMAS, observed_write, read_staged
from hearthmart.sources.warehouse import Manifest

_L, _S, _D, _I, _B = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class DimensionSpec:
    """How one staged entity becomes a dimension."""

    entity: str
    table: str
    key: str
    surrogate: str
    cols: tuple[str, ...]
    required: tuple[str, ...]
    history: bool = False
    tracked: tuple[str, ...] = ()
    insert_only: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return DIMENSION_SCHEMAS[self.table]


_PERSON = ("full_name", "tax_id", "phone", "gender", "username", "age", "birth_date")

DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("client", "dim_client", "client_id", "client_key", _PERSON, ("client_id", *_PERSON[:5], "age", "birth_date")),
    DimensionSpec("provider", "dim_provider", "provider_id", "provider_key", (*_PERSON, "hourly_rate"),
                  ("provider_id", *_PERSON[:5], "age", "birth_date", "hourly_rate")),
    DimensionSpec("location", "dim_location", "location_id", "location_key", ("state", "city", "street", "district"),
                  ("location_id", "state", "city", "street", "district")),
    DimensionSpec("service_type", "dim_service_type", "type_id", "type_key", ("type_name", "description"),
                  ("type_id", "type_name", "description")),
    DimensionSpec("opportunity", "dim_opportunity", "opportunity_id", "opportunity_key",
                  ("title", "description", "status", "is_public", "candidate_count"),
                  ("opportunity_id", "status", "type_id", "is_public", "candidate_count", "title", "description"),
                  history=True, tracked=("status", "title", "description")),
    DimensionSpec("service", "dim_service", "service_id", "service_key", ("status",),
                  ("service_id", "status", "client_id", "provider_id", "opportunity_id", "amount"),
                  history=True, tracked=("status",)),
)
DIMENSION_BY_ENTITY = {d.entity: d for d in DIMENSIONS}

_HIST = [("valid_from", _D), ("valid_to", _D), ("is_current", _B)]
_PERSON_T = [("full_name", _S), ("tax_id", _S), ("phone", _S), ("gender", _S), ("username", _S), ("age", _I),
             ("birth_date", _D)]

DIMENSION_SCHEMAS: dict[str, T.StructType] = {
    "dim_client": _struct(("client_key", _L), ("client_id", _L), *_PERSON_T),
    "dim_provider": _struct(("provider_key", _L), ("provider_id", _L), *_PERSON_T, ("hourly_rate", T.DecimalType(10, 2))),
    "dim_location": _struct(("location_key", _L), ("location_id", _L), ("state", _S), ("city", _S), ("street", _S),
                            ("district", _S)),
    "dim_service_type": _struct(("type_key", _L), ("type_id", _L), ("type_name", _S), ("description", _S)),
    "dim_opportunity": _struct(("opportunity_key", _L), ("opportunity_id", _L), ("title", _S), ("description", _S),
                               ("status", _S), ("is_public", _B), ("candidate_count", _L), *_HIST),
    "dim_service": _struct(("service_key", _L), ("service_id", _L), ("status", _S), *_HIST),
}

FACT_SCHEMA = _struct(
    ("fact_key", _L), ("calendar_key", _L), ("client_key", _L), ("provider_key", _L), ("location_key", _L),
    ("opportunity_key", _L), ("service_key", _L), ("payment_key", _L), ("client_band_key", _I),
    ("provider_band_key", _I), ("type_key", _L), ("quantity", _I), ("amount", T.DecimalType(18, 2)),
    ("service_id", _L), ("status", _S), ("load_date", _D))

MONTHLY_SCHEMA = _struct(("calendar_key", _L), ("year", _I), ("month", _I), ("completed", _L),
                         ("total_amount", T.DecimalType(38, 2)))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "dim_calendar": CALENDAR_SCHEMA,
    "dim_age_band": AGE_BAND_SCHEMA,
    "dim_payment": PAYMENT_SCHEMA,
    **DIMENSION_SCHEMAS,
    "fact_service": FACT_SCHEMA,
    "fact_completed_month": MONTHLY_SCHEMA,
}

# Keys a fact must resolve, named as in its quarantine reasons.
FACT_KEYS = (("client", "client_key"), ("provider", "provider_key"), ("location", "location_key"),
             ("opportunity", "opportunity_key"), ("service", "service_key"), ("service_type", "type_key"),
             ("calendar", "calendar_key"), ("client_band", "client_band_key"),
             ("provider_band", "provider_band_key"), ("payment", "payment_key"))


def quarantine_schema(entity: str) -> T.StructType:
    """Stored columns of a quarantine table: the staged columns, the run time and the reasons."""
    return T.StructType([*STAGING_SCHEMAS[entity].fields,
                         T.StructField("violated_at", T.TimestampNTZType(), True),
                         T.StructField(REASONS, T.ArrayType(T.StringType()), True)])


def stamp_rejected(bad: DataFrame, entity: str, p: LoadParams) -> DataFrame:
    cols = STAGING_SCHEMAS[entity].fieldNames()
    return bad.select(*cols, timestamp_literal(p.run_ts).alias("violated_at"), REASONS)


def merge_dimension(spec: DimensionSpec, current: DataFrame, accepted: DataFrame, p: LoadParams,
                    start_key: int | None = None, batch_rows: int | None = None,
                    dim_rows: int | None = None) -> DataFrame:
    """The dimension after merging the accepted batch rows, in the dimension's column order."""
    batch = accepted.select(spec.key, *spec.cols)
    if "is_public" in spec.cols:
        batch = batch.withColumn("is_public", F.col("is_public") == 1)
    if spec.history:
        merged = scd2_merge(current, batch, spec.key, spec.tracked, spec.cols, spec.surrogate, p.effective,
                            start_key=start_key, batch_rows=batch_rows, dim_rows=dim_rows)
    else:
        merged = scd1_merge(current, batch, spec.key, spec.cols, spec.surrogate, spec.insert_only,
                            start_key=start_key, batch_rows=batch_rows, dim_rows=dim_rows)
    return merged.select(*spec.schema.fieldNames())


def validate_batch(wh, entity: str, batch: DataFrame, required, p: LoadParams) -> tuple[DataFrame, dict]:
    """Quarantine the batch rows with a NULL required column; return the accepted rows and counts.

    The staged and rejected counts are observed while the quarantine partition is written.
    """
    tagged = batch.withColumn(REASONS, null_reasons(required))
    m = observed_write(tagged, lambda d: wh.replace_batch(
        "quarantine", entity, p.load_date_str, stamp_rejected(d.where(F.size(REASONS) > 0), entity, p)),
        rejected=F.count_if(F.size(REASONS) > 0))
    staged, rejected = int(m["rows"] or 0), int(m["rejected"] or 0)
    return tagged.where(F.size(REASONS) == 0).drop(REASONS), {"staged": staged, "rejected": rejected,
                                                              "accepted": staged - rejected}


def load_dimension(spec: DimensionSpec, wh, base: Manifest, p: LoadParams, run_id: str) -> dict:
    """Validate one staged batch, quarantine its rejects and merge the rest into the dimension published in ``base``.

    Only the buckets that hold members of the batch are read and rewritten. Returns the dimension's paths
    and number of buckets, the counts (staged, accepted, rejected, rows) and the new largest surrogate
    key. When no batch row is accepted the published version is kept as it is, without a rewrite.
    """
    start_key, paths = base.max_keys.get(spec.table, 0), base.tables.get(spec.table)
    before = int(base.counts.get(spec.table, {}).get("loaded") or 0) if paths else 0
    batch = read_staged(wh, spec.entity, p.load_date_str)
    ok, counts = validate_batch(wh, spec.entity, batch, spec.required, p)
    if counts["accepted"] == 0 and paths:
        return {"paths": paths, "buckets": base.buckets.get(spec.table, 1), **counts, "rows": before, "max_key": start_key}
    portion = touched_portion(wh, base, spec.table, spec.schema, ok, spec.key, before + counts["accepted"], p.bucket_rows)
    merged = merge_dimension(spec, portion.rows, ok, p, start_key, batch_rows=counts["accepted"],
                             dim_rows=round(before * portion.share))
    written, m = write_portion(wh, spec.table, run_id, portion, merged, spec.key, max_key=F.max(spec.surrogate),
                               added=F.count_if(F.col(spec.surrogate) > start_key))
    # Merges take no row out, so those of the other buckets needn't be counted.
    return {"paths": written, "buckets": portion.buckets, **counts, "rows": before + int(m["added"] or 0),
            "max_key": max(start_key, int(m["max_key"] or 0))}


def resolve_facts(staged: DataFrame, dims: dict[str, DataFrame], calendar: DataFrame,
                  staged_rows: int | None = None, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Attach every surrogate key to the staged facts; unresolved keys stay NULL.

    Bands are recomputed from the dimensions' ages, ignoring the staged bands. Opportunity and
    service resolve to their current history version, and the fact takes that version's status, so
    reports by status need no join. Fact-sized dimensions (location,
    opportunity, service) are shuffle-joined; the calendar, bands and payment members are bounded
    by construction and broadcast. When ``staged_rows`` shows the batch is small, each dimension is
    first reduced map-side to the members the batch refers to (broadcast keys), so a daily batch
    never shuffles a fact-sized dimension.
    """
    spark = staged.sparkSession

    def dim(name: str, key: str) -> DataFrame:
        target = (dim_rows or {}).get(name)
        return restrict_to(dims[name], keys_if_small(staged, key, staged_rows, target), key)

    f = staged
    f = f.join(dim("dim_client", "client_id").select("client_id", "client_key", F.col("age").alias("_client_age")),
               "client_id", "left")
    f = f.join(dim("dim_provider", "provider_id").select("provider_id", "provider_key",
                                                        F.col("age").alias("_provider_age")), "provider_id", "left")
    bands = age_band_frame(spark)
    f = band_join(f, "_client_age", bands, "age_from", "age_to", ["band_code"], "client_")
    f = band_join(f, "_provider_age", bands, "age_from", "age_to", ["band_code"], "provider_")
    f = f.withColumnRenamed("client_band_code", "client_band_key").withColumnRenamed("provider_band_code", "provider_band_key")
    f = f.join(dim("dim_location", "location_id").select("location_id", "location_key"), "location_id", "left")
    f = current_version_lookup(f, dim("dim_opportunity", "opportunity_id"), "opportunity_id", ["opportunity_key"])
    f = current_version_lookup(f, dim("dim_service", "service_id"), "service_id", ["service_key", "status"])
    f = f.join(dim("dim_service_type", "type_id").select("type_id", "type_key"), "type_id", "left")
    f = calendar_lookup(f, calendar, "fact_date", "calendar_key")
    f = member_lookup(f, payment_frame(spark), "payment_method", "method", "payment_key")
    reasons = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(name)) for name, k in FACT_KEYS]))
    return f.withColumn(REASONS, reasons)


def load_facts(wh, old_fact: DataFrame, old_partitions: dict[str, str], old_counts: dict[str, int],
               dims: dict[str, DataFrame], calendar: DataFrame, p: LoadParams, run_id: str, start_key: int,
               staged_rows: int | None = None, dim_rows: dict[str, int] | None = None,
               held: DataFrame | None = None) -> dict:
    """Resolve the staged facts and those ``held`` from earlier loads, quarantine unresolved ones and write the new fact partitions.

    The resolved batch is written once (``resolved/fact`` under the warehouse), and the quarantine,
    the key assignment and the fact itself read that copy. One fact per service: an accepted fact for a service already in the table replaces it and
    keeps its fact key; a rejected reload leaves the old fact. Only the load-date partitions that
    hold superseded facts are rewritten; the others are carried over unchanged. Row counts per
    partition are observed during the write and kept with the published version.
    """
    ld = p.load_date_str
    staged = read_staged(wh, "fact", ld)
    if held is not None:
        staged, staged_rows = staged.unionByName(held), None
    resolved = resolve_facts(staged, dims, calendar, staged_rows if staged_rows is not None else staged.count(),
                             dim_rows)
    m = observed_write(resolved, lambda d: wh.replace_batch("resolved", "fact", ld, d),
                       rejected=F.count_if(F.size(REASONS) > 0))
    staged_n, rejected = int(m["rows"] or 0), int(m["rejected"] or 0)
    resolved = wh.read_batch("resolved", "fact", ld, resolved.schema).drop("load_date")
    wh.replace_batch("quarantine", "fact", ld, stamp_rejected(resolved.where(F.size(REASONS) > 0), "fact", p))
    if staged_n == rejected and old_partitions:
        return {"partitions": dict(old_partitions), "partition_counts": dict(old_counts), "accepted": 0,
                "affected": [], "rejected": rejected, "staged": staged_n, "max_key": start_key}
    good = resolved.where(F.size(REASONS) == 0).select(
        *[c for c in FACT_SCHEMA.fieldNames() if c not in ("fact_key", "load_date")])
    good_keys = keys_if_small(good, "service_id", staged_n - rejected, sum(old_counts.values()))
    old = restrict_to(old_fact.select("fact_key", "service_id", "load_date"), good_keys, "service_id")
    kept_keys = good.join(old.select("service_id", "fact_key"), "service_id", "inner")
    new_rows = good.join(old.select("service_id"), "service_id", "left_anti")
    new_keyed = surrogate_keys(new_rows, "fact_key", ["service_id"], start_key)
    accepted = kept_keys.unionByName(new_keyed).withColumn("load_date", F.lit(p.load_date))
    if old_partitions:
        affected = sorted(r[0].isoformat() for r in old.join(good.select("service_id"), "service_id", "left_semi")
                          .select("load_date").distinct().collect())
    else:
        affected = []
    if ld in old_partitions and ld not in affected:
        affected.append(ld)
    superseded_keys = good_keys if good_keys is not None else good.select("service_id")
    carried = (old_fact.where(F.col("load_date").isin([as_date(a) for a in affected]))
               .join(superseded_keys, "service_id", "left_anti") if affected else old_fact.limit(0))
    out = carried.select(*FACT_SCHEMA.fieldNames()).unionByName(accepted.select(*FACT_SCHEMA.fieldNames()))
    written = replace_fact_dates(wh, run_id, out, sorted(set(affected) | {ld}), old_partitions, old_counts)
    return {**written, "accepted": staged_n - rejected, "affected": affected, "rejected": rejected, "staged": staged_n,
            "max_key": written["max_key"] if written["max_key"] is not None else start_key}


def replace_fact_dates(wh, run_id: str, rows: DataFrame, dates: list[str], old_partitions: dict[str, str],
                       old_counts: dict[str, int]) -> dict:
    """Write ``rows`` as the facts of the load ``dates``; the partitions of other dates are carried over.

    Returns all partitions with their row counts, and the largest fact key written.
    """
    holder = {}
    # Files are sorted by calendar key, so row-group statistics let period reports skip data.
    w = observed_write(rows, lambda d: holder.setdefault("root", wh.write_partitions("fact_service", run_id, d, "load_date",
                                                                                     sort_by=("calendar_key",))),
                       max_key=F.max("fact_key"),
                       **{f"n_{i}": F.count_if(F.col("load_date") == F.lit(as_date(x))) for i, x in enumerate(dates)})
    partitions = {k: v for k, v in old_partitions.items() if k not in dates}
    counts = {k: v for k, v in old_counts.items() if k not in dates}
    for i, x in enumerate(dates):
        n = int(w[f"n_{i}"] or 0)
        if n:
            partitions[x] = f"{holder['root']}/_load_date={x}"
            counts[x] = n
    return {"partitions": partitions, "partition_counts": counts,
            "max_key": int(w["max_key"]) if w["max_key"] is not None else None}


def _completed_by_month(facts: DataFrame, days: DataFrame, sign: int) -> DataFrame:
    completed = facts.where(F.col("status") == "COMPLETED").join(F.broadcast(days), "calendar_key")
    return completed.groupBy("year", "month").agg(
        (F.sum(F.col("quantity").cast("bigint")) * sign).alias("completed"),
        (F.sum(F.col("amount").cast("decimal(38,2)")) * sign).cast("decimal(38,2)").alias("total_amount"))


def _keyed_to_months(agg: DataFrame, calendar: DataFrame) -> DataFrame:
    months = calendar.where(F.col("level") == "MONTH").select(F.col("calendar_key").alias("month_key"), "year", "month")
    keyed = agg.join(F.broadcast(months), ["year", "month"], "left")
    guard = F.when(F.col("month_key").isNull(), F.raise_error(F.concat(
        F.lit("calendar has no MONTH row for "), F.col("year").cast("string"), F.lit("-"),
        F.col("month").cast("string")))).otherwise(F.lit(True))
    return keyed.where(guard).select(F.col("month_key").alias("calendar_key"), F.col("year").cast("int"),
                                     F.col("month").cast("int"), F.col("completed").cast("bigint"),
                                     F.col("total_amount").cast("decimal(38,2)"))


def monthly_after_load(old_monthly: DataFrame, added: DataFrame, removed: DataFrame, calendar: DataFrame) -> DataFrame:
    """The monthly aggregate after a load, updated by difference instead of rescanning every fact.

    Facts never change in place: a load adds facts and removes the ones it supersedes. So the new
    totals are the old ones plus the completed facts added minus the completed facts removed, per
    month; a month whose completed count drops to zero disappears. Equal to
    :func:`fact_completed_month` over the whole new fact table, at the cost of the batch only.
    """
    days = calendar.where(F.col("level") == "DAY").select("calendar_key", "year", "month")
    delta = _completed_by_month(added, days, 1).unionByName(_completed_by_month(removed, days, -1))
    totals = (old_monthly.select("year", "month", "completed", "total_amount").unionByName(delta)
              .groupBy("year", "month").agg(F.sum("completed").alias("completed"),
                                            F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))
              .where(F.col("completed") > 0))
    return _keyed_to_months(totals, calendar)


def fact_completed_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Completed facts and their exact total per calendar month, keyed to the calendar's MONTH row.

    A month with completed facts but no MONTH row fails the job rather than being dropped.
    """
    days = calendar.where(F.col("level") == "DAY").select("calendar_key", "year", "month")
    return _keyed_to_months(_completed_by_month(fact, days, 1), calendar)
