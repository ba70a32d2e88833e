"""Running whole loads: generated dimensions, staging, the warehouse load, reruns and daily loads.

A load writes every new table version first and publishes them together in one manifest at the
end, so a load that stops part-way publishes nothing and can simply be run again. Rerunning the
latest load date rebuilds it from the state that load started from, so the rerun replaces the
earlier run instead of stacking on it. Loads must arrive in load-date order.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.frames import empty_frame
from hearthmart.plans.buckets import touched_portion, write_portion
from hearthmart.plans.generated import CALENDAR_SCHEMA, dim_age_band, dim_calendar, dim_payment
from hearthmart.operators.joins import keys_if_small, restrict_to
from hearthmart.plans.loading import (DIMENSIONS, FACT_SCHEMA, MONTHLY_SCHEMA, TABLE_SCHEMAS, load_dimension,
                                      load_facts, monthly_after_load, quarantine_schema, replace_fact_dates)
from hearthmart.plans.params import LoadParams, backfill_params
from hearthmart.plans.staging import HELD_SCHEMA, STAGING_SCHEMAS, counted_write, observed_write, read_staged, stage_batch
from hearthmart.session import scratch_dir
from hearthmart.sources.fs import file_states
from hearthmart.sources.schemas import SOURCE_SCHEMAS
from hearthmart.sources.tables import SourceTables
from hearthmart.sources.warehouse import Manifest, Warehouse

WAREHOUSE_TABLES = ("dim_calendar", "dim_age_band", "dim_payment", "dim_client", "dim_provider", "dim_location",
                    "dim_service_type", "dim_opportunity", "dim_service", "fact_service", "fact_completed_month")


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a step (used for recovery drills)."""


def _maybe_stop(step: str, stop_after: str | None) -> None:
    if stop_after == step:
        raise LoadStopped(f"load stopped after {step}")


def base_manifest(wh: Warehouse, load_date: dt.date) -> Manifest:
    """The state a load of ``load_date`` starts from.

    The latest published state, except that a rerun of the latest load date starts from the state
    before it, with the newest calendar. A load date older than the latest is refused: history must be
    loaded in order.
    """
    newest = m = wh.manifest()
    ld = load_date.isoformat()
    while m.load_date == ld and m.base is not None:
        m = wh.manifest(m.base)
    if m.load_date is not None and m.load_date > ld:
        raise ValueError(f"load {ld} is older than the published load {m.load_date}")
    if "dim_calendar" in newest.tables:
        for kept, latest in ((m.tables, newest.tables), (m.counts, newest.counts), (m.max_keys, newest.max_keys)):
            if "dim_calendar" in latest:
                kept["dim_calendar"] = latest["dim_calendar"]
        m.calendar_ranges = list(newest.calendar_ranges)
    return m


class Star:
    """Read access to one published state of a warehouse."""

    def __init__(self, wh: Warehouse, manifest: Manifest | None = None):
        self.wh = wh
        self.manifest = manifest if manifest is not None else wh.manifest()

    def table(self, name: str) -> DataFrame:
        return self.wh.read_table(name, TABLE_SCHEMAS[name], self.manifest)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def _calendar_covered(base: Manifest, p: LoadParams) -> bool:
    """True when an earlier run already generated every date of the requested calendar range."""
    a, b = p.calendar_start.isoformat(), p.calendar_end.isoformat()
    return a > b or any(lo <= a and b <= hi for lo, hi in base.calendar_ranges)


def _generate(spark: SparkSession, wh: Warehouse, base: Manifest, p: LoadParams, run_id: str, m: Manifest,
              keep_static: bool = False) -> None:
    """Write the calendar (extended when the range has new dates) and the static dimensions.

    With ``keep_static`` the band and payment tables already published are carried over, since
    they never change; otherwise new versions are written.
    """
    generated = {}
    for name, build in (("dim_age_band", dim_age_band), ("dim_payment", dim_payment)):
        if not (keep_static and name in base.tables):
            generated[name] = build(spark)
    if not ("dim_calendar" in base.tables and _calendar_covered(base, p)):
        existing = wh.read_table("dim_calendar", CALENDAR_SCHEMA, base)
        generated["dim_calendar"] = dim_calendar(spark, p.calendar_start, p.calendar_end, existing,
                                                 start_key=base.max_keys.get("dim_calendar", 0))
        if p.calendar_start <= p.calendar_end:
            m.calendar_ranges = [*base.calendar_ranges, [p.calendar_start.isoformat(), p.calendar_end.isoformat()]]
    start = base.max_keys.get("dim_calendar", 0)
    for name, df in generated.items():
        out = {}
        extra = {"max_key": F.max("calendar_key")} if name == "dim_calendar" else {}
        w = observed_write(df, lambda d, n=name: out.setdefault("p", wh.write_version(n, run_id, d)), **extra)
        m.tables[name] = out["p"]
        m.counts[name] = {"loaded": int(w["rows"] or 0), "rejected": 0}
        if name == "dim_calendar":
            m.max_keys[name] = int(w["max_key"]) if w["max_key"] is not None else start


def preload_dimensions(spark: SparkSession, wh: Warehouse, p: LoadParams) -> Manifest:
    """Generate the calendar, age bands and payment members and publish them.

    The calendar is extended (existing dates and keys kept); the static tables are rewritten,
    so rerunning changes nothing.
    """
    base = wh.manifest()
    m = _next_manifest(base, base.load_date)
    _generate(spark, wh, base, p, wh.new_run_id(), m)
    return wh.publish(m)


def _next_manifest(base: Manifest, load_date: str | None) -> Manifest:
    return Manifest(load_date=load_date, base=base.seq, tables=dict(base.tables), partitions=dict(base.partitions),
                    counts=dict(base.counts), max_keys=dict(base.max_keys),
                    calendar_ranges=list(base.calendar_ranges), buckets=dict(base.buckets),
                    partition_counts={k: dict(v) for k, v in base.partition_counts.items()})


def _load_warehouse(spark: SparkSession, wh: Warehouse, base: Manifest, p: LoadParams, run_id: str,
                    m: Manifest, stop_after: str | None, staged_facts: int | None = None) -> None:
    """Merge the six dimensions (independent, so they run as concurrent Spark jobs), then resolve
    the facts against them and rebuild the monthly aggregate."""
    steps = {}
    dims = {}

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        results = list(pool.map(lambda spec: load_dimension(spec, wh, base, p, run_id), DIMENSIONS))
    for spec, r in zip(DIMENSIONS, results):
        m.tables[spec.table], m.buckets[spec.table] = r["paths"], r["buckets"]
        m.max_keys[spec.table] = r["max_key"]
        dims[spec.table] = wh.read_table(spec.table, spec.schema, m)
        m.counts[spec.table] = {"loaded": r["rows"], "rejected": r["rejected"]}
        steps[spec.table] = {"accepted": r["accepted"], "rejected": r["rejected"], "staged": r["staged"]}
        _maybe_stop(spec.table, stop_after)
    calendar = spark.read.schema(CALENDAR_SCHEMA).parquet(*m.tables["dim_calendar"])
    old_fact = wh.read_table("fact_service", FACT_SCHEMA, base)
    f = load_facts(wh, old_fact, base.partitions.get("fact_service", {}),
                   base.partition_counts.get("fact_service", {}), dims, calendar, p, run_id,
                   base.max_keys.get("fact_service", 0), staged_rows=staged_facts, held=held_facts(wh, base, p),
                   dim_rows={t: m.counts[t]["loaded"] for t in dims})
    m.partitions["fact_service"] = f["partitions"]
    m.partition_counts["fact_service"] = f["partition_counts"]
    m.max_keys["fact_service"] = f["max_key"]
    m.counts["fact_service"] = {"loaded": sum(f["partition_counts"].values()), "rejected": f["rejected"]}
    steps["fact_service"] = {"accepted": f["accepted"], "rejected": f["rejected"], "staged": f["staged"]}
    _maybe_stop("fact_service", stop_after)
    fact = (spark.read.schema(FACT_SCHEMA).parquet(*f["partitions"].values()) if f["partitions"]
            else empty_frame(spark, FACT_SCHEMA))
    added = fact.where(F.col("load_date") == F.lit(p.load_date))
    if f["affected"]:
        keys = keys_if_small(added, "service_id", f["accepted"],
                             sum(base.partition_counts.get("fact_service", {}).values()))
        removed = (old_fact.where(F.col("load_date").isin([dt.date.fromisoformat(x) for x in f["affected"]]))
                   .join(keys if keys is not None else added.select("service_id"), "service_id", "left_semi"))
    else:
        removed = old_fact.limit(0)
    if f["accepted"] == 0 and "fact_completed_month" in base.tables:
        rows = int(base.counts.get("fact_completed_month", {}).get("loaded") or 0)
        m.tables["fact_completed_month"] = base.tables["fact_completed_month"]
    else:
        old_monthly = wh.read_table("fact_completed_month", MONTHLY_SCHEMA, base)
        monthly = monthly_after_load(old_monthly, added, removed, calendar)
        out = {}
        rows = counted_write(monthly, lambda d: out.setdefault("p", wh.write_version("fact_completed_month", run_id, d)))
        m.tables["fact_completed_month"] = out["p"]
    m.counts["fact_completed_month"] = {"loaded": rows, "rejected": 0}
    steps["fact_completed_month"] = {"accepted": rows, "rejected": 0}
    m.counts["_steps"] = steps
    _maybe_stop("fact_completed_month", stop_after)


def held_services(wh: Warehouse, base: Manifest) -> DataFrame | None:
    """Services (``service_id``) that the loads up to ``base`` left without a fact; None when there are none.

    A load retries what the load before it rejected, so the newest quarantine batch names them all.
    A service whose changed row was rejected keeps its earlier fact and isn't held up.
    """
    rejected = base.counts.get("fact_service", {}).get("rejected")
    if base.load_date is None or not rejected:
        return None
    held = wh.read_batch("quarantine", "fact", base.load_date, quarantine_schema("fact")).select("service_id")
    facts = wh.read_table("fact_service", FACT_SCHEMA, base).select("service_id")
    known = restrict_to(facts, keys_if_small(held, "service_id", rejected, base.counts["fact_service"]["loaded"]),
                        "service_id")
    held = held.join(known, "service_id", "left_anti")
    small = keys_if_small(held, "service_id", rejected, base.counts["dim_service"]["loaded"])
    return held if small is None else small


def held_facts(wh: Warehouse, base: Manifest, p: LoadParams) -> DataFrame | None:
    """Staged facts that the loads up to ``base`` rejected and the batch of ``p.load_date`` leaves out; None without any.

    A batch staged after the load before it brings the held-up services itself, with fresh lookups. One
    staged earlier, while loads were behind, couldn't know of them, so their rejected rows are tried again.
    """
    held = held_services(wh, base)
    if held is None:
        return None
    ld = p.load_date_str
    brought = (read_staged(wh, "fact", ld).select("service_id")
               .unionByName(wh.read_batch("staging", "held", ld, HELD_SCHEMA).select("service_id")))
    rejected = wh.read_batch("quarantine", "fact", base.load_date, quarantine_schema("fact"))
    again = rejected.select(*STAGING_SCHEMAS["fact"].fieldNames()).join(held.join(brought, "service_id", "left_anti"),
                                                                       "service_id", "left_semi")
    return again if p.date_basis == "service" else again.withColumn("fact_date", F.lit(p.load_date))


def run_staging(src: SourceTables, wh: Warehouse, p: LoadParams) -> dict[str, int]:
    """Stage the batch of ``p.load_date``, with the services that the loads published before it hold up."""
    m = wh.manifest()
    while m.load_date is not None and m.load_date >= p.load_date_str:
        m = wh.manifest(m.base or 0)
    return stage_batch(src, wh, p, held_services(wh, m))


def run_warehouse(spark: SparkSession, wh: Warehouse, p: LoadParams, stop_after: str | None = None) -> Manifest:
    """Load the staged batch of ``p.load_date``: six dimension merges, the fact, the monthly aggregate.

    Batches may have been staged long before; each must be loaded in date order. Either way the facts
    are those of loading every batch right after staging it.
    """
    base = base_manifest(wh, p.load_date)
    m = _next_manifest(base, p.load_date_str)
    m.counts.pop("_staged", None)
    _load_warehouse(spark, wh, base, p, wh.new_run_id(), m, stop_after)
    return wh.publish(m)


def full_load(spark: SparkSession, src: SourceTables, wh: Warehouse, p: LoadParams,
              stop_after: str | None = None) -> Manifest:
    """Generate dimensions, stage the batch, load the warehouse and publish everything at once.

    ``stop_after`` names a step (``generate``, ``staging``, a dimension table, ``fact_service``,
    ``fact_completed_month``) after which the load stops without publishing, as a failure would.
    """
    base = base_manifest(wh, p.load_date)
    run_id = wh.new_run_id()
    m = _next_manifest(base, p.load_date_str)
    _generate(spark, wh, base, p, run_id, m, keep_static=True)
    _maybe_stop("generate", stop_after)
    m.counts["_staged"] = run_staging(src, wh, p)
    _maybe_stop("staging", stop_after)
    _load_warehouse(spark, wh, base, p, run_id, m, stop_after, staged_facts=m.counts["_staged"]["fact"])
    return wh.publish(m)


def remove_services(spark: SparkSession, wh: Warehouse, gone: DataFrame, p: LoadParams) -> Manifest:
    """Take out the facts of services that no longer exist and end their current versions on ``p``'s effective date.

    ``gone`` holds each ``service_id`` once. Only load dates with such facts are rewritten, and the monthly
    aggregate is updated by what they summed up to.
    """
    base = wh.manifest()
    m = _next_manifest(base, base.load_date)
    run_id = wh.new_run_id()
    portion = touched_portion(wh, base, "dim_service", TABLE_SCHEMAS["dim_service"], gone, "service_id",
                              base.counts["dim_service"]["loaded"], p.bucket_rows)
    services = portion.rows
    ends = F.col("is_current") & F.col("_gone").isNotNull()
    closed = (services.join(gone.select("service_id", F.lit(True).alias("_gone")), "service_id", "left")
              .withColumn("valid_to", F.when(ends, F.lit(p.effective)).otherwise(F.col("valid_to")))
              .withColumn("is_current", F.col("is_current") & ~ends))
    m.tables["dim_service"], _ = write_portion(wh, "dim_service", run_id, portion, closed.select(*services.columns), "service_id")
    m.buckets["dim_service"] = portion.buckets

    facts = wh.read_table("fact_service", FACT_SCHEMA, base)
    removed = facts.join(gone, "service_id", "left_semi")
    dates = [r[0].isoformat() for r in removed.select("load_date").distinct().collect()]
    if dates:
        kept = (facts.where(F.col("load_date").isin([dt.date.fromisoformat(d) for d in dates]))
                .join(gone, "service_id", "left_anti").select(*facts.columns))
        w = replace_fact_dates(wh, run_id, kept, dates, base.partitions["fact_service"], base.partition_counts["fact_service"])
        m.partitions["fact_service"], m.partition_counts["fact_service"] = w["partitions"], w["partition_counts"]
        m.counts["fact_service"] = {**m.counts["fact_service"], "loaded": sum(w["partition_counts"].values())}
        calendar = wh.read_table("dim_calendar", CALENDAR_SCHEMA, base)
        months = monthly_after_load(wh.read_table("fact_completed_month", MONTHLY_SCHEMA, base), facts.limit(0), removed, calendar)
        rows = counted_write(months, lambda d: m.tables.update(fact_completed_month=wh.write_version("fact_completed_month", run_id, d)))
        m.counts["fact_completed_month"] = {"loaded": rows, "rejected": 0}
    return wh.publish(m)


_BACKFILLS: dict[tuple, str] = {}


def backfill_warehouse(spark: SparkSession, source_dir: str, params: LoadParams | None = None) -> Star:
    """The warehouse after the standard backfill of ``source_dir``, built once per session.

    The warehouse lives in a fresh folder under the session's checkpoint folder; later calls in
    the same session with the same parameters reuse the published result until a source file changes.
    """
    p = params or backfill_params()
    source_dir = source_dir.rstrip("/")
    files = frozenset().union(*(file_states(spark, f"{source_dir}/{table}.parquet") for table in SOURCE_SCHEMAS))
    memo_key = (spark.sparkContext.applicationId, source_dir, files, p)
    root = _BACKFILLS.get(memo_key)
    if root is not None:
        wh = Warehouse(spark, root)
        if wh.manifests():
            return Star(wh)
    wh = Warehouse(spark, scratch_dir(spark, "backfill"))
    full_load(spark, SourceTables(spark, source_dir), wh, p)
    _BACKFILLS[memo_key] = wh.root
    return Star(wh)
