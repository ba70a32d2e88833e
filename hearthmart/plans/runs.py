"""Load runs and what they report: staged batches, dimensions, counts, reconciliation, reruns.

The ``*_job`` functions take a folder of source tables. Jobs that describe the standard backfill
read the warehouse built once per session by :func:`backfill_warehouse`; jobs that exercise a
particular run sequence (reruns, extensions, other dating) build their own warehouse in a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthmart.functions.frames import literal_frame
from hearthmart.operators.quality import REASONS
from hearthmart.plans.generated import calendar_gaps, dim_calendar
from hearthmart.plans.loading import DIMENSIONS, quarantine_schema
from hearthmart.plans.params import LoadParams, backfill_params
from hearthmart.plans.pipeline import (WAREHOUSE_TABLES, LoadStopped, Star, backfill_warehouse, full_load,
                                       preload_dimensions, run_staging, run_warehouse)
from hearthmart.plans.staging import STAGING_ORDER, STAGING_SCHEMAS, counted_write, stage_services
from hearthmart.session import scratch_dir
from hearthmart.sources.tables import SourceTables
from hearthmart.sources.warehouse import Warehouse


# Quarantine table of each warehouse table that validates its input.
QUARANTINE_OF = {d.table: d.entity for d in DIMENSIONS} | {"fact_service": "fact"}
ENTITY_KEYS = {d.entity: d.key for d in DIMENSIONS} | {"fact": "service_id"}


def staged_batch(star: Star, entity: str, load_date: str) -> DataFrame:
    """One staging partition with its load_date, as stored."""
    return star.wh.read_batch("staging", entity, load_date, STAGING_SCHEMAS[entity])


def quarantined_batch(star: Star, entity: str, load_date: str) -> DataFrame:
    return star.wh.read_batch("quarantine", entity, load_date, quarantine_schema(entity))


def table_counts(star: Star, load_date: str) -> DataFrame:
    """Rows of every warehouse table and the rows quarantined for it under ``load_date``.

    Both come from counts Spark measured while writing (recorded in the published manifest), so
    the report costs no extra scan.
    """
    counts = star.manifest.counts
    quarantined = star.manifest.counts.get("_steps", {})
    rows = []
    for t in WAREHOUSE_TABLES:
        loaded = int(counts.get(t, {}).get("loaded") or 0)
        rejected = int(quarantined.get(t, {}).get("rejected", 0)) if t in QUARANTINE_OF else 0
        rows.append((t, loaded, rejected))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("loaded", T.LongType()),
                           T.StructField("rejected", T.LongType())])
    return literal_frame(star.wh.spark, rows, schema)


def staging_counts(star: Star) -> DataFrame:
    staged = star.manifest.counts.get("_staged", {})
    schema = T.StructType([T.StructField("staging_table", T.StringType()), T.StructField("staged", T.LongType())])
    return literal_frame(star.wh.spark, [(n, int(staged.get(n, 0))) for n in STAGING_ORDER], schema)


def warehouse_steps(star: Star) -> DataFrame:
    steps = star.manifest.counts.get("_steps", {})
    order = [d.table for d in DIMENSIONS] + ["fact_service", "fact_completed_month"]
    schema = T.StructType([T.StructField("step", T.StringType()), T.StructField("accepted", T.LongType()),
                           T.StructField("rejected", T.LongType())])
    return literal_frame(star.wh.spark, [(s, int(steps[s]["accepted"]), int(steps[s]["rejected"])) for s in order], schema)


def dimension_counts(star: Star) -> DataFrame:
    counts = star.manifest.counts
    steps = counts.get("_steps", {})
    schema = T.StructType([T.StructField("dimension", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("rejected", T.LongType())])
    rows = [(d.table, int(counts[d.table]["loaded"]), int(steps[d.table]["rejected"])) for d in DIMENSIONS]
    return literal_frame(star.wh.spark, rows, schema)


def load_reconciliation(star: Star, load_date: str) -> DataFrame:
    """Recount one load from storage: staged = accepted + rejected per entity, and the monthly total.

    accepted counts staged rows that reached their table (key present in the published table,
    and not quarantined in this batch); for facts, staged services with a fact of this load date.
    """
    frames = []
    for entity in ("client", "provider", "location", "service_type", "opportunity", "service", "fact"):
        key = ENTITY_KEYS[entity]
        staged = staged_batch(star, entity, load_date)
        rejected = quarantined_batch(star, entity, load_date)
        if entity == "fact":
            target = star.fact_service.where(F.col("load_date") == F.lit(load_date).cast("date")).select(key)
        else:
            table = next(d.table for d in DIMENSIONS if d.entity == entity)
            target = star.table(table).select(key)
        accepted = (staged.select(key).join(target, key, "left_semi")
                    .join(rejected.select(key).where(F.col(key).isNotNull()), key, "left_anti"))
        frames.append(staged.agg(F.count("*").alias("n")).select(F.lit(entity).alias("entity"), F.lit("staged").alias("m"), "n"))
        frames.append(accepted.agg(F.count("*").alias("n")).select(F.lit(entity).alias("entity"), F.lit("accepted").alias("m"), "n"))
        frames.append(rejected.agg(F.count("*").alias("n")).select(F.lit(entity).alias("entity"), F.lit("rejected").alias("m"), "n"))
    completed = star.fact_service.where(F.col("status") == "COMPLETED")
    frames.append(completed.agg(F.count("*").alias("n")).select(F.lit("completed_month").alias("entity"),
                                                                 F.lit("staged").alias("m"), "n"))
    frames.append(star.fact_completed_month.agg(F.coalesce(F.sum("completed"), F.lit(0)).alias("n")).select(
        F.lit("completed_month").alias("entity"), F.lit("accepted").alias("m"), "n"))
    long = reduce(DataFrame.unionByName, [f.select("entity", "m", F.col("n").cast("bigint").alias("n")) for f in frames])
    wide = long.groupBy("entity").agg(*[F.coalesce(F.sum(F.when(F.col("m") == m, F.col("n"))), F.lit(0)).cast("bigint").alias(m)
                                        for m in ("staged", "accepted", "rejected")])
    return wide.withColumn("balanced", F.col("staged") == F.col("accepted") + F.col("rejected"))


def quarantine_summary(star: Star, load_date: str) -> DataFrame:
    """Rejected rows of one load per quarantine table and failing column (a row naming two counts twice)."""
    frames = [quarantined_batch(star, e, load_date).select(F.lit(e).alias("quarantine_table"),
                                                            F.explode(REASONS).alias("failing_column"))
              for e in QUARANTINE_OF.values()]
    return reduce(DataFrame.unionByName, frames).groupBy("quarantine_table", "failing_column").agg(
        F.count("*").cast("bigint").alias("rejected_rows"))


def quarantine_recovery(star: Star, load_date: str) -> DataFrame:
    """What became of the rows that the load of ``load_date`` quarantined, per entity.

    ``recovered`` rows are in their dimension or the fact table now; the rest are ``waiting``.
    """
    frames = []
    for table, entity in QUARANTINE_OF.items():
        key = ENTITY_KEYS[entity]
        loaded = star.table(table).select(key).distinct().withColumn("_loaded", F.lit(True))
        rejected = quarantined_batch(star, entity, load_date).select(key).join(loaded, key, "left")
        frames.append(rejected.agg(F.count("*").alias("rejected"), F.count("_loaded").alias("recovered")).select(
            F.lit(entity).alias("entity"), "rejected", "recovered",
            (F.col("rejected") - F.col("recovered")).alias("waiting")))
    return reduce(DataFrame.unionByName, frames)


def _fresh(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, purpose))


def reload_unchanged_batch(spark: SparkSession, src: SourceTables) -> Star:
    """The backfill, then the same extraction again the next day."""
    wh = _fresh(spark, "reload")
    p = backfill_params()
    full_load(spark, src, wh, p)
    full_load(spark, src, wh, p.but(load_date=dt.date(2025, 1, 2), run_ts=dt.datetime(2025, 1, 2)))
    return Star(wh)


def rerun_after_stop(spark: SparkSession, src: SourceTables, stop_after: str = "fact_service") -> Star:
    """The backfill stopped after ``stop_after`` without publishing, then run again from the start."""
    wh = _fresh(spark, "rerun")
    p = backfill_params()
    try:
        full_load(spark, src, wh, p, stop_after=stop_after)
    except LoadStopped:
        pass
    full_load(spark, src, wh, p)
    return Star(wh)


def staging_empty_rerun(spark: SparkSession, src: SourceTables) -> DataFrame:
    """Stage services for two days, then rerun the second day with an empty extract."""
    wh = _fresh(spark, "staging-rerun")

    def stage(load_date: dt.date, since: dt.datetime, until: dt.datetime | None):
        p = LoadParams(load_date=load_date, since=since, until=until)
        counted_write(stage_services(src, p), lambda d: wh.replace_batch("staging", "service", p.load_date_str, d))

    for day in (dt.date(2024, 6, 30), dt.date(2024, 7, 1)):
        start = dt.datetime(day.year, day.month, day.day)
        stage(day, start, start + dt.timedelta(days=1))
    stage(dt.date(2024, 7, 1), dt.datetime(2031, 1, 1), None)
    return wh.read_batches("staging", "service", STAGING_SCHEMAS["service"])


DAILY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("load_date", T.DateType()), ("staged_facts", T.LongType()), ("accepted_facts", T.LongType()),
    ("rejected_facts", T.LongType()), ("fact_rows", T.LongType()), ("service_versions", T.LongType()),
    ("opportunity_versions", T.LongType())]])


def _daily_row(m) -> tuple:
    steps = m.counts["_steps"]
    return (dt.date.fromisoformat(m.load_date), steps["fact_service"]["staged"], steps["fact_service"]["accepted"],
            steps["fact_service"]["rejected"], m.counts["fact_service"]["loaded"], m.counts["dim_service"]["loaded"],
            m.counts["dim_opportunity"]["loaded"])


def incremental_daily_loads(spark: SparkSession, src: SourceTables, first_day: dt.date = dt.date(2024, 6, 1),
                            days: int = 30) -> tuple[Star, DataFrame]:
    """An initial load of everything changed before ``first_day``, then one load per day.

    Each daily load extracts only the rows changed that day (``[day, day + 1)``), dates its facts by
    the load date and runs its history merges with that day as effective date. Returns the final
    warehouse and one row per load: staged, accepted and rejected facts, fact rows and versions.
    """
    wh = _fresh(spark, "daily")
    initial = LoadParams(load_date=first_day - dt.timedelta(days=1), since=dt.datetime(2019, 1, 1),
                         until=dt.datetime(first_day.year, first_day.month, first_day.day))
    rows = [_daily_row(full_load(spark, src, wh, initial))]
    for i in range(days):
        day = first_day + dt.timedelta(days=i)
        start = dt.datetime(day.year, day.month, day.day)
        p = LoadParams(load_date=day, since=start, until=start + dt.timedelta(days=1))
        rows.append(_daily_row(full_load(spark, src, wh, p)))
    return Star(wh), literal_frame(spark, rows, DAILY_SCHEMA)


def staged_backlog_load(spark: SparkSession, src: SourceTables, first_day: dt.date = dt.date(2024, 6, 1),
                        days: int = 7) -> DataFrame:
    """The facts after loads catch up with staging that went on without them.

    An initial batch of everything changed before ``first_day`` and one for each of the next ``days`` are all
    staged before the first is loaded. Facts whose client, provider, place, request or care type comes
    with a later batch are held up until the load of that batch.
    """
    wh = _fresh(spark, "backlog")
    batches = [LoadParams(load_date=first_day - dt.timedelta(days=1), since=dt.datetime(2019, 1, 1), until=first_day)]
    batches += [LoadParams(load_date=day, since=day, until=day + dt.timedelta(days=1))
                for day in (first_day + dt.timedelta(days=i) for i in range(days))]
    preload_dimensions(spark, wh, batches[0])
    for p in batches:
        run_staging(src, wh, p)
    for p in batches:
        run_warehouse(spark, wh, p)
    return Star(wh).fact_service.select("service_id", "status", "amount", "load_date")


def calendar_extend(spark: SparkSession, src: SourceTables) -> DataFrame:
    """Generate the 2018-2030 calendar, extend it with 2029-06-01..2031-12-31."""
    wh = _fresh(spark, "calendar")
    preload_dimensions(spark, wh, LoadParams(load_date=dt.date(2025, 1, 1)))
    preload_dimensions(spark, wh, LoadParams(load_date=dt.date(2025, 1, 1), calendar_start=dt.date(2029, 6, 1),
                                             calendar_end=dt.date(2031, 12, 31)))
    star = Star(wh)
    return star.dim_calendar


def preload_counts(spark: SparkSession, src: SourceTables) -> DataFrame:
    """Generate the calendar, bands and payment members twice and count the published rows."""
    wh = _fresh(spark, "preload")
    p = backfill_params()
    preload_dimensions(spark, wh, p)
    star = Star(wh, preload_dimensions(spark, wh, p))
    frames = [star.table(t).agg(F.count("*").cast("bigint").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
              for t in ("dim_calendar", "dim_age_band", "dim_payment")]
    return reduce(DataFrame.unionByName, frames)


def completed_month_load_dated(spark: SparkSession, src: SourceTables) -> Star:
    """The backfill with every fact dated by its load date instead of its meeting date."""
    wh = _fresh(spark, "load-dated")
    full_load(spark, src, wh, backfill_params().but(date_basis="load"))
    return Star(wh)


# ---- jobs over a folder of source tables ------------------------------------------------------

def _backfill(spark: SparkSession, source_dir: str) -> Star:
    return backfill_warehouse(spark, source_dir)


_LD = backfill_params().load_date_str


def stage_clients_job(spark, source_dir):
    return staged_batch(_backfill(spark, source_dir), "client", _LD)


def stage_providers_job(spark, source_dir):
    return staged_batch(_backfill(spark, source_dir), "provider", _LD)


def stage_locations_job(spark, source_dir):
    return staged_batch(_backfill(spark, source_dir), "location", _LD)


def stage_opportunities_job(spark, source_dir):
    return staged_batch(_backfill(spark, source_dir), "opportunity", _LD)


def stage_services_job(spark, source_dir):
    return staged_batch(_backfill(spark, source_dir), "service", _LD)


def stage_service_types_job(spark, source_dir):
    return staged_batch(_backfill(spark, source_dir), "service_type", _LD)


def stage_facts_job(spark, source_dir):
    return staged_batch(_backfill(spark, source_dir), "fact", _LD)


def dim_client_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_client


def dim_provider_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_provider


def dim_location_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_location


def dim_service_type_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_service_type


def dim_opportunity_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_opportunity


def dim_service_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_service


def dim_calendar_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_calendar


def dim_age_band_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_age_band


def dim_payment_job(spark, source_dir):
    return _backfill(spark, source_dir).dim_payment


def full_load_job(spark, source_dir):
    return table_counts(_backfill(spark, source_dir), _LD)


def run_staging_job(spark, source_dir):
    return staging_counts(_backfill(spark, source_dir))


def run_warehouse_job(spark, source_dir):
    return warehouse_steps(_backfill(spark, source_dir))


def load_dimensions_job(spark, source_dir):
    return dimension_counts(_backfill(spark, source_dir))


def load_reconciliation_job(spark, source_dir):
    return load_reconciliation(_backfill(spark, source_dir), _LD)


def quarantine_summary_job(spark, source_dir):
    return quarantine_summary(_backfill(spark, source_dir), _LD)


def preload_dimensions_job(spark, source_dir):
    return preload_counts(spark, SourceTables(spark, source_dir))


def calendar_extend_job(spark, source_dir):
    return calendar_extend(spark, SourceTables(spark, source_dir))


def reload_unchanged_batch_job(spark, source_dir):
    return table_counts(reload_unchanged_batch(spark, SourceTables(spark, source_dir)), "2025-01-02")


def rerun_after_stop_job(spark, source_dir):
    return table_counts(rerun_after_stop(spark, SourceTables(spark, source_dir)), _LD)


def staging_empty_rerun_job(spark, source_dir):
    return staging_empty_rerun(spark, SourceTables(spark, source_dir))


def incremental_daily_loads_job(spark, source_dir):
    return incremental_daily_loads(spark, SourceTables(spark, source_dir))[1]


def staged_backlog_load_job(spark, source_dir):
    return staged_backlog_load(spark, SourceTables(spark, source_dir))


def completed_month_load_dated_job(spark, source_dir):
    star = completed_month_load_dated(spark, SourceTables(spark, source_dir))
    return star.fact_completed_month.select("year", "month", "completed", "total_amount")


# ---- the same results stated in SQL (DuckDB, over the source tables registered as views) -------

# The seven staged batches of the standard backfill (load date 2025-01-01, rows changed since
# 2019-01-01), the dimensions they produce in an empty warehouse, and the fact validation.
BACKFILL_STAGING_SQL = """
WITH
changed_users AS (
    SELECT *, CAST(((2025 - year(birth_date)) * 12 + 1 - month(birth_date)) // 12 AS INTEGER) AS age
    FROM app_users WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00'),
st_client AS (
    SELECT DATE '2025-01-01' AS load_date, user_id AS client_id, full_name, tax_id, phone, gender, username,
           birth_date, age
    FROM changed_users u WHERE NOT EXISTS (SELECT 1 FROM provider_profiles p WHERE p.provider_id = u.user_id)),
st_provider AS (
    SELECT DATE '2025-01-01' AS load_date, u.user_id AS provider_id, full_name, tax_id, phone, gender, username,
           birth_date, age, p.hourly_rate
    FROM changed_users u JOIN provider_profiles p ON p.provider_id = u.user_id),
st_location AS (
    SELECT DATE '2025-01-01' AS load_date, meeting_id AS location_id, state, city, street, district, service_id
    FROM meetings WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00'),
st_opportunity AS (
    SELECT DATE '2025-01-01' AS load_date, opportunity_id, title, description, status, is_public, type_id,
           (SELECT count(*) FROM applications a WHERE a.opportunity_id = o.opportunity_id) AS candidate_count
    FROM opportunities o WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00' AND status = 'FILLED'),
st_service AS (
    SELECT DATE '2025-01-01' AS load_date, s.service_id, s.client_id, s.provider_id, s.opportunity_id,
           CAST(m.amount AS DECIMAL(18,2)) AS amount, s.status
    FROM services s LEFT JOIN meetings m ON m.service_id = s.service_id
    WHERE s.updated_at >= TIMESTAMP '2019-01-01 00:00:00' AND s.status IN ('COMPLETED', 'CANCELLED')),
st_service_type AS (
    SELECT DATE '2025-01-01' AS load_date, type_id, type_name, description
    FROM care_types WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00'),
st_fact AS (
    SELECT DATE '2025-01-01' AS load_date, s.service_id, s.client_id, s.provider_id, m.meeting_id AS location_id,
           s.opportunity_id, o.type_id, CAST(m.service_date AS DATE) AS fact_date,
           COALESCE(p.method, 'NOT_PAID') AS payment_method,
           CASE WHEN c.age BETWEEN 15 AND 24 THEN 'young' WHEN c.age BETWEEN 25 AND 64 THEN 'adult'
                WHEN c.age BETWEEN 65 AND 135 THEN 'senior' END AS client_band,
           CASE WHEN pr.age BETWEEN 15 AND 24 THEN 'young' WHEN pr.age BETWEEN 25 AND 64 THEN 'adult'
                WHEN pr.age BETWEEN 65 AND 135 THEN 'senior' END AS provider_band,
           1 AS quantity, s.amount
    FROM st_service s
    LEFT JOIN meetings m ON m.service_id = s.service_id
    LEFT JOIN payments p ON p.service_id = s.service_id
    LEFT JOIN opportunities o ON o.opportunity_id = s.opportunity_id
    LEFT JOIN st_client c ON c.client_id = s.client_id
    LEFT JOIN st_provider pr ON pr.provider_id = s.provider_id),
dim_client AS (
    SELECT * FROM st_client WHERE client_id IS NOT NULL AND full_name IS NOT NULL AND tax_id IS NOT NULL
      AND phone IS NOT NULL AND gender IS NOT NULL AND username IS NOT NULL AND age IS NOT NULL
      AND birth_date IS NOT NULL),
dim_provider AS (
    SELECT * FROM st_provider WHERE provider_id IS NOT NULL AND full_name IS NOT NULL AND tax_id IS NOT NULL
      AND phone IS NOT NULL AND gender IS NOT NULL AND username IS NOT NULL AND age IS NOT NULL
      AND birth_date IS NOT NULL AND hourly_rate IS NOT NULL),
dim_location AS (
    SELECT * FROM st_location WHERE location_id IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
      AND street IS NOT NULL AND district IS NOT NULL),
dim_service_type AS (
    SELECT * FROM st_service_type WHERE type_id IS NOT NULL AND type_name IS NOT NULL AND description IS NOT NULL),
dim_opportunity AS (
    SELECT * FROM st_opportunity WHERE opportunity_id IS NOT NULL AND status IS NOT NULL AND type_id IS NOT NULL
      AND is_public IS NOT NULL AND candidate_count IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL),
dim_service AS (
    SELECT * FROM st_service WHERE service_id IS NOT NULL AND status IS NOT NULL AND client_id IS NOT NULL
      AND provider_id IS NOT NULL AND opportunity_id IS NOT NULL AND amount IS NOT NULL),
fact_checks AS (
    SELECT f.*,
           dc.client_id IS NULL AS no_client, dp.provider_id IS NULL AS no_provider,
           dl.location_id IS NULL AS no_location, dop.opportunity_id IS NULL AS no_opportunity,
           ds.service_id IS NULL AS no_service, dt.type_id IS NULL AS no_service_type,
           (f.fact_date IS NULL OR f.fact_date NOT BETWEEN DATE '2018-01-01' AND DATE '2030-01-01') AS no_calendar,
           dc.age IS NULL OR dc.age NOT BETWEEN 15 AND 135 AS no_client_band,
           dp.age IS NULL OR dp.age NOT BETWEEN 15 AND 135 AS no_provider_band
    FROM st_fact f
    LEFT JOIN dim_client dc ON dc.client_id = f.client_id
    LEFT JOIN dim_provider dp ON dp.provider_id = f.provider_id
    LEFT JOIN dim_location dl ON dl.location_id = f.location_id
    LEFT JOIN dim_opportunity dop ON dop.opportunity_id = f.opportunity_id
    LEFT JOIN dim_service ds ON ds.service_id = f.service_id
    LEFT JOIN dim_service_type dt ON dt.type_id = f.type_id),
fact_ok AS (
    SELECT * FROM fact_checks
    WHERE NOT (no_client OR no_provider OR no_location OR no_opportunity OR no_service OR no_service_type
               OR no_calendar OR no_client_band OR no_provider_band))
"""

STAGE_CLIENTS_SQL = BACKFILL_STAGING_SQL + "SELECT * FROM st_client"
STAGE_PROVIDERS_SQL = BACKFILL_STAGING_SQL + "SELECT * FROM st_provider"
STAGE_LOCATIONS_SQL = BACKFILL_STAGING_SQL + "SELECT * FROM st_location"
STAGE_OPPORTUNITIES_SQL = BACKFILL_STAGING_SQL + "SELECT * FROM st_opportunity"
STAGE_SERVICES_SQL = BACKFILL_STAGING_SQL + "SELECT * FROM st_service"
STAGE_SERVICE_TYPES_SQL = BACKFILL_STAGING_SQL + "SELECT * FROM st_service_type"
STAGE_FACTS_SQL = BACKFILL_STAGING_SQL + "SELECT * FROM st_fact"

# Surrogate keys follow natural-key order in an empty warehouse.
DIM_CLIENT_SQL = BACKFILL_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY client_id) AS BIGINT) AS client_key, client_id, full_name, tax_id, phone,
       gender, username, age, birth_date FROM dim_client"""
DIM_PROVIDER_SQL = BACKFILL_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY provider_id) AS BIGINT) AS provider_key, provider_id, full_name, tax_id,
       phone, gender, username, age, birth_date, hourly_rate FROM dim_provider"""
DIM_LOCATION_SQL = BACKFILL_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY location_id) AS BIGINT) AS location_key, location_id, state, city, street,
       district FROM dim_location"""
DIM_SERVICE_TYPE_SQL = BACKFILL_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY type_id) AS BIGINT) AS type_key, type_id, type_name, description
FROM dim_service_type"""
DIM_OPPORTUNITY_SQL = BACKFILL_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY opportunity_id) AS BIGINT) AS opportunity_key, opportunity_id, title,
       description, status, is_public = 1 AS is_public, candidate_count, DATE '2025-01-01' AS valid_from,
       CAST(NULL AS DATE) AS valid_to, TRUE AS is_current FROM dim_opportunity"""
DIM_SERVICE_SQL = BACKFILL_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY service_id) AS BIGINT) AS service_key, service_id, status,
       DATE '2025-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current FROM dim_service"""

_DIM_COUNTS = """
counts AS (
    SELECT 'dim_client' AS t, (SELECT count(*) FROM dim_client) AS n, (SELECT count(*) FROM st_client) AS staged
    UNION ALL SELECT 'dim_provider', (SELECT count(*) FROM dim_provider), (SELECT count(*) FROM st_provider)
    UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location), (SELECT count(*) FROM st_location)
    UNION ALL SELECT 'dim_service_type', (SELECT count(*) FROM dim_service_type), (SELECT count(*) FROM st_service_type)
    UNION ALL SELECT 'dim_opportunity', (SELECT count(*) FROM dim_opportunity), (SELECT count(*) FROM st_opportunity)
    UNION ALL SELECT 'dim_service', (SELECT count(*) FROM dim_service), (SELECT count(*) FROM st_service)
    UNION ALL SELECT 'fact_service', (SELECT count(*) FROM fact_ok), (SELECT count(*) FROM st_fact)
    UNION ALL SELECT 'fact_completed_month',
        (SELECT count(DISTINCT date_trunc('month', fact_date)) FROM fact_ok f
          JOIN dim_service s ON s.service_id = f.service_id WHERE s.status = 'COMPLETED'), NULL
    UNION ALL SELECT 'dim_calendar', 4540, NULL
    UNION ALL SELECT 'dim_age_band', 3, NULL
    UNION ALL SELECT 'dim_payment', 3, NULL)
"""

LOAD_DIMENSIONS_SQL = BACKFILL_STAGING_SQL + "," + _DIM_COUNTS + """
SELECT t AS dimension, n AS rows, staged - n AS rejected FROM counts WHERE t LIKE 'dim_%' AND staged IS NOT NULL"""
FULL_LOAD_SQL = BACKFILL_STAGING_SQL + "," + _DIM_COUNTS + """
SELECT t AS table_name, CAST(n AS BIGINT) AS loaded, CAST(COALESCE(staged - n, 0) AS BIGINT) AS rejected FROM counts"""
RUN_WAREHOUSE_SQL = BACKFILL_STAGING_SQL + "," + _DIM_COUNTS + """
SELECT t AS step, CAST(n AS BIGINT) AS accepted, CAST(COALESCE(staged - n, 0) AS BIGINT) AS rejected FROM counts
WHERE t NOT IN ('dim_calendar', 'dim_age_band', 'dim_payment')"""
RUN_STAGING_SQL = BACKFILL_STAGING_SQL + """
SELECT 'client' AS staging_table, count(*) AS staged FROM st_client
UNION ALL SELECT 'provider', count(*) FROM st_provider UNION ALL SELECT 'location', count(*) FROM st_location
UNION ALL SELECT 'opportunity', count(*) FROM st_opportunity UNION ALL SELECT 'service', count(*) FROM st_service
UNION ALL SELECT 'service_type', count(*) FROM st_service_type UNION ALL SELECT 'fact', count(*) FROM st_fact"""
LOAD_RECONCILIATION_SQL = BACKFILL_STAGING_SQL + "," + _DIM_COUNTS + """
SELECT CASE t WHEN 'dim_client' THEN 'client' WHEN 'dim_provider' THEN 'provider' WHEN 'dim_location' THEN 'location'
              WHEN 'dim_service_type' THEN 'service_type' WHEN 'dim_opportunity' THEN 'opportunity'
              WHEN 'dim_service' THEN 'service' WHEN 'fact_service' THEN 'fact' END AS entity,
       CAST(staged AS BIGINT) AS staged, CAST(n AS BIGINT) AS accepted, CAST(staged - n AS BIGINT) AS rejected,
       TRUE AS balanced
FROM counts WHERE staged IS NOT NULL
UNION ALL
SELECT 'completed_month', count(*), count(*), 0, TRUE
FROM fact_ok f JOIN dim_service s ON s.service_id = f.service_id WHERE s.status = 'COMPLETED'"""

_NULLS = """SELECT '{e}' AS quarantine_table, '{c}' AS failing_column, count(*) AS rejected_rows
FROM {st} WHERE {c} IS NULL"""
QUARANTINE_SUMMARY_SQL = BACKFILL_STAGING_SQL + """
SELECT quarantine_table, failing_column, CAST(rejected_rows AS BIGINT) AS rejected_rows FROM (
""" + "\nUNION ALL\n".join(
    [_NULLS.format(e=e, c=c, st=st) for e, st, cols in [
        ("client", "st_client", ("client_id", "full_name", "tax_id", "phone", "gender", "username", "age", "birth_date")),
        ("provider", "st_provider", ("provider_id", "full_name", "tax_id", "phone", "gender", "username", "age",
                                     "birth_date", "hourly_rate")),
        ("location", "st_location", ("location_id", "state", "city", "street", "district")),
        ("service_type", "st_service_type", ("type_id", "type_name", "description")),
        ("opportunity", "st_opportunity", ("opportunity_id", "status", "type_id", "is_public", "candidate_count",
                                           "title", "description")),
        ("service", "st_service", ("service_id", "status", "client_id", "provider_id", "opportunity_id", "amount")),
    ] for c in cols]
    + [f"SELECT 'fact', '{k}', count_if(no_{k}) FROM fact_checks" for k in
       ("client", "provider", "location", "opportunity", "service", "service_type", "calendar", "client_band",
        "provider_band")]) + "\n) WHERE rejected_rows > 0"

STAGING_EMPTY_RERUN_SQL = """
SELECT DATE '2024-06-30' AS load_date, s.service_id, s.client_id, s.provider_id, s.opportunity_id,
       CAST(m.amount AS DECIMAL(18,2)) AS amount, s.status
FROM services s LEFT JOIN meetings m ON m.service_id = s.service_id
WHERE s.updated_at >= TIMESTAMP '2024-06-30 00:00:00' AND s.updated_at < TIMESTAMP '2024-07-01 00:00:00'
  AND s.status IN ('COMPLETED', 'CANCELLED')
"""

COMPLETED_MONTH_LOAD_DATED_SQL = BACKFILL_STAGING_SQL + """
SELECT 2025 AS year, 1 AS month, count(*) AS completed, CAST(sum(f.amount) AS DECIMAL(38,2)) AS total_amount
FROM fact_checks f
WHERE NOT (no_client OR no_provider OR no_location OR no_opportunity OR no_service OR no_service_type
           OR no_client_band OR no_provider_band) AND f.service_id IN (SELECT service_id FROM dim_service WHERE status = 'COMPLETED')
HAVING count(*) > 0"""

RERUN_AFTER_STOP_SQL = FULL_LOAD_SQL
RELOAD_UNCHANGED_BATCH_SQL = FULL_LOAD_SQL

# Calendar rows for a date range: DAY rows, a MONTH row after each month's last day and a YEAR row
# after 31 December, keyed in that order.
_CALENDAR_ROWS = """
SELECT d AS _at, 0 AS _rank, 'DAY' AS level, d AS date, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(quarter(d) AS VARCHAR) || '° / ' || CAST(year(d) AS VARCHAR) AS quarter_name,
       CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester,
       CAST(CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS VARCHAR) || '° / ' || CAST(year(d) AS VARCHAR) AS semester_name,
       CAST(year(d) AS INTEGER) AS year FROM {days}
UNION ALL
SELECT d, 1, 'MONTH', NULL, NULL, NULL, CAST(month(d) AS INTEGER), monthname(d), NULL, NULL, NULL, NULL,
       CAST(year(d) AS INTEGER) FROM {days} WHERE d = last_day(d)
UNION ALL
SELECT d, 2, 'YEAR', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, CAST(year(d) AS INTEGER)
FROM {days} WHERE month(d) = 12 AND day(d) = 31
"""
_DAYS = "(SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '{a}', DATE '{b}', INTERVAL 1 DAY) t(g))"
_CAL_COLS = "level, date, day, day_name, month, month_name, quarter, quarter_name, semester, semester_name, year"

DIM_CALENDAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY _at, _rank) AS BIGINT) AS calendar_key, {_CAL_COLS}
FROM ({_CALENDAR_ROWS.format(days=_DAYS.format(a='2018-01-01', b='2030-01-01'))})"""

CALENDAR_EXTEND_SQL = DIM_CALENDAR_SQL + f"""
UNION ALL
SELECT CAST(4540 + row_number() OVER (ORDER BY _at, _rank) AS BIGINT) AS calendar_key, {_CAL_COLS}
FROM ({_CALENDAR_ROWS.format(days=_DAYS.format(a='2030-01-02', b='2031-12-31'))})"""

DIM_AGE_BAND_SQL = """
SELECT * FROM (VALUES (1, 'young', 'young, ages 15 to 24', 15, 24), (2, 'adult', 'adult, ages 25 to 64', 25, 64),
                      (3, 'senior', 'senior, ages 65 to 135', 65, 135))
       t(band_code, label, description, age_from, age_to)"""

DIM_PAYMENT_SQL = """
SELECT CAST(payment_key AS BIGINT) AS payment_key, method
FROM (VALUES (1, 'CASH'), (2, 'CARD'), (3, 'NOT_PAID')) t(payment_key, method)"""

PRELOAD_DIMENSIONS_SQL = f"""
SELECT 'dim_calendar' AS table_name, count(*) AS row_count FROM ({DIM_CALENDAR_SQL})
UNION ALL SELECT 'dim_age_band', 3 UNION ALL SELECT 'dim_payment', 3"""


def calendar_gaps_job(spark, source_dir):
    """Meeting dates that the calendar of 2018 to 2030-01-01 doesn't cover, and the meetings on them."""
    calendar = dim_calendar(spark, dt.date(2018, 1, 1), dt.date(2030, 1, 1))
    gaps = calendar_gaps(calendar, SourceTables(spark, source_dir).meetings, "service_date")
    return gaps.select(F.col("date").alias("service_date"), F.col("rows").alias("meetings"))
