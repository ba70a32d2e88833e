"""Source-to-staging jobs: extract the rows changed since a point in time into dated batches.

Each job filters its source table by ``updated_at`` (pushed to the Parquet scan), shapes the batch
and is written by :func:`stage_batch` as the load date's partition of its staging table, replacing
that partition entirely so reruns are safe. Values are copied unchanged: no trimming, case folding
or truncation. Lookups into other tables use the full source tables, because a parent that did not
change is not in the batch.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthmart.functions.bands import NOT_PAID, age_band_frame
from hearthmart.functions.dates import age_at
from hearthmart.operators.filters import in_window, incremental_extract, status_filter
from hearthmart.operators.joins import band_join, child_count, default_member, keys_if_small, restrict_to, unique_lookup
from hearthmart.plans.params import LoadParams
from hearthmart.sources.tables import SourceTables
from hearthmart.sources.warehouse import Warehouse

FINISHED = ("COMPLETED", "CANCELLED")
STAGED_OPPORTUNITY_STATUSES = ("FILLED",)

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_PERSON = [("full_name", _S), ("tax_id", _S), ("phone", _S), ("gender", _S), ("username", _S),
           ("birth_date", _D), ("age", _I)]

# Stored columns of each staging table; the load_date partition column is added on read.
STAGING_SCHEMAS: dict[str, T.StructType] = {
    "client": _struct(("client_id", _L), *_PERSON),
    "provider": _struct(("provider_id", _L), *_PERSON, ("hourly_rate", T.DecimalType(10, 2))),
    "location": _struct(("location_id", _L), ("state", _S), ("city", _S), ("street", _S), ("district", _S),
                        ("service_id", _L)),
    "opportunity": _struct(("opportunity_id", _L), ("title", _S), ("description", _S), ("status", _S),
                           ("is_public", T.ShortType()), ("type_id", _L), ("candidate_count", _L)),
    "service": _struct(("service_id", _L), ("client_id", _L), ("provider_id", _L), ("opportunity_id", _L),
                       ("amount", T.DecimalType(18, 2)), ("status", _S)),
    "service_type": _struct(("type_id", _L), ("type_name", _S), ("description", _S)),
    "fact": _struct(("service_id", _L), ("client_id", _L), ("provider_id", _L), ("location_id", _L),
                    ("opportunity_id", _L), ("type_id", _L), ("fact_date", _D), ("payment_method", _S),
                    ("client_band", _S), ("provider_band", _S), ("quantity", _I), ("amount", T.DecimalType(18, 2))),
}

# Services that a batch staged again because earlier loads had left them without a fact.
HELD_SCHEMA = _struct(("service_id", _L))

STAGING_ORDER = ("client", "provider", "location", "opportunity", "service", "service_type", "fact")


def _changed(df: DataFrame, p: LoadParams) -> DataFrame:
    return incremental_extract(df, "updated_at", p.since, p.until)


def _shape(df: DataFrame, name: str) -> DataFrame:
    schema = STAGING_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _referred(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` that ``batch`` refers to if it is small, so that only they are aggregated; else all."""
    return restrict_to(table, keys_if_small(batch, key, batch.count(), table.count()), key)


def _people(users: DataFrame, p: LoadParams) -> DataFrame:
    return _changed(users, p).select(
        "user_id", "full_name", "tax_id", "phone", "gender", "username", "birth_date",
        age_at(F.col("birth_date"), p.load_date).alias("age"))


def stage_clients(src: SourceTables, p: LoadParams) -> DataFrame:
    """Changed users without a provider profile, with their age at the load date."""
    providers = src.provider_profiles.select(F.col("provider_id").alias("user_id"))
    clients = _people(src.app_users, p).join(providers, "user_id", "left_anti")
    return _shape(clients.withColumnRenamed("user_id", "client_id"), "client")


def stage_providers(src: SourceTables, p: LoadParams) -> DataFrame:
    """Changed users with a provider profile, with age and hourly rate; only the user's timestamp counts."""
    profiles = src.provider_profiles.select(F.col("provider_id").alias("user_id"), "hourly_rate")
    providers = _people(src.app_users, p).join(profiles, "user_id", "inner")
    return _shape(providers.withColumnRenamed("user_id", "provider_id"), "provider")


def stage_locations(src: SourceTables, p: LoadParams) -> DataFrame:
    """The place of every changed meeting; a location is a meeting, not a distinct address."""
    m = _changed(src.meetings, p)
    return _shape(m.withColumnRenamed("meeting_id", "location_id"), "location")


def stage_opportunities(src: SourceTables, p: LoadParams,
                        statuses: tuple[str, ...] = STAGED_OPPORTUNITY_STATUSES) -> DataFrame:
    """Changed opportunities with an exact status in ``statuses`` and their all-time application count."""
    opps = status_filter(_changed(src.opportunities, p), "status", statuses)
    counted = child_count(opps, _referred(src.applications, opps, "opportunity_id"), "opportunity_id", "candidate_count")
    return _shape(counted, "opportunity")


def stage_services(src: SourceTables, p: LoadParams, held: DataFrame | None = None) -> DataFrame:
    """Changed COMPLETED or CANCELLED services with their meeting's amount.

    ``held`` (``service_id``) names services that earlier loads could not turn into facts; they are
    staged again although they did not change, because what they were missing may have arrived.
    A staged service with two or more meetings fails the job; unstaged services are never looked up.
    """
    services = status_filter(_changed(src.services, p), "status", FINISHED)
    if held is not None:
        unchanged = src.services.where(~F.coalesce(in_window("updated_at", p.since, p.until), F.lit(False)))
        services = services.unionByName(
            status_filter(unchanged, "status", FINISHED).join(held, "service_id", "left_semi").select(*services.columns))
    with_amount = unique_lookup(services, _referred(src.meetings, services, "service_id"), "service_id", ["amount"], what="meeting lookup")
    return _shape(with_amount, "service")


def stage_service_types(src: SourceTables, p: LoadParams) -> DataFrame:
    """Changed care types, names and descriptions unchanged."""
    return _shape(_changed(src.care_types, p), "service_type")


def _band_label(df: DataFrame, age_col: str, prefix: str) -> DataFrame:
    bands = age_band_frame(df.sparkSession)
    return band_join(df, age_col, bands, "age_from", "age_to", ["label"], prefix)


def stage_facts(src: SourceTables, p: LoadParams, services: DataFrame, clients: DataFrame,
                providers: DataFrame) -> DataFrame:
    """One fact row per staged service, with natural keys, date, payment member and both age bands.

    Driven by this batch's ``services`` only; meetings, opportunities and payments are looked up in
    the full source tables. Bands come from the ages of this batch's staged ``clients`` and
    ``providers``; a person not staged in that role gets no band.
    """
    s = services.select("service_id", "client_id", "provider_id", "opportunity_id", "amount")
    meetings, payments = _referred(src.meetings, s, "service_id"), _referred(src.payments, s, "service_id")
    requests = _referred(src.opportunities, s, "opportunity_id").select("opportunity_id", "type_id")
    s = unique_lookup(s, meetings.select("service_id", F.col("meeting_id").alias("location_id"), "service_date"),
                      "service_id", ["location_id", "service_date"], what="meeting lookup")
    s = unique_lookup(s, payments, "service_id", ["method"], what="payment lookup")
    s = s.join(requests, "opportunity_id", "left")
    s = s.join(clients.select("client_id", F.col("age").alias("_client_age")), "client_id", "left")
    s = s.join(providers.select("provider_id", F.col("age").alias("_provider_age")), "provider_id", "left")
    s = _band_label(s, "_client_age", "client_band_")
    s = _band_label(s, "_provider_age", "provider_band_")
    fact_date = (F.to_date(F.col("service_date")) if p.date_basis == "service" else F.lit(p.load_date))
    return _shape(s.select(
        "service_id", "client_id", "provider_id", "location_id", "opportunity_id", "type_id",
        fact_date.alias("fact_date"), default_member("method", NOT_PAID).alias("payment_method"),
        F.col("client_band_label").alias("client_band"), F.col("provider_band_label").alias("provider_band"),
        F.lit(1).alias("quantity"), "amount"), "fact")


def with_load_date(df: DataFrame, load_date) -> DataFrame:
    """Present a batch with its load_date first, as the staging tables are read."""
    return df.select(F.lit(load_date).cast("date").alias("load_date"), *df.columns)


def observed_write(df: DataFrame, write, **metrics) -> dict:
    """Run ``write(df_observed)`` and return ``rows`` plus the named aggregate ``metrics``.

    The metrics are computed by the write itself (Spark observations), so they cost no extra scan.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in metrics.items()]))
    got = obs.get
    return {k: got.get(k) for k in ["rows", *metrics]}


def counted_write(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return the number of rows it wrote, measured during the write."""
    return int(observed_write(df, write)["rows"] or 0)


def stage_batch(src: SourceTables, wh: Warehouse, p: LoadParams, held: DataFrame | None = None) -> dict[str, int]:
    """Stage one batch: replace the load date's partition of all seven staging tables.

    Clients, providers, locations, opportunities, services and service types are independent and
    run as concurrent Spark jobs; facts run last, since they read the people and services just
    staged. ``held`` services are staged again (:func:`stage_services`) and noted beside the batch, so
    that its load doesn't retry them a second way. Returns the staged row count per table.
    """
    ld = p.load_date_str
    if held is not None:
        wh.replace_batch("staging", "held", ld, held)
    jobs = {
        "client": lambda: stage_clients(src, p),
        "provider": lambda: stage_providers(src, p),
        "location": lambda: stage_locations(src, p),
        "opportunity": lambda: stage_opportunities(src, p),
        "service": lambda: stage_services(src, p, held),
        "service_type": lambda: stage_service_types(src, p),
        "fact": lambda: stage_facts(src, p, read_staged(wh, "service", ld), read_staged(wh, "client", ld),
                                    read_staged(wh, "provider", ld)),
    }
    def stage(name: str) -> int:
        return counted_write(jobs[name](), lambda d: wh.replace_batch("staging", name, ld, d))

    independent = [n for n in STAGING_ORDER if n != "fact"]
    with ThreadPoolExecutor(max_workers=len(independent)) as pool:
        counts = dict(zip(independent, pool.map(stage, independent)))
    counts["fact"] = stage("fact")
    return {n: counts[n] for n in STAGING_ORDER}


def read_staged(wh: Warehouse, name: str, load_date: str) -> DataFrame:
    """The stored columns of one staging partition (without load_date)."""
    return wh.read_batch("staging", name, load_date, STAGING_SCHEMAS[name]).drop("load_date")
