"""Audits of the operational source tables.

Each audit measures how far the exports stray from the declared source schema or from what the
warehouse load assumes (single meetings and payments per service, unique applications, consistent
spellings and tax ids). They read the source tables directly and never change them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.text import digits_only, normalize_spelling
from hearthmart.operators.quality import column_audit, domain_audit, foreign_key_audit, primary_key_audit
from hearthmart.sources.schemas import (FOREIGN_KEYS, MAX_LENGTH, NULLABLE, OPPORTUNITY_STATUSES, PAYMENT_METHODS,
                                        PRIMARY_KEYS, SERVICE_STATUSES, SOURCE_SCHEMAS)
from hearthmart.sources.tables import SourceTables

AUDITED_TABLES = ("app_users", "provider_profiles", "care_types", "addresses", "opportunities", "applications",
                  "services", "meetings", "payments")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def source_column_audit(src: SourceTables) -> DataFrame:
    """Breaches of declared NOT NULL and maximum-length rules, one row per violated rule."""
    frames = []
    for t in AUDITED_TABLES:
        not_null = [c for c in SOURCE_SCHEMAS[t].fieldNames() if c not in NULLABLE[t]]
        frames.append(column_audit(src.table(t), t, not_null, MAX_LENGTH.get(t, {})))
    return _union(frames)


def status_domain_audit(src: SourceTables) -> DataFrame:
    """Status and payment-method values outside their allowed lists, with row counts (NULL allowed)."""
    return _union([
        domain_audit(src.opportunities, "opportunities", "status", OPPORTUNITY_STATUSES),
        domain_audit(src.services, "services", "status", SERVICE_STATUSES),
        domain_audit(src.payments, "payments", "method", PAYMENT_METHODS),
        domain_audit(src.service_status_log, "service_status_log", "status", SERVICE_STATUSES),
    ]).select("table_name", "column_name", "value", F.col("rows").cast("bigint"))


def primary_key_audit_all(src: SourceTables) -> DataFrame:
    """NULL and repeated primary keys of every source table, plus repeated (provider, opportunity) applications."""
    frames = [primary_key_audit(src.table(t), t, key) for t, key in PRIMARY_KEYS.items()]
    frames.append(primary_key_audit(src.applications, "applications", ("provider_id", "opportunity_id")))
    return _union(frames)


def foreign_key_audit_all(src: SourceTables) -> DataFrame:
    """Orphan counts of every declared reference, named ``child_table.column``; 0 rows are kept."""
    return _union([foreign_key_audit(src.table(child), col, src.table(parent), pcol, f"{child}.{col}")
                   for child, col, parent, pcol in FOREIGN_KEYS])


def ambiguous_lookup_audit(src: SourceTables) -> DataFrame:
    """Services with two or more meetings or payments, which would make staging fail if finished."""
    meetings = src.meetings.groupBy("service_id").agg(F.count("*").alias("meetings"))
    payments = src.payments.groupBy("service_id").agg(F.count("*").alias("payments"))
    s = src.services.select("service_id", "status")
    joined = s.join(meetings, "service_id", "left").join(payments, "service_id", "left").select(
        "service_id", "status", F.coalesce("meetings", F.lit(0)).cast("bigint").alias("meetings"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))
    return joined.where((F.col("meetings") >= 2) | (F.col("payments") >= 2))


def duplicate_applications(src: SourceTables) -> DataFrame:
    """Providers who applied to one opportunity more than once, with first and last application time."""
    return (src.applications.groupBy("provider_id", "opportunity_id")
            .agg(F.count("*").cast("bigint").alias("applications"), F.min("updated_at").alias("first_at"),
                 F.max("updated_at").alias("last_at"))
            .where(F.col("applications") >= 2))


def city_spelling_audit(src: SourceTables) -> DataFrame:
    """Cities with several raw spellings that agree after NFC composition, trimming and lower-casing.

    Raw spellings are counted first (partial aggregation), so the normalisation UDF only sees
    distinct spellings, and a hot city crosses the shuffle as one row per map partition.
    """
    raw = src.meetings.where(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("n"))
    normalised = raw.withColumn("city_normalized", normalize_spelling(F.col("city")))
    return (normalised.groupBy("city_normalized")
            .agg(F.count("*").cast("bigint").alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("spellings") >= 2))


def tax_id_conflicts(src: SourceTables) -> DataFrame:
    """Digit strings of tax ids held by two or more users, with the users' ids in ascending order."""
    u = src.app_users.where(F.col("tax_id").isNotNull()).select("user_id", digits_only(F.col("tax_id")).alias("tax_digits"))
    return (u.where(F.length("tax_digits") > 0).groupBy("tax_digits")
            .agg(F.count("*").cast("bigint").alias("users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .where(F.col("users") >= 2))


def application_counts(src: SourceTables) -> DataFrame:
    """Applications and distinct applicants per opportunity, 0 when none.

    Distinct applicants are counted by first reducing to distinct (opportunity, provider) pairs,
    which spreads even the hottest opportunity over many tasks.
    """
    pairs = src.applications.groupBy("opportunity_id", "provider_id").agg(F.count("*").alias("n"))
    per_opp = pairs.groupBy("opportunity_id").agg(F.sum("n").alias("candidate_count"),
                                                  F.count("provider_id").alias("distinct_providers"))
    return src.opportunities.select("opportunity_id").join(per_opp, "opportunity_id", "left").select(
        "opportunity_id", F.coalesce("candidate_count", F.lit(0)).cast("bigint").alias("candidate_count"),
        F.coalesce("distinct_providers", F.lit(0)).cast("bigint").alias("distinct_providers"))


def _on_sources(audit):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return audit(SourceTables(spark, source_dir))
    job.__name__ = f"{audit.__name__}_job"
    job.__doc__ = f"{audit.__name__} over the source tables in ``source_dir``."
    return job


source_column_audit_job = _on_sources(source_column_audit)
status_domain_audit_job = _on_sources(status_domain_audit)
primary_key_audit_job = _on_sources(primary_key_audit_all)
foreign_key_audit_job = _on_sources(foreign_key_audit_all)
ambiguous_lookup_audit_job = _on_sources(ambiguous_lookup_audit)
duplicate_applications_job = _on_sources(duplicate_applications)
city_spelling_audit_job = _on_sources(city_spelling_audit)
tax_id_conflicts_job = _on_sources(tax_id_conflicts)
application_counts_job = _on_sources(application_counts)


# ---- the same results stated in SQL (DuckDB, over the source tables registered as views) -------

def _sql_file(name: str) -> str:
    from pathlib import Path
    return (Path(__file__).with_name(name)).read_text()


# Every declared NOT NULL and length rule of the source schema, one SELECT per rule.
SOURCE_COLUMN_AUDIT_SQL = _sql_file("source_column_audit.sql")

STATUS_DOMAIN_AUDIT_SQL = """
SELECT 'opportunities' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows FROM opportunities
WHERE status IS NOT NULL AND status NOT IN ('OPEN', 'FILLED', 'CLOSED') GROUP BY status
UNION ALL
SELECT 'services', 'status', status, count(*) FROM services
WHERE status IS NOT NULL AND status NOT IN ('IN_PROGRESS', 'CANCELLED', 'COMPLETED') GROUP BY status
UNION ALL
SELECT 'payments', 'method', method, count(*) FROM payments
WHERE method IS NOT NULL AND method NOT IN ('CASH', 'CARD') GROUP BY method
UNION ALL
SELECT 'service_status_log', 'status', status, count(*) FROM service_status_log
WHERE status IS NOT NULL AND status NOT IN ('IN_PROGRESS', 'CANCELLED', 'COMPLETED') GROUP BY status
"""

_PK = """SELECT '{t}' AS table_name, '{k}' AS key_columns,
       CAST(COALESCE(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS repeated_keys,
       CAST(COALESCE(sum(n - 1) FILTER (WHERE NOT has_null AND n > 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT ({nulls}) AS has_null, count(*) AS n FROM {t} GROUP BY {cols})"""

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    _PK.format(t=t, k=",".join(k), cols=", ".join(k), nulls=" OR ".join(f"{c} IS NULL" for c in k))
    for t, k in [("app_users", ("user_id",)), ("provider_profiles", ("provider_id",)), ("care_types", ("type_id",)),
                 ("addresses", ("address_id",)), ("opportunities", ("opportunity_id",)),
                 ("applications", ("application_id",)), ("services", ("service_id",)), ("meetings", ("meeting_id",)),
                 ("payments", ("payment_id",)), ("service_status_log", ("service_id", "status", "changed_at")),
                 ("applications", ("provider_id", "opportunity_id"))])

_FK = """SELECT '{c}.{col}' AS reference,
       (SELECT count(*) FROM {c} x WHERE x.{col} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pcol} = x.{col})) AS orphans"""

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    _FK.format(c=c, col=col, p=p, pcol=pcol) for c, col, p, pcol in [
        ("addresses", "user_id", "app_users", "user_id"), ("provider_profiles", "provider_id", "app_users", "user_id"),
        ("opportunities", "client_id", "app_users", "user_id"), ("opportunities", "type_id", "care_types", "type_id"),
        ("applications", "provider_id", "provider_profiles", "provider_id"),
        ("applications", "opportunity_id", "opportunities", "opportunity_id"),
        ("services", "opportunity_id", "opportunities", "opportunity_id"),
        ("meetings", "service_id", "services", "service_id"), ("payments", "service_id", "services", "service_id")])

AMBIGUOUS_LOOKUP_AUDIT_SQL = """
SELECT s.service_id, s.status,
       (SELECT count(*) FROM meetings m WHERE m.service_id = s.service_id) AS meetings,
       (SELECT count(*) FROM payments p WHERE p.service_id = s.service_id) AS payments
FROM services s
WHERE (SELECT count(*) FROM meetings m WHERE m.service_id = s.service_id) >= 2
   OR (SELECT count(*) FROM payments p WHERE p.service_id = s.service_id) >= 2
"""

DUPLICATE_APPLICATIONS_SQL = """
SELECT provider_id, opportunity_id, count(*) AS applications, min(updated_at) AS first_at, max(updated_at) AS last_at
FROM applications GROUP BY provider_id, opportunity_id HAVING count(*) >= 2
"""

CITY_SPELLING_AUDIT_SQL = """
SELECT lower(trim(nfc_normalize(city))) AS city_normalized, count(DISTINCT city) AS spellings, count(*) AS rows
FROM meetings WHERE city IS NOT NULL GROUP BY 1 HAVING count(DISTINCT city) >= 2
"""

TAX_ID_CONFLICTS_SQL = """
SELECT tax_digits, count(*) AS users, list_sort(list(user_id)) AS user_ids
FROM (SELECT user_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits FROM app_users WHERE tax_id IS NOT NULL)
WHERE tax_digits <> '' GROUP BY tax_digits HAVING count(*) >= 2
"""

APPLICATION_COUNTS_SQL = """
SELECT o.opportunity_id,
       (SELECT count(*) FROM applications a WHERE a.opportunity_id = o.opportunity_id) AS candidate_count,
       (SELECT count(DISTINCT provider_id) FROM applications a WHERE a.opportunity_id = o.opportunity_id)
           AS distinct_providers
FROM opportunities o
"""
