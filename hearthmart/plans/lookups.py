"""Stand-alone uses of the load's lookups: ages and bands, payment members, surrogate keys, extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.bands import NOT_PAID, age_band_frame, payment_frame
from hearthmart.functions.dates import age_at
from hearthmart.operators.filters import incremental_extract, status_filter
from hearthmart.operators.joins import band_join, default_member, member_lookup, unique_lookup
from hearthmart.operators.keys import surrogate_keys
from hearthmart.plans.staging import FINISHED
from hearthmart.sources.tables import SourceTables


def age_band_assignment(users: DataFrame, reference: dt.date) -> DataFrame:
    """Age at ``reference`` (from month boundaries) and age band of every user; NULL outside the bands."""
    aged = users.select("user_id", age_at(F.col("birth_date"), reference).alias("age"))
    banded = band_join(aged, "age", age_band_frame(users.sparkSession), "age_from", "age_to", ["label"], "band_")
    return banded.select("user_id", "age", F.col("band_label").alias("band"))


def payment_method_resolution(services: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment member of every finished service: its payment's method, or NOT_PAID; two payments fail."""
    finished = status_filter(services, "status", FINISHED).select("service_id")
    paid = unique_lookup(finished, payments, "service_id", ["method"], what="payment lookup")
    resolved = paid.select("service_id", default_member("method", NOT_PAID).alias("payment_method"))
    keyed = member_lookup(resolved, payment_frame(services.sparkSession), "payment_method", "method", "payment_key")
    return keyed.select("service_id", "payment_method", "payment_key")


def new_location_keys(meetings: DataFrame, current_max: int) -> DataFrame:
    """Treat every meeting as a new location and key it after ``current_max`` in meeting-id order."""
    return surrogate_keys(meetings.select("meeting_id"), "location_key", ["meeting_id"], current_max).select(
        "meeting_id", "location_key")


def age_band_assignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_band_assignment(SourceTables(spark, source_dir).app_users, dt.date(2025, 1, 1))


def payment_method_resolution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return payment_method_resolution(src.services, src.payments)


def surrogate_key_assignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_location_keys(SourceTables(spark, source_dir).meetings, 1000)


def incremental_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services changed in June 2024: ``[2024-06-01, 2024-07-01)``."""
    return incremental_extract(SourceTables(spark, source_dir).services, "updated_at",
                               dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))


# ---- the same results stated in SQL (DuckDB, over the source tables registered as views) -------

AGE_BAND_ASSIGNMENT_SQL = """
SELECT user_id, age, CASE WHEN age BETWEEN 15 AND 24 THEN 'young' WHEN age BETWEEN 25 AND 64 THEN 'adult'
                          WHEN age BETWEEN 65 AND 135 THEN 'senior' END AS band
FROM (SELECT user_id, CAST(((2025 - year(birth_date)) * 12 + 1 - month(birth_date)) // 12 AS INTEGER) AS age
      FROM app_users)
"""

PAYMENT_METHOD_RESOLUTION_SQL = """
SELECT s.service_id, COALESCE(p.method, 'NOT_PAID') AS payment_method,
       CAST(CASE COALESCE(p.method, 'NOT_PAID') WHEN 'CASH' THEN 1 WHEN 'CARD' THEN 2 WHEN 'NOT_PAID' THEN 3 END AS BIGINT)
           AS payment_key
FROM services s LEFT JOIN payments p ON p.service_id = s.service_id
WHERE s.status IN ('COMPLETED', 'CANCELLED')
"""

SURROGATE_KEY_ASSIGNMENT_SQL = """
SELECT meeting_id, CAST(1000 + row_number() OVER (ORDER BY meeting_id) AS BIGINT) AS location_key FROM meetings
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM services
WHERE updated_at >= TIMESTAMP '2024-06-01 00:00:00' AND updated_at < TIMESTAMP '2024-07-01 00:00:00'
"""
