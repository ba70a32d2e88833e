"""Marketplace activity measured on the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.sources.tables import SourceTables


def provider_conversion(src: SourceTables) -> DataFrame:
    """Per provider with applications: applications sent, completed services delivered, and their ratio.

    Both sides are counted per provider before the join (partial aggregation), so the most active
    providers cross the shuffle as one row per task.
    """
    applied = src.applications.groupBy("provider_id").agg(F.count("*").cast("bigint").alias("applications"))
    completed = (src.services.where(F.col("status") == "COMPLETED").groupBy("provider_id")
                 .agg(F.count("*").cast("bigint").alias("completed_services")))
    j = applied.join(completed, "provider_id", "left").withColumn(
        "completed_services", F.coalesce(F.col("completed_services"), F.lit(0)).cast("bigint"))
    return j.select("provider_id", "applications", "completed_services",
                    (F.col("completed_services").cast("double") / F.col("applications").cast("double"))
                    .alias("conversion_rate"))


def provider_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return provider_conversion(SourceTables(spark, source_dir))


PROVIDER_CONVERSION_SQL = """
WITH applied AS (SELECT provider_id, count(*) AS applications FROM applications GROUP BY provider_id),
completed AS (SELECT provider_id, count(*) AS completed_services FROM services WHERE status = 'COMPLETED'
              GROUP BY provider_id)
SELECT a.provider_id, a.applications, COALESCE(c.completed_services, 0) AS completed_services,
       CAST(COALESCE(c.completed_services, 0) AS DOUBLE) / a.applications AS conversion_rate
FROM applied a LEFT JOIN completed c ON c.provider_id = a.provider_id
"""


def request_funnel(src: SourceTables) -> DataFrame:
    """How far the requests of each month got, public and private apart.

    Each request counts once per step: applied to, served by a service of any status, served by a
    completed one, and by a completed one with a payment. Applications, services and payments are
    reduced to one row per request or service before they are joined, so repeats change nothing.
    """
    applied = src.applications.groupBy("opportunity_id").agg(F.lit(True).alias("applied"))
    paid = src.payments.groupBy("service_id").agg(F.lit(True).alias("paid"))
    done = F.col("status") == "COMPLETED"
    served = src.services.join(paid, "service_id", "left").groupBy("opportunity_id").agg(
        F.lit(True).alias("served"), F.max(done).alias("completed"),
        F.max(done & F.col("paid").isNotNull()).alias("paid"))
    requests = src.opportunities.select("opportunity_id", "requested_at", "is_public")
    steps = requests.join(applied, "opportunity_id", "left").join(served, "opportunity_id", "left")
    return steps.groupBy(F.year("requested_at").alias("year"), F.month("requested_at").alias("month"), "is_public").agg(
        F.count("*").cast("bigint").alias("requested"),
        *[F.count_if(F.col(c)).cast("bigint").alias(c) for c in ("applied", "served", "completed", "paid")])


def request_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_funnel(SourceTables(spark, source_dir))


REQUEST_FUNNEL_SQL = """
SELECT CAST(year(requested_at) AS INTEGER) AS year, CAST(month(requested_at) AS INTEGER) AS month, is_public,
       count(*) AS requested,
       count_if(opportunity_id IN (SELECT opportunity_id FROM applications WHERE opportunity_id IS NOT NULL)) AS applied,
       count_if(opportunity_id IN (SELECT opportunity_id FROM services WHERE opportunity_id IS NOT NULL)) AS served,
       count_if(opportunity_id IN (SELECT opportunity_id FROM services
                                   WHERE opportunity_id IS NOT NULL AND status = 'COMPLETED')) AS completed,
       count_if(opportunity_id IN (SELECT s.opportunity_id FROM services s JOIN payments p ON p.service_id = s.service_id
                                   WHERE s.opportunity_id IS NOT NULL AND s.status = 'COMPLETED')) AS paid
FROM opportunities GROUP BY ALL
"""
