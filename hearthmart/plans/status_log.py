"""Jobs over the service status change feed (at-least-once delivery, late and repeated rows).

A change is identified by (service_id, status, changed_at); event time decides order, arrival
time only breaks ties. Every job first reduces the feed per service (map-side partial
aggregation), so repeated deliveries and hot services never concentrate raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import as_timestamp, timestamp_literal
from hearthmart.operators.asof import as_of_join
from hearthmart.operators.updates import keyed_update
from hearthmart.sources.tables import SourceTables

HISTORY_COLUMNS = ("service_id", "status", "valid_from", "valid_to", "is_current")


def status_log_dedup(log: DataFrame) -> DataFrame:
    """One row per distinct change: first arrival, number of deliveries and the first delivery's channel."""
    return log.groupBy("service_id", "status", "changed_at").agg(
        F.min("received_at").alias("first_received_at"), F.count("*").cast("bigint").alias("deliveries"),
        F.min(F.struct("received_at", "channel")).getField("channel").alias("channel"))


def latest_status(log: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Latest change per service by event time; ties by arrival (optional), then greatest status."""
    order = ["changed_at", "received_at", "status"] if with_arrival else ["changed_at", "status"]
    return log.groupBy("service_id").agg(F.max(F.struct(*order)).alias("_l")).select(
        "service_id", F.col("_l.status").alias("status"), F.col("_l.changed_at").alias("changed_at"))


def service_status_as_of(log: DataFrame, as_of) -> DataFrame:
    """Status of each service at ``as_of`` by event time; late arrivals still count."""
    before = log.where(F.col("changed_at") <= timestamp_literal(as_of))
    return latest_status(before).select("service_id", "status", F.col("changed_at").alias("since"))


def service_status_history(log: DataFrame) -> DataFrame:
    """Versioned status history, as if each day's last change per service were merged as a daily batch.

    Equivalent to replaying the days in order into a history dimension: a service's first day opens
    a version, a day whose status differs from the current version closes it and opens another, an
    equal status does nothing. Computed set-wise: per (service, day) reduction, then a window per
    service that keeps status changes and links each version to the next.
    """
    daily = log.withColumn("day", F.to_date("changed_at")).groupBy("service_id", "day").agg(
        F.max(F.struct("changed_at", "status")).getField("status").alias("status"))
    by_day = Window.partitionBy("service_id").orderBy("day")
    changes = daily.withColumn("_prev", F.lag("status").over(by_day)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
    versions = changes.withColumn("valid_to", F.lead("day").over(by_day))
    return versions.select("service_id", "status", F.col("day").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def history_integrity_audit(history: DataFrame) -> DataFrame:
    """One row: services, versions, keys without exactly one current version, overlapping version
    pairs (half-open intervals, NULL end = open) and broken chains.

    Overlaps are counted with a sweep over start and end events per service (ends sort before
    starts at the same instant); the number of intervals open when a version starts is the number
    of earlier versions it overlaps, so no pairs are ever generated.
    """
    h = history.select(*HISTORY_COLUMNS)
    per_service = h.groupBy("service_id").agg(F.count_if(F.col("is_current")).alias("_cur"))
    non_empty = h.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    starts = non_empty.select("service_id", F.col("valid_from").alias("t"), F.lit(1).alias("kind"),
                              F.lit(1).alias("delta"))
    ends = non_empty.where(F.col("valid_to").isNotNull()).select(
        "service_id", F.col("valid_to").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta"))
    sweep = Window.partitionBy("service_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).withColumn("_open", F.coalesce(F.sum("delta").over(sweep), F.lit(0)))
    overlaps = events.where(F.col("kind") == 1).agg(F.coalesce(F.sum("_open"), F.lit(0)).alias("overlaps"))
    chain = Window.partitionBy("service_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    linked = h.withColumn("_next", F.lead("valid_from").over(chain))
    broken = linked.where(F.col("_next").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next"))).agg(
        F.count("*").alias("broken_chains"))
    totals = h.agg(F.countDistinct("service_id").alias("services"), F.count("*").alias("versions"))
    singles = per_service.agg(F.count_if(F.col("_cur") != 1).alias("no_single_current"))
    metrics = ("services", "versions", "no_single_current", "overlaps", "broken_chains")
    long = (totals.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                                             for m in ("services", "versions")])))
            .unionByName(singles.select(F.lit("no_single_current").alias("metric"),
                                        F.col("no_single_current").cast("bigint").alias("value")))
            .unionByName(overlaps.select(F.lit("overlaps").alias("metric"), F.col("overlaps").cast("bigint").alias("value")))
            .unionByName(broken.select(F.lit("broken_chains").alias("metric"),
                                       F.col("broken_chains").cast("bigint").alias("value"))))
    return long.agg(*[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("bigint").alias(m)
                      for m in metrics])


def apply_status_changes(services: DataFrame, log: DataFrame, run_ts) -> DataFrame:
    """Services with the latest logged status applied and ``updated_at`` set to ``run_ts``."""
    latest = latest_status(log, with_arrival=True)
    return keyed_update(services, latest, "service_id", ["status"], as_timestamp(run_ts))


def status_at_payment(payments: DataFrame, log: DataFrame) -> DataFrame:
    """The status each payment's service had when it was paid, and since when; nulls if none was logged by then."""
    changes = log.select("service_id", "status", F.col("changed_at").alias("since")).distinct()
    paid = payments.select("payment_id", "service_id", "paid_at")
    return as_of_join(paid, changes, "service_id", "paid_at", "since", ["status"]).select(*paid.columns, "status", "since")


def status_reversals(log: DataFrame) -> DataFrame:
    """Changes that directly follow a service's completion or cancellation with another status."""
    changes = log.select("service_id", F.col("status").alias("to_status"), F.col("changed_at").alias("to_at")).distinct()
    order = Window.partitionBy("service_id").orderBy("to_at", "to_status")
    before = changes.withColumns({"from_status": F.lag("to_status").over(order), "from_at": F.lag("to_at").over(order)})
    return before.where("from_status IN ('COMPLETED', 'CANCELLED') AND from_status <> to_status").select(
        "service_id", "from_status", "from_at", "to_status", "to_at")


def status_at_payment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return status_at_payment(src.payments, src.service_status_log)


def status_reversals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_reversals(SourceTables(spark, source_dir).service_status_log)


def status_log_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_log_dedup(SourceTables(spark, source_dir).service_status_log)


def service_status_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_status_as_of(SourceTables(spark, source_dir).service_status_log,
                                dt.datetime(2023, 12, 31, 23, 59, 59, 999999))


def service_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_status_history(SourceTables(spark, source_dir).service_status_log)


def history_integrity_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_integrity_audit(service_status_history(SourceTables(spark, source_dir).service_status_log))


def apply_status_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return apply_status_changes(src.services, src.service_status_log, dt.datetime(2025, 1, 1))


# ---- the same results stated in SQL (DuckDB, over the source tables registered as views) -------

STATUS_LOG_DEDUP_SQL = """
SELECT service_id, status, changed_at, min(received_at) AS first_received_at, count(*) AS deliveries,
       (list(channel ORDER BY received_at, channel))[1] AS channel
FROM service_status_log GROUP BY service_id, status, changed_at
"""

SERVICE_STATUS_AS_OF_SQL = """
SELECT service_id, (list(status ORDER BY changed_at DESC, status DESC))[1] AS status, max(changed_at) AS since
FROM service_status_log WHERE changed_at <= TIMESTAMP '2023-12-31 23:59:59.999999' GROUP BY service_id
"""

SERVICE_STATUS_HISTORY_SQL = """
WITH daily AS (
    SELECT service_id, CAST(changed_at AS DATE) AS day,
           (list(status ORDER BY changed_at DESC, status DESC))[1] AS status
    FROM service_status_log GROUP BY service_id, CAST(changed_at AS DATE)),
marked AS (SELECT *, lag(status) OVER (PARTITION BY service_id ORDER BY day) AS prev FROM daily),
versions AS (SELECT service_id, status, day AS valid_from FROM marked WHERE prev IS NULL OR prev <> status)
SELECT service_id, status, valid_from, lead(valid_from) OVER (PARTITION BY service_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY service_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""

# Brute force over version pairs of one service; fine for a test oracle.
HISTORY_INTEGRITY_AUDIT_SQL = "WITH history AS (" + SERVICE_STATUS_HISTORY_SQL + """),
numbered AS (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY valid_from) AS i FROM history)
SELECT (SELECT count(DISTINCT service_id) FROM history) AS services,
       (SELECT count(*) FROM history) AS versions,
       (SELECT count(*) FROM (SELECT service_id FROM history GROUP BY service_id HAVING count_if(is_current) <> 1))
           AS no_single_current,
       (SELECT count(*) FROM numbered a JOIN numbered b ON a.service_id = b.service_id AND a.i < b.i
         WHERE greatest(a.valid_from, b.valid_from) < least(COALESCE(a.valid_to, DATE '9999-12-31'),
                                                             COALESCE(b.valid_to, DATE '9999-12-31'))) AS overlaps,
       (SELECT count(*) FROM numbered a JOIN numbered b ON a.service_id = b.service_id AND b.i = a.i + 1
         WHERE a.valid_to IS DISTINCT FROM b.valid_from) AS broken_chains
"""

APPLY_STATUS_CHANGES_SQL = """
WITH latest AS (
    SELECT service_id, (list(status ORDER BY changed_at DESC, received_at DESC, status DESC))[1] AS status
    FROM service_status_log GROUP BY service_id)
SELECT s.service_id, s.opportunity_id, s.client_id, s.provider_id, COALESCE(l.status, s.status) AS status,
       CASE WHEN l.service_id IS NULL THEN s.updated_at ELSE TIMESTAMP '2025-01-01 00:00:00' END AS updated_at
FROM services s LEFT JOIN latest l ON l.service_id = s.service_id
"""

STATUS_AT_PAYMENT_SQL = """
SELECT payment_id, service_id, paid_at, l.status, l.since
FROM payments p LEFT JOIN LATERAL (
    SELECT status, changed_at AS since FROM service_status_log l
    WHERE l.service_id = p.service_id AND l.changed_at <= p.paid_at ORDER BY changed_at DESC, status DESC LIMIT 1) l ON true
"""

STATUS_REVERSALS_SQL = """
WITH changes AS (SELECT DISTINCT service_id, status, changed_at FROM service_status_log),
numbered AS (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY changed_at, status) AS i FROM changes)
SELECT a.service_id, a.status AS from_status, a.changed_at AS from_at, b.status AS to_status, b.changed_at AS to_at
FROM numbered a JOIN numbered b ON a.service_id = b.service_id AND b.i = a.i + 1
WHERE a.status IN ('COMPLETED', 'CANCELLED') AND b.status <> a.status
"""
