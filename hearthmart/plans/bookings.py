"""Providers booked twice, and providers assigned to open requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmart.session import scratch_dir
from hearthmart.sources.tables import SourceTables

CLOCK = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def double_bookings(services: DataFrame, meetings: DataFrame) -> DataFrame:
    """Pairs of meetings of one provider that overlap, with the start and whole minutes of the overlap.

    A meeting that doesn't end later than it starts ends on the next day. Cancelled services and
    meetings without a valid date and times are left out. Meetings are compared only with those of
    the same provider and day, since none lasts longer than a day.
    """
    def moment(clock: str):
        return F.expr(f"CAST(concat(CAST(service_date AS DATE), ' ', {clock}) AS TIMESTAMP_NTZ)")

    usable = meetings.where(F.col("service_date").isNotNull() & F.col("start_time").rlike(CLOCK) & F.col("end_time").rlike(CLOCK))
    held = (usable.join(services.where("status IS DISTINCT FROM 'CANCELLED'").select("service_id", "provider_id"), "service_id")
            .where("provider_id IS NOT NULL")
            .select("provider_id", "meeting_id", moment("start_time").alias("start"), moment("end_time").alias("end"))
            .withColumn("end", F.expr("CASE WHEN `end` <= start THEN `end` + INTERVAL 1 DAY ELSE `end` END")))
    by_day = held.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    other = by_day.select("provider_id", "day", F.col("meeting_id").alias("other_meeting_id"), F.col("start").alias("other_start"),
                          F.col("end").alias("other_end"))
    begin, until = F.greatest("start", "other_start"), F.least("end", "other_end")
    return (by_day.join(other, ["provider_id", "day"]).where("meeting_id < other_meeting_id")
            .withColumns({"overlap_start": begin, "until": until})
            .where("overlap_start < until AND day = CAST(overlap_start AS DATE)")
            .select("provider_id", "meeting_id", "other_meeting_id", "overlap_start",
                    F.expr("timestampdiff(MINUTE, overlap_start, until)").alias("overlap_minutes")))


def provider_assignment(opportunities: DataFrame, applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """One provider for each open request, such that no request and applicant would both rather have each other.

    Requests prefer their preferred provider, then lower rates, then smaller ids; providers prefer the
    requests they applied to first. All requests bid for their best remaining applicant at once;
    an applicant keeps the best bid, and drops every request it likes less than that one. Rounds end
    when no applicant has two bids, which gives each request the best provider it can have in any such assignment.
    """
    spark = applications.sparkSession
    open_requests = opportunities.where("status = 'OPEN'").select("opportunity_id", "preferred_provider_id")
    rates = profiles.where("hourly_rate IS NOT NULL").select("provider_id", "hourly_rate")
    applied = applications.groupBy("opportunity_id", "provider_id").agg(F.min("updated_at").alias("applied_at"))
    choice = F.struct((~F.col("provider_id").eqNullSafe(F.col("preferred_provider_id"))).alias("other"), "hourly_rate", "provider_id")
    left = (applied.join(open_requests, "opportunity_id").join(rates, "provider_id")
            .select("opportunity_id", "provider_id", choice.alias("choice"), F.struct("applied_at", "opportunity_id").alias("turn")))

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "assignment")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    left = stored(left)
    while True:
        bids = left.groupBy("opportunity_id").agg(F.min(F.struct("choice", "turn")).alias("bid")).select("opportunity_id", "bid.*")
        kept = stored(bids.groupBy(F.col("choice.provider_id").alias("provider_id"))
                      .agg(F.min("turn").alias("best"), F.count("*").alias("bids"),
                           F.min_by("choice.hourly_rate", "turn").alias("hourly_rate")))
        if kept.where("bids > 1").isEmpty():
            return kept.select(F.col("best.opportunity_id").alias("opportunity_id"), "provider_id", "hourly_rate")
        left = stored(left.join(kept, "provider_id", "left").where("best IS NULL OR turn <= best")
                      .select("opportunity_id", "provider_id", "choice", "turn"))


def double_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Double bookings among all meetings of the sources in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return double_bookings(src.services, src.meetings)


def provider_assignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The assignment of all open requests of the sources in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return provider_assignment(src.opportunities, src.applications, src.provider_profiles)


DOUBLE_BOOKINGS_SQL = """
WITH held AS (
    SELECT provider_id, meeting_id, CAST(service_date AS DATE) + CAST(start_time AS TIME) AS s,
           CAST(service_date AS DATE) + CAST(end_time AS TIME)
               + CASE WHEN end_time <= start_time THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS e
    FROM meetings JOIN services USING (service_id)
    WHERE status <> 'CANCELLED' AND service_date IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT a.provider_id, a.meeting_id, b.meeting_id AS other_meeting_id, greatest(a.s, b.s) AS overlap_start,
       CAST(floor(epoch(least(a.e, b.e) - greatest(a.s, b.s)) / 60) AS BIGINT) AS overlap_minutes
FROM held a JOIN held b ON a.provider_id = b.provider_id AND a.meeting_id < b.meeting_id AND a.s < b.e AND b.s < a.e
"""
