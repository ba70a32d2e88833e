"""Reports over the star schema.

Every report reads the fact table and joins only the dimensions it needs, by surrogate key. History
dimensions are joined without a current-row filter, so a fact keeps the version it was loaded with.
Periods are inclusive ranges of the fact's calendar date; the calendar, bands and payment members
are bounded tables and are broadcast, while fact-sized dimensions are shuffle-joined. The ``*_job``
functions run a report over the standard backfill of a folder of source tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import as_date
from hearthmart.operators.aggregates import average, count_and_sum, most_frequent, top_k
from hearthmart.operators.filters import text_equals_ignoring_case
from hearthmart.plans.pipeline import Star, backfill_warehouse
from hearthmart.session import scratch_dir

# Base-2 logarithm of the registers in a sketch of distinct clients: 16,384 of them, for an error under 1 percent.
REACH_PRECISION = 14
PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def _days(star: Star) -> DataFrame:
    return star.dim_calendar.where(F.col("level") == "DAY")


def facts_in_period(star: Star, start, end) -> DataFrame:
    """Facts whose calendar date lies in ``[start, end]``; the date filter runs on the broadcast calendar.

    The period's calendar keys are also bounded by their smallest and largest value (read from
    the small calendar), and that range is pushed to the fact scan: fact files are sorted by
    calendar key, so Parquet row groups outside the period are skipped.
    """
    keys = _days(star).where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))).select("calendar_key")
    bounds = star.__dict__.setdefault("_period_bounds", {})
    if (start, end) not in bounds:
        bounds[(start, end)] = tuple(keys.agg(F.min("calendar_key"), F.max("calendar_key")).collect()[0])
    lo, hi = bounds[(start, end)]
    if lo is None:
        return star.fact_service.limit(0)
    facts = star.fact_service.where(F.col("calendar_key").between(lo, hi))
    return facts.join(F.broadcast(keys), "calendar_key", "left_semi")


def with_dates(facts: DataFrame, star: Star) -> DataFrame:
    return facts.join(F.broadcast(_days(star).select("calendar_key", F.col("date").alias("fact_date"), "year", "month")),
                      "calendar_key")


def with_method(facts: DataFrame, star: Star) -> DataFrame:
    return facts.join(F.broadcast(star.dim_payment.select("payment_key", F.col("method").alias("payment_method"))),
                      "payment_key")


def with_type(facts: DataFrame, star: Star) -> DataFrame:
    return facts.join(star.dim_service_type.select("type_key", "type_id", "type_name"), "type_key")


def with_opportunity(facts: DataFrame, star: Star) -> DataFrame:
    return facts.join(star.dim_opportunity.select("opportunity_key", "opportunity_id", "is_public", "candidate_count"),
                      "opportunity_key")


def _band(star: Star, role: str) -> DataFrame:
    return F.broadcast(star.dim_age_band.select(F.col("band_code").alias(f"{role}_band_key"),
                                                F.col("label").alias(f"{role}_band")))


def service_count(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Facts in the period, completed and cancelled alike; 0 for an empty period."""
    return facts_in_period(star, start, end).agg(F.count("*").cast("bigint").alias("service_count"))


def _status_count(star: Star, status: str, name: str, start, end) -> DataFrame:
    f = facts_in_period(star, start, end).where(F.col("status") == status)
    return f.agg(F.count("*").cast("bigint").alias(name))


def completed_count(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _status_count(star, "COMPLETED", "completed_count", start, end)


def cancelled_count(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _status_count(star, "CANCELLED", "cancelled_count", start, end)


def completed_totals(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Count and exact total of completed facts in the period, paid or not; (0, 0.00) when empty."""
    f = facts_in_period(star, start, end).where(F.col("status") == "COMPLETED")
    return count_and_sum(f, "amount")


def _method_totals(star: Star, method: str, start, end) -> DataFrame:
    f = with_method(facts_in_period(star, start, end), star).where(F.col("payment_method") == method)
    return count_and_sum(f, "amount")


def cash_totals(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _method_totals(star, "CASH", start, end)


def card_totals(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _method_totals(star, "CARD", start, end)


def avg_amount_on_day(star: Star, day=dt.date(2024, 6, 14)) -> DataFrame:
    """Mean amount of the day's facts, cancellations included; NULL for a day without facts."""
    return average(facts_in_period(star, day, day), "amount", "avg_amount")


def _served_opportunities(facts: DataFrame, star: Star) -> DataFrame:
    """Each opportunity with facts once, at its latest version among those facts, with its type."""
    f = with_opportunity(facts, star)
    return f.groupBy("opportunity_id").agg(
        F.max_by(F.struct("is_public", "candidate_count", "type_key"), F.col("opportunity_key")).alias("v")
    ).select("opportunity_id", "v.is_public", "v.candidate_count", "v.type_key")


def avg_candidates_public(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Mean candidate count of the distinct public opportunities served in the period."""
    opps = _served_opportunities(facts_in_period(star, start, end), star).where(F.col("is_public"))
    return average(opps, "candidate_count", "avg_candidates")


def _top_band(star: Star, role: str) -> DataFrame:
    counts = star.fact_service.groupBy(f"{role}_band_key").agg(F.count("*").alias("services"))
    labelled = counts.join(_band(star, role), f"{role}_band_key").select(F.col(f"{role}_band").alias("band"), "services")
    return most_frequent(labelled, ["band"], "services")


def top_client_age_band(star: Star) -> DataFrame:
    """Client band with the most facts (services, not people); ties to the first label; (NULL, 0) if none."""
    return _top_band(star, "client")


def top_provider_age_band(star: Star) -> DataFrame:
    return _top_band(star, "provider")


def _type_counts(facts: DataFrame, star: Star, public: bool) -> DataFrame:
    f = facts.join(star.dim_opportunity.where(F.col("is_public") == F.lit(public)).select("opportunity_key"),
                   "opportunity_key", "left_semi")
    counts = f.groupBy("type_key").agg(F.count("*").alias("services"))
    return with_type(counts, star)


def top_requested_types(star: Star, k: int = 2) -> DataFrame:
    """The ``k`` types with the most facts on private opportunities; ties by name, then id."""
    counts = _type_counts(star.fact_service, star, public=False)
    top = top_k(counts, [F.desc("services"), F.asc("type_name"), F.asc("type_id")], k)
    return top.select("rank", "type_id", "type_name", F.col("services").cast("bigint"))


def top_offered_type(star: Star, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """The type with the most facts on public opportunities in the period; (NULL, NULL, 0) if none."""
    counts = _type_counts(facts_in_period(star, start, end), star, public=True)
    return most_frequent(counts, ["type_id", "type_name"], "services", tie_cols=["type_name", "type_id"])


def top_types_by_candidates(star: Star, k: int = 2) -> DataFrame:
    """The ``k`` types whose served opportunities, each counted once, drew the most candidates."""
    opps = _served_opportunities(star.fact_service, star)
    per_type = with_type(opps.groupBy("type_key").agg(F.sum("candidate_count").alias("candidates")), star)
    top = top_k(per_type, [F.desc("candidates"), F.asc("type_name"), F.asc("type_id")], k)
    return top.select("rank", "type_id", "type_name", F.col("candidates").cast("bigint"))


def top_states(star: Star, start=PERIOD[0], end=PERIOD[1], k: int = 5) -> DataFrame:
    """The ``k`` location states with the most facts in the period, ties by state."""
    f = facts_in_period(star, start, end).join(star.dim_location.select("location_key", "state"), "location_key")
    counts = f.groupBy("state").agg(F.count("*").cast("bigint").alias("services"))
    return top_k(counts, [F.desc("services"), F.asc("state")], k).select("rank", "state", "services")


def city_service_count(star: Star, city: str = "porto celeste", start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Facts in the period whose location city equals ``city`` ignoring case and trailing blanks."""
    loc = star.dim_location.where(text_equals_ignoring_case("city", city)).select("location_key")
    f = facts_in_period(star, start, end).join(loc, "location_key", "left_semi")
    return f.agg(F.count("*").cast("bigint").alias("services"))


def _completed(star: Star) -> DataFrame:
    return star.fact_service.where(F.col("status") == "COMPLETED")


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").cast("bigint").alias("services"),
        F.sum(F.col("amount").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_amount"))


def monthly_revenue_by_state(star: Star) -> DataFrame:
    """Completed facts and revenue per location state (exact text) and calendar month."""
    f = with_dates(_completed(star), star).join(star.dim_location.select("location_key", "state"), "location_key")
    return _sums(f, ["state", "year", "month"]).select("state", F.col("year").cast("int"), F.col("month").cast("int"),
                                                      "services", "total_amount")


def cancellation_rate_by_type(star: Star) -> DataFrame:
    """Per care type: facts, cancelled facts and their share."""
    f = with_type(star.fact_service, star)
    agg = f.groupBy("type_id", "type_name").agg(
        F.count("*").cast("bigint").alias("services"),
        F.count_if(F.col("status") == "CANCELLED").cast("bigint").alias("cancelled"))
    return agg.withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("services").cast("double"))


def top_providers_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` providers with the highest completed revenue, with their dimension name."""
    per = _sums(_completed(star), ["provider_key"])
    named = per.join(star.dim_provider.select("provider_key", "provider_id", "full_name"), "provider_key")
    top = top_k(named, [F.desc("total_amount"), F.desc("services"), F.asc("provider_id")], k)
    return top.select("rank", "provider_id", "full_name", "services", "total_amount")


def payment_mix_by_month(star: Star) -> DataFrame:
    """Completed facts and amounts per calendar month and payment member, NOT_PAID included."""
    f = with_method(with_dates(_completed(star), star), star)
    return _sums(f, ["year", "month", "payment_method"]).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "payment_method", "services", "total_amount")


def age_band_matrix(star: Star) -> DataFrame:
    """Facts, completed facts and amounts for each (client band, provider band) pair."""
    f = star.fact_service.join(_band(star, "client"), "client_band_key").join(
        _band(star, "provider"), "provider_band_key")
    return f.groupBy("client_band", "provider_band").agg(
        F.count("*").cast("bigint").alias("services"),
        F.count_if(F.col("status") == "COMPLETED").cast("bigint").alias("completed"),
        F.sum(F.col("amount").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_amount"))


def repeat_clients_by_type(star: Star) -> DataFrame:
    """Per care type: clients with two or more facts of that type, and how many facts they account for."""
    per_client = star.fact_service.groupBy("type_key", "client_key").agg(F.count("*").alias("n"))
    repeats = per_client.where(F.col("n") >= 2).groupBy("type_key").agg(
        F.count("*").cast("bigint").alias("repeat_clients"), F.sum("n").cast("bigint").alias("services"))
    return with_type(repeats, star).select("type_id", "type_name", "repeat_clients", "services")


def client_retention(star: Star) -> DataFrame:
    """Clients who come back after their first completed service, and what they spend, by month of that first one.

    A client's cohort is the month of the earliest completed fact. Facts are summed per client and
    month first, so the rest works on a few rows a client.
    """
    f = with_dates(_completed(star), star)
    monthly = f.groupBy("client_key", F.trunc("fact_date", "month").alias("month")).agg(
        F.sum(F.col("amount").cast("decimal(38,2)")).alias("amount"))
    first = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("client_key")))
    since = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int")
    active = first.groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").cast("bigint").alias("active_clients"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"))
    at_start = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", at_start.alias("cohort_clients"), "active_clients", "total_amount")


def service_cube(star: Star) -> DataFrame:
    """Facts, completed facts and their revenue by period, location state and care type, with every subtotal.

    A period is all time, a year or a month of a year. NULL in ``year``, ``month``, ``state`` or
    ``type_id`` means all of them; none of these is NULL in a fact. Facts are summed to the finest
    level once, and the twelve groupings are built from those sums.
    """
    f = with_dates(star.fact_service, star).join(star.dim_location.select("location_key", "state"), "location_key")
    done = F.col("status") == "COMPLETED"
    cells = with_type(f.groupBy("year", "month", "state", "type_key").agg(
        F.count("*").alias("services"), F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("amount")).otherwise(0).cast("decimal(38,2)")).alias("completed_amount")), star)
    groupings = [period + state + kind for period in ([], ["year"], ["year", "month"])
                 for state in ([], ["state"]) for kind in ([], ["type_id"])]
    sums = cells.groupingSets([[F.col(c) for c in g] for g in groupings], "year", "month", "state", "type_id").agg(
        F.sum("services").cast("bigint").alias("services"), F.sum("completed").cast("bigint").alias("completed"),
        F.sum("completed_amount").cast("decimal(38,2)").alias("completed_amount"))
    return sums.where(F.col("services") > 0).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "state", "type_id", "services", "completed",
        "completed_amount")


def reach_summaries(star: Star) -> DataFrame:
    """A mergeable sketch of the clients served for each month, state and care type."""
    f = with_dates(star.fact_service, star).join(star.dim_location.select("location_key", "state"), "location_key")
    # Client keys stand for client ids one to one, so the client dimension isn't read.
    return with_type(f.groupBy("year", "month", "state", "type_key")
                     .agg(F.hll_sketch_agg("client_key", F.lit(REACH_PRECISION)).alias("clients")), star)


def client_reach(summaries: DataFrame) -> DataFrame:
    """How many clients were served by period, state and care type, with every subtotal, from stored sketches.

    Sketches are merged, so a client served in several months or states counts once in a subtotal.
    NULL in ``year``, ``month``, ``state`` or ``type_id`` means all of them. The standard error is under 1 percent.
    """
    groupings = [period + state + kind for period in ([], ["year"], ["year", "month"])
                 for state in ([], ["state"]) for kind in ([], ["type_id"])]
    merged = summaries.groupingSets([[F.col(c) for c in g] for g in groupings], "year", "month", "state", "type_id").agg(
        F.count("*").alias("cells"), F.hll_union_agg("clients").alias("clients"))
    return merged.where("cells > 0").select(F.col("year").cast("int"), F.col("month").cast("int"), "state", "type_id",
                                            F.hll_sketch_estimate("clients").cast("double").alias("clients"))


def exact_percentiles(values: DataFrame, by: str, value: str, percents: dict[str, int], width: int = 100) -> DataFrame:
    """For each group of ``by`` its ``count`` and, per name, the smallest value that so many percent don't exceed.

    Equal values are counted first. Then the counts of ranges of ``width`` are summed up in order, and only inside
    a range those of its values, so no task sorts a whole group, however large.
    """
    counted = (values.groupBy(by, value).agg(F.count("*").alias("n"))
               .withColumn("range", F.floor(F.col(value) / width)))
    ranges = counted.groupBy(by, "range").agg(F.sum("n").alias("n"))
    below = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col(by).alias("_by"), F.col("range").alias("_range"),
                           F.coalesce(F.sum("n").over(below), F.lit(0)).alias("below"),
                           F.sum("n").over(Window.partitionBy(by)).alias("count"))
    placed = counted.join(ranges, F.col(by).eqNullSafe(F.col("_by")) & F.col("range").eqNullSafe(F.col("_range")))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(by, "range").orderBy(value))
    placed = placed.withColumn("upto", upto)
    return placed.groupBy(by).agg(F.first("count").alias("count"), *(
        F.min(F.when(F.col("upto") * 100 >= F.col("count") * percent, F.col(value))).alias(name)
        for name, percent in percents.items()))


def amount_percentiles(star: Star) -> DataFrame:
    """Quartiles and 95th percentile of the amounts of completed services, by care type and over all (NULL)."""
    done = with_type(star.fact_service.where("status = 'COMPLETED'"), star).select("type_id", "amount")
    both = done.unionByName(done.withColumn("type_id", F.lit(None).cast("bigint")))
    names = {"p25": 25, "p50": 50, "p75": 75, "p95": 95}
    return exact_percentiles(both, "type_id", "amount", names).select("type_id", F.col("count").alias("services"), *names)


def fact_rows(star: Star) -> DataFrame:
    """The fact table presented with natural keys and attributes instead of surrogate keys."""
    f = star.fact_service
    f = f.join(star.dim_client.select("client_key", "client_id"), "client_key")
    f = f.join(star.dim_provider.select("provider_key", "provider_id"), "provider_key")
    f = f.join(star.dim_location.select("location_key", F.col("location_id").alias("meeting_id")), "location_key")
    f = f.join(star.dim_opportunity.select("opportunity_key", "opportunity_id"), "opportunity_key")
    f = with_type(f, star)
    f = with_method(with_dates(f, star), star)
    f = f.join(_band(star, "client"), "client_band_key").join(_band(star, "provider"), "provider_band_key")
    return f.select("service_id", "client_id", "provider_id", "meeting_id", "opportunity_id", "type_id", "status",
                    "fact_date", "payment_method", "client_band", "provider_band", "quantity", "amount", "load_date")


def completed_months(star: Star) -> DataFrame:
    """The stored monthly aggregate without its calendar key."""
    return star.fact_completed_month.select("year", "month", "completed", "total_amount")


def _job(report):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(backfill_warehouse(spark, source_dir))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__name__} over the standard backfill of the sources in ``source_dir``."
    return job


service_count_job = _job(service_count)
avg_candidates_public_job = _job(avg_candidates_public)
completed_count_job = _job(completed_count)
cancelled_count_job = _job(cancelled_count)
completed_totals_job = _job(completed_totals)
cash_totals_job = _job(cash_totals)
card_totals_job = _job(card_totals)
avg_amount_on_day_job = _job(avg_amount_on_day)
top_client_age_band_job = _job(top_client_age_band)
top_provider_age_band_job = _job(top_provider_age_band)
top_requested_types_job = _job(top_requested_types)
top_offered_type_job = _job(top_offered_type)
top_types_by_candidates_job = _job(top_types_by_candidates)
top_states_job = _job(top_states)
city_service_count_job = _job(city_service_count)
monthly_revenue_by_state_job = _job(monthly_revenue_by_state)
cancellation_rate_by_type_job = _job(cancellation_rate_by_type)
top_providers_by_revenue_job = _job(top_providers_by_revenue)
payment_mix_by_month_job = _job(payment_mix_by_month)
age_band_matrix_job = _job(age_band_matrix)
repeat_clients_by_type_job = _job(repeat_clients_by_type)
client_retention_job = _job(client_retention)
service_cube_job = _job(service_cube)
amount_percentiles_job = _job(amount_percentiles)
fact_service_job = _job(fact_rows)
fact_completed_month_job = _job(completed_months)


def client_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client reach over the standard backfill of the sources in ``source_dir``, from summaries stored first."""
    folder = scratch_dir(spark, "client-reach")
    reach_summaries(backfill_warehouse(spark, source_dir)).write.parquet(folder)
    return client_reach(spark.read.parquet(folder))


# ---- the same results stated in SQL (DuckDB, over the source tables registered as views) -------

# The facts of the standard backfill, derived directly from the source tables: finished services
# changed since 2019-01-01 whose client, provider (each staged, complete and in an age band), meeting
# (single, complete, amount set, dated inside the 2018-01-01..2030-01-01 calendar), FILLED and
# complete opportunity and described care type all resolve.
BACKFILL_FACTS_SQL = """
WITH
people AS (
    SELECT u.*, CAST(((2025 - year(birth_date)) * 12 + 1 - month(birth_date)) // 12 AS INTEGER) AS age
    FROM app_users u WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00'),
banded AS (
    SELECT *, CASE WHEN age BETWEEN 15 AND 24 THEN 'young' WHEN age BETWEEN 25 AND 64 THEN 'adult'
                   WHEN age BETWEEN 65 AND 135 THEN 'senior' END AS band
    FROM people
    WHERE full_name IS NOT NULL AND tax_id IS NOT NULL AND phone IS NOT NULL AND gender IS NOT NULL
      AND username IS NOT NULL AND birth_date IS NOT NULL),
ok_clients AS (
    SELECT b.* FROM banded b
    WHERE NOT EXISTS (SELECT 1 FROM provider_profiles p WHERE p.provider_id = b.user_id)),
ok_providers AS (
    SELECT b.*, p.hourly_rate FROM banded b JOIN provider_profiles p ON p.provider_id = b.user_id
    WHERE p.hourly_rate IS NOT NULL),
ok_locations AS (
    SELECT meeting_id FROM meetings
    WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00' AND state IS NOT NULL AND city IS NOT NULL
      AND street IS NOT NULL AND district IS NOT NULL),
ok_opportunities AS (
    SELECT * FROM opportunities
    WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00' AND status = 'FILLED' AND title IS NOT NULL
      AND description IS NOT NULL AND type_id IS NOT NULL AND is_public IS NOT NULL),
ok_types AS (
    SELECT * FROM care_types
    WHERE updated_at >= TIMESTAMP '2019-01-01 00:00:00' AND type_name IS NOT NULL AND description IS NOT NULL),
candidates AS (SELECT opportunity_id, count(*) AS candidate_count FROM applications GROUP BY opportunity_id),
facts AS (
    SELECT s.service_id, s.client_id, s.provider_id, m.meeting_id, s.opportunity_id, o.type_id, t.type_name,
           s.status, CAST(m.service_date AS DATE) AS fact_date,
           COALESCE(pay.method, 'NOT_PAID') AS payment_method, c.band AS client_band, pr.band AS provider_band,
           1 AS quantity, CAST(m.amount AS DECIMAL(18,2)) AS amount, m.state, m.city, o.is_public,
           COALESCE(cand.candidate_count, 0) AS candidate_count, pr.full_name AS provider_name
    FROM services s
    JOIN meetings m ON m.service_id = s.service_id
    LEFT JOIN payments pay ON pay.service_id = s.service_id
    JOIN ok_opportunities o ON o.opportunity_id = s.opportunity_id
    JOIN ok_types t ON t.type_id = o.type_id
    JOIN ok_clients c ON c.user_id = s.client_id
    JOIN ok_providers pr ON pr.user_id = s.provider_id
    LEFT JOIN candidates cand ON cand.opportunity_id = o.opportunity_id
    WHERE s.updated_at >= TIMESTAMP '2019-01-01 00:00:00' AND s.status IN ('COMPLETED', 'CANCELLED')
      AND m.amount IS NOT NULL AND m.meeting_id IN (SELECT meeting_id FROM ok_locations)
      AND CAST(m.service_date AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2030-01-01'
      AND c.band IS NOT NULL AND pr.band IS NOT NULL),
period AS (SELECT * FROM facts WHERE fact_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
"""

SERVICE_COUNT_SQL = BACKFILL_FACTS_SQL + "SELECT count(*) AS service_count FROM period"
COMPLETED_COUNT_SQL = BACKFILL_FACTS_SQL + "SELECT count(*) AS completed_count FROM period WHERE status = 'COMPLETED'"
CANCELLED_COUNT_SQL = BACKFILL_FACTS_SQL + "SELECT count(*) AS cancelled_count FROM period WHERE status = 'CANCELLED'"
COMPLETED_TOTALS_SQL = BACKFILL_FACTS_SQL + """
SELECT count(*) AS services, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM period WHERE status = 'COMPLETED'"""
CASH_TOTALS_SQL = BACKFILL_FACTS_SQL + """
SELECT count(*) AS services, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM period WHERE payment_method = 'CASH'"""
CARD_TOTALS_SQL = BACKFILL_FACTS_SQL + """
SELECT count(*) AS services, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM period WHERE payment_method = 'CARD'"""
AVG_AMOUNT_ON_DAY_SQL = BACKFILL_FACTS_SQL + """
SELECT sum(CAST(amount AS DOUBLE)) / count(amount) AS avg_amount FROM facts WHERE fact_date = DATE '2024-06-14'"""
AVG_CANDIDATES_PUBLIC_SQL = BACKFILL_FACTS_SQL + """
SELECT sum(CAST(candidate_count AS DOUBLE)) / count(*) AS avg_candidates
FROM (SELECT DISTINCT opportunity_id, candidate_count FROM period WHERE is_public = 1)"""
TOP_CLIENT_AGE_BAND_SQL = BACKFILL_FACTS_SQL + """
SELECT (SELECT client_band FROM facts GROUP BY client_band ORDER BY count(*) DESC, client_band LIMIT 1) AS band,
       CAST(COALESCE((SELECT max(n) FROM (SELECT count(*) AS n FROM facts GROUP BY client_band)), 0) AS BIGINT) AS services"""
TOP_PROVIDER_AGE_BAND_SQL = BACKFILL_FACTS_SQL + """
SELECT (SELECT provider_band FROM facts GROUP BY provider_band ORDER BY count(*) DESC, provider_band LIMIT 1) AS band,
       CAST(COALESCE((SELECT max(n) FROM (SELECT count(*) AS n FROM facts GROUP BY provider_band)), 0) AS BIGINT) AS services"""
TOP_REQUESTED_TYPES_SQL = BACKFILL_FACTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY services DESC, type_name, type_id) AS INTEGER) AS rank, type_id, type_name, services
FROM (SELECT type_id, type_name, count(*) AS services FROM facts WHERE is_public = 0 GROUP BY type_id, type_name)
QUALIFY rank <= 2"""
TOP_OFFERED_TYPE_SQL = BACKFILL_FACTS_SQL + """
, counted AS (SELECT type_id, type_name, count(*) AS services FROM period WHERE is_public = 1 GROUP BY type_id, type_name),
best AS (SELECT * FROM counted ORDER BY services DESC, type_name, type_id LIMIT 1)
SELECT b.type_id, b.type_name, CAST(COALESCE(b.services, 0) AS BIGINT) AS services
FROM (SELECT 1 AS one) x LEFT JOIN best b ON TRUE"""
TOP_TYPES_BY_CANDIDATES_SQL = BACKFILL_FACTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY candidates DESC, type_name, type_id) AS INTEGER) AS rank, type_id, type_name,
       CAST(candidates AS BIGINT) AS candidates
FROM (SELECT type_id, type_name, sum(candidate_count) AS candidates
      FROM (SELECT DISTINCT opportunity_id, type_id, type_name, candidate_count FROM facts) GROUP BY type_id, type_name)
QUALIFY rank <= 2"""
TOP_STATES_SQL = BACKFILL_FACTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY services DESC, state) AS INTEGER) AS rank, state, services
FROM (SELECT state, count(*) AS services FROM period GROUP BY state)
QUALIFY rank <= 5"""
CITY_SERVICE_COUNT_SQL = BACKFILL_FACTS_SQL + """
SELECT count(*) AS services FROM period WHERE lower(rtrim(city, ' ')) = lower(rtrim('porto celeste', ' '))"""
MONTHLY_REVENUE_BY_STATE_SQL = BACKFILL_FACTS_SQL + """
SELECT state, CAST(year(fact_date) AS INTEGER) AS year, CAST(month(fact_date) AS INTEGER) AS month,
       count(*) AS services, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM facts WHERE status = 'COMPLETED' GROUP BY ALL"""
CANCELLATION_RATE_BY_TYPE_SQL = BACKFILL_FACTS_SQL + """
SELECT type_id, type_name, count(*) AS services, count_if(status = 'CANCELLED') AS cancelled,
       CAST(count_if(status = 'CANCELLED') AS DOUBLE) / count(*) AS cancel_rate
FROM facts GROUP BY type_id, type_name"""
TOP_PROVIDERS_BY_REVENUE_SQL = BACKFILL_FACTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, services DESC, provider_id) AS INTEGER) AS rank,
       provider_id, full_name, services, total_amount
FROM (SELECT provider_id, any_value(provider_name) AS full_name, count(*) AS services,
             CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
      FROM facts WHERE status = 'COMPLETED' GROUP BY provider_id)
QUALIFY rank <= 10"""
PAYMENT_MIX_BY_MONTH_SQL = BACKFILL_FACTS_SQL + """
SELECT CAST(year(fact_date) AS INTEGER) AS year, CAST(month(fact_date) AS INTEGER) AS month, payment_method,
       count(*) AS services, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM facts WHERE status = 'COMPLETED' GROUP BY ALL"""
AGE_BAND_MATRIX_SQL = BACKFILL_FACTS_SQL + """
SELECT client_band, provider_band, count(*) AS services, count_if(status = 'COMPLETED') AS completed,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM facts GROUP BY client_band, provider_band"""
REPEAT_CLIENTS_BY_TYPE_SQL = BACKFILL_FACTS_SQL + """
SELECT type_id, type_name, count(*) AS repeat_clients, CAST(sum(n) AS BIGINT) AS services
FROM (SELECT type_id, type_name, client_id, count(*) AS n FROM facts GROUP BY type_id, type_name, client_id)
WHERE n >= 2 GROUP BY type_id, type_name"""
CLIENT_RETENTION_SQL = BACKFILL_FACTS_SQL + """
, done AS (SELECT client_id, amount, CAST(date_trunc('month', fact_date) AS DATE) AS month FROM facts WHERE status = 'COMPLETED'),
cohorts AS (SELECT client_id, min(month) AS cohort FROM done GROUP BY client_id)
SELECT c.cohort, CAST(date_diff('month', c.cohort, d.month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohorts x WHERE x.cohort = c.cohort) AS cohort_clients,
       count(DISTINCT d.client_id) AS active_clients, CAST(sum(d.amount) AS DECIMAL(38,2)) AS total_amount
FROM done d JOIN cohorts c ON c.client_id = d.client_id GROUP BY c.cohort, months_since"""
SERVICE_CUBE_SQL = BACKFILL_FACTS_SQL + """
SELECT y AS year, m AS month, state, type_id, count(*) AS services, count_if(status = 'COMPLETED') AS completed,
       CAST(COALESCE(sum(amount) FILTER (status = 'COMPLETED'), 0) AS DECIMAL(38,2)) AS completed_amount
FROM (SELECT *, CAST(year(fact_date) AS INTEGER) AS y, CAST(month(fact_date) AS INTEGER) AS m FROM facts)
GROUP BY ROLLUP (y, m), CUBE (state, type_id) HAVING count(*) > 0"""
FACT_SERVICE_SQL = BACKFILL_FACTS_SQL + """
SELECT service_id, client_id, provider_id, meeting_id, opportunity_id, type_id, status, fact_date, payment_method,
       client_band, provider_band, CAST(quantity AS INTEGER) AS quantity, amount, DATE '2025-01-01' AS load_date
FROM facts"""
FACT_COMPLETED_MONTH_SQL = BACKFILL_FACTS_SQL + """
SELECT CAST(year(fact_date) AS INTEGER) AS year, CAST(month(fact_date) AS INTEGER) AS month,
       count(*) AS completed, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM facts WHERE status = 'COMPLETED' GROUP BY ALL"""

AMOUNT_PERCENTILES_SQL = BACKFILL_FACTS_SQL + """,
done AS (SELECT type_id, amount FROM facts WHERE status = 'COMPLETED'
         UNION ALL SELECT NULL, amount FROM facts WHERE status = 'COMPLETED')
SELECT type_id, count(*) AS services, quantile_disc(amount, 0.25) AS p25, quantile_disc(amount, 0.5) AS p50,
       quantile_disc(amount, 0.75) AS p75, quantile_disc(amount, 0.95) AS p95
FROM done GROUP BY type_id"""
CLIENT_REACH_SQL = BACKFILL_FACTS_SQL + """
SELECT y AS year, m AS month, state, type_id, CAST(count(DISTINCT client_id) AS DOUBLE) AS clients
FROM (SELECT *, CAST(year(fact_date) AS INTEGER) AS y, CAST(month(fact_date) AS INTEGER) AS m FROM facts)
GROUP BY ROLLUP (y, m), CUBE (state, type_id) HAVING count(*) > 0"""
