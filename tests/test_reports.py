"""Reports over the standard backfill, compared with SQL written straight over the source tables."""

import pytest

from hearthmart.plans import reports as R
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    (R.service_count_job, R.SERVICE_COUNT_SQL),
    (R.completed_count_job, R.COMPLETED_COUNT_SQL),
    (R.cancelled_count_job, R.CANCELLED_COUNT_SQL),
    (R.completed_totals_job, R.COMPLETED_TOTALS_SQL),
    (R.cash_totals_job, R.CASH_TOTALS_SQL),
    (R.card_totals_job, R.CARD_TOTALS_SQL),
    (R.avg_amount_on_day_job, R.AVG_AMOUNT_ON_DAY_SQL),
    (R.avg_candidates_public_job, R.AVG_CANDIDATES_PUBLIC_SQL),
    (R.top_client_age_band_job, R.TOP_CLIENT_AGE_BAND_SQL),
    (R.top_provider_age_band_job, R.TOP_PROVIDER_AGE_BAND_SQL),
    (R.top_requested_types_job, R.TOP_REQUESTED_TYPES_SQL),
    (R.top_offered_type_job, R.TOP_OFFERED_TYPE_SQL),
    (R.top_types_by_candidates_job, R.TOP_TYPES_BY_CANDIDATES_SQL),
    (R.top_states_job, R.TOP_STATES_SQL),
    (R.city_service_count_job, R.CITY_SERVICE_COUNT_SQL),
    (R.monthly_revenue_by_state_job, R.MONTHLY_REVENUE_BY_STATE_SQL),
    (R.cancellation_rate_by_type_job, R.CANCELLATION_RATE_BY_TYPE_SQL),
    (R.top_providers_by_revenue_job, R.TOP_PROVIDERS_BY_REVENUE_SQL),
    (R.payment_mix_by_month_job, R.PAYMENT_MIX_BY_MONTH_SQL),
    (R.age_band_matrix_job, R.AGE_BAND_MATRIX_SQL),
    (R.repeat_clients_by_type_job, R.REPEAT_CLIENTS_BY_TYPE_SQL),
    (R.client_retention_job, R.CLIENT_RETENTION_SQL),
    (R.service_cube_job, R.SERVICE_CUBE_SQL),
    (R.amount_percentiles_job, R.AMOUNT_PERCENTILES_SQL),
    (R.fact_service_job, R.FACT_SERVICE_SQL),
    (R.fact_completed_month_job, R.FACT_COMPLETED_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_client_reach_is_near_the_exact_counts(spark, sf001):
    exact = {row[:4]: row[4] for row in duck_rows(sf001, R.CLIENT_REACH_SQL)[1]}
    found = {tuple(row)[:4]: row["clients"] for row in R.client_reach_job(spark, sf001).collect()}
    assert found.keys() == exact.keys() and exact[None, None, None, None] > 100
    assert all(abs(found[cell] - n) <= 0.05 * n for cell, n in exact.items())


def test_percentiles_of_made_up_values(spark):
    rows = [("a", v) for v in (5, 1, 1, 1, 300, 200)] + [("b", 7)] + [(None, v) for v in range(1, 1001)]
    values = spark.createDataFrame(rows, "kind string, value int").repartition(4)
    found = {r["kind"]: tuple(r)[1:] for r in R.exact_percentiles(values, "kind", "value", {"half": 50, "most": 95}).collect()}
    assert found == {"a": (6, 1, 300), "b": (1, 7, 7), None: (1000, 500, 950)}
