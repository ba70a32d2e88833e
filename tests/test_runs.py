"""Staging, dimensions and load reports of the standard backfill, compared with SQL over the sources."""

import pytest

from hearthmart.plans import runs as J
from tests.oracle import assert_matches_sql

CASES = [
    (J.stage_clients_job, J.STAGE_CLIENTS_SQL),
    (J.stage_providers_job, J.STAGE_PROVIDERS_SQL),
    (J.stage_locations_job, J.STAGE_LOCATIONS_SQL),
    (J.stage_opportunities_job, J.STAGE_OPPORTUNITIES_SQL),
    (J.stage_services_job, J.STAGE_SERVICES_SQL),
    (J.stage_service_types_job, J.STAGE_SERVICE_TYPES_SQL),
    (J.stage_facts_job, J.STAGE_FACTS_SQL),
    (J.dim_client_job, J.DIM_CLIENT_SQL),
    (J.dim_provider_job, J.DIM_PROVIDER_SQL),
    (J.dim_location_job, J.DIM_LOCATION_SQL),
    (J.dim_service_type_job, J.DIM_SERVICE_TYPE_SQL),
    (J.dim_opportunity_job, J.DIM_OPPORTUNITY_SQL),
    (J.dim_service_job, J.DIM_SERVICE_SQL),
    (J.dim_calendar_job, J.DIM_CALENDAR_SQL),
    (J.dim_age_band_job, J.DIM_AGE_BAND_SQL),
    (J.dim_payment_job, J.DIM_PAYMENT_SQL),
    (J.load_dimensions_job, J.LOAD_DIMENSIONS_SQL),
    (J.full_load_job, J.FULL_LOAD_SQL),
    (J.run_warehouse_job, J.RUN_WAREHOUSE_SQL),
    (J.run_staging_job, J.RUN_STAGING_SQL),
    (J.load_reconciliation_job, J.LOAD_RECONCILIATION_SQL),
    (J.quarantine_summary_job, J.QUARANTINE_SUMMARY_SQL),
    (J.staging_empty_rerun_job, J.STAGING_EMPTY_RERUN_SQL),
    (J.calendar_extend_job, J.CALENDAR_EXTEND_SQL),
    (J.preload_dimensions_job, J.PRELOAD_DIMENSIONS_SQL),
]

SLOW_CASES = [
    (J.completed_month_load_dated_job, J.COMPLETED_MONTH_LOAD_DATED_SQL),
    (J.rerun_after_stop_job, J.RERUN_AFTER_STOP_SQL),
    (J.reload_unchanged_batch_job, J.RELOAD_UNCHANGED_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES + SLOW_CASES, ids=[c[0].__name__ for c in CASES + SLOW_CASES])
def test_run_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
