"""Audits, lookups and status-feed jobs compared with SQL written straight over the source tables."""

import pytest

from hearthmart.plans import activity as V
from hearthmart.plans import audits as A
from hearthmart.plans import bookings as B
from hearthmart.plans import lookups as L
from hearthmart.plans import status_log as S
from tests.oracle import assert_matches_sql

CASES = [
    (A.source_column_audit_job, A.SOURCE_COLUMN_AUDIT_SQL),
    (A.status_domain_audit_job, A.STATUS_DOMAIN_AUDIT_SQL),
    (A.primary_key_audit_job, A.PRIMARY_KEY_AUDIT_SQL),
    (A.foreign_key_audit_job, A.FOREIGN_KEY_AUDIT_SQL),
    (A.ambiguous_lookup_audit_job, A.AMBIGUOUS_LOOKUP_AUDIT_SQL),
    (A.duplicate_applications_job, A.DUPLICATE_APPLICATIONS_SQL),
    (A.city_spelling_audit_job, A.CITY_SPELLING_AUDIT_SQL),
    (A.tax_id_conflicts_job, A.TAX_ID_CONFLICTS_SQL),
    (A.application_counts_job, A.APPLICATION_COUNTS_SQL),
    (V.provider_conversion_job, V.PROVIDER_CONVERSION_SQL),
    (V.request_funnel_job, V.REQUEST_FUNNEL_SQL),
    (L.age_band_assignment_job, L.AGE_BAND_ASSIGNMENT_SQL),
    (L.payment_method_resolution_job, L.PAYMENT_METHOD_RESOLUTION_SQL),
    (L.surrogate_key_assignment_job, L.SURROGATE_KEY_ASSIGNMENT_SQL),
    (L.incremental_extract_job, L.INCREMENTAL_EXTRACT_SQL),
    (B.double_bookings_job, B.DOUBLE_BOOKINGS_SQL),
    (S.status_at_payment_job, S.STATUS_AT_PAYMENT_SQL),
    (S.status_reversals_job, S.STATUS_REVERSALS_SQL),
    (S.status_log_dedup_job, S.STATUS_LOG_DEDUP_SQL),
    (S.service_status_as_of_job, S.SERVICE_STATUS_AS_OF_SQL),
    (S.service_status_history_job, S.SERVICE_STATUS_HISTORY_SQL),
    (S.history_integrity_audit_job, S.HISTORY_INTEGRITY_AUDIT_SQL),
    (S.apply_status_changes_job, S.APPLY_STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
