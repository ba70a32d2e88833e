"""Properties of the history merge and key assignment over random batch sequences (Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearthmart.functions.frames import empty_frame
from hearthmart.operators.scd import scd2_merge
from hearthmart.plans.status_log import history_integrity_audit
from pyspark.sql import types as T

HIST = T.StructType([T.StructField("sk", T.LongType()), T.StructField("service_id", T.LongType()),
                     T.StructField("status", T.StringType()), T.StructField("valid_from", T.DateType()),
                     T.StructField("valid_to", T.DateType()), T.StructField("is_current", T.BooleanType())])

batches = st.lists(st.dictionaries(st.integers(1, 6), st.sampled_from(["IN_PROGRESS", "CANCELLED", "COMPLETED"]),
                                   max_size=6), min_size=1, max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_history_merges_keep_one_current_version_and_unbroken_chains(spark, seq):
    hist = empty_frame(spark, HIST)
    last = {}
    for i, batch in enumerate(seq):
        rows = [(k, v) for k, v in batch.items()]
        b = spark.createDataFrame(rows, "service_id long, status string") if rows else spark.createDataFrame(
            [], "service_id long, status string")
        hist = scd2_merge(hist, b, "service_id", ["status"], ["status"], "sk", dt.date(2025, 1, 1 + i))
        hist = spark.createDataFrame(hist.collect(), HIST)
        last.update(batch)
    audit = history_integrity_audit(hist.drop("sk")).collect()[0]
    assert (audit.no_single_current, audit.overlaps, audit.broken_chains) == (0, 0, 0)
    current = {r.service_id: r.status for r in hist.where("is_current").collect()}
    assert current == last
    keys = [r.sk for r in hist.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
