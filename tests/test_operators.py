"""Operators on small hand-built inputs: keys, calendar, ages and bands, lookups, audits, plans."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hearthmart.functions.bands import age_band_frame
from hearthmart.functions.dates import age_at
from hearthmart.operators.joins import band_join, unique_lookup
from hearthmart.operators.keys import surrogate_keys
from hearthmart.operators.quality import foreign_key_audit, primary_key_audit, required_split
from hearthmart.operators.scd import scd1_merge, scd2_merge
from hearthmart.plans.generated import dim_calendar
from hearthmart.plans.params import LoadParams
from hearthmart.plans.staging import stage_opportunities, stage_services
from hearthmart.sources.tables import SourceTables


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    expected = {r.k: r.key for r in base.select("k", (F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("k")) + 100).alias("key")).collect()}
    for parts in (1, 3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = {r.k: r.key for r in surrogate_keys(base.repartition(parts + 2), "key", ["k"], 100).collect()}
        assert got == expected
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_calendar_year_boundary_and_extension(spark):
    cal = dim_calendar(spark, "2019-12-30", "2020-01-02")
    levels = [r.level for r in cal.orderBy("calendar_key").collect()]
    assert levels == ["DAY", "DAY", "MONTH", "YEAR", "DAY", "DAY"]
    assert dim_calendar(spark, "2020-01-02", "2019-12-30").count() == 0
    first = {r.calendar_key: tuple(r) for r in cal.collect()}
    extended = dim_calendar(spark, "2019-12-31", "2020-01-31", existing=cal)
    rows = {r.calendar_key: tuple(r) for r in extended.collect()}
    assert {k: rows[k] for k in first} == first
    new = sorted((k, rows[k][1], rows[k][2]) for k in rows if k not in first)
    assert new[0] == (7, "DAY", dt.date(2020, 1, 3))
    assert new[-1][1] == "MONTH" and len(new) == 30


def test_calendar_names(spark):
    r = dim_calendar(spark, "2019-07-21", "2019-07-21").collect()[0]
    assert (r.day_name, r.month_name, r.quarter_name, r.semester_name) == ("Sunday", "July", "3° / 2019", "2° / 2019")


@pytest.mark.parametrize("age,band", [(14, None), (15, "young"), (24, "young"), (25, "adult"), (64, "adult"),
                                      (65, "senior"), (135, "senior"), (136, None)])
def test_band_edges(spark, age, band):
    df = spark.range(1).select(F.lit(age).alias("age"))
    got = band_join(df, "age", age_band_frame(spark), "age_from", "age_to", ["label"], "b_").collect()[0].b_label
    assert got == band


def test_age_counts_month_boundaries(spark):
    df = spark.range(1).select(F.lit(dt.date(1994, 7, 31)).alias("b"))
    assert df.select(age_at(F.col("b"), dt.date(2019, 7, 21))).collect()[0][0] == 25
    df = spark.range(1).select(F.lit(dt.date(2000, 2, 1)).alias("b"))
    assert df.select(age_at(F.col("b"), dt.date(2025, 1, 1))).collect()[0][0] == 24


def test_unique_lookup_raises_only_for_looked_up_keys(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1, "a"), (3, "x"), (3, "y")], "k long, v string")
    got = sorted(tuple(r) for r in unique_lookup(left, right, "k", ["v"]).collect())
    assert got == [(1, "a"), (2, None)]
    with pytest.raises(Exception, match="ambiguous"):
        unique_lookup(spark.createDataFrame([(3,)], "k long"), right, "k", ["v"]).collect()


def test_required_split_names_null_columns_and_passes_empty_strings(spark):
    df = spark.createDataFrame([(1, "", "x"), (2, None, None), (None, "a", "b")], "id long, a string, b string")
    ok, bad = required_split(df, ["id", "a", "b"])
    assert [r.id for r in ok.collect()] == [1]
    assert sorted(((r.id or 0), tuple(r.reasons)) for r in bad.collect()) == [(0, ("id",)), (2, ("a", "b"))]


def test_key_audits(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "k long")
    r = primary_key_audit(df, "t", ["k"]).collect()[0]
    assert (r.null_keys, r.repeated_keys, r.excess_rows) == (1, 1, 2)
    parent = spark.createDataFrame([(1,)], "k long")
    assert foreign_key_audit(df, "k", parent, "k", "t.k").collect()[0].orphans == 1


def test_scd1_merge_overwrites_and_inserts(spark):
    dim = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "sk long, id long, v string")
    batch = spark.createDataFrame([(20, "B"), (30, "c")], "id long, v string")
    got = sorted(tuple(r) for r in scd1_merge(dim, batch, "id", ["v"], "sk").collect())
    assert got == [(1, 10, "a"), (2, 20, "B"), (3, 30, "c")]
    with pytest.raises(Exception, match="more than once"):
        scd1_merge(dim, batch.unionByName(batch), "id", ["v"], "sk").collect()


def test_scd2_merge_versions(spark):
    schema = "sk long, id long, v string, n long, valid_from date, valid_to date, is_current boolean"
    hist = spark.createDataFrame([(1, 10, "a", 1, dt.date(2025, 1, 1), None, True)], schema)
    batch = spark.createDataFrame([(10, "b", 1), (11, "z", 5)], "id long, v string, n long")
    out = scd2_merge(hist, batch, "id", ["v"], ["v", "n"], "sk", "2025-01-02")
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(1, 10, "a", 1, dt.date(2025, 1, 1), dt.date(2025, 1, 2), False),
                    (2, 10, "b", 1, dt.date(2025, 1, 2), None, True),
                    (3, 11, "z", 5, dt.date(2025, 1, 2), None, True)]
    only_n = spark.createDataFrame([(10, "b", 9)], "id long, v string, n long")
    again = scd2_merge(out, only_n, "id", ["v"], ["v", "n"], "sk", "2025-01-03")
    assert again.count() == 3
    with pytest.raises(Exception, match="older"):
        scd2_merge(out, batch, "id", ["v"], ["v", "n"], "sk", "2024-12-31").collect()


def test_load_plans_use_no_python_and_no_cartesian_product(spark, sf001):
    from hearthmart.plans import reports
    from hearthmart.plans.pipeline import backfill_warehouse
    star = backfill_warehouse(spark, sf001)
    for df in (reports.fact_rows(star), reports.top_states(star), reports.top_types_by_candidates(star)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_incremental_extract_is_pushed_to_the_scan(spark, sf001):
    from hearthmart.operators.filters import incremental_extract
    from hearthmart.sources.tables import SourceTables
    df = incremental_extract(SourceTables(spark, sf001).services, "updated_at", "2024-06-01", "2024-07-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_reports_do_not_depend_on_shuffle_partitions(spark, sf001):
    from hearthmart.plans import reports
    from hearthmart.plans.pipeline import backfill_warehouse
    star = backfill_warehouse(spark, sf001)
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append([sorted(map(tuple, f(star).collect())) for f in
                        (reports.top_states, reports.age_band_matrix, reports.top_types_by_candidates,
                         reports.payment_mix_by_month)])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_calendar_gaps_lists_uncovered_dates(spark):
    from hearthmart.plans.generated import calendar_gaps
    cal = dim_calendar(spark, "2019-01-01", "2019-01-10")
    dated = spark.createDataFrame([(dt.datetime(2019, 1, 5, 9),), (dt.datetime(2019, 1, 11, 9),),
                                   (dt.datetime(2019, 1, 11, 18),), (None,)], "ts timestamp_ntz")
    assert sorted(tuple(r) for r in calendar_gaps(cal, dated, "ts").collect()) == [(dt.date(2019, 1, 11), 2)]


def test_small_batches_aggregate_only_the_rows_they_refer_to(spark, sf001, monkeypatch):
    src = SourceTables(spark, sf001)
    day = LoadParams(load_date="2024-06-04", since="2024-06-04", until="2024-06-05")
    for stage in (stage_services, stage_opportunities):
        small = stage(src, day)
        plan = small._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"Aggregate [^\n]*\n[^\n]*(Project [^\n]*\n[^\n]*)?Join LeftSemi[^\n]*strategy=broadcast", plan), plan
        rows = sorted(map(tuple, small.collect()))
        with monkeypatch.context() as m:
            m.setattr("hearthmart.plans.staging.keys_if_small", lambda *_: None)
            assert rows == sorted(map(tuple, stage(src, day).collect())) and rows
