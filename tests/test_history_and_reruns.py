"""Multi-batch behaviour on hand-built inputs: history versions, overwrites, fact replacement, reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthmart.plans.params import LoadParams
from hearthmart.plans.pipeline import (LoadStopped, Star, full_load, preload_dimensions, run_staging,
                                       run_warehouse)
from hearthmart.sources.tables import SourceTables
from hearthmart.sources.warehouse import Warehouse
from tests import builders as B


def _params(day: int, **kw) -> LoadParams:
    d = dt.date(2025, 1, day)
    return LoadParams(load_date=d, since=dt.datetime(2019, 1, 1), run_ts=dt.datetime(2025, 1, day),
                      date_basis="service", **kw)


def _load(spark, tmp_path, tables, wh, day):
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / f"src{day}"), tables))
    return full_load(spark, src, wh, _params(day))


def test_status_change_opens_version_and_replaces_fact(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    _load(spark, tmp_path, t, wh, 1)
    first = {r.service_id: r.fact_key for r in Star(wh).fact_service.collect()}
    assert sorted(first) == [20, 21, 22]
    t["services"][0] = B.service(20, 10, 1, 3, status="CANCELLED")
    _load(spark, tmp_path, t, wh, 2)
    _load(spark, tmp_path, t, wh, 3)
    star = Star(wh)
    versions = star.dim_service.where("service_id = 20").orderBy("service_key").collect()
    assert [(v.status, v.is_current) for v in versions] == [("COMPLETED", False), ("CANCELLED", True)]
    assert versions[0].valid_to == versions[1].valid_from == dt.date(2025, 1, 2)
    facts = star.fact_service.collect()
    assert len(facts) == 3
    assert {r.service_id: r.fact_key for r in facts} == first
    assert {r.load_date for r in facts} == {dt.date(2025, 1, 3)}
    status = star.fact_service.where(
        F.col("service_id") == 20).select("status")
    assert [r.status for r in status.collect()] == ["CANCELLED"]


def test_title_back_and_forth_keeps_three_versions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    for day, title in [(1, "A"), (2, "B"), (3, "A")]:
        t["opportunities"][0] = B.opportunity(10, 1, title=title)
        _load(spark, tmp_path, t, wh, day)
    v = Star(wh).dim_opportunity.where("opportunity_id = 10").orderBy("opportunity_key").collect()
    assert [x.title for x in v] == ["A", "B", "A"]
    assert [x.is_current for x in v] == [False, False, True]


def test_candidate_count_alone_opens_no_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    _load(spark, tmp_path, t, wh, 1)
    t["applications"].append(B.application(103, 4, 10))
    _load(spark, tmp_path, t, wh, 2)
    v = Star(wh).dim_opportunity.where("opportunity_id = 10").collect()
    assert len(v) == 1 and v[0].candidate_count == 3


def test_client_restaged_keeps_key_with_new_values(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    _load(spark, tmp_path, t, wh, 1)
    before = Star(wh).dim_client.where("client_id = 1").collect()[0]
    t["app_users"][0] = B.user(1, dt.date(2004, 5, 15), phone="5559999")
    _load(spark, tmp_path, t, wh, 2)
    after = Star(wh).dim_client.where("client_id = 1").collect()
    assert len(after) == 1 and after[0].client_key == before.client_key and after[0].phone == "5559999"


def test_rerun_of_same_load_date_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    _load(spark, tmp_path, t, wh, 1)
    snapshot = {n: sorted(map(tuple, Star(wh).table(n).collect())) for n in
                ("dim_client", "dim_opportunity", "dim_service", "fact_service", "fact_completed_month", "dim_calendar")}
    _load(spark, tmp_path, t, wh, 1)
    for n, rows in snapshot.items():
        assert sorted(map(tuple, Star(wh).table(n).collect())) == rows, n


def test_stopped_load_publishes_nothing_and_rerun_is_clean(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src"), B.small_marketplace()))
    with pytest.raises(LoadStopped):
        full_load(spark, src, wh, _params(1), stop_after="fact_service")
    assert wh.manifests() == []
    full_load(spark, src, wh, _params(1))
    star = Star(wh)
    assert star.fact_service.count() == 3
    assert star.dim_service.count() == 3


def test_rejected_rows_name_their_columns(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    t["app_users"].append(B.user(5, phone=None, gender=None))
    t["services"].append(B.service(23, 10, 1, 3))  # no meeting: service and fact are rejected
    _load(spark, tmp_path, t, wh, 1)
    q = wh.read_batch("quarantine", "client", "2025-01-01", __import__(
        "hearthmart.plans.loading", fromlist=["quarantine_schema"]).quarantine_schema("client")).collect()
    assert [(r.client_id, sorted(r.reasons)) for r in q] == [(5, ["gender", "phone"])]
    facts = {r.service_id for r in Star(wh).fact_service.collect()}
    assert 23 not in facts


def test_ambiguous_meeting_fails_the_load(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    t["meetings"].append(B.meeting(33, 20))
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src"), t))
    with pytest.raises(Exception, match="ambiguous meeting lookup"):
        full_load(spark, src, wh, _params(1))


def test_extra_meetings_of_unfinished_services_do_no_harm(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    t["services"].append(B.service(24, 10, 1, 3, status="IN_PROGRESS"))
    t["meetings"] += [B.meeting(34, 24), B.meeting(35, 24)]
    _load(spark, tmp_path, t, wh, 1)
    assert Star(wh).fact_service.count() == 3


def test_amount_cents_and_long_street_are_kept(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    t["meetings"][1] = B.meeting(31, 21, amount="10.50", street="R" * 100)
    _load(spark, tmp_path, t, wh, 1)
    star = Star(wh)
    assert star.dim_location.where("location_id = 31").collect()[0].street == "R" * 100
    amounts = sorted(str(r.amount) for r in star.fact_service.collect())
    assert amounts == ["10.50", "100.00", "7.25"]


def test_facts_resolve_bands_payments_and_types(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _load(spark, tmp_path, B.small_marketplace(), wh, 1)
    from hearthmart.plans.reports import fact_rows
    rows = {r.service_id: r for r in fact_rows(Star(wh)).collect()}
    assert rows[20].payment_method == "CARD" and rows[22].payment_method == "NOT_PAID"
    assert rows[21].payment_method == "NOT_PAID"
    assert (rows[20].client_band, rows[20].provider_band) == ("young", "adult")
    assert (rows[21].client_band, rows[21].provider_band) == ("senior", "young")
    assert {r.type_id for r in rows.values()} == {1}


def test_history_order_is_enforced(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    _load(spark, tmp_path, t, wh, 2)
    with pytest.raises(ValueError, match="older"):
        _load(spark, tmp_path, t, wh, 1)


def test_monthly_aggregate_fails_without_month_row(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src"), t))
    p = _params(1).but(calendar_start=dt.date(2023, 3, 1), calendar_end=dt.date(2023, 3, 20))
    with pytest.raises(Exception, match="no MONTH row"):
        full_load(spark, src, wh, p)


def test_empty_period_reports(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _load(spark, tmp_path, B.small_marketplace(), wh, 1)
    from hearthmart.plans import reports as R
    star = Star(wh)
    empty = (dt.date(2001, 1, 1), dt.date(2001, 1, 2))
    assert R.completed_totals(star, *empty).collect()[0] == (0, __import__("decimal").Decimal("0.00"))
    assert R.service_count(star, *empty).collect()[0][0] == 0
    assert R.avg_amount_on_day(star, empty[0]).collect()[0][0] is None
    assert tuple(R.top_offered_type(star, *empty).collect()[0]) == (None, None, 0)
    assert R.top_states(star, *empty).count() == 0
    assert R.city_service_count(star, "PORTO CELESTE  ", dt.date(2023, 1, 1), dt.date(2023, 12, 31)).collect()[0][0] == 3
    assert R.avg_amount_on_day(star, dt.date(2023, 3, 10)).collect()[0][0] == pytest.approx((100 + 10.5 + 7.25) / 3)


def test_monthly_aggregate_by_difference_equals_full_recompute(spark, tmp_path):
    from hearthmart.plans.loading import fact_completed_month
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    _load(spark, tmp_path, t, wh, 1)
    t["services"][2] = B.service(22, 10, 1, 4, status="CANCELLED")
    t["meetings"][0] = B.meeting(30, 20, day=dt.datetime(2023, 4, 2, 9, 0))
    _load(spark, tmp_path, t, wh, 2)
    star = Star(wh)
    stored = sorted(tuple(r) for r in star.fact_completed_month.collect())
    full = sorted(tuple(r) for r in fact_completed_month(star.fact_service, star.dim_calendar).collect())
    assert stored == full
    assert [(r[1], r[2], r[3]) for r in stored] == [(2023, 4, 1)]


def test_empty_daily_batch_keeps_every_published_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src"), B.small_marketplace()))
    first = full_load(spark, src, wh, _params(1))
    quiet = LoadParams(load_date=dt.date(2025, 1, 2), since=dt.datetime(2025, 1, 2), until=dt.datetime(2025, 1, 3),
                       date_basis="service")
    second = full_load(spark, src, wh, quiet)
    for table in ("dim_client", "dim_opportunity", "dim_service", "fact_completed_month"):
        assert second.tables[table] == first.tables[table]
    assert second.partitions["fact_service"] == first.partitions["fact_service"]
    assert Star(wh).fact_service.count() == 3
    assert second.counts["_staged"] == {n: 0 for n in second.counts["_staged"]}


def test_rerun_keeps_a_calendar_extended_after_the_load(spark, tmp_path):
    from hearthmart.plans.pipeline import base_manifest
    from hearthmart.sources.warehouse import Manifest, Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = wh.publish(Manifest(load_date="2024-01-01", tables={"dim_calendar": ["a"]}))
    loaded = wh.publish(Manifest(load_date="2024-01-02", base=first.seq, tables={"dim_calendar": ["a"]}))
    wh.publish(Manifest(load_date="2024-01-02", base=loaded.seq, tables={"dim_calendar": ["b"]},
                        max_keys={"dim_calendar": 9}, calendar_ranges=[["2018-01-01", "2031-12-31"]]))
    start = base_manifest(wh, dt.date(2024, 1, 2))
    assert (start.seq, start.tables["dim_calendar"], start.max_keys["dim_calendar"]) == (first.seq, ["b"], 9)
    assert start.calendar_ranges == [["2018-01-01", "2031-12-31"]]


def test_daily_loads_end_with_the_facts_of_one_load(spark, tmp_path):
    """Parents that change on later days than their service still give it its fact, once."""
    days = [dt.datetime(2025, 1, d, 8) for d in (1, 2, 3)]
    t = B.small_marketplace()
    t["meetings"][0]["updated_at"] = days[1]
    t["opportunities"][1]["updated_at"] = days[2]
    for row in (*t["app_users"], *t["care_types"], *t["services"], t["opportunities"][0], *t["meetings"][1:]):
        row["updated_at"] = days[0]
    t["services"].append(B.service(23, 10, 1, 3, updated_at=days[0]))  # never gets a meeting
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src"), t))
    daily = Warehouse(spark, str(tmp_path / "daily"))
    seen = []
    for day in (1, 2, 3):
        start = dt.datetime(2025, 1, day)
        full_load(spark, src, daily, LoadParams(load_date=start.date(), since=start, until=start + dt.timedelta(days=1),
                                                date_basis="service"))
        seen.append(sorted(r.service_id for r in Star(daily).fact_service.collect()))
    once = Warehouse(spark, str(tmp_path / "once"))
    full_load(spark, src, once, _params(4))
    assert seen == [[22], [20, 22], [20, 21, 22]]
    assert seen[-1] == sorted(r.service_id for r in Star(once).fact_service.collect())
    months = [sorted((r.year, r.month, r.completed, r.total_amount) for r in Star(w).fact_completed_month.collect())
              for w in (daily, once)]
    assert months[0] == months[1]


@pytest.mark.parametrize("way", ["backlog", "mixed"])
def test_loads_in_two_steps_end_with_the_facts_of_whole_loads(spark, tmp_path, way):
    """Service 20 waits for its place until day 2, service 21 for its request until day 3."""
    days = [dt.datetime(2025, 1, d, 8) for d in (1, 2, 3)]
    t = B.small_marketplace()
    for row in (*t["app_users"], *t["care_types"], *t["services"], *t["opportunities"], *t["meetings"]):
        row["updated_at"] = days[0]
    t["opportunities"][1]["updated_at"] = days[2]
    t["meetings"][0]["updated_at"] = days[1]
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src"), t))
    batches = [LoadParams(load_date=d.date(), since=d.date(), until=d.date() + dt.timedelta(days=1)) for d in days]
    whole, parts = (Warehouse(spark, str(tmp_path / name)) for name in ("whole", "parts"))
    for p in batches:
        full_load(spark, src, whole, p)
    preload_dimensions(spark, parts, batches[0])
    if way == "backlog":
        for p in batches:
            run_staging(src, parts, p)
    for p in batches:
        if way == "mixed" and p is batches[1]:
            full_load(spark, src, parts, p)
            continue
        if way != "backlog":
            run_staging(src, parts, p)
        run_warehouse(spark, parts, p)
    facts = [sorted((r.service_id, r.status, r.amount, r.load_date) for r in Star(w).fact_service.collect())
             for w in (whole, parts)]
    assert facts[0] == facts[1]
    assert [(f[0], f[3].day) for f in facts[0]] == [(20, 2), (21, 3), (22, 1)]
    run_warehouse(spark, parts, batches[2])
    assert sorted((r.service_id, r.status, r.amount, r.load_date) for r in Star(parts).fact_service.collect()) == facts[0]


def test_service_whose_meeting_arrives_later_gets_its_fact(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = B.small_marketplace()
    late = t["meetings"].pop(0)
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src1"), t))
    full_load(spark, src, wh, _params(1))
    assert sorted(r.service_id for r in Star(wh).fact_service.collect()) == [21, 22]
    t["meetings"].append({**late, "updated_at": dt.datetime(2025, 1, 2, 8)})
    src = SourceTables(spark, B.write_sources(spark, str(tmp_path / "src2"), t))
    full_load(spark, src, wh, _params(2).but(since=dt.datetime(2025, 1, 2)))
    assert sorted(r.service_id for r in Star(wh).fact_service.collect()) == [20, 21, 22]


def test_small_batches_load_the_same_with_and_without_broadcast_keys(spark, tmp_path, monkeypatch):
    from hearthmart.operators import joins
    from hearthmart.operators import scd
    from hearthmart.plans import loading, pipeline

    def tables(root, always):
        for module in (loading, pipeline, scd):
            monkeypatch.setattr(module, "keys_if_small", lambda df, key, *_: joins.keys_if_small(df, key, 1, 10) if always else None)
        wh = Warehouse(spark, str(tmp_path / root))
        full_load(spark, sources[0], wh, _params(1))
        full_load(spark, sources[1], wh, _params(2))
        star = Star(wh)
        return {n: sorted(map(str, star.table(n).collect())) for n in
                ("dim_client", "dim_location", "dim_opportunity", "dim_service", "fact_service", "fact_completed_month")}

    t = B.small_marketplace()
    sources = [SourceTables(spark, B.write_sources(spark, str(tmp_path / "a"), t))]
    t["services"][0] = B.service(20, 10, 1, 3, status="CANCELLED")
    t["opportunities"][1] = B.opportunity(11, 2, public=0, title="Other")
    sources.append(SourceTables(spark, B.write_sources(spark, str(tmp_path / "b"), t)))
    assert tables("broadcast", True) == tables("shuffle", False)


def test_status_reports_read_it_from_the_fact(spark, tmp_path):
    from hearthmart.plans import reports as R
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _load(spark, tmp_path, B.small_marketplace(), wh, 1)
    for report in (R.completed_count, R.cancelled_count, R.completed_totals, R.cash_totals, R.card_totals):
        assert not [f for f in report(Star(wh)).inputFiles() if "/dim_service/" in f], report.__name__
