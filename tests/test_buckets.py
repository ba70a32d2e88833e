"""Dimensions in buckets: what a small load rewrites, and that the result doesn't depend on the layout."""

import datetime as dt

from hearthmart.plans.loading import DIMENSION_SCHEMAS
from hearthmart.plans.params import LoadParams
from hearthmart.plans.pipeline import Star, full_load, remove_services
from hearthmart.sources.tables import SourceTables
from hearthmart.sources.warehouse import Warehouse
from tests import builders as B

CHANGED = dt.datetime(2025, 1, 2, 8, 0)


def _marketplace(n):
    """``n`` made-up clients, each with an opportunity and a finished service of provider 1."""
    ids = range(100, 100 + n)
    return {"app_users": [B.user(1), *map(B.user, ids)], "provider_profiles": [B.provider(1)], "care_types": [B.care_type(1)],
            "opportunities": [B.opportunity(i, i) for i in ids], "services": [B.service(i, i, i, 1) for i in ids],
            "meetings": [B.meeting(i, i) for i in ids], "payments": [B.payment(i, i) for i in ids]}


def _params(day, bucket_rows):
    return LoadParams(load_date=dt.date(2025, 1, day), since=dt.datetime(2019, 1, 1) if day == 1 else None,
                      date_basis="service", bucket_rows=bucket_rows)


def test_small_load_rewrites_one_bucket(spark, tmp_path):
    days = [_marketplace(60), _marketplace(61)]
    days[1]["app_users"][5].update(full_name="New Name", updated_at=CHANGED)
    days[1]["services"][5].update(status="CANCELLED", updated_at=CHANGED)
    sources = [SourceTables(spark, B.write_sources(spark, str(tmp_path / f"day{i}"), t)) for i, t in enumerate(days)]
    states = {}
    for bucket_rows in (10, 1_000_000):
        wh = Warehouse(spark, str(tmp_path / f"wh{bucket_rows}"))
        loads = [full_load(spark, src, wh, _params(i + 1, bucket_rows)) for i, src in enumerate(sources)]
        gone = spark.createDataFrame([(110,)], "service_id long")
        loads.append(remove_services(spark, wh, gone, _params(2, bucket_rows)))
        tables = {t: sorted(map(repr, Star(wh).table(t).collect())) for t in (*DIMENSION_SCHEMAS, "fact_service")}
        assert all(loads[-1].counts[t]["loaded"] == len(rows) for t, rows in tables.items())
        states[bucket_rows] = tables
        if bucket_rows == 10:
            for table in ("dim_client", "dim_service"):
                first, second = (set(m.tables[table]) for m in loads[:2])
                assert loads[0].buckets[table] == loads[1].buckets[table] >= 6
                assert len(first - second) == len(second - first) == 1, table
            assert len(set(loads[2].tables["dim_service"]) - set(loads[1].tables["dim_service"])) == 1
    assert states[10] == states[1_000_000]


def test_outgrown_buckets_are_laid_out_anew(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for day, n in ((1, 15), (2, 60)):
        tables = _marketplace(n)
        for rows in tables.values():
            for row in rows[16 if day == 2 else len(rows):]:
                row["updated_at"] = CHANGED
        src = SourceTables(spark, B.write_sources(spark, str(tmp_path / f"src{day}"), tables))
        m = full_load(spark, src, wh, _params(day, 10))
        assert m.buckets["dim_client"] == -(-(n // 10 * 10 + 10 * (n % 10 > 0)) // 10)
        assert Star(wh).dim_client.count() == m.counts["dim_client"]["loaded"] == n
