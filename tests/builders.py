"""Small hand-built source tables for edge-case tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from hearthmart.sources.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12, 0)


def user(uid, born=dt.date(1990, 5, 15), **kw):
    row = dict(user_id=uid, full_name=f"User {uid}", phone="5550000", gender="F", tax_id=f"{uid:011d}",
               birth_date=born, email=f"u{uid}@example.invalid", username=f"user{uid}", password="x",
               description="made up", updated_at=T0)
    row.update(kw)
    return row


def provider(pid, rate="50.00", **kw):
    row = dict(provider_id=pid, hourly_rate=decimal.Decimal(rate), wallet_credential=None, updated_at=T0)
    row.update(kw)
    return row


def care_type(tid, name="Child minding", **kw):
    row = dict(type_id=tid, type_name=name, description=f"{name} (made up)", updated_at=T0)
    row.update(kw)
    return row


def opportunity(oid, client, type_id=1, status="FILLED", public=1, title="Need help", **kw):
    row = dict(opportunity_id=oid, requested_at=T0, title=title, description="made up", type_id=type_id,
               client_id=client, provider_id=None, preferred_provider_id=None, status=status, is_public=public,
               updated_at=T0)
    row.update(kw)
    return row


def application(aid, provider_id, opp, **kw):
    row = dict(application_id=aid, provider_id=provider_id, opportunity_id=opp, updated_at=T0)
    row.update(kw)
    return row


def service(sid, opp, client, provider_id, status="COMPLETED", **kw):
    row = dict(service_id=sid, opportunity_id=opp, client_id=client, provider_id=provider_id, status=status,
               updated_at=T0)
    row.update(kw)
    return row


def meeting(mid, sid, day=dt.datetime(2023, 3, 10, 9, 0), amount="100.00", **kw):
    row = dict(meeting_id=mid, service_id=sid, service_date=day, start_time="09:00:00", end_time="10:00:00",
               state="AV", city="Porto Celeste", district="Centro", street="Rua Um", place_number=1, landmark=None,
               amount=None if amount is None else decimal.Decimal(amount), updated_at=T0)
    row.update(kw)
    return row


def payment(pid, sid, method="CASH", **kw):
    row = dict(payment_id=pid, service_id=sid, paid_at=T0, method=method, updated_at=T0)
    row.update(kw)
    return row


def write_sources(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every source table (empty when not given) under its declared schema into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def small_marketplace() -> dict[str, list[dict]]:
    """Two clients, two providers, one type, two opportunities and three finished services."""
    return {
        "app_users": [user(1, dt.date(2004, 5, 15)), user(2, dt.date(1960, 1, 15)), user(3, dt.date(1985, 8, 15)),
                      user(4, dt.date(2002, 1, 15))],
        "provider_profiles": [provider(3), provider(4, "20.50")],
        "care_types": [care_type(1)],
        "opportunities": [opportunity(10, 1), opportunity(11, 2, public=0)],
        "applications": [application(100, 3, 10), application(101, 3, 10), application(102, 4, 10)],
        "services": [service(20, 10, 1, 3), service(21, 11, 2, 4, status="CANCELLED"), service(22, 10, 1, 4)],
        "meetings": [meeting(30, 20), meeting(31, 21, amount="10.50"), meeting(32, 22, amount="7.25")],
        "payments": [payment(40, 20, "CARD"), payment(41, 22, None)],
    }
