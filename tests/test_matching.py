"""As-of joins, connected accounts and assignments, compared with plain versions on made-up rows."""

import datetime as dt
import decimal
import random

from hearthmart.operators.asof import as_of_join
from hearthmart.plans.accounts import linked_accounts
from hearthmart.plans.bookings import double_bookings, provider_assignment
from tests import builders as B


def test_as_of_join_takes_the_last_change_up_to_each_event(spark):
    rng = random.Random(1)
    day = dt.datetime(2024, 1, 1)
    changes = [(rng.randrange(5), day + dt.timedelta(days=rng.randrange(200)), rng.choice("ABC")) for _ in range(60)]
    events = [(i, rng.randrange(7), day + dt.timedelta(days=rng.randrange(-5, 250))) for i in range(200)]
    events += [(200, None, day), (201, 1, None), (202, *changes[0][:2])]
    found = as_of_join(spark.createDataFrame(events, "event int, service int, at timestamp_ntz"),
                       spark.createDataFrame([*changes, (None, day, "A"), (1, None, "Z")], "service int, since timestamp_ntz, status string"),
                       "service", "at", "since", ["status"])
    expected = {}
    for i, key, at in events:
        earlier = [(since, status) for k, since, status in changes if at is not None and k == key and since <= at]
        expected[i] = (key, at, *max(earlier, default=(None, None)))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_accounts_are_linked_through_chains_and_shared_values(spark, tmp_path):
    chain = [B.user(i, tax_id=f"T-{i // 2}00", phone=f"({(i + 1) // 2}) 77", email=f"c{i}@example.invalid") for i in range(2, 42)]
    crowd = [B.user(i, tax_id=None, phone="none", email=" Crowd@example.invalid\t" if i % 2 else "crowd@EXAMPLE.invalid")
             for i in range(100, 400)]
    alone = [B.user(i, tax_id="", phone=None, email=f"a{i}@example.invalid") for i in (500, 501)]
    folder = B.write_sources(spark, str(tmp_path / "src"), {"app_users": [*chain, *crowd, *alone]})
    found = {r[0]: tuple(r)[1:] for r in linked_accounts(spark.read.parquet(f"{folder}/app_users.parquet")).collect()}
    assert found == {**{i: (2, 40) for i in range(2, 42)}, **{i: (100, 300) for i in range(100, 400)}}
    assert linked_accounts(spark.read.parquet(f"{folder}/app_users.parquet").limit(0)).count() == 0


def test_assignment_equals_one_proposal_at_a_time(spark, tmp_path):
    rng = random.Random(4)
    profiles = [B.provider(p, rng.choice(["10.00", "20.00", "30.00"])) for p in range(1, 30)] + [B.provider(30, "1.00", hourly_rate=None)]
    requests = [B.opportunity(o, 1, status="OPEN", preferred_provider_id=rng.choice([None, None, rng.randrange(1, 33)])) for o in range(100, 140)]
    requests.append(B.opportunity(140, 1, status="open"))
    applications = [B.application(i, rng.randrange(1, 33), rng.choice([100, rng.randrange(100, 141)]),
                                  updated_at=B.T0 + dt.timedelta(hours=rng.randrange(50))) for i in range(300)]
    folder = B.write_sources(spark, str(tmp_path / "src"),
                             {"opportunities": requests, "applications": applications, "provider_profiles": profiles})
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("opportunities", "applications", "provider_profiles")]

    rates = {p["provider_id"]: p["hourly_rate"] for p in profiles if p["hourly_rate"] is not None}
    wanted = {o["opportunity_id"]: o["preferred_provider_id"] for o in requests if o["status"] == "OPEN"}
    applied = {}
    for a in applications:
        pair = a["opportunity_id"], a["provider_id"]
        if pair[0] in wanted and pair[1] in rates:
            applied[pair] = min(a["updated_at"], applied.get(pair, dt.datetime.max))
    lists = {o: sorted((p for q, p in applied if q == o), key=lambda p, o=o: (p != wanted[o], rates[p], p)) for o in wanted}
    holder, free = {}, list(wanted)
    while free:
        o = free.pop()
        if lists[o]:
            p = lists[o].pop(0)
            rivals = sorted({o, holder.get(p, o)}, key=lambda q, p=p: (applied[q, p], q))
            holder[p] = rivals[0]
            free += rivals[1:]
    expected = sorted((o, p, decimal.Decimal(rates[p])) for p, o in holder.items())
    assert sorted(map(tuple, provider_assignment(*tables).collect())) == expected


def test_meetings_past_midnight_and_bad_times(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 15)
    times = [("23:00:00", "01:00:00"), ("00:30:30", "02:00:00"), ("02:00:00", "03:00:00"), ("25:00:00", "26:00:00"), (None, "03:00:00")]
    days = [day, day + dt.timedelta(days=1), day + dt.timedelta(days=1), day, day]
    meetings = [B.meeting(i, 20, d, start_time=s, end_time=e) for i, ((s, e), d) in enumerate(zip(times, days))]
    folder = B.write_sources(spark, str(tmp_path / "src"), {"meetings": meetings, "services": [B.service(20, 1, 1, 3)]})
    rows = double_bookings(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("services", "meetings"))).collect()
    assert [tuple(r) for r in rows] == [(3, 0, 1, dt.datetime(2024, 3, 2, 0, 30, 30), 29)]
