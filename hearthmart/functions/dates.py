"""Date expressions: age from month boundaries and the parts of a calendar date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def months_apart(earlier: Column, later: Column) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``; the day of month is ignored."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def age_at(birth: Column, reference: dt.date | str) -> Column:
    """Age in whole years counted from month boundaries: it rises on the first day of the birth month.

    Someone born in July 1994 is 25 on any day of July 2019. The division truncates toward zero.
    """
    ref = F.lit(as_date(reference))
    months = months_apart(birth, ref)
    return (F.when(months >= 0, F.floor(months / 12)).otherwise(-F.floor(-months / 12))).cast("int")


def timestamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, independent of any time zone)."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")
