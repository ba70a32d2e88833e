"""Row filters: status lists, inclusive periods, case-insensitive text and incremental windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.dates import as_date, timestamp_literal


def status_filter(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly (case and blanks matter)."""
    return df.where(F.col(col).isin(list(values)))


def period_filter(df: DataFrame, col: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose date ``col`` lies in ``[start, end]``, both ends inclusive; reversed gives nothing."""
    return df.where(F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end))))


def text_equals_ignoring_case(col: str, value: str):
    """Equality that ignores case and trailing blanks on either side; accents and leading blanks count."""
    return F.collate(F.col(col), "UTF8_LCASE_RTRIM") == F.lit(value)


def text_filter(df: DataFrame, col: str, value: str) -> DataFrame:
    return df.where(text_equals_ignoring_case(col, value))


def in_window(ts_col: str, since, until=None) -> Column:
    """True for timestamps in ``[since, until)``; ``until`` None means no upper bound."""
    cond = F.col(ts_col) >= timestamp_literal(since)
    return cond if until is None else cond & (F.col(ts_col) < timestamp_literal(until))


def incremental_extract(df: DataFrame, ts_col: str, since, until=None) -> DataFrame:
    """Rows changed in ``[since, until)``; ``until`` None means no upper bound.

    Deletes are not visible, and a row changed again later shows only its last state.
    The predicate reaches the Parquet scan as a pushed filter.
    """
    return df.where(in_window(ts_col, since, until))
