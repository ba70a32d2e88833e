"""Generated dimensions: the three-level calendar, the age bands and the payment members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthmart.functions.bands import age_band_frame, payment_frame
from hearthmart.functions.dates import as_date
from hearthmart.functions.frames import empty_frame
from hearthmart.operators.keys import max_key, surrogate_keys

CALENDAR_SCHEMA = T.StructType([
    T.StructField("calendar_key", T.LongType(), False),
    T.StructField("level", T.StringType(), False),
    T.StructField("date", T.DateType(), True),
    T.StructField("day", T.IntegerType(), True),
    T.StructField("day_name", T.StringType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("month_name", T.StringType(), True),
    T.StructField("quarter", T.IntegerType(), True),
    T.StructField("quarter_name", T.StringType(), True),
    T.StructField("semester", T.IntegerType(), True),
    T.StructField("semester_name", T.StringType(), True),
    T.StructField("year", T.IntegerType(), False),
])

_LEVEL_RANK = {"DAY": 0, "MONTH": 1, "YEAR": 2}


def _day_rows(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    n = (end - start).days + 1
    d = F.col("date")
    days = spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    semester = F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2))
    return days.select(
        F.lit("DAY").alias("level"), d, F.dayofmonth(d).alias("day"), F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.concat(F.quarter(d).cast("string"), F.lit("° / "), F.year(d).cast("string")).alias("quarter_name"),
        semester.alias("semester"),
        F.concat(semester.cast("string"), F.lit("° / "), F.year(d).cast("string")).alias("semester_name"),
        F.year(d).alias("year"),
    )


def dim_calendar(spark: SparkSession, start, end, existing: DataFrame | None = None,
                 start_key: int | None = None) -> DataFrame:
    """Build or extend the calendar for ``start..end`` (inclusive); a reversed range adds nothing.

    One DAY row per date not already present. A MONTH row (month, month name, year) follows the
    DAY row of a month's last day, and a YEAR row (year only) follows 31 December; both come only
    with their DAY row, so skipped dates skip them too. New rows take keys after the current
    maximum (``start_key`` when the caller knows it) in that order; existing rows and keys never
    change. The output is the whole calendar.
    """
    start, end = as_date(start), as_date(end)
    existing = existing if existing is not None else empty_frame(spark, CALENDAR_SCHEMA)
    days = _day_rows(spark, start, end)
    present = existing.where(F.col("level") == "DAY").select("date")
    new_days = days.join(F.broadcast(present), "date", "left_anti")
    nulls = {c: F.lit(None).cast(t) for c, t in [("date", "date"), ("day", "int"), ("day_name", "string"),
                                                  ("quarter", "int"), ("quarter_name", "string"),
                                                  ("semester", "int"), ("semester_name", "string"),
                                                  ("month", "int"), ("month_name", "string")]}
    cols = [f.name for f in CALENDAR_SCHEMA.fields if f.name != "calendar_key"]

    def shaped(df: DataFrame, level: str, keep: set[str]) -> DataFrame:
        return df.select(*[(F.lit(level) if c == "level" else F.col(c) if c in keep else nulls[c]).alias(c)
                           for c in cols], F.col("date").alias("_at"), F.lit(_LEVEL_RANK[level]).alias("_rank"))

    day_rows = shaped(new_days, "DAY", set(cols))
    month_rows = shaped(new_days.where(F.col("date") == F.last_day("date")), "MONTH", {"month", "month_name", "year"})
    year_rows = shaped(new_days.where((F.month("date") == 12) & (F.dayofmonth("date") == 31)), "YEAR", {"year"})
    added = day_rows.unionByName(month_rows).unionByName(year_rows)
    start = start_key if start_key is not None else max_key(existing, "calendar_key")
    keyed = surrogate_keys(added, "calendar_key", ["_at", "_rank"], start)
    return existing.select(*CALENDAR_SCHEMA.fieldNames()).unionByName(keyed.select(*CALENDAR_SCHEMA.fieldNames()))


def calendar_gaps(calendar: DataFrame, dated: DataFrame, ts_col: str) -> DataFrame:
    """Dates of ``dated[ts_col]`` that have no DAY row in ``calendar``, with their row counts.

    Rows are counted per date first (partial aggregation), then checked against the broadcast
    calendar; facts on these dates would be quarantined for their calendar key.
    """
    per_day = (dated.where(F.col(ts_col).isNotNull()).groupBy(F.to_date(F.col(ts_col)).alias("date"))
               .agg(F.count("*").alias("rows")))
    days = calendar.where(F.col("level") == "DAY").select("date")
    return per_day.join(F.broadcast(days), "date", "left_anti")


def dim_age_band(spark: SparkSession) -> DataFrame:
    """The three static age bands: young 15-24, adult 25-64, senior 65-135 (inclusive)."""
    return age_band_frame(spark)


def dim_payment(spark: SparkSession) -> DataFrame:
    """The three payment members: 1 CASH, 2 CARD, 3 NOT_PAID (no payment or unknown method)."""
    return payment_frame(spark)
