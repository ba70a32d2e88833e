"""Text helpers for audits: Unicode-normalised spellings and digit strings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normalize_spelling(values: pd.Series) -> pd.Series:
    """NFC-compose, strip surrounding white space and lower-case; accents themselves are kept.

    Spark has no Unicode normalisation function, so this runs as an Arrow-batched pandas UDF.
    Callers apply it to distinct values only, after a pre-aggregation.
    """
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def digits_only(col: Column) -> Column:
    """The characters 0-9 of a string, in order."""
    return F.regexp_replace(col, r"[^0-9]", "")
