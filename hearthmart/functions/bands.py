"""The age bands used to classify clients and providers.

Bounds are inclusive. Ages below 15 or above 135 belong to no band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearthmart.functions.frames import literal_frame

# Band code, label, first age, last age.
AGE_BANDS: tuple[tuple[int, str, int, int], ...] = (
    (1, "young", 15, 24),
    (2, "adult", 25, 64),
    (3, "senior", 65, 135),
)

AGE_BAND_SCHEMA = T.StructType([
    T.StructField("band_code", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("description", T.StringType(), False),
    T.StructField("age_from", T.IntegerType(), False),
    T.StructField("age_to", T.IntegerType(), False),
])


def age_band_rows() -> list[tuple[int, str, str, int, int]]:
    return [(code, label, f"{label}, ages {lo} to {hi}", lo, hi) for code, label, lo, hi in AGE_BANDS]


def age_band_frame(spark: SparkSession) -> DataFrame:
    """The band table as a DataFrame; it has exactly ``len(AGE_BANDS)`` rows, so it is safe to broadcast."""
    return literal_frame(spark, age_band_rows(), AGE_BAND_SCHEMA)


# Payment members: key and method. NOT_PAID stands for no payment or an unknown method.
PAYMENT_MEMBERS: tuple[tuple[int, str], ...] = ((1, "CASH"), (2, "CARD"), (3, "NOT_PAID"))
NOT_PAID = "NOT_PAID"

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_key", T.LongType(), False),
    T.StructField("method", T.StringType(), False),
])


def payment_frame(spark: SparkSession) -> DataFrame:
    """The payment-method members; three rows, safe to broadcast."""
    return literal_frame(spark, list(PAYMENT_MEMBERS), PAYMENT_SCHEMA)
