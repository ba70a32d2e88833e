"""Finding the version of something that was valid when an event happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, changes: DataFrame, key: str, at: str, since: str, values: Sequence[str],
               period: str = "month") -> DataFrame:
    """``events`` with ``since`` and ``values`` of the latest of ``changes`` with the same ``key`` up to time ``at``.

    Events before the first change, or without a key or time, get nulls. Of changes at one time the
    one with the greatest ``values`` counts. Events and changes are merged into one stream per key and
    ``period`` of time and each event takes the last change seen in it, or else the last one of earlier
    periods. So no pairs are formed, and a key with a long history is spread over as many tasks as it
    has periods.
    """
    version = F.struct(F.col(since).alias("_since"), *(F.col(v).alias(f"_{v}") for v in values))
    usable = F.col(key).isNotNull() & F.col(since).isNotNull()
    stream = (events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(True).alias("_asks"), F.struct("*").alias("_event"))
              .unionByName(changes.where(usable).select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(False).alias("_asks"),
                                                        version.alias("_version")), allowMissingColumns=True)
              .withColumn("_period", F.trunc(F.to_date("_at"), period)))
    # Events that can't match are spread by their own hash instead of meeting in one group without a key.
    lone = F.when(F.col("_key").isNull() | F.col("_at").isNull(), F.xxhash64("_event"))
    stream = stream.withColumn("_lone", lone)

    ends = stream.where("_lone IS NULL").groupBy("_key", "_period").agg(F.max("_version").alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_period", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))

    seen = (Window.partitionBy("_key", "_period", "_lone").orderBy("_at", "_asks", "_version")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (stream.withColumn("_seen", F.last("_version", ignorenulls=True).over(seen)).where("_asks")
               .join(carried, ["_key", "_period"], "left").withColumn("_found", F.coalesce("_seen", "_carried")))
    return matched.select("_event.*", F.col("_found._since").alias(since), *(F.col(f"_found._{v}").alias(v) for v in values))
