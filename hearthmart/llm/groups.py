"""Groups of bounded size for work that compares the members of a group with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparison_cells(rows: DataFrame, key: str, item: Column, limit: int) -> DataFrame:
    """Add ``part``, ``cell_a`` and ``cell_b`` so that rows of one ``key`` can be compared in bounded cells.

    A key with up to ``limit`` rows forms one cell. A larger one is dealt by the hash of ``item`` into
    parts of about ``limit`` rows, and each two parts meet in a cell of their own, so no task ever
    holds a whole hot key. Two rows of different parts share exactly one cell; two rows of one part
    share the cell where ``cell_a = cell_b`` (and others, which callers counting pairs must skip).
    """
    large = (rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > limit)
             .select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    dealt = (rows.join(large, key, "left")
             .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")))
    meets = F.transform(F.sequence(F.lit(0), F.col("_parts") - 1),
                        lambda k: F.struct(F.least(k, F.col("part")).alias("a"),
                                           F.greatest(k, F.col("part")).alias("b")))
    return (dealt.withColumn("_cell", F.explode(meets))
            .withColumns({"cell_a": F.col("_cell.a"), "cell_b": F.col("_cell.b")})
            .drop("_cell", "_parts"))
