"""SimHash near-duplicates: fingerprints of word shingles, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.groups import comparison_cells
from hearthmart.llm.links import components, local_roots
from hearthmart.llm.storage import stored

#: Distinct fingerprints compared with each other at once; larger groups are split into such parts.
CELL = 4096
#: Small groups are pooled up to this many fingerprints; comparing across groups finds only true links.
POOL = 512


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of the text's shingles of ``words`` words, repeats included.

    Words are runs of non-blank characters, with A-Z in lower case. A shorter text is one shingle of
    all its words; a text without words (or null) has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = list(accumulate((len(t) + 1 for t in tokens), initial=-1))
    spans = zip(ends, ends[words:]) if len(tokens) > words else [(-1, len(line))]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s + 1:e], 42) for s, e in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint as a signed 64-bit column.

    It is declared never null, or joins on it would compute it a second time to filter out nulls.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return F.coalesce(fingerprints(text), F.lit(0))


def linked_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the fingerprints within ``radius`` bits of each other, each pair in both orders.

    The bits are stored as 64 planes, eight fingerprints to a byte. Each plane's differences are
    added to carry-save counters for all pairs at once, and a row of comparisons is abandoned once
    every counter in it has passed the radius.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits, axis=0, bitorder="little").T.copy()
    masks = (bits * np.uint8(255)).T.copy()
    digits = radius.bit_length()
    # Counters start so that they overflow exactly when radius + 1 differences have been added.
    start = (1 << digits) - 1 - radius
    rows = np.arange(n)
    count = [np.full((n, planes.shape[1]), 255 if start >> d & 1 else 0, np.uint8) for d in range(digits)]
    past = np.zeros((n, planes.shape[1]), np.uint8)
    past[:, -1] = 0xFF & ~((1 << ((n - 1) % 8 + 1)) - 1)
    for plane in range(64):
        carry = planes[plane][None, :] ^ masks[plane][rows][:, None]
        for d in range(digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        past |= carry
        if plane % 8 == 7:
            # Every fingerprint matches itself, so a row with one remaining match has no partner.
            left = np.bitwise_count(~past).sum(1) > 1
            if not left.all():
                rows, past, count = rows[left], past[left], [c[left] for c in count]
            if not len(rows):
                break
    found = np.unpackbits(~past, axis=1, bitorder="little")[:, :n]
    a, b = np.nonzero(found)
    a = rows[a]
    return a[a != b], b[a != b]


def _links_in_cells(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool: list[np.ndarray] = []
        for batch in batches:
            lists = batch.column("prints")
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for s, e in zip(ends, ends[1:]):
                pool.append(values[s:e])
                if sum(map(len, pool)) >= POOL:
                    yield compare(pool)
                    pool = []
        if pool:
            yield compare(pool)

    def compare(pool: list[np.ndarray]) -> pa.RecordBatch:
        prints = np.unique(np.concatenate(pool))
        root = local_roots(len(prints), *linked_pairs(prints.view(np.uint64), radius))
        linked = root != np.arange(len(prints))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints within the radius agree in at
    least two blocks, so comparing those that agree in some pair of blocks misses none. Each cell
    returns the links of a spanning forest, never all pairs.
    """
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]

    def block(i: int) -> Column:
        width = edges[i + 1] - edges[i]
        return F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit((1 << width) - 1))

    keys = F.array(*[F.xxhash64(F.lit(i * n + j), block(i), block(j)) for i, j in combinations(range(n), 2)])
    rows = prints.select("fingerprint", F.explode(keys).alias("key"))
    cells = (comparison_cells(rows, "key", F.col("fingerprint"), CELL)
             .groupBy("key", "cell_a", "cell_b").agg(F.collect_list("fingerprint").alias("prints"))
             .where(F.size("prints") > 1).select("prints"))
    return cells.mapInArrow(_links_in_cells(radius), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``group`` and ``component_id``.

    Documents belong together when a chain of fingerprints, each within ``radius`` bits of the next,
    leads from one to the other. ``component_id`` is the smallest ``doc_id`` among them (null if none
    has an id); ``group`` is a fingerprint that stands for the component and is never null. Null and
    blank texts have fingerprint 0. Repeated rows are kept and share their component. Copies share
    a fingerprint and are compared once, however many there are.
    """
    return _grouped(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("fingerprint")), radius)


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` with the ``group`` and ``component_id`` of each row's fingerprint; other columns stay."""
    prints = stored(prints, "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = components(fingerprint_links(distinct, radius)).withColumnRenamed("id", "fingerprint")
    grouped = (distinct.join(roots, "fingerprint", "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("group")))
    first = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(first, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest id.

    A component without any id keeps one of its documents. Rows that repeat an id count as copies
    only if their texts are near-duplicates. Each text is fingerprinted once; a hash of it then leads
    back to the row. The join and the removal of repeated rows share their keys, so texts cross the
    network once.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({"_id": F.coalesce(F.col("doc_id"), F.lit(0)), "_no_id": F.col("doc_id").isNull()})

    body = F.xxhash64("text")
    prints = docs.select("doc_id", body.alias("body"), fingerprint_column(F.col("text"), words).alias("fingerprint"))
    first = _grouped(prints, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keep = first.groupBy("group").agg(F.min("body").alias("_body"), F.first("doc_id").alias("doc_id"))
    keys = ["_id", "_no_id", "_body"]
    return (keyed(docs.withColumn("_body", body)).join(keyed(keep).select(keys), keys, "left_semi")
            .dropDuplicates(keys).drop(*keys))
