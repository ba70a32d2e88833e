"""Compressing vectors to codes: each part of a vector becomes the index of its codebook's nearest entry.

Codebooks are fitted by Lloyd's rounds. Parts remember the exact distance to their entry, so a part
whose entry hasn't moved since compares only the entries that have; the others compare all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.storage import stored

#: Rows compared at a time.
ROWS = 2048
STATE = "point array<long>, code array<int>, distance array<long>"


def _table_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def nearest_entries(points: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray,
                    distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of ``book``; ties go to the lower index.

    ``code`` and ``distance`` are those from before the entries marked in ``moved`` changed.
    """
    code, distance = code.copy(), distance.copy()
    stale = moved[code]
    for rows, entries in ((np.flatnonzero(stale), np.arange(len(book))),
                          (np.flatnonzero(~stale), np.flatnonzero(moved))):
        if not len(rows) or not len(entries):
            continue
        away = ((points[rows, None, :] - book[None, entries, :]) ** 2).sum(axis=2)
        best = away.argmin(axis=1)
        nearest, least = entries[best], away[np.arange(len(rows)), best]
        closer = (stale[rows] | (least < distance[rows]) | ((least == distance[rows]) & (nearest < code[rows])))
        code[rows[closer]], distance[rows[closer]] = nearest[closer], least[closer]
    return code, distance


def assign(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with each part's nearest entry in ``books`` (part, entry, component)."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                points = _table_of(rows.column("point"), parts * width)
                code, distance = (_table_of(rows.column(c), parts).copy() for c in ("code", "distance"))
                for k in range(parts):
                    code[:, k], distance[:, k] = nearest_entries(points[:, k * width:(k + 1) * width], books[k], moved[k],
                                                                 code[:, k], distance[:, k])
                ends = pa.array(np.arange(0, code.size + 1, parts, dtype=np.int32))
                new = {"code": pa.ListArray.from_arrays(ends, pa.array(code.ravel())),
                       "distance": pa.ListArray.from_arrays(ends, pa.array(distance.ravel()))}
                yield pa.RecordBatch.from_arrays([new.get(n, rows.column(n)) for n in rows.schema.names], rows.schema.names)

    return vectors.mapInArrow(run, vectors.schema)


def centres(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of its parts' mean; entries without parts stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            points = _table_of(batch.column("point"), parts * width).reshape(-1, width)
            entry = (_table_of(batch.column("code"), parts) + np.arange(parts) * entries).ravel()
            # Doubles hold a batch's sums exactly: components are below 2^28.
            for i, values in enumerate([*points.T, None]):
                sums[:, i] += np.bincount(entry, values, len(sums)).astype(np.int64)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["entry", "sums"])

    total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(width + 1)]
    sums = (vectors.select("point", "code").mapInArrow(run, "entry long, sums array<long>")
            .groupBy("entry").agg(F.array(*total).alias("sums")))
    new = books.copy()
    for entry, (*values, n) in sums.collect():
        new[entry // entries, entry % entries] = [int(v) // int(n) for v in values]
    return new


def encode_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` (an entry for each part) and ``error`` (summed squared distance), and the codebooks.

    Components of ``embedding`` become whole numbers, ``floor(scale * x)``. Codebooks start as the
    parts of the vectors with the smallest ``vec_id`` (nulls last, ties by components), so there are fewer
    entries if there are fewer vectors. Only codebooks and their sums reach the driver.

    Vectors that are null or hold null or non-finite components are left out; zero vectors are kept.
    Repeated rows each count. An empty table gives no rows and no codebooks. All vectors must have
    the same length, a multiple of ``parts``, and scaled components below 2^28, so that sums are exact;
    anything else is an error. Columns named ``code`` or ``error`` are replaced.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(F.coalesce(finite, F.lit(False)))
    first = [r[0] for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), whole).limit(entries).select(whole).collect()]
    if not first or not first[0]:
        none = kept.withColumns({"code": F.array().cast("array<int>"), "error": F.lit(0).cast("long")})
        return none, np.zeros((parts, 0, 0), np.int64)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    fits = (F.size("embedding") == size) & F.forall(whole, lambda x: F.abs(x) < (1 << 28))
    point = F.when(fits, whole).otherwise(F.raise_error(F.lit("vectors differ in length or have too large components")))
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()

    own = F.struct(*(c for c in rows.columns if c != "embedding"))
    zeros = F.array_repeat(F.lit(0), parts)
    state = kept.select(own.alias("row"), "embedding", point.alias("point"), zeros.alias("code"),
                        zeros.cast("array<long>").alias("distance"))
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        if not moved.any():
            break
        state = stored(assign(state, books, moved), "vector-codes")
        before, books = books, centres(state, books)
        moved = (books != before).any(axis=2)
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda total, d: total + d)
    coded = stored(assign(state, books, moved), "vector-codes")
    old = [F.col(f"row.{c}").alias(c) for c in rows.columns if c not in ("embedding", "code", "error")]
    return coded.select(*old, "embedding", "code", error.alias("error")), books
