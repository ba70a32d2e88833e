"""Sharding a corpus into parts of equal size by histogram sort, with DataFrame functions only."""

from __future__ import annotations

import json
from heapq import heappop, heappush
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.llm.storage import stored

#: Bits of the 63-bit sort key. The upper 31 come from the text, so equal texts are neighbours.
KEY_BITS = 63
#: No key is larger.
LAST = (1 << KEY_BITS) - 1
#: Rows numbered by one task.
CELL = 20_000


def row_key(docs: DataFrame) -> Column:
    """Neighbouring values for equal texts, and in them an order by the rest of the row."""
    rest = F.xxhash64(*[docs[c] for c in docs.columns if c != "text"])
    return F.shiftrightunsigned(F.xxhash64(docs["text"]), 33) * F.lit(1 << 32) + F.shiftrightunsigned(rest, 32)


def splitters(keys: DataFrame, targets: list[float], slack: float) -> list[int]:
    """For each target, the key below which the rows of ``keys`` (``key``, ``size``) add up to about that many bytes.

    Every round counts the exact bytes in the cells between candidate boundaries, over all
    partitions, and probes again only inside the cells in which a boundary must lie, until each
    boundary is within ``slack`` bytes of its target or no key is left between two probes.
    """
    found: dict[int, int] = {}
    open_cells: dict[int, tuple[float, list[int]]] = {0: (0, list(range(len(targets))))}
    bits = 0
    while open_cells and bits < KEY_BITS:
        step = min(12 if not bits else 9, KEY_BITS - bits)
        cell = F.shiftright("key", KEY_BITS - bits).alias("cell")
        probe = F.shiftright("key", KEY_BITS - bits - step).alias("probe")
        inside = keys.where(cell.isin(list(open_cells))) if bits else keys
        counted = inside.groupBy(probe).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        bits += step
        narrowed: dict[int, tuple[float, list[int]]] = {}
        by_cell: dict[int, list] = {}
        for r in sorted(counted, key=lambda r: r["probe"]):
            by_cell.setdefault(r["probe"] >> step, []).append(r)
        for parent, (below, wanted) in open_cells.items():
            for r in by_cell.get(parent, []):
                here = [i for i in wanted if below <= targets[i] < below + r["size"]]
                for i in here:
                    before, after = targets[i] - below, below + r["size"] - targets[i]
                    if min(before, after) <= slack or r["n"] == 1 or bits == KEY_BITS:
                        found[i] = min(LAST, (r["probe"] + (after < before)) << (KEY_BITS - bits))
                    else:
                        narrowed.setdefault(r["probe"], (below, []))[1].append(i)
                below += r["size"]
        open_cells = narrowed
    # Targets at or past the last byte have no row after them: no key reaches their boundary.
    return [found.get(i, LAST) for i in range(len(targets))]


def lay_out(units: list[tuple[int, int]], shards: int, each: float) -> tuple[dict[int, int], list[int]]:
    """A shard for each of a few large ``units`` (key, size), and the bytes that every shard then holds.

    The largest come first, each into the emptiest shard. Rows of a text too large for one shard fill
    up the shard that has the last of them before they go on to another.
    """
    held, places, last = [0] * shards, {}, {}
    emptiest = [(0, i) for i in range(shards)]
    for key, size in sorted(units, key=lambda unit: (-unit[1], unit[0])):
        at = last.get(key >> 32)
        if at is None or held[at] + size > each:
            while held[emptiest[0][1]] != emptiest[0][0]:
                heappop(emptiest)
            at = emptiest[0][1]
        held[at] += size
        heappush(emptiest, (held[at], at))
        places[key] = last[key >> 32] = at
    return places, held


def room(held: list[int], rest: float) -> list[float]:
    """What every shard takes of ``rest`` more bytes, so that those that take any end equally full."""
    level, below = 0.0, 0
    for n, size in enumerate(sorted(held)):
        if n and level <= size:
            break
        below += size
        level = (rest + below) / (n + 1)
    return [max(0.0, level - size) for size in held]


def shard_documents(docs: DataFrame, shards: int = 40, tolerance: float = 0.001, row_bytes: int = 16) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0).

    A row's size is its text's UTF-8 bytes (null: none) plus ``row_bytes``. Equal texts lie in one
    shard, unless together they are larger than the mean shard; then they are cut between rows.
    Shards hold nearly equal bytes: those of up to a hundredth of a shard are cut by key, within
    ``tolerance`` and half a text at each end, so that they make up for the larger ones. Rows equal in
    every column share a shard. Columns of ``docs`` named like the new ones are replaced; names that
    start with ``_shard`` are reserved. An empty table gives no rows. The documents are exchanged once.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_bytes
    keys = stored(docs.select(row_key(docs).alias("_shard_row"), size.alias("size")), "shard-keys")
    n, total = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    each, cells = total / shards, max(1, round(n / shards / CELL))
    text = F.shiftright("_shard_row", 32)
    # Fewer texts than shards are larger than the mean shard.
    parted = [r[0] for r in keys.groupBy(text).agg(F.sum("size").alias("size")).where(F.col("size") > each).collect()]
    unit = F.when(text.isin(parted), F.col("_shard_row")).otherwise(text * F.lit(1 << 32))
    units = stored(keys.groupBy(unit.alias("key")).agg(F.sum("size").alias("size")), "shard-units")
    # There are at most a hundred large units for every shard.
    large = F.col("size") > each / 100
    places, held = lay_out([tuple(r) for r in units.where(large).collect()], shards, each)
    bounds = splitters(units.where(~large), list(accumulate(room(held, total - sum(held))))[:-1], tolerance * each)
    by_range = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b <= F.col("_shard_unit")))
    listed = F.from_json(F.lit(json.dumps([{"_shard_unit": k, "_shard_place": i} for k, i in places.items()])),
                         "array<struct<_shard_unit:bigint,_shard_place:int>>")
    laid_out = F.broadcast(docs.sparkSession.range(1).select(F.inline(listed)))

    def placed(df: DataFrame) -> DataFrame:
        cell = F.pmod(F.xxhash64("_shard_row"), F.lit(cells)).cast("int")
        return (df.withColumns({"_shard_unit": unit, "_shard_cell": cell}).join(laid_out, "_shard_unit", "left")
                .withColumn("shard", F.coalesce("_shard_place", by_range)).drop("_shard_unit", "_shard_place"))

    counts = placed(keys).groupBy("shard", "_shard_cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_shard_cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "_shard_cell", F.coalesce(before, F.lit(0)).alias("_shard_before"))
    rows = placed(docs.withColumns({"_shard_row": row_key(docs), "size": size})).join(offsets, ["shard", "_shard_cell"])
    order = Window.partitionBy("shard", "_shard_cell").orderBy("_shard_row")
    return (rows.withColumn("slot", F.col("_shard_before") + F.row_number().over(order) - 1)
            .drop("_shard_row", "_shard_cell", "_shard_before"))
