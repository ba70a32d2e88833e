"""Near-duplicate embeddings, found by counting collisions of one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.groups import comparison_cells
from hearthmart.llm.links import components
from hearthmart.llm.storage import stored
from hearthmart.llm.vectors import comparable, matrix

#: Projections whose window collisions are counted for each pair.
PROJECTIONS = 16
#: Largest share of true links that each of the two steps may miss, for links just at the threshold.
MISS = 1e-6
#: Unrelated vectors expected in a group, and vectors compared at once in the densest ones.
GROUP, CELL = 256, 2048


def collision_count(window: float) -> int:
    """Collisions that a pair at the threshold reaches but for ``MISS``, in windows of so many of its standard deviations."""
    p, missed = erf(window / sqrt(2)), 0.0
    for hits in range(PROJECTIONS + 1):
        missed += comb(PROJECTIONS, hits) * p ** hits * (1 - p) ** (PROJECTIONS - hits)
        if missed > MISS:
            return hits
    return PROJECTIONS


def cell_chance(distance: float, width: float) -> float:
    """Chance that two vectors at ``distance`` fall into the same cell of ``width`` of a random projection."""
    r = width / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


class Cells:
    """Tables of cells: in each, vectors are grouped by the cells of several projections together."""

    def __init__(self, rows: int, distance: float, seed: int = 11) -> None:
        self.width, self.seed = 8 * distance, seed
        near, far = cell_chance(distance, self.width), cell_chance(sqrt(2), self.width)
        self.depth = max(1, round(log(max(rows / GROUP, 1)) / -log(far)))
        self.tables = max(1, round(log(MISS) / log(1 - near ** self.depth)))

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """A key for each vector and table."""
        rng = np.random.default_rng([self.seed, unit.shape[1]])
        directions = rng.normal(size=(unit.shape[1], self.tables * self.depth))
        cells = np.floor((unit @ directions) / self.width + rng.uniform(size=directions.shape[1]))
        mix = rng.integers(1, 1 << 62, directions.shape[1]) * 2 + 1
        return (cells.astype(np.int64) * mix).reshape(len(unit), self.tables, self.depth).sum(2)


def _unit(column: pa.Array) -> np.ndarray:
    x = matrix(column)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def vector_links(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Near-duplicates among ``embeddings`` (``vec_id``, ``embedding``, ``label``) with equal labels.

    Two vectors are linked if their cosine, in double precision, is at least ``threshold``. Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest ``vec_id`` reachable over
    links) and ``kept`` (whether that is the row itself). Rows with null labels, and vectors that are
    null, zero or hold null or non-finite components, have no links; a row without ``vec_id`` has no
    links either, a null component, and is not kept. Equal vectors are compared once, as one.

    Pairs meet if they share the cells of a few projections in any of several tables. In a group,
    each vector has a window around it on every sorted projection; pairs that fall into each other's
    windows often enough are verified. Numbers of tables and collisions follow from the recall wanted.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & comparable(F.col("embedding"))
    classes = stored(embeddings.where(usable).groupBy("label", "embedding")
                     .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("n")), "vector-classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    distance = sqrt(2 - 2 * threshold)
    cells, window = Cells(largest, distance), 3.0
    needed = collision_count(window)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch["embedding"].offsets.to_numpy())
            for d in np.unique(size):
                part = batch.filter(pa.array(size == d))
                keys = cells.keys(_unit(part["embedding"]))
                ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * cells.tables)
                lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "keys"])

    tables = (classes.mapInArrow(keyed, "label int, embedding array<float>, id long, n long, keys array<long>")
              .select("id", "n", "embedding", "label", F.posexplode("keys").alias("table", "cell"))
              .withColumn("key", F.xxhash64("label", F.size("embedding"), "table", "cell")).drop("cell", "label"))
    row = F.struct("id", "n", "part", "embedding")
    groups = (comparison_cells(tables, "key", F.col("id"), CELL).groupBy("key", "table", "cell_a", "cell_b")
              .agg(F.collect_list(row).alias("rows")).where(F.size("rows") > 1).drop("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch["rows"][i].values
                own = [batch[c][i].as_py() for c in ("table", "cell_a", "cell_b")]
                found = linked(_unit(rows.field("embedding")), *(rows.field(c).to_numpy() for c in ("id", "n", "part")), *own)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "links", "root"])

    def linked(x: np.ndarray, ids: np.ndarray, n: np.ndarray, part: np.ndarray,
               table: int, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with links, the rows they link to that no other group counts, and an id each is connected with."""
        spots = x @ np.random.default_rng([5, x.shape[1]]).normal(size=(x.shape[1], PROJECTIONS))
        order = np.argsort(spots, 0)
        rank = np.argsort(order, 0).astype(np.int32)
        lines = [spots[order[:, j], j] for j in range(PROJECTIONS)]
        keys, root = None, np.arange(len(x))
        links, touched = np.zeros(len(x), np.int64), np.zeros(len(x), bool)
        for at in range(0, len(x), 512):
            mine = np.arange(at, min(at + 512, len(x)))
            hits = np.zeros((len(mine), len(x)), np.uint8)
            for j, line in enumerate(lines):
                low = np.searchsorted(line, spots[mine, j] - window * distance)[:, None]
                high = np.searchsorted(line, spots[mine, j] + window * distance, "right")[:, None]
                hits += (rank[:, j] >= low) & (rank[:, j] < high)
            near = hits >= needed
            near[np.arange(len(mine)), mine] = False
            q, c = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(q):
                continue
            near = near[np.ix_(q, c)] & (x[mine[q]] @ x[c].T >= threshold)
            for i, row in zip(mine[q], near):
                if row.any():
                    joined = np.unique(np.append(root[c[row]], root[i]))
                    touched[i] = True
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
            if near.any():
                # A pair is counted in the first table in which it shares a cell, and there in one group.
                keys = cells.keys(x) if keys is None else keys
                same = part[mine[q]][:, None] == part[c][None, :]
                near &= same if a == b else ~same
                if a == b:
                    near &= (part[c] == a)[None, :]
                for t in range(table):
                    near &= keys[mine[q], t][:, None] != keys[c, t][None, :]
                links[mine[q]] += near @ n[c]
        return ids[touched], links[touched], ids[root[touched]]

    found = stored(groups.mapInArrow(compare, "id long, links long, root long"), "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(roots, "id", "left")
               .select("label", "embedding", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    alone = embeddings.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                             F.col("vec_id").cast("long").alias("component_id"))
    rows = (embeddings.where(usable).join(counted, ["label", "embedding"])
            .select("vec_id", "n_links", "component_id").unionByName(alone))
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
