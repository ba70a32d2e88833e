"""Approximate nearest neighbours: NN-descent graphs built by Spark joins, and greedy graph search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.llm.nn_graph import join_members, search
from hearthmart.llm.storage import stored
from hearthmart.llm.vectors import comparable, matrix

#: Vectors in one graph. A graph is searched within one task.
SHARD = 12_000
#: Neighbours kept per vector, and how many are tried again from each neighbourhood.
DEGREE, TRIED = 16, 3
#: Rounds of joining neighbours of neighbours.
ROUNDS = 6
#: Queries that search a graph together.
BLOCK = 4096

LISTS = "shard long, id long, near array<long>, scores array<float>"


def _positions(ids: np.ndarray, lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ids as rows of positions in the sorted ``ids``, -1 where a list is shorter than ``width``."""
    lists = lists.combine_chunks()
    sizes = np.minimum(np.diff(lists.offsets.to_numpy()), width)
    at = np.arange(width)[None, :] < sizes[:, None]
    out = np.full(at.shape, -1)
    where = (lists.offsets.to_numpy()[:-1, None] + np.arange(width)[None, :])[at]
    out[at] = np.searchsorted(ids, lists.values.to_numpy(zero_copy_only=False)[where])
    return out


def _join(members: pa.Table, vectors: pa.Table) -> pa.Table:
    """One shard's round: compare the members of each neighbourhood and keep everyone's nearest."""
    vectors = vectors.sort_by("id")
    ids, x = vectors["id"].to_numpy(), matrix(vectors["vector"])
    # With one more component all vectors are equally long, and nearness obeys the triangle inequality.
    lengths = (x * x).sum(1)
    x = np.concatenate([x, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]], 1).astype(np.float32)
    n, width = len(ids), 2 * DEGREE + 1
    table, best = _positions(ids, members["members"], width), np.zeros((0, 3))
    for at in range(0, len(table), 2048):
        part = table[at:at + 2048]
        top, scores = join_members(part, x[part], min(TRIED, width - 1))
        a = np.broadcast_to(part[:, :, None], top.shape)
        b = np.take_along_axis(np.broadcast_to(part[:, None, :], (*part.shape, width)), top, 2)
        found = (a >= 0) & np.isfinite(scores)
        best = np.concatenate([best, np.stack([a[found], b[found], scores[found]], 1)])
    old = members.filter(pc.is_valid(members["near"]))
    if old.num_rows:
        near = _positions(ids, old["near"], DEGREE)
        a = np.broadcast_to(np.searchsorted(ids, old["id"].to_numpy())[:, None], near.shape)[near >= 0]
        scores = old["scores"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        best = np.concatenate([best, np.stack([a, near[near >= 0], scores], 1)])
    _, first = np.unique(best[:, 0] * n + best[:, 1], return_index=True)
    best = best[first]
    best = best[np.lexsort((-best[:, 2], best[:, 0]))]
    start = np.searchsorted(best[:, 0], np.arange(n + 1))
    best = best[np.arange(len(best)) - start[best[:, 0].astype(int)] < DEGREE]
    ends = pa.array(np.searchsorted(best[:, 0], np.arange(n + 1)).astype(np.int32))
    return pa.table({"shard": pa.array(np.full(n, vectors["shard"][0].as_py())), "id": pa.array(ids),
                     "near": pa.ListArray.from_arrays(ends, pa.array(ids[best[:, 1].astype(int)])),
                     "scores": pa.ListArray.from_arrays(ends, pa.array(best[:, 2].astype(np.float32)))})


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """``shard``, ``id``, ``near`` and ``reverse``: each vector's neighbours, and whose neighbour it is.

    ``vectors`` is a stored table of ``shard``, ``id`` and ``vector``. Neighbourhoods start as random groups.
    In each round a vector's neighbourhood is joined from its neighbours and from those that have it
    as a neighbour, and the members of a neighbourhood, neighbours of neighbours of each other,
    become candidates for each other's lists.
    """
    count = F.count("*").over(Window.partitionBy("shard"))
    groups = vectors.select("shard", "id", F.greatest(F.floor(count / (2 * DEGREE)), F.lit(1)).alias("n"))
    turns = F.explode(F.sequence(F.lit(1), F.lit(4))).alias("turn")
    members = (groups.select("shard", "id", "n", turns)
               .groupBy("shard", "turn", F.pmod(F.xxhash64("id", "turn"), F.col("n")).alias("g"))
               .agg(F.collect_list("id").alias("members"))
               .select("shard", F.lit(None).cast("long").alias("id"), "members",
                       F.lit(None).cast("array<long>").alias("near"), F.lit(None).cast("array<float>").alias("scores")))
    for turn in range(ROUNDS + 1):
        # toDF gives the columns an identity of their own, which a cogroup of related tables needs.
        members = members.toDF(*members.columns)
        graph = stored(members.groupBy("shard").cogroup(vectors.groupBy("shard")).applyInArrow(_join, LISTS), "graph")
        links = graph.select("shard", F.col("id").alias("other"), F.explode("near").alias("id"))
        # A vector that many others have as a neighbour takes a different few of them each round.
        few = Window.partitionBy("shard", "id").orderBy(F.xxhash64("other", F.lit(turn)))
        reverse = (links.withColumn("_k", F.row_number().over(few)).where(F.col("_k") <= DEGREE)
                   .groupBy("shard", "id").agg(F.collect_list("other").alias("reverse")))
        joined = graph.join(reverse, ["shard", "id"], "left").withColumn(
            "reverse", F.coalesce("reverse", F.array().cast("array<long>")))
        members = joined.select("shard", "id", F.concat(F.array("id"), "near", "reverse").alias("members"),
                                "near", "scores")
    return joined.select("shard", "id", "near", "reverse")


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20, beam: int = 256) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the largest inner product for each of ``queries``, as greedy search finds them.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product of the original vectors in double precision; equal scores go by the smaller ``vec_id``.
    A query doesn't find its own ``vec_id``. Rows without id, and vectors that are null, zero or hold
    null or non-finite components, take no part; vectors are only compared with equally long ones.
    Of rows that repeat a ``vec_id``, one takes part. Empty tables give no rows.

    Vectors are dealt by hash into graphs of about ``SHARD``, and every query searches each graph.
    A wider ``beam`` finds more of the true neighbours and takes longer.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & comparable(F.col("embedding")))
                .select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
                .groupBy("id").agg(F.min("vector").alias("vector")))

    rows = usable(embeddings)
    shards = max(1, round(embeddings.count() / SHARD))
    dims = F.size("vector").cast("long") * (1 << 32)
    vectors = stored(rows.withColumn("shard", dims + F.pmod(F.xxhash64("id"), F.lit(shards))), "vectors")
    asked = stored(usable(queries), "queries")
    blocks = max(1, round(asked.count() / BLOCK))
    nodes = (vectors.join(neighbour_graph(vectors), ["shard", "id"])
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    places = vectors.select("shard").distinct().withColumn("dims", F.floor(F.col("shard") / (1 << 32)))
    sent = (asked.withColumns({"dims": F.size("vector").cast("long"),
                               "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")})
            .join(places, "dims").select("shard", "block", "id", "vector").toDF("shard", "block", "id", "vector"))

    def find(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if queries.num_rows and nodes.num_rows:
            nodes = nodes.sort_by("id")
            ids, x = nodes["id"].to_numpy(), matrix(nodes["vector"])
            graph = np.concatenate([_positions(ids, nodes[c], DEGREE) for c in ("near", "reverse")], 1)
            asking, q = queries["id"].to_numpy(), matrix(queries["vector"])
            starts, small = np.unique(np.linspace(0, len(ids) - 1, 64).astype(int)), x.astype(np.float32)
            for at in range(0, len(q), 256):
                part = q[at:at + 256]
                found = search(part.astype(np.float32), small, graph, starts, beam)
                scores = np.einsum("qd,qbd->qb", part, x[found])
                scores[(found < 0) | (ids[found] == asking[at:at + 256, None])] = -np.inf
                order = np.lexsort((ids[found], -scores), axis=1)[:, :k]
                scores = np.take_along_axis(scores, order, 1)
                r, c = np.nonzero(np.isfinite(scores))
                out = [np.concatenate(p) for p in zip(out, (asking[at + r], ids[found[r, order[r, c]]], scores[r, c]))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, out))))

    hits = (sent.groupBy("shard", "block").cogroup(nodes.groupBy("shard", "block"))
            .applyInArrow(find, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
