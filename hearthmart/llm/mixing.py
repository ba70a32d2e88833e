"""Mixing the sources of a corpus to target weights, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hearthmart.llm.storage import stored

#: Cells into which each source's documents are dealt to compute running totals.
CELLS = 1024
#: Most output shards for which source counts are drawn; larger mixes get larger shards.
SHARDS = 10_000
#: A word with the white space after it, and before the first; together a text's pieces are the whole text.
PIECE = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def targets(sizes: dict, weights: dict, repeats: float) -> dict:
    """Words wanted of each source: shares of all words by weight, none above ``repeats`` times its size.

    What a capped source can't give is shared out again by weight among the others.
    """
    total, free, out = float(sum(sizes.values())), set(sizes), {}
    while free:
        share = (total - sum(out.values())) / sum(weights[s] for s in free)
        over = {s for s in free if share * weights[s] > repeats * sizes[s]}
        if not over:
            return out | {s: share * weights[s] for s in free}
        out |= {s: repeats * float(sizes[s]) for s in over}
        free -= over
    return out


def cycled_weights(sources: list) -> dict:
    """Weights 1, 2, 3, repeating, for sources in code-point order with null last."""
    return {s: i % 3 + 1 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def draw_counts(slots: list[int], per_shard: int, seed: int) -> np.ndarray:
    """Blocks of each source in each output shard, as an array of shards by sources.

    The counts are multinomial draws conditioned on the mix's totals, so that shards vary as random
    samples do while each source ends at its target exactly.
    """
    rng, left, rows = np.random.default_rng(seed), np.array(slots, np.int64), []
    while left.sum():
        rows.append(rng.multivariate_hypergeometric(left, min(per_shard, int(left.sum())), method="marginals"))
        left = left - rows[-1]
    return np.array(rows, np.int64).reshape(len(rows), len(slots))


def permute(index: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 for each ``seed``, at the given positions.

    A four-round Feistel network permutes the next even power of two; positions that leave the range
    are sent through it again until they return.
    """
    index, n, seed = index.astype(np.uint64), n.astype(np.uint64), seed.astype(np.uint64)
    half = np.ceil(np.log2(np.maximum(n, 2).astype(float) + 1) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            mixed = (right + seed[todo] * np.uint64(2654435761) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo]]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def permuted(index: pd.Series, n: pd.Series, seed: pd.Series) -> pd.Series:
    return pd.Series(permute(index.to_numpy(), n.to_numpy(), seed.to_numpy()))


def mix_slots(spark: SparkSession, blocks: list[int], slots: list[int], shard_blocks: int, seed: int) -> DataFrame:
    """``source_no``, ``block``, ``shard`` and ``slot`` of every place in the mix."""
    counts = draw_counts(slots, max(shard_blocks, -(-sum(slots) // SHARDS)), seed)
    first, base = np.cumsum(counts, 0) - counts, np.cumsum(counts, 1) - counts
    shard, source = np.nonzero(counts)
    drawn = pd.DataFrame({"shard": shard, "source_no": source, "n": counts[shard, source],
                          "first": first[shard, source], "base": base[shard, source],
                          "slots": counts.sum(1)[shard], "blocks": np.array(blocks, np.int64)[source]}).astype("int64")
    schema = ", ".join(f"{c} long" for c in drawn.columns)
    taken = (spark.createDataFrame(drawn, schema)
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).withColumn("k", F.col("first") + F.col("i")))
    passes = F.floor(F.col("k") / F.col("blocks"))
    return taken.select(
        "source_no", "shard",
        permuted(F.col("k") % F.col("blocks"), "blocks", (F.col("source_no") + 1) * 1000 + passes + seed).alias("block"),
        permuted(F.col("base") + F.col("i"), "slots", -F.col("shard") - 1 + (1 << 40)).alias("slot"))


def mix_documents(docs: DataFrame, weigh: Callable[[list], dict] = cycled_weights, block: int = 128,
                  repeats: float = 3.0, shard_blocks: int = 4096, seed: int = 42, with_text: bool = True) -> DataFrame:
    """Mix all ``docs`` (``doc_id``, ``text``, ``source``) to the weights that ``weigh`` gives their sources.

    Each source's words are laid end to end and cut into blocks of ``block`` words. Output shards
    draw how many blocks they take of each source, and their slots are filled through a pseudorandom
    permutation of the source's blocks, one pass after the other: no block is used again before all
    were used equally often, and none more than ``repeats`` times.

    Returns a row for each use of a document's part of a block: ``source``, ``source_size`` and
    ``target`` (words it has and words wanted of it), ``cell`` and ``row`` (together with ``source`` they
    number the document), ``key`` (a hash of its id and text), ``doc_id``, ``size`` (its words), ``block``,
    ``start`` and ``at`` (words before the part in the block and in the document), ``words``, ``shard``, ``slot``
    and, unless ``with_text`` is off, the part's ``text``, cut before its first word and before the next
    part's, with its white space as it was. Parts that the mix leaves out have one row without shard and
    slot, and so have documents without words (null and blank texts). A null source is a source like any
    other; repeated rows count as documents of their own. An empty table gives no rows. There must
    be few sources, since their totals go through the driver, but each may be as large as it likes.
    """
    spark, words = docs.sparkSession, F.lit(r"[^\x20\x09-\x0D]+")
    size = F.coalesce(F.regexp_count("text", words), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "text")
    sized = docs.select("doc_id", "text", "source", size.alias("size"), key.alias("key"),
                        F.pmod(key, F.lit(CELLS)).cast("int").alias("cell"))
    sums = stored(sized.groupBy("source", "cell").agg(F.sum("size").alias("n")), "mix-cells")

    sizes = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets(sizes, weigh(names), repeats) if any(sizes.values()) else dict.fromkeys(names, 0.0)
    blocks = [-(-sizes[s] // block) for s in names]
    slots = [round(wanted[s] * n / sizes[s]) if n else 0 for s, n in zip(names, blocks)]
    known = spark.createDataFrame([(s, i, sizes[s], float(wanted[s])) for i, s in enumerate(names)],
                                  "source string, source_no long, source_size long, target double")

    # Words are numbered cell by cell, so that the running total of a hot source is not one task's work.
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (sums.withColumn("before", F.coalesce(F.sum("n").over(upto), F.lit(0)))
             .join(F.broadcast(known), sums["source"].eqNullSafe(known["source"])).drop(known["source"])
             .withColumnsRenamed({"source": "_source", "cell": "_cell"}))
    order = Window.partitionBy("source", "cell").orderBy("key", "doc_id")
    inside = order.rowsBetween(Window.unboundedPreceding, -1)
    same = sized["source"].eqNullSafe(cells["_source"]) & (sized["cell"] == cells["_cell"])
    placed = sized.join(cells, same).withColumns({
        "row": F.row_number().over(order),
        "from": F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))})

    low, high = F.col("from"), F.col("from") + F.col("size")
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(low / block), F.floor((high - 1) / block)))
    pieces = F.regexp_extract_all("text", F.lit(PIECE), 0)

    def part(b: Column) -> Column:
        start, end = F.greatest(b * block, low), F.least((b + 1) * block, high)
        text = [F.array_join(F.slice("pieces", (start - low + 1).cast("int"), (end - start).cast("int")), "")
                .alias("text")] if with_text else []
        return F.struct(b.alias("block"), (start - b * block).alias("start"), (start - low).alias("at"),
                        (end - start).alias("words"), *text)

    if with_text:
        placed = placed.withColumn("pieces", pieces)
    parts = (placed.withColumn("part", F.explode_outer(F.transform(touched, part)))
             .select("source", "source_no", "source_size", "target", "cell", "row", "key", "doc_id", "size",
                     "part.*"))
    return parts.join(mix_slots(spark, blocks, slots, shard_blocks, seed), ["source_no", "block"], "left")


def _runs(parts: Column, copy: Column) -> Column:
    """The stretches of adjacent ``parts`` that are used at least ``copy`` times, as first word and number of words."""
    def joined(one: Column, other: Column) -> Column:
        return F.coalesce((one["times"] >= copy) & (other["times"] >= copy) & (one["at"] + one["words"] == other["at"]),
                          F.lit(False))

    first = F.filter(parts, lambda p, i: (p["times"] >= copy) & ~joined(F.get(parts, i - 1), p))
    last = F.filter(parts, lambda p, i: (p["times"] >= copy) & ~joined(p, F.get(parts, i + 1)))
    return F.zip_with(first, last, lambda a, b: F.struct(
        a["at"].alias("at"), (b["at"] + b["words"] - a["at"]).alias("words")))


def mixed_copies(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents again: the columns of ``docs``, with a row for each use of a stretch of a document.

    A row's ``text`` is a stretch of the document without gaps, with its line breaks and other white
    space, and ``n_chars`` its length: a document used whole is one row with its text as it was, and
    where the mix leaves words out, those before and after are rows of their own. Documents that the
    mix leaves out are missing. ``options`` are those of ``mix_documents``. Only word counts are mixed;
    each text is moved once, to be cut.
    """
    used = mix_documents(docs, **options, with_text=False).where(F.col("shard").isNotNull())
    parts = (used.groupBy("key", "source_no", "cell", "row", "at", "words").agg(F.count("*").alias("times"))
             .groupBy("key", "source_no", "cell", "row")
             .agg(F.sort_array(F.collect_list(F.struct("at", "words", "times"))).alias("parts"))
             # Rows equal in id and text are cut alike.
             .groupBy(F.col("key").alias("_key")).agg(F.min_by("parts", "row").alias("_parts")))
    copies = F.sequence(F.lit(1).cast("long"), F.array_max(F.transform("_parts", lambda p: p["times"])))
    runs = parts.select("_key", F.flatten(F.transform(copies, lambda c: _runs(F.col("_parts"), c))).alias("_runs"))
    texts = F.transform("_runs", lambda r: F.array_join(
        F.slice("_pieces", (r["at"] + 1).cast("int"), r["words"].cast("int")), ""))
    return (docs.join(runs, F.xxhash64("doc_id", "text") == F.col("_key"))
            .withColumn("_pieces", F.regexp_extract_all("text", F.lit(PIECE), 0))
            .withColumn("_text", F.explode(texts)).withColumn("text", F.col("_text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))
