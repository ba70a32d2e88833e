"""Removing passages that occur more than once in a corpus, to the byte.

All strings of ``length`` bytes are sorted by digits, the most significant first, and only as far as
``length``. A string's first digit is a piece of it that holds its anchor, the 8 bytes with the
smallest hash among those that can begin a piece; each next digit is a longer piece around the last,
until the string is whole. Neighbouring strings mostly share an anchor, so one row stands for about
fifty of them. After each pass, strings alone in their group leave, and ranges of strings whose
joint text recurs are done; the others are split and sorted by the next digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.storage import stored

#: Bytes looked at together; longer texts are cut, with an overlap, so that no string is missed.
BLOCK = 1 << 20
#: Keys joined by broadcast because they have the most rows; every other key has less than one row in so many.
HOT = 1000
DIGITS = "doc long, body int, anchor long, first long, last long, sought boolean, core long, cover long"
WITHOUT = "kept binary, removed array<struct<start: long, end: long>>"
PLACE = ["doc", "body", "anchor", "first", "last"]


def anchored_ranges(text: np.ndarray, ends: np.ndarray, length: int, spread: int) -> tuple[np.ndarray, ...]:
    """Anchor, first and last start of each range of strings with one anchor, in joined texts.

    ``text`` holds texts that end at ``ends``; a string of ``length`` bytes lies within one of them.
    Its anchor starts at one of its first ``spread`` (a power of two) bytes.
    """
    n = len(text)
    words = np.zeros(n + spread + 8, np.uint64)
    words[:n] = text
    for shift in (1, 2, 4):
        words = words[:-shift] | (words[shift:] << np.uint64(8 * shift))
    place = np.uint64((1 << 24) - 1)
    words = (words * np.uint64(0x9E3779B97F4A7C15) & ~place) | np.arange(len(words), dtype=np.uint64)
    width = 1
    while width < spread:
        words, width = np.minimum(words[:-width], words[width:]), 2 * width
    end = np.repeat(ends, np.diff(ends, prepend=0))
    starts = np.flatnonzero(end - np.arange(n) >= length)
    anchor, end = (words[starts] & place).astype(np.int64), end[starts]
    if not len(starts):
        return starts, starts, starts
    change = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(end) != 0)) + 1
    begin = np.concatenate([[0], change])
    return anchor[begin], starts[begin], starts[np.concatenate([change, [len(starts)]]) - 1]


def split_range(anchor: int, first: int, last: int, width: int) -> Iterator[tuple[int, int]]:
    """The range of strings cut where their distance to the anchor is a multiple of ``width``."""
    while first <= last:
        end = min(last, first + (anchor - first) % width)
        yield first, end
        first = end + 1


def digits(text: memoryview, anchor: int, first: int, last: int, length: int, width: int) -> tuple[int, int]:
    """Hashes of what all strings of a piece of a range share, whatever its ends, and of their joint text."""
    near = anchor - (anchor - last) // width * width
    core = xxhash.xxh3_64_intdigest(text[near:near - width + 1 + length])
    return core, xxhash.xxh3_64_intdigest(text[first:last + length], 1)


def _rows(places: list[tuple], keys: list[tuple[int, int]]) -> pa.RecordBatch:
    doc, body, anchor, first, last, sought = zip(*places)
    core, cover = np.array(keys, np.uint64).astype(np.int64).T
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(body, pa.int32()), pa.array(anchor, pa.int64()), pa.array(first, pa.int64()),
         pa.array(last, pa.int64()), pa.array(sought), pa.array(core), pa.array(cover)], [*PLACE, "sought", "core", "cover"])


def _text_ranges(texts: DataFrame, length: int, spread: int) -> DataFrame:
    """The first digits of all strings of ``texts`` (``doc``, ``body``, ``text``), a row for each range."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int, bytes]]]:
        block, size = [], 0
        for batch in batches:
            for doc, body, text in zip(*(c.to_pylist() for c in batch.columns)):
                for at in range(0, len(text) - length + 1, BLOCK):
                    part = text[at:at + BLOCK + length - 1]
                    block.append((doc, body, at, part))
                    size += len(part)
                    if size >= BLOCK:
                        yield block
                        block, size = [], 0
        if block:
            yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text = b"".join(part for *_, part in block)
            ends = np.cumsum([len(part) for *_, part in block])
            found = anchored_ranges(np.frombuffer(text, np.uint8), ends, length, spread)
            owner = np.searchsorted(ends, found[1], side="right")
            view, places, keys = memoryview(text), [], []
            begins = ends - np.diff(ends, prepend=0)
            for i, anchor, first, last in zip(owner.tolist(), *(f.tolist() for f in found)):
                doc, body, at, _ = block[i]
                shift = at - int(begins[i])
                places.append((doc, body, anchor + shift, first + shift, last + shift, True))
                keys.append(digits(view, anchor, first, last, length, spread))
            yield _rows(places, keys)

    return texts.where(F.length("text") >= length).mapInArrow(run, DIGITS)


def _split_ranges(ranges: DataFrame, length: int, width: int) -> DataFrame:
    """The next digits of the strings of ``ranges``, whose ``text`` begins with the first of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys = [], []
            for doc, body, anchor, first, last, sought, text in zip(*(c.to_pylist() for c in batch.columns)):
                view = memoryview(text)
                for a, b in split_range(anchor, first, last, width):
                    places.append((doc, body, anchor, a, b, sought))
                    keys.append(digits(view, anchor - first, a - first, b - first, length, width))
            if places:
                yield _rows(places, keys)

    return ranges.select(*PLACE, "sought", "text").mapInArrow(run, DIGITS)


def with_group(rows: DataFrame, keys: list[str], **facts: Column) -> DataFrame:
    """Rows that share their ``keys`` (64-bit hashes) with others have ``facts`` of their group, the rest nulls.

    The keys with the most rows are broadcast, and their rows dealt at random, so no task gets a hot key.
    """
    groups = stored(rows.groupBy(*keys).agg(F.count("*").alias("n"), *(f.alias(k) for k, f in facts.items()))
                    .where("n > 1"), "recurring-digits")
    hot = groups.orderBy(F.desc("n")).limit(HOT).select(*keys, F.struct(*facts).alias("_hot"))
    marked = rows.join(F.broadcast(hot), keys, "left")
    dealt = F.when(F.col("_hot").isNotNull(), F.xxhash64("doc", "first")).otherwise(F.col(keys[0]))
    rest = groups.select(*(F.col(k).alias(f"_{k}") for k in keys), F.struct(*facts).alias("_rest"))
    same = [F.col(k) == F.col(f"_{k}") for k in keys[1:]]
    joined = marked.withColumn("_dealt", dealt).join(rest, [F.col("_dealt") == F.col(f"_{keys[0]}"), *same], "left")
    group = F.coalesce("_hot", "_rest")
    return joined.select(*rows.columns, *(group[k].alias(k) for k in facts))


def _sort_pass(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges of ``rows`` whose strings all recur, and those to split and sort by the next digit.

    Where a digit is shared by ranges that differ as a whole, one range of each kind goes on, also if
    its own strings are known to recur (``sought`` is false then), since strings of others may equal them.
    """
    shared = stored(with_group(rows, ["core"], mixed=F.min("cover") != F.max("cover"), any_sought=F.max("sought"))
                    .where("any_sought").drop("any_sought"), "shared-digits")
    place = F.xxhash64("doc", "body", "first")
    kinds = stored(with_group(shared.where("mixed").drop("mixed"), ["core", "cover"], one=F.min(place)), "range-kinds")
    done = shared.where("sought AND NOT mixed").select(*PLACE).unionByName(
        kinds.where("sought AND one IS NOT NULL").select(*PLACE))
    left = kinds.where(F.col("one").isNull() | (F.col("one") == place))
    return done, left.select(*PLACE, (F.col("sought") & F.col("one").isNull()).alias("sought"))


def _pack(text: pd.Series) -> pd.Series:
    return text.map(zstandard.ZstdCompressor(level=1).compress)


def packed(text: Column | str) -> Column:
    """Compressed texts, for the network."""
    return F.pandas_udf(_pack, "binary")(text)


def _excerpts(text: pd.Series, ranges: pd.Series, length: pd.Series) -> pd.Series:
    unpack = zstandard.ZstdDecompressor().decompress
    return pd.Series([[raw[r["first"]:r["last"] + n] for r in rs] for raw, rs, n in
                      zip(map(unpack, text), ranges, length)])


def _without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    unpack, kept, removed = zstandard.ZstdDecompressor().decompress, [], []
    for raw, found in zip(map(unpack, text), spans):
        runs: list[dict[str, int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        edges = [0, *(edge for run in runs for edge in run.values()), len(raw)]
        kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(runs)
    return pd.DataFrame({"kept": kept, "removed": removed})


def _identity(docs: DataFrame) -> tuple[Column, Column, Column]:
    """What tells a document from others (rows equal in id and text are one document), and its bytes."""
    text = F.coalesce("text", F.lit(""))
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)), F.hash("text"), text.cast("binary")


def recurring_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc``, ``body``, ``start`` and ``end`` of stretches of bytes made up of recurring strings."""
    doc, body, text = _identity(docs)
    texts = docs.select(doc.alias("doc"), body.alias("body"), text.alias("text"))
    spread = 1 << ((2 * length // 3).bit_length() - 1)
    done, left = _sort_pass(_text_ranges(texts, length, spread))

    wanted = left.groupBy("doc", "body").agg(F.collect_set(F.struct(*PLACE[2:], "sought")).alias("ranges"))
    excerpt = F.pandas_udf(_excerpts, "array<binary>")("text", "ranges", F.lit(length))
    excerpts = (texts.withColumn("text", packed("text")).dropDuplicates(["doc", "body"]).join(wanted, ["doc", "body"])
                .select("doc", "body", F.explode(F.arrays_zip("ranges", excerpt.alias("text"))).alias("cut"))
                .select("doc", "body", "cut.ranges.*", "cut.text"))
    for width in (spread // 8, 1):
        excerpts = stored(excerpts, "excerpts")
        found, left = _sort_pass(_split_ranges(excerpts, length, width))
        done = done.unionByName(found)
        whole = excerpts.drop("sought").withColumnsRenamed({"first": "begin", "last": "end"})
        part = F.expr(f"substring(text, int(first - begin + 1), int(last - first + {length}))")
        excerpts = (left.join(whole, ["doc", "body", "anchor"]).where("first BETWEEN begin AND end")
                    .select(*PLACE, "sought", part.alias("text")))
    return done.select("doc", "body", F.col("first").alias("start"), (F.col("last") + length).alias("end"))


def remove_recurring(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of the text that no recurring string covers, and ``removed``, the rest's places.

    A string of ``length`` bytes (24 or more) recurs if it starts at two places of the corpus, be it in
    one document; strings that overlap count, and every copy goes. ``kept`` may begin or end inside a
    character. A null text is empty. Repeated rows are copies of each other, so long ones lose all
    their text. An empty table gives no rows; existing columns of the new names are replaced.
    """
    doc, body, text = _identity(docs)
    spans = (recurring_ranges(docs, length).groupBy("doc", "body")
             .agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
             .withColumnsRenamed({"doc": "_doc", "body": "_body"}))
    joined = (docs.withColumn("_packed", packed(text))
              .join(spans, (doc == F.col("_doc")) & (body == F.col("_body")), "left")
              .withColumn("_rest", F.pandas_udf(_without, WITHOUT)("_packed", "_spans")))
    return joined.withColumns({"kept": F.col("_rest.kept"), "removed": F.col("_rest.removed")}).drop(
        "_packed", "_rest", "_doc", "_body", "_spans")
