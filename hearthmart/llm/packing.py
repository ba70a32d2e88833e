"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthmart.llm.storage import stored

#: Pieces packed together by one task; more pieces make more groups, each with one part-filled sequence.
GROUP = 200_000

#: White space in one run up to which ``tiktoken`` is used; its expressions fail on very long runs.
BLANKS = 50_000

#: How the byte-level vocabulary splits a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary in the JSON form of ``tokenizers``, run by ``tiktoken``.

    Both give the same ids where merges are ranked by id, which is checked here; tiktoken needs about a
    fifth of the time.
    """
    spec = json.loads(vocabulary)
    symbols, vocab = byte_symbols(), spec["model"]["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    merged = [vocab["".join(p)] for p in pairs]
    if spec["model"]["type"] != "BPE" or spec.get("normalizer") or merged != sorted(merged):
        raise ValueError("not a plain byte-level BPE vocabulary with merges ranked by id")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class ByteLevel:
    """A byte-level vocabulary file, for texts of any kind."""

    def __init__(self, path: str) -> None:
        self.path = path
        with open(path, encoding="utf-8") as f:
            self.fast = load_encoding(f.read())

    @cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def ids(self, text: str, special: bool) -> list[int]:
        """Token ids of ``text``; names of special tokens in it become these tokens only if ``special``."""
        if len(text) > BLANKS and any(run.end() - run.start() > BLANKS for run in re.finditer(r"\s+", text)):
            self.slow.encode_special_tokens = not special
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all") if special else self.fast.encode_ordinary(text)


def document_ids(vocabulary: ByteLevel, text: str | None, end: int = 0) -> np.ndarray:
    """Token ids of one document and the ``end`` id that closes it; a null text is empty."""
    return np.array([*vocabulary.ids(text or "", special=True), end], "<u4")


def cuts(n: int, length: int) -> list[int]:
    """Where to cut ``n`` ids: pieces of ``length``, of which the first may be shorter."""
    return [0, *range(n % length or length, n + 1, length)]


class OpenBins:
    """Open sequences by room left, in a segment tree whose nodes count the sequences below them.

    Finding the tightest sequence that still has room for a piece takes one walk up and down the tree.
    """

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, bin_id: int) -> None:
        self.bins[room].append(bin_id)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the smallest room of at least ``least``."""
        node = least + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.bins[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: longest first, each into the tightest open sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_bins, made = OpenBins(limit), 0
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        found = open_bins.take(n) if n < limit else None
        if found is None:
            found, made = (limit, made), made + 1
        room, target = found
        sequence[i], offset[i] = target, limit - room
        if room > n:
            open_bins.add(room - n, target)
    return sequence, offset


def _ship(docs: DataFrame, path: str) -> str:
    """Send the vocabulary file to all executors; returns its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def token_pieces(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Pieces of at most ``length`` ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids``."""
    name = _ship(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteLevel(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows, parts = batch.slice(at, 256), [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = document_ids(vocabulary, text)
                    where = cuts(len(ids), length)
                    for k, (s, e) in enumerate(zip(where, where[1:])):
                        rows.append((i, k, s, e - s, zlib.crc32(ids[s:e].tobytes())))
                    parts.append(ids)
                row, piece, start, size, crc = np.array(rows, np.int64).T
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(size), pa.array(crc), ids], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def place_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must be a stored table with a ``length`` column.

    Pieces are dealt by hash into groups of about ``GROUP``, and each group is packed best-fit
    decreasing, so that at most one sequence per group is left with much room.
    """
    groups = max(1, round(pieces.count() / GROUP))
    deal = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(groups)).cast("int")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=rows["_group"].astype("int64") * (1 << 32) + sequence,
                           offset=offset).drop(columns="_group")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("_group", deal).groupBy("_group")
            .applyInPandas(pack, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens, using as few as best-fit finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. A null or empty text is the end id
    alone. Only documents longer than a sequence are cut. Repeated rows and null ids are packed like
    any other row. An empty table gives no rows.
    """
    return place_pieces(stored(token_pieces(docs, vocabulary, length).drop("ids"), "pieces"), length)


def packed_sequences(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``doc_ids`` and ``ids``, at most ``length`` ids each."""
    numbered = stored(token_pieces(docs, vocabulary, length).withColumn("row", F.monotonically_increasing_id()), "ids")
    placed = place_pieces(numbered.drop("ids"), length).select("row", "sequence_id", "offset")
    parts = (numbered.select("row", "doc_id", "ids").join(placed, "row").groupBy("sequence_id")
             .agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")))
    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                        F.flatten("parts.ids").alias("ids"))
