"""Aligning the tokens of two vocabularies, and counting how often two tokens end together in a corpus.

The shorter of two tokens that end together is an ending of the longer one. So there are at most as
many pairs as the tokens of both vocabularies have bytes, about a million, however large the corpus:
the table of their counts fits every task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.packing import ByteLevel, byte_symbols
from hearthmart.llm.perfect_hash import PerfectHash
from hearthmart.llm.storage import stored

#: Documents aligned at a time.
ROWS = 128
RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    symbols, special = byte_symbols(), {t["id"] for t in spec["added_tokens"]}
    vocab = {i: token for token, i in spec["model"]["vocab"].items()}
    return [b"" if i in special or i not in vocab else bytes(symbols[c] for c in vocab[i]) for i in range(max(vocab) + 1)]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentence-piece model, whose pieces write a space as U+2581."""
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


@dataclass
class Vocabularies:
    """Both vocabularies, loaded once in a Python worker."""

    byte_level: ByteLevel
    pieces: sentencepiece.SentencePieceProcessor
    piece_bytes: list[bytes]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a text in both vocabularies; none if one of them can't give back its bytes."""
        if not text:
            return [], []
        a, b = self.byte_level.ids(" " + text, special=False), self.pieces.encode(text)
        raw = b" " + text.encode()
        same = self.byte_level.fast.decode_bytes(a) == raw and b"".join([self.piece_bytes[i] for i in b]) == raw
        return (a, b) if same else ([], [])


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    model = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(pieces))
    return Vocabularies(ByteLevel(SparkFiles.get(byte_level)), model, piece_tokens(model))


@dataclass
class Alignment:
    """Tokens of joined documents, and which of them end a group, that is, end where one of the other kind does."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        """The two tokens that end each group, as one number."""
        return self.a[self.ends_a] << 32 | self.b[self.ends_b]


def align(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align the ids ``a`` and ``b`` of the same texts; ``sizes`` are the bytes of each vocabulary's tokens."""
    at_a, at_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    met = np.zeros(int(at_a[-1]) + 1 if len(a) else 1, np.int8)
    met[at_a] += 1
    met[at_b] += 1
    return Alignment(a, b, np.flatnonzero(met[at_a] == 2), np.flatnonzero(met[at_b] == 2))


def written_groups(found: Alignment, names: np.ndarray) -> np.ndarray:
    """Tokens in written order, each with its separator: a group's ids of the first kind, then of the second.

    ``names`` holds the text of each id followed by a comma, a bar and a semicolon.
    """
    of_a = np.searchsorted(found.ends_a, np.arange(len(found.a)))
    of_b = np.searchsorted(found.ends_b, np.arange(len(found.b)))
    kind_a, kind_b = np.zeros(len(found.a), np.int8), np.zeros(len(found.b), np.int8)
    kind_a[found.ends_a], kind_b[found.ends_b] = 1, 2
    words = np.empty(len(found.a) + len(found.b), object)
    words[np.arange(len(found.a)) + np.concatenate([[0], found.ends_b + 1])[of_a]] = names[kind_a, found.a]
    words[np.arange(len(found.b)) + (found.ends_a + 1)[of_b]] = names[kind_b, found.b]
    return words


def id_type(sizes: tuple[np.ndarray, np.ndarray]) -> str:
    """The smallest number type for the ids of both vocabularies; ids are stored as bytes to save memory."""
    return "<u2" if max(map(len, sizes)) <= 1 << 16 else "<u4"


def _parts(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of ``ROWS`` documents with their joined ids."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, *(np.frombuffer(b"".join(part.column(c).to_pylist()), kind).astype(np.int64) for c in ("a", "b"))


def encoded(docs: DataFrame, byte_level: str, pieces: str, kind: str) -> DataFrame:
    """The other columns of ``docs`` as ``row``, and the ids of ``text`` in both vocabularies as ``a`` and ``b``."""
    for path in (byte_level, pieces):
        docs.sparkSession.sparkContext.addFile(path)
    names = [path.rstrip("/").rsplit("/", 1)[-1] for path in (byte_level, pieces)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                both = zip(*map(_vocabularies(*names).encode, part.column("text").to_pylist()))
                ids = [pa.array([np.array(i, kind).tobytes() for i in column], pa.binary()) for column in both]
                yield pa.RecordBatch.from_arrays([part.column("row"), *ids], ["row", "a", "b"])

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, a binary, b binary")


def count_pairs(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[PerfectHash, np.ndarray]:
    """A hash of all pairs of tokens that end together, and how often each does, by its slot.

    Each task counts its own pairs first. Their counts are then vectors over the slots, summed by a tree.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, a, b in _parts(batches, id_type(sizes)):
            new, n = np.unique(align(a, b, *sizes).pairs, return_counts=True)
            known = np.searchsorted(pairs, new).clip(max=max(len(pairs) - 1, 0))
            seen = pairs[known] == new if len(pairs) else np.zeros(len(new), bool)
            counts[known[seen]] += n[seen]
            if not seen.all():
                pairs, counts = np.concatenate([pairs, new[~seen]]), np.concatenate([counts, n[~seen]])
                order = np.argsort(pairs, kind="stable")
                pairs, counts = pairs[order], counts[order]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counted = stored(tokens.select("a", "b").mapInArrow(count, "pair long, n long"), "pair-counts")
    slots = PerfectHash(counted.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64))
    shared = tokens.sparkSession.sparkContext.broadcast(slots)

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            np.add.at(total, shared.value.slots(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    vectors = counted.mapInArrow(vector, "counts binary").rdd.map(lambda row: np.frombuffer(row["counts"], np.int64))
    return slots, vectors.treeAggregate(np.zeros(len(slots.keys), np.int64), np.add, np.add)


def count_token_links(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of ``text`` in two vocabularies meet, with corpus-wide counts of the pairs that do.

    ``byte_level`` is a byte-level vocabulary in the JSON form of ``tokenizers``, given the text after a
    space; ``pieces`` is a sentence-piece model, which adds that space itself. Where tokens of both end
    at the same byte, a group ends and its two last tokens are linked. Returns the columns of ``docs``
    but ``text``, with ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that are the most
    frequent of their second token), ``count_sum`` (the corpus-wide counts of all links) and ``groups``, such as
    ``1,2|3;4|5,6``. Special tokens' names are plain text. Texts that are null or empty, or whose bytes a
    vocabulary doesn't give back, have no tokens. Repeated rows each count. An empty table gives no
    rows; existing columns of the new names are replaced.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    sizes = tuple(np.array([len(t) for t in table]) for table in (byte_tokens(byte_level), piece_tokens(model)))
    kind = id_type(sizes)
    tokens = stored(encoded(docs, byte_level, pieces, kind), "token-ids")
    slots, counts = count_pairs(tokens, sizes)
    second = (slots.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(len(sizes[1]), np.int64)
    np.maximum.at(most, second, counts)
    shared = docs.sparkSession.sparkContext.broadcast((slots, counts, counts == most[second]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, counts, best = shared.value
        width = np.dtype(kind).itemsize
        names = np.array([[f"{i}{end}" for i in range(max(map(len, sizes)))] for end in ",|;"], object)
        for part, a, b in _parts(batches, kind):
            found = align(a, b, *sizes)
            slot = slots.slots(found.pairs)
            to_a, to_b = (np.concatenate([[0], np.cumsum(pc.binary_length(part.column(c)).to_numpy()) // width]) for c in ("a", "b"))
            links = np.searchsorted(found.ends_a, to_a)
            n_best, total = (np.concatenate([[0], np.cumsum(x[slot])]) for x in (best, counts))
            words, ends = written_groups(found, names), (to_a + to_b).tolist()
            groups = ["".join(words[s:e])[:-1] for s, e in zip(ends, ends[1:])]
            columns = [np.diff(to_a), np.diff(to_b), np.diff(links), np.diff(links), np.diff(n_best[links]), np.diff(total[links])]
            yield pa.RecordBatch.from_arrays([part.column("row"), *(pa.array(c, pa.int64()) for c in columns), pa.array(groups)],
                                             ["row", *(f.split()[0] for f in RESULT.split(", "))])

    linked = tokens.mapInArrow(run, f"row {tokens.schema['row'].dataType.simpleString()}, {RESULT}")
    new = linked.columns[1:]
    return linked.select(*(F.col(f"row.{c}").alias(c) for c in tokens.schema["row"].dataType.names if c not in new), *new)
