"""Finding personal data, and terms that give it away, in whole texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from hearthmart.llm.storage import stored

#: What stands before and after an address's sign.
LOCAL, DOMAIN = re.compile(r"[A-Za-z0-9._%+-]*"), re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Patterns of the other protected kinds, in the order in which spans are listed. None is tried twice on a run of digits.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Terms expected to meet a value so often by chance, over all pairs judged, from which on a pair is not believed.
CHANCE = 0.05
#: Bits of a table of marks, which every task gets whole: two megabytes.
MARKS = 1 << 24

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))

DIGIT, WORD = re.compile("[0-9]"), re.compile(r"[^\W\d_]{3,}")


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    digits = "".join(DIGIT.findall(value)) if kind in ("card", "phone") else ""
    return (kind == "ip" and all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in value.split(".")))
            or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits)
            or kind == "phone" and 9 <= len(digits) <= 15)


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all addresses, leftmost first, found from their signs so that long runs of letters cost little."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - LOCAL.match(text[free:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def protected_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all protected values, by kind and then start, in code points."""
    text = text or ""
    kinds = PATTERNS if DIGIT.search(text) else {}
    return [("email", *span) for span in email_spans(text)] + [
        (kind, *m.span()) for kind, pattern in kinds.items() for m in pattern.finditer(text) if _valid(kind, m[0])]


def _entity(text: str, span: tuple[str, int, int]) -> int:
    """A 63-bit id of a protected value; numbers are compared by their digits."""
    kind, value = span[0], text[span[1]:span[2]].lower()
    value = value if kind in ("email", "ip") else "".join(DIGIT.findall(value))
    return int.from_bytes(hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "big") >> 1


def _words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return {w.lower() for w in set(WORD.findall(text or ""))}


def marks(keys: DataFrame, number: Column) -> np.ndarray:
    """``MARKS`` bits, of which those at the rows' ``number`` modulo ``MARKS`` are set.

    Rows whose bit isn't set have no partner in ``keys``, and needn't be shuffled to find that out.
    """
    place = F.pmod(number, F.lit(MARKS)).cast("long") + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros((MARKS // 32768, 4096), np.uint8)
    for r in rows:
        table[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return table.ravel()


def marked(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether the bits of ``numbers`` are set."""
    places = numbers % MARKS
    return (table[places >> 3] >> (places & 7) & 1).astype(bool)


def term_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``term`` and ``n``: how many of ``docs`` have each ``term`` of ``wanted``, and maybe a few other words."""
    met = docs.sparkSession.sparkContext.broadcast(marks(wanted, F.crc32("term")))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            of_batch = Counter()
            for text in batch["text"]:
                of_batch.update(_words(text))
            numbers = np.fromiter((zlib.crc32(t.encode()) for t in of_batch), np.int64, len(of_batch))
            found.update({t: n for (t, n), known in zip(of_batch.items(), marked(met.value, numbers)) if known})
        yield pd.DataFrame({"term": pd.Series(found.keys(), dtype=object), "n": pd.Series(found.values(), dtype="int64")})

    return docs.select("text").mapInPandas(words, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(docs: DataFrame, holders: DataFrame, share: float) -> DataFrame:
    """``entity`` and ``terms``: words whose presence gives away a protected value.

    ``holders`` tells which distinct texts hold which values (``_text``, ``entity``). Every word of a text
    that holds a value is judged, wherever it stands, by counts over all documents: a term's pointwise
    mutual information with the value, divided by the value's own information content, is the share
    of the secret that it discloses. Terms that disclose ``share`` or more are returned, but only if the two
    meet too often for chance: of all pairs judged, fewer than ``CHANCE`` would meet so often if values
    were dealt to texts at random. A value in one text only can't pass, since any rare word there meets it as often.
    """
    def tells(term_docs: Column) -> Column:
        """Whether a pair discloses enough and meets too often for chance, if so many documents have the term.

        What is false for some number of documents is false for every greater one.
        """
        told = F.log(F.col("both") / term_docs / usual) / -F.log(usual)
        # The Chernoff bound of a Poisson count: how likely a pair meets so often by chance, as a logarithm.
        expected = term_docs * usual
        chance = F.col("both") * (1 + F.log(expected / F.col("both")))
        return ((F.col("value_docs") < total) & (told >= share) & (expected < F.col("both"))
                & (chance + F.log(F.lit(judged)) < math.log(CHANCE)))

    values = holders.groupBy("entity").agg(F.count("*").alias("value_docs")).where("value_docs > 1")
    shared = stored(holders.join(values, "entity"), "shared-values")
    own = (docs.select(F.xxhash64("text").alias("_text"), "text").join(shared.select("_text").distinct(), "_text")
           .dropDuplicates(["_text"]).select("_text", F.explode(_terms_of("text")).alias("term")))
    together = stored(own.join(shared, "_text").groupBy("entity", "term").agg(
        F.count("*").alias("both"), F.first("value_docs").alias("value_docs")).where("both > 1"), "disclosure")
    total, judged = max(1, docs.count()), max(1, together.count())
    usual = F.col("value_docs") / total
    # Most words that met a value are common. An eighth of the documents shows that, so the others needn't count them again.
    early = F.pmod(F.xxhash64("text"), F.lit(8)) == 0
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    first = term_counts(docs.where(early).coalesce(tasks), together).withColumnRenamed("n", "early_docs")
    able = stored(together.join(first, "term", "left").fillna(0, ["early_docs"])
                  .where(tells(F.greatest("both", "early_docs"))), "rare-terms")
    seen = term_counts(docs.where(~early), able)
    return (able.join(seen, "term", "left").where(tells(F.col("early_docs") + F.coalesce("n", F.lit(0))))
            .groupBy("entity").agg(F.sort_array(F.collect_set("term")).alias("terms")))


def find_personal_data(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` with ``spans``: an array of (kind, start, end) in code points, by kind and then start.

    Kinds are email, ip, card and phone, and then term: words of a text with a protected value that
    disclose at least ``share`` of it, judged by all documents (see ``revealing_terms``). Null and empty texts
    have no spans. Repeated texts tell nothing new about a value. An existing ``spans`` is replaced.
    """
    holders = stored(docs.select(F.xxhash64("text").alias("_text"), F.explode(_entities("text")).alias("entity")).distinct(), "values")
    told = stored(holders.join(revealing_terms(docs, holders, share), "entity").groupBy("_text")
                  .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("_terms")), "revealed")
    # Few texts hold a value with revealing terms; only they are shuffled.
    table = docs.sparkSession.sparkContext.broadcast(marks(told, F.col("_text")))

    @F.pandas_udf("boolean")
    def may_reveal(numbers: pd.Series) -> pd.Series:
        return pd.Series(marked(table.value, numbers.to_numpy()))

    number = F.xxhash64("text")
    revealing = docs.where(may_reveal(number)).join(told, number == F.col("_text"), "left")
    others = docs.where(~may_reveal(number)).withColumn("_terms", F.lit(None).cast("array<string>"))
    return (revealing.drop("_text").unionByName(others)
            .withColumn("spans", _spans("text", "_terms")).drop("_terms"))


@F.pandas_udf(ArrayType(StringType()))
def _terms_of(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(_words(t)) for t in texts], dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def _entities(texts: pd.Series) -> pd.Series:
    return pd.Series([[_entity(t, s) for s in protected_spans(t)] for t in texts], dtype=object)


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series, terms: pd.Series) -> pd.Series:
    out = []
    for text, own in zip(texts, terms):
        spans = protected_spans(text)
        if own is not None and len(own):
            listed = set(own)
            spans += [("term", *m.span()) for m in WORD.finditer(text) if m[0].lower() in listed
                      and not any(s < m.end() and m.start() < e for _, s, e in spans)]
        out.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
    return pd.Series(out, dtype=object)


@F.pandas_udf(StringType())
def generalised(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The text with each span replaced by its kind, and revealing terms removed."""
    out = []
    for text, found in zip(texts, spans):
        parts, at = [], 0
        for s in sorted(found, key=lambda s: (s["start"], -s["end"])) if text else ():
            if s["start"] >= at:
                parts += [text[at:s["start"]], "" if s["kind"] == "term" else f"[{s['kind']}]"]
            at = max(at, s["end"])
        out.append(None if text is None else "".join(parts) + text[at:])
    return pd.Series(out, dtype=object)
