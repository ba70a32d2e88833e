"""The corpus operators applied to the tables of a folder, each with one digest row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.llm.line_templates import drop_recurring_lines
from hearthmart.llm.mixing import mix_documents
from hearthmart.llm.neighbours import nearest
from hearthmart.llm.packing import pack_documents
from hearthmart.llm.page_text import extract_text
from hearthmart.llm.passages import remove_recurring
from hearthmart.llm.sanitise import find_personal_data
from hearthmart.llm.sharding import shard_documents
from hearthmart.llm.simhash import near_duplicates
from hearthmart.llm.token_links import count_token_links
from hearthmart.llm.vector_codes import encode_vectors
from hearthmart.llm.vector_links import vector_links


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes, with its size and the CRC-32 of its text."""
    placed = shard_documents(_table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    mix = mix_documents(_table(spark, folder, "documents"), with_text=False)
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("words")).otherwise(0))
    return (mix.groupBy("source_no", "cell", "row", "doc_id", "size", "source_size", "target")
            .agg(taken.alias("taken")).select("doc_id", "size", "source_size", "target", "taken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest id among its near-duplicates."""
    marked = near_duplicates(_table(spark, folder, "documents"), words=3, radius=3)
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every document, in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, folder, "documents"), vocabulary, length=2048)


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that earlier documents have too."""
    docs = drop_recurring_lines(_table(spark, folder, "documents"))
    return docs.select("doc_id", "text", "n_lines", "n_dropped")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents"))
    kinds = ("email", "ip", "card", "phone")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(F.filter("spans", lambda s: s["kind"].isin(*kinds)))
    return found.select("doc_id", *map(of, kinds), F.sha2(base, 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates every embedding has, and which one stands for them."""
    return vector_links(_table(spark, folder, "embeddings"), threshold=0.98)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = extract_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands elsewhere too, in passages of 200 bytes or more, and a digest of the rest."""
    cleaned = remove_recurring(_table(spark, folder, "documents"), length=200)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cleaned.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding compressed to eight numbers below 16, and how much is lost, for itself and its label."""
    coded, books = encode_vectors(_table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0"))), "")
    components = ",".join(str(x) for x in books.ravel().tolist())
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.sha2(F.lit(components), 256).alias("codebooks_sha256")))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common those meetings are."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    linked = count_token_links(_table(spark, folder, "documents"), os.path.join(vocabularies, "byte_bpe_50k.json"),
                               os.path.join(vocabularies, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         digest.alias("groups_sha256"))
