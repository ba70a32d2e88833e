"""From raw documents to packed training sequences, in stages that each build on what the last one kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.llm.line_templates import drop_recurring_lines
from hearthmart.llm.mixing import mixed_copies
from hearthmart.llm.packing import pack_documents
from hearthmart.llm.simhash import drop_near_duplicates
from hearthmart.llm.storage import stored
from hearthmart.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from the folder's ``labels`` doesn't find toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model, thresholds = fit_toxicity(docs, labels)
    return score_toxicity(docs, model, thresholds).where(~F.col("is_toxic")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that earlier ones have; those with nothing else to say go."""
    kept = drop_recurring_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    return kept.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights."""
    return mixed_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
