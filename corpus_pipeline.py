"""Prepare a corpus for training: filter, deduplicate, mix and tokenize documents.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame; the result is written as Parquet and read back as the next step's ``docs``.  All
but the last return the columns of ``documents``.  Run it with

    corpus_pipeline.run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/tokens")

on a session whose ``spark.checkpoint.dir`` names shared storage.  The rank file is looked
up in the folder that ``TOKENIZER_DIR`` names.

A document whose text is null, empty or blank has no words and goes in the first step.  An
empty table gives an empty result with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, quality
from quarry.llm.common import stored, text_of
from quarry.llm.queries import RANKS, vocabulary
from quarry.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    return mixing.take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, and decode the ids again to check that nothing was lost.

    Adds ``ids`` (packed little-endian 32-bit integers), ``n_tokens`` and ``lossless``.
    """
    encode, decode = byte_bpe.tokenizer(spark, vocabulary(RANKS))
    encoded = docs.select("doc_id", "source", "text", encode(text_of()).alias("ids"))
    return encoded.select("doc_id", "source", "ids", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                          (decode("ids") == text_of().cast("binary")).alias("lossless"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, data_dir), name)
    return docs
