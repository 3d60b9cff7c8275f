"""The corpus operators applied to whole tables, with digests for comparison.

Each function takes ``(spark, data_dir)`` and returns one row per document or page.
Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, exact_duplicates, mixing, near_duplicates, page_text, personal_data, phrases, quality,
                        repeated_lines, repeated_passages, token_counts, token_files)
from quarry.llm.common import text_of
from quarry.session import run_dir
from quarry.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
WORD_PARTS = "word_bpe_49k.json"
TOKEN_LIMIT = 4096


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers, logins, secrets and accounts by position."""
    found = _documents(spark, data_dir).select("doc_id", personal_data.personal_spans(text_of()).alias("found"))
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS],
                        F.sha2(personal_data.span_text(base).cast("binary"), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("found")).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each group that stays."""
    groups = exact_duplicates.duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count, digests of ids and bytes."""
    encode, decode = byte_bpe.tokenizer(spark, vocabulary(RANKS))
    encoded = _documents(spark, data_dir).select("doc_id", encode(text_of()).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode("ids").alias("decoded"))
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over ``TOKEN_LIMIT``."""
    count, _, _ = token_counts.prefix_counter(spark, vocabulary(PIECES))
    counted = _documents(spark, data_dir).select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"),
                                                 count(text_of()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    mixed = mixing.mix(_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, probability of being good and verdict of every document."""
    return quality.assess(_documents(spark, data_dir))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines they share with earlier ones."""
    left = repeated_lines.drop_repeated_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 % or more."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def passages_in_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stand in two or more documents, one row per document and passage."""
    found = repeated_passages.repeated_passages(_documents(spark, data_dir))
    return found.select("doc_id", "start", "end", "first_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = page_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_documents(spark, data_dir))


def written_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files written and read again: place, size and checksum of every document's ids."""
    path = f"{run_dir(spark, 'token_files')}/tokens"
    token_files.write_token_files(_documents(spark, data_dir), path, vocabulary(WORD_PARTS))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_checksum("ids").alias("ids_crc32"))
