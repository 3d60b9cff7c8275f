"""Exact deduplication: group documents by a 128-bit hash of their text.

Two texts are equal when they are identical after white space is removed.  Of equal texts
the longest original stays; among those, the smallest document id (rows without an id
come last), and among repeated rows any one of them.

Only hashes, ids and lengths are grouped.  Texts travel for groups of two or more rows
alone, and just to confirm that the hash did not collide: each group's smallest and
largest text are compared, which tasks combine before the shuffle, so a group of any size
costs one text per task.  Rows of a collided hash are told apart by the text itself.

Null and blank texts all count as the same empty text.  An empty table gives no rows.
Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import ROW, SPACES, numbered, stored, text_of


def squeezed(text: Column) -> Column:
    """The text without white space."""
    return F.regexp_replace(text, SPACES, "")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text.cast("binary")))


def confirm_equal(fingerprints: DataFrame, rows: DataFrame, text_hash=content_hash) -> DataFrame:
    """Add ``variant``: null, or the text itself where different texts share a hash."""
    shared = fingerprints.groupBy("hash").count().where("count > 1").select("hash")
    texts = rows.select(ROW, squeezed(text_of()).alias("_text"))
    hashed = texts.select(ROW, "_text", text_hash(F.col("_text")).alias("hash"))
    collided = stored(
        hashed.join(shared, "hash", "left_semi").groupBy("hash")
        .agg(F.min("_text").alias("first"), F.max("_text").alias("last"))
        .where("first != last").select("hash"), "collided")
    if collided.isEmpty():
        return fingerprints.withColumn("variant", F.lit(None).cast("string"))
    variants = hashed.join(collided, "hash", "left_semi").select(ROW, F.col("_text").alias("variant"))
    return fingerprints.join(variants, ROW, "left")


def duplicate_groups(documents: DataFrame, text_hash=content_hash) -> DataFrame:
    """One row per document: ``__row, doc_id, keep_id, group_size, kept, text_sha256``.

    ``documents`` needs ``doc_id`` and ``text``.  ``keep_id`` is the id of the row of the
    group that stays, ``text_sha256`` the digest of the text without white space.
    """
    rows = numbered(documents)
    text = rows.select(ROW, "doc_id", F.length(text_of()).cast("long").alias("chars"),
                       squeezed(text_of()).alias("_text"))
    fingerprints = stored(text.select(ROW, "doc_id", "chars", text_hash(F.col("_text")).alias("hash"),
                                      F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")), "fingerprints")
    keyed = confirm_equal(fingerprints, rows, text_hash)
    preference = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"),
                          F.col("doc_id"), F.col(ROW))
    groups = (keyed.groupBy("hash", "variant")
              .agg(F.min(preference).alias("best"), F.count("*").alias("group_size"))
              .select("hash", F.col("variant").alias("_variant"), "best", "group_size"))
    return (keyed.join(groups, (keyed.hash == groups.hash) & keyed.variant.eqNullSafe(groups._variant))
            .select(ROW, "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col(ROW) == F.col(f"best.{ROW}")).alias("kept"), "text_sha256"))


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, all columns, with one row left of each group of equal texts."""
    rows = numbered(documents)
    dropped = duplicate_groups(rows).where(~F.col("kept")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").drop(ROW)
