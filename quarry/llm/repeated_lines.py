"""Line deduplication: remove lines that recur across documents.

Lines are compared by a key: the line without white space at its ends, A-Z in lower case.
A key of ``min_chars`` characters or more that occurs in ``min_documents`` documents or
more is boilerplate: its lines go from every document but the one with the smallest id.
Repeats inside one document alone are left.

Only 128-bit hashes of the keys are grouped, and tasks combine them before the shuffle, so
a line found everywhere costs one row per task.  The texts are shuffled once, to meet the
positions of their dropped lines.

A null or empty text is one empty line.  Rows with the same id count as one document, rows
without an id as another, which comes last.  An empty table gives no rows.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import ROW, SPACE_CHARS, numbered, text_of

MIN_CHARS = 10
LAST = (1 << 63) - 1


def line_keys(rows: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines that are long enough to compare: ``__row, owner, at`` and the key's hash."""
    lines = rows.select(ROW, F.coalesce("doc_id", F.lit(LAST)).alias("owner"),
                        F.posexplode(F.split(text_of(), "\n")).alias("at", "line"))
    trimmed = lines.withColumn("key", F.btrim("line", F.lit(SPACE_CHARS))).where(F.length("key") >= min_chars)
    lower = F.translate("key", string.ascii_uppercase, string.ascii_lowercase)
    keyed = trimmed.select(ROW, "owner", "at", lower.alias("key"))
    return keyed.select(ROW, "owner", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def dropped_lines(rows: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = 2) -> DataFrame:
    """Positions of the lines to drop, from 0: ``__row, dropped``."""
    keys = line_keys(rows, min_chars)
    if min_documents == 2:
        shared = (keys.groupBy("h1", "h2").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
                  .where("first < last"))
    else:
        shared = (keys.groupBy("h1", "h2", "owner").agg(F.lit(1).alias("one")).groupBy("h1", "h2")
                  .agg(F.min("owner").alias("first"), F.count("*").alias("n")).where(F.col("n") >= min_documents))
    return (keys.join(shared.select("h1", "h2", "first"), ["h1", "h2"]).where("owner != first")
            .groupBy(ROW).agg(F.collect_list("at").alias("dropped")))


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    for text, positions in zip(texts, dropped):
        text, gone = text.as_py() or "", set(positions.as_py() or ())
        out.append("\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone]) if gone else text)
    return pa.array(out, pa.string())


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = 2) -> DataFrame:
    """Add ``n_lines`` (before), ``n_dropped`` and ``kept_text``, the other lines joined again."""
    rows = numbered(documents)
    dropped = dropped_lines(rows, min_chars, min_documents).withColumnRenamed("dropped", "__dropped")
    joined = rows.join(dropped, ROW, "left")
    text = text_of()
    return joined.select(
        *documents.columns,
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("__dropped").isNull(), text).otherwise(_without(text, F.col("__dropped"))).alias("kept_text"))
