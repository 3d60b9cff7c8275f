"""Substring deduplication: content-defined chunks find candidates, windows of words decide.

A gear rolling hash runs over the bytes of a text, and chunks end at words where it is
smallest among the words around.  That depends on nearby content alone, so words inserted
somewhere change the chunks there and no others, and texts that share a passage share the
chunks inside it.  There are cuts in every passage, even in one word said over and over.

Two documents share a passage if they have the same window of ``MIN_WORDS`` words.  A row for
every window, or every chunk, of a corpus would be large, so each window is represented by
the longest chunk that lies wholly inside; neighbouring windows mostly have the same one.
Only windows whose chunk has a digest that occurs in another document are compared, by
96-bit digests of all their words.  Every shared window is found, and nothing else.

Tasks combine equal digests before they are shuffled, so a passage found in every document
costs one row per task.  Only texts with shared chunks are shuffled, once, to meet these; a very
long one takes about fifty times its size in the memory of its task.  Null and empty texts, and
those under ``MIN_WORDS`` words, have no windows, and an empty table has no passages.  Rows
with the same id count as one document, rows without an id as another that comes last.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.byte_ranges import Words, range_hashes, text_slices
from quarry.llm.common import ROW, WORD, numbered, stored, text_of

MIN_WORDS = 50
LAST = (1 << 63) - 1
# Bits in a bitmap of Spark.
MAP_BITS = 32768

# A random 16-bit number for every byte.
_GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2").astype(np.uint16)
# The rolling hash covers 16 bytes: at most the word it stands at and eight before.
REACH = 8

_WINDOWS = T.ArrayType(T.StructType().add("window", "long").add("check", "integer").add("start", "integer"))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte: twice that of the byte before, plus the number of the byte itself.

    Modulo 2**16, so bytes drop out after 16 steps.  Hashes of 1, 2, 4 and 8 bytes are joined in pairs.
    """
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint16(step)
    return rolled


def _least_in_row(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values in a row, from each place on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _least_between(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:end]`` for each pair; no range is empty."""
    out, width, sizes = np.empty(len(first), values.dtype), 1, end - first
    while (sizes >= width).any():
        now = (sizes >= width) & (sizes < 2 * width)
        out[now] = np.minimum(values[first[now]], values[end[now] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return out


def window_chunks(words: Words, min_words: int) -> np.ndarray:
    """Digest of the longest chunk in the window of ``min_words`` words that begins at each word.

    A chunk ends at a word whose rolling hash is the smallest of ``span`` words in a row.  The
    first and the last ``span`` words that the hash of a window covers hold a cut each, and
    the cuts from one to the other depend on the window's words only.  Windows that reach
    into the next text are included.
    """
    span = (min_words - REACH) // 3
    if span < 1:
        raise ValueError(f"passages need at least {REACH + 3} words")
    n = len(words.starts)
    if n < min_words:
        return np.zeros(0, np.int64)
    rolled = gear_hashes(words.data)[words.ends - 1].astype(np.int64)
    cut_at = _least_in_row(rolled << 32 | np.arange(n), span) & 0xFFFFFFFF
    new = np.diff(cut_at, prepend=-1) > 0
    cuts, number = cut_at[new], np.cumsum(new) - 1
    digests = range_hashes(words.data, words.starts[cuts[:-1] + 1], words.ends[cuts[1:]])
    # Longer chunks have smaller digests.
    brevity = 255 - np.minimum(np.diff(cuts), 255)
    digests = brevity.astype(np.uint64) << np.uint64(56) | digests >> np.uint64(8)
    windows = np.arange(n - min_words + 1)
    return _least_between(digests, number[windows + REACH], number[windows + min_words - span]).view(np.int64)


def _chunks(min_words: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def of(texts: pa.Array) -> pa.Array:
        """The different chunks that represent windows of each text."""
        out = [np.zeros(0, np.int64)]
        for part in text_slices(texts):
            words = Words(part)
            found = window_chunks(words, min_words)
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                out.append(np.unique(found[a:max(a, b - min_words + 1)]))
        return pa.ListArray.from_arrays(np.cumsum([len(x) for x in out]).astype(np.int32), np.concatenate(out))

    return of


def _windows(min_words: int):
    @F.arrow_udf(_WINDOWS)
    def of(texts: pa.Array, shared: pa.Array) -> pa.Array:
        """Digests, in two parts, of the windows that one of the shared chunks represents."""
        digests, checks, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for text, own in zip(texts, shared):
            words = Words([text.as_py()])
            at = np.flatnonzero(np.isin(window_chunks(words, min_words), own.values.to_numpy()))
            ranges = words.data, words.starts[at], words.ends[at + min_words - 1]
            digests.append(range_hashes(*ranges).view(np.int64))
            checks.append(range_hashes(*ranges, variant=1).astype(np.uint32).view(np.int32))
            starts.append(at.astype(np.int32))
        columns = [pa.array(np.concatenate(column)) for column in (digests, checks, starts)]
        rows = pa.StructArray.from_arrays(columns, ["window", "check", "start"])
        return pa.ListArray.from_arrays(np.cumsum([len(x) for x in starts]).astype(np.int32), rows)

    return of


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """The values of ``key`` found in two or more documents, with the first of these."""
    return (rows.groupBy(*key).agg(F.min("owner").alias("first_id"), F.max("owner").alias("last"))
            .where("first_id < last").select(*key, "first_id"))


def rows_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows that ``wanted`` holds too, found without a shuffle of ``rows``.

    Every task gets a map of the files with one bit for each row, so a billion rows take 125 MB.
    """
    place = lambda: (F.col(f"{ROW}.file").alias("__file"), F.expr(f"{ROW}.at div {MAP_BITS}").alias("__block"))
    bit = F.col(f"{ROW}.at") % MAP_BITS
    maps = (wanted.select(*place(), bit.alias("bit")).repartition("__file", "__block")
            .groupBy("__file", "__block").agg(F.bitmap_construct_agg("bit").alias("__map")))
    byte = F.conv(F.hex(F.substring("__map", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (rows.select("*", *place()).join(F.broadcast(maps), ["__file", "__block"])
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that occur in two or more documents: ``__row, doc_id, start, end, first_id``.

    ``start`` and ``end`` count words from 0, end exclusive.  ``first_id`` is the document
    that the passage stays in when repeats are removed: where it equals ``doc_id``, this is
    the first occurrence.
    """
    rows = numbered(documents)
    owner = F.coalesce("doc_id", F.lit(LAST)).alias("owner")
    chunked = rows.select(ROW, owner, F.explode(_chunks(min_words)(text_of())).alias("chunk"))
    wanted = (chunked.join(_shared(chunked, "chunk").select("chunk"), "chunk").groupBy(ROW, "owner")
              .agg(F.collect_list("chunk").alias("chunks")))
    # Once written, a plain number tells texts apart in fewer bytes than their identity.
    wanted = stored(wanted.withColumn("text_no", F.monotonically_increasing_id()), "chunks")
    windows = (rows_among(rows.select(ROW, text_of().alias("text")), wanted).join(wanted, ROW)
               .select("text_no", "owner", F.explode(_windows(min_words)("text", "chunks")).alias("w"))
               .select("text_no", "owner", "w.*"))
    # Neighbouring windows with the same origin are one passage.
    island = F.col("start") - F.row_number().over(W.partitionBy("text_no", "first_id").orderBy("start"))
    shared = windows.drop("owner").join(_shared(windows, "window", "check"), ["window", "check"])
    passages = (shared.withColumn("island", island).groupBy("text_no", "first_id", "island")
                .agg(F.min("start").alias("start"), (F.max("start") + min_words).alias("end"))
                .join(wanted.select("text_no", ROW, "owner"), "text_no"))
    unset = lambda column: F.nullif(F.col(column), F.lit(LAST))
    return passages.select(ROW, unset("owner").alias("doc_id"), "start", "end", unset("first_id").alias("first_id"))


def drop_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``kept_text``: the text without passages that an earlier document holds.

    White space around a removed passage stays on its left side.
    """
    rows = numbered(documents)
    later = repeated_passages(rows, min_words).where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    spans = later.groupBy(ROW).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__gone"))
    joined = rows.join(spans, ROW, "left")
    return joined.select(*documents.columns, F.when(F.col("__gone").isNull(), text_of())
                         .otherwise(_cut(text_of(), F.col("__gone"))).alias("kept_text"))


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), spans.to_pylist()):
        if gone:
            words = [m.span() for m in re.finditer(WORD, text)]
            parts, at = [], 0
            for span in gone:
                parts.append(text[at:words[span["start"]][0]])
                at = max(at, words[span["end"]][0] if span["end"] < len(words) else len(text))
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())
