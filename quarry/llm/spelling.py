"""Spelling variants: words one edit apart, the rarer form pointing to the commoner one.

Two words are near if inserting, deleting or replacing one character turns one into the other.
Then their common beginning and common end together are as long as the longer word less one,
which is tested for many words at once on padded matrices of code points: one matrix with the
words from their first character on, one from their last.

Not every pair of words is tested.  One edit leaves either the first or the second half of a word
as it was, so words are compared with those that share a half.  The words that share one form a
tile; a half that very many words share is cut into blocks, and every two blocks are a tile.  Small
tiles travel together.  Each near pair is found in exactly one tile.

A word's form is its commonest near word (ties: the first in code-point order) if that is at least
``times_commoner`` times as common; its root is the end of the chain of forms.

Words are runs of Latin letters with A-Z in lower case.  Words under ``min_chars`` characters or
``min_count`` occurrences are left out.  Null and empty texts have no words, repeated rows count
again, other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_of

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
TIMES_COMMONER = 2
# Most words of a tile that is not cut into blocks, words that travel together, and cells compared at once.
BLOCK = 1024
BUNDLE = 100_000
CELLS = 4_000_000

NEAR = "word string, near string, near_n bigint"


def word_frequencies(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and common enough."""
    runs = documents.select(F.explode(F.regexp_extract_all(text_of(), F.lit(LETTERS), F.lit(0))).alias("run"))
    words = runs.where(F.length("run") >= min_chars).groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def halves(words: DataFrame) -> DataFrame:
    """The halves by which each word meets near ones: ``word, n, shorter, side, half``.

    ``shorter`` is the length of the shorter word of the pairs to be found: the word's own
    length, or one less where it is the longer word itself.
    """
    length = F.length("word")
    cut = F.floor(F.col("shorter") / 2).cast("int")
    each = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    sides = F.array(F.struct(F.lit(False).alias("end"), F.substring("word", F.lit(1), cut).alias("half")),
                    F.struct(F.lit(True).alias("end"), F.right("word", F.col("shorter") - cut).alias("half")))
    return each.select("word", "n", "shorter", F.inline(sides))


def _aligned(words: list[str], width: int, end: bool) -> np.ndarray:
    """One row of code points for each word, eight to a number; ``end`` starts at the last character."""
    padded = "".join([(w[::-1] if end else w).ljust(width, "\0") for w in words])
    return np.frombuffer(padded.encode("latin-1"), "<u8").reshape(len(words), width // 8)


def _in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each two rows."""
    length = 0
    for column in reversed(range(a.shape[1])):
        differ = a[:, column] ^ b[:, column]
        equal = (np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3).astype(np.int32)  # characters before the lowest differing bit
        length = np.where(equal == 8, 8 + length, equal)
    return length


def near_pairs(words: list[str], shorter: int, tile: np.ndarray, block: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
    """Near pairs ``a, b`` within the tiles, given in order; all words are ``shorter`` or one longer.

    ``block`` is 0 for all words of a tile in which every two are compared, otherwise only
    words of different blocks are.
    """
    lengths = np.array([len(w) for w in words])
    width = shorter + 8 - shorter % 8
    from_start, from_end = _aligned(words, width, False), _aligned(words, width, True)
    step = max(1, CELLS // width)
    apart = 1
    at = np.arange(len(words) - 1)
    while len(at := at[at + apart < len(words)]) and len(at := at[tile[at] == tile[at + apart]]):
        wanted = at[((lengths[at] == shorter) | (lengths[at + apart] == shorter))
                    & ((block[at] == 0) | (block[at] != block[at + apart]))]
        for i in range(0, len(wanted), step):
            a, b = wanted[i:i + step], wanted[i:i + step] + apart
            begin = _in_common(from_start[a], from_start[b])
            near = begin + _in_common(from_end[a], from_end[b]) >= np.maximum(lengths[a], lengths[b]) - 1
            # Pairs with an equal first half are found by that half alone.
            near &= ~end[a] | (begin < shorter // 2)
            if near.any():
                yield a[near], b[near]
        apart += 1


def _compare(rows: pa.Table) -> pa.Table:
    """Near words within a bundle of tiles, each pair in both directions."""
    rows = rows.sort_by([("shorter", "ascending"), ("tile", "ascending"), ("word", "ascending")])
    shorter = rows["shorter"].to_numpy()
    out = []
    for low, high in zip(*(lambda c: (c[:-1], c[1:]))(np.append(np.flatnonzero(np.diff(shorter, prepend=-1)), len(shorter)))):
        own = rows.slice(low, high - low).combine_chunks()
        tile = own["tile"].combine_chunks().dictionary_encode().indices.to_numpy()
        for a, b in near_pairs(own["word"].to_numpy().tolist(), int(shorter[low]), tile, own["block"].to_numpy(),
                               own["end"].to_numpy()):
            for x, y in ((a, b), (b, a)):
                found = own.take(y)
                out.append(pa.table({"word": own["word"].take(x), "near": found["word"], "near_n": found["n"]}))
    empty = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]).empty_table()
    return pa.concat_tables([empty, *[t.cast(empty.schema) for t in out]])


def near_words(words: DataFrame) -> DataFrame:
    """All near pairs of ``words(word, n)`` in both directions: ``word, near, near_n``."""
    half = ["shorter", "end", "half"]
    parts = stored(halves(words), "halves")
    sizes = parts.groupBy(*half).agg(F.count("*").alias("size"), F.min(F.length("word")).alias("least"))
    # Where all words are longer than the shorter length, no pair is to be found.
    met = parts.join(sizes.where("size > 1 and least = shorter"), half)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.when(blocks > 1, F.pmod(F.xxhash64("word"), blocks).cast("int") + 1).otherwise(0)
    split = met.withColumn("own", own).select(
        "*", F.explode(F.when(F.col("own") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), blocks))).alias("other"))
    # A block compared with itself is like a tile that is not cut.
    placed = split.select(
        "word", "n", "shorter", "end", F.when(F.col("own") == F.col("other"), 0).otherwise(F.col("own")).alias("block"),
        F.concat_ws(" ", "half", F.col("end").cast("string"), F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    rows = stored(placed, "tiles")
    bundles = max(1, rows.count() // BUNDLE)
    bundle = F.pmod(F.xxhash64("shorter", "tile"), F.lit(bundles))
    return rows.groupBy(bundle.alias("bundle")).applyInArrow(_compare, NEAR)


def ends_of_chains(forms: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, form`` without circles, by following twice as many links each time."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("far"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("far", "root").alias("root"), F.col("far").isNotNull().alias("moved")), "roots")
    return links.select("word", "root")


def spelling_variants(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      times_commoner: int = TIMES_COMMONER) -> DataFrame:
    """One row for each word: ``word, form, root, n, n_near, form_n``.

    ``n_near`` is the number of near words; ``form`` and ``form_n`` are null where no near word
    is common enough, and ``root`` is then the word itself.
    """
    words = stored(word_frequencies(documents, min_chars, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.n") >= times_commoner * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.word")).alias("form"),
        F.when(common, -F.col("best.n")).alias("form_n")), "forms")
    roots = ends_of_chains(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
