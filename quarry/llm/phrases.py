"""Phrase collocation mining with stripes.

A text is cut into pieces at punctuation and line breaks, and each piece into words.  Every
prefix of up to ``max_words - 1`` words, the empty one included, keys a stripe: a counter of
the words that follow it.  Each task builds the stripes of its texts, the shuffle brings equal
prefixes together, and their stripes are added up word by word.  The merged stripes give all
that the scores need: the counter of the empty prefix counts the words, that of ``new`` the
phrases ``new york`` and ``new moon``, and the largest entry of ``new york`` tells how often the
longer phrases occur that may absorb it.

A phrase is scored by its weakest cut: how often its two parts occur together, squared, over
the product of their own counts, in millionths.  It is left out if a phrase one word longer that
is frequent itself makes up ``absorbed`` percent of its occurrences; still longer phrases are
never more frequent than that one.

Stripes of short prefixes are long, and a word may follow a third of all others.  So they are cut
into parts by a hash of the next word, more parts the shorter the prefix, and no task holds the
stripe of a common word whole.  Most stripes have a single entry, so they travel as lines of text,
many in a row, which takes a fraction of the space of one row each.  All counting is exact.

Null and empty texts have no words, a null language is ``und``.  Repeated rows count again, ids
and other columns are ignored, and an empty table gives no rows.  A very long text is counted by
one task, which takes memory for about forty times its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.byte_ranges import mixed, range_hashes, string_bytes
from quarry.llm.common import stored, text_of

MAX_WORDS = 3
MIN_COUNT = 10
ABSORBED = 50
TOP = 2000
# Groups in which the phrases of a language are ranked first.
GROUPS = 64
# Characters whose stripes are built together.
SLICE = 8_000_000
# Entries of stripes that are written as text together.
ENTRIES = 100_000

# Each line of ``stripes`` is a prefix and, after tabs, the words that follow it with their counts.
BUNDLES = "lang string, bundle int, stripes string"

# Class of each byte: 0 in words, 1 between words, 2 between pieces.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 32]] = 1
_CLASS[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def parts(length: int) -> int:
    """Into how many parts the stripe of a prefix of ``length`` words is cut."""
    return max(1, 4096 >> 4 * length)


def words_of(texts: list[str]) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words of the texts in lower case, the piece that each is in and its text's number."""
    raw = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
    kind = _CLASS[raw]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0))).astype(np.int32)
    starts, ends = edges[::2].copy(), edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[inside]]))
    piece = np.searchsorted(np.flatnonzero(kind == 2).astype(np.int32), starts).astype(np.int32)
    bounds = np.cumsum([len(t.encode()) + 1 for t in texts], dtype=np.int32)
    return words, piece, np.searchsorted(bounds, starts, side="right").astype(np.int32)


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _joined(strings: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    """The strings between each two bounds as one."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), strings), _text(separator))


def _groups(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))


def build_stripes(langs: list[str], texts: list[str], max_words: int, bundles: int) -> Iterator[pa.RecordBatch]:
    """The stripes of some texts, one row for each prefix length, language and bundle."""
    words, piece, text = words_of(texts)
    coded = words.dictionary_encode()
    word, spelt = coded.indices.to_numpy(), coded.dictionary.cast(pa.large_string())
    size = max(1, len(spelt))
    word_hash, named = _hashes(coded.dictionary), pa.array(langs).dictionary_encode()
    # Each position starts with the empty prefix of its language.
    at, prefix = np.arange(len(word), dtype=np.int32), named.indices.to_numpy()[text]
    lang, prefix_hash = np.arange(len(named.dictionary), dtype=np.int32), _hashes(named.dictionary)
    prefix_text = pa.array([""] * len(lang), pa.large_string())
    del words, coded, text
    for length in range(max_words):
        if length:  # the next word has to be in the same piece
            fits = at + length < len(word)
            fits[fits] = piece[at[fits] + length] == piece[at[fits]]
            at, prefix = at[fits], prefix[fits]
        pairs = prefix.astype(np.int64) * size + word[at + length]
        if length + 1 < max_words:
            found, prefix, times = np.unique(pairs, return_inverse=True, return_counts=True)
            prefix = prefix.astype(np.int32)
        else:
            found, times = np.unique(pairs, return_counts=True)
        del pairs
        owner, following, times = (column.astype(np.int32) for column in (found // size, found % size, times))
        del found
        yield from _packed(named.dictionary, lang, prefix_text, prefix_hash, spelt, word_hash, owner, following, times,
                           parts(length), bundles)
        if length + 1 < max_words:
            next_words = spelt.take(following)
            prefix_text = (pc.binary_join_element_wise(prefix_text.take(owner), next_words, _text(" ")) if length else next_words)
            lang, prefix_hash = lang[owner], mixed(prefix_hash[owner] ^ word_hash[following])


def _packed(names: pa.StringArray, lang: np.ndarray, prefix_text: pa.Array, prefix_hash: np.ndarray, spelt: pa.Array,
            word_hash: np.ndarray, owner: np.ndarray, following: np.ndarray, times: np.ndarray, cut: int,
            bundles: int) -> Iterator[pa.RecordBatch]:
    """Entries as lines of text: prefix ``owner`` is followed ``times`` times by the word ``following``.

    Only the text of about ``ENTRIES`` entries is in memory at once.
    """
    part = (word_hash[following] % np.uint64(cut)).astype(np.int32)
    bundle = (mixed(prefix_hash[owner] + part.astype(np.uint64)) % np.uint64(bundles)).astype(np.int64) + lang[owner] * np.int64(bundles)
    order = np.lexsort((part, owner, bundle))
    rows = _groups(bundle[order])
    # A block ends at the first row that ends ENTRIES entries or more after the block before.
    blocks = np.unique(np.append(np.searchsorted(rows, np.arange(0, len(order), ENTRIES)), len(rows) - 1))
    for first, last in zip(blocks[:-1], blocks[1:]):
        some = order[rows[first]:rows[last]]
        stripe = _groups(owner[some] * np.int64(cut) + part[some])
        heads = some[stripe[:-1]]
        entries = pc.binary_join_element_wise(spelt.take(following[some]), pa.array(times[some]).cast(pa.large_string()), _text(" "))
        lines = pc.binary_join_element_wise(prefix_text.take(owner[heads]), _joined(entries, stripe, "\t"), _text("\t"))
        packed = _groups(bundle[heads])
        which = bundle[heads[packed[:-1]]]
        yield pa.RecordBatch.from_arrays(
            [names.take(which // bundles), pa.array(which % bundles, pa.int32()), _joined(lines, packed, "\n").cast(pa.string())],
            ["lang", "bundle", "stripes"])


def _hashes(strings: pa.StringArray) -> np.ndarray:
    if not len(strings):
        return np.zeros(0, np.uint64)
    data, bounds = string_bytes(strings)
    return range_hashes(data, bounds[:-1], bounds[1:])


def _stripes(max_words: int, bundles: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, texts, chars = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                langs.append(lang.as_py())
                texts.append(text.as_py())
                chars += len(texts[-1])
                if chars >= SLICE:
                    yield from build_stripes(langs, texts, max_words, bundles)
                    langs, texts, chars = [], [], 0
        if texts:
            yield from build_stripes(langs, texts, max_words, bundles)

    return run


def phrase_counts(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, times``: every word, and the phrases found ``min_count`` times or more."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_of().alias("text"))
    # One bundle for each task of the next stage.
    bundles = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(_stripes(max_words, bundles), BUNDLES).repartitionById(bundles, "bundle")
    stripes = packed.select("lang", "bundle", F.explode(F.split("stripes", "\n")).alias("stripe"))
    fields = stripes.select("lang", "bundle", F.split("stripe", "\t").alias("fields"))
    entries = fields.select("lang", "bundle", F.col("fields")[0].alias("prefix"),
                            F.explode(F.slice("fields", 2, F.size("fields") - 1)).alias("entry"))
    # The entries are added up where the shuffle has brought the stripes.
    merged = (entries.groupBy("lang", "bundle", "prefix", F.substring_index("entry", " ", 1).alias("word"))
              .agg(F.sum(F.substring_index("entry", " ", -1).cast("long")).alias("times")))
    first = F.col("prefix") == ""
    return merged.where(first | (F.col("times") >= min_count)).select(
        "lang", F.when(first, F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word")).alias("phrase"),
        F.when(first, 1).otherwise(F.regexp_count("prefix", F.lit(" ")) + 2).alias("words"), "times")


def _first_words(phrase: Column, n: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), n)


def _last_words(phrase: Column, n: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), -n)


def mine_phrases(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 absorbed: int = ABSORBED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the parts of its weakest cut
    do, and ``n`` the number of all words of the language.  Equal scores are ordered by ``a``,
    then by the phrase.
    """
    counts = stored(phrase_counts(documents, max_words, min_count), "phrases")
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("times").alias("n"))
    phrases = counts.where("words > 1")

    # Long before short: the largest extension on either side decides what is absorbed.
    ends = F.array(_first_words(F.col("phrase"), F.col("words") - 1), _last_words(F.col("phrase"), F.col("words") - 1))
    longer = (phrases.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    left = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("times"))))

    cuts = left.select("lang", "phrase", "times", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cuts.select("lang", "phrase", F.col("times").alias("a"), "k", _first_words(F.col("phrase"), F.col("k")).alias("head"),
                      _last_words(F.col("phrase"), F.col("words") - F.col("k")).alias("tail"))
    known = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000), exact("l") * exact("r"))
    scored = cut.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score",
                            F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)).alias("group"))
    # The best of each group first, so the last task of a language gets a fixed number of phrases.
    for keys in (["lang", "group"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              "n", "score")
