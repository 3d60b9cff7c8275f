"""Near-duplicate detection with bottom-k sketches.

A document is the set of its distinct five-word shingles, A-Z in lower case; a text of
fewer words is one shingle, a text without words an empty set that resembles nothing.
Two documents are linked when their sets overlap by ``similarity`` (Jaccard) or more, and
documents that links connect form a group.

1. One hash function orders all shingles, and the ``SKETCH`` smallest hashes of a document
   are its sketch.  Documents with equal sets are one class from here on.
2. Inverted lists bring together the classes that retain the same value.  Lists of at most
   ``SHORT`` classes give pairs directly; a pair goes on if the smallest values of the
   union of both sketches agree often enough.
3. Values in more classes than that come from passages found everywhere or from very
   large groups of copies.  Linked classes that share no rarer value have mostly such values
   in their sketches and share one of the first ``LEADS`` of them, so only these are
   listed.  A list is cut into blocks, and tasks compare two blocks at a time and return
   links that connect what belongs together, not all pairs.
4. Every link is confirmed on the full sets.

A linked pair is missed only if its sketches agree far below expectation (under 40 % where
75 % are expected) or all ``LEADS`` leading values differ: under one pair in 100,000 at the
very threshold, fewer above it.

Null texts count as empty.  An empty table gives no rows.  Ids may be null or repeated;
a group without any id has a null ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.byte_ranges import Words, range_hashes, text_slices
from quarry.llm.common import ROW, numbered, stored, text_of
from quarry.llm.components import connected_components

WORDS = 5
SIMILARITY = 0.75
SKETCH = 48
SHORT = 32
LEADS = 10
BLOCK = 512


def shingle_sets(texts: list[str], width: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    n = len(words.starts)
    last = np.minimum(np.arange(n) + width - 1, n - 1)
    hashes = range_hashes(words.data, words.starts, words.ends[last]).view(np.int64) if n else np.zeros(0, np.int64)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            yield np.unique(hashes[a:b - width + 1])
        elif b > a:
            yield range_hashes(words.data, words.starts[a:a + 1], words.ends[b - 1:b]).view(np.int64)
        else:
            yield hashes[:0]


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *arrays]))


_PROFILE = T.StructType().add("n", "long").add("key", "long").add("sketch", T.ArrayType(T.LongType()))


@F.arrow_udf(_PROFILE)
def _profile(texts: pa.Array) -> pa.Array:
    sets = [s for part in text_slices(texts) for s in
            ((len(x), x[:SKETCH], x.view(np.uint64)) for x in shingle_sets(part))]
    # Equal sets have equal keys: a hash of the sorted members.
    keys = [int(range_hashes(x.view(np.uint8), np.array([0]), np.array([8 * n])).view(np.int64)[0]) if n else 0
            for n, _, x in sets]
    return pa.StructArray.from_arrays(
        [pa.array([n for n, _, _ in sets], pa.int64()), pa.array(keys, pa.int64()), _long_lists([s for _, s, _ in sets])],
        ["n", "key", "sketch"])


@F.arrow_udf(T.ArrayType(T.LongType()))
def _full_set(texts: pa.Array) -> pa.Array:
    return _long_lists([s for part in text_slices(texts) for s in shingle_sets(part)])


def _union_agreement(a: Column, b: Column) -> Column:
    """Estimated similarity: the share of common values among the smallest of the union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, F.least(F.lit(SKETCH), F.greatest(F.size(a), F.size(b))))
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _block_links(similarity: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """Links among the classes of two blocks, enough of them to connect every group."""
        block = block.drop_duplicates("key").sort_values("key", ignore_index=True)
        sizes = block["members"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(block)), sizes)
        _, value, times = np.unique(np.concatenate(block["members"].to_list()), return_inverse=True, return_counts=True)
        common = times[value] > 1
        owner, value = owner[common], value[common]
        order = np.argsort(value, kind="stable")
        owner, value = owner[order], np.unique(value[order], return_inverse=True)[1]
        shared = np.zeros((len(block), len(block)), np.float32)
        width = 4096
        for low in range(0, int(value[-1]) + 1 if len(value) else 0, width):
            a, b = np.searchsorted(value, [low, low + width])
            held = np.zeros((len(block), width), np.float32)
            held[owner[a:b], value[a:b] - low] = 1
            shared += held @ held.T
        linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        key, links = block["key"].to_numpy(), []
        left = np.ones(len(block), bool)
        while left.any():  # one tree per group, walked in breadth
            front = np.zeros(len(block), bool)
            front[left.argmax()] = True
            left &= ~front
            while front.any():
                at = np.flatnonzero(front)
                reached = linked[at] & left
                new = reached.any(axis=0)
                links += zip(key[at[reached[:, new].argmax(axis=0)]].tolist(), key[new].tolist())
                left &= ~new
                front = new
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _sets(rows: DataFrame, classes: DataFrame, keys: DataFrame) -> DataFrame:
    """Full shingle sets, ``key, members``, of the classes named in ``keys``."""
    wanted = classes.join(keys, "key", "left_semi").select("key", F.col("row").alias(ROW))
    texts = rows.select(ROW, text_of().alias("text")).join(wanted, ROW)
    return stored(texts.select("key", _full_set("text").alias("members")), "sets")


def least_agreement(similarity: float) -> float:
    """Agreement of two sketches from which their texts are compared: 5.6 standard errors below the threshold."""
    return similarity - 5.6 * (similarity * (1 - similarity) / SKETCH) ** 0.5


def class_links(rows: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between classes that connect every group of near duplicates."""
    values = classes.select("key", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    listed = stored(values.join(shared, "value"), "lists")

    short = listed.where(F.col("classes") <= SHORT).select("value", "key")
    pairs = (short.withColumnRenamed("key", "a").join(short.withColumnRenamed("key", "b"), "value")
             .where("a < b").select("a", "b").distinct())
    sketches = classes.select("key", "sketch")
    side = lambda name: sketches.select(F.col("key").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    alike = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(_union_agreement(F.col("a_sketch"), F.col("b_sketch")) >= least_agreement(similarity)).select("a", "b"), "pairs")

    frequent = listed.where(F.col("classes") > SHORT).groupBy("key").agg(
        F.max("kept").alias("kept"), F.sort_array(F.collect_list(F.struct("value", "classes"))).alias("hot"))
    leads = stored(frequent.where(F.size("hot") >= 0.4 * F.col("kept"))
                   .select("key", F.explode(F.slice("hot", 1, LEADS)).alias("lead"))
                   .select("key", "lead.value"), "leads")

    members = _sets(rows, classes, alike.select(F.col("a").alias("key")).union(alike.select("b")).union(leads.select("key")))
    whole = lambda name: members.select(F.col("key").alias(name), F.col("members").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    confirmed = (alike.join(whole("a"), "a").join(whole("b"), "b")
                 .where(common >= similarity * (F.size("a_set") + F.size("b_set") - common)).select("a", "b"))

    blocks = F.ceil(F.col("listed") / BLOCK).cast("int")
    lengths = leads.groupBy("value").agg(F.count("*").alias("listed"))
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    blocked = (leads.join(lengths, "value").withColumn("own", own).select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .select("key", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
               .join(members, "key"))
    dense = blocked.groupBy("value", "i", "j").applyInPandas(_block_links(similarity), "a long, b long")
    return confirmed.union(dense)


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``__row, doc_id, n_shingles, component_id, kept, first``.

    ``component_id`` is the smallest id of the group and ``kept`` marks its documents;
    ``first`` marks exactly one row of each group, also where ids repeat or are missing.
    """
    rows = numbered(documents)
    profiles = stored(rows.select(ROW, "doc_id", _profile(text_of()).alias("p")).select(ROW, "doc_id", "p.*"), "profiles")
    classes = stored(profiles.where("n > 0").groupBy("key").agg(
        F.min(ROW).alias("row"), F.min_by("sketch", ROW).alias("sketch")), "classes")
    component = connected_components(class_links(rows, classes, similarity))
    grouped = profiles.join(component, profiles.key == component.node, "left")
    # A document without words is a group of its own.
    group = F.struct((F.col("n") == 0).alias("alone"), F.when(F.col("n") == 0, F.col(ROW)).alias("row"),
                     F.coalesce("component", "key").alias("component"))
    labelled = grouped.select(ROW, "doc_id", "n", group.alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col(ROW))
    best = labelled.groupBy("group").agg(F.min(order).alias("best"))
    return labelled.join(best, "group").select(
        ROW, "doc_id", F.col("n").alias("n_shingles"), F.col("best.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        (F.col(ROW) == F.col(f"best.{ROW}")).alias("first"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, all columns, with one row left of each group of near duplicates."""
    rows = numbered(documents)
    dropped = near_duplicate_groups(rows, similarity).where(~F.col("first")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").drop(ROW)
