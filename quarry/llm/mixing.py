"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words.  A document of a source whose target is r
times its size should be taken r times on average: the whole part of r for certain, and
once more with the fractional part as inclusion probability.  Independent draws would
scatter around the target.  The cube method instead moves the probabilities of a few
documents at a time along a direction that changes neither the expected number of
documents nor the expected number of words, until one of them reaches 0 or 1.  Only a few
undecided documents remain; they are drawn last.

A source of any size is dealt into blocks that are balanced on their own.  What a block
leaves undecided, two documents at most, is balanced again with the rest of the source,
level by level.  Draws depend on ids and sizes alone, so reruns agree.

A null text has size 0 and is never taken.  Documents without a source form one source.
An empty table, or one without words, gives a mix without words.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.common import ROW, numbered, stored, text_of, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
BLOCK = 1000
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words of each source: ``source, source_size, n_documents, target``.

    Sources in code point order, null last, take the weights in turn and divide ``share``
    times all words between them.  No target exceeds ``most`` times its source's size; what
    is cut off goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place - 1, F.lit(len(weights))))
    limited = totals.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight.  Words per unit of weight
    # for those that do not: the largest value found when all earlier ones are at theirs.
    fullest_first = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = fullest_first.rowsBetween(W.unboundedPreceding, -1), fullest_first.rowsBetween(0, W.unboundedFollowing)
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    level = limited.withColumn("level", left / F.sum("weight").over(later))
    return level.select("source", "source_size", "n_documents", F.least(
        F.col("most"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def balance(units: list[tuple[float, int]], rng: random.Random, last: bool) -> list[float]:
    """Move the probabilities of ``(probability, size)`` units towards 0 and 1.

    The sums of probabilities and of expected sizes stay; at most two units remain between
    0 and 1.  With ``last`` these are drawn too.
    """
    p = [u[0] for u in units]
    active: list[int] = []

    def move(direction: list[float]) -> None:
        up = min(((1 - p[i]) / d if d > 0 else -p[i] / d) for i, d in zip(active, direction) if d)
        down = min((p[i] / d if d > 0 else (p[i] - 1) / d) for i, d in zip(active, direction) if d)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(active, direction):
            p[i] += step * d
            if p[i] < _EDGE or p[i] > 1 - _EDGE:
                p[i] = float(round(p[i]))
        active[:] = [i for i in active if 0 < p[i] < 1]

    for i, (chance, _) in enumerate(units):
        if not 0 < chance < 1:
            continue
        active.append(i)
        if len(active) == 3:
            a, b, c = (units[k][1] for k in active)
            move([c - b, a - c, b - a] if (a, b) != (b, c) else [1, -1, 0])
    if last:
        while len(active) > 1:
            move([1, -1])
        for i in active:
            p[i] = float(rng.random() < p[i])
    return p


def _balanced(units: DataFrame, level: int, seed: int) -> DataFrame:
    """One level: balance each block of ``source``; ``blocks`` is the source's block count."""

    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["draw", "doc_id", "size"], kind="stable", ignore_index=True)
        rng = random.Random(f"{seed}/{level}/{key[0]}/{key[1]}")
        block["p"] = balance(list(zip(block["p"], block["size"])), rng, bool(block["blocks"].iloc[0] == 1))
        return block

    blocked = units.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(level)), F.col("blocks")))
    return blocked.groupBy("source", "block").applyInPandas(run, blocked.schema).drop("block")


def mix(documents: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    One row per document: ``__row, doc_id, source, size, source_size, target, copies`` with
    sizes and targets in words.  ``documents`` needs ``doc_id``, ``text`` and ``source``.
    """
    rows = numbered(documents)
    sizes = stored(rows.select(ROW, "doc_id", "source", word_count(text_of()).alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sizes.join(targets.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("whole", F.floor(rate + _EDGE).cast("int"))
               .withColumn("p", F.greatest(F.lit(0.0), rate - F.col("whole")))
               .withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed)))
               .withColumn("blocks", F.ceil(F.col("n_documents") / BLOCK)))
    # A document without words changes no total.
    open_now = (F.col("p") > _EDGE) & (F.col("size") > 0)
    decided = [planned.where(~open_now).withColumn("p", F.lit(0.0))]
    units, level = planned.where(open_now), 0
    while True:
        moved = stored(_balanced(units, level, seed), f"balanced{level}")
        undecided = (F.col("p") > 0) & (F.col("p") < 1)
        decided.append(moved.where(~undecided))
        units = moved.where(undecided).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))
        level += 1
        if units.isEmpty():
            break
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out.select(ROW, "doc_id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.col("p").cast("int")).alias("copies"))


def take(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents, all columns, each row as often as the mix takes it."""
    rows = numbered(documents)
    copies = mix(rows, **options).where("copies > 0").select(ROW, F.col("copies").alias("__copies"))
    repeated: Column = F.explode(F.array_repeat(F.lit(1), F.col("__copies")))
    return rows.join(copies, ROW).select("*", repeated.alias("__copy")).drop(ROW, "__copies", "__copy")
