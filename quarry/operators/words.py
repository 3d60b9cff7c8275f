"""Word counts: whole-table, per file, per window and seeded running totals.

Inputs are text lines; words follow :mod:`quarry.functions.text`.  Counting is a native
aggregate (partial counts per task before the shuffle), so a word that makes up a fifth
of the text costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import explode_words, tokenize
from quarry.operators.windows import pane_of, spread_panes, window_col


def word_counts(lines: DataFrame, line_col: str = "line", by: list[str] | None = None,
                count_col: str = "count") -> DataFrame:
    """``by`` columns, ``word`` and the number of its occurrences."""
    by = by or []
    return explode_words(lines, line_col, keep=by).groupBy(*by, "word").agg(F.count("*").alias(count_col))


def seeded_snapshot(counts: DataFrame, seeds: DataFrame, weight: int = 1) -> DataFrame:
    """``word, total`` = seed (0 if none) + weight * occurrences, for seen and seeded words."""
    joined = counts.select("word", F.col("count").alias("_n")).join(
        seeds.select("word", F.col("total").alias("_seed")), "word", "full")
    total = F.coalesce(F.col("_seed").cast("long"), F.lit(0)) + F.lit(weight) * F.coalesce(F.col("_n"), F.lit(0))
    return joined.select("word", total.alias("total"))


def occurrences(lines: DataFrame) -> DataFrame:
    """``file_time, line_id, position, word`` for every word of the lines."""
    return tokenize(lines, id_cols=["file_time", "line_id"])


def seeded_running_totals(lines: DataFrame, seeds: DataFrame, weight: int = 1,
                          block_lines: int = 1 << 16) -> DataFrame:
    """One row per word occurrence with its running total: ``line_id, position, word, total``."""
    return running_totals(occurrences(lines), seeds, weight, block_lines).drop("file_time")


def running_totals(occ: DataFrame, seeds: DataFrame, weight: int = 1, block_lines: int = 1 << 16) -> DataFrame:
    """``file_time, line_id, position, word, total`` for occurrences of words.

    Occurrences are ordered by (file_time, line_id, position).  The k-th occurrence of a
    word gets ``seed + weight * k``.  A frequent word may make up a fifth of all text and
    one file may hold a third of all lines, so the rank is a two-level prefix count rather
    than one window per word: occurrences are counted per block of (word, file_time,
    ``block_lines`` consecutive line ids), a window over the small table of block counts
    of a word gives each block its offset, and a window inside each block ranks the
    occurrences there.  No task holds more than one block of one word.
    """
    occ = occ.withColumn("_lines", F.floor(F.col("line_id") / F.lit(block_lines)).cast("long"))
    block = Window.partitionBy("word", "file_time", "_lines")
    ranked = (occ.withColumn("_k", F.row_number().over(block.orderBy("line_id", "position")))
              .withColumn("_n", F.count("*").over(block)))
    per_block = ranked.groupBy("word", "file_time", "_lines").agg(F.max("_n").alias("_n"))
    before = (Window.partitionBy("word").orderBy("file_time", "_lines")
              .rowsBetween(Window.unboundedPreceding, -1))
    # Seeds meet the few blocks of a word, not its occurrences.
    start = F.coalesce(F.col("_seed").cast("long"), F.lit(0))
    offsets = (per_block.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .join(seeds.select("word", F.col("total").alias("_seed")), "word", "left")
               .select(F.col("word").alias("_w"), F.col("file_time").alias("_t"), F.col("_lines").alias("_l"),
                       (start + F.lit(weight) * F.col("_before")).alias("_start")))
    # Null-safe keys keep both branches alike, so they share one shuffle.
    on = (F.col("word").eqNullSafe(F.col("_w")) & F.col("file_time").eqNullSafe(F.col("_t"))
          & F.col("_lines").eqNullSafe(F.col("_l")))
    total = F.col("_start") + F.lit(weight) * F.col("_k")
    return ranked.join(offsets, on).select("file_time", "line_id", "position", "word", total.alias("total"))


def windowed_counts(events: DataFrame, size_s: int = 10, slide_s: int = 5, ts: str = "event_time",
                    key: str = "key") -> DataFrame:
    """``window_start, window_end, word, count`` over event-time windows."""
    if events.isStreaming:
        w = window_col(ts, size_s, slide_s)
        return (events.groupBy(w.alias("w"), F.col(key).alias("word")).agg(F.count("*").alias("count"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "word", "count"))
    panes = (events.groupBy(pane_of(ts, size_s, slide_s).alias("_pane"), F.col(key).alias("word"))
             .agg(F.count("*").alias("count")))
    return (spread_panes(panes, size_s, slide_s).groupBy("window_start", "window_end", "word")
            .agg(F.sum("count").alias("count")))
