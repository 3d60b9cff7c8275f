"""Joins in time: an interval join of two streams or tables, and the latest earlier row.

Interval join:

Rows ``a`` and ``b`` pair when their keys are equal and
``b.t + lower <= a.t <= b.t + upper`` (both ends included).

A plain key join sends every row of a frequent key (here about a fifth of all lines) to
one task.  The time condition bounds which rows can pair, so both sides also carry a
time bucket of ``bucket_s`` seconds: ``a`` its own bucket, ``b`` each bucket its
matching ``a`` rows can fall in (one or two for buckets at least as wide as the
interval).  The join key (key, bucket) spreads a hot key over time, and on streams the
inclusive time condition still lets watermarks evict join state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.common import floor_div

MICROS = 1_000_000
LAST = (1 << 63) - 1


def interval_join(a: DataFrame, b: DataFrame, key_a: str, key_b: str, t_a: str, t_b: str,
                  lower_s: float = 0, upper_s: float = 3, bucket_s: int | None = None) -> DataFrame:
    """Inner join on equal keys with ``t_b + lower <= t_a <= t_b + upper``."""
    bucket_s = bucket_s or max(1, int(upper_s - lower_s) + 1)
    bucket_us = bucket_s * MICROS
    a_b = a.withColumn("_bucket_a", floor_div(F.unix_micros(F.col(t_a)), bucket_us))
    # Times near the largest timestamp are legal, so nothing is added to them unchecked.
    shifted = lambda seconds: F.coalesce(F.try_add(F.unix_micros(F.col(t_b)), F.lit(int(seconds * MICROS))), F.lit(LAST))
    lo, hi = floor_div(shifted(lower_s), bucket_us), floor_div(shifted(upper_s), bucket_us)
    b_b = b.withColumn("_bucket_b", F.explode(F.sequence(lo, hi)))

    def not_before(later: str, earlier: str, seconds: float) -> Column:
        """``later >= earlier + seconds``, with the distance taken from one side instead of added to the other."""
        shift = lambda column, by: F.col(column) + F.expr(f"INTERVAL {by} SECONDS")
        return (F.col(later) >= shift(earlier, seconds)) if seconds <= 0 else (shift(later, -seconds) >= F.col(earlier))

    cond = ((F.col(key_a) == F.col(key_b)) & (F.col("_bucket_a") == F.col("_bucket_b"))
            & not_before(t_a, t_b, lower_s) & not_before(t_b, t_a, -upper_s))
    return a_b.join(b_b, cond, "inner").drop("_bucket_a", "_bucket_b")


def latest_before(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: str,
                  newest: list[str], block_s: int = 60) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` that has its key and is not younger.

    Adds ``latest``, a struct of the ``newest`` columns of ``right``, or null.  The first of
    these is the time of ``right``, the next ones decide ties (the largest wins).

    Both sides are merged in time order, so nothing is paired.  A frequent key is cut into
    blocks of ``block_s`` seconds: a window inside each block finds the latest row there, and a
    window over the few rows that sum up the blocks of a key brings in what earlier blocks hold.
    """
    rows = left.select(F.col(left_key).alias("_key"), F.col(left_time).alias("_at"), F.struct("*").alias("_left"))
    found = right.where(F.col(right_key).isNotNull()).select(
        F.col(right_key).alias("_key"), F.col(newest[0]).alias("_at"), F.struct(*newest).alias("_right"))
    merged = rows.unionByName(found, allowMissingColumns=True).withColumn(
        "_block", floor_div(F.unix_micros("_at"), block_s * MICROS))
    up_to_here = (Window.partitionBy("_key", "_block").orderBy("_at", F.col("_left").isNotNull())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = merged.withColumn("_near", F.max("_right").over(up_to_here)).where(F.col("_left").isNotNull())
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (merged.groupBy("_key", "_block").agg(F.max("_right").alias("_last"))
               .select("_key", "_block", F.max("_last").over(earlier).alias("_carry")))
    return (scanned.join(carried, ["_key", "_block"], "left")
            .select("_left.*", F.coalesce("_near", "_carry").alias("latest")))
