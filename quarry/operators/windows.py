"""Time windows over a timestamp column.

Sliding windows of ``size`` every ``slide`` cover each row ``size / slide`` times.
Expanding rows before aggregating (what ``window()`` does) multiplies the rows that are
hashed by that factor.  For batch input this module aggregates first into *panes* – the
largest intervals that never straddle a window boundary – and only then spreads each
pane's partial result to the windows that contain it.  Where nearly every row has a pane of its
own, as with many users or urls, spreading panes would multiply the rows again.  So totals
per key are kept as running sums over the panes in time order (:func:`window_totals`), and
rows for single windows only arise after the last shuffle.

Windows are ``[start, start + size)`` with ``start = offset + k * slide`` for integer k
(times in seconds since the epoch).
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.common import floor_div

MICROS = 1_000_000

# Windows in a row whose running sums one group keeps: a key seen for years is spread over many groups.
RUN = 2000


def window_col(ts: str, size_s: int, slide_s: int | None = None, offset_s: int = 0) -> Column:
    """Spark's ``window()`` struct for the same window family (used on streams)."""
    slide_s = slide_s or size_s
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds",
                    f"{offset_s % slide_s} seconds")


def pane_length(size_s: int, slide_s: int, offset_s: int = 0) -> int:
    return gcd(gcd(size_s, slide_s), offset_s % slide_s) if offset_s % slide_s else gcd(size_s, slide_s)


def pane_of(ts: str, size_s: int, slide_s: int, offset_s: int = 0) -> Column:
    """Pane number (BIGINT) of each row's timestamp."""
    pane_us = pane_length(size_s, slide_s, offset_s) * MICROS
    return floor_div(F.unix_micros(F.col(ts)) - F.lit(offset_s * MICROS), pane_us)


def _windows_of(pane_col: str, size_s: int, slide_s: int, offset_s: int) -> tuple[Column, Column]:
    """The first and the last window that hold a pane, as numbers k."""
    pane = pane_length(size_s, slide_s, offset_s)
    start = F.col(pane_col) * F.lit(pane)               # seconds after the offset
    # window k covers [k*slide, k*slide + size); the pane [start, start + pane) fits when
    # k*slide <= start and k*slide + size >= start + pane.
    return -floor_div(F.lit(size_s) - pane - start, slide_s), floor_div(start, slide_s)


def _bounds(k: str, size_s: int, slide_s: int, offset_s: int) -> list[Column]:
    start = (F.col(k) * F.lit(slide_s) + F.lit(offset_s)) * F.lit(MICROS)
    return [F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + F.lit(size_s * MICROS)).alias("window_end")]


def spread_panes(panes: DataFrame, size_s: int, slide_s: int, offset_s: int = 0,
                 pane_col: str = "_pane") -> DataFrame:
    """Replace ``pane_col`` by ``window_start, window_end`` of every window holding the pane."""
    rest = [c for c in panes.columns if c != pane_col]
    spread = panes.select(*rest, F.explode(F.sequence(*_windows_of(pane_col, size_s, slide_s, offset_s))).alias("_k"))
    return spread.select(*_bounds("_k", size_s, slide_s, offset_s), *rest)


def window_totals(panes: DataFrame, keys: list[str], sums: list[str], size_s: int, slide_s: int, offset_s: int = 0,
                  pane_col: str = "_pane") -> DataFrame:
    """``window_start, window_end``, ``keys`` and the totals of ``sums``: one row per key and window with a pane of it.

    A pane adds its counts at its first window and takes them back after its last one.  The
    running sum of these changes is the total of each window up to the next change.
    """
    first, last = _windows_of(pane_col, size_s, slide_s, offset_s)
    placed = panes.select(*keys, *sums, first.alias("_first"), (last + 1).alias("_end"))
    runs = F.sequence(floor_div(F.col("_first"), RUN), floor_div(F.col("_end") - 1, RUN))
    group = [*keys, "_run"]
    dealt = placed.select("*", F.explode(runs).alias("_run")).repartition(*group)
    change = lambda k, sign: F.struct(k.alias("_k"), F.lit(sign).cast("long").alias("_panes"),
                                      *[(F.col(c) * sign).alias(f"_{c}") for c in sums])
    changes = dealt.select(*group, F.inline(F.array(
        change(F.greatest("_first", F.col("_run") * RUN), 1), change(F.least("_end", (F.col("_run") + 1) * RUN), -1))))
    in_order = Window.partitionBy(*group).orderBy("_k")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(*keys, "_k", F.lead("_k").over(in_order).alias("_next"), F.sum("_panes").over(so_far).alias("_panes"),
                            *[F.sum(f"_{c}").over(so_far).alias(c) for c in sums])
    lasting = totals.where("_panes > 0 and _next > _k")
    each = lasting.select(*keys, *sums, F.explode(F.sequence(F.col("_k"), F.col("_next") - 1)).alias("_k"))
    return each.select(*_bounds("_k", size_s, slide_s, offset_s), *keys, *sums)


def tumbling_start(ts: str, size_s: int) -> Column:
    """Start of the tumbling window of ``size_s`` seconds holding ``ts``."""
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(floor_div(us, size_s * MICROS) * F.lit(size_s * MICROS))
