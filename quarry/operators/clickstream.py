"""Page-view metrics over arrival time.

Inputs are decoded views (``quarry.functions.views.decode_views``): ``arrived_at``,
``url``, ``status``, ``zip_code``, ``user_id``.  Batch inputs use pane aggregation (see
:mod:`quarry.operators.windows`); streaming inputs use Spark's ``window()`` so the same
metric can run incrementally with a watermark.

Skew: one crawler owns about a tenth of all views and a few urls dominate.  Every metric
is a native aggregate, so Spark combines rows map-side before the shuffle and a hot key
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.common import floor_div
from quarry.functions.udf import flat_map_rows
from quarry.operators.windows import pane_of, spread_panes, tumbling_start, window_col, window_totals
from quarry.session import ship_by_value

TS = "arrived_at"


def _windowed(df: DataFrame, size_s: int, slide_s: int, offset_s: int, keys: list[str]):
    """(grouped-by-window, is_streaming) helper for the streaming path."""
    w = window_col(TS, size_s, slide_s, offset_s)
    return df.groupBy(w.alias("w"), *keys)


def _unwrap(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c != "w"]
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def views_per_url(views: DataFrame, size_s: int = 1, slide_s: int | None = None,
                  offset_s: int = 0) -> DataFrame:
    """``window_start, window_end, url, views``: views per url per window (tumbling when no slide)."""
    slide_s = slide_s or size_s
    if views.isStreaming:
        return _unwrap(_windowed(views, size_s, slide_s, offset_s, ["url"])
                       .agg(F.count("*").alias("views")))
    panes = (views.groupBy(pane_of(TS, size_s, slide_s, offset_s).alias("_pane"), "url")
             .agg(F.count("*").alias("views")))
    if size_s == slide_s and offset_s == 0:
        return spread_panes(panes, size_s, slide_s)
    return window_totals(panes, ["url"], ["views"], size_s, slide_s, offset_s)


def error_rate_per_zip(views: DataFrame, size_s: int = 30, slide_s: int = 2, offset_s: int = 0,
                       threshold_twentieths: int = 1) -> DataFrame:
    """Share of non-200 views per zip code per window, flagged at 5 %.

    ``flagged`` is ``errors * 20 >= views * threshold_twentieths``: integer arithmetic, so
    exactly one error in twenty is flagged whatever the float rounding.
    """
    is_error = (F.col("status") != 200).cast("long")
    if views.isStreaming:
        counted = _unwrap(_windowed(views, size_s, slide_s, offset_s, ["zip_code"])
                          .agg(F.count("*").alias("views"), F.sum(is_error).alias("errors")))
    else:
        panes = (views.groupBy(pane_of(TS, size_s, slide_s, offset_s).alias("_pane"), "zip_code")
                 .agg(F.count("*").alias("views"), F.sum(is_error).alias("errors")))
        counted = window_totals(panes, ["zip_code"], ["views", "errors"], size_s, slide_s, offset_s)
    return counted.select(
        "window_start", "window_end", "zip_code", "views", "errors",
        (F.col("errors").cast("double") / F.col("views")).alias("error_ratio"),
        (F.col("errors") * 20 >= F.col("views") * threshold_twentieths).alias("flagged"))


def active_users(views: DataFrame, size_s: int = 15, slide_s: int = 2, offset_s: int = 1) -> DataFrame:
    """Exact distinct users per window: ``window_start, window_end, active_users``.

    The default offset of one second makes 15 s windows end on even seconds.  Batch input
    deduplicates (pane, user) first, then (window, user); streams must chain two such
    aggregations under a watermark.
    """
    if views.isStreaming:
        w = window_col(TS, size_s, slide_s, offset_s)
        per_user = views.groupBy(w.alias("w"), "user_id").agg(F.count("*").alias("_n"))
        return _unwrap(per_user.groupBy("w").agg(F.count("*").alias("active_users")))
    panes = views.select(pane_of(TS, size_s, slide_s, offset_s).alias("_pane"), "user_id").distinct()
    return (window_totals(panes, ["user_id"], [], size_s, slide_s, offset_s)
            .groupBy("window_start", "window_end").agg(F.count("*").alias("active_users")))


def active_users_approx(views: DataFrame, size_s: int = 15, slide_s: int = 2, offset_s: int = 1,
                        lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per window from mergeable HLL sketches.

    Each pane keeps one sketch; a window unions the sketches of its panes.  Sketches stay
    in exact coupon mode for small sets, and with ``lg_config_k = 12`` the relative
    standard error is about 1.6 %, so 95 % of windows fall within 5 % and practically
    all within 10 %.  State per window is a few kilobytes whatever the traffic.
    """
    if views.isStreaming:
        w = window_col(TS, size_s, slide_s, offset_s)
        return _unwrap(views.groupBy(w.alias("w")).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("active_users_est")))
    panes = (views.groupBy(pane_of(TS, size_s, slide_s, offset_s).alias("_pane"))
             .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")))
    return (spread_panes(panes, size_s, slide_s, offset_s)
            .groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("active_users_est")))


def known_user_matches(views: DataFrame, known: DataFrame, batch_s: int = 1,
                       per_batch: int = 10) -> DataFrame:
    """Up to ``per_batch`` names of known users seen in each arrival batch.

    Every (view, list entry) pair with equal ``user_id`` is a match.  Views are first
    counted per (batch, user), so the crawler's thousands of views in a batch become one
    row before the join; each counted group then stands for that many matches, of which
    at most ``per_batch`` are needed.  The final per-batch cut sorts only the few
    candidate rows of one batch.
    """
    counted = (views.groupBy(tumbling_start(TS, batch_s).alias("batch_start"), "user_id")
               .agg(F.count("*").alias("_views")))
    entries = known.select("user_id", "name")
    matched = counted.join(entries, "user_id")
    copies = F.sequence(F.lit(1), F.least(F.col("_views"), F.lit(per_batch)))
    exploded = matched.select("batch_start", "user_id", "name", F.explode(copies).alias("_copy"))
    rank = F.row_number().over(Window.partitionBy("batch_start").orderBy("_copy", "user_id", "name"))
    return exploded.select("batch_start", "name", rank.alias("_r")).where(F.col("_r") <= per_batch).drop("_r")


def hourly_url_report(views: DataFrame) -> DataFrame:
    """``hour_start, url, views, errors, users`` per UTC hour and url.

    Hours are cut on epoch time, so the result does not depend on the session time zone.
    """
    return (views.groupBy(tumbling_start(TS, 3600).alias("hour_start"), "url")
            .agg(F.count("*").alias("views"),
                 F.sum((F.col("status") != 200).cast("long")).alias("errors"),
                 F.countDistinct("user_id").alias("users")))


def known_user_views(views: DataFrame, known: DataFrame) -> DataFrame:
    """Views, error views and active seconds per known user over the whole log.

    ``name`` is the smallest non-null name listed for the id.  Views are counted per user and
    second, then per user, and only these totals meet the list, so a crawler's views never
    gather in one task; ids with no views get zeros.
    """
    users = known.groupBy("user_id").agg(F.min("name").alias("name"))
    seconds = views.groupBy("user_id", tumbling_start(TS, 1).alias("_second")).agg(
        F.count("*").alias("views"), F.sum((F.col("status") != 200).cast("long")).alias("errors"))
    stats = seconds.groupBy("user_id").agg(
        F.sum("views").alias("views"), F.sum("errors").alias("errors"), F.count("*").alias("active_seconds"))
    joined = users.join(stats, "user_id", "left")
    return joined.select(
        "user_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("views", "errors", "active_seconds")])


def user_visits(views: DataFrame, silence_s: int = 1800) -> DataFrame:
    """Each user's views grouped into visits that more than ``silence_s`` seconds part.

    Views of one block of ``silence_s`` seconds always belong together, so they are summed up
    before the shuffle, and only these sums are put in order: a crawler costs one row per
    block, however many pages it reads.
    """
    silence_us = silence_s * 1_000_000
    place = F.struct(TS, "seq", "url")
    blocks = views.groupBy("user_id", floor_div(F.unix_micros(TS), silence_us).alias("_block")).agg(
        F.min(place).alias("_first"), F.max(place).alias("_last"), F.count("*").alias("views"),
        F.sum((F.col("status") != 200).cast("long")).alias("errors"))
    in_order = Window.partitionBy("user_id").orderBy("_block")
    pause = F.unix_micros(f"_first.{TS}") - F.unix_micros(F.lag(f"_last.{TS}").over(in_order))
    starts = blocks.withColumn("_new", F.coalesce(pause > silence_us, F.lit(True)).cast("long"))
    visits = starts.withColumn("_visit", F.sum("_new").over(in_order)).groupBy("user_id", "_visit").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("views").alias("views"), F.sum("errors").alias("errors"))
    return visits.select("user_id", F.col(f"_first.{TS}").alias("started_at"), F.col(f"_last.{TS}").alias("ended_at"),
                         "views", "errors", F.col("_first.url").alias("entry_url"), F.col("_last.url").alias("exit_url"))


def page_moves(views: DataFrame, silence_s: int = 1800) -> DataFrame:
    """``url, next_url, moves, share``: where users go from each page; ``next_url`` is null where they leave.

    Views are put in order within blocks of ``silence_s`` seconds; from one block to the next only
    the last and the first view count.  So a crawler's views are spread over many tasks.
    """
    silence_us = silence_s * 1_000_000
    placed = views.withColumn("_block", floor_div(F.unix_micros(TS), silence_us))
    within = Window.partitionBy("user_id", "_block").orderBy(TS, "seq")
    inside = placed.select("url", F.lead("url").over(within).alias("next_url")).where("next_url is not null")
    place = F.struct(TS, "seq", "url")
    blocks = placed.groupBy("user_id", "_block").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    following = F.lead("_first").over(Window.partitionBy("user_id").orderBy("_block"))
    pause = F.unix_micros(F.col(f"_next.{TS}")) - F.unix_micros(F.col(f"_last.{TS}"))
    between = blocks.withColumn("_next", following).select(
        F.col("_last.url").alias("url"), F.when(pause <= silence_us, F.col("_next.url")).alias("next_url"))
    moves = inside.union(between).groupBy("url", "next_url").agg(F.count("*").alias("moves"))
    totals = moves.groupBy("url").agg(F.sum("moves").alias("_all"))
    return moves.join(totals, "url").select("url", "next_url", "moves", (F.col("moves") / F.col("_all")).alias("share"))


def search_terms(url: str) -> list[str]:
    """Terms of a search url: the pieces between plus signs of its first ``q=`` part."""
    query = url.split("#", 1)[0].partition("?")[2]
    search = next((part[2:] for part in query.split("&") if part.startswith("q=")), "")
    return [term for term in search.split("+") if term]


def term_report(views: DataFrame, terms: Callable[[str], Iterable[str]] = search_terms) -> DataFrame:
    """``term, searches, users`` for the terms that ``terms`` finds in each url.

    A view counts once for a term, however often its url holds it.  Repeated views of a url by
    one user are counted first, so Python sees each url once per user.
    """

    ship_by_value(sys.modules[__name__])

    def split(batch: pd.DataFrame) -> pd.DataFrame:
        found = batch.assign(term=[sorted(set(terms(url))) for url in batch["url"]]).explode("term")
        return found.dropna(subset=["term"])[["term", "user_id", "views"]]

    counted = views.groupBy("url", "user_id").agg(F.count("*").alias("views"))
    found = flat_map_rows(counted, split, "term string, user_id int, views long")
    return (found.groupBy("term", "user_id").agg(F.sum("views").alias("views"))
            .groupBy("term").agg(F.sum("views").alias("searches"), F.count("*").alias("users")))


def pseudonymizer(secret: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A row function that replaces ``user_id`` by ``visitor``, a keyed digest that is stable per user."""

    def replace(views: pd.DataFrame) -> pd.DataFrame:
        digests = {u: hashlib.sha256(f"{secret}:{u}".encode()).hexdigest() for u in views["user_id"].unique()}
        return views.assign(visitor=views["user_id"].map(digests)).drop(columns="user_id")

    return replace


def traffic_panes(views: DataFrame) -> DataFrame:
    """Partial counts from which the board is made: ``kind, pane, key, views, errors``.

    Urls and zip codes are counted per two seconds, users per second.  Counts of the same pane can
    be added up, whatever batches they come from.
    """
    part = lambda kind, pane, key, error: F.struct(
        F.lit(kind).alias("kind"), pane.alias("pane"), F.col(key).cast("string").alias("key"), F.lit(1).cast("long").alias("views"),
        error.cast("long").alias("errors"))
    two, one = pane_of(TS, 30, 2), pane_of(TS, 15, 2, 1)
    parts = F.array(part("url", two, "url", F.lit(0)), part("zip", two, "zip_code", F.col("status") != 200),
                    part("user", one, "user_id", F.lit(0)))
    return merged_panes(views.select(F.inline(parts)))


def merged_panes(panes: DataFrame) -> DataFrame:
    """Add up the counts of equal panes."""
    return panes.groupBy("kind", "pane", "key").agg(F.sum("views").alias("views"), F.sum("errors").alias("errors"))


def board_of(panes: DataFrame, known: DataFrame) -> DataFrame:
    """The board that :func:`traffic_board` describes, from partial counts."""
    windows = lambda kind, sums, *window: window_totals(panes.where(F.col("kind") == kind), ["key"], sums, *window, pane_col="pane")
    urls = windows("url", ["views"], 10, 2)
    top = F.min(F.struct((-F.col("views")).alias("n"), "key"))["key"]
    pages = urls.groupBy("window_end").agg(F.sum("views").alias("views"), top.alias("top_url"))
    listed = known.select(F.col("user_id").cast("string").alias("key")).distinct().withColumn("_known", F.lit(1))
    seen = windows("user", [], 15, 2, 1).join(listed, "key", "left")
    users = seen.groupBy("window_end").agg(F.count("*").alias("active_users"), F.count("_known").alias("known_users"))
    zips = windows("zip", ["views", "errors"], 30, 2)
    failing = zips.groupBy("window_end").agg(F.count_if(F.col("errors") * 20 >= F.col("views")).alias("error_zips"))
    board = failing.join(pages, "window_end", "left").join(users, "window_end", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return board.select(F.col("window_end").alias("tick"), count("views"), "top_url", count("active_users"),
                        count("known_users"), "error_zips")


def traffic_board(views: DataFrame, known: DataFrame) -> DataFrame:
    """One row per tick, a multiple of two seconds, that has a view in the 30 s before it.

    ``views`` and ``top_url`` cover 10 s, ``active_users`` and ``known_users`` 15 s, and
    ``error_zips`` counts the zip codes flagged over 30 s.
    """
    return board_of(traffic_panes(views), known)
