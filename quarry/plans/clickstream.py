"""Clickstream jobs over the raw page-view log ``view_log(seq, arrived_at, line)``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.udf import map_rows
from quarry.functions.views import VIEW_COLUMNS, decode_views, format_view_line, with_decoded_views
from quarry.operators import clickstream as ops
from quarry.session import run_dir
from quarry.sources.files import read_split, write_split_by_validity
from quarry.sources.streams import replay_table
from quarry.sources.tables import read_table
from quarry.streaming.runner import read_batches, run_stream
from quarry.streaming.traffic import live_board

LOG = ["seq", "arrived_at", "line"]


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded views of the whole log (batch)."""
    return decode_views(read_table(spark, data_dir, "view_log", LOG))


def view_log_decode(spark: SparkSession, data_dir: str,
                    out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the log and write decoded views and a quarantine of bad lines; return the views.

    Each micro-batch decodes once and writes views and rejects as the two validity
    partitions of its own batch folder, so a replayed batch replaces its earlier output.
    """
    out = out or run_dir(spark, "view_log_decode")
    stream = replay_table(spark, data_dir, "view_log", files_per_batch, columns=LOG)
    columns = LOG + VIEW_COLUMNS

    def write(batch: DataFrame, batch_id: int) -> None:
        write_split_by_validity(with_decoded_views(batch), f"{out}/batches/batch_id={batch_id}", columns)

    run_stream(stream, f"{out}/_checkpoint", write)
    decoded = with_decoded_views(read_table(spark, data_dir, "view_log", LOG)).select(*columns)
    schema = T.StructType(list(decoded.schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_split(spark, f"{out}/batches", schema).select("seq", "arrived_at", *VIEW_COLUMNS)


def page_counts(spark: SparkSession, data_dir: str,
                out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Views per url in one-second arrival batches, computed as a stream.

    Each micro-batch counts its own views per (second, url) and writes them once, with no
    state kept between batches.  A second whose views straddle two micro-batches gets a
    partial count from each, and readers add them up.
    """
    out = out or run_dir(spark, "page_counts")
    stream = replay_table(spark, data_dir, "view_log", files_per_batch, columns=LOG)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = ops.views_per_url(decode_views(batch), size_s=1)
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    run_stream(stream, f"{out}/_checkpoint", write)
    schema = ops.views_per_url(decode_views(read_table(spark, data_dir, "view_log", LOG)), size_s=1).schema
    batches = read_batches(spark, f"{out}/counts", schema)
    return (batches.groupBy("window_start", "window_end", "url").agg(F.sum("views").alias("views"))
            .select("window_start", "window_end", "url", "views"))


def sliding_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per url over the last 10 s, every 2 s."""
    return ops.views_per_url(views(spark, data_dir), size_s=10, slide_s=2)


def error_rate_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of error views per zip code over 30 s, every 2 s, flagged at 5 %."""
    return ops.error_rate_per_zip(views(spark, data_dir), size_s=30, slide_s=2)


def active_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users over 15 s windows ending on even seconds, every 2 s."""
    return ops.active_users(views(spark, data_dir), size_s=15, slide_s=2, offset_s=1)


def active_user_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users over the same windows."""
    return ops.active_users_approx(views(spark, data_dir), size_s=15, slide_s=2, offset_s=1)


def popular_users_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten known-user names per one-second arrival batch."""
    known = read_table(spark, data_dir, "known_users", ["user_id", "name"])
    return ops.known_user_matches(views(spark, data_dir), known, batch_s=1, per_batch=10)


def view_log_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded views written back as tab-separated text files; returns ``seq, line``.

    The formatted lines are written once as a Parquet table (with ``seq``, so the export
    can be checked line by line) and the text files are written from that table, so the
    log is decoded only once.
    """
    out = run_dir(spark, "view_log_format")
    views(spark, data_dir).select("seq", format_view_line().alias("line")) \
        .write.mode("overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    lines.select("line").write.mode("overwrite").option("lineSep", "\n").text(f"{out}/text")
    return lines


def hourly_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, error views and distinct users per url per UTC hour."""
    return ops.hourly_url_report(views(spark, data_dir))


def known_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, error views and active seconds of each known user."""
    known = read_table(spark, data_dir, "known_users", ["user_id", "name"])
    return ops.known_user_views(views(spark, data_dir), known)


def user_visits(spark: SparkSession, data_dir: str, silence_s: int = 1800) -> DataFrame:
    """Each user's visits, parted by more than half an hour without a view."""
    return ops.user_visits(views(spark, data_dir), silence_s)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors move from each page to each other page, or leave."""
    return ops.page_moves(views(spark, data_dir))


def search_term_report(spark: SparkSession, data_dir: str,
                       terms: Callable[[str], Iterable[str]] = ops.search_terms) -> DataFrame:
    """Searches and distinct users per search term; ``terms`` finds the terms of one url."""
    return ops.term_report(views(spark, data_dir), terms)


def view_log_pseudonyms(spark: SparkSession, data_dir: str, secret: str = "change-me",
                        replace: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """The decoded log for sharing: ``visitor``, a stable pseudonym, stands in for the user id.

    ``replace`` may be another row function from batches of views to batches of shared rows.
    """
    shared = "seq long, arrived_at timestamp, url string, status int, zip_code int, visitor string"
    return map_rows(views(spark, data_dir), replace or ops.pseudonymizer(secret), shared)


def live_traffic_board(spark: SparkSession, data_dir: str, out: str | None = None,
                       files_per_batch: int | None = None, lateness_s: int = 600) -> DataFrame:
    """Traffic, top page, active and known users and failing zip codes every two seconds, as a stream.

    Ticks are published ``lateness_s`` seconds behind the newest view, so views may be as late as that.
    """
    known = read_table(spark, data_dir, "known_users", ["user_id"])
    log = replay_table(spark, data_dir, "view_log", files_per_batch, columns=LOG)
    return live_board(log, known, out or run_dir(spark, "live_traffic_board"), lateness_s)
