"""Jobs over text: file lines ``text_lines`` and timed socket lines ``timed_lines``."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import jvm_token_count, tokenize
from quarry.functions.timed import decode_timed_lines, with_timed_columns
from quarry.operators import words as ops
from quarry.operators.joins import interval_join
from quarry.operators.windows import tumbling_start
from quarry.session import run_dir
from quarry.sources.files import read_split, read_text_files, write_split_by_validity, write_text_files
from quarry.sources.line_source import MAX_FILES, SCHEMA, feed_stream, is_behind
from quarry.sources.streams import replay_table
from quarry.sources.tables import read_table, table_path
from quarry.streaming.compaction import read_merged
from quarry.streaming.runner import batch_writer, latest_batch, latest_per_key, read_batches, run_stream, run_to_table
from quarry.streaming.state import seeded_running_stream

TEXT = "text_lines"
TIMED = "timed_lines"
JOIN_COLUMNS = ["line_id1", "timestamp1", "key1", "value1", "line_id2", "timestamp2", "key2", "value2"]


def _text(spark, data_dir, cols=None):
    return read_table(spark, data_dir, TEXT, cols)


def _timed(spark, data_dir, cols=None):
    return read_table(spark, data_dir, TIMED, cols)


def tokenize_lines(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """One row per word of each line with its 1-based position."""
    return tokenize(_text(spark, data_dir, ["line_id", "line"]), keep_empty=keep_empty)


def timed_lines_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed lines as ``event_time, key, value``; undecodable lines go to the quarantine side."""
    out = f"{run_dir(spark, 'timed_lines_decode')}/lines"
    decoded = with_timed_columns(_timed(spark, data_dir))
    keep = ["line_id", "channel", "received_at", "line", "event_time", "key", "value"]
    write_split_by_validity(decoded, out, keep)
    return read_split(spark, out, decoded.select(*keep).schema).select(
        "line_id", "channel", "received_at", "event_time", "key", "value")


def filter_min_fields(spark: SparkSession, data_dir: str, min_tokens: int = 3) -> DataFrame:
    """Timed lines with at least ``min_tokens`` tokens."""
    lines = _timed(spark, data_dir, ["line_id", "channel", "line"])
    return lines.where(jvm_token_count(F.col("line")) >= min_tokens)


def grep_lines(spark: SparkSession, data_dir: str, needle: str = "the") -> DataFrame:
    """Text lines containing ``needle`` exactly (case-sensitive)."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    lines = _text(spark, data_dir, ["line_id", "file_name", "line"])
    return lines.where(F.col("line").contains(needle))


def matches_per_batch(lines: DataFrame, needle: str = "the", batch_s: int = 1) -> DataFrame:
    """Lines and those containing ``needle`` per arrival batch of ``batch_s`` seconds."""
    return (lines.groupBy(tumbling_start("received_at", batch_s).alias("batch_start"))
            .agg(F.count("*").alias("lines"), F.count_if(F.col("line").contains(needle)).alias("matches")))


def union_grep(streams: list[DataFrame], out: str, needle: str = "the", batch_s: int = 1) -> DataFrame:
    """Unite running line streams, repeats included, and count lines and matches per arrival batch.

    The streams may start at different times.  Each micro-batch writes its own counts, which
    readers add up, so a stream that lags behind still counts in the right batch.  Rerun with the
    same ``out`` to resume.
    """
    union = functools.reduce(DataFrame.unionByName, [s.select("received_at", "line") for s in streams])
    run_stream(union, f"{out}/_checkpoint", batch_writer(f"{out}/counts", lambda b: matches_per_batch(b, needle, batch_s)))
    summed = lambda counts: counts.groupBy("batch_start").agg(F.sum("lines").alias("lines"), F.sum("matches").alias("matches"))
    schema = T.StructType.fromDDL("batch_start timestamp, lines long, matches long")
    return read_merged(union.sparkSession, f"{out}/counts", schema, summed)


def multi_stream_grep(spark: SparkSession, data_dir: str, needle: str = "the", channels: tuple[int, ...] | None = None,
                      out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Lines and matches per one-second batch of the union of all channels, or of ``channels``; each is a stream."""
    if channels is None:
        channels = [r.channel for r in _timed(spark, data_dir, ["channel"]).distinct().collect()]
    feed = lambda: replay_table(spark, data_dir, TIMED, files_per_batch, columns=["channel", "received_at", "line"])
    streams = [feed().where(F.col("channel") == channel) for channel in channels] or [feed()]
    return union_grep(streams, out or run_dir(spark, "multi_stream_grep"), needle)


def text_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one text file per source file and read the files back."""
    out = f"{run_dir(spark, 'text_lines_export')}/files"
    write_text_files(_text(spark, data_dir, ["file_name", "line_no", "line"]), out)
    return read_text_files(spark, out)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return ops.word_counts(_text(spark, data_dir, ["line"]))


def running_word_count(spark: SparkSession, data_dir: str,
                       out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """All-time word counts kept as streaming state; changed words are emitted each batch."""
    out = out or run_dir(spark, "running_word_count")
    stream = replay_table(spark, data_dir, TEXT, files_per_batch, columns=["line"])
    counts = ops.word_counts(stream)
    run_to_table(counts, f"{out}/counts", f"{out}/_checkpoint", output_mode="update")
    return latest_per_key(read_batches(spark, f"{out}/counts", counts.schema), ["word"])


def seeded_word_state(spark: SparkSession, data_dir: str, weight: int = 1,
                      out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running total per word occurrence, kept as a stream that starts from the seed table."""
    out = out or run_dir(spark, "seeded_word_state")
    seeds = read_table(spark, data_dir, "word_seeds", ["word", "total"])
    stream = replay_table(spark, data_dir, TEXT, files_per_batch, columns=["line_id", "file_time", "line"])
    return seeded_running_stream(stream, seeds, out, weight)


def seeded_word_snapshot(spark: SparkSession, data_dir: str, weight: int = 1) -> DataFrame:
    """Final seeded totals of every seen or seeded word."""
    seeds = read_table(spark, data_dir, "word_seeds", ["word", "total"])
    return ops.seeded_snapshot(ops.word_counts(_text(spark, data_dir, ["line"])), seeds, weight)


def word_snapshot_sql(spark: SparkSession, data_dir: str,
                      query: str = "SELECT word, cnt FROM words",
                      out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each batch, expose the word-count state as view ``words(word, cnt)`` and run ``query``."""
    out = out or run_dir(spark, "word_snapshot_sql")
    stream = replay_table(spark, data_dir, TEXT, files_per_batch, columns=["line"])
    state = ops.word_counts(stream, count_col="cnt")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView("words")
        batch.sparkSession.sql(query).write.mode("overwrite").parquet(f"{out}/result/batch_id={batch_id}")

    run_stream(state, f"{out}/_checkpoint", write, output_mode="complete")
    spark.createDataFrame([], state.schema).createOrReplaceTempView("words")
    schema = spark.sql(query).schema
    return latest_batch(read_batches(spark, f"{out}/result", schema))


def _channel_stream(spark, data_dir, channel, min_tokens, files_per_batch=None):
    stream = replay_table(spark, data_dir, TIMED, files_per_batch, columns=["line_id", "channel", "received_at", "line"])
    return decode_timed_lines(stream.where(F.col("channel") == channel), min_tokens=min_tokens)


def windowed_word_count(spark: SparkSession, data_dir: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Channel-1 words in 10 s event-time windows sliding by 5 s, no watermark, complete output."""
    out = out or run_dir(spark, "windowed_word_count")
    counts = ops.windowed_counts(_channel_stream(spark, data_dir, 1, 2, files_per_batch), 10, 5)
    run_to_table(counts, f"{out}/counts", f"{out}/_checkpoint", output_mode="complete")
    return latest_batch(read_batches(spark, f"{out}/counts", counts.schema))


def windowed_word_count_watermark(spark: SparkSession, data_dir: str, out: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """The same windows under a 10 s watermark in append mode: each window is emitted once
    when the watermark passes its end, and lines arriving after that are dropped."""
    out = out or run_dir(spark, "windowed_word_count_watermark")
    events = _channel_stream(spark, data_dir, 1, 2, files_per_batch).withWatermark("event_time", "10 seconds")
    counts = ops.windowed_counts(events, 10, 5)
    run_to_table(counts, f"{out}/counts", f"{out}/_checkpoint", output_mode="append")
    return read_batches(spark, f"{out}/counts", counts.schema).drop("batch_id")


def channel_join(spark: SparkSession, data_dir: str, watermark_policy: str = "min",
                 job: str = "channel_interval_join", out: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream-stream interval join of channel 1 (5 s watermark) with channel 2 (8 s)."""
    out = out or run_dir(spark, job)
    side1 = _channel_stream(spark, data_dir, 1, 3, files_per_batch).withWatermark("event_time", "5 seconds")
    side2 = _channel_stream(spark, data_dir, 2, 3, files_per_batch).withWatermark("event_time", "8 seconds")
    a = side1.select(F.col("line_id").alias("line_id1"), F.col("event_time").alias("timestamp1"),
                     F.col("key").alias("key1"), F.col("value").alias("value1"))
    b = side2.select(F.col("line_id").alias("line_id2"), F.col("event_time").alias("timestamp2"),
                     F.col("key").alias("key2"), F.col("value").alias("value2"))
    pairs = interval_join(a, b, "key1", "key2", "timestamp1", "timestamp2", 0, 3).select(*JOIN_COLUMNS)
    previous = spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy", "min")
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", watermark_policy)
    try:
        run_to_table(pairs, f"{out}/pairs", f"{out}/_checkpoint", output_mode="append")
    finally:
        spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", previous)
    return read_batches(spark, f"{out}/pairs", pairs.schema).drop("batch_id")


def channel_interval_join(spark: SparkSession, data_dir: str, out: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Pairs of equal-key lines with channel 1 within 3 s after channel 2 (min watermark)."""
    return channel_join(spark, data_dir, "min", "channel_interval_join", out, files_per_batch)


def channel_join_max_watermark(spark: SparkSession, data_dir: str, out: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """The same join with the global watermark taken as the maximum of both inputs'."""
    return channel_join(spark, data_dir, "max", "channel_join_max_watermark", out, files_per_batch)


def batch_console_preview(spark: SparkSession, data_dir: str, rows: int = 20,
                          out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Decode timed lines as a stream and print each micro-batch's first rows on the console.

    Returns the decoded rows of every batch, as written beside the console output.
    """
    out = out or run_dir(spark, "batch_console_preview")
    stream = replay_table(spark, data_dir, TIMED, files_per_batch, columns=["line_id", "channel", "received_at", "line"])
    decoded = decode_timed_lines(stream)

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        batch.show(rows, truncate=False)
        batch.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")

    run_stream(decoded, f"{out}/_checkpoint", show)
    return read_batches(spark, f"{out}/rows", decoded.schema).drop("batch_id")


def custom_line_source(spark: SparkSession, data_dir: str, out: str | None = None,
                       files_per_batch: int = MAX_FILES) -> DataFrame:
    """Feed timed lines by channel through the user-defined source into a table; return what arrived."""
    out, feed = out or run_dir(spark, "custom_line_source"), table_path(data_dir, TIMED)
    while True:  # a run takes one batch of files
        stream = feed_stream(spark, feed, f"{out}/_served", max_files=files_per_batch)
        run_stream(stream, f"{out}/_checkpoint", batch_writer(f"{out}/lines"))
        if not is_behind(feed, f"{out}/_served"):
            break
    schema = spark.createDataFrame([], SCHEMA).schema
    return read_batches(spark, f"{out}/lines", schema).drop("batch_id")
