"""Timed socket lines: ``<epoch ms> <key> [<value>]`` with loose separators.

Lines split JVM style at runs of non-word characters (see :mod:`quarry.functions.text`).
A line is valid when it has at least ``min_tokens`` tokens and the first is decimal
digits fitting BIGINT; a leading separator makes the first token empty and so invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.common import once, strict_long
from quarry.functions.text import jvm_tokens

# Largest epoch millisecond count whose microseconds still fit a BIGINT.
MAX_TIMESTAMP_MILLIS = 9223372036854775


def timed_columns_from_tokens(tokens: Column, min_tokens: int = 2) -> list[Column]:
    """``event_time, key, value, valid`` from a line's JVM-style tokens."""
    millis = strict_long(F.get(tokens, 0), signed=False)
    # Epoch milliseconds beyond what a timestamp can hold give a null event time rather
    # than an overflow that would fail the job.
    in_range = millis <= F.lit(MAX_TIMESTAMP_MILLIS)
    valid = F.coalesce((F.size(tokens) >= min_tokens) & millis.isNotNull(), F.lit(False))
    return [F.when(in_range, F.timestamp_millis(millis)).alias("event_time"), F.get(tokens, 1).alias("key"),
            F.get(tokens, 2).alias("value"), valid.alias("valid")]


def with_timed_columns(df: DataFrame, line_col: str = "line", min_tokens: int = 2) -> DataFrame:
    """Add ``event_time, key, value, valid``; each line is tokenized once (see ``once``)."""
    cols = df.columns
    tokens = once(df, "_tokens", jvm_tokens(F.col(line_col)))
    return tokens.select(*cols, *timed_columns_from_tokens(F.col("_tokens"), min_tokens))


def decode_timed_lines(df: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                       min_tokens: int = 2) -> DataFrame:
    """Valid lines as ``keep`` + ``event_time, key, value`` (value null with two tokens)."""
    keep = keep if keep is not None else ["line_id", "channel", "received_at"]
    decoded = with_timed_columns(df.select(*keep, line_col), line_col, min_tokens)
    return decoded.where("valid").select(*keep, "event_time", "key", "value")


def invalid_timed_lines(df: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                        min_tokens: int = 2) -> DataFrame:
    keep = keep if keep is not None else ["line_id", "channel", "received_at"]
    decoded = with_timed_columns(df.select(*keep, line_col), line_col, min_tokens)
    return decoded.where(~F.col("valid")).select(*keep, line_col)
