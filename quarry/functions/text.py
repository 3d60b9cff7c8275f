"""Splitting text into words and tokens.

A *word* is a maximal run of ASCII letters, digits and underscore; every other character,
non-ASCII letters included, separates words ("kafé" gives "kaf").  Case is kept.

Line-splitting on the JVM (``String.split`` on a separator pattern) differs in two ways
that some decoders depend on: a separator at the very start yields an empty first token,
and trailing empty tokens are dropped.  :func:`jvm_tokens` reproduces that rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[A-Za-z0-9_]+"
LEADING_SEPARATOR = r"\A[^A-Za-z0-9_]"


def words(line: Column) -> Column:
    """Array of the words of ``line`` (no empty tokens; empty array for no words)."""
    return F.coalesce(F.regexp_extract_all(line, F.lit(WORD), 0), F.array().cast("array<string>"))


def jvm_tokens(line: Column) -> Column:
    """Tokens of ``line`` split at separator runs, JVM style.

    A leading separator gives an empty first token when some word follows; a line of
    separators only gives no tokens; an empty line gives one empty token.
    """
    w = words(line)
    lead = line.rlike(LEADING_SEPARATOR) & (F.size(w) > 0)
    return (F.when(line == "", F.array(F.lit("")))
            .when(lead, F.concat(F.array(F.lit("")), w))
            .otherwise(w))


def jvm_token_count(line: Column) -> Column:
    """Number of JVM-style tokens, without building the array."""
    n = F.size(words(line))
    lead = (line.rlike(LEADING_SEPARATOR) & (n > 0)).cast("int")
    return F.when(line == "", F.lit(1)).otherwise(n + lead)


def tokenize(df: DataFrame, line_col: str = "line", id_cols: list[str] | None = None,
             keep_empty: bool = False) -> DataFrame:
    """One row per word: ``id_cols``, ``position`` (1-based), ``word``.

    With ``keep_empty`` the empty token produced by a separator at the start of a line is
    kept at position 1 and the words follow from position 2.
    """
    id_cols = id_cols if id_cols is not None else ["line_id"]
    line = F.col(line_col)
    tokens = words(line)
    if keep_empty:
        lead = line.rlike(LEADING_SEPARATOR) & (F.size(tokens) > 0)
        tokens = F.when(lead, F.concat(F.array(F.lit("")), tokens)).otherwise(tokens)
    return (df.select(*id_cols, F.posexplode(tokens).alias("pos", "word"))
            .select(*id_cols, (F.col("pos") + 1).cast("int").alias("position"), "word"))


def explode_words(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence (``keep`` columns plus ``word``)."""
    keep = keep or []
    return df.select(*keep, F.explode(words(F.col(line_col))).alias("word"))
