"""Helpers shared by the corpus operators: row identity, stored intermediates, text rules."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

ROW = "__row"
ROW_TYPE = "struct<file:bigint,at:bigint>"


def stored(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    Cuts the lineage: later readers do not repeat the work, and the rows survive the loss
    of any executor.  ``compression`` names a codec other than the session's.
    """
    path = f"{run_dir(df.sparkSession, job)}/{job}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _reads_files(df: DataFrame) -> bool:
    """Whether the rows come straight from files, each file row at most once."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


def numbered(df: DataFrame) -> DataFrame:
    """Add ``__row``, unless it is there: an identity that stays the same however often the rows are read.

    Document ids may be null or repeated, so decisions about single rows are joined on
    this column.  Rows read from files are identified by file and position; all others, such
    as joined or multiplied ones, are written to the shared storage first.  An input column of
    that name that this function did not add is an error.
    """
    if ROW in df.columns:
        if df.schema[ROW].dataType.simpleString() != ROW_TYPE:
            raise ValueError(f"the input has a column named {ROW}, which is used for the identity of rows")
        return df
    identity = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    if not _reads_files(df):
        df = stored(df, "rows")
    try:
        return df.select("*", identity.alias(ROW))
    except AnalysisException:  # files without row positions, such as text or JSON
        return stored(df, "rows").select("*", identity.alias(ROW))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_of(column: str = "text") -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words, that is of longest runs without white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")
