"""Small expression helpers shared by the decoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional minus sign and decimal digits, nothing else.  \A and \z anchor at the very
# ends of the text: '$' would also match before a trailing line break.
SIGNED_DIGITS = r"\A-?[0-9]+\z"
DIGITS = r"\A[0-9]+\z"
DECIMAL_NUMBER = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strict_int(text: Column) -> Column:
    """INT of text that is exactly an optional '-' and digits fitting INT, else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def strict_long(text: Column, signed: bool = True) -> Column:
    """BIGINT of text that is exactly (optionally signed) digits fitting BIGINT, else null."""
    return F.when(text.rlike(SIGNED_DIGITS if signed else DIGITS), text.try_cast("long"))


def floor_div(a: Column, b: int) -> Column:
    """Integer division of a BIGINT column by a positive constant, rounding down."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Decoders test a parsed value in a filter and then select fields from it.  The
    optimizer pushes such filters below projections by copying the expression into every
    use, and inside conditional expressions nothing is shared, so a JSON document or a
    split line would be parsed once per reference.  A one-element generator is a boundary
    the optimizer does not copy across: the value is computed once and later expressions
    read the column.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
