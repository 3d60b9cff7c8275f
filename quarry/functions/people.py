"""``name, age`` text lines.

A line splits at commas.  Typed parsing needs at least two fields and a second field
that, trimmed, is an optional '-' and digits fitting BIGINT; the name is the first field
exactly as written.  Schema parsing takes column names at run time and keeps every field
as trimmed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.common import once, strict_long, strip_ws


def _fields(line_col: str):
    return F.split(F.col(line_col), ",", -1)


def with_person_columns(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``name``, ``age`` and ``valid``; each line is split once (see ``once``)."""
    split = once(df, "_parts", _fields(line_col))
    parts = F.col("_parts")
    age = strict_long(strip_ws(F.get(parts, 1)))
    typed = once(split, "_p", F.struct(F.get(parts, 0).alias("name"), age.alias("age"),
                                       (F.size(parts) >= 2).alias("enough")))
    valid = F.coalesce(F.col("_p.enough") & F.col("_p.age").isNotNull(), F.lit(False))
    return typed.select(*df.columns, F.col("_p.name").alias("name"), F.col("_p.age").alias("age"),
                        valid.alias("valid"))


def parse_people(df: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Valid lines as ``keep`` (default ``line_id``) + ``name`` (untrimmed), ``age`` BIGINT."""
    keep = keep if keep is not None else ["line_id"]
    return (with_person_columns(df.select(*keep, line_col), line_col)
            .where("valid").select(*keep, "name", "age"))


def invalid_people(df: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    keep = keep if keep is not None else ["line_id"]
    return (with_person_columns(df.select(*keep, line_col), line_col)
            .where(~F.col("valid")).select(*keep, line_col))


def parse_with_names(df: DataFrame, names: list[str], keep: list[str] | None = None,
                     line_col: str = "line") -> DataFrame:
    """Lines with at least ``len(names)`` fields, one trimmed STRING column per name."""
    keep = keep if keep is not None else ["line_id"]
    parts = _fields(line_col)
    cols = [strip_ws(F.get(parts, i)).alias(name) for i, name in enumerate(names)]
    return df.where(F.size(parts) >= len(names)).select(*keep, *cols)
